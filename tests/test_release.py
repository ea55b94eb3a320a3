"""Generation from stored metadata, and the checks of synthetic tables."""

import math

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tablesmith.functions.draws import FAST, Draws
from tablesmith.plans import graduates, release, synthetic
from tablesmith.specs import SpecCatalog


def test_runs_from_stored_metadata(spark, sf001):
    out = synthetic.metadata_path_generate(spark, sf001).cache()
    runs = {k: r for k, r in SpecCatalog.load(spark, sf001).runs.items() if r.output_format in ("parquet", "csv")}
    assert {r.run_id: r["count"] for r in out.groupBy("run_id").count().collect()} == {k: r.rows_per_table for k, r in runs.items()}
    real = graduates.graduates(spark, sf001)
    target = real.dropna(subset=synthetic.NUMERIC).corr("gpa", "salary")
    mean, spread = real.agg(F.avg("salary"), F.stddev("salary")).first()
    for k, run in runs.items():
        own = out.where(F.col("run_id") == k)
        n = run.rows_per_table
        assert own.dropna().count() == own.select("id").distinct().count() == n
        assert abs(own.agg(F.avg("salary")).first()[0] - mean) <= 5 * spread / math.sqrt(n)
        assert abs(own.corr("gpa", "salary") - (target if run.preserve_correlations else 0.0)) <= 5 / math.sqrt(n)


def test_generation_reads_only_the_store(spark, scratch):
    real = spark.createDataFrame([(1.0, 2.0, " a"), (2.0, 3.0, "b"), (4.0, 5.5, "b")], "x double, y double, kind string")
    synthetic.store_metadata(real, f"{scratch}/meta", ["x", "y"], ["kind"])
    first, again = (synthetic.generate_stored(spark, f"{scratch}/meta", 500, Draws(3, FAST), True) for _ in range(2))
    assert first.exceptAll(again).isEmpty()
    assert first.corr("x", "y") > 0.95
    assert {r.kind for r in first.select("kind").distinct().collect()} == {" a", "b"}


def test_nearest_rows_match_brute_force(spark):
    rng = np.random.default_rng(1)
    real = [(i, float(a), float(b), 7.0) for i, (a, b) in enumerate(rng.integers(0, 12, (700, 2)))]
    made = [(i, float(a), float(b), 7.0) for i, (a, b) in enumerate(rng.integers(0, 15, (60, 2)) + (np.arange(60) % 2 * 0.25)[:, None])]
    columns = "x double, y double, constant double"
    out = release.nearest_real(
        spark.createDataFrame(made, f"id long, {columns}"), spark.createDataFrame(real, f"record_id long, {columns}").repartition(5), ["x", "y", "constant"]
    )
    spread = np.array([r[1:3] for r in real]).std(axis=0, ddof=1)
    for r in out.collect():
        best = min((math.hypot((r.x - a) / spread[0], (r.y - b) / spread[1]), k) for k, a, b, _ in real)
        assert abs(r.distance - best[0]) < 1e-9
        assert r.copied == (best[0] == 0)
        if r.copied:
            assert r.nearest_record_id == best[1]


def test_few_groups_of_rows_are_compared(monkeypatch):
    rng = np.random.default_rng(2)
    real, made = rng.normal(size=(50_000, 3)), rng.normal(size=(200, 3))
    compared, opened = [], release._Nearest._open
    monkeypatch.setattr(release._Nearest, "_open", lambda self, at, rows, *rest: compared.append(rows.size) or opened(self, at, rows, *rest))
    nearest = release._Nearest(made, [1.0, 1.0, 1.0])
    nearest.add(np.arange(len(real)), real)
    distances = ((made[:, None] - real) ** 2).sum(axis=2)
    assert (nearest.key == distances.argmin(axis=1)).all()
    assert sum(compared) < distances.size / 10


def test_large_training_data_is_dealt_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(release, "PART_ROWS", 500)
    rows = spark.range(0, 4000, numPartitions=1).selectExpr("id", "string(id) AS person", "double(id % 2) AS label", "id % 2 + rand(1) AS x")
    scores = release.detection_scores(rows, ["x"], scratch)
    assert scores.select("id").distinct().count() == scores.count() == 4000
    sizes = spark.read.parquet(f"{scratch}/scores/part=0").groupBy(F.input_file_name()).count()
    assert sizes.agg(F.max("count")).first()[0] <= 500


def test_every_row_is_scored_and_synthetic_ones_score_higher(spark, sf001):
    scores = release.synthetic_detection(spark, sf001).cache()
    real = graduates.graduates(spark, sf001).dropna(subset=release.NUMERIC).count()
    assert {r.origin: r["count"] for r in scores.groupBy("origin").count().collect()} == {"real": real, "synthetic": synthetic.ROWS}
    assert scores.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()
    labelled = scores.withColumn("label", (F.col("origin") == "synthetic").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled) >= 0.95
