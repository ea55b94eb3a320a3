"""The synthetic intake log against the real one, and drawing from stored quantiles."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.functions.draws import FAST, Draws
from tablesmith.operators import ordered
from tablesmith.operators.empirical import Empirical, quantiles
from tablesmith.plans import intake, load_test
from tablesmith.sources import intake as events


def _distance(a, b) -> float:
    a, b = np.sort(np.array(a, float)), np.sort(np.array(b, float))
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


def _seen(log):
    """All rows, first copies, and parsed first copies as pandas tables."""
    firsts = load_test.first_copies(log).withColumn("stored", F.col("op"))
    parsed = events.parse_events(firsts, keep=["arrival_time", "copies", "stored", "schema_version"])
    return log.toPandas(), parsed.toPandas()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_made_log_resembles_the_real_one(spark, request, tables):
    folder = request.getfixturevalue(tables)
    log, (made, found) = intake.events(spark, folder), _seen(load_test.intake_log_generate(spark, folder))
    real, wanted = _seen(log)
    m = len(wanted)
    assert list(made.columns) == load_test.COLUMNS and len(found) == m
    assert not set(made.student_ref) & set(real.student_ref)
    assert not made.payload.dropna().str.contains("|".join(real.student_ref.str[:4].unique()), regex=True).any()

    placed = made.sort_values(["topic_partition", "offset"])
    assert not made.duplicated(["topic_partition", "offset"]).any()
    assert all(g.arrival_time.is_monotonic_increasing for _, g in placed.groupby("topic_partition"))
    copies = made.sort_values("arrival_time").groupby("message_id")
    assert (copies[["topic_partition", "event_time", "student_ref", "op", "schema_version", "payload"]].nunique(dropna=False) == 1).all().all()
    late = (made.arrival_time - copies.arrival_time.transform("min")).dt.total_seconds()
    assert late.max() <= 60 and (late == 0).sum() == m

    def near(a: float, b: float, n: int) -> None:
        assert abs(a - b) <= max(5 * math.sqrt(b * (1 - b) / n), 10 / m), (a, b)

    near(1 - m / len(made), 1 - m / len(real), len(real))
    for c in ("stored", "schema_version", "error"):
        for value in set(wanted[c].dropna()) | set(found[c].dropna()):
            near((found[c] == value).mean(), (wanted[c] == value).mean(), m)
    sizes = [t.groupby("student_ref").size() for t in (found, wanted)]
    assert sorted(sizes[0]) == sorted(sizes[1])

    bound = max(0.03, 2 / math.sqrt(m))
    assert _distance(*[t.event_time.astype("int64") for t in (found, wanted)]) <= bound
    assert _distance(*[(t.arrival_time - t.event_time).dt.total_seconds() for t in (found, wanted)]) <= bound
    for c in load_test.DIGITS:
        values = [t[t.valid & (t.op == "upsert")][c] for t in (found, wanted)]
        assert _distance(*[v.dropna() for v in values]) <= bound
        near(values[0].isna().mean(), values[1].isna().mean(), len(values[1]))


def test_seed_fixes_all_rows_under_any_partitioning(spark, odd, scratch):
    log = intake.events(spark, odd)
    first = load_test.synthetic_log(log, f"{scratch}/a", Draws(5, FAST))
    again = load_test.synthetic_log(log.repartition(7), f"{scratch}/b", Draws(5, FAST))
    other = load_test.synthetic_log(log, f"{scratch}/c", Draws(6, FAST))
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    assert not first.exceptAll(other).isEmpty()


def test_empty_log(spark, odd, scratch):
    log = intake.events(spark, odd)
    made = load_test.synthetic_log(log.limit(0), f"{scratch}/none", Draws(5, FAST))
    assert made.isEmpty() and made.columns == load_test.COLUMNS


def test_intake_jobs_read_it_as_a_stream(spark, odd, scratch):
    log = load_test.synthetic_log(intake.events(spark, odd), f"{scratch}/made", Draws(5, FAST))
    log.write.parquet(f"{scratch}/log")
    stream = spark.readStream.schema(log.schema).parquet(f"{scratch}/log")
    query = events.parse_events(stream).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/at").trigger(availableNow=True)
    query.start(f"{scratch}/parsed").awaitTermination()
    assert spark.read.parquet(f"{scratch}/parsed").count() == spark.read.parquet(f"{scratch}/log").count()


def test_rows_of_a_frequent_key_are_numbered_without_gaps(spark):
    rows = [("a" if i % 5 else "b", (i * 37) % 1000) for i in range(1000)]
    out = ordered.numbered(spark.createDataFrame(rows, "name string, t int").repartition(5), "name", ["t"], F.floor(F.col("t") / 90), "place").collect()
    for name in "ab":
        assert [r.place for r in sorted((r for r in out if r.name == name), key=lambda r: r.t)] == list(range(sum(n == name for n, _ in rows)))


def test_drawn_values_follow_stored_quantiles(spark):
    shape = F.when(F.col("id") % 3 == 0, 5.0).otherwise(F.pow(F.col("id") / 10_000, F.lit(4)) * 100)
    real = spark.range(10_000).select(shape.alias("x"))
    points = Empirical(tuple(real.agg(quantiles(F.col("x"))).first()[0]))
    made = spark.range(10_000).select(points.at(Draws(1, FAST).unit("id", "x")).alias("x"), points.column(Draws(1, FAST).gaussian("id", "z")).alias("z"))
    real, made = real.toPandas(), made.toPandas()
    assert _distance(real.x, made.x) < 0.02 and _distance(real.x, made.z) < 0.02
    assert spark.range(1).select(Empirical(()).at(F.lit(0.5)).alias("x")).first().x is None


def test_payloads_are_made_after_the_rows_are_put_in_order(spark, sf001, scratch):
    made = load_test.synthetic_log(intake.events(spark, sf001), scratch, Draws(5, FAST))
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and "StructsToJson" not in plan.split("RepartitionByExpression")[1]
    assert "StructsToJson" in plan or "to_json" in plan
