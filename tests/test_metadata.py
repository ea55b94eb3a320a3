"""Fitted metadata describes the real table, and synthetic tables follow it."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.operators import metadata
from tablesmith.plans import synthetic


def test_fit_weights_and_moments(spark, sf001):
    meta = synthetic.metadata_fit(spark, sf001)
    sums = {r.column: r.s for r in meta.where("kind = 'categorical'").groupBy("column").agg(F.sum("weight").alias("s")).collect()}
    assert set(sums) == {"major", "university", "source_system"}
    assert all(abs(s - 1.0) < 1e-9 for s in sums.values())
    g = spark.read.parquet(f"{sf001}/graduates.parquet")
    age = meta.where("column = 'age'").first()
    real = g.agg(F.count("age"), F.avg("age"), F.stddev("age")).first()
    assert (age["count"], age["mean"], age["stddev"]) == (real[0], pytest.approx(real[1]), pytest.approx(real[2]))


def test_generated_labels_come_from_the_fit(spark, sf001):
    syn = synthetic.metadata_generate(spark, sf001)
    g = spark.read.parquet(f"{sf001}/graduates.parquet")
    assert syn.count() == 10_000 and syn.where(F.col("university").isNull()).count() == 0
    assert syn.select("university").join(g.select("university"), "university", "left_anti").count() == 0
    rows = syn.count()
    shares = {r.university: r["count"] / rows for r in syn.groupBy("university").count().collect()}
    real_n = g.where(F.col("university").isNotNull()).count()
    top = g.groupBy("university").count().orderBy(F.desc("count")).first()
    p = top["count"] / real_n
    assert abs(shares[top.university] - p) <= 5 * math.sqrt(p * (1 - p) / rows)


def test_correlated_generation_keeps_correlations(spark, sf001):
    syn = synthetic.metadata_generate_correlated(spark, sf001)
    g = spark.read.parquet(f"{sf001}/graduates.parquet")
    target = metadata.complete_correlations(g, synthetic.NUMERIC)
    got = metadata.complete_correlations(syn, synthetic.NUMERIC)
    assert np.abs(got - target).max() <= 0.05


def test_latent_correlation_for_skewed_marginals():
    a = metadata.Marginal("lognormal", 0.0, 0.8)
    b = metadata.Marginal("uniform", 0.0, 1.0)
    rho, reached = metadata.latent_correlation(a, b, 0.5)
    assert reached == pytest.approx(0.5, abs=1e-6) and rho > 0.5
    _, best = metadata.latent_correlation(a, b, 0.99)
    assert best < 0.99


def test_calibrated_generation(spark, sf001):
    syn = synthetic.metadata_generate_calibrated(spark, sf001)
    g = spark.read.parquet(f"{sf001}/graduates.parquet")
    target = metadata.complete_correlations(g, synthetic.NUMERIC)
    got = metadata.complete_correlations(syn, synthetic.NUMERIC)
    assert np.abs(got - target).max() <= 0.03
    assert syn.columns == ["id", *synthetic.OUTPUT_ORDER]


@pytest.mark.parametrize(
    "weights",
    [
        [("only", 5.0)],
        [("a", 1.0), ("b", 0.0), ("c", 3.0)],
        [(f"label{i:04d}", float(1 + i % 7)) for i in range(500)],
        [("tiny", 1e-12), ("huge", 1e12), ("mid", 0.5)],
    ],
)
def test_label_intervals_tile_the_unit_interval(spark, weights):
    labels = spark.createDataFrame(weights, "label string, weight double")
    got = metadata.label_intervals(labels.where("weight > 0"), groups=8).collect()
    positive = {k: w for k, w in weights if w > 0}
    assert sorted(r.label for r in got) == sorted(positive)
    spans = sorted((r.lo, r.hi) for r in got)
    assert spans[0][0] == 0.0 and spans[-1][1] == 1.0
    assert all(prev[1] == nxt[0] for prev, nxt in zip(spans, spans[1:]))
    total = sum(positive.values())
    for r in got:
        assert r.hi - r.lo == pytest.approx(positive[r.label] / total, abs=1e-12)


def test_sampled_labels_keep_every_row(spark):
    labels = spark.createDataFrame([(f"l{i}", float(i + 1)) for i in range(300)], "label string, weight double")
    rows = spark.range(1, 20_001)
    out = metadata.sample_labels(rows, F.rand(3), labels, "label")
    assert out.count() == 20_000 and out.select("id").distinct().count() == 20_000
    assert out.where(F.col("label").isNull()).count() == 0


def test_label_grid_grows_with_the_labels(spark):
    assert metadata.grid_buckets(0) == metadata.LABEL_BUCKETS
    assert metadata.grid_buckets(3) == metadata.LABEL_BUCKETS
    assert metadata.grid_buckets(5000) >= 10_000
    labels = spark.createDataFrame([(f"k{i:05d}", 1.0) for i in range(5000)], "label string, weight double")
    out = metadata.sample_labels(spark.range(1, 30_001), F.rand(11), labels, "label")
    assert out.count() == 30_000 and out.select("id").distinct().count() == 30_000
