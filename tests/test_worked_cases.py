"""Hand-computed cases of the trend, noise, anomaly and profile formulas,
including nulls, zeros and boundaries."""

import pytest
from pyspark.sql import functions as F

from tablesmith.operators import anomalies, noise, profile, trend


def close(a, b, tol=1e-4):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol)


def test_trends(spark):
    df = spark.createDataFrame(
        [(1, 2023.0, 100.0), (2, 2020.5, 100.0), (3, 2020.0, 100.0), (4, 2015.5, 100.0),
         (5, 2025.0, 100.0), (6, 2018.0, None), (7, None, 100.0)],
        "id long, graduation_year double, x double",
    )
    t1 = {r.id: r.x for r in trend.linear_trend(df, "x", 50000, 1500).collect()}
    t2 = {r.id: r.x for r in trend.seasonality(df, "x", 0.05).collect()}
    t3 = {r.id: r.v for r in df.select("id", trend.trend_curve("graduation_year", 50000, 1500, 2023, 0.05).alias("v")).collect()}
    expected = {
        1: (50000, 100, 50000), 2: (53750, 105, 56437.5), 3: (54500, 104.7553, 57091.6290),
        4: (61250, 95, 58187.5), 5: (47000, 95.2447, 44765.0172), 6: (57500, None, 57500),
        7: (100, None, None),
    }
    for k, (e1, e2, e3) in expected.items():
        assert close(t1[k], e1) and close(t2[k], e2) and close(t3[k], e3), (k, t1[k], t2[k], t3[k])


def test_noise_with_a_fixed_draw(spark):
    df = spark.createDataFrame(
        [(1, 10.0, 100.0), (2, 20.0, -100.0), (3, 30.0, 0.0), (4, None, 100.0), (5, 20.0, None)],
        "id long, source double, target double",
    )
    u = F.lit(0.75)
    n1 = {r.id: r.v for r in df.select("id", noise.jitter_column(F.col("target"), 0.1, u).alias("v")).collect()}
    mean = 20.0
    n2 = {r.id: r.v for r in df.select(
        "id", (F.col("target") + (F.col("source") - mean) * 0.1 * (u - 0.5)).alias("v")).collect()}
    for k, (e1, e2) in {1: (102.5, 99.75), 2: (-102.5, -100), 3: (0, 0.25), 4: (102.5, None), 5: (None, None)}.items():
        assert close(n1[k], e1) and close(n2[k], e2), (k, n1[k], n2[k])


def test_source_scaled_noise_uses_the_mean_of_all_sources(spark):
    from tablesmith.functions.draws import Draws

    df = spark.createDataFrame([(1, 10.0, 100.0), (2, 30.0, 100.0), (3, None, 100.0)], "id long, s double, t double")
    out = {r.id: r.t for r in noise.source_scaled_noise(df, "s", "t", 0.1, "id", Draws(1)).collect()}
    assert out[3] is None
    assert abs(out[1] - 100.0) <= 0.5 + 1e-9 and abs(out[2] - 100.0) <= 0.5 + 1e-9


@pytest.mark.parametrize("rule,cases", [
    ("spike_dip", {3.5: (10.5, 1.05), 4.0: (12.0, 1.2), -2.0: (-6.0, -0.6), 0.0: (0.0, 0.0)}),
    ("threshold", {3.5: (5.25, 5.25), 4.0: (2.8, 2.8), -2.0: (-3.0, -3.0), 0.0: (0.0, 0.0)}),
    ("default", {3.5: (7.0, 1.75), 4.0: (8.0, 2.0), -2.0: (-4.0, -1.0), 0.0: (0.0, 0.0)}),
])
def test_anomaly_rules_at_full_fraction(spark, rule, cases):
    df = spark.createDataFrame([(float(x),) for x in cases] + [(None,)], "x double")
    for side in (0.25, 0.75):
        out = df.select("x", anomalies.anomaly_column(F.col("x"), 1.0, rule, F.lit(0.5), F.lit(side)).alias("y"))
        got = {r.x: r.y for r in out.collect()}
        assert got[None] is None
        for x, (up, down) in cases.items():
            assert close(got[x], up if side < 0.5 else down), (rule, x, side, got[x])


def test_anomaly_fraction_zero_changes_nothing(spark):
    from tablesmith.functions.draws import Draws

    df = spark.range(1, 2001).select("id", (F.col("id") * 1.5).alias("x"))
    out = anomalies.inject(df, "x", 0.0, "default", "id", Draws(3))
    assert out.where(F.col("x") != F.col("id") * 1.5).count() == 0


def test_profile_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (None,)], "x double")
    r = profile.profile(df, ["x"], exact=True).collect()[0]
    assert (r["count"], r["mean"], r["min"], r["max"], r["distinct"]) == (4, 2.0, 1.0, 3.0, 3)
    assert close(r["stddev"], 0.816497)
    one = profile.profile(spark.createDataFrame([(0.0,)], "x double"), ["x"]).collect()[0]
    assert (one["count"], one["mean"], one["stddev"], one["distinct"]) == (1, 0.0, None, 1)
    empty = profile.profile(spark.createDataFrame([], "x double"), ["x"], exact=True).collect()[0]
    assert (empty["count"], empty["mean"], empty["stddev"], empty["min"], empty["distinct"]) == (0, None, None, None, 0)


def test_approximate_distinct_is_close(spark, sf001):
    from tablesmith.plans import graduates

    approx = {r.field: r.distinct for r in graduates.profile_numeric(spark, sf001).collect()}
    g = graduates.graduates(spark, sf001)
    for f, d in approx.items():
        exact = g.select(f).where(F.col(f).isNotNull()).distinct().count()
        assert abs(d - exact) <= 0.15 * exact
