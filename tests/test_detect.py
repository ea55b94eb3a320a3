"""Robust scores and the detection report agree with a direct computation in Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.operators import detect


def lower_median(values):
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1]


def brute_scores(rows):
    """rows: (id, group, value) -> {id: score or None}."""
    groups = {}
    for i, g, v in rows:
        groups.setdefault(g, []).append((i, v))
    out = {}
    for g, members in groups.items():
        ys = [math.log(v) for _, v in members if v is not None and v > 0]
        med = lower_median(ys) if ys else None
        mad = lower_median([abs(y - med) for y in ys]) if ys else None
        for i, v in members:
            if v is None or v <= 0 or not mad:
                out[i] = None
            else:
                out[i] = 0.6745 * (math.log(v) - med) / mad
    return out


def made_up_rows():
    # Made-up salaries: a spread group, an even-sized group, a constant group,
    # a null group, and zero, negative and null values.
    rng = np.random.default_rng(5)
    rows = []
    i = 0
    for g, n in (("north", 41), ("south", 40), (None, 9)):
        for v in np.exp(rng.normal(10.5, 0.4, n)):
            rows.append((i, g, float(v)))
            i += 1
    rows += [(i + k, "flat", 50000.0) for k in range(7)]
    i += 7
    rows += [(i, "north", 0.0), (i + 1, "south", -10.0), (i + 2, "south", None), (i + 3, None, 1e7)]
    return rows


def test_scores_match_direct_computation(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "id long, grp string, value double")
    got = {r.id: r.score for r in detect.robust_scores(df, "value", "grp").collect()}
    want = brute_scores(rows)
    assert set(got) == set(want)
    for k, w in want.items():
        assert (got[k] is None and w is None) or got[k] == pytest.approx(w, rel=1e-12), k


def test_report_matches_direct_counts(spark):
    rows = made_up_rows()
    scores = brute_scores(rows)
    rng = np.random.default_rng(9)
    marked = [(i, g, v, bool(rng.random() < 0.2), bool(rng.random() < 0.5)) for i, g, v in rows]
    df = spark.createDataFrame(marked, "id long, grp string, value double, hit boolean, up boolean")
    scored = detect.robust_scores(df, "value", "grp")
    report = {r.kind: r for r in detect.detection_report(scored, F.col("hit"), F.col("up"), F.col("score"), 1.5).collect()}
    t = 1.5
    for kind, truth, flag in (
        ("all", lambda m: m[3], lambda s: s is not None and abs(s) > t),
        ("spike", lambda m: m[3] and m[4], lambda s: s is not None and s > t),
        ("dip", lambda m: m[3] and not m[4], lambda s: s is not None and s < -t),
    ):
        hits = sum(1 for m in marked if truth(m))
        flagged = sum(1 for m in marked if flag(scores[m[0]]))
        true = sum(1 for m in marked if truth(m) and flag(scores[m[0]]))
        r = report[kind]
        assert (r.rows, r.hits, r.flagged, r.true_flags) == (len(rows), hits, flagged, true), kind
        assert r.scored == sum(1 for s in scores.values() if s is not None)
        assert r.precision == (pytest.approx(true / flagged) if flagged else None)
        assert r.recall == (pytest.approx(true / hits) if hits else None)


def test_job_hits_agree_with_the_audit(spark, sf001):
    from tablesmith.plans import graduates as jobs

    report = {r.kind: r for r in jobs.anomaly_detectability(spark, sf001).collect()}
    audit = jobs.perturbation_audit(spark, sf001).first()
    assert report["all"].hits == audit.changed
    assert report["spike"].hits == audit.up and report["dip"].hits == audit.down
    assert report["all"].rows == audit.rows
