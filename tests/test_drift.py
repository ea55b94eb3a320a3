"""The drift report agrees with profiles of the table before and after perturbation."""

import pytest
from pyspark.sql import functions as F

from tablesmith.operators import profile
from tablesmith.plans import graduates as jobs

FIELDS = ["age", "gpa", "salary", "graduation_year"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drift_matches_separate_profiles(spark, request, which):
    tables = request.getfixturevalue(which)
    drift = {r.field: r for r in jobs.perturbation_drift(spark, tables).collect()}
    assert sorted(drift) == sorted(FIELDS)
    before = spark.read.parquet(f"{tables}/graduates.parquet")
    after = jobs.perturb_real(spark, tables)
    pb = {r.field: r for r in profile.profile(before, FIELDS).collect()}
    pa = {r.field: r for r in profile.profile(after, FIELDS).collect()}
    rows = before.count()
    joined = before.alias("b").join(after.alias("a"), "record_id")
    for f in FIELDS:
        d = drift[f]
        assert d.rows == rows
        assert (d.count_before, d.count_after) == (pb[f]["count"], pa[f]["count"])
        for side, p in (("before", pb[f]), ("after", pa[f])):
            for stat in ("mean", "stddev", "min", "max"):
                want = p[stat]
                got = d[f"{stat}_{side}"]
                assert (got is None and want is None) or got == pytest.approx(want, rel=1e-9, abs=1e-9), (f, stat, side)
        changed = joined.where(~F.col(f"b.{f}").eqNullSafe(F.col(f"a.{f}"))).count()
        assert d.changed == changed
        if d.mean_before is not None and d.mean_after is not None:
            assert d.mean_shift == pytest.approx(d.mean_after - d.mean_before)
