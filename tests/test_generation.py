"""Generated columns follow their laws, and the keyed draws make them reproducible
under any partitioning, row count and set of fields."""

import glob
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.functions.draws import Draws
from tablesmith.operators import generate as gen
from tablesmith.operators import profile
from tablesmith.plans import generation
from tablesmith.specs import Categorical, FieldSpec, LogNormal, Normal, SpecCatalog, SpecError, TableSpec, Uniform

from .helpers import duck

N = 100_000


def ks_distance(sample: np.ndarray, cdf) -> float:
    x = np.sort(sample)
    n = len(x)
    f = cdf(x)
    hi = np.arange(1, n + 1) / n - f
    lo = f - np.arange(0, n) / n
    return float(max(hi.max(), lo.max()))


def normal_cdf(x):
    return 0.5 * (1.0 + np.vectorize(math.erf)(x / math.sqrt(2.0)))


def values_by_field(df):
    pdf = df.toPandas()
    return {(s, f): g["value"].to_numpy() for (s, f), g in pdf.groupby(["spec_name", "field"])}


def test_uniform_columns(spark, sf001):
    catalog = SpecCatalog.load(spark, sf001)
    specs = {(s, r["field"]): r for s, r in catalog.valid_fields("uniform")}
    got = values_by_field(generation.gen_uniform(spark, sf001))
    assert set(got) == set(specs)
    for key, v in got.items():
        lo, hi = specs[key]["p1"], specs[key]["p2"]
        assert len(v) == N and v.min() >= lo and v.max() < hi
        se = (hi - lo) / math.sqrt(12 * N)
        assert abs(v.mean() - (lo + hi) / 2) < 5 * se
        assert abs(v.var(ddof=1) / ((hi - lo) ** 2 / 12) - 1) < 0.10
        assert ks_distance(v, lambda x: (x - lo) / (hi - lo)) <= 1.63 / math.sqrt(N)


@pytest.mark.parametrize("family", ["normal", "lognormal"])
def test_gaussian_columns(spark, sf001, family):
    catalog = SpecCatalog.load(spark, sf001)
    specs = {(s, r["field"]): r for s, r in catalog.valid_fields(family)}
    job = generation.gen_normal if family == "normal" else generation.gen_lognormal
    got = values_by_field(job(spark, sf001))
    assert set(got) == set(specs)
    for key, v in got.items():
        mu, sd = specs[key]["p1"], specs[key]["p2"]
        if family == "lognormal":
            assert v.min() > 0
            v = np.log(v)
        assert abs(v.mean() - mu) < 5 * sd / math.sqrt(N)
        assert abs(v.std(ddof=1) / sd - 1) < 0.02
        assert ks_distance(v, lambda x: normal_cdf((x - mu) / sd)) <= 1.63 / math.sqrt(N)


def test_categorical_columns(spark, sf001):
    catalog = SpecCatalog.load(spark, sf001)
    specs = {(s, r["field"]): r for s, r in catalog.valid_fields("categorical")}
    assert ("wide_labels", "home_town") in specs and ("bad_weights", "grade") not in specs
    counts = generation.gen_categorical(spark, sf001).groupBy("spec_name", "field", "value").count().collect()
    by_key = {}
    for r in counts:
        by_key.setdefault((r.spec_name, r.field), {})[r.value] = r["count"]
    for key, row in specs.items():
        weights = {lw["label"]: lw["weight"] for lw in row["labels"]}
        total = sum(weights.values())
        seen = by_key[key]
        assert sum(seen.values()) == N
        for label, c in seen.items():
            assert weights.get(label, 0) > 0, (key, label)
        for label, w in weights.items():
            p = w / total
            se = math.sqrt(p * (1 - p) / N)
            assert abs(seen.get(label, 0) / N - p) <= 5 * se + 1e-12, (key, label)


def test_typed_categorical(spark, sf001):
    df = generation.gen_categorical_typed(spark, sf001)
    assert dict(df.dtypes) == {"id": "bigint", "cohort": "bigint"}
    shares = {r.cohort: r["count"] / N for r in df.groupBy("cohort").count().collect()}
    assert 2022 not in shares
    for label, p in {2019: 0.25, 2020: 0.25, 2021: 0.5}.items():
        assert abs(shares[label] - p) <= 5 * math.sqrt(p * (1 - p) / N)


def test_table_columns_and_independence(spark, sf001):
    df = generation.gen_table(spark, sf001)
    assert df.columns == ["id", "age", "gpa", "salary", "major", "university", "graduation_year"]
    n = df.count()
    assert n == 250_000 and df.select(F.countDistinct("id")).first()[0] == n
    numeric = ["age", "gpa", "salary", "graduation_year"]
    aggs = [F.corr(a, b).alias(f"{a}|{b}") for i, a in enumerate(numeric) for b in numeric[i + 1:]]
    aggs += [F.corr(F.when(F.col("major") == "Chemistry", 1.0).otherwise(0.0), c).alias(f"chem|{c}") for c in numeric]
    row = df.agg(*aggs).first().asDict()
    for k, v in row.items():
        assert abs(v) < 5 / math.sqrt(n), k


def test_invalid_specs_are_rejected(spark, sf001):
    catalog = SpecCatalog.load(spark, sf001)
    for name, reason in [("id_clash", "reserved_name"), ("repeated_field", "repeated_field"),
                         ("bad_weights", "negative_weight"), ("zero_weights", "zero_weight_sum")]:
        with pytest.raises(SpecError) as err:
            catalog.table_spec(name)
        assert reason in err.value.reasons


SPEC = TableSpec("t", (FieldSpec("a", Uniform(0, 1)), FieldSpec("b", Normal(0, 1)),
                       FieldSpec("c", Categorical((("x", 1.0), ("y", 3.0))))))


def test_same_rows_under_any_partitioning(spark):
    a = gen.generate(spark, SPEC, 5000, Draws(7), partitions=3)
    b = gen.generate(spark, SPEC, 5000, Draws(7), partitions=11).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_growing_rows_and_fields_keep_earlier_values(spark):
    small = gen.generate(spark, SPEC, 1000, Draws(7))
    big = gen.generate(spark, SPEC, 3000, Draws(7)).where("id <= 1000")
    assert small.exceptAll(big).count() == 0
    wider = TableSpec("t", SPEC.fields + (FieldSpec("d", LogNormal(0, 1)),))
    more = gen.generate(spark, wider, 1000, Draws(7)).drop("d")
    assert small.exceptAll(more).count() == 0


def test_distinct_seeds_are_unrelated(spark):
    n = 20_000
    a = gen.generate(spark, SPEC, n, Draws(7)).select("id", F.col("a").alias("a7"), F.col("b").alias("b7"))
    b = gen.generate(spark, SPEC, n, Draws(8)).select("id", F.col("a").alias("a8"), F.col("b").alias("b8"))
    j = a.join(b, "id")
    r = j.agg(F.corr("a7", "a8"), F.corr("b7", "b8"), F.count_if(F.col("a7") == F.col("a8"))).first()
    assert abs(r[0]) < 5 / math.sqrt(n) and abs(r[1]) < 5 / math.sqrt(n) and r[2] <= 0.001 * n


def test_draw_is_the_same_outside_spark(spark, sf001):
    spark_vals = [r.u for r in spark.range(1, 6).select(Draws(42).unit("id", "x:u").alias("u")).orderBy("id").collect()]
    sql = """SELECT ((('0x' || substr(md5('42|x:u|' || i::varchar), 1, 13))::bigint)::double + 0.5::double)
                    / 4503599627370496::double FROM range(1, 6) t(i) ORDER BY i"""
    duck_vals = [r[0] for r in duck(sf001).execute(sql).fetchall()]
    assert spark_vals == duck_vals
    assert all(0 < u < 1 for u in spark_vals)


def test_no_python_in_generation_plans(spark):
    plan = gen.generate(spark, SPEC, 10, Draws(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_alias_table_probabilities():
    weights = [5.0, 3.0, 2.0, 2.0, 0.5]
    prob, alias = gen.alias_table(weights)
    k = len(weights)
    mass = [0.0] * k
    for i in range(k):
        mass[i] += prob[i] / k
        mass[alias[i]] += (1 - prob[i]) / k
    total = sum(weights)
    assert mass == pytest.approx([w / total for w in weights])


def test_demo_chain_bands_hits_and_profile(spark, sf001):
    from tablesmith.session import shared_dir
    from tablesmith.specs import SpecCatalog

    catalog = SpecCatalog.load(spark, sf001)
    run = catalog.runs[generation.DEMO_RUN]
    spec = catalog.table_spec(run.spec_name)
    out = generation.pipeline_graduates(spark, sf001)
    n = run.num_records
    assert out.columns == ["id", *spec.field_names]
    assert out.count() == n and out.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first() == (1, n, n)
    trends = {t.field: t for t in spec.trends}
    frac = run.anomaly_fraction
    for field, share in generation.DEMO_NOISE_SHARE.items():
        t = trends[field]
        half = run.noise_level * share / 2
        base = F.lit(t.base_value) + F.lit(t.yearly_increase) * (F.lit(t.anchor_year) - F.col(t.time_field))
        lo, hi = F.least(base * (1 - half), base * (1 + half)), F.greatest(base * (1 - half), base * (1 + half))
        x = F.col(field)
        eps = 1e-9

        def within(a, b, v=x):
            return (v >= a - eps * F.abs(a)) & (v <= b + eps * F.abs(b))

        if generation.DEMO_ANOMALY_RULES[field] == "spike_dip":
            hit = within(lo * 3, hi * 3) | within(lo * 0.3, hi * 0.3)
        else:
            hit = within(lo * 0.7, hi * 0.7) | within(lo * 1.5, hi * 1.5)
        known = out.where(F.col(t.time_field).isNotNull())
        rows = known.count()
        bad = known.where(~within(lo, hi) & ~hit).count()
        assert bad == 0, field
        hits = known.where(~within(lo, hi)).count()
        se = math.sqrt(rows * frac * (1 - frac))
        assert abs(hits - rows * frac) <= 5 * se, (field, hits)
    prof_dirs = glob.glob(f"{shared_dir(spark)}/tablesmith/pipeline_graduates/*/profile")
    assert prof_dirs
    written = {r.field: r for r in profile.profile(out, ["salary", "gpa"]).collect()}
    stored = {r.field: r for r in spark.read.parquet(*prof_dirs).collect()}
    for f in ("salary", "gpa"):
        assert stored[f]["count"] == written[f]["count"]
        assert stored[f]["mean"] == pytest.approx(written[f]["mean"], rel=1e-12)
    again = generation.pipeline_graduates(spark, sf001)
    if run.base_seed is not None:
        assert again.exceptAll(out).count() == 0
