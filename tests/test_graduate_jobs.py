"""Jobs over graduates whose results are stated by their properties: relationships, sinks, labels, quantiles and synthetic tables."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablesmith.functions.text import normalize_label_text
from tablesmith.operators import metadata
from tablesmith.plans import generation, graduates, synthetic


@pytest.fixture(scope="module")
def real(spark, sf001):
    return graduates.graduates(spark, sf001).toPandas()


@pytest.mark.parametrize("job,source,strength", [
    (graduates.relate_linear, lambda g: g.gpa, 0.55),
    (graduates.relate_quadratic, lambda g: g.gpa**2, 0.55),
    (graduates.relate_logarithmic, lambda g: np.log(g.age.where(g.age > 0)), 0.3),
], ids=["linear", "quadratic", "logarithmic"])
def test_salary_gets_the_requested_correlation(spark, sf001, real, job, source, strength):
    out = real.set_index("record_id").assign(new=job(spark, sf001).toPandas().set_index("record_id").salary)
    x = source(out)
    among = x.notna() & out.salary.notna()
    assert abs(x[among].corr(out.new[among]) - strength) < 1e-6
    assert math.isclose(out.new[among].mean(), out.salary[among].mean(), rel_tol=1e-9)
    assert math.isclose(out.new[among].std(), out.salary[among].std(), rel_tol=1e-9)
    assert out.new[~among].equals(out.salary[~among].rename("new"))


def test_both_sources_hold_at_once(spark, sf001, real):
    scores = {r.label: r.score for r in spark.read.parquet(f"{sf001}/label_scores.parquet").where("spec_name = 'alumni_panel' AND field = 'university'").collect()}
    out = real.set_index("record_id").assign(new=graduates.relate_multi_source(spark, sf001).toPandas().set_index("record_id").salary)
    score = out.university.map(scores).astype(float)
    among = score.notna() & out.gpa.notna() & out.salary.notna()
    assert abs(out.gpa[among].corr(out.new[among]) - 0.55) < 1e-6 and abs(score[among].corr(out.new[among]) - 0.3) < 1e-6


def test_universities_are_dealt_out_by_gpa(spark, sf001, real):
    scores = {r.label: r.score for r in spark.read.parquet(f"{sf001}/label_scores.parquet").where("spec_name = 'alumni_panel' AND field = 'university'").collect()}
    out = real.set_index("record_id").assign(new=graduates.relate_categorical_target(spark, sf001).toPandas().set_index("record_id").university)
    among = out.gpa.notna() & out.university.isin(list(scores))
    assert Counter(out.new[among]) == Counter(out.university[among])
    assert abs(out.gpa[among].rank().corr(out.new[among].map(scores).rank()) - 0.4) <= 0.01
    assert (out.new[~among].fillna("-") == out.university[~among].fillna("-")).all()


@pytest.mark.parametrize("sink", [graduates.sink_parquet, graduates.sink_csv])
def test_sinks_return_every_row(spark, sf001, sink):
    out, rows = sink(spark, sf001), graduates.graduates(spark, sf001)
    assert out.exceptAll(rows).isEmpty() and rows.exceptAll(out).isEmpty()


def test_label_variants_count_every_spelling(spark, sf001, real):
    out = graduates.label_variants(spark, sf001).collect()
    for column in ("major", "university"):
        counts = Counter(real[column].dropna())
        forms = Counter(map(normalize_label_text, counts))
        assert {(r.raw, r.normalized, r.rows, r.variants) for r in out if r.column == column} == {
            (raw, normalize_label_text(raw), n, forms[normalize_label_text(raw)]) for raw, n in counts.items()
        }


def test_quantiles_are_values_near_their_rank(spark, sf001, real):
    for r in graduates.profile_quantiles(spark, sf001).collect():
        values = np.sort(real[r.field].dropna())
        low, high = np.searchsorted(values, r.value, "left"), np.searchsorted(values, r.value, "right")
        assert low < high and low - 0.001 * len(values) <= r.p * len(values) <= high + 0.001 * len(values)


def test_seeded_run_repeats(spark, sf001):
    first, again = generation.gen_seeded(spark, sf001), generation.gen_seeded(spark, sf001).repartition(3)
    assert first.exceptAll(again).isEmpty() and first.count() == again.count() == 250_000


def test_fidelity_of_a_correlated_copy(spark, sf001, real):
    rows = {(r.kind, r.column_a, r.column_b): r for r in synthetic.fidelity_report(spark, sf001).collect()}
    assert math.isclose(rows["mean", "gpa", None].real_value, real.gpa.mean(), rel_tol=1e-9)
    assert all(abs(r.difference) < 0.1 for r in rows.values() if r.kind in ("corr", "tvd"))
    assert {k[0] for k in rows} == {"mean", "stddev", "corr", "tvd"}


@pytest.mark.parametrize("preserve", [True, False])
def test_every_table_keeps_its_columns(spark, sf001, scratch, preserve):
    report = synthetic.metadata_generate_multi_table(spark, sf001, preserve_correlations=preserve, out_root=scratch)
    assert {r[0] for r in report.select("table").distinct().collect()} == {t.name for t in synthetic.REAL_TABLES}
    for t in synthetic.REAL_TABLES:
        made, real = spark.read.parquet(f"{scratch}/{t.name}/synthetic"), spark.read.parquet(f"{sf001}/{t.name}.parquet")
        assert [(f.name, f.dataType) for f in made.schema] == [(f.name, f.dataType) for f in real.schema]
        assert made.dropna().count() == made.select(t.key).distinct().count() == 10_000
    r = report.where("column_a = 'age' AND column_b = 'graduation_year'").first()
    assert abs(r.synthetic_value - (r.real_value if preserve else 0)) < 0.05


def test_linked_orders_follow_the_real_counts(spark, sf001):
    out = synthetic.metadata_generate_linked(spark, sf001).toPandas()
    orders = spark.read.parquet(f"{sf001}/orders.parquet").groupBy(F.col("o_custkey").alias("c_custkey")).count()
    real = spark.read.parquet(f"{sf001}/customer.parquet").join(orders, "c_custkey", "left").fillna(0, ["count"]).toPandas()
    made = out.groupby("customer_id").agg(n=("order_id", "count"), acctbal=("acctbal", "first"))
    assert len(made) == 10_000 and out.order_id.dropna().is_unique
    error = 5 * real["count"].std() / 100
    assert abs(made.n.mean() - real["count"].mean()) <= error
    assert abs(made.n.corr(made.acctbal) - real["count"].corr(real.c_acctbal)) <= 0.05
    assert out.dropna().shape[0] == made.n.sum()


def test_counts_tied_to_a_balance_keep_their_correlation():
    rng = np.random.default_rng(5)
    z = rng.normal(size=200_000)
    n = np.digitize(0.6 * z + 0.8 * rng.normal(size=len(z)), [-0.5, 0.3, 1.2])
    share = np.bincount(n) / len(n)
    means = np.array([z[n == k].mean() for k in range(4)])
    assert abs(metadata.step_correlation(np.arange(4), np.cumsum(share), means, np.bincount(n), z.mean(), z.std()) - 0.6) < 0.01


def test_targets_that_cannot_hold_together_are_reported():
    skewed = [metadata.Marginal("lognormal", 0.0, 0.8)] * 3
    target = np.array([[1, 0.8, 0.8], [0.8, 1, -0.1], [0.8, -0.1, 1.0]])
    latent, missed = synthetic.calibrate(skewed, target)
    assert np.linalg.eigvalsh(latent).min() > 0 and missed
    for m in missed:
        i, j = m["pair"]
        assert abs(metadata.output_correlation(skewed[i], skewed[j], latent[i, j]) - m["reachable"]) < 1e-9
