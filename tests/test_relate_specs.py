"""Relationships hold exactly, infeasible ones are refused, and spec checks name their reasons."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.functions.draws import Draws
from tablesmith.operators import relate
from tablesmith.plans import generation
from tablesmith.specs import Relationship, SpecError, dependency_order, relationship_problems


def test_two_sources_hold_together(spark):
    d = Draws(5)
    df = spark.range(1, 20001).select(
        "id", d.gaussian("id", "a").alias("a"), d.gaussian("id", "b").alias("b"), d.gaussian("id", "y").alias("y")
    ).withColumn("b", F.col("a") * 0.5 + F.col("b"))
    before = df.agg(F.avg("y"), F.stddev("y")).first()
    out = relate.relate(df, "y", [relate.Source(F.col("a"), 0.6, "a"), relate.Source(F.col("b"), 0.4, "b")], "id", d)
    r = out.agg(F.corr("a", "y"), F.corr("b", "y"), F.avg("y"), F.stddev("y")).first()
    assert r[0] == pytest.approx(0.6, abs=1e-6) and r[1] == pytest.approx(0.4, abs=1e-6)
    assert r[2] == pytest.approx(before[0], rel=1e-9, abs=1e-9) and r[3] == pytest.approx(before[1], rel=1e-9)


def test_infeasible_strengths_are_refused(spark):
    d = Draws(5)
    df = spark.range(1, 5001).select("id", d.gaussian("id", "a").alias("a"), d.gaussian("id", "y").alias("y"))
    df = df.withColumn("b", -F.col("a") + 0.01 * F.col("y"))
    with pytest.raises(SpecError):
        relate.relate(df, "y", [relate.Source(F.col("a"), 0.9, "a"), relate.Source(F.col("b"), 0.9, "b")], "id", d)


def test_rows_outside_the_set_keep_their_value(spark):
    df = spark.createDataFrame([(i, float(i % 7), float(i * 3 % 11)) for i in range(1, 200)] + [(500, None, 5.0)],
                               "id long, x double, y double")
    out = {r.id: r.y for r in relate.relate(df, "y", [relate.Source(F.col("x"), 0.5, "x")], "id").collect()}
    assert out[500] == 5.0


def test_relationship_checks():
    cycle = [Relationship("a", "b", 0.5), Relationship("b", "a", 0.5)]
    assert relationship_problems(cycle) == ["cycle"]
    assert relationship_problems([Relationship("a", "b", 1.4)]) == ["bad_strength", "infeasible"]
    assert relationship_problems([Relationship("a", "b", 0.5, "exponential")]) == ["unknown_kind"]
    chain = [Relationship("c", "t", 0.5), Relationship("s", "c", 0.4)]
    assert dependency_order(chain) == ["c", "t"]


def test_spec_validate_reasons(spark, sf001):
    got = {(r.kind, r.name): list(r.reasons) for r in generation.spec_validate(spark, sf001).collect()}
    assert got[("field_spec", "alumni_panel")] == []
    assert got[("field_spec", "bad_weights")] == ["negative_weight"]
    assert got[("field_spec", "empty_labels")] == ["empty_labels"]
    assert got[("field_spec", "id_clash")] == ["reserved_name"]
    assert got[("field_spec", "negative_sd")] == ["bad_deviation"]
    assert got[("field_spec", "repeated_field")] == ["repeated_field"]
    assert got[("field_spec", "reversed_bounds")] == ["bad_bounds"]
    assert got[("field_spec", "unknown_family")] == ["unknown_family"]
    assert got[("field_spec", "zero_weights")] == ["zero_weight_sum"]
    assert got[("relationship_spec", "cycle_demo")] == ["cycle"]
    assert got[("relationship_spec", "too_strong")] == ["bad_strength", "infeasible"]
    assert got[("relationship_spec", "unknown_kind")] == ["unknown_kind"]
    assert got[("relationship_spec", "infeasible")] == ["infeasible"]
    assert got[("run_config", "run-bad1")] == ["invalid_spec"]
    assert got[("run_config", "run-bad2")] == ["bad_partitions", "negative_rows", "unknown_format"]
    assert got[("run_config", "run-a1")] == []


def test_relate_chain_holds(spark, sf001):
    df = generation.relate_chain(spark, sf001)
    base = generation.gen_table(spark, sf001)
    r = df.agg(F.corr("gpa", "salary"), F.corr("graduation_year", "age"), F.avg("age"), F.stddev("age")).first()
    b = base.agg(F.avg("age"), F.stddev("age")).first()
    assert r[0] == pytest.approx(0.55, abs=1e-6) and r[1] == pytest.approx(0.7, abs=1e-6)
    assert r[2] == pytest.approx(b[0], rel=1e-9) and r[3] == pytest.approx(b[1], rel=1e-9)
    assert df.select("gpa").exceptAll(base.select("gpa")).count() == 0
