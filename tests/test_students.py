"""Histories, master records and standard labels, against SQL and on small records made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesmith.functions.text import normalize_label_text
from tablesmith.operators import detect, labels
from tablesmith.operators.attach import attach
from tablesmith.plans import graduates, students

from .helpers import assert_same

JOBS = [(students.intake_history, students.INTAKE_HISTORY_SQL), (students.master_build, students.STUDENT_MASTER_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=["history", "master"])
def test_jobs_match_sql(spark, data_root, job, sql, tables):
    assert_same(job(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql)


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


def log(spark, rows):
    """Parsed events from (student, hour, arrival hour, op, salary, major)."""
    rows = [(s, at(t), at(a), 0, i, op, True, None, None, pay, None, major, None, None) for i, (s, t, a, op, pay, major) in enumerate(rows)]
    return spark.createDataFrame(
        rows,
        "student_ref string, event_time timestamp, arrival_time timestamp, topic_partition int, offset long, op string, valid boolean, "
        "age double, gpa double, salary double, currency string, major string, university string, graduation_year double",
    )


def test_history_of_one_student(spark):
    events = log(spark, [
        ("a", 1, 1, "delete", None, None), ("a", 2, 2, "upsert", 10.0, "x"), ("a", 3, 3, "upsert", 10.0, "x"), ("a", 4, 4, "upsert", 11.0, None),
        ("a", 5, 9, "upsert", 12.0, None), ("a", 5, 8, "upsert", 13.0, None), ("a", 6, 6, "delete", None, None), ("a", 7, 7, "delete", None, None),
        ("a", 8, 8, "upsert", 12.0, None),
    ])
    got = students.versions(events).orderBy("version").select("version", F.hour("valid_from"), F.hour("valid_to"), "salary", "major")
    assert [tuple(r) for r in got.collect()] == [(1, 2, 4, 10.0, "x"), (2, 4, 5, 11.0, None), (3, 5, 6, 12.0, None), (4, 8, None, 12.0, None)]


def test_master_takes_the_newest_value_since_the_last_delete(spark):
    events = log(spark, [
        ("a", 1, 1, "upsert", 10.0, "old"), ("a", 2, 2, "delete", None, None), ("a", 3, 3, "upsert", 11.0, None), ("a", 4, 4, "upsert", None, ""),
        ("b", 1, 1, "upsert", 10.0, "x"), ("b", 2, 2, "delete", None, None), ("c", 1, 1, "upsert", None, None),
    ])
    rows = students._candidates(events, "intake", 2, "event_time", arrival="arrival_time", first="topic_partition", second="offset")
    got = students.master_records(rows.union(rows)).orderBy("student_ref").select("student_ref", "salary", "major", F.hour("updated_at"), "sources")
    assert [tuple(r) for r in got.collect()] == [("a", 11.0, "", 4, ["intake"]), ("c", None, None, 1, ["intake"])]


def test_labels_get_their_most_frequent_spelling(spark, odd):
    before = {r.record_id: r for r in graduates.graduates(spark, odd).dropDuplicates(["record_id"]).collect()}
    every = graduates.graduates(spark, odd)
    after = graduates.standard_labels(spark, odd)
    assert after.count() == every.count()
    for column in ("major", "university"):
        counts = Counter(r[0] for r in every.select(column).collect() if r[0] is not None)
        best = {}
        for raw in sorted(counts, key=lambda x: (-counts[x], [ord(c) for c in x])):
            best.setdefault(normalize_label_text(raw), raw)
        for r in after.select("record_id", column).collect():
            old = before[r.record_id][column]
            assert r[1] == (None if old is None else best[normalize_label_text(old)])
    again = labels.standardize(after, labels.standard_spellings(after, ["major", "university"]))
    assert again.exceptAll(after).isEmpty()


def test_facts_are_attached_alike_by_broadcast_and_salt(spark):
    rows = spark.range(500).select("id", F.when(F.col("id") % 7 > 0, F.concat(F.lit("k"), F.least(F.col("id") % 5, F.lit(1)))).alias("key"))
    facts = spark.createDataFrame([("k1", 1), (None, 2)], "key string, fact int")
    sent, salted = attach(rows, facts, "key"), attach(rows, facts, "key", sent_bytes=0)
    assert sorted(sent.collect(), key=str) == sorted(salted.collect(), key=str)
    assert {(r.key, r.fact) for r in sent.collect()} == {("k1", 1), ("k0", None), (None, 2)}


def test_scores_do_not_shuffle_rows_by_group(spark, sf001):
    scored = detect.robust_scores(graduates.graduates(spark, sf001), "salary", "university")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
