"""Noisy counts and pseudonyms."""

import re

import numpy as np
from pyspark.sql import functions as F

from tablesmith.plans import graduates, intake, landing, privacy


def test_noise_has_its_scale_and_depends_on_secret_and_data(spark, sf001):
    people = graduates.dedup_latest(spark, sf001)
    got = {tuple(r)[:4]: r.students for r in privacy.metadata_private(spark, sf001, "made-up secret").collect()}
    assert got == {tuple(r)[:4]: r.students for r in privacy.metadata_private(spark, sf001, "made-up secret").collect()}
    rows = people.select(*privacy.RANGES, *privacy.LABELS).toPandas()
    noise = []
    for c, (low, high, width) in privacy.RANGES.items():
        cells = np.clip(np.floor((rows[c].dropna() - low) / width), 0, (high - low) / width - 1)
        for i in range(round((high - low) / width)):
            noise.append(got.pop((c, None, low + i * width, low + (i + 1) * width)) - (cells == i).sum())
    assert abs(np.abs(noise).mean() - 7) <= 5 * 7 / np.sqrt(len(noise)) and np.abs(noise).max() < 175
    for (column, label, _, _), n in got.items():
        assert n >= 100 and abs(n - (rows[column] == label).sum()) < 175
    other = {tuple(r)[:4]: r.students for r in privacy.metadata_private(spark, sf001, "another made-up one").collect()}
    assert all(other[k] != n for k, n in got.items() if k in other)
    assert privacy.fingerprint(people) == privacy.fingerprint(people.repartition(7))
    assert privacy.fingerprint(people) != privacy.fingerprint(people.withColumn("gpa", F.when(F.col("record_id") == people.first().record_id, -1.0).otherwise(F.col("gpa"))))


def test_one_student_changes_one_count_per_column(spark):
    # Without noise, the counts of two tables that differ by one person differ by one in each column.
    rows = [(float(20 + i % 9), "a" if i % 2 else "b") for i in range(400)]
    more = [(None, None), (400.0, "a")]
    tables = [spark.createDataFrame(r, "age double, major string") for r in (rows, rows + more)]
    a, b = ({tuple(r)[:3]: r.students for r in privacy.private_counts(t, {"age": (15, 75, 1)}, ["major"], "s", "s", epsilon=1e12).collect()} for t in tables)
    assert {k: round(b[k] - a[k]) for k in b if round(b[k] - a[k])} == {("age", None, 74.0): 1, ("major", "a", None): 1}


def test_pseudonyms_replace_every_reference_alike(spark, odd):
    copies = privacy.students_pseudonymize(spark, odd, "made-up secret").cache()
    assert copies.where("text RLIKE 'STU-[0-9]' OR student_ref LIKE '%STU%'").isEmpty()
    given = {}
    for r in graduates.graduates(spark, odd).select("record_id", "student_ref", "comment").collect():
        given[r.record_id] = r
    names, digits = {}, re.compile("STU-[0-9]+")
    for r in copies.where("origin = 'graduates'").collect():
        real = given[r.position]
        assert names.setdefault(real.student_ref, r.student_ref) == r.student_ref
        assert (real.comment is None) == (r.text is None)
        if r.text is not None:
            assert len(digits.split(real.comment)) == r.text.count("P-") + 1 - real.comment.count("P-")
    assert len(set(names.values())) == len(names)


def test_jobs_read_the_copies_like_the_originals(spark, odd, monkeypatch):
    folders = []
    monkeypatch.setattr(privacy, "job_dir", lambda spark, job, f=privacy.job_dir: folders.append(f(spark, job)) or folders[-1])
    privacy.students_pseudonymize(spark, odd, "made-up secret")
    for job in (intake.payload_parse, landing.csv_ingest, landing.json_ingest, landing.reject_summary):
        real, copy = (job(spark, folder).drop("student_ref") for folder in (odd, folders[0]))
        assert real.exceptAll(copy).isEmpty() and copy.exceptAll(real).isEmpty(), job.__name__
