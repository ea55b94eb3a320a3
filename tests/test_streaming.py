"""Streams give the batch result whatever the micro-batching, and a stopped and
restarted query neither loses nor repeats input. Inputs are small files made up
for the test and appended between runs."""

import datetime as dt

from pyspark.sql import functions as F

from tablesmith.functions.draws import Draws
from tablesmith.plans import intake as intake_jobs
from tablesmith.sources import landing
from tablesmith.streaming import jobs
from tablesmith.streaming.perturb import perturb_values

EVENTS = "event_id long, ts timestamp_ntz, value double"
INTAKE = ("message_id long, topic_partition int, offset long, event_time timestamp, arrival_time timestamp, "
          "student_ref string, op string, schema_version int, payload string")


def append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def read_stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_perturbation_stream_equals_batch_across_restarts(spark, scratch):
    base = dt.datetime(2024, 1, 1)
    rows = [(i % 300, base + dt.timedelta(minutes=i), float(i % 50) if i % 13 else None) for i in range(900)]
    src = f"{scratch}/events"
    append(spark, rows[:300], EVENTS, src)
    append(spark, rows[300:600], EVENTS, src)
    jobs.perturb_events(spark, read_stream(spark, EVENTS, src), f"{scratch}/job", Draws(42))
    append(spark, rows[600:], EVENTS, src)
    out = jobs.perturb_events(spark, read_stream(spark, EVENTS, src), f"{scratch}/job", Draws(42))
    batch = perturb_values(spark.createDataFrame(rows, EVENTS), "value", "event_id", Draws(42), 0.1, 0.01)
    assert out.count() == 900
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def intake_rows():
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(60):
        arrival = t0 + dt.timedelta(minutes=10 * i)
        payload = '{"age": %d, "salary": %d}' % (20 + i % 5, 1000 * (i % 7))
        op = "delete" if i % 11 == 0 else "upsert"
        rows.append((i, i % 3, i, arrival - dt.timedelta(seconds=5), arrival, f"S-{i % 9}", op, 1, payload))
        if i % 4 == 0:
            rows.append((i, (i + 1) % 3, 1000 + i, arrival - dt.timedelta(seconds=5),
                         arrival + dt.timedelta(seconds=30), f"S-{i % 9}", op, 1, payload))
    rows.sort(key=lambda r: (r[4], r[1], r[2]))
    return rows


def test_retries_dropped_once_across_restarts(spark, scratch):
    rows = intake_rows()
    src = f"{scratch}/intake"
    third = len(rows) // 3
    append(spark, rows[:third], INTAKE, src)
    jobs.dedup_messages(spark, read_stream(spark, INTAKE, src), f"{scratch}/job")
    append(spark, rows[third:2 * third], INTAKE, src)
    append(spark, rows[2 * third:], INTAKE, src)
    out = jobs.dedup_messages(spark, read_stream(spark, INTAKE, src), f"{scratch}/job")
    got = {r.message_id: (r.topic_partition, r.offset) for r in out.collect()}
    assert len(got) == 60 and out.count() == 60
    assert all(off == mid for mid, (_, off) in got.items())


def test_merge_stream_equals_batch(spark, scratch):
    rows = intake_rows()
    src = f"{scratch}/intake"
    append(spark, rows[:30], INTAKE, src)
    jobs.merge_intake(spark, read_stream(spark, INTAKE, src), f"{scratch}/job")
    append(spark, rows[30:], INTAKE, src)
    out = jobs.merge_intake(spark, read_stream(spark, INTAKE, src), f"{scratch}/job")
    from tablesmith.sources import intake

    parsed = intake.parse_events(spark.createDataFrame(rows, INTAKE), keep=["arrival_time"])
    batch = intake_jobs.living(intake_jobs.winners(parsed))
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_landing_stream_ingests_each_file_once(spark, scratch):
    t = dt.datetime(2024, 2, 1)
    header = "student_ref,age,gpa,salary,major,university,graduation_year"
    schema = "file_name string, line_no int, line string, landed_at timestamp"
    f1 = [("f1.csv", 1, header, t), ("f1.csv", 2, "S-1,1,2,3,M,U,2020", t), ("f1.csv", 3, "S-2,x,2,3,M,U,2020", t)]
    f2 = [("f2.jsonl", 1, '{"student_ref": "S-3", "age": 30}', t), ("f2.jsonl", 2, "", t)]
    src = f"{scratch}/landing"
    append(spark, f1, schema, src)
    jobs.ingest_landing(spark, read_stream(spark, schema, src), f"{scratch}/job")
    append(spark, f2, schema, src)
    append(spark, f1, schema, src)
    out = jobs.ingest_landing(spark, read_stream(spark, schema, src), f"{scratch}/job")
    assert sorted(r.student_ref for r in out.collect()) == ["S-1", "S-3"]
    batch = landing.good_rows(landing.parse_csv(spark.createDataFrame(f1 + f2, schema)))
    assert batch.count() == 1


def test_windowed_profile_counts_on_time_events(spark, scratch):
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(40):
        et = t0 + dt.timedelta(minutes=20 * i)
        rows.append((i, 0, i, et, et + dt.timedelta(seconds=2), "S-1", "upsert", 1, '{"salary": %d}' % (100 * i)))
    rows.append((999, 0, 999, t0 + dt.timedelta(days=3), t0 + dt.timedelta(days=3), "x", "heartbeat", 1, None))
    src = f"{scratch}/intake"
    append(spark, rows[:20], INTAKE, src)
    append(spark, rows[20:], INTAKE, src)
    out = jobs.windowed_profile(spark, read_stream(spark, INTAKE, src), f"{scratch}/job")
    assert out.agg(F.sum("events")).first()[0] == 40
    assert out.where("events != 3 and events != 1").count() == 0


def test_intake_perturbation_stream_equals_batch_across_restarts(spark, scratch):
    from tablesmith.streaming import intake as intake_stream

    # Made-up change events: upserts, deletes, retries and one payload that is not JSON.
    rows = intake_rows()
    rows.append((500, 0, 500, rows[-1][3], rows[-1][4], "S-0", "upsert", 1, "{not json"))
    src = f"{scratch}/intake"
    append(spark, rows[:25], INTAKE, src)
    jobs.perturb_intake(spark, read_stream(spark, INTAKE, src), f"{scratch}/job", Draws(42))
    append(spark, rows[25:50], INTAKE, src)
    append(spark, rows[50:], INTAKE, src)
    out = jobs.perturb_intake(spark, read_stream(spark, INTAKE, src), f"{scratch}/job", Draws(42))
    good, bad = intake_stream.perturbed_upserts(spark.createDataFrame(rows, INTAKE), Draws(42))
    assert out.count() == good.count()
    assert out.exceptAll(good).count() == 0 and good.exceptAll(out).count() == 0
    quarantined = spark.read.parquet(f"{scratch}/job/quarantine").drop("batch")
    assert quarantined.exceptAll(bad).count() == 0 and bad.exceptAll(quarantined).count() == 0
    assert bad.count() >= 1
