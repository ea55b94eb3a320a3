"""Intake event rules on small hand-made events (ids and payloads are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from tablesmith.plans import intake as jobs
from tablesmith.sources import intake

SCHEMA = ("message_id long, topic_partition int, offset long, event_time timestamp, arrival_time timestamp, "
          "student_ref string, op string, schema_version int, payload string")


def t(h, m=0):
    return dt.datetime(2024, 3, 10, h, m)


def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_rules(spark):
    rows = [
        (1, 0, 1, t(1), t(1), "S-1", " Upsert", 1, '{"age": "28.5", "gpa": 3, "salary": 1E3, "major": "Caf\\u00e9"}'),
        (2, 0, 2, t(1), t(1), "S-2", "DELETE", 1, None),
        (3, 0, 3, t(1), t(1), "S-3", "merge", 1, "{}"),
        (4, 0, 4, t(1), t(1), "S-4", "upsert", 1, '{"age": 2'),
        (5, 0, 5, t(1), t(1), "S-5", "upsert", 1, '{"age": "n/a"}'),
        (6, 0, 6, t(1), t(1), "S-6", "upsert", 2, '{"annual_salary": {"amount": 5000.5, "currency": "SEK"}, "salary": null}'),
        (7, 0, 7, t(1), t(1), "S-7", "upsert", 1, '{"age": true}'),
        (8, 0, 8, t(1), t(1), "S-8", "upsert", 1, None),
    ]
    out = {r.message_id: r for r in intake.parse_events(events(spark, rows)).collect()}
    assert out[1].valid and out[1].op == "upsert" and out[1].age == 28.5 and out[1].salary == 1000.0
    assert out[1].major == "Café" and out[1].currency is None
    assert out[2].valid and out[2].op == "delete" and out[2].age is None
    assert out[3].error == "bad_op" and out[4].error == "bad_json" and out[5].error == "bad_number"
    assert out[6].valid and out[6].salary == 5000.5 and out[6].currency == "SEK"
    assert out[7].error == "bad_number" and out[8].error == "bad_json"


def test_latest_event_wins_and_deletes_stay_deleted(spark, tmp_path):
    rows = [
        (1, 0, 1, t(2), t(2), "S-1", "upsert", 1, '{"age": 30}'),
        (2, 0, 2, t(3), t(3), "S-1", "delete", 1, None),
        (3, 1, 1, t(1), t(5), "S-1", "upsert", 1, '{"age": 20}'),
        (4, 0, 3, t(1), t(1), "S-2", "upsert", 1, '{"age": 21}'),
        (5, 1, 2, t(4), t(6), "S-2", "upsert", 1, '{"age": 22}'),
        (6, 0, 4, t(7), t(7), "S-2", "upsert", 1, '{"age": "bad"}'),
        (7, 0, 5, t(1), t(1), "S-3", "upsert", 1, '{"age": 40}'),
        (7, 1, 3, t(1), t(1, 1), "S-3", "upsert", 1, '{"age": 40}'),
    ]
    parsed = intake.parse_events(events(spark, rows), keep=["arrival_time"])
    living = {r.student_ref: r for r in jobs.living(jobs.winners(parsed)).collect()}
    assert set(living) == {"S-2", "S-3"}
    assert living["S-2"].age == 22.0 and living["S-2"].message_id == 5
    assert living["S-3"].message_id == 7


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_on_parsed_columns_do_not_repeat_the_parse(spark, sf001):
    from tablesmith.sources import landing

    ev = spark.read.parquet(f"{sf001}/intake_events.parquet")
    parsed = intake.parse_events(ev)
    assert _plan(parsed.where(F.col("valid"))).count("from_json(") == _plan(parsed).count("from_json(")
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    csv = landing.parse_csv(lines)
    assert _plan(landing.quarantine_rows(csv)).count("regexp_extract_all(") == _plan(csv).count("regexp_extract_all(")
