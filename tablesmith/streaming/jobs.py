"""Streaming jobs: each takes a streaming DataFrame and a root folder for its
output and checkpoints, runs until the available input is processed, and
returns what it has written so far (the whole output after any number of
runs and restarts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import Draws
from ..operators.keyed import KeyedTable
from ..plans.intake import INTAKE_PAYLOAD_PARSE_SQL
from ..sources import intake
from . import intake as intake_stream
from .flags import SalaryFlags
from .landing import LandingIngest
from .perturb import perturb_values
from .sinks import run_each_batch, run_to_files

WINNER_ORDER = ["event_time", "arrival_time", "topic_partition", "offset"]


def perturb_events(spark: SparkSession, events: DataFrame, root: str, draws: Draws) -> DataFrame:
    """events.value with noise of level 0.1 and default anomalies at 1%, keyed on event_id."""
    out = perturb_values(events.select("event_id", "ts", "value"), "value", "event_id", draws, 0.1, 0.01, "default")
    run_to_files(out, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def dedup_messages(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """First copy of every message, producer retries dropped, state kept bounded."""
    job = intake_stream.FirstCopies(spark, f"{root}/table")
    run_each_batch(events, job.handle, f"{root}/checkpoint")
    return job.result()


def windowed_profile(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Final hourly salary profiles of the intake stream."""
    run_to_files(intake_stream.hourly_salary_profile(events), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def perturb_intake(spark: SparkSession, events: DataFrame, root: str, draws: Draws) -> DataFrame:
    """Perturbed valid upserts appended to a table; invalid events to a quarantine table.

    One query parses each micro-batch once and writes both outputs into that
    batch's own folders, so a restarted batch overwrites what it wrote before.
    """
    out, quarantine = f"{root}/out", f"{root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = intake.parse_events(batch).persist()
        good, bad = intake_stream.split_perturbed(parsed, draws)
        good.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        parsed.unpersist()

    run_each_batch(events, handle, f"{root}/checkpoint")
    return spark.read.parquet(out).select(*intake_stream.PERTURBED_COLUMNS)


def merge_intake(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Keyed current-state table merged batch by batch; returns the living students."""
    state = KeyedTable(spark, f"{root}/state", "student_ref", WINNER_ORDER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        intake_stream.merge_batch(batch, batch_id, state, f"{root}/quarantine", WINNER_ORDER)

    run_each_batch(events, handle, f"{root}/checkpoint")
    current = state.read()
    if current is None:
        return spark.createDataFrame([], "student_ref string")
    return current.where(F.col("op") == "upsert").select(
        "student_ref", "age", "gpa", "salary", "currency", "major", "university",
        "graduation_year", "event_time", "message_id",
    )


def ingest_landing(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Good rows of every landed file, each file ingested once."""
    job = LandingIngest(spark, f"{root}/table")
    run_each_batch(lines, job.handle, f"{root}/checkpoint")
    return job.good_rows()


def flag_salaries(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Salaries that jump or drop sharply against the same student's previous one."""
    job = SalaryFlags(spark, f"{root}/table")
    run_each_batch(events, job.handle, f"{root}/checkpoint")
    return job.result()


STREAM_PERTURB_SQL = """
WITH d AS (
  SELECT event_id, ts, value,
         ((('0x' || substr(md5('42|noise:value|' || event_id::varchar), 1, 13))::bigint)::double + 0.5::double)
           / 4503599627370496::double AS u,
         ((('0x' || substr(md5('42|anomaly:value|' || event_id::varchar), 1, 13))::bigint)::double + 0.5::double)
           / 4503599627370496::double AS hit,
         ((('0x' || substr(md5('42|anomaly:value|' || event_id::varchar), 14, 13))::bigint)::double + 0.5::double)
           / 4503599627370496::double AS side
  FROM events)
SELECT event_id, ts,
       CASE WHEN hit < 0.01::double
            THEN value * (1.0::double + (u - 0.5::double) * 0.1::double)
                 * CASE WHEN side < 0.5::double THEN 2.0::double ELSE 0.5::double END
            ELSE value * (1.0::double + (u - 0.5::double) * 0.1::double) END AS value
FROM d
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT message_id, topic_partition, "offset", event_time, arrival_time, student_ref, op, schema_version, payload
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY arrival_time, topic_partition, "offset") AS rn
      FROM intake_events)
WHERE rn = 1
"""

# Valid upserts with salary times a uniform factor on [0.95, 1.05], then spikes
# and dips (times 3 or 0.3) at 1%, all drawn from MD5 keyed on message_id.
INTAKE_STREAM_PERTURB_SQL = (
    "WITH parsed AS (" + INTAKE_PAYLOAD_PARSE_SQL + """),
d AS (
  SELECT *,
         ((('0x' || substr(md5('42|noise:salary|' || message_id::varchar), 1, 13))::bigint)::double + 0.5::double)
           / 4503599627370496::double AS u,
         ((('0x' || substr(md5('42|anomaly:salary|' || message_id::varchar), 1, 13))::bigint)::double + 0.5::double)
           / 4503599627370496::double AS hit,
         ((('0x' || substr(md5('42|anomaly:salary|' || message_id::varchar), 14, 13))::bigint)::double + 0.5::double)
           / 4503599627370496::double AS side
  FROM parsed
  WHERE valid AND op = 'upsert')
SELECT topic_partition, "offset", message_id, event_time, student_ref, age, gpa,
       CASE WHEN hit < 0.01::double
            THEN salary * (1.0::double + (u - 0.5::double) * 0.1::double)
                 * CASE WHEN side < 0.5::double THEN 3.0::double ELSE 0.3::double END
            ELSE salary * (1.0::double + (u - 0.5::double) * 0.1::double) END AS salary,
       major, university, graduation_year
FROM d
"""
)

# Salaries at least 3 times or at most 0.3 times the previous one of the same student and currency, which arrived at most 7 days before.
STREAM_ANOMALY_FLAGS_SQL = (
    "WITH parsed AS (" + INTAKE_PAYLOAD_PARSE_SQL + "), firsts AS (" + STREAM_DEDUP_MESSAGES_SQL + """),
s AS (
  SELECT p.message_id, p.student_ref, f.arrival_time, p.currency, p.salary, lag(p.salary) OVER w AS previous_salary, lag(f.arrival_time) OVER w AS previous_time
  FROM parsed p JOIN firsts f USING (topic_partition, "offset")
  WHERE p.valid AND p.op = 'upsert' AND p.salary > 0
  WINDOW w AS (PARTITION BY p.student_ref, p.currency ORDER BY f.arrival_time, topic_partition, "offset"))
SELECT message_id, student_ref, arrival_time, currency, previous_salary, salary,
       CASE WHEN salary >= 3.0::double * previous_salary THEN 'spike' ELSE 'dip' END AS kind
FROM s
WHERE previous_time >= arrival_time - INTERVAL 7 DAY
  AND (salary >= 3.0::double * previous_salary OR salary <= 0.3::double * previous_salary)
"""
)
