"""Jobs over the intake change log: parsing, current state (now and as of a
past instant), reconciliation with the batch records, schema drift and late
events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import current, ordered
from ..operators.keyed import KeyedTable
from ..session import job_dir, table
from ..sources import conformance, intake
from . import graduates as grad_jobs

FIELDS = ["age", "gpa", "salary", "major", "university", "graduation_year"]
STATE_COLUMNS = [
    "student_ref", "age", "gpa", "salary", "currency", "major", "university",
    "graduation_year", "event_time", "message_id",
]
WINNER_ORDER = ["event_time", "arrival_time", "topic_partition", "offset"]
ASOF = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
LATE_AFTER_SECONDS = 2 * 3600


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "intake_events")


def payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its normalized op, validity, error and decoded fields."""
    return intake.parse_events(events(spark, tables_dir)).select(*intake.PARSED_COLUMNS)


def schema_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every way in which an upsert's payload departs from the registered schema of its version, retries included."""
    upserts = events(spark, tables_dir).where(intake.normalized_op(F.col("op")) == "upsert").select("topic_partition", "offset", "schema_version", "payload")
    return conformance.violations(upserts, table(spark, tables_dir, "payload_schemas")).drop("payload")


def winners(parsed: DataFrame) -> DataFrame:
    """Per student the winning valid event (latest event_time, then arrival,
    partition, offset), deletes included. ``parsed`` must carry arrival_time."""
    valid = parsed.where(F.col("valid"))
    return current.latest(
        valid, "student_ref", WINNER_ORDER,
        values=["op", "age", "gpa", "salary", "currency", "major", "university",
                "graduation_year", "message_id"],
    )


def living(winner_rows: DataFrame) -> DataFrame:
    """The current-state table: students whose winning event is an upsert."""
    return winner_rows.where(F.col("op") == "upsert").select(*STATE_COLUMNS)


def upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every living student from all valid events."""
    parsed = intake.parse_events(events(spark, tables_dir), keep=["arrival_time"])
    return living(winners(parsed))


def state_asof(spark: SparkSession, tables_dir: str, instant: dt.datetime = ASOF) -> DataFrame:
    """The current state as it was known at ``instant`` (UTC): only events that
    had arrived by then count. The arrival filter reaches the Parquet scan."""
    arrived = events(spark, tables_dir).where(F.col("arrival_time") <= F.lit(instant).cast("timestamp"))
    parsed = intake.parse_events(arrived, keep=["arrival_time"])
    return living(winners(parsed))


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: only_batch, only_stream, deleted, same or changed, with the
    sorted names of the fields that differ."""
    batch = grad_jobs.graduates(spark, tables_dir)
    batch = current.latest(batch, "student_ref", ["loaded_at", "record_id"], values=FIELDS)
    parsed = intake.parse_events(events(spark, tables_dir), keep=["arrival_time"])
    stream = winners(parsed)
    b = batch.select("student_ref", *[F.col(f).alias(f"b_{f}") for f in FIELDS], F.lit(True).alias("_b"))
    s = stream.select("student_ref", "op", *[F.col(f).alias(f"s_{f}") for f in FIELDS])
    joined = b.join(s, "student_ref", "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"b_{f}").eqNullSafe(F.col(f"s_{f}")), F.lit(f)) for f in FIELDS])
    )
    status = (
        F.when(F.col("op") == "delete", "deleted")
        .when(F.col("op").isNull(), "only_batch")
        .when(F.col("_b").isNull(), "only_stream")
        .when(F.size(diffs) == 0, "same")
        .otherwise("changed")
    )
    return joined.select(
        "student_ref",
        status.alias("status"),
        F.when(status == "changed", F.array_sort(diffs))
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_fields"),
    )


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time and schema version: events, invalid payloads and salary keys used."""
    ev = intake.payload_keys(events(spark, tables_dir))
    parsed = intake.parse_events(ev, keep=["schema_version", "has_salary", "has_annual_salary"])
    return parsed.groupBy(utc_day("event_time").alias("day"), "schema_version").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("error").isNotNull()).cast("long").alias("invalid"),
        F.count_if("has_salary").cast("long").alias("with_salary"),
        F.count_if("has_annual_salary").cast("long").alias("with_annual_salary"),
    )


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose event_time lies more than two hours behind the latest event_time
    seen earlier in arrival order (the horizon)."""
    ev = events(spark, tables_dir).select(
        "topic_partition", "offset", "message_id", "event_time", "arrival_time"
    )
    scanned = ordered.prior_max(
        ev, "event_time", ["arrival_time", "topic_partition", "offset"], "horizon"
    )
    lag = (F.unix_micros("horizon") - F.unix_micros("event_time")) / F.lit(1e6)
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return scanned.where(lag > LATE_AFTER_SECONDS).select(
        "topic_partition", "offset", "message_id", "event_time", "horizon",
        lag.alias("lag_seconds"), delay.alias("delay_seconds"),
    )


def write_quarantine(spark: SparkSession, parsed: DataFrame, path: str) -> None:
    """Invalid events with their error, kept for review."""
    parsed.where(~F.col("valid")).write.mode("overwrite").parquet(path)


def upsert_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the merge: quarantine invalid events, write the keyed state
    (deletes kept as tombstones) and return the living students."""
    root = job_dir(spark, "intake_current")
    parsed = intake.parse_events(events(spark, tables_dir), keep=["arrival_time"])
    write_quarantine(spark, parsed, f"{root}/quarantine")
    state = KeyedTable(spark, f"{root}/state", "student_ref", WINNER_ORDER)
    state.merge(winners(parsed), version=0)
    return living(state.read())


INTAKE_PAYLOAD_PARSE_SQL = r"""
WITH e AS (
  SELECT *, lower(trim(op)) AS nop,
         CASE WHEN json_valid(payload) AND json_type(payload::json) = 'OBJECT' THEN payload::json END AS obj
  FROM intake_events),
f AS (
  SELECT *, obj->>'$.age' AS t_age, obj->>'$.gpa' AS t_gpa, obj->>'$.salary' AS t_salary,
         obj->>'$.graduation_year' AS t_year, obj->>'$.annual_salary.amount' AS t_amount,
         obj->>'$.annual_salary.currency' AS t_currency, obj->>'$.major' AS t_major,
         obj->>'$.university' AS t_university
  FROM e),
g AS (
  SELECT *,
    CASE WHEN nop NOT IN ('upsert', 'delete') THEN 'bad_op'
         WHEN nop = 'upsert' AND obj IS NULL THEN 'bad_json'
         WHEN nop = 'upsert' AND (
              (t_age IS NOT NULL AND NOT regexp_full_match(t_age, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           OR (t_gpa IS NOT NULL AND NOT regexp_full_match(t_gpa, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           OR (t_salary IS NOT NULL AND NOT regexp_full_match(t_salary, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           OR (t_year IS NOT NULL AND NOT regexp_full_match(t_year, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           OR (t_amount IS NOT NULL AND NOT regexp_full_match(t_amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
           THEN 'bad_number'
    END AS error
  FROM f)
SELECT topic_partition, "offset", message_id, event_time, nop AS op, error IS NULL AS valid, error, student_ref,
       CASE WHEN nop = 'upsert' AND error IS NULL THEN t_age::double END AS age,
       CASE WHEN nop = 'upsert' AND error IS NULL THEN t_gpa::double END AS gpa,
       CASE WHEN nop = 'upsert' AND error IS NULL THEN
            (CASE WHEN schema_version = 2 THEN t_amount ELSE t_salary END)::double END AS salary,
       CASE WHEN nop = 'upsert' AND error IS NULL THEN t_major END AS major,
       CASE WHEN nop = 'upsert' AND error IS NULL THEN t_university END AS university,
       CASE WHEN nop = 'upsert' AND error IS NULL THEN t_year::double END AS graduation_year,
       CASE WHEN nop = 'upsert' AND error IS NULL AND schema_version = 2 THEN t_currency END AS currency
FROM g
"""

_STATE_FROM_PARSED_SQL = """
SELECT student_ref, age, gpa, salary, currency, major, university, graduation_year, event_time, message_id
FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.student_ref
         ORDER BY p.event_time DESC, e.arrival_time DESC, p.topic_partition DESC, p."offset" DESC) AS rn
  FROM parsed p JOIN intake_events e USING (topic_partition, "offset")
  WHERE p.valid {extra})
WHERE rn = 1 AND op = 'upsert'
"""

INTAKE_UPSERT_CURRENT_SQL = (
    "WITH parsed AS (" + INTAKE_PAYLOAD_PARSE_SQL + ")\n" + _STATE_FROM_PARSED_SQL.format(extra="")
)

INTAKE_STATE_ASOF_SQL = (
    "WITH parsed AS (" + INTAKE_PAYLOAD_PARSE_SQL + ")\n"
    + _STATE_FROM_PARSED_SQL.format(extra="AND e.arrival_time <= TIMESTAMPTZ '2024-03-20 00:00:00+00'")
)

INTAKE_SCHEMA_DRIFT_SQL = (
    "WITH parsed AS (" + INTAKE_PAYLOAD_PARSE_SQL + """)
SELECT (e.event_time AT TIME ZONE 'UTC')::date AS day, e.schema_version, count(*) AS events,
       count(*) FILTER (WHERE p.error IS NOT NULL) AS invalid,
       count(*) FILTER (WHERE p.op = 'upsert' AND CASE WHEN json_valid(e.payload)
                        THEN json_type(e.payload::json) = 'OBJECT' AND json_exists(e.payload::json, '$.salary')
                        ELSE false END) AS with_salary,
       count(*) FILTER (WHERE p.op = 'upsert' AND CASE WHEN json_valid(e.payload)
                        THEN json_type(e.payload::json) = 'OBJECT' AND json_exists(e.payload::json, '$.annual_salary')
                        ELSE false END) AS with_annual_salary
FROM intake_events e JOIN parsed p USING (topic_partition, "offset")
GROUP BY 1, 2
"""
)

STREAM_LATE_ROWS_SQL = """
SELECT topic_partition, "offset", message_id, event_time, horizon,
       (epoch_us(horizon) - epoch_us(event_time)) / 1e6 AS lag_seconds,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM (SELECT *, max(event_time) OVER (ORDER BY arrival_time, topic_partition, "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
      FROM intake_events)
WHERE (epoch_us(horizon) - epoch_us(event_time)) / 1e6 > 7200
"""

INTAKE_RECONCILE_SQL = (
    "WITH parsed AS (" + INTAKE_PAYLOAD_PARSE_SQL + """),
w AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.student_ref
           ORDER BY p.event_time DESC, e.arrival_time DESC, p.topic_partition DESC, p."offset" DESC) AS rn
    FROM parsed p JOIN intake_events e USING (topic_partition, "offset") WHERE p.valid)
  WHERE rn = 1),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY student_ref ORDER BY loaded_at DESC, record_id DESC) AS rn
    FROM graduates)
  WHERE rn = 1),
j AS (
  SELECT coalesce(b.student_ref, w.student_ref) AS student_ref, w.op, b.student_ref IS NOT NULL AS in_batch,
         list_sort(list_filter([
           CASE WHEN b.age IS DISTINCT FROM w.age THEN 'age' END,
           CASE WHEN b.gpa IS DISTINCT FROM w.gpa THEN 'gpa' END,
           CASE WHEN b.salary IS DISTINCT FROM w.salary THEN 'salary' END,
           CASE WHEN b.major IS DISTINCT FROM w.major THEN 'major' END,
           CASE WHEN b.university IS DISTINCT FROM w.university THEN 'university' END,
           CASE WHEN b.graduation_year IS DISTINCT FROM w.graduation_year THEN 'graduation_year' END],
           lambda x: x IS NOT NULL)) AS diffs
  FROM b FULL OUTER JOIN w ON b.student_ref = w.student_ref)
SELECT student_ref,
       CASE WHEN op = 'delete' THEN 'deleted' WHEN op IS NULL THEN 'only_batch'
            WHEN NOT in_batch THEN 'only_stream' WHEN len(diffs) = 0 THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN op = 'upsert' AND in_batch AND len(diffs) > 0 THEN diffs ELSE []::varchar[] END AS changed_fields
FROM j
"""
)
