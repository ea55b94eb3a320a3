"""Jobs that follow each student through all sources: the history of the intake records and one master record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import current
from ..session import job_dir
from ..sources import intake as events
from ..sources import landing as landed
from . import graduates, intake, landing

RECORD = ["age", "gpa", "salary", "currency", "major", "university", "graduation_year"]
#: Order of candidates: time, source, then the order within the source.
PLACE = "struct<time:timestamp,rank:int,file:string,arrival:timestamp,first:bigint,second:bigint>"


def versions(parsed: DataFrame) -> DataFrame:
    """Every version of each student's record with the time span in which it held, from parsed events with ``arrival_time``.

    An upsert opens a version unless the open one has the same values; the next version or a delete closes it. Of
    events at the same time the latest arrival counts. A student's events are read in order by one task, which may spill.
    """
    order = ["arrival_time", "topic_partition", "offset"]
    steps = current.latest(parsed.where("valid"), ["student_ref", "event_time"], order, values=["op", *RECORD])
    student = Window.partitionBy("student_ref").orderBy("event_time")
    steps = steps.select("student_ref", "event_time", "op", F.struct(*RECORD).alias("record"))
    before = steps.withColumn("was", F.lag(F.struct("op", "record")).over(student))
    same = (F.col("op") == "upsert") & F.coalesce(F.col("was.op") == "upsert", F.lit(False)) & F.col("was.record").eqNullSafe(F.col("record"))
    changes = before.where(~same)
    spans = changes.withColumn("valid_to", F.lead("event_time").over(student)).where("op = 'upsert'")
    return spans.select(
        "student_ref", F.row_number().over(student).cast("long").alias("version"),
        F.col("event_time").alias("valid_from"), "valid_to", "record.*",
    )


def intake_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full history of every student in the intake log, written as a table."""
    path = f"{job_dir(spark, 'intake_history')}/versions"
    versions(events.parse_events(intake.events(spark, tables_dir), keep=["arrival_time"])).write.parquet(path)
    return spark.read.parquet(path)


def _candidates(df: DataFrame, source: str, rank: int, time: str, **place: str) -> DataFrame:
    """Records of one source in the common shape; ``place`` names the columns that order records of equal time."""
    part = [F.col(place[k]) if k in place else F.lit(None) for k in ("file", "arrival", "first", "second")]
    have = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in RECORD]
    deleted = F.col("op") == "delete" if "op" in df.columns else F.lit(False)
    at = F.struct(F.col(time), F.lit(rank), *part).cast(PLACE)
    return df.select("student_ref", F.lit(source).alias("source"), at.alias("at"), deleted.alias("deleted"), *have)


def master_records(candidates: DataFrame) -> DataFrame:
    """One row per student with the newest non-null value of every field since the student's last delete.

    A delete stands as a candidate for every field, so that one aggregate finds both the newest value and whether it was
    deleted since. Tasks aggregate their own rows first, so a student with very many records is no burden to one of them.
    """

    def newest(value: Column, when: Column) -> Column:
        return F.max(F.when(when | F.col("deleted"), F.struct("at", ~F.col("deleted"), value)))

    fields = {c: F.struct("salary", "currency") if c == "salary" else F.col(c) for c in RECORD if c != "currency"}
    aggregates = [newest(v.alias("value"), F.col(c).isNotNull()).alias(c) for c, v in fields.items()]
    sources = ["graduates", "intake", "landing"]
    last = [F.max(F.when((F.col("source") == s) & ~F.col("deleted"), F.col("at"))).alias(f"last_{s}") for s in sources]
    gone = F.max(F.when(F.col("deleted"), F.col("at"))).alias("gone")
    found = candidates.groupBy("student_ref").agg(*aggregates, *last, gone)
    kept = [F.when(F.col(f"last_{s}").isNotNull() & (F.col("gone").isNull() | (F.col(f"last_{s}") > F.col("gone"))), F.lit(s)) for s in sources]
    out = found.withColumn("sources", F.array_compact(F.array(*kept))).where(F.size("sources") > 0)
    value = {c: F.col(f"{c}.value") for c in fields}
    return out.select(
        "student_ref", value["age"].alias("age"), value["gpa"].alias("gpa"), value["salary"]["salary"].alias("salary"),
        value["salary"]["currency"].alias("currency"), *[value[c].alias(c) for c in ("major", "university", "graduation_year")],
        F.greatest(*[F.col(f"last_{s}.time") for s in sources]).alias("updated_at"), "sources",
    )


def master_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master record per student from the batch records, the landed files and the intake log.

    Writes the table, and bad lines and invalid events with their reasons to a quarantine each.
    """
    root = job_dir(spark, "student_master")
    lines = landing.lines(spark, tables_dir)
    lines = landed.parse_csv(lines).unionByName(landed.json_lines(lines), allowMissingColumns=True).persist()
    log = events.parse_events(intake.events(spark, tables_dir), keep=["arrival_time"]).persist()
    landed.quarantine_rows(lines).write.parquet(f"{root}/bad_lines")
    intake.write_quarantine(spark, log, f"{root}/bad_events")
    candidates = _candidates(graduates.graduates(spark, tables_dir), "graduates", 0, "loaded_at", first="record_id")
    for more in (
        _candidates(landed.good_rows(lines), "landing", 1, "landed_at", file="file_name", first="line_no"),
        _candidates(log.where("valid"), "intake", 2, "event_time", arrival="arrival_time", first="topic_partition", second="offset"),
    ):
        candidates = candidates.unionByName(more)
    master_records(candidates).write.parquet(f"{root}/master")
    lines.unpersist()
    log.unpersist()
    return spark.read.parquet(f"{root}/master")


_PARSED_SQL = "parsed AS (" + intake.INTAKE_PAYLOAD_PARSE_SQL + """),
e AS (SELECT p.*, i.arrival_time FROM parsed p
      JOIN (SELECT DISTINCT topic_partition, "offset", arrival_time FROM intake_events) i USING (topic_partition, "offset") WHERE p.valid)"""

INTAKE_HISTORY_SQL = "WITH " + _PARSED_SQL + """,
s AS (
  SELECT *, row(age, gpa, salary, currency, major, university, graduation_year) AS r FROM e
  QUALIFY row_number() OVER (PARTITION BY student_ref, event_time
                             ORDER BY arrival_time DESC, topic_partition DESC, "offset" DESC) = 1),
b AS (SELECT *, lag(op) OVER w AS was, lag(r) OVER w AS old FROM s WINDOW w AS (PARTITION BY student_ref ORDER BY event_time)),
c AS (
  SELECT *, lead(event_time) OVER (PARTITION BY student_ref ORDER BY event_time) AS valid_to
  FROM b WHERE NOT (op = 'upsert' AND coalesce(was, '') = 'upsert' AND r IS NOT DISTINCT FROM old))
SELECT student_ref, row_number() OVER (PARTITION BY student_ref ORDER BY event_time) AS version,
       event_time AS valid_from, valid_to, age, gpa, salary, currency, major, university, graduation_year
FROM c WHERE op = 'upsert'
"""

STUDENT_MASTER_SQL = "WITH " + _PARSED_SQL + """,
lines AS (SELECT * FROM (""" + landing.LANDING_STREAM_INGEST_SQL + """)),
c AS (
  SELECT student_ref, age, gpa, salary, NULL AS currency, major, university, graduation_year, 'graduates' AS source, false AS gone,
         loaded_at AS t, 0 AS rnk, '' AS f, NULL AS arr, record_id AS a, 0 AS b
  FROM graduates
  UNION ALL
  SELECT student_ref, age, gpa, salary, NULL, major, university, graduation_year, 'landing', false, landed_at, 1, file_name, NULL, line_no, 0
  FROM lines
  UNION ALL
  SELECT student_ref, age, gpa, salary, currency, major, university, graduation_year, 'intake', op = 'delete',
         event_time, 2, '', arrival_time, topic_partition, "offset"
  FROM e),
o AS (SELECT *, row_number() OVER (PARTITION BY student_ref ORDER BY t, rnk, f, arr, a, b) AS n FROM c),
k AS (
  SELECT * FROM (SELECT *, max(n) FILTER (gone) OVER (PARTITION BY student_ref) AS cut FROM o)
  WHERE n > coalesce(cut, 0))
SELECT student_ref, arg_max(age, n) FILTER (age IS NOT NULL) AS age, arg_max(gpa, n) FILTER (gpa IS NOT NULL) AS gpa,
       arg_max(salary, n) FILTER (salary IS NOT NULL) AS salary,
       (arg_max({'c': currency}, n) FILTER (salary IS NOT NULL)).c AS currency,
       arg_max(major, n) FILTER (major IS NOT NULL) AS major, arg_max(university, n) FILTER (university IS NOT NULL) AS university,
       arg_max(graduation_year, n) FILTER (graduation_year IS NOT NULL) AS graduation_year,
       max(t) AS updated_at, list_sort(list(DISTINCT source)) AS sources
FROM k GROUP BY student_ref
"""
