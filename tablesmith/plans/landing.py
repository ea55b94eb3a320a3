"""Jobs over the landed files: tolerant reads, validated ingestion with a
quarantine, per-file reject summaries and the merge into current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import current
from ..operators.keyed import KeyedTable
from ..session import job_dir, table
from ..sources import landing
from . import graduates as grad_jobs

MERGE_ORDER = ["updated_at", "_rank", "_file", "_line", "_record"]
MERGED_COLUMNS = [
    "student_ref", "age", "gpa", "salary", "major", "university", "graduation_year", "updated_at", "origin",
]


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landing_lines")


def source_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV data line under the fixed schema, malformed lines kept in ``corrupt``."""
    return landing.tolerant_csv(lines(spark, tables_dir)).select(*landing.TOLERANT_COLUMNS)


def source_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON line under the fixed schema, malformed lines kept in ``corrupt``."""
    return landing.tolerant_json(lines(spark, tables_dir)).select(*landing.TOLERANT_COLUMNS)


def _ingest(spark: SparkSession, parsed: DataFrame, job: str) -> DataFrame:
    root = job_dir(spark, job)
    parsed = parsed.persist()
    landing.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    landing.good_rows(parsed).write.mode("overwrite").parquet(f"{root}/good")
    parsed.unpersist()
    return spark.read.parquet(f"{root}/good")


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the CSV files, quarantine bad lines, write and return the good rows."""
    return _ingest(spark, landing.parse_csv(lines(spark, tables_dir)), "csv_ingest")


def json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the JSON-lines files, quarantine bad lines, write and return the good rows."""
    return _ingest(spark, landing.json_lines(lines(spark, tables_dir)), "json_ingest")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines ingested, rejected or skipped, counting each file once."""
    return landing.reject_summary(lines(spark, tables_dir))


def merge_candidates(graduate_rows: DataFrame, landed_good: DataFrame) -> DataFrame:
    """Batch and landed records in one shape, with the tie-break order of the merge:
    latest time, then landing over graduates, then file name and line, then record id."""
    fields = ["age", "gpa", "salary", "major", "university", "graduation_year"]
    g = graduate_rows.select(
        "student_ref", *fields,
        F.col("loaded_at").alias("updated_at"), F.lit("graduates").alias("origin"),
        F.lit(0).alias("_rank"), F.lit("").alias("_file"), F.lit(0).alias("_line"),
        F.col("record_id").alias("_record"),
    )
    lnd = landed_good.select(
        "student_ref", *fields,
        F.col("landed_at").alias("updated_at"), F.lit("landing").alias("origin"),
        F.lit(1).alias("_rank"), F.col("file_name").alias("_file"), F.col("line_no").alias("_line"),
        F.lit(0).cast("long").alias("_record"),
    )
    return g, lnd


def merge_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record per student over graduates and the good landed rows.

    Bad landed lines go to the quarantine. The graduates records and the good
    landed rows are merged into the keyed table in one pass: the latest row
    per student over both wins, exactly as if the landed rows were upserted
    into a table loaded with the graduates records.
    """
    root = job_dir(spark, "landing_merge")
    raw = lines(spark, tables_dir)
    parsed = landing.parse_csv(raw).unionByName(landing.json_lines(raw), allowMissingColumns=True).persist()
    landing.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    g, lnd = merge_candidates(grad_jobs.graduates(spark, tables_dir), landing.good_rows(parsed))
    state = KeyedTable(spark, f"{root}/current", "student_ref", MERGE_ORDER)
    state.merge(g.unionByName(lnd), version=0)
    parsed.unpersist()
    return state.read().select(*MERGED_COLUMNS)


_CSV_PARSED_SQL = r"""
WITH u AS (
  SELECT file_name, line_no, any_value(line) AS line, any_value(landed_at) AS landed_at, count(*) AS copies
  FROM landing_lines WHERE file_name LIKE '%.csv' GROUP BY file_name, line_no),
f AS (
  SELECT *, list_transform(regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^,]*)', 1),
              lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                             THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM (SELECT *, CASE WHEN line_no = 1 AND starts_with(regexp_replace(line, '\r$', ''), chr(65279))
                       THEN regexp_replace(line, '\r$', '')[2:] ELSE regexp_replace(line, '\r$', '') END AS clean
        FROM u)),
h AS (
  SELECT file_name, names,
         NOT (len(names) = 7 AND list_sort(names) = ['age', 'gpa', 'graduation_year', 'major', 'salary',
                                                     'student_ref', 'university']) AS bad_header
  FROM (SELECT file_name, list_transform(fields, lambda x: lower(trim(x))) AS names FROM f WHERE line_no = 1)),
d AS (
  SELECT f.*, h.names, h.bad_header, clean = '' OR starts_with(clean, '#') AS skipped,
         len(fields) = len(names) AS count_ok
  FROM f JOIN h USING (file_name) WHERE f.line_no > 1),
t AS (
  SELECT *,
    CASE WHEN count_ok THEN fields[list_position(names, 'student_ref')] END AS t_student_ref,
    CASE WHEN count_ok THEN fields[list_position(names, 'age')] END AS t_age,
    CASE WHEN count_ok THEN fields[list_position(names, 'gpa')] END AS t_gpa,
    CASE WHEN count_ok THEN fields[list_position(names, 'salary')] END AS t_salary,
    CASE WHEN count_ok THEN fields[list_position(names, 'major')] END AS t_major,
    CASE WHEN count_ok THEN fields[list_position(names, 'university')] END AS t_university,
    CASE WHEN count_ok THEN fields[list_position(names, 'graduation_year')] END AS t_year
  FROM d),
v AS (
  SELECT *,
    (coalesce(t_age, '') <> '' AND NOT regexp_full_match(t_age, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
    OR (coalesce(t_gpa, '') <> '' AND NOT regexp_full_match(t_gpa, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
    OR (coalesce(t_salary, '') <> '' AND NOT regexp_full_match(t_salary, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
    OR (coalesce(t_year, '') <> '' AND NOT regexp_full_match(t_year, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
      AS bad_number
  FROM t)
"""

CSV_LANDING_INGEST_SQL = _CSV_PARSED_SQL + r"""
SELECT file_name, line_no, t_student_ref AS student_ref,
       CASE WHEN t_age <> '' THEN t_age::double END AS age,
       CASE WHEN t_gpa <> '' THEN t_gpa::double END AS gpa,
       CASE WHEN t_salary <> '' THEN t_salary::double END AS salary,
       CASE WHEN t_major <> '' THEN t_major END AS major,
       CASE WHEN t_university <> '' THEN t_university END AS university,
       CASE WHEN t_year <> '' THEN t_year::double END AS graduation_year,
       landed_at
FROM v
WHERE NOT skipped AND NOT bad_header AND count_ok AND NOT bad_number AND coalesce(t_student_ref, '') <> ''
"""

SOURCE_CSV_SQL = _CSV_PARSED_SQL + r"""
SELECT file_name, line_no,
       CASE WHEN t_student_ref <> '' THEN t_student_ref END AS student_ref,
       CASE WHEN t_age <> '' AND regexp_full_match(t_age, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN t_age::double END AS age,
       CASE WHEN t_gpa <> '' AND regexp_full_match(t_gpa, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN t_gpa::double END AS gpa,
       CASE WHEN t_salary <> '' AND regexp_full_match(t_salary, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN t_salary::double END AS salary,
       CASE WHEN t_major <> '' THEN t_major END AS major,
       CASE WHEN t_university <> '' THEN t_university END AS university,
       CASE WHEN t_year <> '' AND regexp_full_match(t_year, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN t_year::double END AS graduation_year,
       CASE WHEN NOT count_ok OR bad_number THEN clean END AS corrupt
FROM v
WHERE NOT skipped
"""

_JSON_PARSED_SQL = r"""
WITH u AS (
  SELECT file_name, line_no, any_value(line) AS line, any_value(landed_at) AS landed_at
  FROM landing_lines WHERE file_name LIKE '%.jsonl' GROUP BY file_name, line_no),
o AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line::json) = 'OBJECT' THEN line::json END AS obj
  FROM u WHERE line <> ''),
k AS (
  SELECT *,
    json_type(obj, '$.student_ref') AS k_student_ref, json_type(obj, '$.age') AS k_age,
    json_type(obj, '$.gpa') AS k_gpa, json_type(obj, '$.salary') AS k_salary,
    json_type(obj, '$.major') AS k_major, json_type(obj, '$.university') AS k_university,
    json_type(obj, '$.graduation_year') AS k_year
  FROM o),
w AS (
  SELECT *,
    coalesce(k_student_ref NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(k_major NOT IN ('VARCHAR', 'NULL'), false)
    OR coalesce(k_university NOT IN ('VARCHAR', 'NULL'), false)
    OR coalesce(k_age NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL'), false)
    OR coalesce(k_gpa NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL'), false)
    OR coalesce(k_salary NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL'), false)
    OR coalesce(k_year NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL'), false) AS wrong
  FROM k)
"""

SOURCE_JSON_SQL = _JSON_PARSED_SQL + r"""
SELECT file_name, line_no,
       CASE WHEN k_student_ref = 'VARCHAR' THEN obj->>'$.student_ref' END AS student_ref,
       CASE WHEN k_age IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN (obj->>'$.age')::double END AS age,
       CASE WHEN k_gpa IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN (obj->>'$.gpa')::double END AS gpa,
       CASE WHEN k_salary IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN (obj->>'$.salary')::double END AS salary,
       CASE WHEN k_major = 'VARCHAR' THEN obj->>'$.major' END AS major,
       CASE WHEN k_university = 'VARCHAR' THEN obj->>'$.university' END AS university,
       CASE WHEN k_year IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN (obj->>'$.graduation_year')::double END
         AS graduation_year,
       CASE WHEN obj IS NULL OR wrong THEN line END AS corrupt
FROM w
"""

JSON_LANDING_INGEST_SQL = _JSON_PARSED_SQL + r"""
SELECT file_name, line_no, obj->>'$.student_ref' AS student_ref, (obj->>'$.age')::double AS age,
       (obj->>'$.gpa')::double AS gpa, (obj->>'$.salary')::double AS salary, obj->>'$.major' AS major,
       obj->>'$.university' AS university, (obj->>'$.graduation_year')::double AS graduation_year, landed_at
FROM w
WHERE obj IS NOT NULL AND NOT wrong AND coalesce(obj->>'$.student_ref', '') <> ''
"""

LANDING_MERGE_CURRENT_SQL = (
    "WITH c AS (" + CSV_LANDING_INGEST_SQL + "),\nj AS (" + JSON_LANDING_INGEST_SQL + """),
cand AS (
  SELECT student_ref, age, gpa, salary, major, university, graduation_year, loaded_at AS updated_at,
         'graduates' AS origin, 0 AS rnk, '' AS f, 0 AS l, record_id AS rec
  FROM graduates
  UNION ALL
  SELECT student_ref, age, gpa, salary, major, university, graduation_year, landed_at,
         'landing', 1, file_name, line_no, 0
  FROM c
  UNION ALL
  SELECT student_ref, age, gpa, salary, major, university, graduation_year, landed_at,
         'landing', 1, file_name, line_no, 0
  FROM j)
SELECT student_ref, age, gpa, salary, major, university, graduation_year, updated_at, origin
FROM (SELECT *, row_number() OVER (PARTITION BY student_ref
                                   ORDER BY updated_at DESC, rnk DESC, f DESC, l DESC, rec DESC) AS rn
      FROM cand)
WHERE rn = 1
"""
)

LANDING_REJECT_SUMMARY_SQL = r"""
WITH u AS (
  SELECT file_name, line_no, any_value(line) AS line, count(*) AS copies
  FROM landing_lines GROUP BY file_name, line_no),
files AS (SELECT file_name, max(copies)::int AS listed, count(*) AS lines FROM u GROUP BY file_name),
good AS (
  SELECT file_name, count(*) AS good FROM (""" + CSV_LANDING_INGEST_SQL + """) GROUP BY file_name
  UNION ALL
  SELECT file_name, count(*) FROM (""" + JSON_LANDING_INGEST_SQL + """) GROUP BY file_name),
skips AS (
  SELECT file_name,
         count(*) FILTER (WHERE line_no = 1 OR regexp_replace(line, '\\r$', '') = ''
                          OR starts_with(regexp_replace(line, '\\r$', ''), '#')) AS skipped_csv,
         count(*) FILTER (WHERE line = '') AS skipped_json
  FROM u GROUP BY file_name),
heads AS (
  SELECT file_name, bool_or(bad_header) AS bad_header FROM (""" + _CSV_PARSED_SQL + """ SELECT * FROM h) GROUP BY file_name)
SELECT f.file_name, CASE WHEN f.file_name LIKE '%.csv' THEN 'csv' ELSE 'jsonl' END AS format, f.listed, f.lines,
       CASE WHEN coalesce(hd.bad_header, false) THEN 1
            WHEN f.file_name LIKE '%.csv' THEN s.skipped_csv ELSE s.skipped_json END AS skipped,
       coalesce(g.good, 0) AS good,
       f.lines - coalesce(g.good, 0) - CASE WHEN coalesce(hd.bad_header, false) THEN 1
            WHEN f.file_name LIKE '%.csv' THEN s.skipped_csv ELSE s.skipped_json END AS bad,
       coalesce(hd.bad_header, false) AS bad_header
FROM files f JOIN skips s USING (file_name) LEFT JOIN (SELECT file_name, sum(good) AS good FROM good GROUP BY 1) g USING (file_name)
LEFT JOIN heads hd USING (file_name)
"""

LANDING_STREAM_INGEST_SQL = (
    "SELECT * FROM (" + CSV_LANDING_INGEST_SQL + ") UNION ALL SELECT * FROM (" + JSON_LANDING_INGEST_SQL + ")"
)


def delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every announced or landed file with its last announcement, the lines that landed, and whether all of them did."""
    told = current.latest(table(spark, tables_dir, "landing_manifest"), "file_name", ["announced_at"], values=["expected_lines"])
    landed = lines(spark, tables_dir).select("file_name", "line_no").distinct().groupBy("file_name").agg(F.count("*").alias("landed"))
    expected, n = F.col("expected_lines"), F.coalesce("landed", F.lit(0))
    status = (
        F.when(F.col("announced_at").isNull(), "unannounced").when(n == 0, "missing").when(expected.isNull(), "uncounted")
        .when(n < expected, "short").when(n > expected, "long").otherwise("complete")
    )
    return told.join(landed, "file_name", "full").select("file_name", "announced_at", "expected_lines", n.alias("landed_lines"), status.alias("status"))


LANDING_DELIVERY_CHECK_SQL = """
WITH told AS (
  SELECT * FROM landing_manifest QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY announced_at DESC) = 1),
landed AS (SELECT file_name, count(DISTINCT line_no) AS n FROM landing_lines GROUP BY file_name)
SELECT coalesce(t.file_name, l.file_name) AS file_name, announced_at, expected_lines, coalesce(n, 0) AS landed_lines,
       CASE WHEN announced_at IS NULL THEN 'unannounced' WHEN n IS NULL THEN 'missing' WHEN expected_lines IS NULL THEN 'uncounted'
            WHEN n < expected_lines THEN 'short' WHEN n > expected_lines THEN 'long' ELSE 'complete' END AS status
FROM told t FULL JOIN landed l ON t.file_name = l.file_name
"""
