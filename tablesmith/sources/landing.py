"""Landed CSV and JSON-lines files, one row per line, parsed and validated.

Input rows are ``(file_name, line_no, line, landed_at)``. A file listed twice
appears with all its rows twice; it is counted once.

CSV: line 1 is the header (a leading byte-order mark dropped, names trimmed
and lower-cased; it must name exactly the seven columns, in any order). A
final carriage return is dropped from every line; empty lines and lines
starting with ``#`` are skipped. Fields split on commas, honouring double
quotes with doubled quotes inside. The header is joined to the data lines of
its file by name, so each file's own column order applies.

JSON lines: every non-empty line must be one JSON object; keys match exactly;
numeric fields must hold JSON numbers and text fields JSON strings. Types are
read with Spark's VARIANT functions, which keep the JSON type of each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_decimal, json_object
from ..operators.settle import settled

COLUMNS = ["student_ref", "age", "gpa", "salary", "major", "university", "graduation_year"]
NUMERIC = ["age", "gpa", "salary", "graduation_year"]
TEXT = ["student_ref", "major", "university"]
GOOD_COLUMNS = ["file_name", "line_no", *COLUMNS, "landed_at"]
TOLERANT_COLUMNS = ["file_name", "line_no", *COLUMNS, "corrupt"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]

# A field is a quoted run (doubled quotes inside) or any text up to the next comma;
# each match starts at a comma, so the line is prefixed with one. The quantifiers are
# possessive: a quoted field of any length is matched without recursion.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
NUMERIC_VARIANT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) with ``copies`` = how often it was listed."""
    return lines.groupBy("file_name", "line_no").agg(
        F.any_value("line").alias("line"),
        F.any_value("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def file_format(name: Column) -> Column:
    return F.when(name.endswith(".csv"), "csv").when(name.endswith(".jsonl"), "jsonl")


def without_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, outer quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = f.substr(F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def csv_headers(lines: DataFrame) -> DataFrame:
    """Per CSV file the lower-case column ``names`` of its first line and ``bad_header``:
    whether they are other than exactly the expected ones."""
    clean = without_cr(F.col("line"))
    header_names = F.transform(
        csv_fields(F.regexp_replace(clean, "^\ufeff", "")), lambda x: F.lower(F.trim(x))
    )
    return lines.where(F.col("file_name").endswith(".csv") & (F.col("line_no") == 1)).select(
        "file_name",
        header_names.alias("names"),
    ).withColumn(
        "bad_header",
        ~(
            (F.size("names") == len(COLUMNS))
            & (F.array_sort("names") == F.array(*[F.lit(c) for c in sorted(COLUMNS)]))
        ),
    )


def csv_lines(lines: DataFrame) -> DataFrame:
    """CSV data lines with their file's header resolved.

    Adds ``clean`` (the line without a final CR), ``skipped``, ``fields``,
    ``bad_header``, ``field_count_ok``, raw text per column (``t_<col>``)
    and ``listed`` (copies of the line).
    """
    uniq = unique_lines(lines.where(F.col("file_name").endswith(".csv")))
    uniq = uniq.withColumn("clean", without_cr(F.col("line")))
    headers = csv_headers(uniq)
    data = uniq.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    data = data.withColumn(
        "skipped", (F.col("clean") == "") | F.col("clean").startswith("#")
    ).withColumn("fields", csv_fields(F.col("clean")))
    data = data.withColumn("field_count_ok", F.size("fields") == F.size("names"))
    for c in COLUMNS:
        pos = F.array_position(F.col("names"), F.lit(c))
        data = data.withColumn(
            f"t_{c}",
            F.when(F.col("field_count_ok") & (pos > 0), F.element_at("fields", pos.cast("int"))),
        )
    return data


def _csv_values(data: DataFrame) -> DataFrame:
    """Typed values and per-line checks of CSV data lines."""
    out = data
    bad_number = F.lit(False)
    for c in NUMERIC:
        t = F.col(f"t_{c}")
        nonempty = t.isNotNull() & (t != "")
        bad_number = bad_number | (nonempty & ~is_decimal(t))
        out = out.withColumn(c, F.when(nonempty & is_decimal(t), t.try_cast("double")))
    for c in TEXT:
        t = F.col(f"t_{c}")
        out = out.withColumn(c, F.when(t != "", t))
    reason = (
        F.when(F.col("bad_header"), "bad_header")
        .when(~F.col("field_count_ok"), "field_count")
        .when(bad_number, "bad_number")
        .when(F.col("student_ref").isNull(), "missing_student_ref")
    )
    return settled(out.withColumn("_bad_number", bad_number).withColumn(
        "reason", F.when(~F.col("skipped") | F.col("bad_header"), reason)
    ))


def parse_csv(lines: DataFrame) -> DataFrame:
    """Every CSV line after the header with ``skipped``, typed values and ``reason``
    (null for good lines), plus ``listed`` and ``bad_header`` per file."""
    return _csv_values(csv_lines(lines))


def json_lines(lines: DataFrame) -> DataFrame:
    """JSON lines with typed values and ``reason`` (null for good lines)."""
    uniq = unique_lines(lines.where(F.col("file_name").endswith(".jsonl")))
    v = json_object(F.col("line"))
    out = uniq.withColumn("clean", F.col("line")).withColumn("_v", v).withColumn(
        "skipped", F.col("line") == ""
    ).withColumn("bad_header", F.lit(False))
    is_object = F.col("_v").isNotNull()
    wrong = F.lit(False)
    for c in COLUMNS:
        sub = F.variant_get(F.col("_v"), f"$.{c}", "variant")
        kind = F.schema_of_variant(sub)
        present = sub.isNotNull() & (kind != "VOID")
        if c in NUMERIC:
            ok = F.regexp_like(kind, F.lit(NUMERIC_VARIANT_TYPES))
            value = F.when(ok, F.try_variant_get(F.col("_v"), f"$.{c}", "double"))
        else:
            ok = kind == "STRING"
            value = F.when(ok, F.try_variant_get(F.col("_v"), f"$.{c}", "string"))
        wrong = wrong | (present & ~F.coalesce(ok, F.lit(False)))
        out = out.withColumn(c, F.when(is_object, value))
    reason = (
        F.when(~is_object, "bad_json")
        .when(wrong, "wrong_type")
        .when(F.col("student_ref").isNull() | (F.col("student_ref") == ""), "missing_student_ref")
    )
    return settled(out.withColumn("_not_object", ~is_object).withColumn("_wrong", wrong).withColumn(
        "reason", F.when(~F.col("skipped"), reason)
    ))


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("skipped") & F.col("reason").isNull()).select(*GOOD_COLUMNS)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def tolerant_csv(lines: DataFrame) -> DataFrame:
    """Tolerant read of the CSV files: every data line, malformed ones visible in ``corrupt``.

    A line with the header's field count gives its fields by name (numbers
    that are not decimal become null), also where the header names other
    columns than expected; any other line gives null fields. ``corrupt`` holds
    the line whenever a field could not be read.
    """
    parsed = parse_csv(lines).where(~F.col("skipped"))
    whole = F.coalesce(F.col("field_count_ok"), F.lit(False))
    cols = [F.when(whole, F.col(c)).alias(c) for c in COLUMNS]
    corrupt = F.when(~whole | F.col("_bad_number"), F.col("clean"))
    return parsed.select("file_name", "line_no", *cols, corrupt.alias("corrupt"))


def tolerant_json(lines: DataFrame) -> DataFrame:
    """Tolerant read of the JSON-lines files: wrong types become null and mark ``corrupt``."""
    parsed = json_lines(lines).where(~F.col("skipped"))
    corrupt = F.when(F.col("_not_object") | F.col("_wrong"), F.col("line"))
    return parsed.select("file_name", "line_no", *COLUMNS, corrupt.alias("corrupt"))


def reject_summary(lines: DataFrame) -> DataFrame:
    """Per file: format, times listed, lines, skipped, good and bad lines, bad header.

    Header, empty and comment lines are skipped; every line of a CSV file with
    a bad header other than the header itself is bad.
    """
    files = unique_lines(lines).groupBy("file_name").agg(
        F.max("copies").cast("int").alias("listed"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )
    cols = ["file_name", "skipped", "reason"]
    both = parse_csv(lines).select(*cols).unionByName(json_lines(lines).select(*cols))
    counts = both.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("bad"),
        F.count_if(~F.col("skipped") & F.col("reason").isNull()).cast("long").alias("good"),
    )
    headers = csv_headers(unique_lines(lines)).select("file_name", "bad_header")
    out = files.join(counts, "file_name", "left").join(headers, "file_name", "left")
    good = F.coalesce(F.col("good"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("bad"), F.lit(0)).cast("long")
    return out.select(
        "file_name",
        file_format(F.col("file_name")).alias("format"),
        "listed",
        "lines",
        (F.col("lines") - good - bad).alias("skipped"),
        good.alias("good"),
        bad.alias("bad"),
        F.coalesce(F.col("bad_header"), F.lit(False)).alias("bad_header"),
    )
