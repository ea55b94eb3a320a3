"""Intake change events: normalize the operation, decode and validate the JSON
payload by schema version.

The payload is parsed once with ``from_json`` into text fields (a JSON number
keeps its text, a JSON string its decoded content), so numbers written as text
are accepted and anything else in a numeric field is caught. A second small
parse reads the nested ``annual_salary`` object of version 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_decimal, json_object
from ..operators.settle import settled

NUMERIC_KEYS = ["age", "gpa", "salary", "graduation_year"]
TEXT_KEYS = ["major", "university"]
PAYLOAD_SCHEMA = (
    "age string, gpa string, salary string, major string, university string, "
    "graduation_year string, annual_salary string"
)
AMOUNT_SCHEMA = "amount string, currency string"
OPS = ("upsert", "delete")

PARSED_COLUMNS = [
    "topic_partition", "offset", "message_id", "event_time", "op", "valid", "error",
    "student_ref", "age", "gpa", "salary", "major", "university", "graduation_year", "currency",
]


def normalized_op(op: Column) -> Column:
    return F.lower(F.trim(op))


def _bad_number(text: Column) -> Column:
    return text.isNotNull() & ~is_decimal(text)


def parse_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per event with the normalized op, ``valid``, ``error`` and decoded fields.

    error: ``bad_op`` unless the op is upsert or delete; for upserts
    ``bad_json`` unless the payload is one JSON object, ``bad_number`` if a
    numeric field holds neither a JSON number nor decimal text. Deletes need
    no payload. Fields are null for deletes and invalid events. Columns named
    in ``keep`` (such as ``arrival_time``) are carried along.
    """
    op = normalized_op(F.col("op"))
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    amount = F.from_json(p["annual_salary"], AMOUNT_SCHEMA)
    staged = events.select(
        "*",
        op.alias("_op"),
        json_object(F.col("payload")).isNotNull().alias("_object"),
        p.alias("_p"),
        amount.alias("_a"),
    )
    pf = F.col("_p")
    numeric_texts = [pf[k] for k in NUMERIC_KEYS] + [F.col("_a")["amount"]]
    any_bad = F.lit(False)
    for t in numeric_texts:
        any_bad = any_bad | F.coalesce(_bad_number(t), F.lit(False))
    is_upsert = F.col("_op") == "upsert"
    error = (
        F.when(~F.col("_op").isin(*OPS), F.lit("bad_op"))
        .when(is_upsert & ~F.col("_object"), F.lit("bad_json"))
        .when(is_upsert & any_bad, F.lit("bad_number"))
    )
    staged = staged.withColumn("error", error)
    good_upsert = is_upsert & F.col("error").isNull()
    v2 = F.col("schema_version") == 2
    salary_text = F.when(v2, F.col("_a")["amount"]).otherwise(pf["salary"])

    def num(text: Column) -> Column:
        return F.when(good_upsert, text.try_cast("double"))

    out = staged.select(
        *(keep or []),
        "topic_partition",
        "offset",
        "message_id",
        "event_time",
        F.col("_op").alias("op"),
        F.col("error").isNull().alias("valid"),
        "error",
        "student_ref",
        num(pf["age"]).alias("age"),
        num(pf["gpa"]).alias("gpa"),
        num(salary_text).alias("salary"),
        F.when(good_upsert, pf["major"]).alias("major"),
        F.when(good_upsert, pf["university"]).alias("university"),
        num(pf["graduation_year"]).alias("graduation_year"),
        F.when(good_upsert & v2, F.col("_a")["currency"]).alias("currency"),
    )
    return settled(out)


def payload_keys(events: DataFrame) -> DataFrame:
    """Events with ``has_salary`` and ``has_annual_salary``: upsert payloads that are
    JSON objects holding that key, even with a null value."""
    keys = F.when(json_object(F.col("payload")).isNotNull(), F.json_object_keys(F.col("payload")))
    upsert = normalized_op(F.col("op")) == "upsert"
    return events.withColumn(
        "has_salary", upsert & F.coalesce(F.array_contains(keys, "salary"), F.lit(False))
    ).withColumn(
        "has_annual_salary", upsert & F.coalesce(F.array_contains(keys, "annual_salary"), F.lit(False))
    )
