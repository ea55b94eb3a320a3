"""Check of JSON payloads against a registry of their versions."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
#: Between the keys of a path inside an object. Keys may hold dots themselves.
INTO = "\x1f"


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def value_types(text: str | None) -> dict[str, str] | None:
    """The type of every value in a JSON object by its path, the object itself included; None if ``text`` is not one JSON object.

    Of a repeated key the last value counts.
    """
    try:
        value = json.loads(text, parse_constant=_refuse)
    except (TypeError, ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    found, left = {"": "object"}, [("", value)]
    while left:
        path, own = left.pop()
        for key, value in own.items():
            found[path + INTO + key] = TYPES[type(value)]
            if isinstance(value, dict):
                left.append((path + INTO + key, value))
    return found


@F.pandas_udf(MapType(StringType(), StringType()))
def _types(texts: pd.Series) -> pd.Series:
    return texts.map(value_types)


def violations(rows: DataFrame, schemas: DataFrame, payload: str = "payload", version: str = "schema_version") -> DataFrame:
    """``rows`` once for each violation, with ``path`` and ``violation``; rows that conform are left out.

    ``schemas`` has schema_version, path (a dot leads into an object), type, required and nullable. A payload of an unknown version, or
    one that is not a JSON object, has that as its only violation, without a path. What is inside an object is checked if the registry has
    an object there too. Registering a further version needs no new code.
    """
    rule = F.struct(F.concat(F.lit(INTO), F.translate("path", ".", INTO)).alias("path"), "type", "required", "nullable")
    rules = schemas.groupBy(F.col("schema_version").alias("_version")).agg(F.collect_list(rule).alias("_rules"))

    def parent(path: Column) -> Column:
        return F.regexp_replace(path, f"{INTO}[^{INTO}]*$", "")

    def broken(r: Column) -> Column:
        held = F.col("_found")[r["path"]]
        kind = F.when(held.isNull() & r["required"], "missing").when((held == "null") & ~r["nullable"], "null_value")
        return F.struct(r["path"].alias("path"), kind.when(~held.isin("null") & (held != r["type"]), "wrong_type").alias("violation"))

    def known(path: Column) -> Column:
        return F.array_contains(F.transform("_rules", lambda r: r["path"]), path)

    objects = F.concat(F.array(F.lit("")), F.transform(F.filter("_rules", lambda r: r["type"] == "object"), lambda r: r["path"]))
    checked = F.filter("_rules", lambda r: F.array_contains("_objects", parent(r["path"])) & (F.col("_found")[parent(r["path"])] == "object"))
    extra = F.filter(F.map_keys("_found"), lambda k: (k != "") & ~known(k) & F.array_contains("_objects", parent(k)))
    found = F.concat(F.filter(F.transform(checked, broken), lambda v: v["violation"].isNotNull()), F.transform(extra, lambda k: F.struct(k.alias("path"), F.lit("unregistered").alias("violation"))))
    whole = F.when(F.col("_rules").isNull(), "unknown_version").when(F.col("_found").isNull(), "bad_json")
    alone = F.array(F.struct(F.lit(None).cast("string").alias("path"), whole.alias("violation")))
    out = rows.withColumn("_found", _types(F.col(payload))).join(rules, F.col(version) == F.col("_version"), "left").withColumn("_objects", objects)
    out = out.select(*rows.columns, F.inline(F.when(whole.isNotNull(), alone).otherwise(found)))
    return out.withColumn("path", F.translate(F.substring("path", 2, 1 << 30), INTO, "."))
