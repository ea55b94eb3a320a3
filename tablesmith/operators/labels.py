"""Label spellings: group stored variants of one label by a normalized form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_label
from .attach import attach


def label_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column, normalized, raw) with the raw value's row count and
    the number of distinct raw spellings of its normalized form.

    Rows are first counted per distinct raw value (partial aggregation, so a
    dominant label costs nothing extra); only those few distinct values go
    through the Python normalizer.
    """
    stacked = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in columns])
        )
    ).where(F.col("raw").isNotNull())
    counts = stacked.groupBy("column", "raw").agg(F.count(F.lit(1)).alias("rows"))
    named = counts.withColumn("normalized", normalize_label(F.col("raw")))
    per_form = Window.partitionBy("column", "normalized")
    return named.select(
        "column",
        "normalized",
        "raw",
        F.col("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).over(per_form).cast("long").alias("variants"),
    )


def standard_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows (column, raw, standard): for every stored spelling the most frequent one of its label.

    Spellings are one label if their normalized forms are equal; ties go to the first in code point order.
    """
    variants = label_variants(df, columns)
    best = variants.groupBy("column", "normalized").agg(F.min(F.struct(-F.col("rows"), F.col("raw"))).alias("best"))
    return variants.join(best, ["column", "normalized"]).select("column", "raw", F.col("best.raw").alias("standard"))


def standardize(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """``df`` with every label in the columns of ``spellings`` replaced by its standard spelling."""
    columns = df.columns
    for c in [r[0] for r in spellings.select("column").distinct().collect()]:
        changed = spellings.filter((F.col("column") == c) & (F.col("raw") != F.col("standard")))
        df = attach(df, changed.select(F.col("raw").alias(c), F.col("standard").alias("_standard")), c)
        df = df.withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return df.select(*columns)
