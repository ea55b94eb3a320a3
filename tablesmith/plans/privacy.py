"""Data about students that may be handed out: noisy counts, and copies of all records under pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import TWO_POW_52
from ..functions.secret import keyed_digest, resolve_secret
from ..operators import current
from ..session import job_dir, table
from . import graduates

#: Ranges that numbers are counted in: lowest bound, highest bound and width. Values outside count in the nearest range.
RANGES = {"age": (15, 75, 1), "gpa": (0, 4, 0.25), "salary": (0, 200_000, 5000), "graduation_year": (1980, 2030, 1)}
LABELS = ["major", "university", "source_system"]
#: Privacy loss of the whole table of counts. Every column gets an equal part of it.
EPSILON = 1.0
#: Labels with fewer students are left out, since a rare label may name a person.
LEAST_STUDENTS = 100
#: A student's natural key wherever it stands, in a column of its own or inside a text.
REFERENCE = "STU-[0-9]+"


def fingerprint(df: DataFrame) -> str:
    """A text that changes with any row of ``df`` but not with the order of the rows."""
    a, b = F.xxhash64(*df.columns), F.xxhash64(F.lit(1), *df.columns)
    row = df.agg(F.count("*"), F.sum(a.cast("decimal(38,0)")), F.sum(b.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit(2), *df.columns))).first()
    return "|".join(map(str, row))


def laplace(u: Column, scale: float) -> Column:
    """Laplace noise of mean 0 from a uniform draw inside (0, 1)."""
    side = u - 0.5
    return -scale * F.signum(side) * F.log(1 - 2 * F.abs(side))


def private_counts(
    people: DataFrame, ranges: dict[str, tuple[float, float, float]], labels: list[str], secret: str, state: str, epsilon: float = EPSILON, least: float = LEAST_STUDENTS
) -> DataFrame:
    """Rows (column, label, lower, upper, students): how many of ``people``, one row each, have each label or a number in each range.

    A person adds one to at most one count per column, so noise of scale (columns / ``epsilon``) on every count hides whether any one person
    is in the table. Noise comes from ``secret``, ``state`` (a text that changes with the data) and the name of the count, so asking again
    does not help to average it out. Every range has a row, also if no one is in it; labels with less than ``least`` after noise have none.
    """
    spark, scale = people.sparkSession, (len(ranges) + len(labels)) / epsilon
    cells = []
    for c, (low, high, width) in ranges.items():
        cell = F.greatest(F.lit(0), F.least(F.lit(round((high - low) / width) - 1), F.floor((F.col(c) - low) / width)))
        cell = F.when(F.col(c).isNotNull(), cell.cast("int"))
        cells.append(F.struct(F.lit(c).alias("column"), F.lit(None).cast("string").alias("label"), cell.alias("cell")))
    cells += [F.struct(F.lit(c).alias("column"), F.col(c).alias("label"), F.lit(None).cast("int").alias("cell")) for c in labels]
    counts = people.select(F.inline(F.array(*cells))).where("label IS NOT NULL OR cell IS NOT NULL").groupBy("column", "label", "cell").agg(F.count("*").alias("n"))
    empty = [(c, None, i, 0) for c, (low, high, width) in ranges.items() for i in range(round((high - low) / width))]
    counts = counts.unionByName(spark.createDataFrame(empty, "column string, label string, cell int, n long")).groupBy("column", "label", "cell").agg(F.sum("n").alias("n"))
    bits = F.conv(F.left(keyed_digest(secret, state, F.col("column"), F.col("label"), F.col("cell")), F.lit(13)), 16, 10).cast("long")
    counts = counts.withColumn("students", F.col("n") + laplace((bits + 0.5) / TWO_POW_52, scale))
    low = F.create_map(*[F.lit(v) for c, r in ranges.items() for v in (c, float(r[0]))])[F.col("column")]
    width = F.create_map(*[F.lit(v) for c, r in ranges.items() for v in (c, float(r[2]))])[F.col("column")]
    lower = low + F.col("cell") * width
    out = counts.where(F.col("label").isNull() | (F.col("students") >= least))
    return out.select("column", "label", lower.alias("lower"), (lower + width).alias("upper"), "students")


def metadata_private(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Noisy counts of graduates per label and range, each student once by their latest record. Only noisy counts are written."""
    rows = graduates.graduates(spark, tables_dir)
    people = current.latest(rows, "student_ref", ["loaded_at", "record_id"], values=[*RANGES, *LABELS])
    path = f"{job_dir(spark, 'private_metadata')}/counts"
    private_counts(people, RANGES, LABELS, resolve_secret(secret), fingerprint(rows)).write.parquet(path)
    return spark.read.parquet(path)


def pseudonym(reference: Column, secret: str) -> Column:
    """``P-`` and 32 hexadecimal digits for a reference; different references get different ones."""
    return F.concat(F.lit("P-"), F.left(keyed_digest(secret, reference), F.lit(32)))


def pseudonymized(text: Column, secret: str) -> Column:
    """``text`` with every reference in it replaced by its pseudonym; null stays null.

    The text is cut at its references. Pieces between them and pseudonyms are joined again in turn.
    """
    found = F.regexp_extract_all(text, F.lit(REFERENCE), F.lit(0))
    between = F.split(text, REFERENCE, -1)
    names = F.concat(F.transform(found, lambda r: pseudonym(r, secret)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(between, names, lambda a, b: F.concat(a, b)), "")
    return F.when(F.contains(text, F.lit("STU-")), joined).otherwise(text)


def students_pseudonymize(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Copies of graduates, landing_lines and intake_events in which no student's reference is real.

    A student's records still belong together across the copies. The copies have the columns of the originals and can be read by every job
    in their place. Returned are the references and texts of all rows with where they come from.
    """
    secret, path, parts = resolve_secret(secret), job_dir(spark, "pseudonyms"), []
    for name, text, source, position in (
        ("graduates", "comment", None, "record_id"), ("landing_lines", "line", "file_name", "line_no"), ("intake_events", "payload", "topic_partition", "offset"),
    ):
        rows = table(spark, tables_dir, name)
        own = "student_ref" in rows.columns
        rows = rows.withColumn(text, pseudonymized(F.col(text), secret))
        rows = rows.withColumn("student_ref", pseudonym(F.col("student_ref"), secret)) if own else rows
        rows.write.option("compression", "zstd").parquet(f"{path}/{name}.parquet")
        parts.append(spark.read.parquet(f"{path}/{name}.parquet").select(
            F.lit(name.split("_")[0]).alias("origin"), (F.col(source) if source else F.lit(None)).cast("string").alias("source"),
            F.col(position).cast("long").alias("position"), (F.col("student_ref") if own else F.lit(None)).cast("string").alias("student_ref"), F.col(text).alias("text"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
