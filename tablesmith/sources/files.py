"""Table sinks and file sources: Parquet and CSV with exact round trips.

CSV fields are written so that every value survives a write and a read with the
same schema: a null is nothing and an empty string ``""``; texts with commas,
quotes, line breaks or outer spaces are quoted, with quotes doubled; timestamps
carry microseconds and their offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The null marker on read is a control character that never appears in the
# data, so an unquoted empty field reads as null and a quoted one as "".
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# Where every record is one line, a file can be read by many tasks.
CSV_LINE_OPTIONS = CSV_READ_OPTIONS | {"multiLine": "false", "lineSep": "\n"}

FORMATS = ("parquet", "csv")


def _quoted(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'^\z|[,"\r\n]|^\s|\s\z'), quoted).otherwise(text)


def csv_lines(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as CSV lines in column ``value``; the first of every partition, so of every file, follows the header line."""
    fields = []
    for f in df.schema:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            text = _quoted(value)
        elif isinstance(f.dataType, TimestampType):
            text = F.date_format(value, TIMESTAMP_FORMAT)
        else:
            text = value.cast("string")
        fields.append(F.coalesce(text, F.lit("")))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    header = F.when(place == 0, F.lit(",".join(df.columns) + "\n")).otherwise("")
    return df.select(F.concat(header, F.concat_ws(",", *fields)).alias("value"))


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", partitions: int | None = 8, spread: bool = False
) -> None:
    """Replace ``path`` with ``df`` in at most ``partitions`` files.

    By default ``coalesce`` lowers the partition count and moves no rows
    through a shuffle, but it also runs the whole input plan in only
    ``partitions`` tasks. ``spread=True`` keeps the input plan on all its
    partitions and moves finished rows to the ``partitions`` writers through
    a shuffle: the better choice when computing rows costs more than moving
    them, as in generation. ``partitions=None`` keeps the input's own
    parallelism, which suits large outputs. CSV lines are formatted here and
    written as text, since Spark's CSV writer leaves outer spaces bare.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}")
    if not partitions:
        out = df
    elif spread:
        out = df.repartition(partitions)
    else:
        out = df.coalesce(partitions)
    if fmt == "parquet":
        out.write.mode("overwrite").parquet(path)
    else:
        csv_lines(out).write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of the CSV files at ``path`` holds a line break: a quote that a line opens is then left open at its end."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(lines.agg(F.max((quotes % 2 == 1) | F.contains("value", F.lit("\r")))).first()[0])


def read_table(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None
) -> DataFrame:
    """Read a folder written by :func:`write_table`; CSV needs the schema.

    CSV files are shared out among tasks in blocks unless a field holds a line break. Finding that out takes one pass over the text.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading CSV needs an explicit schema")
        options = CSV_READ_OPTIONS if _has_line_breaks(spark, path) else CSV_LINE_OPTIONS
        return spark.read.schema(schema).options(**options).csv(path)
    raise ValueError(f"unknown format {fmt!r}")


def data_files(spark: SparkSession, path: str) -> int:
    """Number of data files in a written folder (hidden and marker files excluded)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    count = 0
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            count += 1
    return count
