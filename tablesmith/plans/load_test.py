"""A synthetic intake log for load tests: as late, repeated, skewed and faulty as the real one, without its people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.draws import FAST, Draws
from ..operators import metadata, ordered
from ..operators.empirical import Empirical, quantiles
from ..session import job_dir
from ..sources import intake as events
from . import intake

SEED = 42
#: Numbers of a record with their decimal places, and its columns of few different values.
DIGITS = {"age": 1, "gpa": 2, "salary": 2}
LABELS = ["major", "university", "graduation_year", "currency"]
#: Messages that one row stands for until it is unfolded, and rows that one task numbers, about.
SLICE, SPAN = 10_000, 100_000
#: A retry follows its first copy within a minute.
LONGEST_RETRY = 60_000_000
COLUMNS = ["message_id", "topic_partition", "offset", "event_time", "arrival_time", "student_ref", "op", "schema_version", "payload"]


def first_copies(log: DataFrame) -> DataFrame:
    """The first copy of every message with ``copies`` and ``retried``, the microseconds until its last copy arrived."""
    rest = [c for c in COLUMNS if c not in ("arrival_time", "topic_partition", "offset", "message_id")]
    first = F.min(F.struct("arrival_time", "topic_partition", "offset", *rest)).alias("first")
    found = log.groupBy("message_id").agg(first, F.count(F.lit(1)).alias("copies"), F.max("arrival_time").alias("last"))
    late = F.unix_micros("last") - F.unix_micros("first.arrival_time")
    return found.select("message_id", "first.*", "copies", late.alias("retried"))


def _students(firsts: DataFrame, messages: int) -> DataFrame:
    """``message_id`` from 1 to ``messages`` and ``student``: as many students with each number of messages as in the real log.

    Students with equally many messages form one row, of which there are fewer than the root of twice the messages. Such a row is cut into
    slices before it is unfolded, so neither a busy student nor a common number burdens one task.
    """
    sizes = firsts.groupBy("student_ref").agg(F.count(F.lit(1)).alias("size")).groupBy("size").agg(F.count(F.lit(1)).alias("students"))
    earlier = Window.orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("size") * F.col("students")
    sizes = sizes.select(
        "size", total.alias("total"), F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias("start"),
        F.coalesce(F.sum("students").over(earlier), F.lit(0)).alias("first"),
    )
    slice_rows = max(SLICE, messages // 1_000_000)
    slices = sizes.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(slice_rows).cast("long"))))
    tasks = max(firsts.sparkSession.sparkContext.defaultParallelism, messages // 1_000_000)
    slices = slices.repartition(tasks)
    rows = slices.withColumn("at", F.explode(F.sequence("at", F.least(F.col("at") + slice_rows, F.col("total")) - 1)))
    return rows.select((F.col("start") + F.col("at") + 1).alias("message_id"), (F.col("first") + F.floor(F.col("at") / F.col("size"))).alias("student"))


def _record() -> Column:
    """The record as JSON text in the layout of its schema version, without the age if that is to be a bad number."""
    nested, bad_number = F.col("schema_version") == 2, F.col("error").eqNullSafe("bad_number")
    return F.to_json(F.struct(
        "student_ref", F.when(~bad_number, F.col("age")).alias("age"), "gpa", F.when(~nested, F.col("salary")).alias("salary"),
        "major", "university", "graduation_year", F.when(nested, F.struct(F.col("salary").alias("amount"), "currency")).alias("annual_salary"),
    ))


def _payload() -> Column:
    """The payload of a message with its ``record``, and with the fault that ``error`` names."""
    record = F.col("record")
    return (
        F.when(F.col("bare"), F.lit(None))
        .when(events.normalized_op(F.col("op")) == "delete", F.to_json(F.struct("student_ref")))
        .when(F.col("error") == "bad_json", F.substring(record, F.lit(1), F.length(record) - 1))
        .when(F.col("error") == "bad_number", F.concat(F.lit('{"age":"unknown",'), F.substring(record, F.lit(2), F.length(record))))
        .otherwise(record)
    )


def _measured(firsts: DataFrame) -> Row:
    """Distributions of times and numbers over the first copies, and the share of missing numbers."""
    good = F.col("valid") & (F.col("op") == "upsert")
    times = {"event_time": F.unix_micros("event_time"), "delay": F.unix_micros("arrival_time") - F.unix_micros("event_time")}
    times["retried"] = F.when(F.col("copies") > 1, F.col("retried"))
    numbers = {c: F.when(good, F.col(c)) for c in DIGITS}
    return firsts.agg(
        F.count(F.lit(1)).alias("messages"), F.sum("copies").alias("rows"), F.max("topic_partition").alias("last_partition"),
        *[quantiles(v).alias(c) for c, v in (times | numbers).items()],
        *[F.avg(F.when(good, F.col(c).isNull().cast("double"))).alias(f"no_{c}") for c in DIGITS],
    ).first()


def _new_name(firsts: DataFrame) -> str:
    """A beginning of names that no student has."""
    name = "SYN-"
    while not firsts.where(F.col("student_ref").startswith(name)).isEmpty():
        name += "SYN-"
    return name


def synthetic_log(log: DataFrame, root: str, draws: Draws) -> DataFrame:
    """As many messages as ``log`` has, and retries, in the same columns; ``draws`` fixes every row.

    Times, delays, numbers and labels are drawn one by one from their own distributions, so no message repeats a real one. Students
    get new names. All messages of a student are in one partition, and there are as many partitions as in ``log``. An empty log
    gives an empty one. Each partition of the result holds one stretch of arrival time, in order. The parsed first copies are written to
    ``root``/messages, since every distribution is taken from them, and the new rows to ``root``/unnumbered.
    """
    firsts = first_copies(log).withColumns({"stored_op": F.col("op"), "bare": F.col("payload").isNull()})
    events.parse_events(firsts, keep=["stored_op", "schema_version", "bare", "arrival_time", "copies", "retried"]).write.parquet(f"{root}/messages")
    firsts = log.sparkSession.read.parquet(f"{root}/messages")
    real = _measured(firsts)
    if not real["messages"]:
        return log.select(*COLUMNS).limit(0)

    def with_draws(rows: DataFrame, columns: list[str], key: Column | str = "message_id") -> DataFrame:
        """``rows`` with a draw for each of ``columns``, computed once although ``drawn`` uses it several times."""
        return rows.withColumns({f"u_{c}": draws.unit(key, c) for c in columns})

    def drawn(column: str, digits: int | None = None) -> Column:
        return Empirical(tuple(real[column] or ()), digits).at(F.col(f"u_{column}"))

    again = 1 - real["messages"] / real["rows"]
    retries = F.floor(F.log(draws.unit("message_id", "retries")) / F.log(F.lit(again))) if again else F.lit(0)
    gap = F.greatest(F.lit(1), F.least(F.lit(LONGEST_RETRY), drawn("retried").cast("long")))
    rows = _students(firsts, real["messages"])
    shapes = firsts.groupBy(F.struct(F.col("stored_op").alias("op"), "schema_version", "error", "bare").alias("label")).agg(F.count(F.lit(1)).alias("weight"))
    rows = metadata.sample_labels(rows, draws.unit("message_id", "shape"), shapes, "shape").select("*", "shape.*")
    upserts = firsts.where("valid AND op = 'upsert'")
    for c in LABELS:
        known = upserts.where("schema_version = 2") if c == "currency" else upserts
        weights = known.groupBy(F.col(c).alias("label")).agg(F.count(F.lit(1)).alias("weight"))
        none = log.sparkSession.range(1).select(F.lit(None).cast(firsts.schema[c].dataType).alias("label"), F.lit(1e-9).alias("weight"))
        rows = metadata.sample_labels(rows, draws.unit("message_id", c), weights.union(none), c)
    labels = ["op", "schema_version", "error", "bare", *LABELS]
    rows = with_draws(rows, ["event_time", "delay"]).select(
        "message_id", *labels, F.concat(F.lit(_new_name(firsts)), F.lpad(F.col("student").cast("string"), 12, "0")).alias("student_ref"),
        drawn("event_time").cast("long").alias("event"), drawn("delay").cast("long").alias("delay"),
        F.explode(F.sequence(F.lit(0).cast("long"), retries.cast("long"))).alias("copy"),
    )
    arrival = F.col("event") + F.col("delay") + F.when(F.col("copy") > 0, gap).otherwise(0)
    rows = with_draws(rows, ["retried"], F.concat_ws("/", "message_id", "copy")).select(
        "message_id", *labels, F.pmod(F.xxhash64("student_ref"), F.lit(real["last_partition"] + 1)).cast("int").alias("topic_partition"),
        F.timestamp_micros("event").alias("event_time"), F.timestamp_micros(arrival).alias("arrival_time"), "student_ref", "copy",
    )
    # Numbering reads the rows twice.
    rows.write.parquet(f"{root}/unnumbered")
    rows = log.sparkSession.read.parquet(f"{root}/unnumbered")
    width = max(1, (real["event_time"][-1] - real["event_time"][0]) * SPAN // real["rows"])
    span = F.floor(F.unix_micros("arrival_time") / F.lit(width))
    rows = ordered.numbered(rows, "topic_partition", ["arrival_time", "message_id", "copy"], span, "offset")
    # Spark runs the plan below this step twice to find the ranges; the costly columns come after it.
    rows = rows.repartitionByRange("arrival_time").sortWithinPartitions("arrival_time", "topic_partition", "offset")
    numbers = {c: F.when(draws.unit("message_id", c, 1) >= (real[f"no_{c}"] or 0.0), drawn(c, d)) for c, d in DIGITS.items()}
    rows = with_draws(rows, list(DIGITS)).withColumns(numbers).withColumn("record", _record()).withColumn("payload", _payload())
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in log.select(*COLUMNS).schema])


def intake_log_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A synthetic message log like the real intake log, written as a table that the intake jobs can read as a stream.

    Each file holds one stretch of arrival time, and file names rise with it.
    """
    root = job_dir(spark, "intake_log")
    made = synthetic_log(intake.events(spark, tables_dir), root, Draws(SEED, FAST))
    made.write.parquet(f"{root}/log")
    return spark.read.parquet(f"{root}/log")
