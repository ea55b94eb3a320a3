"""Salaries in the intake stream that jump or drop sharply against the same student's previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.current import latest
from ..operators.keyed import KeyedTable
from ..operators.previous import with_previous
from ..sources import intake
from .intake import FirstCopies

#: A salary at least so many times the previous one is a spike, at most so many times it is a dip.
SPIKE, DIP = 3.0, 0.3
MEMORY = "INTERVAL 7 DAYS"
KEYS = ["student_ref", "currency"]
ORDER = ["arrival_time", "topic_partition", "offset"]
FLAGS = ["message_id", "student_ref", "arrival_time", "currency", "previous_salary", "salary", "kind"]


def salaries(events: DataFrame) -> DataFrame:
    """Valid upserts with a salary above 0, as rows (message_id, keys, order, salary)."""
    parsed = intake.parse_events(events, keep=["arrival_time"])
    return parsed.where("valid AND op = 'upsert' AND salary > 0").select("message_id", *KEYS, *ORDER, "salary")


def jumps(rows: DataFrame) -> DataFrame:
    """The rows of ``salaries`` that jump or drop against the one before them of the same student and currency, if it is at most 7 days old."""
    hour = F.date_trunc("hour", "arrival_time")
    before = F.col("previous.salary")
    kind = F.when(F.col("salary") >= SPIKE * before, "spike").when(F.col("salary") <= DIP * before, "dip")
    found = with_previous(rows, KEYS, ORDER, ["salary"], hour).withColumn("kind", kind).withColumn("previous_salary", before)
    return found.where(F.col("kind").isNotNull() & (F.col("previous.arrival_time") >= F.col("arrival_time") - F.expr(MEMORY)))


class SalaryFlags:
    """Flags a stream read in arrival order, one micro-batch after another.

    Producer retries are dropped first. The last salary of each student and currency is kept in a stored table and joins the next batch as an
    earlier row; it is dropped 7 days after it arrived. A batch that is repeated after a failure starts from the same state and
    replaces its own flags, so none is lost or repeated.
    """

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.copies = FirstCopies(spark, f"{self.root}/messages")
        self.last = KeyedTable(spark, f"{self.root}/last", "student_ref", ORDER)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.copies.handle(batch, batch_id)
        rows = salaries(self.spark.read.parquet(f"{self.copies.out_path}/batch={batch_id}"))
        earlier = self.last.read(before=batch_id)
        rows = rows.withColumn("new", F.lit(True))
        rows = (rows if earlier is None else rows.unionByName(earlier.withColumn("new", F.lit(False)))).persist()
        jumps(rows).where("new").select(*FLAGS).write.mode("overwrite").parquet(f"{self.root}/flags/batch={batch_id}")
        horizon = batch.select(F.max("arrival_time")).scalar() - F.expr(MEMORY)
        kept = latest(rows.drop("new"), KEYS, ORDER).where(F.col("arrival_time") >= horizon)
        kept.write.mode("overwrite").parquet(self.last.run_path(0, batch_id))
        rows.unpersist()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/flags").select(*FLAGS)
