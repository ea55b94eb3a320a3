"""Streaming jobs over the intake change log.

- ``FirstCopies``: drop producer retries, keeping the earliest-arriving copy
  of each message, with the seen ids kept for one hour of arrival time.
- ``hourly_salary_profile``: tumbling one-hour event-time windows of valid
  upserts, emitted once the watermark (two hours behind the latest event time)
  has passed them.
- ``perturbed_upserts`` / ``split_perturbed``: valid upserts with noise and
  anomalies on salary, keyed on message_id so retries get the same values.
- ``merge_batch``: the per-batch merge into the keyed current-state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.draws import Draws
from ..operators.keyed import KeyedTable
from ..sources import intake
from .perturb import perturb_values

RETRY_STATE_TTL_MS = 3600 * 1000
EVENT_COLUMNS = [
    "message_id", "topic_partition", "offset", "event_time", "arrival_time",
    "student_ref", "op", "schema_version", "payload",
]
PERTURBED_COLUMNS = [
    "topic_partition", "offset", "message_id", "event_time", "student_ref",
    "age", "gpa", "salary", "major", "university", "graduation_year",
]


class FirstCopies:
    """Drop producer retries from a stream read in arrival order.

    Each micro-batch keeps, per message_id, its earliest copy (arrival time,
    then partition and offset) with a partial aggregation, drops messages
    already seen in earlier batches by an anti-join with the ids of the last
    hour of arrivals, and writes the survivors to ``out/batch=<id>``. The seen
    ids are kept as a versioned table of (message_id, first arrival) trimmed
    to one hour behind the newest arrival, so the state stays bounded. Every
    batch overwrites only its own folders, so a restarted batch is idempotent.
    """

    def __init__(self, spark, root: str, ttl_seconds: int = RETRY_STATE_TTL_MS // 1000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ttl_seconds = ttl_seconds
        self.seen = KeyedTable(spark, f"{self.root}/seen", "message_id", ["arrival_time"])

    @property
    def out_path(self) -> str:
        return f"{self.root}/out"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        order = ["arrival_time", "topic_partition", "offset"]
        rest = [c for c in EVENT_COLUMNS if c not in ("message_id", *order)]
        firsts = batch.groupBy("message_id").agg(
            F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_f")
        ).select("message_id", *[F.col("_f")[c].alias(c) for c in order + rest])
        previous = self.seen.read(before=batch_id)
        new = firsts if previous is None else firsts.join(previous.select("message_id"), "message_id", "left_anti")
        new = new.select(*EVENT_COLUMNS).persist()
        new.write.mode("overwrite").parquet(f"{self.out_path}/batch={batch_id}")
        horizon = batch.select(F.max("arrival_time")).scalar() - F.expr(f"INTERVAL {self.ttl_seconds} SECONDS")
        ids = new.select("message_id", "arrival_time")
        kept = ids if previous is None else previous.unionByName(ids)
        kept.where(F.col("arrival_time") >= horizon).write.mode("overwrite").parquet(
            self.seen.run_path(0, batch_id)
        )
        new.unpersist()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.out_path).select(*EVENT_COLUMNS)


def hourly_salary_profile(events: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Per one-hour window of event time: kept events, non-null salaries and their mean.

    Retries carry the same event time, so they are dropped within the watermark.
    """
    deduped = events.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["message_id"])
    parsed = intake.parse_events(deduped).where(F.col("valid") & (F.col("op") == "upsert"))
    windows = parsed.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("salary").alias("salaries"),
        F.avg("salary").alias("mean_salary"),
    )
    return windows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "events",
        "salaries",
        "mean_salary",
    )


def split_perturbed(
    parsed: DataFrame, draws: Draws, noise_level: float = 0.1, fraction: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """(valid upserts with perturbed salary, invalid events with their error) of parsed events."""
    good = parsed.where(F.col("valid") & (F.col("op") == "upsert"))
    perturbed = perturb_values(good, "salary", "message_id", draws, noise_level, fraction, "spike_dip")
    bad = parsed.where(~F.col("valid")).select("topic_partition", "offset", "message_id", "event_time",
                                               "student_ref", "op", "error")
    return perturbed.select(*PERTURBED_COLUMNS), bad


def perturbed_upserts(
    events: DataFrame, draws: Draws, noise_level: float = 0.1, fraction: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """(valid upserts with perturbed salary, invalid events with their error)."""
    return split_perturbed(intake.parse_events(events), draws, noise_level, fraction)


def merge_batch(
    batch: DataFrame, batch_id: int, state: KeyedTable, quarantine_path: str, order: list[str]
) -> None:
    """Merge one micro-batch of raw events into the keyed state; quarantine invalid ones."""
    parsed = intake.parse_events(batch, keep=["arrival_time"]).persist()
    parsed.where(~F.col("valid")).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
    valid = parsed.where(F.col("valid"))
    winners = valid.select(
        "student_ref", *order, "op", "age", "gpa", "salary", "currency", "major",
        "university", "graduation_year", "message_id",
    )
    state.merge(winners, version=batch_id)
    parsed.unpersist()
