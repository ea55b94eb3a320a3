"""Salary flags of a stream against one batch over the same rows, with restarts, and previous rows of a frequent key."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tablesmith.operators.previous import with_previous
from tablesmith.plans import intake
from tablesmith.streaming import jobs
from tests.helpers import rows_of, sql_rows


def test_restarts_and_batch_sizes_change_nothing(spark, odd, scratch):
    events = intake.events(spark, odd)
    cuts = [dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 9), dt.datetime(2024, 3, 11, 7), dt.datetime(2024, 3, 22), dt.datetime(2025, 1, 1)]
    for a, b in zip(cuts, cuts[1:]):
        events.where((F.col("arrival_time") >= a) & (F.col("arrival_time") < b)).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        stream = spark.readStream.schema(events.schema).parquet(f"{scratch}/source")
        found = jobs.flag_salaries(spark, stream, f"{scratch}/run")
    assert rows_of(found) == sql_rows(odd, jobs.STREAM_ANOMALY_FLAGS_SQL)


def test_previous_rows_of_a_frequent_key(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a"] * 8 + ["b", None]), t, rng.random()) for t in rng.sample(range(100_000), 2000)]
    df = spark.createDataFrame(rows, "name string, t int, x double").repartition(6)
    last, want = {}, {}
    for name, t, x in sorted(rows, key=lambda r: r[1]):
        want[t], last[name] = last.get(name), (t, x)
    out = with_previous(df, ["name"], ["t"], ["x"], F.floor(F.col("t") / 500))
    assert {r.t: r.previous and tuple(r.previous) for r in out.collect()} == want
