"""Running streaming queries to exactly-once sinks.

File sinks keep a commit log next to their output (``_spark_metadata``); with
a checkpoint location a restarted query resumes from the last committed
offsets, so no input is lost or written twice. ``availableNow`` processes what
has arrived and stops, which suits scheduled runs; a long-running job passes a
processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> None:
    """Write ``stream`` to a file sink at ``path`` and wait for the run to finish."""
    query = (
        stream.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(path)
    )
    query.awaitTermination()


def run_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> None:
    """Hand every micro-batch to ``handle(batch, batch_id)``.

    A restarted query may hand the same batch id again; ``handle`` must then
    overwrite what that batch wrote before, which the jobs here do by writing
    each batch to its own folder.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
