"""Continuous ingestion of landed files.

Landed lines arrive as a stream, each file whole within one micro-batch (a
file is the unit the source commits). Every micro-batch is parsed with the
batch rules of ``sources.landing``; files already ingested under the same
name are skipped. Each batch writes its good rows, its quarantined lines and
the names of the files it ingested into its own ``batch=<id>`` folders, so a
restarted batch overwrites its own output and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import landing


class LandingIngest:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def good_path(self) -> str:
        return f"{self.root}/good"

    def _seen_before(self, batch_id: int) -> DataFrame | None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/files")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        seen = self.spark.read.parquet(f"{self.root}/files")
        return seen.where(F.col("batch") < batch_id).select("file_name").distinct()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", "line_no", "line", "landed_at")
        seen = self._seen_before(batch_id)
        if seen is not None:
            lines = lines.join(seen, "file_name", "left_anti")
        csv = landing.parse_csv(lines)
        js = landing.json_lines(lines)
        parsed = csv.unionByName(js, allowMissingColumns=True).persist()
        landing.good_rows(parsed).write.mode("overwrite").parquet(f"{self.good_path}/batch={batch_id}")
        landing.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        lines.select("file_name").distinct().write.mode("overwrite").parquet(f"{self.root}/files/batch={batch_id}")
        parsed.unpersist()

    def good_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.good_path).drop("batch").select(*landing.GOOD_COLUMNS)
