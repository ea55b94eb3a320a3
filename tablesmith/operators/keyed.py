"""A keyed table kept as a few runs of Parquet files, updated by merging batches.

Every merge has a version number. It writes one folder ``<first>-<last>`` with the latest row per key (by the
order columns) of the versions in that range: its own batch and the runs before it that cover no more versions.
So runs double in length, like the digits of a binary counter: each row is rewritten about log2(merges) times,
a small batch leaves the large old runs alone, and a reader takes the latest row per key over the few runs left.

A run counts once Spark has marked it with ``_SUCCESS``. A merge that is repeated after a failure starts from
the same earlier runs and replaces its own folder, so merging is idempotent. Deletions are kept as rows
(tombstones) so that an older change arriving late cannot bring a deleted key back; readers filter them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .current import latest


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: str, order: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        self._written: set[tuple[int, int]] = set()

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), root, jvm

    def run_path(self, first: int, last: int) -> str:
        return f"{self.path}/{first:020d}-{last:020d}"

    def runs(self, before: int | None = None) -> list[tuple[int, int]]:
        """(first, last) version of the runs that hold the table, newest first; strictly below ``before`` when given."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        done = [n for n in names if "-" in n and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{n}", "_SUCCESS"))]
        found = [tuple(map(int, n.split("-"))) for n in done]
        out: list[tuple[int, int]] = []
        for first, last in sorted(found, key=lambda r: (-r[1], r[0])):
            if (before is None or last < before) and (not out or last < out[-1][0]):
                out.append((first, last))
        return out

    def _rows(self, runs: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.parquet(*[self.run_path(*r) for r in runs])

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest row per key over all complete merges (of versions below ``before`` when given)."""
        runs = self.runs(before)
        if not runs:
            return None
        rows = self._rows(runs)
        return rows if len(runs) == 1 else latest(rows, self.key, self.order).select(*rows.columns)

    def merge(self, batch: DataFrame, version: int) -> None:
        """Merge ``batch`` as ``version``: the latest row per key over it and all earlier versions holds from now on."""
        earlier, joined, first = self.runs(before=version), [], version
        for run in earlier:
            if run[1] - run[0] > version - first:
                break
            joined.append(run)
            first = run[0]
        rows = batch.unionByName(self._rows(joined)) if joined else batch
        merged = latest(rows, self.key, self.order).select(*batch.columns)
        merged.write.mode("overwrite").parquet(self.run_path(first, version))
        self._written.add((first, version))
        self._drop_old({*earlier, (first, version)})

    def _drop_old(self, needed: set[tuple[int, int]]) -> None:
        """Delete the runs that this object wrote and that neither the table nor a repeat of the last merge needs."""
        fs, _, jvm = self._fs()
        for run in self._written - needed:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.run_path(*run)), True)
        self._written &= needed
