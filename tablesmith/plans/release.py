"""Checks of a synthetic table before it is released: does it give real people away, and can a model tell it from the real table?"""

from __future__ import annotations

import itertools
import math

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir
from . import graduates, synthetic

NUMERIC = ["age", "gpa", "salary", "graduation_year"]
#: Parts of the rows; each part is scored by a model of the others.
FOLDS = 3
#: Real rows in a box, and those that are put into boxes together.
BOX, TOGETHER = 256, 1_000_000
#: Synthetic rows whose distances from all boxes are taken at once.
BLOCK = 256
#: Most rows in a part of the training data, which one task reads from the cache again and again.
PART_ROWS = 1_000_000


def _tables(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The real rows with all numeric values, and a correlated synthetic table, written once."""
    real = graduates.graduates(spark, tables_dir).dropna(subset=NUMERIC)
    synthetic.correlated_synthetic(spark, tables_dir, root).write.parquet(f"{root}/synthetic")
    return real, spark.read.parquet(f"{root}/synthetic")


def _boxes(values, size: int):
    """Row numbers of ``values`` in groups of at most ``size`` neighbours: rows are halved along their widest column again and again.

    All groups are equally long; a few rows are in two.
    """
    import numpy as np

    groups = np.arange(len(values))[None]
    while groups.shape[1] > size:
        groups = np.pad(groups, ((0, 0), (0, groups.shape[1] % 2)), mode="edge")
        own = values[groups]
        widest = np.ptp(own, axis=1).argmax(axis=1)
        order = np.take_along_axis(own, widest[:, None, None], axis=2)[:, :, 0].argpartition(groups.shape[1] // 2, axis=1)
        groups = np.take_along_axis(groups, order, axis=1).reshape(2 * len(groups), -1)
    return np.sort(groups, axis=1)


class _Nearest:
    """The nearest row found so far for each of ``values``, by columns divided by ``spreads``; ties go to the lowest key."""

    def __init__(self, values, spreads):
        import numpy as np

        self.values, self.scale = values, [(c, s) for c, s in enumerate(spreads) if s]
        self.least, self.key, self.copied = np.full(len(values), np.inf), np.zeros(len(values), np.int64), np.zeros(len(values), bool)

    def _squared(self, gap, shape):
        """The squared distance from the gap in each column."""
        import numpy as np

        total = np.zeros(shape)
        for c, spread in self.scale:
            total += (gap(c) / spread) ** 2
        return total

    def add(self, keys, real) -> None:
        """Compare with the rows ``real``, sorted by ``keys``.

        Rows lie in boxes, which are opened nearest first, and only for values to which a box's side is no farther than the nearest row so far.
        """
        import numpy as np

        boxes = _boxes(real[:, [c for c, _ in self.scale]] / [s for _, s in self.scale] if self.scale else real, BOX)
        low, high, first = real[boxes].min(axis=1), real[boxes].max(axis=1), keys[boxes[:, 0]]
        for start in range(0, len(self.values), BLOCK):
            at = np.arange(start, min(start + BLOCK, len(self.values)))
            own = self.values[at]
            sides = self._squared(lambda c: np.maximum(0, np.maximum(low[:, c] - own[:, c, None], own[:, c, None] - high[:, c])), (len(at), len(boxes)))
            while len(at):
                least, key = self.least[at, None], self.key[at, None]
                sides[~((sides < least) | ((sides == least) & (first < key)))] = np.inf
                nearest = sides.argmin(axis=1)
                left = np.isfinite(sides[np.arange(len(at)), nearest])
                at, sides, nearest = at[left], sides[left], nearest[left]
                self._open(at, boxes[nearest], keys, real)
                sides[np.arange(len(at)), nearest] = np.inf

    def _open(self, at, rows, keys, real) -> None:
        """Compare each value number in ``at`` with its own row numbers in ``rows``."""
        import numpy as np

        total = self._squared(lambda c: self.values[at, c, None] - real[rows, c], rows.shape)
        place = total.argmin(axis=1)
        least, found = total[np.arange(len(at)), place], rows[np.arange(len(at)), place]
        better = (least < self.least[at]) | ((least == self.least[at]) & (keys[found] < self.key[at]))
        at, found = at[better], found[better]
        self.least[at], self.key[at] = least[better], keys[found]
        self.copied[at] = (self.values[at] == real[found]).all(axis=1)


def nearest_real(made: DataFrame, real: DataFrame, columns: list[str], made_key: str = "id", real_key: str = "record_id") -> DataFrame:
    """``made_key``, ``columns``, nearest_<real_key>, distance and copied for each row of ``made``.

    The distance is Euclidean over ``columns``, each divided by its deviation among the real rows; a constant one is left out, ties
    go to the lowest key. ``made`` must fit into a task's memory: it is sent to all tasks. They look for the nearest of their real rows,
    leave out groups of rows that are surely farther, and pass on one candidate for each row. Without real rows the last three columns are null.
    """
    spreads = real.agg(*[F.stddev_samp(c).alias(c) for c in columns]).first()
    rows = made.select(made_key, *columns).toPandas()
    sent = made.sparkSession.sparkContext.broadcast((rows[made_key].to_numpy(), rows[columns].to_numpy(float), [spreads[c] for c in columns]))

    def closest(batches):
        import numpy as np
        import pandas as pd

        ids, values, scale = sent.value
        nearest, waiting = _Nearest(values, scale), []
        for batch in itertools.chain(batches, [None]):
            if batch is not None and len(batch):
                waiting.append(batch)
            if waiting and (batch is None or sum(map(len, waiting)) >= TOGETHER):
                some = pd.concat(waiting).sort_values(real_key)
                nearest.add(some[real_key].to_numpy(), some[columns].to_numpy(float))
                waiting = []
        found = np.isfinite(nearest.least)
        yield pd.DataFrame({made_key: ids[found], "distance": np.sqrt(nearest.least[found]), "nearest": nearest.key[found], "copied": nearest.copied[found]})

    schema = f"{made_key} long, distance double, nearest long, copied boolean"
    found = real.select(real_key, *columns).mapInPandas(closest, schema)
    found = found.groupBy(made_key).agg(F.min(F.struct("distance", "nearest", "copied")).alias("n"))
    out = made.select(made_key, *columns).join(found, made_key, "left")
    return out.select(made_key, *columns, F.col("n.nearest").alias(f"nearest_{real_key}"), "n.distance", "n.copied")


def synthetic_nearest_real(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The real graduate closest to each synthetic one."""
    real, made = _tables(spark, tables_dir, job_dir(spark, "nearest_real"))
    return nearest_real(made, real, NUMERIC)


def detection_scores(rows: DataFrame, columns: list[str], root: str, folds: int = FOLDS) -> DataFrame:
    """``rows`` (label 1 for synthetic, 0 for real; person) with ``score``, how likely a row is synthetic, written to ``root``/scores.

    The model is a random forest over the values and their distances from round numbers. Rows of one person are in the same part,
    and no part is scored by a model that saw it. Each model is stored and read back before it scores its part: a stored model holds
    its trees alone, not the plan and summary of its training, which tasks cannot always be sent.
    """
    size = rows.count()
    if size > PART_ROWS:
        rows = rows.repartition(math.ceil(size / PART_ROWS) + rows.sparkSession.sparkContext.defaultParallelism)
    rough = [F.abs(F.col(c) * 10**d - F.round(F.col(c) * 10**d)).alias(f"{c}_{d}") for c in columns for d in (0, 1, 2)]
    names = [*columns, *[f"{c}_{d}" for c in columns for d in (0, 1, 2)]]
    staged = rows.select("*", *rough).withColumn("fold", F.pmod(F.xxhash64("person"), F.lit(folds)))
    staged = VectorAssembler(inputCols=names, outputCol="features").transform(staged).select(*rows.columns, "fold", "features").persist()
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=synthetic.SEED)
    for k in range(folds):
        forest.fit(staged.where(F.col("fold") != k)).save(f"{root}/models/{k}")
        scored = RandomForestClassificationModel.load(f"{root}/models/{k}").transform(staged.where(F.col("fold") == k))
        scored.select(*rows.columns, vector_to_array("probability")[1].alias("score")).write.parquet(f"{root}/scores/part={k}")
    staged.unpersist()
    return rows.sparkSession.read.parquet(f"{root}/scores").select(*rows.columns, "score")


def synthetic_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real and synthetic graduate with a model's score of being synthetic.

    Writes the chance that a synthetic row scores higher than a real one to ``report`` beside the scores.
    """
    root = job_dir(spark, "detection")
    real, made = _tables(spark, tables_dir, root)
    real = real.select(F.lit("real").alias("origin"), F.col("record_id").alias("row_id"), F.lit(0.0).alias("label"), F.col("student_ref").alias("person"), *NUMERIC)
    made = made.select(F.lit("synthetic").alias("origin"), F.col("id").alias("row_id"), F.lit(1.0).alias("label"), F.col("id").cast("string").alias("person"), *NUMERIC)
    scores = detection_scores(real.union(made), NUMERIC, root)
    chance = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores)
    spark.createDataFrame([(chance,)], "probability double").write.json(f"{root}/report")
    return scores.select("origin", "row_id", "score")
