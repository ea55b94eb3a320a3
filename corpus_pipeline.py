"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and works on all documents the one before it kept. All but the last return the columns of
``docs``; an extra column that is named like a result of the stage's operator gets that result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import jobs, mixing, packing, quality, sanitize, simhash
from tablesmith.session import job_dir, table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that do not read like the trusted text of their language, and those without text."""
    return quality.judge(docs, jobs.trusted_documents(spark, tables_dir)).filter("accepted").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 3-word shingles, at most 2 differing bits."""
    return simhash.drop_near_copies(docs, words=3, distance=2)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and the terms that disclose it, in every text."""
    clean = sanitize.sanitize(docs).withColumn("text", F.col("clean_text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources gain weight, and shuffle them."""
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs), seed=jobs.MIX_SEED)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the texts and place them in sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file(None, "byte_bpe_50k.json"), end_id=0, size=2048)


STAGES = [
    ("quality", keep_good_text),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written to the shared folder and read by the next."""
    docs, path = table(spark, tables_dir, "documents"), job_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
