"""Jobs over whole corpus tables, with production settings: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import language, mixing, neighbours, packing, quality, sanitize, shards, simhash, token_files, vector_copies, warc
from tablesmith.session import job_dir, table


MIX_SEED = 20240501


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: shingles of 3 words, at most 2 differing bits."""
    groups = simhash.group_near_copies(table(spark, tables_dir, "documents"), words=3, distance=2)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("group").alias("component_id")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document, and of the terms that disclose it."""
    out = sanitize.sanitize(table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*sanitize.KINDS))
    return out.select("doc_id", *map(number, sanitize.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in random order, repeated so that small sources gain weight and the dominant one loses some."""
    docs = table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs), seed=MIX_SEED)


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in token files written and read back."""
    path = f"{job_dir(spark, 'token_files')}/orc"
    definition = tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, definition, end_id=1)
    rows = token_files.checksums(token_files.read_token_files(spark, path))
    return rows.select("doc_id", "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    definition = tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    rows = packing.pack_documents(table(spark, tables_dir, "documents"), definition, end_id=0, size=2048)
    return rows.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", F.col("offset").cast("long").alias("offset"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of every page in web archives written, normalised and read back."""
    path = job_dir(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), f"{path}/streams", date="2024-01-01T00:00:00Z")
    warc.normalise(spark, f"{path}/streams", f"{path}/records")
    rows = warc.read_archives(spark, f"{path}/records")
    return rows.select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to"
    )


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the documents that reviewers labelled as good and harmless."""
    return table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is accepted."""
    return quality.judge(table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir), columns=["doc_id", "lang"])


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    predict = language.predict_language(language.language_profiles(docs.filter(~held_out)))
    out = docs.select("doc_id", held_out.alias("held_out"), predict.alias("p"))
    return out.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of at least 0.93."""
    out = vector_copies.group_near_vectors(table(spark, tables_dir, "embeddings"), least=0.93)
    kept = F.col("vec_id") == F.col("component")
    return out.select("vec_id", "n_links", F.col("component").alias("component_id"), kept.alias("kept"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings to every fiftieth one."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document stands in eight shards of nearly equal size, written and read back."""
    path = job_dir(spark, "shards")
    shards.write_shards(table(spark, tables_dir, "documents"), path, shards=8)
    text = F.coalesce("text", F.lit(""))
    return shards.read_shards(spark, path).select(
        "doc_id", shards.bytes_of(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_file(folder: str | None, name: str) -> str:
    """The text of a tokenizer definition in ``folder``, by default that named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
