"""The table sink keeps its file bound whether it coalesces or shuffles to the writers."""

import os

import pytest
from pyspark.sql import functions as F

from tablesmith.sources import files


@pytest.mark.parametrize("spread", [False, True])
@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_file_bound_and_round_trip(spark, scratch, spread, fmt):
    df = spark.range(1, 5001, numPartitions=16).select(
        "id", (F.col("id") * 0.5).alias("x"), F.when(F.col("id") % 7 == 0, None).otherwise(F.lit("a,b")).alias("s")
    )
    path = f"{scratch}/{fmt}-{spread}"
    files.write_table(df, path, fmt, partitions=3, spread=spread)
    assert 1 <= files.data_files(spark, path) <= 3
    back = files.read_table(spark, path, fmt, df.schema)
    assert back.count() == 5000
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0



def test_csv_fields_are_quoted_where_needed(spark, scratch):
    texts = ["plain", " outer ", "a,b", 'say "x"', "two\nlines", "", None, "tab\t", '"', "\r", "a\\b", "é ü"]
    rows = spark.createDataFrame([(i, t, i / 3) for i, t in enumerate(texts)], "id long, text string, x double")
    files.write_table(rows, f"{scratch}/out", "csv", partitions=1)
    files.write_table(rows, f"{scratch}/out", "csv", partitions=1)
    (name,) = [n for n in os.listdir(f"{scratch}/out") if n.startswith("part")]
    with open(f"{scratch}/out/{name}", encoding="utf-8", newline="") as f:
        content = f.read()
    assert content.startswith('id,text,x\n0,plain,0.0\n1," outer ",0.3333333333333333\n2,"a,b",')
    assert '\n3,"say ""x""",1.0\n4,"two\nlines",' in content and '\n5,"",' in content and "\n6,,2.0\n" in content
    assert files.read_table(spark, f"{scratch}/out", "csv", rows.schema).orderBy("id").collect() == rows.collect()


@pytest.mark.parametrize("text", ["plain", "with \r return", "two\nlines"])
def test_a_large_csv_file_is_read_by_several_tasks(spark, scratch, text):
    rows = spark.range(150_000).select("id", F.repeat(F.lit("long, text "), 8).alias("filler"), F.when(F.col("id") == 70_000, text).alias("text"))
    files.write_table(rows, f"{scratch}/out", "csv", partitions=1)
    back = files.read_table(spark, f"{scratch}/out", "csv", rows.schema)
    assert back.exceptAll(rows).isEmpty() and back.count() == 150_000
    if text == "plain":
        assert back.rdd.getNumPartitions() > 1
