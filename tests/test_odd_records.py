"""Records at the edge of what the parsers accept. All lines and payloads are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesmith.functions.text import is_decimal, json_object
from tablesmith.operators.ordered import prior_max
from tablesmith.plans import generation
from tablesmith.session import shared_dir
from tablesmith.sources import landing
from tablesmith.specs import field_row_problems

HEADER = "student_ref,age,gpa,salary,major,university,graduation_year"
AT = dt.datetime(2024, 1, 1)


def lines_of(spark, files):
    rows = [(name, i + 1, line, AT) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")


def test_csv_takes_fields_of_any_length(spark):
    long = "x" * 100_000
    quotes = '""' * 50_000
    lines = lines_of(spark, {"a.csv": [HEADER, f'S1,20,3.5,1,"{long}",U,2020', f'S2,20,3.5,1,"{quotes}",U,2020', 'S3,20,3.5,1,"open,U,2020']})
    got = {r.student_ref: r.major for r in landing.parse_csv(lines).where("reason IS NULL").collect()}
    assert got["S1"] == long
    assert got["S2"] == '"' * 50_000
    assert got["S3"] == '"open'


def test_csv_drops_one_final_carriage_return(spark):
    lines = lines_of(spark, {"a.csv": [HEADER + "\r", "S1,20,3.5,1,M,U,2020\r\r"]})
    assert landing.parse_csv(lines).first().clean == "S1,20,3.5,1,M,U,2020\r"


def test_a_file_with_only_a_bad_header_is_reported(spark):
    summary = landing.reject_summary(lines_of(spark, {"a.csv": ["name,age"], "b.csv": [HEADER]}))
    assert {r.file_name: r.bad_header for r in summary.collect()} == {"a.csv": True, "b.csv": False}


def test_tolerant_csv_reads_by_name_under_an_unexpected_header(spark):
    row = landing.tolerant_csv(lines_of(spark, {"a.csv": ["student_ref,age,extra", "S1,20,z"]})).first()
    assert (row.student_ref, row.age, row.gpa, row.corrupt) == ("S1", 20.0, None, None)


@pytest.mark.parametrize(
    ("text", "whole"),
    [
        ('{"age":1}', True), (' {"age":{"a":[1,{}]}} ', True), ("{}", True), ('{"value":1,"end":2}', True),
        ('{"age":1} x', False), ('{"age":1}{"age":2}', False), ("{'age':1}", False), ('{"age":1},"more":{}', False),
        ('{"age":1},"value":{}', False), ("[1]", False), ("1", False), ("", False), ('{"age":', False), (None, False),
    ],
)
def test_only_one_whole_json_object_is_an_object(spark, text, whole):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(json_object(F.col("t")).isNotNull()).first()[0] is whole


def test_a_decimal_ends_with_its_last_digit(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("1e3",)], "t string")
    assert [r[0] for r in df.select(is_decimal(F.col("t"))).collect()] == [True, False, True]


def test_prior_max_of_no_rows_and_in_one_bucket(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 9)], "t long, v long")
    assert prior_max(df.limit(0), "v", ["t"], "m").count() == 0
    got = prior_max(df, "v", ["t"], "m", buckets=1).orderBy("t").collect()
    assert [r.m for r in got] == [None, 5, 5]


def test_each_fault_of_a_field_is_named():
    def field(**more):
        return {"field": "f", "p1": None, "p2": None, "labels": None} | more

    labels = [{"label": "a", "weight": 1.0}, {"label": "b", "weight": -1.0}]
    assert field_row_problems([field(family="categorical", labels=labels)]) == ["negative_weight", "zero_weight_sum"]
    assert field_row_problems([field(family="normal", p2=-1.0)]) == ["bad_deviation", "missing_parameter"]


def test_a_failing_run_stops_no_other_and_a_repeat_replaces(spark, data_root, scratch, monkeypatch):
    tables = f"{data_root}/sf0.001"
    write, failed = generation.write_profiled, []

    def flaky(spark, df, *more):
        if not failed:
            failed.append(more[1].run_id)
            raise OSError("disk full")
        write(spark, df.limit(50), *more)

    monkeypatch.setattr(generation, "write_profiled", flaky)
    for _ in range(2):
        got = {r.run_id: r.status for r in generation.run_all_configs(spark, tables, scratch).collect()}
    assert list(got.values()).count("written") >= 2
    assert got[failed[0]] == "written"
    rows = generation.spec_generate_run(spark, tables, out_root=scratch)
    assert rows.count() == 50


def test_a_cluster_needs_a_shared_folder(spark):
    class Session:
        conf = {"spark.master": "yarn"}
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())
