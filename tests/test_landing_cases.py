"""Landed-file rules on small hand-made files (names and values are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from tablesmith.sources import landing

T = dt.datetime(2024, 5, 1, 12, 0, 0)
HEADER = "student_ref,age,gpa,salary,major,university,graduation_year"


def lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, T))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")


def test_csv_rules(spark):
    files = {
        "a.csv": [
            "﻿GPA, Student_Ref ,age,salary,major,university,graduation_year\r",
            '3.1,S-1,25.5,1000,"Politics, Philosophy",  Spaced Name ,2020.0\r',
            '2.9,S-2,n/a,1000,History,"The ""New"" College",2021\r',
            "# a comment\r",
            "\r",
            "3.0,S-3,26,1000,History,Uni\r",
            ",,26,1000,History,Uni,2020\r",
            "3.2,S-4,,-1.5e3,,Uni,2019.5",
        ],
        "b.csv": ["student_ref,age,gpa,salary,major,university", "S-9,1,2,3,x,y"],
    }
    parsed = landing.parse_csv(lines_df(spark, files))
    good = {r.student_ref: r for r in landing.good_rows(parsed).collect()}
    assert set(good) == {"S-1", "S-4"}
    assert good["S-1"].major == "Politics, Philosophy" and good["S-1"].university == "  Spaced Name "
    assert good["S-1"].gpa == 3.1 and good["S-1"].age == 25.5
    assert good["S-4"].age is None and good["S-4"].major is None and good["S-4"].salary == -1500.0
    reasons = {(r.file_name, r.line_no): r.reason for r in landing.quarantine_rows(parsed).collect()}
    assert reasons == {
        ("a.csv", 3): "bad_number", ("a.csv", 6): "field_count", ("a.csv", 7): "missing_student_ref",
        ("b.csv", 2): "bad_header",
    }
    summary = {r.file_name: r for r in landing.reject_summary(lines_df(spark, files)).collect()}
    a = summary["a.csv"]
    assert (a.lines, a.skipped, a.good, a.bad, a.bad_header, a.listed) == (8, 3, 2, 3, False, 1)
    b = summary["b.csv"]
    assert (b.lines, b.skipped, b.good, b.bad, b.bad_header) == (2, 1, 0, 1, True)


def test_tolerant_csv_keeps_bad_lines_visible(spark):
    files = {"a.csv": [HEADER, "S-1,x,3.0,10,M,U,2020", "S-2,1,2", "S-3,20,3.0,10,M,U,2020"]}
    rows = {r.line_no: r for r in landing.tolerant_csv(lines_df(spark, files)).collect()}
    assert rows[2].age is None and rows[2].gpa == 3.0 and rows[2].corrupt == "S-1,x,3.0,10,M,U,2020"
    assert rows[3].student_ref is None and rows[3].corrupt == "S-2,1,2"
    assert rows[4].corrupt is None and rows[4].age == 20.0


def test_file_listed_twice_counts_once(spark):
    files = [("d.csv", i, line, T) for i, line in enumerate([HEADER, "S-1,1,2,3,M,U,2020"], start=1)]
    df = spark.createDataFrame(files + files, "file_name string, line_no int, line string, landed_at timestamp")
    assert landing.good_rows(landing.parse_csv(df)).count() == 1
    summary = landing.reject_summary(df).first()
    assert (summary.listed, summary.lines, summary.good) == (2, 2, 1)


def test_json_rules(spark):
    files = {
        "a.jsonl": [
            '{"student_ref": "S-1", "age": 25, "gpa": 3.5, "major": "M\\u00e9", "extra": [1]}',
            '{"student_ref": "S-2", "age": "25"}',
            '{"student_ref": "S-3", "AGE": "x", "salary": null}',
            '{"student_ref": "S-4", "age": 2',
            "",
            '{"student_ref": "", "age": 1}',
            "[1, 2]",
        ]
    }
    parsed = landing.json_lines(lines_df(spark, files))
    good = {r.student_ref: r for r in landing.good_rows(parsed).collect()}
    assert set(good) == {"S-1", "S-3"}
    assert good["S-1"].major == "Mé" and good["S-1"].age == 25.0 and good["S-3"].age is None
    reasons = {r.line_no: r.reason for r in landing.quarantine_rows(parsed).collect()}
    assert reasons == {2: "wrong_type", 4: "bad_json", 6: "missing_student_ref", 7: "bad_json"}
    tolerant = {r.line_no: r for r in landing.tolerant_json(lines_df(spark, files)).collect()}
    assert tolerant[2].age is None and tolerant[2].student_ref == "S-2" and tolerant[2].corrupt is not None
    assert tolerant[1].corrupt is None and 5 not in tolerant
