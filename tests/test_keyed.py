"""The keyed table: merges in any batches, repeats after failures, and what a merge rewrites."""

import os

from tablesmith.operators.keyed import KeyedTable

SCHEMA = "key long, at long, value string"


def merged(table, spark, batches, start=0):
    for i, rows in enumerate(batches, start):
        table.merge(spark.createDataFrame(rows, SCHEMA), i)


def content(table):
    return {r.key: (r.at, r.value) for r in table.read().collect()}


def test_small_batches_leave_old_runs_alone(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "key", ["at"])
    assert table.read() is None
    batches = [[(k, i, f"{i}") for k in range(i, i + 3)] for i in range(6)]
    merged(table, spark, batches)
    assert table.runs() == [(4, 5), (0, 3)]
    assert content(table) == {k: (min(k, 5), str(min(k, 5))) for k in range(8)}
    old = os.stat(table.run_path(0, 3)).st_mtime_ns
    merged(table, spark, [[(0, 0, "late"), (7, 9, "new")]], start=6)
    assert os.stat(table.run_path(0, 3)).st_mtime_ns == old
    assert content(table)[0] == (0, "late")
    assert content(table)[7] == (9, "new")
    assert len(os.listdir(table.path)) <= 5


def test_a_restart_repeats_the_last_merge(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "key", ["at"])
    merged(table, spark, [[(1, 1, "a")], [(1, 2, "b"), (2, 1, "x")], [(2, 2, "y")], [(1, 3, "lost")]])
    restarted = KeyedTable(spark, table.path, "key", ["at"])
    merged(restarted, spark, [[(1, 3, "c")], [(3, 1, "z")]], start=3)
    assert content(restarted) == {1: (3, "c"), 2: (2, "y"), 3: (1, "z")}


def test_an_unfinished_run_does_not_count(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "key", ["at"])
    merged(table, spark, [[(1, 1, "a")]])
    os.makedirs(table.run_path(1, 1))
    assert table.runs() == [(0, 0)]
    merged(table, spark, [[(1, 2, "b")]], start=1)
    assert content(table) == {1: (2, "b")}
