"""Synthetic tables whose columns depend on each other as in the real one."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from tablesmith.functions.draws import FAST, Draws
from tablesmith.operators import dependent
from tablesmith.plans import graduates, synthetic

COLUMNS = [*synthetic.NUMERIC, *synthetic.CATEGORICAL]


def coded(rows, real):
    """The class of every value: labels, tenths of the real numbers by size, or null."""
    out = {}
    for c in COLUMNS:
        if c in synthetic.CATEGORICAL:
            out[c] = [x if isinstance(x, str) else None for x in rows[c]]
            continue
        x = np.sort(real[c].dropna().to_numpy())
        # Generated numbers lie between real ones; they belong to the tenth that the next real one is in.
        at = np.minimum(np.searchsorted(x, rows[c].to_numpy()), len(x) - 1)
        tenth = np.searchsorted(x, x[at]) * 10 // len(x)
        out[c] = [None if math.isnan(v) else int(k) for v, k in zip(rows[c], tenth)]
    return out


def test_shares_of_classes_and_joined_pairs_are_kept(spark, sf001):
    real = graduates.graduates(spark, sf001).select(*COLUMNS).toPandas()
    made = synthetic.metadata_generate_dependent(spark, sf001).select("id", *COLUMNS).toPandas()
    n, size = len(real), len(made)
    assert sorted(made.id) == list(range(1, synthetic.ROWS + 1))
    a, b = coded(real, real), coded(made, real)

    def close(p, q):
        assert abs(p - q) <= max(5 * math.sqrt(p * (1 - p) / size), 10 / size)

    weights = {}
    for x, y in combinations(COLUMNS, 2):
        both, first, second = Counter(zip(a[x], a[y])), Counter(a[x]), Counter(a[y])
        told = sum(k / n * math.log(k * n / (first[i] * second[j])) for (i, j), k in both.items())
        weights[x, y] = told - (len(first) - 1) * (len(second) - 1) / (2 * n)
    for x, y in dependent.strongest_tree(weights, COLUMNS):
        p, q = Counter(zip(a[x], a[y])), Counter(zip(b[x], b[y]))
        for k in {*p, *q}:
            close(p[k] / n, q[k] / size)
    for c in COLUMNS:
        p, q = Counter(a[c]), Counter(b[c])
        assert set(q) <= set(p)
        for k in p:
            close(p[k] / n, q[k] / size)
        if c in synthetic.NUMERIC:
            x, y = np.sort(real[c].dropna()), np.sort(made[c].dropna())
            gaps = np.searchsorted(x, x, "right") / len(x) - np.searchsorted(y, x, "right") / len(y)
            assert np.abs(gaps).max() <= 0.03


def test_a_model_of_few_rows_generates_without_them(spark, scratch):
    rows = [(float(i % 4), None, "null" if i % 4 < 2 else "b") for i in range(40)]
    dependent.fit(spark.createDataFrame(rows, "x double, y double, kind string"), ["x", "y"], ["kind"], scratch)
    first, again = (dependent.generate(spark, scratch, 500, Draws(3, FAST)) for _ in range(2))
    assert first.exceptAll(again).isEmpty()
    got = Counter((r.x, r.y, r.kind) for r in first.collect())
    assert set(got) == {(0.0, None, "null"), (1.0, None, "null"), (2.0, None, "b"), (3.0, None, "b")}
