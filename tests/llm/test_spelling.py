"""Spelling variants against a comparison of all pairs."""

import random

import pytest

from tablesmith.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("indexed", [40_000, 30])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "near_words", lambda counts, f=spelling.near_words: f(counts, indexed))
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(7, 9))): rng.choice([2, 3, 25, 25, 400]) for _ in range(500)}
    words |= {"x" * 3000: 50, "x" * 3001: 5, "漢字仮名交文章": 20, "漢字仮名交文": 2}
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([*words.items(), (None, 9)], "word string, n long")).collect()}
    near = {a: [b for b in words if one_apart(a, b)] for a in words}
    form = {}
    for a, own in near.items():
        best = min(own, key=lambda b: (-words[b], b), default=a)
        if words[best] >= 10 * words[a]:
            form[a] = best
    assert set(got) == set(words) and any(form.get(f) for f in form.values())
    for a, r in got.items():
        root = a
        while root in form:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (words[a], len(near[a]), form.get(a), words.get(form.get(a)), root)


def test_words_of_whole_texts_are_counted(spark):
    texts = ["Letters LETTERS, letter", None, "", "été-ÉtÉÉÉÉÉ étÉÉÉÉÉ " * 20_000, "über×lang letters"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert dict(spelling.word_counts(docs).collect()) == {"letters": 3, "étÉÉÉÉÉ": 20_000, "ÉtÉÉÉÉÉ": 20_000}


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
