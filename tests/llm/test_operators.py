"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, addresses and numbers are made up for these tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablesmith.llm import graph, jobs, language, mixing, neighbours, packing, quality, sanitize, simhash, token_files, vector_copies, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and house tree water with from light under stone".split(), "de": "der und haus baum wasser mit von licht unter stein schön".split()}


def texts(n, seed=1, length=60):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choice(WORDS[lang]) for _ in range(length))
        rows.append((i, text, lang, f"s{i % 3}", len(text)))
    return rows


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, an empty, a blank and a very long text, repeated rows and ties, and columns that clash with results."""
    rows = texts(20) + [(20, None, "en", "s0", None), (21, "", None, None, 0), (22, " \n ", "en", "s1", 3), (None, "the tree of light", "en", "s1", 17)]
    rows += [(23, "house of stone " * 40_000, "en", None, 600_000), *texts(1), *texts(1), (24, texts(1)[0][1], "en", "s2", 9)]
    df = spark.createDataFrame(rows, DOCS)
    for name in ("perplexity", "limit", "accepted", "spans", "clean_text", "identifiers", "draws", "fp", "group", "size", "key"):
        df = df.withColumn(name, F.lit("own"))
    return df.checkpoint()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, 6), (6, 7)]
    got = dict(graph.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)} | {6: 6, 7: 6}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("leaves", [20_000, 40])
def test_trie_join_links_what_brute_force_links(spark, leaves):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(80)}
    for base in list(values)[:30]:
        for _ in range(8):
            values.add(base ^ sum(1 << i for i in rng.sample(range(64), rng.choice([1, 2, 3]))))
    x = np.array(sorted(values), np.uint64)
    a, b = np.nonzero(np.bitwise_count(x[:, None] ^ x[None]) <= 2)
    root = graph.local_roots(len(x), a, b)
    want = {frozenset(x[root == r].tolist()) for r in set(root)}
    df = spark.createDataFrame([(int(v),) for v in x.view(np.int64)], "fp long")
    got = dict(graph.components(simhash.near_pairs(df, 2, leaves)).collect())
    groups = defaultdict(set)
    for v in x.view(np.int64).tolist():
        groups[got.get(v, v)].add(v % (1 << 64))
    assert {frozenset(g) for g in groups.values()} == want


def test_one_document_of_each_group_of_copies_stays(spark, odd_docs):
    rows = simhash.group_near_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.group for r in rows if r.fp == 0} == {20}
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and 24 not in ids and 21 not in ids and 20 in ids


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {
        "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_identifiers_are_those_of_plain_patterns(spark):
    cases = [
        "a@b.c_d@e.f x 1.2.3.4.5 \U0001f600é 4111 1111-1111 1111 +1 (22) 333-4444 5", None, "", "+49 30 123456789 0", "1" * 40,
        "p@q.r." + "a.b@c.d " * 3000, "999.1.1.1 00010.2.3.4", "+1 (555) 010-9999 4111111111111111", "@", "a@b", "x" * 200_000,
    ]
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    for row in sanitize.sanitize(df).collect():
        want = sorted((m.start(), i, k, m.end()) for i, k in enumerate(PATTERNS) for m in re.finditer(PATTERNS[k], row.text or "") if valid(k, m[0]))
        assert [(s.start, s.rank, s.kind, s.end) for s in row.spans] == want
        assert want or row.clean_text == row.text


def test_words_that_disclose_an_address_go(spark):
    own = [(i, f"note {i} {'abcdefgh'[i] * 5} from Quillon Varga qv@example.org about the item {i}") for i in range(8)]
    other = [(100 + i, f"note {i} about the item from the desk " * 20) for i in range(40)]
    got = {r.doc_id: r.clean_text for r in sanitize.sanitize(spark.createDataFrame(own + other, "doc_id int, text string")).collect()}
    assert all("Quillon" not in got[i] and "example.org" not in got[i] and "item" in got[i] for i in range(8))
    assert all(got[i] == text for i, text in other)


def test_disclosing_words_go_wherever_they_stand(spark):
    far = "about the item from the desk " * 10
    rows = [(i, f"note {'abcdefgh'[i] * 5} from Quillon Varga qv@example.org about the item {far} é Quillon left") for i in range(8)]
    rows += [(10, f"{far}\U0001f600 then Varga, QUILLON came"), (11, None)] + [(100 + i, f"note {i} {far}" * 40) for i in range(40)]
    got = {r.doc_id: r for r in sanitize.sanitize(spark.createDataFrame(rows, "doc_id int, text string"), generalise=0.8).collect()}
    assert not any(name in (r.clean_text or "").lower() for r in got.values() for name in ("quillon", "varga"))
    assert all(r.text[s.start : s.end] == s.value for r in got.values() for s in r.spans or [])
    assert got[10].clean_text.startswith(far) and got[10].clean_text.endswith(" came") and got[100].clean_text == got[100].text


def test_mixing_meets_the_weights(spark):
    docs = spark.createDataFrame([(i, "x" * 100, "en", "big" if i % 10 else None, 100) for i in range(20_000)], DOCS)
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 5.0)], "source string, weight double")
    got = mixing.mix_sources(docs, weights, seed=5)
    n = dict(got.groupBy("source").count().collect())
    assert abs(n["big"] - 5_000) < 350 and abs(n[None] - 15_000) < 600
    copies = np.array([r[0] for r in got.filter("source IS NULL").groupBy("doc_id").count().select("count").collect()])
    assert abs(copies.var() + copies.mean() - 7.5 - 7.5) < 1.5
    assert [r.doc_id for r in got.limit(50).collect()] != sorted(r.doc_id for r in got.limit(50).collect())
    assert mixing.mix_sources(docs, weights.limit(0), seed=5).count() == 0


def test_perplexity_tells_junk_and_shards_agree(spark):
    docs = spark.createDataFrame(texts(300) + [(900, "%%& x9$ | @@ zq" * 30, "en", "s", 1), (901, None, "en", "s", 1), (902, " ", None, "s", 1)], DOCS)
    rows = {r.doc_id: r for r in quality.judge(docs, docs.filter("doc_id < 200").select("doc_id")).collect()}
    assert not any(rows[i].accepted for i in (900, 901, 902)) and rows[901].perplexity is None
    assert sum(rows[i].accepted for i in range(200, 300)) >= 97
    model = quality.fit(docs.filter("doc_id < 200"))
    total = model.filter("kind = 'p' AND size = 1").agg(F.sum("v0")).first()[0]
    assert 0.9 < total < 1
    whole, cut = (dict(quality.perplexity(docs, model, head=n).select("doc_id", "perplexity").collect()) for n in (10**6, 20))
    assert all(whole[k] is cut[k] is None or abs(whole[k] - cut[k]) < 1e-6 * whole[k] for k in whole)


def plain_perplexity(trained, text):
    """Interpolated modified Kneser-Ney over runs of at most five characters, from its definition."""

    def runs(t):
        t = " " * (quality.ORDER - 1) + " ".join(re.sub("[0-9]", "0", t).split()) + " "
        return [t[i : i + quality.ORDER] for i in range(len(t) - quality.ORDER + 1)]

    levels = {quality.ORDER: Counter(r for t in trained for r in runs(t))}
    for size in range(quality.ORDER - 1, 0, -1):
        levels[size] = Counter(r[1:] for r in levels[size + 1])
    cuts, heads = {}, {}
    for size, counts in levels.items():
        n = Counter(counts.values())
        y = n[1] / max(1, n[1] + 2 * n[2])
        cuts[size] = [max(0.1, k - (k + 1) * y * n[k + 1] / n[k]) if n[k] and n[k + 1] else 0.5 * k for k in (1, 2, 3)]
        heads[size] = defaultdict(list)
        for r, k in counts.items():
            heads[size][r[:-1]].append(k)

    def chance(run):
        size = len(run)
        if not size:
            return 1 / (len(levels[1]) + 1)
        after = heads[size].get(run[:-1])
        if not after:
            return chance(run[1:])
        less = sum(cuts[size][min(k, 3) - 1] for k in after)
        k = levels[size][run]
        return (k - cuts[size][min(k, 3) - 1] if k else 0) / sum(after) + less / sum(after) * chance(run[1:])

    own = [math.log(chance(r)) for r in runs(text)]
    return math.exp(-sum(own) / len(own))


def test_perplexities_are_those_of_a_plain_model(spark):
    trained = [t[1] for t in texts(40)] + ["Ünder 12 stones, a tree; 漢字"]
    asked = [t[1] for t in texts(60)[40:]] + ["tree 9  of\nlight", "zzz ### 漢字 Жук", "a"]
    model = quality.fit(spark.createDataFrame([(t,) for t in trained], "text string"))
    for head in (0, 100, quality.HEAD):
        got = dict(quality.perplexity(spark.createDataFrame([(t,) for t in asked], "text string"), model, head=head).collect())
        assert all(abs(got[t] - plain_perplexity(trained, t)) < 1e-5 * got[t] for t in asked)


def test_judging_writes_no_texts(spark, scratch, monkeypatch):
    monkeypatch.setattr(quality, "job_dir", lambda *_: scratch)
    docs = spark.createDataFrame(texts(60), DOCS)
    assert quality.judge(docs, docs.filter("doc_id < 40").select("doc_id"), columns=["doc_id"]).count() == 60
    kept = spark.read.parquet(f"{scratch}/counts")
    assert not [c for c, kind in kept.dtypes if kind == "string" and c != "__lang"]


def test_few_trusted_texts_of_a_language_let_unseen_ones_pass(spark):
    rng = random.Random(6)
    sounds = {"en": ("bdfgt", "aei"), "es": ("lmnrsñ", "aouéí"), "fi": ("hjkpv", "yäöu")}
    words = {k: ["".join(rng.choice(c) + rng.choice(v) for _ in range(rng.randint(1, 4))) for _ in range(3000)] for k, (c, v) in sounds.items()}
    langs = ["en"] * 150 + ["es"] + ["fi"] * 3 + ["es", "fi"] * 50
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[k], k=80)), k, "s", 1) for i, k in enumerate(langs)], DOCS)
    got = quality.judge(docs, docs.filter("doc_id < 154").select("doc_id")).filter("doc_id >= 154 AND accepted").groupBy("lang").count()
    assert min(dict(got.collect()).get(k, 0) for k in ("es", "fi")) >= 45


def test_language_of_held_out_texts(spark):
    docs = spark.createDataFrame(texts(200) + [(900, None, "en", "s", 1), (901, "12 !", "en", "s", 1)], DOCS)
    predict = language.predict_language(language.language_profiles(docs.filter("doc_id < 100")))
    rows = {r.doc_id: (r.lang, r.p) for r in docs.select("doc_id", "lang", predict.alias("p")).collect()}
    assert all(rows[i][0] == rows[i][1].lang and 0 < rows[i][1].score <= 1 for i in range(100, 200))
    assert all((rows[i][1].lang, rows[i][1].score) == ("und", 0.0) for i in (900, 901))


@pytest.fixture(scope="module")
def definition():
    return jobs.tokenizer_file(None, "byte_bpe_50k.json")


def test_token_files_hold_every_text_in_order(spark, odd_docs, definition, scratch):
    token_files.write_token_files(odd_docs, f"{scratch}/orc", definition, end_id=1)
    rows = token_files.checksums(token_files.read_token_files(spark, f"{scratch}/orc")).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_str(definition), 0
    want = defaultdict(list)
    for r in odd_docs.collect():
        want[r.doc_id].append(zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()))
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda k: (k is not None, k))
    for r in rows:
        assert r.start == at and r.crc32 in want[r.doc_id]
        want[r.doc_id].remove(r.crc32)
        at += r.n_tokens
    assert not any(want.values())


def test_packed_pieces_restore_every_text(spark, odd_docs, definition):
    rows = packing.pack_documents(odd_docs, definition, end_id=0, size=64).collect()
    sequences, documents = defaultdict(list), defaultdict(int)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id] += r.length
        assert len(r.ids) == 4 * r.length
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    tokenizer, want = Tokenizer.from_str(definition), defaultdict(int)
    for r in odd_docs.collect():
        want[r.doc_id] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
    assert documents == want


def test_rounds_merge_half_empty_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 10)
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(2000)]
    got = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "row long, length int"), 100).collect()
    fill, places = defaultdict(int), defaultdict(list)
    for r in got:
        fill[r.sequence_id] += lengths[r.row]
        places[r.sequence_id].append((r.offset, lengths[r.row]))
    assert len(got) == 2000 and max(fill.values()) <= 100 and sum(n <= 50 for n in fill.values()) <= 1
    assert all(a + n == b for p in places.values() for (a, n), (b, _) in zip(sorted(p), sorted(p)[1:]))


def test_archives_return_every_page(spark, scratch):
    same = "<p>é same\r\n\r\nWARC/1.1</p>" * 10
    pages = [(1, "http://a.test/x y", same), (2, None, same), (3, "http://a.test", None), (4, "u", "short"), (5, "u", "short"), (6, "u", ""), (7, "u", same)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_archives(df, f"{scratch}/in", date="2024-01-01T00:00:00Z")
    assert warc.normalise(spark, f"{scratch}/in", f"{scratch}/out") == 7
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/out").collect()}
    for key, _, html in pages:
        body = (html or "").encode()
        again = key in (2, 7)
        assert (got[key].payload_bytes, got[key].digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (got[key].type, got[key].refers_to) == (("revisit", 1) if again else ("response", None))
        assert got[key].payload == (None if again else body)


def vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 16))
    x[300:500] = x[:1] + rng.normal(size=(200, 16)) * 0.2
    rows = [(i, v.tolist(), i % 2 if i < 300 else 0) for i, v in enumerate(x)] + [(600, x[0].tolist(), 0), (601, x[0].tolist(), None)]
    odd = [(700, None, 0), (701, [0.0] * 16, 0), (702, [None] * 16, 0), (703, [float("nan")] * 16, 0), (704, [float("inf")] * 16, 0), (705, [], 0)]
    return rows, [r[0] for r in odd], spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_near_vectors_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "BLOCK", 50)
    rows, odd, df = vectors(spark)
    x, label = np.array([r[1] for r in rows]), np.array([-1 if r[2] is None else r[2] for r in rows])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(near, False)
    root = graph.local_roots(len(x), *np.nonzero(near))
    got = {r.vec_id: r for r in vector_copies.group_near_vectors(df, 0.93).collect()}
    ids = [r[0] for r in rows]
    assert [got[i].n_links for i in ids] == near.sum(1).tolist()
    assert [got[i].component for i in ids] == [ids[r] for r in root]
    assert all((got[i].n_links, got[i].component) == (0, i) for i in odd)


def test_near_pairs_are_found_among_vectors_of_one_direction(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(4000, 64)) / 8 * 0.5
    x[:, 0] += 1
    x /= np.linalg.norm(x, axis=1)[:, None]
    side = rng.normal(size=(1000, 64))
    side -= (side * x[:1000]).sum(1)[:, None] * x[:1000]
    x[1000:2000] = 0.935 * x[:1000] + (1 - 0.935**2) ** 0.5 * side / np.linalg.norm(side, axis=1)[:, None]
    near = x @ x.T >= 0.93
    np.fill_diagonal(near, False)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vector_copies.group_near_vectors(df, 0.93).collect()}
    assert [got[i] for i in range(len(x))] == near.sum(1).tolist()


def test_nearest_vectors(spark):
    rows, odd, df = vectors(spark)
    x, ids = np.array([r[1] for r in rows]), np.array([r[0] for r in rows])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    got = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        score = unit @ unit[q]
        score[q] = -2
        best = ids[np.lexsort((ids, -score.round(12)))[:5]]
        hits += len({v for v, _ in got[ids[q]]} & set(best.tolist()))
        assert all(abs(s - score[list(ids).index(v)]) < 1e-12 for v, s in got[ids[q]])
    assert hits >= 0.9 * 5 * len(got) and not set(odd) & set(got)
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_vectors_of_every_length_find_their_neighbours(spark, monkeypatch):
    for name, n in (("LEAF", 40), ("CHUNK", 15)):
        monkeypatch.setattr(neighbours, name, n)
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=3 if i % 3 else 5).tolist()) for i in range(300)] + [(300, [1.0]), (301, [2.0]), (302, [1.0] * 9)]
    got = defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), effort=3.0).orderBy("rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    for q, own in unit.items():
        near = sorted((-round(float(v @ own), 12), i) for i, v in unit.items() if i != q and len(v) == len(own))
        assert got[q] == [i for _, i in near[:5]]


def test_every_stage_takes_odd_and_empty_tables(spark, odd_docs, scratch):
    odd_docs.select(F.col("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, scratch)
            assert name == "packing" or out.columns == docs.columns
            assert (out.count() > 0) == (docs.count() > 0)


def test_tokenizer_folder_comes_from_the_environment():
    assert jobs.tokenizer_file(None, "byte_bpe_50k.json") == jobs.tokenizer_file(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
