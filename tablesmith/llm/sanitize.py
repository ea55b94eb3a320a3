"""Removal of personal data and of the terms that would give it away, with DataFrame functions only.

Direct identifiers (e-mail and IP addresses, payment cards, phone numbers) are found by patterns. Around them the
corpus tells which words disclose a value: a word that hardly ever occurs except beside one address identifies its
owner as well as the address does, wherever it stands. The disclosure of a value c by a term t is their pointwise mutual information as a
share of the information in c, ``PMI(c, t) / IC(c) = 1 + log2 p(c | t) / IC(c)``: 1 means that t always stands beside c.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.settle import settled
from tablesmith.session import shared_dir

#: Patterns of the direct identifiers, possessive so that long runs of such characters take linear time.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
WORD = r"\p{L}[\p{L}\p{M}]{2,}+"
#: Characters read on either side of an identifier.
CONTEXT = 80
STEP = 1024
#: Most disclosing terms that are sent to all tasks; more are joined by a shuffle.
TERMS_SENT = 500_000


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element of an integer array, 0 merged with all elements before it; in steps, so that long arrays stay cheap."""

    def scan(xs: Column, first: Column) -> Column:
        return F.aggregate(xs, F.array(first), lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x))))

    steps = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / STEP).cast("int")), lambda i: F.slice(values, i * STEP + 1, STEP))
    totals = F.transform(steps, lambda xs: F.aggregate(xs, F.lit(0), merge))
    firsts = F.slice(scan(totals, F.lit(0)), 1, F.size(steps))
    return F.flatten(F.transform(F.arrays_zip(steps.alias("xs"), firsts.alias("first")), lambda s: F.slice(scan(s["xs"], s["first"]), 1, F.size(s["xs"]))))


def _matches(df: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """``df`` with ``name``: every match of ``pattern`` in ``text``, leftmost first, as (start, end, value, before, after).

    Positions count code points from 0, the end is exclusive; before and after hold the neighbouring text.
    """
    hits, gaps, at = f"{name}_hits", f"{name}_gaps", f"{name}_at"
    df = df.withColumn(hits, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn(gaps, F.when(F.size(hits) > 0, F.split(text, pattern, -1)))
    lengths = F.zip_with(F.col(hits), F.slice(gaps, 1, F.size(hits)), lambda h, g: F.length(h) + F.length(g))
    df = df.withColumn(at, F.when(F.size(hits) > 0, _running(lengths, lambda a, b: a + b)))

    def span(value: Column, i: Column) -> Column:
        before, after = F.get(gaps, i), F.get(gaps, i + 1)
        start = F.get(at, i) + F.length(before)
        return F.struct(
            start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
            F.right(before, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"),
        )

    return df.withColumn(name, F.transform(hits, span)).drop(hits, gaps, at)


def _accepted(kind: str, rank: int) -> Column:
    """The valid matches of ``kind``, with its name and rank."""
    valid = F.filter(f"__{kind}", lambda s: _valid(kind, s["value"]))
    return F.transform(
        valid,
        lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind"), s["value"], s["before"], s["after"]),
    )


def find_identifiers(docs: DataFrame, text: str = "text", into: str = "identifiers") -> DataFrame:
    """``docs`` with ``into``: the direct identifiers of each text by start, then kind; none for a null text."""
    out = docs.withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    for kind, pattern in KINDS.items():
        out = _matches(out, "__text", pattern, f"__{kind}")
    found = [_accepted(kind, rank) for rank, kind in enumerate(KINDS)]
    return settled(out.withColumn(into, F.sort_array(F.concat(*found))).drop("__text", *[f"__{k}" for k in KINDS]))


def disclosing_terms(found: DataFrame, docs: DataFrame, text: str, generalise: float, contexts: int) -> DataFrame:
    """Rows (term, disclosure): the words, by hash, that disclose an identifier beside them, with the most that they disclose of any."""
    mention = found.select(F.explode("__found").alias("i"))
    mention = mention.select(
        F.concat("i.kind", F.lit(":"), F.regexp_replace(F.lower("i.value"), "[ ()-]", "")).alias("secret"),
        F.xxhash64("i.before", "i.after").alias("context"), F.explode(F.array("i.before", "i.after")).alias("near"),
    )
    word = mention.select("secret", "context", F.explode(_words("near")).alias("w")).select("secret", "context", F.xxhash64(F.lower("w")).alias("term"))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), lambda w: F.length(w) > 2)
    counts = docs.select(F.explode(words).alias("w")).groupBy(F.xxhash64("w").alias("term")).agg(F.count("*").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 1
    beside = word.groupBy("secret", "term", "context").agg(F.count("*").alias("n_beside"))
    beside = beside.groupBy("secret", "term").agg(F.sum("n_beside").alias("n_beside"), F.count("*").alias("contexts"))
    width = word.groupBy("secret").agg(F.count("*").alias("width"))
    share = F.least(F.col("n_beside") / F.col("n"), F.lit(1.0))
    risk = beside.filter(F.col("contexts") >= contexts).join(width, "secret").join(counts, "term")
    risk = risk.withColumn("disclosure", 1 + F.log2(share) / F.greatest(F.log2(total / F.col("width")), F.lit(1.0)))
    return risk.filter(F.col("disclosure") >= generalise).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _marked(found: DataFrame, docs: DataFrame, text: str, risk: DataFrame, remove: float) -> DataFrame:
    """``found`` with ``__terms``: the spans of all words of each text that are in ``risk``, wherever they stand."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    n = risk.count()
    if not n:
        return found.withColumn("__terms", none)
    risk = F.broadcast(risk) if n <= TERMS_SENT else risk
    word = docs.select(F.md5(F.encode(text, "UTF-8")).alias("__digest"), F.posexplode(_words(text)).alias("at", "w"))
    word = word.select("__digest", "at", F.xxhash64(F.lower("w")).alias("term")).join(risk, "term")
    kind = F.when(F.col("disclosure") >= remove, "removed").otherwise("general").alias("kind")
    places = word.groupBy("__digest").agg(F.collect_set(F.struct("at", kind)).alias("__places"))
    out = found.withColumn("__own", F.md5(F.encode(text, "UTF-8"))).join(places, F.col("__own") == F.col("__digest"), "left")
    out = out.withColumn("__read", F.when(F.col("__places").isNotNull(), F.col(text)).otherwise(""))
    out = settled(_matches(out, "__read", WORD, "__words"))

    def span(place: Column) -> Column:
        w = F.get("__words", place["at"])
        return F.struct(w["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), w["end"].alias("end"), place["kind"].alias("kind"), w["value"].alias("value"))

    terms = F.coalesce(F.transform("__places", span), none)
    return out.withColumn("__terms", terms).drop("__own", "__digest", "__places", "__read", "__words")


def _redact(text: Column, blocks: str, spans: str, ends: str) -> Column:
    """``text`` without its spans; ``ends`` holds the furthest end before each span."""

    def part(start: Column, end: Column) -> Column:
        first = F.floor(start / STEP).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / STEP).cast("int") - first + 1), "")
        return F.substr(near, start - first * STEP + 1, F.greatest(end - start, F.lit(0)))

    def cut(span: Column, i: Column) -> Column:
        done = F.get(ends, i)
        general = F.when(span["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]")
        sign = F.when(span["kind"] == "removed", "").when(span["kind"] == "general", general).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.concat(part(done, span["start"]), F.when(span["end"] > done, sign).otherwise(""))

    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(F.transform(spans, cut), ""), part(last, F.length(text))))


def sanitize(
    docs: DataFrame, text: str = "text", generalise: float = 0.9, remove: float = 0.95, contexts: int = 3
) -> DataFrame:
    """``docs`` with ``spans``, what was found in each text, and ``clean_text``, the text without it.

    Identifiers are replaced by their kind. Words that disclose an identifier of the corpus by at least ``remove`` are
    removed from all texts, by at least ``generalise`` replaced by a general term; both must stand beside it in as many
    different contexts as ``contexts``, so copies of one text are no evidence. Other text stays as it is, null texts stay null. Spans have
    start, end (code points, exclusive), kind and value, by start, then kind. Both columns replace any of their names.
    """
    shared_dir(docs.sparkSession)
    found = find_identifiers(docs, text, "__found")
    risk = disclosing_terms(found, docs, text, generalise, contexts).checkpoint()
    out = _marked(found, docs, text, risk, remove)
    base = F.transform("__found", lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"], s["value"]))
    out = out.withColumn("spans", F.sort_array(F.concat(base, "__terms")))
    out = out.withColumn("__blocks", F.when(F.size("spans") > 0, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{STEP}}}"), F.lit(0))))
    out = out.withColumn("__ends", F.when(F.size("spans") > 0, _running(F.transform("spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b))))
    out = out.withColumn("clean_text", _redact(F.col(text), "__blocks", "spans", "__ends"))
    return out.drop("__found", "__terms", "__blocks", "__ends")
