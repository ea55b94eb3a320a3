"""Text quality by the perplexity of a character model trained on trusted text.

The model is an interpolated modified Kneser-Ney model of 5 characters. Its counts and probabilities are DataFrames that grow with the
trusted text. To score texts, their runs of characters are counted and joined with it. The most frequent runs, a fixed number of them, are
looked up where the texts are read; all others are shuffled to the part of the model that they need, and their sums come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.letters import codes, squeezed, tables
from tablesmith.session import job_dir, shared_dir

#: Characters in a run, and bits for each.
ORDER, BITS = 5, 12
#: Most frequent runs that are sent to all tasks.
HEAD = 1 << 18
#: Parts of the model, and runs that one task looks up in a part at a time, about.
SHARDS, SOUGHT = 64, 1_000_000
#: Characters that are turned into runs at a time; a longer text is taken alone.
SHARE = 500_000
#: Largest set of trusted keys that is sent to all tasks; a larger one is joined by a shuffle.
KEYS_SENT = 5_000_000
#: Parts of the trusted text, each scored by a model of the others to find what unseen good text scores.
FOLDS = 4


def _signs(text: str | None):
    """A text's characters as 12-bit numbers; those beyond the first 2048 share the upper half by their remainders."""
    import numpy as np

    x = tables()[1][codes(text)]
    return squeezed(np.where(x < 0x800, x, 0x800 + x % 0x800), 32)


def _grams(text: str | None):
    """All runs of five characters, with blanks before the text, as 64-bit numbers."""
    import numpy as np

    x = np.concatenate([np.full(ORDER - 2, 32, np.int64), _signs(text).astype(np.int64)])
    runs = np.zeros(len(x) - ORDER + 1, np.int64)
    for i in range(ORDER):
        runs = runs << BITS | x[i : len(runs) + i]
    return runs


def _shares(texts):
    """Slices of a list of texts with about ``SHARE`` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SHARE:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def count_grams(texts: DataFrame, text: str = "text") -> DataFrame:
    """Rows (gram, f0, f1, ...): how often each run of five characters occurs in the texts of each fold."""

    def count(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            for fold, own in batch.groupby("fold"):
                for some in _shares(own.iloc[:, 0].tolist()):
                    grams, n = np.unique(np.concatenate([_grams(t) for t in some]), return_counts=True)
                    yield pd.DataFrame({"fold": fold, "gram": grams, "n": n})

    rows = texts.filter(F.col(text).isNotNull()).select(text, _fold(text).alias("fold")).mapInPandas(count, "fold long, gram long, n long")
    return rows.groupBy("gram").agg(*[F.sum(F.when(F.col("fold") == f, F.col("n")).otherwise(0)).alias(f"f{f}") for f in range(FOLDS)])


def _fold(text: str) -> Column:
    """The fold of a text; equal texts share one, so that none is scored by a model that knows it."""
    return F.pmod(F.xxhash64(text), F.lit(FOLDS))


def fit(texts: DataFrame, text: str = "text") -> DataFrame:
    """The model of ``texts``: rows (kind, size, gram, n, v0) for runs of ``size`` characters.

    Kind ``p`` has the interpolated probability of the run's last character after the others, that of size 0 holds for characters never
    seen; kind ``back`` the weight of shorter runs after a run without a known successor. ``n`` counts the longest runs.
    """
    return fit_counts(count_grams(texts, text), [sum(F.col(f"f{f}") for f in range(FOLDS))])


def fit_counts(counts: DataFrame, models: list[Column]) -> DataFrame:
    """Several models at once, from the count of every run in each. Their values are v0, v1, ...; null where a model lacks the run."""
    spark, path, each = counts.sparkSession, f"{job_dir(counts.sparkSession, 'quality')}/model", range(len(models))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    levels = {ORDER: stored(counts.select("gram", *[n.alias(f"n{m}") for m, n in enumerate(models)]), f"counts{ORDER}")}
    for size in range(ORDER - 1, 0, -1):
        tail = F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1)).alias("gram")
        levels[size] = stored(levels[size + 1].groupBy(tail).agg(*[F.count_if(F.col(f"n{m}") > 0).alias(f"n{m}") for m in each]), f"counts{size}")
    none = F.lit(0).cast("long").alias("gram")
    lower = stored(levels[1].agg(*[(1 / (F.count_if(F.col(f"n{m}") > 0) + 1)).alias(f"v{m}") for m in each]).select(none, "*"), "p0")
    parts = [("p", 0, lower)]
    for size in range(1, ORDER + 1):
        level = levels[size].withColumn("head", F.shiftrightunsigned("gram", BITS))
        some = level.agg(*[F.count_if(F.col(f"n{m}") == k).alias(f"{m}:{k}") for m in each for k in range(1, 5)]).first().asDict()
        cut = {}
        for m in each:
            n = [some[f"{m}:{k}"] for k in range(1, 5)]
            y = n[0] / max(1, n[0] + 2 * n[1])
            cuts = [max(0.1, k - (k + 1) * y * n[k] / n[k - 1]) if n[k - 1] and n[k] else 0.5 * k for k in (1, 2, 3)]
            count = F.col(f"n{m}")
            cut[m] = F.when(count > 2, cuts[2]).when(count == 2, cuts[1]).when(count == 1, cuts[0])
        totals = [F.sum(f"n{m}").alias(f"all{m}") for m in each]
        weights = [(F.sum(cut[m]) / F.sum(f"n{m}")).alias(f"back{m}") for m in each]
        heads = stored(level.groupBy("head").agg(*totals, *weights), f"back{size - 1}")
        shorter = lower.select(F.col("gram").alias("tail"), *[F.col(f"v{m}").alias(f"less{m}") for m in each])
        tail = F.col("gram").bitwiseAND(F.lit((1 << BITS * (size - 1)) - 1))
        runs = level.join(heads, "head").withColumn("tail", tail).join(shorter, "tail")
        values = [((F.col(f"n{m}") - cut[m]) / F.col(f"all{m}") + F.col(f"back{m}") * F.col(f"less{m}")).alias(f"v{m}") for m in each]
        longest = [sum(F.col(f"n{m}") for m in each).alias("n")] if size == ORDER else []
        lower = stored(runs.select("gram", *values, *longest), f"p{size}")
        parts += [("p", size, lower), ("back", size - 1, heads.select(F.col("head").alias("gram"), *[F.col(f"back{m}").alias(f"v{m}") for m in each]))]
    model = None
    for kind, size, rows in parts:
        count = F.col("n") if (kind, size) == ("p", ORDER) else F.lit(None).cast("long").alias("n")
        rows = rows.select(F.lit(kind).alias("kind"), F.lit(size).alias("size"), "gram", count, *[f"v{m}" for m in each])
        model = rows if model is None else model.union(rows)
    return model


def _frequent(model: DataFrame, head: int):
    """The ``head`` most frequent longest runs for all tasks: their numbers, and the logarithm of their chance in each model."""
    rows = model.filter((F.col("kind") == "p") & (F.col("size") == ORDER)).orderBy(F.desc("n"), "gram").limit(head).drop("kind", "size", "n")

    def packed(batches):
        import numpy as np
        import pandas as pd

        parts = list(batches)
        if parts:
            rows = pd.concat(parts).sort_values("gram")
            chances = np.log(rows.drop(columns="gram").to_numpy(np.float64)).astype(np.float32)
            yield pd.DataFrame({"grams": [rows.gram.to_numpy().tobytes()], "chances": [chances.tobytes()]})

    found = rows.repartition(1).mapInPandas(packed, "grams binary, chances binary").first()
    return model.sparkSession.sparkContext.broadcast(tuple(map(bytes, found)) if found else (b"", b""))


def _counter(frequent):
    """A function of texts and the numbers of their models: the summed log chances of frequent runs, the runs in all, and the others counted."""

    @F.pandas_udf("total double, n long, rare array<long>, times array<int>")
    def count(texts, models):
        import numpy as np
        import pandas as pd

        grams = np.frombuffer(frequent.value[0], np.int64)
        chances, at, parts = np.frombuffer(frequent.value[1], np.float32).reshape(max(1, len(grams)), -1), 0, []
        for some in _shares(texts.tolist()):
            runs = [_grams(t) if t and not t.isspace() else np.zeros(0, np.int64) for t in some]
            sizes = np.array([len(r) for r in runs])
            own, text = np.concatenate(runs), np.repeat(np.arange(len(some)), sizes)
            found = np.full(len(own), np.nan)
            if len(grams):
                place = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                found = np.where(grams[place] == own, chances[place, models.to_numpy()[at + text]], np.nan)
            rare = np.isnan(found)
            totals = np.bincount(text, np.where(rare, 0, found), minlength=len(some))
            order = np.lexsort((own[rare], text[rare]))
            text, own = text[rare][order], own[rare][order]
            first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (own[1:] != own[:-1])][: len(own)])
            cuts = np.searchsorted(text[first], np.arange(1, len(some)))
            times = np.diff(np.append(first, len(own))).astype(np.int32)
            parts.append(pd.DataFrame({"total": totals, "n": sizes, "rare": np.split(own[first], cuts), "times": np.split(times, cuts)}))
            at += len(some)
        return pd.concat(parts) if parts else pd.DataFrame({"total": [], "n": [], "rare": [], "times": []})

    return count


def _rare_totals(wanted: DataFrame, model: DataFrame) -> DataFrame:
    """Rows (id, total): the summed log chances of runs, from rows (id, model, gram, times).

    Runs and model meet by the two characters before the last, which all longer rows that a run needs share; shorter rows go to every part.
    A part that is asked for very often is copied, and each copy answers a block of the runs.
    """
    pair = (1 << 2 * BITS) - 1
    shard = F.pmod(F.xxhash64(F.shiftrightunsigned("gram", BITS).bitwiseAND(F.lit(pair))), F.lit(SHARDS)).cast("int")
    wanted = wanted.withColumn("shard", shard)
    blocks = wanted.groupBy("shard").agg(F.ceil(F.count("*") / SOUGHT).cast("int").alias("blocks")).checkpoint()
    wanted = wanted.join(F.broadcast(blocks), "shard").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks")
    run = F.when(F.col("kind") == "p", F.shiftrightunsigned("gram", BITS)).otherwise(F.col("gram"))
    size = F.col("size") - (F.col("kind") == "p").cast("int")
    own = F.array(F.pmod(F.xxhash64(run.bitwiseAND(F.lit(pair))), F.lit(SHARDS)).cast("int"))
    places = F.when(size >= 2, own).otherwise(F.sequence(F.lit(0), F.lit(SHARDS - 1)))
    copies = blocks.select(F.col("shard").alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("copy"))
    held = model.drop("n").select("*", F.explode(places).alias("part")).join(F.broadcast(copies), "part")

    def looked_up(asked, held):
        import numpy as np
        import pandas as pd

        totals = np.zeros(len(asked))
        rows = {k: g for k, g in held.sort_values("gram").groupby(["kind", "size"])}
        for number, at in asked.groupby("model").indices.items():
            parts = {k: (g.gram.to_numpy(), np.log(g[f"v{number}"].to_numpy(float))) for k, g in rows.items()}
            rest, grams = at, asked.gram.to_numpy()[at]
            for size in range(ORDER, -1, -1):
                mask = (1 << BITS * size) - 1
                if size < ORDER:
                    totals[rest] += _values(parts.get(("back", size)), grams >> BITS & mask)[1]
                found, value = _values(parts.get(("p", size)), grams & mask)
                totals[rest] += value
                rest, grams = rest[~found], grams[~found]
        sums = pd.DataFrame({"id": asked.id, "total": totals * asked.times}).groupby("id", as_index=False).sum()
        return sums[["id", "total"]]

    found = wanted.groupBy("shard", "block").cogroup(held.groupBy("part", "copy")).applyInPandas(looked_up, "id long, total double")
    return found.groupBy("id").agg(F.sum("total").alias("total"))


def _values(rows, grams):
    """Whether each of ``grams`` is in ``rows`` (sorted numbers, values), and its value or 0."""
    import numpy as np

    if rows is None:
        return np.zeros(len(grams), bool), np.zeros(len(grams))
    at = np.minimum(np.searchsorted(rows[0], grams), len(rows[0]) - 1)
    found = (rows[0][at] == grams) & ~np.isnan(rows[1][at])
    return found, np.where(found, rows[1][at], 0.0)


def _scored(docs: DataFrame, model: DataFrame, texts: dict[str, tuple[Column, Column]], head: int, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with a perplexity for each of ``texts``: a name with the text and the number of the model that scores it.

    These columns are written once with the counts of their rows, and read again for the join with the rarer runs.
    """
    path, count = job_dir(docs.sparkSession, "quality"), _counter(_frequent(model, head))
    counted = docs.select(*columns, *[count(text, number.cast("int")).alias(f"__{c}") for c, (text, number) in texts.items()], *[n.cast("int").alias(f"__m_{c}") for c, (_, n) in texts.items()])
    counted.withColumn("__id", F.monotonically_increasing_id() * len(texts)).write.option("compression", "zstd").parquet(f"{path}/counts")
    rows, wanted = docs.sparkSession.read.parquet(f"{path}/counts"), None
    for i, c in enumerate(texts):
        own = rows.select((F.col("__id") + i).alias("id"), F.col(f"__m_{c}").alias("model"), F.inline(F.arrays_zip(f"__{c}.rare", f"__{c}.times")))
        own = own.toDF("id", "model", "gram", "times")
        wanted = own if wanted is None else wanted.union(own)
    totals = _rare_totals(wanted, model)
    k = F.lit(len(texts))
    each = [F.sum(F.when(F.pmod("id", k) == i, F.col("total"))).alias(f"__r_{c}") for i, c in enumerate(texts)]
    totals.groupBy((F.col("id") - F.pmod("id", k)).alias("__id")).agg(*each).write.parquet(f"{path}/totals")
    out = rows.join(docs.sparkSession.read.parquet(f"{path}/totals"), "__id", "left")
    values = [F.when(F.col(f"__{c}.n") > 0, F.exp(-(F.col(f"__{c}.total") + F.coalesce(f"__r_{c}", F.lit(0.0))) / F.col(f"__{c}.n"))).alias(c) for c in texts]
    return out.select(*columns, *values)


def perplexity(docs: DataFrame, model: DataFrame, text: str = "text", head: int = HEAD) -> DataFrame:
    """``docs`` with ``perplexity``: the inverse geometric mean chance of the text's characters; null for null and blank texts.

    ``head`` runs are looked up at once and all others by a join; it changes the work, not the result.
    """
    docs = docs.drop("perplexity")
    return _scored(docs, model, {"perplexity": (F.col(text), F.lit(0))}, head, docs.columns)


def judge(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, slack: float = 1.1, key: str = "doc_id", text: str = "text", lang: str = "lang",
    columns: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``perplexity``, ``limit`` and ``accepted``: whether a text reads like trusted text of its language.

    ``trusted`` holds the keys of trusted documents. All of their texts train the model. A text that trained a model scores better than
    unseen text as good, so a language's limit is ``slack`` times the ``quantile`` of the perplexities that its trusted texts have under models
    of the other folds. Languages without trusted text, null among them, get the limit of all languages. Blank and null texts are rejected;
    without trusted text in two folds, all others are accepted. The three columns replace any of their names. ``columns`` names
    the columns of ``docs`` to return, all by default.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("limit", "accepted", "perplexity")
    columns = columns or docs.columns
    keys = trusted.select(F.col(key).alias("__trusted")).distinct()
    keys = F.broadcast(keys) if keys.count() <= KEYS_SENT else keys
    marked = docs.join(keys, F.col(key) == F.col("__trusted"), "left")
    counts, each = count_grams(marked.filter("__trusted IS NOT NULL"), text), [F.col(f"f{f}") for f in range(FOLDS)]
    # Model k leaves fold k out; the last one has all folds.
    models = fit_counts(counts, [sum(each) - each[k] for k in range(FOLDS)] + [sum(each)])
    # With all trusted text in one fold, the model without that fold has no runs, and no text is held out.
    some = models.filter((F.col("kind") == "back") & (F.col("size") == 0)).first()
    several = some is not None and all(some[f"v{k}"] is not None for k in range(FOLDS))
    unseen = F.when(F.col("__trusted").isNotNull() & F.lit(several), F.col(text))
    rows = marked.select(*columns, F.col(lang).alias("__lang"), F.col(text).alias("__text"), unseen.alias("__unseen"))
    fold = F.coalesce(_fold("__unseen"), F.lit(0))
    texts = {"perplexity": (F.col("__text"), F.lit(FOLDS)), "__held_out": (F.col("__unseen"), fold)}
    scored = _scored(rows, models, texts, HEAD, [*columns, "__lang"])
    limit = F.percentile_approx("__held_out", F.lit(quantile), F.lit(10_000)) * slack
    limits = scored.filter("__held_out IS NOT NULL").rollup("__lang").agg(limit.alias("limit"), F.grouping("__lang").alias("every")).checkpoint()
    other = limits.filter("every = 1").select("limit").first()
    limits = limits.filter("every = 0 AND __lang IS NOT NULL").select(F.col("__lang").alias("__of"), F.col("limit").alias("__limit"))
    limit = F.coalesce("__limit", F.lit(other and other[0]).cast("double"), F.lit(float("inf")))
    out = scored.join(F.broadcast(limits), F.col("__lang") == F.col("__of"), "left")
    return out.select(*columns, "perplexity", limit.alias("limit"), F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("accepted"))
