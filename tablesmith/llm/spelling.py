"""Spelling variants: words that differ from a far more frequent word by one letter.

Two words that differ by one inserted, deleted or replaced letter share their first or their last half exactly. Words are dealt to tasks
by such halves. Each task indexes its words in both reading directions: an FM-index gives, for any piece of text, the range of suffixes that
start with it. A word is looked up half by half: the shared half exactly, then the other one with a single error anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import job_dir

#: Maximal runs of these letters are words; only A to Z are lower-cased.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that a task indexes at a time, about.
INDEXED = 40_000


def word_counts(docs: DataFrame, text: str = "text", length: int = 7, least: int = 2) -> DataFrame:
    """Rows (word, n): every word of at least ``length`` letters that occurs at least ``least`` times in the whole texts."""
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS.replace("A-Za-z", "a-z").replace("+", f"{{{length},}}")), 0)
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


class SuffixRanks:
    """An FM-index of delimited words: which suffixes of the text start with a given string.

    The text is every word spelt backwards between delimiters. Strings grow at their front, so words are read from their first letter.
    """

    def __init__(self, letters, sizes):
        """``letters`` holds the codes of all words, from 1, one after another; ``sizes`` their lengths."""
        import numpy as np

        starts = np.cumsum(sizes) - sizes
        self.word = np.repeat(np.arange(len(sizes)), sizes + 1)
        place = np.arange(len(self.word)) - np.repeat(starts + np.arange(len(sizes)), sizes + 1)
        text = np.where(place > 0, letters[np.minimum(np.repeat(starts + sizes, sizes + 1) - place, len(letters) - 1)], 0)
        text = np.append(text, 0)
        self.n, rank, step = len(text), text, 1
        # Suffixes are ranked by their first 1, 2, 4, ... letters, up to the longest word with its delimiters.
        while step < sizes.max() + 3:
            after = np.concatenate([rank[step:] + 1, np.zeros(min(step, self.n), np.int64)])[: self.n]
            order = np.argsort(rank * (rank.max() + 2) + after, kind="stable")
            own = (rank * (rank.max() + 2) + after)[order]
            rank = np.empty(self.n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(own[1:] != own[:-1])])
            step *= 2
        self.order = np.argsort(rank, kind="stable")
        self.before = text[self.order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=letters.max() + 1))])
        self.places = np.sort(self.before * (self.n + 1) + np.arange(self.n))

    def grown(self, low, high, letter):
        """The ranges of suffixes when each string grows by a letter; a range is empty where low = high."""
        import numpy as np

        none = letter * (self.n + 1)
        shift = self.first[letter] - np.searchsorted(self.places, none)
        return np.searchsorted(self.places, none + low) + shift, np.searchsorted(self.places, none + high) + shift

    def letters(self, low, high):
        """Pairs (index of a range, letter) for all letters by which the ranges can grow. Equal ranges are read once."""
        import numpy as np

        def spread(which, starts, sizes):
            owner = np.repeat(np.arange(len(which)), sizes[which])
            ends = np.cumsum(sizes[which])
            return owner, np.arange(len(owner)) + (starts[which] - ends + sizes[which])[owner]

        ranges, which = np.unique(low * (self.n + 1) + high, return_inverse=True)
        starts, wide = ranges // (self.n + 1), int(self.before.max()) + 1
        owner, at = spread(np.arange(len(ranges)), starts, ranges % (self.n + 1) - starts)
        pairs = np.unique(owner * wide + self.before[at])
        pairs = pairs[pairs % wide > 0]
        counts = np.bincount(pairs // wide, minlength=len(ranges))
        owner, at = spread(which, np.cumsum(counts) - counts, counts)
        return owner, pairs[at] % wide


def one_error(index: SuffixRanks, letters, sizes, exact):
    """Pairs (word, indexed word) that differ by exactly one letter, after ``exact`` first letters that they share."""
    import numpy as np

    starts = np.cumsum(sizes) - sizes
    word, at, wrong = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), np.zeros(len(sizes), bool)
    low, high, out = np.zeros(len(sizes), np.int64), np.full(len(sizes), index.first[1]), [np.zeros((2, 0), np.int64)]
    while len(word):
        done = wrong & (at == sizes[word])
        a, b = index.grown(low[done], high[done], np.zeros(done.sum(), np.int64))
        out.append(np.stack([word[done][a < b], index.word[index.order[a[a < b]]]]))
        word, at, wrong, low, high = (x[~done] for x in (word, at, wrong, low, high))
        left = at < sizes[word]
        on = np.flatnonzero(left)
        next_letter = np.zeros(len(word), np.int64)
        next_letter[on] = letters[starts[word[on]] + at[on]]
        free = np.flatnonzero(~wrong & (at >= exact[word]))
        own, letter = index.letters(low[free], high[free])
        own = free[own]
        steps = [(on, 1, wrong[on], *index.grown(low[on], high[on], next_letter[on]))]
        a, b = index.grown(low[own], high[own], letter)
        steps.append((own, 0, np.ones(len(own), bool), a, b))
        other = left[own] & (letter != next_letter[own])
        steps.append((own[other], 1, np.ones(other.sum(), bool), a[other], b[other]))
        free = free[left[free]]
        steps.append((free, 1, np.ones(len(free), bool), low[free], high[free]))
        parts = [np.stack([word[i], at[i] + step, bad, a, b])[:, a < b] for i, step, bad, a, b in steps]
        word, at, wrong, low, high = np.concatenate(parts, 1)
        wrong = wrong.astype(bool)
    return np.concatenate(out, 1)


def near_words(counts: DataFrame, indexed: int = INDEXED) -> DataFrame:
    """Rows (word, near, n): all pairs of ``counts`` (word, n) that differ by one letter, both ways round, with the near word's count.

    A task indexes about ``indexed`` words. Where a half is shared by more, its words are indexed in parts, and each part is searched for
    all of them in blocks.
    """
    size = F.length("word")
    halves = F.array_distinct(F.array(F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")))
    rows = counts.select("word", "n", F.explode(halves).alias("exact"))
    rows = rows.select("n", "exact", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "text"))
    groups = max(1, -(-4 * counts.count() // indexed))
    half = F.xxhash64("side", "exact", F.left("text", F.col("exact")))
    rows = rows.withColumn("bucket", 2 * F.pmod(half, F.lit(groups)) + F.col("side"))
    parts = rows.groupBy("bucket").agg(F.ceil(F.count("*") / (2 * indexed)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("text"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    held = F.transform(every, lambda i: F.struct(own.alias("part"), i.alias("block"), F.lit(True).alias("held"), (i == own).alias("sought")))
    asked = F.transform(F.filter(every, lambda i: i != own), lambda i: F.struct(i.alias("part"), own.alias("block"), F.lit(False).alias("held"), F.lit(True).alias("sought")))
    rows = rows.join(parts, "bucket").select("bucket", "text", "n", "exact", F.inline(F.concat(held, asked)))

    def found(key, rows):
        import numpy as np
        import pandas as pd

        def coded(words):
            return np.searchsorted(alphabet, np.frombuffer("".join(words).encode("utf-32-le"), "<u4")) + 1, words.str.len().to_numpy(np.int64)

        held, sought = rows[rows.held].drop_duplicates("text"), rows[rows.sought]
        if held.empty or sought.empty:
            return pd.DataFrame({"word": [], "near": [], "n": []})
        alphabet = np.unique(np.frombuffer("".join(rows.text).encode("utf-32-le"), "<u4"))
        letters, sizes = coded(sought.text)
        everything = coded(held.text)
        everything = (np.append(everything[0], len(alphabet)), everything[1])
        a, b = one_error(SuffixRanks(*everything), letters, sizes, sought.exact.to_numpy())
        out = pd.DataFrame({"word": sought.text.to_numpy()[a], "near": held.text.to_numpy()[b], "n": held.n.to_numpy()[b]}).drop_duplicates(["word", "near"])
        return out.assign(word=out.word.str[::-1], near=out.near.str[::-1]) if key[0] % 2 else out

    return rows.groupBy("bucket", "part", "block").applyInPandas(found, "word string, near string, n long").distinct()


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """``counts`` (word, n) with form, form_n, n_near and root.

    ``form`` is the most frequent of the words that differ by one letter, if it occurs at least ``times`` as often; of equally frequent ones
    the first. ``root`` is what forms lead to in the end, ``n_near`` the number of words that differ by one letter. Null words are left out.
    """
    spark = counts.sparkSession
    path = job_dir(spark, "spelling")
    counts.filter(F.col("word").isNotNull()).select("word", "n").write.parquet(f"{path}/words")
    counts = spark.read.parquet(f"{path}/words")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "near")).alias("best"))
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    strong = F.col("form_n") >= times * F.col("n")
    out = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("form")).alias("form"), F.when(strong, F.col("form_n")).alias("form_n")
    )
    out.write.parquet(f"{path}/forms")
    out = spark.read.parquet(f"{path}/forms")
    # Counts grow with every step to a form, so steps end. Each pass doubles how far a word has followed them.
    roots = out.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for i in range(64):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved.write.parquet(f"{path}/roots/{i}")
        moved = spark.read.parquet(f"{path}/roots/{i}")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return out.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
