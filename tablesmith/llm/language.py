"""Language identification by hyperdimensional profiles of letter n-grams.

Every letter has a random vector of ``BITS`` signs. An n-gram's vector is the product of its letters' vectors, each rotated by its
place (binding); a text's vector is the sum of its n-grams' vectors (bundling), and so is a language's, over its texts.
Vectors of unlike n-grams are nearly orthogonal, so the cosine of two sums tells how many n-grams they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.letters import codes, squeezed, tables

BITS = 1024
UNKNOWN = "und"


def _grams(text: str | None):
    """The distinct trigrams of a text's letters as 63-bit numbers, and how often each occurs; none without letters."""
    import numpy as np

    values = tables()[0][codes(text)]
    if not values.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    x = squeezed(values, 0)
    return np.unique(x[:-2] << np.uint64(42) | x[1:-1] << np.uint64(21) | x[2:], return_counts=True)


def _vectors(grams):
    """The sign vectors of trigrams, one row of ``BITS`` values each."""
    import numpy as np

    words = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    out = np.zeros((len(grams), BITS // 64), np.uint64)
    for place in range(3):
        letter = grams >> np.uint64(21 * place) & np.uint64(0x1FFFFF)
        own, where = np.unique(letter, return_inverse=True)
        z = (own[:, None] + np.uint64(1)) * np.uint64(0xD1342543DE82EF95) + words
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            z = (z ^ z >> np.uint64(shift)) * np.uint64(factor)
        out ^= np.roll(z ^ z >> np.uint64(31), place, axis=1)[where]
    return 1 - 2 * np.unpackbits(out.view(np.uint8), axis=1).astype(np.float32)


def language_profiles(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """Rows (lang, place, value): the bundled vector of every language of ``docs``; every text counts alike whatever its length.

    Rows whose language or text is null and texts without letters teach nothing.
    """

    def bundle(batches):
        import numpy as np
        import pandas as pd

        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("lang").text:
                for at in range(0, len(texts), 200):
                    found = [(g, n / n.sum()) for g, n in map(_grams, texts[at : at + 200]) if len(g)]
                    if found:
                        grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                        share = np.bincount(where, np.concatenate([n for _, n in found]))
                        sums[name] = sums.get(name, 0) + share.astype(np.float32) @ _vectors(grams)
        for name, total in sums.items():
            yield pd.DataFrame({"lang": name, "place": range(BITS), "value": total.astype(float)})

    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    return known.mapInPandas(bundle, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))


def predict_language(profiles: DataFrame, text: str | Column = "text") -> Column:
    """A column (lang, score) with the language whose profile is most like the text, and their cosine, 0 if negative.

    Equal cosines go to the first language by name. Null texts, texts without a letter, and all texts if there are no profiles,
    are ``und`` with score 0. ``profiles`` has ``BITS`` rows per language; they are gathered and sent to all tasks.
    """
    import numpy as np

    rows = profiles.toPandas().pivot(index="lang", columns="place", values="value").sort_index()
    names = list(rows.index)
    matrix = rows.to_numpy(np.float32)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        langs, scores = [], []
        for at in range(0, len(texts), 100):
            found = [_grams(t) for t in texts[at : at + 100]]
            grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            vectors, end = _vectors(grams), 0
            for own, n in found:
                end += len(own)
                if not len(own) or not names:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                bundled = n.astype(np.float32) @ vectors[where[end - len(own) : end]]
                cosine = matrix @ bundled / max(float(np.linalg.norm(bundled)), 1e-30)
                langs.append(names[int(cosine.argmax())])
                scores.append(float(min(1.0, max(0.0, cosine.max()))))
        return pd.DataFrame({"lang": langs, "score": scores})

    return predict(text)
