"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable, Iterator

#: Encoded words that a Python process keeps; the first ones it meets are the frequent ones.
CACHE_WORDS = 800_000
#: Longer stretches without a border are encoded in every batch they occur in.
CACHE_CHARS = 48
#: Signs that never share a token with a letter before them.
MARKS = b"!$%&*,.:;?"
#: Bytes of text that are encoded at a time, about; a longer text is encoded alone.
SHARE = 8 << 20

_tokenizers: dict[str, object] = {}


def load(definition: str):
    """The tokenizer for the JSON ``definition``, built once per Python process, and the words it has encoded."""
    if definition not in _tokenizers:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _tokenizers[definition] = (Tokenizer.from_str(definition), {})
    return _tokenizers[definition]


def words(texts):
    """The texts of an Arrow array cut into words: (words, number of words before each text and in all).

    Cuts lie before a blank between two signs that are surely not white space, around such a line break, and between a letter
    and a mark such as a comma. Neither supported kind of tokenizer (byte-level or word-end BPE) forms a token across
    them, so the pieces can be encoded one by one.
    """
    import numpy as np
    import pyarrow as pa

    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    signs = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    plain, pair = (signs > 32) & (signs < 127), (signs >= 0xC3) & (signs <= 0xDF)
    before = np.zeros(len(signs), bool)
    before[1:] = plain[:-1]
    before[2:] |= pair[:-2]
    after = np.zeros(len(signs), bool)
    after[:-1] = (plain | pair)[1:]
    lone, letter = before & after, (signs | 32) - 97 < 26
    first = ((signs == 32) | (signs == 10)) & lone
    first[1:] |= (signs == 10)[:-1] & lone[:-1] | letter[:-1] & np.isin(signs[1:], np.frombuffer(MARKS, np.uint8))
    first[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(first)
    cuts = np.append(starts, len(signs)).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(signs)))
    return found, np.searchsorted(starts, ends)


def encoder(definition: str) -> Callable:
    """A function from an Arrow array of texts to (ids, ends): all their ids, and the number of ids before each text and in all.

    A null text has no ids, like an empty one. Every distinct word of a call is encoded once, and common words once per process.
    """
    import numpy as np

    tokenizer, known = load(definition)

    def encode(texts):
        found, ends = words(texts)
        coded = found.dictionary_encode()
        own = coded.dictionary.to_pylist()
        new = [w for w in own if w not in known]
        room = CACHE_WORDS - len(known)
        known.update(zip(new, (np.asarray(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        parts = [known[w] for w in own]
        for i, w in enumerate(new):
            if i >= room or len(w) > CACHE_CHARS:
                del known[w]
        ids, sizes = np.frombuffer(b"".join(parts), "<u4"), np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        which = coded.indices.to_numpy()
        total = np.concatenate([[0], np.cumsum(sizes[which])])
        shift = (np.cumsum(sizes) - sizes)[which] - total[:-1]
        return ids[np.repeat(shift, sizes[which]) + np.arange(total[-1])], total[ends]

    return encode


def encoded(batches: Iterator, definition: str, end_id: int) -> Iterator:
    """Slices of Arrow batches (key, text), each with (ids, ends) of its texts; ``end_id`` follows the ids of every text."""
    import numpy as np
    import pyarrow.compute as pc

    encode = encoder(definition)
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy())
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + SHARE, "right")))
            rows = batch.slice(at, to - at)
            ids, ends = encode(rows.column(1))
            yield rows, np.insert(ids, ends[1:], np.uint32(end_id)), ends + np.arange(len(ends))
            at = to
