"""Texts as arrays of letters, for models of character sequences."""

from __future__ import annotations

from functools import cache


@cache
def tables():
    """For every code point: its lower-case letter or 0, and its class for quality models.

    Quality models keep case and punctuation but take any digit as 0 and any white space as a blank.
    """
    import numpy as np

    letters, signs = np.zeros(0x110000, np.uint32), np.arange(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            letters[i] = ord(low) if len(low) == 1 else i
        elif c.isspace():
            signs[i] = 32
        elif c.isdigit():
            signs[i] = 48
    return letters, signs


def codes(text: str | None):
    """The code points of ``text``; none for null."""
    import numpy as np

    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")


def squeezed(values, blank: int):
    """``values`` with each run of ``blank`` as one, and one at either end."""
    import numpy as np

    values = np.concatenate([[blank], values, [blank]]).astype(np.uint64)
    return values[np.r_[True, (values[1:] != blank) | (values[:-1] != blank)]]
