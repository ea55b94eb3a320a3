"""Text helpers: label normalization and decimal-number checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Optional sign, digits, optional fraction and optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number as written in data files."""
    return F.regexp_like(text, F.lit(DECIMAL_PATTERN))


def json_object(text: Column) -> Column:
    """``text`` as a variant if it is one whole JSON object, else null.

    The parser stops after the first value and leaves what follows unread, so the
    text is parsed as a member of an outer object that it must not break out of. An object
    that repeats a key is refused.
    """
    outer = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')))
    members = F.try_variant_get(outer, "$", "map<string,variant>")
    value = F.variant_get(outer, "$.value", "variant")
    whole = (F.size(members) == 2) & F.schema_of_variant(value).startswith("OBJECT")
    return F.when(whole, value)


def normalize_label_text(value: str | None) -> str | None:
    """NFC form, trimmed, inner white space runs collapsed to one space, case-folded."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).casefold()


@F.pandas_udf(StringType())
def normalize_label(values: pd.Series) -> pd.Series:
    """Vectorized :func:`normalize_label_text`.

    Spark has no Unicode normalization function, so this runs in Python over
    Arrow batches. Callers apply it to distinct labels, not to every row.
    """
    return values.map(normalize_label_text, na_action="ignore")
