"""Evaluate derived columns once per row before they are filtered on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame) -> DataFrame:
    """``df`` with every column computed once per row.

    Parsed columns are long expressions over a text (a CSV line, a JSON
    payload). A filter on one of them, such as a validity flag, would be
    pushed below their projection and repeat the parse inside the filter;
    passing the row through a generator stops that, so later filters test
    plain columns.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
