"""Text keys that merge spellings differing only in case, spacing or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text_key(value: str | None) -> str | None:
    """NFC form, trimmed, inner white-space runs collapsed to one space, lower case."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


def _match_key_udf():
    # Built as a closure so the function ships to Python workers by value and
    # executors need no installed copy of this package.
    def key(value):
        if not isinstance(value, str):
            return None
        return " ".join(unicodedata.normalize("NFC", value).split()).lower()

    def batch(values: pd.Series) -> pd.Series:
        return values.map(key)

    return F.pandas_udf(batch, T.StringType())


def match_key(col: Column) -> Column:
    """Column form of :func:`normalize_text_key`.

    Spark has no Unicode normalization function, so this is an Arrow-batched
    pandas UDF. Apply it to dimension-sized columns (one row per vehicle),
    never per fact row: the fact side is pre-aggregated per vehicle first.
    """
    return _match_key_udf()(col)
