"""Text-key normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_key(c) -> Column:
    """Trim blanks and lower-case: the case-insensitive comparison of the warehouse's text keys."""
    column = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(column))


def _nfkc_reason(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return "unknown"
        key = unicodedata.normalize("NFKC", v).split(":", 1)[0].strip().lower()
        return key or "unknown"
    return values.map(one)


@F.pandas_udf(T.StringType())
def reason_key(values: pd.Series) -> pd.Series:
    """Refund-reason key: Unicode NFKC, cut before the first ':', trimmed, lower-cased.

    Spark has no NFKC function, so this is a vectorised Arrow UDF. Callers apply
    it to distinct reasons after a partial aggregate, never to raw order rows.
    """
    return _nfkc_reason(values)
