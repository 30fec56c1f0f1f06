"""Place-name normalisation.

Country, province and city arrive as free text that differs in case,
surrounding white space and Unicode form (composed or decomposed accents).  The
grouping key is the value trimmed of surrounding white space, put in Unicode
NFC form and upper-cased.  Spark has no built-in Unicode normalisation, so the
key is computed in an Arrow-batched pandas UDF; each batch normalises each
distinct value once.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _normaliser():
    """Build the pandas UDF inside a function so it ships to workers by value."""

    def normalise_one(value):
        return unicodedata.normalize("NFC", value.strip()).upper()

    def normalise_batch(values: pd.Series) -> pd.Series:
        cache: dict[str, str] = {}
        out = []
        for v in values.tolist():
            if not isinstance(v, str):
                out.append(None)
                continue
            key = cache.get(v)
            if key is None:
                key = cache[v] = normalise_one(v)
            out.append(key)
        return pd.Series(out, dtype=object)

    return F.pandas_udf(normalise_batch, "string")


def place_key(c) -> Column:
    """Trimmed, NFC-normalised, upper-cased text; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return _normaliser()(col)
