"""Splitting one CSV record held in a string column, entirely on the JVM.

A record is split on commas.  A field may be enclosed in double quotes; it may
then hold commas, and a doubled quote stands for one quote.  Every field is
trimmed of surrounding spaces, before and after the quotes are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, introduced by the comma that precedes it (a comma is prepended to
# the record).  Either a quoted field that runs to the next comma or the end,
# or any run of non-comma text.  Possessive quantifiers keep the matcher
# linear on long junk values.
_FIELD = r',(\s*+"(?:[^"]++|"")*+"\s*+(?=,|$)|[^,]*+)'


def _unquote(field: Column) -> Column:
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"')
    return F.when(quoted, F.trim(inner)).otherwise(t)


def split_csv_record(line) -> Column:
    """``array<string>`` of the record's fields, unquoted and trimmed."""
    col = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)
