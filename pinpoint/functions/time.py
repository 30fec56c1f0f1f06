"""Times without a zone, kept clear of the session's time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(value: datetime.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal.  A plain datetime literal would be read in the session's zone."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_hour(ts: Column) -> Column:
    """The hour that a ``timestamp_ntz`` is in, also where a clock change skips it."""
    return F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
