"""Resumable and versioned jobs: atomic publishing, incremental ingest, daily merge."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F

from pinpoint.functions.time import local_time, start_of_hour
from pinpoint.plans import publish

FEED = "feed_file string, line_no long, line string, landed_at timestamp_ntz"
HEADER = "ReqID, TimeSt,Country,Province,City,Latitude,Longitude,DeviceID"


def _root() -> str:
    return tempfile.mkdtemp(prefix="pinpoint-state-")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_failed_run_keeps_previous_tables(spark):
    root = _root()
    first = publish.Run(spark, "t", root)
    first.write("a", spark.range(3))
    first.commit()
    broken = publish.Run(spark, "t", root)
    broken.write("a", spark.range(10))  # the run stops here, before its commit
    assert publish.read_current(spark, root, "a").count() == 3
    again = publish.Run(spark, "t", root)
    again.write("a", spark.range(5))
    again.commit()
    assert publish.read_current(spark, root, "a").count() == 5


def _feed(spark):
    day = dt.datetime(2026, 3, 8)
    # Made-up landed files: two deliveries, one file landing twice, bad lines.
    a = [HEADER, "1,2026-03-08 00:00:01,CA,KT,X,51.5,-72.5,7", "2,bad,CA,KT,X,51.5,-72.5,7", ""]
    b = [HEADER, "3,2026-03-08 00:00:03.5,CA,KT,Y,50.0,-70.0,", "1,2026-03-08 00:00:09,CA,KT,Z,1.0,1.0,7"]
    rows = [("a.csv", i + 1, line, day) for i, line in enumerate(a)]
    rows += [("b.csv", i + 1, line, day + dt.timedelta(hours=1)) for i, line in enumerate(b)]
    rows += [("a.csv", i + 1, line, day + dt.timedelta(hours=2)) for i, line in enumerate(a)]
    return spark.createDataFrame(rows, FEED)


def test_hours_and_deliveries_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    skipped = dt.datetime(2026, 3, 8, 2, 30)  # does not exist in Toronto
    try:
        for name in ("UTC", "America/Toronto", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            df = spark.createDataFrame([(skipped,)], "ts timestamp_ntz")
            row = df.select(start_of_hour(F.col("ts")).alias("h"), (F.col("ts") <= local_time(skipped)).alias("same")).first()
            assert row["h"] == dt.datetime(2026, 3, 8, 2) and row["same"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
