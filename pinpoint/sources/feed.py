"""Parsing landed CSV request files into typed request rows.

Each feed row is one raw line of a landed file.  Lines are split and validated
with JVM expressions only (no Python per line).  Invalid lines go to a
quarantine with the file, line number and reason; valid records collapse to one
row per request_id, the earliest-landed line winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.functions.csvline import split_csv_record
from pinpoint.functions.geo import DECIMAL_PATTERN

# The declared header and field order of a request file.
FEED_FIELDS = ["ReqID", "TimeSt", "Country", "Province", "City", "Latitude", "Longitude", "DeviceID"]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

TYPED_COLUMNS = [
    "request_id",
    "ts",
    "country",
    "province",
    "city",
    "lat",
    "lon",
    "device_id",
    "feed_file",
    "line_no",
]


def _field(i: int):
    return F.get(F.col("_f"), i)


def _finite(c):
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))


def _blank_to_null(c):
    return F.when(c != "", c)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of landed CSV request files, each with the file it is in.

    Spark splits large files, so line numbers are not known and ``line_no`` is NULL.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("feed_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("line"),
    )


def parse_feed(feed: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every record line with its parsed fields and, when invalid, the first failed check.

    Without ``with_ids``, ReqID and DeviceID may hold anything.  Blank lines and header lines (text starting with ReqID) are dropped.
    Columns: feed_file, line_no, landed_at, line, reason (NULL when valid) and
    the typed fields.
    """
    text = F.trim(F.col("line"))
    records = feed.where((text != "") & ~text.startswith("ReqID"))
    split = records.withColumn("_f", split_csv_record("line"))
    rid, ts, lat, lon, dev = _field(0), _field(1), _field(5), _field(6), _field(7)
    n = F.size("_f")
    ts_val = F.when(ts.rlike(TIMESTAMP_PATTERN), ts.try_cast("timestamp_ntz"))
    lat_val = F.when(lat.rlike(DECIMAL_PATTERN), lat.try_cast("double"))
    lon_val = F.when(lon.rlike(DECIMAL_PATTERN), lon.try_cast("double"))
    rid_val = F.when(rid.rlike(INTEGER_PATTERN), rid.try_cast("bigint"))
    dev_val = F.when(dev.rlike(INTEGER_PATTERN), dev.try_cast("bigint"))
    reason = (
        F.when(n != len(FEED_FIELDS), F.format_string("expected 8 fields, found %d", n))
        .when(F.lit(with_ids) & rid_val.isNull(), F.lit("ReqID is not an integer"))
        .when(ts_val.isNull(), F.lit("TimeSt is not yyyy-MM-dd HH:mm:ss[.fraction]"))
        .when(~_finite(lat_val), F.lit("Latitude is not a finite decimal"))
        .when(~_finite(lon_val), F.lit("Longitude is not a finite decimal"))
        .when(F.lit(with_ids) & (dev != "") & dev_val.isNull(), F.lit("DeviceID is not an integer"))
    )
    return split.select(
        "feed_file",
        "line_no",
        "landed_at",
        "line",
        reason.alias("reason"),
        rid_val.alias("request_id"),
        ts_val.alias("ts"),
        _blank_to_null(_field(2)).alias("country"),
        _blank_to_null(_field(3)).alias("province"),
        _blank_to_null(_field(4)).alias("city"),
        lat_val.alias("lat"),
        lon_val.alias("lon"),
        dev_val.alias("device_id"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines: ``feed_file, line_no, landed_at, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "feed_file", "line_no", "landed_at", "line", "reason"
    )


def first_lines(parsed: DataFrame) -> DataFrame:
    """One row per request_id among valid records, with ``landed_at``: least (landed_at, feed_file, line_no) wins.

    ``min`` over a struct led by the ordering keys is a single aggregate with
    map-side combining; the payload rides along in the struct.
    """
    valid = parsed.where(F.col("reason").isNull())
    columns = ["landed_at", "feed_file", "line_no", "ts", "country", "province", "city", "lat", "lon", "device_id"]
    return valid.groupBy("request_id").agg(F.min(F.struct(*columns)).alias("_b")).select("request_id", "_b.*")


def typed_requests(parsed: DataFrame) -> DataFrame:
    """The typed columns of the first valid line of every request."""
    return first_lines(parsed).select(*TYPED_COLUMNS)
