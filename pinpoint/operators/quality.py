"""Data-quality counts and place-name rollups for the request log.

All counts are over distinct requests (the job removes repeated deliveries
first) and are single hash aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpoint.functions.text import place_key

LATE_AFTER_HOURS = 2


def is_late(hours: int = LATE_AFTER_HOURS):
    """received_at more than ``hours`` after ts (a NULL ts is never late)."""
    return F.coalesce(
        F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
        > F.lit(hours * 3600 * 1_000_000),
        F.lit(False),
    )


def quality_report(requests: DataFrame) -> DataFrame:
    """Per calendar day of received_at: missing, broken and out-of-range counts."""
    lat, lon = F.col("lat"), F.col("lon")
    nan = F.isnan(lat) | F.isnan(lon)
    both = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    out_of_range = both & ((F.abs(lat) > 90) | (F.abs(lon) > 180))

    def n(cond):
        return F.count(F.when(cond, 1))

    return requests.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        n(F.col("ts").isNull()).alias("null_ts"),
        n(lat.isNull() | lon.isNull()).alias("null_coord"),
        n(F.coalesce(nan, F.lit(False))).alias("nan_coord"),
        n(out_of_range).alias("out_of_range"),
        n((lat == 0) & (lon == 0)).alias("zero_point"),
        n(F.col("device_id").isNull()).alias("null_device"),
        n(is_late()).alias("late"),
    )


def with_place_keys(requests: DataFrame, *cols: str) -> DataFrame:
    """Add ``<col>_key`` (trimmed, NFC, upper-cased) for each named text column."""
    return requests.withColumns({f"{c}_key": place_key(c) for c in cols})


def city_rollup(requests: DataFrame) -> DataFrame:
    """Requests by (country, city) with country subtotals and a grand total.

    ``level`` 0 is a (country, city) row, 1 a country subtotal (city NULL) and
    2 the grand total.  A NULL name is a group of its own at level 0 and 1.
    """
    # Normalise distinct raw names only: the UDF sees each spelling once.
    raw = requests.groupBy("country", "city").agg(F.count(F.lit(1)).alias("_c"))
    keyed = with_place_keys(raw, "country", "city")
    rolled = keyed.rollup("country_key", "city_key").agg(
        F.sum("_c").alias("requests"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("level"),
        F.col("country_key").alias("country"),
        F.col("city_key").alias("city"),
        F.col("requests").cast("long").alias("requests"),
    )


def city_spellings(requests: DataFrame) -> DataFrame:
    """Raw spellings behind each normalised city name and the most used one."""
    raw = requests.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("_c")
    )
    per = with_place_keys(raw, "city")
    return per.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_c").alias("requests"),
        F.min(F.struct((-F.col("_c")).alias("_neg"), F.col("city"))).alias("_best"),
    ).select(
        "city_key",
        "spellings",
        F.col("requests").cast("long").alias("requests"),
        F.col("_best.city").alias("common"),
    )
