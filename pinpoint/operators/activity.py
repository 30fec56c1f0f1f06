"""Device activity: heavy senders, request gaps, sessions and repeated places.

Ordered per-device work (previous request, session breaks) cannot use a plain
window partitioned by device: one stuck sender may hold a large share of all
rows, and a window partition is never split.  Instead each device's timeline
is cut into fixed time buckets.  Windows run per ``(device, bucket)``; the
first row of a bucket takes its predecessor from a per-bucket summary (one row
per device and bucket), itself ordered by a window per device that holds one
row per bucket.  The summaries join back on ``(device, bucket)``, the
partitioning the windows already use, so the big side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinpoint.functions.geo import is_present, is_valid_position, planar_distance

BUCKET_MINUTES = 60


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _with_bucket(df: DataFrame, minutes: int) -> DataFrame:
    return df.withColumn(
        "_bucket", F.floor(F.timestamp_diff("MINUTE", _epoch(), F.col("ts")) / minutes).cast("long")
    )


def previous_request(
    requests: DataFrame, bucket_minutes: int = BUCKET_MINUTES, carry: Sequence[str] = ("lat", "lon")
) -> DataFrame:
    """Per request with device and ts, the device's previous request in (ts, request_id) order.

    Adds ``prev_request_id``, ``prev_ts`` and ``prev_<column>`` for the columns ``carry`` (NULL
    for a device's first request), and ``_bucket``.
    """
    rows = _with_bucket(
        requests.where(F.col("device_id").isNotNull() & F.col("ts").isNotNull()), bucket_minutes
    )
    row = F.struct("ts", "request_id", *carry)
    w = Window.partitionBy("device_id", "_bucket").orderBy("ts", "request_id")
    inside = rows.withColumn("_prev", F.lag(row).over(w))
    last = rows.groupBy("device_id", "_bucket").agg(
        F.max_by(row, F.struct("ts", "request_id")).alias("_last")
    )
    wb = Window.partitionBy("device_id").orderBy("_bucket")
    earlier = last.select(
        "device_id", "_bucket", F.lag("_last").over(wb).alias("_carry")
    )
    joined = inside.join(earlier, ["device_id", "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.withColumns(
        {f"prev_{column}": prev[column] for column in ("request_id", "ts", *carry)}
    ).drop("_prev", "_carry")


def request_gaps(requests: DataFrame, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Seconds and planar distance since the same device's previous request."""
    prev = previous_request(requests, bucket_minutes)
    micros = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts"))
    both = is_present("lat", "lon") & is_present("prev_lat", "prev_lon")
    return prev.select(
        "request_id",
        "device_id",
        "prev_request_id",
        (micros / F.lit(1_000_000.0)).alias("gap_seconds"),
        F.when(
            F.col("prev_request_id").isNotNull() & both,
            planar_distance("lat", "lon", "prev_lat", "prev_lon"),
        ).alias("jump"),
    )


def travel_steps(
    requests: DataFrame, max_speed: float, bucket_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """The speed, in degrees per hour, between each pair of a device's consecutive requests.

    Requests without a valid position are left out.  ``speed`` is NULL for a step that took
    no time; such a step is ``fast`` unless the device stood still.
    """
    placed = requests.where(is_valid_position("lat", "lon"))
    steps = previous_request(placed, bucket_minutes).where("prev_request_id IS NOT NULL")
    micros = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts"))
    return steps.withColumns(
        {
            "length": planar_distance("lat", "lon", "prev_lat", "prev_lon"),
            "hours": micros / F.lit(3_600_000_000.0),
        }
    ).select(
        "device_id",
        "prev_request_id",
        "request_id",
        F.try_divide("length", "hours").alias("speed"),
        (F.col("length") > F.lit(max_speed) * F.col("hours")).alias("fast"),
    )


def travel_speeds(steps: DataFrame) -> DataFrame:
    """Per device: its steps, how many were too fast, and its greatest speed."""
    return steps.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if("fast").alias("fast_steps"),
        F.max("speed").alias("max_speed"),
    ).withColumn("flagged", F.col("fast_steps") > 0)


def session_rows(
    requests: DataFrame, gap_minutes: int = 30, bucket_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Requests with device and ts, each with the ``session_start`` of its session.

    A new session starts after more than ``gap_minutes`` of silence.  The
    session of a row is the latest break at or before it, carried across
    buckets with the same summary pattern as the gaps.
    """
    prev = previous_request(requests, bucket_minutes)
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts"))
    brk = F.col("prev_ts").isNull() | (gap > F.lit(gap_minutes * 60 * 1_000_000))
    flagged = prev.withColumn("_brk", F.when(brk, F.col("ts")))
    w = (
        Window.partitionBy("device_id", "_bucket")
        .orderBy("ts", "request_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = flagged.withColumn("_start", F.max("_brk").over(w))
    last_break = flagged.groupBy("device_id", "_bucket").agg(F.max("_brk").alias("_lb"))
    wb = (
        Window.partitionBy("device_id")
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = last_break.select(
        "device_id", "_bucket", F.max("_lb").over(wb).alias("_carry")
    )
    return (
        inside.join(carry, ["device_id", "_bucket"], "left")
        .withColumn("session_start", F.coalesce("_start", "_carry"))
        .drop("_start", "_carry", "_brk", "_bucket", "prev_request_id", "prev_ts", "prev_lat", "prev_lon")
    )


def summarise_sessions(rows: DataFrame) -> DataFrame:
    """One row per (device, session_start): last ts, requests and distinct places."""
    place = F.when(
        F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon")
    )
    return rows.groupBy("device_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(place).alias("places"),
    )


def sessions(
    requests: DataFrame, gap_minutes: int = 30, bucket_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Sessions per device: first and last ts, request count and distinct non-NULL places."""
    return summarise_sessions(session_rows(requests, gap_minutes, bucket_minutes))


def _one_row(df: DataFrame, summary: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1)).join(
        F.broadcast(summary.withColumn("_k", F.lit(1))), "_k"
    ).drop("_k")


def top_devices(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest devices with their share of all requests and distinct places."""
    total = requests.agg(F.count(F.lit(1)).alias("_all"))
    counts = requests.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("requests")
    )
    top = counts.orderBy(F.desc("requests"), F.asc("device_id")).limit(n)
    place_rows = requests.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).join(
        F.broadcast(top.select("device_id")), "device_id", "left_semi"
    )
    places = place_rows.groupBy("device_id").agg(
        F.count_distinct("lat", "lon").alias("places")
    )
    w = Window.orderBy(F.desc("requests"), F.asc("device_id"))
    ranked = _one_row(top, total).join(places, "device_id", "left")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "device_id",
        "requests",
        (F.col("requests") / F.col("_all")).alias("share"),
        F.coalesce("places", F.lit(0)).cast("long").alias("places"),
    )


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary: ``capacity`` counters, error <= n / (capacity+1)."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[int, int] = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            vc = pdf["device_id"].dropna().astype("int64").value_counts()
            for dev, c in vc.items():
                counters[dev] = counters.get(dev, 0) + int(c)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {d: c - cut for d, c in counters.items() if c > cut}
        out = pd.DataFrame(
            {
                "device_id": pd.array(list(counters.keys()) + [None], dtype="Int64"),
                "count": pd.array(list(counters.values()) + [total], dtype="Int64"),
            }
        )
        yield out

    return summarise


def heavy_hitters(
    requests: DataFrame, share: float = 0.01, slack: float = 0.005, capacity: int = 1000
) -> DataFrame:
    """Devices sending at least ``share`` of all requests, in one pass with bounded memory.

    Each task keeps a Misra-Gries summary of ``capacity`` counters; summaries
    add up with total error at most ``N / (capacity + 1)``.  A device is
    reported when its estimate reaches ``share * N - error``, so every heavy
    device is reported and none below ``share - slack`` is (given
    ``1 / (capacity + 1) <= slack``).  Estimates never overshoot the true count.
    """
    summaries = requests.select("device_id").mapInPandas(
        _misra_gries(capacity), "device_id long, count long"
    )
    merged = summaries.groupBy("device_id").agg(F.sum("count").alias("est"))
    total = merged.where(F.col("device_id").isNull()).select(F.col("est").alias("_n"))
    error = F.col("_n") / F.lit(capacity + 1.0)
    return _one_row(merged.where(F.col("device_id").isNotNull()), total).where(
        F.col("est") >= F.lit(share) * F.col("_n") - error
    ).select("device_id", F.col("est").cast("long").alias("approx_requests"))


def repeated_places(requests: DataFrame, share: float = 0.001, at_least: int = 2) -> DataFrame:
    """Places used by at least ``share`` of all placed requests (and ``at_least``)."""
    placed = requests.where(is_present("lat", "lon"))
    total = placed.agg(F.count(F.lit(1)).alias("_n"))
    per = placed.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("device_id").alias("devices"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    hot = _one_row(per, total).where(
        (F.col("requests") >= F.lit(share) * F.col("_n")) & (F.col("requests") >= at_least)
    )
    # At most 1 / share places can each hold ``share`` of the requests: a proven
    # bound, so the hot places are broadcast to the request rows.
    bound = int(1 / share) + 1
    hot_places = hot.select("lat", "lon")
    if bound <= 1_000_000:
        hot_places = F.broadcast(hot_places)
    dev = placed.where(F.col("device_id").isNotNull()).join(hot_places, ["lat", "lon"], "left_semi")
    per_dev = dev.groupBy("lat", "lon", "device_id").agg(F.count(F.lit(1)).alias("_c"))
    top = per_dev.groupBy("lat", "lon").agg(
        F.max(F.struct(F.col("_c"), (-F.col("device_id")).alias("_neg"))).alias("_b")
    )
    return hot.join(top, ["lat", "lon"], "left").select(
        "lat",
        "lon",
        "requests",
        "devices",
        (-F.col("_b._neg")).alias("top_device"),
        "first_ts",
        "last_ts",
    )


def grid_density(requests: DataFrame, per_degree: int = 10) -> DataFrame:
    """Requests and distinct devices per grid cell of side ``1 / per_degree`` degrees."""
    finite = requests.where(
        F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & ~F.isnan("lat")
        & ~F.isnan("lon")
        & (F.abs("lat") < F.lit(float("inf")))
        & (F.abs("lon") < F.lit(float("inf")))
    )
    return finite.groupBy(
        F.floor(F.col("lat") * per_degree).cast("long").alias("cell_lat"),
        F.floor(F.col("lon") * per_degree).cast("long").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("device_id").alias("devices"),
    )
