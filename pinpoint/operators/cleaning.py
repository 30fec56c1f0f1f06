"""Request-log cleaning: deduplication on keys, with a deterministic survivor.

Rows that repeat a place or a time are suspicious.  The default rule keeps one
request per place and then one per timestamp; the survivor of each key is the
lowest ``request_id``.  NULL compares equal to NULL and NaN to NaN in every key
(Spark's grouping semantics), and coordinates compare as doubles.

Scale notes.  The winners are found with hash aggregates over narrow
``(key, request_id)`` rows, which combine on the map side: a stuck sender that
repeats three places in a tenth of all rows shrinks to a handful of partial
rows per task before the shuffle, so a hot key never lands whole in one task.
Only the final semi-join moves full rows, hashed on the near-unique
``request_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ("lat", "lon")
TIME = ("ts",)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Generic one-row-per-key: the first row of each key in ``order_by`` order.

    Planned as ``row_number() = 1``, which Spark limits per key before the
    shuffle.  Use :func:`keep_lowest` when the order column identifies rows.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def lowest_ids(df: DataFrame, keys: Sequence[str], id_col: str = "request_id") -> DataFrame:
    """``(id_col)`` of the lowest id per distinct key tuple."""
    return df.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(id_col)


def rows_with_ids(df: DataFrame, ids: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Rows of ``df`` whose id is in ``ids``, one row per id.

    Rows sharing an id are identical copies (repeated deliveries), so removing
    identical rows after the semi-join keeps exactly one copy per id.
    """
    return df.join(ids, id_col, "left_semi").distinct()


def keep_lowest(df: DataFrame, keys: Sequence[str], id_col: str = "request_id") -> DataFrame:
    """One row per distinct key tuple: the row with the lowest id, unchanged."""
    return rows_with_ids(df, lowest_ids(df, keys, id_col), id_col)


def place_then_time_winners(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids kept by the place pass and by the following time pass.

    Pass one keeps the lowest id per ``(lat, lon)`` and remembers its ``ts``
    (``min_by`` keeps the aggregate a fixed-width hash aggregate); pass two keeps
    the lowest of those ids per ``ts``.
    """
    place = requests.groupBy(*PLACE).agg(
        F.min("request_id").alias("request_id"),
        F.min_by("ts", "request_id").alias("ts"),
    )
    time = place.groupBy(*TIME).agg(F.min("request_id").alias("request_id"))
    return place.select("request_id"), time.select("request_id")


def clean_requests(requests: DataFrame) -> DataFrame:
    """Keep one request per place, then one per timestamp (lowest request_id wins).

    Order matters: a request at an unseen time but a seen place is dropped.
    Surviving rows are returned unchanged, one per request_id.
    """
    _, kept = place_then_time_winners(requests)
    return rows_with_ids(requests, kept)


def clean_without_ids(requests: DataFrame) -> DataFrame:
    """Keep one ``(ts, lat, lon)`` per place, then one per time, for logs without request ids.

    The earliest time of each place survives, and then the least place of each time.
    """
    place = requests.groupBy(*PLACE).agg(F.min("ts").alias("ts"))
    time = place.groupBy(*TIME).agg(F.min(F.struct(*PLACE)).alias("_place"))
    return time.select("ts", "_place.lat", "_place.lon")


def dedup_exact(requests: DataFrame) -> DataFrame:
    """One request per identical ``(ts, lat, lon)``, the lowest request_id."""
    return keep_lowest(requests, ("ts",) + PLACE)


def drop_suspicious(requests: DataFrame) -> DataFrame:
    """Drop every request sharing its exact time and place with another request.

    A ``(ts, lat, lon)`` group is suspicious when it holds two or more distinct
    request_ids (min differs from max); repeated deliveries of one request do
    not count.  None of a suspicious group's rows is kept.
    """
    keys = ("ts",) + PLACE
    groups = requests.groupBy(*keys).agg(
        F.min("request_id").alias("_lo"), F.max("request_id").alias("_hi")
    )
    single = groups.where(F.col("_lo") == F.col("_hi")).select(
        F.col("_lo").alias("request_id")
    )
    return rows_with_ids(requests, single)


def cleaning_status(requests: DataFrame) -> DataFrame:
    """``(request_id, ts, status)`` per distinct request.

    ``status`` is ``dropped_place`` when the place pass removes it,
    ``dropped_time`` when it survives the place pass but not the time pass, and
    ``kept`` otherwise.  The passes run over the whole table.
    """
    place, kept = place_then_time_winners(requests)
    distinct = requests.select("request_id", "ts").dropDuplicates(["request_id"])
    return (
        distinct.join(place.withColumn("_p", F.lit(True)), "request_id", "left")
        .join(kept.withColumn("_k", F.lit(True)), "request_id", "left")
        .select(
            "request_id",
            "ts",
            F.when(F.col("_k"), "kept")
            .when(F.col("_p"), "dropped_time")
            .otherwise("dropped_place")
            .alias("status"),
        )
    )


def cleaning_audit(requests: DataFrame) -> DataFrame:
    """Daily account of the cleaning, by calendar date of ``ts`` (NULL is a day).

    ``rows`` counts log rows (repeats included), ``requests`` distinct ids, and
    the three status counts split ``requests``.
    """
    day = F.to_date("ts").alias("day")
    rows = requests.groupBy(day).agg(F.count(F.lit(1)).alias("rows"))
    status = (
        cleaning_status(requests)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") == "dropped_place", 1)).alias("dropped_place"),
            F.count(F.when(F.col("status") == "dropped_time", 1)).alias("dropped_time"),
            F.count(F.when(F.col("status") == "kept", 1)).alias("kept"),
        )
    )
    return rows.join(status, rows["day"].eqNullSafe(status["day"]), "full").select(
        F.coalesce(rows["day"], status["day"]).alias("day"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("dropped_place", F.lit(0)).cast("long").alias("dropped_place"),
        F.coalesce("dropped_time", F.lit(0)).cast("long").alias("dropped_time"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
    )
