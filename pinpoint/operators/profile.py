"""POI profiles: how many requests each POI attracts, over what radius, at what density.

Input is a labelled request table (``poi_id``, ``distance`` per request).  All
metrics come from one hash aggregate per POI, which combines on the map side,
so a POI holding a third of all requests costs no more shuffle than any other.
Per-POI results are at most one row per POI and are broadcast back to request
rows only under a proven bound on the POI count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpoint.functions.time import start_of_hour
from pinpoint.operators.stats import bounded_broadcast, exact_percentiles

PI = 3.14


def _metrics(distance: str = "distance", where=None, pi: float = PI):
    d = F.col(distance) if where is None else F.when(where, F.col(distance))
    return [
        F.count(d).alias("requests"),
        F.avg(d).alias("avg_distance"),
        F.stddev_samp(d).alias("stddev_distance"),
        F.max(d).alias("radius"),
    ]


def with_density(df: DataFrame, pi: float = PI) -> DataFrame:
    """``density = requests / (pi * radius^2)``; NULL when the radius is 0."""
    r = F.col("radius")
    return df.withColumn(
        "density", F.try_divide(F.col("requests").cast("double"), F.lit(pi) * (r * r))
    )


def distance_stats(labelled: DataFrame, keys: Sequence[str] = ("poi_id",), pi: float = PI):
    """Count, mean, sample stddev, radius and density per key over labelled rows."""
    assigned = labelled.where(F.col("poi_id").isNotNull())
    stats = assigned.groupBy(*keys).agg(*_metrics())
    return with_density(stats, pi)


def poi_profile(
    labelled: DataFrame, pois: DataFrame, pi: float = PI, poi_bound: int | None = None
) -> DataFrame:
    """One row per POI (usable or not) with request metrics; NULLs when unassigned.

    ``requests`` is NULL, not 0, for a POI without requests, and a zero radius
    gives a NULL density.
    """
    stats = distance_stats(labelled, pi=pi)
    return pois.select("poi_id", "poi_ord").join(
        bounded_broadcast(stats, poi_bound), "poi_id", "left"
    ).select(
        "poi_id",
        "poi_ord",
        F.col("requests").cast("long").alias("requests"),
        "avg_distance",
        "stddev_distance",
        "radius",
        "density",
    )


def farthest_requests(labelled: DataFrame, poi_bound: int | None = None) -> DataFrame:
    """Requests lying on their POI's circle: distance equal to the POI's greatest.

    The radius per POI is a map-side-combined ``max``; it joins back on the
    pair ``(poi_id, distance)``, so only the tied rows match.
    """
    assigned = labelled.where(F.col("poi_id").isNotNull())
    radius = assigned.groupBy("poi_id").agg(F.max("distance").alias("distance"))
    return assigned.join(
        bounded_broadcast(radius, poi_bound), ["poi_id", "distance"], "left_semi"
    ).select("poi_id", "request_id", "distance")


def profile_by_day(labelled: DataFrame, pi: float = PI) -> DataFrame:
    """Profile per (POI, calendar day of ts); a NULL ts forms a NULL day."""
    day = labelled.where(F.col("poi_id").isNotNull()).withColumn("day", F.to_date("ts"))
    stats = day.groupBy("poi_id", "day").agg(*_metrics())
    return with_density(stats, pi).select(
        "poi_id",
        "day",
        F.col("requests").cast("long").alias("requests"),
        "avg_distance",
        "stddev_distance",
        "radius",
        "density",
    )


def _with_outlier_flag(labelled: DataFrame, profile: DataFrame, poi_bound):
    stats = profile.select(
        "poi_id", F.col("avg_distance").alias("_avg"), F.col("stddev_distance").alias("_sd")
    )
    joined = labelled.where(F.col("poi_id").isNotNull()).join(
        bounded_broadcast(stats, poi_bound), "poi_id", "left"
    )
    outlier = (
        F.col("_sd").isNotNull()
        & (F.col("_sd") != 0)
        & (F.col("distance") > F.col("_avg") + F.lit(3.0) * F.col("_sd"))
    )
    return joined.withColumn("_outlier", F.coalesce(outlier, F.lit(False)))


def distance_outliers(labelled: DataFrame, profile: DataFrame, poi_bound=None) -> DataFrame:
    """Requests more than three sample standard deviations beyond their POI's mean."""
    flagged = _with_outlier_flag(labelled, profile, poi_bound).where("_outlier")
    return flagged.select(
        "request_id",
        "poi_id",
        "distance",
        ((F.col("distance") - F.col("_avg")) / F.col("_sd")).alias("z"),
    )


def trimmed_profile(
    labelled: DataFrame, profile: DataFrame, pois: DataFrame, pi: float = PI, poi_bound=None
) -> DataFrame:
    """The POI profile recomputed without distance outliers (decided once, untrimmed)."""
    flagged = _with_outlier_flag(labelled, profile, poi_bound)
    keep = ~F.col("_outlier")
    stats = flagged.groupBy("poi_id").agg(
        *_metrics(where=keep), F.count(F.when(F.col("_outlier"), 1)).alias("removed")
    )
    stats = with_density(stats, pi)
    return pois.select("poi_id").join(bounded_broadcast(stats, poi_bound), "poi_id", "left").select(
        "poi_id",
        F.col("requests").cast("long").alias("requests"),
        F.col("removed").cast("long").alias("removed"),
        "avg_distance",
        "stddev_distance",
        "radius",
        "density",
    )


def distance_percentiles(labelled: DataFrame, poi_bound=None) -> DataFrame:
    """Exact p50, p90 and p99 of distance per POI, by linear interpolation."""
    assigned = labelled.where(F.col("poi_id").isNotNull())
    out = exact_percentiles(
        assigned,
        ["poi_id"],
        "distance",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        group_bound=poi_bound,
    )
    return out.select("poi_id", "p50", "p90", "p99")


def approx_distance_percentiles(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated p50, p90 and p99 of distance per POI (rank error below 1/accuracy).

    ``percentile_approx`` keeps a fixed-size sketch per POI and merges sketches
    across tasks, so memory stays bounded however hot a POI is.
    """
    assigned = labelled.where(F.col("poi_id").isNotNull())
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return assigned.groupBy("poi_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "poi_id",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _top_device(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys + (top_device, top_count)``: most frequent non-NULL device, ties to lowest id."""
    per = labelled.where(F.col("device_id").isNotNull()).groupBy(*keys, "device_id").agg(
        F.count(F.lit(1)).alias("_c")
    )
    # max_by over a (count, -device_id) pair picks the busiest, then the lowest id.
    best = per.groupBy(*keys).agg(
        F.max(F.struct(F.col("_c"), (-F.col("device_id")).alias("_neg"))).alias("_b"),
        F.count(F.lit(1)).alias("devices"),
    )
    return best.select(
        *keys,
        "devices",
        (-F.col("_b._neg")).alias("top_device"),
        F.col("_b._c").alias("top_count"),
    )


def devices_per_poi(labelled: DataFrame) -> DataFrame:
    """Distinct devices per POI and the share of its busiest device."""
    assigned = labelled.where(F.col("poi_id").isNotNull())
    totals = assigned.groupBy("poi_id").agg(F.count(F.lit(1)).alias("requests"))
    top = _top_device(assigned, ["poi_id"])
    return totals.join(top, "poi_id", "left").select(
        "poi_id",
        "requests",
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
        "top_device",
        (F.col("top_count") / F.col("requests")).alias("top_device_share"),
    )


def approx_devices_per_poi(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per POI, with exact request counts."""
    assigned = labelled.where(F.col("poi_id").isNotNull() & F.col("device_id").isNotNull())
    return assigned.groupBy("poi_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("device_id", rsd).cast("long").alias("approx_devices"),
    )


def device_home_poi(labelled: DataFrame) -> DataFrame:
    """Per device, the POI labelling most of its requests (ties to lowest poi_ord)."""
    assigned = labelled.where(F.col("poi_id").isNotNull() & F.col("device_id").isNotNull())
    per = assigned.groupBy("device_id", "poi_id", "poi_ord").agg(
        F.count(F.lit(1)).alias("_c")
    )
    best = per.groupBy("device_id").agg(
        F.max(F.struct(F.col("_c"), (-F.col("poi_ord")).alias("_neg"), "poi_id")).alias("_b"),
        F.sum("_c").alias("total"),
    )
    return best.select(
        "device_id",
        F.col("_b.poi_id").alias("home_poi"),
        F.col("_b._c").alias("visits"),
        F.col("total").cast("long").alias("total"),
    )


def hourly_requests(labelled: DataFrame) -> DataFrame:
    """Requests and distinct devices per (POI, hour of ts)."""
    assigned = labelled.where(F.col("poi_id").isNotNull() & F.col("ts").isNotNull())
    return assigned.groupBy("poi_id", start_of_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("device_id").alias("devices"),
    ).select("poi_id", "hour", "requests", "devices")


def colocated_pois(pois: DataFrame) -> DataFrame:
    """Usable POIs sharing their parsed place with another usable POI, with the leader."""
    usable = pois.where("usable")
    groups = usable.groupBy("lat", "lon").agg(
        F.min(F.struct("poi_ord", "poi_id")).alias("_lead"),
        F.count(F.lit(1)).alias("group_size"),
    ).where(F.col("group_size") >= 2)
    return usable.join(groups, ["lat", "lon"]).select(
        "poi_id", "lat", "lon", F.col("_lead.poi_id").alias("leader"), "group_size"
    )


def unassigned_pois(pois: DataFrame, labelled: DataFrame) -> DataFrame:
    """POIs that no labelled request names, with the reason.

    ``unusable`` (unreadable coordinates), else ``shadowed`` (a usable POI with a
    lower poi_ord sits at exactly the same place; ``shadowed_by`` names the
    lowest one), else ``no_requests``.
    """
    used = labelled.where(F.col("poi_id").isNotNull()).select("poi_id").distinct()
    idle = pois.join(used, "poi_id", "left_anti")
    leaders = pois.where("usable").groupBy("lat", "lon").agg(
        F.min(F.struct("poi_ord", "poi_id")).alias("_lead")
    )
    joined = idle.join(leaders, ["lat", "lon"], "left")
    shadowed = F.col("usable") & (F.col("_lead.poi_ord") < F.col("poi_ord"))
    return joined.select(
        "poi_id",
        "poi_ord",
        F.when(~F.col("usable"), "unusable")
        .when(shadowed, "shadowed")
        .otherwise("no_requests")
        .alias("reason"),
        F.when(F.col("usable") & shadowed, F.col("_lead.poi_id")).alias("shadowed_by"),
    )
