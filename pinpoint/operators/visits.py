"""How devices use points of interest over time: stays, returning visitors, weekends, shareable heat maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinpoint.functions.geo import is_finite
from pinpoint.operators.activity import previous_request
from pinpoint.operators.stats import bounded_broadcast
from pinpoint.session import cut_lineage

MICROS = 1_000_000


def dwell_time(labelled: DataFrame, profile: DataFrame, poi_bound: int | None = None, gap_minutes: int = 30) -> DataFrame:
    """Per POI and day, how long devices stayed within the POI's radius.

    The time between two consecutive requests of a device is a stay when both are at the same
    POI, within its ``radius`` in ``profile``, and at most ``gap_minutes`` apart.  A stay over
    midnight is divided between the days.
    """
    radii = bounded_broadcast(profile.select("poi_id", "radius"), poi_bound)
    at = F.when(F.col("distance") <= F.col("radius"), F.col("poi_id")).alias("at_poi")
    # Written once: the search for previous requests reads the rows twice.
    rows = cut_lineage(labelled.join(radii, "poi_id", "left").select("request_id", "device_id", "ts", at))
    steps = previous_request(rows, carry=["at_poi"])
    short = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts")) <= gap_minutes * 60 * MICROS
    stays = steps.where((F.col("at_poi") == F.col("prev_at_poi")) & short)
    # A stay is far shorter than a day, so it meets at most one midnight.
    midnight = F.to_date("ts").cast("timestamp_ntz")
    first = F.struct(F.to_date("prev_ts").alias("day"), F.col("prev_ts").alias("a"), F.least(F.col("ts"), F.greatest(midnight, F.col("prev_ts"))).alias("b"))
    last = F.struct(F.to_date("ts").alias("day"), F.greatest(midnight, F.col("prev_ts")).alias("a"), F.col("ts").alias("b"))
    same_day = F.to_date("ts") == F.to_date("prev_ts")
    parts = stays.select(F.col("at_poi").alias("poi_id"), "device_id", F.explode(F.when(same_day, F.array(last)).otherwise(F.array(first, last))).alias("part"))
    micros = F.timestamp_diff("MICROSECOND", F.col("part.a"), F.col("part.b"))
    per_device = parts.groupBy("poi_id", "part.day", "device_id").agg(F.sum(micros).alias("micros")).where("micros > 0")
    total = F.sum("micros") / float(MICROS)
    return per_device.groupBy("poi_id", "day").agg(
        total.alias("dwell_seconds"), F.count("*").alias("devices"), (total / F.count("*")).alias("mean_seconds")
    )


def visitor_retention(labelled: DataFrame) -> DataFrame:
    """Per POI and week of a device's first visit, how many devices came back in each later week.

    ``labelled`` needs a device and ``ts`` on every row.  Weeks start on Monday.
    """
    week = F.to_date(F.date_trunc("week", F.col("ts"))).alias("week")
    visits = labelled.where("poi_id is not null").select("poi_id", "device_id", week).distinct()
    first = F.min("week").over(Window.partitionBy("poi_id", "device_id"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counted = visits.withColumn("cohort_week", first).groupBy("poi_id", "cohort_week", later).agg(F.count("*").alias("devices"))
    # All of a cohort come in its own week, so that week's count is its size.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("devices"))).over(Window.partitionBy("poi_id", "cohort_week"))
    return counted.withColumn("share", F.col("devices") / size)


def weekend_test(labelled: DataFrame, critical: float = 3.841) -> DataFrame:
    """Per POI, a chi-squared test of its weekend requests against those of all other POIs together.

    ``critical`` is the value above which the shares differ, by default at the 5% level.
    """
    weekend = F.dayofweek("ts").isin(1, 7)
    counts = labelled.where("poi_id is not null and ts is not null").groupBy("poi_id").agg(
        F.count_if(weekend).alias("weekend"), F.count_if(~weekend).alias("weekday")
    )
    counts = cut_lineage(counts)
    # One row of totals gives every POI the counts of all others.
    totals = counts.agg(F.sum("weekend").alias("all_weekend"), F.sum("weekday").alias("all_weekday"))
    a, b = (F.col(c).cast("double") for c in ("weekend", "weekday"))
    c, d = F.col("all_weekend") - a, F.col("all_weekday") - b
    rows = counts.crossJoin(F.broadcast(totals))
    spread = (a + b) * (c + d) * (a + c) * (b + d)
    tested = rows.withColumn("chi2", F.try_divide((a + b + c + d) * (a * d - b * c) ** 2, spread))
    differs = F.coalesce(F.col("chi2") > critical, F.lit(False))
    conclusion = F.when(~differs, "same").when(a * (c + d) > c * (a + b), "weekend").otherwise("weekday")
    return tested.select("poi_id", "weekend", "weekday", "chi2", conclusion.alias("conclusion"))


def anonymous_heatmap(requests: DataFrame, least_devices: int = 10) -> DataFrame:
    """Requests per grid cell, where every published cell has at least ``least_devices`` devices.

    Cells are 0.1 degrees wide at level 0, 1 degree at level 1 and 10 at level 2.  Requests of cells
    with too few devices pass to the next level, where cells hold only what was passed on; what
    is left after the last level is withheld.
    """
    placed = requests.where(F.col("device_id").isNotNull() & is_finite("lat") & is_finite("lon"))
    scaled = {0: lambda c: F.col(c) * 10, 1: F.col, 2: lambda c: F.col(c) / 10}
    cells = [F.floor(scale(c)).cast("long").alias(f"{c}{level}") for level, scale in scaled.items() for c in ("lat", "lon")]
    # One row per device and cell is all that the levels need.
    rest = cut_lineage(placed.groupBy(*cells, "device_id").agg(F.count("*").alias("n")))
    published = None
    for level in scaled:
        cell = [f"lat{level}", f"lon{level}"]
        held = rest.groupBy(*cell).agg(F.sum("n").alias("requests"), F.count_distinct("device_id").alias("devices"))
        shown = held.where(F.col("devices") >= least_devices)
        rows = shown.select(F.lit(level).alias("level"), F.col(cell[0]).alias("cell_lat"), F.col(cell[1]).alias("cell_lon"), "requests", "devices")
        published = rows if published is None else published.unionByName(rows)
        rest = rest.join(shown.select(*cell), cell, "left_anti")
    return published
