"""Popularity scores from POI density.

The linear score min-max scales density into [-10, 10]; the logarithmic score
min-max scales ``log10(density)`` into [-1, 1].  Bounds are one global
aggregate (a one-row broadcast), so scoring is a single pass over the profile.
A constant column maps to the midpoint and NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pinpoint.operators.stats import exact_percentiles, min_max_scale

LINEAR_BOUNDS = (-10.0, 10.0)
LOG_BOUNDS = (-1.0, 1.0)


def scored_pois(profile: DataFrame) -> DataFrame:
    """Profile rows that have a density (POIs with requests and a non-zero radius)."""
    return profile.where(F.col("density").isNotNull())


def popularity_linear(profile: DataFrame, bounds=LINEAR_BOUNDS) -> DataFrame:
    """``density_scaled``: density min-max scaled into ``bounds``, unrounded."""
    return min_max_scale(scored_pois(profile), "density", "density_scaled", *bounds)


def popularity_log(profile: DataFrame, bounds=LOG_BOUNDS) -> DataFrame:
    """``log_density = log10(density)`` min-max scaled into ``bounds``, unrounded."""
    logged = scored_pois(profile).withColumn("log_density", F.log10("density"))
    return min_max_scale(logged, "log_density", "log_density_scaled", *bounds)


def popularity_scores(profile: DataFrame) -> DataFrame:
    """Both scores on every scored POI, from unrounded values."""
    return popularity_log(popularity_linear(profile))


def round_report(df: DataFrame, places: int = 3) -> DataFrame:
    """Round every floating column half away from zero; other columns pass through."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.round(F.col(field.name), places).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def popularity_report(profile: DataFrame, places: int = 3) -> DataFrame:
    """The rounded report: profile metrics plus linear and logarithmic scores."""
    scored = popularity_scores(profile).select(
        "poi_id",
        "requests",
        "avg_distance",
        "stddev_distance",
        "radius",
        "density",
        "density_scaled",
        "log_density",
        "log_density_scaled",
    )
    return round_report(scored, places)


def popularity_robust(profile: DataFrame, poi_bound: int | None = None) -> DataFrame:
    """Outlier-tolerant score ``10 * tanh((x - median) / IQR)`` on ``x = log10(density)``.

    Percentiles are exact (linear interpolation).  With a zero IQR the score is
    ``10 * sign(x - median)``.
    """
    logged = scored_pois(profile).select("poi_id", F.log10("density").alias("log_density"))
    pct = exact_percentiles(
        logged, [], "log_density", {"m": 0.5, "q1": 0.25, "q3": 0.75}, group_bound=1
    )
    joined = logged.withColumn("_k", F.lit(1)).join(
        F.broadcast(pct.withColumn("_k", F.lit(1))), "_k"
    )
    x, m, iqr = F.col("log_density"), F.col("m"), F.col("q3") - F.col("q1")
    score = F.when(iqr == 0, F.lit(10.0) * F.signum(x - m)).otherwise(
        F.lit(10.0) * F.tanh((x - m) / iqr)
    )
    return joined.select("poi_id", "log_density", score.alias("robust_score"))


def top_by_density(profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` densest POIs, ties to the lowest poi_ord, ranked from 1."""
    top = scored_pois(profile).orderBy(F.desc("density"), F.asc("poi_ord")).limit(n)
    w = Window.orderBy(F.desc("density"), F.asc("poi_ord"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "poi_id", "requests", "density"
    )


def popularity_by_category(profile: DataFrame, pois: DataFrame) -> DataFrame:
    """Density min-max scaled into [-10, 10] among POIs of the same category."""
    with_cat = scored_pois(profile).join(pois.select("poi_id", "category"), "poi_id")
    scaled = min_max_scale(with_cat, "density", "category_score", *LINEAR_BOUNDS, groups=["category"])
    return scaled.select("poi_id", "category", "density", "category_score")


def daily_scores(daily_profile: DataFrame) -> DataFrame:
    """Each day's POI densities min-max scaled into [-10, 10] across that day's POIs."""
    rows = daily_profile.where(F.col("day").isNotNull() & F.col("density").isNotNull())
    scaled = min_max_scale(rows, "density", "density_scaled", *LINEAR_BOUNDS, groups=["day"])
    return scaled.select("day", "poi_id", "density", "density_scaled")


def fit_linear_scale(profile: DataFrame) -> DataFrame:
    """The linear-score model: one row ``(lo, hi)`` of the period's density bounds."""
    return scored_pois(profile).agg(
        F.min("density").alias("lo"), F.max("density").alias("hi")
    )


def apply_linear_scale(daily_profile: DataFrame, model: DataFrame) -> DataFrame:
    """Score daily densities with stored bounds; scores are not clipped to [-10, 10]."""
    rows = daily_profile.where(F.col("day").isNotNull() & F.col("density").isNotNull())
    joined = rows.withColumn("_k", F.lit(1)).join(
        F.broadcast(model.withColumn("_k", F.lit(1))), "_k"
    )
    lo, hi = LINEAR_BOUNDS
    x, mn, mx = F.col("density"), F.col("lo"), F.col("hi")
    score = F.when(mx == mn, F.lit((lo + hi) / 2)).otherwise(
        F.lit(lo) + F.lit(hi - lo) * (x - mn) / (mx - mn)
    )
    return joined.select("day", "poi_id", "density", score.alias("score"), "lo", "hi")
