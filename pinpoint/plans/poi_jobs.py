"""Jobs over requests and POIs: cleaning, labelling, profiles and popularity.

Every job takes the Spark session and the folder holding the source tables and
returns a DataFrame; jobs whose output is a maintained table also publish it
(see :mod:`pinpoint.plans.publish`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.functions.geo import is_present
from pinpoint.functions.text import place_key
from pinpoint.operators import cleaning, nearest, profile, scoring
from pinpoint.plans.common import (
    LABEL_COLUMNS,
    all_distinct_requests,
    cleaned_requests,
    label,
    labelled_cleaned,
    request_places,
    typed_pois,
)
from pinpoint.plans.publish import Run, publish
from pinpoint.session import cut_lineage
from pinpoint.sources.tables import read_requests, usable_pois

# --- Cleaning ----------------------------------------------------------------------------


def clean_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """One request per place, then one per timestamp; the lowest request_id survives."""
    return cleaned_requests(spark, source_dir)


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One request per identical (ts, lat, lon), the lowest request_id."""
    return cleaning.dedup_exact(read_requests(spark, source_dir))


def drop_suspicious(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that share their exact time and place with no other request."""
    return cleaning.drop_suspicious(read_requests(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of ts: rows, distinct requests, and what each cleaning pass removed."""
    return cleaning.cleaning_audit(read_requests(spark, source_dir))


# --- POIs and labelling ------------------------------------------------------------------


def ingest_poi_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed POI list with a usable flag; publishes it and the unusable POIs."""
    pois, _ = typed_pois(spark, source_dir)
    out = publish(
        spark,
        "ingest_poi_list",
        {"pois": pois, "unusable_pois": pois.where(~F.col("usable"))},
    )
    return out["pois"]


def label_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned requests with their nearest usable POI; publishes the labelled table."""
    labelled, _, _ = labelled_cleaned(spark, source_dir)
    out = publish(spark, "label_requests", {"labelled_requests": labelled.select(*LABEL_COLUMNS)})
    return out["labelled_requests"]


def nearest_poi_float32(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels measured from request coordinates narrowed to 32-bit floats."""
    pois, _ = typed_pois(spark, source_dir)
    labelled = label(cleaned_requests(spark, source_dir, []), pois, narrow=True)
    return labelled.select("request_id", "lat", "lon", "poi_id", "poi_ord", "distance")


def approx_nearest_poi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels at most 0.01 degrees farther than the nearest POI, with exact distances."""
    pois, _ = typed_pois(spark, source_dir)
    labelled = label(cleaned_requests(spark, source_dir, []), pois, tolerance=0.01, places=request_places(spark, source_dir))
    return labelled.select("request_id", "poi_id", "distance")


def k_nearest_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three nearest usable POIs of every cleaned request with coordinates."""
    pois, _ = typed_pois(spark, source_dir)
    placed = cleaned_requests(spark, source_dir, []).where(is_present("lat", "lon"))
    ranked = nearest.k_nearest(placed, usable_pois(pois), 3, ["request_id"])
    return ranked.select("request_id", "rank", "poi_id", "distance")


def pois_within_radius(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range join: every usable POI within 0.05 degrees of each cleaned request."""
    pois, _ = typed_pois(spark, source_dir)
    pairs = nearest.within_radius(
        cleaned_requests(spark, source_dir, []), usable_pois(pois), 0.05, ["request_id"]
    )
    return pairs.select("request_id", "poi_id", "distance")


def poi_nearest_neighbor(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each usable POI, the nearest other usable POI (co-located ones at distance 0)."""
    pois, _ = typed_pois(spark, source_dir)
    usable = usable_pois(pois)
    found = nearest.nearest_pois(
        usable.select("poi_id", "lat", "lon", F.col("poi_id").alias("_self")),
        usable,
        k=1,
        exclude_col="_self",
    )
    best = F.get(F.col(nearest.RESULT), 0)
    return found.select(
        "poi_id", best["poi_id"].alias("neighbor_id"), best["distance"].alias("distance")
    )


def colocated_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable POIs listed at the same parsed place as another, with the winning leader."""
    pois, _ = typed_pois(spark, source_dir)
    return profile.colocated_pois(pois)


def unassigned_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    """POIs that receive no cleaned request, and why."""
    labelled, pois, _ = labelled_cleaned(spark, source_dir)
    return profile.unassigned_pois(pois, labelled)


# --- Profiles ----------------------------------------------------------------------------


def _profile(spark: SparkSession, source_dir: str):
    labelled, pois, n = labelled_cleaned(spark, source_dir, places=request_places(spark, source_dir))
    labelled = cut_lineage(labelled.select(*LABEL_COLUMNS))
    return labelled, pois, n, profile.poi_profile(labelled, pois, poi_bound=n)


def poi_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per POI: requests, mean and sample stddev of distance, radius and density."""
    _, _, _, prof = _profile(spark, source_dir)
    return publish(spark, "poi_profile", {"poi_profile": prof})["poi_profile"]


def farthest_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per POI, the requests at its greatest distance (all ties)."""
    labelled, _, n = labelled_cleaned(spark, source_dir)
    return profile.farthest_requests(labelled, poi_bound=n)


def popularity_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Density min-max scaled to [-10, 10], unrounded."""
    _, _, _, prof = _profile(spark, source_dir)
    return scoring.popularity_linear(prof).select("poi_id", "density", "density_scaled")


def popularity_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10(density) min-max scaled to [-1, 1], unrounded."""
    _, _, _, prof = _profile(spark, source_dir)
    return scoring.popularity_log(prof).select("poi_id", "log_density", "log_density_scaled")


def popularity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile metrics with both popularity scores, rounded to 3 places."""
    _, _, _, prof = _profile(spark, source_dir)
    return scoring.popularity_report(prof)


def popularity_robust(spark: SparkSession, source_dir: str) -> DataFrame:
    """10 * tanh((log density - median) / IQR), outlier tolerant."""
    _, _, n, prof = _profile(spark, source_dir)
    return scoring.popularity_robust(prof, poi_bound=n)


def top_pois_by_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten densest POIs, ranked."""
    _, _, _, prof = _profile(spark, source_dir)
    return scoring.top_by_density(prof, 10)


def popularity_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Density min-max scaled within each POI category."""
    _, pois, _, prof = _profile(spark, source_dir)
    return scoring.popularity_by_category(prof, pois)


def poi_profile_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The POI profile per calendar day of ts."""
    labelled, _, _ = labelled_cleaned(spark, source_dir)
    return profile.profile_by_day(labelled)


def poi_daily_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's densities min-max scaled across the POIs active that day."""
    labelled, _, _ = labelled_cleaned(spark, source_dir)
    return scoring.daily_scores(profile.profile_by_day(labelled))


def scaled_daily_by_period_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the linear scale on the whole period, store it, apply it to daily densities."""
    labelled, pois, n, prof = _profile(spark, source_dir)
    model = publish(spark, "period_scale_model", {"model": scoring.fit_linear_scale(prof)})["model"]
    return scoring.apply_linear_scale(profile.profile_by_day(labelled), model)


def distance_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests more than three sample standard deviations beyond their POI's mean."""
    labelled, _, n, prof = _profile(spark, source_dir)
    return profile.distance_outliers(labelled, prof, poi_bound=n)


def poi_profile_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The POI profile without distance outliers, with the number removed."""
    labelled, pois, n, prof = _profile(spark, source_dir)
    return profile.trimmed_profile(labelled, prof, pois, poi_bound=n)


def poi_distance_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact p50, p90, p99 of request distance per POI."""
    labelled, _, n = labelled_cleaned(spark, source_dir)
    return profile.distance_percentiles(labelled, poi_bound=n)


def _labelled_all(spark: SparkSession, source_dir: str, with_device: bool = False):
    """All distinct requests with usable coordinates, labelled (no cleaning), to be read once."""
    pois, n = typed_pois(spark, source_dir)
    rows = all_distinct_requests(spark, source_dir, ["ts", "device_id", "lat", "lon"])
    rows = rows.where(is_present("lat", "lon"))
    if with_device:
        rows = rows.where(F.col("device_id").isNotNull())
    return label(rows, pois, places=request_places(spark, source_dir)), n


def approx_distance_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based p50, p90, p99 of distance per POI over all labelled requests."""
    labelled, _ = _labelled_all(spark, source_dir)
    return profile.approx_distance_percentiles(labelled)


def devices_per_poi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct devices per POI and how much its busiest device dominates."""
    labelled, _, _ = labelled_cleaned(spark, source_dir)
    return profile.devices_per_poi(labelled)


def approx_devices_per_poi(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct devices per POI over all requests."""
    labelled, _ = _labelled_all(spark, source_dir, with_device=True)
    return profile.approx_devices_per_poi(labelled)


def device_home_poi(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every device, the POI labelling most of its requests."""
    labelled, _ = _labelled_all(spark, source_dir, with_device=True)
    return profile.device_home_poi(labelled)


def poi_catchment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of each POI's requests by normalised city."""
    pois, _ = typed_pois(spark, source_dir)
    labelled = label(cleaned_requests(spark, source_dir, ["city"]), pois)
    per_raw = labelled.where(F.col("poi_id").isNotNull()).groupBy("poi_id", "city").agg(
        F.count(F.lit(1)).alias("n")
    )
    keyed = per_raw.withColumn("city_key", place_key("city")).groupBy("poi_id", "city_key").agg(
        F.sum("n").cast("long").alias("requests")
    )
    totals = keyed.groupBy("poi_id").agg(F.sum("requests").alias("_tot"))
    return keyed.join(totals, "poi_id").select(
        "poi_id", "city_key", "requests", (F.col("requests") / F.col("_tot")).alias("share")
    )


def poi_hourly_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly requests and distinct devices per POI."""
    labelled, _, _ = labelled_cleaned(spark, source_dir, places=request_places(spark, source_dir))
    return profile.hourly_requests(labelled)


# --- The scheduled pipeline --------------------------------------------------------------


def run_poi_report(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Clean, label, profile and score, publishing every table as one committed run.

    Each stage reads the table the previous stage wrote, so no stage is
    recomputed and a failure leaves the previous run's tables current.
    """
    run = Run(spark, "poi_report", root)
    pois, n = typed_pois(spark, source_dir)
    cleaned = run.write("cleaned_requests", cleaned_requests(spark, source_dir))
    labelled = run.write("labelled_requests", label(cleaned, pois).select(*LABEL_COLUMNS))
    prof = run.write("poi_profile", profile.poi_profile(labelled, pois, poi_bound=n))
    report = run.write("popularity_report", scoring.popularity_report(prof))
    run.commit()
    return report


def poi_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled entry point (see :func:`run_poi_report`)."""
    return run_poi_report(spark, source_dir)


# --- Reference SQL (DuckDB) ----------------------------------------------------------------
# Brute-force statements of what the jobs above return, over views named after
# the tables.  Tests run them in DuckDB and compare with the Spark results.

CLEANED_REQUESTS_CTE = """
place_winner AS (
  SELECT min(request_id) AS request_id FROM request_log GROUP BY lat, lon
),
place_kept AS (
  SELECT DISTINCT r.request_id, r.ts FROM request_log r
  WHERE r.request_id IN (SELECT request_id FROM place_winner)
),
time_winner AS (SELECT min(request_id) AS request_id FROM place_kept GROUP BY ts),
cleaned AS (
  SELECT DISTINCT * FROM request_log WHERE request_id IN (SELECT request_id FROM time_winner)
)"""

TYPED_POIS_CTE = r"""
typed_pois AS (
  SELECT poi_id, poi_ord, name, category,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM poi
),
usable AS (SELECT poi_id, poi_ord, lat, lon FROM typed_pois WHERE lat IS NOT NULL AND lon IS NOT NULL)"""


def labels_cte(source: str, name: str = "labelled", narrow: bool = False) -> str:
    qlat = "CAST(CAST(q.lat AS FLOAT) AS DOUBLE)" if narrow else "q.lat"
    qlon = "CAST(CAST(q.lon AS FLOAT) AS DOUBLE)" if narrow else "q.lon"
    return f"""
{name}_ranked AS (
  SELECT q.request_id, u.poi_id, u.poi_ord,
    sqrt(({qlat} - u.lat) * ({qlat} - u.lat) + ({qlon} - u.lon) * ({qlon} - u.lon)) AS distance,
    row_number() OVER (PARTITION BY q.request_id ORDER BY
      sqrt(({qlat} - u.lat) * ({qlat} - u.lat) + ({qlon} - u.lon) * ({qlon} - u.lon)), u.poi_ord) AS rn
  FROM {source} q JOIN usable u ON q.lat IS NOT NULL AND q.lon IS NOT NULL
    AND NOT isnan(q.lat) AND NOT isnan(q.lon)
),
{name} AS (
  SELECT q.*, r.poi_id, r.poi_ord, r.distance
  FROM {source} q LEFT JOIN {name}_ranked r ON r.request_id = q.request_id AND r.rn = 1
)"""


PROFILE_CTE = """
stats AS (
  SELECT poi_id, count(*) AS requests, avg(distance) AS avg_distance,
    stddev_samp(distance) AS stddev_distance, max(distance) AS radius
  FROM labelled WHERE poi_id IS NOT NULL GROUP BY poi_id
),
profile AS (
  SELECT p.poi_id, p.poi_ord, s.requests, s.avg_distance, s.stddev_distance, s.radius,
    CASE WHEN s.radius = 0 THEN NULL
         ELSE CAST(s.requests AS DOUBLE) / (3.14 * (s.radius * s.radius)) END AS density
  FROM poi p LEFT JOIN stats s USING (poi_id)
),
scored AS (SELECT * FROM profile WHERE density IS NOT NULL)"""

WITH_LABELS = (
    "WITH " + CLEANED_REQUESTS_CTE + "," + TYPED_POIS_CTE + "," + labels_cte("cleaned")
)
WITH_PROFILE = WITH_LABELS + "," + PROFILE_CTE

CLEAN_REQUESTS_SQL = "WITH " + CLEANED_REQUESTS_CTE + "\nSELECT * FROM cleaned"

DEDUP_BY_KEY_SQL = """
SELECT DISTINCT * FROM request_log WHERE request_id IN (
  SELECT min(request_id) FROM request_log GROUP BY ts, lat, lon)"""

DROP_SUSPICIOUS_SQL = """
SELECT DISTINCT * FROM request_log WHERE request_id IN (
  SELECT min(request_id) FROM request_log GROUP BY ts, lat, lon
  HAVING min(request_id) = max(request_id))"""

CLEANING_AUDIT_SQL = (
    "WITH "
    + CLEANED_REQUESTS_CTE
    + """,
ids AS (SELECT DISTINCT request_id, ts FROM request_log),
status AS (
  SELECT CAST(ts AS DATE) AS day,
    CASE WHEN request_id IN (SELECT request_id FROM time_winner) THEN 'kept'
         WHEN request_id IN (SELECT request_id FROM place_winner) THEN 'dropped_time'
         ELSE 'dropped_place' END AS status
  FROM ids
),
per_status AS (
  SELECT day, count(*) AS requests,
    count(*) FILTER (WHERE status = 'dropped_place') AS dropped_place,
    count(*) FILTER (WHERE status = 'dropped_time') AS dropped_time,
    count(*) FILTER (WHERE status = 'kept') AS kept
  FROM status GROUP BY day
),
per_row AS (SELECT CAST(ts AS DATE) AS day, count(*) AS rows FROM request_log GROUP BY 1)
SELECT r.day, r.rows, s.requests, s.dropped_place, s.dropped_time, s.kept
FROM per_row r JOIN per_status s ON r.day IS NOT DISTINCT FROM s.day"""
)

INGEST_POI_LIST_SQL = (
    "WITH "
    + TYPED_POIS_CTE
    + """
SELECT poi_id, poi_ord, name, category, lat, lon,
  lat IS NOT NULL AND lon IS NOT NULL AS usable FROM typed_pois"""
)

LABEL_REQUESTS_SQL = (
    WITH_LABELS
    + "\nSELECT request_id, ts, device_id, lat, lon, poi_id, poi_ord, distance FROM labelled"
)

NEAREST_POI_FLOAT32_SQL = (
    "WITH "
    + CLEANED_REQUESTS_CTE
    + ","
    + TYPED_POIS_CTE
    + ","
    + labels_cte("cleaned", narrow=True)
    + "\nSELECT request_id, lat, lon, poi_id, poi_ord, distance FROM labelled"
)

K_NEAREST_POIS_SQL = (
    "WITH "
    + CLEANED_REQUESTS_CTE
    + ","
    + TYPED_POIS_CTE
    + ","
    + labels_cte("cleaned")
    + """
SELECT request_id, CAST(rn AS INTEGER) AS rank, poi_id, distance FROM labelled_ranked WHERE rn <= 3"""
)

POIS_WITHIN_RADIUS_SQL = (
    "WITH "
    + CLEANED_REQUESTS_CTE
    + ","
    + TYPED_POIS_CTE
    + ","
    + labels_cte("cleaned")
    + "\nSELECT request_id, poi_id, distance FROM labelled_ranked WHERE distance <= 0.05"
)

POI_NEAREST_NEIGHBOR_SQL = (
    "WITH "
    + TYPED_POIS_CTE
    + """,
pairs AS (
  SELECT a.poi_id, b.poi_id AS neighbor_id,
    sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance,
    row_number() OVER (PARTITION BY a.poi_id ORDER BY
      sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)), b.poi_ord) AS rn
  FROM usable a JOIN usable b ON a.poi_id <> b.poi_id
)
SELECT u.poi_id, p.neighbor_id, p.distance
FROM usable u LEFT JOIN pairs p ON p.poi_id = u.poi_id AND p.rn = 1"""
)

COLOCATED_POIS_SQL = (
    "WITH "
    + TYPED_POIS_CTE
    + """,
places AS (
  SELECT lat, lon, arg_min(poi_id, poi_ord) AS leader, count(*) AS group_size
  FROM usable GROUP BY lat, lon HAVING count(*) >= 2
)
SELECT u.poi_id, u.lat, u.lon, p.leader, p.group_size FROM usable u JOIN places p USING (lat, lon)"""
)

UNASSIGNED_POIS_SQL = (
    WITH_LABELS
    + """,
leaders AS (SELECT lat, lon, min(poi_ord) AS lead_ord, arg_min(poi_id, poi_ord) AS lead_id
            FROM usable GROUP BY lat, lon)
SELECT t.poi_id, t.poi_ord,
  CASE WHEN t.lat IS NULL OR t.lon IS NULL THEN 'unusable'
       WHEN l.lead_ord < t.poi_ord THEN 'shadowed' ELSE 'no_requests' END AS reason,
  CASE WHEN t.lat IS NOT NULL AND t.lon IS NOT NULL AND l.lead_ord < t.poi_ord
       THEN l.lead_id END AS shadowed_by
FROM typed_pois t LEFT JOIN leaders l ON t.lat = l.lat AND t.lon = l.lon
WHERE t.poi_id NOT IN (SELECT poi_id FROM labelled WHERE poi_id IS NOT NULL)"""
)

POI_PROFILE_SQL = (
    WITH_PROFILE
    + "\nSELECT poi_id, poi_ord, requests, avg_distance, stddev_distance, radius, density FROM profile"
)

FARTHEST_REQUESTS_SQL = (
    WITH_PROFILE
    + """
SELECT l.poi_id, l.request_id, l.distance FROM labelled l JOIN profile p
  ON l.poi_id = p.poi_id AND l.distance = p.radius"""
)

POPULARITY_LINEAR_SQL = (
    WITH_PROFILE
    + """,
b AS (SELECT min(density) AS lo, max(density) AS hi FROM scored)
SELECT poi_id, density,
  CASE WHEN hi = lo THEN 0.0 ELSE -10 + 20 * (density - lo) / (hi - lo) END AS density_scaled
FROM scored, b"""
)

POPULARITY_LOG_SQL = (
    WITH_PROFILE
    + """,
logged AS (SELECT poi_id, log10(density) AS log_density FROM scored),
b AS (SELECT min(log_density) AS lo, max(log_density) AS hi FROM logged)
SELECT poi_id, log_density,
  CASE WHEN hi = lo THEN 0.0 ELSE -1 + 2 * (log_density - lo) / (hi - lo) END AS log_density_scaled
FROM logged, b"""
)

POPULARITY_REPORT_SQL = (
    WITH_PROFILE
    + """,
b AS (SELECT min(density) AS lo, max(density) AS hi,
        min(log10(density)) AS llo, max(log10(density)) AS lhi FROM scored)
SELECT poi_id, requests, round(avg_distance, 3) AS avg_distance,
  round(stddev_distance, 3) AS stddev_distance, round(radius, 3) AS radius,
  round(density, 3) AS density,
  round(CASE WHEN hi = lo THEN 0.0 ELSE -10 + 20 * (density - lo) / (hi - lo) END, 3)
    AS density_scaled,
  round(log10(density), 3) AS log_density,
  round(CASE WHEN lhi = llo THEN 0.0 ELSE -1 + 2 * (log10(density) - llo) / (lhi - llo) END, 3)
    AS log_density_scaled
FROM scored, b"""
)

POPULARITY_ROBUST_SQL = (
    WITH_PROFILE
    + """,
logged AS (SELECT poi_id, log10(density) AS x FROM scored),
q AS (SELECT quantile_cont(x, 0.5) AS m,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM logged)
SELECT poi_id, x AS log_density,
  CASE WHEN iqr = 0 THEN 10 * sign(x - m) ELSE 10 * tanh((x - m) / iqr) END AS robust_score
FROM logged, q"""
)

TOP_POIS_BY_DENSITY_SQL = (
    WITH_PROFILE
    + """
SELECT CAST(row_number() OVER (ORDER BY density DESC, poi_ord) AS INTEGER) AS rank,
  poi_id, requests, density
FROM scored ORDER BY density DESC, poi_ord LIMIT 10"""
)

POPULARITY_BY_CATEGORY_SQL = (
    WITH_PROFILE
    + """,
c AS (SELECT s.poi_id, p.category, s.density FROM scored s JOIN poi p USING (poi_id)),
b AS (SELECT category, min(density) AS lo, max(density) AS hi FROM c GROUP BY category)
SELECT poi_id, category, density,
  CASE WHEN hi = lo THEN 0.0 ELSE -10 + 20 * (density - lo) / (hi - lo) END AS category_score
FROM c JOIN b USING (category)"""
)

DAILY_CTE = """
daily AS (
  SELECT poi_id, CAST(ts AS DATE) AS day, count(*) AS requests, avg(distance) AS avg_distance,
    stddev_samp(distance) AS stddev_distance, max(distance) AS radius,
    CASE WHEN max(distance) = 0 THEN NULL
         ELSE CAST(count(*) AS DOUBLE) / (3.14 * (max(distance) * max(distance))) END AS density
  FROM labelled WHERE poi_id IS NOT NULL GROUP BY poi_id, CAST(ts AS DATE)
)"""

POI_PROFILE_DAILY_SQL = WITH_LABELS + "," + DAILY_CTE + "\nSELECT * FROM daily"

POI_DAILY_SCORES_SQL = (
    WITH_LABELS
    + ","
    + DAILY_CTE
    + """,
d AS (SELECT * FROM daily WHERE day IS NOT NULL AND density IS NOT NULL),
b AS (SELECT day, min(density) AS lo, max(density) AS hi FROM d GROUP BY day)
SELECT day, poi_id, density,
  CASE WHEN hi = lo THEN 0.0 ELSE -10 + 20 * (density - lo) / (hi - lo) END AS density_scaled
FROM d JOIN b USING (day)"""
)

SCALED_DAILY_BY_PERIOD_MODEL_SQL = (
    WITH_PROFILE
    + ","
    + DAILY_CTE
    + """,
d AS (SELECT * FROM daily WHERE day IS NOT NULL AND density IS NOT NULL),
b AS (SELECT min(density) AS lo, max(density) AS hi FROM scored)
SELECT day, poi_id, density,
  CASE WHEN hi = lo THEN 0.0 ELSE -10 + 20 * (density - lo) / (hi - lo) END AS score, lo, hi
FROM d, b"""
)

DISTANCE_OUTLIERS_SQL = (
    WITH_PROFILE
    + """
SELECT l.request_id, l.poi_id, l.distance,
  (l.distance - p.avg_distance) / p.stddev_distance AS z
FROM labelled l JOIN profile p USING (poi_id)
WHERE p.stddev_distance IS NOT NULL AND p.stddev_distance <> 0
  AND l.distance > p.avg_distance + 3 * p.stddev_distance"""
)

POI_PROFILE_TRIMMED_SQL = (
    WITH_PROFILE
    + """,
flagged AS (
  SELECT l.poi_id, l.distance,
    coalesce(p.stddev_distance IS NOT NULL AND p.stddev_distance <> 0
      AND l.distance > p.avg_distance + 3 * p.stddev_distance, false) AS outlier
  FROM labelled l JOIN profile p USING (poi_id)
),
t AS (
  SELECT poi_id, count(*) FILTER (WHERE NOT outlier) AS requests,
    count(*) FILTER (WHERE outlier) AS removed,
    avg(distance) FILTER (WHERE NOT outlier) AS avg_distance,
    stddev_samp(distance) FILTER (WHERE NOT outlier) AS stddev_distance,
    max(distance) FILTER (WHERE NOT outlier) AS radius
  FROM flagged GROUP BY poi_id
)
SELECT p.poi_id, t.requests, t.removed, t.avg_distance, t.stddev_distance, t.radius,
  CASE WHEN t.radius = 0 THEN NULL
       ELSE CAST(t.requests AS DOUBLE) / (3.14 * (t.radius * t.radius)) END AS density
FROM poi p LEFT JOIN t USING (poi_id)"""
)

POI_DISTANCE_PERCENTILES_SQL = (
    WITH_LABELS
    + """
SELECT poi_id, quantile_cont(distance, 0.5) AS p50, quantile_cont(distance, 0.9) AS p90,
  quantile_cont(distance, 0.99) AS p99
FROM labelled WHERE poi_id IS NOT NULL GROUP BY poi_id"""
)

DEVICES_PER_POI_SQL = (
    WITH_LABELS
    + """,
a AS (SELECT * FROM labelled WHERE poi_id IS NOT NULL),
per_dev AS (SELECT poi_id, device_id, count(*) AS c FROM a WHERE device_id IS NOT NULL
            GROUP BY poi_id, device_id),
top AS (SELECT poi_id, arg_min(device_id, (-c, device_id)) AS top_device, max(c) AS top_c,
          count(*) AS devices FROM per_dev GROUP BY poi_id),
tot AS (SELECT poi_id, count(*) AS requests FROM a GROUP BY poi_id)
SELECT tot.poi_id, tot.requests, coalesce(top.devices, 0) AS devices, top.top_device,
  top.top_c / tot.requests AS top_device_share
FROM tot LEFT JOIN top USING (poi_id)"""
)

ALL_PLACED_LABELS = (
    "WITH "
    + TYPED_POIS_CTE
    + """,
placed AS (SELECT DISTINCT * FROM request_log WHERE lat IS NOT NULL AND lon IS NOT NULL
           AND NOT isnan(lat) AND NOT isnan(lon)),"""
    + labels_cte("placed")
)

DEVICE_HOME_POI_SQL = (
    ALL_PLACED_LABELS
    + """,
per AS (SELECT device_id, poi_id, poi_ord, count(*) AS c FROM labelled
        WHERE device_id IS NOT NULL AND poi_id IS NOT NULL GROUP BY device_id, poi_id, poi_ord)
SELECT device_id, arg_min(poi_id, (-c, poi_ord)) AS home_poi, max(c) AS visits, sum(c) AS total
FROM per GROUP BY device_id"""
)

POI_HOURLY_REQUESTS_SQL = (
    WITH_LABELS
    + """
SELECT poi_id, date_trunc('hour', ts) AS hour, count(*) AS requests,
  count(DISTINCT device_id) AS devices
FROM labelled WHERE poi_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""
)

POI_CATCHMENT_SHARE_SQL = (
    WITH_LABELS
    + """,
k AS (SELECT poi_id, upper(nfc_normalize(trim(city))) AS city_key FROM labelled
      WHERE poi_id IS NOT NULL),
per AS (SELECT poi_id, city_key, count(*) AS requests FROM k GROUP BY 1, 2)
SELECT poi_id, city_key, requests,
  requests / sum(requests) OVER (PARTITION BY poi_id) AS share FROM per"""
)
