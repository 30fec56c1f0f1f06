"""Jobs over the request log alone: devices, places, quality and hotspots."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.functions.geo import is_finite
from pinpoint.operators import activity, quality, senders
from pinpoint.plans.common import all_distinct_requests, cleaned_requests
from pinpoint.plans.publish import publish
from pinpoint.session import scratch_path
from pinpoint.sources.tables import read_table

DEVICE_COLUMNS = ["device_id", "ts", "lat", "lon"]


def top_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest devices with their share of all requests and distinct places."""
    return activity.top_devices(
        all_distinct_requests(spark, source_dir, ["device_id", "lat", "lon"]), 10
    )


def approx_top_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices sending at least 1% of requests, from mergeable one-pass summaries."""
    return activity.heavy_hitters(all_distinct_requests(spark, source_dir, ["device_id"]))


def device_request_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time and distance since the same device's previous request."""
    return activity.request_gaps(all_distinct_requests(spark, source_dir, DEVICE_COLUMNS))


def device_travel_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices that jump faster than 20 degrees per hour; publishes the speed of every step."""
    requests = all_distinct_requests(spark, source_dir, DEVICE_COLUMNS)
    steps = activity.travel_steps(requests, max_speed=20.0)
    steps = publish(spark, "device_travel_speed", {"steps": steps})["steps"]
    return activity.travel_speeds(steps)


def device_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device sessions split by more than 30 minutes of silence."""
    return activity.sessions(
        all_distinct_requests(spark, source_dir, DEVICE_COLUMNS), gap_minutes=30
    )


def repeated_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places used by at least 0.1% of placed requests, with their devices."""
    return activity.repeated_places(all_distinct_requests(spark, source_dir, DEVICE_COLUMNS))


def request_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned requests and distinct devices per 0.1-degree cell."""
    return activity.grid_density(cleaned_requests(spark, source_dir, ["device_id"]), 10)


def request_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily data-quality counts by arrival date."""
    return quality.quality_report(
        all_distinct_requests(spark, source_dir, [*DEVICE_COLUMNS, "received_at"])
    )


def sender_quality_by_app(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken, late and heavy sending by the device type and app version installed at the time."""
    requests = all_distinct_requests(spark, source_dir, [*DEVICE_COLUMNS, "received_at"])
    installs = read_table(spark, source_dir, "device_install")
    return senders.quality_by_kind(senders.latest_install(requests, installs))


def city_request_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests by normalised country and city with subtotals and a grand total."""
    return quality.city_rollup(all_distinct_requests(spark, source_dir, ["country", "city"]))


def city_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw spellings behind each normalised city name."""
    return quality.city_spellings(all_distinct_requests(spark, source_dir, ["city"]))


def request_hotspots(spark: SparkSession, source_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means centres of cleaned request locations, proposed places for new POIs.

    Only requests with finite, in-range degrees take part.  Output: one row per
    centre with its coordinates and the number of requests it attracts.
    """
    placed = cleaned_requests(spark, source_dir, []).where(
        is_finite("lat") & is_finite("lon") & (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    ).select("lat", "lon")
    # k-means reads its input many times, and as an RDD, which a join's sorted rows don't allow.
    path = scratch_path(spark, "hotspots")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(placed)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    counts = model.transform(features).groupBy("cluster").agg(F.count(F.lit(1)).alias("requests"))
    centres = model.clusterCenters()
    rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)]
    centre_df = spark.createDataFrame(rows, "cluster int, center_lat double, center_lon double")
    return centre_df.join(counts, "cluster", "left").select(
        "cluster",
        "center_lat",
        "center_lon",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
    )



# --- Reference SQL (DuckDB) ----------------------------------------------------------------
# Brute-force statements of what the jobs above return, over views named after
# the tables.  Tests run them in DuckDB and compare with the Spark results.

DISTINCT_REQUESTS_CTE = "distinct_requests AS (SELECT DISTINCT * FROM request_log)"

TOP_DEVICES_SQL = (
    "WITH "
    + DISTINCT_REQUESTS_CTE
    + """,
per AS (SELECT device_id, count(*) AS requests,
          count(DISTINCT (lat, lon)) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS places
        FROM distinct_requests WHERE device_id IS NOT NULL GROUP BY device_id),
n AS (SELECT count(*) AS total FROM distinct_requests)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, device_id) AS INTEGER) AS rank,
  device_id, requests, requests / total AS share, places
FROM per, n ORDER BY requests DESC, device_id LIMIT 10"""
)

DEVICE_REQUEST_GAPS_SQL = (
    "WITH "
    + DISTINCT_REQUESTS_CTE
    + """,
o AS (
  SELECT request_id, device_id, ts, lat, lon,
    lag(request_id) OVER w AS prev_request_id, lag(ts) OVER w AS prev_ts,
    lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM distinct_requests WHERE device_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, request_id)
)
SELECT request_id, device_id, prev_request_id,
  (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds,
  CASE WHEN prev_request_id IS NULL OR lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
         OR prev_lat IS NULL OR prev_lon IS NULL OR isnan(prev_lat) OR isnan(prev_lon) THEN NULL
       ELSE sqrt((lat - prev_lat) * (lat - prev_lat) + (lon - prev_lon) * (lon - prev_lon)) END
    AS jump
FROM o"""
)

DEVICE_TRAVEL_SPEED_SQL = """
WITH placed AS (
  SELECT DISTINCT request_id, device_id, ts, lat, lon FROM request_log
  WHERE device_id IS NOT NULL AND ts IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
pairs AS (
  SELECT *, lag(ts) OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM placed WINDOW w AS (PARTITION BY device_id ORDER BY ts, request_id)),
steps AS (
  SELECT device_id, (epoch_us(ts) - epoch_us(pts)) / 3600000000.0::DOUBLE AS hours,
    sqrt((lat - plat) * (lat - plat) + (lon - plon) * (lon - plon)) AS length
  FROM pairs WHERE pts IS NOT NULL)
SELECT device_id, count(*) AS steps, count(*) FILTER (length > 20 * hours) AS fast_steps,
  max(CASE WHEN hours > 0 THEN length / hours END) AS max_speed,
  count(*) FILTER (length > 20 * hours) > 0 AS flagged
FROM steps GROUP BY device_id"""

DEVICE_SESSIONS_SQL = (
    "WITH "
    + DISTINCT_REQUESTS_CTE
    + """,
o AS (
  SELECT device_id, ts, lat, lon,
    CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END
      AS brk
  FROM distinct_requests WHERE device_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, request_id)
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING)
        AS sid FROM o)
SELECT device_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
  count(DISTINCT (lat, lon)) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS places
FROM s GROUP BY device_id, sid"""
)

REPEATED_PLACES_SQL = (
    "WITH "
    + DISTINCT_REQUESTS_CTE
    + """,
p AS (SELECT * FROM distinct_requests WHERE lat IS NOT NULL AND lon IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon)),
n AS (SELECT count(*) AS total FROM p),
per AS (SELECT lat, lon, count(*) AS requests, count(DISTINCT device_id) AS devices,
          min(ts) AS first_ts, max(ts) AS last_ts FROM p GROUP BY lat, lon),
dev AS (SELECT lat, lon, device_id, count(*) AS c FROM p WHERE device_id IS NOT NULL
        GROUP BY lat, lon, device_id),
top AS (SELECT lat, lon, arg_min(device_id, (-c, device_id)) AS top_device FROM dev
        GROUP BY lat, lon)
SELECT per.lat, per.lon, requests, devices, top.top_device, first_ts, last_ts
FROM per LEFT JOIN top ON per.lat = top.lat AND per.lon = top.lon, n
WHERE requests >= 0.001 * total AND requests >= 2"""
)

REQUEST_QUALITY_REPORT_SQL = (
    "WITH "
    + DISTINCT_REQUESTS_CTE
    + """
SELECT CAST(received_at AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE ts IS NULL) AS null_ts,
  count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_coord,
  count(*) FILTER (WHERE isnan(lat) OR isnan(lon)) AS nan_coord,
  count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat)
    AND NOT isnan(lon) AND (abs(lat) > 90 OR abs(lon) > 180)) AS out_of_range,
  count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_point,
  count(*) FILTER (WHERE device_id IS NULL) AS null_device,
  count(*) FILTER (WHERE received_at > ts + INTERVAL 2 HOUR) AS late
FROM distinct_requests GROUP BY 1"""
)

CITY_SPELLINGS_SQL = (
    "WITH "
    + DISTINCT_REQUESTS_CTE
    + """,
per AS (SELECT upper(nfc_normalize(trim(city))) AS city_key, city, count(*) AS c
        FROM distinct_requests WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT city_key, count(*) AS spellings, sum(c) AS requests, arg_min(city, (-c, city)) AS common
FROM per GROUP BY city_key"""
)

CITY_REQUEST_ROLLUP_SQL = (
    "WITH "
    + DISTINCT_REQUESTS_CTE
    + """,
k AS (SELECT upper(nfc_normalize(trim(country))) AS country,
        upper(nfc_normalize(trim(city))) AS city FROM distinct_requests)
SELECT CAST(0 AS INTEGER) AS level, country, city, count(*) AS requests FROM k GROUP BY 2, 3
UNION ALL
SELECT 1, country, NULL, count(*) FROM k GROUP BY 2
UNION ALL
SELECT 2, NULL, NULL, count(*) FROM k"""
)

REQUEST_GRID_DENSITY_SQL = """
WITH place_winner AS (SELECT min(request_id) AS request_id FROM request_log GROUP BY lat, lon),
place_kept AS (SELECT DISTINCT request_id, ts FROM request_log
               WHERE request_id IN (SELECT request_id FROM place_winner)),
time_winner AS (SELECT min(request_id) AS request_id FROM place_kept GROUP BY ts),
cleaned AS (SELECT DISTINCT * FROM request_log
            WHERE request_id IN (SELECT request_id FROM time_winner))
SELECT CAST(floor(lat * 10) AS BIGINT) AS cell_lat, CAST(floor(lon * 10) AS BIGINT) AS cell_lon,
  count(*) AS requests, count(DISTINCT device_id) AS devices
FROM cleaned WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2"""

SENDER_QUALITY_BY_APP_SQL = (
    "WITH "
    + DISTINCT_REQUESTS_CTE
    + """,
kind AS (
  SELECT r.request_id, arg_max(struct_pack(t := lower(trim(i.device_type, ' ')), v := i.app_version), (i.installed_at, i.install_id)) AS k
  FROM distinct_requests r JOIN device_install i ON i.device_id = r.device_id AND i.installed_at <= coalesce(r.ts, r.received_at)
  GROUP BY r.request_id),
rows AS (
  SELECT k.t AS device_type, k.v AS app_version, r.*,
    lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR abs(lat) > 90 OR abs(lon) > 180 OR (lat = 0 AND lon = 0) AS bad
  FROM distinct_requests r LEFT JOIN kind USING (request_id)),
per AS (SELECT device_type, app_version, device_id, count(*) AS n FROM rows WHERE device_id IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY device_type, app_version ORDER BY n DESC, device_id) = 1),
sums AS (
  SELECT device_type, app_version, count(*) AS requests, count(DISTINCT device_id) AS devices, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE bad) AS bad_position, count(*) FILTER (WHERE received_at - ts > INTERVAL 2 HOUR) AS late
  FROM rows GROUP BY ALL)
SELECT s.*, top.device_id AS top_device, top.n AS top_requests
FROM sums s LEFT JOIN top ON s.device_type IS NOT DISTINCT FROM top.device_type AND s.app_version IS NOT DISTINCT FROM top.app_version"""
)
