"""Jobs on how devices use points of interest: stays, returning visitors, weekends and shareable heat maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.functions.geo import is_present
from pinpoint.operators import visits
from pinpoint.plans.common import all_distinct_requests, cleaned_requests, label, labelled_cleaned, request_places, typed_pois
from pinpoint.plans.poi_jobs import CLEANED_REQUESTS_CTE, PROFILE_CTE, TYPED_POIS_CTE, WITH_LABELS, labels_cte, poi_profile


def _labelled_visits(spark: SparkSession, source_dir: str) -> tuple[DataFrame, int]:
    """All distinct requests with device, time and place, labelled without cleaning, to be read once, and the number of POIs."""
    pois, n = typed_pois(spark, source_dir)
    rows = all_distinct_requests(spark, source_dir, ["ts", "device_id", "lat", "lon"])
    rows = rows.where(is_present("lat", "lon") & F.col("device_id").isNotNull() & F.col("ts").isNotNull())
    return label(rows, pois, places=request_places(spark, source_dir)), n


def poi_dwell_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long devices stay within each POI's radius, per day."""
    labelled, n = _labelled_visits(spark, source_dir)
    return visits.dwell_time(labelled, poi_profile(spark, source_dir), n)


def poi_visitor_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per POI and week of first visit, the share of devices that return in each later week."""
    labelled, _ = _labelled_visits(spark, source_dir)
    return visits.visitor_retention(labelled)


def poi_weekend_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each POI draws another share of its requests at weekends than the other POIs do."""
    labelled, _, _ = labelled_cleaned(spark, source_dir)
    return visits.weekend_test(labelled)


def anonymous_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per cell with at least ten devices in every cell, sparse areas in larger cells."""
    return visits.anonymous_heatmap(cleaned_requests(spark, source_dir, ["device_id"]))


# --- Reference SQL (DuckDB) ----------------------------------------------------------------

VISITS_CTE = """visit AS (SELECT DISTINCT request_id, device_id, ts, lat, lon FROM request_log
  WHERE device_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),"""

POI_DWELL_TIME_SQL = (
    WITH_LABELS + "," + PROFILE_CTE + "," + VISITS_CTE + labels_cte("visit", "seen")
    + """,
o AS (
  SELECT s.device_id, s.ts, CASE WHEN s.distance <= p.radius THEN s.poi_id END AS poi, s.request_id
  FROM seen s LEFT JOIN profile p USING (poi_id)),
steps AS (
  SELECT device_id, ts, poi, lag(ts) OVER w AS before, lag(poi) OVER w AS poi_before
  FROM o WINDOW w AS (PARTITION BY device_id ORDER BY ts, request_id)),
stays AS (SELECT * FROM steps WHERE poi = poi_before AND ts - before <= INTERVAL 30 MINUTE),
parts AS (
  SELECT poi, device_id, CAST(ts AS DATE) AS day, greatest(before, date_trunc('day', ts)) AS a, ts AS b FROM stays
  UNION ALL
  SELECT poi, device_id, CAST(before AS DATE), before, date_trunc('day', ts) FROM stays WHERE CAST(before AS DATE) < CAST(ts AS DATE)),
spent AS (SELECT poi, day, device_id, sum(date_diff('microsecond', a, b)) AS micros FROM parts GROUP BY ALL)
SELECT poi AS poi_id, day, sum(micros) / 1e6 AS dwell_seconds, count(*) AS devices, sum(micros) / 1e6 / count(*) AS mean_seconds
FROM spent WHERE micros > 0 GROUP BY poi, day"""
)

POI_VISITOR_RETENTION_SQL = (
    "WITH " + TYPED_POIS_CTE + "," + VISITS_CTE + labels_cte("visit", "seen")
    + """,
w AS (SELECT DISTINCT poi_id, device_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM seen WHERE poi_id IS NOT NULL),
f AS (SELECT poi_id, device_id, min(week) AS cohort_week FROM w GROUP BY ALL),
n AS (SELECT poi_id, cohort_week, count(*) AS size FROM f GROUP BY ALL)
SELECT poi_id, cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS devices, count(*) / any_value(size) AS share
FROM w JOIN f USING (poi_id, device_id) JOIN n USING (poi_id, cohort_week) GROUP BY ALL"""
)

POI_WEEKEND_TEST_SQL = (
    WITH_LABELS
    + """,
k AS (
  SELECT poi_id, count(*) FILTER (WHERE dayofweek(ts) IN (0, 6)) AS a, count(*) FILTER (WHERE dayofweek(ts) NOT IN (0, 6)) AS b
  FROM labelled WHERE poi_id IS NOT NULL AND ts IS NOT NULL GROUP BY poi_id),
t AS (
  SELECT poi_id, CAST(a AS DOUBLE) AS a, CAST(b AS DOUBLE) AS b,
    CAST((SELECT sum(a) FROM k) - a AS DOUBLE) AS c, CAST((SELECT sum(b) FROM k) - b AS DOUBLE) AS d FROM k),
x AS (SELECT *, CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) > 0
        THEN (a + b + c + d) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi2 FROM t)
SELECT poi_id, CAST(a AS BIGINT) AS weekend, CAST(b AS BIGINT) AS weekday, chi2,
  CASE WHEN chi2 IS NULL OR chi2 <= 3.841 THEN 'same' WHEN a / (a + b) > c / (c + d) THEN 'weekend' ELSE 'weekday' END AS conclusion
FROM x"""
)

ANONYMOUS_HEATMAP_SQL = (
    "WITH " + CLEANED_REQUESTS_CTE
    + """,
p AS (SELECT device_id, floor(lat * 10) AS a0, floor(lon * 10) AS b0, floor(lat) AS a1, floor(lon) AS b1, floor(lat / 10) AS a2, floor(lon / 10) AS b2
      FROM cleaned WHERE device_id IS NOT NULL AND isfinite(lat) AND isfinite(lon)),
q0 AS (SELECT *, a0 || ',' || b0 IN (SELECT a0 || ',' || b0 FROM p GROUP BY a0, b0 HAVING count(DISTINCT device_id) >= 10) AS shown FROM p),
p1 AS (SELECT * FROM q0 WHERE NOT shown),
q1 AS (SELECT * REPLACE (a1 || ',' || b1 IN (SELECT a1 || ',' || b1 FROM p1 GROUP BY a1, b1 HAVING count(DISTINCT device_id) >= 10) AS shown) FROM p1),
p2 AS (SELECT * FROM q1 WHERE NOT shown),
published AS (
  SELECT 0 AS level, a0 AS a, b0 AS b, device_id FROM q0 WHERE shown
  UNION ALL SELECT 1, a1, b1, device_id FROM q1 WHERE shown
  UNION ALL SELECT 2, a2, b2, device_id FROM p2)
SELECT level, CAST(a AS BIGINT) AS cell_lat, CAST(b AS BIGINT) AS cell_lon, count(*) AS requests, count(DISTINCT device_id) AS devices
FROM published GROUP BY level, a, b HAVING count(DISTINCT device_id) >= 10"""
)
