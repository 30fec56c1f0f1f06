"""Jobs that look for places without points of interest and propose sites for new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinpoint.operators import siting
from pinpoint.plans.common import typed_pois
from pinpoint.plans.request_jobs import request_grid_density
from pinpoint.sources.tables import usable_pois


def poi_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid cells with requests whose centre is over 0.5 degrees from every usable POI."""
    pois, _ = typed_pois(spark, source_dir)
    return siting.coverage_gaps(request_grid_density(spark, source_dir), usable_pois(pois))


def poi_site_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten sites for new POIs, each reaching the most requests that nothing serves yet."""
    return siting.site_plan(poi_coverage_gaps(spark, source_dir))


# --- Reference SQL (DuckDB) ----------------------------------------------------------------

POI_COVERAGE_GAPS_SQL = r"""
WITH place_winner AS (SELECT min(request_id) AS request_id FROM request_log GROUP BY lat, lon),
place_kept AS (SELECT DISTINCT request_id, ts FROM request_log
               WHERE request_id IN (SELECT request_id FROM place_winner)),
time_winner AS (SELECT min(request_id) AS request_id FROM place_kept GROUP BY ts),
cells AS (
  SELECT CAST(floor(lat * 10) AS BIGINT) AS cell_lat, CAST(floor(lon * 10) AS BIGINT) AS cell_lon,
    count(*) AS requests, count(DISTINCT device_id) AS devices
  FROM (SELECT DISTINCT * FROM request_log WHERE request_id IN (SELECT request_id FROM time_winner))
  WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2),
usable AS (
  SELECT poi_id, poi_ord, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon
  FROM poi WHERE regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
near AS (
  SELECT c.*, u.poi_id, sqrt(((cell_lat + 0.5) / 10 - u.lat) ** 2 + ((cell_lon + 0.5) / 10 - u.lon) ** 2) AS distance,
    row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY
      sqrt(((cell_lat + 0.5) / 10 - u.lat) ** 2 + ((cell_lon + 0.5) / 10 - u.lon) ** 2), u.poi_ord) AS rn
  FROM cells c LEFT JOIN usable u ON true
  WHERE cell_lat BETWEEN -900 AND 899 AND cell_lon BETWEEN -1800 AND 1799)
SELECT cell_lat, cell_lon, requests, devices, poi_id AS nearest_poi, distance
FROM near WHERE rn = 1 AND (distance IS NULL OR distance > 0.5)"""
