"""Inputs shared by the jobs: cleaned and labelled requests, typed POIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinpoint.operators.cleaning import clean_requests
from pinpoint.operators.nearest import label_nearest
from pinpoint.sources.tables import distinct_requests, read_pois, read_requests, usable_pois

LABEL_COLUMNS = ["request_id", "ts", "device_id", "lat", "lon", "poi_id", "poi_ord", "distance"]


def typed_pois(spark: SparkSession, source_dir: str) -> tuple[DataFrame, int]:
    """The typed POI list and its row count (the proven bound on any per-POI table)."""
    pois = read_pois(spark, source_dir)
    return pois, pois.count()


CLEANING_KEYS = ("request_id", "ts", "lat", "lon")


def _columns(spark: SparkSession, source_dir: str, cols) -> DataFrame:
    requests = read_requests(spark, source_dir)
    return requests if cols is None else requests.select(*cols)


def cleaned_requests(spark: SparkSession, source_dir: str, cols=None) -> DataFrame:
    """Cleaned requests with only ``cols`` (all columns when None).

    Cleaning needs request_id, ts, lat and lon; narrowing the columns before
    cleaning lets the Parquet scan read only what the job uses.
    """
    if cols is not None:
        cols = list(dict.fromkeys([*CLEANING_KEYS, *cols]))
    return clean_requests(_columns(spark, source_dir, cols))


def all_distinct_requests(spark: SparkSession, source_dir: str, cols=None) -> DataFrame:
    """One row per request_id with only ``cols`` (request_id always included).

    Repeated deliveries are identical rows, so removing duplicates over any
    column subset that includes request_id leaves one row per request.
    """
    if cols is not None:
        cols = list(dict.fromkeys(["request_id", *cols]))
    return distinct_requests(_columns(spark, source_dir, cols))


def request_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coordinates of the whole log, where labelling finds those that need a search of their own."""
    return read_requests(spark, source_dir).select("lat", "lon")


def label(requests: DataFrame, pois: DataFrame, **options) -> DataFrame:
    """Label requests with their nearest usable POI (columns of ``LABEL_COLUMNS``)."""
    cols = [c for c in requests.columns if c in ("request_id", "ts", "device_id", "lat", "lon", "city", "received_at")]
    return label_nearest(requests.select(*cols), usable_pois(pois), **options)


def labelled_cleaned(spark: SparkSession, source_dir: str, **options) -> tuple[DataFrame, DataFrame, int]:
    """Cleaned requests labelled to their nearest usable POI, the typed POIs and their count.

    With ``places=request_places(...)`` the labelled requests are to be read once only.
    """
    pois, n = typed_pois(spark, source_dir)
    cleaned = cleaned_requests(spark, source_dir, ["device_id"])
    labelled = label(cleaned, pois, **options)
    return labelled, pois, n
