"""Typed readers for the tables the jobs work on.

Every table is one Parquet dataset named ``<name>.parquet`` inside a source
folder.  Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.functions.geo import parse_decimal

REQUEST_COLUMNS = [
    "request_id",
    "ts",
    "received_at",
    "device_id",
    "country",
    "province",
    "city",
    "lat",
    "lon",
]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The request log, as delivered: repeated deliveries of a request included."""
    return read_table(spark, source_dir, "request_log").select(*REQUEST_COLUMNS)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    A re-delivered request repeats its whole row, so removing identical rows
    leaves one copy per request.  ``distinct`` plans as a hash aggregate that
    combines copies on the map side.
    """
    return requests.distinct()


def type_pois(poi: DataFrame) -> DataFrame:
    """The POI list with numeric coordinates and a ``usable`` flag.

    ``lat``/``lon`` are the latitude/longitude text trimmed and read as finite
    decimals (NULL otherwise); a POI is usable when both are present.  No range
    check is made on the degrees.
    """
    return poi.select(
        "poi_id",
        "poi_ord",
        "name",
        "category",
        parse_decimal("latitude").alias("lat"),
        parse_decimal("longitude").alias("lon"),
    ).withColumn("usable", F.col("lat").isNotNull() & F.col("lon").isNotNull())


def read_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed POI list (see :func:`type_pois`)."""
    return type_pois(read_table(spark, source_dir, "poi"))


def usable_pois(pois: DataFrame) -> DataFrame:
    """The POIs that can be matched: ``poi_ord, poi_id, lat, lon``."""
    return pois.where("usable").select("poi_ord", "poi_id", "lat", "lon")


def read_poi_csv(spark: SparkSession, path: str) -> DataFrame:
    """A POI list kept as CSV text with columns POIID, Latitude, Longitude.

    Header names and values may carry leading spaces.  ``poi_ord`` is the row's
    position in the file (the file is read as one ordered dataset).
    """
    raw = spark.read.csv(
        path,
        header=True,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        inferSchema=False,
    )
    cols = {c.strip().lower(): c for c in raw.columns}
    return raw.select(
        (F.monotonically_increasing_id() + 1).alias("poi_ord"),
        F.col(cols["poiid"]).alias("poi_id"),
        parse_decimal(F.col(cols["latitude"])).alias("lat"),
        parse_decimal(F.col(cols["longitude"])).alias("lon"),
    ).withColumn("usable", F.col("lat").isNotNull() & F.col("lon").isNotNull())


def read_request_csv(spark: SparkSession, path: str, id_column: str | None = "ReqID") -> DataFrame:
    """Request files kept as CSV text with a header (ReqID, TimeSt, ...).

    Header names are trimmed and their case is ignored; typed casts that fail give NULL.
    ``id_column`` names the request key, which must be there.  With None, the files have
    no key and ``request_id`` is NULL.
    """
    raw = spark.read.csv(
        path,
        header=True,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        inferSchema=False,
    )
    cols = {c.strip().lower(): c for c in raw.columns}

    if id_column is not None and id_column.lower() not in cols:
        raise ValueError(f"{path} has no column {id_column}; its header names {', '.join(cols)}")

    def pick(name, cast):
        if name not in cols:
            return F.lit(None).cast(cast)
        return F.col(cols[name]).try_cast(cast)

    return raw.select(
        pick((id_column or "").lower(), "bigint").alias("request_id"),
        pick("timest", "timestamp_ntz").alias("ts"),
        pick("country", "string").alias("country"),
        pick("province", "string").alias("province"),
        pick("city", "string").alias("city"),
        parse_decimal(F.col(cols["latitude"])).alias("lat"),
        parse_decimal(F.col(cols["longitude"])).alias("lon"),
        pick("deviceid", "bigint").alias("device_id"),
    )
