"""What kind of sender each request comes from, and how well each kind behaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinpoint.functions.geo import is_valid_position
from pinpoint.operators.quality import is_late

BUCKET_HOURS = 24


def latest_install(requests: DataFrame, installs: DataFrame, bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """``requests`` with ``install``, the device's latest install not after the request (as-of join).

    A request is placed at its ``ts``, or at ``received_at`` when that is NULL.  Installs at the
    same time go to the highest install_id.  Devices send very unevenly, so no window holds a
    device's whole history: its rows are cut into time buckets, each bucket is searched on its
    own, and the last install of earlier buckets is carried over.
    """
    payload = F.struct(*requests.columns)
    sent = requests.select("device_id", F.coalesce("ts", "received_at").alias("at"), F.lit(1).alias("is_request"), payload.alias("request"), F.lit(None).alias("install"))
    install = F.struct("installed_at", "install_id", "device_type", "app_version")
    installed = installs.select("device_id", F.col("installed_at").alias("at"), F.lit(0).alias("is_request"), F.lit(None).alias("request"), install.alias("install"))
    known = sent.where("device_id is not null").unionByName(installed)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = known.withColumn("bucket", F.floor(F.timestamp_diff("HOUR", epoch, F.col("at")) / bucket_hours))
    inside = Window.partitionBy("device_id", "bucket").orderBy("at", "is_request", "install.install_id")
    before = Window.partitionBy("device_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # The struct leads with time and id, so its maximum is the latest install.
    carried = rows.groupBy("device_id", "bucket").agg(F.max("install").alias("last"))
    carried = carried.select("device_id", "bucket", F.max("last").over(before).alias("carried"))
    found = rows.withColumn("own", F.last("install", ignorenulls=True).over(inside)).where("is_request = 1")
    placed = found.join(carried, ["device_id", "bucket"], "left").select("request.*", F.coalesce("own", "carried").alias("install"))
    unknown = requests.where("device_id is null").select("*", F.lit(None).cast(placed.schema["install"].dataType).alias("install"))
    return placed.unionByName(unknown)


def quality_by_kind(requests: DataFrame) -> DataFrame:
    """Counts per device type and app version of ``requests`` that have their ``install``.

    Requests are first counted per device, so a device with very many is no more than one row
    when the kinds are summed.
    """
    kind = [F.lower(F.trim("install.device_type")).alias("device_type"), F.col("install.app_version").alias("app_version")]
    per_device = requests.groupBy(*kind, "device_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(~F.coalesce(is_valid_position("lat", "lon"), F.lit(False))).alias("bad_position"),
        F.count_if(is_late()).alias("late"),
    )
    busiest = F.max(F.when(F.col("device_id").isNotNull(), F.struct("requests", (-F.col("device_id")).alias("device"))))
    return per_device.groupBy("device_type", "app_version").agg(
        F.sum("requests").alias("requests"),
        F.count_distinct("device_id").alias("devices"),
        *[F.sum(c).alias(c) for c in ("null_ts", "bad_position", "late")],
        (-busiest["device"]).alias("top_device"),
        busiest["requests"].alias("top_requests"),
    )
