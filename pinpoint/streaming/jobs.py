"""Live request queries on the request stream.

Every job takes the streaming request DataFrame (see
:func:`pinpoint.streaming.runner.request_stream`), the static typed POI list
where labels are needed, and a shared folder for its state and results.  Each
returns its result after the available data has been processed; running it
again on more landed files continues from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.functions.time import local_time
from pinpoint.operators import activity
from pinpoint.operators.nearest import cell_lists, label_nearest, plan_search
from pinpoint.operators.profile import PI
from pinpoint.operators.quality import is_late
from pinpoint.session import cut_lineage
from pinpoint.sources import feed
from pinpoint.sources.tables import usable_pois
from pinpoint.streaming.runner import BatchStore, run_batches

LATE_HOURS = 2


def _labeller(pois: DataFrame):
    """Label static micro-batches with one search plan and one set of cell lists made up front; for results read once."""
    usable = usable_pois(pois)
    plan = plan_search(usable)
    lists = cell_lists(usable) if plan.strategy == "grid" else None

    def label(batch: DataFrame) -> DataFrame:
        return label_nearest(batch, usable, plan=plan, lists=lists, places=batch)

    return label


COUNT_SCHEMA = "poi_id string, requests long"


def poi_counts(spark: SparkSession, stream: DataFrame, pois: DataFrame, root: str) -> DataFrame:
    """Requests per POI (NULL poi_id for unlabelled ones), distinct request_id."""
    store = BatchStore(spark, root)
    label = _labeller(pois)

    def process(batch: DataFrame, batch_id: int):
        counts = label(batch).groupBy("poi_id").agg(F.count(F.lit(1)).alias("requests"))
        return {"counts": counts}

    run_batches(spark, stream.select("request_id", "lat", "lon"), store, process, "poi_counts", unique="request_id")
    return store.read("counts", COUNT_SCHEMA).groupBy("poi_id").agg(
        F.sum("requests").cast("long").alias("requests")
    )


WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, poi_id string, requests long"
MARK_SCHEMA = "max_received timestamp_ntz"


def _late_split(batch: DataFrame):
    late = is_late(LATE_HOURS)
    return batch.where(late), batch.where(~late)


def windowed_poi_counts(
    spark: SparkSession, stream: DataFrame, pois: DataFrame, root: str, minutes: int = 15
) -> DataFrame:
    """Requests per POI in ``minutes``-wide event-time windows aligned to the hour.

    Late rows (received more than two hours after ts) go to a side table.  A
    window is emitted once the arrival clock is past its end plus the lateness
    bound, after which no on-time row can fall in it.
    """
    store = BatchStore(spark, root)
    label = _labeller(pois)
    width = f"{minutes} minutes"

    def process(batch: DataFrame, batch_id: int):
        late, on_time = _late_split(batch)
        counted = label(on_time.where(F.col("ts").isNotNull())).where(F.col("poi_id").isNotNull())
        win = F.window("ts", width)
        counts = counted.groupBy(win.alias("w"), "poi_id").agg(F.count(F.lit(1)).alias("requests"))
        counts = counts.select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "poi_id",
            "requests",
        )
        # Written once: the state and the totals both read it.
        counts = cut_lineage(counts)
        mark = batch.agg(F.max("received_at").alias("max_received"))
        clock = store.read("marks", MARK_SCHEMA).unionByName(mark).agg(F.max("max_received")).first()[0]
        totals = (
            store.read("counts", WINDOW_SCHEMA)
            .unionByName(counts)
            .groupBy("window_start", "window_end", "poi_id")
            .agg(F.sum("requests").cast("long").alias("requests"))
        )
        emitted = store.read("emitted", WINDOW_SCHEMA).select("window_start", "poi_id")
        horizon = F.col("window_end") + F.expr(f"INTERVAL {LATE_HOURS} HOURS")
        closed = totals.where(horizon <= local_time(clock))
        fresh = closed.join(emitted, ["window_start", "poi_id"], "left_anti")
        return {"counts": counts, "late": late, "marks": mark, "emitted": fresh}

    run_batches(spark, stream, store, process, "windowed_poi_counts", unique="request_id")
    return (
        store.read("counts", WINDOW_SCHEMA)
        .groupBy("window_start", "window_end", "poi_id")
        .agg(F.sum("requests").cast("long").alias("requests"))
    )


KEPT_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, received_at timestamp_ntz, device_id bigint, "
    "country string, province string, city string, lat double, lon double"
)
PLACE_SCHEMA = "lat double, lon double"
TIME_SCHEMA = "ts timestamp_ntz"


def _first_arrival(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The earliest-arriving row per key, by (received_at, request_id)."""
    first = rows.groupBy(*keys).agg(
        F.min(F.struct("received_at", "request_id")).alias("_first")
    )
    return rows.join(
        first.select(F.col("_first.request_id").alias("request_id")), "request_id", "left_semi"
    ).distinct()


def _not_seen(rows: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not in ``seen`` (NULL equals NULL, NaN equals NaN)."""
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(seen[k])
        cond = c if cond is None else cond & c
    return rows.join(seen, cond, "left_anti")


def clean_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Streaming cleaning: first arrival wins each place, then each time.

    State: every place seen so far, and every ts of a row that passed the place
    rule.  Kept rows are appended once per batch.
    """
    store = BatchStore(spark, root)

    def process(batch: DataFrame, batch_id: int):
        places = store.read("places", PLACE_SCHEMA)
        times = store.read("times", TIME_SCHEMA)
        fresh_place = _not_seen(batch, places, ["lat", "lon"])
        # Written once: the time rule and the state both read it, the rule several times.
        passed = cut_lineage(_first_arrival(fresh_place, ["lat", "lon"]))
        fresh_time = _not_seen(passed, times, ["ts"])
        kept = _first_arrival(fresh_time, ["ts"])
        return {
            "places": batch.select("lat", "lon").distinct(),
            "times": passed.select("ts").distinct(),
            "kept": kept,
        }

    run_batches(spark, stream, store, process, "clean_stream", unique="request_id")
    return store.read("kept", KEPT_SCHEMA)


LABELLED_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, received_at timestamp_ntz, device_id bigint, "
    "lat double, lon double, poi_id string, distance double"
)


def labelled_sink(spark: SparkSession, stream: DataFrame, pois: DataFrame, root: str) -> DataFrame:
    """Append every distinct request, labelled with its nearest POI, exactly once."""
    store = BatchStore(spark, root)
    label = _labeller(pois)
    cols = ["request_id", "ts", "received_at", "device_id", "lat", "lon"]

    def process(batch: DataFrame, batch_id: int):
        return {"labelled": label(batch).select(*cols, "poi_id", "distance")}

    run_batches(spark, stream.select(*cols), store, process, "labelled_sink", unique="request_id")
    return store.read("labelled", LABELLED_SCHEMA)


MOMENT_SCHEMA = "poi_id string, n long, mean double, m2 double, radius double"


def poi_profile_stream(
    spark: SparkSession, stream: DataFrame, pois: DataFrame, root: str, pi: float = PI
) -> DataFrame:
    """Running POI profile from per-batch moments (count, mean, squared deviations, max).

    Batch moments combine exactly (Chan et al.): no labelled row is kept.
    """
    store = BatchStore(spark, root)
    label = _labeller(pois)

    def process(batch: DataFrame, batch_id: int):
        assigned = label(batch).where(F.col("poi_id").isNotNull())
        moments = assigned.groupBy("poi_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("distance").alias("mean"),
            (F.var_pop("distance") * F.count(F.lit(1))).alias("m2"),
            F.max("distance").alias("radius"),
        )
        return {"moments": moments}

    run_batches(spark, stream.select("request_id", "lat", "lon"), store, process, "poi_profile_stream", unique="request_id")
    return combine_moments(store.read("moments", MOMENT_SCHEMA), pi)


def combine_moments(moments: DataFrame, pi: float = PI) -> DataFrame:
    """Merge per-batch (n, mean, m2, max) into the profile metrics per POI."""
    totals = moments.groupBy("poi_id").agg(
        F.sum("n").alias("_n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_mean"),
        F.max("radius").alias("_radius"),
    )
    joined = moments.join(totals, "poi_id")
    dev = F.col("mean") - F.col("_mean")
    merged = joined.groupBy("poi_id", "_n", "_mean", F.col("_radius").alias("radius")).agg(
        F.sum(F.col("m2") + F.col("n") * dev * dev).alias("_m2")
    )
    r = F.col("radius")
    return merged.select(
        "poi_id",
        F.col("_n").cast("long").alias("requests"),
        F.col("_mean").alias("avg_distance"),
        F.when(F.col("_n") > 1, F.sqrt(F.col("_m2") / (F.col("_n") - 1))).alias("stddev_distance"),
        "radius",
        F.try_divide(F.col("_n").cast("double"), F.lit(pi) * (r * r)).alias("density"),
    )


ROW_SCHEMA = "request_id bigint, device_id bigint, ts timestamp_ntz, lat double, lon double"
SESSION_SCHEMA = (
    "device_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "requests long, places long"
)


def device_sessions_stream(
    spark: SparkSession, stream: DataFrame, root: str, gap_minutes: int = 30
) -> DataFrame:
    """Device sessions on the stream; late rows go to a side table.

    State is the rows of sessions still open.  A session is closed, emitted and
    dropped from state once the arrival clock minus the lateness bound is more
    than ``gap_minutes`` past its end: no on-time row can extend it any more.
    """
    store = BatchStore(spark, root)
    gap = f"INTERVAL {gap_minutes} MINUTES"

    def process(batch: DataFrame, batch_id: int):
        usable = batch.where(F.col("device_id").isNotNull() & F.col("ts").isNotNull())
        late, on_time = _late_split(usable)
        rows = store.latest("open", ROW_SCHEMA).unionByName(
            on_time.select("request_id", "device_id", "ts", "lat", "lon")
        )
        mark = batch.agg(F.max("received_at").alias("max_received"))
        clock = store.read("marks", MARK_SCHEMA).unionByName(mark).agg(F.max("max_received")).first()[0]
        if clock is None:
            return {"late": late, "marks": mark, "open": rows}
        # Written once: the closed sessions and the rows of the open ones both read it.
        placed = cut_lineage(activity.session_rows(rows, gap_minutes=gap_minutes))
        found = activity.summarise_sessions(placed)
        horizon = local_time(clock) - F.expr(f"INTERVAL {LATE_HOURS} HOURS")
        done = found.where(F.col("session_end") + F.expr(gap) < horizon)
        still = placed.join(
            done.select("device_id", "session_start"), ["device_id", "session_start"], "left_anti"
        ).select("request_id", "device_id", "ts", "lat", "lon")
        return {"late": late, "marks": mark, "emitted": done, "open": still}

    run_batches(spark, stream, store, process, "device_sessions_stream", unique="request_id")
    still_open = activity.sessions(store.latest("open", ROW_SCHEMA), gap_minutes=gap_minutes)
    return store.read("emitted", SESSION_SCHEMA).unionByName(
        still_open.select(
            "device_id",
            "session_start",
            "session_end",
            F.col("requests").cast("long"),
            F.col("places").cast("long"),
        )
    )


ARRIVAL = ["landed_at", "feed_file", "line_no"]
FEED_SCHEMA = (
    "request_id bigint, landed_at timestamp_ntz, feed_file string, line_no bigint, ts timestamp_ntz, country string, "
    "province string, city string, lat double, lon double, device_id bigint"
)
INVALID_SCHEMA = "feed_file string, line_no bigint, landed_at timestamp_ntz, line string, reason string"


def ingest_feed(spark: SparkSession, stream: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse streamed request lines; returns the typed requests and the quarantine of invalid lines.

    Of the valid lines of a request, the first in order of landing, file and line counts.  A batch
    appends only requests that are new or stand earlier than what the table has, and the table is
    read with the earliest line of each.  So neither the division into batches nor the order in
    which files are picked up changes the result.  After a stop, a new call with the same ``root``
    goes on behind the last finished batch.
    """
    store = BatchStore(spark, root)

    def process(batch: DataFrame, batch_id: int):
        parsed = feed.parse_feed(batch)
        rows = feed.first_lines(parsed)
        held = store.read("requests", FEED_SCHEMA).groupBy("request_id").agg(F.min(F.struct(*ARRIVAL)).alias("held"))
        new = rows.join(held, "request_id", "left").where(F.col("held").isNull() | (F.struct(*ARRIVAL) < F.col("held")))
        return {"requests": new.drop("held"), "quarantine": feed.quarantine(parsed)}

    run_batches(spark, stream, store, process, "ingest_feed")
    kept = feed.first_lines(store.read("requests", FEED_SCHEMA).withColumn("reason", F.lit(None)))
    return kept.select(*feed.TYPED_COLUMNS), store.read("quarantine", INVALID_SCHEMA)
