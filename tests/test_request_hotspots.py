"""Hotspots find the places around which requests gather."""

from __future__ import annotations

from pinpoint.plans import request_jobs


def test_planted_clusters_are_found(spark, tmp_path):
    centres = [(10.0, 20.0), (45.0, -70.0), (-30.0, 100.0)]
    rows = [
        (100 * c + i, lat + (i % 10 - 4.5) / 1000, lon + (i // 10 - 4.5) / 1000)
        for c, (lat, lon) in enumerate(centres)
        for i in range(100)
    ]
    log = spark.createDataFrame(rows, "request_id long, lat double, lon double").selectExpr(
        "request_id", "timestamp_ntz '2026-03-01 00:00:00' + make_dt_interval(0, 0, 0, request_id) AS ts",
        "timestamp_ntz '2026-03-02 00:00:00' AS received_at", "request_id AS device_id", "lat", "lon",
        "'CA' AS country", "'Here' AS city", "'Here' AS province",
    )
    log.write.parquet(str(tmp_path / "request_log.parquet"))
    found = request_jobs.request_hotspots(spark, str(tmp_path), k=3).collect()
    assert sum(r["requests"] for r in found) == len(rows)
    for lat, lon in centres:
        assert any(abs(r["center_lat"] - lat) < 0.01 and abs(r["center_lon"] - lon) < 0.01 for r in found)


def test_hotspots_of_a_log_too_large_to_broadcast(spark, tmp_path):
    log = spark.range(400).selectExpr(
        "id AS request_id", "timestamp_ntz '2026-03-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS ts",
        "timestamp_ntz '2026-03-02 00:00:00' AS received_at", "id AS device_id", "id / 10 AS lat", "id % 7 + id / 1000 AS lon",
        "'CA' AS country", "'Here' AS city", "'Here' AS province",
    )
    log.write.parquet(str(tmp_path / "request_log.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = request_jobs.request_hotspots(spark, str(tmp_path), k=3).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(r["requests"] for r in found) == 400
