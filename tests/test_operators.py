"""Small hand-checked cases for cleaning, scoring, graphs, parsing and sketches."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pinpoint.functions.csvline import split_csv_record
from pinpoint.functions.geo import parse_decimal
from pinpoint.functions.text import place_key
from pinpoint.operators import activity, cleaning, graph, profile, scoring, stats
from pinpoint.sources import feed

REQ = "request_id long, ts timestamp_ntz, lat double, lon double"
T1, T2, T3 = (dt.datetime(2026, 3, 1, h) for h in (1, 2, 3))


def _requests(spark):
    rows = [
        (1, T1, 10.0, 20.0),
        (2, T1, 10.0, 20.0),
        (3, T2, 10.0, 20.0),
        (4, T1, 11.0, 21.0),
        (5, T3, 12.0, 22.0),
        (6, T2, 13.0, 23.0),
    ]
    return spark.createDataFrame(rows, REQ)


def _ids(df):
    return sorted(r["request_id"] for r in df.select("request_id").collect())


def test_place_then_time(spark):
    assert _ids(cleaning.clean_requests(_requests(spark))) == [1, 5, 6]


def test_time_then_place_is_a_different_rule(spark):
    df = _requests(spark)
    once = cleaning.keep_lowest(cleaning.keep_lowest(df, cleaning.TIME), cleaning.PLACE)
    assert _ids(once) == [1, 5]


def test_exact_key_and_suspicious(spark):
    df = _requests(spark)
    assert _ids(cleaning.dedup_exact(df)) == [1, 3, 4, 5, 6]
    assert _ids(cleaning.drop_suspicious(df)) == [3, 4, 5, 6]


def test_null_and_nan_keys_compare_equal_and_copies_collapse(spark):
    rows = [
        (7, None, float("nan"), None),
        (8, None, float("nan"), None),
        (9, T1, 1.0, 2.0),
        (9, T1, 1.0, 2.0),  # a repeated delivery of request 9
    ]
    df = spark.createDataFrame(rows, REQ)
    assert _ids(cleaning.dedup_exact(df)) == [7, 9]
    assert _ids(cleaning.drop_suspicious(df)) == [9]
    cleaned = cleaning.clean_requests(df)
    assert _ids(cleaned) == [7, 9]
    assert _ids(cleaning.clean_requests(cleaned)) == [7, 9]


def test_cleaning_audit_splits_requests(spark):
    audit = cleaning.cleaning_audit(_requests(spark)).collect()
    assert len(audit) == 1
    row = audit[0]
    assert (row["rows"], row["requests"], row["kept"]) == (6, 6, 3)
    assert row["dropped_place"] + row["dropped_time"] + row["kept"] == row["requests"]


def test_profile_small_case(spark):
    labelled = spark.createDataFrame(
        [
            (1, "A", 5.0), (2, "A", 5.0), (3, "A", 5.0), (4, "A", 1.0),
            (5, "C", 2.0), (6, "D", 0.0),
        ],
        "request_id long, poi_id string, distance double",
    )
    pois = spark.createDataFrame(
        [("A", 1), ("B", 2), ("C", 3), ("D", 4)], "poi_id string, poi_ord long"
    )
    got = {r["poi_id"]: r for r in profile.poi_profile(labelled, pois).collect()}
    assert got["A"]["requests"] == 4 and got["A"]["avg_distance"] == 4.0
    assert got["A"]["stddev_distance"] == 2.0 and got["A"]["radius"] == 5.0
    assert round(got["A"]["density"], 6) == 0.050955
    assert got["B"]["requests"] is None and got["B"]["density"] is None
    assert got["C"]["stddev_distance"] is None and round(got["C"]["density"], 6) == 0.079618
    assert got["D"]["radius"] == 0.0 and got["D"]["density"] is None
    far = profile.farthest_requests(labelled).where("poi_id = 'A'")
    assert _ids(far) == [1, 2, 3]


@pytest.mark.parametrize(
    "values, lo, hi, expected",
    [
        ([1.0, 2.0, 5.0], -10, 10, [-10.0, -5.0, 10.0]),
        ([3.0, 3.0], -10, 10, [0.0, 0.0]),
        ([1.0, None, 5.0], -10, 10, [-10.0, None, 10.0]),
    ],
)
def test_min_max_scale(spark, values, lo, hi, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = stats.min_max_scale(df, "x", "s", lo, hi).orderBy("i").collect()
    assert [r["s"] for r in got] == expected


def test_log_score(spark):
    prof = spark.createDataFrame(
        [("a", 1.0), ("b", 10.0), ("c", 1000.0)], "poi_id string, density double"
    )
    got = {r["poi_id"]: r["log_density_scaled"] for r in scoring.popularity_log(prof).collect()}
    assert got["a"] == -1.0 and got["c"] == 1.0 and round(got["b"], 3) == -0.333


def test_robust_score_bounds_and_zero_iqr(spark):
    prof = spark.createDataFrame(
        [("a", 1.0), ("b", 10.0), ("c", 100.0), ("d", 1e6)], "poi_id string, density double"
    )
    got = {r["poi_id"]: r["robust_score"] for r in scoring.popularity_robust(prof).collect()}
    assert all(-10 <= v <= 10 for v in got.values())
    assert got["a"] < got["b"] < got["c"] < got["d"]
    flat = spark.createDataFrame(
        [("a", 5.0), ("b", 5.0), ("c", 5.0), ("d", 5.0), ("e", 50.0)], "poi_id string, density double"
    )
    got = {r["poi_id"]: r["robust_score"] for r in scoring.popularity_robust(flat).collect()}
    assert got == {"a": 0.0, "b": 0.0, "c": 0.0, "d": 0.0, "e": 10.0}


def test_exact_percentiles_match_interpolation(spark):
    import numpy as np

    vals = [float(x) for x in [5, 1, 9, 3, 3, 7, 2, 8, 8, 8, 0.5]]
    df = spark.createDataFrame([("g", v) for v in vals] + [("h", 4.0)], "k string, v double")
    got = {r["k"]: r for r in stats.exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert got["g"]["p50"] == float(np.percentile(vals, 50))
    assert math.isclose(got["g"]["p90"], float(np.percentile(vals, 90)))
    assert got["h"]["p50"] == 4.0 and got["h"]["p90"] == 4.0


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


# The example graph: (from, to) pairs where ``from`` must run before ``to``.
EXAMPLE = [
    (16, 37), (20, 94), (20, 97), (21, 20), (39, 73), (39, 100), (41, 73), (41, 112),
    (55, 31), (55, 37), (56, 102), (56, 75), (56, 55), (62, 55), (73, 20), (75, 31),
    (75, 37), (94, 56), (94, 102), (97, 102), (100, 20), (102, 36), (102, 37), (102, 31),
    (112, 97),
]


def _question(spark, goal, starts):
    return spark.createDataFrame(
        [(1, goal, starts)], "question_id long, goal_task long, start_tasks array<long>"
    )


def test_example_paths_and_dead_ends(spark):
    edges = _edges(spark, EXAMPLE)
    closure = graph.ancestor_pairs(edges)
    paths = graph.question_paths(_question(spark, 36, [73]), edges, closure)
    got = sorted(tuple(r["path"]) for r in paths.collect())
    assert got == [(73, 20, 94, 56, 102, 36), (73, 20, 94, 102, 36), (73, 20, 97, 102, 36)]
    dead = graph.question_dead_ends(_question(spark, 36, [73]), edges).collect()
    assert len(dead) == 10 and {r["end_task"] for r in dead} == {31, 37}
    assert [tuple(r["path"]) for r in graph.question_paths(_question(spark, 73, [73]), edges, closure).collect()] == [(73,)]
    assert graph.question_paths(_question(spark, 73, [36]), edges, closure).count() == 0


def test_example_prerequisite_levels(spark):
    edges = _edges(spark, EXAMPLE)
    levels = graph.prerequisite_levels(_question(spark, 36, [73]), edges, graph.ancestor_pairs(edges))
    got = {r["task_id"]: r["level"] for r in levels.collect()}
    assert got == {21: 0, 73: 0, 100: 0, 112: 0, 20: 1, 94: 2, 97: 2, 56: 3, 102: 4, 36: 5}


def test_worked_prerequisite_examples(spark):
    a, b, c, e, f = 1, 2, 3, 5, 6  # task D (4) is isolated and plays no part
    edges = _edges(spark, [(a, c), (b, c), (c, e), (e, f)])
    closure = graph.ancestor_pairs(edges)
    one = graph.prerequisite_levels(_question(spark, f, [a]), edges, closure)
    assert {r["task_id"]: r["level"] for r in one.collect()} == {a: 0, b: 0, c: 1, e: 2, f: 3}
    two = graph.prerequisite_levels(_question(spark, f, [a, c]), edges, closure)
    assert {r["task_id"]: r["level"] for r in two.collect()} == {c: 0, e: 1, f: 2}


def test_graph_repeated_edges_and_cycles(spark):
    edges = graph.dependency_edges(_edges(spark, [(1, 2), (1, 2), (2, 3)]))
    closure = graph.ancestor_pairs(edges)
    paths = graph.question_paths(_question(spark, 3, [1]), edges, closure).collect()
    assert [tuple(r["path"]) for r in paths] == [(1, 2, 3)]
    cyclic = _edges(spark, [(1, 2), (2, 1), (2, 3)])
    with pytest.raises(graph.CycleError):
        graph.assert_acyclic(cyclic)
    with pytest.raises(graph.CycleError):
        graph.assert_acyclic(_edges(spark, [(4, 4)]))
    with pytest.raises(graph.CycleError):
        graph.question_reachability(_question(spark, 3, [1]), cyclic, graph.ancestor_pairs(cyclic))
    tasks = spark.createDataFrame([(1, 7, 5), (2, 7, None)], "task_id long, dag_id long, est_minutes long")
    with pytest.raises(graph.CycleError):
        graph.longest_chains(cyclic, tasks)


def test_closure_of_chosen_tasks_is_part_of_the_whole(spark):
    edges = _edges(spark, EXAMPLE)
    chosen = graph.question_tasks(_question(spark, 36, [73, 97]))
    whole = {tuple(r) for r in graph.ancestor_pairs(edges).collect()}
    part = {tuple(r) for r in graph.ancestor_pairs(edges, chosen).collect()}
    assert part == {pair for pair in whole if pair[0] in (36, 73, 97)}


def test_components_and_levels(spark):
    tasks = spark.createDataFrame(
        [(i, 1 if i < 5 else 2, 10) for i in range(1, 8)], "task_id long, dag_id long, est_minutes int"
    )
    edges = _edges(spark, [(1, 2), (2, 3), (4, 3), (5, 6)])
    comp = {r["task_id"]: (r["component_id"], r["component_size"]) for r in graph.components(edges, tasks).collect()}
    assert comp[4] == (1, 4) and comp[6] == (5, 2) and comp[7] == (7, 1)
    levels = {r["node"]: r["level"] for r in graph.peel_levels(graph.graph_nodes(edges, tasks), edges).collect()}
    assert levels == {1: 0, 2: 1, 3: 2, 4: 0, 5: 0, 6: 1, 7: 0}
    chains = {r["dag_id"]: (r["chain_tasks"], r["critical_minutes"]) for r in graph.longest_chains(edges, tasks).collect()}
    assert chains == {1: (3, 30), 2: (2, 20)}


def test_csv_record_splitting(spark):
    # Made-up feed lines for the test.
    lines = [
        '1, 2026-03-08 00:11:35.882,CA,KT,"Bramstead, North", 51.5,-72.5,100',
        '2,2026-03-08 00:11:35,CA,KT,"say ""hi""",51.5,-72.5,',
        "3,2026-03-08T00:11:35Z,CA,KT,X,51.5,-72.5,1",
        "4,2026-03-08 00:11:35,CA,KT,X,n/a,-72.5,1",
        "5,2026-03-08 00:11:35,CA,KT,X,51.5,-72.5,1,extra",
        "ReqID, TimeSt,Country,Province,City,Latitude,Longitude,DeviceID",
        "   ",
    ]
    df = spark.createDataFrame(
        [("f.csv", i + 1, line, dt.datetime(2026, 3, 9)) for i, line in enumerate(lines)],
        "feed_file string, line_no long, line string, landed_at timestamp_ntz",
    )
    fields = df.select(split_csv_record("line").alias("f")).collect()
    assert fields[0]["f"][4] == "Bramstead, North" and fields[0]["f"][5] == "51.5"
    assert fields[1]["f"][4] == 'say "hi"' and fields[1]["f"][7] == ""
    parsed = {r["line_no"]: r for r in feed.parse_feed(df).collect()}
    assert set(parsed) == {1, 2, 3, 4, 5}
    assert parsed[1]["reason"] is None and parsed[1]["city"] == "Bramstead, North"
    assert parsed[2]["reason"] is None and parsed[2]["device_id"] is None
    assert parsed[3]["reason"].startswith("TimeSt")
    assert parsed[4]["reason"].startswith("Latitude")
    assert parsed[5]["reason"].startswith("expected 8 fields")


def test_coordinate_text_and_place_keys(spark):
    df = spark.createDataFrame(
        [(" 45.50",), ("45.5",), ("NaN",), ("n/a",), ("",), (None,), ("1e5",)], "t string"
    )
    got = [r["v"] for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [45.5, 45.5, None, None, None, None, None]
    names = spark.createDataFrame([(" Rivière ",), ("RIVIÈRE",), (None,)], "c string")
    keys = [r["k"] for r in names.select(place_key("c").alias("k")).collect()]
    assert keys == ["RIVIÈRE", "RIVIÈRE", None]


def test_heavy_hitters_guarantees(spark):
    rows = [(i, 1 if i % 3 == 0 else (2 if i % 50 == 0 else 1000 + i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "request_id long, device_id long").repartition(4)
    got = {r["device_id"]: r["approx_requests"] for r in activity.heavy_hitters(df).collect()}
    n = len(rows)
    true = {}
    for _, d in rows:
        true[d] = true.get(d, 0) + 1
    for dev, c in true.items():
        if c >= 0.01 * n:
            assert dev in got and abs(got[dev] - c) <= 0.005 * n
    for dev in got:
        assert true[dev] >= 0.005 * n


def test_sessions_and_gaps(spark):
    base = dt.datetime(2026, 3, 1)
    mins = [0, 10, 40, 71, 72, 200]
    rows = [(i, 9, base + dt.timedelta(minutes=m), 1.0, float(i % 2)) for i, m in enumerate(mins)]
    df = spark.createDataFrame(rows, "request_id long, device_id long, ts timestamp_ntz, lat double, lon double")
    got = sorted((r["session_start"], r["requests"], r["places"]) for r in activity.sessions(df, bucket_minutes=15).collect())
    assert [(s.hour * 60 + s.minute, n, p) for s, n, p in got] == [(0, 3, 2), (71, 2, 2), (200, 1, 1)]
    gaps = {r["request_id"]: r["gap_seconds"] for r in activity.request_gaps(df, bucket_minutes=15).collect()}
    assert gaps == {0: None, 1: 600.0, 2: 1800.0, 3: 1860.0, 4: 60.0, 5: 7680.0}


def test_approximate_devices_within_bound(spark):
    rows = [(i, "A" if i % 2 else "B", i % 997) for i in range(20000)]
    df = spark.createDataFrame(rows, "request_id long, poi_id string, device_id long")
    for r in profile.approx_devices_per_poi(df).collect():
        exact = len({d for i, p, d in rows if p == r["poi_id"]})
        assert abs(r["approx_devices"] - exact) <= 0.05 * exact


def test_estimated_percentiles_keep_their_rank_error(spark):
    n, accuracy = 40_000, 1_000
    # Distances are a shuffled 0..n-1, so a value is its own rank.
    labelled = spark.range(n).selectExpr("1L AS poi_id", f"cast((id * 7919) % {n} AS double) AS distance")
    row = profile.approx_distance_percentiles(labelled, accuracy).first()
    assert row["n"] == n
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert abs(row[name] - q * n) <= n / accuracy + 1
