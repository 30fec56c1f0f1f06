"""Every nearest-POI strategy equals a brute-force search, odd rows included."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pinpoint.operators import nearest as N

POI_SCHEMA = "poi_ord long, poi_id string, lat double, lon double"
POINT_SCHEMA = "pid long, lat double, lon double"


def _pois(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 7 == 3 and rows:  # listed at the place of an earlier POI
            lat, lon = rows[-1][2], rows[-1][3]
        elif i % 5 == 0:  # clustered around a city
            lat, lon = 45 + rnd.gauss(0, 0.05), -73 + rnd.gauss(0, 0.05)
        else:
            lat, lon = rnd.uniform(42, 56), rnd.uniform(-125, -60)
        rows.append((i + 1, f"P{i + 1}", round(lat, 4), round(lon, 4)))
    return rows


def _points(seed: int, n: int, pois):
    rnd = random.Random(seed + 1)
    rows = []
    for i in range(n):
        r = i % 10
        if r == 0:
            lat, lon = None, rnd.uniform(-125, -60)
        elif r == 1:
            lat, lon = float("nan"), -70.0
        elif r == 2:
            lat, lon = 999.0, rnd.uniform(-125, -60)
        elif r == 3:
            lat, lon = 0.0, 0.0
        elif r == 4:  # exactly on a POI, and so tied with co-located ones
            p = pois[rnd.randrange(len(pois))]
            lat, lon = p[2], p[3]
        elif r == 5:  # midway between two POIs: an exact tie on distance
            a, b = pois[0], pois[1]
            lat, lon = (a[2] + b[2]) / 2, (a[3] + b[3]) / 2
        else:
            lat, lon = rnd.uniform(40, 58), rnd.uniform(-128, -58)
        rows.append((i, lat, lon))
    return rows


def _brute(points, pois, k, exclude_self=False):
    out = {}
    for pid, lat, lon in points:
        if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            out[pid] = []
            continue
        scored = []
        for ord_, pid_, plat, plon in pois:
            if exclude_self and pid_ == f"P{pid}":
                continue
            dy, dx = lat - plat, lon - plon
            scored.append((math.sqrt(dy * dy + dx * dx), ord_, pid_))
        scored.sort()
        out[pid] = [(d, o, i) for d, o, i in scored[:k]]
    return out


def _run(spark, points, pois, k, plan, exclude=False):
    pts = spark.createDataFrame(points, POINT_SCHEMA)
    if exclude:
        pts = pts.withColumn("_self", F.concat(F.lit("P"), F.col("pid").cast("string")))
    found = N.nearest_pois(
        pts, spark.createDataFrame(pois, POI_SCHEMA), k=k, plan=plan,
        exclude_col="_self" if exclude else None,
    )
    return {
        r["pid"]: [(c["distance"], c["poi_ord"], c["poi_id"]) for c in r[N.RESULT]]
        for r in found.select("pid", N.RESULT).collect()
    }


def _plans(spark, pois):
    df = spark.createDataFrame(pois, POI_SCHEMA)
    auto = N.plan_search(df, strategy="grid")
    return {
        "array": N.SearchPlan("array", n=len(pois)),
        "grid_scan": auto,
        "grid_descent": N.plan_search(df, strategy="grid", scan_max=0),
        "tiny_cells_descent": N.plan_search(df, strategy="grid", cell=0.05, scan_max=0, top_cells=16),
        "shuffled_index": N.plan_search(df, strategy="grid", broadcast_entries=0, scan_max=0),
    }


@pytest.mark.parametrize("k", [1, 3])
def test_strategies_equal_brute_force(spark, k):
    pois = _pois(11, 120)
    points = _points(11, 400, pois)
    expected = _brute(points, pois, k)
    for name, plan in _plans(spark, pois).items():
        assert _run(spark, points, pois, k, plan) == expected, name


@pytest.mark.parametrize("k", [1, 3])
@pytest.mark.parametrize("scan_max", [0, 4096])
def test_points_are_read_once_when_places_are_given(spark, k, scan_max):
    pois = _pois(11, 120)
    points = _points(11, 400, pois)
    pts, df = spark.createDataFrame(points, POINT_SCHEMA), spark.createDataFrame(pois, POI_SCHEMA)
    plan = N.plan_search(df, strategy="grid", scan_max=scan_max)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    found = N.nearest_pois(pts.mapInArrow(counted, POINT_SCHEMA), df, k=k, plan=plan, places=pts)
    assert read.value == 0
    rows = {r["pid"]: [(c["distance"], c["poi_ord"], c["poi_id"]) for c in r[N.RESULT]] for r in found.collect()}
    assert rows == _brute(points, pois, k)
    assert read.value == len(points)


@pytest.mark.parametrize("k", [1, 3])
def test_cells_have_short_lists_where_pois_crowd(spark, k):
    # A town of 300 POIs within 0.2 degrees, far from 100 others: no list may hold the town.
    rnd = random.Random(4)
    town = [(45 + rnd.uniform(-0.1, 0.1), -73 + rnd.uniform(-0.1, 0.1)) for _ in range(300)]
    rural = [(rnd.uniform(42, 56), rnd.uniform(-125, -60)) for _ in range(100)]
    pois = [(i, f"P{i}", lat, lon) for i, (lat, lon) in enumerate(town + rural)]
    lists = N.cell_lists(spark.createDataFrame(pois, POI_SCHEMA), k)
    sizes = [r[0] for _, cells in lists for r in cells.select(F.size("_cands")).collect()]
    assert max(sizes) <= 8 + 8 * k
    assert sum(sizes) <= 40 * k * len(pois)
    points = [(i, lat + rnd.gauss(0, 0.05), lon + rnd.gauss(0, 0.05)) for i, (lat, lon) in enumerate(town + rural)]
    assert _run(spark, points, pois, k, N.SearchPlan("grid", n=len(pois))) == _brute(points, pois, k)


def test_excluding_self_equals_brute_force(spark):
    pois = _pois(5, 90)
    points = [(o, lat, lon) for o, _, lat, lon in pois]
    expected = _brute(points, pois, 1, exclude_self=True)
    for name, plan in _plans(spark, pois).items():
        assert _run(spark, points, pois, 1, plan, exclude=True) == expected, name


def test_tolerance_stays_within_bound(spark):
    pois = _pois(3, 150)
    points = _points(3, 300, pois)
    exact = _brute(points, pois, 1)
    df = spark.createDataFrame(pois, POI_SCHEMA)
    plan = N.plan_search(df, strategy="grid", scan_max=0)
    pts = spark.createDataFrame(points, POINT_SCHEMA)
    got = N.nearest_pois(pts, df, k=1, tolerance=0.01, plan=plan).collect()
    by_id = {p[1]: p for p in pois}
    for r in got:
        best = exact[r["pid"]]
        if not best:
            assert r[N.RESULT] == []
            continue
        c = r[N.RESULT][0]
        _, _, plat, plon = by_id[c["poi_id"]]
        pid, lat, lon = points[r["pid"]]
        dy, dx = lat - plat, lon - plon
        assert c["distance"] == math.sqrt(dy * dy + dx * dx)
        assert c["distance"] <= best[0][0] + 0.01


def test_no_usable_poi_gives_no_label(spark):
    pts = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 3.0)], POINT_SCHEMA)
    empty = spark.createDataFrame([], POI_SCHEMA)
    out = N.label_nearest(pts, empty).collect()
    assert all(r["poi_id"] is None and r["distance"] is None for r in out)


def test_labelling_small_case(spark):
    # POIs A, B (co-located with A), C, D and six requests: A wins the tie with
    # B and C at (5, 0); D is exactly on a request.
    pois = [(1, "A", 0.0, 0.0), (2, "B", 0.0, 0.0), (3, "C", 10.0, 0.0), (4, "D", 100.0, 100.0)]
    points = [(1, 3.0, 4.0), (2, 4.0, 3.0), (3, 5.0, 0.0), (4, 0.0, 1.0), (5, 10.0, 2.0), (6, 100.0, 100.0)]
    got = N.label_nearest(
        spark.createDataFrame(points, POINT_SCHEMA), spark.createDataFrame(pois, POI_SCHEMA)
    )
    rows = {r["pid"]: (r["poi_id"], r["distance"]) for r in got.collect()}
    assert rows == {
        1: ("A", 5.0), 2: ("A", 5.0), 3: ("A", 5.0), 4: ("A", 1.0), 5: ("C", 2.0), 6: ("D", 0.0),
    }


def test_within_radius_equals_brute_force(spark):
    pois = _pois(8, 200)
    points = _points(8, 300, pois)
    got = N.within_radius(
        spark.createDataFrame(points, POINT_SCHEMA),
        spark.createDataFrame(pois, POI_SCHEMA),
        0.05,
        ["pid"],
    )
    have = sorted((r["pid"], r["poi_id"], r["distance"]) for r in got.collect())
    want = []
    for pid, lat, lon in points:
        if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            continue
        for _, p, plat, plon in pois:
            dy, dx = lat - plat, lon - plon
            d = math.sqrt(dy * dy + dx * dx)
            if d <= 0.05:
                want.append((pid, p, d))
    assert have == sorted(want)
