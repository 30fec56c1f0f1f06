"""Site plans against a brute-force greedy choice, and timetables, as-of installs and heat maps on hand-made rows."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from pinpoint.operators.graph import CycleError
from pinpoint.operators.senders import latest_install
from pinpoint.operators.siting import coverage_gaps, site_plan
from pinpoint.operators.timetable import task_slack
from pinpoint.operators.visits import anonymous_heatmap, weekend_test


def greedy(cells, sites, reach):
    open_cells, total, plan = dict(cells), sum(cells.values()), []
    while open_cells and len(plan) < sites:
        def covers(site):
            return [c for c in open_cells if (c[0] - site[0]) ** 2 + (c[1] - site[1]) ** 2 <= reach**2]

        gain, site = min((-sum(open_cells[c] for c in covers(s)), s) for s in cells)
        for c in covers(site):
            del open_cells[c]
        plan.append((len(plan) + 1, *site, -gain, 1 - sum(open_cells.values()) / total))
    return plan


@pytest.mark.parametrize("seed", range(3))
def test_site_plan_equals_greedy_choice(spark, seed):
    rng = np.random.default_rng(seed)
    # Few different counts, so that many candidates tie.
    cells = {(int(a), int(b)): int(n) for a, b, n in zip(*rng.integers(-25, 25, (2, 250)), rng.integers(1, 4, 250))}
    gaps = spark.createDataFrame([(*c, n, 1) for c, n in cells.items()], "cell_lat long, cell_lon long, requests long, devices long")
    plan = [tuple(r) for r in site_plan(gaps, sites=10, reach=5).orderBy("site").collect()]
    wanted = greedy(cells, 10, 5)
    assert [p[:4] for p in plan] == [w[:4] for w in wanted]
    assert [p[4] for p in plan] == pytest.approx([w[4] for w in wanted])
    assert all(a[3] >= b[3] for a, b in zip(plan, plan[1:]))


def test_site_plan_stops_when_all_is_covered(spark):
    schema = "cell_lat long, cell_lon long, requests long, devices long"
    near = spark.createDataFrame([(0, 0, 5, 1), (3, 4, 2, 1)], schema)
    assert [tuple(r) for r in site_plan(near).collect()] == [(1, 0, 0, 7, 1.0)]
    assert site_plan(near.limit(0)).count() == 0


def test_every_cell_on_earth_is_a_gap_without_usable_pois(spark):
    cells = spark.createDataFrame([(10, 20, 3, 1), (900, 0, 3, 1)], "cell_lat long, cell_lon long, requests long, devices long")
    none = spark.createDataFrame([], "poi_ord long, poi_id string, lat double, lon double")
    assert [tuple(r) for r in coverage_gaps(cells, none).collect()] == [(10, 20, 3, 1, None, None)]


def test_slack_of_a_diamond_with_a_lone_task(spark):
    tasks = spark.createDataFrame([(1, 7, 5), (2, 7, 10), (3, 7, None), (4, 7, 1), (5, 7, 2), (6, 8, 3)], "task_id long, dag_id long, est_minutes int")
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (6, 5), (99, 4)], "src long, dst long")
    found = {r["task_id"]: tuple(r)[2:] for r in task_slack(edges, tasks).collect()}
    assert found == {1: (0, 0, 0), 2: (5, 5, 0), 3: (5, 15, 10), 4: (15, 15, 0), 5: (0, 14, 14), 6: (0, 0, 0)}
    with pytest.raises(Exception, match=CycleError.__name__):
        task_slack(spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long"), tasks).collect()


def test_installs_are_found_across_time_buckets(spark):
    def at(day, hour=0):
        return datetime.datetime(2026, 3, day, hour)

    requests = spark.createDataFrame(
        [(1, 1, at(1), at(9)), (2, 1, at(2), at(9)), (3, 1, at(20), at(21)), (4, 1, None, at(3)), (5, 2, at(5), at(5)), (6, None, at(5), at(5))],
        "request_id long, device_id long, ts timestamp_ntz, received_at timestamp_ntz",
    )
    installs = spark.createDataFrame(
        [(10, 1, at(2), "a", "1"), (11, 1, at(2), "b", "2"), (12, 1, at(2, 1), None, None), (13, 2, at(6), "c", "3")],
        "install_id long, device_id long, installed_at timestamp_ntz, device_type string, app_version string",
    )
    for hours in (1, 24, 10_000):
        found = {r["request_id"]: r["install"] and r["install"]["install_id"] for r in latest_install(requests, installs, hours).collect()}
        assert found == {1: None, 2: 11, 3: 12, 4: 12, 5: None, 6: None}


def test_sparse_cells_are_shown_coarsely_or_not_at_all(spark):
    rows = [(i, 1.01, 1.01) for i in range(10)] + [(i, 1.01 + 0.1 * i, 1.55) for i in range(9)] + [(50, 1.95, 1.95)] + [(i, 70.0, 70.0) for i in range(9)]
    found = anonymous_heatmap(spark.createDataFrame(rows, "device_id long, lat double, lon double")).collect()
    assert sorted(map(tuple, found)) == [(0, 10, 10, 10, 10), (1, 1, 1, 10, 10)]


def test_weekend_test_equals_the_table_formula(spark):
    rng = np.random.default_rng(4)
    counts = {f"p{i}": rng.integers(0, 60, 2) for i in range(6)} | {"q": np.array([80, 5])}
    saturday, monday = datetime.datetime(2026, 3, 7), datetime.datetime(2026, 3, 9)
    rows = [(p, day) for p, n in counts.items() for day, k in zip((saturday, monday), n) for _ in range(k)]
    found = {r["poi_id"]: r for r in weekend_test(spark.createDataFrame(rows, "poi_id string, ts timestamp_ntz")).collect()}
    total = sum(counts.values())
    for poi, own in counts.items():
        table = np.array([own, total - own], float)
        expected = table.sum(1, keepdims=True) @ table.sum(0, keepdims=True) / table.sum()
        assert found[poi]["chi2"] == pytest.approx(((table - expected) ** 2 / expected).sum())
    assert found["q"]["conclusion"] == "weekend"
