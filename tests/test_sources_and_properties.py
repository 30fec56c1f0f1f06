"""CSV readers, and properties of cleaning that hold for any input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pinpoint.operators import cleaning
from pinpoint.sources.tables import read_poi_csv, read_request_csv


def test_poi_csv_with_spaced_header_and_values(spark):
    folder = tempfile.mkdtemp(prefix="pinpoint-csv-")
    path = os.path.join(folder, "pois.csv")
    with open(path, "w") as f:
        f.write("POIID, Latitude,Longitude\n")
        f.write("POI1, 53.546167, -113.485734\n")
        f.write("POI2, 53.546167, -113.485734\n")
        f.write("POI3,45.521629, -73.566024\n")
        f.write("POI4,n/a, -63.232729\n")
    rows = sorted(read_poi_csv(spark, path).collect(), key=lambda r: r["poi_ord"])
    assert [r["poi_id"] for r in rows] == ["POI1", "POI2", "POI3", "POI4"]
    assert rows[0]["lat"] == 53.546167 and rows[2]["lon"] == -73.566024
    assert [r["usable"] for r in rows] == [True, True, True, False]
    assert [r["poi_ord"] for r in rows] == [1, 2, 3, 4]


def test_request_csv_with_spaced_header(spark):
    folder = tempfile.mkdtemp(prefix="pinpoint-csv-")
    path = os.path.join(folder, "requests.csv")
    with open(path, "w") as f:
        f.write("_ID, TimeSt,Country,Province,City,Latitude,Longitude\n")
        f.write("71,2026-03-02 09:15:00.250,CA,ON,Waterloo,43.5,-80.5\n")
        f.write("72,2026-03-02 18:00:00.125,CA,ON,London,42.9,-81.3\n")
    rows = sorted(read_request_csv(spark, path, id_column="_ID").collect(), key=lambda r: r["lat"])
    assert rows[0]["ts"] == dt.datetime(2026, 3, 2, 18, 0, 0, 125000)
    assert rows[1]["city"] == "Waterloo" and rows[1]["lon"] == -80.5
    assert [r["request_id"] for r in rows] == [72, 71]
    with pytest.raises(ValueError, match="ReqID"):
        read_request_csv(spark, path)


# Small coordinate and time domains make repeated places and times likely.
ROWS = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=40),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
        st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 1.5, 2.0])),
        st.sampled_from([10.0, 10.5]),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_cleaning_is_idempotent_and_partition_free(spark, rows):
    base = dt.datetime(2026, 3, 1)
    # A request id always carries the same row, as repeated deliveries do.
    first = {}
    for rid, t, lat, lon in rows:
        first.setdefault(rid, (rid, None if t is None else base + dt.timedelta(hours=t), lat, lon))
    data = list(first.values()) + [first[rows[0][0]]]
    df = spark.createDataFrame(data, "request_id long, ts timestamp_ntz, lat double, lon double")
    once = sorted(r["request_id"] for r in cleaning.clean_requests(df).collect())
    again = sorted(
        r["request_id"] for r in cleaning.clean_requests(cleaning.clean_requests(df)).collect()
    )
    spread = sorted(r["request_id"] for r in cleaning.clean_requests(df.repartition(5)).collect())
    assert once == again == spread
    kept = [first[i] for i in once]
    places = [(r[2], r[3]) for r in kept]
    times = [r[1] for r in kept]
    norm = [tuple("nan" if isinstance(v, float) and v != v else v for v in p) for p in places]
    assert len(set(norm)) == len(norm) and len(set(times)) == len(times)
