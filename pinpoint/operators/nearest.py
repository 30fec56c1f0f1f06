"""Nearest point-of-interest search (k-nearest, with ties to the lowest poi_ord).

Distances are planar in degrees.  Only usable POIs (finite parsed coordinates)
are candidates; a point with a NULL or NaN coordinate gets no label.  Ties in
distance go to the lowest ``poi_ord``, so a POI listed at the place of an
earlier one never wins.

Strategies, chosen from a size check on the POI table:

``array``
    For short POI lists (``small_max`` or fewer usable POIs) the whole list is
    one broadcast row of candidate structs and every point scans it.  No
    shuffle of points; memory is bounded by ``small_max``.

``grid``
    The plane is cut into square cells, and those with many candidates are cut
    again, so cells are small where POIs crowd.  A cell lists every POI that can be
    among the nearest of any point in it, so one look at a point's own cell gives
    the exact answer.  The lookup is a broadcast hash join for each cell size when
    the lists fit ``broadcast_entries`` (no shuffle of points at all), a shuffle
    join otherwise (AQE splits hot cells).

``descent`` (the exact remainder of ``grid``)
    Points outside all cells -- degrees like 999 -- are searched on a pyramid of
    coarser cells.  Every cell carries the bounding box and count of its POIs; a
    cell survives a level only if its box can hold a POI no farther than the k-th
    best guaranteed bound, and its children are expanded on the next level.  Only
    distinct leftover places are searched, and the (small) result is checkpointed,
    size-checked and joined back.

Every strategy returns identical results; tests compare them with brute force.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinpoint.functions.geo import grid_cell, is_present, narrow_to_float32, planar_distance
from pinpoint.session import cut_lineage

RESULT = "_nearest"
QLAT, QLON, QEXC = "_qlat", "_qlon", "_qexc"

#: Cells cover all degrees between -REACH and REACH.  A power of two, so that cell edges are exact.
REACH = 256.0
#: How often cells can be cut again; the last ones are about two metres wide.
CUTS = 12
#: List entries per POI to expect.
ENTRIES = 40
#: Up to so many places outside the cells, what was found for them is broadcast.
FOUND_ROWS = 1_000_000


@dataclass(frozen=True)
class SearchPlan:
    """How a search is run; built by :func:`plan_search` from POI statistics.

    ``cell``, ``levels`` and ``fan`` shape the pyramid of the exact descent; leftovers
    scan the whole list instead when ``n <= scan_max``.
    """

    strategy: str
    cell: float = 1.0
    levels: int = 0
    fan: int = 4
    broadcast_index: bool = True
    n: int = 0
    scan_max: int = 4096


def _poi_stats(pois: DataFrame):
    return pois.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lat").alias("lat_min"),
        F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"),
        F.max("lon").alias("lon_max"),
        F.percentile_approx("lat", [0.02, 0.98], 1000).alias("lat_q"),
        F.percentile_approx("lon", [0.02, 0.98], 1000).alias("lon_q"),
    ).first()


def plan_search(
    pois: DataFrame,
    *,
    strategy: str = "auto",
    small_max: int = 64,
    cell: float | None = None,
    fan: int = 4,
    top_cells: int = 256,
    broadcast_entries: int = 6_000_000,
    scan_max: int = 4096,
) -> SearchPlan:
    """Pick a strategy and grid geometry from one aggregate over the POIs.

    The pyramid's finest cell holds about a quarter POI on average over the
    central 96% of the POIs' extent, and each of its levels is ``fan`` times
    coarser.  The lists of :func:`cell_lists` are broadcast only while their entries
    (about ``ENTRIES`` per POI) fit ``broadcast_entries``; otherwise they are
    shuffle-joined.
    """
    st = _poi_stats(pois)
    n = st["n"]
    if n == 0:
        return SearchPlan("empty")
    if strategy == "array" or (strategy == "auto" and n <= small_max):
        return SearchPlan("array", n=n)
    if cell is None:
        lat_lo, lat_hi = st["lat_q"]
        lon_lo, lon_hi = st["lon_q"]
        span = max(lat_hi - lat_lo, 1e-6) * max(lon_hi - lon_lo, 1e-6)
        cell = max(0.5 * math.sqrt(span / n), 1e-6)
    # Coarsest pyramid level: few enough cells to hand every leftover point the list.
    ny = (st["lat_max"] - st["lat_min"]) / cell + 2
    nx = (st["lon_max"] - st["lon_min"]) / cell + 2
    levels = 0
    while (ny / fan**levels + 2) * (nx / fan**levels + 2) > top_cells and levels < 60:
        levels += 1
    return SearchPlan(
        "grid",
        cell=cell,
        levels=levels,
        fan=fan,
        broadcast_index=ENTRIES * n <= broadcast_entries,
        n=n,
        scan_max=scan_max,
    )


def _candidate(lat="lat", lon="lon") -> Column:
    return F.struct(
        F.col(lat).alias("lat"),
        F.col(lon).alias("lon"),
        F.col("poi_ord").alias("poi_ord"),
        F.col("poi_id").alias("poi_id"),
    )


def _ranked(cands: Column, k: int, exclude: Column | None) -> Column:
    """Up to ``k`` candidates as ``struct(distance, poi_ord, poi_id)``, nearest first."""
    cands = F.coalesce(cands, F.array())
    if exclude is not None:
        cands = F.filter(cands, lambda c: c["poi_id"] != exclude)
    scored = F.transform(
        cands,
        lambda c: F.struct(
            planar_distance(F.col(QLAT), F.col(QLON), c["lat"], c["lon"]).alias("distance"),
            c["poi_ord"].alias("poi_ord"),
            c["poi_id"].alias("poi_id"),
        ),
    )
    if k == 1:
        # array_compact keeps the expensive minimum referenced once.
        return F.array_compact(F.array(F.array_min(scored)))
    return F.slice(F.array_sort(scored), 1, k)


def _nearest_of_few(cands: str, most: int) -> Column:
    """As :func:`_ranked` for one POI and lists of 1 to ``most``, without a lambda, which Spark would not compile."""
    slots = []
    for i in range(most):
        c = F.get(F.col(cands), F.lit(i))
        distance = planar_distance(F.col(QLAT), F.col(QLON), c["lat"], c["lon"]).alias("distance")
        scored = F.struct(distance, c["poi_ord"].alias("poi_ord"), c["poi_id"].alias("poi_id"))
        slots.append(F.when(F.size(cands) > i, scored))
    return F.array(F.array_min(F.array(*slots)))


def _with_query(points: DataFrame, lat: str, lon: str, exclude_col, narrow: bool) -> DataFrame:
    qlat = narrow_to_float32(lat) if narrow else F.col(lat)
    qlon = narrow_to_float32(lon) if narrow else F.col(lon)
    cols = {QLAT: qlat, QLON: qlon}
    if exclude_col is not None:
        cols[QEXC] = F.col(exclude_col)
    return points.withColumns(cols)


def _one_row_lookup(points: DataFrame, index: DataFrame) -> DataFrame:
    """Attach a one-row broadcast table to every point (a keyed lookup, not a product)."""
    return points.withColumn("_one", F.lit(1)).join(
        F.broadcast(index.withColumn("_one", F.lit(1))), "_one", "left"
    ).drop("_one")


def nearest_pois(
    points: DataFrame,
    pois: DataFrame,
    *,
    k: int = 1,
    lat: str = "lat",
    lon: str = "lon",
    exclude_col: str | None = None,
    tolerance: float = 0.0,
    narrow: bool = False,
    plan: SearchPlan | None = None,
    lists: list[tuple[float, DataFrame]] | None = None,
    places: DataFrame | None = None,
    **plan_options,
) -> DataFrame:
    """Add ``_nearest``: the ``k`` nearest usable POIs of every point, nearest first.

    ``pois`` holds usable POIs (``poi_ord, poi_id, lat, lon``).  ``exclude_col``
    names a point column whose value must differ from the candidate's poi_id.
    ``narrow`` rounds the point's coordinates to 32-bit floats before measuring.
    With ``tolerance > 0`` and ``k == 1`` a candidate within ``tolerance`` of the
    exact nearest distance may be returned (the lists of cells are shorter).
    ``lists`` are those of :func:`cell_lists` for ``pois``, when made before.
    ``places`` is for results that are read once: a table, quick to read, with at least the
    coordinates of ``points``.  Those outside all cells are then taken from it, and the
    points need not be written to be searched twice.
    The element is ``struct(distance, poi_ord, poi_id)``; points with a NULL or
    NaN coordinate get an empty array.
    """
    pois = pois.select("poi_ord", "poi_id", "lat", "lon")
    plan = plan or plan_search(pois, **plan_options)
    q = _with_query(points, lat, lon, exclude_col, narrow)
    exclude = F.col(QEXC) if exclude_col is not None else None
    valid = is_present(QLAT, QLON)
    drop = [QLAT, QLON] + ([QEXC] if exclude_col is not None else [])

    if plan.strategy == "empty":
        return q.withColumn(RESULT, F.array().cast(_RESULT_TYPE)).drop(*drop)

    if plan.strategy == "array":
        index = pois.agg(F.collect_list(_candidate()).alias("_cands"))
        out = _one_row_lookup(q, index)
        out = out.withColumn(
            RESULT, F.when(valid, _ranked(F.col("_cands"), k, exclude)).otherwise(F.array())
        )
        return out.drop("_cands", *drop)

    if lists is None:
        lists = cell_lists(pois, k if exclude is None else k + 1, tolerance)
    if places is not None and exclude is None and plan.broadcast_index:
        found = _search(_with_query(places, lat, lon, None, narrow).where(valid & ~_in_cells()), pois, plan, k, False)
        if found.count() <= FOUND_ROWS:
            # The lists settle every point in a cell.
            out = _lookup(q, lists, k, None, valid, True).join(F.broadcast(found), [QLAT, QLON], "left")
            return out.withColumn(RESULT, F.coalesce("_fast", "_best", F.array())).drop("_fast", "_best", *drop)
    return _grid_search(q, pois, plan, k, exclude, lists, valid).drop(*drop)


_RESULT_TYPE = "array<struct<distance:double,poi_ord:bigint,poi_id:string>>"
_CANDIDATES_TYPE = "array<struct<lat:double,lon:double,poi_ord:bigint,poi_id:string>>"


def _block_index(pois: DataFrame, cell: float) -> DataFrame:
    """``(_cy, _cx, _cands)``: every POI of the 3x3 block around each cell."""
    offsets = F.array(
        *[
            F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
            for dy in (-1, 0, 1)
            for dx in (-1, 0, 1)
        ]
    )
    base = pois.select(
        grid_cell("lat", cell).alias("cy"),
        grid_cell("lon", cell).alias("cx"),
        _candidate().alias("c"),
        F.explode(offsets).alias("o"),
    )
    return base.groupBy(
        (F.col("cy") + F.col("o.dy")).alias("_cy"),
        (F.col("cx") + F.col("o.dx")).alias("_cx"),
    ).agg(F.collect_list("c").alias("_cands"))


def _cell_key(cy, cx) -> Column:
    """Row and column of a cell as one number."""
    return F.shiftleft(cy, 32) + cx


def _most(k: int) -> int:
    """The longest list of a cell that is not cut again."""
    return 8 + 8 * k


def cell_lists(pois: DataFrame, k: int = 1, tolerance: float = 0.0) -> list[tuple[float, DataFrame]]:
    """Per cell side, finest first, ``(_key, _cands)``: every POI that can be among the ``k`` nearest of a point in the cell.

    A POI is left out of a cell when the ``k`` POIs nearest to the cell's centre are all nearer
    than it at the four corners: they are then nearer everywhere in the cell.  Cells with more
    than :func:`_most` POIs left are cut into 4 x 4.  In cells so small that any two of their points are
    within ``tolerance``, the POI nearest to the centre does for all when ``k`` is 1.
    """
    # Behind k others at its very place, a POI is never among the k nearest.
    queue = Window.partitionBy("lat", "lon").orderBy("poi_ord", "poi_id")
    places = pois.withColumn("_rn", F.row_number().over(queue)).where(F.col("_rn") <= k).drop("_rn")
    four = F.array(*[F.struct(F.lit(y).cast("long").alias("y"), F.lit(x).cast("long").alias("x")) for y in (-1, 0) for x in (-1, 0)])
    sixteen = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in range(4) for x in range(4)])
    open_ = places.select("*", F.explode(four).alias("o")).select(*pois.columns, F.col("o.y").alias("cy"), F.col("o.x").alias("cx"))
    side, lists = REACH, []
    for cut in range(CUTS):
        side /= 4

        def squared(lat, lon, y, x):
            dy, dx = lat - (F.col("cy") + y) * side, lon - (F.col("cx") + x) * side
            return dy * dy + dx * dx

        cells = open_.select("*", F.explode(sixteen).alias("o")).select(
            *pois.columns, (F.col("cy") * 4 + F.col("o.y")).alias("cy"), (F.col("cx") * 4 + F.col("o.x")).alias("cx")
        )
        cells = cells.withColumn("_d", squared(F.col("lat"), F.col("lon"), 0.5, 0.5))
        near = Window.partitionBy("cy", "cx").orderBy("_d", "poi_ord", "poi_id")
        whole = near.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        if k == 1 and side * math.sqrt(2) <= tolerance:
            kept = cells.withColumn("_rn", F.row_number().over(near)).where("_rn = 1")
        else:
            best = {f"_{c}{i}": F.nth_value(c, i).over(whole) for i in range(1, k + 1) for c in ("lat", "lon")}
            # The margin is far above rounding errors, so that ties stay.
            nearer = [
                squared(F.col(f"_lat{i}"), F.col(f"_lon{i}"), y, x) < squared(F.col("lat"), F.col("lon"), y, x) * (1 - 1e-12)
                for i in range(1, k + 1) for y in (0, 1) for x in (0, 1)
            ]
            kept = cells.withColumns(best).where(~F.coalesce(reduce(and_, nearer), F.lit(False)))
        sized = kept.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("cy", "cx")))
        sized = cut_lineage(sized.select(*pois.columns, "cy", "cx", "_n"))
        full = F.col("_n") > (_most(k) if cut < CUTS - 1 else math.inf)
        grouped = sized.where(~full).groupBy(_cell_key("cy", F.col("cx")).alias("_key"))
        lists.insert(0, (side, grouped.agg(F.collect_list(_candidate()).alias("_cands"))))
        open_ = sized.where(full).drop("_n")
        if open_.isEmpty():
            break
    return lists


def _in_cells() -> Column:
    return (F.abs(F.col(QLAT)) < REACH) & (F.abs(F.col(QLON)) < REACH)


def _lookup(rows, lists, k, exclude, valid, broadcast: bool) -> DataFrame:
    """Add ``_fast``: the ranking from the list of the row's cell, NULL when no cell of ``lists`` holds it."""
    inside = valid & _in_cells()
    rows = rows.withColumn("_found", F.lit(None).cast(_CANDIDATES_TYPE))
    for side, cands in lists:
        key = _cell_key(grid_cell(QLAT, side), grid_cell(QLON, side))
        # A row lies in one cell only: once that is found, no further list is looked up or carried along.
        rows = rows.withColumn("_key", F.when(inside & F.col("_found").isNull(), key))
        rows = rows.join(F.broadcast(cands) if broadcast else cands, "_key", "left")
        rows = rows.withColumn("_found", F.coalesce("_found", "_cands")).drop("_key", "_cands")
    settled = F.col("_found").isNotNull()
    if exclude is not None:
        # Lists have one POI to spare, so a name that stands in them twice is searched for exactly.
        settled &= F.size(F.filter("_found", lambda c: c["poi_id"] == exclude)) <= 1
    ranked = _ranked(F.col("_found"), k, exclude)
    if k == 1 and exclude is None:
        ranked = F.when(F.size("_found") <= _most(k), _nearest_of_few("_found", _most(k))).otherwise(ranked)
    return rows.withColumn("_fast", F.when(settled, ranked)).drop("_found")


def _grid_search(q, pois, plan: SearchPlan, k, exclude, lists, valid) -> DataFrame:
    """Lookups in the lists of cells, then an exact search for the rest.

    With broadcast lists every cell size is a map-side lookup in one pass.  With lists
    too large to broadcast, each size is a shuffle join fed only the still-unsettled rows
    (settled rows never travel again, and no NULL join keys pile up in one
    partition), each output checkpointed.  Leftovers then get the exact
    search, and only they are joined with its result.
    """
    if plan.broadcast_index:
        # Materialise once: the leftover search and the final rows both read it.
        fast = cut_lineage(_lookup(q, lists, k, exclude, valid, True))
        pending = valid & F.col("_fast").isNull()
        done, rest = fast.where(~pending), fast.where(pending)
    else:
        current = cut_lineage(q)
        done = current.where(~valid).withColumn("_fast", F.lit(None).cast(_RESULT_TYPE))
        rest = current.where(valid)
        for one in lists:
            current = cut_lineage(_lookup(rest, [one], k, exclude, valid, False))
            done = done.unionByName(current.where(F.col("_fast").isNotNull()))
            rest = current.where(F.col("_fast").isNull()).drop("_fast")

    found = _search(rest, pois, plan, k, exclude is not None)
    n_found = found.count()
    settled = done.withColumn(RESULT, F.when(valid, F.col("_fast")).otherwise(F.array()))
    settled = settled.drop("_fast")
    if n_found == 0:
        return settled

    keys = [QLAT, QLON] + ([QEXC] if exclude is not None else [])
    if n_found <= FOUND_ROWS:
        found = F.broadcast(found)
    searched = rest.join(found, keys, "left").withColumn(
        RESULT, F.coalesce(F.col("_best"), F.array())
    )
    return settled.unionByName(searched.drop("_fast", "_best"))


def _search(rest, pois, plan: SearchPlan, k, excluding: bool) -> DataFrame:
    """The exact ``_best`` of every distinct place of ``rest``, written once."""
    keys = [QLAT, QLON] + ([QEXC] if excluding else [])
    # The places take little room but much work, so their number of tasks is set, not left to their size.
    tasks = 4 * rest.sparkSession.sparkContext.defaultParallelism
    leftover = rest.select(*keys).distinct().repartition(tasks)
    if plan.n <= plan.scan_max:
        return cut_lineage(_scan_all(leftover, pois, k, excluding, keys))
    return cut_lineage(_descent(leftover, pois, plan, k, excluding, keys))


def _scan_all(leftover, pois, k, excluding: bool, keys) -> DataFrame:
    """Exact k-nearest for leftover places against the whole (bounded) POI list."""
    index = pois.agg(F.collect_list(_candidate()).alias("_cands"))
    exclude = F.col(QEXC) if excluding else None
    return _one_row_lookup(leftover, index).select(
        *keys, _ranked(F.col("_cands"), k, exclude).alias("_best")
    )


def _cell_boxes(pois: DataFrame, plan: SearchPlan) -> DataFrame:
    """Per level and cell: POI bounding box, count and parent cell."""
    base = pois.select(
        "lat",
        "lon",
        grid_cell("lat", plan.cell).alias("y0"),
        grid_cell("lon", plan.cell).alias("x0"),
    )
    level = F.explode(F.sequence(F.lit(0), F.lit(plan.levels))).alias("level")
    with_level = base.select("*", level)
    div = F.pow(F.lit(float(plan.fan)), F.col("level"))
    pdiv = div * F.lit(float(plan.fan))
    cells = with_level.select(
        "level",
        "lat",
        "lon",
        F.floor(F.col("y0") / div).cast("long").alias("cy"),
        F.floor(F.col("x0") / div).cast("long").alias("cx"),
        F.floor(F.col("y0") / pdiv).cast("long").alias("py"),
        F.floor(F.col("x0") / pdiv).cast("long").alias("px"),
    )
    return cells.groupBy("level", "cy", "cx", "py", "px").agg(
        F.min("lat").alias("lat0"),
        F.max("lat").alias("lat1"),
        F.min("lon").alias("lon0"),
        F.max("lon").alias("lon1"),
        F.count(F.lit(1)).alias("n"),
    )


def _box_bounds(qlat: Column, qlon: Column, box) -> tuple[Column, Column]:
    """Least and greatest possible distance from the point to a POI in the box."""
    dy = F.greatest(box["lat0"] - qlat, qlat - box["lat1"], F.lit(0.0))
    dx = F.greatest(box["lon0"] - qlon, qlon - box["lon1"], F.lit(0.0))
    fy = F.greatest(F.abs(qlat - box["lat0"]), F.abs(qlat - box["lat1"]))
    fx = F.greatest(F.abs(qlon - box["lon0"]), F.abs(qlon - box["lon1"]))
    return F.sqrt(dy * dy + dx * dx), F.sqrt(fy * fy + fx * fx)


def _descent(leftover, pois, plan: SearchPlan, k, excluding: bool, keys) -> DataFrame:
    """Exact k-nearest for the leftover places by a pruned walk down the cell pyramid."""
    need = k + (1 if excluding else 0)
    boxes = _cell_boxes(pois, plan)
    top = boxes.where(F.col("level") == plan.levels).agg(
        F.collect_list(F.struct("cy", "cx", "lat0", "lat1", "lon0", "lon1", "n")).alias("_top")
    )
    qlat, qlon = F.col(QLAT), F.col(QLON)

    # Top level: each point scores the short list of top cells in one expression.
    scored = F.transform(
        F.col("_top"),
        lambda b: F.struct(
            _box_bounds(qlat, qlon, b)[1].alias("ub"),
            _box_bounds(qlat, qlon, b)[0].alias("lb"),
            b["cy"].alias("cy"),
            b["cx"].alias("cx"),
            b["n"].alias("n"),
        ),
    )
    ordered = F.array_sort(scored)

    def bound_of(cells: Column) -> Column:
        """Smallest box bound that already covers ``need`` POIs (cells sorted by it)."""
        return F.aggregate(
            cells,
            F.struct(F.lit(0).cast("long").alias("acc"), F.lit(None).cast("double").alias("u")),
            lambda s, b: F.struct(
                (s["acc"] + b["n"]).alias("acc"),
                F.when(s["u"].isNull() & (s["acc"] + b["n"] >= need), b["ub"])
                .otherwise(s["u"])
                .alias("u"),
            ),
        )["u"]
    # The bound and the kept cells are computed once per point, before the
    # explode, so the array work is not repeated for every generated row.
    scored_top = _one_row_lookup(leftover, top).select(*keys, ordered.alias("_cells"))
    bounded = scored_top.select(
        *keys,
        F.col("_cells"),
        bound_of(F.col("_cells")).alias("u"),
    )
    kept = bounded.select(
        *keys,
        F.filter(
            F.col("_cells"), lambda c: F.col("u").isNull() | (c["lb"] <= F.col("u"))
        ).alias("_keep"),
    )
    # explode_outer: an inner explode makes the optimizer infer a size filter
    # that re-inlines the array expressions below the projections.
    pairs = (
        kept.select(*keys, F.explode_outer("_keep").alias("c"))
        .where(F.col("c").isNotNull())
        .select(*keys, F.col("c.cy").alias("py"), F.col("c.cx").alias("px"))
    )

    # Lower levels: expand the surviving cells, bound, prune.
    for level in range(plan.levels - 1, -1, -1):
        children = boxes.where(F.col("level") == level).drop("level")
        exp = pairs.join(children, ["py", "px"])
        lb, ub = _box_bounds(qlat, qlon, F.struct("lat0", "lat1", "lon0", "lon1"))
        exp = exp.select(*keys, "cy", "cx", "n", lb.alias("lb"), ub.alias("ub"))
        w_run = Window.partitionBy(*keys).orderBy("ub").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        w_all = Window.partitionBy(*keys)
        exp = exp.withColumn("_run", F.sum("n").over(w_run))
        exp = exp.withColumn(
            "u", F.min(F.when(F.col("_run") >= need, F.col("ub"))).over(w_all)
        )
        pairs = exp.where(F.col("u").isNull() | (F.col("lb") <= F.col("u"))).select(
            *keys, F.col("cy").alias("py"), F.col("cx").alias("px")
        )
        if level % 3 == 0:
            pairs = cut_lineage(pairs)

    # Finest level: the POIs of the surviving cells.
    located = pois.select(
        "poi_ord",
        "poi_id",
        F.col("lat").alias("plat"),
        F.col("lon").alias("plon"),
        grid_cell("lat", plan.cell).alias("py"),
        grid_cell("lon", plan.cell).alias("px"),
    )
    cand = pairs.join(located, ["py", "px"])
    if excluding:
        cand = cand.where(F.col("poi_id") != F.col(QEXC))
    cand = cand.select(
        *keys,
        planar_distance(qlat, qlon, "plat", "plon").alias("distance"),
        "poi_ord",
        "poi_id",
    )
    w = Window.partitionBy(*keys).orderBy("distance", "poi_ord")
    top_k = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return top_k.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("distance", "poi_ord", "poi_id"))).alias("_best")
    )


def label_nearest(
    points: DataFrame,
    pois: DataFrame,
    *,
    lat: str = "lat",
    lon: str = "lon",
    narrow: bool = False,
    tolerance: float = 0.0,
    plan: SearchPlan | None = None,
    lists: list[tuple[float, DataFrame]] | None = None,
    places: DataFrame | None = None,
    **plan_options,
) -> DataFrame:
    """Points plus ``poi_id, poi_ord, distance`` of their nearest usable POI."""
    out = nearest_pois(
        points,
        pois,
        k=1,
        lat=lat,
        lon=lon,
        narrow=narrow,
        tolerance=tolerance,
        plan=plan,
        lists=lists,
        places=places,
        **plan_options,
    )
    best = F.get(F.col(RESULT), 0)
    return out.withColumns(
        {
            "poi_id": best["poi_id"],
            "poi_ord": best["poi_ord"],
            "distance": best["distance"],
        }
    ).drop(RESULT)


def k_nearest(
    points: DataFrame,
    pois: DataFrame,
    k: int,
    key_cols: list[str],
    *,
    lat: str = "lat",
    lon: str = "lon",
    exclude_col: str | None = None,
    plan: SearchPlan | None = None,
    **plan_options,
) -> DataFrame:
    """``key_cols + (rank, poi_id, poi_ord, distance)``: up to ``k`` rows per point."""
    out = nearest_pois(
        points.select(*key_cols, lat, lon, *([exclude_col] if exclude_col else [])),
        pois,
        k=k,
        lat=lat,
        lon=lon,
        exclude_col=exclude_col,
        plan=plan,
        **plan_options,
    )
    exploded = out.select(*key_cols, F.posexplode_outer(RESULT).alias("_pos", "_c"))
    return exploded.where(F.col("_c").isNotNull()).select(
        *key_cols,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_c.poi_id").alias("poi_id"),
        F.col("_c.poi_ord").alias("poi_ord"),
        F.col("_c.distance").alias("distance"),
    )


def within_radius(
    points: DataFrame,
    pois: DataFrame,
    radius: float,
    key_cols: list[str],
    *,
    lat: str = "lat",
    lon: str = "lon",
    broadcast_entries: int = 2_000_000,
) -> DataFrame:
    """Range join: ``key_cols + (poi_id, poi_ord, distance)`` for every POI within ``radius``.

    POIs are bucketed on a grid of side ``radius`` and copied into their 3x3
    block, so every POI within ``radius`` of a point sits in the point's own
    cell row: one equi-join, no product of points and POIs.
    """
    pois = pois.select("poi_ord", "poi_id", "lat", "lon")
    n = pois.count()
    index = _block_index(pois, radius)
    if 9 * n <= broadcast_entries:
        index = F.broadcast(index)
    valid = is_present(lat, lon)
    q = points.where(valid).select(
        *key_cols,
        F.col(lat).alias(QLAT),
        F.col(lon).alias(QLON),
        grid_cell(lat, radius).alias("_cy"),
        grid_cell(lon, radius).alias("_cx"),
    )
    joined = q.join(index, ["_cy", "_cx"]).select(
        *key_cols, QLAT, QLON, F.explode("_cands").alias("c")
    )
    d = planar_distance(QLAT, QLON, "c.lat", "c.lon")
    return joined.select(
        *key_cols,
        F.col("c.poi_id").alias("poi_id"),
        F.col("c.poi_ord").alias("poi_ord"),
        d.alias("distance"),
    ).where(F.col("distance") <= F.lit(radius))
