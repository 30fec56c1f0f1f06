"""Where points of interest are missing: uncovered grid cells, and sites that would cover most of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpoint.operators.nearest import label_nearest
from pinpoint.session import cut_lineage

CELLS_PER_DEGREE = 10


def coverage_gaps(cells: DataFrame, pois: DataFrame, farther_than: float = 0.5) -> DataFrame:
    """Grid cells on Earth whose centre is farther than ``farther_than`` degrees from every usable POI.

    ``cells`` are those of :func:`pinpoint.operators.activity.grid_density`.  Without any usable
    POI every cell is a gap, with NULL ``nearest_poi`` and ``distance``.
    """
    n = CELLS_PER_DEGREE
    on_earth = cells.where(F.col("cell_lat").between(-90 * n, 90 * n - 1) & F.col("cell_lon").between(-180 * n, 180 * n - 1))
    centred = on_earth.withColumns({"lat": (F.col("cell_lat") + 0.5) / n, "lon": (F.col("cell_lon") + 0.5) / n})
    labelled = label_nearest(centred, pois).where(F.col("poi_id").isNull() | (F.col("distance") > farther_than))
    return labelled.select("cell_lat", "cell_lon", "requests", "devices", F.col("poi_id").alias("nearest_poi"), "distance")


def site_plan(gaps: DataFrame, sites: int = 10, reach: int = 5) -> DataFrame:
    """Choose up to ``sites`` gap cells, each covering the most requests that no earlier one covers.

    A site covers the gap cells whose centres are at most ``reach`` cells away.  Ties go to the
    lowest cell_lat, then cell_lon, and choosing stops when every gap cell is covered.

    What each candidate covers is summed once over all cells.  A new site changes only the sums
    of candidates near it, at most as many as cells within twice its reach, so those corrections
    are kept apart as a small table and the sums are never written again.
    """
    spark = gaps.sparkSession
    span = range(-reach, reach + 1)
    disc = [(a, b) for a in span for b in span if a * a + b * b <= reach * reach]
    cells = cut_lineage(gaps.select("cell_lat", "cell_lon", "requests"))
    offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in disc]))
    reached = cells.select("*", offsets.alias("o")).select(
        (F.col("cell_lat") + F.col("o.a")).alias("cell_lat"), (F.col("cell_lon") + F.col("o.b")).alias("cell_lon"), "requests"
    )
    sums = reached.groupBy("cell_lat", "cell_lon").agg(F.sum("requests").alias("gain"))
    candidates = cut_lineage(sums.join(cells.select("cell_lat", "cell_lon"), ["cell_lat", "cell_lon"]))
    total = cells.agg(F.sum("requests")).first()[0]
    covered: set[tuple[int, int]] = set()
    lost: dict[tuple[int, int], int] = {}
    chosen, reached_requests = [], 0
    while len(chosen) < sites:
        corrections = spark.createDataFrame([(a, b, n) for (a, b), n in lost.items()], "cell_lat long, cell_lon long, lost long")
        left = candidates.join(F.broadcast(corrections), ["cell_lat", "cell_lon"], "left")
        gain = F.col("gain") - F.coalesce("lost", F.lit(0))
        best = left.select("cell_lat", "cell_lon", gain.alias("gain")).orderBy(F.desc("gain"), "cell_lat", "cell_lon").first()
        if best is None or best["gain"] <= 0:
            break
        lat, lon = best["cell_lat"], best["cell_lon"]
        near = cells.where(F.col("cell_lat").between(lat - reach, lat + reach) & F.col("cell_lon").between(lon - reach, lon + reach)).collect()
        for cell in near:
            at = (cell["cell_lat"], cell["cell_lon"])
            if (at[0] - lat, at[1] - lon) in disc and at not in covered:
                covered.add(at)
                for a, b in disc:
                    lost[at[0] + a, at[1] + b] = lost.get((at[0] + a, at[1] + b), 0) + cell["requests"]
        reached_requests += best["gain"]
        chosen.append((len(chosen) + 1, lat, lon, best["gain"], reached_requests / total))
    return spark.createDataFrame(chosen, "site int, cell_lat long, cell_lon long, new_requests long, covered_share double")
