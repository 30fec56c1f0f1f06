"""Cluster vectors around centroids, scanning only those whose nearest centroid may have changed.

Every vector keeps a lower bound on its distance to all centroids but its own.  When centroids
move, the bound has to be loosened by as much as any of them can have come nearer.  The vectors
of a cluster lie in a sphere around its centroid, and how much nearer a centroid that moved from
a to b comes to a point x, |x - a| - |x - b|, is at most |a - b| times the cosine of the angle
between b - a and x as seen from the middle of a and b.  In the plane through a, b and the sphere's centre the
smallest such angle is that of a tangent.  So a centroid that moves sideways or away loosens the
bound by less than it moves, or not at all.  A vector nearer to its own centroid than the bound
stays; the others are compared with all centroids.

All components are whole numbers, so that distances and means are exact and don't depend on how
the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.session import scratch_path

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
#: Components of a larger size count as this, so that a squared distance fits into 64 bits.
LARGEST = 2**27

#: A row is a vector; the last row of every task has no vector but the totals of its others.
STATE = "id long, units binary, cluster int, bound double, distance long, totals array<long>, widest array<long>"


def drift_bounds(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector of its sphere."""
    old, new = old.astype(np.float64), new.astype(np.float64)
    moves = new - old
    drifts = np.sqrt((moves**2).sum(axis=1))
    seen = old[:, None] - (old + new)[None] / 2
    away = np.sqrt((seen**2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angles = np.arccos(np.clip((seen * moves).sum(axis=2) / (away * drifts), -1, 1)) - np.arcsin(radii[:, None] / away)
        nearer = drifts * np.clip(np.cos(np.maximum(angles, 0)), 0, 1)
    nearer = np.where(away > radii[:, None], nearer, drifts)
    nearer[:, drifts == 0] = 0
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1) * (1 + 1e-9)


def assign(units: np.ndarray, cluster: np.ndarray, bound: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest centroid of each vector, the bound on its distance to the others, and its own squared distance.

    ``bound`` must hold for the given centroids.  Of centroids equally near, the first is taken.
    """
    cluster, bound = cluster.copy(), bound.copy()
    distance = ((units - centroids[cluster]) ** 2).sum(axis=1)
    unsure = np.flatnonzero(np.sqrt(distance) >= bound)
    scanned = np.stack([((units[unsure] - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    cluster[unsure] = scanned.argmin(axis=1)
    distance[unsure] = scanned.min(axis=1)
    scanned[np.arange(len(unsure)), cluster[unsure]] = np.iinfo(np.int64).max
    bound[unsure] = np.sqrt(scanned.min(axis=1)) * (1 - 1e-9)
    return cluster, bound, distance


def _assigned(rows: DataFrame, centroids: np.ndarray, looser: np.ndarray) -> DataFrame:
    """The rows of ``STATE`` after an assignment, with new totals: sums, numbers and distances by cluster."""
    n, size = centroids.shape

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, widest = np.zeros((n, size + 2), np.int64), np.zeros(n, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            packed = b"".join(batch.column(1).to_pylist())
            units = np.frombuffer(packed, np.int32).reshape(-1, size).astype(np.int64)
            cluster, bound = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            cluster, bound, distance = assign(units, cluster, bound - looser[cluster], centroids)
            for c in np.unique(cluster):
                own = cluster == c
                totals[c] += [*units[own].sum(axis=0), own.sum(), distance[own].sum()]
                widest[c] = max(widest[c], distance[own].max())
            none = pa.nulls(len(units), pa.list_(pa.int64()))
            columns = [*batch.columns[:2], pa.array(cluster, pa.int32()), pa.array(bound), pa.array(distance), none, none]
            yield pa.RecordBatch.from_arrays(columns, names)
        blank = [pa.nulls(1, t) for t in (pa.int64(), pa.binary(), pa.int32(), pa.float64(), pa.int64())]
        sums = [pa.array([x.ravel().tolist()], pa.list_(pa.int64())) for x in (totals, widest)]
        yield pa.RecordBatch.from_arrays([*blank, *sums], names)

    names = [part.split()[0] for part in STATE.split(", ")]
    return rows.select("id", "units", "cluster", "bound").mapInArrow(assigned, STATE)


def _totals(state: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The totals of all tasks: one row for each cluster, and the largest squared distance in each."""

    def merged(column: str, merge) -> np.ndarray:
        cells = state.where("totals is not null").select(F.posexplode(column).alias("at", "value"))
        return np.array([r["value"] for r in cells.groupBy("at").agg(merge("value").alias("value")).orderBy("at").collect()])

    return merged("totals", F.sum).reshape(n, -1), merged("widest", F.max)


def _complete(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers."""
    return (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_units(components: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(components * float(scale)), -LARGEST, LARGEST).astype(np.int32)


def _quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``id`` and ``units``, the components times ``scale``, rounded down, as packed 32-bit integers."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            units = whole_units(flat, scale).reshape(batch.num_rows, -1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([u.tobytes() for u in units], pa.binary())], ["id", "units"])

    return vectors.mapInArrow(packed, "id long, units binary")


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = DIMENSIONS,
    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` around ``clusters`` centroids that move ``rounds`` times.

    Returns the vectors (``key``, ``cluster``, squared ``distance``) and the clusters (``cluster``,
    ``vectors``, ``inertia``, ``centroid``).  Only vectors with ``size`` components take part, none
    of them null or not finite.  Components are multiplied by ``scale`` and rounded down to whole
    numbers, as are the means.  Centroids start at the vectors whose key, after ``seed`` and a
    colon, has the smallest SHA-256 digests, and are numbered in that order; with fewer vectors
    than ``clusters`` there are fewer clusters, and without any, none.  Equal distances go to the
    smaller number, a centroid without vectors stays where it is, and repeated rows count as often
    as they occur.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(_complete("vector", size))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    firsts = kept.orderBy(hashed.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = whole_units(np.array([r["vector"] for r in firsts]).reshape(-1, size), scale).astype(np.int64)
    n = len(centroids)
    if not n:
        empty = spark.createDataFrame([], "cluster int, vectors long, inertia long, centroid array<long>")
        return kept.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), empty
    # A bound of nothing makes the first assignment compare every vector with all centroids.
    state = _quantised(kept, scale).select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("bound"))
    looser, last = np.zeros(n), None
    for moved in range(rounds + 1):
        path = scratch_path(spark, "clusters")
        _assigned(state, centroids, looser).write.option("compression", "zstd").parquet(path)
        written = spark.read.schema(STATE).parquet(path)
        state = written.where("totals is null")
        totals, widest = _totals(written, n)
        if last:
            _remove(spark, last)
        last = path
        if moved < rounds:
            counts = totals[:, size, None]
            means = np.where(counts > 0, totals[:, :size] // np.maximum(counts, 1), centroids)
            looser = drift_bounds(centroids, means, np.sqrt(widest))
            centroids = means
    summary = [(i, int(t[size]), int(t[size + 1]), c.tolist()) for i, (t, c) in enumerate(zip(totals, centroids))]
    described = spark.createDataFrame(summary, "cluster int, vectors long, inertia long, centroid array<long>")
    return state.select(F.col("id").alias(key), "cluster", "distance"), described


def document_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster and squared distance of every embedding, with the inertia and a digest of the centroid of its cluster."""
    vectors, clusters = cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    total = clusters.agg(F.sum("inertia")).first()[0]
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")).cast("binary"), 256)
    described = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"), digest.alias("centroid_sha256"))
    return vectors.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
