"""Distributed statistics helpers.

``exact_percentiles`` finds exact per-group percentiles (linear interpolation
at position ``p * (n - 1)``) without ever holding a group in one task: values
are collapsed to ``(group, value, count)``, range-partitioned and ranked with
per-partition prefix sums plus a small table of partition offsets.  A hot
group is spread over as many range partitions as its distinct values need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinpoint.session import cut_lineage

BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, bound_rows: int | None, limit: int = BROADCAST_ROWS):
    """Broadcast ``df`` when a proven bound on its row count is within ``limit``."""
    if bound_rows is not None and bound_rows <= limit:
        return F.broadcast(df)
    return df


def ranked_values(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``groups + (value, c, first_rank, last_rank)`` with 0-based global ranks per group."""
    groups = list(groups)
    h = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("c")
    )
    # Written once: ranks and offsets must see the same partitions, and each plan would sample its own.
    ordered = cut_lineage(h.repartitionByRange(*groups, value).withColumn("_pid", F.spark_partition_id()))
    w_local = (
        Window.partitionBy("_pid", *groups)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ordered.withColumn("_run", F.sum("c").over(w_local))
    totals = local.groupBy(*groups, "_pid").agg(F.sum("c").alias("_tot"))
    w_off = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(w_off), F.lit(0))).drop(
        "_tot"
    )
    ranked = local.join(offsets, [*groups, "_pid"])
    return ranked.select(
        *groups,
        value,
        "c",
        (F.col("_off") + F.col("_run") - F.col("c")).alias("first_rank"),
        (F.col("_off") + F.col("_run") - 1).alias("last_rank"),
    )


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    ps: dict[str, float],
    *,
    group_bound: int | None = None,
) -> DataFrame:
    """``groups + (n, <name>...)``: exact percentiles by linear interpolation.

    For a group's n sorted values x0..x(n-1) the p-percentile is
    ``x(i) + f * (x(i+1) - x(i))`` with ``i + f = p * (n - 1)``.
    ``group_bound`` is a proven bound on the number of groups; when small the
    rank targets are broadcast.
    """
    groups = list(groups)
    if not groups:
        whole = exact_percentiles(
            df.withColumn("_all", F.lit(0)), ["_all"], value, ps, group_bound=1
        )
        return whole.drop("_all")
    ranked = ranked_values(df, groups, value)
    counts = ranked.groupBy(*groups).agg(F.sum("c").alias("n"))
    targets = []
    for name, p in ps.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        i = F.floor(pos).cast("long")
        targets.append(
            F.struct(F.lit(name).alias("name"), i.alias("i"), (pos - i).alias("f"))
        )
    tgt = counts.select(*groups, "n", F.explode(F.array(*targets)).alias("t")).select(
        *groups,
        "n",
        F.col("t.name").alias("name"),
        F.col("t.f").alias("f"),
        F.explode(
            F.array(F.col("t.i"), F.least(F.col("t.i") + 1, F.col("n") - 1))
        ).alias("r"),
    )
    hit = bounded_broadcast(tgt, None if group_bound is None else group_bound * len(ps) * 2)
    joined = ranked.join(hit, groups).where(
        (F.col("r") >= F.col("first_rank")) & (F.col("r") <= F.col("last_rank"))
    )
    lo_hi = joined.groupBy(*groups, "n", "name", "f").agg(
        F.min(value).alias("lo"), F.max(value).alias("hi")
    )
    val = F.col("lo") + F.col("f") * (F.col("hi") - F.col("lo"))
    pivoted = lo_hi.groupBy(*groups, "n").agg(
        *[F.max(F.when(F.col("name") == name, val)).alias(name) for name in ps]
    )
    return pivoted


def min_max_scale(
    df: DataFrame,
    value: str,
    out: str,
    lo: float = -10.0,
    hi: float = 10.0,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Min-max scale ``value`` into [lo, hi], over the whole table or per group.

    ``lo + (hi - lo) * (x - min) / (max - min)``; a constant column maps to the
    midpoint and NULL stays NULL.  The bounds come from one aggregate that is
    joined back (a one-row lookup when there are no groups).
    """
    bounds = (
        df.groupBy(*groups).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    )
    if groups:
        joined = df.join(bounds, list(groups), "left")
    else:
        joined = df.withColumn("_k", F.lit(1)).join(
            F.broadcast(bounds.withColumn("_k", F.lit(1))), "_k", "left"
        ).drop("_k")
    return scale_with_bounds(joined, value, out, "_lo", "_hi", lo, hi).drop("_lo", "_hi")


def scale_with_bounds(df, value, out, lo_col, hi_col, lo=-10.0, hi=10.0) -> DataFrame:
    """Apply stored min-max bounds (columns ``lo_col``/``hi_col``) to ``value``."""
    x, mn, mx = F.col(value), F.col(lo_col), F.col(hi_col)
    mid = (lo + hi) / 2.0
    scaled = F.when(x.isNull(), F.lit(None).cast("double")).when(
        mx == mn, F.lit(mid)
    ).otherwise(F.lit(lo) + F.lit(hi - lo) * (x - mn) / (mx - mn))
    return df.withColumn(out, scaled)
