"""Mix the sources of a corpus to target shares of its words.

Every source is cut into blocks of documents by a hash of their keys, which permutes the
documents and keeps blocks about equal.  A source's target is a number of whole passes over
its blocks plus part of one more pass.  A tree splits these draws among output shards: at
each node the draws of all sources are dealt to the two halves as if from one shuffled pile,
which makes the counts multivariate-hypergeometric and exact.  Every shard then gets its own
run of each source's blocks, and its rows are shuffled locally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinpoint.llm.text import read_documents, word_count
from pinpoint.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


@dataclass(frozen=True)
class MixPlan:
    """``sources``: a row per source; ``draws``: the shards that take each block of a source."""

    sources: DataFrame
    draws: DataFrame


def _keys(docs: DataFrame, key: str, text: str, source: str) -> list[Column]:
    return [F.col(source).alias("mix_source"), word_count(F.col(text)).alias("mix_size"), F.xxhash64(key).alias("mix_key")]


def source_targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Give each source (``source``, ``size``) its ``target``: a share by weight of all sizes together.

    Sources in order of code points, null last, take the weights in turn.  No target is
    above ``repeats`` times its source's size; what that leaves is shared among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # a row per source only
    weighed = cut_lineage(sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights))))
    cap = repeats * F.col("size")
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level > cap
        row = weighed.agg(
            F.sum("size"), F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if row[3] == capped or not row[2]:
            return weighed.withColumn("target", F.least(F.col("weight") * F.lit(level), cap).cast("double"))
        level, capped = (row[0] - row[1]) / row[2], row[3]


def _left_half(counts: Column, node: Column, seed: int) -> Column:
    """Deal half of a node's draws to its left child; ``counts`` has the draws by source.

    Each draw goes left with the chance (places left there) / (draws left to deal), so the
    left counts are one sample of the multivariate hypergeometric distribution.
    """
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda s, n: s + n)

    def deal(state: Column, _: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), node, state["rest"]), F.lit(2**31)) / F.lit(float(2**31))
        left = (chance * state["rest"] < state["room"]).cast("long")
        return F.struct((state["rest"] - 1).alias("rest"), (state["room"] - left).alias("room"), (state["n"] + left).alias("n"))

    def by_source(state: Column, count: Column) -> Column:
        start = F.struct(state["rest"].alias("rest"), state["room"].alias("room"), F.lit(0).cast("long").alias("n"))
        draws = F.when(count > 0, F.sequence(F.lit(1).cast("long"), count)).otherwise(F.array().cast("array<bigint>"))
        dealt = F.aggregate(draws, start, deal)
        return F.aggregate(
            F.array(dealt),
            state,
            lambda s, d: F.struct(d["rest"].alias("rest"), d["room"].alias("room"), F.concat(s["out"], F.array(d["n"])).alias("out")),
        )

    first = F.struct(total.alias("rest"), F.floor(total / 2).cast("long").alias("room"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(counts, first, by_source)["out"]


def split_draws(sources: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split each source's ``n_draws`` among 2 ** ``levels`` shards: a row per ``place``, shard and its first draw."""
    pile = F.transform(F.sort_array(F.collect_list(F.struct("place", "n_draws"))), lambda x: x["n_draws"])
    nodes = sources.agg(pile.alias("counts")).select(F.lit(0).cast("long").alias("node"), "counts")
    for _ in range(levels):
        halves = nodes.select("node", "counts", _left_half(F.col("counts"), F.col("node") + F.lit(1 << _), seed).alias("left"))
        right = F.transform("counts", lambda n, i: n - F.get("left", i))
        both = F.explode(F.array(F.struct((2 * F.col("node")).alias("node"), F.col("left").alias("counts")), F.struct((2 * F.col("node") + 1).alias("node"), right.alias("counts"))))
        nodes = cut_lineage(halves.select(both.alias("half")).select("half.node", "half.counts"))
    shares = nodes.select(F.col("node").alias("shard"), F.posexplode("counts").alias("at", "n"))
    before = F.sum("n").over(Window.partitionBy("at").orderBy("shard")) - F.col("n")
    return shares.select((F.col("at") + 1).alias("place"), "shard", "n", before.alias("first")).where("n > 0")


def plan_mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS, shard_words: int = 1 << 24,
    blocks_per_shard: int = 64, seed: int = 1, key: str = "doc_id", text: str = "text", source: str = "source",
) -> MixPlan:
    """Decide which blocks of each source go where, so that each source gives its target.

    Only the last block of a source is used in part.  Its documents are tried from the
    largest to the smallest and taken where they fit, so a source misses its target by less
    than its smallest document left out.  A block holds about ``shard_words /
    blocks_per_shard`` words, which bounds what is gathered for it.
    """
    block_words = max(shard_words // blocks_per_shard, 1)
    sized = cut_lineage(docs.select(*_keys(docs, key, text, source)))
    sizes = sized.groupBy(F.col("mix_source").alias("source")).agg(F.sum("mix_size").alias("size"))
    targets = source_targets(sizes, weights, repeats)
    passes = F.when(F.col("size") > 0, F.floor(F.col("target") / F.greatest(F.col("size"), F.lit(1)))).otherwise(0)
    sources = cut_lineage(
        targets.withColumn("blocks", F.ceil(F.greatest(F.col("size"), F.lit(1)) / block_words))
        .withColumn("passes", passes.cast("long"))
        .withColumn("part", F.round(F.col("target") - F.col("passes") * F.col("size")).cast("long"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))  # a row per source only
    )
    placed = sized.join(sources, sized["mix_source"].eqNullSafe(sources["source"])).withColumn("block", F.pmod("mix_key", "blocks"))
    filled = placed.groupBy("place", "block", "part").agg(F.sum("mix_size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("place").orderBy("block"))
    cuts = filled.withColumn("upto", upto).where("upto > part").groupBy("place").agg(
        F.min(F.struct("block", (F.col("part") - F.col("upto") + F.col("words")).alias("room"))).alias("cut")
    ).select(F.col("place").alias("cut_place"), F.col("cut.block").alias("cut_block"), F.col("cut.room").alias("room"))
    cuts = cut_lineage(cuts)
    edge = placed.where("mix_size > 0").join(cuts, (F.col("place") == F.col("cut_place")) & (F.col("block") == F.col("cut_block")))
    tried = F.sort_array(F.collect_list(F.struct(F.col("mix_size").alias("size"), F.col("mix_key").alias("key"))), asc=False)
    picked = F.aggregate(
        "tried",
        F.struct(F.col("room").alias("room"), F.array().cast("array<bigint>").alias("keys")),
        lambda s, d: F.when(
            d["size"] <= s["room"],
            F.struct((s["room"] - d["size"]).alias("room"), F.concat(s["keys"], F.array(d["key"])).alias("keys")),
        ).otherwise(s),
    )["keys"]
    picks = edge.groupBy("cut_place", "cut_block", "room").agg(tried.alias("tried")).select("cut_place", "cut_block", picked.alias("picked"))
    drawn = cut_lineage(
        sources.join(picks, F.col("place") == F.col("cut_place"), "left")
        .withColumn("n_draws", F.col("passes") * F.col("blocks") + F.coalesce(F.col("cut_block") + 1, F.lit(0)))
        .select("source", "size", "target", "place", "blocks", "n_draws", "cut_block", "passes", "picked")
    )
    words = drawn.agg(F.sum("size")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(words / shard_words, 1))))
    shards = split_draws(drawn.where("n_draws > 0"), levels, seed) if words else None
    named = drawn.select("place", "blocks", "passes", "cut_block", "picked")
    if shards is None:
        part = F.lit(None).cast("struct<shard: bigint, keys: array<bigint>>").alias("part")
        empty = named.select("place", F.lit(0).cast("long").alias("block"), F.array().cast("array<bigint>").alias("shards"), part)
        return MixPlan(drawn, empty.where(F.lit(False)))
    # split_draws numbers the sources that have draws; count them again in the same order.
    ranked = named.join(drawn.where("n_draws > 0").select("place", F.row_number().over(Window.orderBy("place")).alias("rank")), "place")
    draws = shards.withColumnRenamed("place", "rank").join(ranked, "rank").select(
        "place", "blocks", "passes", "cut_block", "picked", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("draw")
    )
    draws = draws.withColumn("block", F.col("draw") % F.col("blocks")).withColumn("pass", F.floor(F.col("draw") / F.col("blocks")))
    partly = (F.col("pass") == F.col("passes")) & (F.col("block") == F.col("cut_block"))
    return MixPlan(
        drawn,
        draws.groupBy("place", "block").agg(
            F.array_sort(F.collect_list(F.when(~partly, F.col("shard")))).alias("shards"),
            F.max(F.when(partly, F.struct("shard", F.coalesce("picked", F.array().cast("array<bigint>")).alias("keys")))).alias("part"),
        ),
    )


def apply_mix(
    docs: DataFrame, plan: MixPlan, carry: list[str] | None = None, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """``row`` (the columns ``carry`` of ``docs``, all if None) with its ``size``, its source's size and target, and ``shards``.

    ``shards`` lists the output shards that get a copy of the document; it is empty where
    the mix leaves it out.  A null text has size 0 and is repeated as its block is.
    """
    named = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), *_keys(docs, key, text, source))
    sources = plan.sources.select("source", F.col("size").alias("source_size"), "target", "place", "blocks")
    placed = named.join(sources, named["mix_source"].eqNullSafe(sources["source"]), "left").withColumn("block", F.pmod("mix_key", "blocks"))
    drawn = placed.join(plan.draws, ["place", "block"], "left")
    none = F.array().cast("array<bigint>")
    part = F.when(F.array_contains("part.keys", F.col("mix_key")), F.array("part.shard")).otherwise(none)
    return drawn.select(
        "row", F.col("mix_size").alias("size"), "source_size", "target", F.concat(F.coalesce("shards", none), part).alias("shards")
    )


def mixed_documents(docs: DataFrame, plan: MixPlan, seed: int = 1) -> DataFrame:
    """The mixed corpus: a row per copy with the input's columns, each shard together and shuffled."""
    copies = apply_mix(docs, plan).select("row", F.explode("shards").alias("shard"))
    order = F.xxhash64(F.lit(seed), F.col("shard"), F.col("row.doc_id"))
    placed = copies.withColumn("place", order).repartition("shard", F.pmod("place", F.lit(64)))
    return placed.sortWithinPartitions("shard", "place").select("row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_documents(spark, source_dir)
    mixed = apply_mix(docs, plan_mix(docs), ["doc_id"])
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken, "shards")
