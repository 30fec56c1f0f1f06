"""Find near-duplicate documents with a chosen-path set similarity join.

Documents are sets of five-word shingles.  Each of several independent trees first groups
them by one MinHash value.  A node that is still large branches: another MinHash position is
chosen for it, and its documents go to a child for each value there, so that only similar
documents stay together.  Some nodes choose two positions, so many that a document similar
enough to another meets it once on average however deep the tree is.  The documents of a small
node are all compared, first on their sketches and then, where those agree, on their full sets.

A quick pass over shallow nodes first connects most of what is alike by as few pairs as will do.
The trees are then grown in full, but only where a node still holds more than one group, and only
links between groups are looked for.  So results grow with the documents, not with their pairs.

A pair that is 85% alike meets in a small node of one tree with a chance of 0.85, times 0.87 for
every branching above it.  All ten trees miss it once in a hundred million cases without any
branching, once in 4,000 after three, and once in a hundred after six, which only nodes of tens of
thousands of similar texts need.  Members of one group need only one such link between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.llm.text import read_documents
from pinpoint.llm.word_hashes import shingle_hashes, text_slices, word_hashes
from pinpoint.operators.graph import components
from pinpoint.session import cut_lineage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SKETCH = 256
TREES = 10
#: Nodes of up to so many documents are compared in one task.
LEAF = 2_000
#: Shingles that are counted at a time when the full sets of a node are compared.
COUNTED = 4_096
#: Shingle hashes, of 8 bytes each, that every task may hold.
BROADCAST_SHINGLES = 4_000_000
#: Links, of 16 bytes each, that one task joins to groups; more are joined in rounds over all tasks.
TASK_LINKS = 1_000_000
#: Five standard deviations of a sketch's estimate for texts that are 80% alike; full sets confirm every link.
SKETCH_ERROR = 0.125

_factors = np.random.default_rng(3).integers(1, 2**32, SKETCH, dtype=np.uint32) | np.uint32(1)
_shifts = np.random.default_rng(4).integers(1, 2**32, SKETCH, dtype=np.uint32)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, bounds in text_slices(texts):
        rows, words = word_hashes(data, bounds)
        rows, shingles = shingle_hashes(rows, words, len(bounds) - 1, SHINGLE_WORDS)
        edges = np.searchsorted(rows, np.arange(len(bounds)))
        for first, last in zip(edges[:-1], edges[1:]):
            yield np.unique(shingles[first:last])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``SKETCH`` hash functions, taken over all shingles."""
    least = np.full(SKETCH, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        values = (short[at : at + 4096] ^ _shifts[:, None]) * _factors[:, None]
        values ^= values >> np.uint32(15)
        np.minimum(least, values.min(axis=1), out=least)
    return least


def sketch_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the number of distinct shingles, two hashes of the whole set, and its MinHash sketch.

    Each tree starts from one value of the sketch, kept whole; of all values, one byte is compared.
    """

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, once, twice, sketches, marks = [], [], [], [], []
            for s in _shingle_sets(batch.column(1)):
                sizes.append(len(s))
                once.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                twice.append(int(np.bitwise_xor.reduce(s * s, initial=np.uint64(0)).view(np.int64)))
                least = _sketch(s)
                sketches.append(least[:TREES].view(np.int32))
                marks.append(least.astype(np.uint8).tobytes())
            flat = np.concatenate(sketches) if sketches else np.empty(0, np.int32)
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, TREES, dtype=np.int32), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, pa.int64()) for x in (sizes, once, twice)], lists, pa.array(marks, pa.binary())],
                ["key", "n_shingles", "sum", "mix", "sketch", "marks"],
            )

    schema = "key long, n_shingles long, sum long, mix long, sketch array<int>, marks binary"
    return docs.select(F.col(key).cast("long").alias("key"), text).mapInArrow(sketched, schema)


def _sized(grown: DataFrame) -> DataFrame:
    """``grown`` with the ``size`` of each ``node``, without those of one document."""
    sizes = grown.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    return cut_lineage(grown.join(sizes, "node"))


def _quick_nodes(rooted: DataFrame, sketches: DataFrame, leaf: int) -> DataFrame:
    """``node`` and ``key`` of small nodes that connect most similar documents: large nodes are split once, then dealt out."""
    small, large = (rooted.where(c).select("node", "key", "tree") for c in (F.col("size") <= leaf, F.col("size") > leaf))
    split = F.xxhash64("node", F.get("sketch", F.pmod(F.col("tree") + 1, F.lit(TREES))))
    halves = _sized(large.join(sketches.select("key", "sketch"), "key").select("key", split.alias("node")))
    dealt = F.xxhash64("node", F.pmod(F.xxhash64("key", "node"), F.ceil(F.col("size") / leaf)))
    return small.select("node", "key").unionByName(halves.select(dealt.alias("node"), "key"))


def _small_nodes(rooted: DataFrame, sketches: DataFrame, groups: DataFrame, leaf: int, percent: int) -> DataFrame:
    """``node``, ``key`` and ``label`` (the group) for small nodes that hold more than one group."""
    labelled = rooted.select("node", "key").join(groups, F.col("key") == F.col("first"), "left")
    grown = labelled.select("node", "key", F.coalesce("component_id", "key").alias("label"))
    done = None
    while True:
        held = grown.groupBy("node", "label").agg(F.count("*").alias("n"))
        most = F.max(F.struct("n", "label"))
        sizes = held.groupBy("node").agg(F.sum("n").alias("size"), most["label"].alias("main"), most["n"].alias("most"))
        grown = cut_lineage(grown.join(sizes.where("most < size"), "node"))
        small = grown.where(F.col("size") <= leaf).select("node", "key", "label")
        done = small if done is None else done.unionByName(small)
        large = grown.where(F.col("size") > leaf)
        if large.isEmpty():
            return done
        # Where nearly all are of one group, the others are compared with it part by part.
        others = F.col("size") - F.col("most")
        parts = F.ceil(F.col("most") / (leaf - others))
        part = F.when(F.col("label") == F.col("main"), F.array(F.pmod(F.xxhash64("key", "node"), parts))).otherwise(F.sequence(F.lit(0).cast("long"), parts - 1))
        led = large.where(2 * others <= leaf).select("node", "key", "label", F.explode(part).alias("part"))
        done = done.unionByName(led.select(F.xxhash64("node", "part").alias("node"), "key", "label"))
        # A node chooses as many positions as make up, on average, for the similar pairs that each one parts.
        twice = F.pmod(F.xxhash64("node", F.lit("twice")), F.lit(1_000)) < 1_000 * (100 / percent - 1)
        chosen = [F.pmod(F.xxhash64("node", F.lit(b)), F.lit(SKETCH)).cast("int") + 1 for b in range(2)]
        children = [F.xxhash64("node", F.lit(b), F.substring(F.col("marks"), c, F.lit(1))) for b, c in enumerate(chosen)]
        mixed = large.where(2 * others > leaf).join(sketches.select("key", "marks"), "key")
        grown = mixed.select("key", "label", F.explode(F.when(twice, F.array(*children)).otherwise(F.array(children[0]))).alias("node"))


def _likely_pairs(keys: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of a node whose sketches suggest a link, best first, each of which joins two groups of those found before."""
    groups, found = np.arange(len(keys)), []
    for i in range(len(keys) - 1):
        alike = (sketches[i + 1 :] == sketches[i]).mean(axis=1)
        near = (alike >= percent / 100 + 0.02) & (groups[i + 1 :] != groups[i])
        while near.any():
            j = i + 1 + int(np.where(near, alike, 0).argmax())
            groups[groups == groups[j]] = groups[i]
            found.append((min(keys[i], keys[j]), max(keys[i], keys[j])))
            near &= groups[i + 1 :] != groups[i]
    return found


def _unsure_members(labels: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Which documents of a node may be linked with one of another group, as far as their sketches tell."""
    unsure = np.zeros(len(labels), bool)
    for i in range(len(labels) - 1):
        other = np.flatnonzero(labels[i + 1 :] != labels[i]) + i + 1
        near = other[(sketches[other] == sketches[i]).mean(axis=1) >= percent / 100 - SKETCH_ERROR]
        unsure[near] = True
        unsure[i] |= len(near) > 0
    return unsure


def joining_links(labels: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Places of linked sets, as few as join all groups (``labels``) that links between them join."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(n), sizes), counts > 1
    kept = common[place]
    owner, place = owner[kept], (np.cumsum(common) - 1)[place[kept]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((n, n), np.float32)
    for at in range(0, int(common.sum()), COUNTED):
        a, b = np.searchsorted(place, (at, at + COUNTED))
        has = np.zeros((n, COUNTED), np.float32)
        has[owner[a:b], place[a:b] - at] = 1
        shared += has @ has.T
    groups, found = labels.copy(), []
    for i in range(n):
        both = shared[i].astype(np.int64)
        near = (100 * both >= percent * (sizes + sizes[i] - both)) & (groups != groups[i])
        while near.any():
            j = int(near.argmax())
            groups[groups == groups[j]] = groups[i]
            found.append((i, j))
            near &= groups != groups[i]
    return found


def _by_node(batches: Iterator[pa.RecordBatch], rows: int = 5_000) -> Iterator[pa.Table]:
    """The rows of one node after another, from batches ordered by their first column."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            nodes = batch.column(0).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1), len(nodes)]
            if held and held[0].column(0)[0].as_py() != nodes[0]:
                yield pa.Table.from_batches(held)
                held = []
            for a, b in zip(edges[:-1], edges[1:]):
                held.append(batch.slice(a, b - a))
                if b < len(nodes):  # the last node may go on in the next batch
                    yield pa.Table.from_batches(held)
                    held = []
    if held:
        yield pa.Table.from_batches(held)


def _sketches_of(node: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(node.column("marks").to_pylist()), np.uint8).reshape(-1, SKETCH)


def _ordered(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("node").sortWithinPartitions("node")


def likely_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b``, once each, for pairs of ``nodes`` (``node``, ``key``, ``marks``) that are probably linked."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _by_node(batches):
            pairs = _likely_pairs(node.column("key").to_numpy(), _sketches_of(node), percent)
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array([int(p[k]) for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    return _ordered(nodes.select("node", "key", "marks")).mapInArrow(compared, "a long, b long").distinct()


def unsure_members(nodes: DataFrame, percent: int) -> DataFrame:
    """Of ``nodes`` (``node``, ``key``, ``label``, ``marks``), the members that may be linked with another group."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _by_node(batches):
            unsure = _unsure_members(node.column("label").to_numpy(), _sketches_of(node), percent)
            yield from node.select(["node", "key", "label"]).filter(pa.array(unsure)).to_batches()

    return _ordered(nodes.select("node", "key", "label", "marks")).mapInArrow(compared, "node long, key long, label long")


def links_between_groups(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between groups, as ``src`` and ``dst``, by the full sets of each node's ``members``."""
    members = cut_lineage(members)
    wanted = texts.join(members.select("key").distinct(), "key", "left_semi")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _by_node(batches, 500):
            lists = node.column("shingles").combine_chunks()
            ends = np.cumsum(lists.value_lengths().to_numpy())
            sets = np.split(lists.flatten().to_numpy(), ends[:-1])
            pairs = joining_links(node.column("label").to_numpy(), sets, percent)
            keys = node.column("key").to_numpy()
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(keys[[p[k] for p in pairs]], pa.int64()) for k in (0, 1)], ["src", "dst"])

    together = members.join(shingle_sets(wanted), "key").select("node", "key", "label", "shingles")
    return cut_lineage(_ordered(together).mapInArrow(compared, "src long, dst long").distinct())


def shingle_sets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``key`` and the full set of shingle hashes of each text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [s.view(np.int64) for s in _shingle_sets(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int64()))], ["key", "shingles"])

    return docs.select("key", text).mapInArrow(sets, "key long, shingles array<long>")


def confirm_links(pairs: DataFrame, texts: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The pairs ``a`` and ``b`` that the full sets of their texts link, as ``src`` and ``dst``."""
    pairs = cut_lineage(pairs)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = cut_lineage(shingle_sets(texts.join(paired, "key", "left_semi")))
    held = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    sets = F.broadcast(sets) if held <= BROADCAST_SHINGLES else sets
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b"
    )
    measured = both.select("a", "b", F.size("x").alias("m"), F.size("y").alias("n"), F.size(F.array_intersect("x", "y")).alias("shared"))
    linked = 100 * F.col("shared") >= percent * (F.col("m") + F.col("n") - F.col("shared"))
    return cut_lineage(measured.where(linked).select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest key that links lead to, for every key of the links of one task."""
    least: dict[int, int] = {}

    def leader(key: int) -> int:
        while (up := least.setdefault(key, key)) != key:
            least[key] = key = least[up]
        return key

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = leader(a), leader(b)
            least[max(a, b)] = min(a, b)
    keys = list(least)
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(map(leader, keys), pa.int64())], ["first", "component_id"])


def link_groups(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``first`` and ``component_id``: the smallest key that links lead to, for every linked key."""
    if links.count() <= task_links:
        return cut_lineage(links.coalesce(1).mapInArrow(_joined, "first long, component_id long"))
    linked = links.select(F.explode(F.array("src", "dst")).alias("task_id")).distinct().withColumn("dag_id", F.lit(0))
    return cut_lineage(components(links, linked).select(F.col("task_id").alias("first"), "component_id"))


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT, leaf: int = LEAF) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` percent.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead
    to.  Keys must be unique whole numbers.  Documents without words, null texts included, are
    linked with nothing, and those with fewer than five words are one shingle.  A similarity of
    exactly ``percent`` is a link.  Exact copies are merged first, so a text counts once however
    often it occurs.  Other columns of ``docs`` are ignored, and an empty table gives an empty
    result.  Up to ``leaf`` documents are compared in one task.
    """
    sketches = cut_lineage(sketch_documents(docs, key, text))
    same = ["n_shingles", "sum", "mix"]
    classes = cut_lineage(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("key").alias("first")))
    single = sketches.join(classes.select(F.col("first").alias("key")), "key", "left_semi").select("key", "sketch", "marks").dropDuplicates(["key"])
    single = cut_lineage(single)
    roots = F.transform("sketch", lambda value, tree: F.struct(F.xxhash64(tree, value).alias("node"), tree.alias("tree")))
    rooted = _sized(single.select("key", F.explode(roots).alias("root")).select("key", "root.*"))
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    quick = _quick_nodes(rooted, single, leaf).join(single.select("key", "marks"), "key")
    links = confirm_links(likely_pairs(quick, percent), texts, percent)
    groups = link_groups(links)
    nodes = _small_nodes(rooted, single, groups, leaf, percent).join(single.select("key", "marks"), "key")
    more = links_between_groups(unsure_members(nodes, percent), texts, percent)
    if not more.isEmpty():
        groups = link_groups(links.unionByName(more))
    named = classes.join(groups, "first", "left").select(*same, F.coalesce("component_id", "first").alias("component_id"))
    return sketches.join(named, same, "left").select("key", "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of documents at least 85% alike that every document is in, and whether it is the one to keep."""
    groups = find_near_duplicates(read_documents(spark, source_dir), percent=85).withColumnRenamed("key", "doc_id")
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
