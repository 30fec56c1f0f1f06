"""Remove passages of at least 50 bytes that an earlier document has too.

Every 50-byte string is a suffix of some text, cut at 50 bytes, and equal strings are neighbours
in suffix order.  The sort is shared out by seeds: a string's seed is the least hash among its
24-byte pieces, so equal strings have the same seed.  Neighbouring strings with one seed make a
run, and a run is named by a hash of all its bytes.  A run that an earlier document has as well
is a repeat from end to end.  Only where a seed has runs that differ do their bytes have to be
sorted, once for each name.  Each task sorts what it gets by bucket-pointer refinement: suffixes
start in buckets by their first 8 bytes, and buckets are split by the buckets of the suffixes 8,
then 16, then 18 bytes further on, whose latest refinement is used each time.  What shares a
bucket at a depth of 50 bytes is equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.llm.text import read_documents
from pinpoint.llm.word_hashes import mixed, text_slices
from pinpoint.session import cut_lineage, scratch_path

LENGTH = 50
PIECE = 24
#: Seeds are compared in parts, each of which holds those of about this many bytes of text.
PART_BYTES = 1 << 24
#: What the parts find is packed for groups of documents: this many at least, and more where a group would hold over four parts' worth of text.
GROUPS = 256
_LOW = np.uint64(2**32 - 1)
_bytes = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _joined(first: np.ndarray, second: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of strings from those of their beginnings and of what starts ``gap`` bytes later."""
    n = max(len(second) - gap, 0)
    return mixed(first[:n] * np.uint64(3) + second[gap : gap + n])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def seed_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of up to 50 neighbouring strings with one seed: text number, start in its text, strings, seed, name."""
    if len(data) < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    one = _bytes[data]
    two = _joined(one, one, 1)
    four = _joined(two, two, 2)
    eight = _joined(four, four, 4)
    sixteen = _joined(eight, eight, 8)
    seeds = _least(_joined(sixteen, eight, 16), LENGTH - PIECE + 1)
    strings = _joined(_joined(_joined(sixteen, sixteen, 16), sixteen, 32), two, 48)
    last = np.repeat(bounds[1:], np.diff(bounds))[: len(seeds)]
    whole = np.arange(LENGTH, len(seeds) + LENGTH) <= last
    new = np.ones(len(seeds), bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (last[1:] != last[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(seeds))
    starts, counts = starts[whole[starts]], counts[whole[starts]]
    pieces = -(-counts // LENGTH)
    offsets = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LENGTH
    starts, counts = np.repeat(starts, pieces) + offsets, np.minimum(np.repeat(counts, pieces) - offsets, LENGTH)
    # The first and the last string of a run cover all its bytes.
    names = mixed(strings[starts] * np.uint64(3) + strings[starts + counts - 1] * np.uint64(5) + counts.astype(np.uint64))
    rows = np.searchsorted(bounds, starts, "right") - 1
    return rows, starts - bounds[rows], counts, seeds[starts], names


def _run_ids(seeds: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Half of the seed and half of the name, which tell the runs of one document apart."""
    return (seeds & ~_LOW) | (names & _LOW)


def _part_runs(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of every document, packed by the part of their seeds; of exact copies in a batch, the first's."""
    for batch in batches:
        keys, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        digests = [hashlib.blake2b(t.as_buffer() or b"", digest_size=16).digest() for t in texts]
        firsts: dict[bytes, int] = {}
        for row in np.argsort(keys):
            firsts.setdefault(digests[row], int(row))
        chosen = np.sort(np.fromiter(firsts.values(), np.int64))
        keys = keys[chosen].astype(np.int64)
        for first, data, bounds in text_slices(texts.take(pa.array(chosen))):
            rows, _, _, seeds, names = seed_runs(data, bounds)
            part = (seeds % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            rows, part = rows[order], part[order]
            ids = _run_ids(seeds, names)[order]
            rest = (names[order] >> np.uint64(48)).astype(np.uint16)
            found, at = np.unique(part, return_index=True)
            spans = list(zip(at, [*at[1:], len(part)]))
            own = [np.unique(rows[a:b], return_counts=True) for a, b in spans]
            columns = [
                pa.array(found, pa.int64()),
                pa.array([keys[first + texts].tobytes() for texts, _ in own], pa.binary()),
                pa.array([counts.astype(np.int32).tobytes() for _, counts in own], pa.binary()),
                pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([rest[a:b].tobytes() for a, b in spans], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts", "ids", "rest"])


def _compared_runs(groups: int, part: pa.Table) -> pa.Table:
    """By group of documents, runs that an earlier document has too, and those to sort, as their seed has others."""
    packs = [part.column(c).to_pylist() for c in ("keys", "counts", "ids", "rest")]
    keys = np.concatenate([np.repeat(np.frombuffer(k, np.int64), np.frombuffer(n, np.int32)) for k, n in zip(*packs[:2])])
    ids = np.frombuffer(b"".join(packs[2]), np.uint64)
    rest = np.frombuffer(b"".join(packs[3]), np.uint16)
    order = np.lexsort((keys, rest, ids))
    keys, ids, rest = keys[order], ids[order], rest[order]
    new_name = np.insert((ids[1:] != ids[:-1]) | (rest[1:] != rest[:-1]), 0, True)
    firsts = keys[np.flatnonzero(new_name)][np.cumsum(new_name) - 1]
    seeds = ids >> np.uint64(32)
    at = np.flatnonzero(np.insert(seeds[1:] != seeds[:-1], 0, True))
    several = np.minimum.reduceat(firsts, at) != np.maximum.reduceat(firsts, at)
    repeated = keys != firsts
    unsure = ~repeated & np.repeat(several, np.diff(at, append=len(seeds)))
    kept = np.flatnonzero(repeated | unsure)
    group = (mixed(keys[kept].astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    found, at = np.unique(group[order], return_index=True)
    spans = list(zip(at, [*at[1:], len(kept)]))
    packed = {name: values[kept[order]] for name, values in (("keys", keys), ("ids", ids), ("open", unsure))}
    return pa.table({"group": pa.array(found, pa.int64())} | {n: pa.array([v[a:b].tobytes() for a, b in spans], pa.binary()) for n, v in packed.items()})


def _runs_by_document(group: pa.Table) -> pa.Table:
    """One row for each document of a group, with what all parts found in it."""
    keys, ids, unsure = (np.frombuffer(b"".join(group.column(c).to_pylist()), t) for c, t in (("keys", np.int64), ("ids", np.uint64), ("open", bool)))
    order = np.lexsort((unsure, keys))
    keys, ids, unsure = keys[order], ids[order], unsure[order]
    found, at = np.unique(keys, return_index=True)
    ends = np.append(at[1:], len(keys))
    cuts = ends - np.add.reduceat(unsure.astype(np.int64), at)
    packed = [[ids[a:b].tobytes() for a, b in zip(x, y)] for x, y in ((at, cuts), (cuts, ends))]
    return pa.table({"key": pa.array(found, pa.int64()), "repeated": pa.array(packed[0], pa.binary()), "unsure": pa.array(packed[1], pa.binary())})


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, which halves what the joins move."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = [t.as_py().encode() for t in batch.column(1)]
        packed = [codec.compress(t, asbytes=True) for t in texts]
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(packed, pa.binary())], ["key", "size", "packed"])


def _unpacked(batch: pa.RecordBatch) -> list[bytes]:
    """The texts in the columns ``size`` and ``packed``."""
    codec = pa.Codec("zstd")
    sizes, packed = batch.column("size").to_pylist(), batch.column("packed").to_pylist()
    return [codec.decompress(p, n, asbytes=True) for n, p in zip(sizes, packed)]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each document known to repeat, and the bytes of every run to sort."""

    def tagged(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return mixed(ids + mixed(rows.astype(np.uint64) + np.uint64(1)))

    def listed(packed: list[bytes]) -> np.ndarray:
        ids = [np.frombuffer(x, np.uint64) for x in packed]
        return tagged(np.concatenate(ids), np.repeat(np.arange(len(ids)), [len(x) for x in ids]))

    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            repeated, unsure = (listed(batch.column(c).to_pylist()) for c in ("repeated", "unsure"))
            for first, data, bounds in text_slices(pa.array(_unpacked(batch), pa.large_binary())):
                rows, starts, counts, seeds, names = seed_runs(data, bounds)
                tags = tagged(_run_ids(seeds, names), rows + first)
                known = np.isin(tags, repeated)
                owners, begins, ends = rows[known], starts[known], (starts + counts)[known]
                apart = (owners[1:] != owners[:-1]) | (begins[1:] != ends[:-1])
                pairs = np.stack([begins[np.insert(apart, 0, True)[: len(begins)]], ends[np.append(apart, True)[: len(ends)]]], axis=1)
                owners = owners[np.insert(apart, 0, True)[: len(owners)]]
                texts, cuts = np.unique(owners, return_index=True)
                stretches = [pairs[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, [*cuts[1:], len(owners)])]
                open_ = np.flatnonzero(np.isin(tags, unsure))
                begins = starts[open_] + bounds[rows[open_]]
                bodies = [data[a : a + n + LENGTH - 1].tobytes() for a, n in zip(begins, counts[open_])]
                none, blank = [None] * len(texts), [None] * len(open_)
                columns = [
                    pa.array(np.concatenate([keys[first + texts], keys[first + rows[open_]]]), pa.int64()),
                    pa.array(stretches + blank, pa.binary()),
                    pa.array(none + starts[open_].tolist(), pa.int64()),
                    pa.array(none + seeds[open_].view(np.int64).tolist(), pa.int64()),
                    pa.array(none + bodies, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "runs", "start", "seed", "body"])


def refined_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of each suffix of ``data`` at a depth of 50 bytes, by bucket-pointer refinement.

    Buckets are numbered in the order of their suffixes.  Only suffixes of at least 50 bytes
    have one.
    """

    def refine(buckets: np.ndarray, gap: int) -> np.ndarray:
        pointed = buckets[: len(buckets) - gap] * (buckets.max() + 1) + buckets[gap:]
        return np.unique(pointed, return_inverse=True)[1]

    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = (grams[:-width] << np.uint64(8 * width)) | grams[width:]
    buckets = np.unique(grams, return_inverse=True)[1]
    for gap in (8, 16, LENGTH - 32):
        buckets = refine(buckets, gap)
    return buckets


def _owners(bodies: list[bytes], firsts: np.ndarray) -> list[bytes]:
    """For each string of each body, the smallest key of a document that has it."""
    data = np.frombuffer(b"".join(bodies), np.uint8)
    ends = np.cumsum([len(b) for b in bodies])
    counts = np.array([len(b) - LENGTH + 1 for b in bodies])
    starts = np.repeat(ends - [len(b) for b in bodies] - np.insert(np.cumsum(counts), 0, 0)[:-1], counts) + np.arange(counts.sum())
    buckets = refined_buckets(data)[starts]
    least = np.full(buckets.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, buckets, np.repeat(firsts, counts))
    owners = least[buckets]
    cuts = np.cumsum(counts)
    return [owners[b - n : b].tobytes() for b, n in zip(cuts, counts)]


def _sorted_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of strings that an earlier document has; rows come ordered by seed, and a seed may span batches."""
    held: list[pa.RecordBatch] = []

    def solved(rows: pa.Table) -> pa.RecordBatch:
        keys, starts = rows.column("key").to_numpy(), rows.column("start").to_numpy()
        owners = _owners(rows.column("body").to_pylist(), keys)
        early = [np.frombuffer(o, np.int64) < k for k, o in zip(keys, owners)]
        runs = [a + np.flatnonzero(np.diff(e, prepend=False, append=False)) for a, e in zip(starts, early)]
        some = [i for i, r in enumerate(runs) if len(r)]
        packed = pa.array([runs[i].astype(np.int32).tobytes() for i in some], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(keys[some], pa.int64()), packed], ["key", "runs"])

    for batch in batches:
        for at in range(0, batch.num_rows, 5_000):
            part = batch.slice(at, 5_000)
            seeds = part.column("seed").to_numpy()
            cut = int(np.searchsorted(seeds, seeds[-1]))
            if cut or (held and held[-1].column("seed")[0].as_py() != seeds[0]):
                yield solved(pa.Table.from_batches([*held, part.slice(0, cut)]))
                held = []
            held.append(part.slice(cut))
    if held:
        yield solved(pa.Table.from_batches(held))


def cut_out(text: bytes, runs: np.ndarray) -> tuple[bytes, int, int]:
    """``text`` without the 50 bytes from every start in ``runs``; the bytes and the passages removed."""
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, runs[::2], 1)
    np.add.at(edges, runs[1::2] + LENGTH - 1, -1)
    gone = np.cumsum(edges)[:-1] > 0
    passages = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), passages


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, lists in zip(_unpacked(batch), batch.column("runs")):
            kept, removed, passages = cut_out(text, np.concatenate([np.frombuffer(x, np.int32) for x in lists.as_py()]))
            out.append((removed, passages, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        if out:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            columns = [pa.array(x, t) for x, t in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from each document every byte in a 50-byte string that a document with a smaller key has.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256`` and
    ``kept_text``, in which a character that lost some of its bytes is U+FFFD.  Keys must be
    unique whole numbers.  All is judged on the texts as given.  Null texts are empty, and texts
    under 50 bytes stay as they are.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    digests = cut_lineage(named.select("key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first"))
    single = digests.where(F.col("n_bytes") >= LENGTH).join(firsts, F.col("key") == F.col("first"), "left_semi").select("key")
    parts = 1 + (digests.agg(F.sum("n_bytes")).first()[0] or 0) // PART_BYTES
    groups = max(GROUPS, parts // 4)

    def compared_runs(part: pa.Table) -> pa.Table:
        return _compared_runs(groups, part)

    texts = named.where(F.octet_length("text") >= LENGTH)
    packed = texts.mapInArrow(_packed_texts, "key long, size long, packed binary")
    runs = texts.mapInArrow(partial(_part_runs, parts), "part long, keys binary, counts binary, ids binary, rest binary")
    compared = runs.groupBy("part").applyInArrow(compared_runs, "group long, keys binary, ids binary, open binary")
    by_document = compared.groupBy("group").applyInArrow(_runs_by_document, "key long, repeated binary, unsure binary")
    path = scratch_path(spark, "surroundings")
    around = packed.join(by_document.join(single, "key", "left_semi"), "key")
    around.mapInArrow(_surroundings, "key long, runs binary, start long, seed long, body binary").write.parquet(path)
    around = spark.read.parquet(path)
    unsure = around.where("body is not null").select("key", "start", "seed", "body").repartition("seed").sortWithinPartitions("seed")
    removed = around.where("runs is not null").select("key", "runs").unionByName(unsure.mapInArrow(_sorted_by_seed, "key long, runs binary"))
    runs = cut_lineage(removed.groupBy("key").agg(F.collect_list("runs").alias("runs")))
    cut = packed.join(runs, "key").select("key", "size", "packed", "runs").mapInArrow(
        _cut_texts, "key long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )
    rest = named.join(runs.select("key"), "key", "left_anti").join(digests, "key").join(firsts, "digest")
    copy = (F.col("key") != F.col("first")) & (F.col("n_bytes") >= LENGTH)
    whole = rest.select(
        "key", F.when(copy, F.col("n_bytes")).otherwise(F.lit(0)).alias("n_removed"), copy.cast("long").alias("n_spans"),
        F.when(copy, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.col("digest")).alias("kept_sha256"),
        F.when(copy, F.lit("")).otherwise(F.col("text")).alias("kept_text"),
    )
    return digests.select("key", "n_bytes").join(cut.unionByName(whole), "key")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what it keeps."""
    return remove_repeats(read_documents(spark, source_dir)).select(F.col("key").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
