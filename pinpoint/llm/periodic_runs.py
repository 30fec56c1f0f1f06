"""Find stretches of words that repeat with a period, and cut each down to its first period.

A run is a stretch of words in which every word equals the one ``period`` words later, at
least four periods and six words long, and which no neighbouring word continues.

Periods are searched by scale.  At the scale of the periods over ``s`` and up to ``2 * s``, all
grams of ``2 * s`` words are hashed and the least hash of every window of ``s + 1`` grams is
marked.  Inside a run windows one period apart hold the same grams, so their least ones are
equal too and lie one period apart; and a gram of that length can't recur any sooner.  So each
pair of neighbouring equal marks at such a distance is a seed, and every run has one.  Seeds are
extended both ways by comparing grams of falling lengths.  Periods up to ``SHORT`` words are too
short for windows and are found by comparing every word with the one so many words later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpoint.llm.word_hashes import mixed

#: Periods up to this many words, a power of two, are found by direct comparison.
SHORT = 8
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Texts are worked on together up to about this many bytes; a longer text is taken alone.
SLICE_BYTES = 1 << 20

RESULT = "key long, runs array<struct<start:long, length:long, period:long>>, collapsed string"


def _over_windows(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` over every window of ``width`` neighbours, from running picks within blocks of that width."""
    padded = np.full(-(-len(values) // width) * width, fill, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(behind[:n], ahead[width - 1 : width - 1 + n])


def _seeds(grams: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring equal marks that are over ``scale`` and up to ``2 * scale`` apart."""
    width, most = scale + 1, np.iinfo(np.uint64).max
    if len(grams) < 2 * width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    least = _over_windows(grams, width, np.minimum, most)
    edge = np.zeros(width - 1, np.uint64)
    marked = np.flatnonzero(_over_windows(np.concatenate([edge, least, edge]), width, np.maximum, 0) == grams)
    marked = marked[np.argsort(grams[marked], kind="stable")]
    apart = np.where(grams[marked[1:]] == grams[marked[:-1]], np.diff(marked), 0)
    near = (apart > scale) & (apart <= 2 * scale)
    return marked[:-1][near], apart[near]


def _extended(levels: list[np.ndarray], at: np.ndarray, periods: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``at`` on (``way`` 1), or before it (-1), equal those one period later."""
    done = np.zeros(len(at), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        grams, size = levels[level], 1 << level
        # The longest texts have further levels, so a level may fit several times.
        while True:
            first = at + done if way > 0 else at - done - size
            inside = (first >= 0) & (first + periods < len(grams))
            equal = np.zeros(len(at), bool)
            equal[inside] = grams[first[inside]] == grams[(first + periods)[inside]]
            if not equal.any():
                break
            done += size * equal
    return done


def word_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start, then period.

    ``words`` are the numbers of the words of several texts, one after another, each text
    followed by a number that occurs once.  ``sizes`` are the lengths of the texts with that
    number, which must not rise.
    """
    found = []
    for period in range(1, SHORT + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        found.append(np.stack([edges[::2], edges[1::2] - edges[::2] + period, np.full(len(edges) // 2, period)]))
    ends, scale = np.cumsum(sizes), SHORT
    levels = [mixed(words.astype(np.uint64) + np.uint64(1))]
    seeds = []
    while len(sizes) and sizes[0] > LEAST_PERIODS * (scale + 1):
        # Only texts long enough for these periods, which come first, are looked at.
        last = ends[np.searchsorted(-sizes, -LEAST_PERIODS * (scale + 1), "left") - 1]
        while len(levels) <= np.log2(2 * scale):
            half = 1 << (len(levels) - 1)
            whole = levels[-1][:last]
            levels.append(mixed(whole[:-half] * np.uint64(3) + whole[half:]))
        seeds.append(_seeds(levels[-1], scale))
        scale *= 2
    if seeds:
        at, periods = (np.concatenate(x) for x in zip(*seeds))
        before, after = _extended(levels, at, periods, -1), _extended(levels, at, periods, 1)
        found.append(np.stack([at - before, before + after + periods, periods]))
    starts, lengths, periods = np.concatenate(found, axis=1)
    long = lengths >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    runs = np.stack([starts, lengths, periods], axis=1)[long]
    # A stretch found at several periods is a run of the smallest, which the others are multiples of.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, and its words joined by spaces without those that repeat an earlier period."""
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    order = np.argsort(-counts, kind="stable")
    sizes = counts[order] + 1
    ends = np.cumsum(sizes)
    flat = np.empty(ends[-1] if len(ends) else 0, object)
    flat[:] = [w for i in order for w in (*words[i], None)]
    numbers = pd.factorize(flat)[0]
    numbers[ends - 1] = -2 - np.arange(len(ends))
    runs = word_runs(numbers, sizes)
    cuts = np.searchsorted(runs[:, 0], np.concatenate([[0], ends]))
    place = np.argsort(order)
    for text, i in enumerate(place):
        own = runs[cuts[i] : cuts[i + 1]] - [ends[i] - sizes[i], 0, 0]
        kept = words[text]
        if len(own):
            edges = np.zeros(len(kept) + 1, np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            kept = [kept[j] for j in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield own, b" ".join(kept)


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


def find_periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of every text: ``key``, ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period) in words, by start, then period.  ``collapsed`` is the
    text's words joined by single spaces, without the words that come after the first period of
    a run.  Each row is judged on its own, so repeated rows give repeated results.  Null and
    empty texts, and those of white space alone, have no runs and collapse to the empty text.
    Other columns of ``docs`` are ignored.  A text of n words takes about 8 * n * log2(n) bytes
    of a task's memory.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in _slices([t.encode() for t in batch.column(1).to_pylist()]):
                runs, kept = zip(*text_runs(part)) if part else ((), ())
                flat = np.concatenate([np.empty((0, 3), np.int64), *runs])
                items = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs], dtype=np.int64)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), items)
                bodies = pa.array([k.decode() for k in kept], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), lists, bodies], ["key", "runs", "collapsed"])
                at += len(part)

    named = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return named.mapInArrow(found, RESULT)
