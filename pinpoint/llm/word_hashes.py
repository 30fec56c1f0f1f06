"""Hash the words of many texts at once, straight from an Arrow string column.

Texts are read as bytes in slices of about a megabyte, so the working arrays stay small
whatever the batch; a longer text makes a slice of its own.  Words are runs of bytes other
than ASCII white space, with A-Z taken as a-z.  A word's hash depends on its bytes alone, so
it is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)

_letters = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_letters[65:91] = _letters[97:123]
_white = np.zeros(256, bool)
_white[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}
#: ASCII white space and punctuation, for callers that want bare words.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE`` to the powers 0 to n, and their inverses modulo 2 ** 64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts' bytes in slices: the first row, the bytes, and where each of its texts begins, with the end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = _white, first_bytes: int = 1 << 62
) -> tuple[np.ndarray, np.ndarray]:
    """For every word of a slice, the number of its text in the slice and its 64-bit hash.

    ``breaks`` marks the bytes that part words; only a word's ``first_bytes`` are hashed.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inside = ~breaks[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_letters[data] * up[: len(data)], out=sums[1:])
    hashed = mixed((sums[np.minimum(stops + 1, starts + first_bytes)] - sums[starts]) * down[starts])
    return np.searchsorted(bounds, starts, "right") - 1, hashed


def shingle_hashes(rows: np.ndarray, words: np.ndarray, n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``width`` words in each of ``n`` texts, ordered by text.

    A text with fewer words has one hash, of all of them; one without words has none.
    """
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.bincount(rows, minlength=n)
    runs = max(len(words) - width + 1, 0)
    sums = np.zeros(runs, np.uint64)
    for k in range(width):
        sums += words[k : k + runs] * factors[k]
    whole = rows[:runs] == rows[width - 1 :] if runs else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < width))
    first = np.concatenate([[0], np.cumsum(counts)])[short]
    brief = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        more = counts[short] > k
        brief[more] += words[first[more] + k] * factors[k]
    brief += counts[short].astype(np.uint64)
    at = np.concatenate([rows[:runs][whole], short])
    order = np.argsort(at, kind="stable")
    return at[order], mixed(np.concatenate([sums[whole], brief]))[order]
