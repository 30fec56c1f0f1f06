"""Find credentials in text: by their form, and by how random they look.

Three patterns find assignments, access keys and long hexadecimal strings.  A battery of
tests finds what has no known form.  For every long token the encoding is inferred from the
characters it uses.  It is a candidate if it could be random draws from that alphabet: its
counts are uniform (chi-squared), its halves of the alphabet alternate as chance has it
(runs), and neighbours do not predict each other (serial correlation).  Long words pass such
tests too, if they are short enough, so each candidate also gets the chance that ordinary
text looks like it: has counts that even, or has its pairs of neighbouring letters, whose
frequencies are counted over all documents.  A false-discovery bound, again over all documents,
decides for each range of lengths which chances are small enough.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinpoint.llm.text import read_documents

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: A token can also be a path or name with a key in it.  Then the runs without some of the marks are tested too.
PARTS = [re.compile(rf"[A-Za-z0-9{marks}]{{20,}}={{0,2}}") for marks in ("+/", "_-", "")]
KINDS = ("assign", "access", "hex", "random")

#: The share of ordinary tokens accepted among those reported, and the smallest chance a random token is held to.
FALSE_DISCOVERIES = 0.01
NOT_RANDOM = 0.001
#: Lower ends of the ranges of lengths that are controlled apart.
LENGTHS = (20, 24, 32, 40, 64, 128)
#: Over the letters of text: the chance that two are equal, and the variance term of their counts.
EQUAL_LETTERS, LETTER_SPREAD = 0.065, 0.0011

ALPHABETS = {
    "hexadecimal": "0123456789abcdef",
    "base 32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower case": "abcdefghijklmnopqrstuvwxyz",
    "lower case and digits": "abcdefghijklmnopqrstuvwxyz0123456789",
    "letters and digits": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base 64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base 64 for URLs": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: The share of text's letters and digits that an alphabet has, where it lacks most of them.
SHARES = {"hexadecimal": 0.25}
#: Pairs of these are counted; what joins words says nothing.
PAIRED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
_places = np.full(256, len(PAIRED))
_places[list(PAIRED.encode())] = np.arange(len(PAIRED))
_alphabets = [(frozenset(a), {c: i for i, c in enumerate(a)}, SHARES.get(name, 1.0)) for name, a in ALPHABETS.items()]

Span = tuple[int, int, int]


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _paired(text: str) -> np.ndarray:
    """The places in ``PAIRED`` of all neighbours that are both in it, as two rows."""
    places = _places[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    pairs = np.stack([places[:-1], places[1:]])
    return pairs[:, (pairs < len(PAIRED)).all(axis=0)]


def pair_chance(token: str, letters: frozenset[str], pairs: np.ndarray) -> float:
    """A bound on the chance that ordinary text is so much likelier as random ``letters``.

    Text whose pairs have the logarithmic chances ``pairs`` is ``x`` times likelier as random
    draws with a chance of at most ``1 / x``, for each of the alphabets.
    """
    first, second = _paired(token)
    drawn = len(first) * math.log(len(letters.intersection(PAIRED)))
    return len(ALPHABETS) * math.exp(min(float(pairs[first, second].sum()) + drawn, 0.0))


def text_chance(token: str, pairs: np.ndarray | None = None) -> float | None:
    """The chance that ordinary text looks as random as ``token``; None if the token is not random.

    ``pairs`` are the letter pairs of ordinary text (see ``letter_pairs``); without them only
    the counts of single letters are judged.  Tokens that mix alphabets which no encoding has
    together are not random either.
    """
    body = token.rstrip("=")
    used = set(body)
    letters, places, share = next((a for a in _alphabets if used <= a[0]), (frozenset(), None, 1.0))
    if places is None or len(body) < 16:
        return None
    n, size = len(body), len(places)
    values = np.array([places[c] for c in body])
    counts = np.bincount(values, minlength=size)
    even = size / n * float((counts**2).sum()) - n
    # The cube root of a chi-squared value is nearly normal.
    spread = 2 / (9 * (size - 1))
    uniform = math.erfc(((even / (size - 1)) ** (1 / 3) - (1 - spread)) / math.sqrt(spread) / math.sqrt(2)) / 2
    high = values >= size // 2
    ups, downs = int(high.sum()), int((~high).sum())
    if not ups or not downs:
        return None
    expected = 1 + 2 * ups * downs / n
    runs = 1 + int((high[1:] != high[:-1]).sum())
    alternates = _two_sided((runs - expected) / math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9)))
    centred = values - values.mean()
    serial = _two_sided(float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * math.sqrt(n))
    if min(uniform, alternates, serial) < NOT_RANDOM:
        return None
    text_mean = size - 1 + (n - 1) * (size * EQUAL_LETTERS - 1)
    text_spread = size / n * math.sqrt(4 * n**3 * LETTER_SPREAD + 2 * n**2 * EQUAL_LETTERS)
    chance = math.erfc((text_mean - even) / text_spread / math.sqrt(2)) / 2 * share**n
    return chance if pairs is None else min(1.0, 2 * min(chance, pair_chance(body, letters, pairs)))


def _range_of(length: int) -> int:
    return sum(length >= low for low in LENGTHS) - 1


def tested_tokens(text: str, pairs: np.ndarray | None = None) -> Iterator[tuple[int, int, float | None]]:
    """Start, end and chance of all long tokens and of their parts.

    Of parts that overlap, only the least like text keeps its chance.
    """
    for m in TOKEN.finditer(text):
        spans = {m.span()}
        if not m[0].rstrip("=").isalnum():
            spans |= {(m.start() + part.start(), m.start() + part.end()) for runs in PARTS for part in runs.finditer(m[0])}
        chances = {span: text_chance(text[slice(*span)], pairs) for span in spans}
        kept: list[tuple[int, int]] = []
        for a, b in sorted(spans, key=lambda x: (2.0 if chances[x] is None else chances[x], x[0] - x[1], x)):
            free = not any(a < end and start < b for start, end in kept)
            if free and chances[a, b] is not None:
                kept.append((a, b))
            yield a, b, chances[a, b] if free else None


def random_tokens(text: str, pairs: np.ndarray | None = None) -> list[tuple[int, int, int, int]]:
    """Start, end, range of lengths and chance (tenths of its negative decimal logarithm) of the random tokens."""
    found = [(a, b, chance) for a, b, chance in tested_tokens(text, pairs) if chance is not None]
    return [(a, b, _range_of(b - a), min(int(-10 * math.log10(max(chance, 1e-30))), 300)) for a, b, chance in found]


def letter_pairs(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The logarithm of the chance of each letter after each other one, in all that does not look random."""
    size = len(PAIRED)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in batches:
            for value in batch.column(0):
                body = value.as_py() or ""
                first, second = _paired(redact(body, [(a, 3, b) for a, b, *_ in random_tokens(body)], " "))
                counts += np.bincount(first * size + second, minlength=size * size)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["pair", "n"])

    table = np.full(size * size, 0.5)
    for r in docs.select(text).mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[r.pair] += r.n
    table = table.reshape(size, size)
    return np.log(table / table.sum(axis=1, keepdims=True))


def discovery_limits(docs: DataFrame, text: str = "text", pairs: np.ndarray | None = None) -> list[int]:
    """For each range of lengths, the least ``chance`` to report, from the long tokens of all documents.

    This is the Benjamini-Hochberg bound on counts in steps of a tenth, of which there are
    at most 301 in each range, however many documents there are.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(LENGTHS), 301), np.int64)
        for batch in batches:
            for body in batch.column(0):
                for start, end, chance in tested_tokens(body.as_py() or "", pairs):
                    step = 0 if chance is None else min(int(-10 * math.log10(max(chance, 1e-30))), 300)
                    counts[_range_of(end - start), step] += 1
        at = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at[:, 0]), pa.array(at[:, 1]), pa.array(counts[counts > 0])], ["length", "step", "n"])

    steps = docs.select(text).mapInArrow(counted, "length long, step long, n long").groupBy("length", "step").agg(F.sum("n").alias("n"))
    table = np.zeros((len(LENGTHS), 301))
    for r in steps.collect():
        table[r.length, r.step] = r.n
    limits = []
    for row in table:
        at_least = row[::-1].cumsum()[::-1]
        fine = (10 ** (-np.arange(301) / 10) * row.sum() <= FALSE_DISCOVERIES * at_least) & (at_least > 0)
        limits.append(int(fine.argmax()) if fine.any() else 301)
    return limits


def find_secrets(text: str, limits: list[int], pairs: np.ndarray | None = None) -> list[Span]:
    """The secrets of a text as start, number of the kind, and end, in code points; the patterns' spans stay whole."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = list(spans)
    for start, end, length, step in random_tokens(text, pairs):
        if step >= limits[length] and not any(a < end and start < b for a, _, b in known):
            spans.append((start, 3, end))
    return sorted(spans)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with every run of overlapping spans replaced by ``mark``."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_secrets(docs: DataFrame, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """``row`` (the columns ``carry`` of ``docs``, all if None), its secrets and the redacted text.

    ``spans`` lists all secrets, ``base`` those that the patterns found, and ``redacted`` is
    null where nothing was found.  Null and empty texts have no secrets.
    """
    pairs = letter_pairs(docs, text)
    limits = discovery_limits(docs, text, pairs)
    named = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), F.col(text).alias("text"))
    fields = [("n_assign", T.LongType()), ("n_access", T.LongType()), ("n_hex", T.LongType())]
    fields += [("base", T.StringType()), ("spans", T.StringType()), ("redacted", T.StringType())]
    schema = T.StructType([named.schema["row"], *[T.StructField(n, t) for n, t in fields]])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for value in batch.column(1):
                body = value.as_py() or ""
                spans = find_secrets(body, limits, pairs)
                base = [s for s in spans if s[1] < 3]
                counts = [sum(s[1] == k for s in base) for k in range(3)]
                out.append((*counts, written(base), written(spans), redact(body, spans) if spans else None))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), [pa.int64()] * 3 + [pa.string()] * 3)]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", *[n for n, _ in fields]])

    return named.mapInArrow(scanned, schema)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows stay."""
    scanned = scan_secrets(docs, text=text)
    clean = F.coalesce("redacted", F.col("row")[text])
    return scanned.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many secrets every document has, and where."""
    found = scan_secrets(read_documents(spark, source_dir), ["doc_id"])
    return found.select(
        "row.doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans"
    )
