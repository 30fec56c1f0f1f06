"""Find personal data: by patterns, and by a character-level tagger for other ways to write it.

The tagger is a bidirectional LSTM with CRF transitions, trained in numpy.  Its labelled spans
are what the patterns find in the documents, part of them rewritten in ways the patterns do not
know.  Every kind has a digit or an ``@``, so only stretches around those are tagged: cut into
overlapping windows, scored, averaged where they overlap and decoded as one sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinpoint.llm.text import read_documents

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A later digit of the same number cannot start a match where its first digit does not.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
GROUP = re.compile(r"[0-9]+")
#: Between the groups of digits of one card.
JOINT = re.compile(r"[\x20.-]{0,3}")

WINDOW, STRIDE, MARGIN = 64, 32, 16
LETTERS, HIDDEN = 40, 16
Span = tuple[int, int, int]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(int(d) for d in number[-1::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, number of the kind, and end of everything the patterns find, in code points."""
    spans, done = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, 0, m.end()))
            done = m.end()
    spans += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))]
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(spans)


def letter_classes(text: str) -> np.ndarray:
    """Characters as the tagger sees them: digits, letters and others alike, marks each on their own."""
    marks = {c: i + 4 for i, c in enumerate("@.-+()/:,;_%#'\" \n")}
    return np.array([marks.get(c) or (1 if "0" <= c <= "9" else 2 if c.isupper() else 3 if c.isalpha() else 0) for c in text], np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    """A bidirectional LSTM over character classes with a linear-chain CRF over tags (0: none)."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        tags = len(KINDS) + 1
        self.weights = {"out": rng.normal(0, 0.1, (2 * HIDDEN, tags)), "bias": np.zeros(tags), "moves": 2.0 * np.eye(tags)}
        for way in "fb":
            self.weights[f"in_{way}"] = rng.normal(0, 0.3, (LETTERS, 4 * HIDDEN))
            self.weights[f"back_{way}"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))

    def _run(self, letters: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        n, length = letters.shape
        h = c = np.zeros((n, HIDDEN))
        states, trace = np.zeros((length, n, HIDDEN)), []
        for t in range(length):
            gates = self.weights[f"in_{way}"][letters[:, t]] + h @ self.weights[f"back_{way}"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            before, held = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            states[t] = h
            trace.append((i, f, o, g, c, before, held))
        return states, trace

    def scores(self, letters: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Tag scores by place, window and tag."""
        ahead, first = self._run(letters, "f")
        behind, second = self._run(letters[:, ::-1], "b")
        both = np.concatenate([ahead, behind[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], (both, first, second)

    def _unroll(self, letters: np.ndarray, way: str, trace: list, slope: np.ndarray, slopes: dict) -> None:
        inward, back = slopes[f"in_{way}"], slopes[f"back_{way}"]
        dh = dc = np.zeros_like(slope[0])
        for t in range(len(trace) - 1, -1, -1):
            i, f, o, g, c, before, held = trace[t]
            dh = dh + slope[t]
            bent = np.tanh(c)
            dc = dc + dh * o * (1 - bent**2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            np.add.at(inward, letters[:, t], gates)
            back += held.T @ gates
            dh, dc = gates @ self.weights[f"back_{way}"].T, dc * f

    def slopes(self, letters: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean negative log-likelihood of the tag sequences."""
        scores, (both, first, second) = self.scores(letters)
        moves, (length, n, size) = self.weights["moves"], scores.shape

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = total(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = total(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = total(ahead[-1], 1)
        slope = np.exp(ahead + behind - whole[:, None])
        np.subtract.at(slope, (np.arange(length)[:, None], np.arange(n), tags.T), 1)
        slope /= n
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        found = {k: np.zeros_like(v) for k, v in self.weights.items()}
        found["moves"], found["bias"] = pairs / n, slope.sum(axis=(0, 1))
        found["out"] = both.reshape(-1, 2 * HIDDEN).T @ slope.reshape(-1, size)
        inner = slope @ self.weights["out"].T
        self._unroll(letters, "f", first, inner[:, :, :HIDDEN], found)
        self._unroll(letters[:, ::-1], "b", second, inner[::-1, :, HIDDEN:], found)
        return found

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence for one sequence of scores."""
        best, came = scores[0], []
        for row in scores[1:]:
            reached = best[:, None] + self.weights["moves"]
            came.append(reached.argmax(axis=0))
            best = reached.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(came):
            tags.append(int(step[tags[-1]]))
        return np.array(tags[::-1])


def train(windows: np.ndarray, tags: np.ndarray, steps: int = 400, rate: float = 0.01, seed: int = 1) -> Tagger:
    """Train on windows of character classes and their tags.  Without windows nothing is ever tagged."""
    tagger, rng = Tagger(seed), np.random.default_rng(seed)
    if not len(windows):
        tagger.weights["bias"][0] = 100.0
        return tagger
    means = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in tagger.weights.items()}
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(windows), 64)
        for name, slope in tagger.slopes(windows[batch], tags[batch]).items():
            mean, square = means[name]
            mean += 0.1 * (np.clip(slope, -1, 1) - mean)
            square += 0.001 * (slope**2 - square)
            tagger.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return tagger


def rewritten(value: str, kind: int, rng: np.random.Generator) -> str:
    """The same datum in a form that the patterns do not know."""
    if kind == 0:
        return value.replace("@", " @ ")
    if kind == 2:
        number = digits(value)
        grouped = "".join(d + (" " if i % 4 == 3 else "") for i, d in enumerate(number)).strip()
        return (f"{number} {number[::-1]}", f"{grouped} {grouped[::-1]}", grouped.replace(" ", "."))[rng.integers(3)]
    if kind == 3:
        national = re.sub(r"^\+(1|[0-9]{2})[\x20.-]*", "", value)
        number = digits(national).lstrip("0")
        return (value.replace("+", "00", 1), national, f"0{number[:3]} {number[3:]}")[rng.integers(3)]
    return value


def examples(text: str, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A window around each span of a text, every other one rewritten, with the tag of each character."""
    for start, kind, end in pattern_spans(text):
        value = text[start:end]
        value = rewritten(value, kind, rng) if rng.random() < 0.5 else value
        lead = int(rng.integers(4, 24))
        before, after = text[max(0, start - lead) : start], text[end : end + WINDOW]
        if any(SIGN.search(x) for x in (before, after[: WINDOW - len(before) - len(value)])):
            continue  # a neighbouring span would be without its tag
        tags = [0] * len(before) + [kind + 1] * len(value) + [0] * WINDOW
        yield letter_classes((before + value + after).ljust(WINDOW)[:WINDOW]), np.array(tags[:WINDOW])


def training_texts(docs: DataFrame, documents: int, text: str = "text", places: int = 8) -> list[str]:
    """The surroundings of personal data in about ``documents`` different texts, the same ones on every run.

    Texts are chosen by their hash.  A first pass counts those with personal data, so that the
    second sends on only hashes below a limit, whatever the number of partitions and copies.
    """
    signed = docs.where(F.col(text).rlike("@[A-Za-z0-9-]+[.]|[+][0-9]|[0-9][0-9 .-]{10}"))
    hashed = signed.select(F.xxhash64(text).alias("h"), text)
    known = hashed.agg(F.approx_count_distinct("h", 0.02)).first()[0]
    # Hashes spread evenly over 64 bits; a tenth more than wanted makes up for errors of the count.
    limit = min(int(2**64 * 1.1 * documents / max(known, 1)) - 2**63, 2**63 - 1)
    # Only the surroundings are gathered, so a long text takes no more room than a short one.
    near = F.concat_ws("\n", F.slice(F.regexp_extract_all(text, F.lit("(?s).{0,64}[0-9@+][0-9@+ .()-].{0,96}"), 0), 1, places))
    chosen = hashed.where(F.col("h") <= limit).select("h", near.alias("t")).groupBy("h").agg(F.min("t").alias("t"))
    return [r.t for r in sorted(chosen.collect())[:documents]]


def fit_tagger(docs: DataFrame, documents: int = 2_000, text: str = "text", places: int = 8) -> Tagger:
    """Train a tagger on at most ``documents`` different texts that have personal data.

    Of each, the first ``places`` stretches around a digit, plus sign or ``@`` are used; the
    tagger then reads whole texts.
    """
    rng = np.random.default_rng(1)
    found = [e for t in training_texts(docs, documents, text, places) for e in examples(t, rng)]
    return train(np.array([f[0] for f in found]), np.array([f[1] for f in found]))


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within ``MARGIN`` characters of a digit or ``@``."""
    found: list[tuple[int, int]] = []
    for m in SIGN.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def tagged_spans(text: str, tagger: Tagger) -> list[Span]:
    """What the tagger finds, where the digits or the ``@`` bear it out."""
    spans = []
    for start, end in stretches(text):
        body = text[start:end]
        at = list(range(0, max(len(body) - WINDOW, 0) + STRIDE, STRIDE))
        totals, times = np.zeros((at[-1] + WINDOW, len(KINDS) + 1)), np.zeros((at[-1] + WINDOW, 1))
        letters = letter_classes(body.ljust(len(totals)))
        for group in range(0, len(at), 256):
            part = at[group : group + 256]
            scores, _ = tagger.scores(np.stack([letters[a : a + WINDOW] for a in part]))
            for k, a in enumerate(part):
                totals[a : a + WINDOW] += scores[:, k]
                times[a : a + WINDOW] += 1
        tags = tagger.decode((totals / times)[: len(body)])
        edges = [0, *(np.flatnonzero(tags[1:] != tags[:-1]) + 1), len(tags)]
        for a, b in zip(edges, edges[1:]):
            value = body[a:b].strip(" \n")
            kind = int(tags[a]) - 1
            first = start + a + body[a:b].index(value)
            if kind == 2:
                # The tagger marks where cards are; adjacent ones are told apart by their check digits.
                spans += [(x, 2, y) for x, y in cards_within(text, first, first + len(value))]
            elif kind >= 0 and borne_out(value, kind) and not _cut_off(text, first, first + len(value)):
                spans.append((first, kind, first + len(value)))
    return spans


def _cut_off(text: str, start: int, end: int) -> bool:
    """Whether a span begins or ends inside a longer word or number."""
    return text[max(0, start - 1) : start + 1].isalnum() and start > 0 or text[end - 1 : end + 1].isalnum() and end < len(text)


def cards_within(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The card numbers made of whole groups of digits that lie at least partly between ``start`` and ``end``."""
    while start > 0 and text[start - 1] in "0123456789":
        start -= 1
    while end < len(text) and text[end] in "0123456789":
        end += 1
    groups = [m.span() for m in GROUP.finditer(text, start, end)]
    found, i = [], 0
    while i < len(groups):
        number, last = "", None
        for j in range(i, len(groups)):
            if j > i and not JOINT.fullmatch(text, groups[j - 1][1], groups[j][0]):
                break
            number += text[slice(*groups[j])]
            if len(number) > 19:
                break
            # Sixteen digits are the usual length, so nothing longer is preferred to them.
            if len(number) >= 12 and passes_luhn(number) and (last is None or len(number) <= 16):
                last = j
        if last is not None and not _cut_off(text, groups[i][0], groups[last][1]):
            found.append((groups[i][0], groups[last][1]))
            i = last
        i += 1
    return found


def borne_out(value: str, kind: int) -> bool:
    """Whether a tagged value has what its kind needs."""
    if kind == 0:
        return re.fullmatch(r"[^\s@]+ ?@ ?[^\s@.]+(\.[^\s@.]+)+", value) is not None
    if kind == 1:
        parts = value.split(".")
        return len(parts) == 4 and all(re.fullmatch("[0-9]{1,3}", p) and int(p) <= 255 for p in parts)
    return re.fullmatch(r"[+(0-9][0-9 ().-]+[0-9]", value) is not None and 9 <= len(digits(value)) <= (17 if value.startswith("00") else 15)


def find_personal_data(text: str, tagger: Tagger) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the tagger's further ones."""
    if not SIGN.search(text):
        return [], []
    base = pattern_spans(text)
    more = [s for s in tagged_spans(text, tagger) if not any(a < s[2] and s[0] < b for a, _, b in base)]
    return base, sorted(base + more)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_personal_data(docs: DataFrame, tagger: Tagger, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """``row`` (the columns ``carry`` of ``docs``, all if None) with its personal data.

    ``n_*`` count the patterns' finds by kind, ``base`` lists them, and ``spans`` lists all.
    Null and empty texts have none.
    """
    named = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), F.col(text).alias("text"))
    counts = [T.StructField(f"n_{k}", T.LongType()) for k in KINDS]
    schema = T.StructType([named.schema["row"], *counts, T.StructField("base", T.StringType()), T.StructField("spans", T.StringType())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_personal_data(value.as_py() or "", tagger) for value in batch.column(1)]
            numbers = [pa.array([sum(s[1] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
            lists = [pa.array([written(f[k]) for f in found], pa.string()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, *lists], schema.names)

    return named.mapInArrow(scanned, schema)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data every document has, and where."""
    docs = read_documents(spark, source_dir)
    found = scan_personal_data(docs, fit_tagger(docs), ["doc_id"])
    digest = F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256")
    return found.select("row.doc_id", *[f"n_{k}" for k in KINDS], digest, "spans")
