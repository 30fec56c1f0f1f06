"""A convolutional text classifier for toxicity, trained and run in numpy.

A word's vector is the sum of two hashed embeddings, one of the word and one of its first
letters, which inflected forms share.  Filters over one, two and three words in a row are
max-pooled over the whole text and feed a logistic output.  Thresholds are calibrated by the
language that a text's own function words suggest, and are shifted so that one half is the
threshold in every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinpoint.llm.labels import fold, labelled_sample
from pinpoint.llm.text import read_documents
from pinpoint.llm.word_hashes import PUNCTUATION, text_slices, word_hashes

BUCKETS = 1 << 15
STEM_BYTES = 6
VECTOR = 8
FILTERS = 8
WIDTHS = (1, 2, 3)

#: Frequent function words by language; a text belongs to the one it has most of.
FUNCTION_WORDS = {
    "en": "the and of to in is that it",
    "de": "der die und das ist nicht mit den",
    "fr": "les des est une dans pour pas et",
    "es": "que los las una por con del se",
}


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the two embedding rows of every bare word of a slice."""
    rows, words = word_hashes(data, bounds, PUNCTUATION)
    _, stems = word_hashes(data, bounds, PUNCTUATION, STEM_BYTES)
    shift = np.uint64(64 - 15)
    return rows, np.stack([(words >> shift).astype(np.int32), (stems >> shift).astype(np.int32) + BUCKETS])


def _function_word_table() -> np.ndarray:
    """The language number of each word bucket; -1 for other words."""
    table = np.full(BUCKETS, -1, np.int8)
    for number, text in enumerate(FUNCTION_WORDS.values()):
        (_, data, bounds), = text_slices(pa.array([text]))
        table[_tokens(data, bounds)[1][0]] = number
    return table


@dataclass
class ToxicityModel:
    """The classifier's weights; ``tables`` and ``score`` are what scoring needs."""

    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    base: float
    shifts: np.ndarray

    def tables(self) -> list[np.ndarray]:
        """What each embedding row adds to each filter, by the word's place in the window."""
        return [self.vectors @ self.filters[w][place] for w in WIDTHS for place in range(w)]

    def pooled(self, tables: list[np.ndarray], rows: np.ndarray, tokens: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The largest value of each filter over each text (at least 0), and where its window starts."""
        best, places = np.zeros((n, FILTERS * len(WIDTHS)), np.float32), np.full((n, FILTERS * len(WIDTHS)), -1)
        at = 0
        for number, width in enumerate(WIDTHS):
            runs = len(rows) - width + 1
            total = np.zeros((max(runs, 0), FILTERS), np.float32)
            for place in range(width):
                if runs > 0:
                    part = tokens[:, place : place + runs]
                    total += tables[at][part[0]] + tables[at][part[1]]
                at += 1
            if runs <= 0:
                continue
            span = slice(number * FILTERS, (number + 1) * FILTERS)
            total += self.bias[span]
            total[rows[:runs] != rows[width - 1 :]] = 0
            texts, starts = np.unique(rows[:runs], return_index=True)
            best[texts, span] = np.maximum(np.maximum.reduceat(total, starts), 0)
            if self.shifts is None:  # only training asks for places
                for text, first, last in zip(texts, starts, [*starts[1:], runs]):
                    places[text, span] = total[first:last].argmax(axis=0) + first
        return best, places

    def log_odds(self, pooled: np.ndarray) -> np.ndarray:
        return pooled @ self.out + self.base


def languages(rows: np.ndarray, tokens: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The language number each text's function words suggest; the first where there are none."""
    known = table[tokens[0]]
    used = known >= 0
    counts = np.bincount(rows[used] * len(FUNCTION_WORDS) + known[used], minlength=n * len(FUNCTION_WORDS))
    return counts.reshape(n, -1).argmax(axis=1)


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.02, seed: int = 1) -> ToxicityModel:
    """Train on texts given as ``_tokens`` pairs.  The class shares alone are learned without both labels."""
    rng = np.random.default_rng(seed)
    size = FILTERS * len(WIDTHS)
    positive, n = int(labels.sum()), len(labels)
    vectors = rng.normal(0, 0.01, (2 * BUCKETS, VECTOR)).astype(np.float32)
    filters = {w: rng.normal(0, 0.1, (w, VECTOR, FILTERS)).astype(np.float32) for w in WIDTHS}
    model = ToxicityModel(
        vectors, filters, np.zeros(size, np.float32), np.zeros(size, np.float32), float(np.log((positive + 1) / (n - positive + 1))), None
    )
    model.shifts = np.zeros(len(FUNCTION_WORDS))
    if positive in (0, n):
        return model
    # Start from how much more often toxic texts have a word; words of one or two texts say nothing yet.
    seen = np.zeros((2, 2 * BUCKETS))
    for tokens, label in zip(texts, labels):
        seen[int(label), np.unique(tokens)] += 1
    odds = np.log((seen[1] + 0.5) / (positive + 1)) - np.log((seen[0] + 0.5) / (n - positive + 1))
    odds[seen.sum(axis=0) < 3] = 0
    vectors[:, 0] += np.clip(odds, -1, 5) / 5
    for w in WIDTHS:
        filters[w][:, 0, :] = np.abs(filters[w][:, 0, :]) + 0.5
    model.out[:] = 0.3
    model.bias[:] = -0.3
    model.shifts = None
    moments: dict[str, list[np.ndarray]] = {}

    def step(name: str, weights: np.ndarray, slope: np.ndarray) -> None:
        mean, square = moments.setdefault(name, [np.zeros_like(weights), np.zeros_like(weights)])
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        weights -= rate * mean / (np.sqrt(square) + 1e-4)

    for _ in range(epochs):
        order = rng.permutation(n)
        for at in range(0, n, 256):
            batch = order[at : at + 256]
            rows = np.repeat(np.arange(len(batch)), [texts[i].shape[1] for i in batch])
            tokens = np.concatenate([texts[i] for i in batch], axis=1)
            pooled, places = model.pooled(model.tables(), rows, tokens, len(batch))
            chance = 1 / (1 + np.exp(-np.clip(model.log_odds(pooled), -30, 30)))
            weight = np.where(labels[batch] == 1, n / (2 * positive), n / (2 * (n - positive)))
            error = ((chance - labels[batch]) * weight / len(batch)).astype(np.float32)
            back = np.where((pooled > 0) & (places >= 0), error[:, None] * model.out, 0)
            step("out", model.out, pooled.T @ error + 1e-3 * model.out)
            model.base -= rate * float(error.sum())
            step("bias", model.bias, back.sum(axis=0))
            change = np.zeros_like(vectors)
            for number, width in enumerate(WIDTHS):
                text, column = np.nonzero(back[:, number * FILTERS : (number + 1) * FILTERS])
                slope = back[text, number * FILTERS + column]
                start = places[text, number * FILTERS + column]
                turned = np.zeros_like(filters[width])
                for place in range(width):
                    for part in tokens[:, start + place]:
                        np.add.at(turned[place].T, column, slope[:, None] * vectors[part])
                        np.add.at(change, part, slope[:, None] * filters[width][place][:, column].T)
                step(f"filters{width}", filters[width], turned + 1e-3 * filters[width])
            vectors -= rate * change
    model.shifts = np.zeros(len(FUNCTION_WORDS))
    return model


def calibrate(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Set each language's threshold halfway between its two classes, where it has ten texts of each."""
    if labels.sum() in (0, len(labels)):
        return model
    table, tables = _function_word_table(), model.tables()
    rows = [np.zeros(t.shape[1], np.int64) for t in texts]
    odds = np.array([model.log_odds(model.pooled(tables, r, t, 1)[0])[0] for r, t in zip(rows, texts)])
    spoken = np.array([languages(r, t, 1, table)[0] for r, t in zip(rows, texts)])

    def threshold(chosen: np.ndarray) -> float:
        cuts = np.unique(odds[chosen])
        middle = np.concatenate([[cuts[0] - 1], (cuts[1:] + cuts[:-1]) / 2])
        good, bad = np.sort(odds[chosen & (labels == 0)]), np.sort(odds[chosen & (labels == 1)])
        wrong = (len(good) - np.searchsorted(good, middle)) + np.searchsorted(bad, middle)
        return float(np.median(middle[wrong == wrong.min()]))

    overall = threshold(np.ones(len(labels), bool))
    for number in range(len(model.shifts)):
        chosen = spoken == number
        enough = min((labels[chosen] == 1).sum(), (labels[chosen] == 0).sum()) >= 10
        model.shifts[number] = threshold(chosen) if enough else overall
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 6_000, label: str = "toxic", key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Train on at most ``examples`` labelled documents, whole texts of which are gathered as hashes."""
    learned = F.broadcast(labelled_sample(labels, label, examples, key))
    chosen = docs.select(F.col(key).alias("label_key"), text).join(learned, "label_key").select("label_key", "label", text)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, bounds in text_slices(batch.column(2)):
                rows, tokens = _tokens(data, bounds)
                edges = np.searchsorted(rows, np.arange(len(bounds)))
                found += [np.ascontiguousarray(tokens[:, a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["k", "y", "t"])

    rows = sorted(chosen.mapInArrow(hashed, "k long, y int, t binary").collect())
    texts = [np.frombuffer(r.t, np.int32).reshape(2, -1) for r in rows]
    truth = np.array([r.y for r in rows], np.int64)
    return calibrate(train(texts, truth), texts, truth)


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """``row`` (the columns ``carry`` of ``docs``, all if None) with ``score`` from 0 to 1; one half is the threshold.

    Whole texts are scored.  A null or empty text has no words and scores what the classifier
    gives a text without signs of toxicity.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model.tables(), _function_word_table()))
    named = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([named.schema["row"], T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tables, table = shared.value
        for batch in batches:
            scores = [np.empty(0)]
            for _, data, bounds in text_slices(batch.column(1)):
                rows, tokens = _tokens(data, bounds)
                n = len(bounds) - 1
                odds = known.log_odds(known.pooled(tables, rows, tokens, n)[0]) - known.shifts[languages(rows, tokens, n, table)]
                scores.append(1 / (1 + np.exp(-np.clip(odds.astype(float), -500, 500))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["row", "score"])

    return named.mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, source_dir: str, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Every document's toxicity score, learned from labels outside the held-out fold."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(fold(F.col("doc_id"), folds) != held_out))
    scored = score_toxicity(docs, model, ["doc_id"])
    key = F.col("row.doc_id")
    return scored.select(
        key.alias("doc_id"), (fold(key, folds) == held_out).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
