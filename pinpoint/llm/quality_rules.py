"""Quality filtering by weak supervision.

Ten hand-written rules look at the statistics of a text.  Each votes ``bad`` or ``good`` or
abstains, and none of them decides alone.  Texts are bad in several ways, each of which trips
rules of its own, so the model has one kind of good text and a few kinds of bad ones.
Expectation-maximisation over all documents estimates, without any labels, how common each
kind is and how often each rule blames it, and every document gets the posterior probability
that it is good.  A rule that often speaks up alone is found to blame good texts and counts
for little; rules that agree count for much.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.llm.text import read_documents
from pinpoint.llm.text_statistics import COUNTS, with_text_statistics
from pinpoint.session import cut_lineage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BAD, ABSTAIN, GOOD = 0, 1, 2
#: No rule blames more than this share of the good texts; it tells the good kind from the bad ones.
MOST_BLAMED = 0.2

#: Name: (the measure, the part of a text it is taken of, bad from here, good up to here).
CEILINGS = {
    "symbols": ("n_symbols", "n_words", 0.1, 0.02),
    "repeated_words": ("n_repeat_words", "n_words", 0.3, 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3, 0.1),
    "capitals": ("n_upper", "word_chars", 0.3, 0.15),
    "digits": ("n_digits", "word_chars", 0.2, 0.1),
    "marks": ("n_marks", "n_words", 0.5, 0.3),
    "word_length": ("word_chars", "n_words", 10.0, 8.0),
}
RULES = [*CEILINGS, "length", "vocabulary", "letters"]
#: A kind of text: its share of all, and how often each rule that votes blames it.
Kind = tuple[float, list[float]]


def rule_votes() -> dict[str, Column]:
    """Each rule's vote, as a column over the text statistics."""

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, F.lit(BAD)).when(good, F.lit(GOOD)).otherwise(F.lit(ABSTAIN))

    votes = {}
    for name, (measure, whole, bad, good) in CEILINGS.items():
        share = F.col(measure) / F.greatest(F.col(whole), F.lit(1))
        votes[name] = vote(share >= bad, share <= good)
    votes["length"] = vote(F.col("n_words") < 50, F.col("n_words") >= 100)
    # Long texts use their words again; up to 200 words, few distinct ones mean a stuck text.
    variety = F.col("n_distinct_words") / F.greatest(F.least(F.col("n_words"), F.lit(200)), F.lit(1))
    votes["vocabulary"] = vote(variety < 0.3, variety >= 0.5)
    letters = F.col("n_letters") / F.greatest(F.col("word_chars"), F.lit(1))
    votes["letters"] = vote(letters < 0.8, letters >= 0.9)
    return votes


def estimate_kinds(patterns: list[tuple[tuple[int, ...], int]], bad_kinds: int = 3, rounds: int = 500) -> list[Kind]:
    """The kinds of text that explain the votes best: the good one, then at most ``bad_kinds`` bad ones.

    ``patterns`` has every combination of votes that occurs and how many documents cast it.
    That is at most 3 to the power of the number of rules, whatever the corpus size.  The bad
    kinds start from the most frequent combinations in which two or more rules blame a text,
    at least half of them other rules than in each combination chosen before.  Where no two
    rules ever agree, only the good kind is left.
    """
    patterns = sorted(patterns, key=lambda p: (-p[1], p[0]))
    votes = np.array([v for v, _ in patterns]).reshape(-1, len(RULES))
    times = np.array([n for _, n in patterns], float)
    blamed, cleared = (votes == BAD).astype(float), (votes == GOOD).astype(float)
    starts: list[np.ndarray] = []
    for row in blamed[blamed.sum(axis=1) >= 2]:
        if len(starts) < bad_kinds and all(2 * (row @ s) <= row.sum() for s in starts):
            starts.append(row)
    chances = np.vstack([np.full(len(RULES), 0.05), *[0.05 + 0.85 * s for s in starts]])
    shares = np.array([0.9, *[0.1 / len(starts)] * len(starts)]) if len(starts) else np.ones(1)
    for _ in range(rounds if len(starts) else 0):
        fit = np.log(shares) + blamed @ np.log(chances).T + cleared @ np.log(1 - chances).T
        belongs = np.exp(fit - fit.max(axis=1, keepdims=True))
        belongs *= (times / belongs.sum(axis=1))[:, None]
        # A few made-up documents keep every share and chance above zero and below one.
        before, shares = shares, (belongs.sum(axis=0) / times.sum() + 0.001) / (1 + 0.001 * len(shares))
        few = 0.0001 * times.sum()
        chances = (belongs.T @ blamed + 0.1 * few) / (belongs.T @ (blamed + cleared) + few)
        chances[0] = np.minimum(chances[0], MOST_BLAMED)
        if abs(before - shares).max() < 1e-9:
            break
    return [(float(share), chance.tolist()) for share, chance in zip(shares, chances)]


def good_probability(votes: list[Column], kinds: list[Kind]) -> Column:
    """The probability that a document with these votes is of the first of ``kinds``."""
    (good, on_good), *bad = kinds
    others = F.lit(0.0)
    for share, on_bad in bad:
        odds = F.lit(math.log(share / good))
        for vote, b, g in zip(votes, on_bad, on_good):
            odds = odds + F.when(vote == BAD, math.log(b / g)).when(vote == GOOD, math.log((1 - b) / (1 - g))).otherwise(0.0)
        others = others + F.exp(odds)
    return 1 / (1 + others)


def filter_by_votes(docs: DataFrame, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """Judge every document by the rules' combined votes.

    Returns ``row`` (the columns ``carry`` of ``docs``, all if None), the statistics of
    ``COUNTS``, ``base_failed`` (under 20 words, or over 30% of them in repeated 8-word
    windows), ``quality`` (the posterior probability of a good document) and ``kept``
    (not ``base_failed``, and ``quality`` at least one half).  Null and empty texts have
    no words and fail.  Repeated rows are judged alike.  The texts are read once: ``row``
    and the votes are checkpointed, so carry keys rather than texts where that will do.
    """
    judged = with_text_statistics(docs, carry, text).withColumns({f"vote_{k}": v for k, v in rule_votes().items()})
    judged = cut_lineage(judged.select("row", *COUNTS, *[f"vote_{k}" for k in RULES]))
    names = [f"vote_{k}" for k in RULES]
    patterns = [(tuple(r[:-1]), r[-1]) for r in judged.groupBy(*names).count().collect()]
    quality = good_probability([F.col(n) for n in names], estimate_kinds(patterns))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.select(
        "row", *COUNTS, failed.alias("base_failed"), quality.alias("quality"), (~failed & (quality >= 0.5)).alias("kept")
    )


def document_quality_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    judged = filter_by_votes(read_documents(spark, source_dir), ["doc_id"])
    return judged.select("row.doc_id", *COUNTS, "base_failed", "kept", "quality")
