"""Periodic runs against a search of every period, on small made-up texts."""

from __future__ import annotations

import random

from pinpoint.llm.periodic_runs import find_periodic_runs, text_runs


def brute_runs(words):
    """Every maximal stretch at every period, each once with its smallest period, and the words that stay."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    runs = sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_random_texts_equal_those_of_every_lag():
    rng = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 6)):
            words, size = [], rng.choice([0, 6, 60, 500])
            while len(words) < size:
                n, kinds = rng.choice([1, 2, 3, 8, 9, 16, 17, 31, 33, 64]), rng.choice([2, 3, 60])
                period = [b"w%d" % rng.randrange(kinds) for _ in range(n)]
                words += (period * 9)[: rng.randint(1, 9 * n)]
            texts.append(b" ".join(words))
        for text, (runs, kept) in zip(texts, text_runs(texts)):
            assert ([tuple(r) for r in runs.tolist()], kept) == brute_runs(text.split())


def test_thresholds_are_met_exactly():
    # Five equal words are too few, six are a run; three and a half periods are too few, four are a run.
    rows = ["a " * 5, "a " * 6, "a b c d " * 3 + "a b c", "a b c d " * 4]
    found = [runs.tolist() for runs, _ in text_runs([r.encode() for r in rows])]
    assert found == [[], [[0, 6, 1]], [], [[0, 16, 4]]]


def test_odd_rows(spark):
    long = " ".join(f"w{i % 9000}" for i in range(40_000)) + " end"
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "a\n" * 7, "x"), (4, "a\n" * 7, "x"), (5, long, None), (6, "\u00a0 " * 6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r["key"], [tuple(x) for x in r["runs"]], len(r["collapsed"].split(" "))) for r in find_periodic_runs(docs).collect())
    # A no-break space is a word like any other.
    assert found == [(1, [], 1), (2, [], 1), (3, [], 1), (4, [(0, 7, 1)], 1), (4, [(0, 7, 1)], 1), (5, [(0, 40_000, 9000)], 9001), (6, [(0, 6, 1)], 1)]
    assert find_periodic_runs(docs.limit(0)).count() == 0
