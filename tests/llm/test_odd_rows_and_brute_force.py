"""The corpus operators against plain Python on random made-up texts, and on odd rows and empty tables."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from pinpoint.llm import decontamination, mixing, personal_data, quality_rules, secrets, toxicity
from pinpoint.llm.quality_rules import ABSTAIN, BAD, GOOD, RULES

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def test_contained_items_equal_full_comparison(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["a", "B", "c", "dd"], rng.integers(0, 60))) for _ in range(120)] + [None, "", "\n\t ", "a b c dd a b " * 3_000]
    # Items of no word to 12 words, some with exactly four in five of their shingles in a text.
    base = [f"u{i}" for i in range(9)]
    texts += [" ".join([*base[:8], "other"]), " ".join([*base[:7], "other", "words"])]
    items = [" ".join(rng.choice(["a", "b", "c", "dd"], n)) for n in range(13) for _ in range(3)] + [None, " ".join(base)]
    docs = spark.createDataFrame([(t, "clash", 0.5) for t in texts + texts[:20]], "text string, item_id string, containment double")
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    keys = {r["key"]: r["text"] or "" for r in docs.select(decontamination.text_key("text").alias("key"), "text").collect()}
    found = [(keys[r["text_key"]], r["item"], round(r["containment"], 6)) for r in decontamination.find_contained(docs, asked).collect()]
    expected = set()
    for number, item in enumerate(items):
        width = min(len(WORD.findall(item or "")), 5)
        wanted = runs(item, width) if width else set()
        for text in set(keys.values()):
            shared = len(wanted & runs(text, width)) if wanted else 0
            if shared and 5 * shared >= 4 * len(wanted):
                expected.add((text, number, round(shared / len(wanted), 6)))
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(share == 0.8 for _, _, share in expected)
    assert decontamination.find_contained(docs.limit(0), asked).count() == decontamination.find_contained(docs, asked.limit(0)).count() == 0
    assert decontamination.remove_contaminated(docs, asked.limit(0)).count() == docs.count()


def test_personal_data_patterns_equal_plain_ones():
    rng = np.random.default_rng(2)
    for _ in range(3_000):
        text = "".join(rng.choice(list("a.@-+ 0125(9\né"), rng.integers(0, 70)))
        spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            spans += [(m.start(), 1, m.end())] * all(int(part) <= 255 for part in m[0].split("."))
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            number = [int(c) for c in m[0] if c.isdigit()][::-1]
            total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(number))
            spans += [(m.start(), 2, m.end())] * (12 <= len(number) <= 19 and total % 10 == 0)
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            spans += [(m.start(), 3, m.end())] * (9 <= sum(c.isdigit() for c in m[0]) <= 15)
        assert sorted(personal_data.pattern_spans(text)) == sorted(spans), text


def test_secret_patterns_equal_plain_ones():
    # Made-up strings around the patterns' own letters.
    rng = np.random.default_rng(3)
    parts = ["token", "Secret", "PASSWD", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "Q7Z", "0a1b2c", "deadbeef", "x", ".", "\n", "é"]
    assign = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    for _ in range(3_000):
        text = "".join(rng.choice(parts, rng.integers(0, 30)))
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
        assert secrets.find_secrets(text, [301] * len(secrets.LENGTHS)) == sorted(spans), text


def test_training_texts_are_bounded_and_do_not_depend_on_copies_or_partitions(spark):
    # Made-up addresses.
    texts = [f"write to user{i}@mail.example.com soon" for i in range(3_000)] + [None, ""]
    rows = [(t,) for t in texts + texts[:1] * 5_000]
    few = personal_data.training_texts(spark.createDataFrame(rows, "text string").repartition(3), 500)
    again = personal_data.training_texts(spark.createDataFrame(rows[::-1], "text string").repartition(11), 500)
    assert few == again and len(set(few)) == len(few) == 500
    assert len(personal_data.training_texts(spark.createDataFrame(rows, "text string"), 10_000)) == 3_000
    assert personal_data.training_texts(spark.createDataFrame([], "text string"), 10) == []


def test_odd_rows_keep_their_number_and_columns(spark):
    rows = [(1, None, "x", 7), (1, None, "x", 7), (2, "", None, None), (None, "some plain words", "x", 1), (3, "word " * 60_000, "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_email int").withColumn("row", F.lit("clash")).withColumn("spans", F.lit(0))
    tagger = personal_data.train(np.empty((0, personal_data.WINDOW), int), np.empty((0, personal_data.WINDOW), int))
    for table in (docs, docs.limit(0)):
        n = table.count()
        found = personal_data.scan_personal_data(table, tagger).collect()
        assert len(found) == n and all(r["n_email"] == 0 and r["spans"] == "" and r["row"]["row"] == "clash" for r in found)
        hidden = secrets.redact_secrets(table)
        assert hidden.columns == table.columns and sorted(map(str, hidden.collect())) == sorted(map(str, table.collect()))
        judged = quality_rules.filter_by_votes(table).collect()
        assert len(judged) == n and all(r["base_failed"] and not r["kept"] for r in judged)
        model = toxicity.fit_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int"))
        assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(table, model).collect())
        assert mixing.mixed_documents(table, mixing.plan_mix(table)).columns == table.columns


def test_votes_are_weighed_by_how_often_their_rules_are_right():
    # Simulated votes: good texts that one rule often blames, and two kinds of bad ones that trip rules of their own.
    rng = np.random.default_rng(5)
    shares, chances = [0.8, 0.12, 0.08], np.full((3, len(RULES)), 0.02)
    chances[0, 7], chances[1, [0, 9]], chances[2, [1, 2, 8]] = 0.15, 0.9, 0.8
    truth = rng.choice(3, 40_000, p=shares)
    votes = np.where(rng.random((len(truth), len(RULES))) < chances[truth], BAD, GOOD)
    votes[rng.random(votes.shape) < 0.1] = ABSTAIN
    patterns, times = np.unique(votes, axis=0, return_counts=True)
    kinds = quality_rules.estimate_kinds([(tuple(map(int, p)), int(n)) for p, n in zip(patterns, times)], bad_kinds=2)
    order = [0, *sorted((1, 2), key=lambda k: -kinds[k][0])]
    assert np.allclose([kinds[k][0] for k in order], shares, atol=0.02)
    assert np.allclose([kinds[k][1] for k in order], chances, atol=0.05)


def test_votes_without_documents_or_agreement_leave_the_good_kind_alone():
    lone = tuple([BAD] + [GOOD] * (len(RULES) - 1))
    assert len(quality_rules.estimate_kinds([])) == len(quality_rules.estimate_kinds([(lone, 10)])) == 1


def test_one_doubtful_vote_does_not_reject_a_text(spark, data_root):
    source = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality").where("quality is not null").distinct()
    judged = quality_rules.document_quality_votes(spark, source).where("not base_failed").select("doc_id", "n_words", "kept")
    rows = judged.join(labels, "doc_id").select("kept", "quality").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in rows]) > 0.99
    # The rule on lengths blames all texts under 50 words.
    assert judged.where("kept and n_words < 50").count() > 100
