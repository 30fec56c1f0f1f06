"""The corpus operators against brute force on small made-up documents, odd ones included."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pinpoint.llm import decontamination, mixing, near_duplicates, personal_data, quality_model, quality_rules
from pinpoint.llm import repeated_passages, secrets, text_statistics, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
PASSAGE = " ".join(f"part{i}" for i in range(40))
TEXTS = [
    PASSAGE,
    PASSAGE,
    PASSAGE + " more",
    f"before it {PASSAGE} and after",
    " ".join("".join(chr(97 + int(d)) for d in str(i * 7919)) for i in range(100, 400)),
    "on and on " * 40,
    "",
    None,
    "two words",
    "\n".join(["same line here"] * 5),
    "é" * 60 + " " + "é" * 60,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_are_the_links_of_full_sets(docs):
    sets = [shingles(t) for t in TEXTS]
    expected = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a in range(len(TEXTS)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    expected[a] = expected[b] = min(expected[a], expected[b])
    found = {r["key"]: (r["component_id"], r["n_shingles"]) for r in near_duplicates.find_near_duplicates(docs, percent=85).collect()}
    assert found == {i: (expected[i], len(sets[i])) for i in range(len(TEXTS))}
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0


def test_links_with_unlucky_sketches_are_still_looked_at():
    # Sketches of texts that are 85% alike agree in 76% of places about once in 25,000 times.
    sketches = np.zeros((3, near_duplicates.SKETCH), np.uint8)
    sketches[1, 195:] = 1
    sketches[2] = 2
    assert near_duplicates._unsure_members(np.array([1, 2, 3]), sketches, 85).tolist() == [True, True, False]


def test_crowds_around_the_threshold_get_the_groups_of_full_comparison(spark):
    # Made-up texts from one template, most of them just below 85% alike or just above, in nodes that have to branch.
    rng = np.random.default_rng(6)
    texts = []
    for _ in range(2_500):
        words = [f"w{i}" for i in range(204)]
        for at in rng.choice(40, rng.choice([1, 2, 3, 3, 4]), replace=False):
            words[5 * at] = f"x{rng.integers(10**6)}"
        texts.append(" ".join(words))
    sets = [np.unique([hash(s) for s in shingles(t)]) for t in texts]
    wanted = np.arange(len(texts))
    for a, b in near_duplicates.joining_links(wanted, sets, 91):
        wanted[wanted == max(wanted[a], wanted[b])] = min(wanted[a], wanted[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r["key"]: r["component_id"] for r in near_duplicates.find_near_duplicates(docs, percent=91, leaf=400).collect()}
    assert found == dict(enumerate(wanted.tolist())) and 1 < len(set(found.values())) < len(texts)


def test_groups_of_few_and_many_links_agree(spark):
    rng = np.random.default_rng(8)
    links = spark.createDataFrame([(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))], "src long, dst long")
    few, many = (near_duplicates.link_groups(links, n).collect() for n in (200, 0))
    assert sorted(map(tuple, few)) == sorted(map(tuple, many))
    assert near_duplicates.link_groups(links.limit(0)).count() == 0


def test_joining_links_equal_full_comparison():
    rng = np.random.default_rng(7)
    for _ in range(40):
        sets = [np.unique(rng.integers(0, 40, rng.integers(20, 60))) for _ in range(30)]
        labels, wanted = np.arange(30), np.arange(30)
        for a in range(30):
            for b in range(a):
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    wanted[wanted == wanted[a]] = wanted[b]
        for a, b in near_duplicates.joining_links(labels, sets, 80):
            labels[labels == labels[a]] = labels[b]
        assert len({*zip(labels, wanted)}) == len(set(labels)) == len(set(wanted))


def test_near_duplicates_from_80_percent_leave_the_mix(spark):
    # 36 runs of five words, of which each text shares 33: 33 / 39 = 0.846 and, with one more word, 33 / 40 = 0.825.
    words = PASSAGE.split()
    texts = [PASSAGE, " ".join([*words[:37], "other", "last", "words"]), " ".join([*words[:37], "some", "end", "of", "it"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]
    groups = near_duplicates.find_near_duplicates(docs, percent=85).collect()
    assert {r["component_id"] for r in groups} == {0, 1, 2}


def test_contained_items_are_found_in_long_texts(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, "never seen in any of these texts at all"), (3, None), (4, "two words")], "item_id long, text string")
    kept = {r["doc_id"] for r in decontamination.remove_contaminated(docs, items).collect()}
    assert kept == set(range(len(TEXTS))) - {0, 1, 2, 3, 8}


def test_repeated_bytes_are_cut_as_by_brute_force(docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + n for k, s in enumerate(strings) if s in seen for n in range(50)}
        seen |= set(strings)
        expected[i] = (len(data), len(gone))
    rows = repeated_passages.remove_repeats(docs).collect()
    assert {r["key"]: (r["n_bytes"], r["n_removed"]) for r in rows} == expected


def test_repeated_runs_travel_by_groups_of_documents():
    texts = [PASSAGE * 3 + f" {i}" for i in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300), pa.int64()), pa.array(texts)], ["key", "text"])
    part = pa.Table.from_batches(repeated_passages._part_runs(1, iter([batch])))
    compared = repeated_passages._compared_runs(4, part)
    assert compared.num_rows == 4
    groups = [repeated_passages._runs_by_document(compared.slice(i, 1)).to_pylist() for i in range(4)]
    keys = [r["key"] for rows in groups for r in rows if r["repeated"]]
    assert sorted(keys) == list(range(1, 300))


def test_suffix_buckets_are_equal_only_for_equal_strings():
    data = np.frombuffer(b"abcabcab" * 20 + b"x" + b"abcabcab" * 10, np.uint8)
    buckets = repeated_passages.refined_buckets(data)
    strings = [data[i : i + 50].tobytes() for i in range(len(buckets))]
    assert len(set(zip(strings, buckets.tolist()))) == len(set(strings)) == len(set(buckets.tolist()))


def test_mix_reaches_its_targets_within_the_limits(spark):
    rows = [(i, "w " * (1 + i % 9), None, ("a", "b", "c", None)[min(i % 10, 3)], None, "x") for i in range(2_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(docs, shard_words=2_000, blocks_per_shard=8)
    mixed = mixing.apply_mix(docs, plan, ["source"]).withColumn("taken", F.col("size") * F.size("shards"))
    sums = mixed.groupBy("row.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.size("shards")).alias("most"))
    for r in sums.collect():
        assert abs(r["taken"] - r["target"]) <= 2 and r["most"] <= 3
    assert mixing.mixed_documents(docs, plan).columns == docs.columns


def test_statistics_and_votes(docs):
    rows = {r["doc_id"]: r for r in text_statistics.with_text_statistics(docs, ["doc_id"]).select("row.doc_id", "*").collect()}
    assert rows[5]["n_repeat_words"] == 120 and rows[9]["n_dup_lines"] == 4 and rows[7]["n_words"] == 0
    judged = {r["row"]["doc_id"]: r["kept"] for r in quality_rules.filter_by_votes(docs, ["doc_id"]).collect()}
    assert judged[4] and not judged[5] and not judged[6] and not judged[7]


def test_rule_model_without_examples_scores_one_half(docs):
    features = quality_model.text_features(docs, ["doc_id"])
    model = quality_model.fit_rules(features.limit(0).withColumn("label", F.lit(1)))
    assert {r["score"] for r in quality_model.score_quality(features, model).collect()} == {0.5}


def test_secrets_are_found_and_hidden(spark):
    # Made-up credentials.
    token = "q7Zx2LmN9vRt4KpW8sYb3HdF6gJc1TnQ5uEa0XiOoPrMzVkB"
    text = f"Password = 'hunter22' then AKIA{'Q7' * 8} and {token} end"
    spans = secrets.find_secrets(text, [20] * len(secrets.LENGTHS))
    assert [secrets.KINDS[k] for _, k, _ in spans] == ["assign", "access", "random"]
    assert token not in secrets.redact(text, spans)
    assert secrets.text_chance("thereisnothingrandominthislongrunofwords") is None or secrets.text_chance("a" * 30) is None


def test_random_keys_of_common_lengths_are_found_among_ordinary_tokens(spark):
    # Made-up keys, and made-up long words that are not secret.
    rng = np.random.default_rng(7)
    syllables = ["ter", "ing", "con", "ation", "er", "mo", "del", "Re", "quest", "list", "in", "ver", "se", "lo", "cal", "2024", "Page", "ty"]
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    words = ["".join(rng.choice(syllables, rng.integers(7, 14))) for _ in range(6_000)]
    keys = {"".join(rng.choice(some, n)) for n in (20, 24, 32, 40) for some in (letters, letters[26:]) for _ in range(20)}
    texts = [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)] + [f"the value {k} is set" for k in keys]
    rows = secrets.redact_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    left = " ".join(r["text"] for r in rows).split()
    assert len(keys.intersection(left)) <= 0.05 * len(keys)
    assert len(set(words).difference(left)) <= 0.01 * len(set(words))


def test_random_keys_are_found_inside_paths(spark):
    ordinary = "the happy people of my village appear at version control meetings and apply for an application " * 2_000
    pairs = secrets.letter_pairs(spark.createDataFrame([(ordinary,)], "text string"))
    # Made-up keys.
    rng, url_letters = np.random.default_rng(11), list(secrets.ALPHABETS["base 64 for URLs"])
    for letters in (url_letters[:62], url_letters):
        keys = ["".join(rng.choice(letters, 40)) for _ in range(50)]
        text = " ".join(f"example.com/v1/my-app/{key}" for key in keys)
        hidden = secrets.redact(text, secrets.find_secrets(text, [60] * len(secrets.LENGTHS), pairs))
        assert sum(key in hidden for key in keys) <= 2
        assert hidden.count("example.com/v1/my-app/[secret]") >= 40


def test_personal_data_patterns():
    # Made-up contact details and a card number that is only valid in form.
    text = "a@b.c.d, x@y 10.0.0.255 1.2.3.256, 4111 1111 1111 1111, +49 171 2345679"
    kinds = [personal_data.KINDS[k] for _, k, _ in personal_data.pattern_spans(text)]
    assert kinds == ["email", "ip", "card", "phone"]


def test_tagger_adds_adjacent_cards_and_national_phone_numbers():
    # Made-up contact details and card numbers that are only valid in form.
    rng = np.random.default_rng(3)

    def card() -> str:
        number = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        return next(number + str(d) for d in range(10) if personal_data.passes_luhn(number + str(d)))

    def phone() -> str:
        return f"({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"

    def known() -> str:
        return (card(), f"+1 {phone()}", f"ann.{rng.integers(99)}@mail.example.com", ".".join(map(str, rng.integers(1, 255, 4))))[rng.integers(4)]

    def words() -> str:
        return " ".join("".join(rng.choice(list("aeinrst,"), rng.integers(2, 11))) for _ in range(12))

    found = [e for _ in range(800) for e in personal_data.examples(f"{words()} {known()} {words()}", rng)]
    tagger = personal_data.train(np.array([f[0] for f in found]), np.array([f[1] for f in found]))
    cards, phones = [(card(), card()) for _ in range(30)], [phone() for _ in range(30)]
    for cases in (cards, [(p,) for p in phones]):
        right = 0
        for values in cases:
            text = f"other words stand before {' '.join(values)} and others after it"
            _, spans = personal_data.find_personal_data(text, tagger)
            right += [text[a:b] for a, _, b in spans] == list(values)
        assert right >= 27
    plain = "in 2024 there were 1500 people, on 2024-01-02 at 12:30 about 3.5 of 17 came"
    assert personal_data.find_personal_data(plain, tagger) == ([], [])


def test_token_counts_equal_the_librarys(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no vocabulary")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    transducer = token_counts.TokenTransducer.load(path)
    rng = np.random.default_rng(5)
    made = ["".join(rng.choice(list("aeinst h.\n é<>1▁"), 40)) for _ in range(300)]
    texts = [*made, *[t or "" for t in TEXTS], "  a  ", "<s> </s>", "😀😀", "▁ ", "a▁ ", "▁", "word " * 50_000]
    assert transducer.counts(texts).tolist() == [len(ids) for ids in library.encode(texts)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, None, None), (0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = [(r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, path).collect()]
    assert sorted(found) == sorted([(len(t.encode()), len(library.encode(t))) for t in texts] + [(0, 0)] * 2)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_addresses_with_very_many_leading_zeros():
    zeros = "0" * 5_000
    assert personal_data.pattern_spans(f"{zeros}1.2.3.4 {zeros}256.2.3.4 0.0.0.0") == [(0, 1, 5_007), (10_018, 1, 10_025)]


def test_toxicity_on_held_out_documents(spark, data_root):
    source = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    rows = toxicity.document_toxicity(spark, source).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in rows]) > 0.94
