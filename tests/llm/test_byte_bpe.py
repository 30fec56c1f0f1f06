"""The byte-level BPE codec against the tokenizers library, on made-up texts, and its transducer against a list."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from pinpoint.llm.byte_bpe import BytePairCodec
from pinpoint.llm.lexicon import compile_words, find_words


def places(words, asked):
    sizes = np.array([len(w) for w in asked], np.int64)
    data = np.frombuffer(b"".join(asked), np.uint8)
    return find_words(compile_words(words), data, np.cumsum(sizes) - sizes, sizes).tolist()


def test_transducer_numbers_exactly_the_listed_words():
    rng = random.Random(3)
    for _ in range(50):
        some = {bytes(rng.choices(b"abc\x00\xff", k=rng.randint(1, 6))) for _ in range(rng.randint(0, 80))}
        words = sorted(some)
        asked = words + [w + b"a" for w in words] + [w[:-1] for w in words if len(w) > 1] + [b"zz"]
        assert places(words, asked) == [words.index(w) if w in some else -1 for w in asked]


def test_words_that_end_alike_share_states():
    stems = [b"walk", b"talk", b"jump", b"look", b"call"]
    lexicon = compile_words(sorted(s + e for s in stems for e in (b"", b"ed", b"ing", b"s")))
    # All stems lead to one state, from which "ed", "ing" and "s" take five more, the last one shared.
    assert len(lexicon["accepts"]) < sum(map(len, stems))


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    letters = "aab  \n\t'strvedlm.,!?0199éß漢字 \x85\xa0\x1c\x00\U0001f600\U00010940\U00031350ªͅ٣Ⅷ½\U0001d518\U0001d7d9́"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["x<|endoftext|>y <|endoftext|>", "<|endoftext|><|endoftext|>", "<|endoftext|", "a" * 60_000, "it's what they'll say " * 9000, ""]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(len(texts), None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(5)
    codec = BytePairCodec(docs, vocabulary)
    found = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in codec.decode(codec.encode(docs)).collect()}
    library = Tokenizer.from_file(vocabulary)
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)] + [[]]
    assert found == {i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in enumerate(wanted)}
    assert codec.encode(docs.limit(0)).count() == 0


def test_repeated_rows_and_tables_without_words(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    codec = BytePairCodec(empty, vocabulary)
    docs = spark.createDataFrame([(1, "two words"), (1, "two words")], "doc_id long, text string")
    assert [r["text"] for r in codec.decode(codec.encode(docs)).collect()] == ["two words"] * 2
