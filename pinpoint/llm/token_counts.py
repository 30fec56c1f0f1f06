"""Count the tokens of a BPE vocabulary with a finite-state transducer.

The tokens of a word grow from left to right: the last token of a prefix is the one piece
that ends there and stays apart from the last token before it.  So what matters about the
letters read so far is which of their endings begin a piece, the token before each such
ending, and how many tokens came since.  That is the state, and every transition carries the
number of tokens it adds.  States and transitions are built from the vocabulary as texts need
them, and are kept for later texts.  Each distinct word of a batch is run through them once.

No piece runs on from a word into the space after it, so each word starts in the same state.
A stretch of text that starts at a word therefore adds the same number whatever came before
it, and the counts of stretches only have to be summed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinpoint.llm.text import read_documents

SPACE = "▁"
WORDS = re.compile(r" *[^ ]+| +")
#: Words and states that a process keeps at most; beyond that it forgets the older half, or all states.
KEPT_WORDS = 1_000_000
KEPT_STATES = 400_000
#: Texts are worked on together up to about this many characters; a longer text is taken alone.
SLICE_CHARS = 2_000_000

#: (ending, the token before it, tokens since), longest ending first.
State = tuple[tuple[str, str | None, int], ...]
START: State = (("", None, 0),)


def _make_room(kept: dict) -> None:
    if len(kept) > KEPT_WORDS:
        for key in list(islice(kept, KEPT_WORDS // 2)):
            del kept[key]


class TokenTransducer(dict):
    """Token counts of words: a word looked up for the first time is run through the transducer."""

    def __init__(self, ranks: dict[str, float]):
        """``ranks``: the score of every piece, the highest merged first."""
        super().__init__()
        self.ranks = ranks
        self.begins = {piece[:n] for piece in ranks for n in range(1, len(piece))}
        self.restart()
        self.apart: dict[tuple[str | None, str], bool] = {}
        if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
            raise ValueError("the vocabulary has pieces that run past the end of a word")

    @classmethod
    def load(cls, path: str) -> TokenTransducer:
        """Compile a sentencepiece BPE model with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): model.get_score(i) for i in plain})

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by the merge rule itself: the best pair first, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(-self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stays_apart(self, before: str | None, piece: str) -> bool:
        """Whether ``before`` and ``piece`` side by side are tokenized as just these two."""
        key = (before, piece)
        if key not in self.apart:
            _make_room(self.apart)
            self.apart[key] = self.merged((before or "") + piece) == [*([before] if before else []), piece]
        return self.apart[key]

    def step(self, state: State, letter: str) -> tuple[State, int]:
        """The state after one more letter, and the tokens that it adds; they may be fewer than none."""
        if letter not in self.ranks:
            return START, len(letter.encode("utf-8", "surrogatepass"))
        for ending, before, since in state:
            last = ending + letter
            if last in self.ranks and self.stays_apart(before, last):
                added = since + 1
                break
        else:
            raise ValueError(f"no piece ends after {letter!r}")
        open_ends = [(e + letter, before, since - added) for e, before, since in state if e + letter in self.begins]
        return (*open_ends, ("", last, 0)), added

    def restart(self) -> None:
        """Forget all states but the first; they are numbered as they are met."""
        self.numbers: dict[State, int] = {START: 0}
        self.states: list[State] = [START]
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]

    def __missing__(self, word: str) -> int:
        if len(self.states) > KEPT_STATES:
            self.restart()
        state, count, arcs = 0, 0, self.arcs
        for letter in word.replace(" ", SPACE):
            arc = arcs[state].get(letter)
            if arc is None:
                after, added = self.step(self.states[state], letter)
                number = self.numbers.setdefault(after, len(self.states))
                if number == len(self.states):
                    self.states.append(after)
                    arcs.append({})
                arc = arcs[state][letter] = number, added
            state, added = arc
            count += added
        _make_room(self)
        if len(word) < 64:
            self[word] = count
        return count

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text, which is read as if a space came before it.

        The vocabulary writes a space as ``SPACE`` and reads that character as a space.
        """
        words = [WORDS.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        coded = pa.array(chain.from_iterable(words), pa.large_string()).dictionary_encode()
        own = np.array([self[w] for w in coded.dictionary.to_pylist()], np.int64)
        sums = np.concatenate([[0], np.cumsum(own[coded.indices.to_numpy()])])
        return np.diff(sums[np.cumsum([0, *map(len, words)])])


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


@lru_cache(maxsize=1)
def _transducer(name: str) -> TokenTransducer:
    return TokenTransducer.load(SparkFiles.get(name))


def count_tokens(docs: DataFrame, model_path: str, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """``row`` (the columns ``carry`` of ``docs``, all if None) with ``n_bytes`` and ``n_tokens`` of its text.

    ``model_path`` names a sentencepiece model on the driver; Spark sends the file to every
    executor.  Text is taken as it is: strings like those of special tokens are ordinary
    text, and nothing is added or cut off.  Null and empty texts have no tokens.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    named = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([named.schema["row"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(name)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            counts = np.concatenate([transducer.counts(part) for part in _slices(texts.to_pylist())])
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts, pa.int64())], schema.names)

    return named.mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, source_dir: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """The tokens of every document, and whether they are over a context of ``limit``.

    ``tokenizers`` is the folder with the vocabulary; by default, that of ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_documents(spark, source_dir), path, ["doc_id"])
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
