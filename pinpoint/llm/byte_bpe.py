"""Encode texts with a byte-level BPE vocabulary, and decode them.

The frequent words of a corpus are counted over all documents, encoded once, and compiled into a
minimal acyclic transducer whose outputs are token ids.  It is written as one file of flat
arrays, which Spark sends to every executor and which all Python workers of a machine map into
memory together.  Words that it doesn't have are merged pair by pair, as the vocabulary's rules say,
all those of a batch at once; so the ids never depend on which words were compiled.

Encoded texts are packed: the ids follow one another as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinpoint.llm.lexicon import compile_words, find_words
from pinpoint.llm.text import read_documents
from pinpoint.session import cut_lineage, scratch_path

#: Words that the transducer holds; more make the file larger, not the result different.
LEXICON_WORDS = 60_000
#: Words that a task counts at a time while it looks for the frequent ones.
COUNTED_WORDS = 200_000
#: Texts are worked on together up to about this many characters; a longer text is taken alone.
SLICE_CHARS = 2_000_000
_NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def split_patterns() -> tuple[str, str]:
    """The patterns that cut a text into words: one for texts of 16-bit characters, one for all.

    Which characters are letters and numbers depends on the Unicode version, so the tokenizers
    library is asked: it keeps a letter together with one before it, and likewise a number.
    """
    from tokenizers import pre_tokenizers

    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def joined(head: str, plane: int) -> list[int]:
        codes = [c for c in range(plane << 16, (plane + 1) << 16) if not 0xD800 <= c < 0xE000]
        starts = {start for _, (start, _) in split("\n".join(head + chr(c) for c in codes))}
        return [c for i, c in enumerate(codes) if 3 * i + 1 not in starts]

    def listed(codes: list[int]) -> str:
        cuts = np.flatnonzero(np.diff(codes) != 1) + 1
        return "".join(f"\\U{part[0]:08x}-\\U{part[-1]:08x}" for part in np.split(np.array(codes), cuts))

    spaces = r"\t-\r \x85\xa0  -     　"
    patterns, letters, numbers = [], "", ""
    for planes in ([0], [1, 2, 3]):
        letters += "".join(listed(codes) for p in planes if (codes := joined("a", p)))
        numbers += "".join(listed(codes) for p in planes if (codes := joined("1", p)))
        patterns.append(rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")
    return patterns[0], patterns[1]


class WordSplitter:
    """Cuts texts into the words that are encoded one by one; special tokens are words of their own."""

    def __init__(self, patterns: tuple[str, str], special: list[str]):
        self.short, self.full = (re.compile(p).findall for p in patterns)
        s = r"\t-\r "
        self.ascii = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^{s}A-Za-z0-9]+|[{s}]+(?![^{s}])|[{s}]+").findall
        self.high = re.compile("[\U00010000-\U0010ffff]").search
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def words(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.plain(part))]
        return self.plain(text)

    def plain(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii(text)
        return self.full(text) if self.high(text) else self.short(text)


def read_vocabulary(path: str) -> tuple[dict[str, np.ndarray], dict[str, int]]:
    """The arrays of a byte-level BPE vocabulary in the JSON form of the tokenizers library, and the ids of its special tokens.

    ``pairs`` are the pairs that merge, as left * 2 ** 32 + right, ascending, with their ``ranks`` and the
    ids they are ``merged`` to; ``letters`` are the ids of single bytes; ``offsets`` and ``spelled`` hold
    the bytes of each id.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    ids, letters = model["model"]["vocab"], _byte_letters()
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
    pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
    merged = np.array([ids[a + b] for a, b in merges], np.int64)
    made = {token: rank for rank, token in enumerate(merged.tolist())}
    if len(made) < len(merges) or any(made.get(ids[x], -1) >= rank for rank, pair in enumerate(merges) for x in pair):
        raise ValueError("the vocabulary has merges that don't follow those they build on")
    added = {t["content"]: t["id"] for t in model["added_tokens"]}
    spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items()} | {i: t.encode() for t, i in added.items()}
    pieces = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    order = np.argsort(pairs)
    arrays = {
        "pairs": pairs[order], "ranks": order.astype(np.int64), "merged": merged[order],
        "letters": np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64),
        "offsets": np.cumsum([0, *map(len, pieces)]), "spelled": np.frombuffer(b"".join(pieces), np.uint8),
    }
    return arrays, added


def _alternating(hit: np.ndarray) -> np.ndarray:
    """Of neighbouring places that are ``hit``, the first, the third and so on, as merged pairs don't overlap."""
    at = np.flatnonzero(hit)
    first = np.ones(len(at), bool)
    first[1:] = np.diff(at) > 1
    begins = at[np.flatnonzero(first)][np.cumsum(first) - 1]
    return at[(at - begins) % 2 == 0]


def merge_words(vocabulary: dict[str, np.ndarray], data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of words that follow one another in ``data``, and how many each has.

    In every word the pair of the lowest rank is merged wherever it occurs, until none is left.
    """
    pairs, ranks, merged = (vocabulary[k] for k in ("pairs", "ranks", "merged"))
    ids = vocabulary["letters"][data]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rank, joint = np.full(len(ids), _NEVER), np.zeros(len(ids), np.int64)
    changed = np.arange(len(ids))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(ids):
        # Only pairs with a part that was just merged have to be looked up again.
        rank[changed] = _NEVER
        changed = changed[changed < len(ids) - 1]
        changed = changed[owner[changed] == owner[changed + 1]]
        wanted = (ids[changed] << 32) | ids[changed + 1]
        found = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        known = pairs[found] == wanted
        changed, found = changed[known], found[known]
        rank[changed], joint[changed] = ranks[found], merged[found]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
        final = lowest == _NEVER
        at = _alternating((rank == lowest) & ~final)
        ids[at] = joint[at]
        done.append((owner[final], ids[final]))
        stays = ~final
        stays[at + 1] = False
        at = np.cumsum(stays)[at] - 1
        changed = np.concatenate([at, at[at > 0] - 1])
        ids, owner, rank, joint = ids[stays], owner[stays], rank[stays], joint[stays]
    owners, tokens = (np.concatenate(x) for x in zip(*done)) if done else (np.empty(0, np.int64),) * 2
    order = np.argsort(owners, kind="stable")
    return tokens[order], np.bincount(owners, minlength=len(sizes))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all items of several stretches, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _numbered(words: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The place of each word among the distinct ones, and those."""
    coded = pa.array(words, pa.large_string()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


class Encoder:
    """Encodes words by the compiled transducer, and by merging where it has none."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words one after another, and how many each word has."""
        numbers, distinct = _numbered(words)
        bounds = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
        data = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
        starts, sizes = bounds[:-1], np.diff(bounds)
        places = find_words(self.arrays, data, starts, sizes)
        new = np.flatnonzero(places < 0)
        fresh, amounts = merge_words(self.arrays, data[_spans(starts[new], sizes[new])], sizes[new])
        firsts, counts = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        firsts[new], counts[new] = np.cumsum(amounts) - amounts, amounts
        old = np.flatnonzero(places >= 0)
        offsets = self.arrays["word_offsets"]
        firsts[old] = offsets[places[old]] + len(fresh)
        counts[old] = offsets[places[old] + 1] - offsets[places[old]]
        listed = np.concatenate([fresh, self.arrays["word_ids"]]).astype("<u4")
        return listed[_spans(firsts[numbers], counts[numbers])], counts[numbers]


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def frequent_words(docs: DataFrame, splitter_parts: tuple, text: str = "text", most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``most``.

    A task keeps ``COUNTED_WORDS`` counts at a time and lowers them all by the next largest one when
    there are many more, so it finds every word that makes up more than one in so many of its words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counts = WordSplitter(*splitter_parts), Counter()

        def shortened(most_kept: int) -> Counter:
            kept = counts.most_common(most_kept + 1)
            least = kept.pop()[1] if len(kept) > most_kept else 0
            return Counter({w: n - least for w, n in kept if n > least})

        for batch in batches:
            for part in _slices(batch.column(0).to_pylist()):
                numbers, distinct = _numbered(list(chain.from_iterable(map(splitter.words, part))))
                for word, n in zip(distinct.to_pylist(), np.bincount(numbers, minlength=len(distinct)).tolist()):
                    counts[word] += n
                if len(counts) > 2 * COUNTED_WORDS:
                    counts = shortened(COUNTED_WORDS)
        counts = shortened(COUNTED_WORDS)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    found = docs.select(text).where(F.col(text) != "").mapInArrow(counted, "word string, n long")
    # Words are ranked by classes of about equal frequency, so only those that are wanted reach the driver.
    ranked = cut_lineage(found.groupBy("word").agg(F.sum("n").alias("n")).select("word", F.floor(20 * F.log2("n")).alias("class")))
    sizes = ranked.groupBy("class").count().orderBy(F.desc("class")).collect()
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["class"]
    return [] if least is None else [r["word"] for r in ranked.where(F.col("class") >= least).select("word").collect()]


def _write_arrays(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Write the arrays to one file in the shared folder and send it to every executor; returns the file's name."""
    head = json.dumps({name: [str(a.dtype), len(a)] for name, a in arrays.items()}).encode()
    body = b"".join(a.tobytes().ljust(-(-a.nbytes // 8) * 8, b"\0") for a in arrays.values())
    head = head.ljust(-(-len(head) // 8) * 8)
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{scratch_path(spark, 'lexicon')}/{name}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(len(head).to_bytes(8, "little") + head + body))
    out.close()
    spark.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=2)
def _mapped_arrays(name: str) -> dict[str, np.ndarray]:
    file = np.memmap(SparkFiles.get(name), np.uint8, "r")
    at = 8 + int(file[:8].view("<i8")[0])
    arrays = {}
    for key, (kind, size) in json.loads(bytes(file[8:at])).items():
        bytes_ = size * np.dtype(kind).itemsize
        arrays[key] = file[at : at + bytes_].view(kind)
        at += -(-bytes_ // 8) * 8
    return arrays


class BytePairCodec:
    """A byte-level BPE vocabulary with the frequent words of ``docs`` compiled, ready on every executor.

    ``vocabulary`` is the path, on the driver, of a file in the JSON form of the tokenizers library.
    Strings of special tokens inside texts become those tokens, and nothing is added or cut off.
    """

    def __init__(self, docs: DataFrame, vocabulary: str, text: str = "text"):
        arrays, special = read_vocabulary(vocabulary)
        self.splitter = (split_patterns(), list(special))
        common = sorted({w.encode() for w in frequent_words(docs, self.splitter, text)} - {t.encode() for t in special})
        sizes = np.array([len(w) for w in common], np.int64)
        ids, counts = merge_words(arrays, np.frombuffer(b"".join(common), np.uint8), sizes)
        coded = dict(zip(common, np.split(ids, np.cumsum(counts)[:-1]))) | {t.encode(): [i] for t, i in special.items()}
        words = sorted(coded)
        arrays |= compile_words(words)
        arrays["word_offsets"] = np.cumsum([0, *(len(coded[w]) for w in words)])
        arrays["word_ids"] = np.array([i for w in words for i in coded[w]], np.int64)
        self.file = _write_arrays(docs.sparkSession, arrays)

    def encode(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``key`` and the packed ``ids`` of each text; null and empty texts have none."""
        file, splitter_parts = self.file, self.splitter

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, splitter = Encoder(_mapped_arrays(file)), WordSplitter(*splitter_parts)
            for batch in batches:
                at = 0
                for part in _slices(batch.column(1).to_pylist()):
                    words = [splitter.words(t) for t in part]
                    ids, counts = encoder.encode(list(chain.from_iterable(words)))
                    ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, words)])]
                    packed = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(packed, pa.binary())], [key, "ids"])
                    at += len(part)

        named = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
        return named.mapInArrow(encoded, T.StructType([named.schema[key], T.StructField("ids", T.BinaryType())]))

    def decode(self, encoded: DataFrame, ids: str = "ids") -> DataFrame:
        """``encoded`` with the ``text`` of its packed ids; bytes that are no character become U+FFFD."""
        file, names = self.file, [c for c in encoded.columns if c != "text"]

        def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrays = _mapped_arrays(file)
            spelled, offsets = arrays["spelled"].tobytes(), arrays["offsets"].tolist()
            pieces = [spelled[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    packed = part.column(names.index(ids)).to_pylist()
                    texts = [b"".join(map(pieces.__getitem__, np.frombuffer(p or b"", "<u4").tolist())).decode("utf-8", "replace") for p in packed]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, "text"])

        rows = encoded.select(*names)
        return rows.mapInArrow(decoded, T.StructType([*rows.schema, T.StructField("text", T.StringType())]))


def document_byte_bpe(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of every document, with digests of their ids and of the text decoded from them.

    ``tokenizers`` is the folder with the vocabulary; by default, that of ``TOKENIZER_DIR``.
    """
    docs = read_documents(spark, source_dir)
    codec = BytePairCodec(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = codec.decode(codec.encode(docs))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
