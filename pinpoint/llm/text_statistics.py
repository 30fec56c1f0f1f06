"""Per-document statistics that quality rules and quality models are built on.

Everything is a column expression, so the statistics of a text are computed in the
scan's own tasks and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpoint.llm.text import hashes, joined_hashes, words

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DETAILS = ["n_chars_all", "n_letters", "n_upper", "n_marks", "n_digits", "n_lines", "n_distinct_words"]


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice, from the column of window hashes.

    Sorting (hash, position) pairs puts equal windows side by side.  Their positions in
    text order then cover ``REPEAT_WINDOW`` words each, less where they overlap.  Only
    texts that repeat a window are sorted.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = F.transform(
        F.array(placed),
        lambda s: F.filter(
            s,
            lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]),
        ),
    )
    starts = F.sort_array(F.transform(F.get(found, F.lit(0)), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(REPEAT_WINDOW), i - s["last"])).alias("n")),
    )["n"]
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, covered).otherwise(F.lit(0))


def with_text_statistics(docs: DataFrame, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``carry`` of ``docs`` (all, if None) as one struct ``row``, beside the statistics.

    ``n_words``: words; ``word_chars``: code points in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in 8-word windows found at least twice; and those of
    ``DETAILS``.  A null or empty text has zeros.  The input's columns stay inside
    ``row``, so no name can clash.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(body, F.lit(pattern)).cast("long")

    read = docs.select(
        F.struct(*(docs.columns if carry is None else carry)).alias("row"),
        words(body).alias("w"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        count(SYMBOLS).alias("n_symbols"),
        F.char_length(body).cast("long").alias("n_chars_all"),
        count("[\\p{L}\\p{M}]").alias("n_letters"),
        count("\\p{Lu}").alias("n_upper"),
        count("[.,;:!?]").alias("n_marks"),
        count("[0-9]").alias("n_digits"),
    )
    counts = ["row", "n_symbols", "n_chars_all", "n_letters", "n_upper", "n_marks", "n_digits"]
    hashed = read.select(
        *counts,
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashes(F.col("w")).alias("h"),
    )
    counts += ["n_words", "word_chars", "n_lines", "n_dup_lines"]
    pairs = hashed.select(
        *counts, F.size(F.array_distinct("h")).cast("long").alias("n_distinct_words"), joined_hashes(F.col("h"), 1).alias("h")
    )
    counts += ["n_distinct_words"]
    fours = pairs.select(*counts, joined_hashes(F.col("h"), 2).alias("h"))
    eights = fours.select(*counts, joined_hashes(F.col("h"), 4).alias("h"))
    whole = F.greatest(F.col("n_words") - (REPEAT_WINDOW - 1), F.lit(0)).cast("int")
    windows = eights.select(*counts, F.slice("h", F.lit(1), whole).alias("h"))
    return windows.select("row", *COUNTS[:4], _repeated_words(F.col("h")).cast("long").alias("n_repeat_words"), *DETAILS)
