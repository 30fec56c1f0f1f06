"""Column expressions over document text, shared by the corpus operators.

A word is a run of characters other than space, tab, newline, vertical tab, form
feed and carriage return.  All expressions read whole texts and take null as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_count(text: Column) -> Column:
    """The number of words of a text, as a long."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def hashes(items: Column) -> Column:
    """A 64-bit hash of each item of an array."""
    return F.transform(items, lambda item: F.xxhash64(item))


def joined_hashes(hashed: Column, gap: int) -> Column:
    """The hash of each item together with the one ``gap`` places later.

    Applied to the hashes of runs of ``gap`` words it gives those of runs of ``2 * gap``.
    Runs that reach past the end of the array are hashed as if it went on with zeros.
    ``hashed`` must be a column of its own, not an expression, or it is computed anew for
    every item.
    """
    return F.transform(
        hashed,
        lambda x, i: F.xxhash64(x.bitwiseXOR(F.shiftleft(F.coalesce(F.get(hashed, i + gap), F.lit(0)), 1))),
    )
