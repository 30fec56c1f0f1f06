"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its key's text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, label: str, at_most: int, key: str = "doc_id") -> DataFrame:
    """At most ``at_most`` labelled keys with their 0/1 ``label``, the same ones on every run.

    Rows without a key or with another label are left out.  A key labelled more than once
    has its largest label.
    """
    named = labels.select(F.col(key).alias("label_key"), F.col(label).cast("int").alias("label"))
    known = named.where(F.col("label_key").isNotNull() & F.col("label").isin(0, 1))
    single = known.groupBy("label_key").agg(F.max("label").alias("label"))
    return single.orderBy(F.xxhash64("label_key"), "label_key").limit(at_most)
