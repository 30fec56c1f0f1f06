"""Find test items inside training documents.

A short item inside a long document has little of the document's text, so resemblance says
nothing; what counts is the share of the item's own shingles (runs of five words) that the
document has.  Items are grouped by size, and each size gets a MinHash sketch just long
enough: an item with ``n`` shingles, of which at most ``m`` may be missing, is represented by
its ``m + 1`` smallest hashes, one of which every containing document must have.  Documents
that have one are checked on all the item's shingles.  An item of fewer than five words is
searched as one run of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.llm.text import hashes, joined_hashes, read_documents, words
from pinpoint.session import cut_lineage

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Rows of item hashes or document keys, of under 50 bytes each, that every task may hold.
BROADCAST_ROWS = 1_000_000


def _bounded(table: DataFrame) -> DataFrame:
    """``table``, written once, and sent whole to every task if it is small enough for that."""
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def word_runs(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` (columns ``key`` and ``text``) as ``key`` and ``runs_1`` to ``runs_5``: the hashes of all runs of so many words."""
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    single = docs.select("key", hashes(words(lower)).alias("one"))
    double = single.select("key", "one", joined_hashes(F.col("one"), 1).alias("two"))
    four = double.select("key", "one", "two", joined_hashes(F.col("two"), 2).alias("four"))

    def longer(runs: str, width: int) -> Column:
        """Runs of ``width`` words, each with the word that follows it."""
        return F.transform(whole(runs, width + 1), lambda x, i: F.xxhash64(x.bitwiseXOR(F.shiftleft(F.get("one", i + width), 1))))

    def whole(runs: str, width: int) -> Column:
        return F.slice(runs, F.lit(1), F.greatest(F.size("one") - (width - 1), F.lit(0)))

    runs = [F.col("one"), whole("two", 2), longer("two", 2), whole("four", 4), longer("four", 4)]
    return four.select("key", *[r.alias(f"runs_{width}") for width, r in enumerate(runs, 1)])


def with_shingles(docs: DataFrame, text: str, widths: list[int]) -> DataFrame:
    """``docs`` (columns ``key`` and ``text``) as ``key`` and ``shingles``: the hashes of all runs of ``widths`` words."""
    return word_runs(docs, text).select("key", F.concat(*[F.col(f"runs_{w}") for w in widths]).alias("shingles"))


def item_sketches(items: DataFrame, containment: float, item: str, text: str) -> DataFrame:
    """Each item's distinct shingles: ``item``, their ``width`` and number ``n``, ``shingle``, and whether the sketch has it.

    Shingles have five words, or all words of a shorter item.  Items with equal texts are kept
    apart.  Items without a key or a word are never found.
    """
    named = items.select(F.col(item).alias("key"), text).where(F.col("key").isNotNull())
    width = F.least(F.size("runs_1"), F.lit(SHINGLE_WORDS))
    own = F.get(F.array(*[F.col(f"runs_{w}") for w in range(1, SHINGLE_WORDS + 1)]), F.greatest(width - 1, F.lit(0)))
    sets = word_runs(named, text).select("key", width.alias("width"), F.sort_array(F.array_distinct(own)).alias("shingles"))
    sized = sets.select("key", "width", "shingles", F.size("shingles").alias("n"))
    sketch = F.floor((1 - containment) * F.col("n") + 1e-9) + 1
    rows = sized.select(F.col("key").alias("item"), "width", "n", sketch.alias("sketch"), F.posexplode_outer("shingles").alias("rank", "shingle"))
    return rows.where(F.col("n") > 0).select("item", "width", "n", "shingle", (F.col("rank") < F.col("sketch")).alias("sketched"))


def find_contained(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, item: str = "item_id", text: str = "text"
) -> DataFrame:
    """The texts of ``docs`` that have at least ``containment`` of an item's shingles.

    Returns ``text_key`` (see ``text_key``), ``item`` and ``containment``, once per different
    text.  Case is ignored.  Null and empty texts contain nothing.
    """
    sketches = cut_lineage(item_sketches(items, containment, item, text))
    # At most five widths; those that no item has are not looked for in the documents.
    widths = sorted({SHINGLE_WORDS, *[r["width"] for r in sketches.select("width").distinct().collect()]})
    keyed = docs.select(text_key(text).alias("key"), text)
    # An outer explode: for an inner one Spark filters on the array's size first, below the steps that make the array.
    probes = _bounded(sketches.where("sketched").select("item", "shingle"))
    runs = with_shingles(keyed, text, widths).select("key", F.explode_outer("shingles").alias("shingle"))
    candidates = cut_lineage(runs.join(probes, "shingle").select("key", "item").distinct())
    suspects = keyed.join(_bounded(candidates.select("key").distinct()), "key", "left_semi")
    found = with_shingles(suspects, text, widths).select("key", F.explode_outer(F.array_distinct("shingles")).alias("shingle"))
    shared = found.join(_bounded(sketches.select("item", "shingle", "n")), "shingle").select("key", "item", "n", "shingle").distinct()
    counted = shared.groupBy("key", "item", "n").agg(F.count("*").alias("shared")).join(candidates, ["key", "item"], "left_semi")
    share = F.col("shared") / F.col("n")
    return counted.where(share >= containment - 1e-9).select(F.col("key").alias("text_key"), "item", share.alias("containment"))


def text_key(text: str) -> Column:
    """What identifies a text among the documents, so that copies are searched and removed alike."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def remove_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, text: str = "text") -> DataFrame:
    """``docs`` without those that contain a test item."""
    leaked = _bounded(find_contained(docs, items, containment, text=text).select(F.col("text_key").alias("leaked_text")).distinct())
    return docs.join(leaked, text_key(text) == leaked["leaked_text"], "left_anti")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with a benchmark item in it, and how much of the item it has."""
    docs = read_documents(spark, source_dir)
    leaks = _bounded(find_contained(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))
    named = docs.select("doc_id", text_key("text").alias("text_key"))
    return named.join(leaks, "text_key").select("doc_id", F.col("item").alias("item_id"), "containment")
