"""Turn raw documents into a training mix, one written stage after another.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame.  What it returns is
written as Parquet and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.llm.decontamination import remove_contaminated
from pinpoint.llm.mixing import mixed_documents, plan_mix
from pinpoint.llm.near_duplicates import find_near_duplicates
from pinpoint.llm.secrets import redact_secrets
from pinpoint.llm.text import read_documents
from pinpoint.llm.toxicity import fit_toxicity, score_toxicity
from pinpoint.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on the labelled ones, finds toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = find_near_duplicates(docs).where(F.col("key") != F.col("component_id")).select(F.col("key").alias("doc_id"))
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets by a mark and count the characters anew; every document stays."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources have their target shares."""
    return mixed_documents(docs, plan_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the documents and return the mix."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
