"""A quality classifier made of rules that people can read.

Shallow trees are grown on the statistics of labelled texts.  Every path from a root to a
node is a rule: a conjunction of thresholds.  A lasso-penalised logistic regression keeps
the few rules that matter and weighs them, and the result is compiled into one Spark
column expression, so scoring runs inside the scan without Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.llm.labels import fold, labelled_sample
from pinpoint.llm.text import read_documents
from pinpoint.llm.text_statistics import with_text_statistics
from pinpoint.session import cut_lineage

#: Name: (measure, what it is a share of).  A text without any has 0.
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = [*SHARES, "n_words"]

Condition = tuple[str, str, float]


@dataclass(frozen=True)
class RuleModel:
    """Log odds of good quality: ``base`` plus the weight of each rule that holds."""

    base: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The probability of good quality, over the columns of ``FEATURES``."""
        odds = F.lit(self.base)
        for rule, weight in self.rules:
            odds = odds + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def holds(rule: tuple[Condition, ...]) -> Column:
    """Whether every condition of a rule is met."""
    met = F.lit(True)
    for feature, sign, threshold in rule:
        met = met & (F.col(feature) <= threshold if sign == "<=" else F.col(feature) > threshold)
    return met


def tree_rules(tree: str) -> list[tuple[Condition, ...]]:
    """The paths from the root to every other node of a tree, from its ``toDebugString``."""
    rules, path = [], []
    for indent, feature, sign, threshold in re.findall(r"(?m)^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", tree):
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), (FEATURES[int(feature)], sign, float(threshold)))]
        rules.append(tuple(condition for _, condition in path))
    return rules


def fit_rules(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit a rule model to ``examples``, which has the columns of ``FEATURES`` and a 0/1 ``label``.

    With no examples every text scores one half, and with one label only, near that label.
    """
    examples = examples.select(*[F.col(f).cast("double").alias(f) for f in FEATURES], F.col("label").cast("double").alias("label"))
    n, good = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(math.log((good + 1) / (n - good + 1)), ())
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=5, subsamplingRate=0.7, featureSubsetStrategy="sqrt", seed=1
    ).fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    held = examples.select("label", F.array(*[holds(r).cast("double") for r in rules]).alias("held"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(held.select("label", array_to_vector("held").alias("features")))
    weighed = tuple((rule, float(w)) for rule, w in zip(rules, model.coefficients.toArray()) if w)
    return RuleModel(float(model.intercept), weighed)


def text_features(docs: DataFrame, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """``row`` (the columns ``carry`` of ``docs``, all if None) and the columns of ``FEATURES``."""
    shares = [(F.col(a) / F.greatest(F.col(b), F.lit(1))).alias(name) for name, (a, b) in SHARES.items()]
    return with_text_statistics(docs, carry, text).select("row", "n_words", *shares)


def score_quality(features: DataFrame, model: RuleModel) -> DataFrame:
    """The rows of ``text_features`` with ``score`` from 0 to 1, and ``predicted``, 1 from one half up.

    Null and empty texts have zero statistics and are scored like any other.
    """
    scored = features.select("row", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality_scores(spark: SparkSession, source_dir: str, folds: int = 3, held_out: int = 1, examples: int = 20_000) -> DataFrame:
    """Every document's quality score, learned from at most ``examples`` labels outside the held-out fold."""
    features = cut_lineage(text_features(read_documents(spark, source_dir), ["doc_id"]))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    learned = labelled_sample(labels.where(fold(F.col("doc_id"), folds) != held_out), "quality", examples)
    joined = features.join(learned, features["row.doc_id"] == learned["label_key"]).select(*FEATURES, "label")
    scored = score_quality(features, fit_rules(cut_lineage(joined.coalesce(1))))
    key = F.col("row.doc_id")
    return scored.select(key.alias("doc_id"), (fold(key, folds) == held_out).alias("held_out"), "score", "predicted")
