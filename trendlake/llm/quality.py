"""Text quality by a sparse ensemble of readable rules.

A random forest of shallow trees is grown over a few statistics of the text. Every path
from a root to a node becomes a rule: a conjunction of comparisons, such as "few letters and
many repeated words". A logistic regression with a lasso penalty then keeps the few rules that
matter and weighs them. The result is one column expression, so scoring is a plain projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.sampling import bounded_sample
from trendlake.llm.tables import stored

#: Labelled documents of each class to learn from, at most.
SAMPLE = 4000
TREES = 24
DEPTH = 3
#: Strength of the lasso penalty; a larger one keeps fewer rules.
PENALTY = 0.002
GOOD = 0.3

#: One comparison of a rule: statistic, whether it must lie above the limit (else at most there), limit.
Test = tuple[str, bool, float]


@dataclass
class Model:
    #: Rules with their weights, and the log odds of a text that meets none.
    rules: list[tuple[tuple[Test, ...], float]]
    bias: float


def statistics(text: Column) -> dict[str, Column]:
    """What rules may look at, by name; null counts as an empty text. Shares are of characters unless said otherwise."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(text), r"\s+")

    def share(of: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, f"{of}+", "")) / size

    return {
        "characters": F.length(text).cast("double"),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "letters": share(r"\p{L}"),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{Nd}"),
        "stops": share(r"[.,;:?]"),
        "symbols": share(r"[^\p{L}\p{Nd}\s.,;:?]"),
        "line_ends": share(r"\n"),
    }


def paths(trees: str, names: list[str]) -> list[tuple[Test, ...]]:
    """The distinct rules of a forest's printed trees: the comparisons on the way to every node."""
    rules, way = {}, []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", trees, re.M):
        # The first comparison of a tree is indented by four spaces, each further level by one more.
        way = [*way[:len(indent) - 4], (names[int(feature)], sign == ">", float(limit))]
        rules[tuple(sorted(set(way)))] = None
    return list(rules)


def met(rule: tuple[Test, ...], held: dict[str, Column]) -> Column:
    """Whether a text meets all comparisons of a rule."""
    return reduce(and_, [held[name] > limit if above else held[name] <= limit for name, above, limit in rule])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most about ``sample`` documents of each class are used, weighed by how many they stand for. Labels of
    other values count as missing. With one class only, or none, every text gets the same score.
    """
    given = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality")).distinct()
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    chosen, counts = bounded_sample(given.join(texts.select("doc_id"), "doc_id", "left_semi"), "quality", sample)
    if len(counts) < 2:
        return Model([], 5.0 if 1.0 in counts else -5.0 if counts else 0.0)
    names = list(statistics(F.col("text")))
    weight = reduce(lambda held, k: held.when(F.col("quality") == k, max(1.0, counts[k] / sample)), counts, F.when(F.lit(False), 0.0))
    # The sample is bounded, so it goes to the texts and no text is shuffled to it.
    rows = stored(texts.join(F.broadcast(chosen), "doc_id").select("quality", weight.alias("weight"), *[
        column.alias(name) for name, column in statistics(F.col("text")).items()]).coalesce(4), "quality-sample")
    forest = RandomForestClassifier(labelCol="quality", weightCol="weight", featuresCol="held", numTrees=TREES, maxDepth=DEPTH,
                                    featureSubsetStrategy="onethird", subsamplingRate=0.5, seed=7)
    grown = forest.fit(rows.withColumn("held", array_to_vector(F.array(*names))))
    rules = paths(grown.toDebugString, names)
    if not rules:
        return Model([], 0.0)
    held = {name: F.col(name) for name in names}
    marks = stored(rows.select("quality", "weight", F.array(*[met(rule, held).cast("double") for rule in rules]).alias("marks")),
                   "quality-rules").select("quality", "weight", array_to_vector("marks").alias("held"))
    lasso = LogisticRegression(labelCol="quality", weightCol="weight", featuresCol="held", elasticNetParam=1.0, regParam=PENALTY,
                               maxIter=100)
    fitted = lasso.fit(marks)
    weighed = zip(rules, fitted.coefficients.toArray().tolist())
    return Model([(rule, value) for rule, value in weighed if value], float(fitted.intercept))


def score(model: Model, held: dict[str, Column]) -> Column:
    """The chance that a text is good, compiled from the rules: 0 to 1."""
    odds = reduce(add, [F.when(met(rule, held), value).otherwise(0.0) for rule, value in model.rules], F.lit(model.bias))
    return 1 / (1 + F.exp(-odds))


def scored(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """(key, quality) for every row, from the whole text alone.

    A null text gets the score of an empty one. Repeated rows get the same score; an empty table gives an
    empty result.
    """
    names = statistics(F.col("text"))
    held = docs.select(key, F.struct(*[column.alias(name) for name, column in names.items()]).alias("__held"))
    return held.select(key, score(model, {name: F.col(f"__held.{name}") for name in names}).alias("quality"))
