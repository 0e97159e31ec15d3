"""The quality rules: held-out rows of made-up texts, compiled scores against plain arithmetic, odd input."""

import math
import random

import pytest
from pyspark.sql import functions as F

from trendlake.llm import quality

DOCS = "doc_id long, text string"


def _text(rng, good):
    """Made-up text: plain words when good; otherwise shouted, strewn with symbols, or one word over and over."""
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 120))]
    if good:
        return " ".join(words) + "."
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(w + "#$%" for w in words), " ".join([words[0]] * len(words))])


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    labels = [(i, int(rng.random() < 0.8)) for i in range(600)]
    return [(i, _text(rng, good)) for i, good in labels], labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs, labels = corpus
    return quality.train(spark.createDataFrame(docs[:400], DOCS), spark.createDataFrame(labels[:400], "doc_id long, quality int"))


def test_held_out_texts(spark, corpus, model):
    docs, labels = corpus
    scores = {r["doc_id"]: r["quality"] for r in quality.scored(spark.createDataFrame(docs[400:], DOCS), model).collect()}
    right = [(scores[i] >= quality.GOOD) == bool(good) for i, good in labels[400:]]
    assert sum(right) >= 0.97 * len(right)
    assert 0 < len(model.rules) < 100


def test_compiled_rules_equal_plain_arithmetic(spark, corpus, model):
    docs = spark.createDataFrame([*corpus[0][:50], (900, ""), (901, None), (902, " \n "), (903, "word " * 50_000), (903, "word " * 50_000),
                                  (None, "漢字 !!! 12")], DOCS)
    held = docs.select("doc_id", *[c.alias(name) for name, c in quality.statistics(F.col("text")).items()]).collect()
    want = []
    for row in held:
        odds = model.bias + sum(weight for rule, weight in model.rules
                                if all((row[name] > limit) == above for name, above, limit in rule))
        want.append((row["doc_id"], round(1 / (1 + math.exp(-odds)), 9)))
    got = [(r["doc_id"], round(r["quality"], 9)) for r in quality.scored(docs, model).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and all(0 <= score <= 1 for _, score in got)


def test_paths_of_printed_trees():
    printed = """RandomForestClassificationModel: uid=x, numTrees=2, numClasses=2, numFeatures=2
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 1.0E-4)
      Predict: 0.0
     Else (feature 1 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    Predict: 1.0
"""
    assert quality.paths(printed, ["a", "b"]) == [(("a", False, 0.5),), (("a", False, 0.5), ("b", False, 1e-4)),
                                                  (("a", False, 0.5), ("b", True, 1e-4)), (("a", True, 0.5),)]


@pytest.mark.parametrize("labels, least, most", [([], 0.4, 0.6), ([(1, 1)], 0.9, 1), ([(1, 0), (2, None), (3, 7)], 0, 0.1)])
def test_too_few_labels(spark, labels, least, most):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], DOCS)
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert all(least <= r["quality"] <= most for r in quality.scored(docs, model).collect())
    assert quality.scored(docs.limit(0), model).collect() == []
