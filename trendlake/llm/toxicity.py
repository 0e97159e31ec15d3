"""Toxicity by weak supervision: many voters, a label model and a linear classifier.

Voters are insults of a lexicon, typographic patterns, and subwords that mark labelled
toxic documents, so that insults of any language count, short or long. The label model
estimates how accurate each voter is, starting from the given labels, and from how often two
of them agree over the whole corpus which are correlated, such as overlapping subwords; those
share one vote. The votes alone then give each document of a bounded sample, labelled or
not, its chance of being toxic, so a wrong label is outvoted. A logistic regression learns
from these chances, is calibrated on given labels and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import text as tx
from trendlake.llm.sampling import bounded_sample

#: Labelled documents per class, and documents for the classifier, at most.
SAMPLE = 4000
#: Common English insults.
INSULTS = ("clown", "coward", "cretin", "disgusting", "dumbass", "fool", "garbage", "idiot", "imbecile", "jerk", "loser",
           "moron", "parasite", "pathetic", "pig", "scum", "stupid", "trash", "vermin", "worthless")
#: Shouting, rows of exclamation marks, and censored words.
PATTERNS = (r"\b[A-Z]{4,}\b.*\b[A-Z]{4,}\b", r"!{3,}", r"\b\w\*{2,}\w*\b")
#: Subwords are runs of so many bytes, the first so many bytes of longer words, and whole words. Each kind has
#: 2**BITS buckets, so many that a rare mark seldom shares one with a common subword.
GRAMS = (4, 6, 9)
BEGINNINGS = (5, 7, 9)
KINDS = len(GRAMS) + len(BEGINNINGS) + 1
BITS = 20
#: Subwords that vote, how many of them a toxic document should have, and subwords that the classifier may weigh.
SUBWORD_VOTERS = 128
VOTERS_EACH = 3
FEATURES = 1024
LEAST_ODDS = 8.0
LEAST_DOCS = 4
#: Voters count as correlated above this correlation, beyond what toxicity explains.
CORRELATED = 0.5
#: What a document without a label counts beside a labelled one when voters are judged.
UNLABELLED = 0.1
TOXIC = 0.7
#: Text handled at once, in bytes; its hashed subwords take some hundred times that.
BLOCK_BYTES = 1 << 18


@dataclass
class Model:
    #: Hashed subwords that are features; INSULTS and PATTERNS are the features before them.
    subwords: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray | None = None
    bias: float = 0.0

    @property
    def features(self) -> int:
        return len(INSULTS) + len(PATTERNS) + len(self.subwords)

    @cached_property
    def numbers(self) -> np.ndarray:
        """Feature number of each hashed subword, or -1. Each worker builds it, since it is much larger than the model."""
        numbers = np.full(KINDS << BITS, -1, np.int32)
        numbers[self.subwords] = np.arange(self.features - len(self.subwords), self.features)
        return numbers


def _subwords(low: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Kind by kind, the texts' numbers and the hashed subwords in them; very long texts give a kind in several blocks."""
    data, bounds = tx.joined(low)
    for kind, size in enumerate(GRAMS):
        for text, bucket in tx.gram_blocks(data, bounds, size, BITS):
            yield kind, text, bucket + (kind << BITS)
    words = tx.Words(low)
    text = np.repeat(np.arange(len(low)), np.diff(words.first))
    for kind, size in enumerate(BEGINNINGS, len(GRAMS)):
        longer = words.ends - words.starts > size
        value = np.zeros(np.count_nonzero(longer), dtype=np.uint64)
        for k in range(size):
            value = value * np.uint64(257) + data[words.starts[longer] + k]
        yield kind, text[longer], (tx.mixed(value) >> np.uint64(64 - BITS)).astype(np.int64) + (kind << BITS)
    yield KINDS - 1, text, (words.hashes >> np.uint64(64 - BITS)).astype(np.int64) + (KINDS - 1 << BITS)


def _hits(texts: pa.Array, model: Model) -> np.ndarray:
    """(text, feature) pairs, each once, in order."""
    low = tx.folded(texts)
    pairs = []
    for k, word in enumerate(INSULTS):
        pairs.append((np.flatnonzero(pc.match_substring(low, word)), k))
    for k, pattern in enumerate(PATTERNS, len(INSULTS)):
        pairs.append((np.flatnonzero(pc.match_substring_regex(pc.fill_null(texts, ""), pattern)), k))
    keys = [rows * model.features + k for rows, k in pairs]
    for _, text, subword in _subwords(low):
        number = model.numbers[subword]
        held = number >= 0
        keys.append(np.unique(text[held] * model.features + number[held]))
    return np.stack(np.divmod(np.unique(np.concatenate(keys)), model.features), axis=1).astype(np.int64)


def _subword_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each subword, in how many toxic and clean documents of the partition it stands."""
    counts = np.zeros((2, KINDS << BITS), dtype=np.int32)
    for batch in batches:
        for first, last in tx.parts(batch["text"], BLOCK_BYTES):
            part = batch.slice(first, last - first)
            toxic = np.array(part["toxic"])
            # Two kinds share no subword, so only the blocks of one kind are merged before they are counted.
            for _, blocks in groupby(_subwords(tx.folded(part["text"])), itemgetter(0)):
                keys = [np.unique(text * (KINDS << BITS) + subword) for _, text, subword in blocks]
                text, subword = np.divmod(np.unique(np.concatenate(keys)), KINDS << BITS)
                np.add.at(counts, (toxic[text], subword), 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[1, seen], pa.int64()),
                                      pa.array(counts[0, seen], pa.int64())], ["subword", "toxic", "clean"])


def _picked(marks: np.ndarray, most: int) -> list[int]:
    """Columns that together mark every row VOTERS_EACH times, as far as ``most`` columns can, greedily."""
    wanted, free, picked = np.full(len(marks), VOTERS_EACH), marks.copy(), []
    while len(picked) < most:
        gain = free[wanted > 0].sum(axis=0)
        if not len(gain) or gain.max() == 0:
            break
        best = int(gain.argmax())
        picked.append(best)
        wanted = wanted - free[:, best]
        free[:, best] = 0
    return picked


def _agreement(batches: Iterator[pa.RecordBatch], model: Model, voters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many documents of the partition each pair of voters marks; the last row and column count all documents."""
    both = np.zeros((len(voters) + 1, len(voters) + 1), dtype=np.int64)
    for batch in batches:
        for first, last in tx.parts(batch["text"], BLOCK_BYTES):
            votes = np.zeros((last - first, model.features + 1), dtype=np.float32)
            votes[tuple(_hits(batch["text"].slice(first, last - first), model).T)] = 1
            votes[:, -1] = 1
            votes = votes[:, [*voters, -1]]
            both += (votes.T @ votes).astype(np.int64)
    a, b = np.nonzero(both)
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(both[a, b])], ["a", "b", "n"])


def _features(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in tx.parts(batch["text"], BLOCK_BYTES):
            part = batch.slice(first, last - first)
            hits = _hits(part["text"], model)
            cuts = np.searchsorted(hits[:, 0], np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [part["toxic"], pa.array([hits[a:b, 1] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64()))], ["toxic", "features"])


def label_model(votes: np.ndarray, given: np.ndarray, both: np.ndarray, prior: float, turns: int = 10) -> np.ndarray:
    """The chance that each row of ``votes`` is toxic, by expectation maximisation.

    A voter marks a text or doesn't. What either says follows from how often the voter marks
    texts held toxic and others: those with a label in ``given`` (1, 0, or -1 for none), and
    to a lesser degree the others by their chance so far. The chances come from the votes alone.
    ``both`` counts, over the corpus, the texts that two voters mark (the last row and column count
    all texts): voters that agree much more than toxicity explains are correlated and share one vote.
    """
    total = max(both[-1, -1], 1)
    rate = both[-1, :-1] / total
    shared = both[:-1, :-1] / total - np.outer(rate, rate)
    spread = np.sqrt(np.outer(rate * (1 - rate), rate * (1 - rate)))
    labelled = given >= 0
    held, weight = given.astype(float), labelled.astype(float)
    for _ in range(turns):
        toxic, clean = weight * held, weight * (1 - held)
        hit = (toxic @ votes + 0.1) / (toxic.sum() + 1)
        false = (clean @ votes + 0.1) / (clean.sum() + 1)
        explained = prior * (1 - prior) * np.outer(hit - false, hit - false)
        correlated = shared - explained > CORRELATED * spread
        np.fill_diagonal(correlated, True)
        says = np.stack([np.log(hit / false), np.log((1 - hit) / (1 - false))]) / correlated.sum(axis=1)
        chance = _sigmoid(np.log(prior / (1 - prior)) + votes @ says[0] + (1 - votes) @ says[1])
        held, weight = np.where(labelled, given, chance), np.where(labelled, 1, UNLABELLED)
    return chance


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fitted(x: np.ndarray, y: np.ndarray, penalty: float, turns: int = 300) -> np.ndarray:
    """Logistic regression on soft labels by gradient descent with momentum; the last column of x is 1."""
    x, y = x.astype(np.float32, copy=False), y.astype(np.float32)
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    if not len(y):
        return w
    hold = np.full(len(w), penalty, np.float32)
    hold[-1] = 0
    rate = np.float32(4 / max(np.einsum("ij,ij->i", x, x).mean(), 1))
    for _ in range(turns):
        error = _sigmoid(x @ w) - y
        speed = 0.9 * speed - rate * (x.T @ error / max(len(y), 1) + hold * w)
        w += speed
    return w


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn to score texts. ``labels`` (doc_id, toxic) may cover some documents; ``docs`` are all that may be read.

    About ``sample`` documents at most are read of each label, and as many without one.
    """
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    given = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    # The sample is drawn on ids alone. It is bounded, so it goes to the texts and no text is shuffled to it.
    known = texts.select("doc_id").join(given, "doc_id", "left").select("doc_id", F.coalesce("toxic", F.lit(-1)).alias("toxic"))
    chosen, counts = bounded_sample(known, "toxic", sample)
    chosen = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    model = Model()
    toxic, clean = (max(min(counts.get(k, 0), sample), 1) for k in (1, 0))
    odds = F.log((F.col("toxic") + 0.1) / toxic) - F.log((F.col("clean") + 0.1) / clean)
    marks = (chosen.where("toxic >= 0").repartition(8).mapInArrow(_subword_counts, "subword long, toxic long, clean long")
             .groupBy("subword").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") >= LEAST_DOCS).withColumn("odds", odds).where(F.col("odds") > float(np.log(LEAST_ODDS)))
             .orderBy(F.desc(F.col("toxic") * F.col("odds")), "subword").limit(FEATURES).collect())
    own = model.features
    model.subwords = np.array([row["subword"] for row in marks], dtype=np.int64)
    rows = chosen.mapInArrow(partial(_features, model=model), "toxic int, features array<long>").toArrow()
    chosen.unpersist()
    x = np.zeros((len(rows), model.features + 1), dtype=np.float32)
    x[:, -1] = 1
    for i, held in enumerate(rows["features"].to_numpy()):
        x[i, held.astype(np.int64)] = 1
    truth = np.array(rows["toxic"], dtype=np.int64)
    subwords = _picked(x[truth == 1, own:-1].astype(int), SUBWORD_VOTERS)
    voters = np.array([*range(own), *(own + k for k in subwords)])
    pairs = (docs.select("text").mapInArrow(partial(_agreement, model=model, voters=voters), "a int, b int, n long")
             .groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow())
    both = np.zeros((len(voters) + 1, len(voters) + 1))
    both[pairs["a"].to_numpy(), pairs["b"].to_numpy()] = pairs["n"].to_numpy()
    prior = min(max((counts.get(1, 0) + 1) / (counts.get(0, 0) + counts.get(1, 0) + 2), 0.01), 0.5)
    posterior = label_model(x[:, voters], truth, both, prior)
    fitted = _fitted(x, posterior, 1e-4)
    labelled = truth >= 0
    if len(set(truth[labelled])) == 2:
        score = (x @ fitted)[labelled]
        scale, shift = _fitted(np.stack([score, np.ones(len(score))], axis=1), truth[labelled], 1e-4, 2000)
        fitted = fitted * scale
        fitted[-1] += shift
    model.weights, model.bias = fitted[:-1], float(fitted[-1])
    return model


def _toxicity(texts: pa.Array, model: Model) -> np.ndarray:
    hits = _hits(texts, model)
    return _sigmoid(np.bincount(hits[:, 0], model.weights[hits[:, 1]], len(texts)) + model.bias)


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in tx.parts(batch["text"], BLOCK_BYTES):
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(_toxicity(part["text"], model))], ["doc_id", "toxicity"])


def _clean(batches: Iterator[pa.RecordBatch], model: Model, most: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in tx.parts(batch["text"], BLOCK_BYTES):
            part = batch.slice(first, last - first)
            yield part.filter(pa.array(_toxicity(part["text"], model) < most))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, toxicity) for every row: 0 to 1, from the whole text alone.

    A null or empty text gets the score of a text without any mark. Repeated rows get
    the same score; an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_scored, model=model), "doc_id long, toxicity double")


def without_toxic(docs: DataFrame, model: Model, most: float = TOXIC) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``most``."""
    return docs.mapInArrow(partial(_clean, model=model, most=most), docs.schema)
