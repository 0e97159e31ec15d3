"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed byte n-grams. Embeddings and the
softmax layer are learned together by stochastic gradient descent on a bounded sample of
labelled documents. A tenth of the sample is kept aside to calibrate: a temperature makes
the probabilities honest, and answers below a probability are marked as rejected so that
accepted ones are right as often as asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import text as tx
from trendlake.llm.sampling import bounded_sample

#: Training documents per language, at most.
SAMPLE = 1000
GRAMS = (3, 5)
BITS = 14
WIDTH = 16
EPOCHS = 5
RATE = 2.0
#: The share of accepted answers that should be right.
PRECISION = 0.99
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    #: What each n-gram adds to each language's logit, temperature included.
    gains: np.ndarray
    least_score: float


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in tx.parts(batch["text"]):
            part = batch.slice(first, last - first)
            counts = np.zeros((len(part), len(GRAMS) << BITS), dtype=np.int32)
            data, bounds = tx.joined(tx.folded(part["text"]))
            for k, size in enumerate(GRAMS):
                for text, bucket in tx.gram_blocks(data, bounds, size, BITS):
                    np.add.at(counts, (text, bucket + (k << BITS)), 1)
            held = [np.flatnonzero(row) for row in counts]
            yield pa.RecordBatch.from_arrays(
                [part["lang"], pa.array([h.astype(np.int32) for h in held], pa.list_(pa.int32())),
                 pa.array([row[h] for row, h in zip(counts, held)], pa.list_(pa.int32()))], ["lang", "grams", "counts"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(docs: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from ``text`` and ``lang`` of at most ``sample`` documents per language; None without any."""
    rows, _ = bounded_sample(docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang"), "lang", sample)
    table = rows.select("text", "lang").mapInArrow(_grams, "lang string, grams array<int>, counts array<int>").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    if not languages:
        return None
    labels = np.array([languages.index(x) for x in table["lang"].to_pylist()])
    texts = [(g, c / c.sum()) for g, c in zip(table["grams"].to_numpy(), table["counts"].to_numpy())]
    texts = [(g.astype(np.int64), c) for g, c in texts]
    random = np.random.default_rng(7)
    order = random.permutation(len(texts))
    aside, used = order[:len(order) // 10], order[len(order) // 10:]
    vectors = random.uniform(-1, 1, (len(GRAMS) << BITS, WIDTH)) / WIDTH
    weights = np.zeros((WIDTH, len(languages)))
    steps, step = EPOCHS * len(used), 0
    for _ in range(EPOCHS):
        for i in random.permutation(used):
            grams, share = texts[i]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = share @ vectors[grams]
            error = _softmax(mean @ weights)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            vectors[grams] -= rate * share[:, None] * back
    gains = vectors @ weights
    heat, least = 1.0, 0.0
    held = [i for i in aside if len(texts[i][0])]
    if held:
        logits = np.array([texts[i][1] @ gains[texts[i][0]] for i in held])
        loss = lambda t: -np.log(_softmax(logits * t)[np.arange(len(held)), labels[held]] + 1e-9).mean()
        heat = min(np.geomspace(0.1, 10, 41), key=loss)
        score = _softmax(logits * heat)
        best = np.argsort(-score.max(axis=1))
        right = np.cumsum((score.argmax(axis=1) == labels[held])[best]) / np.arange(1, len(held) + 1)
        good = np.flatnonzero(right >= PRECISION)
        least = float(score.max(axis=1)[best][good[-1]]) if len(good) else 1.0
    return Model(languages, (gains * heat).astype(np.float32), least)


def _named(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in tx.parts(batch["text"]):
            part = batch.slice(first, last - first)
            names, scores = [UNKNOWN] * len(part), np.zeros(len(part))
            if model:
                sums = np.zeros((len(part), len(model.languages)))
                count = np.zeros(len(part))
                data, bounds = tx.joined(tx.folded(part["text"]))
                for k, size in enumerate(GRAMS):
                    for text, bucket in tx.gram_blocks(data, bounds, size, BITS):
                        count += np.bincount(text, minlength=len(part))
                        for j in range(len(model.languages)):
                            sums[:, j] += np.bincount(text, model.gains[bucket + (k << BITS), j], len(part))
                chance = _softmax(sums / np.maximum(count, 1)[:, None])
                lettered = np.array(part["lettered"])
                names = [model.languages[j] if ok else UNKNOWN for j, ok in zip(chance.argmax(axis=1), lettered)]
                scores = np.where(lettered, chance.max(axis=1), 0.0)
            accepted = np.array([n != UNKNOWN for n in names], bool) & (scores >= (model.least_score if model else 0))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])


def identified(docs: DataFrame, model: Model | None) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1) and accepted.

    Only ``text`` is read for the answer. A text that is null or has no letter is ``und``
    with score 0; so is every text if there was nothing to learn from. Repeated rows get
    the same answer; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(partial(_named, model=model), "doc_id long, lang_pred string, score double, accepted boolean")
