"""Remove passages that repeat across a corpus, keeping the earliest occurrence.

Texts are cut into overlapping units of a fixed number of words, read without regard to
case and white space. A unit starts at the first word of a line, ends at the last one, or
starts where the text itself says so: at the word whose surroundings hash lowest among its
neighbours. A passage that is repeated inside a line, at any offset, therefore has the same
units wherever it stands, which whole lines alone would not give. Lines with fewer words
than a unit are units as a whole. Units are grouped by digest over the whole corpus; the
first occurrence in the smallest document id stays, every other is removed, also from the
same document, and the removed ranges keep their offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import text as tx
from trendlake.llm.tables import stored

#: Words of a unit, and the neighbours among which one start is picked: any repeat of
#: both together is found.
UNIT_WORDS = 25
NEIGHBOURS = 20
#: Shorter lines stay, however often they occur: they are phrases such as a greeting or a closing bracket.
LINE_WORDS = 5

_NEWLINE = 0x0A


def _line_starts(words: tx.Words) -> np.ndarray:
    """For each word, whether it is the first of a line."""
    lines = np.concatenate([[0], np.cumsum(words.data == _NEWLINE)])[words.starts]
    fresh = np.ones(len(lines), dtype=bool)
    fresh[1:] = lines[1:] != lines[:-1]
    fresh[words.first[:-1][words.first[:-1] < len(lines)]] = True
    return fresh


def _short_lines(words: tx.Words, fresh: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and digest of every line of LINE_WORDS words or more, but fewer than ``size``."""
    first = np.flatnonzero(fresh)
    counts = np.diff(first, append=len(fresh))
    if not len(first):
        return first, first, np.zeros(0, np.uint64)
    place = (np.arange(len(fresh)) - np.repeat(first, counts)).astype(np.uint64)
    digests = tx.mixed(np.add.reduceat(tx.mixed(words.hashes + place), first))
    short = (counts >= LINE_WORDS) & (counts < size)
    return first[short], (first + counts - 1)[short], digests[short]


def _starts(runs: np.ndarray, left: np.ndarray, fresh: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words at which a unit of ``size`` words starts."""
    whole = left >= size
    anchors = tx.mixed(runs)
    held = np.where(whole, anchors, np.uint64(2**64 - 1))
    picked = np.zeros(len(runs), dtype=bool)
    if len(runs) >= NEIGHBOURS:
        windows = np.lib.stride_tricks.sliding_window_view(held, NEIGHBOURS)
        picked[np.arange(len(windows)) + windows.argmin(axis=1)] = True
    # The first and the last whole unit of every line.
    picked |= fresh
    ends = np.append(np.flatnonzero(fresh)[1:], len(runs)) - size
    picked[ends[ends >= 0]] = True
    return np.flatnonzero(picked & whole)


def _units(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in tx.parts(batch["text"]):
            part = batch.slice(first, last - first)
            words = tx.Words(part["text"])
            total, counts = len(words.hashes), np.diff(words.first)
            left = np.repeat(words.first[1:], counts) - np.arange(total)
            runs = np.zeros(total, dtype=np.uint64)
            for k in range(min(size, total)):
                runs[:total - k] += tx.mixed(words.hashes[k:] + np.uint64(k))
            fresh = _line_starts(words)
            at = _starts(runs, left, fresh, size)
            lines, line_ends, digests = _short_lines(words, fresh, size)
            digests = np.concatenate([tx.mixed(runs[at]), digests])
            at, until = np.concatenate([at, lines]), np.concatenate([at + size - 1, line_ends])
            text = np.searchsorted(words.first, at, "right") - 1
            base = words.bounds[text]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(text)), pa.array(words.starts[at] - base, pa.int64()),
                 pa.array(words.ends[until] - base, pa.int64()), pa.array(digests.view(np.int64))],
                ["doc_id", "begin", "end", "digest"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each row's ranges and take them out of its text."""
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            raw = (text.as_py() or "").encode()
            ranges: list[list[int]] = []
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
                if ranges and begin <= ranges[-1][1] + 1:
                    ranges[-1][1] = max(ranges[-1][1], end)
                else:
                    ranges.append([begin, end])
            kept, at = [], 0
            for begin, end in ranges:
                kept.append(raw[at:begin])
                at = end
            texts.append(b"".join([*kept, raw[at:]]).decode() if text.is_valid else None)
            removed.append([{"begin": a, "end": b} for a, b in ranges])
        spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(removed, spans_type)],
                                         ["doc_id", "text", "removed"])


def repeated_ranges(docs: DataFrame, size: int = UNIT_WORDS) -> DataFrame:
    """(doc_id, begin, end, kept_in): byte ranges of repeated units, but for the first occurrence and what overlaps it."""
    units = stored(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .mapInArrow(partial(_units, size=size), "doc_id long, begin long, end long, digest long"), "units")
    place = F.struct("doc_id", "begin", "end")
    shared = (units.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
              .where("kept < last").select("digest", F.col("kept.doc_id").alias("kept_in"), F.col("kept.end").alias("kept_end")))
    return (units.join(shared, "digest").where("doc_id <> kept_in OR begin >= kept_end")
            .select("doc_id", "begin", "end", "kept_in"))


def without_repeats(docs: DataFrame, size: int = UNIT_WORDS) -> DataFrame:
    """One row per document: doc_id, its text without repeated passages, and the ranges removed.

    ``removed`` lists (begin, end) offsets in UTF-8 bytes of the original text, ascending.
    A passage shorter than ``size`` words stays, unless it is a whole line of LINE_WORDS
    words or more. A null text stays null, and a text without repeats stays as it is. Rows without doc_id
    are neither compared nor changed; rows repeated with one doc_id are one document. An
    empty table gives an empty result.
    """
    spans = repeated_ranges(docs, size).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, "doc_id", "left")
    return rows.mapInArrow(_cut, "doc_id long, text string, removed array<struct<begin:long,end:long>>")
