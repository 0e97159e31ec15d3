"""Find benchmark items in a corpus, also with a few words changed, added or dropped.

Texts are read as strings of words. A window of an item's size is worth a look where the
text holds a short run of the item's words; a match within the allowed edits always keeps
such a run. Window and item then go through the same random walk (CGK embedding): at each
step the word under the pointer is written out, and a hash of word and step tells whether
the pointer moves on. Strings few edits apart fall into step again, so edit distance
becomes Hamming distance, and sampling a few places of several walks (bit-sampling LSH)
lets near strings collide in at least one table. Collisions are confirmed by the exact edit
distance of the item to the closest stretch of text there.

The items are searched in blocks of bounded size, each sent to every task and held against
the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import text as tx

#: Edits allowed, as a share of the item's words.
EDITS = 0.2
#: Random walks, tables for each, places sampled for a table.
WALKS = 6
TABLES = 5
PLACES = 2
LONGEST_RUN = 3
#: Characters of benchmark text that one search holds.
BLOCK_CHARS = 8_000_000

_PAD = np.uint64(0x5851F42D4C957F2D)


def _walked(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sampled words of the walks through words[start:end], for items of the given sizes; one row each, by table."""
    places = np.random.default_rng(11).random((WALKS, TABLES * PLACES))
    out = np.empty((len(starts), WALKS, TABLES * PLACES), dtype=np.uint64)
    steps = 2 * int(sizes.max(initial=0))
    for walk in range(WALKS):
        at = starts.copy()
        written = np.empty((steps, len(starts)), dtype=np.uint64)
        for step in range(steps):
            word = np.where(at < ends, words[np.minimum(at, len(words) - 1)], _PAD)
            written[step] = word
            salt = np.uint64((walk * 1_000_003 + step + 1) * 0x9E3779B97F4A7C15 % 2**64)
            at += ((word ^ salt) * np.uint64(0xD1342543DE82EF95) >> np.uint64(63)).astype(np.int64)
        chosen = (places[walk] * 2 * sizes[:, None]).astype(np.int64)
        out[:, walk] = written[chosen, np.arange(len(starts))[:, None]]
    return out.reshape(len(starts), WALKS * TABLES, PLACES)


def edit_distance_inside(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least number of word edits that turn ``item`` into some stretch of ``text``, and where that stretch ends."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(item, 1):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        new[0] = i
        row = np.minimum.accumulate(new - place) + place
    end = int(row.argmin())
    return int(row[end]), end


class Items:
    """Benchmark items prepared for the search."""

    def __init__(self, ids: list[int], texts: pa.Array):
        words = tx.Words(texts)
        self.ids, self.words, self.first = np.array(ids), words.hashes, words.first
        self.sizes = np.diff(self.first)
        self.edits = np.floor(self.sizes * EDITS + 1e-9).astype(np.int64)
        self.samples = _walked(self.words, self.first[:-1].copy(), self.first[1:], self.sizes) if len(self.words) else None
        # The longest run that the allowed edits must leave whole.
        whole = np.minimum((self.sizes - self.edits) // (self.edits + 1), LONGEST_RUN)
        self.runs = {}
        for size in range(1, LONGEST_RUN + 1):
            found = [(self.words[a:a + size], i, a - self.first[i]) for i in np.flatnonzero(whole == size)
                     for a in range(self.first[i], self.first[i + 1] - size + 1)]
            if found:
                hashes = _runs(np.concatenate([f[0] for f in found]), size)[::size]
                order = np.argsort(hashes, kind="stable")
                near = np.zeros(1 << 20, dtype=bool)
                near[hashes >> np.uint64(44)] = True
                self.runs[size] = (hashes[order], np.array([f[1] for f in found])[order], np.array([f[2] for f in found])[order], near)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row."""
    total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        total = tx.mixed(total + words[k:len(words) - size + 1 + k])
    return total


def _windows(words: tx.Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Item and start of every window that shares a run with its item at the same place; start may lie before the text."""
    chosen, starts = [], []
    for size, (hashes, item, offset, near) in items.runs.items():
        runs = _runs(words.hashes, size)
        at = np.flatnonzero(near[runs >> np.uint64(44)])
        begin, end = (np.searchsorted(hashes, runs[at], side) for side in ("left", "right"))
        counts = end - begin
        hit = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        chosen.append(item[hit])
        starts.append(np.repeat(at, counts) - offset[hit])
        # A run across two texts belongs to neither; the window's text is that of the run.
    if not chosen:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.unique(np.stack([np.concatenate(chosen), np.concatenate(starts)]), axis=1)
    return pairs[0], pairs[1]


def _matches(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in tx.parts(batch["text"]):
            part = batch.slice(first, last - first)
            words = tx.Words(part["text"])
            item, start = _windows(words, items)
            middle = np.clip(start + items.sizes[item] // 2, 0, max(len(words.hashes) - 1, 0))
            # A window that leaves its text is tried in each text it touches.
            found = {}
            touched = np.concatenate([np.clip(start, 0, None), middle, np.minimum(start + items.sizes[item], len(words.hashes)) - 1])
            text = np.searchsorted(words.first, touched, "right") - 1
            keys = np.unique(np.stack([np.tile(item, 3), np.tile(start, 3), text]), axis=1)
            for begin in range(0, keys.shape[1], 4096):
                item, start, text = keys[:, begin:begin + 4096]
                low, high = words.first[text], words.first[text + 1]
                size = items.sizes[item]
                samples = _walked(words.hashes, np.maximum(start, low), np.minimum(start + size, high), size)
                near = (samples == items.samples[item]).all(axis=2).any(axis=1)
                for k in np.flatnonzero(near):
                    i, slack = item[k], items.edits[item[k]]
                    a, b = max(start[k] - slack, low[k]), min(start[k] + size[k] + slack, high[k])
                    distance, end = edit_distance_inside(items.words[items.first[i]:items.first[i + 1]], words.hashes[a:b])
                    if distance <= slack:
                        key = (int(text[k]), int(i))
                        found[key] = min(found.get(key, (distance, a + end)), (distance, a + end))
            texts = np.array([k[0] for k in found], dtype=np.int64)
            ends = np.array([v[1] for v in found.values()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(texts)), pa.array([int(items.ids[k[1]]) for k in found], pa.int64()),
                 pa.array([v[0] for v in found.values()], pa.int64()),
                 pa.array(words.ends[ends - 1] - words.bounds[texts] if len(ends) else [], pa.int64())],
                ["doc_id", "item_id", "edits", "end"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits and end.

    edits counts the words changed, added or dropped, at most a fifth of the item's; end
    is the byte at which the closest stretch ends in the text. Takes doc_id and text,
    item_id and text; other columns are ignored. Null texts, and items without words,
    match nothing. Repeated rows of either table are searched each, and give one row per
    doc_id and item_id; rows without doc_id are left out. Empty tables give an empty result.
    """
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = []
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        prepared = Items(held["item_id"].to_pylist(), held["text"].combine_chunks())
        found.append(rows.mapInArrow(partial(_matches, items=prepared), "doc_id long, item_id long, edits long, end long"))
    return (reduce(DataFrame.union, found).groupBy("doc_id", "item_id")
            .agg(F.min(F.struct("edits", "end")).alias("best")).select("doc_id", "item_id", "best.edits", "best.end"))
