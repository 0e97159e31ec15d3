"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is its set of word shingles. The sketch has a fixed number of bins: in each
round every shingle is hashed to one bin and the smallest value stays; rounds go on until
all bins are full, and later rounds deal to named bins, so every coordinate fills. Two
sketches agree in a bin with the sets' Jaccard similarity as probability, concentrated as
if bins were independent, at a cost linear in the text plus the sketch.

Documents with equal sets form a class that its smallest id stands for. Classes that
agree in a whole band of bins are candidates, and links are confirmed on full sets. A
band's classes are not paired with each other: all are compared with the smallest id, then
with a few of the largest component where that left several. What still stands apart from
its region's largest component is compared with the whole region, in blocks of bounded
size that return at most one link per document. So no link that would join two components
is missed, no group is gathered in one task, and a large group of copies costs few
comparisons for each of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import text as tx
from trendlake.llm.components import connected_components
from trendlake.llm.tables import stored

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: Sketch bins, and the chance to miss a pair exactly at the threshold.
BINS = 150
MISS = 1e-4
#: More pivots for regions that one pivot leaves in several components, and the rows of a block after that.
PIVOTS = 3
BLOCK_ROWS = 512
#: Size of the bit table that tells most documents without a candidate before any text is shuffled.
FILTER_BITS = 1 << 24
FILTER_PART = 1 << 15

_EMPTY = np.uint64(2**64 - 1)


def banding(percent: int, bins: int = BINS, miss: float = MISS) -> tuple[int, int]:
    """(bands, bins per band): the widest bands that still miss pairs at the threshold with at most ``miss``."""
    for width in range(bins, 1, -1):
        if (1 - (percent / 100) ** width) ** (bins // width) <= miss:
            return bins // width, width
    return bins, 1


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values for each non-empty set of hashes."""
    filled = np.full((len(sets), bins), _EMPTY)
    flat = filled.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for turn in range(2 * bins):
        if not len(values):
            break
        seed = np.uint64((turn + 1) * 0xD1342543DE82EF95 % 2**64)
        drawn = tx.mixed(values + seed)
        to = (drawn & np.uint64(0xFFFFFFFF)) % np.uint64(bins) if turn < bins else turn - bins
        np.minimum.at(flat, owner * bins + np.asarray(to, dtype=np.int64),
                      np.uint64(turn << 32) | (drawn >> np.uint64(32)))
        full = (filled != _EMPTY).all(axis=1)
        open_ = ~full[owner]
        owner, values = owner[open_], values[open_]
    return filled


def _sketches(batches: Iterator[pa.RecordBatch], words: int, bands: int, width: int) -> Iterator[pa.RecordBatch]:
    number = tx.mixed(np.arange(1, bands + 1, dtype=np.uint64))
    for batch in batches:
        for first, last in tx.parts(batch["text"]):
            part = batch.slice(first, last - first)
            sets = tx.shingle_sets(part["text"], words)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            held = [sets[i] for i in full]
            signs, keys = [None] * len(sets), [None] * len(sets)
            if held:
                rows = sketch(held, bands * width).reshape(len(held), bands, width)
                bucket = np.zeros((len(held), bands), dtype=np.uint64)
                for k in range(width):
                    bucket = tx.mixed(bucket + rows[:, :, k])
                bucket = tx.mixed(bucket + number).view(np.int64)
                for i, s, b in zip(full, held, bucket):
                    keys[i] = b
                    signs[i] = b"".join(int(x).to_bytes(8, "big") for x in
                                        (s.sum(dtype=np.uint64), tx.mixed(s + np.uint64(len(s))).sum(dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(signs, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "signature", "bands"])


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _compared(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in tx.parts(batch["text"]):
            part = batch.slice(first, last - first)
            pivots = part["pivot_text"].dictionary_encode()
            known = tx.shingle_sets(pivots.dictionary, words)
            keep = [_similar(own, known[k], percent)
                    for own, k in zip(tx.shingle_sets(part["text"], words), pivots.indices.to_pylist())]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar on their full shingle sets; a is the pivot."""
    read = (pairs.join(texts.select(F.col("doc_id").alias("b"), "text"), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("pivot_text")), "a"))
    return read.select("a", "b", "text", "pivot_text").mapInArrow(
        partial(_compared, words=words, percent=percent), "a long, b long")


def _block_links(members: pa.Table, apart: pa.Table, words: int, percent: int) -> pa.Table:
    """For each document that stands apart, one similar member of each other component in the block."""
    found: dict[tuple[int, int], int] = {}
    if len(members) and len(apart):
        sets = tx.shingle_sets(apart["text"], words)
        values, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        ids, groups = apart["id"].to_pylist(), np.array(apart["group"])
        own_sets = tx.shingle_sets(members["text"], words)
        for own, id_, group in zip(own_sets, members["id"].to_pylist(), members["group"].to_pylist()):
            begin, end = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            counts = end - begin
            hit = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owner[hit], minlength=len(sets))
            for k in np.flatnonzero((100 * shared >= percent * (sizes + len(own) - shared)) & (groups != group)):
                found.setdefault((ids[k], group), id_)
    return pa.table({"a": pa.array([k[0] for k in found], pa.int64()), "b": pa.array(list(found.values()), pa.int64())})


def _torn(regions: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the regions that hold several components, with their component and the region's largest."""
    placed = (regions.select("region", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("region", "id", F.coalesce("component", "id").alias("group")))
    counts = placed.groupBy("region", "group").agg(F.count(F.lit(1)).alias("n"))
    torn = (counts.groupBy("region").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("members"))
            .where("members > top.n").select("region", "members", F.col("top.n").alias("largest"), F.col("top.group").alias("main")))
    return placed.join(torn, "region")


def _rest(torn: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members of different components, from comparing all that stand apart with their region."""
    read = torn.join(texts.withColumnRenamed("doc_id", "id"), "id")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    packs = F.ceil((F.col("members") - F.col("largest")) / BLOCK_ROWS).cast("int")
    block, pack = F.pmod(F.xxhash64("id"), blocks), F.pmod(F.xxhash64("id"), packs)
    columns = ["region", "block", "pack", "id", "group", "text"]
    members = (read.withColumn("block", block.cast("int"))
               .withColumn("pack", F.explode(F.sequence(F.lit(0), packs - 1))).select(*columns))
    apart = (read.where(F.col("group") != F.col("main")).withColumn("pack", pack.cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).select(*columns)
             .toDF(*columns))
    keys = ["region", "block", "pack"]
    return members.groupBy(*keys).cogroup(apart.groupBy(*keys)).applyInArrow(
        lambda left, right: _block_links(left, right, words, percent), "a long, b long")


def _marked(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch["place"].to_numpy()
        yield batch.select(["doc_id", "text"]).filter(pa.array(bits[place >> 3] >> (place & 7) & 1 == 1))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``ids``, one row each.

    A bit table of fixed size, as hashes of the ids fill it, first drops most other
    documents where they are read; the join that follows settles the rest.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    parts = (ids.select(place.alias("place")).groupBy(F.floor(F.col("place") / FILTER_PART).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % FILTER_PART).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), dtype=np.uint8)
    for row in parts:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    near = (docs.where("doc_id IS NOT NULL").withColumn("place", place)
            .mapInArrow(partial(_marked, bits=bits.reshape(-1)), "doc_id long, text string"))
    return near.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, n_shingles (distinct shingles of ``words`` words; a shorter text is one
    shingle), component_id (smallest doc_id reachable over links) and kept (whether the
    row is that document). Texts that are null or without words have no shingles and
    link with nothing. A row without doc_id can't be linked by name: it stands alone,
    with a null component_id, and is kept. Rows repeated with one doc_id all get the same
    answer. An empty table gives an empty result.
    """
    bands, width = banding(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(partial(_sketches, words=words, bands=bands, width=width),
                                      "doc_id long, n_shingles long, signature binary, bands array<long>"), "sketches")
    classes = (sketches.where("signature IS NOT NULL AND doc_id IS NOT NULL").groupBy("signature")
               .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")))
    spread = classes.select("id", F.explode("bands").alias("bucket"))
    shared = (spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("region"))
              .where("n > 1").select("bucket", "region"))
    regions = stored(spread.join(shared, "bucket").where("id <> region").select("region", "id").distinct(), "regions")
    ids = stored(regions.select(F.explode(F.array("region", "id")).alias("doc_id")).distinct(), "candidates")
    texts = stored(_texts_of(docs, ids), "candidate-texts")
    links = stored(_links(regions.select(F.col("region").alias("a"), F.col("id").alias("b")), texts, words, percent),
                   "links")
    groups = connected_components(links)
    torn = stored(_torn(regions, groups), "torn-regions")
    pivots = (torn.where("group = main").groupBy("region", F.pmod(F.xxhash64("id"), F.lit(PIVOTS)).alias("part"))
              .agg(F.min("id").alias("pivot")).select("region", "pivot"))
    pairs = (torn.where("group <> main").join(pivots, "region")
             .select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct())
    links = links.union(stored(_links(pairs, texts, words, percent), "links"))
    torn = stored(_torn(torn, connected_components(links)), "torn-regions")
    links = links.union(stored(_rest(torn, texts, words, percent), "links"))
    groups = connected_components(links)
    members = sketches.join(classes.select("signature", "id"), "signature", "left")
    found = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component_id", F.coalesce("component", "id", "doc_id")))
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
