"""Near-duplicate embeddings by random-hyperplane signs, exact cosines and connected components.

Each of several tables hashes a vector to the signs of its products with a few random
hyperplanes; vectors at a small angle fall into one bucket of at least one table almost
surely. Inside a bucket cosines are computed exactly, in double precision. Buckets that
hold many vectors are cut into blocks of bounded size, and a block returns one row per
vector, never its pairs, so a large group of copies costs arithmetic but no data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.components import connected_components
from trendlake.llm.tables import stored

LEAST_COSINE = 0.9
#: The chance to miss a pair exactly at the threshold, and the rows of a block.
MISS = 1e-3
BLOCK_ROWS = 2048
LEAST_BITS = 3


def tables_for(vectors: int, cosine: float = LEAST_COSINE, miss: float = MISS) -> tuple[int, int]:
    """(tables, bits per table): bits so that an even bucket holds about a block, tables for the recall."""
    bits = max(LEAST_BITS, math.ceil(math.log2(max(vectors, 1) / BLOCK_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(miss) / math.log1p(-together)), bits


def _buckets(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch["embedding"]
        width = np.diff(column.offsets.to_numpy())
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(width) - width
        keys = np.zeros((len(width), tables), dtype=np.int64)
        for size in np.unique(width):
            rows = np.flatnonzero(width == size)
            planes = np.random.default_rng(size).standard_normal((size, tables * bits))
            signs = values[starts[rows][:, None] + np.arange(size)] @ planes > 0
            keys[rows] = signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits)) + (int(size) << bits)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["copies"], column, pa.array(list(keys), pa.list_(pa.int64()))],
            ["id", "copies", "embedding", "keys"])


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number that each of ``size`` rows reaches over the links (a, b)."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _block(rows: pa.Table, cosine: float) -> pa.Table:
    """Per vector of a block pair: how many vectors it links with that no earlier table showed, and its local root."""
    table = rows["table"][0].as_py()
    rows = rows.take(np.argsort(rows["id"].to_numpy(), kind="stable"))
    right = rows["right"].to_numpy()
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    keys = np.stack(rows["keys"].to_numpy())
    one = rows["one"][0].as_py()
    left_rows = np.flatnonzero(~right)
    right_rows = left_rows if one else np.flatnonzero(right)
    a, b = np.nonzero(vectors[left_rows] @ vectors[right_rows].T >= cosine)
    a, b = left_rows[a], right_rows[b]
    if one:
        a, b = a[a < b], b[a < b]
    new = np.ones(len(a), dtype=bool)
    for t in range(table):
        new &= keys[a, t] != keys[b, t]
    links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
    root = _roots(len(ids), a, b)
    held = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"id": ids[held], "links": links[held].astype(np.int64), "root": ids[root[held]]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    Takes ``vec_id`` and ``embedding`` (an array of numbers); other columns are ignored.
    Returns one row per input row: vec_id, n_links (other vectors linked directly, each
    copy counted), component_id (smallest vec_id reachable) and kept (whether it is that
    vector). Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing, and so do vectors of different lengths. A row without vec_id
    stands alone with a null component_id and is kept. An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    # Copies are told by a 128-bit digest of their components.
    digest = F.when(F.coalesce(sound, F.lit(False)), F.md5(F.to_json("embedding")))
    named = stored(rows.withColumn("digest", digest), "vectors")
    classes = (named.where("digest IS NOT NULL").groupBy("digest")
               .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))
    tables, bits = tables_for(named.count(), cosine)
    keyed = stored(classes.select("id", "copies", "embedding").mapInArrow(
        partial(_buckets, tables=tables, bits=bits),
        "id long, copies long, embedding array<double>, keys array<long>"), "vector-keys")
    dealt = keyed.select("id", F.posexplode("keys").alias("table", "key"))
    sizes = (dealt.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")))
    placed = (keyed.select("*", F.posexplode("keys").alias("table", "key")).join(sizes, ["table", "key"])
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    pairs = placed.select("table", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                          (F.col("block") > F.col("other")).alias("right"), (F.col("block") == F.col("other")).alias("one"),
                          "id", "copies", "embedding", "keys")
    found = stored(pairs.groupBy("table", "key", "low", "high").applyInArrow(
        lambda rows: _block(rows, cosine), "id long, links long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    answers = (classes.select("digest", "id", "copies").join(counts, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return (named.select("vec_id", "digest").join(answers, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
