"""Compress vectors to a few bytes each: codebooks per part, fitted by ball k-means.

A vector is cut into equal parts, and each part becomes the number of the nearest entry in
its position's codebook. All arithmetic is on integers, so results are exact and equal on
every machine. The parts held by an entry form a ball around it. Only entries within twice
the ball's radius can take a part away (its neighbours); a part nearer to its entry than
half the way to the closest neighbour stays without a look (the stable core), and each ring
around the core is compared with the neighbours that reach it.

Every round reads a stored table of parts with their last codes and writes the next one.
Only sums per codebook entry reach the driver, whose number the codebooks' size bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.tables import stored

SCALE = 1024
#: Scaled components are held inside this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Up to this size, products of parts are exact in double precision, where they are much faster.
EXACT = 1 << 21


def _numbers(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """The usable vectors as scaled integers, with no codes yet."""
    for batch in batches:
        vectors = batch.column(batch.num_columns - 1)
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        odd = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
        usable = np.array(vectors.is_valid()) & (odd[bounds[1:]] == odd[bounds[:-1]])
        scaled = np.floor(np.clip(np.nan_to_num(flat) * scale, -LARGEST, LARGEST)).astype(np.int64)
        values = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(scaled))
        codes = pa.array([[]] * len(batch), pa.list_(pa.int32()))
        errors = pa.array(np.zeros(len(batch), np.int64))
        out = pa.RecordBatch.from_arrays([*batch.columns[:-1], values, codes, errors],
                                         [*batch.schema.names[:-1], "values", "codes", "error"])
        yield out.filter(pa.array(usable))


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; zeros follow a list that is shorter than ``width``."""
    lengths = pc.list_value_length(values).to_numpy(zero_copy_only=False)
    flat = values.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == len(values) * width:
        return flat.reshape(len(values), width)
    out = np.zeros((len(values), width), dtype=flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    kind = np.float64 if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) <= EXACT else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


class Balls:
    """A codebook with every entry's neighbours in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = _squares(entries, entries)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, points: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (of equally near ones the first) and squared distance.

        ``codes`` are the entries that hold the points so far. Any give the right result;
        good ones save work.
        """
        distance = ((points - self.entries[codes]) ** 2).sum(axis=1)
        rows = np.lexsort((distance, codes))
        bounds = np.searchsorted(codes[rows], np.arange(len(self.entries) + 1))
        codes = codes.copy()
        for entry in np.flatnonzero(np.diff(bounds)):
            ball = rows[bounds[entry]:bounds[entry + 1]]
            # An entry more than twice as far from this one as the point is cannot be nearer to the point.
            reach = np.searchsorted(self.gaps[entry], 4 * distance[ball], "right")
            begin = int(np.searchsorted(reach, 1, "right"))
            while begin < len(ball):
                held = min(2 * int(reach[begin]), len(self.entries))
                end = int(np.searchsorted(reach, held, "right"))
                ring, rivals = ball[begin:end], np.sort(self.order[entry, :held])
                squares = _squares(points[ring], self.entries[rivals])
                best = squares.argmin(axis=1)
                codes[ring], distance[ring] = rivals[best], squares[np.arange(len(ring)), best]
                begin = end
        return codes, distance


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every part with its nearest entry, and every vector with its squared error."""
    parts, _, size = books.shape
    balls = [Balls(book) for book in books]
    for batch in batches:
        points = _matrix(batch["values"], parts * size)
        codes, error = _matrix(batch["codes"], parts).astype(np.int64), np.zeros(len(batch), dtype=np.int64)
        for k, ball in enumerate(balls):
            codes[:, k], distance = ball.nearest(points[:, k * size:(k + 1) * size], codes[:, k])
            error += distance
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * parts, pa.int32()),
                                         pa.array(codes.ravel(), pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], lists, pa.array(error)], batch.schema.names)


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Per codebook entry, the sums of the components it holds and, last, how many parts it holds."""
    parts, entries, size = shape
    sums = np.zeros((parts, entries, size + 1), dtype=np.int64)
    for batch in batches:
        points, codes = _matrix(batch["values"], parts * size), _matrix(batch["codes"], parts)
        for k in range(parts):
            rows = np.argsort(codes[:, k], kind="stable")
            held, first = np.unique(codes[rows, k], return_index=True)
            if len(held):
                sums[k, held, :size] += np.add.reduceat(points[rows, k * size:(k + 1) * size], first, axis=0)
                sums[k, held, size] += np.diff(first, append=len(rows))
    at = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(sums.ravel()[at])], ["place", "total"])


def _moved(books: np.ndarray, held: DataFrame) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, size = books.shape
    rows = (held.mapInArrow(partial(_sums, shape=books.shape), "place int, total long")
            .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).toArrow())
    sums = np.zeros(parts * entries * (size + 1), dtype=object)
    sums[rows["place"].to_numpy()] = [int(total) for total in rows["total"].to_pylist()]
    sums = sums.reshape(parts, entries, size + 1)
    counts = sums[:, :, size:]
    return np.where(counts > 0, sums[:, :, :size] // np.maximum(counts, 1), books).astype(np.int64)


def compressed(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", keep: tuple[str, ...] = (), parts: int = 4,
               entries: int = 256, rounds: int = 4, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    The table has ``key``, the columns of ``keep``, ``codes`` (one entry number per part) and
    ``error``, the squared distance between the scaled vector and its entries.

    Vectors that are null or hold null or non-finite components are left out. A vector
    shorter than the longest counts as if zeros followed it, and scaled components beyond
    LARGEST count as that. Codebooks start with the vectors of the smallest keys, nulls last; with
    fewer vectors than ``entries`` they are shorter. Repeated rows each get their code. An
    empty table gives an empty result and empty codebooks.
    """
    rows = vectors.select(key, *keep, F.col(column).cast("array<double>").alias("__vector"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("values", T.ArrayType(T.LongType())),
                           T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    held = stored(rows.mapInArrow(partial(_numbers, scale=scale), schema), "vector-parts")
    longest = held.agg(F.max(F.size("values"))).first()[0] or 0
    size = -(-longest // parts)
    first = held.orderBy(F.col(key).asc_nulls_last(), "values").select("values").limit(entries).toArrow()["values"]
    books = _matrix(first.combine_chunks(), parts * size).reshape(len(first), parts, size).transpose(1, 0, 2)
    for turn in range(rounds + 1):
        if turn:
            books = _moved(books, held)
        held = stored(held.mapInArrow(partial(_assigned, books=books), schema), "vector-codes")
    return held.drop("values"), books
