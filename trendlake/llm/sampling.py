"""Bounded, repeatable training samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, by: int) -> Column:
    """crc32 of the key written as text, modulo ``by``: which fold a row belongs to."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % by


def bounded_sample(rows: DataFrame, kind: str, most: int, key: str = "doc_id") -> tuple[DataFrame, dict]:
    """About ``most`` rows at most of each value of ``kind``, picked by a hash of ``key``, and each value's row count.

    ``kind`` must have few values; they are counted on the driver.
    """
    counts = {r[kind]: r["count"] for r in rows.groupBy(kind).count().collect()}
    share = reduce(lambda held, k: held.when(F.col(kind) == k, min(1.0, most / counts[k])), counts, F.when(F.lit(False), 0.0))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(drawn < F.coalesce(share, F.lit(0.0))), counts
