"""Gapless ranks over large groups, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

CELLS = 256
CELL = "__rank_cell"


def with_rank(df: DataFrame, group: list[str], order: list[str], name: str, cells: int = CELLS,
              strata: list[str] | None = None) -> DataFrame:
    """Add ``name``: each row's rank inside its group, from 0, without gaps.

    Rows are ranked by ``strata``, then by one of ``cells`` cells that a hash of ``order``
    picks, then by ``order``; so rows of one stratum are contiguous and, inside it, the
    ranks follow no order that a reader should rely on. A group is counted per cell and
    only its cells are ranked in one task. Rows equal in ``order`` may swap ranks.
    """
    strata = strata or []
    keys = [*group, *strata, CELL]
    celled = df.withColumn(CELL, F.pmod(F.xxhash64(*order), F.lit(cells)))
    counts = celled.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rank_n"))
    before = W.partitionBy(*group).orderBy(*strata, CELL).rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select(*[F.col(k).alias(f"__rank_k{i}") for i, k in enumerate(keys)],
                           F.coalesce(F.sum("__rank_n").over(before), F.lit(0)).alias("__rank_before"))
    same = [F.col(k).eqNullSafe(F.col(f"__rank_k{i}")) for i, k in enumerate(keys)]
    inside = F.row_number().over(W.partitionBy(*keys).orderBy(*order)) - 1
    return (celled.withColumn("__rank_inside", inside).join(starts, same)
            .withColumn(name, F.col("__rank_before") + F.col("__rank_inside"))
            .drop(CELL, "__rank_inside", "__rank_before", *[f"__rank_k{i}" for i in range(len(keys))]))
