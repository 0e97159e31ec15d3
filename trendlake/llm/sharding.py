"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Documents with equal texts stay together. A hash of the text deals them to a fixed number
of bundles, so equal texts share one and the bundles' sizes, a small table however large
the corpus, can be partitioned on the driver: each bundle starts as a partition of its
own, and again and again the two partial partitions with the largest spread are laid over
each other, the fullest shard of one on the emptiest of the other.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.ranks import with_rank

SHARDS = 8
BUNDLES = 1 << 15


def differencing(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each key of ``sizes`` so that the shards' totals are near equal."""
    heap = []
    for turn, (key, size) in enumerate(sorted(sizes.items())):
        parts = [(0, None)] * (shards - 1) + [(size, key)]
        heap.append((-size, turn, parts))
    heapq.heapify(heap)
    turn = len(heap)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        # Both ascend by size; contents are nested pairs, flattened once at the end.
        joined = sorted(((a + b, (x, y)) for (a, x), (b, y) in zip(first, reversed(second))), key=lambda p: p[0])
        least = joined[0][0]
        heapq.heappush(heap, (least - joined[-1][0], turn, [(size - least, held) for size, held in joined]))
        turn += 1
    found = {}
    for shard, (_, held) in enumerate(heap[0][2] if heap else []):
        stack = [held]
        while stack:
            item = stack.pop()
            if isinstance(item, tuple):
                stack.extend(item)
            elif item is not None:
                found[item] = shard
    return found


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add size, shard and slot to every row of ``docs``, which needs doc_id and text.

    size is the text's UTF-8 bytes plus one (a null text has none); shard is from 0 to
    ``shards`` - 1, the same for equal texts, null counting as one text; slot numbers each
    shard's rows from 0 without gaps. Columns of ``docs`` with these names are replaced.
    Repeated rows get a slot each. An empty table gives an empty result.
    """
    sized = (docs.drop("size", "shard", "slot")
             .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
             .withColumn("__bundle", F.pmod(F.xxhash64("text"), F.lit(BUNDLES)).cast("int")))
    # At most BUNDLES rows.
    totals = {r["__bundle"]: r["total"] for r in sized.groupBy("__bundle").agg(F.sum("size").alias("total")).collect()}
    places = docs.sparkSession.createDataFrame(sorted(differencing(totals, shards).items()), "__bundle int, shard int")
    return with_rank(sized.join(F.broadcast(places), "__bundle").drop("__bundle"), ["shard"], ["doc_id", "size"], "slot")
