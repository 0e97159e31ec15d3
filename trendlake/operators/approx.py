"""Approximate monitoring aggregates: distinct videos, view quantiles and heavy-hitter channels.

They use Spark's mergeable sketches (HyperLogLog and the Greenwald-Khanna quantile
summary), which aggregate partially on each task and merge after the shuffle, so a
hot region or day costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch keeps 2**14 registers: about 0.8 % standard error, and small counts come out exact.
DISTINCT_LG_REGISTERS = 14
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_videos_daily(silver: DataFrame) -> DataFrame:
    """Estimated distinct videos per region and day, and the exact number of entries, in one pass."""
    sketch = F.hll_sketch_agg("video_id", DISTINCT_LG_REGISTERS)
    return (silver.groupBy("region_code", "ingestion_date")
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("approx_videos"),
                 F.count(F.lit(1)).alias("entries")))


def approx_view_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of view counts per region and day, with exact n."""
    q = F.percentile_approx("view_count", QUANTILES, QUANTILE_ACCURACY)
    return (silver.where(F.col("view_count").isNotNull())
            .groupBy("region_code", "ingestion_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("region_code", "ingestion_date", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def top_channels(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k channel titles with the most entries over all history.

    Counts come from a partially aggregated group-by: each task ships one count per
    title it saw, so the shuffle is bounded by distinct titles per task, and the top k
    is a bounded take-ordered. The counts are exact, which meets any error bound.
    """
    return (silver.where(F.col("channel_title").isNotNull())
            .groupBy("channel_title").agg(F.count(F.lit(1)).alias("approx_entries"))
            .orderBy(F.col("approx_entries").desc(), F.col("channel_title").asc())
            .limit(k))
