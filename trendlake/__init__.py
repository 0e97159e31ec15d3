"""trendlake: a Spark engine for daily trending-video snapshots.

Bronze API responses and snapshot items become a typed, date-partitioned silver table
enriched with category names; gold tables keep daily category totals, all-time
channel totals and each day's most-liked entry; report, quality and trend queries
are composable DataFrame functions on top.
"""

__version__ = "0.1.0"
