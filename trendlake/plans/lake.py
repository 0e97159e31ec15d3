"""Table locations of one lake: silver, gold and the engine's side tables, under one root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from trendlake.session import new_work_dir


@dataclass(frozen=True)
class Lake:
    """``state_parts`` is the number of parts, by a hash of the key, of each table that merges
    maintain. It is fixed for the lake's life; choose it so that one part is a few tasks' work."""

    root: str
    state_parts: int = 8

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/trending_videos"

    @property
    def daily(self) -> str:
        return f"{self.root}/gold/daily_category_performance"

    @property
    def channels(self) -> str:
        return f"{self.root}/gold/channel_performance"

    @property
    def most_liked(self) -> str:
        return f"{self.root}/gold/daily_most_liked_video"

    @property
    def channel_contributions(self) -> str:
        return f"{self.root}/state/channel_contributions"

    @property
    def channel_months(self) -> str:
        return f"{self.root}/state/channel_months"

    @property
    def channel_totals(self) -> str:
        return f"{self.root}/state/channel_totals"

    @property
    def silver_counts(self) -> str:
        return f"{self.root}/silver/counts"

    @property
    def video_state(self) -> str:
        return f"{self.root}/state/video_latest_state"

    @property
    def title_history(self) -> str:
        return f"{self.root}/state/video_title_history"

    @property
    def title_observations(self) -> str:
        return f"{self.root}/state/video_title_observations"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/bronze_quarantine"

    @property
    def bronze_lines(self) -> str:
        return f"{self.root}/bronze_lines"

    @property
    def bronze_items(self) -> str:
        return f"{self.root}/bronze_items"

    @property
    def recovered_items(self) -> str:
        return f"{self.root}/bronze_recovered"

    @property
    def arrived_pages(self) -> str:
        return f"{self.root}/arrivals/pages"

    @property
    def arrived_items(self) -> str:
        return f"{self.root}/arrivals/bronze"

    @property
    def arrived_silver(self) -> str:
        return f"{self.root}/arrivals/silver"

    @property
    def arrived_daily(self) -> str:
        return f"{self.root}/arrivals/daily_category_performance"

    @property
    def landed_runs(self) -> str:
        return f"{self.root}/bronze_runs"


def fresh_lake(spark: SparkSession, name: str, **settings) -> Lake:
    """A new, empty lake under the session's shared folder."""
    return Lake(new_work_dir(spark, name), **settings)
