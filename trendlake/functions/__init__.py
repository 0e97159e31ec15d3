"""Column expressions: parsing of raw feed text and formatting of report values."""

from trendlake.functions.formatting import date_label, thousands, watch_url
from trendlake.functions.parsing import (
    duration_seconds,
    hours_between,
    is_json_object,
    is_snapshot_path,
    normalize_tag,
    parse_count,
    parse_instant,
    path_date,
    path_region,
    path_snapshot_time,
    snapshot_instant,
    utc_date,
    utc_hhmmss,
    valid_date,
)

__all__ = [
    "date_label", "thousands", "watch_url", "duration_seconds", "hours_between", "is_json_object",
    "is_snapshot_path", "normalize_tag", "parse_count", "parse_instant", "path_date", "path_region",
    "path_snapshot_time", "snapshot_instant", "utc_date", "utc_hhmmss", "valid_date",
]
