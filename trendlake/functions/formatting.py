"""Column expressions that format report values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Watch-page address that a video id is appended to.
WATCH_URL_PREFIX = "https://video.example/watch?v="

# Full English month names, January to December, for date labels that do not
# depend on the JVM locale.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_label(c) -> Column:
    """A date as 'June 08, 2025'."""
    d = _col(c)
    month = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d))
    return F.when(d.isNotNull(), F.concat(month, F.lit(" "), F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
                                          F.lit(", "), F.year(d).cast("string")))


def thousands(c) -> Column:
    """A count with a comma every three digits and no decimals ('1,234'); NULL stays NULL."""
    return F.format_number(_col(c), 0)


def watch_url(video_id, prefix: str = WATCH_URL_PREFIX) -> Column:
    """Watch link of a video; NULL when the id is NULL."""
    return F.concat(F.lit(prefix), _col(video_id))
