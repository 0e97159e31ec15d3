"""Column expressions that parse the raw text of the feed.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen,
and none depends on the session time zone or ANSI setting: bad input gives NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or an offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})\z"
# A base-10 integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A folder name that spells a date as yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A bronze path REGION/FOLDER/FILE, and the same path when FOLDER spells yyyy-MM-dd.
THREE_PART_PATH = r"^([^/]+)/([^/]+)/([^/]+)\z"
DATED_PATH = r"^([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\z"
# The snapshot file name written by a fetch run, at the end of a path.
SNAPSHOT_FILE = r"/trending_videos_([0-9]{6})\.json\z"
# ISO-8601 duration of a video: PT with optional hours, minutes and seconds.
DURATION_TEXT = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _non_empty(c: Column) -> Column:
    # A CASE rather than nullif: nullif becomes a common-expression node that stops
    # nested-column pruning of the scan below it.
    return F.when(c != "", c)


def parse_count(c) -> Column:
    """Counter text to bigint: trimmed of spaces, optional sign, must fit 64 bits, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def parse_instant(c) -> Column:
    """ISO-8601 instant text ('Z', offsets, fractions) to a timestamp, else NULL."""
    t = _col(c)
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def valid_date(c) -> Column:
    """A yyyy-MM-dd text that names a real calendar date, as a date; anything else NULL."""
    t = _col(c)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def path_region(c) -> Column:
    """Region of a REGION/yyyy-MM-dd/FILE path; NULL for any other path."""
    return _non_empty(F.regexp_extract(_col(c), DATED_PATH, 1))


def path_date(c) -> Column:
    """Ingestion date of a bronze path: its folder, when that folder is a real yyyy-MM-dd date."""
    folder = F.regexp_extract(_col(c), DATED_PATH, 2)
    return F.when(folder != "", F.try_to_date(folder, "yyyy-MM-dd"))


def path_snapshot_time(c) -> Column:
    """HHMMSS text of a path ending in trending_videos_HHMMSS.json, else NULL."""
    return _non_empty(F.regexp_extract(_col(c), SNAPSHOT_FILE, 1))


def is_snapshot_path(c) -> Column:
    """REGION/yyyy-MM-dd/trending_videos_HHMMSS.json with a real date."""
    return path_date(c).isNotNull() & _col(c).rlike(r"^[^/]+/[^/]+/trending_videos_[0-9]{6}\.json\z")


def snapshot_instant(date_col, hhmmss_col) -> Column:
    """The UTC instant of a run: its date at HHMMSS, built from epoch seconds."""
    d, t = _col(date_col), _col(hhmmss_col)
    secs = (F.unix_date(d).cast("long") * 86400
            + F.substring(t, 1, 2).cast("long") * 3600
            + F.substring(t, 3, 2).cast("long") * 60
            + F.substring(t, 5, 2).cast("long"))
    return F.when(d.isNotNull() & t.isNotNull(), F.timestamp_seconds(secs))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hhmmss(ts) -> Column:
    """HHmmss text of an instant in UTC, whatever the session time zone."""
    s = F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))
    return F.concat(
        F.lpad((s / 3600).cast("int").cast("string"), 2, "0"),
        F.lpad((F.pmod(s, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0"),
        F.lpad(F.pmod(s, F.lit(60)).cast("string"), 2, "0"),
    )


def hours_between(later, earlier) -> Column:
    """(later - earlier) in hours as a fraction, microsecond precise."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def duration_seconds(c) -> Column:
    """Seconds of an ISO-8601 'PT..H..M..S' or 'P0D' duration, NULL if unreadable or beyond 64 bits."""
    t = _col(c)
    part = lambda i: F.coalesce(_non_empty(F.regexp_extract(t, DURATION_TEXT, i)).try_cast("long"), F.lit(0))
    return (F.when(t == "P0D", F.lit(0).cast("long"))
            .when(t.rlike(DURATION_TEXT) & (t != "PT"), F.try_add(F.try_add(F.try_multiply(part(1), F.lit(3600)), F.try_multiply(part(2), F.lit(60))), part(3))))


# Unicode white space: the characters trimmed from tags and titles before comparing
# them (tab to carriage return, the four information separators, space, next line,
# no-break space, ogham space mark, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def trim_white_space(c) -> Column:
    """Text with surrounding Unicode white space removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_tag(c) -> Column:
    """Tag trimmed of surrounding Unicode white space, then lower-cased; '' becomes NULL."""
    t = F.lower(trim_white_space(c))
    return F.when(t != "", t)


def is_json_object(c) -> Column:
    """True when the text is one complete JSON object; white space around it and repeated keys are legal."""
    t = _col(c)
    # As the only element of an array, the object can be neither cut short nor followed by anything.
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    return F.coalesce(t.rlike(r"\A\s*\{") & t.rlike(r"\}\s*\z") & alone, F.lit(False))


# An escaped UTF-16 surrogate pair in JSON text, with the run of escaped backslashes
# before it; the look-behind makes sure the pair itself is not an escaped backslash.
_SURROGATE_PAIR = r"(?<!\\)(?:\\\\)*\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"


def literal_supplementary(c) -> Column:
    """JSON text with escaped surrogate pairs (emoji and other characters beyond the
    Basic Multilingual Plane) written as the characters themselves; the JSON value is
    unchanged, the text keeps non-ASCII characters as they were sent."""
    t = _col(c)
    pieces = F.split(t, _SURROGATE_PAIR, -1)
    pairs = F.concat(F.regexp_extract_all(t, F.lit(_SURROGATE_PAIR), 0), F.array(F.lit("")))

    def literal(m):
        n = F.length(m)
        char = F.decode(F.unhex(F.concat(F.substring(m, n - 9, 4), F.substring(m, n - 3, 4))), "UTF-16BE")
        return F.when(n == 0, F.lit("")).otherwise(F.concat(F.substring(m, F.lit(1), n - 12), char))

    rebuilt = F.array_join(F.zip_with(pieces, pairs, lambda p, m: F.concat(p, literal(m))), "")
    return F.when(t.rlike(_SURROGATE_PAIR), rebuilt).otherwise(t)
