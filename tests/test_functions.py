"""Column expressions on odd values: counts, instants, folders, durations, tags, formats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlake.functions import formatting, parsing

COUNTS = [("42", 42), (" 42", 42), ("+7", 7), ("-5", -5), ("12.7", None), ("1e3", None), ("NaN", None),
          ("", None), ("abc", None), ("99999999999999999999", None), ("9223372036854775807", 9223372036854775807),
          ("-9223372036854775808", -9223372036854775808), (None, None)]


@pytest.mark.parametrize("text,want", COUNTS)
def test_parse_count(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parsing.parse_count("t")).collect()[0][0]
    assert got == want


INSTANTS = [("2025-03-09T05:40:38Z", 1741498838), ("2025-07-16T07:59:07.715Z", 1752652747),
            ("2025-04-10T01:42:28+02:00", 1744242148), ("", None), ("not-a-date", None),
            ("2025-04-10T01:42:28", None), ("2025-04-10", None), (None, None)]


@pytest.mark.parametrize("text,want", INSTANTS)
def test_parse_instant(spark, text, want):
    got = (spark.createDataFrame([(text,)], "t string")
           .select(F.unix_seconds(parsing.parse_instant("t"))).collect()[0][0])
    assert got == want


# The region is read from any REGION/dddd-dd-dd/FILE path; the date is checked on its own.
PATHS = [("PL/2025-03-11/trending_videos_001320.json", "PL", dt.date(2025, 3, 11), "001320"),
         ("PL/9999/trending_videos_001320.json", None, None, "001320"),
         ("PL/2025-13-45/trending_videos_001320.json", "PL", None, "001320"),
         ("PL/2025-6-1/trending_videos_001320.json", None, None, "001320"),
         ("PL/tmp/x.json", None, None, None), ("PL/2025-02-30/a.json", "PL", None, None),
         ("PL/2025-03-11/sub/a.json", None, None, None)]


@pytest.mark.parametrize("path,region,date,time", PATHS)
def test_path_parts(spark, path, region, date, time):
    row = (spark.createDataFrame([(path,)], "p string")
           .select(parsing.path_region("p"), parsing.path_date("p"), parsing.path_snapshot_time("p"))
           .collect()[0])
    assert tuple(row) == (region, date, time)


def test_snapshot_instant_and_utc_parts(spark):
    row = (spark.createDataFrame([(dt.date(2025, 6, 8), "235959")], "d date, t string")
           .select(parsing.snapshot_instant("d", "t").alias("i"))
           .select(F.unix_seconds("i"), parsing.utc_date("i"), parsing.utc_hhmmss("i")).collect()[0])
    assert tuple(row) == (1749427199, dt.date(2025, 6, 8), "235959")


@pytest.mark.parametrize("text,want", [("PT3M", 180), ("PT1H2M3S", 3723), ("PT45S", 45), ("P0D", 0),
                                       ("PT", None), ("P1D", None), (None, None), ("3M", None)])
def test_duration_seconds(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parsing.duration_seconds("t")).collect()[0][0]
    assert got == want


def test_normalize_tag_and_formats(spark):
    row = (spark.createDataFrame([("　 Zażółć\t", dt.date(2025, 6, 8), 1234567, "a")],
                                 "t string, d date, n bigint, v string")
           .select(parsing.normalize_tag("t"), parsing.normalize_tag(F.lit("  ")), formatting.date_label("d"),
                   formatting.thousands("n"), formatting.watch_url("v")).collect()[0])
    assert tuple(row) == ("zażółć", None, "June 08, 2025", "1,234,567", "https://video.example/watch?v=a")


def test_is_json_object(spark):
    rows = spark.createDataFrame([('{"a": 1}',), ('{"a": ',), ("[1]",), ("",), (None,)], "b string")
    assert [r[0] for r in rows.select(parsing.is_json_object("b")).collect()] == [True, False, False, False, False]
