"""Legal but unusual input to the parsing expressions and reports."""

import pytest
from pyspark.sql import functions as F

from trendlake.functions import parsing
from trendlake.operators import report


def values(spark, texts, parse):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r.v for r in rows.select("i", parse(F.col("t")).alias("v")).orderBy("i").collect()]


def test_final_newline_is_not_part_of_a_value(spark):
    assert values(spark, ["42\n", " 42 "], parsing.parse_count) == [None, 42]
    assert values(spark, ["2025-03-01T00:00:00Z\n"], parsing.parse_instant) == [None]
    assert values(spark, ["2025-03-01\n"], parsing.valid_date) == [None]


@pytest.mark.parametrize("text, legal", [
    ('{"a": 1}', True), ('\n {"a": 1}\n', True), ('{"a": 1, "a": 2}', True), ("{}", True), ('{"a": 1', False), ("[{}]", False),
    ('{"a": 1} x', False), ('{"a": 1}{"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ("", False), (None, False)])
def test_json_objects(spark, text, legal):
    assert values(spark, [text], parsing.is_json_object) == [legal]


def test_durations_beyond_64_bits_are_unreadable(spark):
    assert values(spark, ["PT9999999999999999H", "PT1H1M1S"], parsing.duration_seconds) == [None, 3661]


def test_pivot_names_that_differ_in_case(spark):
    series = spark.createDataFrame([("2025-03-01", "Music", 5), ("2025-03-02", "music", 7)],
                                   "ingestion_date string, category_name string, total_views long")
    pivot = report.views_pivot(series)
    assert pivot.columns == ["ingestion_date", "Music", "music"]
    assert [tuple(r) for r in pivot.collect()] == [("2025-03-01", 5, 0), ("2025-03-02", 0, 7)]
