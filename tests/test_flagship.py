from tests.oracle import assert_same, duck
from trendlake.plans import feed


def test_newest_day_category_performance_matches_sql(spark, mid_dir):
    df = feed.newest_day_category_performance(spark, mid_dir)
    assert_same(df, duck(mid_dir), feed.NEWEST_DAY_CATEGORY_PERFORMANCE_SQL)
