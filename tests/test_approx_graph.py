"""Approximate aggregates within their stated bounds, and tag clusters equal to a
union-find over the same rows."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from trendlake.operators import graph
from trendlake.plans import analytics, reports
from trendlake.plans.feed import silver


def test_approx_distinct_within_bounds(spark, mid_dir):
    got = {(r[0], r[1]): (r[2], r[3]) for r in analytics.approx_distinct_videos_daily(spark, mid_dir).collect()}
    rows = silver(spark, mid_dir, extra=()).select("region_code", "ingestion_date", "video_id").collect()
    exact, entries = defaultdict(set), Counter()
    for r, d, v in rows:
        entries[(r, d)] += 1
        if v is not None:
            exact[(r, d)].add(v)
    assert set(got) == set(entries)
    for k, (approx, n) in got.items():
        true = len(exact[k])
        assert n == entries[k]
        assert approx == true if true < 100 else abs(approx - true) <= 0.05 * true


def test_approx_quantiles_rank_error(spark, mid_dir):
    got = analytics.approx_view_quantiles(spark, mid_dir).collect()
    rows = silver(spark, mid_dir, extra=()).where(F.col("view_count").isNotNull()) \
        .select("region_code", "ingestion_date", "view_count").collect()
    groups = defaultdict(list)
    for r, d, v in rows:
        groups[(r, d)].append(v)
    assert {(r[0], r[1]) for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[(r[0], r[1])])
        n = len(vals)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_top_channels_bounds(spark, mid_dir):
    got = analytics.approx_top_channels(spark, mid_dir).collect()
    titles = [r[0] for r in silver(spark, mid_dir, extra=()).select("channel_title").collect() if r[0] is not None]
    counts, n = Counter(titles), len(titles)
    assert len(got) <= 10
    for t, c in got:
        assert abs(c - counts[t]) <= 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[9]
    must = {t for t, c in counts.items() if c > tenth + 0.002 * n}
    assert must <= {r[0] for r in got}


def _union_find(tag_lists):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tags in tag_lists:
        for t in tags:
            parent.setdefault(t, t)
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for t in parent:
        comps[find(t)].append(t)
    return {t: (min(ts), len(ts)) for ts in comps.values() for t in ts}


def test_tag_components_match_union_find(spark, small_dir):
    rows = silver(spark, small_dir, extra=())
    got = {r[0]: (r[1], r[2]) for r in graph.tag_components(rows).collect()}
    lists = []
    for (tags,) in rows.where(F.col("tags").isNotNull()).select("tags").collect():
        norm = sorted({t.strip().lower() for t in tags if t is not None and t.strip() != ""})
        if norm:
            lists.append(norm)
    assert got == _union_find(lists)


def test_tag_components_on_made_up_chain(spark):
    # Made-up tag lists forming a chain a-b, b-c, c-d and an isolated pair x-y, with odd spacing and case.
    df = spark.createDataFrame([(["A", " b"],), (["B", "c\u3000"],), (["c", "D", "\u00a0d\t"],), ([" x", "Y"],),
                                ([],), (None,), (["  "],)], "tags array<string>")
    got = {r[0]: (r[1], r[2]) for r in graph.tag_components(df).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2)}


def test_views_pivot_zero_fills(spark, mid_dir):
    wide = reports.views_pivot(spark, mid_dir)
    assert wide.columns[0] == "ingestion_date"
    assert wide.count() <= 8
    for row in wide.collect():
        assert all(v is not None for v in row)


def test_trend_report_sections(spark, small_dir):
    out = reports.trend_report(spark, small_dir)
    sections = {r[0] for r in out.select("section").distinct().collect()}
    assert sections <= {"kpis", "views_by_category", "top_video", "views_pivot", "leaderboard"}
    assert "leaderboard" in sections
