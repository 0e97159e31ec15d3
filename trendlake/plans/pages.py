"""Jobs over stored API pages: item lists of fetch runs and why their collection stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import pages as page_ops
from trendlake.sources import tables


def page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's ordered item list from its stored pages."""
    return page_ops.page_items(tables.api_pages(spark, data_dir)).select(
        "run_id", "page_no", "item_no", "video_id", "item_json")


def truncated_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: usable pages and items, and the reason collection stopped."""
    return page_ops.truncated_runs_report(tables.api_pages(spark, data_dir))


# The page rules in DuckDB SQL: pages once per run and number, good when status 200
# with a whole JSON object body, used until the first bad page, gap or last token.
PAGES_SQL = r"""
WITH p AS (SELECT DISTINCT ON (run_id, page_no) * FROM api_pages ORDER BY run_id, page_no),
c AS (SELECT *, status = 200 AND coalesce(starts_with(ltrim(body), '{') AND json_valid(body), false) AS good FROM p),
t AS (SELECT *, CASE WHEN good THEN json_extract_string(body, '$.nextPageToken') END AS token,
        lag(page_no) OVER (PARTITION BY run_id ORDER BY page_no) AS prev_no FROM c),
u AS (SELECT *, page_no = coalesce(prev_no, 0) + 1 AS in_order FROM t),
b AS (SELECT *, coalesce(sum(CASE WHEN NOT (good AND coalesce(token <> '', false)) OR NOT in_order THEN 1 ELSE 0 END)
        OVER (PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS blocked
      FROM u),
used AS (SELECT *, blocked = 0 AND in_order AND good AS used FROM b)"""

PAGE_ITEMS_SQL = PAGES_SQL + r""",
it AS (SELECT run_id, page_no, unnest(CAST(coalesce(json_extract(body, '$.items'), '[]') AS JSON[])) AS item,
         generate_subscripts(CAST(coalesce(json_extract(body, '$.items'), '[]') AS JSON[]), 1) AS pos
       FROM used WHERE used),
o AS (SELECT *, coalesce(sum(json_array_length(coalesce(json_extract(body, '$.items'), '[]')))
        OVER (PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
      FROM used WHERE used)
SELECT it.run_id, it.page_no, CAST(o.offs + it.pos - 1 AS INTEGER) AS item_no,
  json_extract_string(it.item, '$.id') AS video_id, CAST(it.item AS VARCHAR) AS item_json
FROM it JOIN o USING (run_id, page_no)"""

# The kept items as bronze rows: each run under its snapshot path, fields it lacks NULL.
LANDED_SQL = PAGES_SQL + r""",
it AS (SELECT run_id, region_code, unnest(CAST(coalesce(json_extract(body, '$.items'), '[]') AS JSON[])) AS item
       FROM used WHERE used),
s AS (SELECT run_id, timezone('UTC', min(fetched_at)) AS started FROM api_pages GROUP BY run_id),
landed AS (
  SELECT run_id, region_code || '/' || strftime(started, '%Y-%m-%d/trending_videos_%H%M%S.json') AS source_file,
    json_transform(item, '{"id": "VARCHAR",
      "snippet": {"publishedAt": "VARCHAR", "channelId": "VARCHAR", "title": "VARCHAR", "description": "VARCHAR",
                  "channelTitle": "VARCHAR", "categoryId": "VARCHAR", "tags": ["VARCHAR"], "defaultAudioLanguage": "VARCHAR"},
      "statistics": {"viewCount": "VARCHAR", "likeCount": "VARCHAR", "favoriteCount": "VARCHAR", "commentCount": "VARCHAR"},
      "contentDetails": {"duration": "VARCHAR", "definition": "VARCHAR", "caption": "VARCHAR", "licensedContent": "BOOLEAN"}
    }') AS j
  FROM it JOIN s USING (run_id))"""

TRUNCATED_RUNS_REPORT_SQL = PAGES_SQL + r""",
last_used AS (SELECT run_id, arg_max_null(token, page_no) AS token, max(page_no) AS page_no FROM used WHERE used
              GROUP BY run_id),
first_unused AS (SELECT run_id, arg_min_null(status, page_no) AS status, arg_min_null(in_order, page_no) AS in_order
                 FROM used WHERE NOT used GROUP BY run_id),
agg AS (SELECT run_id, any_value(region_code) AS region_code, count(*) AS pages_stored,
          count(*) FILTER (WHERE used) AS pages_used,
          CAST(coalesce(sum(json_array_length(coalesce(json_extract(body, '$.items'), '[]'))) FILTER (WHERE used), 0)
               AS BIGINT) AS items_kept
        FROM used GROUP BY run_id)
SELECT a.run_id, a.region_code, a.pages_stored, a.pages_used, a.items_kept,
  CASE WHEN l.run_id IS NULL THEN CASE WHEN NOT f.in_order THEN 'missing_page' WHEN f.status <> 200 THEN 'failed_status' ELSE 'bad_body' END
       WHEN l.token IS NULL THEN 'complete'
       WHEN l.token = '' THEN 'empty_token'
       WHEN f.run_id IS NOT NULL AND f.in_order THEN CASE WHEN f.status <> 200 THEN 'failed_status' ELSE 'bad_body' END
       ELSE 'missing_page' END AS stop_reason
FROM agg a LEFT JOIN last_used l USING (run_id) LEFT JOIN first_unused f USING (run_id)"""
