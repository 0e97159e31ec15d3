"""Page concatenation rules on small made-up page tables, checked against a plain
Python walk over the same pages."""

import json

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from trendlake import schemas
from trendlake.operators import pages as page_ops
from trendlake.plans import pages as page_jobs

T0 = "2025-06-01 23:59:59"


def _page(run, no, status, items=None, token=None, raw=None):
    if raw is not None:
        body = raw
    elif status != 200:
        body = json.dumps({"error": {"code": status}})
    else:
        obj = {"kind": "list"}
        if items is not None:
            obj["items"] = [{"id": i, "snippet": {"title": "Zażółć ✨"}} for i in items]
        if token is not None:
            obj["nextPageToken"] = token
        body = json.dumps(obj, ensure_ascii=False)
    return (run, "PL", T0, no, status, body)


# Made-up runs covering each stop rule: complete, failure, empty token, bad body,
# a page without items, a stored copy of a page, and a missing first or next page.
PAGES = [
    _page("complete", 1, 200, ["a", "b"], "t1"), _page("complete", 2, 200, ["c"]),
    _page("failed", 1, 200, ["a"], "t1"), _page("failed", 2, 500), _page("failed", 3, 200, ["z"]),
    _page("empty_token", 1, 200, ["a"], ""), _page("empty_token", 2, 200, ["z"]),
    _page("bad_body", 1, 200, ["a"], "t"), _page("bad_body", 2, 200, raw='{"items": [{"id": "x"'),
    _page("no_items", 1, 200, None, "t"), _page("no_items", 2, 200, ["q"]),
    _page("copied", 1, 200, ["m"], "t"), _page("copied", 1, 200, ["m"], "t"), _page("copied", 2, 200, ["n"]),
    _page("gap", 1, 200, ["g"], "t"), _page("gap", 3, 200, ["h"]),
    _page("first_fails", 1, 503), _page("empty_run", 1, 200, []),
    _page("no_first", 2, 200, ["u"]), _page("no_first", 3, 200, ["v"]), _page("no_first_failed", 2, 500),
]


def _brute(pages):
    runs = {}
    for run, _, _, no, status, body in sorted(set(pages), key=lambda p: (p[0], p[3])):
        runs.setdefault(run, []).append((no, status, body))
    out, reasons = [], {}
    for run, ps in runs.items():
        items, expected, reason = [], 1, None
        for no, status, body in ps:
            if no != expected:
                reason = "missing_page"
                break
            try:
                obj = json.loads(body)
                good = status == 200 and isinstance(obj, dict)
            except ValueError:
                good = False
            if not good:
                reason = "failed_status" if status != 200 else "bad_body"
                break
            for it in obj.get("items") or []:
                out.append((run, no, len(items), it.get("id"), it))
                items.append(it)
            token = obj.get("nextPageToken")
            if token is None:
                reason = "complete"
                break
            if token == "":
                reason = "empty_token"
                break
            expected += 1
        reasons[run] = reason or "missing_page"
    return out, reasons


def _frame(spark):
    raw = spark.createDataFrame(PAGES, "run_id string, region_code string, fetched_at string, page_no int, "
                                       "status int, body string")
    return raw.withColumn("fetched_at", F.to_timestamp("fetched_at")).select(*schemas.API_PAGES.fieldNames())


def test_page_items_follow_the_stop_rules(spark):
    got = page_ops.page_items(_frame(spark)).select("run_id", "page_no", "item_no", "video_id", "item_json")
    rows = {(r[0], r[1], r[2], r[3], json.dumps(json.loads(r[4]), sort_keys=True)) for r in got.collect()}
    want, _ = _brute(PAGES)
    assert rows == {(a, b, c, d, json.dumps(e, sort_keys=True)) for a, b, c, d, e in want}
    assert any("Zażółć ✨" in r[4] for r in got.collect())


def test_truncated_runs_report_reasons(spark):
    got = {r["run_id"]: r for r in page_ops.truncated_runs_report(_frame(spark)).collect()}
    _, reasons = _brute(PAGES)
    assert {k: v["stop_reason"] for k, v in got.items()} == reasons
    assert got["copied"]["pages_stored"] == 2 and got["copied"]["items_kept"] == 2
    assert got["failed"]["pages_used"] == 1 and got["no_items"]["items_kept"] == 1


def test_run_items_use_one_utc_instant(spark):
    got = page_ops.run_items(_frame(spark)).where(F.col("run_id") == "complete").collect()
    assert {(str(r["ingestion_date"]), r["snapshot_time"]) for r in got} == {("2025-06-01", "235959")}


def test_page_items_on_the_tables(spark, mid_dir):
    df = page_jobs.page_items(spark, mid_dir)
    pages = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/api_pages.parquet")
             .select("run_id", "region_code", F.col("fetched_at").cast("string"), "page_no", "status", "body")
             .collect()]
    want, _ = _brute(pages)
    got = {(r[0], r[1], r[2], r[3]) for r in rows_of_spark(df.select("run_id", "page_no", "item_no", "video_id"))}
    assert got == {(a, b, c, d) for a, b, c, d, _ in want}
