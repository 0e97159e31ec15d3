"""Pages and items that arrive late, twice or out of order end where the batch jobs would."""

import tempfile

from pyspark.sql import functions as F

from tests.test_pages import _page
from trendlake import schemas
from trendlake.streaming import pages as stream



def test_late_copies_and_late_pages(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    # Made-up runs: one complete, whose second page is stored again two days on; one whose second page is two hours late.
    done = [_page("done", 1, 200, ["a"], "t"), _page("done", 2, 200, ["b"])]
    slow = [_page("slow", 1, 200, ["c"], "t"), _page("slow", 2, 200, ["d"])]
    later = _page("later", 1, 200, ["e"])
    fields = schemas.API_PAGES.fieldNames()
    order = ["run_id", "region_code", "fetched_at", "page_no", "status", "body"]
    batches = [[*done, slow[0]], [(*later[:2], "2025-06-02 03:00:00", *later[3:])], [slow[1]],
               [(*later[:1], "PL", "2025-06-04 00:00:00", *later[3:])], [done[1]]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "run_id string, region_code string, fetched_at string, page_no int, status int, body string")
        df = df.select(*order).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
        stream.advance(spark, root, i, df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.API_PAGES.fields if f.name in fields]))
    items = stream.emitted_items(spark, root).select("run_id", "item_no", "video_id").collect()
    assert sorted((r.run_id, r.video_id) for r in items) == [("done", "a"), ("done", "b"), ("later", "e"), ("slow", "c"), ("slow", "d")]
