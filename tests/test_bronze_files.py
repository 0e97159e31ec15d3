"""Bronze file readers: array snapshots, JSON Lines round trip, category documents, listing."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from trendlake.plans import bronze as bronze_jobs
from trendlake.sources import bronze, tables

# Made-up snapshot items for the test; the second file leaves fields out and the stray
# folder must be ignored.
FILE_A = [{"kind": "v", "etag": "e1", "id": "a", "snippet": {"title": "Zażółć ✨", "categoryId": "10",
           "tags": ["pl"]}, "statistics": {"viewCount": "5"}, "contentDetails": {"duration": "PT3M"}},
          {"kind": "v", "etag": "e2", "id": "b", "snippet": {"title": "b"}}]
FILE_B = [{"kind": "v", "etag": "e3"}]


def _write(root, rel, obj):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(obj if isinstance(obj, str) else json.dumps(obj, ensure_ascii=False))


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="bronze-")


def test_read_snapshot_arrays(spark, root):
    _write(root, "PL/2025-06-07/trending_videos_050000.json", FILE_A)
    _write(root, "PL/2025-06-08/trending_videos_170000.json", FILE_B)
    _write(root, "PL/tmp/trending_videos_010000.json", FILE_B)
    got = bronze.read_snapshot_arrays(spark, root, ["2025-06-07", "2025-06-08"])
    rows = {(r.source_file, r.id, r.snippet.title if r.snippet else None) for r in got.collect()}
    assert rows == {("PL/2025-06-07/trending_videos_050000.json", "a", "Zażółć ✨"),
                    ("PL/2025-06-07/trending_videos_050000.json", "b", "b"),
                    ("PL/2025-06-08/trending_videos_170000.json", None, None)}
    assert got.columns == tables.trending_items(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").columns


def test_truncated_array_fails(spark, root):
    _write(root, "PL/2025-06-07/trending_videos_050000.json", '[{"kind": "v", "id": "a"')
    with pytest.raises(Exception):
        bronze.read_snapshot_arrays(spark, root, ["2025-06-07"]).collect()


def test_lines_round_trip(spark, small_dir):
    out = tempfile.mkdtemp(prefix="lines-")
    items = tables.trending_items(spark, small_dir)
    bronze_jobs.write_snapshot_lines(bronze_jobs.relayout_rows(items), out)
    back = bronze.read_snapshot_lines(spark, out).drop("landed_at")
    from trendlake.functions.parsing import is_snapshot_path
    want = items.where(is_snapshot_path("source_file")).drop("landed_at")
    assert sorted(rows_of_spark(back), key=repr) == sorted(rows_of_spark(want.select(*back.columns)), key=repr)


def _line_files(root):
    return {os.path.relpath(d, root): [f for f in files if f.endswith(".txt")]
            for d, _, files in os.walk(root) if any(f.endswith(".txt") for f in files)}


def test_each_snapshot_stays_one_file(spark, mid_dir):
    out = f"{tempfile.mkdtemp(prefix='lines-')}/table"
    # Many input tasks and small advised sizes: large groups of snapshots would be split.
    items = bronze_jobs.relayout_rows(tables.trending_items(spark, mid_dir).repartition(6))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "150k")
    try:
        bronze_jobs.write_snapshot_lines(items, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = _line_files(out)
    assert len(files) == items.select(*bronze_jobs.SNAPSHOT_KEYS).distinct().count()
    assert {len(names) for names in files.values()} == {1}


def test_rewriting_a_snapshot_replaces_only_that_snapshot(spark):
    import datetime as dt
    # Made-up lines of two snapshots of one day.
    day, schema = dt.date(2025, 6, 7), "region_code string, ingestion_date date, snapshot_time string, item_json string"
    first = [("PL", day, "050000", '{"id":"a"}'), ("PL", day, "050000", '{"id":"b"}'), ("PL", day, "170000", '{"id":"c"}')]
    out = f"{tempfile.mkdtemp(prefix='lines-')}/table"
    bronze_jobs.write_snapshot_lines(spark.createDataFrame(first, schema), out)
    bronze_jobs.write_snapshot_lines(spark.createDataFrame([("PL", day, "050000", '{"id":"d"}')], schema), out)
    got = {(r.snapshot_time, r.item_json) for r in bronze_jobs.read_snapshot_lines(spark, out).collect()}
    assert got == {("050000", '{"id":"d"}'), ("170000", '{"id":"c"}')}


def test_category_documents_and_listing(spark, root):
    _write(root, "PL/categories.json", {"items": [{"id": "10", "snippet": {"title": "Music"}}]})
    _write(root, "PL/2025-06-07/trending_videos_050000.json", FILE_A)
    docs = bronze.read_category_documents(spark, {"PL": os.path.join(root, "PL/categories.json")})
    assert [(r.region_code, [i.id for i in r.items]) for r in docs.collect()] == [("PL", ["10"])]
    listing = {r.path for r in bronze.list_bronze(spark, root).collect()}
    assert listing == {"PL/categories.json", "PL/2025-06-07/trending_videos_050000.json"}
    assert bronze.list_bronze(spark, root).where(F.col("size_bytes") > 0).count() == 2


def test_storage_to_silver_takes_newest_dated_folder(spark, root):
    from trendlake.plans import daily
    from trendlake.plans.lake import fresh_lake
    _write(root, "PL/2025-06-07/trending_videos_050000.json", FILE_A)
    _write(root, "PL/2025-06-08/trending_videos_170000.json", FILE_A)
    _write(root, "PL/9999/trending_videos_170000.json", FILE_B)
    _write(root, "PL/2025-13-45/trending_videos_170000.json", FILE_B)
    docs = bronze.read_category_documents(spark, {})
    rows = daily.storage_to_silver(spark, root, docs, fresh_lake(spark, "test-storage")).collect()
    assert {str(r.ingestion_date) for r in rows} == {"2025-06-08"}
    assert sorted(r.video_id or "" for r in rows) == ["a", "b"]
    assert {r.view_count for r in rows} == {5, None}


def test_command_line_runs_storage_and_gold(spark, root):
    from trendlake.__main__ import run
    cats = tempfile.mkdtemp(prefix="cats-")
    _write(cats, "PL.json", {"items": [{"id": "10", "snippet": {"title": "Music"}}]})
    _write(root, "PL/2025-06-08/trending_videos_170000.json", FILE_A)
    lake = tempfile.mkdtemp(prefix="lake-")
    assert run(spark, ["storage", "--bronze", root, "--categories", cats, "--lake", lake]) == 2
    assert run(spark, ["gold", "--lake", lake]) == 2
    docs = bronze.read_category_folder(spark, cats).collect()
    assert [(d.region_code, d.items[0].snippet.title) for d in docs] == [("PL", "Music")]


def test_command_line_from_pages_to_report(spark, small_dir, capsys):
    from trendlake.__main__ import run
    root, cats = tempfile.mkdtemp(prefix="landed-") + "/bronze", tempfile.mkdtemp(prefix="cats-")
    names = [{"id": str(i), "snippet": {"title": f"Category {i}"}} for i in range(1, 45)]
    for (region,) in spark.read.parquet(f"{small_dir}/api_pages.parquet").select("region_code").distinct().collect():
        _write(cats, f"{region}.json", {"items": names})
    lake = tempfile.mkdtemp(prefix="lake-")
    landed = run(spark, ["ingest", "--pages", f"{small_dir}/api_pages.parquet", "--bronze", root])
    newest = max(d.split("=")[1] for _, dirs, _ in os.walk(root) for d in dirs if d.startswith("ingestion_date="))
    stored = bronze.read_snapshot_lines(spark, root)
    assert stored.count() == landed > 0
    rows = run(spark, ["storage", "--bronze", root, "--categories", cats, "--lake", lake, "--layout", "lines"])
    assert rows == bronze.read_snapshot_lines(spark, root, [newest]).count() > 0
    run(spark, ["gold", "--lake", lake])
    daily = spark.read.parquet(f"{lake}/gold/daily_category_performance")
    region = daily.where("category_name IS NOT NULL").first()["region_code"]
    capsys.readouterr()
    assert run(spark, ["report", "--lake", lake, "--region", region]) > 0
    lines = capsys.readouterr().out.splitlines()
    assert {"kpis", "top_video", "leaderboard"} <= {line.split("\t")[0] for line in lines}
