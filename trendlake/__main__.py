"""Command line for the daily jobs.

    python -m trendlake silver   --items DIR --lake DIR [--date YYYY-MM-DD ...]
    python -m trendlake gold     --lake DIR [--date YYYY-MM-DD ...]
    python -m trendlake backfill --items DIR --lake DIR
    python -m trendlake storage  --bronze DIR --categories DIR --lake DIR [--layout arrays|lines]
    python -m trendlake ingest   --pages PATH --bronze DIR
    python -m trendlake report   --lake DIR [--region PL] [--start DATE] [--end DATE] [--category NAME ...]

``--items`` names a folder holding the feed tables (trending_items.parquet,
category_docs.parquet, bronze_listing.parquet); ``--bronze`` a bronze storage root and
``--categories`` a folder of ``REGION.json`` category documents. Without ``--date`` the
silver job takes the newest valid dated snapshot folder and the gold job silver's
newest date.

``ingest`` lands fetched API pages (a Parquet table with run_id, region_code, page_no,
fetched_at, status and body) as JSON Lines snapshots, which ``storage --layout lines``
reads. ``report`` prints the dashboard's results from the stored gold tables, one JSON
row a line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from trendlake.plans import daily, reports
from trendlake.plans.bronze import land_runs
from trendlake.plans.feed import items_of_dates
from trendlake.plans.lake import Lake
from trendlake.sources import bronze, tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="trendlake", description="Daily trending-video jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    s = sub.add_parser("silver", help="bronze items of a date to silver")
    s.add_argument("--items", required=True)
    s.add_argument("--lake", required=True)
    s.add_argument("--date", action="append")
    g = sub.add_parser("gold", help="silver to the daily gold tables and channel totals")
    g.add_argument("--lake", required=True)
    g.add_argument("--date", action="append")
    b = sub.add_parser("backfill", help="reprocess dates that received late files")
    b.add_argument("--items", required=True)
    b.add_argument("--lake", required=True)
    st = sub.add_parser("storage", help="bronze snapshot files of a date to silver")
    st.add_argument("--bronze", required=True)
    st.add_argument("--categories", required=True)
    st.add_argument("--lake", required=True)
    st.add_argument("--layout", choices=["arrays", "lines"], default="arrays")
    st.add_argument("--date", action="append")
    i = sub.add_parser("ingest", help="fetched API pages to bronze snapshots")
    i.add_argument("--pages", required=True)
    i.add_argument("--bronze", required=True)
    r = sub.add_parser("report", help="dashboard results from the stored gold tables")
    r.add_argument("--lake", required=True)
    r.add_argument("--region", default=reports.HOME_REGION)
    r.add_argument("--start")
    r.add_argument("--end")
    r.add_argument("--category", action="append")
    return p


def run(spark: SparkSession, argv: list[str]) -> int:
    """Run one command in ``spark``; returns the number of rows the job produced."""
    args = _parser().parse_args(argv)
    if args.command == "ingest":
        return land_runs(spark.read.parquet(args.pages), args.bronze).count()
    lake = Lake(args.lake)
    if args.command == "silver":
        items, docs = tables.trending_items(spark, args.items), tables.category_docs(spark, args.items)
        dates = args.date or [daily.newest_bronze_date(tables.bronze_listing(spark, args.items))]
        dates = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]
        return daily.build_silver(items_of_dates(items, dates), docs, lake, dates).count()
    if args.command == "gold":
        return daily.build_gold(spark, lake, args.date).count()
    if args.command == "backfill":
        items, docs = tables.trending_items(spark, args.items), tables.category_docs(spark, args.items)
        return daily.backfill_late_dates(items, docs, lake).count()
    if args.command == "report":
        rows = reports.stored_report(spark, lake, args.region, args.start, args.end, args.category).collect()
        for row in rows:
            print(row["section"], row["row"], sep="\t")
        return len(rows)
    docs = bronze.read_category_folder(spark, args.categories)
    return daily.storage_to_silver(spark, args.bronze, docs, lake, args.date, args.layout).count()


def main(argv: list[str] | None = None) -> None:
    spark = (SparkSession.builder.appName("trendlake")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    rows = run(spark, sys.argv[1:] if argv is None else argv)
    print(f"{rows} rows")


if __name__ == "__main__":
    main()
