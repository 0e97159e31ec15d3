"""Declared schemas of every table the engine reads or writes.

Inputs are always read with a declared schema: a field absent from the files reads
as NULL instead of failing analysis, and no inference pass scans the data first.
"""

from pyspark.sql import types as T

SNIPPET = T.StructType([
    T.StructField("publishedAt", T.StringType()),
    T.StructField("channelId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("channelTitle", T.StringType()),
    T.StructField("categoryId", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("defaultAudioLanguage", T.StringType()),
])

STATISTICS = T.StructType([
    T.StructField("viewCount", T.StringType()),
    T.StructField("likeCount", T.StringType()),
    T.StructField("favoriteCount", T.StringType()),
    T.StructField("commentCount", T.StringType()),
])

CONTENT_DETAILS = T.StructType([
    T.StructField("duration", T.StringType()),
    T.StructField("definition", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("licensedContent", T.BooleanType()),
])

# One trending item as the API returns it.
ITEM_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", SNIPPET),
    T.StructField("statistics", STATISTICS),
    T.StructField("contentDetails", CONTENT_DETAILS),
]
ITEM = T.StructType(ITEM_FIELDS)

# Bronze items: one row per array element of a landed snapshot file.
TRENDING_ITEMS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    *ITEM_FIELDS,
])

# Raw API responses of fetch runs, one row per stored page.
API_PAGES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The same responses as they reach storage, in any order and more than once.
PAGE_ARRIVALS = T.StructType([
    *API_PAGES.fields[:3],
    T.StructField("arrived_at", T.TimestampType()),
    *API_PAGES.fields[3:],
])

CATEGORY_DOCS = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("snippet", T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("assignable", T.BooleanType()),
        ])),
    ]))),
])

BRONZE_LISTING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

DASHBOARD_SELECTIONS = T.StructType([
    T.StructField("selection_id", T.LongType()),
    T.StructField("selected_at", T.TimestampType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])

INPUT_TABLES = {
    "trending_items": TRENDING_ITEMS,
    "daily_items": TRENDING_ITEMS,
    "api_pages": API_PAGES,
    "page_arrivals": PAGE_ARRIVALS,
    "category_docs": CATEGORY_DOCS,
    "bronze_listing": BRONZE_LISTING,
    "dashboard_selections": DASHBOARD_SELECTIONS,
}

# The typed, category-enriched silver table.
SILVER = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("video_title", T.StringType()),
    T.StructField("publish_timestamp", T.TimestampType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("processed_timestamp", T.TimestampType()),
])
SILVER_COLUMNS = SILVER.fieldNames()

# Silver as stored: the published columns plus the file's snapshot time (HHMMSS),
# which the per-snapshot analytics need.
SILVER_STORED = T.StructType(SILVER.fields + [T.StructField("snapshot_time", T.StringType())])

DAILY_CATEGORY_PERFORMANCE = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("total_views", T.LongType()),
    T.StructField("total_likes", T.LongType()),
    T.StructField("total_comments", T.LongType()),
    T.StructField("video_count", T.LongType()),
])

CHANNEL_PERFORMANCE = T.StructType([
    T.StructField("channel_title", T.StringType()),
    T.StructField("total_videos", T.LongType()),
    T.StructField("total_views", T.LongType()),
    T.StructField("total_likes", T.LongType()),
])

DAILY_MOST_LIKED_VIDEO = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("video_title", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
])
