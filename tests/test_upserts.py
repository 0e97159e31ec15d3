"""The upsert log keeps the newest row per key, with and without snapshots."""

import tempfile

from pyspark.sql import types as T

from trendlake.streaming import upserts

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_current_with_snapshots_equals_full_log(spark):
    root = tempfile.mkdtemp(prefix="log-") + "/t"
    plain = tempfile.mkdtemp(prefix="log-") + "/t"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), (None, 9)], [("b", 4)], [("a", 5), (None, 10)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, SCHEMA)
        upserts.upsert_batch(df, root, i, SCHEMA, ["k"], compact_every=2)
        upserts.upsert_batch(df, plain, i, SCHEMA, ["k"], compact_every=0)
    # Replaying a batch writes the same rows again.
    upserts.upsert_batch(spark.createDataFrame(batches[3], SCHEMA), root, 3, SCHEMA, ["k"], compact_every=2)
    want = {("a", 5), ("b", 4), ("c", 3), (None, 10)}
    assert {tuple(r) for r in upserts.current(spark, root, SCHEMA, ["k"]).collect()} == want
    assert {tuple(r) for r in upserts.current(spark, plain, SCHEMA, ["k"]).collect()} == want
    assert upserts.latest_snapshot(spark, root, SCHEMA) == 3
    before = {tuple(r) for r in upserts.current(spark, root, SCHEMA, ["k"], before_batch=3).collect()}
    assert before == {("a", 2), ("b", 1), ("c", 3), (None, 9)}
