"""Compare a Spark result with the same question asked of DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ["trending_items", "api_pages", "category_docs", "bronze_listing", "dashboard_selections",
          "daily_items", "page_arrivals"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _parsed(rows, positions):
    out = []
    for r in rows:
        r = list(r)
        for i in positions:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True, ensure_ascii=False)
        out.append(tuple(r))
    return out


def assert_same(df, con, sql, columns=None, json_columns=()):
    """The Spark DataFrame and the SQL return the same multiset of rows and the same columns.

    ``json_columns`` hold JSON texts, compared by their parsed values.
    """
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    if columns is None:
        columns = df.columns
    assert list(columns) == cols, (columns, cols)
    positions = [cols.index(c) for c in json_columns]
    got = Counter(_parsed(rows_of_spark(df.select(*cols)), positions))
    want = Counter(_parsed([tuple(_norm(x) for x in r) for r in res.fetchall()], positions))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
