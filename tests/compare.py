"""Row-multiset comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ["athlete_entries", "athlete_snapshots", "athlete_versions", "event_keys", "game_keys", "entry_files"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def diff(spark_df, con, sql: str) -> str | None:
    """None when both sides hold the same rows under the same column names, else a report."""
    names, expected = rows_of_duck(con, sql)
    if [n.lower() for n in names] != [n.lower() for n in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = rows_of_spark(spark_df)
    if got == expected:
        return None
    missing = expected - got
    extra = got - expected
    return (
        f"rows differ: spark {sum(got.values())} vs sql {sum(expected.values())}; "
        f"missing {sum(missing.values())} e.g. {list(missing)[:2]}; extra {sum(extra.values())} e.g. {list(extra)[:2]}"
    )
