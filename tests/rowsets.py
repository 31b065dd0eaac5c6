"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("posts", "messages", "post_json", "training_lines", "lexicon_lines", "track_phrases")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A connection with each landed table (one file or a folder of parts) registered as a view under its name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> Counter:
    return normalized_rows([tuple(r) for r in df.collect()])


def duckdb_rows(con, sql: str) -> Counter:
    return normalized_rows(con.execute(sql).fetchall())


def difference(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    """Empty when equal; otherwise a short report of rows on one side only."""
    only_spark = spark_counter - duck_counter
    only_duck = duck_counter - spark_counter
    if not only_spark and not only_duck:
        return ""
    a = list(only_spark.items())[:limit]
    b = list(only_duck.items())[:limit]
    return (f"{sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB\n"
            f"spark-only: {a}\nduckdb-only: {b}")
