"""Comparing a Spark result with the DuckDB reference SQL of the same report."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

from levyrecon.schemas import INPUT_SCHEMAS


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str) -> int:
    """Same columns and the same bag of rows; returns the row count."""
    rel = con.execute(sql)
    duck_cols = [c[0] for c in rel.description]
    duck_rows = rows_of(rel.fetchall())
    spark_rows = rows_of(spark_df.collect())
    assert spark_df.columns == duck_cols
    if spark_rows != duck_rows:
        only_spark = [r for r in spark_rows if r not in duck_rows][:3]
        only_duck = [r for r in duck_rows if r not in spark_rows][:3]
        raise AssertionError(
            f"{len(spark_rows)} spark rows vs {len(duck_rows)} reference rows; "
            f"only in spark {only_spark}; only in reference {only_duck}"
        )
    return len(spark_rows)
