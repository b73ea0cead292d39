"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, tables: dict[str, str], columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got_cols = rel.columns
    assert got_cols == columns, f"columns differ: {got_cols} vs {columns}"
    return sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def table_paths(folder: str) -> dict[str, str]:
    return {t: f"{folder}/{t}.parquet" for t in ("mail_records", "mail_files", "prose_files")}
