"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from audience_engine.sources.tables import SOURCE_TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(df, root: str, sql: str) -> tuple[bool, str]:
    """True when both sides have the same columns and the same bag of rows."""
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalized(got), normalized(expected)
    if a == b:
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {sorted(sa - sb, key=str)[:3]}; "
                   f"only duckdb: {sorted(sb - sa, key=str)[:3]}")
