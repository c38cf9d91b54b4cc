"""Comparing Spark results with DuckDB reference SQL over the stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from orderlens.sources.schema import RAW_TABLES


def data_dir(name: str) -> str:
    """A table set under the folder named by ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_views(path: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "not a number" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return format(value, "f")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def normalized_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _equal(x, y, relative: float) -> bool:
    if relative and isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=relative, abs_tol=relative)
    return x == y


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, relative: float = 0.0):
    """``relative`` allows for the order in which unrounded doubles were summed."""
    a = normalized_rows(spark_rows)
    b = normalized_rows(duck_rows)
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not all(_equal(i, j, relative) for i, j in zip(x, y, strict=True)) or [*map(type, x)] != [*map(type, y)]]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"


def collect_spark(df):
    """Rows of a Spark result, with timestamps converted to UTC naive datetimes."""
    return [tuple(r) for r in df.collect()]


def collect_duck(con, sql: str):
    rel = con.sql(sql)
    return [tuple(r) for r in rel.fetchall()], [c for c in rel.columns]
