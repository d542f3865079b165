"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    try:
        from decimal import Decimal

        if isinstance(a, Decimal) or isinstance(b, Decimal):
            return Decimal(str(a)) == Decimal(str(b))
    except Exception:
        pass
    return a == b


def _slow_compare(got: pd.DataFrame, want: pd.DataFrame, columns: list[str]) -> None:
    """Pair up rows that differ after rounding to 6 decimals; each side may be off by half a unit there."""
    g = sorted(rows_of(got, columns), key=_key)
    w = sorted(rows_of(want, columns), key=_key)
    assert len(g) == len(w), f"{len(g)} differing rows from Spark, {len(w)} from SQL"
    for a, b in zip(g, w):
        assert all(_same(x, y, abs_tol=2e-6) for x, y in zip(a, b)), f"row differs: {a} vs {b}"


def assert_same_rows(spark_df, folder: str, sql: str, key: list[str] | None = None) -> int:
    """Assert the Spark DataFrame and the DuckDB SQL hold the same multiset of rows.

    Rows are compared inside DuckDB with doubles rounded to 6 decimals; rows
    that differ there are compared again one by one with a relative tolerance.
    """
    columns = spark_df.columns
    got = spark_df.toArrow()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    want = con.sql(sql).to_arrow_table()
    assert list(want.column_names) == columns, (list(want.column_names), columns)
    assert got.num_rows == want.num_rows, f"{got.num_rows} rows from Spark, {want.num_rows} from SQL"
    con.register("got_rows", got)
    con.register("want_rows", want)
    types = dict(con.execute("SELECT column_name, column_type FROM (DESCRIBE want_rows)").fetchall())
    sel = ", ".join(
        f'round(CAST("{c}" AS DOUBLE), 6) AS "{c}"' if types[c] in ("DOUBLE", "FLOAT") else f'"{c}"' for c in columns
    )
    only_got = con.execute(f"SELECT {sel} FROM got_rows EXCEPT ALL SELECT {sel} FROM want_rows").df()
    only_want = con.execute(f"SELECT {sel} FROM want_rows EXCEPT ALL SELECT {sel} FROM got_rows").df()
    if len(only_got) or len(only_want):
        _slow_compare(only_got, only_want, columns)
    return got.num_rows
