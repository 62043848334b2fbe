from __future__ import annotations

import datetime as dt
import math

import duckdb

from playlog.schema import EXPORT_FILES, LANDED_EXPORTS, LISTEN_EVENTS, LISTENERS


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (LISTEN_EVENTS, EXPORT_FILES, LANDED_EXPORTS, LISTENERS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(con, sql: str) -> list[tuple]:
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)
