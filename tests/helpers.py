"""Helpers to compare Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import inspect
import re
from collections import Counter

import duckdb

from cartera.jobs import audits, ingest, names, portfolio, receipts, reports, sales, schedule, statement, streams
from cartera.sources.schemas import SCHEMAS

JOB_MODULES = (audits, ingest, names, portfolio, receipts, reports, sales, schedule, statement, streams)


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def run_job(spark, name: str, tables_dir: str, as_of: dt.date | None = None, **params):
    fn = job(name)
    if as_of is not None and "as_of" in inspect.signature(fn).parameters:
        params["as_of"] = as_of
    return fn(spark, tables_dir, **params)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        path = f"{tables_dir}/{t}.parquet"
        try:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.IOException:
            pass
    return con


def pin_as_of(sql: str, as_of: dt.date) -> str:
    return re.sub(r"\bcurrent_date\b", f"DATE '{as_of.isoformat()}'", sql)


def duck_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_bag(actual, expected):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert [c.lower() for c in a_cols] == [c.lower() for c in e_cols]
    a, e = Counter(a_rows), Counter(e_rows)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(a_rows)} vs {len(e_rows)} rows)"
