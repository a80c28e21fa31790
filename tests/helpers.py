"""Comparison helpers for the tests."""

import math

import duckdb

TABLES = ("deposit_records", "rate_cards", "partner_statements", "deposit_csv_lines")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_key)
