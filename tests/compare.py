"""Helpers that run a job and its DuckDB statement and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "company_profiles", "profile_payloads", "listing_feed", "delisting_feed", "ipo_listings",
    "company_pages", "staged_holdings", "activity_glossary", "rename_exemptions",
    "listing_pages", "repeat_fetches", "uncleaned_holdings",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def differences(spark_df, sql: str, root: str, limit: int = 5) -> list[str]:
    """Rows that differ between the job and its statement (empty when equal)."""
    cols = spark_df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    dcols, rows = duck_rows(sql, root)
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return [f"columns differ: {cols} vs {dcols}"]
    want = sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
    out = []
    if len(got) != len(want):
        out.append(f"row counts differ: {len(got)} vs {len(want)}")
        gs = {_key(r) for r in got}
        ws = {_key(r) for r in want}
        out += [f"only job: {r}" for r in got if _key(r) not in ws][:limit]
        out += [f"only sql: {r}" for r in want if _key(r) not in gs][:limit]
        return out
    for g, w in zip(got, want):
        if not all(_same(a, b) for a, b in zip(g, w)):
            out.append(f"job {g}\n    sql {w}")
            if len(out) >= limit:
                break
    return out


def broadcast_lines(df) -> list[str]:
    """Lines of the physical plan that say what is broadcast, down to the first join of each broadcast."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    inside, found = None, []
    for line in plan:
        if inside is not None and (depth(line) <= inside or "Join" in line):
            inside = None
        if inside is None and "BroadcastExchange" in line:
            inside = depth(line)
        if inside is not None:
            found.append(line)
    return found
