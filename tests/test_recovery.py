"""Lists of cleaned and raw holders, returned to the profile table.  All companies are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from issuer_registry.plans import runs
from issuer_registry.sources import stored

SAVED = "save_id long, symbol string, saved_at timestamp, shareholders string"


def _day(n: int) -> dt.datetime:
    return dt.datetime(2026, 11, n, tzinfo=dt.timezone.utc)


def test_lists_return_in_place(spark):
    clean = {"name": "Ann  Lee", "type": "Odd type", "share_amount": 0.0, "share_percentage": None}
    linked = {"name": "x", "type": None, "share_amount": 5.5, "share_percentage": 0.25, "symbol": "OLDX.JK"}
    raw = lambda name, amount, stake, kind="Lebih dari 5%": {"name": name, "type": kind, "share_amount_new": amount, "share_percentage_new": stake}
    lists = [
        (1, "AAAA.JK", _day(1), json.dumps([raw("older list", "1", "1")])),
        (2, "AAAA.JK", _day(2), json.dumps([clean, None, raw(" Masyarakat ", "1,000", "50%"), linked, raw("PT Maju Jaya Tbk", "0", "25"),
                                            raw("PT MAJU JAYYA TBK", "200", "10.00"), clean, raw("-", "9", "9"), raw("bob", "None", "3"), {"name": "eve"}])),
        (3, "BBBB.JK", _day(1), '[{"name": "cut'), (4, "CCCC.JK", _day(1), None), (5, "DDDD.JK", _day(1), "null"), (6, "EEEE.JK", _day(1), "[]"),
        (7, "FFFF.JK", _day(1), '{"name": "no list"}'), (8, "GGGG.JK", _day(1), json.dumps([linked])),
    ]
    names = {"AAAA": "A", "BBBB": "B", "CCCC": "C", "DDDD": "D", "EEEE": "E", "FFFF": "F", "MJJJ": "PT Maju Jaya Tbk"}
    kept = '[{"name": "stays", "type": "t", "share_amount": 1, "share_percentage": 1, "symbol": null}]'
    profiles = spark.createDataFrame([(f"{k}.JK", v, _day(1)) for k, v in names.items()], "symbol string, company_name string, updated_on timestamp")
    profiles = profiles.selectExpr("*", f"from_json('{kept}', 'array<{stored.HOLDER_FIELDS}>') shareholders")
    out = tempfile.mkdtemp(prefix="registry-run-")
    paths = runs.run_holdings_recovery(profiles, spark.createDataFrame(lists, SAVED), f"{out}/table", f"{out}/side")
    table = {r.symbol: r for r in spark.read.parquet(paths["table"]).collect()}
    assert set(table) == {f"{k}.JK" for k in names} and table["AAAA.JK"].company_name == "A"
    got = [(h.name, h.type, h.share_amount, h.share_percentage, h.symbol) for h in table["AAAA.JK"].shareholders]
    assert got == [
        ("Ann  Lee", "Odd type", 0.0, None, None),
        ("Public", "More Than 5%", 1000.0, 0.5, None),
        ("x", None, 5.5, 0.25, "OLDX.JK"),
        # 1,000 shares are half of the company, so a quarter is 500.
        ("Pt Maju Jaya Tbk", "More Than 5%", 500.0, 0.25, "MJJJ.JK"),
        ("Pt Maju Jayya Tbk", "More Than 5%", 200.0, 0.1, "MJJJ.JK"),
    ]
    assert all([h.name for h in r.shareholders] == ["stays"] for s, r in table.items() if s != "AAAA.JK")
    aside = {r.symbol: (r.reason, r.shareholders) for r in spark.read.parquet(paths["aside"]).collect()}
    assert {s: r for s, (r, _) in aside.items()} == {
        "BBBB.JK": "unreadable", "CCCC.JK": "unreadable", "DDDD.JK": "unreadable", "EEEE.JK": "no_holders", "FFFF.JK": "unreadable", "GGGG.JK": "not_stored"}
    assert aside["BBBB.JK"][1] == lists[2][3]
