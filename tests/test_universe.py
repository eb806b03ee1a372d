"""Listing pages, stale companies and refresh scopes on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from issuer_registry.operators import ownership, universe
from issuer_registry.sources import html

UTC = dt.timezone.utc


def test_listing_pages(spark):
    day, next_day = dt.date(2026, 12, 1), dt.date(2026, 12, 15)
    other = "<table class='x'><tbody><tr><td>NOPE</td></tr></tbody></table>"
    first = other + """<table class='t' id='vgt-table' border=1><thead><tr><th>Code</th></tr></thead><tbody>
        <tr><td> <b>AAAA</b>\n</td><td>A</td></tr><tr class="r"><td>BBBB&nbsp;</td></tr><tr></tr><tr><td> </td></tr></tbody></table>""" + other
    second = '<table id="vgt-table"><tbody><tr><td>BBBB</td></tr><tr><td>C&amp;C</td></tr></tbody></table>'
    pages = spark.createDataFrame(
        [(1, day, first), (2, day, second), (3, next_day, second), (4, next_day, "<p>Maintenance</p>")], "page_id long, snapshot_date date, html string")
    got = {tuple(r) for r in html.listing_symbols(pages).collect()}
    assert got == {(day, "AAAA.JK"), (day, "BBBB.JK"), (day, "C&C.JK"), (next_day, "BBBB.JK"), (next_day, "C&C.JK")}


def test_listing_pages_without_closing_tags(spark):
    inner = "<table><tbody><tr><td>INNER</td></tr></tbody></table>"
    page = f"<table id=vgt-table><thead><tr><th>Code<tbody><tr><td>AAAA<td>A<tr><td>BBBB</td><td>{inner}</td><tr class=x><td>CCCC<tfoot><tr><td>Total</table><table><tr><td>NOPE"
    pages = spark.createDataFrame([(dt.date(2026, 12, 1), page), (dt.date(2026, 12, 2), None)], "snapshot_date date, html string")
    assert {r.symbol for r in html.listing_symbols(pages).collect()} == {"AAAA.JK", "BBBB.JK", "CCCC.JK"}


def test_stale_companies(spark):
    good = json.dumps({"ResultCount": 1, "Direktur": [], "Komisaris": [], "KomiteAudit": []})
    at = lambda month, day, second=0: dt.datetime(2026, month, day, 0, 0, second, tzinfo=UTC)
    landed = spark.createDataFrame([
        ("OLDX", at(11, 1), 200, good), ("OLDX", at(12, 30), 500, None), ("OLDX", at(12, 30), 200, "{}"),
        ("EDGE", at(12, 2), 200, good), ("LATE", at(12, 1, 59), 200, good), ("NEWX", at(12, 31), 200, good)],
        "symbol string, fetched_at timestamp, http_status int, body string")
    stored = spark.createDataFrame([(f"{s}.JK", None) for s in ("OLDX", "EDGE", "LATE", "NEWX", "NONE")], "symbol string, delisting_date date")
    got = {r.symbol: r.age_days for r in universe.stale(stored, landed, dt.datetime(2027, 1, 1, tzinfo=UTC), 30).collect()}
    assert got == {"OLDX.JK": 61, "LATE.JK": 30, "NONE.JK": None}


def test_owner_walks_end_only_when_none_moves(spark):
    names = [f"C{i}" for i in range(7)]
    edges = spark.createDataFrame([(b, a, 0.6) for a, b in zip(names, names[1:])] + [("X", "Y", 0.9), ("Y", "X", 0.9)], "owner string, owned string, stake double")
    companies = spark.createDataFrame([(n,) for n in [*names, "X", "Y", "Z"]], "symbol string")
    got = {r.symbol: (r.ultimate_owner, r.depth, r.cyclic) for r in ownership.ultimate_owner(companies, edges).collect()}
    assert got == {n: ("C6", 6 - i, False) for i, n in enumerate(names)} | {"X": ("Y", 1, True), "Y": ("X", 1, True), "Z": ("Z", 0, False)}
