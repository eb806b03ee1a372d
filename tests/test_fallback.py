"""The refresh whose sources can fail, on made-up companies that have one source each."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from issuer_registry.operators import boards
from issuer_registry.plans import fallback, runs
from issuer_registry.plans.profiles import FeedTooSmall, RefreshInputs

UTC = dt.timezone.utc
AS_OF = dt.date(2027, 1, 1)
DAY = lambda n: dt.datetime(2026, 12, n, tzinfo=UTC)


def _payload(name, holder, profiles=True):
    fields = [{"NamaEmiten": name, "Alamat": "-", "Email": f"{name}@new.example", "SubSektor": "Bank", "TanggalPencatatan": "2001-02-03T00:00:00"}]
    return json.dumps({"ResultCount": 1, "Profiles": fields if profiles else [], "Direktur": [{"Nama": "ann lee", "Jabatan": "PRESIDEN DIREKTUR", "Afiliasi": False}],
                       "Komisaris": [], "KomiteAudit": [], "PemegangSaham": [{"Nama": holder, "Kategori": "Lebih dari 5%", "Jumlah": "10", "Persentase": "50"}]})


def _page(name, holder):
    return (f'<div class="bzg"><table><tr><td class="td-name">Name</td><td class="td-content">{name}</td></tr>'
            f'<tr><td class="td-name">Phone</td><td class="td-content">0</td></tr></table></div><h4>Shareholders</h4><table><thead><tr>'
            f"<th>Name</th><th>Summary</th><th>Type</th><th>Percentage</th></tr></thead><tbody><tr><td>{holder}</td><td>5</td><td>-</td><td>25%</td></tr></tbody></table>")


@pytest.fixture
def tables(spark):
    stored = [("PAYL.JK", "Old Name Tbk", "Old Street", None), ("PAGE.JK", "Page Co Tbk", "Page Street", dt.date(2020, 1, 1)), ("KEEP.JK", "Kept Tbk", None, dt.date(2020, 1, 1)),
              ("GONE.JK", "Gone Tbk", None, None), ("LEFT.JK", "Left Tbk", None, dt.date(2019, 5, 5))]
    landed = [(1, "PAYL", 1, DAY(1), DAY(1), 200, _payload("PT NEW NAME", "bob")), (2, "PAYL", 1, DAY(9), DAY(9), 200, _payload("x", "eve", profiles=False)),
              (3, "PAGE", 1, DAY(1), DAY(1), 500, None), (4, "NEWC", 1, DAY(1), DAY(1), 200, _payload("PT Brand New Tbk", "zoe")), (5, "GONE", 1, DAY(1), DAY(1), 200, _payload("no longer listed", "x"))]
    codes = ["PAYL", "PAGE", "KEEP", "NEWC", "NONE"]
    feed = [(1, DAY(31), 1, json.dumps({"data": [{"Code": c, "Name": c, "ListingDate": None, "Shares": 1} for c in codes]}))]
    pages = [(1, "PAGE.JK", DAY(1), _page("Older", "kim")), (2, "PAGE.JK", DAY(2), _page("PT Page Renamed Tbk", "lou")), (3, "PAYL.JK", DAY(3), _page("not read", "max")),
             (4, "KEEP.JK", DAY(1), "<p>under maintenance</p>")]
    snapshot = lambda names: '<table id="vgt-table"><tbody>' + "".join(f"<tr><td>{c}</td></tr>" for c in names) + "</tbody></table>"
    listing = [(1, dt.date(2026, 12, 3), DAY(3), 1, snapshot(codes)), (2, dt.date(2026, 12, 17), DAY(17), 1, snapshot(codes[:2]))]
    frame = spark.createDataFrame
    inputs = RefreshInputs(
        frame([(*r, DAY(1)) for r in stored], "symbol string, company_name string, address string, delisting_date date, updated_on timestamp"),
        frame(feed, "doc_id long, fetched_at timestamp, page int, body string"), frame([], "symbol string, company_name string, listing_date date"),
        frame(landed, "payload_id long, symbol string, attempt int, fetched_at timestamp, landed_at timestamp, http_status int, body string"),
        frame([], "source_text string, translated_text string"), frame([], "symbol string, added_on date"))
    return inputs, frame(listing, "page_id long, snapshot_date date, fetched_at timestamp, page int, html string"), frame(pages, "page_id long, symbol string, fetched_at timestamp, html string")


def test_each_company_takes_its_first_source(spark, tables):
    inputs, listing, pages = tables
    out = tempfile.mkdtemp(prefix="registry-run-")
    paths = runs.run_refresh_with_fallback(inputs, listing, pages, AS_OF, f"{out}/table", f"{out}/side", min_rows=5)
    read = lambda name: spark.read.parquet(paths[name])
    table = {r.symbol: r for r in read("table").collect()}
    assert {r.symbol: r.source for r in read("sources").collect()} == {
        "PAYL.JK": "payload", "NEWC.JK": "payload", "PAGE.JK": "page", "KEEP.JK": "stored", "GONE.JK": "stored", "LEFT.JK": "stored"}
    assert [r.symbol for r in read("missing").collect()] == ["NONE.JK"]
    names = {s: (r.company_name, r.address, r.delisting_date, [h.name for h in r.shareholders or []], r.alias) for s, r in table.items()}
    assert names["PAYL.JK"] == ("PT New Name", "Old Street", None, ["Bob"], ["Old Name Tbk"])
    assert names["PAGE.JK"] == ("PT Page Renamed Tbk", "Page Street", None, ["Lou"], ["Page Co Tbk"])
    assert names["NEWC.JK"][:4] == ("PT Brand New Tbk", None, None, ["Zoe"])
    assert names["KEEP.JK"][:3] == ("Kept Tbk", None, None)
    assert names["GONE.JK"][:3] == ("Gone Tbk", None, AS_OF) and names["LEFT.JK"][2] == dt.date(2019, 5, 5)
    assert table["PAYL.JK"].directors[0].name == "Ann Lee" and table["PAGE.JK"].phone is None
    changed = {r.symbol: set(r.changed_columns) for r in read("changed").collect()}
    assert changed.pop("KEEP.JK") == {"delisting_date"} == changed.pop("GONE.JK")
    assert set(changed) == {"PAYL.JK", "PAGE.JK", "NEWC.JK"} and "company_name" in changed["PAYL.JK"]

    # A second run on the result changes nothing.
    inputs.profiles = read("table")
    again = runs.run_refresh_with_fallback(inputs, listing, pages, AS_OF, f"{out}/table", f"{out}/side", min_rows=5, run="again")
    assert spark.read.parquet(again["changed"]).count() == 0
    assert sorted(map(str, spark.read.parquet(again["table"]).collect())) == sorted(map(str, table.values()))


def test_each_board_is_cleaned_once(spark, tables, monkeypatch):
    cleaned, clean = [], boards.clean_board
    monkeypatch.setattr(boards, "clean_board", lambda latest, board: cleaned.append(board) or clean(latest, board))
    inputs, listing, pages = tables
    inputs.profiles = inputs.profiles.withColumn("yf_currency", F.lit(None).cast("int"))
    inputs.profile_payloads = inputs.profile_payloads.withColumn("body", F.replace("body", F.lit('"bob"'), F.lit('"ANN LEE"')))
    res = fallback.refresh_with_fallback(inputs, listing, pages, AS_OF, min_rows=5)
    assert sorted(cleaned) == ["audit", "commissioner", "director"]
    rows = {r.symbol: r for r in res.rows.collect()}
    # The one holder on a board keeps its position; only companies without a stored row get default codes.
    assert [(h.name, h.type) for h in rows["PAYL.JK"].shareholders] == [("Ann Lee", "President Director")]
    assert {s: r.yf_currency for s, r in rows.items() if r.yf_currency is not None} == {"NEWC.JK": -1}


def test_landed_snapshots_replace_a_short_feed(spark, tables):
    inputs, listing, pages = tables
    inputs.listing_feed = inputs.listing_feed.limit(0)
    out = tempfile.mkdtemp(prefix="registry-run-")
    with pytest.raises(FeedTooSmall):
        runs.run_refresh_with_fallback(inputs, listing, pages, AS_OF, f"{out}/table", f"{out}/side", min_rows=6)
    assert os.listdir(out) == []
    # The last snapshot holds two companies only, so the one before it counts.
    paths = runs.run_refresh_with_fallback(inputs, listing, pages, AS_OF, f"{out}/table", f"{out}/side", min_rows=5)
    assert {r.symbol for r in spark.read.parquet(paths["table"]).where("delisting_date is null").collect()} == {"PAYL.JK", "NEWC.JK", "PAGE.JK", "KEEP.JK"}
