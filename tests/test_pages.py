"""Company pages and odd payloads, made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from compare import broadcast_lines

from issuer_registry import jobs
from issuer_registry.functions.similarity import name_score
from issuer_registry.operators import holders, subsidiaries
from issuer_registry.plans import pages, runs
from issuer_registry.sources import html, payloads, stored

WHEN = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
PAGE = """<div class="bzg row"><div>note</div><table>
<tr><td class="td-name">Name<td class="td-content">PT A &amp;  B <b>Tbk</b></tr>
<tr><td class="td-name">Fax</td></tr><tr><td class="x td-name">Phone</td><td class="td-content"> - </td></tr>
<tr><td class="td-name">Listing Date</td><td class="td-content">6 Dec 1986</td></tr></table></div>
<h4>Shareholders</h4><table><thead><tr><th>Name</th><th>Summary</th><th>Type</th><th>Percentage</th></tr></thead>
<tbody><tr><td>Ann Bee</td><td>1,000</td><td>Direksi</td><td>60%</td></tr></tbody></table>
<h4> Director </h4><table><tr><th>Name</th><th>Position</th></tr><tr><td>Ann Bee</td><td>Direktur</td></tr><tr></tr></table>"""


def test_page_fields_and_sections(spark):
    page = spark.createDataFrame([("AAAA.JK", 1, WHEN, PAGE), ("NULL.JK", 2, WHEN, None)], "symbol string, page_id long, fetched_at timestamp, html string")
    got = {r.symbol: (r.company_name, r.fax, r.phone, r.has_name) for r in html.profile_fields(page).collect()}
    assert got == {"AAAA.JK": ("PT A & B Tbk", None, "-", True), "NULL.JK": (None, None, None, False)}
    rows = [(r.section, r.pos, r.name, r.amount) for r in html.section_rows(page).collect()]
    assert rows == [("Shareholders", 0, "Ann Bee", "1,000")]  # the empty row voids the other section


def test_page_refresh_writes_every_column(spark, tmp_path):
    page = spark.createDataFrame([("AAAA.JK", 1, WHEN, PAGE), ("NEWX.JK", 2, WHEN, PAGE)], "symbol string, page_id long, fetched_at timestamp, html string")
    landed = spark.createDataFrame([], "payload_id long, symbol string, fetched_at timestamp, http_status int, body string")
    table = stored.conform(spark.createDataFrame([("AAAA.JK", "Old", "555", "Bank"), ("BBBB.JK", "Other", None, None)],
                                                 "symbol string, company_name string, phone string, industry string"))
    written = runs.run_page_refresh(table, page, landed, dt.date(2027, 1, 1), str(tmp_path / "t"), str(tmp_path / "s"))
    after = spark.read.parquet(written["table"])
    assert after.columns == list(stored.PROFILE_COLUMNS)
    got = {r.symbol: (r.company_name, r.phone, r.industry, r.listing_date, r.shareholders and r.shareholders[0].name) for r in after.collect()}
    refreshed = dt.date(1986, 12, 6)
    assert got == {"AAAA.JK": ("PT A & B Tbk", "555", "Bank", refreshed, "Ann Bee"), "BBBB.JK": ("Other", None, None, None, None),
                   "NEWX.JK": ("PT A & B Tbk", None, None, refreshed, "Ann Bee")}
    assert pages.SECTION_LISTS.keys() == html.SECTION_TITLES.keys()


def test_page_refresh_does_not_broadcast_the_stored_companies(spark, tables):
    root = tables["sf0.001"]
    table, _ = pages.refresh_from_pages(
        jobs.read_table(spark, root, "company_pages"), jobs.latest_payloads(spark, root), jobs.latest_profiles(spark, root), dt.date(2027, 1, 1))
    assert not [line for line in broadcast_lines(table) if "pages-stored" in line]


def test_repeated_keys_number_texts_and_exact_anchor(spark):
    text = """{"ResultCount": 0, "ResultCount": 1, "Direktur": [], "Komisaris": [], "KomiteAudit": [], "Profiles": [],
        "PemegangSaham": [{"Nama": "A", "Jumlah": "100", "Persentase": "33.3333333333"}],
        "AnakPerusahaan": [{"Nama": "S", "JumlahAset": 1500.000, "Satuan": ""}]}"""
    landed = spark.createDataFrame([(1, "AAAA", WHEN, 200, text)], "payload_id long, symbol string, fetched_at timestamp, http_status int, body string")
    latest = payloads.latest_usable(landed)
    assert [r.total_assets for r in subsidiaries.with_assets(subsidiaries.subsidiary_rows(latest)).collect()] == [1500000.0]
    total = holders.implied_total_shares(holders.holder_rows(latest)).first().total_shares
    assert abs(total - 100 / 0.333333333333) < 1e-9


def test_upsert_and_replay_write_whole_tables(spark, tmp_path):
    good = json.dumps({"ResultCount": 1, "Direktur": [], "Komisaris": [], "KomiteAudit": [], "Profiles": [{"Email": "new@a.example"}]})
    landed = spark.createDataFrame([(1, "AAAA", WHEN, 200, good), (2, "FAIL", WHEN, 500, None), (3, "GONE", WHEN, 500, None)],
                                   "payload_id long, symbol string, fetched_at timestamp, http_status int, body string")
    table = stored.conform(spark.createDataFrame([("AAAA.JK", "Bank", "old@a.example"), ("FAIL.JK", "Mine", None)], "symbol string, industry string, email string"))
    written = runs.run_payload_upsert(table, landed, WHEN, str(tmp_path / "t"), str(tmp_path / "s"))
    after = spark.read.parquet(written["table"])
    assert after.columns == list(stored.PROFILE_COLUMNS)
    assert {(r.symbol, r.industry, r.email) for r in after.collect()} == {("AAAA.JK", "Bank", "new@a.example"), ("FAIL.JK", "Mine", None)}
    cell = json.dumps([{"name": "Ann", "share_amount": 5, "share_percentage": 50, "type": "x"}])
    staged = spark.createDataFrame([("FAIL.JK", cell, "[]", "[]", WHEN)], "symbol string, shareholders string, directors string, commissioners string, staged_at timestamp")
    written = runs.run_failure_replay(table, landed, staged, str(tmp_path / "r"), str(tmp_path / "s2"))
    after = {r.symbol: r.shareholders and r.shareholders[0].name for r in spark.read.parquet(written["table"]).collect()}
    assert after == {"AAAA.JK": None, "FAIL.JK": "Ann"}
    assert [r.ticker for r in spark.read.option("multiLine", True).json(written["failed"]).collect()] == ["GONE"]


def test_name_score():
    assert name_score("pt maju jaya tbk", "pt maju jaya tbk") == 100
    assert name_score("pt maju jaya tbk", "pt maju jaya abadi tbk") == 95
    assert name_score("jaya maju pt tbk", "pt maju jaya tbk") == 95
    assert name_score("pt maju jaya", "bank of pt maju jaya custody") == 90
    assert name_score("pt maju jaya", "bank of pt majus jaya custody") < 90
