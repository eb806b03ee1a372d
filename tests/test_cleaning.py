"""The whole cleaning of holder, board and subsidiary lists, with expected rows written by hand.

All companies and people are made up.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from issuer_registry import jobs
from issuer_registry.operators import linking
from issuer_registry.sources.payloads import HOLDER_TYPE

AT = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _holder(name, kind, amount, stake):
    return {"Nama": name, "Kategori": kind, "Jumlah": amount, "Persentase": stake}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cleaning")
    holders = [
        _holder("Masyarakat", "Kurang dari 5%", "1,000", "10%"), _holder("PUBLIK", "Kurang dari 5%", "500", "5"), _holder("PUBLIK", "Kurang dari 5%", "500", "5"),
        # Half of the company is 5,000 shares, so a fifth is 2,000.
        _holder("ann lee", "Lebih dari 5%", "0", "20.0"), _holder("PT MAJU JAYA TBK", "Lebih dari 5%", "5000", "50"),
        _holder("PT Maju Jayaa Tbk", "Lebih dari 5%", "1000", 10), _holder("-", "", "0", "0"), _holder("bob", "Lebih dari 5%", "n/a", "5"), None]
    subsidiaries = [
        {"Nama": "PT  Maju   Jaya", "BidangUsaha": "Perdagangan  Umum", "JumlahAset": "1.234,5", "Lokasi": " Jakarta ", "MataUang": "IDR", "Persentase": "99.5",
         "Satuan": "JUTAAN", "StatusOperasi": "Aktif", "TahunKomersil": "0"},
        {"Nama": "Anak Baru", "BidangUsaha": "Lainnya", "JumlahAset": "-", "Lokasi": None, "MataUang": "USD", "Persentase": None, "Satuan": "x", "StatusOperasi": "?", "TahunKomersil": "1999"}]
    body = {"ResultCount": 1, "Profiles": [], "Direktur": [{"Nama": "ANN LEE", "Jabatan": "PRESIDEN DIREKTUR", "Afiliasi": False}], "Komisaris": [], "KomiteAudit": [],
            "PemegangSaham": holders, "AnakPerusahaan": subsidiaries}
    frame = spark.createDataFrame
    frame([(1, "AAAA", AT, 200, json.dumps(body))], "payload_id long, symbol string, fetched_at timestamp, http_status int, body string").write.parquet(str(root / "profile_payloads.parquet"))
    board = [("Ann Lee", "President Director", "No")]
    frame([("AAAA.JK", "PT Aaaa Tbk", AT, board), ("MJJJ.JK", "PT Maju Jaya Tbk", AT, None)],
          "symbol string, company_name string, updated_on timestamp, directors array<struct<name string, position string, affiliated string>>").write.parquet(str(root / "company_profiles.parquet"))
    frame([("Perdagangan Umum", "General Trading"), ("Perdagangan Umum", None)], "source_text string, translated_text string").write.parquet(str(root / "activity_glossary.parquet"))
    return str(root)


def test_holders_of_the_profile_refresh(spark, folder):
    got = {(r.name, r.type): (r.share_amount, round(r.share_percentage, 8), r.linked_symbol) for r in jobs.consolidate_holders_p(spark, folder).collect()}
    assert got == {
        ("Public", "Less Than 5%"): (1500.0, 0.15, None),
        ("Ann Lee", "President Director"): (2000.0, 0.2, None),
        ("Pt Maju Jaya Tbk", "More Than 5%"): (5000.0, 0.5, "MJJJ.JK"),
        ("Pt Maju Jayaa Tbk", "More Than 5%"): (1000.0, 0.1, "MJJJ.JK"),
    }


def test_holders_of_the_staging_refresh(spark, folder):
    row = jobs.stage_holdings(spark, folder).first()
    got = {h["name"]: (h["share_amount"], round(h["share_percentage"], 6), h["type"], h.get("symbol")) for h in json.loads(row.shareholders)}
    # The stakes sum to 105 %, so each is the holder's share of all 10,000 shares.
    assert got == {
        "Public": (2000.0, 20.0, "More Than 5%", None), "Ann Lee": (2000.0, 20.0, "President Director", None),
        "PT Maju Jaya Tbk": (5000.0, 50.0, "More Than 5%", "MJJJ.JK"), "PT Maju Jayaa Tbk": (1000.0, 10.0, "More Than 5%", "MJJJ.JK"),
    }
    assert json.loads(row.directors) == [{"name": "Ann Lee", "position": "Presiden Direktur", "affiliation": False}]


def test_subsidiaries(spark, folder):
    got = [tuple(r) for r in jobs.clean_subsidiaries(spark, folder).orderBy("pos").drop("symbol", "unit").collect()]
    assert got == [
        (0, "PT Maju Jaya", "General Trading", True, 1_234_500_000.0, False, "Jakarta", "IDR", 99.5, "Operating", "", "MJJJ.JK", "exact"),
        (1, "Anak Baru", "Lainnya", False, 0.0, True, None, "USD", None, "?", "1999", None, None),
    ]


def test_rows_of_one_name_are_dealt_over_tasks(spark):
    index = spark.createDataFrame([("satu", "S.JK"), ("dua", "D.JK")], "key string, symbol string")
    rows = spark.range(500).selectExpr("id pos", "if(id % 5 = 0, 'Dua', 'PT Satu') name", f"cast(null as {HOLDER_TYPE}) other")
    found = linking.link_exact(rows, index)
    assert found.columns == ["pos", "name", "other", "linked_symbol"]
    assert {(r.name, r.linked_symbol, r.n) for r in found.groupBy("name", "linked_symbol").agg({"pos": "count"}).withColumnRenamed("count(pos)", "n").collect()} == {
        ("Dua", "D.JK", 100), ("PT Satu", "S.JK", 400)}
