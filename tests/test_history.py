"""Companies over time, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re

from issuer_registry import jobs
from issuer_registry.operators import boards, history, holders
from issuer_registry.sources import payloads
from issuer_registry.streaming import intake

UTC = dt.timezone.utc
SCHEMA = "payload_id long, symbol string, fetched_at timestamp, http_status int, body string"


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 11, n, tzinfo=UTC)


def body(holder_list=(), **profile) -> str:
    return json.dumps({"ResultCount": 1, "Direktur": [], "Komisaris": [], "KomiteAudit": [],
                       "Profiles": [profile], "PemegangSaham": list(holder_list)})


def holder(name, percent, amount="1"):
    return {"Nama": name, "Kategori": "x", "Jumlah": amount, "Persentase": percent}


def test_listing_periods(spark):
    d = [dt.date(2026, 10, n) for n in range(1, 6)]
    listed = {d[0]: "AB", d[1]: "ABC", d[2]: "C", d[3]: "BC", d[4]: "ABC"}
    rows = spark.createDataFrame([(when, s) for when, names in listed.items() for s in names], "snapshot_date date, symbol string")
    got = {(r.symbol, r.listed_from): (r.last_seen, r.left_on, r.snapshots) for r in history.listing_periods(rows, 2).collect()}
    # The third snapshot is too small to count.
    assert got == {("A", d[0]): (d[1], d[3], 2), ("A", d[4]): (d[4], None, 1), ("B", d[0]): (d[4], None, 4), ("C", d[1]): (d[4], None, 3)}


def test_missed_delistings(spark):
    d = [dt.date(2026, 10, n) for n in range(1, 4)]
    stored = spark.createDataFrame([("EVENT", None), ("LIST", None), ("OPEN", None), ("KNOWN", d[0]), ("HERE", None)], "symbol string, delisting_date date")
    listed = spark.createDataFrame([("HERE",)], "symbol string")
    events = spark.createDataFrame([("EVENT", d[1])], "symbol string, delisting_date date")
    periods = spark.createDataFrame([("EVENT", d[0], d[2]), ("LIST", d[0], d[2]), ("OPEN", d[0], d[1]), ("OPEN", d[2], None)],
                                    "symbol string, listed_from date, left_on date")
    run = dt.date(2027, 1, 1)
    got = {tuple(r) for r in history.missed_delistings(stored, listed, events, periods, run).collect()}
    assert got == {("EVENT", d[1], "event"), ("LIST", d[2], "list"), ("OPEN", run, "run")}


def test_profile_versions(spark):
    rows = [(1, "AAAA", day(1), 200, body(Alamat=" Here ", Email="-")), (4, "AAAA", day(4), 200, body(Alamat="There")),
            (2, "AAAA", day(2), 200, body(Alamat="None", Email="a@b.example")), (3, "AAAA", day(3), 200, body()),
            (3, "AAAA", day(3), 200, body()), (5, "AAAA", day(5), 500, body(Alamat="Lost"))]
    got = [(r.version, r.address, r.email, r.valid_from.day, r.valid_to and r.valid_to.day, r.payloads)
           for r in history.profile_versions(spark.createDataFrame(rows, SCHEMA)).orderBy("version").collect()]
    assert got == [(1, "Here", None, 1, 2, 1), (2, "Here", "a@b.example", 2, 4, 2), (3, "There", "a@b.example", 4, None, 1)]


def test_late_fetch_corrects_holder_changes(spark, tmp_path):
    landed = tmp_path / "landed"
    first = [(1, "AAAA", day(1), 200, body([holder("Ann  Bee", "10%"), holder("Old", "5")])),
             (3, "AAAA", day(3), 200, body([holder("ann bee", "6"), holder("ANN BEE", "6.5"), holder("New", "x"), holder("-", "1")])),
             (9, "BBBB", day(3), 200, body([holder("Sole", "50")]))]
    late = [(2, "AAAA", day(2), 200, body([holder("Ann Bee", "12.5"), holder("Ann Bee", "12.5")])), first[1]]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(str(landed))
    run = lambda: {tuple(r) for r in intake.run_holder_changes(spark, str(landed), str(tmp_path / "out")).collect()}
    assert run() == {("AAAA.JK", 3, "ann bee", "changed", 0.1, 0.125), ("AAAA.JK", 3, "old", "removed", 0.05, None),
                     ("AAAA.JK", 3, "new", "added", None, None)}
    spark.createDataFrame(late, SCHEMA).coalesce(1).write.mode("append").parquet(str(landed))
    want = {("AAAA.JK", 2, "ann bee", "changed", 0.1, 0.125), ("AAAA.JK", 2, "old", "removed", 0.05, None),
            ("AAAA.JK", 3, "new", "added", None, None)}
    assert run() == want
    assert run() == want  # nothing new has landed


def test_investors_and_register(spark):
    rows = [(1, "AAAA", day(1), 200, body([holder("PT Satu, Dua", "40"), holder("dua satu TBK", "20"), holder("0", "9")])),
            (2, "BBBB", day(1), 200, body([holder("Dua Satu", "60"), holder("Dua Satu", "60"), holder("Nil", "?", "1,000")])),
            (3, "CCCC", day(1), 200, body())]
    latest = payloads.latest_usable(spark.createDataFrame(rows, SCHEMA))
    got = {tuple(r) for r in holders.investor_portfolios(holders.holder_rows(latest)).collect()}
    assert got == {("dua satu", 2, 2, "AAAA.JK", 0.6), ("nil", 1, 0, None, None)}
    stored = spark.createDataFrame(
        [("BBBB.JK", [("Gone", "t", 1.0, 0.1, None)]), ("CCCC.JK", [("Kept", "t", 2.0, 0.2, None), None, ("Kept", "t", 2.0, 0.2, None)]), ("DDDD.JK", None)],
        "symbol string, shareholders array<struct<name string, type string, share_amount double, share_percentage double, symbol string>>")
    got = {tuple(r) for r in holders.register(latest, stored).where("symbol <> 'AAAA.JK'").collect()}
    assert got == {("BBBB.JK", 0, "Dua Satu", 1.0, 0.6, "payload"), ("BBBB.JK", 2, "Nil", 1000.0, None, "payload"),
                   ("CCCC.JK", 0, "Kept", 2.0, 0.2, "stored")}


def test_missed_delistings_leave_the_stored_lists_unread(spark, tables):
    plan = jobs.date_missed_delistings(spark, tables["sf0.001"])._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" in plan and "shareholders" not in plan.split("Relation")[0]
    # The landed pages are parsed before, once for both uses.
    assert "_listed_codes" not in plan


def test_board_changes(spark, tables):
    # Made-up boards with odd names, missing lists and companies that only one side has.
    boards_of = lambda *names: json.dumps({"ResultCount": 1, "Direktur": [{"Nama": n} for n in names[:2]], "Komisaris": [{"Nama": n} for n in names[2:]], "KomiteAudit": []})
    landed = [(1, "AAAA", day(1), 200, boards_of("ann LEE", None, "bob", "Bob ")), (2, "BBBB", day(1), 200, boards_of()),
              (3, "CCCC", day(1), 200, boards_of("Not Stored")), (4, "DDDD", day(1), 200, boards_of("New", ""))]
    member = "array<struct<name string, position string, affiliated string>>"
    rows = [("AAAA.JK", [("Ann Lee", "", ""), ("GONE", "", ""), None, (None, "", "")], [("gone", "", "")]), ("BBBB.JK", None, [("Last", "", "")]),
            ("DDDD.JK", None, None), ("EEEE.JK", [("No Payload", "", "")], None), (None, [("No Symbol", "", "")], None)]
    stored = spark.createDataFrame(rows, f"symbol string, directors {member}, commissioners {member}")
    latest = payloads.latest_usable(spark.createDataFrame(landed, SCHEMA))
    got = sorted(tuple(r) for r in boards.board_changes(latest, stored).collect())
    assert got == [("AAAA.JK", "Bob", "added"), ("AAAA.JK", "Gone", "removed"), ("BBBB.JK", "Last", "removed"), ("DDDD.JK", "", "added"), ("DDDD.JK", "New", "added")]
    # Payloads and stored rows are shuffled by company; names are not shuffled again.
    plan = jobs.board_changes(spark, tables["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(symbol" in plan and not re.search(r"hashpartitioning\(symbol#\d+, name", plan)
