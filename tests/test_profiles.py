"""Whole-row upserts and reading the stored table."""

from __future__ import annotations

import datetime as dt

from compare import broadcast_lines

from issuer_registry import jobs
from issuer_registry.operators import profiles
from issuer_registry.plans import profiles as plan_profiles
from issuer_registry.plans.profiles import former_names
from issuer_registry.sources import payloads


def test_upsert_rows_replaces_whole_rows(spark):
    from issuer_registry.operators.profiles import upsert_rows

    target = spark.createDataFrame([("A", "x", "1"), ("B", "y", "2")], "symbol string, name string, phone string")
    rows = spark.createDataFrame([("B", None), ("C", "z")], "symbol string, name string")
    got = sorted(tuple(r) for r in upsert_rows(target, rows).collect())
    assert got == [("A", "x", "1"), ("B", None, None), ("C", "z", None)]


def test_conform_reads_the_other_commissioner_spelling(spark):
    from issuer_registry.sources.stored import conform

    df = spark.createDataFrame([("A", [("N", "P", "Yes")])],
                               "symbol string, comissioners array<struct<name string, position string, independent string>>")
    out = conform(df)
    assert out.columns[16] == "commissioners"
    assert out.first()["commissioners"][0]["name"] == "N"


def test_the_first_spelling_of_the_subsector_counts(spark):
    # Made-up payloads that spell the key in several ways.
    body = lambda profile: '{"ResultCount": 1, "Direktur": [], "Komisaris": [], "KomiteAudit": [], "Profiles": [' + profile + "]}"
    profiles_of = {"AAAA": '{"subSektor": "Banks", "SUBSEKTOR": "Retailing", "SubSektor": "x"}', "BBBB": '{"SubSektor": null, "SUBSEKTOR": "Banks"}',
                   "CCCC": '{"subsektor": "Banks"}', "DDDD": '{"NamaEmiten": "no subsektor"}'}
    at = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    landed = spark.createDataFrame([(i, s, at, 200, body(p)) for i, (s, p) in enumerate(profiles_of.items())],
                                   "payload_id long, symbol string, fetched_at timestamp, http_status int, body string")
    rows = profiles.project_fields(payloads.latest_usable(landed, spellings=True)).collect()
    assert {r.symbol: r.label for r in rows} == {"AAAA.JK": "Banks", "BBBB.JK": None, "CCCC.JK": "Banks", "DDDD.JK": None}


def test_refresh_does_not_broadcast_the_stored_companies(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        table = plan_profiles.refresh_profiles(jobs.refresh_inputs(spark, tables["sf0.001"]), jobs.AS_OF, min_rows=1).table
        plan = table._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    inside = None
    for line in plan:
        # What a join leaves of the stored companies is only those that are refreshed.
        if inside is not None and (depth(line) <= inside or "Join" in line):
            inside = None
        if inside is None and "BroadcastExchange" in line:
            inside = depth(line)
        assert inside is None or not ("refresh-stored" in line or "refresh-listed" in line), line
    assert any("refresh-stored" in line for line in plan)


def test_refresh_does_not_broadcast_the_cleaned_lists(spark, tables):
    table = plan_profiles.refresh_profiles(jobs.refresh_inputs(spark, tables["sf0.001"]), jobs.AS_OF, min_rows=1).table
    assert not [line for line in broadcast_lines(table) if "refreshed-" in line]


def test_former_names_without_a_new_one(spark):
    stored = spark.createDataFrame([("A", "Old", ["Older"]), ("B", "Kept", ["Former"]), ("C", None, None), ("D", "Same", None), ("E", "Unread", ["x"])],
                                   "symbol string, company_name string, alias array<string>")
    fields = spark.createDataFrame([("A", "New"), ("B", None), ("C", "First"), ("D", "Same"), ("F", "Not stored"), (None, "No symbol")], "symbol string, company_name string")
    got = {r.symbol: r.alias for r in former_names(stored, fields).collect()}
    assert got == {"A": ["Older", "Old"], "B": ["Former"], "C": [], "D": []}


def test_patch_that_adds_rows(spark):
    base = spark.createDataFrame([("A", 1, "x"), ("B", 2, None), (None, 3, None)], "symbol string, n int, t string")
    patch = spark.createDataFrame([("A", None, "y"), ("C", 9, None)], "symbol string, n int, u string")
    got = {tuple(r) for r in profiles.patch_non_null(base, patch, add_rows=True).collect()}
    assert got == {("A", 1, "x", "y", False), ("B", 2, None, None, False), (None, 3, None, None, False), ("C", 9, None, None, True)}
    assert {r.symbol for r in profiles.patch_non_null(base, patch).collect()} == {"A", "B", None}
