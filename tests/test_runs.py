"""Scheduled runs write what they promise, and nothing when they halt."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from issuer_registry import jobs
from issuer_registry.plans import runs
from issuer_registry.plans.profiles import FeedTooSmall
from issuer_registry.sources.tables import read_table

AS_OF = dt.date(2027, 1, 1)


def _inputs(spark, root):
    return jobs.refresh_inputs(spark, root)


def _fresh_folder() -> str:
    return tempfile.mkdtemp(prefix="registry-run-")


def test_small_feed_halts_before_any_write(spark, tables):
    root = tables["sf0.001"]
    out = _fresh_folder()
    with pytest.raises(FeedTooSmall):
        runs.run_reconcile(_inputs(spark, root), AS_OF, f"{out}/table", f"{out}/side", min_rows=10**6)
    with pytest.raises(FeedTooSmall):
        runs.run_profile_refresh(_inputs(spark, root), AS_OF, f"{out}/table", f"{out}/side", min_rows=10**6)
    assert os.listdir(out) == []


def test_reconcile_writes_snapshot_and_next_version(spark, tables):
    root = tables["odd"]
    out = _fresh_folder()
    paths = runs.run_reconcile(_inputs(spark, root), AS_OF, f"{out}/table", f"{out}/side", min_rows=1)
    table = spark.read.parquet(paths["table"])
    snap = spark.read.parquet(paths["snapshot"])
    assert snap.count() == read_table(spark, root, "company_profiles").count()
    assert table.count() == table.select("symbol").distinct().count()
    status = jobs.reconcile_universe(spark, root, min_rows=1)
    assert table.count() == status.count()
    got = {r["symbol"]: r["delisting_date"] for r in table.select("symbol", "delisting_date").collect()}
    for r in status.collect():
        assert got[r["symbol"]] == r["delisting_date"], r
    new = {r["symbol"] for r in status.where(F.col("status") == "new").collect()}
    stubs = table.where(F.col("symbol").isin(*new)) if new else table.limit(0)
    assert stubs.where(F.col("company_name").isNotNull()).count() == 0


def test_profile_refresh_writes_every_output(spark, tables):
    root = tables["sf0.001"]
    out = _fresh_folder()
    paths = runs.run_profile_refresh(_inputs(spark, root), AS_OF, f"{out}/table", f"{out}/side", min_rows=1)
    for key in ("snapshot", "quarantine", "table", "changed", "export"):
        assert os.path.exists(os.path.join(paths[key], "_SUCCESS")), key
    table = spark.read.parquet(paths["table"])
    assert table.count() == table.select("symbol").distinct().count()
    exported = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(paths["export"])
    assert exported.count() == spark.read.parquet(paths["changed"]).count()


def test_delisting_sync_reports_unknown_codes_and_counts(spark, tables):
    root = tables["odd"]
    out = _fresh_folder()
    res = runs.run_delisting_sync(read_table(spark, root, "company_profiles"), read_table(spark, root, "delisting_feed"),
                                  jobs.DELIST_START, jobs.DELIST_END, f"{out}/table", f"{out}/side")
    outcomes = jobs.sync_delistings(spark, root)
    assert res["dates_set"] == outcomes.where(F.col("outcome") == "set").count()
    events = jobs.delisting_events(spark, root).select("symbol")
    stored = jobs.latest_profiles(spark, root).select("symbol")
    unknown = {r["symbol"] for r in events.join(stored, "symbol", "left_anti").collect()}
    written = spark.read.json(res["unknown"]) if unknown else None
    assert (set() if written is None else {r["symbol"] for r in written.collect()}) == unknown


def test_dead_letters_written_as_json(spark, tables):
    root = tables["odd"]
    out = _fresh_folder()
    path = runs.run_dead_letters(read_table(spark, root, "profile_payloads"), out)
    want = {tuple(r) for r in jobs.dead_letter_symbols(spark, root).collect()}
    got = {(r["ticker"], r["reason"], r["attempts"]) for r in spark.read.json(path).collect()} if want else set()
    assert got == want


def test_unparsable_bodies_kept(spark, tables):
    root = tables["odd"]
    out = _fresh_folder()
    path = runs.keep_unparsable(read_table(spark, root, "profile_payloads"), out)
    kept = spark.read.parquet(path)
    status = jobs.payload_parse_status(spark, root)
    assert kept.count() == status.where(F.col("status") != "ok").count()
    assert "body" in kept.columns


def test_staging_never_inserts(spark, tables):
    root = tables["odd"]
    out = _fresh_folder()
    paths = runs.run_apply_staging(read_table(spark, root, "company_profiles"), read_table(spark, root, "staged_holdings"),
                                   f"{out}/table", f"{out}/side")
    table = spark.read.parquet(paths["table"])
    stored = jobs.latest_profiles(spark, root)
    assert sorted(r[0] for r in table.select("symbol").collect()) == sorted(r[0] for r in stored.select("symbol").collect())


@pytest.mark.parametrize("mode", ["incremental", "full"])
def test_refresh_reaches_a_fixed_point(spark, tables, mode):
    """Refreshing again over the same inputs changes nothing from the second
    run on.  The first run may still move: it renames companies, and the name
    index used for linking is built from the stored names; and IPOs listed by
    the run date but absent from the snapshot are inserted by one run and
    marked vanished by the next."""
    from issuer_registry.plans.profiles import RefreshInputs, refresh_profiles

    root = tables["odd"]
    inputs = _inputs(spark, root)
    out = _fresh_folder()
    table = inputs.profiles
    results = []
    for i in range(3):
        step = RefreshInputs(table, inputs.listing_feed, inputs.ipo_listings, inputs.profile_payloads,
                             inputs.activity_glossary, inputs.rename_exemptions)
        refresh_profiles(step, AS_OF, mode, min_rows=1).table.write.parquet(f"{out}/run{i}")
        table = spark.read.parquet(f"{out}/run{i}")
        results.append(sorted((tuple(r) for r in table.collect()), key=repr))
    assert results[2] == results[1]
