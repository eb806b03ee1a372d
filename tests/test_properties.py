"""Properties of the jobs over whole table sets: results ignore partitioning,
merges are idempotent, symbols stay unique, consolidation conserves shares and
rescaled stakes sum to 100."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from issuer_registry import jobs
from issuer_registry.operators import holders, profiles
from issuer_registry.plans import delistings
from issuer_registry.sources import feeds, staged
from issuer_registry.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["impute_holdings", "consolidate_holders_s", "link_holders_exact",
                                  "clean_directors", "ownership_edges", "dead_letter_symbols"])
def test_results_ignore_partitioning(spark, tables, name):
    root = tables["odd"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(getattr(jobs, name)(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(getattr(jobs, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_upsert_is_idempotent_and_keeps_symbols_unique(spark, tables):
    root = tables["odd"]
    stored = jobs.latest_profiles(spark, root)
    incoming = profiles.project_fields(jobs.latest_payloads(spark, root))
    fields = list(profiles.CONTACT_FIELDS)
    once = profiles.upsert_non_null(stored, incoming, fields, jobs.AS_OF_TS)
    again_base = once.join(stored.select("symbol", *[c for c in stored.columns if c not in once.columns]), "symbol", "left")
    twice = profiles.upsert_non_null(again_base, incoming, fields, jobs.AS_OF_TS)
    # ``is_new`` is relative to the table merged into; the merged values are not.
    values = [c for c in once.columns if c != "is_new"]
    assert _rows(once.select(*values)) == _rows(twice.select(*values))
    assert once.count() == once.select("symbol").distinct().count()


def test_delisting_sync_is_idempotent(spark, tables):
    root = tables["odd"]
    latest = jobs.latest_profiles(spark, root)
    events = feeds.delisting_events(read_table(spark, root, "delisting_feed"), jobs.DELIST_START, jobs.DELIST_END)
    first = delistings.apply_delistings(latest, events).table
    second = delistings.apply_delistings(first, events).table
    assert _rows(first.select("symbol", "delisting_date")) == _rows(second.select("symbol", "delisting_date"))


def test_staging_consolidation_conserves_shares(spark, tables):
    rows = staged.staged_holder_rows(staged.current_staging(read_table(spark, tables["sf0.01"], "staged_holdings")))
    named = rows.where(F.col("name").isNotNull())
    before = {r["symbol"]: r["s"] for r in named.groupBy("symbol").agg(F.sum("share_amount").alias("s")).collect()}
    after = holders.consolidate_by_name(rows)
    got = {r["symbol"]: r["s"] for r in after.groupBy("symbol").agg(F.sum("share_amount").alias("s")).collect()}
    assert before.keys() == got.keys()
    for k, v in before.items():
        assert (v is None and got[k] is None) or math.isclose(v, got[k], rel_tol=1e-12)


def test_rescaled_stakes_sum_to_one_hundred(spark, tables):
    rows = staged.staged_holder_rows(staged.current_staging(read_table(spark, tables["sf0.01"], "staged_holdings")))
    scaled = holders.rescale_overallocated(rows).where(F.col("rescaled"))
    sums = scaled.groupBy("symbol").agg(
        F.sum("share_percentage").alias("pct"), F.count_if(F.col("share_amount").isNull()).alias("missing")
    ).where(F.col("missing") == 0).collect()
    assert sums
    for r in sums:
        assert math.isclose(r["pct"], 100.0, rel_tol=1e-9)


def test_latest_stored_keeps_one_row_per_symbol(spark, tables):
    latest = jobs.latest_profiles(spark, tables["odd"])
    assert latest.count() == latest.select("symbol").distinct().count()
    raw = read_table(spark, tables["odd"], "company_profiles")
    assert latest.count() == raw.select("symbol").distinct().count()
