"""A profile refresh that still works when one of its sources fails.

Landed pages of the exchange's company table replace a listing feed that is too short, and a
company's page replaces its payload where none is usable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.operators import profiles
from issuer_registry.plans import pages
from issuer_registry.plans.profiles import FeedTooSmall, RefreshInputs, refreshed_rows
from issuer_registry.rules import MIN_FEED_SYMBOLS
from issuer_registry.runtime import cut_lineage
from issuer_registry.sources import feeds, html, payloads, stored


@dataclass
class FallbackResult:
    """``rows`` is the next profile table with the ``source`` of each row.

    ``missing`` names the listed companies without any source, ``changed`` the rows and columns that
    differ from the stored table, and ``quarantined`` the companies that keep their stored holders
    because the new ones cannot be cleaned.
    """

    rows: DataFrame
    missing: DataFrame
    changed: DataFrame
    quarantined: DataFrame

    @property
    def table(self) -> DataFrame:
        return self.rows.drop("source")

    @property
    def sources(self) -> DataFrame:
        return self.rows.select("symbol", "source")


def exchange_list(listing_feed: DataFrame, listing_pages: DataFrame, min_rows: int = MIN_FEED_SYMBOLS) -> DataFrame:
    """The listed symbols: those of the feed or, if it has too few, of the latest landed snapshot with enough.

    Raises :class:`FeedTooSmall` if there is no such snapshot either.
    """
    listed = cut_lineage(feeds.feed_symbols(listing_feed), "exchange-list")
    n = listed.count()
    if n >= min_rows:
        return listed
    snapshots = cut_lineage(html.listing_symbols(listing_pages), "exchange-snapshots")
    last = snapshots.groupBy("snapshot_date").count().where(F.col("count") >= min_rows).agg(F.max("snapshot_date")).first()[0]
    if last is None:
        raise FeedTooSmall(f"listing feed has {n} symbols and no landed snapshot has {min_rows}")
    return snapshots.where(F.col("snapshot_date") == F.lit(last)).select("symbol")


def _changes(table: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of ``table`` that differ from the stored ones, with the names of the changed columns."""
    columns = [c for c in stored.PROFILE_COLUMNS if c not in ("symbol", "updated_on")]
    old = before.select("symbol", F.struct(*columns).alias("_old"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in columns]
    joined = table.join(old, "symbol", "left").withColumn("changed_columns", F.array_compact(F.array(*differs)))
    return joined.where(F.col("_old").isNull() | (F.size("changed_columns") > 0)).drop("_old")


def refresh_with_fallback(inputs: RefreshInputs, listing_pages: DataFrame, company_pages: DataFrame, as_of: dt.date,
                          min_rows: int = MIN_FEED_SYMBOLS) -> FallbackResult:
    """One refresh of all listed companies, returning the next table without writing it.

    Each takes its fields and lists from the first source that it has: its latest usable payload with a
    profile, its latest page with any field, its stored row.  A missing value never overwrites a stored
    one.  Companies that are no longer listed keep their row and get ``as_of`` as delisting date unless they
    have one; listed ones lose theirs.  Running it on its own result changes nothing.
    """
    listed = exchange_list(inputs.listing_feed, listing_pages, min_rows)
    # Spark takes the stored companies for much smaller than they are, and would gather them in the driver.
    latest_st = cut_lineage(stored.latest_stored(stored.conform(inputs.profiles), whole=True), "fallback-stored").hint("merge")
    latest = cut_lineage(payloads.latest_usable(inputs.profile_payloads, listed, with_profile=True, spellings=True), "fallback-payloads")
    waiting = listed.join(latest.select("symbol"), "symbol", "left_anti")
    scope = cut_lineage(html.latest_pages(company_pages.join(waiting, "symbol", "left_semi")), "fallback-pages")
    by_page = pages.page_fields(scope)
    by_page = by_page.where(F.coalesce(*[F.col(c).cast("string") for c in pages.PAGE_COLUMNS]).isNotNull())
    fields = cut_lineage(profiles.project_fields(latest).drop("label").withColumn("source", F.lit("payload")).unionByName(
        by_page.withColumn("source", F.lit("page"))), "fallback-fields")
    # The sections of a page have the shape of a payload, so all lists are cleaned and linked together.
    documents = latest.select("symbol", "doc").union(pages.section_documents(scope))
    fresh, bad = refreshed_rows(cut_lineage(documents, "fallback-lists"), latest_st, inputs.activity_glossary, fields)
    fresh = fresh.withColumn("updated_on", F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)).cast("timestamp"))
    # Every company with a new row is listed, so only the stored ones are looked up in the list.
    base = latest_st.join(listed.withColumn("_listed", F.lit(True)), "symbol", "left").withColumn(
        "delisting_date", F.when(F.col("_listed").isNull(), F.coalesce("delisting_date", F.lit(as_of)))).drop("_listed")
    rows = profiles.fill_defaults(profiles.patch_non_null(base, fresh, add_rows=True), F.col("is_new")).fillna("stored", "source")
    rows = cut_lineage(rows.select(*stored.PROFILE_COLUMNS, "source"), "fallback-table")
    missing = listed.join(rows.select("symbol"), "symbol", "left_anti")
    return FallbackResult(rows, missing, _changes(rows.drop("source"), latest_st), bad)
