"""The whole profile refresh and the export of changed rows.

The refresh guards the listing snapshot, reconciles the listed universe,
chooses the companies to refresh, cleans their latest payloads and patches the
stored table cell by cell, so a null never overwrites a stored value.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.functions.numbers import plain_decimal
from issuer_registry.operators import boards, linking, profiles, subsidiaries, universe
from issuer_registry.plans import holdings
from issuer_registry.runtime import cut_lineage
from issuer_registry.rules import MIN_FEED_SYMBOLS, RENAME_THRESHOLD
from issuer_registry.sources import feeds, payloads, stored


class FeedTooSmall(RuntimeError):
    """The listing snapshot lists too few companies to be trusted."""


@dataclass
class RefreshInputs:
    profiles: DataFrame
    listing_feed: DataFrame
    ipo_listings: DataFrame
    profile_payloads: DataFrame
    activity_glossary: DataFrame
    rename_exemptions: DataFrame


@dataclass
class RefreshResult:
    table: DataFrame
    changed: DataFrame
    quarantined: DataFrame
    n_symbols: int


def clean_subsidiary_rows(latest: DataFrame, index: DataFrame, best: DataFrame, glossary: DataFrame) -> DataFrame:
    """Subsidiaries linked exactly then fuzzily, assets parsed and scaled,
    activities translated and fields canonicalised."""
    rows = subsidiaries.subsidiary_rows(latest)
    rows = linking.link_exact(rows, index)
    rows = linking.link_fuzzy(rows, best, gate_tbk=False)
    rows = subsidiaries.with_assets(rows)
    return subsidiaries.translate(rows, glossary)


def nest_board(rows: DataFrame, col: str, flag: str | None) -> DataFrame:
    fields = ["name", "position"] + ([flag] if flag else [])
    rec = F.struct("pos", F.struct(*fields).alias("r"))
    nested = rows.groupBy("symbol").agg(F.array_sort(F.collect_list(rec)).alias("l"))
    return nested.select("symbol", F.transform("l", lambda x: x["r"]).alias(col))


def board_rows(nested: DataFrame, col: str) -> DataFrame:
    """The members in the lists that :func:`nest_board` made: ``symbol``, ``pos``, ``name`` and ``position``."""
    members = nested.select("symbol", F.posexplode(col).alias("pos", "e"))
    return members.select("symbol", "pos", "e.name", "e.position")


def former_names(latest_st: DataFrame, fields: DataFrame) -> DataFrame:
    """``symbol`` and ``alias``: the names that each stored company of ``fields`` had before those there.

    A source without a name says nothing about a renaming: the stored list stays.
    """
    names = fields.select("symbol", F.col("company_name").alias("name"))
    return universe.track_aliases(latest_st, names, named_only=True).select("symbol", "alias")


def refreshed_rows(latest: DataFrame, latest_st: DataFrame, glossary: DataFrame,
                   fields: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned profile rows of the given latest payloads, and the quarantine.

    Quarantined companies keep their stored shareholder list.  ``fields`` has the profile columns
    where they come from elsewhere; its companies get a row each.
    """
    index = linking.name_index(latest_st)
    best = holdings.name_matches(latest, index, linking.company_choices(latest_st))
    if fields is None:
        fields = profiles.project_fields(latest).drop("label")
    names = former_names(latest_st, fields)
    directors = nest_board(boards.clean_board(latest, "director"), "directors", "affiliated")
    commissioners = nest_board(boards.clean_board(latest, "commissioner"), "commissioners", "independent")
    audit = nest_board(boards.clean_board(latest, "audit"), "audit_committees", None)
    # Spark takes lists for much smaller than they are, and would gather those of all companies in the driver.
    for part in (names, directors, commissioners, audit):
        fields = fields.join(part.hint("merge"), "symbol", "left")
    # Holders take their type from the boards, so these are written before them and cleaned only once.
    out = cut_lineage(fields, "refreshed-boards").hint("merge")
    holders_nested = holdings.nest_holders(holdings.clean_holders_profile(
        latest, index, best, board_rows(out, "directors"), board_rows(out, "commissioners")))
    bad = holdings.quarantine(latest)
    # The two longest plans are written on their own, so that their shuffle files are not on disk together.
    holders_nested = cut_lineage(holders_nested.join(bad.select("symbol"), "symbol", "left_anti"), "refreshed-holders")
    subs = cut_lineage(subsidiaries.nest_subsidiaries(clean_subsidiary_rows(latest, index, best, glossary)), "refreshed-subsidiaries")
    for part in (holders_nested, subs):
        out = out.join(part.hint("merge"), "symbol", "left")
    # A company without a stored row has no former name yet: its list starts empty.
    out = out.withColumn("alias", F.coalesce(F.col("alias"), F.array().cast("array<string>")))
    return out, bad


def reconciled_table(latest_st: DataFrame, listed: DataFrame, ipos: DataFrame, as_of: dt.date,
                     targets: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored table reconciled with the listing snapshot, and the status of each symbol.

    Vanished companies get ``as_of`` as delisting date, relisted ones lose
    theirs, delisted ones keep it; new symbols and requested targets that are
    not stored become key-only rows, one row per symbol.
    """
    status = universe.reconcile(latest_st, listed, ipos, as_of)
    stored_status = status.select("symbol", "status", F.col("delisting_date").alias("_date"))
    base = latest_st.join(stored_status, "symbol", "left").withColumn(
        "delisting_date",
        F.when(F.col("status").isin("vanished", "relisted", "delisted"), F.col("_date")).otherwise(F.col("delisting_date")),
    ).drop("status", "_date")
    new = universe.new_symbols(listed, ipos, latest_st)
    stubs = new.join(latest_st.select("symbol"), "symbol", "left_anti").select("symbol")
    if targets is not None:
        stubs = stubs.unionByName(targets.select("symbol").join(latest_st.select("symbol"), "symbol", "left_anti")).distinct()
    table = base.unionByName(stored.conform(stubs), allowMissingColumns=True)
    return table, status


def refresh_profiles(inputs: RefreshInputs, as_of: dt.date, mode: str = "incremental",
                     targets: DataFrame | None = None, limit: int = 0,
                     min_rows: int = MIN_FEED_SYMBOLS) -> RefreshResult:
    """One profile refresh, returning the next table without writing it.

    Raises :class:`FeedTooSmall` before anything is computed from a snapshot
    listing fewer than ``min_rows`` distinct codes.
    """
    feed = inputs.listing_feed
    n = feeds.feed_size(feed, min_rows).first()
    if not n["ok"]:
        raise FeedTooSmall(f"listing snapshot has {n['n_symbols']} symbols, fewer than {min_rows}")
    # The stored table, the scope and the scope's payloads feed every branch
    # below; each is written once to the checkpoint folder, so branches read
    # files instead of recomputing them and a lost executor reruns one step.
    # Spark takes their symbols for much smaller than they are, and would gather several copies in the driver.
    latest_st = cut_lineage(stored.latest_stored(stored.conform(inputs.profiles), whole=True), "refresh-stored").hint("merge")
    listed = cut_lineage(feeds.feed_symbols(feed), "refresh-listed").hint("merge")
    ipos = feeds.listed_ipos(inputs.ipo_listings, as_of)
    entries = cut_lineage(feeds.listing_entries(feed), "refresh-entries")
    base, status = reconciled_table(latest_st, listed, ipos, as_of, targets)
    new = universe.new_symbols(listed, ipos, latest_st)

    renamed = linking.detect_renames(latest_st, entries, inputs.rename_exemptions, RENAME_THRESHOLD)
    scope = universe.refresh_scope(new, renamed, listed, mode).select("symbol")
    # Companies that joined in an earlier run without a usable payload are still waiting for one.
    waiting = latest_st.where("updated_on is null and delisting_date is null").join(listed, "symbol", "left_semi")
    scope = scope.union(waiting.select("symbol")).distinct()
    if targets is not None:
        scope = scope.join(targets.select("symbol"), "symbol", "left_semi") if mode == "incremental" else targets.select("symbol")
    scope = cut_lineage(universe.limit_scope(scope, limit), "refresh-scope")

    latest = cut_lineage(payloads.latest_usable(inputs.profile_payloads, scope, spellings=True), "refresh-payloads")
    fresh, bad = refreshed_rows(latest, latest_st, inputs.activity_glossary)
    fresh = fresh.withColumn("updated_on", F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)).cast("timestamp"))
    table = profiles.fill_defaults(stored.conform(profiles.patch_non_null(base, fresh)))

    gone = status.where(F.col("status") == "vanished").select("symbol")
    changed = universe.changed_rows(gone, scope, latest)
    return RefreshResult(table, changed, bad, int(n["n_symbols"]))


def export_rows(table: DataFrame, changed: DataFrame | None = None) -> DataFrame:
    """Rows for the CSV export: all rows, or only ``changed`` ones, with
    collections as JSON text, dates as ``yyyy-MM-dd`` and tiny stakes written
    without an exponent."""
    rows = table if changed is None else table.join(changed.select("symbol"), "symbol", "left_semi")
    holders_text = F.transform(
        "shareholders",
        lambda h: F.struct(
            h["name"].alias("name"), h["type"].alias("type"), h["share_amount"].alias("share_amount"),
            F.when(
                (h["share_percentage"] > 0) & (h["share_percentage"] < 0.0001), plain_decimal(h["share_percentage"])
            ).otherwise(h["share_percentage"].cast("string")).alias("share_percentage"),
            h["symbol"].alias("symbol"),
        ),
    )
    encoded = rows.withColumn("shareholders", holders_text)
    out = []
    for c in stored.PROFILE_COLUMNS:
        if c == "shareholders":
            out.append(profiles.children_json(c, drop_null_link=True).alias(c))
        elif c in ("directors", "commissioners", "audit_committees", "subsidiaries", "alias"):
            out.append(profiles.children_json(c).alias(c))
        elif c in ("listing_date", "delisting_date"):
            out.append(F.date_format(c, "yyyy-MM-dd").alias(c))
        else:
            out.append(F.col(c))
    return encoded.select(*out)
