"""Ready-to-run registry jobs: each reads the landed tables under ``root`` and
returns its result as a DataFrame.

Every function takes ``(spark, root)`` where ``root`` is the folder holding the
tables as ``<root>/<name>.parquet``.  Parameters of a job have the defaults a
scheduled run uses and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuer_registry.functions.text import strip_ws, title_case
from issuer_registry.functions.text import company_case, company_suffix
from issuer_registry.functions.text import strip_former_names as strip_former
from issuer_registry.operators import boards, history, holders, linking, ownership, profiles, subsidiaries, universe
from issuer_registry.rules import MIN_FEED_SYMBOLS, RENAME_THRESHOLD
from issuer_registry.sources import feeds, html, payloads, staged, stored, uncleaned
from issuer_registry.plans import delistings as plan_delistings
from issuer_registry.plans import holdings as plan_holdings
from issuer_registry.plans import pages as plan_pages
from issuer_registry.plans import profiles as plan_profiles
from issuer_registry.plans import fallback, recovery
from issuer_registry.runtime import cut_lineage
from issuer_registry.sources.tables import read_table
from issuer_registry.streaming import intake

AS_OF = dt.date(2027, 1, 1)
AS_OF_TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
DELIST_START = dt.date(2026, 10, 1)
DELIST_END = dt.date(2026, 12, 31)


# ---------------------------------------------------------------- shared inputs

def latest_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.latest_usable(read_table(spark, root, "profile_payloads"))


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    return stored.latest_stored(stored.conform(read_table(spark, root, "company_profiles")))


def _latest_columns(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """These columns of the current stored rows.  The others are left out first, as whole rows are costly to shuffle."""
    wanted = dict.fromkeys(["symbol", "company_name", "updated_on", "delisting_date", *columns])
    return stored.latest_stored(stored.conform(read_table(spark, root, "company_profiles")).select(*wanted)).select("symbol", *columns)


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_feed")


def _listed_ipos(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return feeds.listed_ipos(read_table(spark, root, "ipo_listings"), as_of)


def _holder_rows(spark: SparkSession, root: str) -> DataFrame:
    return holders.holder_rows(latest_payloads(spark, root))


def _name_index(spark: SparkSession, root: str) -> DataFrame:
    return linking.name_index(latest_profiles(spark, root))


# ---------------------------------------------------------------- holders

def payload_holder_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed shareholder rows of each company's latest usable payload."""
    return _holder_rows(spark, root).select("symbol", "pos", "name", "raw_type", "amount", "stake")


def implied_total_shares(spark: SparkSession, root: str) -> DataFrame:
    """Total share count implied by each company's anchor holder."""
    return holders.implied_total_shares(_holder_rows(spark, root))


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    return holders.impute(holders.first_copies(_holder_rows(spark, root)))


def impute_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Holder rows with zero amounts or stakes repaired from the implied total."""
    return _repaired(spark, root).select("symbol", "pos", "amount", "stake", "repaired")


def material_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Repaired holdings with a positive amount and a stake above 0.001%."""
    return holders.material(_repaired(spark, root)).select("symbol", "pos", "amount", "stake")


def repair_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Counts of companies and rows whose amount or stake was repaired."""
    return holders.repair_metrics(_repaired(spark, root))


def canonical_holder_names(spark: SparkSession, root: str) -> DataFrame:
    """Canonical English holder names and types."""
    r = holders.canonical_names(_holder_rows(spark, root))
    return r.select("symbol", "pos", F.col("canonical_name").alias("name"), F.col("canonical_type").alias("type"))


def label_insiders(spark: SparkSession, root: str) -> DataFrame:
    """Holder types from the board of the same payload."""
    latest = cut_lineage(latest_payloads(spark, root), "latest-payloads")
    r = holders.holder_rows(latest)
    out = holders.label_insiders(r, boards.clean_board(latest, "director"), boards.clean_board(latest, "commissioner"))
    return out.select("symbol", "pos", "type", "insider")


def classify_holders_s(spark: SparkSession, root: str) -> DataFrame:
    """Staging-variant holder types from the stored board, stake and name."""
    latest = latest_payloads(spark, root)
    e = payloads.list_elements(latest, "PemegangSaham")
    rows = e.select(
        "symbol", "pos", title_case("e.Nama").alias("name"), F.col("e.Kategori").alias("raw_type"),
        holders.parse_stake("e.Persentase", as_fraction=False).alias("percent"),
    )
    board = stored.stored_boards(latest_profiles(spark, root))
    return holders.classify_staging(rows, board).select("symbol", "pos", "name", "type")


def _current_staging(spark: SparkSession, root: str) -> DataFrame:
    return staged.current_staging(read_table(spark, root, "staged_holdings"))


def rescale_overallocated(spark: SparkSession, root: str) -> DataFrame:
    """Staged stakes rescaled where a company's percents sum above 100.5."""
    rows = staged.staged_holder_rows(_current_staging(spark, root))
    return holders.rescale_overallocated(rows).select("symbol", "pos", "share_percentage", "rescaled")


def consolidate_holders_s(spark: SparkSession, root: str) -> DataFrame:
    """Staged holders of one company summed by exact name."""
    return holders.consolidate_by_name(staged.staged_holder_rows(_current_staging(spark, root)))


def public_float(spark: SparkSession, root: str) -> DataFrame:
    """Stake held by the public per company."""
    latest = cut_lineage(latest_payloads(spark, root), "latest-payloads")
    return holders.public_float(latest, holders.holder_rows(latest))


def insider_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Stake held by each company's own directors and commissioners."""
    latest = cut_lineage(latest_payloads(spark, root), "latest-payloads")
    names = boards.board_names(latest).select("symbol", F.lower("name").alias("lname"))
    return holders.insider_ownership(latest, holders.holder_rows(latest), names)


def holder_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Largest holder and combined stake of holders above 5% per company."""
    latest = cut_lineage(latest_payloads(spark, root), "latest-payloads")
    return holders.holder_concentration(latest, holders.holder_rows(latest))


def strip_former_names(spark: SparkSession, root: str) -> DataFrame:
    """Holder names without bracketed former-name notes."""
    e = payloads.list_elements(latest_payloads(spark, root), "PemegangSaham")
    raw = e.select(F.col("e.Nama").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", strip_former("raw").alias("stripped"))


def holder_company_casing(spark: SparkSession, root: str) -> DataFrame:
    """Company-like holder names with repaired casing and Tbk suffix."""
    e = payloads.list_elements(latest_payloads(spark, root), "PemegangSaham")
    raw = e.select(strip_ws("e.Nama").alias("raw")).where(F.lower("raw").contains("pt")).distinct()
    return raw.select("raw", company_suffix(company_case("raw")).alias("cased"))


# ---------------------------------------------------------------- boards

def clean_directors(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned director lists of the latest payloads."""
    return boards.clean_board(latest_payloads(spark, root), "director")


def clean_commissioners(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned commissioner lists of the latest payloads."""
    return boards.clean_board(latest_payloads(spark, root), "commissioner")


def clean_audit_committee(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned audit-committee lists of the latest payloads."""
    return boards.clean_board(latest_payloads(spark, root), "audit")


def clean_boards_s(spark: SparkSession, root: str) -> DataFrame:
    """Staging-variant board rows: title case and position typo repair only."""
    return boards.clean_boards_staging(latest_payloads(spark, root))


def title_case_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw person and holder names with their title-cased form."""
    return boards.title_case_names(latest_payloads(spark, root))


def board_interlocks(spark: SparkSession, root: str) -> DataFrame:
    """People sitting on the boards of several companies."""
    return boards.board_interlocks(latest_payloads(spark, root))


def board_changes(spark: SparkSession, root: str) -> DataFrame:
    """Board members added or removed since the stored profile."""
    return boards.board_changes(latest_payloads(spark, root), latest_profiles(spark, root))


def stored_boards(spark: SparkSession, root: str) -> DataFrame:
    """Stored commissioners then directors of each company."""
    return stored.stored_boards(latest_profiles(spark, root))


# ---------------------------------------------------------------- linking

def company_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """Name index from company-name match keys to listed symbols."""
    return _name_index(spark, root)


def link_holders_exact(spark: SparkSession, root: str) -> DataFrame:
    """Holder names linked to listed companies by exact match key."""
    rows = _holder_rows(spark, root).select("symbol", "pos", "name")
    return linking.link_exact(rows, _name_index(spark, root))


def _subsidiary_rows(spark: SparkSession, root: str) -> DataFrame:
    return subsidiaries.subsidiary_rows(latest_payloads(spark, root))


def link_subsidiaries_exact(spark: SparkSession, root: str) -> DataFrame:
    """Subsidiary names linked to listed companies by exact match key."""
    rows = _subsidiary_rows(spark, root).select("symbol", "pos", "name")
    return linking.link_exact(rows, _name_index(spark, root))


def _fuzzy_links(spark: SparkSession, root: str, exact_search: bool) -> DataFrame:
    latest_st = cut_lineage(_latest_columns(spark, root, "company_name"), "links-stored")
    latest = cut_lineage(latest_payloads(spark, root), "links-payloads")
    index = linking.name_index(latest_st)
    best = plan_holdings.name_matches(latest, index, linking.company_choices(latest_st), exact_search)
    h = linking.link_exact(holders.holder_rows(latest).select("symbol", "pos", "name"), index)
    s = linking.link_exact(subsidiaries.subsidiary_rows(latest).select("symbol", "pos", "name"), index)
    h = linking.link_fuzzy(h, best, gate_tbk=True).withColumn("kind", F.lit("holder"))
    s = linking.link_fuzzy(s, best, gate_tbk=False).withColumn("kind", F.lit("subsidiary"))
    return h.unionByName(s).select("kind", "symbol", "pos", "name", "linked_symbol", "link_method", "score")


def link_holders_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    """Holder and subsidiary links: exact key first, then the best name at score ≥ 90."""
    return _fuzzy_links(spark, root, exact_search=True)


def link_holders_fuzzy_blocked(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`link_holders_fuzzy`, searching spellings by rare trigrams."""
    return _fuzzy_links(spark, root, exact_search=False)


def _renames(spark: SparkSession, root: str, latest_st: DataFrame | None = None) -> DataFrame:
    latest_st = latest_st if latest_st is not None else latest_profiles(spark, root)
    entries = feeds.listing_entries(_feed(spark, root))
    exempt = read_table(spark, root, "rename_exemptions")
    return linking.detect_renames(latest_st, entries, exempt, RENAME_THRESHOLD)


def detect_renames(spark: SparkSession, root: str) -> DataFrame:
    """Stored companies whose listed name differs strongly from the stored one."""
    return _renames(spark, root)


# ---------------------------------------------------------------- universe

def latest_stored_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One current row per stored symbol, with the number of stored copies."""
    st = stored.latest_stored(read_table(spark, root, "company_profiles"), with_copies=True)
    return st.select("symbol", "company_name", "updated_on", "delisting_date", "copies")


def active_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Stored symbols without a delisting date."""
    return stored.active_symbols(latest_profiles(spark, root))


def listed_ipos(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """IPO symbols listed by ``as_of``."""
    return _listed_ipos(spark, root, as_of)


def vanished_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Active stored symbols missing from the listing snapshot."""
    return universe.vanished(stored.active_symbols(latest_profiles(spark, root)), feeds.feed_symbols(_feed(spark, root)))


def new_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Listed or newly listed symbols without an active stored company."""
    return universe.new_symbols(feeds.feed_symbols(_feed(spark, root)), _listed_ipos(spark, root), latest_profiles(spark, root))


def feed_size_guard(spark: SparkSession, root: str, min_rows: int = MIN_FEED_SYMBOLS) -> DataFrame:
    """Distinct listed codes and whether a run may go on."""
    return feeds.feed_size(_feed(spark, root), min_rows)


def reconcile_universe(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                       min_rows: int = MIN_FEED_SYMBOLS) -> DataFrame:
    """Status of every stored, listed or newly listed symbol; empty on a small feed."""
    feed = _feed(spark, root)
    latest_st = latest_profiles(spark, root)
    out = universe.reconcile(latest_st, feeds.feed_symbols(feed), _listed_ipos(spark, root, as_of), as_of)
    if not feeds.feed_size(feed, min_rows).first()["ok"]:
        return out.limit(0)
    return out


def listing_feed_entries(spark: SparkSession, root: str) -> DataFrame:
    """One current listing entry per symbol."""
    return feeds.listing_entries(_feed(spark, root)).select("symbol", "name", "listing_date")


def delisting_events(spark: SparkSession, root: str, start: dt.date = DELIST_START,
                     end: dt.date = DELIST_END) -> DataFrame:
    """Latest delisting event per symbol in a request-date range."""
    return feeds.delisting_events(read_table(spark, root, "delisting_feed"), start, end)


def rename_exemption_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exempt symbols."""
    return feeds.rename_exemptions(read_table(spark, root, "rename_exemptions"))


def _scope(spark: SparkSession, root: str, mode: str = "incremental") -> DataFrame:
    feed = feeds.feed_symbols(_feed(spark, root))
    latest_st = latest_profiles(spark, root)
    new = universe.new_symbols(feed, _listed_ipos(spark, root), latest_st)
    return universe.refresh_scope(new, _renames(spark, root, latest_st), feed, mode)


def refresh_scope(spark: SparkSession, root: str, mode: str = "incremental") -> DataFrame:
    """Symbols an incremental or full profile refresh fetches."""
    return _scope(spark, root, mode)


def refresh_batch_slice(spark: SparkSession, root: str, lo: int = 0, hi: int = 1) -> DataFrame:
    """One quarter of the active symbols for a partial shareholder refresh."""
    return universe.batch_slice(stored.active_symbols(latest_profiles(spark, root)), lo, hi)


def limit_scope(spark: SparkSession, root: str, n: int = 0) -> DataFrame:
    """The first ``n`` listed symbols, or all."""
    return universe.limit_scope(feeds.feed_symbols(_feed(spark, root)), n)


def append_stubs(spark: SparkSession, root: str, targets: list[str] | None = None) -> DataFrame:
    """Stored rows plus key-only rows for new or requested symbols."""
    new = feeds.feed_symbols(_feed(spark, root)).unionByName(_listed_ipos(spark, root).select("symbol"))
    t = spark.createDataFrame([(s,) for s in (targets or [])], "symbol string")
    return universe.append_stubs(latest_profiles(spark, root), new, t)


def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows an incremental run rewrites: vanished and refreshed symbols."""
    active = stored.active_symbols(latest_profiles(spark, root))
    gone = universe.vanished(active, feeds.feed_symbols(_feed(spark, root)))
    scope = cut_lineage(_scope(spark, root), "changed-scope")
    return universe.changed_rows(gone, scope, payloads.latest_usable(read_table(spark, root, "profile_payloads"), scope))


def track_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Listed names with former names recorded as aliases."""
    return universe.track_aliases(latest_profiles(spark, root), feeds.listing_entries(_feed(spark, root)))


# ---------------------------------------------------------------- payloads and profiles

def payload_parse_status(spark: SparkSession, root: str) -> DataFrame:
    """Usable or failure kind of every landed payload."""
    return payloads.parse_status(read_table(spark, root, "profile_payloads"))


def _payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return profiles.project_fields(payloads.latest_usable(read_table(spark, root, "profile_payloads"), spellings=True))


def project_profile_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed profile columns of each latest usable payload."""
    return _payload_fields(spark, root).select(
        "symbol", "company_name", "listing_board", "listing_date", "sub_sector_id", "industry", "sub_industry"
    )


def sub_sector_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Subsector label and id of each latest usable payload."""
    return _payload_fields(spark, root).select("symbol", "label", "sub_sector_id")


def upsert_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Contact fields of the latest payloads merged into the stored rows; nulls never overwrite."""
    incoming = profiles.project_fields(latest_payloads(spark, root))
    fields = list(profiles.CONTACT_FIELDS)
    merged = profiles.upsert_non_null(latest_profiles(spark, root), incoming, fields, AS_OF_TS)
    return merged.select("symbol", *fields, "updated_on", "is_new")


def fill_profile_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Stored code columns with their write defaults."""
    return profiles.fill_defaults(latest_profiles(spark, root)).select(
        "symbol", "yf_currency", "wsj_format", "current_source", "nologo", "sub_sector_id"
    )


def plain_decimal_stakes(spark: SparkSession, root: str) -> DataFrame:
    """Very small stored stakes as plain decimal text."""
    return profiles.small_stakes_text(latest_profiles(spark, root))


def encode_children_json(spark: SparkSession, root: str) -> DataFrame:
    """Stored collections as JSON text."""
    return profiles.encode_collections(latest_profiles(spark, root))


def prefer_source(spark: SparkSession, root: str) -> DataFrame:
    """Freshest source of each listed company's profile: payload, page or stored row."""
    scope = feeds.feed_symbols(_feed(spark, root))
    raw = read_table(spark, root, "profile_payloads")
    parsed = payloads.parse(raw.where(F.col("http_status") == 200).select(
        payloads.with_suffix("symbol").alias("symbol"), "payload_id", "fetched_at", "http_status", "body"))
    first = F.get(payloads.get_list(F.col("doc"), "Profiles"), 0)
    # The test is part of the ordering, not a filter, so each body is parsed once.
    has_profile = F.when(payloads.usable() & first.isNotNull(), F.struct("fetched_at", "payload_id"))
    name = strip_ws(payloads.profile_field(first, "NamaEmiten"))
    best = parsed.groupBy("symbol").agg(F.max_by(F.struct(name.alias("company_name")), has_profile).alias("b"))
    j = best.where(F.col("b").isNotNull()).select("symbol", "b.company_name")
    pages = html.profile_fields(read_table(spark, root, "company_pages").select("symbol", "page_id", "fetched_at", "html"),
                                squeeze=False)
    named = pages.where(F.col("has_name"))
    h = named.groupBy("symbol").agg(F.max_by("company_name", F.struct("fetched_at", "page_id")).alias("company_name"))
    st = latest_profiles(spark, root).select("symbol", "company_name")
    return profiles.prefer_source(scope, j, h, st)


# ---------------------------------------------------------------- subsidiaries

def payload_subsidiary_rows(spark: SparkSession, root: str) -> DataFrame:
    """Canonical subsidiary rows of the latest payloads."""
    return _subsidiary_rows(spark, root).select(
        "symbol", "pos", "name", "location", "currency", "percentage", "operation_status", "unit", "commercial_year"
    )


def subsidiary_assets(spark: SparkSession, root: str) -> DataFrame:
    """Subsidiary total assets parsed from mixed locale formats and scaled by unit."""
    return subsidiaries.with_assets(_subsidiary_rows(spark, root)).select("symbol", "pos", "total_assets", "parse_failed")


def translate_activities(spark: SparkSession, root: str) -> DataFrame:
    """Subsidiary activities translated through the glossary."""
    rows = _subsidiary_rows(spark, root)
    out = subsidiaries.translate(rows, read_table(spark, root, "activity_glossary"))
    return out.select("symbol", "pos", "business_activity", "translated")


def missing_glossary_terms(spark: SparkSession, root: str) -> DataFrame:
    """Activity texts the glossary cannot translate."""
    return subsidiaries.missing_terms(_subsidiary_rows(spark, root), read_table(spark, root, "activity_glossary"))


# ---------------------------------------------------------------- staging

def staged_holdings_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Staged shareholders of each symbol's current staging."""
    return staged.staged_holder_rows(_current_staging(spark, root))


# ---------------------------------------------------------------- html

def html_profile_fields(spark: SparkSession, root: str) -> DataFrame:
    """Profile fields of each symbol's latest HTML page."""
    pages = html.latest_pages(read_table(spark, root, "company_pages"))
    return html.profile_fields(pages).select(
        "symbol", "company_name", "address", "email", "phone", "fax", "NPWP", "website", "register", "listing_board", "subsector")


def html_board_sections(spark: SparkSession, root: str) -> DataFrame:
    """Holder and board rows of the section tables of each symbol's latest page."""
    return html.section_rows(html.latest_pages(read_table(spark, root, "company_pages"))).drop("affiliated", "independent")


def html_listing_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols of each landed snapshot of the exchange's listed-company table."""
    return html.listing_symbols(read_table(spark, root, "listing_pages"))


def stale_profiles(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF_TS, max_age_days: int = 30) -> DataFrame:
    """Stored companies whose latest usable payload is older than ``max_age_days``, or that have none."""
    return universe.stale(latest_profiles(spark, root), read_table(spark, root, "profile_payloads"), as_of, max_age_days)


# ---------------------------------------------------------------- history

def listing_history(spark: SparkSession, root: str, min_rows: int = MIN_FEED_SYMBOLS) -> DataFrame:
    """Periods of each company on the exchange list, from the landed listing pages."""
    periods = history.listing_periods(html.listing_symbols(read_table(spark, root, "listing_pages")), min_rows)
    return periods.select("symbol", "listed_from", "last_seen", "left_on", "snapshots")


def date_missed_delistings(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Delisting dates of stored companies that left the exchange list unnoticed."""
    return history.missed_delistings(
        latest_profiles(spark, root), feeds.feed_symbols(_feed(spark, root)),
        feeds.last_delistings(read_table(spark, root, "delisting_feed")), listing_history(spark, root), as_of)


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each company's contact fields over its successive fetches."""
    return history.profile_versions(read_table(spark, root, "repeat_fetches"))


def stream_holder_changes(spark: SparkSession, root: str) -> DataFrame:
    """Shareholders added, removed or changed in stake between fetches, as they land."""
    folder = intake.stream_folder(spark, "holder-changes")
    return intake.run_holder_changes(spark, f"{root.rstrip('/')}/repeat_fetches.parquet", folder).select(
        "symbol", "payload_id", "holder", "change", "old_stake", "new_stake")


def investor_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Holdings of each investor across all companies."""
    return holders.investor_portfolios(_holder_rows(spark, root))


def shareholder_register(spark: SparkSession, root: str) -> DataFrame:
    """Current shareholders of all companies, from the latest payload or as stored."""
    return holders.register(latest_payloads(spark, root), latest_profiles(spark, root))


# ---------------------------------------------------------------- ownership

def _linked_holders(spark: SparkSession, root: str) -> DataFrame:
    rows = _holder_rows(spark, root).select("symbol", "pos", "name", "stake")
    return linking.link_exact(rows, _name_index(spark, root))


def ownership_edges(spark: SparkSession, root: str) -> DataFrame:
    """Which listed company holds how much of another."""
    return ownership.ownership_edges(_linked_holders(spark, root))


def cross_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of listed companies holding shares in each other."""
    return ownership.cross_holdings(ownership.ownership_edges(_linked_holders(spark, root)))


def ultimate_listed_owner(spark: SparkSession, root: str) -> DataFrame:
    """Each company's ultimate listed controller along majority links."""
    latest = cut_lineage(latest_payloads(spark, root), "owners-payloads")
    rows = holders.holder_rows(latest).select("symbol", "pos", "name", "stake")
    edges = ownership.ownership_edges(linking.link_exact(rows, _name_index(spark, root)))
    return ownership.ultimate_owner(latest.select("symbol"), edges)


# ---------------------------------------------------------------- composite jobs

def refresh_inputs(spark: SparkSession, root: str) -> plan_profiles.RefreshInputs:
    """The landed tables a profile refresh reads, from the folder ``root``."""
    return plan_profiles.RefreshInputs(
        profiles=read_table(spark, root, "company_profiles"),
        listing_feed=_feed(spark, root),
        ipo_listings=read_table(spark, root, "ipo_listings"),
        profile_payloads=read_table(spark, root, "profile_payloads"),
        activity_glossary=read_table(spark, root, "activity_glossary"),
        rename_exemptions=read_table(spark, root, "rename_exemptions"),
    )


def refresh_profiles(spark: SparkSession, root: str, mode: str = "incremental",
                     min_rows: int = MIN_FEED_SYMBOLS) -> DataFrame:
    """The next profile table after one profile refresh.

    When the listing snapshot is too small the run halts and the stored table
    is returned unchanged (one row per symbol).
    """
    try:
        return plan_profiles.refresh_profiles(refresh_inputs(spark, root), AS_OF, mode, min_rows=min_rows).table
    except plan_profiles.FeedTooSmall:
        return latest_profiles(spark, root)


def refresh_profiles_from_pages(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Profile fields of the companies refreshed from their landed page."""
    table, scope = plan_pages.refresh_from_pages(
        read_table(spark, root, "company_pages"), latest_payloads(spark, root), latest_profiles(spark, root), as_of)
    return cut_lineage(table, "pages-table").join(scope, "symbol", "left_semi").select("symbol", *plan_pages.PAGE_COLUMNS)


def refresh_profiles_with_fallback(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                                   min_rows: int = MIN_FEED_SYMBOLS) -> DataFrame:
    """Profile fields of the next table when pages replace failed feeds and payloads, with each row's source.

    Empty when neither the listing feed nor a landed snapshot lists enough companies.
    """
    columns = ["company_name", *profiles.CONTACT_FIELDS, "listing_board", "listing_date", "industry", "sub_industry", "sub_sector_id", "delisting_date"]
    try:
        res = fallback.refresh_with_fallback(
            refresh_inputs(spark, root), read_table(spark, root, "listing_pages"), read_table(spark, root, "company_pages"), as_of, min_rows)
        return res.rows.where("symbol is not null").select("symbol", "source", *columns)
    except plan_profiles.FeedTooSmall:
        return latest_profiles(spark, root).withColumn("source", F.lit("stored")).select("symbol", "source", *columns).limit(0)


def export_changed_profiles(spark: SparkSession, root: str, changed_only: bool = True,
                            min_rows: int = MIN_FEED_SYMBOLS) -> DataFrame:
    """Rows of the CSV export after a refresh: changed rows only, or all rows."""
    try:
        res = plan_profiles.refresh_profiles(refresh_inputs(spark, root), AS_OF, min_rows=min_rows)
        return plan_profiles.export_rows(res.table, res.changed if changed_only else None)
    except plan_profiles.FeedTooSmall:
        return plan_profiles.export_rows(latest_profiles(spark, root), None if not changed_only else
                                         latest_profiles(spark, root).limit(0))


def clean_subsidiaries(spark: SparkSession, root: str) -> DataFrame:
    """Subsidiary rows linked, with assets parsed and activities translated."""
    latest_st = cut_lineage(_latest_columns(spark, root, "company_name"), "subsidiaries-stored")
    latest, index = cut_lineage(latest_payloads(spark, root), "subsidiaries-payloads"), linking.name_index(latest_st)
    best = plan_holdings.name_matches(latest, index, linking.company_choices(latest_st), of=("subsidiaries",))
    rows = plan_profiles.clean_subsidiary_rows(latest, index, best, read_table(spark, root, "activity_glossary"))
    return rows.select("symbol", "pos", "name", "business_activity", "translated", "total_assets", "parse_failed",
                       "location", "currency", "percentage", "operation_status", "unit", "commercial_year",
                       "linked_symbol", "link_method")


def consolidate_holders_p(spark: SparkSession, root: str) -> DataFrame:
    """Profile-refresh holder cleaning, consolidated by lower-cased name and type."""
    latest_st = cut_lineage(_latest_columns(spark, root, "company_name"), "holders-stored")
    latest, index = cut_lineage(latest_payloads(spark, root), "holders-payloads"), linking.name_index(latest_st)
    best = plan_holdings.name_matches(latest, index, linking.company_choices(latest_st), of=("holders",))
    return plan_holdings.clean_holders_profile(latest, index, best).select("symbol", "name", "type", "share_amount", "share_percentage", "linked_symbol")


def quarantine_uncleaned(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose raw shareholder list cannot be cleaned."""
    return plan_holdings.quarantine(cut_lineage(latest_payloads(spark, root), "latest-payloads"))


def dead_letter_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols without a usable shareholder payload among their attempts."""
    return plan_holdings.dead_letters(read_table(spark, root, "profile_payloads"))


def stage_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows of the shareholder refresh: JSON cells, stakes in percent."""
    latest_st = cut_lineage(
        _latest_columns(spark, root, "company_name", "delisting_date", "directors", "commissioners"), "staging-stored")
    # Beside the boards, Spark takes the symbols for much smaller than they are, and would gather them in the driver.
    active = stored.active_symbols(latest_st).hint("merge")
    latest = cut_lineage(latest_payloads(spark, root).join(active, "symbol", "left_semi"), "staging-payloads")
    return plan_holdings.stage_rows(
        plan_holdings.clean_holders_staging(latest, latest_st), plan_holdings.staged_boards(latest), AS_OF_TS
    )


def finish_staged_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Staged shareholders as fractions, later repeats dropped."""
    return plan_holdings.finish_holders(_current_staging(spark, root))


def apply_staged_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Stored companies with their lists replaced from the staging table."""
    out = plan_holdings.apply_staged(latest_profiles(spark, root), _current_staging(spark, root))
    return out.select(
        "symbol", F.size("shareholders").alias("n_shareholders"), F.size("directors").alias("n_directors"),
        F.size("commissioners").alias("n_commissioners"), "updated",
    ).select(
        "symbol",
        *[F.when(F.col(c) >= 0, F.col(c)).cast("int").alias(c) for c in ("n_shareholders", "n_directors", "n_commissioners")],
        "updated",
    )


def refresh_holdings(spark: SparkSession, root: str) -> DataFrame:
    """The next profile table after the shareholder and board refresh."""
    staged_rows = cut_lineage(stage_holdings(spark, root), "staging-rows")
    current = staged.current_staging(staged_rows)
    return plan_holdings.apply_staged(latest_profiles(spark, root), current).drop("updated")


def replay_failed_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Shareholders of failed symbols filled from the staging table; only
    ``shareholders`` changes.  ``still_failed`` marks the new failure list, in which
    companies that are not stored have a row with their symbol only."""
    dead = cut_lineage(dead_letter_symbols(spark, root), "replay-failed")
    table, remaining = plan_holdings.replay_failed(dead, _current_staging(spark, root), latest_profiles(spark, root))
    still = remaining.select(payloads.with_suffix("ticker").alias("symbol"), F.lit(True).alias("still_failed"))
    return table.join(still, "symbol", "full").fillna(False, ["still_failed"])


def sync_delistings(spark: SparkSession, root: str, start: dt.date = DELIST_START, end: dt.date = DELIST_END) -> DataFrame:
    """Delisting dates of stored companies after applying the feed."""
    events = feeds.delisting_events(read_table(spark, root, "delisting_feed"), start, end)
    return plan_delistings.apply_delistings(latest_profiles(spark, root), events).outcomes


def stream_latest_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Streaming intake of landed payloads; the latest usable payload per company."""
    folder = intake.stream_folder(spark, "latest-payloads")
    return intake.run_latest_payloads(spark, f"{root.rstrip('/')}/profile_payloads.parquet", folder)


def stream_delisting_sync(spark: SparkSession, root: str) -> DataFrame:
    """Streaming delisting sync over the landed delisting documents."""
    folder = intake.stream_folder(spark, "delisting-sync")
    return intake.run_delisting_sync(
        spark, f"{root.rstrip('/')}/delisting_feed.parquet", latest_profiles(spark, root), folder
    ).select("symbol", "delisting_date")


def recover_uncleaned_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Holders of the lists that refreshes set aside: raw ones repaired, cleaned ones as they were."""
    current = uncleaned.current_lists(read_table(spark, root, "uncleaned_holdings"))
    return recovery.recovered_holders(current).select(
        "symbol", "pos", "name", "share_amount", "share_percentage", "linked_symbol", "cleaned")
