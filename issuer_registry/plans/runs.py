"""Scheduled runs: the composite jobs together with the writes they make.

The plans in this package compute the next profile table and its side outputs
as DataFrames.  The functions here run them and write the results as new
folders: the table as it was before the run (the snapshot), the next table
version, quarantined rows, failure lists and reports.  Every check that can
halt a run happens before the first write, and no earlier folder is changed,
so a halted or failed run leaves the table as it was.  Each write goes
through Spark's output committer, so a lost executor only reruns its tasks.

Every function returns the paths it wrote (and counts where a run reports
them); ``run`` labels the folders and defaults to the current UTC time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.operators.profiles import CONTACT_FIELDS, project_fields, upsert_non_null
from issuer_registry.plans import delistings, holdings, pages, recovery, versions
from issuer_registry.plans.fallback import refresh_with_fallback
from issuer_registry.plans.profiles import FeedTooSmall, RefreshInputs, export_rows, reconciled_table, refresh_profiles
from issuer_registry.rules import MIN_FEED_SYMBOLS
from issuer_registry.sources import feeds, payloads, staged, stored


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def guard_feed(listing_feed: DataFrame, min_rows: int = MIN_FEED_SYMBOLS) -> int:
    """Count the snapshot's distinct codes; raise :class:`FeedTooSmall` below ``min_rows``."""
    n = feeds.feed_size(listing_feed, min_rows).first()
    if not n["ok"]:
        raise FeedTooSmall(f"listing snapshot has {n['n_symbols']} symbols, fewer than {min_rows}")
    return int(n["n_symbols"])


def snapshot(profiles: DataFrame, side_root: str, run: str) -> str:
    """Keep the stored table as it was before the run."""
    return versions.write_version(stored.conform(profiles), f"{side_root.rstrip('/')}/snapshots", run)


def run_reconcile(inputs: RefreshInputs, as_of: dt.date, table_root: str, side_root: str,
                  min_rows: int = MIN_FEED_SYMBOLS, run: str | None = None) -> dict[str, str]:
    """Reconcile the stored table with the listing snapshot and write the next version.

    Halts before any write when the snapshot is too small.  Vanished companies
    get ``as_of`` as delisting date, relisted ones lose theirs, and new symbols
    are appended as key-only rows.
    """
    run = run or versions.run_id()
    guard_feed(inputs.listing_feed, min_rows)
    latest_st = stored.latest_stored(stored.conform(inputs.profiles))
    listed = feeds.feed_symbols(inputs.listing_feed)
    ipos = feeds.listed_ipos(inputs.ipo_listings, as_of)
    table, _ = reconciled_table(latest_st, listed, ipos, as_of)
    before = snapshot(inputs.profiles, side_root, run)
    after = versions.write_version(table, table_root, run)
    return {"snapshot": before, "table": after}


def run_profile_refresh(inputs: RefreshInputs, as_of: dt.date, table_root: str, side_root: str,
                        mode: str = "incremental", targets: DataFrame | None = None, limit: int = 0,
                        min_rows: int = MIN_FEED_SYMBOLS, changed_only: bool = True,
                        run: str | None = None) -> dict[str, str]:
    """The whole profile refresh with its writes.

    Writes the snapshot, the quarantined companies (their stored lists stay in
    the table), the next table version and the CSV export of changed (or all)
    rows.  Halts before any write when the snapshot is too small.
    """
    run = run or versions.run_id()
    res = refresh_profiles(inputs, as_of, mode, targets, limit, min_rows)
    side = side_root.rstrip("/")
    before = snapshot(inputs.profiles, side, run)
    quarantine = versions.write_version(res.quarantined, f"{side}/quarantine", run)
    table_path = versions.write_version(res.table, table_root, run)
    changed_path = versions.write_version(res.changed, f"{side}/changed", run)
    table = _read_back(res.table, table_path)
    changed = _read_back(res.changed, changed_path) if changed_only else None
    export = versions.export_csv(export_rows(table, changed), f"{side}/exports", run)
    return {"snapshot": before, "quarantine": quarantine, "table": table_path, "changed": changed_path,
            "export": export}


def run_upsert(profiles: DataFrame, next_table: DataFrame, table_root: str, side_root: str,
               run: str | None = None) -> dict[str, str]:
    """Snapshot the stored table, then write ``next_table`` as its next version."""
    run = run or versions.run_id()
    before = snapshot(profiles, side_root, run)
    return {"snapshot": before, "table": versions.write_version(next_table, table_root, run)}


def run_delisting_sync(profiles: DataFrame, delisting_docs: DataFrame, start: dt.date, end: dt.date,
                       table_root: str, side_root: str, run: str | None = None) -> dict:
    """Fill missing delisting dates from the feed and write the next version.

    Also writes the event codes the table does not know, and returns how many
    dates were set.
    """
    run = run or versions.run_id()
    latest_st = stored.latest_stored(stored.conform(profiles))
    events = feeds.delisting_events(delisting_docs, start, end)
    sync = delistings.apply_delistings(latest_st, events)
    table_path = versions.write_version(sync.table, table_root, run)
    unknown = f"{side_root.rstrip('/')}/unknown-delistings/{run}"
    versions.write_json_records(sync.unknown, unknown)
    written = _read_back(sync.table, table_path)
    before = latest_st.select("symbol", F.col("delisting_date").alias("_before"))
    dates_set = written.join(before, "symbol").where(
        F.col("_before").isNull() & F.col("delisting_date").isNotNull()
    ).count()
    return {"table": table_path, "unknown": unknown, "dates_set": dates_set}


def run_apply_staging(profiles: DataFrame, staged_rows: DataFrame, table_root: str, side_root: str,
                      columns=("shareholders", "directors", "commissioners"),
                      run: str | None = None) -> dict[str, str]:
    """Overwrite lists of stored companies from the current staging and write
    the next version; staged symbols that are not stored are never inserted.

    Also writes the staged symbols whose shareholder cell could not be decoded.
    """
    run = run or versions.run_id()
    latest_st = stored.latest_stored(stored.conform(profiles))
    current = staged.current_staging(staged_rows)
    table = holdings.apply_staged(latest_st, current, columns).drop("updated")
    before = snapshot(profiles, side_root, run)
    table_path = versions.write_version(table, table_root, run)
    bad = f"{side_root.rstrip('/')}/undecodable-staging/{run}"
    versions.write_json_records(staged.undecodable(current), bad)
    return {"snapshot": before, "table": table_path, "undecodable": bad}


def run_dead_letters(profile_payloads: DataFrame, side_root: str, run: str | None = None) -> str:
    """Write the failure list (symbols without a usable shareholder payload) as JSON records."""
    run = run or versions.run_id()
    path = f"{side_root.rstrip('/')}/failed/{run}"
    versions.write_json_records(holdings.dead_letters(profile_payloads), path)
    return path


def keep_unparsable(profile_payloads: DataFrame, side_root: str, run: str | None = None) -> str:
    """Write every landed payload that is not usable, with its raw body, for inspection."""
    run = run or versions.run_id()
    bad = payloads.failed_payloads(profile_payloads)
    return versions.write_version(bad, f"{side_root.rstrip('/')}/unparsable", run)


def run_payload_upsert(profiles: DataFrame, profile_payloads: DataFrame, as_of: dt.datetime, table_root: str,
                       side_root: str, run: str | None = None) -> dict[str, str]:
    """Merge the contact fields of the latest payloads and write the next version, all columns."""
    latest_st = stored.latest_stored(stored.conform(profiles))
    incoming = project_fields(payloads.latest_usable(profile_payloads))
    table = upsert_non_null(latest_st, incoming, list(CONTACT_FIELDS), as_of).drop("is_new")
    return run_upsert(profiles, table, table_root, side_root, run)


def run_page_refresh(profiles: DataFrame, company_pages: DataFrame, profile_payloads: DataFrame, as_of: dt.date,
                     table_root: str, side_root: str, run: str | None = None) -> dict[str, str]:
    """Refresh companies without a usable payload from their page and write the next version."""
    usable = payloads.latest_usable(profile_payloads)
    table, _ = pages.refresh_from_pages(company_pages, usable, stored.latest_stored(stored.conform(profiles)), as_of)
    return run_upsert(profiles, table, table_root, side_root, run)


def run_missed_delistings(profiles: DataFrame, dates: DataFrame, table_root: str, side_root: str,
                          run: str | None = None) -> dict[str, str]:
    """Write the dates of companies that left the exchange unnoticed to the next version."""
    table = delistings.apply_delistings(stored.latest_stored(stored.conform(profiles)), dates).table
    return run_upsert(profiles, table, table_root, side_root, run)


def run_failure_replay(profiles: DataFrame, profile_payloads: DataFrame, staged_rows: DataFrame, table_root: str,
                       side_root: str, run: str | None = None) -> dict[str, str]:
    """Fill the holders of failed companies from the staging table and write what still fails."""
    run = run or versions.run_id()
    table, remaining = holdings.replay_failed(
        holdings.dead_letters(profile_payloads), staged.current_staging(staged_rows), stored.latest_stored(stored.conform(profiles)))
    failed = f"{side_root.rstrip('/')}/failed/{run}"
    versions.write_json_records(remaining, failed)
    return {**run_upsert(profiles, table, table_root, side_root, run), "failed": failed}


def run_holdings_recovery(profiles: DataFrame, saved: DataFrame, table_root: str, side_root: str,
                          run: str | None = None) -> dict[str, str]:
    """Return shareholder lists that were set aside to the next table version and write those that stay aside."""
    run = run or versions.run_id()
    table, aside = recovery.recover_holdings(saved, stored.latest_stored(stored.conform(profiles)))
    aside_path = versions.write_version(aside, f"{side_root.rstrip('/')}/uncleaned", run)
    return {**run_upsert(profiles, table, table_root, side_root, run), "aside": aside_path}


def run_refresh_with_fallback(inputs: RefreshInputs, listing_pages: DataFrame, company_pages: DataFrame, as_of: dt.date,
                              table_root: str, side_root: str, min_rows: int = MIN_FEED_SYMBOLS, run: str | None = None) -> dict[str, str]:
    """The refresh that replaces failed sources, with its writes.

    Halts before any write when no exchange list is large enough.  The changed rows are written before
    the next table version, so that they can be looked at first; ``sources`` tells where each row comes
    from and ``missing`` lists the listed companies without any source.
    """
    run, side = run or versions.run_id(), side_root.rstrip("/")
    res = refresh_with_fallback(inputs, listing_pages, company_pages, as_of, min_rows)
    parts = {"changed": res.changed, "sources": res.sources, "missing": res.missing, "quarantine": res.quarantined}
    paths = {name: versions.write_version(rows, f"{side}/{name}", run) for name, rows in parts.items()}
    return {**paths, **run_upsert(inputs.profiles, res.table, table_root, side_root, run)}
