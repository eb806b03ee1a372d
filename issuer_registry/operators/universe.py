"""The listed universe: active, new, vanished and renamed companies and refresh scopes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.functions.text import with_suffix
from issuer_registry.runtime import cut_lineage
from issuer_registry.sources import payloads
from issuer_registry.sources.stored import active_symbols


def vanished(active: DataFrame, feed: DataFrame) -> DataFrame:
    """Active stored symbols missing from the listing snapshot."""
    return active.join(feed, "symbol", "left_anti")


def new_symbols(feed: DataFrame, ipos: DataFrame, latest: DataFrame) -> DataFrame:
    """(Listed symbols ∪ reached IPOs) − active symbols; ``stored`` marks a stored (delisted) row."""
    candidates = feed.select("symbol").unionByName(ipos.select("symbol")).distinct()
    out = candidates.join(active_symbols(latest), "symbol", "left_anti")
    stored = latest.select("symbol").withColumn("stored", F.lit(True))
    return out.join(stored, "symbol", "left").select("symbol", F.coalesce("stored", F.lit(False)).alias("stored"))


def reconcile(latest: DataFrame, feed: DataFrame, ipos: DataFrame, as_of) -> DataFrame:
    """Classify every stored, listed or newly listed symbol.

    ``kept`` and ``vanished`` for active stored symbols in and out of the
    snapshot (vanished ones get ``as_of`` as delisting date); ``relisted`` and
    ``delisted`` for delisted stored symbols in and out of it; ``new`` for the
    rest.  The caller guards the snapshot size before using the result.
    """
    stored = latest.select("symbol", F.col("delisting_date").alias("stored_date"), F.lit(True).alias("is_stored"))
    listed = feed.select("symbol").distinct().withColumn("in_feed", F.lit(True))
    all_symbols = stored.select("symbol").unionByName(listed.select("symbol")).unionByName(ipos.select("symbol")).distinct()
    j = all_symbols.join(stored, "symbol", "left").join(listed, "symbol", "left")
    in_feed = F.coalesce(F.col("in_feed"), F.lit(False))
    active = F.col("is_stored") & F.col("stored_date").isNull()
    delisted = F.col("is_stored") & F.col("stored_date").isNotNull()
    status = (
        F.when(F.col("is_stored").isNull(), F.lit("new"))
        .when(active & in_feed, F.lit("kept"))
        .when(active, F.lit("vanished"))
        .when(delisted & in_feed, F.lit("relisted"))
        .otherwise(F.lit("delisted"))
    )
    date = F.when(status == "vanished", F.lit(as_of).cast("date")).when(status == "delisted", F.col("stored_date"))
    return j.select("symbol", status.alias("status"), date.alias("delisting_date"))


def refresh_scope(new: DataFrame, renamed: DataFrame, feed: DataFrame, mode: str = "incremental") -> DataFrame:
    """Symbols a profile refresh fetches, with the reason: new wins over renamed."""
    if mode == "full":
        return feed.select("symbol").distinct().withColumn("reason", F.lit("full"))
    if mode != "incremental":
        raise ValueError(f"unknown refresh mode {mode!r}")
    n = new.select("symbol").withColumn("reason", F.lit("new"))
    r = renamed.where(F.col("renamed")).select("symbol").join(n, "symbol", "left_anti").withColumn("reason", F.lit("renamed"))
    return n.unionByName(r)


def positions(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``pos``, the zero-based rank of each row by ``order_col``, without
    moving all rows into one task.

    The rows are range-partitioned, sorted and written once, so that both steps below
    see the same partitions.  One small aggregate counts the rows of each, their
    running sum gives each partition's first position, and a row's position is that
    offset plus its place in the partition.
    """
    ordered = cut_lineage(df.orderBy(order_col).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ), "positions")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid", "_first",
        (F.sum("_n").over(_running()) - F.col("_n")).alias("_offset"),
    )
    out = ordered.join(F.broadcast(offsets), "_pid")
    return out.withColumn("pos", F.col("_offset") + F.col("_mid") - F.col("_first")).drop(
        "_pid", "_mid", "_first", "_offset"
    )


def _running():
    from pyspark.sql import Window

    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def batch_slice(active: DataFrame, lo: int = 0, hi: int = 1, parts: int = 4) -> DataFrame:
    """Symbols of one slice of ``parts`` for a partial refresh.

    With n active symbols in binary order and q = n div parts + 1, keeps the
    zero-based positions in [lo·q, min(n, hi·q)).
    """
    if not 0 <= lo < hi <= parts:
        raise ValueError("need 0 <= lo < hi <= parts")
    n = active.count()
    q = n // parts + 1
    start, stop = lo * q, min(n, hi * q)
    ranked = positions(active.select("symbol"), "symbol")
    return ranked.where((F.col("pos") >= start) & (F.col("pos") < stop)).select("symbol", "pos")


def limit_scope(scope: DataFrame, n: int = 0) -> DataFrame:
    """The first ``n`` symbols in binary order; 0 keeps all."""
    s = scope.select("symbol").distinct()
    return s if n == 0 else s.orderBy("symbol").limit(n)


def append_stubs(latest: DataFrame, new: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Stored rows plus key-only rows for new or requested symbols not stored.

    Columns: ``symbol``, ``stub``, ``company_name``.
    """
    wanted = new.select("symbol")
    if targets is not None:
        wanted = wanted.unionByName(targets.select("symbol"))
    stubs = wanted.distinct().join(latest.select("symbol"), "symbol", "left_anti")
    stored = latest.select("symbol", F.lit(False).alias("stub"), "company_name")
    return stored.unionByName(stubs.select("symbol", F.lit(True).alias("stub"), F.lit(None).cast("string").alias("company_name")))


def changed_rows(vanished_syms: DataFrame, scope: DataFrame, fetched: DataFrame) -> DataFrame:
    """Rows an incremental run rewrites: vanished symbols, then refreshed ones."""
    v = vanished_syms.select("symbol").withColumn("why", F.lit("vanished"))
    refreshed = scope.select("symbol").join(fetched.select("symbol"), "symbol", "left_semi")
    r = refreshed.join(v, "symbol", "left_anti").withColumn("why", F.lit("refreshed"))
    return v.unionByName(r)


def track_aliases(latest: DataFrame, entries: DataFrame, named_only: bool = False) -> DataFrame:
    """New name from the listing entry; the old name is appended to ``alias`` on any change.

    With ``named_only``, an entry without a name is no change.
    """
    j = latest.select("symbol", "company_name", "alias").join(
        entries.select("symbol", F.col("name").alias("new_name")), "symbol"
    )
    old = F.coalesce(F.col("alias"), F.array().cast("array<string>"))
    changed = F.col("company_name").isNotNull() & ~F.col("company_name").eqNullSafe(F.col("new_name"))
    if named_only:
        changed = changed & F.col("new_name").isNotNull()
    return j.select(
        "symbol",
        F.col("new_name").alias("company_name"),
        F.when(changed, F.array_append(old, F.col("company_name"))).otherwise(old).alias("alias"),
    )


def stale(latest_stored: DataFrame, landed: DataFrame, as_of: dt.datetime, max_age_days: int) -> DataFrame:
    """Companies to fetch again: ``symbol``, ``last_fetched``, ``age_days`` and ``delisting_date``.

    Only usable payloads make a company fresh, and one of exactly the given age still does.
    """
    parsed = payloads.parse(landed.where("http_status = 200").select(
        with_suffix("symbol").alias("symbol"), "fetched_at", "http_status", "body"))
    fetched = parsed.where(payloads.usable()).groupBy("symbol").agg(F.max("fetched_at").alias("last_fetched"))
    now = F.lit(as_of).cast("timestamp")
    old = F.col("last_fetched").isNull() | (F.col("last_fetched") < now - F.make_dt_interval(F.lit(max_age_days)))
    seconds = F.unix_micros(now) - F.unix_micros("last_fetched")
    return latest_stored.join(fetched, "symbol", "left").where(old).select(
        "symbol", "last_fetched", F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("age_days"), "delisting_date")
