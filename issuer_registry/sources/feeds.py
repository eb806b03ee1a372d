"""Exchange feeds: the listing snapshot, delisting documents, IPOs and control lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuer_registry.functions.text import strip_ws, with_suffix

LISTING_ENTRY = "struct<draw string, data array<struct<Code string, Name string, ListingDate string, Shares string>>>"
DELISTING_ENTRY = "struct<data array<struct<KodeEmiten string, NamaEmiten string, TanggalPencatatan string>>>"


def iso_date(col: Column | str) -> Column:
    """Date part of an ISO timestamp text such as ``2026-10-03T00:00:00``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.substring_index(strip_ws(c), "T", 1), "yyyy-MM-dd")


def listing_elements(feed: DataFrame) -> DataFrame:
    """Every listing entry: ``page``, ``doc_id``, ``pos``, ``code``, ``name``, ``listing_date``.

    Entries with a null code are dropped.
    """
    doc = F.from_json(F.col("body"), LISTING_ENTRY)
    rows = feed.select("doc_id", "page", F.posexplode(doc["data"]).alias("pos", "e"))
    return rows.where(F.col("e.Code").isNotNull()).select(
        "doc_id", "page", "pos", F.col("e.Code").alias("code"), F.col("e.Name").alias("name"),
        F.col("e.ListingDate").alias("listing_date_text"),
    )


def feed_symbols(feed: DataFrame) -> DataFrame:
    """Distinct listed symbols (code plus ``.JK``) of the snapshot."""
    return listing_elements(feed).select(with_suffix("code").alias("symbol")).distinct()


def listing_entries(feed: DataFrame) -> DataFrame:
    """One current entry per listed symbol: the last in page then list order wins.

    Columns: ``symbol``, ``name`` (trimmed), ``listing_date`` and ``raw_name``
    (the name as given).
    """
    e = listing_elements(feed)
    order = F.struct("page", "pos", "doc_id")
    best = e.groupBy(with_suffix("code").alias("symbol")).agg(
        F.max_by(F.struct("name", "listing_date_text"), order).alias("b")
    )
    return best.select(
        "symbol",
        strip_ws("b.name").alias("name"),
        iso_date("b.listing_date_text").alias("listing_date"),
        F.col("b.name").alias("raw_name"),
    )


def feed_size(feed: DataFrame, min_rows: int) -> DataFrame:
    """One row: distinct listed codes and whether a run may go on."""
    n = listing_elements(feed).agg(F.count_distinct("code").alias("n_symbols"))
    return n.select("n_symbols", (F.col("n_symbols") >= F.lit(min_rows)).alias("ok"))


def delisting_events(docs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Latest delisting event per symbol among documents requested in ``[start, end]``.

    The event of the latest ``request_date`` wins, then the later position in
    its list.  Columns: ``symbol``, ``delisting_date``, ``request_date``,
    ``reports`` (kept events of the symbol in range, repeats included).
    """
    in_range = docs.where(F.col("request_date").between(F.lit(start), F.lit(end)))
    doc = F.from_json(F.col("body"), DELISTING_ENTRY)
    rows = in_range.select("request_date", "doc_id", F.posexplode(doc["data"]).alias("pos", "e"))
    events = rows.select(
        "request_date", "doc_id", "pos",
        F.col("e.KodeEmiten").alias("code"), iso_date("e.TanggalPencatatan").alias("delisting_date"),
    ).where(F.col("code").isNotNull() & F.col("delisting_date").isNotNull())
    order = F.struct("request_date", "pos", "doc_id")
    best = events.groupBy(with_suffix("code").alias("symbol")).agg(
        F.max_by(F.struct("delisting_date", "request_date"), order).alias("b"),
        F.count(F.lit(1)).alias("reports"),
    )
    return best.select("symbol", "b.delisting_date", "b.request_date", "reports")


def last_delistings(docs: DataFrame) -> DataFrame:
    """The last reported delisting date of every symbol, whenever it was requested."""
    doc = F.from_json(F.col("body"), DELISTING_ENTRY)
    rows = docs.select("request_date", "doc_id", F.posexplode(doc["data"]).alias("pos", "e"))
    dated = rows.select(with_suffix("e.KodeEmiten").alias("symbol"), iso_date("e.TanggalPencatatan").alias("delisting_date"),
                        F.struct("request_date", "doc_id", "pos").alias("order"))
    return dated.where("symbol is not null and delisting_date is not null").groupBy("symbol").agg(
        F.max_by("delisting_date", "order").alias("delisting_date"))


def listed_ipos(ipos: DataFrame, as_of: dt.date) -> DataFrame:
    """IPO symbols listed by ``as_of`` with their earliest such listing date."""
    return (
        ipos.where(F.col("listing_date") <= F.lit(as_of))
        .groupBy("symbol")
        .agg(F.min("listing_date").alias("first_listing_date"))
    )


def rename_exemptions(exempt: DataFrame) -> DataFrame:
    """Distinct exempt symbols with the first date each was added."""
    return exempt.groupBy("symbol").agg(F.min("added_on").alias("first_added"))
