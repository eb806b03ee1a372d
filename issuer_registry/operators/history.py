"""What successive snapshots and fetches say about a company over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuer_registry.functions.numbers import read_decimal
from issuer_registry.functions.text import null_sentinels, squeeze_ws, with_suffix
from issuer_registry.operators.profiles import CONTACT_FIELDS
from issuer_registry.runtime import cut_lineage
from issuer_registry.sources import payloads

VERSION_FIELDS = {**{c: k for c, k in CONTACT_FIELDS.items() if c != "NPWP"}, "listing_board": "PapanPencatatan"}


def listing_periods(listed: DataFrame, min_rows: int) -> DataFrame:
    """The periods in which each symbol was on the exchange list.

    ``listed`` has ``snapshot_date`` and ``symbol``, each pair once.  Snapshots with
    fewer than ``min_rows`` symbols are ignored: a bad fetch is no mass delisting.
    ``left_on`` is the first later snapshot without the symbol, null while it is listed.
    """
    # Both uses below would parse the landed pages again, which costs far more than writing the symbols.
    listed = cut_lineage(listed.select("snapshot_date", "symbol"), "listed-symbols")
    sizes = listed.groupBy("snapshot_date").agg(F.count("*").alias("n")).where(F.col("n") >= min_rows)
    # One entry per snapshot date, so the calendar bounds this list, not the data.
    dates = sizes.agg(F.array_sort(F.collect_list("snapshot_date")).alias("dates"))
    numbered = dates.select("dates", F.posexplode("dates").alias("at", "snapshot_date")).select(
        "snapshot_date", "at", F.get("dates", F.col("at") + 1).alias("next_date"))
    place = F.row_number().over(Window.partitionBy("symbol").orderBy("at"))
    runs = listed.join(numbered, "snapshot_date").withColumn("run", F.col("at") - place)
    return runs.groupBy("symbol", "run").agg(
        F.min("snapshot_date").alias("listed_from"), F.max("snapshot_date").alias("last_seen"),
        F.max_by("next_date", "at").alias("left_on"), F.count("*").alias("snapshots")).drop("run")


def missed_delistings(latest_stored: DataFrame, listed: DataFrame, events: DataFrame, periods: DataFrame, as_of) -> DataFrame:
    """A delisting date for stored companies that are no longer listed and have none.

    ``events`` has one ``delisting_date`` per symbol, ``periods`` comes from
    :func:`listing_periods`.  The exchange's own event counts first, then the day the
    company was missing from the list, then ``as_of``; ``source`` names which.
    """
    gone = latest_stored.where("delisting_date is null").select("symbol").join(listed, "symbol", "left_anti")
    left = periods.groupBy("symbol").agg(F.max_by("left_on", "listed_from").alias("_left"))
    found = gone.join(events.select("symbol", F.col("delisting_date").alias("_event")), "symbol", "left").join(left, "symbol", "left")
    return found.select(
        "symbol", F.coalesce("_event", "_left", F.lit(as_of)).alias("delisting_date"),
        F.when(F.col("_event").isNotNull(), "event").when(F.col("_left").isNotNull(), "list").otherwise("run").alias("source"))


def profile_versions(fetches: DataFrame) -> DataFrame:
    """Every version of a company's contact fields, with the time each was valid.

    A fetch without a value leaves the field as it was; one that changes a field starts
    the next version.  Fetches landed twice count once, and late ones take their place
    by the time of fetching.
    """
    parsed = payloads.parse(fetches).withColumn("p", F.get(payloads.get_list(F.col("doc"), "Profiles"), 0))
    rows = parsed.where(payloads.usable() & F.col("p").isNotNull()).select(
        with_suffix("symbol").alias("symbol"), "payload_id", "fetched_at",
        *[null_sentinels(payloads.profile_field(F.col("p"), key)).alias(c) for c, key in VERSION_FIELDS.items()],
    ).dropDuplicates(["payload_id"])
    by_time = Window.partitionBy("symbol").orderBy("fetched_at", "payload_id")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    fields = F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in VERSION_FIELDS])
    known = rows.select("symbol", "payload_id", "fetched_at", fields.alias("f"))
    changed = known.withColumn("new", (~F.col("f").eqNullSafe(F.lag("f").over(by_time))).cast("int"))
    numbered = changed.withColumn("version", F.sum("new").over(so_far).cast("int"))
    versions = numbered.groupBy("symbol", "version").agg(
        F.first("f").alias("f"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("payloads"))
    until = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("version"))
    return versions.select("symbol", "version", *[f"f.{c}" for c in VERSION_FIELDS], "valid_from", until.alias("valid_to"), "payloads")


def holder_lists(fetches: DataFrame) -> DataFrame:
    """Per usable fetch with a holder list, the stake of each holder as a map.

    Names are compared in lower case with single spaces; the stakes of a repeated
    holder are summed, but list elements equal in every field count once.
    """
    parsed = payloads.parse(fetches).withColumn("raw", payloads.get_list(F.col("doc"), "PemegangSaham"))
    entries = F.transform(F.array_distinct("raw"), lambda e: F.struct(
        squeeze_ws(F.lower(e["Nama"])).alias("holder"), read_decimal(F.regexp_replace(e["Persentase"], "%", "")).alias("percent")))
    rows = parsed.where(payloads.usable() & (F.size("raw") > 0)).select(
        with_suffix("symbol").alias("symbol"), "payload_id", "fetched_at",
        F.filter(entries, lambda e: ~F.coalesce(e["holder"], F.lit("")).isin("", "-", "0")).alias("entries"))

    def stake(holder):
        readable = F.filter("entries", lambda e: (e["holder"] == holder) & e["percent"].isNotNull())
        total = F.aggregate(readable, F.lit(0).cast("decimal(38,12)"), lambda t, e: (t + e["percent"]).cast("decimal(38,12)"))
        return F.when(F.size(readable) > 0, F.round(total / 100, 8).cast("double"))

    names = F.array_distinct(F.transform("entries", lambda e: e["holder"]))
    return rows.select("symbol", "payload_id", "fetched_at", F.map_from_arrays(names, F.transform(names, stake)).alias("stakes"))


def holder_changes(lists: DataFrame) -> DataFrame:
    """Holders added, removed or changed in stake between consecutive fetches of a company.

    ``lists`` comes from :func:`holder_lists`, each ``payload_id`` once.
    """
    before = F.lag("stakes").over(Window.partitionBy("symbol").orderBy("fetched_at", "payload_id"))
    pairs = lists.withColumn("before", before).where("before is not null")
    rows = pairs.select("symbol", "payload_id", "before", "stakes",
                        F.explode(F.array_union(F.map_keys("before"), F.map_keys("stakes"))).alias("holder"))
    old, new = F.try_element_at("before", F.col("holder")), F.try_element_at("stakes", F.col("holder"))
    change = (F.when(~F.map_contains_key("before", F.col("holder")), "added")
              .when(~F.map_contains_key("stakes", F.col("holder")), "removed")
              .when(~old.eqNullSafe(new), "changed"))
    return rows.select("symbol", "payload_id", "holder", change.alias("change"), old.alias("old_stake"),
                       new.alias("new_stake")).where("change is not null")
