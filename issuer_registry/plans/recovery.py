"""Return shareholder lists that were set aside to the profile table.

Holders that were already cleaned pass unchanged; only the raw ones beside them are repaired,
named and linked.  Both keep their places in the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.functions.numbers import parse_share_amount, parse_stake
from issuer_registry.functions.text import company_case, company_suffix, strip_ws, title_case
from issuer_registry.operators import holders, linking, profiles
from issuer_registry.runtime import cut_lineage
from issuer_registry.sources import uncleaned

NO_NAMES = ("", "-", "0", "None")


def split_cleaned(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tell cleaned holders, which have a ``share_amount``, from raw ones.

    ``elements`` comes from :func:`uncleaned.mixed_holders`.  Elements equal in all fields count
    once.  Both results have ``symbol``, ``pos``, ``name``, ``raw_type``, ``amount`` and ``stake`` (a fraction);
    cleaned ones also ``linked_symbol``, raw ones ``percent``, as written.
    """
    rows = holders.first_copies(elements)
    is_cleaned = F.col("raw.share_amount").isNotNull()
    cleaned = rows.where(is_cleaned).select(
        "symbol", "pos", "raw.name", F.col("raw.type").alias("raw_type"), F.col("raw.share_amount").try_cast("double").alias("amount"),
        F.col("raw.share_percentage").try_cast("double").alias("stake"), F.col("raw.symbol").alias("linked_symbol"))
    percent = F.coalesce("raw.share_percentage_new", F.lit("0"))
    raw = rows.where(~is_cleaned).select(
        "symbol", "pos", strip_ws("raw.name").alias("name"), F.col("raw.type").alias("raw_type"),
        parse_share_amount(F.coalesce("raw.share_amount_new", F.lit("0"))).alias("amount"),
        parse_stake(percent).alias("stake"), parse_stake(percent, as_fraction=False).alias("percent"))
    return cleaned, raw


def recovered_holders(current: DataFrame) -> DataFrame:
    """The holders of each list that count: all cleaned ones, and raw ones that are material once repaired.

    Zeros are repaired from the list's raw holders alone.  Columns: ``symbol``, ``pos``, ``name``,
    ``raw_type``, ``share_amount``, ``share_percentage``, ``linked_symbol``, ``cleaned``.
    """
    cleaned, raw = split_cleaned(uncleaned.mixed_holders(current))
    raw = holders.material(holders.impute(raw)).where(F.col("name").isNotNull() & ~F.col("name").isin(*NO_NAMES))
    columns = ["symbol", "pos", "name", "raw_type", F.col("amount").alias("share_amount"), F.col("stake").alias("share_percentage")]
    return cleaned.select(*columns, "linked_symbol", F.lit(True).alias("cleaned")).union(
        raw.select(*columns, F.lit(None).cast("string"), F.lit(False)))


def recovered_lists(rows: DataFrame, latest_stored: DataFrame) -> DataFrame:
    """Each company's list in the shape of the profile table, in the order of its elements.

    Raw holders get canonical names and types and are linked to listed companies, exactly or by the
    best match; cleaned ones stay as they are.
    """
    index = linking.name_index(latest_stored)
    named = holders.canonical_names(rows.where("not cleaned").drop("linked_symbol")).where("canonical_name is not null")
    linked = cut_lineage(linking.link_exact(named, index, "canonical_name"), "recovered")
    missed = linked.where(F.col("linked_symbol").isNull() & F.lower("canonical_name").contains("tbk"))
    best = linking.best_matches(missed.select(F.col("canonical_name").alias("mention")), linking.company_choices(latest_stored))
    linked = linking.link_fuzzy(linked, best, "canonical_name")
    name = title_case("canonical_name")
    name = F.when(F.lower(name).contains("pt"), company_suffix(company_case(name))).otherwise(name)
    fields = lambda name, kind: F.struct("pos", F.struct(
        name.alias("name"), kind.alias("type"), "share_amount", "share_percentage", F.col("linked_symbol").alias("symbol")).alias("r")).alias("e")
    both = rows.where("cleaned").select("symbol", fields(F.col("name"), F.col("raw_type"))).union(
        linked.select("symbol", fields(name, F.col("canonical_type"))))
    nested = both.groupBy("symbol").agg(F.array_sort(F.collect_list("e")).alias("l"))
    return nested.select("symbol", F.transform("l", lambda x: x["r"]).alias("shareholders"))


def recover_holdings(saved: DataFrame, latest_stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next profile table with the recovered lists, and the lists that stay aside.

    Only ``shareholders`` of stored companies change.  A list stays aside if its text cannot be read,
    if none of its holders counts, or if its company is not stored; ``reason`` says which.
    """
    current = cut_lineage(uncleaned.current_lists(saved), "saved-lists")
    latest_stored = cut_lineage(latest_stored, "saved-stored")
    lists = cut_lineage(recovered_lists(recovered_holders(current), latest_stored), "recovered-lists")
    reason = F.when(F.col("elements").isNull(), "unreadable").when(F.col("found").isNull(), "no_holders").when(F.col("stored").isNull(), "not_stored")
    aside = current.join(lists.select("symbol", F.lit(True).alias("found")), "symbol", "left").join(
        latest_stored.select("symbol", F.lit(True).alias("stored")), "symbol", "left").select("symbol", "saved_at", "shareholders", reason.alias("reason"))
    return profiles.patch_non_null(latest_stored, lists), aside.where("reason is not null")
