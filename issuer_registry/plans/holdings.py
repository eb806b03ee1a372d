"""Shareholder pipelines: profile-refresh cleaning, the staging refresh, its
staging table, dead letters and replay.

Both cleaning variants run as one plan over all companies; every per-company
step is a window or aggregate keyed by ``symbol``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuer_registry import rules
from issuer_registry.functions import vocab
from issuer_registry.functions.numbers import parse_share_amount, parse_stake, percent_to_fraction
from issuer_registry.functions.text import (
    company_case, company_suffix, staging_match_key, strip_former_names, title_case, with_suffix,
)
from issuer_registry.operators import boards, holders, linking, subsidiaries
from issuer_registry.runtime import cut_lineage
from issuer_registry.sources import payloads, stored
from issuer_registry.sources.stored import HOLDER_FIELDS

HOLDER_ARRAY = f"array<{HOLDER_FIELDS}>"


# ------------------------------------------------------------ profile refresh

def name_matches(latest: DataFrame, index: DataFrame, choices: DataFrame, exact_search: bool = True,
                 of: tuple[str, ...] = ("holders", "subsidiaries")) -> DataFrame:
    """Best company for every holder and subsidiary name without an exact match, in one search.

    ``of`` names the lists whose names are needed.
    """
    named = holders.canonical_names(holders.holder_rows(latest)).select(F.explode(F.array("name", "canonical_name")).alias("name"))
    lists = {"holders": named.where(F.lower("name").contains("tbk")), "subsidiaries": subsidiaries.subsidiary_rows(latest).select("name")}
    names = reduce(DataFrame.union, [lists[name] for name in of]).where("name is not null").distinct()
    missed = linking.link_exact(names, index, shares=1).where("linked_symbol is null")
    return cut_lineage(linking.best_matches(missed.select(F.col("name").alias("mention")), choices, exact_search=exact_search), "matches")


def clean_holders_profile(latest: DataFrame, index: DataFrame, best: DataFrame,
                          directors: DataFrame | None = None, commissioners: DataFrame | None = None) -> DataFrame:
    """Profile-refresh cleaning of each company's holder list.

    Identical raw elements keep the first; amounts and stakes are parsed and
    zeros repaired; names and types go through the vocabularies; immaterial
    rows are dropped; names are title-cased; holders on the board take its
    position as type; names are linked exactly, then by :func:`name_matches`; company-like
    names get company casing; holders are consolidated by lower-cased name
    and type.  Columns: ``symbol``, ``pos``, ``name``, ``type``,
    ``share_amount``, ``share_percentage``, ``linked_symbol``.

    ``directors`` and ``commissioners`` are the cleaned boards where the caller has them already.
    """
    rows = holders.impute(holders.first_copies(holders.holder_rows(latest)))
    rows = holders.canonical_names(rows).where(F.col("canonical_name").isNotNull())
    rows = holders.material(rows)
    rows = rows.withColumn("raw_name_trim", F.col("name")).withColumn("name", title_case("canonical_name"))
    labelled = holders.label_insiders(
        rows.withColumn("raw_type", F.col("raw_type")),
        boards.clean_board(latest, "director") if directors is None else directors,
        boards.clean_board(latest, "commissioner") if commissioners is None else commissioners,
    ).withColumn("type", F.when(F.col("insider"), F.col("type")).otherwise(F.col("canonical_type")))
    linked = linking.link_exact(labelled, index, "canonical_name")
    linked = linking.link_fuzzy(linked, best, "canonical_name", gate_tbk=True)
    is_company = F.lower("name").contains("pt")
    named = linked.withColumn("name", F.when(is_company, company_suffix(company_case("name"))).otherwise(F.col("name")))
    return holders.consolidate_by_name_type(named)


def nest_holders(rows: DataFrame) -> DataFrame:
    """Each company's holders as the stored list, ordered by lower-cased name then type."""
    rec = F.struct(
        F.lower("name").alias("k1"), F.col("type").alias("k2"),
        F.struct(
            "name", "type", "share_amount", "share_percentage", F.col("linked_symbol").alias("symbol")
        ).alias("r"),
    )
    nested = rows.groupBy("symbol").agg(F.array_sort(F.collect_list(rec)).alias("l"))
    return nested.select("symbol", F.transform("l", lambda x: x["r"]).alias("shareholders"))


def quarantine(latest: DataFrame) -> DataFrame:
    """Companies whose raw holder list cannot be cleaned, with the reason.

    ``no_holders``: the list is null or empty, or no holder is material after
    repair.  ``no_anchor``: some holder needs repair but none has both a
    positive amount and stake.  Columns: ``symbol``, ``reason``,
    ``raw_holders`` (the list as JSON text).
    """
    rows = holders.impute(holders.first_copies(holders.holder_rows(latest)))
    needs = ((F.col("amount") == 0) & (F.col("stake") > 0)) | ((F.col("stake") == 0) & (F.col("amount") > 0))
    per = rows.groupBy("symbol").agg(
        F.count_if((F.col("amount") > 0) & (F.col("stake") > holders.MIN_STAKE)).alias("material"),
        F.count_if(needs).alias("needs_repair"),
        F.count_if(F.col("total_shares").isNotNull()).alias("anchored"),
    )
    j = latest.select(
        "symbol", F.to_json(F.try_variant_get("doc", "$.PemegangSaham", "variant")).alias("raw_holders")
    ).join(per, "symbol", "left")
    reason = (
        F.when(F.coalesce(F.col("material"), F.lit(0)) == 0, F.lit("no_holders"))
        .when((F.col("needs_repair") > 0) & (F.col("anchored") == 0), F.lit("no_anchor"))
    )
    return j.select("symbol", reason.alias("reason"), "raw_holders").where(F.col("reason").isNotNull())


# ------------------------------------------------------------ staging refresh

def _staging_name(raw: Column) -> Column:
    """Staging holder name: former-name notes removed, company casing for names
    with ``pt``, title case otherwise."""
    stripped = strip_former_names(raw)
    return F.when(F.lower(stripped).contains("pt"), company_case(stripped)).otherwise(title_case(stripped))


def staging_index(latest_stored: DataFrame) -> DataFrame:
    """Name index with the staging variant's match key."""
    named = latest_stored.where(F.col("company_name").isNotNull())
    keyed = named.select(staging_match_key("company_name").alias("key"), "symbol")
    return keyed.where(F.col("key") != "").groupBy("key").agg(F.max("symbol").alias("symbol"))


def clean_holders_staging(latest: DataFrame, latest_stored: DataFrame) -> DataFrame:
    """Staging-variant cleaning of each company's holder list, stakes in percent.

    Names are cleaned and linked by the staging key, else by the best match, before the staging
    vocabulary; amounts are truncated; zeros are repaired; immaterial rows go;
    types come from the stored board; overallocated companies are rescaled;
    holders sharing an exact name are summed.
    """
    e = payloads.list_elements(latest, "PemegangSaham")
    rows = e.select(
        "symbol", "pos",
        _staging_name(F.col("e.Nama")).alias("clean_name"),
        F.col("e.Kategori").alias("raw_type"),
        F.floor(parse_share_amount("e.Jumlah")).cast("double").alias("amount"),
        parse_stake("e.Persentase", as_fraction=False).alias("percent"),
    )
    idx = staging_index(latest_stored).select(F.col("key").alias("_k"), F.col("symbol").alias("linked_symbol"))
    # The search reads these rows too, so they are parsed once, and its result is written for the staging rows.
    rows = cut_lineage(rows.withColumn("_k", staging_match_key("clean_name")).join(idx, "_k", "left").drop("_k"), "staging-holders")
    missed = rows.where(F.col("linked_symbol").isNull() & F.lower("clean_name").contains("tbk"))
    best = linking.best_matches(missed.select(F.col("clean_name").alias("mention")), linking.company_choices(latest_stored))
    rows = linking.link_fuzzy(rows, cut_lineage(best, "staging-matches"), "clean_name").drop("link_method", "score")
    rows = rows.withColumn("name", vocab.holder_name(F.col("clean_name"), rules.STAGING_HOLDER_NAMES)).where(
        F.col("name").isNotNull()
    )
    rows = rows.withColumn("stake", F.col("percent") / F.lit(100.0))
    rows = holders.impute(rows).withColumn("percent", F.col("stake") * F.lit(100.0))
    rows = holders.material(rows)
    typed = holders.classify_staging(rows, stored.stored_boards(latest_stored))
    scaled = holders.rescale_overallocated(
        typed.withColumnRenamed("amount", "share_amount").withColumnRenamed("percent", "share_percentage")
    )
    return holders.consolidate_by_name(scaled)


def staged_boards(latest: DataFrame) -> DataFrame:
    """Staging board lists per company: ``directors_s`` and ``commissioners_s``."""
    b = boards.clean_boards_staging(latest)
    rec = F.struct("pos", F.struct("name", "position", F.col("flag").alias("flag")).alias("r"))
    nested = b.groupBy("symbol", "board").agg(F.array_sort(F.collect_list(rec)).alias("l"))
    nested = nested.select("symbol", "board", F.transform("l", lambda x: x["r"]).alias("members"))
    d = nested.where(F.col("board") == "director").select(
        "symbol", F.transform("members", lambda m: F.struct(m["name"].alias("name"), m["position"].alias("position"),
                                                            m["flag"].alias("affiliation"))).alias("directors_s"))
    c = nested.where(F.col("board") == "commissioner").select(
        "symbol", F.transform("members", lambda m: F.struct(m["name"].alias("name"), m["position"].alias("position"),
                                                            m["flag"].alias("independent"))).alias("commissioners_s"))
    return d.join(c, "symbol", "full")


def stage_rows(holders_s: DataFrame, boards_s: DataFrame, staged_at) -> DataFrame:
    """One staging row per company: three JSON text cells, stakes still in percent."""
    rec = F.struct(
        F.col("name").alias("k"),
        F.struct("name", "share_amount", "share_percentage", "type", F.col("linked_symbol").alias("symbol")).alias("r"),
    )
    nested = holders_s.groupBy("symbol").agg(F.array_sort(F.collect_list(rec)).alias("l"))
    nested = nested.select("symbol", F.transform("l", lambda x: x["r"]).alias("holders"))
    j = nested.join(boards_s, "symbol", "full")
    json_holders = F.regexp_replace(F.to_json("holders", {"ignoreNullFields": "false"}), r',"symbol":null\}', "}")
    return j.select(
        "symbol",
        json_holders.alias("shareholders"),
        F.to_json("directors_s", {"ignoreNullFields": "false"}).alias("directors"),
        F.to_json("commissioners_s", {"ignoreNullFields": "false"}).alias("commissioners"),
        F.lit(staged_at).cast("timestamp").alias("staged_at"),
    )


def finish_holders(current: DataFrame) -> DataFrame:
    """Finished staged shareholders: percent to fraction (5 places), later
    elements dropped when all their non-null fields repeat an earlier one.

    Columns: ``symbol``, ``pos``, ``name``, ``share_amount``,
    ``share_percentage``, ``type``, ``linked_symbol``.
    """
    fields = ("name", "share_amount", "share_percentage", "type", "symbol")

    def covered(x: Column, y: Column) -> Column:
        out = F.lit(True)
        for f in fields:
            # Stakes are compared as they will be stored, after rounding.
            same = percent_to_fraction(x[f]) == percent_to_fraction(y[f]) if f == "share_percentage" else x[f] == y[f]
            out = out & (x[f].isNull() | same)
        return F.coalesce(out, F.lit(False))

    kept = current.select(
        "symbol",
        F.filter(
            F.transform("holders", lambda x, i: F.struct(i.alias("pos"), x.alias("e"),
                                                         F.exists(F.slice("holders", 1, i), lambda y: covered(x, y)).alias("dup"))),
            lambda t: ~t["dup"] & t["e"].isNotNull(),
        ).alias("kept"),
    )
    rows = kept.select("symbol", F.explode("kept").alias("t"))
    return rows.select(
        "symbol", F.col("t.pos").cast("int").alias("pos"), F.col("t.e.name").alias("name"),
        F.col("t.e.share_amount").alias("share_amount"),
        percent_to_fraction(F.col("t.e.share_percentage")).alias("share_percentage"),
        F.col("t.e.type").alias("type"), F.col("t.e.symbol").alias("linked_symbol"),
    )


def staged_lists(current: DataFrame) -> DataFrame:
    """Stored-shape lists of the current staging: ``shareholders``, ``directors``,
    ``commissioners``; null where a cell did not decode to an array."""
    fin = finish_holders(current)
    rec = F.struct("pos", F.struct("name", "type", "share_amount", "share_percentage",
                                   F.col("linked_symbol").alias("symbol")).alias("r"))
    nested = fin.groupBy("symbol").agg(F.array_sort(F.collect_list(rec)).alias("l"))
    nested = nested.select("symbol", F.transform("l", lambda x: x["r"]).alias("fin"))
    j = current.join(nested.hint("merge"), "symbol", "left")
    empty = F.array().cast(HOLDER_ARRAY)
    return j.select(
        "symbol",
        F.when(F.col("holders").isNotNull(), F.coalesce("fin", empty)).alias("shareholders"),
        F.transform("directors_s", lambda d: F.struct(d["name"].alias("name"), d["position"].alias("position"),
                                                      vocab.yes_no(d["affiliation"]).alias("affiliated"))).alias("directors"),
        F.transform("commissioners_s", lambda c: F.struct(c["name"].alias("name"), c["position"].alias("position"),
                                                          vocab.yes_no(c["independent"]).alias("independent"))).alias("commissioners"),
    )


def apply_staged(latest_stored: DataFrame, current: DataFrame, columns=("shareholders", "directors", "commissioners")) -> DataFrame:
    """Overwrite the named lists of stored companies from the staging table.

    A staged list replaces the stored one only where its cell decoded to an
    array; staged symbols that are not stored are ignored.  Adds ``updated``.
    """
    # Spark takes lists for much smaller than they are, and would gather those of all companies in the driver.
    lists = staged_lists(current).select("symbol", *[F.col(c).alias(f"_s_{c}") for c in columns]).hint("merge")
    j = latest_stored.join(lists, "symbol", "left")
    replaced = [F.col(f"_s_{c}").isNotNull() for c in columns]
    any_replaced = replaced[0]
    for r in replaced[1:]:
        any_replaced = any_replaced | r
    out = j
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(f"_s_{c}"), F.col(c)))
    return out.withColumn("updated", F.coalesce(any_replaced, F.lit(False))).drop(*[f"_s_{c}" for c in columns])


# ------------------------------------------------------------ dead letters

def dead_letters(payloads_df: DataFrame) -> DataFrame:
    """Bare codes whose landed attempts gave no usable shareholder payload.

    Usable here: status 200 and a JSON object with ResultCount > 0.  Each row
    is judged where it is read and only two flags and its id reach the
    aggregate; copies landed twice share a ``payload_id``, so they change no
    flag and ``attempts`` counts distinct ids.  The distinct count is planned
    as an aggregate on (code, id) first, so a code fetched very often is
    spread over many tasks.  Columns: ``ticker``, ``reason``, ``attempts``.
    """
    p = payloads.parse(payloads_df)
    ok = (F.col("http_status") == 200) & (F.col("result_count") > 0)
    none_value = (F.col("http_status") == 200) & F.col("is_object") & (F.col("result_count") == 0)
    flags = p.select(
        F.col("symbol").alias("ticker"), "payload_id",
        F.coalesce(ok, F.lit(False)).alias("ok"), F.coalesce(none_value, F.lit(False)).alias("none_value"),
    )
    per = flags.groupBy("ticker").agg(
        F.bool_or("ok").alias("any_ok"),
        F.bool_or("none_value").alias("none_value"),
        F.count_distinct("payload_id").alias("attempts"),
    )
    return per.where(~F.col("any_ok")).select(
        "ticker",
        F.when(F.col("none_value"), F.lit("None value detected")).otherwise(F.lit("Failed after maximum attempts")).alias("reason"),
        "attempts",
    )


def replay_failed(dead: DataFrame, current: DataFrame, latest_stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill the shareholders of failed companies from the staging table.

    Returns the next profile table, in which only their ``shareholders`` change, and the
    failures that remain: those without a staged list, stored or not.
    """
    failed = dead.withColumn("symbol", with_suffix("ticker"))
    staged = current.join(failed, "symbol", "left_semi")
    table = apply_staged(latest_stored, staged, columns=("shareholders",)).drop("updated")
    remaining = failed.join(staged.where("holders is not null"), "symbol", "left_anti")
    return table, remaining.select("ticker", "reason", "attempts")
