"""Shareholder rows of the latest payloads: parsing, repair, naming and typing.

Every step works on rows keyed by ``(symbol, pos)``.  The input comes from the
latest-usable-payload aggregate, which is already hash-partitioned by
``symbol``; the per-company windows and groupings below reuse that partitioning,
so after the single aggregate over the landed payloads no further shuffle of
the large table happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuer_registry import rules
from issuer_registry.functions import vocab
from issuer_registry.functions.numbers import parse_share_amount, parse_stake, read_decimal
from issuer_registry.functions.text import match_key, strip_ws, title_case
from issuer_registry.rules import PUBLIC_HOLDER_NAMES
from issuer_registry.sources.payloads import get_list, list_elements

MIN_STAKE = 0.00001  # 0.001 percent as a fraction


def holder_rows(latest: DataFrame) -> DataFrame:
    """One row per non-null ``PemegangSaham`` element of the latest usable payload.

    Columns: ``symbol``, ``pos``, ``name`` (trimmed), ``raw_name``, ``raw_type``,
    ``amount``, ``stake`` (a fraction, 8 places), ``percent`` (as written) and
    ``raw`` (the element, for identity tests).
    """
    e = list_elements(latest, "PemegangSaham")
    return e.select(
        "symbol",
        "pos",
        strip_ws("e.Nama").alias("name"),
        F.col("e.Nama").alias("raw_name"),
        F.col("e.Kategori").alias("raw_type"),
        parse_share_amount("e.Jumlah").alias("amount"),
        parse_stake("e.Persentase").alias("stake"),
        parse_stake("e.Persentase", as_fraction=False).alias("percent"),
        F.col("e").alias("raw"),
    )


def first_copies(rows: DataFrame) -> DataFrame:
    """Keep the first of holder elements whose raw fields are all equal."""
    w = Window.partitionBy("symbol", "raw").orderBy("pos")
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def _implied_total() -> Column:
    """Shares of the whole company by one holder, from its percent as written."""
    return F.try_divide(F.col("amount"), F.col("percent") / 100)


def _anchor_order() -> Column:
    valid = (F.col("amount") > 0) & (F.col("percent") > 0)
    return F.when(valid, F.struct(F.col("percent"), -F.col("pos")))


def implied_total_shares(rows: DataFrame) -> DataFrame:
    """Per symbol, the anchor holder and the implied total share count.

    The anchor is the holder with the largest stake among those with a positive
    amount and stake, the earliest on a tie; total = its amount / its stake before rounding.
    """
    anchor = F.max_by(F.struct(F.col("pos").alias("p"), _implied_total().alias("t")), _anchor_order())
    out = rows.groupBy("symbol").agg(anchor.alias("a"))
    return out.select("symbol", F.col("a.p").alias("anchor_pos"), F.col("a.t").alias("total_shares"))


def with_total(rows: DataFrame) -> DataFrame:
    """Add ``total_shares`` to every holder row with one window over the company."""
    t = F.max_by(_implied_total(), _anchor_order()).over(Window.partitionBy("symbol"))
    return rows.withColumn("total_shares", t)


def impute(rows: DataFrame) -> DataFrame:
    """Repair zero amounts or stakes from the implied total share count.

    Amount 0 with a positive stake becomes total × stake; stake 0 with a
    positive amount becomes amount ÷ total.  Both tests read the original
    values; nulls are not repaired and nothing is rounded.  ``repaired`` names
    the repaired field.
    """
    r = with_total(rows)
    has_total = F.col("total_shares").isNotNull()
    fix_amount = has_total & (F.col("amount") == 0) & (F.col("stake") > 0)
    fix_stake = has_total & (F.col("stake") == 0) & (F.col("amount") > 0)
    return r.select(
        *[c for c in r.columns if c not in ("amount", "stake", "total_shares")],
        F.when(fix_amount, F.col("total_shares") * F.col("stake")).otherwise(F.col("amount")).alias("amount"),
        F.when(fix_stake, F.try_divide(F.col("amount"), F.col("total_shares"))).otherwise(F.col("stake")).alias("stake"),
        F.when(fix_amount, F.lit("amount")).when(fix_stake, F.lit("stake")).alias("repaired"),
        "total_shares",
    )


def material(rows: DataFrame) -> DataFrame:
    """Holdings with a positive amount and a stake above 0.001 percent."""
    return rows.where((F.col("amount") > 0) & (F.col("stake") > MIN_STAKE))


def canonical_names(rows: DataFrame, mapping=None) -> DataFrame:
    """Add ``canonical_name`` and ``canonical_type`` from the holder vocabularies."""
    m = mapping if mapping is not None else rules.PROFILE_HOLDER_NAMES
    return rows.withColumn("canonical_name", vocab.holder_name(F.col("name"), m)).withColumn(
        "canonical_type", vocab.holder_type(F.col("raw_type"), F.col("name"))
    )


def repair_metrics(repaired: DataFrame) -> DataFrame:
    """One row counting companies and rows with a repaired amount or stake."""
    is_a = F.col("repaired") == "amount"
    is_s = F.col("repaired") == "stake"
    return repaired.agg(
        F.count_distinct(F.when(is_a, F.col("symbol"))).alias("companies_amount"),
        F.count_distinct(F.when(is_s, F.col("symbol"))).alias("companies_stake"),
        F.count_if(is_a).alias("rows_amount"),
        F.count_if(is_s).alias("rows_stake"),
    )


def public_float(latest: DataFrame, rows: DataFrame) -> DataFrame:
    """Per company with a usable payload, the summed stake of public holders."""
    is_public = F.col("name").isin(*PUBLIC_HOLDER_NAMES)
    per = first_copies(rows).groupBy("symbol").agg(
        F.sum(F.when(is_public, F.col("stake"))).alias("s"),
        F.count_if(is_public).cast("int").alias("public_holders"),
    )
    return latest.select("symbol").join(per, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("s"), F.lit(0.0)).alias("public_stake"),
        F.coalesce(F.col("public_holders"), F.lit(0)).alias("public_holders"),
    )


def holder_concentration(latest: DataFrame, rows: DataFrame) -> DataFrame:
    """Per company: the largest holder and the combined stake of holders above 5%."""
    r = first_copies(rows).where(F.col("stake").isNotNull())
    major = F.col("stake") > 0.05
    per = r.groupBy("symbol").agg(
        F.max_by(F.struct("name", "stake"), F.struct(F.col("stake"), -F.col("pos"))).alias("top"),
        F.sum(F.when(major, F.col("stake"))).alias("major_stake"),
        F.count_if(major).cast("int").alias("majors"),
    )
    return latest.select("symbol").join(per, "symbol", "left").select(
        "symbol",
        F.col("top.name").alias("top_holder"),
        F.col("top.stake").alias("top_stake"),
        "major_stake",
        F.coalesce(F.col("majors"), F.lit(0)).alias("majors"),
    )


def insider_ownership(latest: DataFrame, rows: DataFrame, board_names: DataFrame) -> DataFrame:
    """Per company, the stake held by holders who sit on its own board.

    ``board_names`` holds ``symbol`` and ``lname`` (lower-cased trimmed names of
    directors and commissioners of the same payload).
    """
    board = board_names.select("symbol", "lname").distinct().withColumn("on_board", F.lit(True))
    h = first_copies(rows).withColumn("lname", F.lower(F.col("name")))
    matched = h.join(board, ["symbol", "lname"], "left")
    is_in = F.coalesce(F.col("on_board"), F.lit(False))
    per = matched.groupBy("symbol").agg(
        F.sum(F.when(is_in, F.col("stake"))).alias("s"),
        F.count_if(is_in).cast("int").alias("insiders"),
    )
    return latest.select("symbol").join(per, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("s"), F.lit(0.0)).alias("insider_stake"),
        F.coalesce(F.col("insiders"), F.lit(0)).alias("insiders"),
    )


def label_insiders(rows: DataFrame, directors: DataFrame, commissioners: DataFrame) -> DataFrame:
    """Holder type from the board of the same payload (profile refresh).

    ``directors`` and ``commissioners`` are cleaned board rows (``symbol``,
    ``pos``, ``name``, ``position``).  A holder matches the first board member
    whose lower-cased name equals its lower-cased name; ``-`` never matches.
    ``type`` is the director position, else the commissioner position, else
    the canonical holder type.
    """
    def first_by_name(board: DataFrame, col: str) -> DataFrame:
        b = board.where(F.col("name") != "-").withColumn("lname", F.lower("name"))
        return b.groupBy("symbol", "lname").agg(F.min_by("position", "pos").alias(col))

    d = first_by_name(directors, "d_pos")
    c = first_by_name(commissioners, "c_pos")
    h = rows.withColumn("lname", F.lower(F.col("name")))
    out = h.join(d, ["symbol", "lname"], "left").join(c, ["symbol", "lname"], "left")
    base_type = vocab.holder_type(F.col("raw_type"), F.col("name"))
    return out.withColumn("type", F.coalesce("d_pos", "c_pos", base_type)).withColumn(
        "insider", F.col("d_pos").isNotNull() | F.col("c_pos").isNotNull()
    ).drop("lname", "d_pos", "c_pos")


def classify_staging(rows: DataFrame, stored_board: DataFrame) -> DataFrame:
    """Staging-variant holder types from the stored board, stake and name.

    ``rows`` carry ``symbol``, ``pos``, ``name`` (title-cased), ``raw_type`` and
    ``percent``; ``stored_board`` is :func:`stored_boards` of the stored table.
    Public scrip and scripless holders get their share type.  A company with a
    stored board gets the position of the member with the same exact name, else
    ``More Than 5%`` from 0.05 percent up, else null; a company without one
    keeps the title-cased source type.
    """
    b = stored_board.where(F.col("name").isNotNull())
    first = b.groupBy("symbol", "name").agg(F.min_by("position", "pos").alias("matched"))
    has_board = stored_board.select("symbol").distinct().withColumn("has_board", F.lit(True))
    out = rows.join(first, ["symbol", "name"], "left").join(has_board, "symbol", "left")
    t = (
        F.when(F.col("name") == "Masyarakat Non Warkat", F.lit("Scripless Public Share"))
        .when(F.col("name") == "Masyarakat Warkat", F.lit("Scrip Public Share"))
        .when(
            F.col("has_board").isNotNull(),
            F.coalesce(F.col("matched"), F.when(F.col("percent") >= 0.05, F.lit("More Than 5%"))),
        )
        .otherwise(title_case(F.col("raw_type")))
    )
    return out.withColumn("type", t).drop("matched", "has_board")


def rescale_overallocated(rows: DataFrame) -> DataFrame:
    """Rescale percents by share amount where a company's percents sum above 100.5.

    ``rows`` carry ``symbol``, ``share_amount`` and ``share_percentage`` (a
    percent).  Adds ``rescaled``.
    """
    w = Window.partitionBy("symbol")
    total_pct = F.sum(F.coalesce(F.col("share_percentage"), F.lit(0.0))).over(w)
    total_amt = F.sum("share_amount").over(w)
    over = total_pct > 100.5
    return rows.withColumn("rescaled", over).withColumn(
        "share_percentage",
        F.when(over, F.try_divide(F.lit(100.0) * F.col("share_amount"), total_amt)).otherwise(F.col("share_percentage")),
    )


def consolidate_by_name(rows: DataFrame) -> DataFrame:
    """Staging consolidation: sum holders of one company sharing an exact name.

    Type and link are the first non-null values in list order.
    """
    def first_non_null(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("pos")))

    return rows.where(F.col("name").isNotNull()).groupBy("symbol", "name").agg(
        F.sum("share_amount").alias("share_amount"),
        F.sum("share_percentage").alias("share_percentage"),
        first_non_null("type").alias("type"),
        first_non_null("linked_symbol").alias("linked_symbol"),
    )


def consolidate_by_name_type(rows: DataFrame) -> DataFrame:
    """Profile-refresh consolidation by symbol, lower-cased name and type.

    Amount and stake are summed; name and link are the first non-null values
    in list order.  Rows with a null name or type are dropped.
    """
    def first_non_null(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("pos")))

    keyed = rows.where(F.col("name").isNotNull() & F.col("type").isNotNull())
    return keyed.groupBy("symbol", F.lower("name").alias("lname"), "type").agg(
        first_non_null("name").alias("name"),
        F.sum("amount").alias("share_amount"),
        F.sum("stake").alias("share_percentage"),
        first_non_null("linked_symbol").alias("linked_symbol"),
        F.min("pos").alias("pos"),
    ).drop("lname")


def investor_portfolios(rows: DataFrame) -> DataFrame:
    """Each investor's companies, how many it controls, and its largest stake.

    Investors are told apart by the match key of their name, so case, punctuation and
    word order do not matter.  Stakes listed apart in one company are added up.
    """
    percent = read_decimal(F.regexp_replace(F.col("raw.Persentase"), "%", ""))
    named = first_copies(rows).select("symbol", match_key("raw_name").alias("investor"), percent.alias("percent"))
    per = named.where(~F.col("investor").isin("", "0")).groupBy("investor", "symbol").agg(
        F.round(F.sum("percent") / 100, 8).cast("double").alias("stake"))
    top = F.min_by(F.struct("symbol", "stake"), F.when(F.col("stake").isNotNull(), F.struct(-F.col("stake"), "symbol")))
    return per.groupBy("investor").agg(
        F.count("*").alias("companies"), F.count_if(F.col("stake") > 0.5).alias("controlled"), top.alias("top")
    ).select("investor", "companies", "controlled", F.col("top.symbol").alias("top_symbol"), F.col("top.stake").alias("top_stake"))


def register(latest: DataFrame, latest_stored: DataFrame) -> DataFrame:
    """Current holders of every company: those of its latest payload, else the stored ones.

    Elements equal in all their fields count once; positions are those in the list.
    """
    landed = latest.select("symbol", get_list(F.col("doc"), "PemegangSaham").alias("landed"))
    both = landed.join(latest_stored.select("symbol", "shareholders"), "symbol", "full")
    # Equal elements have equal JSON text, which works for both shapes.
    new = F.transform("landed", lambda e: F.when(e.isNotNull(), F.struct(
        strip_ws(e["Nama"]).alias("name"), parse_share_amount(e["Jumlah"]).alias("amount"),
        parse_stake(e["Persentase"]).alias("stake"), F.to_json(e).alias("same"))))
    old = F.transform("shareholders", lambda e: F.when(e.isNotNull(), F.struct(
        e["name"].alias("name"), e["share_amount"].cast("double").alias("amount"),
        e["share_percentage"].cast("double").alias("stake"), F.to_json(e).alias("same"))))
    from_payload = F.coalesce(F.size("landed") > 0, F.lit(False))
    rows = both.select("symbol", F.when(from_payload, "payload").otherwise("stored").alias("source"),
                       F.posexplode(F.when(from_payload, new).otherwise(old)).alias("pos", "e")).where("e is not null")
    first = F.row_number().over(Window.partitionBy("symbol", "e.same").orderBy("pos"))
    return rows.withColumn("_n", first).where("_n = 1").select(
        "symbol", F.col("pos").cast("int").alias("pos"), "e.name", "e.amount", "e.stake", "source")
