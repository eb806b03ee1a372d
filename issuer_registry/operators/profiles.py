"""Profile fields of the latest payloads and merges into the stored profile table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuer_registry.functions import vocab
from issuer_registry.functions.numbers import plain_decimal
from issuer_registry.functions.text import company_case, company_suffix, null_sentinels, strip_ws
from issuer_registry.sources.feeds import iso_date
from issuer_registry.sources.payloads import first_profile, profile_field, profile_field_any_case

# Contact fields of the profile table and the payload keys they come from.
CONTACT_FIELDS = {
    "address": "Alamat",
    "email": "Email",
    "phone": "Telepon",
    "fax": "Fax",
    "NPWP": "NPWP",
    "website": "Website",
    "register": "BAE",
}

CODE_DEFAULTS = {"yf_currency": -1, "wsj_format": -1, "current_source": -1}


def project_fields(latest: DataFrame) -> DataFrame:
    """Typed, cleaned profile columns of each latest usable payload.

    Columns: ``symbol``, ``company_name``, ``listing_board``, ``listing_date``,
    ``sub_sector_id``, ``industry``, ``sub_industry``, the contact fields and
    ``label`` (the raw subsector text).
    """
    fp = first_profile(latest)
    p = F.col("p")
    name = company_suffix(company_case(strip_ws(profile_field(p, "NamaEmiten"))))
    label = profile_field_any_case(p, "SubSektor")
    if "sub_sector_key" in latest.columns:
        label = F.when(F.col("sub_sector_key").isNotNull(), profile_field(p, F.col("sub_sector_key"))).otherwise(label)
    contacts = [null_sentinels(profile_field(p, key)).alias(col) for col, key in CONTACT_FIELDS.items()]
    return fp.select(
        "symbol",
        name.alias("company_name"),
        strip_ws(profile_field(p, "PapanPencatatan")).alias("listing_board"),
        iso_date(profile_field(p, "TanggalPencatatan")).alias("listing_date"),
        vocab.sub_sector_id(label).alias("sub_sector_id"),
        strip_ws(profile_field(p, "Industri")).alias("industry"),
        strip_ws(profile_field(p, "SubIndustri")).alias("sub_industry"),
        *contacts,
        label.alias("label"),
    )


def upsert_non_null(stored: DataFrame, incoming: DataFrame, fields, as_of: dt.datetime) -> DataFrame:
    """Merge ``incoming`` into ``stored`` by symbol; a null never overwrites.

    Output: one row per stored or incoming symbol with all columns of ``stored``, of
    which only ``fields`` change, ``updated_on`` (``as_of`` for incoming symbols) and ``is_new``.
    Merging the same input twice gives the same rows.
    """
    i = incoming.select("symbol", *[F.col(c).alias(f"i_{c}") for c in fields], F.lit(True).alias("_incoming"))
    j = stored.withColumn("_stored", F.lit(True)).join(i, "symbol", "full")
    merged = {c: F.coalesce(F.col(f"i_{c}"), F.col(c)) for c in fields}
    merged["updated_on"] = F.when(F.col("_incoming"), F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_on"))
    return j.select(*[merged.get(c, F.col(c)).alias(c) for c in stored.columns], F.col("_stored").isNull().alias("is_new"))


def upsert_rows(target: DataFrame, rows: DataFrame, key: str = "symbol") -> DataFrame:
    """Insert or replace whole rows by ``key``: a key in ``rows`` takes that
    row as it is, nulls included; other target rows stay.  Columns missing
    from ``rows`` become null in its rows."""
    kept = target.join(rows.select(key).distinct(), key, "left_anti")
    return kept.unionByName(rows, allowMissingColumns=True)


def patch_non_null(base: DataFrame, patch: DataFrame, key: str = "symbol", add_rows: bool = False) -> DataFrame:
    """Cell-wise update of ``base`` by ``patch``: a patch value replaces the base
    value unless it is null.  Patch columns absent from base are added.

    With ``add_rows``, patch rows absent from base are added as well, and ``is_new`` marks them."""
    pcols = [c for c in patch.columns if c != key]
    p = patch.select(key, *[F.col(c).alias(f"_p_{c}") for c in pcols])
    j = base.withColumn("_stored", F.lit(True)).join(p, key, "full" if add_rows else "left")
    out = [F.col(key)]
    for c in base.columns:
        if c == key:
            continue
        out.append(F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in pcols else F.col(c))
    out += [F.col(f"_p_{c}").alias(c) for c in pcols if c not in base.columns]
    if add_rows:
        out.append(F.col("_stored").isNull().alias("is_new"))
    return j.select(*out)


def fill_defaults(profiles: DataFrame, rows: Column | None = None) -> DataFrame:
    """-1 for the three source codes and true for ``nologo`` where null, in all rows or only in ``rows``."""
    default = lambda v: F.lit(v) if rows is None else F.when(rows, F.lit(v))
    out = profiles
    for c, v in CODE_DEFAULTS.items():
        out = out.withColumn(c, F.coalesce(F.col(c).cast("int"), default(v)))
    return out.withColumn("nologo", F.coalesce(F.col("nologo"), default(True))).withColumn(
        "sub_sector_id", F.col("sub_sector_id").cast("int")
    )


def small_stakes_text(latest: DataFrame) -> DataFrame:
    """Stored stakes between 0 and 0.0001 written as plain decimals."""
    rows = latest.select("symbol", F.posexplode("shareholders").alias("pos", "e"))
    small = rows.where((F.col("e.share_percentage") > 0) & (F.col("e.share_percentage") < 0.0001))
    return small.select("symbol", F.col("pos").cast("int").alias("pos"), plain_decimal("e.share_percentage").alias("text"))


def children_json(col: Column | str, drop_null_link: bool = False) -> Column:
    """A nested collection as JSON text, keeping null fields.

    With ``drop_null_link`` a null ``symbol`` (the link, the last field of a
    holder record) is left out.  A null collection stays null.
    """
    text = F.to_json(col, {"ignoreNullFields": "false"})
    if drop_null_link:
        text = F.regexp_replace(text, r',"symbol":null\}', "}")
    return text


def encode_collections(latest: DataFrame) -> DataFrame:
    """Each stored row's five collections and alias list as JSON text."""
    return latest.select(
        "symbol",
        children_json("shareholders", drop_null_link=True).alias("shareholders"),
        children_json("directors").alias("directors"),
        children_json("commissioners").alias("commissioners"),
        children_json("audit_committees").alias("audit_committees"),
        children_json("subsidiaries").alias("subsidiaries"),
        children_json("alias").alias("alias"),
    )


def prefer_source(scope: DataFrame, json_names: DataFrame, html_names: DataFrame, stored: DataFrame) -> DataFrame:
    """Per symbol of ``scope``, the first source holding its profile: payload,
    page, stored row.  Each source frame has ``symbol`` and ``company_name``."""
    j = json_names.select("symbol", F.col("company_name").alias("j"), F.lit(True).alias("has_j"))
    h = html_names.select("symbol", F.col("company_name").alias("h"), F.lit(True).alias("has_h"))
    s = stored.select("symbol", F.col("company_name").alias("s"), F.lit(True).alias("has_s"))
    out = scope.select("symbol").distinct().join(j, "symbol", "left").join(h, "symbol", "left").join(s, "symbol", "left")
    source = (
        F.when(F.col("has_j").isNotNull(), F.lit("json"))
        .when(F.col("has_h").isNotNull(), F.lit("html"))
        .when(F.col("has_s").isNotNull(), F.lit("stored"))
        .otherwise(F.lit("none"))
    )
    name = (
        F.when(source == "json", F.col("j")).when(source == "html", F.col("h")).when(source == "stored", F.col("s"))
    )
    return out.select("symbol", source.alias("source"), name.alias("company_name"))
