"""The stored profile table: schema, one current row per symbol, stored boards."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

HOLDER_FIELDS = (
    "struct<name string, type string, share_amount double, share_percentage double, symbol string>"
)
DIRECTOR_FIELDS = "struct<name string, position string, affiliated string>"
COMMISSIONER_FIELDS = "struct<name string, position string, independent string>"
AUDIT_FIELDS = "struct<name string, position string>"
SUBSIDIARY_FIELDS = (
    "struct<name string, business_activity string, total_assets double, location string, currency string, "
    "percentage double, operation_status string, commercial_year string, symbol string>"
)

# The 26 columns of the profile table, in their stored order.
PROFILE_DDL = (
    "symbol string, company_name string, address string, email string, phone string, fax string, "
    "NPWP string, website string, listing_date date, listing_board string, sub_sector_id int, "
    "industry string, sub_industry string, register string, "
    f"shareholders array<{HOLDER_FIELDS}>, directors array<{DIRECTOR_FIELDS}>, "
    f"commissioners array<{COMMISSIONER_FIELDS}>, audit_committees array<{AUDIT_FIELDS}>, "
    "delisting_date date, nologo boolean, yf_currency int, wsj_format int, current_source int, "
    f"updated_on timestamp, alias array<string>, subsidiaries array<{SUBSIDIARY_FIELDS}>"
)
PROFILE_COLUMNS = (
    "symbol", "company_name", "address", "email", "phone", "fax", "NPWP", "website", "listing_date",
    "listing_board", "sub_sector_id", "industry", "sub_industry", "register", "shareholders", "directors",
    "commissioners", "audit_committees", "delisting_date", "nologo", "yf_currency", "wsj_format",
    "current_source", "updated_on", "alias", "subsidiaries",
)


@functools.cache
def profile_schema() -> StructType:
    """The profile table's schema (parsed once a session exists)."""
    return StructType.fromDDL(PROFILE_DDL)


def conform(profiles: DataFrame) -> DataFrame:
    """Select the 26 profile columns in order; absent columns become typed nulls.

    A table that spells the commissioner column ``comissioners`` is read as
    ``commissioners``.
    """
    if "comissioners" in profiles.columns and "commissioners" not in profiles.columns:
        profiles = profiles.withColumnRenamed("comissioners", "commissioners")
    present = set(profiles.columns)
    cols = []
    for f in profile_schema().fields:
        if f.name in present:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return profiles.select(*cols)


def empty_profiles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], profile_schema())


def latest_stored(profiles: DataFrame, with_copies: bool = False, whole: bool = False) -> DataFrame:
    """One row per symbol: the copy with the greatest ``updated_on``.

    A null ``updated_on`` counts as the oldest; copies with equal
    ``updated_on`` are ordered by delisting date, then name, so the choice is
    deterministic.  ``max_by`` is partially
    aggregated per task, so a symbol stored many times never forms one large
    group.  With ``with_copies`` a ``copies`` column counts the stored rows.
    ``whole`` takes less memory where every column is used.
    """
    cols = [c for c in profiles.columns if c != "symbol"]
    # Lists are most of a row.  They are chosen apart from the other columns, by the same order, so that
    # Spark neither reads nor shuffles them where a caller leaves them out.
    people = [c for c in cols if c in ("directors", "commissioners") and not whole]
    lists = [c for c, kind in profiles.dtypes if kind.startswith("array") and c not in people and not whole]
    parts = {"r": [c for c in cols if c not in people + lists], "people": people, "lists": lists}
    of = {c: f"{part}.{c}" for part, columns in parts.items() for c in columns}
    order = F.struct(*[c for c in ("updated_on", "delisting_date", "company_name") if c in profiles.columns])
    aggs = [F.max_by(F.struct(*columns), order).alias(part) for part, columns in parts.items() if columns]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = profiles.groupBy("symbol").agg(*aggs)
    extra = ["copies"] if with_copies else []
    return out.select("symbol", *[F.col(of[c]).alias(c) for c in cols], *extra)


def active_symbols(latest: DataFrame) -> DataFrame:
    """Symbols whose current row has no delisting date."""
    return latest.where(F.col("delisting_date").isNull()).select("symbol")


def stored_boards(latest: DataFrame) -> DataFrame:
    """Stored commissioners followed by stored directors, one row per element.

    Columns: ``symbol``, ``pos`` (across the joined list), ``board``, ``name``,
    ``position``.  Null lists count as empty; null elements keep their position.
    """
    def tagged(col: str, board: str):
        return F.transform(
            F.coalesce(F.col(col), F.array()),
            lambda e: F.struct(
                F.lit(board).alias("board"), e.isNull().alias("missing"),
                e["name"].alias("name"), e["position"].alias("position"),
            ),
        )

    joined = F.concat(tagged("commissioners", "commissioner"), tagged("directors", "director"))
    rows = latest.select("symbol", F.posexplode(joined).alias("pos", "e"))
    return rows.where(~F.col("e.missing")).select(
        "symbol", F.col("pos").cast("int").alias("pos"), "e.board", "e.name", "e.position"
    )
