"""The staging table of shareholder and board lists, written as JSON text cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAGED_HOLDER = "array<struct<name string, share_amount double, share_percentage double, type string, symbol string>>"
STAGED_DIRECTOR = "array<struct<name string, position string, affiliation boolean>>"
STAGED_COMMISSIONER = "array<struct<name string, position string, independent boolean>>"


def decode_array(cell: Column | str, shape: str) -> Column:
    """A JSON array cell as typed records; null when null, unparsable or not an array."""
    c = F.col(cell) if isinstance(cell, str) else cell
    doc = F.try_parse_json(c)
    is_array = F.coalesce(F.schema_of_variant(doc).startswith("ARRAY"), F.lit(False))
    return F.when(is_array, F.try_variant_get(doc, "$", shape))


def current_staging(staged: DataFrame) -> DataFrame:
    """One row per symbol: the staging with the greatest ``staged_at``, cells decoded.

    Adds ``holders``, ``directors_s`` and ``commissioners_s`` (typed arrays, null
    when the cell could not be decoded) next to the raw cells.
    """
    cols = [c for c in staged.columns if c != "symbol"]
    best = staged.groupBy("symbol").agg(F.max_by(F.struct(*cols), F.col("staged_at")).alias("r"))
    out = best.select("symbol", *[F.col(f"r.{c}").alias(c) for c in cols])
    return out.select(
        "*",
        decode_array("shareholders", STAGED_HOLDER).alias("holders"),
        decode_array("directors", STAGED_DIRECTOR).alias("directors_s"),
        decode_array("commissioners", STAGED_COMMISSIONER).alias("commissioners_s"),
    )


def staged_holder_rows(current: DataFrame) -> DataFrame:
    """One row per staged shareholder of the current staging, repeats kept.

    Columns: ``symbol``, ``pos``, ``name``, ``share_amount``, ``share_percentage``
    (a percent), ``type``, ``linked_symbol``.
    """
    rows = current.select("symbol", F.posexplode("holders").alias("pos", "e"))
    return rows.select(
        "symbol", F.col("pos").cast("int").alias("pos"), "e.name", "e.share_amount", "e.share_percentage",
        "e.type", F.col("e.symbol").alias("linked_symbol"),
    )


def undecodable(current: DataFrame) -> DataFrame:
    """Symbols of the current staging whose shareholders cell could not be decoded."""
    return current.where(F.col("holders").isNull()).select("symbol", "shareholders")
