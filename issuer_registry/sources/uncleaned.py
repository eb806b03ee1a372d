"""Shareholder lists that earlier refreshes set aside because they could not be cleaned.

Some of these lists were corrected by hand in part, so one list can hold two kinds of holders:
cleaned ones in the shape of the profile table, and raw ones with every value as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.sources.staged import decode_array

# Every scalar is read as text, so that one unexpected value does not lose the list.
MIXED_HOLDER = ("struct<name string, type string, share_amount string, share_percentage string, symbol string, "
                "share_amount_new string, share_percentage_new string>")


def current_lists(uncleaned: DataFrame) -> DataFrame:
    """The list each symbol set aside last (``saved_at``, then ``save_id``).

    Columns: ``symbol``, ``saved_at``, ``shareholders`` (the text) and ``elements``, which is null where
    the text is no JSON array.
    """
    last = F.max_by(F.struct("saved_at", "shareholders"), F.struct("saved_at", "save_id"))
    rows = uncleaned.where("symbol is not null").groupBy("symbol").agg(last.alias("r")).select("symbol", "r.*")
    return rows.withColumn("elements", decode_array("shareholders", "array<variant>"))


def mixed_holders(current: DataFrame) -> DataFrame:
    """One row per element that is an object: ``symbol``, ``pos`` (from 0) and ``raw``, its fields as text."""
    rows = current.select("symbol", F.posexplode("elements").alias("pos", "e"))
    return rows.select("symbol", F.col("pos").cast("int").alias("pos"), F.try_variant_get("e", "$", MIXED_HOLDER).alias("raw")).where("raw is not null")
