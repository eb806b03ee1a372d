"""Access to the landed tables by name under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "company_profiles",
    "profile_payloads",
    "listing_feed",
    "delisting_feed",
    "ipo_listings",
    "company_pages",
    "staged_holdings",
    "activity_glossary",
    "rename_exemptions",
    "listing_pages",
    "repeat_fetches",
    "uncleaned_holdings",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
