"""Versioned writes of the profile table and its side outputs.

Each run writes a new version folder and never modifies an earlier one, so
the table as it was before a run stays readable (the snapshot) and a failed
run leaves no partial table behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_id(now: dt.datetime | None = None) -> str:
    """Timestamp label of a run, in UTC."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ")


def write_version(df: DataFrame, table_root: str, run: str) -> str:
    """Write ``df`` as Parquet under ``<table_root>/version=<run>`` and return the path."""
    path = f"{table_root.rstrip('/')}/version={run}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON records (one file per partition) to a new folder."""
    df.write.mode("errorifexists").json(path)


def export_csv(encoded: DataFrame, folder: str, run: str) -> str:
    """Timestamped CSV export with a header; collections must already be JSON text.

    Quotes inside values are escaped by doubling, surrounding white space is
    kept and timestamps keep their microseconds and UTC offset.  A null and an
    empty text are both written as an empty cell.
    """
    path = f"{folder.rstrip('/')}/profiles-{run}"
    (
        encoded.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return path
