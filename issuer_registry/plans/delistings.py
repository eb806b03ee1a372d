"""Delisting sync: fill missing delisting dates of stored companies from the feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class DelistingSync:
    """Result of one sync: the next table, per-symbol outcomes and unknown codes."""

    table: DataFrame
    outcomes: DataFrame
    unknown: DataFrame

    def dates_set(self) -> int:
        return self.outcomes.where(F.col("outcome") == "set").count()


def apply_delistings(latest_stored: DataFrame, events: DataFrame) -> DelistingSync:
    """Set ``delisting_date`` from ``events`` only where the stored date is null.

    ``events`` has one row per symbol (``symbol``, ``delisting_date``).  The
    outcome is ``set`` when the event filled the date, ``kept`` when it met a
    stored date and ``none`` without an event.  Applying the same events again
    changes nothing.
    """
    ev = events.select("symbol", F.col("delisting_date").alias("_event"))
    j = latest_stored.join(ev, "symbol", "left")
    outcome = (
        F.when(F.col("_event").isNull(), F.lit("none"))
        .when(F.col("delisting_date").isNull(), F.lit("set"))
        .otherwise(F.lit("kept"))
    )
    table = j.withColumn("outcome", outcome).withColumn(
        "delisting_date", F.coalesce(F.col("delisting_date"), F.col("_event"))
    ).drop("_event")
    outcomes = table.select("symbol", "delisting_date", "outcome")
    unknown = events.join(latest_stored.select("symbol"), "symbol", "left_anti")
    return DelistingSync(table.drop("outcome"), outcomes, unknown)
