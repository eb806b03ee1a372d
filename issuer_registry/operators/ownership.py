"""Company-to-company ownership derived from linked holder names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.runtime import cut_lineage


def ownership_edges(linked_holders: DataFrame) -> DataFrame:
    """One row per (owner, owned): summed stake and number of holder rows.

    ``linked_holders`` carries ``symbol`` (the owned company), ``linked_symbol``
    and ``stake``.
    """
    linked = linked_holders.where(F.col("linked_symbol").isNotNull())
    return linked.groupBy(F.col("linked_symbol").alias("owner"), F.col("symbol").alias("owned")).agg(
        F.sum("stake").alias("stake"), F.count(F.lit(1)).cast("int").alias("holdings")
    )


def cross_holdings(edges: DataFrame) -> DataFrame:
    """Pairs a < b where a holds b and b holds a."""
    e = edges.where(F.col("owner") != F.col("owned"))
    ab = e.where(F.col("owner") < F.col("owned")).select(
        F.col("owner").alias("a"), F.col("owned").alias("b"), F.col("stake").alias("stake_ab")
    )
    ba = e.where(F.col("owner") > F.col("owned")).select(
        F.col("owned").alias("a"), F.col("owner").alias("b"), F.col("stake").alias("stake_ba")
    )
    return ab.join(ba, ["a", "b"])


def majority_parents(edges: DataFrame) -> DataFrame:
    """Each company's majority owner: stake > 0.5, largest first, then lowest symbol."""
    e = edges.where((F.col("owner") != F.col("owned")) & (F.col("stake") > 0.5))
    return e.groupBy("owned").agg(
        F.min_by("owner", F.struct(-F.col("stake"), F.col("owner"))).alias("parent")
    )


def ultimate_owner(companies: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow majority parents upward from every company.

    Each round extends every unfinished walk by one parent with an equi-join
    on the company, so the work per round is one row per unfinished walk; the
    loop ends when no walk moved, which it must, as no walk visits a company
    twice.  Finished walks are set aside.  A walk stops at a company with no parent or
    at a parent already on its path (``cyclic``).
    """
    # The parent table is derived from the whole payload table; write it once
    # so that each round joins files instead of recomputing it.
    parents = cut_lineage(majority_parents(edges), "owner-parents")
    state = companies.select(
        "symbol",
        F.col("symbol").alias("current"),
        F.lit(0).alias("depth"),
        F.array("symbol").alias("path"),
        F.lit(False).alias("done"),
        F.lit(False).alias("cyclic"),
    )
    finished = None
    while True:
        nxt = state.withColumnRenamed("current", "owned").join(parents, "owned", "left")
        stop_none = F.col("parent").isNull()
        stop_cycle = F.array_contains("path", F.col("parent"))
        moving = ~F.col("done") & ~stop_none & ~stop_cycle
        state = nxt.select(
            "symbol",
            F.when(moving, F.col("parent")).otherwise(F.col("owned")).alias("current"),
            F.when(moving, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(moving, F.array_append("path", F.col("parent"))).otherwise(F.col("path")).alias("path"),
            (F.col("done") | ~moving).alias("done"),
            (F.col("cyclic") | (~F.col("done") & ~stop_none & stop_cycle)).alias("cyclic"),
        )
        state = cut_lineage(state, "owner-walk")
        ended = state.where("done")
        finished = ended if finished is None else finished.unionByName(ended)
        state = state.where("not done")
        if state.isEmpty():
            break
    return finished.select("symbol", F.col("current").alias("ultimate_owner"), "depth", "cyclic")


