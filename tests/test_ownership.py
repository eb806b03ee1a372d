"""Ownership walks and cross holdings against brute-force walks on small edges."""

from __future__ import annotations

from issuer_registry.operators import ownership


def walk(edges, start):
    parents = {}
    for owner, owned, stake in edges:
        if owner != owned and stake is not None and stake > 0.5:
            cur = parents.get(owned)
            if cur is None or (stake, [-ord(c) for c in owner]) > (cur[1], [-ord(c) for c in cur[0]]):
                parents[owned] = (owner, stake)
    path, node = [start], start
    while node in parents:
        nxt = parents[node][0]
        if nxt in path:
            return node, len(path) - 1, True
        path.append(nxt)
        node = nxt
    return node, len(path) - 1, False


def test_ultimate_owner_matches_walk(spark):
    edges = [("B", "A", 0.6), ("C", "B", 0.7), ("D", "C", 0.3), ("E", "E", 0.9),
             ("F", "G", 0.8), ("G", "F", 0.8), ("H", "I", 0.55), ("J", "I", 0.55), ("K", "A", None)]
    df = spark.createDataFrame(edges, "owner string, owned string, stake double")
    companies = spark.createDataFrame([(c,) for c in "ABCDEFGHIJ"], "symbol string")
    got = {r["symbol"]: (r["ultimate_owner"], r["depth"], r["cyclic"])
           for r in ownership.ultimate_owner(companies, df).collect()}
    assert got == {c: walk(edges, c) for c in "ABCDEFGHIJ"}


def test_cross_holdings_pairs(spark):
    edges = [("A", "B", 0.1), ("B", "A", 0.2), ("A", "C", 0.3), ("C", "C", 0.4)]
    df = spark.createDataFrame(edges, "owner string, owned string, stake double")
    got = [tuple(r) for r in ownership.cross_holdings(df).collect()]
    assert got == [("A", "B", 0.1, 0.2)]

