"""The filter audit against its SQL statement and against removing rows filter by filter.

All texts are made up for the test.
"""

from __future__ import annotations

from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from issuer_registry.llm import filter_audit, jobs, statements

SCHEMA = "doc_id long, text string, lang string, id int, part string, failed string"


def rows():
    words = " ".join(f"w{i}é" for i in range(120))
    texts = [words, words, words.upper(), "few words", "", None, "a # b", "A" * 50, f"{words} {words}", f"{words} {words}", "x " * 3000, words + " |", "few words", None]
    return [(i, t, ["en", None, "de", ""][i % 4], 7, "x", "y") for i, t in enumerate(texts)] + [
        (3, "few words", "en", 7, "x", "y"), (4, words, "en", 7, "x", "y"), (None, words, "en", 7, "x", "y"), (None, "only here", None, 7, "x", "y")]


def step_by_step(texts, good, toxic):
    """Remove rows one filter after the other, in every order."""
    out, shares = {}, {}
    ids = {}
    for i, text, *_ in texts:
        if i is not None:
            ids[text or ""] = min(i, ids.get(text or "", i))

    def fails(i, text):
        text, found = text or "", (text or "").split()
        return {"A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found), "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                "D": any(c in "#$%&*|" for c in text), "E": i is not None and i > ids[text]}

    tested = [(i, lang or "", fails(i, text)) for i, text, lang, *_ in texts]
    for order in permutations("ABCDE"):
        for part in {p for _, p, _ in tested}:
            left = [(i, f) for i, p, f in tested if p == part]
            whole = list(left)
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if f[name]]
                failing = sum(f[name] for _, f in whole)
                left = [(i, f) for i, f in left if not f[name]]
                only = sum(f[name] and sum(f.values()) == 1 for _, f in whole)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), only, sum(i in good for i in gone), sum(i in toxic for i in gone)]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_effects_of_each_order(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    labels = spark.createDataFrame([(1, True, False), (3, True, None), (3, False, True), (7, None, True), (None, True, True), (999, True, True)], "id long, good boolean, toxic boolean")
    got = filter_audit.audit_orders(filter_audit.apply_filters(docs), labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == step_by_step(rows(), {1, 3}, {3, 7})
    assert filter_audit.audit_orders(filter_audit.apply_filters(docs.where("doc_id < 0")), labels).count() == 0


def test_sketch_clears_only_unique_texts(spark, monkeypatch):
    marks = spark.range(0, 5000).select(F.xxhash64("id").alias("mark"))
    both = marks.union(marks.limit(300))
    again = {r.mark for r in marks.limit(300).collect()}
    found = {r.mark for r in both.where(filter_audit.maybe_repeated(both)("mark")).collect()}
    assert again <= found and len(found) < 400
    # A sketch that is too small clears less, and never a repeated text.
    monkeypatch.setattr(filter_audit, "_SEGMENT", 1 << 10)
    monkeypatch.setattr(filter_audit, "MOST_COUNTERS", 1 << 12)
    assert again <= {r.mark for r in both.where(filter_audit.maybe_repeated(both)("mark")).collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_statement(spark, tables, folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables[folder]}/{name}.parquet')")
    got = jobs.filter_interactions(spark, tables[folder])
    want = con.execute(statements.FILTER_INTERACTIONS)
    assert [c[0] for c in want.description] == got.columns
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())
