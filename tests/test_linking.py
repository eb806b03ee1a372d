"""Fuzzy linking: the prefix-filtered search finds what a brute-force search finds."""

from __future__ import annotations

import itertools

from compare import broadcast_lines
from pyspark.sql import functions as F

from issuer_registry import jobs
from issuer_registry.functions.similarity import name_score
from issuer_registry.operators import linking
from issuer_registry.runtime import cut_lineage


def processed(s):
    import re

    return " ".join(re.sub(r"\W+", " ", s.lower()).split())


def test_exact_search_equals_brute_force(spark):
    # Company names and mentions are made up for the test, with near copies and typos.
    companies = ["PT Maju Jaya Tbk", "PT Maju Jaya Abadi Tbk", "PT Sinar Terang Tbk", "PT Sumber Alam Tbk",
                 "PT Bank Rakyat Tbk", "PT Ab Tbk", "PT Kurnia Sejahtera Tbk"]
    mentions = ["PT. Maju Jaya, Tbk", "Maju Jya Tbk", "SINAR TERANG TBK", "PT Sumber Alam Lestari Tbk",
                "Bank Rakyat Tbk PT", "Ab Tbk", "pt kurnia sejahtra tbk", "Unrelated Holder", "PT Ac Tbk", "x"]
    choices = spark.createDataFrame([(c, f"S{i}") for i, c in enumerate(companies)], "choice string, symbol string")
    m = spark.createDataFrame([(x,) for x in mentions], "mention string")
    got = {r["mention"]: r["fuzzy_symbol"] for r in linking.best_matches(m, choices, 90).collect()}

    want = {}
    for x in mentions:
        scored = [(name_score(processed(x), processed(c)), f"S{i}") for i, c in enumerate(companies)]
        best = max((s for s in scored if s[0] >= 90), key=lambda s: (s[0], [-ord(ch) for ch in s[1]]), default=None)
        if best:
            want[x] = min(sym for score, sym in scored if score == best[0])
    assert got == want


def test_blocked_search_finds_subset_of_exact(spark):
    companies = ["PT Alpha Beta Tbk", "PT Gamma Delta Tbk"]
    choices = spark.createDataFrame([(c, f"S{i}") for i, c in enumerate(companies)], "choice string, symbol string")
    m = spark.createDataFrame([("PT Alpha Beta Tbk",), ("PT Gama Delta Tbk",)], "mention string")
    exact = {tuple(r) for r in linking.best_matches(m, choices, 90).select("mention", "fuzzy_symbol").collect()}
    blocked = {tuple(r) for r in linking.best_matches(m, choices, 90, exact_search=False)
               .select("mention", "fuzzy_symbol").collect()}
    assert blocked <= exact
    assert ("PT Alpha Beta Tbk", "S0") in blocked


def test_exact_link_uses_highest_symbol_on_collision(spark):
    stored = spark.createDataFrame(
        [("A.JK", "PT Satu Dua Tbk"), ("B.JK", "Dua Satu"), ("C.JK", None), ("D.JK", "PT")],
        "symbol string, company_name string",
    )
    idx = linking.name_index(stored)
    rows = {r["key"]: (r["symbol"], r["companies"]) for r in idx.collect()}
    assert rows == {"dua satu": ("B.JK", 2)}
    mentions = spark.createDataFrame([("X.JK", 0, "satu, dua"), ("X.JK", 1, None), ("X.JK", 2, "tiga")],
                                     "symbol string, pos int, name string")
    out = {r["pos"]: r["linked_symbol"] for r in linking.link_exact(mentions, idx).collect()}
    assert out == {0: "B.JK", 1: None, 2: None}


def test_no_pairs_share_nothing(spark):
    # Names with no trigram in common are never paired.
    choices = spark.createDataFrame([("aaa", "S0")], "choice string, symbol string")
    m = spark.createDataFrame([("zzz",)], "mention string")
    assert linking.fuzzy_candidates(m, choices, 90).count() == 0
    assert list(itertools.islice([F], 1))


def test_exact_search_equals_all_pairs_on_tables(spark, tables):
    """Over a whole table set, the candidate search links exactly what scoring
    every (mention, company) pair links."""
    from issuer_registry import jobs

    root = tables["sf0.01"]
    latest_st = jobs.latest_profiles(spark, root)
    choices = linking.company_choices(latest_st)
    subs = jobs._subsidiary_rows(spark, root).select(F.col("name").alias("mention")).where(F.col("mention").isNotNull())
    mentions = subs.distinct()
    got = {(r["mention"], r["fuzzy_symbol"]) for r in linking.best_matches(mentions, choices, 90).collect()}

    m = [(r["mention"], r["p"]) for r in mentions.select("mention", linking.processed("mention").alias("p")).collect()]
    c = [(r["symbol"], r["p"]) for r in choices.select("symbol", linking.processed("choice").alias("p")).collect()]
    want = set()
    for name, mp in m:
        if not mp:
            continue
        scored = [(name_score(mp, cp), sym) for sym, cp in c if cp]
        ok = [x for x in scored if x[0] >= 90]
        if ok:
            top = max(s for s, _ in ok)
            want.add((name, min(sym for s, sym in ok if s == top)))
    assert got == want


def test_rarest_segments_are_disjoint_and_cheapest():
    import itertools
    import random

    from issuer_registry.functions.segments import rarest_segments

    rng = random.Random(7)
    for _ in range(200):
        n = rng.randint(1, 9)
        parts = rng.randint(1, n)
        longest = rng.randint(1, 4)
        cost = {(s, ln): rng.randint(0, 9) for s in range(1, n + 1) for ln in range(1, longest + 1) if s + ln - 1 <= n}
        got = rarest_segments(n, parts, cost, longest)
        assert len(got) == parts
        ends = [(g["start"], g["start"] + g["len"] - 1) for g in got]
        assert all(1 <= a <= b <= n and b - a + 1 <= longest for a, b in ends)
        assert all(ends[i][1] < ends[i + 1][0] for i in range(len(ends) - 1))
        total = sum(cost[(g["start"], g["len"])] for g in got)
        best = min(
            sum(cost[c] for c in combo)
            for combo in itertools.combinations(sorted(cost), parts)
            if all(combo[i][0] + combo[i][1] - 1 < combo[i + 1][0] for i in range(parts - 1))
        )
        assert total == best


def test_blocked_search_finds_all_links_of_exact(spark):
    import random

    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeiou") for _ in range(rng.randint(3, 9)))
    names = [f"PT {word()} {word()} {word()} Tbk" for _ in range(150)]
    edited = []
    for name in names * 3:
        letters = list(name)
        for _ in range(rng.randint(1, 3)):
            letters[rng.randrange(3, len(letters))] = rng.choice("xyzabc")
        edited.append("".join(letters))
    choices = spark.createDataFrame([(n, f"S{i}") for i, n in enumerate(names)], "choice string, symbol string")
    mentions = spark.createDataFrame([(n,) for n in edited], "mention string")
    found = [{tuple(r) for r in linking.best_matches(mentions, choices, 90, exact_search=e).collect()} for e in (True, False)]
    assert found[0] == found[1] and len(found[0]) > 200


def test_names_that_share_most_words_are_linked(spark):
    # Made-up names: the score counts the shared words alone where few others stand beside them.
    companies = ["PT Maju Jaya Sejahtera Tbk Investama", "PT Sinar Baru Tbk", "PT Abadi Nusantara Karya Tbk"]
    mentions = {"PT Maju Jaya Sejahtera Tbk X": 0, "Tbk Sejahtera PT Jaya Maju Q": 0, "PT Sinar Lama Tbk": None,
                "PT Abadi Nusantara Karya Tbk Group": 2, "Karya Nusantara Abadi PT Tbk Utama": 2}
    assert round(name_score(processed(list(mentions)[0]), processed(companies[0]))) == 91
    choices = spark.createDataFrame([(c, f"S{i}") for i, c in enumerate(companies)], "choice string, symbol string")
    names = spark.createDataFrame([(m,) for m in mentions], "mention string")
    for exact in (True, False):
        found = {r.mention: r.fuzzy_symbol for r in linking.best_matches(names, choices, 90, exact_search=exact).collect()}
        assert found == {m: f"S{i}" for m, i in mentions.items() if i is not None}


def test_both_searches_equal_all_pairs_on_reordered_and_changed_names(spark):
    import random

    rng = random.Random(11)
    pool = ["".join(rng.choice("abcdeiou") for _ in range(rng.randint(1, 8))) for _ in range(60)] + ["pt", "tbk"] * 12
    name = lambda: " ".join(rng.choice(pool) for _ in range(rng.randint(1, 6)))
    companies = sorted({name() for _ in range(250)})
    mentions = set()
    for base in companies:
        words = base.split()
        rng.shuffle(words)
        mentions |= {" ".join(words), " ".join(words + [rng.choice("xyz")]), " ".join(words[1:] + [rng.choice(pool)]) or "x", base + rng.choice(pool)}
    choices = spark.createDataFrame([(c, f"S{i:03}") for i, c in enumerate(companies)], "choice string, symbol string")
    names = spark.createDataFrame([(m,) for m in mentions], "mention string")
    want = {}
    for m in mentions:
        scored = [(-name_score(processed(m), processed(c)), f"S{i:03}") for i, c in enumerate(companies)]
        if min(scored)[0] <= -90:
            want[m] = min(scored)[1]
    for exact in (True, False):
        assert {r.mention: r.fuzzy_symbol for r in linking.best_matches(names, choices, 90, exact_search=exact).collect()} == want


def test_many_similar_companies_give_each_name_few_pairs(spark):
    # Made-up names that differ in two letters, so that nearly every pair of them is similar enough.
    import string

    codes = [a + b for a in string.ascii_lowercase for b in string.ascii_lowercase]
    choices = spark.createDataFrame([(f"PT Sumber {c} Makmur Sejahtera Tbk", f"S{i:03}") for i, c in enumerate(codes[::2])], "choice string, symbol string")
    mentions = spark.createDataFrame([(f"PT Sumber {c} Makmur Sejahtera Tbk",) for c in codes[1::2]], "mention string")
    for exact in (True, False):
        pairs = linking.fuzzy_candidates(mentions, choices, 90, exact_search=exact)
        assert pairs.select("mention").distinct().count() == len(codes) // 2
        assert pairs.count() <= 2 * len(codes)


def test_copied_index_is_not_broadcast(spark):
    index = spark.createDataFrame([("satu", "A.JK", 1)], "key string, symbol string, companies long")
    mentions = spark.createDataFrame([("X.JK", 0, "satu")], "symbol string, pos int, name string")
    linked = linking.link_exact(mentions, index)
    assert [r["linked_symbol"] for r in linked.collect()] == ["A.JK"]
    assert "Broadcast" not in linked._jdf.queryExecution().executedPlan().toString()


def test_block_search_equals_scoring_all_pairs():
    # Made-up names, a few of them longer than one integer has bits.
    import random

    import pandas as pd

    from issuer_registry.functions.similarity import indel_ratio
    from issuer_registry.functions.spelling_search import closest_names

    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abeikqz7_") for _ in range(rng.randint(1, 9)))
    companies = sorted({" ".join(word() for _ in range(rng.choice([1, 2, 3, 4, 14]))) for _ in range(150)})
    names = set()
    for company in companies * 2:
        letters = list(company)
        for _ in range(rng.randint(0, 3)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "a", "q", "zz"])
        names.add(" ".join("".join(letters).split()) or "x")
    turn = lambda name: " ".join(sorted(name.split()))
    frame = lambda some: pd.DataFrame({"proc": some, "ordered": [turn(n) for n in some]})
    want = {}
    for name in names:
        near = [c for c in companies if abs(len(c) - len(name)) <= 0.1 * (len(c) + len(name)) + 1e-9]
        scored = [(-max(indel_ratio(name, c), 0.95 * indel_ratio(turn(name), turn(c))), c) for c in near]
        if scored and min(scored)[0] <= -90:
            want[name] = min(scored)[1]
    assert len(want) > 150 and max(map(len, want)) > 64
    for rare in (False, True):
        found = closest_names(frame(sorted(names)), frame(companies).assign(symbol=companies), 90, 0.95, rare)
        assert dict(zip(found["proc"], found["choice_proc"])) == want


def test_links_write_only_the_columns_they_need(spark, tables, monkeypatch):
    written = {}

    def recorded(df, label):
        written[label] = df.columns
        return cut_lineage(df, label)

    monkeypatch.setattr(jobs, "cut_lineage", recorded)
    jobs.link_holders_fuzzy_blocked(spark, tables["sf0.001"])
    assert written["links-stored"] == ["symbol", "company_name"]


def test_distinct_names_link_alike_without_copies_of_the_index(spark):
    # Company names made up for the test.
    index = linking.name_index(spark.createDataFrame([("AAAA.JK", "PT Maju Jaya Tbk"), ("BBBB.JK", None)], "symbol string, company_name string"))
    names = spark.createDataFrame([("Jaya Maju",), ("PT MAJU JAYA",), ("Maju Jaya Abadi",), ("PT",)], "name string")
    linked = {r["name"]: r["linked_symbol"] for r in linking.link_exact(names, index, shares=1).collect()}
    assert linked == {"Jaya Maju": "AAAA.JK", "PT MAJU JAYA": "AAAA.JK", "Maju Jaya Abadi": None, "PT": None}


def test_search_puts_the_words_of_a_block_in_order_itself():
    # Company names made up for the test.
    import pandas as pd

    from issuer_registry.functions.spelling_search import name_search

    names = pd.DataFrame({"proc": ["jaya majuu pt tbk", "pt sinar abadi tbk"]})
    companies = pd.DataFrame({"proc": ["pt maju jaya tbk", "pt sinar abadi tbk"], "symbol": ["AAAA.JK", "BBBB.JK"]})
    for rare in (False, True):
        found = name_search(90, 0.95, rare)(names, companies)
        assert dict(zip(found["proc"], found["choice_proc"])) == {"jaya majuu pt tbk": "pt maju jaya tbk", "pt sinar abadi tbk": "pt sinar abadi tbk"}


def test_search_broadcasts_neither_words_nor_names(spark, monkeypatch):
    written = {}

    def recorded(df, label):
        written[label] = broadcast_lines(df)
        return cut_lineage(df, label)

    monkeypatch.setattr(linking, "cut_lineage", recorded)
    # Names made up for the test.
    mentions = spark.createDataFrame([("PT Sinar Laut Tbk", "A"), ("PT Laut Sinar Tbk", "B")], "mention string, symbol string")
    choices = spark.createDataFrame([("PT Sinar Laut Tbk", "AAAA.JK")], "choice string, symbol string")
    best = cut_lineage(linking.best_matches(mentions.select("mention"), choices), "best")
    linked = linking.link_fuzzy(mentions.select("symbol", F.col("mention").alias("name"), F.lit(None).cast("string").alias("linked_symbol")), best)
    assert {r.symbol: r.linked_symbol for r in linked.collect()} == {"A": "AAAA.JK", "B": "AAAA.JK"}
    assert written["name-words"] == []
    assert not [line for line in broadcast_lines(linking.fuzzy_candidates(mentions, choices, 90)) if "/names-" in line]
    assert not [line for line in broadcast_lines(linked) if "/best-" in line]
