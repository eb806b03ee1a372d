"""Spelling variants against comparing all pairs of words; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from issuer_registry.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(words: dict[str, int], times: int) -> dict[str, tuple]:
    """Every word with its form, root, count, near words and the form's count."""
    around = {w: [x for x in words if near(w, x)] for w in words}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= times * words[w]:
            form[w] = best
    out = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(around[w]), words.get(form.get(w)))
    return out


def vocabulary():
    rng = random.Random(2)
    found = {"aaaaa": 900, "aaaaaa": 400, "aaaaab": 100, "ßtraße": 50, "strasse": 50, "ÿÿÿÿÿ": 3, "ÿÿÿÿ": 9, "é" * 5000: 7, "é" * 4999: 3, "lonely": 3}
    for _ in range(250):
        word = "".join(rng.choice("abcdé÷") for _ in range(rng.randrange(5, 8)))
        found[word] = rng.randrange(3, 200)
    # A long chain of forms, each with twice the count of the one before.
    for i in range(12):
        found["z" * i + "y" * (12 - i)] = 3 << i
    return found


def test_variants(spark, monkeypatch):
    words = vocabulary()
    table = spark.createDataFrame([(w, n, 1) for w, n in words.items()], "word string, n long, form int").repartition(3)
    for times in (2, 5):
        assert {r.word: tuple(r)[1:] for r in spelling.spelling_variants(table, times).collect()} == grouped(words, times)
    assert spelling.spelling_variants(table.where("n < 0")).count() == 0
    # Filters that are too small let more edits pass, and the join removes them.
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 8)
    assert {r.word: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()} == grouped(words, 2)


def test_filters_have_no_false_negatives_and_remove_most_edits(spark):
    table = spark.createDataFrame(list(vocabulary().items()), "word string, n long")
    filters = spelling.vocabulary_filters(table)
    assert set(filters) == {len(w) for w in vocabulary()}
    pairs = {(r.a, r.b) for r in spelling.near_pairs(table).collect()}
    assert len(pairs) == sum(near(a, b) for a in vocabulary() for b in vocabulary()) // 2


def test_counted_words(spark):
    texts = ["Straße straße STRAßE strasse", "naïve-naïve, naïve Ÿnaïve", None, "", "ÀÉÎõü àéîõü ÀÉÎõü ÀÉÎõü", "abcd abcd abcd", "x" * 300_000, "中文naïve中", "ab×cd÷ef"]
    docs = spark.createDataFrame([(i % 3, t, "n") for i, t in enumerate(texts * 2)], "word int, text string, n string").repartition(3)
    want = Counter()
    for text in texts * 2:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    for shortest, least in ((5, 3), (1, 1)):
        got = spelling.count_words(docs, shortest=shortest, least=least).collect()
        assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if len(w) >= shortest and n >= least}
