"""Personal data found by patterns and by the tagger.

All names, numbers and addresses here are made up for the test.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from issuer_registry.llm import jobs, personal_data, tagger

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in m[0].split(".")),
                    "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]():
                out.append((m.start(), place, m.end()))
    return sorted(out)


def card(rng: random.Random) -> str:
    digits = "4" + "".join(str(rng.randrange(10)) for _ in range(14))
    return next(digits + str(d) for d in range(10) if luhn(digits + str(d)))


def test_patterns_on_random_text():
    rng = random.Random(1)
    for alphabet, words in (("0123456789 .-+()", 3), ("a0@@.. -", 3), ("12. ", 3)):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(60))
            assert personal_data.pattern_spans(text) == plain_spans(text), text
    text = " ".join(card(rng) + rng.choice(["", ",", " 5"]) for _ in range(300)) + " 000255.1.01.0 256.1.1.1 é+1 (201) 555-0100"
    assert personal_data.pattern_spans(text) == plain_spans(text)


def test_very_long_texts_take_linear_time():
    began = time.monotonic()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1" + " " * 2_000_000, "@a.b" * 300_000, "a@" * 500_000):
        personal_data.pattern_spans(text)
    assert time.monotonic() - began < 30


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abdeilnorst") for _ in range(rng.randrange(2, 9)))
    made = {"email": lambda: f"{word()}.{rng.randrange(99)}@{word()}.example.com", "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
            "card": lambda: card(rng), "phone": lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(9999):04}"}
    rows = []
    for i in range(1500):
        kinds = rng.sample(list(made), 2) if i % 5 == 0 else [rng.choice(list(made))]
        parts = [made[k]() for k in kinds]
        before = " ".join(word() for _ in range(rng.randrange(1, 40))) + " "
        spans, at = [], len(before)
        for k, p in zip(kinds, parts):
            spans.append((k, at, at + len(p)))
            at += len(p) + 1
        rows.append((i, f"{before}{' '.join(parts)} {word()}. Version 2.0 of 1984 {word()}", spans))
    return rows


def test_tagger_adds_what_the_patterns_miss(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in texts], "doc_id long, text string, id int").repartition(3)
    model = personal_data.fit_personal_data(docs.where("doc_id % 2 = 1"))
    other = spark.createDataFrame([(None, None, 1), (-1, "", 1), (-2, "no such data: 2.0, 1999-12-31 and 7", 1), (-2, "é" * 3000, 1)], docs.schema)
    got = personal_data.find_personal_data(docs.union(other), model).collect()
    assert len(got) == len(texts) + 4 and all(not r.matched and not r.tagged for r in got if r.id is None or r.id < 0)
    found = {r.id: ({tuple(s) for s in r.matched}, {tuple(s) for s in r.tagged}) for r in got}
    missed = added = wrong = 0
    for i, text, spans in texts:
        want = {(s, k, e) for k, s, e in spans}
        matched, tagged = found[i]
        assert matched == {(s, personal_data.KINDS[k], e) for s, k, e in plain_spans(text)}
        if i % 2 == 0:
            missed, added, wrong = missed + len(want - matched), added + len(tagged & want), wrong + len(tagged - want)
    assert missed > 50 and added >= 0.8 * missed and wrong <= 0.05 * missed


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
    for rows in (docs, docs.where("doc_id < 0")):
        model = personal_data.fit_personal_data(rows)
        assert [len(r.tagged) for r in personal_data.find_personal_data(docs, model).collect()] == [0, 0]
    assert personal_data.find_personal_data(docs.where("doc_id < 0"), model).count() == 0


def test_windows_cover_texts_of_every_length():
    for length in (1, 47, 48, 49, 500):
        codes = tagger.encode("7" * length)
        cores = personal_data._cores(codes)
        assert (tagger.text_windows(codes, cores)[:, tagger.MARGIN:-tagger.MARGIN] == ord("7")).sum() == length
    assert not len(personal_data._cores(tagger.encode("x" * 500)))


def test_gradients_of_the_field():
    rng = np.random.default_rng(0)
    scores, pairs, tags = rng.standard_normal((4, 1, 3)), rng.standard_normal((3, 3)), np.array([[0], [2], [1], [1]])

    def loss(scores, pairs):
        ways = np.stack(np.meshgrid(*[range(3)] * 4, indexing="ij"), -1).reshape(-1, 4)
        value = lambda way: sum(scores[t, 0, k] for t, k in enumerate(way)) + sum(pairs[a, b] for a, b in zip(way, way[1:]))
        return np.log(sum(np.exp(value(w)) for w in ways)) - value(tags[:, 0])

    for got, changed in zip(tagger._field_gradients(scores, pairs, tags), (0, 1)):
        for at in np.ndindex(got.shape):
            moved = [scores.copy(), pairs.copy()]
            moved[changed][at] += 1e-6
            assert abs((loss(*moved) - loss(scores, pairs)) / 1e-6 - got[at]) < 1e-4


def test_job_lists_spans_in_order(spark, tables):
    rows = jobs.personal_data_spans(spark, tables["odd"]).collect()
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables['odd']}/documents.parquet").collect()}
    assert len(rows) == len(text)
    for r in rows:
        want = [f"{personal_data.KINDS[k]}:{s}:{e}" for s, k, e in plain_spans(text[r.doc_id])]
        spans = r.spans.split(",") if r.spans else []
        assert [s for s in spans if s in want] == want and spans == sorted(spans, key=lambda s: int(s.split(":")[1]))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in personal_data.KINDS]
