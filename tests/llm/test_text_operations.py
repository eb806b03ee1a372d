"""Text-preparation operations against brute-force versions on small made-up rows.

Texts, pages, messages and vectors here are invented for the tests, damaged ones included.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from issuer_registry.llm import bpe, decontamination, html_text, jaccard, language, neighbours, passages, quality, quotes, warc

TEXTS = "doc_id long, text string, id int, part string"


def sentence(rng: random.Random, words: int) -> list[str]:
    return [rng.choice("Ba be bi Bo bu da de di do du ka ke ki ko ku é ß".split()) + rng.choice("lmnrst") + str(rng.randrange(30)) for _ in range(words)]


@pytest.fixture(scope="module")
def corpus():
    """Copies, near copies, shared passages, ties, and null, empty, short and long texts."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice([3, 30, 120, 400])) for _ in range(60)]
    texts += [list(texts[i]) for i in (1, 1, 1, 5)]
    for i in range(2, 40, 3):
        near = list(texts[i])
        for _ in range(max(1, len(near) // 60)):
            near[rng.randrange(len(near))] = "edited"
        texts.append(near)
    texts += [sentence(rng, 20) + texts[3][:70] + sentence(rng, 9), texts[7][:60] * 2, sentence(rng, 30_000)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(t)) for i, t in enumerate(texts)]
    return rows + [(900, None), (901, ""), (902, " \n "), (903, "one"), (904, "one"), (905, "ONE two three")]


def frame(spark, rows):
    # The further columns have names that the operations use themselves.
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], TEXTS).repartition(3)


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_documents(spark, corpus, words, percent):
    sets = {}
    for i, text in corpus:
        found = (text or "").lower().split()
        sets[i] = {tuple(found[j:j + words]) for j in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    got = jaccard.similar_documents(frame(spark, corpus + corpus[:3]), words=words, percent=percent).collect()
    assert {r.id: (r.n, r.component) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert len(got) == len(sets)


def test_large_groups_are_compared_in_blocks(spark, corpus, monkeypatch):
    want = {r.id: r.component for r in jaccard.similar_documents(frame(spark, corpus)).collect()}
    monkeypatch.setattr(jaccard, "GROUP_BLOCK", 2)
    assert {r.id: r.component for r in jaccard.similar_documents(frame(spark, corpus)).collect()} == want


def repeats(corpus, window):
    first, out = {}, {}
    for i, text in sorted(corpus):
        found, covered = (text or "").split(), set()
        for j in range(len(found) - window + 1):
            if first.setdefault(tuple(found[j:j + window]), i) < i:
                covered.update(range(j, j + window))
        out[i] = (len(found), len(covered), " ".join(w for j, w in enumerate(found) if j not in covered))
    return out


def test_repeated_passages(spark, corpus):
    want = repeats(corpus, 50)
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_repeats(frame(spark, corpus)).collect()} == want
    docs = frame(spark, corpus)
    left = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    texts = dict(corpus)
    assert left == {i: kept if removed else texts[i] for i, (_, removed, kept) in want.items() if kept or not removed}


def test_benchmark_phrases(spark, corpus, monkeypatch):
    items = [(1, " ".join(corpus[3][1].split()[5:40])), (2, "one"), (3, None), (4, "..."), (10, corpus[8][1].upper()), (None, corpus[9][1])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for i, text in items:
        found = split(text)
        for j in range(max(len(found) - 9, 1) if found and i else 0):
            phrases.setdefault(tuple(found[j:j + 10]), set()).add(str(i))
    want = {}
    for i, text in corpus:
        found, covered, held = split(text), set(), set()
        for j in range(len(found)):
            for n in {len(p) for p in phrases}:
                if (own := phrases.get(tuple(found[j:j + n]))) and j + n <= len(found):
                    covered.update(range(j, j + n))
                    held |= own
        want[i] = (len(found), len(covered), sorted(held))
    index = decontamination.build_index(frame(spark, corpus))
    tests = spark.createDataFrame(items, "item_id int, text string")
    columns = ["id", "n_words", decontamination.words_hit(F.col("hits")).alias("n"), "items"]
    assert {r.id: (r.n_words, r.n, r["items"]) for r in decontamination.find_items(index, tests).select(*columns).collect()} == want
    # Few phrases in a row and a search each, so that long items are cut as well.
    monkeypatch.setattr(decontamination, "_PHRASES", 50)
    monkeypatch.setattr(decontamination, "SEARCH_BYTES", 1000)
    assert {r.id: (r.n_words, r.n, r["items"]) for r in decontamination.find_items(index, tests).select(*columns).collect()} == want


def test_proximity(spark):
    docs = frame(spark, [(1, "alpha x beta y gamma"), (2, "gamma beta alpha"), (3, "alpha 1 2 3 4 5 beta gamma"), (4, "alpha beta")])
    items = spark.createDataFrame([("a", "alpha beta gamma")], "item_id string, text string")
    found = decontamination.find_items(decontamination.build_index(docs), items, slop=2)
    assert {r.id for r in found.where(F.size("items") > 0).collect()} == {1, 2}


def test_encoding_equals_a_reference_and_decodes(spark, corpus):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    odd = ["".join(rng.choice(["a", "aaa", " ", "\n", "é", "中", "🙂", "'s", "12", "!?", "\t", "the"]) for _ in range(40)) for _ in range(200)]
    rows = corpus + [(2000 + i, t) for i, t in enumerate([*odd, "a" * 3001, "<|endoftext|>"])]
    got = bpe.decode(bpe.encode(frame(spark, rows), ranks), ranks).collect()
    assert {r.doc_id: (r.ids, bytes(r.decoded).decode()) for r in got} == {i: (known.encode_ordinary(t or ""), t or "") for i, t in rows}
    assert got[0].id == 7


def test_languages_are_recognised_on_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": "tara mila sona", "bb": "grok brunt krag", "cc": "øyen æble åsen", "dd": "xiqu zhuo qian"}
    rows = [(i, " ".join(rng.choice(kinds[k].split()) for _ in range(12)), k) for i, k in enumerate(sorted(kinds) * 40)]
    docs = spark.createDataFrame(rows + [(1000, None, "aa"), (1001, "12 !", "aa"), (1002, "tara", None)], "id long, text string, lang string")
    model = language.fit_languages(docs.where("id % 5 <> 1 or id > 999"))
    got = {r.id: r for r in language.identify_language(docs.select("id", "text"), model).collect()}
    assert all(got[i].lang == k and 0 <= got[i].score <= 1 for i, _, k in rows)
    assert got[1000].lang == got[1001].lang == "und" and got[1002].lang == "aa"
    none = language.fit_languages(docs.where("id < 0"))
    assert {r.lang for r in language.identify_language(docs.select("id", "text"), none).collect()} == {"und"}


def test_codewords_differ_in_many_bits():
    for n in (3, 5, 12, 40):
        codes = language.codewords(n)
        apart = (codes[:, None] != codes[None]).sum(axis=2) + np.eye(n) * 999
        assert apart.min() >= codes.shape[1] // 4


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    good = lambda: " ".join(sentence(rng, 60)).lower() + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in sentence(rng, 60))
    rows = [(i, good() if i % 3 else bad()) for i in range(240)]
    docs = spark.createDataFrame(rows + [(999, None), (1000, "")], "id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 240) if i % 4] + [(999, 1), (5, None)], "id long, label int")
    model = quality.fit_quality(docs, labels)
    got = {r.id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((got[i] >= 0.7) == (i % 3 > 0) for i, _ in rows) and 0 <= got[999] <= 1
    assert {r.id for r in quality.filter_quality(docs.where("id < 240"), model, 0.7).collect()} == {i for i, _ in rows if i % 3}
    # Texts without any feature get the share of good ones, whichever documents vote.
    good = [x.label for x in labels.collect() if x.label is not None]
    for sample in (40, 5000):
        scores = {r.id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels, sample)).collect()}
        assert scores[999] == scores[1000] == pytest.approx(sum(good) / len(good))
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels.where("id < 0"))).collect()} == {0.5}


@pytest.mark.parametrize("parts, size", [(neighbours.PARTS, neighbours.PART_SIZE), (4, 200)])
def test_neighbours_against_all_cosines(spark, parts, size):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((4000, 16)).astype(np.float32)
    vectors[100:160] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5, parts=parts, part_size=size).orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((r.id, r.score))
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 4000, 50):
        cosine = np.round(exact @ exact[q], 12)
        cosine[q] = -2
        want = np.lexsort((np.arange(4000), -cosine))[:5]
        hits += len({i for i, _ in got[q]} & set(want.tolist()))
        assert all(abs(cosine[i] - s) < 1e-9 for i, s in got[q]) and len(got[q]) == 5
    assert set(got) == set(range(0, 4000, 50)) and hits >= 0.9 * 5 * 80
    assert [i for i, _ in got[100]] == [7, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(table.where("vec_id < 0"), table.where("vec_id < 0")).count() == 0
    # Most queries are of another length than the table; they cannot be compared and take no part.
    few = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(1, 9)], "vec_id long, embedding array<float>").union(table.where("vec_id = 50"))
    assert {r.query for r in neighbours.nearest_neighbours(table, few).collect()} == {50}


def test_archives_keep_payloads_that_look_like_records(spark, tmp_path):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = ["<p>é</p>", None, "", "x\r\n\r\n" + inner + inner, "same", "same", "ends\r\n", "x\r\n\r\nWARC/1.0\r\n", "same", inner, "line\nline\r\n\r\nend"] + [f"page {i}" * i for i in range(40)]
    table = spark.createDataFrame([(i, f"http://a.example/{i}\r\n" if i % 2 else None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    warc.write_archive(table.repartition(3), str(tmp_path / "archive"))
    first, want = {}, {}
    for i, p in enumerate(pages):
        data = (p or "").encode()
        f = first.setdefault(data, i)
        want[f"urn:page:{i}"] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if f == i else "revisit", None if f == i else f"urn:page:{f}")
    got = warc.read_archive(spark, str(tmp_path / "archive")).collect()
    assert {r.record_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    assert len(got) == len(pages)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body class="with-menu"><header><p>Site, name, and, slogan</p></header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, and, so, on, and, on.</p></div>
<div id="page"><div class="story"><h1>Fish &amp; chips</h1><p>First   paragraph, with <b>bold</b>,&nbsp;and more text in it.<p>Second one,<br>which goes on, and on, for a while.</p>
<div class="advert"><p>Buy, buy, buy, now.</p></div><form><p>Your mail</p></form><p>Short.</p></div>
<div class="comments"><p>A reader says, at length, that this is, well, wrong.</p></div></div><aside><p>Other, stories</p></aside><footer>&copy; 2020</footer></body></html>"""


def test_article_text(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<div><a href='x'>only a link</a></div>"), (5, "plain words, no markup"), (6, "<p>open <b>tags <i>everywhere")]
    got = {r.doc_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "doc_id int, html string")).collect()}
    assert got[1].split("\n") == ["Fish & chips", "First paragraph, with bold, and more text in it.", "Second one, which goes on, and on, for a while.", "Short."]
    assert (got[2], got[3], got[4], got[5], got[6]) == ("", "", "", "plain words, no markup", "open tags everywhere")


def test_articles_keep_short_sections_and_lists_of_links():
    long = "".join(f"<p>Paragraph {i}, which is long, has commas, and goes on for quite a while.</p>" for i in range(9))
    parts = f"<section><h2>Begin</h2>{long}</section><section><p>The end.</p></section>"
    links = "<ul><li><a href='a'>First source</a></li><li><a href='b'>Second source</a></li></ul>"
    reply = "<article class='comment'><p>A reader says, at length, that this is wrong.</p></article>"
    for tag in ("article", "main"):
        found = html_text.main_text(f"<body>{links}<{tag}>{parts}{links}{reply if tag == 'article' else ''}</{tag}>{links}</body>").split("\n")
        assert found[0] == "Begin" and found[10:] == ["The end.", "First source", "Second source"]
    assert html_text.main_text(f"<body>{links}<div>{parts}</div></body>").split("\n")[10:] == ["The end."]


def test_pages_keep_their_text_whatever_their_scripts_and_tags_hold():
    long = "".join(f"<p>Paragraph {i}, which is long, has commas, and goes on for quite a while.</p>" for i in range(5))
    lines = [f"Paragraph {i}, which is long, has commas, and goes on for quite a while." for i in range(5)]
    script = "<script>for (i=0; i<n; i++) {} // don't</script>"
    cut = "<div " + " ".join(f'data-a{i}="b"' for i in range(100))
    for page in (f"<head>{script}</head><article>{long}</article>", f"<article>{long[:-4]}</p>{script}</article>", f"<article>{long}{cut}",
                 f"<article>{long}</article><a href='unclosed", f"<article title=\"a > b\">{long}</article>"):
        assert html_text.main_text(page).split("\n") == lines, page
    extra = "".join(f"<section class='{c}'><p>On {c}.</p></section>" for c in ("related-work", "search-results", "notice-period"))
    away = "".join(f"<div class='{c}'><p>Away, away.</p></div>" for c in ("comments", "cookie-notice", "ad-box", "newsletter"))
    found = html_text.main_text(f"<article>{long}{extra}{away}<p>Press <button>Save</button> to keep it.</p><button>Print</button></article>").split("\n")
    assert found == lines + ["On related-work.", "On search-results.", "On notice-period.", "Press Save to keep it."]


@pytest.mark.parametrize("part", ["<a b=' ", '<x="', "<a", "< ", "<!--", "<script>", '<p a="x>', "<p>x, y</p><b '"])
def test_damaged_pages_take_linear_time(part):
    began = time.monotonic()
    html_text.main_text("<p>Text.</p>" + part * 20_000 + '">"')
    assert time.monotonic() - began < 10


def test_threads_from_quotations(spark):
    rows = [(10, 1, "Shall we meet on Monday? I have time."), (11, 2, "Ann wrote:\n> Shall we meet on Monday?\n> I have time.\n\nMonday is fine."),
            (12, 3, "Bob wrote:\n> Ann wrote:\n> > Shall we meet on Monday?\n> monday   is FINE.\n\nGood, see you."), (13, 4, "Unrelated words."),
            (14, 5, None), (15, 6, "> never written by anyone\nAn answer."), (None, 7, "no id")]
    messages = spark.createDataFrame(rows, "message_id long, sent long, text string")
    got = {r.id: (r.thread, r.parent, r.depth, r.text) for r in quotes.reply_threads(messages.union(messages)).collect()}
    assert got == {10: (10, None, 0, rows[0][2]), 11: (10, 10, 1, "Monday is fine."), 12: (10, 11, 2, "Good, see you."),
                   13: (13, None, 0, "Unrelated words."), 14: (14, None, 0, ""), 15: (15, None, 0, "An answer.")}


def test_threads_of_messages_that_share_a_notice(spark):
    notice = "This message is meant only for the people it was sent to, and whoever else gets it should delete it and tell the sender."
    mark = lambda text: "\n".join("> " + line for line in text.split("\n"))
    rows, want = [], {}
    for thread in range(12):
        # Answers are short and alike, so only what they quote tells them apart.
        texts = [f"Question number {thread}, for all.", "Yes.", f"Good, {thread}.", "Thanks."]
        above = ""
        for turn, text in enumerate(texts):
            i = thread * 10 + turn
            whole = f"{text}\n{notice}" + (f"\n\nAnn wrote:\n{mark(above)}" if turn else "")
            rows.append((i, turn * 100 + thread, whole))
            want[i] = (thread * 10, i - 1 if turn else None, turn)
            above = whole
    # The message between these two is missing.
    rows.append((900, 900, f"Fine.\n{notice}\n\nBob wrote:\n> Never stored, this one.\n> Ann wrote:\n{mark(mark(rows[20][2]))}"))
    want[900] = (50, 50, 1)
    got = {r.id: (r.thread, r.parent, r.depth) for r in quotes.reply_threads(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert got == want


def test_threads_against_all_earlier_messages(spark, monkeypatch):
    monkeypatch.setattr(quotes, "FEW_HOLDERS", 2)
    monkeypatch.setattr(quotes, "MORE", 2)
    rng = random.Random(11)
    # A few made-up sentences of different lengths, most of them frequent, and some that occur once.
    common = [f"Said {'very ' * n}often." for n in range(9)]
    say = lambda: [rng.choice(common[:2] if rng.random() < 0.5 else common) if rng.random() < 0.8 else f"Only {rng.random()}." for _ in range(rng.randint(1, 3))]
    messages: list[list[list[str]]] = []
    for _ in range(150):
        # Some reply to a message that was never stored.
        above = rng.choice(messages) if messages and rng.random() < 0.6 else [say()] if rng.random() < 0.7 else []
        messages.append([say(), *above[:3]])
    rows = [(i, i, "\n".join("> " * level + s for level, part in enumerate(m) for s in part)) for i, m in enumerate(messages)]
    sets = [{(level, s.lower()) for level, part in enumerate(m) for s in part} for m in messages]
    want = {}
    for i, own in enumerate(sets):
        found = []
        for up in range(1, 4):
            sought = {(level - up, s) for level, s in own if level >= up}
            for j in range(i):
                both = sought & sets[j]
                if any(level == 0 for level, _ in both):
                    found.append((-sum(len(s) for _, s in both), up, j))
        want[i] = min(found)[2] if found else None
    table = spark.createDataFrame(rows, "message_id long, sent long, text string")
    assert {r.id: r.parent for r in quotes.reply_threads(table).collect()} == want


def test_empty_tables(spark, tmp_path):
    docs = frame(spark, [(1, "x")]).where("doc_id < 0")
    assert jaccard.similar_documents(docs).count() == passages.remove_repeats(docs).count() == passages.without_repeats(docs).count() == 0
    assert decontamination.find_items(decontamination.build_index(docs), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    warc.write_archive(docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html")), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0
    assert quotes.reply_threads(docs.select(F.col("doc_id").alias("message_id"), F.lit(1).alias("sent"), "text")).count() == 0
