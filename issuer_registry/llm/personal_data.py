"""Personal data in texts: mail and network addresses, payment cards and phone numbers.

Patterns find what stands by itself.  Where two numbers follow each other, or one is written
in another way, the patterns match too much or nothing.  A character tagger, trained on what the
patterns find in a sample, adds these.  What it tags must still be valid for its kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.llm import tagger
from issuer_registry.llm.words import slices

KINDS = ("email", "ip", "card", "phone")

#: Texts and windows that the tagger learns from, at most.
SAMPLE_TEXTS, SAMPLE = 20_000, 2_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PLAIN_PHONE = re.compile(r"\+?[(0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
_CANDIDATE = re.compile("[0-9@]")


def _valid(kind: int, found: str) -> bool:
    """Whether a match holds the numbers that its kind allows."""
    if kind == 0:
        return True
    if kind == 1:
        return all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in found.split("."))
    digits = _NOT_DIGITS.sub("", found)
    if kind == 3:
        return 10 <= len(digits) <= 15
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]) if 14 <= len(digits) <= 19 else 1
    return 14 <= len(digits) <= 19 and (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _matches(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of every match of the patterns, valid or not, by kind."""
    end = 0
    for m in _DOMAIN.finditer(text):
        # From the sign back to the begin of the name, so that long words are read once.
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, 0, end
    for kind, pattern in enumerate((_IP, _CARD, _PHONE), 1):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of what the patterns find, in order.

    Of each kind the leftmost matches that do not overlap count; those with numbers that the kind
    does not allow are dropped: parts of an address above 255, cards without 14 to 19 digits and a
    right check digit, phone numbers without 10 to 15 digits.
    """
    return sorted(s for s in _matches(text) if _valid(s[1], text[s[0]:s[2]]))


def _cores(codes: np.ndarray) -> np.ndarray:
    """The parts of a text that are tagged: those with a digit or an @ in their window.

    Every kind is written with one of them.
    """
    at = np.flatnonzero((codes >= ord("0")) & (codes <= ord("9")) | (codes == ord("@")))
    near = np.concatenate([(at - tagger.MARGIN) // tagger.CORE, at // tagger.CORE, (at + tagger.MARGIN) // tagger.CORE])
    return np.unique(near[(near >= 0) & (near * tagger.CORE < len(codes))])


def tag_spans(spans: list[tuple[int, int, int]], length: int) -> np.ndarray:
    """Tags of every character: 0 outside, an odd one at the start of a span and the next one within."""
    tags = np.zeros(length, dtype=np.uint8)
    for start, kind, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def _joined(kind: int, found: str) -> bool:
    return not found.isdigit() and len(_NOT_DIGITS.sub("", found)) >= 10 and not _valid(kind, found)


def _windows_to_learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text in batch["text"].to_pylist():
            if _CANDIDATE.search(text):
                codes, found = tagger.encode(text), list(_matches(text))
                cores = _cores(codes)
                # A long match that is not valid and has gaps may be several numbers side by side, whose labels are unknown.
                joined = [s for s in found if s[1] > 1 and _joined(s[1], text[s[0]:s[2]])]
                unknown = np.zeros(len(codes), dtype=np.uint8)
                for start, _, end in joined:
                    unknown[start:end] = 1
                tags = tag_spans([s for s in found if _valid(s[1], text[s[0]:s[2]])], len(codes))
                clear = ~tagger.windows(unknown, cores, 0).any(axis=1)
                out += [(c.tobytes(), t.tobytes()) for c, t in zip(tagger.text_windows(codes, cores[clear]), tagger.windows(tags, cores[clear], 0))]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.binary()) for i in (0, 1)], ["codes", "tags"])


def _side_by_side(codes: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every second span, a window in which another follows it directly or phone numbers are written in other ways."""
    random = np.random.default_rng(1)
    spans = []
    for row in range(len(codes)):
        starts = np.flatnonzero(tags[row] % 2)
        for s in starts:
            e = s + 1
            while e < tagger.WINDOW and tags[row, e] == tags[row, s] + 1:
                e += 1
            if 0 < s and e < tagger.WINDOW:
                spans.append((row, s, e))
    out = []
    for row, s, e in spans[::2]:
        other = spans[random.integers(len(spans))]
        texts = [(codes[r, a:b], tags[r, a]) for r, a, b in ((row, s, e), other)]
        if random.random() < 0.5:
            texts = texts[:1]
        new_codes, new_tags = [codes[row, :s]], [tags[row, :s]]
        for n, (text, tag) in enumerate(texts):
            if tag == 2 * KINDS.index("phone") + 1 and random.random() < 0.5:
                text = _other_writing(text, random)
            if n:
                new_codes.append(np.array([ord(" ")], np.uint8))
                new_tags.append(np.zeros(1, np.uint8))
            new_codes.append(text)
            new_tags.append(np.append(tag, np.full(len(text) - 1, tag + 1)).astype(np.uint8))
        new_codes, new_tags = np.concatenate([*new_codes, codes[row, e:]]), np.concatenate([*new_tags, tags[row, e:]])
        fill = max(0, tagger.WINDOW - len(new_codes))
        low = random.integers(0, max(0, len(new_codes) - tagger.WINDOW) + 1)
        out.append((np.pad(new_codes, (0, fill), constant_values=ord(" "))[low:low + tagger.WINDOW], np.pad(new_tags, (0, fill))[low:low + tagger.WINDOW]))
    return tuple(np.array([x[i] for x in out], np.uint8).reshape(-1, tagger.WINDOW) for i in (0, 1))


def _other_writing(phone: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A phone number with other signs between its digits, with or without the plus."""
    groups = re.findall("[0-9]+", phone.tobytes().decode("ascii"))
    text = str(random.choice(["", "+"])) + str(random.choice([" ", "-", "."])).join(groups)
    return np.frombuffer(text.encode(), np.uint8)


def fit_personal_data(docs: DataFrame, text_column: str = "text", texts: int = SAMPLE_TEXTS, sample: int = SAMPLE) -> tagger.Tagger:
    """Train the tagger on what the patterns find in about ``texts`` texts, on ``sample`` windows at most.

    The same rows give the same tagger.  Without any personal data in the sample it finds none.
    """
    rows = docs.select(F.col(text_column).alias("text")).where("text is not null")
    share = texts / max(rows.count(), 1)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    found = chosen.mapInArrow(_windows_to_learn, "codes binary, tags binary").distinct()
    found = found.orderBy(F.xxhash64("codes"), "codes", "tags").limit(sample).collect()
    codes, tags = (np.frombuffer(b"".join(r[i] for r in found), np.uint8).reshape(-1, tagger.WINDOW) for i in (0, 1))
    more = _side_by_side(codes, tags)
    return tagger.fit_tagger(np.vstack([codes, more[0]]), np.vstack([tags, more[1]]), 2 * len(KINDS) + 1)


def _tagged_spans(text: str, tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans of the tags of a whole text that are valid for their kind and end where a number or name ends."""
    kinds = (tags + 1) // 2
    change = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | (tags % 2 == 1))
    ends = np.append(change[1:], len(tags))
    for start, end in zip(change.tolist(), ends.tolist()):
        kind = int(kinds[start]) - 1
        if kind < 0 or text[start - 1:start].isalnum() or text[end:end + 1].isalnum():
            continue
        found = text[start:end]
        whole = next(_matches(found), None) == (0, 0, len(found)) if kind == 0 else (_IP, _CARD, _PLAIN_PHONE)[kind - 1].fullmatch(found)
        if whole and _valid(kind, found):
            yield start, kind, end


def _found(model: tagger.Tagger):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = {i: t for i, t in enumerate(part["text"].to_pylist()) if t and _CANDIDATE.search(t)}
                codes = {i: tagger.encode(t) for i, t in texts.items()}
                cores = {i: _cores(c) for i, c in codes.items()}
                # The windows of all texts are tagged together; each gives the tags of its core, so that the
                # parts of a text join without gaps and a span can run on from one into the next.
                stacked = np.concatenate([np.empty((0, tagger.WINDOW), np.uint8), *(tagger.text_windows(codes[i], cores[i]) for i in texts)])
                tags = model.tags(stacked)[:, tagger.MARGIN:tagger.MARGIN + tagger.CORE]
                patterns, added, low = [[] for _ in range(part.num_rows)], [[] for _ in range(part.num_rows)], 0
                for i, text in texts.items():
                    whole = np.zeros((-(-len(codes[i]) // tagger.CORE), tagger.CORE), np.uint8)
                    whole[cores[i]] = tags[low:low + len(cores[i])]
                    low += len(cores[i])
                    patterns[i] = pattern_spans(text)
                    taken = tag_spans(patterns[i], len(text))
                    added[i] = [s for s in _tagged_spans(text, whole.ravel()[:len(text)]) if not taken[s[0]:s[2]].any()]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
                named = lambda rows: pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in row] for row in rows], kind)
                yield pa.RecordBatch.from_arrays([part["id"], named(patterns), named(added)], ["id", "matched", "tagged"])

    return run


def find_personal_data(docs: DataFrame, model: tagger.Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every whole text of ``docs``: ``id``, ``matched`` and ``tagged``.

    Both are lists of ``start``, ``kind`` and ``end`` (code points, the end exclusive), ordered by
    start: what the patterns find, and what the tagger adds beside it.  Null and empty texts have
    empty lists.  Every row gives one, repeated ids and rows without an id included.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    span = "array<struct<start:long,kind:string,end:long>>"
    return texts.mapInArrow(_found(model), f"id {dict(texts.dtypes)['id']}, matched {span}, tagged {span}")
