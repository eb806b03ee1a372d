"""Phrase and proximity search for test items in training text.

The training text is stored once as a positional inverted index: each segment
holds the documents of one slice of the input, its terms in order, and for each
term the sorted word positions.  A search starts from the rarest term of each
phrase in a segment, shifts its positions to the phrase's start and intersects
them with those of the next rarest terms.  Segments are searched independently,
so nothing but the test phrases is sent around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuer_registry.llm.words import ALPHANUMERIC, find_words, slices
from issuer_registry.runtime import cut_lineage

#: Bytes of phrase fingerprints that one search over the index carries, and phrases that a task puts in one row.
SEARCH_BYTES = 1 << 25
_PHRASES = 1 << 16


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            found = find_words(part["text"], ALPHANUMERIC, lower=True)
            order = np.argsort(found.hashes, kind="stable")
            terms, first = np.unique(found.hashes[order], return_index=True)
            cells = (part["id"].to_numpy().astype(np.int64), found.first.astype(np.int64), terms,
                     np.append(first, len(order)).astype(np.int64), order.astype(np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in cells], ["ids", "words", "terms", "firsts", "positions"])


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the positional index of every whole text.

    Words are runs of digits, letters and all characters beyond ASCII, with A to Z
    lower-cased.  Null and empty texts have no words.  Rows without an id are left out.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return cut_lineage(texts.mapInArrow(_segments, "ids binary, words binary, terms binary, firsts binary, positions binary"), "index")


def _item_phrases(length: int):
    """Phrases of the test items by their number of words: the terms of each, and the item it is from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 18):
                found = find_words(part["text"], ALPHANUMERIC, lower=True)
                sizes = np.minimum(np.diff(found.first), length)
                for n in np.unique(sizes[sizes > 0]).tolist():
                    # A phrase starts at every word of an item that has so many words from there on.
                    word = np.arange(len(found.hashes))
                    item = found.rows()
                    starts = word[(sizes[item] == n) & (word + n <= found.first[item + 1])]
                    for low in range(0, len(starts), _PHRASES):
                        some = starts[low:low + _PHRASES]
                        rows, at = np.unique(item[some], return_inverse=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([n], pa.int32()), pa.array([found.hashes[some[:, None] + np.arange(n)].tobytes()], pa.binary()),
                             pa.array([at.astype(np.int64).tobytes()], pa.binary()), pa.array([part["id"].take(pa.array(rows)).to_pylist()], pa.list_(pa.string()))],
                            ["n", "terms", "items", "names"])

    return run


def _search_blocks(phrases: DataFrame) -> Iterator[tuple[list[str], dict[int, tuple[np.ndarray, np.ndarray]]]]:
    """Item ids and phrases of up to about ``SEARCH_BYTES`` at a time; at least one, which may be empty."""
    names, held, size, count = [], {}, 0, 0
    for row in phrases.toLocalIterator():
        terms, items = np.frombuffer(row.terms, np.uint64).reshape(-1, row.n), np.frombuffer(row["items"], np.int64) + len(names)
        held.setdefault(row.n, []).append((terms, items))
        names += row.names
        size += terms.nbytes
        if size >= SEARCH_BYTES:
            yield names, {n: tuple(map(np.concatenate, zip(*parts))) for n, parts in held.items()}
            names, held, size, count = [], {}, 0, count + 1
    if held or not count:
        yield names, {n: tuple(map(np.concatenate, zip(*parts))) for n, parts in held.items()}


class _Segment:
    def __init__(self, row: dict[str, bytes]):
        self.ids, self.words = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["words"], np.int64)
        self.terms, self.firsts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["firsts"], np.int64)
        self.positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        #: Term and position in one number, which makes all lists one sorted list.
        self.postings = (np.repeat(np.arange(len(self.terms)), np.diff(self.firsts)) << 32) | self.positions

    def phrases(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and first word of every match; all terms may lie up to ``slop`` words further on."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.terms) or not len(terms):
            return none
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        phrase = np.flatnonzero((self.terms[at] == terms).all(axis=1))
        if not len(phrase):
            return none
        at = at[phrase]
        times = self.firsts[at + 1] - self.firsts[at]
        rarest = np.argsort(times, axis=1, kind="stable")
        index = np.arange(len(phrase))
        lists = self.firsts[at[index, rarest[:, 0]]], times[index, rarest[:, 0]]
        match = np.repeat(index, lists[1])
        start = self.positions[np.repeat(lists[0] - np.append(0, np.cumsum(lists[1])[:-1]), lists[1]) + np.arange(len(match))]
        if slop:
            low, high = start.copy(), start.copy()
        start = start - rarest[match, 0]
        for k in range(1, terms.shape[1]):
            offset = rarest[match, k]
            wanted = (at[match, offset] << 32) | np.maximum(start + offset, 0)
            place = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            if not slop:
                held = (self.postings[place] == wanted) & (start >= 0)
            else:
                # Of the term's nearest positions on both sides, the one that keeps the match narrow.
                near = np.stack([self.postings[place], self.postings[np.maximum(place - 1, 0)]])
                own = near >> 32 == at[match, offset]
                position = near & 0xFFFFFFFF
                spread = np.where(own, np.maximum(high, position) - np.minimum(low, position), 1 << 40)
                best = spread.argmin(axis=0)
                position = position[best, np.arange(len(match))]
                low, high = np.minimum(low, position), np.maximum(high, position)
                held = spread.min(axis=0) < terms.shape[1] + slop
                low, high = low[held], high[held]
            match, start = match[held], start[held]
        first, last = (low, high) if slop else (start, start + terms.shape[1] - 1)
        one = np.searchsorted(self.words, first, side="right") == np.searchsorted(self.words, last, side="right")
        return phrase[match[one]], first[one]


_FOUND = "id long, n_words long, hits array<struct<begin: long, end: long>>, items array<string>"


def _search(names: list[str], phrases: dict[int, tuple[np.ndarray, np.ndarray]], slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                segment = _Segment(batch.slice(at, 1).to_pylist()[0])
                cover = np.zeros(int(segment.words[-1]) + 1, dtype=np.int64)
                pairs = [np.empty((0, 2), np.int64)]
                for n, (terms, items) in phrases.items():
                    phrase, start = segment.phrases(terms, slop)
                    doc = np.searchsorted(segment.words, start, side="right") - 1
                    np.add.at(cover, start, 1)
                    np.add.at(cover, np.minimum(start + n + slop, segment.words[doc + 1]), -1)
                    pairs.append(np.stack([doc, items[phrase]], axis=1))
                hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
                doc = np.searchsorted(segment.words, hit, side="right") - 1
                new = np.flatnonzero(np.append(True, (hit[1:] != hit[:-1] + 1) | (doc[1:] != doc[:-1]))[:len(hit)])
                own = segment.words[doc[new]]
                ranges = pa.StructArray.from_arrays(
                    [pa.array(hit[new] - own), pa.array(hit[np.append(new[1:], len(hit)) - 1] + 1 - own if len(hit) else own)], ["begin", "end"])
                offsets = np.searchsorted(doc[new], np.arange(len(segment.ids) + 1)).astype(np.int32)
                found: list[set[str]] = [set() for _ in segment.ids]
                for d, item in np.unique(np.concatenate(pairs), axis=0).tolist():
                    found[d].add(names[item])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment.ids), pa.array(np.diff(segment.words)), pa.ListArray.from_arrays(pa.array(offsets), ranges),
                     pa.array([sorted(x) for x in found], pa.list_(pa.string()))], ["id", "n_words", "hits", "items"])

    return run


def find_items(index: DataFrame, items: DataFrame, id_column: str = "item_id", text_column: str = "text",
               length: int = 10, slop: int = 0) -> DataFrame:
    """Search an index for ``length`` consecutive words of any test item.

    Items of fewer words are searched as a whole; items without words or without an id
    match nothing.  With ``slop``, the words of a phrase may stand in any order within so
    many further words (proximity search).  Returns one row per document: ``id``,
    ``n_words``, ``hits`` (ranges of words inside a match, counted from 0) and ``items``
    (ids of the items found, as sorted strings).  Tasks turn the items into fingerprints
    of their phrases; each search carries a bounded number of these, so any number of
    items of any length can be looked for.
    """
    rows = items.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    found, searches = None, 0
    for names, phrases in _search_blocks(rows.mapInArrow(_item_phrases(length), "n int, terms binary, items binary, names array<string>")):
        one = index.mapInArrow(_search(names, phrases, slop), _FOUND)
        found, searches = one if found is None else found.union(one), searches + 1
    if searches == 1:
        return found
    return found.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def words_hit(hits: Column) -> Column:
    """Number of words in a list of ranges, which may overlap."""
    step = F.aggregate(
        F.array_sort(hits), F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach")),
        lambda a, x: F.struct((a["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["begin"], a["reach"]))).alias("total"),
                              F.greatest(a["reach"], x["end"]).alias("reach")))
    return step["total"]
