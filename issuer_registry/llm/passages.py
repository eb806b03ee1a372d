"""Removal of passages that repeat across documents.

Every window of words has a characteristic phrase, the one with the smallest
fingerprint among the shorter word sequences in it, so two equal windows have
equal phrases.  First, the phrases that several documents have are confirmed as
recurring, each with one place where a document has it; they are a small part of
the text.  Then all documents that hold one are streamed through Aho-Corasick
automata, which locate every occurrence.  The automata are sharded with the
documents: each is compiled from the recurring phrases of the documents that it
will read, so their size does not grow with the corpus.  Around every occurrence
they find, the windows are compared over the whole corpus, and a window whose
words already start in an earlier document is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from issuer_registry.llm import packed
from issuer_registry.llm.words import SPACED, Words, find_words, mix, sequence_hashes, slices
from issuer_registry.runtime import cut_lineage

_ROWS = "part int, ids binary, counts binary, keys binary, starts binary"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out


def _pack(part: np.ndarray, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per part: its documents, how many keys each has, the keys and their places."""
    columns = {"id": ids, "key": keys} | ({"start": starts} if starts is not None else {})
    out = []
    for p, cell in packed.blocks(part, columns):
        own = np.frombuffer(cell["id"], np.int64)
        at = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        out.append((p, own[at].tobytes(), np.diff(np.append(at, len(own))).astype(np.int32).tobytes(), cell["key"], cell.get("start")))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, [pa.int32()] + [pa.binary()] * 4)],
                                      ["part", "ids", "counts", "keys", "starts"])


def _unpack(table: pa.Table, dtype: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(packed.unpack(table["ids"], np.int64), packed.unpack(table["counts"], np.int32)), packed.unpack(table["keys"], dtype)


def _phrases(window: int, phrase: int, parts: int):
    """The characteristic phrases of every document, and where they start."""
    width = window - phrase + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = find_words(part["text"], SPACED, lower=False)
                runs = sequence_hashes(found.hashes, phrase)
                least = _smallest(runs, width)
                rows = found.rows()[:len(least)]
                at = np.flatnonzero(np.arange(len(least)) + window <= found.first[rows + 1])
                rows, least = rows[at], least[at]
                new = np.append(True, (rows[1:] != rows[:-1]) | (least[1:] != least[:-1]))[:len(rows)]
                at, rows, least = at[new], rows[new], least[new]
                starts = at + np.lib.stride_tricks.sliding_window_view(runs, width)[at].argmin(axis=1) if len(at) else at
                yield _pack(packed.spread(least, parts), part["id"].to_numpy()[rows], least, (starts - found.first[rows]).astype(np.int32))

    return run


def _shared(parts: int):
    """Keep the phrases that more than one document has."""

    def run(table: pa.Table) -> pa.Table:
        ids, keys = _unpack(table)
        starts = packed.unpack(table["starts"], np.int32)
        order = np.lexsort((ids, keys))
        ids, keys, starts = ids[order], keys[order], starts[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))[:len(ids)]
        ids, keys, starts = ids[new], keys[new], starts[new]
        same = keys[1:] == keys[:-1]
        several = np.append(same, False) | np.append(False, same) if len(keys) else np.empty(0, bool)
        ids, keys, starts = ids[several], keys[several], starts[several]
        order = np.argsort(ids, kind="stable")
        ids, keys, starts = ids[order], keys[order], starts[order]
        return pa.Table.from_batches([_pack(packed.spread(mix(ids.astype(np.uint64)), parts), ids, keys, starts)])

    return run


def _per_document(table: pa.Table) -> pa.Table:
    """All phrases of each document in one row."""
    ids, keys = _unpack(table)
    order = np.argsort(ids, kind="stable")
    own, first = np.unique(ids[order], return_index=True)
    offsets = pa.array(np.append(first, len(ids)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (keys.view(np.int64), packed.unpack(table["starts"], np.int32))]
    return pa.table([pa.array(own), *lists], ["id", "phrases", "places"])


def _occurrences(found: Words, phrases: pa.Array, places: pa.Array, phrase: int) -> np.ndarray:
    """Start word of every occurrence of the shard's recurring phrases in its texts.

    ``phrases`` and ``places`` tell for every text which phrases it is known to have and where one of each starts.
    """
    rows = np.repeat(np.arange(len(phrases)), pc.list_value_length(phrases).to_numpy())
    at = found.first[rows] + places.flatten().to_numpy()
    # Rows that share an id by mistake can name places that only the other text has.
    inside = at + phrase <= found.first[rows + 1]
    _, one = np.unique(phrases.flatten().to_numpy()[inside], return_index=True)
    numbers = np.unique(found.hashes, return_inverse=True)[1].tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for start in at[inside][one].tolist():
        automaton.add_word(tuple(numbers[start:start + phrase]))
    automaton.make_automaton()
    starts: list[int] = []
    for s, e in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if e - s >= phrase:
            starts += [s + end - phrase + 1 for end, _ in automaton.iter(tuple(numbers[s:e]))]
    return np.array(starts, dtype=np.int64)


def _windows(window: int, phrase: int, parts: int):
    """Locate the recurring phrases and send on the windows around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 21):
                found = find_words(part["text"], SPACED, lower=False)
                starts = _occurrences(found, part["phrases"], part["places"], phrase)
                rows = found.rows()
                around = np.zeros(len(rows) + 1, dtype=np.int32)
                np.add.at(around, np.maximum(starts - (window - phrase), found.first[rows[starts]]), 1)
                np.add.at(around, starts + 1, -1)
                at = np.flatnonzero(np.cumsum(around)[:-1] > 0)
                at = at[at + window <= found.first[rows[at] + 1]]
                keys = sequence_hashes(found.hashes, window)[at] if len(at) else np.empty(0, np.uint64)
                yield _pack(packed.spread(keys, parts), part["id"].to_numpy()[rows[at]], keys, (at - found.first[rows[at]]).astype(np.int32))

    return run


def _later(parts: int):
    """Keep the windows whose words also start in a document with a smaller id."""

    def run(table: pa.Table) -> pa.Table:
        ids, keys = _unpack(table)
        starts = packed.unpack(table["starts"], np.int32)
        order = np.argsort(keys)
        ids, keys, starts = ids[order], keys[order], starts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        least = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(ids)))) if len(ids) else ids
        later = ids > least
        ids, starts = ids[later], starts[later]
        order = np.argsort(ids, kind="stable")
        ids, starts = ids[order], starts[order]
        return pa.Table.from_batches([_pack(packed.spread(mix(ids.astype(np.uint64)), parts), ids, starts)])

    return run


def _ranges(window: int):
    """The words of each document that its repeated windows cover, as ranges."""

    def run(table: pa.Table) -> pa.Table:
        ids, starts = _unpack(table, np.int32)
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        apart = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + window))[:len(ids)])
        begin, end = starts[apart], starts[np.append(apart[1:], len(ids)) - 1] + window if len(ids) else starts
        own, first = np.unique(ids[apart], return_index=True)
        offsets = pa.array(np.append(first, len(apart)).astype(np.int32))
        return pa.table([pa.array(own), pa.ListArray.from_arrays(offsets, pa.array(begin)), pa.ListArray.from_arrays(offsets, pa.array(end))],
                        ["id", "begins", "ends"])

    return run


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 23):
            n, removed, kept = [], [], []
            for text, begins, ends in zip(part["text"].to_pylist(), part["begins"].to_pylist(), part["ends"].to_pylist()):
                words = (text or b"").split()
                n.append(len(words))
                for b, e in zip(reversed(begins or []), reversed(ends or [])):
                    del words[b:e]
                removed.append(n[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                             ["id", "n_words", "n_removed", "kept"])


def repeated_ranges(texts: DataFrame, window: int) -> DataFrame:
    """``id``, ``begins`` and ``ends`` of the words to remove, for the documents (``id``, ``text``) that have any."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    phrase = window // 2
    recurring = texts.mapInArrow(_phrases(window, phrase, parts), _ROWS).groupBy("part").applyInArrow(_shared(parts), _ROWS)
    recurring = cut_lineage(recurring.groupBy("part").applyInArrow(_per_document, "id long, phrases array<long>, places array<int>"), "phrases")
    # What recurs grows with the corpus, so it is never broadcast.
    windows = texts.join(recurring.hint("merge"), "id").mapInArrow(_windows(window, phrase, parts), _ROWS)
    repeated = windows.groupBy("part").applyInArrow(_later(parts), _ROWS)
    return cut_lineage(repeated.groupBy("part").applyInArrow(_ranges(window), "id long, begins array<int>, ends array<int>"), "repeats")


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start in an earlier document.

    Words are separated by white space (space, tab to carriage return) and are compared
    unchanged.  Returns one row per document: ``id``, ``n_words``, ``n_removed`` and
    ``kept``, the words that are left, joined by one space.  The document with the
    smallest id keeps a passage; texts shorter than a window, null and empty ones keep all.
    Repeats within one document stay.  Ids are integers, one row each; rows without an id
    are left out.
    """
    texts = _texts(docs, id_column, text_column)
    kept = texts.join(repeated_ranges(texts, window).hint("merge"), "id", "left").mapInArrow(_keep, "id long, n_words long, n_removed long, kept binary")
    return kept.withColumn("kept", F.col("kept").cast("string"))


@F.pandas_udf(StringType())
def _cut(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
    out = []
    for value, first, last in zip(text, begins, ends):
        words = None if first is None else value.encode().split()
        for b, e in zip(reversed(first), reversed(last)) if words else ():
            del words[b:e]
        out.append(value if words is None else b" ".join(words).decode())
    return pd.Series(out, dtype=object)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """``docs`` with the words that ``remove_repeats`` removes taken out of their texts.

    Texts that lose nothing stay as they are, with their line breaks; documents that lose
    every word go.  Rows without an id stay.
    """
    found = repeated_ranges(_texts(docs, id_column, text_column), window).select(
        F.col("id").alias("__id"), F.col("begins").alias("__begins"), F.col("ends").alias("__ends"))
    joined = docs.join(found.hint("merge"), docs[id_column] == found["__id"], "left")
    left = joined.withColumn(text_column, _cut(text_column, "__begins", "__ends"))
    return left.where(F.col("__begins").isNull() | (F.col(text_column) != "")).select(docs.columns)
