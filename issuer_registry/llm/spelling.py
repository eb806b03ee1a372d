"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Near words are found from the words themselves: every task generates all edits
of its words and probes them against Bloom filters of the vocabulary, one for each word
length, which every task holds.  The few edits that pass are joined to the vocabulary,
which removes false ones.  Each pair is generated once: from its longer word, or from
the one with the smaller letter where they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.llm import packed
from issuer_registry.llm.words import _LOWER, SPACED, _buffers, find_words, mix, slices
from issuer_registry.runtime import cut_lineage

#: Bits of a filter for each word, and set by each word; all lie in one block of 64.
BITS_PER_WORD = 24
_PROBES = 5
#: Blocks of all filters at most; they take 128 MB.  With more than about 45 million words the
#: filters let more false edits pass, which costs shuffled rows and changes no result.
MOST_BLOCKS = 1 << 24
_SEGMENT = 1 << 14
#: Edits that a task tests at once.
_EDITS = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def letters_only(texts: pa.Array) -> pa.Array:
    """The texts with a space in place of every byte outside A-Z, a-z and U+00C0 to U+00FF."""
    data, offsets = _buffers(texts)
    # In UTF-8 these characters, and only these, begin with the byte C3.
    lead = data == 0xC3
    letter = _LETTER[data] | lead
    letter[1:] |= lead[:-1]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(np.where(letter, data, np.uint8(0x20)))])


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of ``data`` as strings."""
    offsets = np.append(0, np.cumsum(ends - starts))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def _counted(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 23):
                found = find_words(letters_only(part["text"]), SPACED, lower=True)
                points = np.append(0, np.cumsum((found.data & 0xC0) != 0x80))
                at = np.flatnonzero(points[found.ends] - points[found.starts] >= shortest)
                _, first, n = np.unique(found.hashes[at], return_index=True, return_counts=True)
                words = _spans(found.data, found.starts[at[first]], found.ends[at[first]])
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(n)], ["word", "n"])

    return run


def count_words(docs: DataFrame, text_column: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences, of the words in whole texts.

    A word is a run of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at least
    ``shortest`` letters; words with fewer than ``least`` occurrences are left out.  Null texts have
    no words, and repeated rows count each.
    """
    words = docs.select(F.col(text_column).alias("text")).where("text is not null").mapInArrow(_counted(shortest), "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _by_length(words: pa.ChunkedArray | pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word length, places of these words, and their letters as a matrix."""
    found = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.array([len(w) for w in found], dtype=np.int64)
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        for low in range(0, len(at), max(1, _EDITS // max(size, 1) // 8)):
            some = at[low:low + max(1, _EDITS // max(size, 1) // 8)]
            yield size, some, np.frombuffer(b"".join(found[i] for i in some), np.uint8).reshape(len(some), size)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size, _BASE, np.uint64)), dtype=np.uint64)


def _prefixes(letters: np.ndarray) -> np.ndarray:
    """Fingerprints of the first 0, 1, 2 ... letters of every word, before mixing."""
    out = np.zeros((len(letters), letters.shape[1] + 1), dtype=np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * _powers(letters.shape[1])[:-1], axis=1, dtype=np.uint64, out=out[:, 1:])
    return out


def _bits(marks: np.ndarray) -> np.ndarray:
    """The bits that a word sets in its block, taken from the low half of its fingerprint."""
    out = np.zeros(marks.shape, dtype=np.uint64)
    for probe in range(_PROBES):
        out |= np.uint64(1) << (marks >> np.uint64(6 * probe) & np.uint64(63))
    return out


def _block(marks: np.ndarray, blocks: int) -> np.ndarray:
    return (marks >> np.uint64(32)) & np.uint64(blocks - 1)


def _filter_parts(blocks: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for size, _, letters in _by_length(batch["word"]):
                marks = mix(_prefixes(letters)[:, -1])
                block = _block(marks, blocks[size])
                out += [(size, s, c["block"], c["bits"]) for s, c in packed.blocks(
                    (block // _SEGMENT).astype(np.int32), {"block": (block % _SEGMENT).astype(np.uint32), "bits": _bits(marks)})]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 4, [pa.int32(), pa.int32(), pa.binary(), pa.binary()])],
                                             ["size", "segment", "blocks", "bits"])

    return run


def _filter_segment(table: pa.Table) -> pa.Table:
    held = np.zeros(_SEGMENT, dtype=np.uint64)
    np.bitwise_or.at(held, packed.unpack(table["blocks"], np.uint32), packed.unpack(table["bits"], np.uint64))
    return pa.table([table["size"][:1], table["segment"][:1], pa.array([held.tobytes()], pa.binary())], ["size", "segment", "held"])


def vocabulary_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length, merged from those of all tasks."""
    counts = {r[0]: r[1] for r in vocabulary.groupBy(F.char_length("word")).count().collect()}
    total = sum(counts.values())
    # Every length gets its share of the blocks, rounded up to a power of two.
    share = min(BITS_PER_WORD / 64, MOST_BLOCKS / max(total, 1) / 2)
    blocks = {size: 1 << int(np.ceil(np.log2(max(n * share, 1)))) for size, n in counts.items()}
    parts = vocabulary.select("word").mapInArrow(_filter_parts(blocks), "size int, segment int, blocks binary, bits binary")
    filters = {size: np.zeros(n, dtype=np.uint64) for size, n in blocks.items()}
    for row in parts.groupBy("size", "segment").applyInArrow(_filter_segment, "size int, segment int, held binary").toLocalIterator():
        part = filters[row["size"]][row.segment * _SEGMENT:(row.segment + 1) * _SEGMENT]
        part[:] = np.frombuffer(row.held, np.uint64)[:len(part)]
    return filters


def _edits(letters: np.ndarray, filters: dict[int, np.ndarray], alphabet: np.ndarray) -> Iterator[tuple[int, str]]:
    """Row and wording of the edits of equally long words that the filters let pass."""
    size = letters.shape[1]
    prefixes, powers = _prefixes(letters), _powers(size)

    def passed(marks: np.ndarray, held: np.ndarray) -> np.ndarray:
        marks = mix(marks)
        bits = _bits(marks)
        return held[_block(marks, len(held))] & bits == bits

    if size - 1 in filters:
        marks = prefixes[:, :-1] + (prefixes[:, -1:] - prefixes[:, 1:]) * np.uint64(_INVERSE)
        # Of equal letters side by side only the first is deleted, as the others give the same word.
        new = np.ones(letters.shape, dtype=bool)
        new[:, 1:] = letters[:, 1:] != letters[:, :-1]
        for row, at in np.argwhere(passed(marks, filters[size - 1]) & new).tolist():
            word = letters[row].tobytes()
            yield row, (word[:at] + word[at + 1:]).decode("latin-1")
    step = max(1, _EDITS // (len(letters) * len(alphabet)))
    for low in range(0, size, step):
        own = letters[:, low:low + step, None]
        change = (alphabet.astype(np.uint64) - own) * powers[low:min(low + step, size), None]
        for row, at, to in np.argwhere(passed(prefixes[:, -1:, None] + change, filters[size]) & (alphabet > own)).tolist():
            word = letters[row].tobytes()
            yield row, (word[:low + at] + bytes([alphabet[to]]) + word[low + at + 1:]).decode("latin-1")


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words, each once: ``a``, ``a_n``, ``b``, ``b_n``.

    ``vocabulary`` has distinct words of letters up to U+00FF and their counts, ``word`` and ``n``.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(vocabulary_filters(vocabulary))
    alphabet = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct()
    alphabet = np.array(sorted(ord(r.c) for r in alphabet.collect()), dtype=np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, at, letters in _by_length(batch["word"]):
                found = list(_edits(letters, shared.value, alphabet))
                rows = pa.array(at[[r for r, _ in found]] if found else [], pa.int64())
                yield pa.RecordBatch.from_arrays([batch["word"].take(rows), batch["n"].take(rows), pa.array([e for _, e in found], pa.string())], ["a", "a_n", "b"])

    edits = vocabulary.select("word", "n").mapInArrow(run, "a string, a_n long, b string")
    return edits.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b").select("a", "a_n", "b", "b_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` of every ``word`` to the last one; each round doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(vocabulary: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of every word that looks like a variant of a more frequent one.

    ``vocabulary`` has distinct words and their counts, as ``count_words`` returns them.  Returns
    ``word``, ``form`` (the near word with the largest count, of equal ones the first in
    code-point order, if it is at least ``times`` that of the word, which must be 2 or more; else
    null), ``root`` (the last form reached from the word, itself if it has none), ``n``, ``n_near``
    (near words) and ``form_n``.
    """
    vocabulary = cut_lineage(vocabulary.select("word", "n"), "vocabulary")
    pairs = cut_lineage(near_pairs(vocabulary), "near")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = cut_lineage(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "variants")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
