"""Byte-level byte-pair encoding and decoding by replaying merges over a word index.

A task splits its share of the corpus into words and encodes each distinct word
once.  It puts all of them into one array of symbols with an inverted index from
the rank of a mergeable pair to the places where the pair stands, and applies the
merges in rank order.  A merge touches only the two neighbouring pairs.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from issuer_registry.llm.words import slices

#: Splits a text into the words that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose ids a task remembers; it forgets all of them when there are more.
REMEMBERED_WORDS = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


_NONE = np.int32(np.iinfo(np.int32).max)


class Merges:
    """All pairs of tokens that together are a token, with its id, which is also the rank of their merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        pairs = sorted((a << 32 | b, rank) for token, rank in ranks.items() for i in range(1, len(token))
                       if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None)
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self.merged = self.merged.astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``_NONE``; negative ids pair with nothing."""
        if not len(self.pairs):
            return np.full(len(left), _NONE)
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def one_by_one(self, word: bytes) -> list[int]:
        """Token ids of a single word, merging one pair at a time."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while True:
            ranks = [self.ranks.get(a + b, _NONE) for a, b in zip(parts, parts[1:])]
            if not ranks or (least := min(ranks)) == _NONE:
                return [self.ranks[x] for x in parts]
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


def replay_merges(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and how many each word has.

    The result is that of merging, in each word, the pair of the lowest rank first and
    from the left.  A word that is itself a token is left whole.
    """
    data = np.frombuffer(b"\n".join([*words, b""]), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)[:len(ends)]
    symbol = merges.bytes[data]
    symbol[ends] = -1
    for word, start, end in zip(words, starts.tolist(), ends.tolist()):
        if (whole := merges.ranks.get(word)) is not None:
            symbol[start], symbol[start + 1:end] = whole, -2
    length = len(symbol)
    after, before = np.arange(1, length + 1, dtype=np.int32), np.arange(-1, length - 1, dtype=np.int32)
    rank = np.append(merges.rank(symbol[:-1], symbol[1:]), _NONE)
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []
    odd = []

    def index(at: np.ndarray) -> None:
        at = at[rank[at] != _NONE]
        if len(at):
            at = at[np.argsort(rank[at], kind="stable")]
            own = rank[at]
            cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
            for r, s, e in zip(own[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                if r not in places:
                    places[r] = []
                    heapq.heappush(queue, r)
                places[r].append(at[s:e])

    index(np.arange(length))
    while queue:
        r = heapq.heappop(queue)
        at = np.concatenate(places.pop(r))
        at = np.unique(at[rank[at] == r])
        if not len(at):
            continue
        chained = after[at[:-1]] == at[1:]
        if chained.any():
            # Of overlapping pairs, such as those in "aaa", every second one from the left is merged.
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(np.append(False, chained), 0, np.arange(len(at))))
            at = at[run % 2 == 0]
        other = after[at]
        behind = after[other]
        symbol[at], symbol[other], rank[other] = r, -2, _NONE
        after[at], before[behind] = behind, at
        front = before[at]
        rank[at] = merges.rank(symbol[at], symbol[behind])
        inner = front[front >= 0]
        rank[inner] = merges.rank(symbol[inner], symbol[after[inner]])
        touched = np.append(at, inner)
        early = touched[rank[touched] < r]
        if len(early):
            # A merge that enables one of lower rank can change what its word merges next.
            odd.append(early)
        index(touched)
    kept = symbol >= 0
    sizes = np.add.reduceat(kept, starts) if len(starts) else np.empty(0, np.int64)
    ids = symbol[kept]
    if odd:
        again = np.unique(np.searchsorted(ends, np.concatenate(odd)))
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for w in again.tolist():
            parts[w] = np.array(merges.one_by_one(words[w]), np.int32)
            sizes[w] = len(parts[w])
        ids = np.concatenate(parts)
    return ids, sizes


class _Encoder:
    """Numbers the words of a task's texts and encodes each distinct word once."""

    def __init__(self, merges: Merges, pattern: str):
        self.merges, self.split = merges, regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Iterator[bytes | None]) -> list[np.ndarray]:
        """Word numbers of each text; all words of the batch are encoded together afterwards."""
        if len(self.number) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.number)
        numbers = []
        for text in texts:
            words = self.split((text or b"").decode("utf-8", "replace"))
            numbers.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        new = [w.encode() for w in islice(self.number, known, None)]
        if new:
            ids, sizes = replay_merges(new, self.merges)
            self.ids, self.ends = np.append(self.ids, ids), np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        return numbers

    def token_ids(self, numbers: list[np.ndarray]) -> pa.ListArray:
        words = np.concatenate(numbers)
        sizes = self.ends[words + 1] - self.ends[words]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.ends[words] - ends[:-1], sizes) + np.arange(ends[-1])]
        firsts = np.append(0, np.cumsum([len(n) for n in numbers]))
        return pa.ListArray.from_arrays(pa.array(ends[firsts].astype(np.int32)), pa.array(ids))


def encode(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", ids_column: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of every whole text as an array of integers.

    Each match of ``pattern`` is encoded separately; there are no special tokens.  Null
    and empty texts have no tokens.  All other columns are kept; one named
    ``ids_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(Merges(shared.value), pattern)
        for batch in batches:
            for share in slices(batch, text_column, 1 << 23):
                numbers = encoder.encode(x.as_py() for x in share[text_column].cast(pa.binary()))
                for part in slices(share, text_column, 1 << 20):
                    yield part.append_column(ids_column, encoder.token_ids(numbers[:part.num_rows]))
                    del numbers[:part.num_rows]

    kept = docs.drop(ids_column)
    return kept.mapInArrow(run, StructType([*kept.schema, StructField(ids_column, ArrayType(IntegerType()))]))


def decode(docs: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for.

    A null or empty list gives no bytes, and so does an id without a token.  All other
    columns are kept; one named ``bytes_column`` is replaced.
    """
    size = max(ranks.values(), default=-1) + 2
    tokens = [b""] * size
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = docs.sparkSession.sparkContext.broadcast((b"".join(tokens), np.append(0, np.cumsum([len(t) for t in tokens]))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, ends = np.frombuffer(shared.value[0], np.uint8), shared.value[1]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part[ids_column]
                ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                ids = np.where((ids < 0) | (ids >= size), size - 1, ids)
                lengths = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
                sizes = ends[ids + 1] - ends[ids]
                to = np.append(0, np.cumsum(sizes))
                data = flat[np.repeat(ends[ids] - to[:-1], sizes) + np.arange(to[-1])]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(to[lengths].astype(np.int32)), pa.py_buffer(data)])
                yield part.append_column(bytes_column, decoded)

    kept = docs.drop(bytes_column)
    return kept.mapInArrow(run, StructType([*kept.schema, StructField(bytes_column, BinaryType())]))
