"""What text filters remove, alone and one after the other, in every order.

A filter that looks useful may only repeat what the others do, and the one that
runs first gets the credit.  This audit tests every document with all filters, so
that any order can be evaluated from the counts of documents by the set of
filters that they fail.

Four filters look at a document alone.  The fifth removes copies of documents with
a smaller id, which needs all texts.  To shuffle few of them, a counting Bloom
filter is made first: every task counts the texts of its share in a sketch, the
sketches are added up, and a text with a counter of one occurs only once.  Only the
other texts, copies and a few unlucky ones, are grouped by their full wording.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuer_registry.llm import packed
from issuer_registry.llm.words import SPACED, _buffers, find_words, slices
from issuer_registry.runtime import cut_lineage

#: The filters in the order of their bits: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

#: Counters that each text raises, and counters for each text.
PROBES = 4
COUNTERS_PER_TEXT = 16
#: Counters at most; as one bit each they take 128 MB.  With more than about 67 million texts
#: the sketch clears fewer of them and more are shuffled; the result stays the same.
MOST_COUNTERS = 1 << 30
_SEGMENT = 1 << 20


@dataclass(frozen=True)
class Limits:
    """When a text fails: its words, distinct words and capitals, and the symbols it may not hold."""

    words: int = 100
    distinct_percent: int = 80
    capital_percent: int = 10
    symbols: bytes = b"#$%&*|"


def failed_filters(texts: pa.Array, limits: Limits) -> np.ndarray:
    """The bits of the first four filters that each text fails; a null text is empty."""
    found = find_words(texts, SPACED, lower=False)
    rows, n = found.rows(), np.diff(found.first)
    order = np.lexsort((found.hashes, rows))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (found.hashes[order[1:]] == found.hashes[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    distinct = n - np.bincount(rows[order[again]], minlength=len(n))

    data, offsets = _buffers(texts)

    def count(kinds: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(kinds[data], out=total[1:])
        return np.diff(total[offsets])

    byte = np.arange(256)
    capitals = count((byte >= ord("A")) & (byte <= ord("Z")))
    points = count((byte & 0xC0) != 0x80)
    symbols = count(np.isin(byte, list(limits.symbols)))
    fails = [n < limits.words, 100 * distinct < limits.distinct_percent * n, 100 * capitals > limits.capital_percent * points, symbols > 0]
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(fails))


def _tested(limits: Limits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["part"], part["mark"], pa.array(failed_filters(part["text"], limits), pa.int32())], ["id", "part", "mark", "failed"])

    return run


def _counters(marks: np.ndarray, size: int) -> np.ndarray:
    """The counters of each text, one row per probe; ``size`` is a power of two."""
    low, high = marks & np.uint64(0xFFFFFFFF), marks >> np.uint64(32) | np.uint64(1)
    return (low + np.arange(PROBES, dtype=np.uint64)[:, None] * high) & np.uint64(size - 1)


def _count_texts(size: int):
    """Sketches of a task's texts, cut into segments: each raised counter once, or twice if more often."""

    def sketch(marks: list[np.ndarray]) -> pa.RecordBatch:
        raised, times = np.unique(_counters(np.concatenate(marks), size), return_counts=True)
        raised = np.repeat(raised, np.minimum(times, 2))
        out = [(s, c["counter"]) for s, c in packed.blocks((raised // _SEGMENT).astype(np.int32), {"counter": (raised % _SEGMENT).astype(np.uint32)})]
        return pa.RecordBatch.from_arrays([pa.array([s for s, _ in out], pa.int32()), pa.array([c for _, c in out], pa.binary())], ["segment", "counters"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch["mark"].to_numpy(zero_copy_only=False).view(np.uint64))
            n += batch.num_rows
            if n >= 1 << 20:
                yield sketch(held)
                held, n = [], 0
        if n:
            yield sketch(held)

    return run


def _merged(table: pa.Table) -> pa.Table:
    """Add up the sketches of one segment; a bit says that its counter is above one."""
    total = np.bincount(packed.unpack(table["counters"], np.uint32), minlength=_SEGMENT)
    return pa.table([table["segment"][:1], pa.array([np.packbits(total > 1).tobytes()], pa.binary())], ["segment", "bits"])


def maybe_repeated(marks: DataFrame):
    """A function of a column of text fingerprints: false where no other row of ``marks`` has the same.

    ``marks`` has the fingerprints in a long column ``mark``.
    """
    spark = marks.sparkSession
    size = min(max(1 << (marks.count() * COUNTERS_PER_TEXT).bit_length(), _SEGMENT), MOST_COUNTERS)
    merged = marks.select("mark").mapInArrow(_count_texts(size), "segment int, counters binary").groupBy("segment").applyInArrow(_merged, "segment int, bits binary")
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():
        bits[row.segment * _SEGMENT // 8:(row.segment + 1) * _SEGMENT // 8] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def test(column: pa.Array) -> pa.Array:
        at = _counters(column.to_numpy(zero_copy_only=False).view(np.uint64), size)
        return pa.array((shared.value[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 0x80 > 0).all(axis=0))

    return test


def apply_filters(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """The filters that every row of ``docs`` fails: ``id``, ``part`` and the bits ``failed``.

    A null text is empty and a null part is the empty string.  A text is a copy if a row
    with a smaller id has the same; a row without an id is no copy, and others are no
    copies of it.  Rows that repeat an id are tested each.
    """
    mark = F.xxhash64("text")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.coalesce(text_column, F.lit("")).alias("text"))
    tested = cut_lineage(texts.withColumn("mark", mark).mapInArrow(_tested(limits), f"id {dict(texts.dtypes)['id']}, part string, mark long, failed int"), "filters")
    repeated = maybe_repeated(tested)
    known = F.col("id").isNotNull()
    first = texts.where(known).where(repeated(mark)).groupBy("text").agg(F.min("id").alias("id")).select("id", mark.alias("mark"), F.lit(True).alias("first"))
    # The fingerprint tells rows that repeat an id apart.
    found = tested.where(known).join(first.distinct(), ["id", "mark"], "left")
    copy = F.when(F.col("first").isNull() & repeated(F.col("mark")), COPY).otherwise(0)
    return found.select("id", "part", F.col("failed").bitwiseOR(copy).alias("failed")).union(tested.where(~known).select("id", "part", "failed"))


def _bits(test) -> Column:
    """The bits of the filters for which ``test`` holds."""
    return sum((F.when(test(name), 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)), F.lit(0))


def audit_orders(tested: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each part.

    ``tested`` is the result of ``apply_filters``; ``labels`` has ``id``, ``good`` and ``toxic``
    (booleans).  A document has a label if any of its rows in ``labels`` has.  Returns ``part``,
    ``filter_order``, ``step`` (from 1) and counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail the filter, removed earlier), ``unique_fails`` (fail
    this filter only), ``good_lost`` and ``toxic_lost`` (of the removed ones), and ``shapley``, the
    documents that the filter removes summed over all orders.  An empty table gives no rows.
    """
    yes = lambda name: F.max(F.coalesce(name, F.lit(False)).cast("int")).alias(name)
    labels = labels.where("id is not null").groupBy("id").agg(yes("good"), yes("toxic"))
    known = F.col("id").isNotNull()
    rows = tested.where(known).join(labels, "id", "left").select("part", "failed", "good", "toxic").union(
        tested.where(~known).select("part", "failed", F.lit(0), F.lit(0)))
    counts = rows.groupBy("part", "failed").agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = counts.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = lambda name: F.instr("filter_order", name)
    steps = steps.withColumns({"own": _bits(lambda name: place(name) == F.col("step")), "earlier": _bits(lambda name: place(name) < F.col("step"))})
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("earlier")) > 0
    total = lambda test, value="n": F.sum(F.when(test, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")
    # A document that fails several filters is removed by each of them in an equal share of the orders.
    share = F.col("n") * F.lit(factorial(len(FILTERS))) / F.greatest(F.bit_count("failed"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"), total(fails, share).alias("shapley"))
