"""Hashed counts of short byte sequences, the input of the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.llm.words import _buffers, slices


def trigram_counts(texts: pa.Array, classes: np.ndarray, width: int) -> np.ndarray:
    """How often each of ``width`` buckets of class trigrams occurs in every text.

    ``classes`` maps each byte to a class; texts do not run into each other.
    """
    data, offsets = _buffers(texts)
    out = np.zeros((len(texts), width), dtype=np.float32)
    group = max(1, (1 << 22) // width)
    for low in range(0, len(texts), group):
        high = min(low + group, len(texts))
        start = offsets[low]
        rows = np.repeat(np.arange(high - low), np.diff(offsets[low:high + 1]))
        code = classes[data[start:offsets[high]]].astype(np.uint32)
        if len(code) < 3:
            continue
        code = ((code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:]) * np.uint32(2654435761)) >> np.uint32(8)
        inside = rows[:-2] == rows[2:]
        cell = (rows[:-2] * width + code % np.uint32(width))[inside]
        out[low:high] = np.bincount(cell, minlength=(high - low) * width).reshape(-1, width)
    return out


def map_texts(docs: DataFrame, function, schema: str, most_bytes: int = 1 << 21) -> DataFrame:
    """Apply ``function`` to slices of a table (id, text); it returns the columns after the id."""
    names = [x.split()[0] for x in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", most_bytes):
                yield pa.RecordBatch.from_arrays([part["id"], *function(part["text"])], names)

    return docs.select("id", "text").mapInArrow(run, schema)


def labelled_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows at most, as many of each label where there are enough; the same ones in every run.

    ``rows`` has the columns ``id`` and ``label``; the number of labels must be small.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    rate = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / len(counts) / n))])
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < rate[F.col(label)] * 1_000_003)
