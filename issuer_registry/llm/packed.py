"""Shuffling many small numbers as a few binary blocks.

Per-word work makes hundreds of numbers per document.  Sent as single rows they
would cost far more than the numbers themselves, so tasks pack the numbers for
one target into one row, and the receiving task unpacks whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def spread(values: np.ndarray, parts: int) -> np.ndarray:
    """Assign 64-bit fingerprints to ``parts`` equal ranges of their values."""
    return ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def blocks(part: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[tuple[int, dict[str, bytes]]]:
    """Group equally long columns by ``part``, keeping the order within each part."""
    small = part.astype(np.uint16) if len(part) and part.max() < 1 << 16 else part
    order = np.argsort(small, kind="stable")
    found, at = np.unique(part[order], return_index=True)
    ends = np.append(at[1:], len(part))
    sorted_columns = {k: v[order] for k, v in columns.items()}
    for p, s, e in zip(found.tolist(), at.tolist(), ends.tolist()):
        yield p, {k: v[s:e].tobytes() for k, v in sorted_columns.items()}


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All numbers of a column of binary blocks, in row order; nulls hold none."""
    parts = [np.frombuffer(x, dtype=dtype) for x in column.to_pylist() if x]
    return np.concatenate(parts) if parts else np.empty(0, dtype=dtype)


def counts(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """How many numbers of ``width`` bytes each block of a column holds."""
    return np.array([len(x) // width if x else 0 for x in column.to_pylist()], dtype=np.int64)
