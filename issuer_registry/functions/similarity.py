"""String similarity of two names.

Spark has no built-in longest-common-subsequence measure, so the score is a
vectorised pandas UDF: Arrow hands it whole batches of name pairs and each pair
costs one pass of a bit-parallel LCS over the shorter string.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of characters (bit-parallel form)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def indel_ratio(a: str | None, b: str | None) -> float | None:
    """200 × LCS / (len a + len b): 100 for equal texts, 0 for nothing in common."""
    if a is None or b is None:
        return None
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


@F.pandas_udf(DoubleType())
def _indel_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([indel_ratio(x, y) for x, y in zip(a, b)], dtype="float64")


def similarity(a: Column | str, b: Column | str) -> Column:
    """Indel similarity of two text columns, 0 to 100, null when either is null."""
    return _indel_ratio_udf(a, b)


def name_score(a: str, b: str) -> float:
    """How well two processed company names agree, 0 to 100.

    Names of similar length take the best of their similarity as written and 95 % of two others:
    that with their words sorted, and that of the words they share with all words of the one that
    has less beside them.  So a further word counts little, and a missing one nothing.  A name within
    another at least half as long again scores 90, up to eight times its length.
    """
    short, long = sorted((a, b), key=len)
    score = indel_ratio(a, b)
    if not short:
        return score
    if len(long) >= 1.5 * len(short):
        return max(score, 90.0) if len(long) <= 8 * len(short) and f" {short} " in f" {long} " else score
    words, others = a.split(), b.split()
    size = lambda some: len(" ".join(some))
    shared, least = size(set(words) & set(others)), min(size(set(words)), size(set(others)))
    return max(score, 0.95 * 200 * shared / (shared + least), 0.95 * indel_ratio(" ".join(sorted(words)), " ".join(sorted(others))))


@F.pandas_udf(DoubleType())
def name_scores(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`name_score` of two columns without nulls."""
    return pd.Series([name_score(x, y) for x, y in zip(a, b)], dtype="float64")


# Ship this module's UDF bodies by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
