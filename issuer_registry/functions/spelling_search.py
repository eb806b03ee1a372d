"""Closest spellings among two blocks of names.

Every name of one block is held against those of the other whose length is near enough.  A
name's letter counts are kept as the bits of one integer, so that a pair costs one comparison of
two integers: names whose counts differ by more than the edits allowed cannot be similar.  Only
the pairs that are left are compared letter by letter, many at a time.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from issuer_registry.functions.similarity import lcs_length

# Letters that are counted together, each group up to so many times: one bit for each count.
LETTER_GROUPS = {"a": 6, "e": 3, "i": 4, "n": 4, " ": 5, "t": 3, "r": 3, "s": 3, "k": 3, "u": 3, "m": 3, "o": 2, "l": 2, "d": 2,
                 "p": 2, "g": 2, "b": 2, "h": 2, "j": 1, "y": 1, "w": 1, "v": 1, "c": 1, "f": 1, "qxz": 1, "0123456789_": 3}
# Pairs whose letter counts are compared at once, few enough to stay in a processor's cache.
CACHED = 1 << 15
# Pairs that are compared letter by letter at once.
AT_ONCE = 1 << 18
# The letters of a name up to this length fit into one integer.
WORD_BITS = 64


def _letters(names: pd.Series, length: int) -> np.ndarray:
    """The characters of ASCII names of one length, a row for each name."""
    return np.frombuffer("".join(names).encode("ascii"), dtype=np.uint8).reshape(len(names), length)


def letter_bits(letters: np.ndarray) -> np.ndarray:
    """Letter counts as bits: an inserted or deleted letter changes at most one of them."""
    bits, at = np.zeros(len(letters), dtype=np.uint64), 0
    for group, most in LETTER_GROUPS.items():
        count = np.isin(letters, np.frombuffer(group.encode(), dtype=np.uint8)).sum(axis=1)
        for least in range(1, most + 1):
            bits |= (count >= least).astype(np.uint64) << np.uint64(at)
            at += 1
    return bits


def common_lengths(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Longest common subsequence of the names ``a[left]`` and ``b[right]``, given as letters."""
    length = a.shape[1]
    if length > WORD_BITS:
        text = lambda row: row.tobytes().decode("ascii")
        return np.array([lcs_length(text(a[i]), text(b[j])) for i, j in zip(left, right)], dtype=np.int64)
    own, at = np.unique(left, return_inverse=True)
    masks = np.zeros((len(own), 128), dtype=np.uint64)
    for i in range(length):
        masks[np.arange(len(own)), a[own, i]] |= np.uint64(1 << i)
    masks = masks.ravel()
    start, others = at * 128, b[right]
    rest = np.full(len(left), 2**64 - 1, dtype=np.uint64)
    for j in range(b.shape[1]):
        met = rest & masks[start + others[:, j]]
        rest = (rest + met) | (rest - met)
    return length - np.bitwise_count(rest & np.uint64((1 << length) - 1)).astype(np.int64)


def _trigrams(name: str) -> list[str]:
    padded = f"\0\0{name}\0\0"
    return [padded[i:i + 3] for i in range(len(name) + 2)]


class _RareTrigrams:
    """The rarest trigrams of each company name, of which every similar name has one.

    An inserted or deleted letter changes at most three trigrams.  So of a company name that may
    differ by k letters, one of any 3 k + 1 trigrams is left, and those that are rarest among the searched
    names are taken.
    """

    def __init__(self, names: pd.Series, slack: float):
        self._slack, self._rare = slack, {}
        self._counts = Counter(gram for name in names for gram in _trigrams(name))

    def of(self, company: str) -> set[str]:
        if company not in self._rare:
            longest = int(len(company) * (1 + self._slack) / (1 - self._slack))
            needed = 3 * int((len(company) + longest) * self._slack) + 1
            self._rare[company] = set(sorted(_trigrams(company), key=self._counts.__getitem__)[:needed])
        return self._rare[company]

    def shared(self, names: np.ndarray, companies: np.ndarray) -> np.ndarray:
        return np.array([not self.of(company).isdisjoint(_trigrams(name)) for name, company in zip(names, companies)], dtype=bool)


def _near(a: np.ndarray, b: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs whose letter counts differ by at most ``budget``, in batches: rows of ``a``, of ``b``, and the difference."""
    step = max(1, CACHED // len(b))
    differing, apart = np.empty((step, len(b)), dtype=np.uint64), np.empty((step, len(b)), dtype=np.uint8)
    batch, size = [], 0
    for first in range(0, len(a), step):
        some = a[first:first + step, None]
        np.bitwise_xor(some, b, out=differing[:len(some)])
        np.bitwise_count(differing[:len(some)], out=apart[:len(some)])
        at = np.flatnonzero(apart[:len(some)] <= budget)
        if len(at):
            batch.append((first + at // len(b), at % len(b), apart.ravel()[at]))
            size += len(at)
        if size >= AT_ONCE:
            yield tuple(map(np.concatenate, zip(*batch)))
            batch, size = [], 0
    if batch:
        yield tuple(map(np.concatenate, zip(*batch)))


def _best(found: list[pd.DataFrame]) -> pd.DataFrame:
    """The company with the highest score for each name, the first one on a tie."""
    return pd.concat(found).sort_values(["name", "score", "company"], ascending=[True, False, True]).drop_duplicates("name")


def closest_names(names: pd.DataFrame, companies: pd.DataFrame, threshold: float, sorted_weight: float,
                  rare_trigrams: bool = False) -> pd.DataFrame:
    """For each name, the company name with the best similarity of at least ``threshold``, if any.

    Names are compared as written and, weighted by ``sorted_weight``, with their words in order.
    ``names`` has ``proc`` and ``ordered`` (these two forms), ``companies`` also ``symbol``, of which the
    lowest wins a tie.  With ``rare_trigrams``, only names that share a rare trigram are scored.
    """
    slack, turned = (100 - threshold) / 100 + 1e-9, (100 - threshold / sorted_weight) / 100 + 1e-9
    companies = companies.sort_values("symbol").reset_index(drop=True)
    if rare_trigrams:
        written_grams, ordered_grams = _RareTrigrams(names["proc"], slack), _RareTrigrams(names["ordered"], turned)
    known = {}
    for length, some in companies.groupby(companies["proc"].str.len()):
        written = _letters(some["proc"], length)
        known[length] = some, written, _letters(some["ordered"], length), letter_bits(written)
    found = [pd.DataFrame({"name": [], "company": [], "score": []}, dtype="int64")]
    for length, some in names.groupby(names["proc"].str.len()):
        written, ordered = _letters(some["proc"], length), _letters(some["ordered"], length)
        bits = letter_bits(written)
        for other, (listed, c_written, c_ordered, c_bits) in known.items():
            total = length + other
            if abs(length - other) > int(total * slack):
                continue
            for left, right, apart in _near(bits, c_bits, int(total * slack)):
                if rare_trigrams:
                    pair = lambda form: (some[form].to_numpy()[left], listed[form].to_numpy()[right])
                    shared = written_grams.shared(*pair("proc")) | ordered_grams.shared(*pair("ordered"))
                    left, right, apart = left[shared], right[shared], apart[shared]
                score = 200.0 * common_lengths(written, c_written, left, right) / total
                again = np.flatnonzero(apart <= int(total * turned))
                score[again] = np.maximum(score[again], sorted_weight * (
                    200.0 * common_lengths(ordered, c_ordered, left[again], right[again]) / total))
                good = score >= threshold
                if good.any():
                    found.append(_best([pd.DataFrame({
                        "name": some.index.to_numpy()[left[good]], "company": listed.index.to_numpy()[right[good]], "score": score[good]})]))
    best = _best(found)
    return pd.DataFrame({"proc": names["proc"].loc[best["name"]].to_numpy(), "choice_proc": companies["proc"].loc[best["company"]].to_numpy()})


def name_search(threshold: float, sorted_weight: float, rare_trigrams: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """:func:`closest_names` with these settings, as a function of a block of names and one of companies.

    Their words are put in order here, so that each name is sent to its tasks only once.
    """
    ordered = lambda block: block.assign(ordered=[" ".join(sorted(name.split(" "))) for name in block["proc"]])
    return lambda names, companies: closest_names(ordered(names), ordered(companies), threshold, sorted_weight, rare_trigrams)


# Ship this module's functions by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
