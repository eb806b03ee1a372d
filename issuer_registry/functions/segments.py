"""Choice of the segments a company name is cut into for the fuzzy search.

A name within k edits keeps at least one of any k + 1 disjoint segments, so
each company name takes the k + 1 segments that occur least often among the
searched names.  Choosing them is a small dynamic programme per company name.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Longest segment a name may be cut into.
SEGMENT_LIMIT = 8


def rarest_segments(n: int, parts: int, cost: dict[tuple[int, int], int], longest: int = SEGMENT_LIMIT) -> list[dict]:
    """``parts`` disjoint segments of a text of length ``n`` with the least total cost.

    ``cost`` maps (1-based start, length) to how often that piece occurs; a
    piece not in it costs 0.  Segments are at most ``longest`` long.  Returns
    ``{"start", "len"}`` records in text order.
    """
    inf = float("inf")
    best = [[inf] * (parts + 1) for _ in range(n + 1)]
    step = [[0] * (parts + 1) for _ in range(n + 1)]
    for i in range(n + 1):
        best[i][0] = 0
    for i in range(1, n + 1):
        for j in range(1, parts + 1):
            value, length = best[i - 1][j], 0
            for size in range(1, min(longest, i) + 1):
                v = best[i - size][j - 1] + cost.get((i - size + 1, size), 0)
                if v < value:
                    value, length = v, size
            best[i][j], step[i][j] = value, length
    out = []
    i, j = n, parts
    while j > 0 and i > 0:
        size = step[i][j]
        if size == 0:
            i -= 1
        else:
            out.append({"start": i - size + 1, "len": size})
            i, j = i - size, j - 1
    return out[::-1]


# Ship this module's functions by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
