"""Approximate nearest neighbours with learned partitions.

A sample's neighbour graph is split into balanced parts that cut few neighbours
apart, and a small classifier learns which part a vector belongs to.  Every vector
is indexed under its most probable part.  In large tables the parts are split again in
the same way, from samples of their own, until they are small enough.  A query goes to
its most probable parts, as many as it takes to find the neighbours of held-out sample
vectors, and all vectors there are ranked by their exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors that each split is learned from, at most about.
SAMPLE = 6000
#: Parts of each split.  A sample of fewer than 100 vectors a part is not split, so small tables are searched exactly.
PARTS = 16
#: Vectors a part on average, at most; a larger table is split once more.
PART_SIZE = 1 << 16
#: Share of the sample's neighbours that the searched parts must hold.
RECALL = 0.97
#: Vectors that one task compares with the queries of its part.
BLOCK = 8192


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other vectors of each, from exact cosines in blocks."""
    out = []
    for low in range(0, len(unit), 1024):
        cosine = unit[low:low + 1024] @ unit.T
        cosine[np.arange(len(cosine)), np.arange(low, low + len(cosine))] = -2
        out.append(np.argpartition(-cosine, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Split a neighbour graph into equal parts, each time along its smoothest direction."""
    part = np.zeros(len(graph), dtype=np.int64)
    random = np.random.default_rng(0)
    size = 1
    while size < parts:
        for p in range(size):
            own = np.flatnonzero(part == p)
            inside = part[graph[own]] == p
            place = np.searchsorted(own, graph[own] * inside + own[:1] * ~inside) if len(own) else own
            value = random.standard_normal(len(own))
            for _ in range(60):
                pull = (value[place] * inside).sum(axis=1)
                back = np.bincount(place[inside], weights=np.repeat(value, inside.sum(axis=1)), minlength=len(own))
                value = value + (pull + back) / (inside.sum(axis=1) + np.bincount(place[inside], minlength=len(own)) + 1)
                value -= value.mean()
                value /= np.linalg.norm(value) + 1e-12
            part[own[np.argsort(value, kind="stable")[len(own) // 2:]]] = p + size
        size *= 2
    return part


@dataclass
class Router:
    """Weights of the classifier and the number of parts that a query is sent to."""

    weights: np.ndarray
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        unit = _unit(vectors.astype(np.float64))
        return np.argsort(-(unit @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def learn_router(vectors: np.ndarray, parts: int = PARTS, recall: float = RECALL, neighbours: int = 5) -> Router:
    """Partition a sample's neighbour graph and train the classifier; few vectors make one part."""
    size = vectors.shape[1] if len(vectors) else 0
    if len(vectors) < 100 * parts:
        return Router(np.zeros((size + 1, 1)), 1)
    unit = _unit(vectors.astype(np.float64))
    part = balanced_parts(neighbour_graph(unit, 10), parts)
    held = np.arange(len(unit)) % 10 == 0
    inputs = np.hstack([unit, np.ones((len(unit), 1))])
    weights, target = np.zeros((size + 1, parts)), np.eye(parts)[part]
    for _ in range(300):
        logits = inputs[~held] @ weights
        share = np.exp(logits - logits.max(axis=1, keepdims=True))
        weights += 8 * (inputs[~held].T @ (target[~held] - share / share.sum(axis=1, keepdims=True)) / (~held).sum() - 1e-4 * weights)
    router = Router(weights, parts)
    order = router.order(unit)
    near = neighbour_graph(unit, neighbours)[held]
    place = (order[held][:, None, :] == order[near, 0][:, :, None]).argmax(axis=2)
    router.probes = int(np.searchsorted(np.cumsum(np.bincount(place.ravel(), minlength=parts)) / place.size, recall)) + 1
    return router


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, length: int | None = None) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Left out are null and zero vectors and those with a null or non-finite component, rows
    without an id, and vectors of another length than ``length``, by default that of most.
    """
    x = F.col(vector_column).cast("array<double>")
    good = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col(id_column).isNotNull() & good).select(F.col(id_column).cast("long").alias("id"), x.alias("vector"))
    if length is None:
        most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
        length = most[0] if most else 0
    return rows.where(F.size("vector") == length)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _learn(parts: int, recall: float, neighbours: int):
    """The router of one part, learned from its sample."""

    def run(key: tuple, sample: pa.Table) -> pa.Table:
        router = learn_router(_matrix(sample.sort_by("id")["vector"]), parts, recall, neighbours)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "weights": [router.weights.tobytes()], "probes": pa.array([router.probes], pa.int32())})

    return run


def _route(routers: dict[int, Router], parts: int, several: bool):
    """Send vectors on to the most probable of the parts that theirs was split into, or to ``several`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch["part"].to_numpy()
            for part in np.unique(of).tolist():
                own = batch.take(pa.array(np.flatnonzero(of == part)))
                router = routers.get(part)
                order = router.order(_matrix(own["vector"]))[:, :router.probes if several else 1] if router else np.zeros((len(own), 1), np.int64)
                for probe in order.T:
                    yield pa.RecordBatch.from_arrays([own["id"], own["vector"], pa.array(part * parts + probe)], ["id", "vector", "part"])

    return run


def _nearest(k: int):
    """The ``k`` nearest vectors of one block for each query of its part."""

    def run(key: tuple, queries: pa.Table, block: pa.Table) -> pa.Table:
        names = {"query": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        if not queries.num_rows or not block.num_rows:
            return pa.table({n: pa.array([], t) for n, t in names.items()})
        ids, vectors = block["id"].to_numpy(), _matrix(block["vector"]).astype(np.float64)
        norms, unit = np.linalg.norm(vectors, axis=1), _unit(vectors)
        asked, wanted = queries["id"].to_numpy(), _matrix(queries["vector"]).astype(np.float64)
        out = []
        for low in range(0, len(asked), 256):
            query = wanted[low:low + 256]
            cosine = _unit(query) @ unit.T
            cosine[asked[low:low + 256][:, None] == ids[None, :]] = -2
            least = np.partition(cosine, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)]
            # Rounding must not decide between equal vectors, so all that may tie are measured once more.
            q, c = np.nonzero((cosine >= least[:, None] - 1e-9) & (cosine > -1.5))
            score = (query[q] * vectors[c]).sum(axis=1) / (np.linalg.norm(query, axis=1)[q] * norms[c])
            order = np.lexsort((ids[c], -score, q))
            q, c, score = q[order], c[order], score[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            out.append((asked[low + q[rank < k]], ids[c[rank < k]], score[rank < k]))
        return pa.table({n: pa.array(np.concatenate(c), t) for (n, t), c in zip(names.items(), zip(*out))})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
                       sample: int = SAMPLE, parts: int = PARTS, part_size: int = PART_SIZE) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, other than the query's own row.

    Returns ``query``, ``rank`` (from 1), ``id`` and ``score``; of equal scores, the smaller id
    comes first.  Both tables have ``id_column`` and ``vector_column``; see
    ``usable_vectors`` for the rows that take no part.  Each split into ``parts``, a power of
    two, is learned from about ``sample`` vectors; every vector is indexed.  There are as many
    levels of splits as it takes for parts of ``part_size`` vectors on average.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    total, length = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    levels = 1
    while total > part_size * parts ** levels:
        levels += 1
    # Only queries as long as the indexed vectors can be compared with them.
    placed = rows.withColumn("part", F.lit(0).cast("long"))
    asked = usable_vectors(queries, id_column, vector_column, length).withColumn("part", F.lit(0).cast("long"))
    for level in range(levels):
        sized = placed.join(placed.groupBy("part").agg(F.count("*").alias("size")), "part") if level else placed.withColumn("size", F.lit(max(total, 1)))
        chosen = sized.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * sample / F.col("size"))
        learned = chosen.select("part", "id", "vector").groupBy("part").applyInArrow(_learn(parts, RECALL ** (1 / levels), k), "part long, weights binary, probes int")
        routers = {r.part: Router(np.frombuffer(r.weights).reshape(length + 1, -1), r.probes) for r in learned.collect()}
        placed = placed.mapInArrow(_route(routers, parts, several=False), "id long, vector array<double>, part long")
        asked = asked.mapInArrow(_route(routers, parts, several=True), "id long, vector array<double>, part long")

    # A part may hold many more rows than others, such as copies of one vector, so each is cut into blocks.
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(blocks, "part").select("id", "vector", "part", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    asked = asked.join(blocks, "part").select("id", "vector", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    found = asked.groupBy("part", "block").cogroup(placed.groupBy("part", "block")).applyInArrow(_nearest(k), "query long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")
