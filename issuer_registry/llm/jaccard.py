"""Groups of documents whose word n-gram sets are similar.

The order of all n-grams, rarest first, is partitioned vertically.  Every
document sends each fragment its own n-grams of that fragment, so a fragment
gets about the same share of every document and no frequent text can overload
one task.  A fragment counts in how many documents each of its n-grams occurs;
summed per document, the counts tell how much of it can be shared at all.  Most
documents end there.

The others are compared only within groups that share one of their rarest
n-grams.  A group is compared in blocks of bounded size: the overlaps of all its
pairs are counted fragment by fragment and summed per pair, inside the task, and
only the links that hold the group together leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.llm import packed
from issuer_registry.llm.components import connected_components
from issuer_registry.llm.words import SPACED, find_words, mix, sequence_hashes, slices
from issuer_registry.runtime import cut_lineage

#: Members of a group that one task compares with as many others.
GROUP_BLOCK = 1000
#: N-grams of a fragment whose overlaps are counted at once within a task.
FRAGMENT_WIDTH = 4096


def document_ngrams(part: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and fingerprint of every distinct n-gram of every text, sorted by row.

    A text of fewer words than one n-gram has its whole sequence as its only one.
    """
    found = find_words(part.column(1), SPACED, lower=True)
    at, grams = found.sequences(words)
    rows = found.rows()[at]
    sizes = np.diff(found.first)
    for length in range(1, words):
        short = np.flatnonzero(sizes == length)
        if len(short):
            whole = sequence_hashes(found.hashes, length)[found.first[short]]
            rows, grams = np.append(rows, short), np.append(grams, mix(whole + np.uint64(length)))
    order = np.argsort(grams)
    order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
    rows, grams = rows[order], grams[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    return rows[new], grams[new]


def _cut(words: int, fragments: int):
    """Send the n-grams of each fragment of the order to that fragment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for part in slices(batch, batch.schema.names[1]):
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                rows, grams = document_ngrams(part, words)
                sizes = np.bincount(rows, minlength=len(ids)).astype(np.int64)
                turn += 1
                out = [(turn % fragments, None, None, None, ids.tobytes(), sizes.tobytes())]
                fragment = packed.spread(grams, fragments)
                for f, cell in packed.blocks(fragment, {"row": rows.astype(np.int32), "gram": grams}):
                    row, n = np.unique(np.frombuffer(cell["row"], np.int32), return_counts=True)
                    out.append((f, ids[row].tobytes(), n.astype(np.int32).tobytes(), cell["gram"], None, None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32()] + [pa.binary()] * 5)],
                    ["fragment", "ids", "counts", "grams", "all_ids", "all_sizes"])

    return run


def _recurring(buckets: int):
    """Keep the n-grams that several documents have, and send them on by document."""

    def run(table: pa.Table) -> pa.Table:
        ids = np.repeat(packed.unpack(table["ids"], np.int64), packed.unpack(table["counts"], np.int32))
        grams = packed.unpack(table["grams"], np.uint64)
        order = np.argsort(grams)
        ids, grams = ids[order], grams[order]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.empty(0, np.int64)
        spread = np.diff(np.append(starts, len(grams)))
        times = np.repeat(spread, spread)
        keep = times > 1
        ids, grams, times = ids[keep], grams[keep], times[keep]
        out = [(b, c["id"], c["gram"], c["times"], None, None) for b, c in packed.blocks(
            packed.spread(mix(ids.astype(np.uint64)), buckets), {"id": ids, "gram": grams, "times": times.astype(np.int64)})]
        ids, sizes = packed.unpack(table["all_ids"], np.int64), packed.unpack(table["all_sizes"], np.int64)
        out += [(b, None, None, None, c["id"], c["size"]) for b, c in packed.blocks(
            packed.spread(mix(ids.astype(np.uint64)), buckets), {"id": ids, "size": sizes})]
        columns = list(zip(*out)) or [[]] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int32()] + [pa.binary()] * 5)],
                        ["bucket", "ids", "grams", "times", "all_ids", "all_sizes"])

    return run


def _profiles(percent: int):
    """One row per document; with its shared n-grams where it can reach the similarity."""

    def run(table: pa.Table) -> pa.Table:
        ids, sizes = packed.unpack(table["all_ids"], np.int64), packed.unpack(table["all_sizes"], np.int64)
        ids, at = np.unique(ids, return_index=True)
        sizes = sizes[at]
        of = np.searchsorted(ids, packed.unpack(table["ids"], np.int64))
        grams, times = packed.unpack(table["grams"], np.uint64), packed.unpack(table["times"], np.int64)
        able = 100 * np.bincount(of, minlength=len(ids)) >= percent * sizes
        keep = able[of]
        of, grams, times = of[keep], grams[keep], times[keep]
        order = np.lexsort((grams, times, of))
        of, grams = of[order], grams[order]
        new = np.ones(len(of), dtype=bool)
        new[1:] = (of[1:] != of[:-1]) | (grams[1:] != grams[:-1])
        of, grams = of[new], grams[new]
        first = np.searchsorted(of, np.arange(len(ids) + 1))
        shared, probes, marks = [None] * len(ids), [None] * len(ids), [None] * len(ids)
        for i in np.flatnonzero(np.diff(first)).tolist():
            own = grams[first[i]:first[i + 1]]
            # Two similar sets share one of their rarest n-grams; those of one document alone come first.
            probe = len(own) - (percent * int(sizes[i]) + 99) // 100 + 1
            if probe > 0:
                probes[i] = own[:probe].view(np.int64)
                shared[i] = np.sort(own).tobytes()
                if len(own) == sizes[i]:
                    marks[i] = int(mix(np.cumsum(mix(np.sort(own)), dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64))
        return pa.table([pa.array(ids), pa.array(sizes), pa.array(shared, pa.binary()),
                         pa.array(probes, pa.list_(pa.int64())), pa.array(marks, pa.int64())],
                        ["id", "n", "shared", "probes", "mark"])

    return run


def _linked(percent: int):
    """Compare the documents of one block pair and name the smallest linked document of each."""

    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["id"].to_numpy())
        ids, n = table["id"].to_numpy()[order], table["n"].to_numpy()[order]
        sets = table["shared"].to_pylist()
        sets = [np.frombuffer(sets[i], np.uint64) for i in order.tolist()]
        rows = np.repeat(np.arange(len(ids)), [len(s) for s in sets])
        _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        keep = times[gram] > 1
        rows, gram = rows[keep], np.unique(gram[keep], return_inverse=True)[1]
        order = np.argsort(gram, kind="stable")
        rows, gram = rows[order], gram[order]
        common = np.zeros((len(ids), len(ids)), dtype=np.float32)
        for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, FRAGMENT_WIDTH):
            s, e = np.searchsorted(gram, (low, low + FRAGMENT_WIDTH))
            held = np.zeros((len(ids), min(FRAGMENT_WIDTH, int(gram[-1]) + 1 - low)), dtype=np.float32)
            held[rows[s:e], gram[s:e] - low] = 1
            common += held @ held.T
        linked = (100 + percent) * common >= percent * (n[:, None] + n[None, :])
        np.fill_diagonal(linked, True)
        smallest = linked.argmax(axis=1)
        while True:
            reach = np.where(linked, smallest[None, :], len(ids)).min(axis=1)
            reach = np.minimum(reach, reach[reach])
            if (reach == smallest).all():
                break
            smallest = reach
        own = np.flatnonzero(smallest != np.arange(len(ids)))
        return pa.table([pa.array(ids[own]), pa.array(ids[smallest[own]])], ["a", "b"])

    return run


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      words: int = 5, percent: int = 80, fragments: int | None = None) -> DataFrame:
    """Group documents whose n-gram sets overlap by at least ``percent`` of their union.

    Returns one row per document: ``id``, ``n`` (distinct n-grams, words lower-cased
    from A to Z and split at white space) and ``component``, the smallest id that can
    be reached over links, its own id if there is none.  A text of fewer than ``words``
    words counts as one n-gram; null and empty texts have none and are linked with
    nothing.  Ids are integers; rows without one are left out, and a row repeated
    in full counts once.  ``fragments`` defaults to the shuffle partitions of the
    session, which should grow with the input.
    """
    spark = docs.sparkSession
    fragments = fragments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    cut = texts.mapInArrow(_cut(words, fragments), "fragment int, ids binary, counts binary, grams binary, all_ids binary, all_sizes binary")
    recurring = cut.groupBy("fragment").applyInArrow(
        _recurring(fragments), "bucket int, ids binary, grams binary, times binary, all_ids binary, all_sizes binary")
    profiles = cut_lineage(recurring.groupBy("bucket").applyInArrow(
        _profiles(percent), "id long, n long, shared binary, probes array<long>, mark long"), "ngrams")

    able = profiles.where("probes is not null")
    # Equal sets are linked to their first document, which then stands for all of them.
    copies = able.where("mark is not null").groupBy("mark", "n").agg(F.min("id").alias("b"), F.count("*").alias("times")).where("times > 1")
    copies = cut_lineage(able.where("mark is not null").select("mark", "n", F.col("id").alias("a")).join(copies, ["mark", "n"])
                         .where("a <> b").select("a", "b"), "copies")
    single = able.join(copies, able.id == copies.a, "left_anti")

    postings = single.select("id", ((F.size("probes") - F.col("n")) / F.col("n")).alias("rest"), F.explode("probes").alias("gram"))
    first = postings.groupBy("gram").agg(F.min(F.struct(-F.col("rest"), "id"))["id"].alias("first"), F.count("*").alias("times"))
    members = cut_lineage(postings.select("gram", "id").join(first.where("times > 1"), "gram").select("first", "id").distinct(), "members")
    pieces = members.groupBy("first").agg(F.ceil(F.count("*") / GROUP_BLOCK).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    placed = members.join(pieces, "first").select(
        "first", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
    placed = placed.select("first", "id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    links = placed.join(single.select("id", "n", "shared"), "id").groupBy("first", "low", "high").applyInArrow(_linked(percent), "a long, b long")

    components = connected_components(links.union(copies))
    return profiles.select("id", "n").join(components, profiles.id == components.node, "left").select(
        "id", "n", F.coalesce("component", "id").alias("component"))
