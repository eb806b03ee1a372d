"""Conversations rebuilt from messages that quote each other.

Quoted lines carry one mark for each time they were quoted.  The sentences of every
level are normalised and hashed, and so are those that a message itself adds.  An
original holds what a reply quotes one level further out, and the message that holds
most of the whole quotation becomes the parent.

Rare sentences are followed first.  More frequent ones are followed only where they can
still lead to a better original, and messages that differ in nothing but rarer sentences
are then compared as one.  So a notice that many messages end with never pairs all of
them with all replies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.runtime import cut_lineage

_LEVEL = re.compile(r"^(?:[ \t]*>)+")
_SENTENCE = re.compile(r"(?<=[.!?:])\s+")

#: Sentences that at most so many different messages hold are followed first, then those with up to ``MORE`` times as many, and so on.
FEW_HOLDERS = 4
MORE = 16
_PARTS = "array<struct<level: int, hash: long, length: int>>"


def parse_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its passages with their quote level (0: its own).

    A line that introduces a quotation ("... wrote:") belongs to neither.
    """
    levels: list[tuple[int, list[str]]] = []
    for line in text.splitlines():
        marks = _LEVEL.match(line)
        level = marks[0].count(">") if marks else 0
        line = line[marks.end():].strip() if marks else line.rstrip()
        if levels and level > levels[-1][0] and levels[-1][1] and levels[-1][1][-1].endswith(":"):
            levels[-1][1].pop()
        if not levels or levels[-1][0] != level:
            levels.append((level, []))
        levels[-1][1].append(line)
    own = "\n".join("\n".join(lines) for level, lines in levels if level == 0)
    return re.sub(r"\n{3,}", "\n\n", own).strip(), [(level, "\n".join(lines)) for level, lines in levels]


def _digest(parts: list[tuple[int, int, int]]) -> int | None:
    return xxhash.xxh64_intdigest(repr(parts)) - (1 << 63) if parts else None


def _sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Own text and sentences of every message, with digests of all sentences and of the quoted ones."""
    kind = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("length", pa.int32())]))
    for batch in batches:
        own, contents, quotations, parts = [], [], [], []
        for text in batch["text"].to_pylist():
            left, passages = parse_quotes(text or "")
            found = sorted({(level, xxhash.xxh64_intdigest(s) - (1 << 63), len(s))
                            for level, passage in passages for s in _SENTENCE.split(" ".join(passage.lower().split())) if s})
            own.append(left)
            contents.append(_digest(found))
            quotations.append(_digest([x for x in found if x[0]]))
            parts.append([{"level": level, "hash": key, "length": length} for level, key, length in found])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["sent"], pa.array(own, pa.string()), pa.array(contents, pa.int64()), pa.array(quotations, pa.int64()), pa.array(parts, kind)],
            ["id", "sent", "text", "content", "quotation", "parts"])


def _alike(sentences: DataFrame, key: str) -> DataFrame:
    """``key`` and ``alike``, a number that is the same for all that have the same sentences."""
    return sentences.groupBy(key).agg(F.xxhash64(F.array_sort(F.collect_set(F.struct("level", "hash")))).alias("alike"))


def _originals(quoted: DataFrame, held: DataFrame, since: DataFrame) -> DataFrame:
    """Messages that can be the original of each quotation, with the ``length`` that they hold of it.

    ``since`` has the first reply with each quotation.  Of the messages that hold equally much, only the earliest is returned.
    """
    # A message that was quoted ``up`` times has each sentence so many levels further out.
    sought = quoted.select("quotation", "last", "hash", "length", "level", F.explode(F.sequence(F.lit(1), "level")).alias("up"))
    sought = sought.select("quotation", "up", F.xxhash64("quotation", "up").alias("want"), "last", (F.col("level") - F.col("up")).alias("level"), "hash", "length")
    holders = held.groupBy("level", "hash").agg(F.count("*").alias("holders"))
    texts = cut_lineage(held.drop("length").join(holders, ["level", "hash"]), "held")
    members = sought.select("quotation", "up", "want").distinct()
    wanted = cut_lineage(sought.drop("quotation", "up").join(holders, ["level", "hash"]), "wanted")
    most, found = FEW_HOLDERS, []
    while not found or not wanted.isEmpty():
        near = F.col("holders") <= most
        pairs = wanted.where(near).join(texts.where(near).drop("holders"), ["level", "hash"]).where(F.col("first") < F.col("last")).select("want", "content").distinct()
        shared = pairs.join(wanted.drop("last", "holders"), "want").join(texts.drop("holders"), ["content", "level", "hash"])
        scores = shared.groupBy("want", "content", "first").agg(F.sum("length").alias("length"), F.max(F.col("level") == 0).alias("own")).where("own")
        best = scores.groupBy("want", "length").agg(F.min("first").alias("first"))
        found.append(cut_lineage(members.join(best, "want").select("quotation", "up", "length", "first"), "originals"))

        # More frequent sentences matter only where together they reach what every reply has found.
        wanted, texts = wanted.where(~near), texts.where(~near)
        reached = reduce(DataFrame.union, found).join(since, "quotation").where(F.col("first") < F.col("since")).groupBy("quotation").agg(F.max("length").alias("reached"))
        rest = wanted.groupBy("want").agg(F.sum("length").alias("rest"), F.max(F.col("level") == 0).alias("own")).where("own")
        members = members.join(rest, "want").join(reached, "quotation", "left").where(F.col("rest") >= F.coalesce("reached", F.lit(0)))
        members = cut_lineage(members.select("quotation", "up", "want").join(_alike(wanted, "want"), "want"), "members")
        # One quotation and one message, the earliest, stand for all that have the same frequent sentences.
        wanted = wanted.join(members.select("want", "alike").distinct(), "want").groupBy("alike", "level", "hash").agg(
            F.max("last").alias("last"), F.first("length").alias("length"), F.first("holders").alias("holders"))
        wanted = cut_lineage(wanted.withColumnRenamed("alike", "want"), "wanted")
        members = members.select("quotation", "up", F.col("alike").alias("want"))
        if not wanted.isEmpty():
            texts = texts.join(_alike(texts, "content"), "content").groupBy("alike", "level", "hash").agg(F.min("first").alias("first"), F.first("holders").alias("holders"))
            texts = cut_lineage(texts.withColumnRenamed("alike", "content"), "held")
        most *= MORE
    return reduce(DataFrame.union, found)


def _parents(parsed: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of every message that quotes an earlier one.

    Equal messages are searched for once, by the earliest of them, and equal quotations
    are looked up once, however many replies have them.
    """
    sent = F.struct("sent", "id")
    contents = parsed.where("content is not null").groupBy("content").agg(F.min(sent).alias("first"), F.first("parts").alias("parts"))
    held = cut_lineage(contents.select("content", "first", F.inline("parts")), "held")
    replies = parsed.where("quotation is not null")
    quotations = replies.groupBy("quotation").agg(F.min(sent).alias("since"), F.max(sent).alias("last"), F.first("parts").alias("parts"))
    quoted = cut_lineage(quotations.select("quotation", "since", "last", F.inline("parts")).where("level > 0"), "quoted")

    best = _originals(quoted, held, quoted.select("quotation", "since").distinct())
    # A reply takes the best that was sent before it.
    found = replies.select("id", "sent", "quotation").join(best, "quotation").where(F.col("first") < sent)
    return found.groupBy("id").agg(F.min(F.struct(-F.col("length"), "up", "first"))["first"]["id"].alias("parent"))


def reply_threads(messages: DataFrame, id_column: str = "message_id", sent_column: str = "sent", text_column: str = "text") -> DataFrame:
    """Order messages into conversations by what they quote.

    Ids and ``sent``, a number that grows with time, are integers.  Returns one row per
    message: ``id``, ``thread`` (id of the message that began the conversation), ``parent``
    (null for that one), ``depth`` (replies since then), ``sent`` and ``text`` without
    quotations; by thread, depth and sent, a conversation reads in reply order.  The parent is
    the earlier message that holds most of the quotation, words of its own among it; the
    earliest one if several hold as much.  A message that quotes nothing known begins a
    conversation of its own, as do null and empty ones.  Rows without an id are left out; of
    rows with the same id, the one sent last counts.
    """
    rows = messages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(sent_column).cast("long"), F.lit(0)).alias("sent"), F.col(text_column).cast("string").alias("text"))
    rows = rows.groupBy("id").agg(F.max(F.struct("sent", "text")).alias("m")).select("id", "m.sent", "m.text")
    parsed = cut_lineage(rows.mapInArrow(_sentences, f"id long, sent long, text string, content long, quotation long, parts {_PARTS}"), "messages")

    parents = cut_lineage(_parents(parsed), "parents")

    # Each round doubles how far a reply sees towards the beginning of its conversation.
    threads = cut_lineage(parents.select("id", F.col("parent").alias("thread"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("moved")), "threads")
    while not threads.where("moved").isEmpty():
        above = threads.select(F.col("id").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        onward = threads.where("moved").join(above, "thread", "left").select(
            "id", F.coalesce("next", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"))
        threads = cut_lineage(onward.union(threads.where("not moved").select(onward.columns)), "threads")
    threads = threads.drop("moved")
    return parsed.select("id", "sent", "text").join(parents, "id", "left").join(threads, "id", "left").select(
        "id", F.coalesce("thread", "id").alias("thread"), "parent", F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "text")
