"""Writing web archives and reading them back by verified record boundaries.

An archive is read in splits by many tasks, and a payload may itself contain what
looks like the start of a record.  So tasks emit every place that looks like one,
with the place where the next record would have to start.  Following these pointers
from the start of each file, by pointer jumping, reaches the true records only.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuer_registry.runtime import cut_lineage

_MAGIC = "WARC/1.0\r\n"
_END = "\r\n\r\n"
#: Records in one archive file, at most.
RECORDS_PER_FILE = 50_000


def base32_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in base32, as archives write it."""
    # Five hexadecimal digits are four base32 digits.
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write one record per page into archive files under the new folder ``path``.

    Of pages with equal payloads, the one with the smallest id is written as a response and
    the others as revisits of it, without the payload.  A null payload is empty.  Ids are
    integers, one page each; pages without one are left out.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    pages = pages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.regexp_replace(F.col(url_column).cast("string"), r"[\x00-\x20]", "").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", base32_digest(F.col("payload").cast("binary")))
    first = pages.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    pages = pages.join(cut_lineage(first, "copies"), "digest", "left")
    again = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(_MAGIC), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.format_string("<urn:page:%d>", "id")),
        F.when(again, line("WARC-Refers-To", F.format_string("<urn:page:%d>", "first"))).otherwise(""),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Payload-Length", F.octet_length("payload").cast("string")),
        line("Content-Length", F.when(again, 0).otherwise(F.octet_length("payload")).cast("string")),
        F.lit("\r\n"), F.when(again, "").otherwise(F.col("payload")))
    pages.select(record.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


_PLACE = "file string, block long, seq long, size long, span long, header string, length long, digest string"


def _numbered(batch: pa.RecordBatch, last: tuple) -> tuple[np.ndarray, tuple]:
    """The place of each row in its split; ``last`` is where the batch before it ended."""
    out = np.empty(batch.num_rows, dtype=np.int64)
    for i, own in enumerate(zip(batch["file"].to_pylist(), batch["block"].to_pylist())):
        last = (own, last[1] + 1 if own == last[0] else 0)
        out[i] = last[1]
    return out, last


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every possible record of a task's splits: its size in the file, its header and the way to its successor."""
    last = (None, 0)
    for batch in batches:
        out = []
        numbers, last = _numbered(batch, last)
        for seq, value, file, block in zip(numbers.tolist(), *(c.to_pylist() for c in batch.columns)):
            # Without an end, the header is followed by a payload that begins like a record.
            header, _, body = value.removeprefix(_MAGIC.encode()).partition(_END.encode())
            fields = _fields(header)
            length = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else -1
            whole = 0 <= length <= len(body)
            digest = base64.b32encode(hashlib.sha1(body[:length]).digest()).decode() if whole else None
            # A place that cannot be a record needs no header.
            out.append((file, block, seq, len(value), len(_MAGIC) + len(header) + len(_END) + length + len(_END),
                        header.decode("utf-8", "replace") if length >= 0 else None, length, digest))
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 8, types)],
                                         ["file", "block", "seq", "size", "span", "header", "length", "digest"])


def _fields(header: bytes | str) -> dict[str, str]:
    text = header.decode("utf-8", "replace") if isinstance(header, bytes) else header
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in text.split("\r\n"))}


def _reachable(places: pd.DataFrame) -> pd.DataFrame:
    """The true records of one file, and the record that each other place belongs to."""
    places = places.sort_values(["block", "seq"], ignore_index=True)
    magic, end = len(_MAGIC), len(_END)
    size = places["size"].to_numpy()
    # All but the first place start behind a separator and the mark of a record.
    start = np.append(0, np.cumsum(size + magic + end)[:-1])
    if len(start):
        start[1:] -= magic
    after = start + places["span"].to_numpy()
    possible = (places["length"] >= 0).to_numpy()
    # The last element stands for the end of the file, and for places that lead nowhere.
    jump = np.searchsorted(start, after)
    jump = np.append(np.where(possible & (jump < len(start)) & (np.append(start, -1)[jump] == after), jump, len(start)), len(start))
    reached = np.zeros(len(start) + 1, dtype=bool)
    reached[0] = True
    for _ in range(int(len(start)).bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    reached = reached[:-1] & possible
    return places.assign(offset=start, record=np.where(reached, start, 0), reachable=reached).assign(
        record=lambda x: x["record"].cummax())[["file", "block", "seq", "offset", "record", "reachable", "header", "length", "digest"]]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive files under ``path``.

    Columns: ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1, computed from the payload read; for
    revisits, which have none, both as their header states them).
    """
    parts = spark.read.option("lineSep", _END + _MAGIC).text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    places = cut_lineage(parts.mapInArrow(_places, _PLACE).groupBy("file").applyInPandas(
        _reachable, "file string, block long, seq long, offset long, record long, reachable boolean, header string, length long, digest string"), "records")
    records = places.where("reachable")
    cut = records.where("digest is null").select("file", F.col("offset").alias("record"))
    if not cut.isEmpty():
        records = records.drop("digest").join(_joined_digests(parts, places, cut).union(
            records.where("digest is not null").select("file", "offset", "digest")), ["file", "offset"])
    field = lambda name: F.regexp_extract("header", rf"(?im)^{name}: *(?:sha1:)?<?([^\r\n>]*)", 1)
    again = field("WARC-Type") == "revisit"
    return records.select(
        "file", "offset", field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"),
        F.nullif(field("WARC-Refers-To"), F.lit("")).alias("refers_to"), F.nullif(field("WARC-Target-URI"), F.lit("")).alias("url"),
        F.when(again, field("WARC-Payload-Length").cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(again, field("WARC-Payload-Digest")).otherwise(F.col("digest")).alias("payload_digest"))


def _joined_digests(parts: DataFrame, places: DataFrame, cut: DataFrame) -> DataFrame:
    """Digests of the payloads that contain the mark of a record, put together from their pieces."""
    wanted = places.join(cut, ["file", "record"]).select("file", F.col("offset").alias("at"), "record", "block", "seq")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, 0)
        for batch in batches:
            numbers, last = _numbered(batch, last)
            yield batch.append_column("seq", pa.array(numbers))

    def digest(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        text = (_END + _MAGIC).encode().join(rows["value"])
        header, _, body = text.removeprefix(_MAGIC.encode()).partition(_END.encode())
        length = int(_fields(header)["content-length"])
        return pd.DataFrame({"file": [rows["file"].iloc[0]], "offset": [rows["record"].iloc[0]],
                             "digest": [base64.b32encode(hashlib.sha1(body[:length]).digest()).decode()]})

    read = parts.mapInArrow(pieces, "value binary, file string, block long, seq long")
    return read.join(wanted, ["file", "block", "seq"]).groupBy("file", "record").applyInPandas(digest, "file string, offset long, digest string")
