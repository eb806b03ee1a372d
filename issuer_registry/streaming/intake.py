"""Structured Streaming intake of landed payloads and delisting documents.

Both jobs read their landed table as a file stream and fold each micro-batch
into a result table written as a new version per batch.  A batch is written
under its own batch id, so a batch replayed after a failure overwrites its own
output and nothing is counted twice; the stream's checkpoint records which
batches are committed, so a restart resumes after the last one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuer_registry.functions.text import with_suffix
from issuer_registry.operators import history
from issuer_registry.runtime import checkpoint_root, cut_lineage
from issuer_registry.sources import feeds, payloads


def stream_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one stream's checkpoint and outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def _previous(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The result written by the last committed batch before ``batch_id``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    ids = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(base)
           if s.getPath().getName().startswith("batch=")
           and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    ids = [i for i in ids if i < batch_id]
    return spark.read.parquet(f"{folder}/batch={max(ids)}") if ids else None


def _latest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The result of the last committed batch."""
    return _previous(spark, folder, 1 << 62)


def file_stream(spark: SparkSession, path: str, files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over ``path``.

    A landing folder is streamed as it is; a single landed file is streamed
    through its folder with a filter on its name, since a file stream needs a
    folder to watch.
    """
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(hp).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hp.getName()).parquet(hp.getParent().toString())


def latest_payload_updates(stream: DataFrame) -> DataFrame:
    """Per symbol: latest usable payload and counts of usable and all payload ids.

    Repeated deliveries of a payload id are dropped by streaming deduplication
    before the aggregate, so they count once however late they land.
    """
    parsed = payloads.parse(
        stream.select(with_suffix("symbol").alias("symbol"), "payload_id", "fetched_at", "http_status", "body")
    )
    rows = parsed.select("symbol", "payload_id", "fetched_at", payloads.usable().alias("usable")).dropDuplicates(
        ["payload_id"]
    )
    order = F.when(F.col("usable"), F.struct("fetched_at", "payload_id"))
    return rows.groupBy("symbol").agg(
        F.max_by(F.struct("payload_id", "fetched_at"), order).alias("best"),
        F.count_if("usable").alias("usable"),
        F.count(F.lit(1)).alias("attempts"),
    )


def run_latest_payloads(spark: SparkSession, payload_path: str, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the payload intake over everything landed so far and return the result.

    Columns: ``symbol``, ``payload_id``, ``fetched_at``, ``usable``, ``attempts``
    for symbols with at least one usable payload.
    """
    stream = file_stream(spark, payload_path, files_per_trigger)
    out = f"{folder}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = _previous(batch.sparkSession, out, batch_id)
        nxt = batch if prev is None else prev.join(batch.select("symbol"), "symbol", "left_anti").unionByName(batch)
        nxt.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = (
        latest_payload_updates(stream).writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    result = _latest_version(spark, out)
    if result is None:
        return spark.createDataFrame([], "symbol string, payload_id bigint, fetched_at timestamp, usable bigint, attempts bigint")
    return result.where(F.col("best.payload_id").isNotNull()).select(
        "symbol", F.col("best.payload_id").alias("payload_id"), F.col("best.fetched_at").alias("fetched_at"),
        "usable", "attempts",
    )


def delisting_event_rows(docs: DataFrame) -> DataFrame:
    """Events of landed delisting documents with their order keys."""
    doc = F.from_json(F.col("body"), feeds.DELISTING_ENTRY)
    rows = docs.select("request_date", "doc_id", F.posexplode(doc["data"]).alias("pos", "e"))
    return rows.select(
        with_suffix("e.KodeEmiten").alias("symbol"),
        feeds.iso_date("e.TanggalPencatatan").alias("event_date"),
        F.struct("request_date", "pos", "doc_id").alias("order"),
    ).where(F.col("symbol").isNotNull() & F.col("event_date").isNotNull())


def run_delisting_sync(spark: SparkSession, feed_path: str, latest_stored: DataFrame, folder: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Apply landed delisting documents to the profile table batch by batch.

    Each batch folds its events into the event table (latest request date,
    then later list position, wins) and writes the next profile table, in
    which a stored delisting date is never replaced and all other columns stay as
    they are.  Returns the last table.
    """
    stream = file_stream(spark, feed_path, files_per_trigger)
    events_out = f"{folder}/events"
    table_out = f"{folder}/profiles"
    base = cut_lineage(latest_stored, "sync-stored")

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = delisting_event_rows(batch)
        prev = _previous(s, events_out, batch_id)
        allev = fresh if prev is None else prev.unionByName(fresh)
        best = allev.groupBy("symbol").agg(F.max_by(F.struct("event_date", "order"), F.col("order")).alias("b"))
        best = best.select("symbol", F.col("b.event_date").alias("event_date"), F.col("b.order").alias("order"))
        best.write.mode("overwrite").parquet(f"{events_out}/batch={batch_id}")
        events = s.read.parquet(f"{events_out}/batch={batch_id}")
        table = base.join(events.select("symbol", "event_date"), "symbol", "left").withColumn(
            "delisting_date", F.coalesce("delisting_date", "event_date")).drop("event_date")
        table.write.mode("overwrite").parquet(f"{table_out}/batch={batch_id}")

    q = (
        stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(apply).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    result = _latest_version(spark, table_out)
    return base if result is None else result


def run_holder_changes(spark: SparkSession, fetches_path: str, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Compare the holders of consecutive fetches as they land and return all changes.

    Each batch keeps the holder lists it brings and works out the changes of its
    companies anew, so a late fetch corrects what was written before it landed.  The
    latest batch that has a company holds all of its changes.  Batches write under
    their own id: one repeated after a restart replaces its output.
    """
    stream = file_stream(spark, fetches_path, files_per_trigger)
    lists_out, changes_out = f"{folder}/lists", f"{folder}/changes"

    def fold(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        history.holder_lists(batch).write.mode("overwrite").parquet(f"{lists_out}/batch={batch_id}")
        lists = s.read.parquet(lists_out).where(F.col("batch") <= batch_id)
        touched = lists.where(F.col("batch") == batch_id).select("symbol").distinct()
        known = lists.drop("batch").join(touched, "symbol", "left_semi").dropDuplicates(["payload_id"])
        # A company without any change left still needs a row that replaces its earlier ones.
        found = touched.join(history.holder_changes(known), "symbol", "left")
        found.write.mode("overwrite").parquet(f"{changes_out}/batch={batch_id}")

    q = (
        stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(fold).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if _latest_version(spark, changes_out) is None:
        return history.holder_changes(history.holder_lists(spark.read.parquet(fetches_path).limit(0)))
    rows = spark.read.parquet(changes_out)
    last = rows.groupBy("symbol").agg(F.max("batch").alias("batch"))
    return rows.join(last, ["symbol", "batch"], "left_semi").where("change is not null").drop("batch")
