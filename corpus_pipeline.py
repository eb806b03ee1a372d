"""Prepare a training corpus: filter, remove duplicates, decontaminate and tokenise.

Each stage takes ``(spark, docs, tables_folder)`` and returns a table that the next one
reads.  The first adds ``row_id``, a key of its own for every row, by which the others
compare and remove rows: ids of documents can be missing or repeat.  All but the last
return the columns of ``docs`` and this key.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuer_registry.llm import bpe, decontamination, jaccard, passages, quality
from issuer_registry.runtime import checkpoint_root


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, unique and in the order of ``doc_id``, rows without one last.

    The numbers hold once the result is written; another run over other files may give others.
    """
    # The texts' hashes let rows without an id, or with the same one, spread over all tasks.
    return docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).withColumn("row_id", F.monotonically_increasing_id())


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality classifier does not reject (score of 0.7 or more)."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where("crc32(cast(doc_id as string)) % 4 <> 2").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = quality.fit_quality(texts, labels)
    return quality.filter_quality(number_rows(docs), model, least=0.7)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word sequences."""
    groups = jaccard.similar_documents(docs, "row_id", words=5, percent=80)
    return docs.join(groups.where("component <> id").select(F.col("id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has, and documents of which nothing is left."""
    left = passages.without_repeats(docs, "row_id", window=50)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the documents that contain ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_items(decontamination.build_index(docs, "row_id"), items, length=10)
    return docs.join(found.where(F.size("hits") > 0).select(F.col("id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document that is left; the rank file lies in the folder TOKENIZER_DIR."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
