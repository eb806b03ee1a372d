"""Text-preparation jobs over landed tables; each takes ``(spark, tables_folder)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuer_registry.llm import bpe, decontamination, filter_audit, html_text, jaccard, language, neighbours, passages, personal_data, quality, warc
from issuer_registry.runtime import checkpoint_root
from issuer_registry.sources.tables import read_table

#: Documents in one of this many parts take no part in learning; they measure the models.
HELD_OUT_PARTS = 4


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == 2


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    ``tokenizers`` is the folder with ``byte_bpe_50k.tiktoken``; by default the one in TOKENIZER_DIR.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    found = bpe.decode(bpe.encode(texts, ranks), ranks)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", F.col("doc_id").alias("id"), "text", "lang")
    model = language.fit_languages(docs.where(~_held_out()).select("id", "text", "lang"))
    found = language.identify_language(docs.select("id", "text"), model)
    return found.withColumnRenamed("id", "doc_id").select("doc_id", _held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "ambiguous")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, root, "labels").where(~_held_out()).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    found = quality.score_quality(docs, quality.fit_quality(docs, labels)).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct four-word sequences."""
    found = jaccard.similar_documents(read_table(spark, root, "documents"), words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that an earlier one has."""
    left = passages.remove_repeats(read_table(spark, root, "documents"), window=50)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items occur in each document, by any ten consecutive words."""
    index = decontamination.build_index(read_table(spark, root, "documents"))
    found = decontamination.find_items(index, read_table(spark, root, "benchmark"), length=10)
    hit = decontamination.words_hit(F.col("hits"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    path = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, root, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    return warc.read_archive(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page without what surrounds it."""
    pages = html_text.extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in every order, by language, and the good and toxic documents among it."""
    tested = filter_audit.apply_filters(read_table(spark, root, "documents"))
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_orders(tested, labels)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places of what patterns find, and all places with those that the tagger adds."""
    docs = read_table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    order = lambda s: F.array_position(F.lit(list(personal_data.KINDS)), s["kind"])
    count = lambda kind: F.size(F.filter("matched", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    # Tagged spans never overlap matched ones, so the start alone orders them; those of one start stay in the order of their kinds.
    every = F.array_sort(F.concat("matched", "tagged"), lambda a, b: F.when(a["start"] == b["start"], order(a) - order(b)).otherwise(F.signum(a["start"] - b["start"])).cast("int"))
    return found.select(F.col("id").alias("doc_id"), *map(count, personal_data.KINDS), F.sha2(listed("matched"), 256).alias("base_sha256"), listed(every).alias("spans"))
