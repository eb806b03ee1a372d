"""Subsidiary lists of the latest payloads: canonical fields, assets, translation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.functions import vocab
from issuer_registry.functions.numbers import parse_locale_number, read_decimal, unit_multiplier
from issuer_registry.functions.text import squeeze_ws, strip_ws
from issuer_registry.sources.payloads import list_elements


def subsidiary_rows(latest: DataFrame) -> DataFrame:
    """One row per non-null ``AnakPerusahaan`` element with squeezed, canonical fields.

    Columns: ``symbol``, ``pos``, ``name``, ``activity``, ``location``,
    ``currency``, ``percentage``, ``operation_status``, ``unit``,
    ``commercial_year``, ``raw_assets``, ``raw_unit``.
    """
    e = list_elements(latest, "AnakPerusahaan")
    year = squeeze_ws("e.TahunKomersil")
    status = squeeze_ws("e.StatusOperasi")
    unit = squeeze_ws("e.Satuan")
    return e.select(
        "symbol",
        "pos",
        squeeze_ws("e.Nama").alias("name"),
        squeeze_ws("e.BidangUsaha").alias("activity"),
        squeeze_ws("e.Lokasi").alias("location"),
        squeeze_ws("e.MataUang").alias("currency"),
        read_decimal("e.Persentase").cast("double").alias("percentage"),
        vocab.operating_status(status).alias("operation_status"),
        vocab.unit_label(unit).alias("unit"),
        F.when(read_decimal(year) == 0, F.lit("")).otherwise(year).alias("commercial_year"),
        F.col("e.JumlahAset").alias("raw_assets"),
        F.col("e.Satuan").alias("raw_unit"),
    )


def with_assets(rows: DataFrame) -> DataFrame:
    """Add ``total_assets`` (locale-parsed value × unit multiplier, 0 when
    unreadable) and ``parse_failed``."""
    value = parse_locale_number("raw_assets")
    return rows.withColumn("parse_failed", value.isNull()).withColumn(
        "total_assets", F.coalesce(value, F.lit(0.0)) * unit_multiplier(strip_ws("raw_unit"))
    )


def glossary_terms(glossary: DataFrame) -> DataFrame:
    """One translation per source text: the smallest non-null one."""
    return (
        glossary.where(F.col("translated_text").isNotNull())
        .groupBy("source_text")
        .agg(F.min("translated_text").alias("translation"))
    )


def translate(rows: DataFrame, glossary: DataFrame) -> DataFrame:
    """Add ``business_activity`` (translation, else the text) and ``translated``.

    The glossary holds one row per phrase, far fewer than subsidiaries; the
    left join lets Spark broadcast it when its size estimate allows.
    """
    terms = glossary_terms(glossary).withColumnRenamed("source_text", "activity")
    out = rows.join(terms, "activity", "left")
    return out.withColumn("business_activity", F.coalesce("translation", "activity")).withColumn(
        "translated", F.col("translation").isNotNull()
    ).drop("translation")


def missing_terms(rows: DataFrame, glossary: DataFrame) -> DataFrame:
    """Distinct activity texts without a translation, with the companies using them."""
    texts = rows.where(F.col("activity").isNotNull() & (F.col("activity") != ""))
    gaps = texts.join(glossary_terms(glossary).withColumnRenamed("source_text", "activity"), "activity", "left_anti")
    return gaps.groupBy(F.col("activity").alias("text")).agg(F.count_distinct("symbol").alias("companies"))


def nest_subsidiaries(rows: DataFrame) -> DataFrame:
    """Rebuild each company's subsidiary list in list order: ``symbol``, ``subsidiaries``."""
    rec = F.struct(
        F.col("pos"),
        F.struct(
            F.col("name"), F.col("business_activity"), F.col("total_assets"), F.col("location"),
            F.col("currency"), F.col("percentage"), F.col("operation_status"), F.col("commercial_year"),
            F.col("linked_symbol").alias("symbol"),
        ).alias("r"),
    )
    nested = rows.groupBy("symbol").agg(F.array_sort(F.collect_list(rec)).alias("l"))
    return nested.select("symbol", F.transform("l", lambda x: x["r"]).alias("subsidiaries"))
