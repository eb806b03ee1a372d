"""Streaming intake: results over files landed in parts, with a restart from the
checkpoint in between, equal one-shot results and count nothing twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import differences
from issuer_registry import jobs, statements
from issuer_registry.sources.tables import read_table
from issuer_registry.streaming import intake


def _parts(df, order_col: str, parts: int) -> list:
    """Split ``df`` by ``order_col`` into ``parts`` frames, landed one at a time."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def _land(piece, folder: str) -> None:
    piece.coalesce(1).write.mode("append").parquet(folder)


def test_payload_intake_restarts_without_double_counting(spark, tables):
    root = tables["odd"]
    pieces = _parts(read_table(spark, root, "profile_payloads"), "landed_at", 3)
    landing = tempfile.mkdtemp(prefix="registry-landing-")
    state = tempfile.mkdtemp(prefix="registry-stream-")
    _land(pieces[0], landing)
    _land(pieces[1], landing)
    intake.run_latest_payloads(spark, landing, state)
    _land(pieces[2], landing)
    again = intake.run_latest_payloads(spark, landing, state)
    assert not differences(again, statements.BY_JOB["stream_latest_payloads"], root)


def test_delisting_stream_restarts_without_reapplying(spark, tables):
    root = tables["odd"]
    pieces = _parts(read_table(spark, root, "delisting_feed"), "fetched_at", 2)
    landing = tempfile.mkdtemp(prefix="registry-landing-")
    state = tempfile.mkdtemp(prefix="registry-stream-")
    latest = jobs.latest_profiles(spark, root)
    _land(pieces[0], landing)
    intake.run_delisting_sync(spark, landing, latest, state)
    _land(pieces[1], landing)
    again = intake.run_delisting_sync(spark, landing, latest, state)
    assert again.columns == latest.columns
    assert not differences(again.select("symbol", "delisting_date"), statements.BY_JOB["stream_delisting_sync"], root)
