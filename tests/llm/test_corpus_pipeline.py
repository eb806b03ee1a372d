"""The corpus pipeline on rows whose ids are missing or repeat; all texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_rows_without_an_id_and_repeated_rows(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    one, two, three, shared, item = text(80), text(80), text(80), text(60), text(12)
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (2, three), (2, text(70)),
            (3, f"{text(90)} {shared}"), (None, f"last {shared} words"), (None, f"{text(40)} {item}"), (None, None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    docs = corpus_pipeline.number_rows(docs)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[1:4]):
        docs.write.parquet(str(tmp_path / str(number)))
        docs = stage(spark, spark.read.parquet(str(tmp_path / str(number))), str(tmp_path))
    got = sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)
    want = [(1, one), (None, two), (2, three), rows[6], rows[7], (None, "last words"), (None, None)]
    assert got == sorted(want, key=repr)


def test_quality_stage_with_null_and_empty_texts(spark, tmp_path):
    rng = random.Random(6)
    good = lambda: " ".join("".join(rng.choice("abdeilnorst") for _ in range(6)) for _ in range(50)) + "."
    rows = [(i, good() if i % 4 else good().upper().replace(" ", "!! ")) for i in range(400)] + [(1000, None), (1001, ""), (None, good()), (None, None)]
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).collect()
    # Three quarters of the labelled documents are good, so those without text stay.
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted([r for r in rows if r[0] is None or r[0] % 4 or r[0] > 999], key=repr)
    assert len({r.row_id for r in kept}) == len(kept)
