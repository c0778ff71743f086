"""The stages work on each other's tables and their decisions take effect."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert 0 < (left := docs.count()) <= rows
        rows = left
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == columns
    assert corpus_pipeline.run(spark, folder).count() == mixed.count()
