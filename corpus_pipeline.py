"""From raw documents to a training corpus in binary token files.

Toxic texts go, one text of each group of near-duplicates stays, texts that contain benchmark items
go, sources are mixed to their target weights, and what remains is tokenized and written.  Every
stage works on all that the stage before it kept, read from a table in shared storage, so a lost
executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderclean.llm.common import read, written
from orderclean.llm.contamination import drop_contaminated
from orderclean.llm.mixing import mix
from orderclean.llm.simhash import keep_one_of_each
from orderclean.llm.token_files import tokenize_to_files
from orderclean.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts below the toxicity threshold, by a model trained on the ``labels`` table."""
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One text of each group linked by near-equal SimHash fingerprints."""
    return keep_one_of_each(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without a large enough share of words from items of the ``benchmark`` table."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts repeated or left out so that each source comes near its target weight."""
    return mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all texts, described per document: doc_id, start, n_tokens and ids_crc32."""
    return tokenize_to_files(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_texts),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing and rereading a table after each."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
