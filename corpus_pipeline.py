"""From raw documents to packed training sequences, one written table per stage.

    python corpus_pipeline.py <folder with the input tables>

Stages up to the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import contamination, language, near_duplicates, packing, repeated_spans
from curata.llm.storage import stored
from curata.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that resemble no known language, and set ``lang`` to the language found."""
    model = language.train_language_model(docs)
    return (docs.withColumn("lang", language.identify(F.col("text"), model))
            .where("lang.accepted").withColumn("lang", F.col("lang.language")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    groups = near_duplicates.near_duplicate_groups(docs, words=5, percent=80)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more, about 50 tokens, that other documents have too."""
    return (repeated_spans.without_repeated_spans(docs, length=200)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers or names."""
    leaks = contamination.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left and pack it into sequences of 2048 ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each starts from the table the one before wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from curata.session import build_session

    run(build_session("corpus"), sys.argv[1]).groupBy().agg(
        F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
