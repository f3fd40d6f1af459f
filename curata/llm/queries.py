"""Corpus jobs over the tables below a folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import (
    collocations,
    contamination,
    embedding_links,
    language,
    main_text,
    near_duplicates,
    packing,
    partial_matching,
    ranked_search,
    repeated_spans,
    token_files,
    toxicity,
    warc,
)
from curata.llm.storage import new_folder
from curata.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files; per document, where its ids are and their checksum."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path,
                                  _tokenizer("byte_bpe_50k.json"), end_id=2)
    # The ids are read for their checksum alone, where they lie; offsets need no ids.
    checksums = token_files.with_checksum(spark.read.parquet(path).select("doc_id", "tokens"))
    places = token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens")
    return places.join(checksums, "doc_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids; per piece, its place and checksum."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 80 % of their distinct 4-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), words=4)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Cut every byte that lies in a repeated 400-byte string; per document, how much and what is left."""
    docs = read_table(spark, root, "documents")
    texts, spans = repeated_spans.repeated_spans(docs, length=400)
    cut = repeated_spans.with_text(docs.select(F.col("doc_id").alias("id"), "text"), spans).select(
        "id", "spans", F.sha2(repeated_spans.kept_bytes("text", "spans"), 256).alias("kept"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return texts.join(cut, "id", "left").select(
        F.col("id").alias("doc_id"), "n_bytes",
        F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce(removed, F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.coalesce(F.size("spans"), F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256))
        .otherwise(F.coalesce("kept", F.lower(F.hex("digest")))).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values, and which item."""
    return contamination.benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; rows marked held_out took no part in training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, root, "documents")
    model = language.train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def web_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read every record back, and list what it holds."""
    index = warc.write_archives(read_table(spark, root, "pages"), new_folder(spark, "archives"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings linked by a cosine of at least 0.9."""
    return embedding_links.embedding_groups(read_table(spark, root, "embeddings"), cosine=0.9)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; rows marked held_out took no part in training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents")
    model = toxicity.train_toxicity_model(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page without menus, adverts, notices, forms and comments."""
    pages = read_table(spark, root, "pages")
    text = main_text.main_text(F.col("html"), main_text.train_main_text_model(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a byte-level language model; rows marked held_out took no part in training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = partial_matching.score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), most=10)


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return collocations.collocations(read_table(spark, root, "documents"), least=30, most=2000)
