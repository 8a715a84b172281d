"""The corpus operators applied to whole tables.

Each job takes (spark, data_dir) and reads `<data_dir>/<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm import packing
from farelab.llm.fingerprints import edit_robustness
from farelab.llm.frequent_lines import drop_frequent_lines
from farelab.llm.languages import fit_languages, label_languages
from farelab.llm.lexical_search import search_documents
from farelab.llm.licenses import scan_licenses
from farelab.llm.mixing import mix_sources
from farelab.llm.near_texts import near_duplicates
from farelab.llm.near_vectors import near_duplicate_vectors
from farelab.llm.quality import fit_quality, score_quality
from farelab.llm.slots import shard_records
from farelab.llm.store import new_folder
from farelab.llm.warc import read_archives, write_archives
from farelab.sources.tables import read_table

#: Texts that score less than this are taken for low quality.
LEAST_QUALITY = 0.7


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order of all documents that keeps every source at its target weight."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), columns=["doc_id", "source"])
    return mixed.select("doc.doc_id", "doc.source", "size", "block", "turn", "phase", "within")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.98."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.98)


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how much of them survives an edit."""
    return edit_robustness(read_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_records(read_table(spark, data_dir, "documents"), new_folder(spark, "slot_map"), 40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all documents, by a network that never saw the labels of fold 2 of 4."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    net = fit_quality(docs, labels.where(_fold(4) != 2))
    return docs.withColumn("score", score_quality(F.col("text"), net)).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of three words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, by a model that never saw fold 1 of 3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_fold(3) != 1))
    return docs.withColumn("language", label_languages(F.col("text"), model)).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "language.lang_pred", "language.score", "language.spans"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that all documents name."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC bundles and describe the records read back from them."""
    index = write_archives(read_table(spark, data_dir, "pages"), new_folder(spark, "archives"))
    return read_archives(index, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where all documents lie in sequences of 2048 tokens, without the tokens themselves."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), path, with_ids=False)


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them share, as a digest of what is left."""
    cleaned = drop_frequent_lines(read_table(spark, data_dir, "documents"), 10, columns=["doc_id"])
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
