"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written to the shared folder and read back as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.languages import fit_languages, fits_known, label_languages, usual_fits
from farelab.llm.mixing import BLOCK_BYTES, mix_sources
from farelab.llm.near_texts import without_near_duplicates
from farelab.llm.packing import pack_documents
from farelab.llm.quality import fit_quality, score_quality
from farelab.llm.queries import LEAST_QUALITY
from farelab.llm.store import stored
from farelab.sources.tables import read_table

#: Texts in which no language has at least this share of the letters go.
LEAST_LANGUAGE_SHARE = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    net = fit_quality(docs, labels)
    return docs.where(score_quality(F.col("text"), net) >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, in no language of the labelled ones, or in which no language prevails."""
    model = fit_languages(docs)
    language = F.col("language")
    labelled = docs.select(F.struct("*").alias("doc"), label_languages(F.col("text"), model).alias("language"))
    labelled = stored(labelled, "labelled_documents")
    usual = usual_fits(labelled.select("doc.text", "doc.lang", language), model, language)
    return labelled.where(fits_known(language, usual) & (language["score"] >= LEAST_LANGUAGE_SHARE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents into an order that keeps every source at its target weight.

    Adds mix_place, each document's place in that order in bytes, because
    files are not always read back in the order in which they were written.
    It replaces a column of that name.
    """
    place = (F.col("turn") * BLOCK_BYTES + F.col("within")).alias("mix_place")
    return mix_sources(docs.drop("mix_place")).orderBy("turn", "within").select("doc.*", place)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, in the order of the mix."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), place="mix_place")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage_{name}")
    return docs
