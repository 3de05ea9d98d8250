"""From raw documents to packed training sequences, in stages that are each stored before the next.

A stage takes the session, the documents that its predecessor kept and the folder of tables. All but
the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import language, line_dedup, packing, similar_documents, toxicity
from roadlake.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier learned from all labels calls toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return toxicity.drop_toxic(docs, toxicity.fit(toxicity.labelled(docs, labels)))


def in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose language can't be told, and those without letters."""
    return language.keep_known_languages(docs, language.fit(docs.select("doc_id", "text", "lang")))


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    kept = line_dedup.drop_common_lines(docs)
    return kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def without_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with 80 percent of their five-word groups in common."""
    return similar_documents.drop_similar(docs)


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in full sequences, a row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_languages),
    ("common lines", without_common_lines),
    ("similar documents", without_similar),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
