"""From raw documents to encoded training text, in five stages.

Every stage is a function of (spark, docs, data_dir) and works on what its predecessor
kept: low quality goes, one document of each near-duplicate group stays, personal
data is masked, sources are mixed to their target weights, and what remains is encoded.
Between stages the documents are written and read again, so a lost executor never
costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scrubdeck.llm import bpe, mixing, personal_data, quality_classifier, similarity_join
from scrubdeck.llm.texts import table
from scrubdeck.workspace import fresh_folder


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labelled ones."""
    return quality_classifier.keep_good(docs, quality_classifier.learn_from_labels(docs, table(spark, data_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity_join.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs, personal_data.fit_on(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources meet their target weights."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", keep_distinct),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the last one's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
