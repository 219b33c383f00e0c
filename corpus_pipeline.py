"""Preparation of a training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept and works on all of them.  All
but the last return the columns of the documents.  ``run`` writes what a stage returns
and starts the next one from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.common import read_table, stored
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.exact_dedup import drop_exact_duplicates
from salesmart.llm.near_duplicates import drop_near_duplicates
from salesmart.llm.quality import keep_good_documents
from salesmart.llm.sentencepiece_bpe import encode_documents


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a classifier learnt from the labels rejects."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text, and decode it again."""
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", good_quality),
    ("exact_dedup", without_copies),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmarks),
    ("sentencepiece", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
