"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept. Its result is written as Parquet
before the next one starts, so a lost machine costs one stage at most. All stages but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacantia.llm import queries, quality_classifier, quality_rules, simhash
from vacantia.llm.packing import pack_documents
from vacantia.session import scratch_dir
from vacantia.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines; drop documents that fail the base counts or lose too much text."""
    return quality_rules.clean_documents(docs)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the model learned from the folder's quality labels scores low."""
    return quality_classifier.keep_good(docs, queries.fit_quality_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs, shingle=3, radius=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of up to 2048 tokens."""
    return pack_documents(docs, queries.byte_bpe_file(), length=2048, end_id=1)


STAGES = [
    ("quality rules", clean_lines),
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
