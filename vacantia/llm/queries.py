"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns the job's whole result.

Tokenizer files are looked up in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm import (language_id, main_text, packing, piece_encoding, quality_classifier, quality_rules, simhash,
                          source_divergence, source_mix, token_counts, top_k, warc)
from vacantia.llm.batches import fold
from vacantia.session import scratch_dir
from vacantia.sources.tables import read_table

# DuckDB SQL over a view `documents` that states what `divergent_sources` returns.
SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("sql").joinpath("source_divergence.sql").read_text()


def byte_bpe_file() -> str:
    """The byte-level BPE vocabulary that counts and packing use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence_piece_file() -> str:
    """The SentencePiece vocabulary that language identification and piece encoding use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and whether it survives line-first cleaning."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id of its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=2)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every document. The count cache starts empty here; pass a lasting folder to reuse counts."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), byte_bpe_file(),
                                     scratch_dir(spark, "token-counts"), limit=512)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of up to 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), byte_bpe_file(), length=2048, end_id=1)


def fit_quality_model(spark: SparkSession, folder: str) -> quality_classifier.QualityModel:
    """The quality model of a folder's labelled documents; a fifth of them, by key hash, is held out."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return quality_classifier.fit_quality(read_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document; held-out rows took no part in the fit."""
    scored = quality_classifier.score_quality(read_table(spark, folder, "documents"), fit_quality_model(spark, folder))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones by key hash."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit_languages(docs, sentence_piece_file(), fold("doc_id", 3) != 1)
    return language_id.identify(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_text(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector id, among all other vectors."""
    return top_k.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, then read back through their index."""
    place = scratch_dir(spark, "warc")
    index = warc.write_archives(read_table(spark, folder, "pages"), place, date="2026-07-01T00:00:00Z")
    return warc.read_records(index, place, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    return piece_encoding.encode_documents(read_table(spark, folder, "documents"), sentence_piece_file())


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge in their words, and the terms that set each source apart."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"), min_docs=30, top_terms=50)


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus, its sources weighted 3, 1, 2 in turn."""
    return source_mix.mix_sources(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, max_repeats=2)
