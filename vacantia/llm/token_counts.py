"""Token counts through a cache keyed by content digest and tokenizer version.

Counting tokens is the costly part, and corpora repeat themselves between runs and within one. The text's SHA-256 is
looked up among the stored counts of the same tokenizer file; texts without a count are reduced to one per digest,
encoded, and appended to the cache. All documents then take their count from it.

Content is normalised only as far as no count can change: a null text counts as an empty one. Texts move between tasks
once, after copies inside a task are merged, so a text that fills a third of the table reaches its task a few times
only. Repeated rows come back as often as they came in; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.batches import map_rows
from vacantia.llm.byte_bpe import encode

SPREAD = 4  # tasks in which the copies of one text meet their count
CACHE = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """A digest of the vocabulary file: a changed file never meets old counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()[:32]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 512, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each whole text, and new counts appended to the table at `cache`.

    `tokenizer` is a byte-level BPE file that every machine can read; `cache` is a folder shared by all of them.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)  # the first run finds an empty cache

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    content = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    content = content.withColumn("digest", F.unhex(F.sha2("text", 256)))
    misses = content.select("digest", "text").dropDuplicates(["digest"]).join(stored(), "digest", "left_anti")

    def work(batch: pa.RecordBatch) -> dict:
        return {"tokenizer": [version] * len(batch), "digest": batch.column(0),
                "n_tokens": [len(encode(tokenizer, t.as_py())) for t in batch.column(1)]}

    map_rows(misses, ["digest", "text"], work, CACHE).write.mode("append").parquet(cache)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    sizes = content.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest", part.alias("part"))
    counts = stored().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return sizes.join(counts, ["digest", "part"]).select("doc_id", "n_bytes", "n_tokens",
                                                         (F.col("n_tokens") > limit).alias("over_limit"))
