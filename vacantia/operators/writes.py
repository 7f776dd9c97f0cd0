"""Table write semantics on immutable Parquet snapshots: append, insert-missing and upsert.

Each operator returns the table after the change as a DataFrame; `write_snapshot` stores it in a new folder, so the
input is never overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def insert_missing(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `batch` whose key is not stored yet (the stored row always wins)."""
    return batch.join(target.select(*keys), keys, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], update_cols: list[str],
           insert_only: dict[str, Column] | None = None) -> DataFrame:
    """Insert new keys; on a match overwrite `update_cols` with the batch value (even NULL) and keep the rest.

    Written as one full outer join with presence flags; `insert_only` gives values used only for new rows (for
    columns the batch does not carry)."""
    insert_only = insert_only or {}
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    b_cols = [c for c in batch.columns]
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in b_cols], F.lit(True).alias("_in_b"))
    cond = None
    for k in keys:
        c = F.col(f"t_{k}").eqNullSafe(F.col(f"b_{k}"))
        cond = c if cond is None else cond & c
    j = t.join(b, cond, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    out = []
    for c in target.columns:
        if c in update_cols and c in b_cols:
            out.append(F.when(in_b, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        elif c in b_cols:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
        elif c in insert_only:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(insert_only[c]).alias(c))
        else:
            out.append(F.col(f"t_{c}").alias(c))
    return j.select(*out)


def replace_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Every stored row of a batch key is replaced by the batch row; other rows stay as they are."""
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Store a table snapshot in a new folder (one writer per task)."""
    df.write.mode(mode).parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
