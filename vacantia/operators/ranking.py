"""Newest-row-per-key selection, written as a ranking window.

Spark plans `row_number() == 1` as a WindowGroupLimit with a partial step before the shuffle, so each map task keeps
one row per key and a hot key does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "_rn") -> DataFrame:
    """Keep the first row of each key group under `order` (DISTINCT ON)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first n rows under `order` with their rank; planned as a bounded top-k (TakeOrderedAndProject)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Exact 1..n rank of every row under a total `order`, without moving all rows into one task.

    Rows are range-partitioned and sorted within partitions; the sorted frame is checkpointed so that partition
    numbers and positions are fixed, then each row's rank is its partition's offset (a running sum over the per-
    partition counts, one row per partition) plus its position inside the partition.
    """
    from vacantia.session import checkpoint_dir

    spark = df.sparkSession
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, (F.col("_off") + pos + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))
