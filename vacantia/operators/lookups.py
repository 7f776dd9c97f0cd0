"""Bounded reference lookups turned into map values.

A lookup of a fixed-size reference table (languages, countries) is aggregated once into a single map through a scalar
subquery. Spark evaluates the subquery once and ships the value with each task, so the large side is never shuffled and
no join is needed. Only reference tables whose size does not grow with the offer data are read this way; their size is
bounded by the standards they encode (ISO 639 languages, ISO 3166 countries).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_map(entries: DataFrame, key: str, value: str) -> Column:
    """A map key -> value from a reference table, as a scalar subquery. NULL keys are skipped; for a repeated key the
    smallest value wins, so the result does not depend on row order."""
    pairs = (entries.where(F.col(key).isNotNull())
             .groupBy(F.col(key).alias("k")).agg(F.min(value).alias("v")))
    return pairs.agg(F.map_from_entries(F.collect_list(F.struct("k", "v")))).scalar()
