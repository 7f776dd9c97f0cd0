"""Pipeline-health jobs: how the layers reconcile, what waits and for how long, and profiles of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions import documents as D
from vacantia.operators import constraints
from vacantia.operators import health as hl
from vacantia.operators import warehouse as wh
from vacantia.session import scratch_dir
from vacantia.sources.tables import read_table


def _staged_companies(staged: DataFrame) -> DataFrame:
    return staged.select("id_offer", "collected_at",
                         D.get_string(D.parse_doc("raw_result"), "$.company_name").alias("company_name"))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    return hl.layer_counts(read_table(spark, root, "bronze_offers"), read_table(spark, root, "staged_offers"),
                           read_table(spark, root, "silver_offers"), read_table(spark, root, "user_profiles"))


def backlog_by_source(spark: SparkSession, root: str) -> DataFrame:
    return hl.backlog_by_source(read_table(spark, root, "bronze_offers"), read_table(spark, root, "staged_offers"))


def rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    pending = wh.pending_transfer(read_table(spark, root, "staged_offers"), read_table(spark, root, "silver_offers"))
    return hl.rejection_reasons(pending)


def backlog_age(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    staged = read_table(spark, root, "staged_offers")
    waiting_bronze = hl.pending_enrichment(read_table(spark, root, "bronze_offers"), staged)
    waiting_staged = wh.pending_rows(staged, read_table(spark, root, "silver_offers"), "id_offer", "id_offer")
    return hl.backlog_age(waiting_bronze, waiting_staged, as_of)


def company_recovery(spark: SparkSession, root: str) -> DataFrame:
    return hl.company_recovery(read_table(spark, root, "bronze_offers"),
                               _staged_companies(read_table(spark, root, "staged_offers")))


def unresolved_offers(spark: SparkSession, root: str, source: str = "careerjet", n: int = 20) -> DataFrame:
    return hl.unresolved_offers(read_table(spark, root, "bronze_offers"),
                                _staged_companies(read_table(spark, root, "staged_offers")), source, n)


def length_profile(spark: SparkSession, root: str) -> DataFrame:
    return hl.length_profile(read_table(spark, root, "bronze_offers"))


def json_shape_profile(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    return hl.json_shape_profile(read_table(spark, root, "staged_offers"), "raw_result", max_depth)


def check_constraints(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How many silver rows break each declared rule; the rows themselves go to a table at `path` (by default new)."""
    names = ["silver_companies", "silver_locations", "silver_contacts", "silver_offers", "silver_requirements",
             "silver_relevancy", "user_profiles"]
    return constraints.check_constraints({name: read_table(spark, root, name) for name in names},
                                         constraints.SILVER_RULES, path or scratch_dir(spark, "broken_rules"))
