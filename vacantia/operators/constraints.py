"""Checking tables against declared rules, as a database with constraints would, and setting the offending rows aside.

Three kinds of rule: values that must be unique, values that must exist in another table, and values that must be there.
As in SQL, a row with a NULL in a unique or referring column breaks nothing. Values are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.writes import read_snapshot, write_snapshot


@dataclass(frozen=True)
class Rule:
    """`kind` is unique, reference or required; a reference names the table and column that hold the allowed values."""

    table: str
    kind: str
    columns: tuple[str, ...]
    target: tuple[str, str] | None = None


SILVER_RULES = [
    Rule("silver_companies", "unique", ("company_name",)),
    Rule("silver_locations", "unique", ("id_company", "city", "country")),
    Rule("silver_contacts", "unique", ("email",)),
    Rule("silver_offers", "unique", ("id_offer",)),
    Rule("silver_offers", "unique", ("offer_url",)),
    Rule("silver_requirements", "unique", ("id_offer",)),
    Rule("silver_relevancy", "unique", ("id_offer",)),
    Rule("silver_locations", "reference", ("id_company",), ("silver_companies", "id_company")),
    Rule("silver_contacts", "reference", ("id_company",), ("silver_companies", "id_company")),
    Rule("silver_offers", "reference", ("id_company",), ("silver_companies", "id_company")),
    Rule("silver_contacts", "reference", ("id_location",), ("silver_locations", "id_location")),
    Rule("silver_offers", "reference", ("id_location",), ("silver_locations", "id_location")),
    Rule("silver_requirements", "reference", ("id_offer",), ("silver_offers", "id_offer")),
    Rule("silver_relevancy", "reference", ("id_offer",), ("silver_offers", "id_offer")),
    Rule("silver_relevancy", "reference", ("id_prompt",), ("user_profiles", "id_prompt")),
    Rule("silver_offers", "required", ("api_source",)),
]


def offending_rows(rule: Rule, tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of the rule's table that break it."""
    rows, keys = tables[rule.table], list(rule.columns)
    if rule.kind == "required":
        return rows.where(reduce(lambda a, b: a | b, (F.col(c).isNull() for c in keys)))
    filled = rows.dropna(subset=keys)
    if rule.kind == "unique":
        repeated = filled.groupBy(*keys).count().where("count > 1").select(*keys)
        return filled.join(repeated, keys, "left_semi")
    table, column = rule.target
    return filled.join(tables[table].select(F.col(column).alias(keys[0])).distinct(), keys, "left_anti")


def check_constraints(tables: dict[str, DataFrame], rules: list[Rule], path: str) -> DataFrame:
    """One row per rule with the rows checked and broken. The offending rows are written to a new table at `path`: the
    rule that each breaks, and the row itself as JSON."""
    def named(rule: Rule) -> list:
        return [F.lit(rule.table).alias("table_name"), F.lit(rule.kind).alias("kind"),
                F.lit(", ".join(rule.columns)).alias("column_names")]

    aside = [offending_rows(rule, tables).select(
        *named(rule), F.to_json(F.struct(*tables[rule.table].columns), {"ignoreNullFields": "false"}).alias("row"))
        for rule in rules]
    spark = aside[0].sparkSession
    broken = read_snapshot(spark, write_snapshot(reduce(DataFrame.union, aside), path)) \
        .groupBy("table_name", "kind", "column_names").agg(F.count("*").alias("n_broken"))
    sizes = reduce(DataFrame.union, [tables[name].agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
                                     for name in sorted({rule.table for rule in rules})])
    declared = spark.createDataFrame([(r.table, r.kind, ", ".join(r.columns)) for r in rules],
                                     "table_name string, kind string, column_names string")
    return declared.join(sizes, "table_name").join(broken, ["table_name", "kind", "column_names"], "left").select(
        "table_name", "kind", "column_names", "n_rows", F.coalesce("n_broken", F.lit(0)).alias("n_broken"))
