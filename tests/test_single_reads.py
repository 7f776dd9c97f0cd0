"""Jobs with many steps read their input rows once; a function that counts its calls tells how often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.enrich import enrich_offers
from vacantia.sources.tables import lookup, read_table


def counted(rows: DataFrame, column: str):
    """The rows with a column passed through a function, and the count of its calls."""
    calls = rows.sparkSession.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        calls.add(1)
        return text
    return rows.withColumn(column, seen.asNondeterministic()(column)), calls


def test_enrichment_reads_each_offer_once(spark, sf0001):
    # offers made up for this test: a listed company, an unknown one, and none
    names = [("a", "Nubarix"), ("b", "Somewhere Else"), ("c", None)]
    schema = read_table(spark, sf0001, "bronze_offers").schema
    rows = spark.createDataFrame([{"id_job": i, "company": name, "job_title": "Data Engineer", "city": "Lima",
                                   "offer_description": "Python y SQL, ingles avanzado"} for i, name in names], schema)
    pending, calls = counted(rows, "offer_description")
    tables = [lookup(spark, sf0001, kind) for kind in ("place", "locality", "skill", "country")]
    staged = enrich_offers(pending, read_table(spark, sf0001, "user_profiles"), *tables).collect()
    assert sorted(row.id_offer for row in staged) == ["a", "b", "c"]
    assert calls.value == len(names)
