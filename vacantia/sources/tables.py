"""Reading the warehouse tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OFFER_TABLES = ("landing_blocks", "ingest_ledger", "bronze_offers", "staged_offers", "silver_offers",
                "silver_requirements", "silver_relevancy")
REFERENCE_TABLES = ("silver_companies", "silver_locations", "silver_contacts", "user_profiles", "lookup_entries")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table, stored as `<root>/<name>.parquet` (a file or a folder of part files)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there, on any file system that Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six silver tables keyed by their short names, as the gold build takes them."""
    return {
        "offers": read_table(spark, root, "silver_offers"),
        "companies": read_table(spark, root, "silver_companies"),
        "locations": read_table(spark, root, "silver_locations"),
        "requirements": read_table(spark, root, "silver_requirements"),
        "relevancy": read_table(spark, root, "silver_relevancy"),
        "contacts": read_table(spark, root, "silver_contacts"),
    }


def lookup(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Rows of one kind of the lookup table (country, language, skill, locality, place)."""
    from pyspark.sql import functions as F
    return read_table(spark, root, "lookup_entries").where(F.col("kind") == kind)
