"""Staging to silver, and bronze to staging, as file streams.

Each micro-batch runs the silver builds over its newly staged rows and writes only the rows it added or changed, to a
folder named by its batch id (replaced if the batch is replayed). A silver table is the initial table with every key
that a batch wrote taken from the newest such batch, so a restart resumes from the checkpoint and never applies a batch
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vacantia.operators import warehouse as wh
from vacantia.operators.writes import replace_keys
from vacantia.session import checkpoint_dir
from vacantia.sources.tables import folder_exists

SILVER = {"companies": "id_company", "locations": "id_location", "offers": "id_offer", "requirements": "id_offer",
          "relevancy": "id_offer", "contacts": "email"}  # each table and its key


def batches_so_far(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All batches stored at `path`, with the columns of `like` and the batch id."""
    schema = StructType([*like.schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(path)


def table_before(spark: SparkSession, out: str, table: str, batch_id: int, initial: DataFrame) -> DataFrame:
    """The table as the batches before `batch_id` left it.

    A table that is there but cannot be read fails the batch; it never counts as missing."""
    if not folder_exists(spark, f"{out}/{table}"):
        return initial
    newest = F.rank().over(Window.partitionBy(SILVER[table]).orderBy(F.desc("batch_id")))
    written = batches_so_far(spark, f"{out}/{table}", initial).where(F.col("batch_id") < batch_id)
    changes = written.withColumn("_age", newest).where("_age = 1").select(*initial.columns)
    return replace_keys(initial, changes, [SILVER[table]])


def transfer_batch(spark: SparkSession, staged: DataFrame, batch_id: int, out: str,
                   initial: dict[str, DataFrame]) -> None:
    """Run the six silver builds for one batch; each sees the tables with the changes of the builds before it."""
    checkpoint_dir(spark)
    rows = wh.staged_fields(staged).checkpoint()
    old = {t: table_before(spark, out, t, batch_id, initial[t]) for t in SILVER}

    def store(table: str, changes: DataFrame) -> DataFrame:
        path = f"{out}/{table}/batch_id={batch_id}"
        changes.write.mode("overwrite").parquet(path)
        return spark.read.schema(changes.schema).parquet(path)

    def updated(table: str, built: DataFrame) -> DataFrame:
        before = old[table].select(*built.columns)
        return replace_keys(before, store(table, built.exceptAll(before)), [SILVER[table]])

    companies = updated("companies", wh.build_companies(rows, old["companies"]))
    locations = updated("locations", wh.build_locations(rows, companies, old["locations"]))
    added = store("offers", wh.build_offers(rows, companies, locations, old["offers"]))
    offers = old["offers"].select("id_offer").union(added.select("id_offer"))
    # These two builds replace all rows of an offer, so over an empty table they give just the changes.
    store("requirements", wh.build_requirements(rows, offers, initial["requirements"].limit(0)))
    store("relevancy", wh.build_relevancy(rows, offers, initial["relevancy"].limit(0)))
    updated("contacts", wh.build_contacts(rows, companies, locations, old["contacts"]))
    store("outcomes", wh.transfer_outcomes(staged, old["offers"], added))


def start_silver_stream(spark: SparkSession, staged_dir: str, staged_schema, initial: dict[str, DataFrame], out: str,
                        checkpoint: str, files_per_batch: int = 1):
    stream = spark.readStream.schema(staged_schema).option("maxFilesPerTrigger", files_per_batch).parquet(staged_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        transfer_batch(spark, batch, batch_id, out, initial)
    return (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_tables(spark: SparkSession, out: str, initial: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: table_before(spark, out, t, 1 << 62, initial[t]) for t in SILVER}


def start_enrichment_stream(spark: SparkSession, bronze_dir: str, bronze_schema, enrich, staged: DataFrame,
                            staged_out: str, silver_out: str, initial: dict[str, DataFrame], checkpoint: str,
                            files_per_batch: int = 1):
    """Bronze files -> enrichment of offers not staged yet -> staging folder per batch -> silver builds."""
    stream = spark.readStream.schema(bronze_schema).option("maxFilesPerTrigger", files_per_batch).parquet(bronze_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        known = staged.select("id_offer")
        if folder_exists(spark, staged_out):
            earlier = batches_so_far(spark, staged_out, known).where(F.col("batch_id") < batch_id)
            known = known.unionByName(earlier.select("id_offer"))
        pending = batch.join(known.withColumnRenamed("id_offer", "id_job"), "id_job", "left_anti")
        enrich(pending).write.mode("overwrite").parquet(f"{staged_out}/batch_id={batch_id}")
        new_staged = spark.read.parquet(f"{staged_out}/batch_id={batch_id}")
        transfer_batch(spark, new_staged, batch_id, silver_out, initial)
    return (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
