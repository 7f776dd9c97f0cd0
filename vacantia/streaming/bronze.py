"""Landing files to a bronze table, as two streams that keep pace with each other.

The first stream takes new landing files, loads the versions that no ledger row settles yet, and stores their ledger
rows and one candidate offer per id. The second reads only the keys of the candidates. Its state remembers every id that
is in bronze, so it lets through the ids that are new, and their rows are appended to the bronze table; the table itself
is never read. The ids that bronze starts with are handed to the state once, as the first candidates.

Within a step the earliest file version (then the smallest file key) wins an id; across steps, the one that arrived
first. Both streams resume from their checkpoints. A step that is repeated after a failure replaces its own candidates
and ledger rows, and adds nothing to bronze that is already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacantia.operators import ingest as ing
from vacantia.session import checkpoint_dir
from vacantia.sources.tables import folder_exists
from vacantia.sources.versions import VersionedTable

LEDGER_SCHEMA = ("file_id string, file_key string, file_mtime timestamp, source string, data_type string, "
                 "loaded_at timestamp, record_count bigint, status string, error_message string, batch_id bigint")
CANDIDATE_KEY = "id_job string, file_mtime timestamp, file_key string, batch_id bigint"
STORED = -1  # batch number of the ids that bronze starts with


def _candidate_loader(spark: SparkSession, ledger: DataFrame, out: str, as_of):
    def load(blocks: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/ledger").where(F.col("batch_id") < batch_id)
        settled = ledger.select("file_id", "status").unionByName(earlier.select("file_id", "status"))
        versions = ing.new_landing_files(blocks, settled)
        todo = blocks.join(versions.select(*ing.FILE_VERSION), ing.FILE_VERSION, "left_semi")
        normalized = ing.normalized_records(todo, as_of).checkpoint()  # parsed once for all outputs
        deduped = ing.dedupe_landing_records(normalized)
        (normalized.where(F.col("id_job").isNull())
         .write.mode("overwrite").parquet(f"{out}/set_aside/batch_id={batch_id}"))
        (ing.first_file_wins(deduped).select("file_key", "file_mtime", *ing.BRONZE_COLUMNS)
         .write.mode("overwrite").parquet(f"{out}/candidates/batch_id={batch_id}"))
        # The ledger settles the files for later steps, so it comes last.
        (ing.ledger_rows(versions, todo, deduped, as_of)
         .write.mode("overwrite").parquet(f"{out}/ledger/batch_id={batch_id}"))
    return load


def first_seen(keys: DataFrame) -> DataFrame:
    """Per id of a stream of candidates the one that counts, and whether the id came up in this step for the first time.

    An id that bronze began with keeps the number `STORED`. All rows of a step bear the same time."""
    earliest = F.struct((F.col("batch_id") != STORED).alias("loaded"), F.isnull("file_mtime").alias("undated"), "file_mtime",
                        "file_key", "batch_id")
    return keys.withColumn("step_time", F.current_timestamp()).groupBy("id_job").agg(
        F.min(earliest)["batch_id"].alias("batch_id"), (F.min("step_time") == F.max("step_time")).alias("is_new"))


def _row_appender(spark: SparkSession, table: VersionedTable, out: str):
    def add(winners: DataFrame, batch_id: int) -> None:
        winners = winners.where(F.col("is_new") & (F.col("batch_id") != STORED)).select("id_job", "batch_id").checkpoint()
        steps = [r.batch_id for r in winners.select("batch_id").distinct().collect()]
        if steps:
            stored = spark.read.schema(f"{ing.BRONZE_SCHEMA}, batch_id bigint").parquet(f"{out}/candidates")
            rows = stored.where(F.col("batch_id").isin(steps)).join(winners, ["id_job", "batch_id"], "left_semi")
            table.append(rows.select(*ing.BRONZE_COLUMNS), "landing", batch_id)
    return add


def start_candidate_stream(spark: SparkSession, landing: str, bronze_ids: DataFrame, ledger: DataFrame, out: str,
                           checkpoint: str, as_of=None, files_per_batch: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start the stream from landing files to candidates and ledger rows. `bronze_ids` has the id_job of stored offers;
    it is read on the first start only."""
    checkpoint_dir(spark)
    if not folder_exists(spark, f"{out}/ledger"):
        nothing = F.lit(None)
        (bronze_ids.where("id_job IS NOT NULL").select("id_job").distinct()
         .select(nothing.cast("string").alias("file_key"), nothing.cast("timestamp").alias("file_mtime"), "id_job")
         .write.mode("overwrite").parquet(f"{out}/candidates/batch_id={STORED}"))
        spark.createDataFrame([], LEDGER_SCHEMA).drop("batch_id").write.parquet(f"{out}/ledger/batch_id={STORED}")
    stream = spark.readStream.schema(ing.LANDING_FILE_SCHEMA).option("timestampFormat", ing.JSON_TIMESTAMP_FORMAT)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return (stream.json(landing).writeStream.foreachBatch(_candidate_loader(spark, ledger, out, as_of))
            .option("checkpointLocation", f"{checkpoint}/candidates").trigger(**trigger or {"availableNow": True}).start())


def start_bronze_stream(spark: SparkSession, table: VersionedTable, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the stream from candidates to the bronze table."""
    checkpoint_dir(spark)
    keys = spark.readStream.schema(CANDIDATE_KEY).parquet(f"{out}/candidates")
    return (first_seen(keys).writeStream.outputMode("update").foreachBatch(_row_appender(spark, table, out))
            .option("checkpointLocation", f"{checkpoint}/bronze").trigger(**trigger or {"availableNow": True}).start())


def load_arrived(spark: SparkSession, landing: str, bronze_ids: DataFrame, ledger: DataFrame, table: VersionedTable,
                 out: str, checkpoint: str, as_of=None, files_per_batch: int | None = None) -> None:
    """Load every landing file that has arrived by now into the bronze table."""
    start_candidate_stream(spark, landing, bronze_ids, ledger, out, checkpoint, as_of, files_per_batch).awaitTermination()
    start_bronze_stream(spark, table, out, checkpoint).awaitTermination()
