"""Jobs from landing blocks to bronze: record reading, the two source mappings, dedupe, insert-missing, the ledger,
landing file layout and the incremental loads (batch and streaming).

Jobs that change a table write the change under the session's checkpoint folder (a fresh folder per run) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.dates import posted_at, ts_lit
from vacantia.functions.json_text import flatten_rich_text
from vacantia.operators import ingest as ing
from vacantia.operators import history, search_pages, vacancies
from vacantia.operators.writes import read_snapshot, write_snapshot
from vacantia.session import scratch_dir
from vacantia.sources.tables import read_table
from vacantia.sources.versions import VersionedTable
from vacantia.streaming.bronze import load_arrived


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_blocks")


def read_landing_records(spark: SparkSession, root: str) -> DataFrame:
    return ing.read_landing_records(_blocks(spark, root)).select(
        "block_id", "file_key", "file_mtime", "source", "block_no", "record_no", "params", "record")


def fetch_search_pages(spark: SparkSession, root: str, max_pages: int | None = 10, max_age_days: int = 2) -> DataFrame:
    """Page through every configured search against the recorded API answers and write the pages as landing files.

    `max_pages` bounds the sources that number their pages; cursors are followed to their end.
    Returns one row per request with its parameters, answer and outcome."""
    base = scratch_dir(spark, "search_pages")
    limits = None if max_pages is None else dict.fromkeys(search_pages.NUMBERED, max_pages)
    answers = search_pages.recorded_answers(read_table(spark, root, "api_pages"))
    fetched = search_pages.fetch_pages(read_table(spark, root, "search_queries"), answers, f"{base}/pages", limits,
                                       max_age_days)
    ing.write_landing(search_pages.landing_blocks(fetched), f"{base}/landing")
    return fetched.select("query_id", "source", "run_ts", "page_no", "token", "params", "http_status", "n_records",
                          "outcome", "body")


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Every job, place and salary record inside the recorded API answers, one row each."""
    return search_pages.page_records(read_table(spark, root, "api_pages"))


def new_landing_files(spark: SparkSession, root: str) -> DataFrame:
    out = ing.new_landing_files(_blocks(spark, root), read_table(spark, root, "ingest_ledger"))
    return out.select("file_id", "file_key", "file_mtime", "source", "n_blocks")


def _ledger_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    blocks = _blocks(spark, root)
    versions = ing.new_landing_files(blocks, read_table(spark, root, "ingest_ledger"))
    todo = blocks.join(versions.select(*ing.FILE_VERSION), ing.FILE_VERSION, "left_semi")
    deduped = ing.dedupe_landing_records(ing.normalized_records(todo, as_of))
    return ing.ledger_rows(versions, todo, deduped, as_of)


def ledger_outcomes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Ledger rows of this run's file versions, appended to a ledger table folder and read back."""
    path = scratch_dir(spark, "ingest_ledger")
    _ledger_rows(spark, root, as_of).write.mode("append").parquet(path)
    return read_snapshot(spark, path).select("file_id", "file_key", "source", "data_type", "loaded_at",
                                             "record_count", "status", "error_message")


def normalize_jsearch_records(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    recs = ing._records(_blocks(spark, root), "jsearch", ing.JSEARCH_RECORD)
    return ing.jsearch_bronze(recs, as_of).select(
        "block_id", "record_no", "id_job", "contract_type", "company", "city", "latitude", "is_remote",
        "is_direct", "offer_description", "job_highlights", "salary_min", "published_at")


def normalize_careerjet_records(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    recs = ing._records(_blocks(spark, root), "careerjet", ing.CAREERJET_RECORD)
    return ing.careerjet_bronze(recs, as_of).select(
        "block_id", "record_no", "id_job", "job_title", "company", "city", "country", "offer_url",
        "offer_description", "published_at")


def assign_content_ids(spark: SparkSession, root: str) -> DataFrame:
    recs = ing._records(_blocks(spark, root), "careerjet", ing.CAREERJET_RECORD)
    r = F.col("r")
    return recs.select("block_id", "record_no", ing.content_id(r.company, r.title, r.locations).alias("id_job"))


def standardize_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    from vacantia.functions.dates import parse_rfc2822
    recs = ing._records(_blocks(spark, root), "careerjet", ing.CAREERJET_RECORD)
    return recs.select("block_id", "record_no", F.col("r.date").alias("raw_date"),
                       parse_rfc2822(F.col("r.date")).alias("published_at"))


def resolve_posted_dates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    recs = ing._records(_blocks(spark, root), "jsearch", ing.JSEARCH_RECORD)
    return recs.select("block_id", "record_no",
                       posted_at(F.col("r.job_posted_at_datetime_utc"), F.col("r.job_posted_at"), ts_lit(as_of))
                       .alias("published_at"))


def flatten_descriptions(spark: SparkSession, root: str) -> DataFrame:
    recs = ing._records(_blocks(spark, root), "jsearch", ing.JSEARCH_RECORD)
    return recs.select("block_id", "record_no", flatten_rich_text(F.col("r.job_description")).alias("offer_description"))


def dedupe_landing_records(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    deduped = ing.dedupe_landing_records(ing.normalized_records(_blocks(spark, root), as_of))
    return deduped.select("file_key", "file_mtime", "id_job", "block_no", "record_no", "job_title", "n_seen")


def insert_missing_offers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bronze after adding the ids of all parseable landing files that it lacks, written as a new snapshot."""
    bronze = read_table(spark, root, "bronze_offers")
    batch = ing.first_file_wins(ing.dedupe_landing_records(ing.normalized_records(_blocks(spark, root), as_of)))
    new = ing.insert_missing(bronze, batch).select(*ing.BRONZE_COLUMNS).withColumn("is_new", F.lit(True))
    after = bronze.select(*ing.BRONZE_COLUMNS).withColumn("is_new", F.lit(False)).unionByName(new)
    snap = read_snapshot(spark, write_snapshot(after, scratch_dir(spark, "bronze_offers")))
    return snap.select("id_job", "api_source", "job_title", "offer_url", "collected_at", "is_new")


def load_bronze(spark: SparkSession, blocks: DataFrame, ledger: DataFrame, bronze: DataFrame, bronze_path: str,
                ledger_path: str, rejected_path: str, as_of=None) -> DataFrame:
    """Load every unsettled landing file version once: append new offers to the bronze table folder, one ledger row
    per version (corrupt files as failed) to the ledger folder, and records without an id to the set-aside folder.
    Returns the rows added."""
    out = ing.bronze_batch(blocks, ledger, bronze, as_of)
    run = scratch_dir(spark, "bronze_load")
    added_path = f"{run}/added"
    out["added"].write.mode("errorifexists").parquet(added_path)
    added = spark.read.parquet(added_path)
    added.write.mode("append").parquet(bronze_path)
    out["ledger"].write.mode("append").parquet(ledger_path)
    out["rejected"].write.mode("append").parquet(rejected_path)
    return added


def load_bronze_batch(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    base = scratch_dir(spark, "bronze_batch")
    return load_bronze(spark, _blocks(spark, root), read_table(spark, root, "ingest_ledger"),
                       read_table(spark, root, "bronze_offers"), f"{base}/bronze_offers", f"{base}/ingest_ledger",
                       f"{base}/set_aside", as_of)


def write_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the blocks as partitioned JSON landing files, then read them back."""
    path = ing.write_landing(_blocks(spark, root), scratch_dir(spark, "landing"))
    back = ing.read_landing(spark, path)
    return back.select("block_id", "data_type", "year", "month", "source", "file_key", "run_ts", "block_no",
                       "params", "data")


def stream_bronze(spark: SparkSession, root: str, as_of=None, arrivals: int = 3) -> DataFrame:
    """Let the blocks arrive as landing files, in order of their modification time and in several portions, and load
    each portion into a bronze table; returns the rows that were added to those in store.

    The streams stop after each portion and resume from their checkpoints."""
    base = scratch_dir(spark, "bronze_stream")
    blocks, bronze = _blocks(spark, root), read_table(spark, root, "bronze_offers")
    table = VersionedTable(spark, f"{base}/bronze_offers")
    table.append(bronze.select(*ing.BRONZE_COLUMNS).where("false"))
    when, steps = F.unix_micros("file_mtime"), [i / arrivals for i in range(1, arrivals)]
    cuts = (blocks.agg(F.percentile_approx(when, steps)).first()[0] or []) if steps else []
    portion = sum(((when > cut).cast("int") for cut in cuts), F.lit(0))
    for n in range(len(cuts) + 1):
        ing.write_landing(blocks.where(portion == n), f"{base}/landing", "append")
        load_arrived(spark, f"{base}/landing", bronze, read_table(spark, root, "ingest_ledger"), table, f"{base}/steps",
                     f"{base}/checkpoint", as_of)
    return table.read().select("id_job", "api_source", "job_title", "company", "offer_url", "published_at", "collected_at")


def append_rows(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append the bronze offers of each week to one table at `path` (a new place by default), then merge its files.

    Returns one row per version: what made it, the week, the rows it added and the rows that the table then held."""
    table = VersionedTable(spark, path or scratch_dir(spark, "weekly_offers"), merge_after=None)
    offers, commits = read_table(spark, root, "bronze_offers"), []
    week = F.date_trunc("week", "collected_at").cast("date")
    for start, n in offers.groupBy(week.alias("week")).count().orderBy("week").collect():
        in_week = (F.col("collected_at") >= F.lit(start)) & (F.col("collected_at") < F.date_add(F.lit(start), 7))
        commits.append((table.append(offers.where(in_week), "weeks", start.toordinal()), "append", start, n))
    if commits:
        commits.append((table.merge(), "merge", None, 0))
    rows = [(*commit, table.read(commit[0]).count()) for commit in commits]
    return spark.createDataFrame(rows, "version bigint, kind string, week_start date, rows_added bigint, rows_total bigint")


def merge_postings(spark: SparkSession, root: str) -> DataFrame:
    """Which bronze offers are postings of one vacancy."""
    return vacancies.merge_postings(read_table(spark, root, "bronze_offers"))


def offer_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every offer seen in bronze or in a landing file."""
    fetched = ing.dedupe_landing_records(ing.normalized_records(_blocks(spark, root)))
    stored = read_table(spark, root, "bronze_offers")
    seen = [rows.select("id_job", F.col(when).alias("seen_at"), *history.TRACKED_FIELDS)
            for rows, when in ((stored, "collected_at"), (fetched, "file_mtime"))]
    return history.offer_history(seen[0].unionByName(seen[1]))
