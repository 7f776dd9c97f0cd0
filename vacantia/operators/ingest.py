"""Landing files to bronze: block parsing, the two source mappings, in-file dedupe, insert-missing and the load ledger.

A landing file version is (file_key, file_mtime). Its blocks are JSON arrays of raw API records. A file with any block
that is not a JSON array (JSON null counts as an empty array) is corrupt: it loads nothing and is recorded as failed.
One strict parse of each block decides this for the rows, the ledger and the record listing alike; a record that is
not a JSON object is left out without touching its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import parse_rfc2822, posted_at, ts_lit
from vacantia.functions.json_text import flatten_rich_text, is_json_null, json_array, python_json_style
from vacantia.functions.text import strip_ws
from vacantia.operators.ranking import latest_per_key

FILE_VERSION = ["file_key", "file_mtime"]

# Raw record layouts of the two search APIs.
JSEARCH_RECORD = (
    "struct<job_id:string, job_title:string, job_employment_types:array<string>, job_publisher:string, "
    "employer_name:string, employer_website:string, job_location:string, job_city:string, job_country:string, "
    "job_latitude:double, job_longitude:double, job_is_remote:boolean, job_apply_link:string, "
    "job_apply_is_direct:boolean, job_description:string, job_highlights:string, job_salary_string:string, "
    "job_min_salary:double, job_max_salary:double, job_salary_period:string, job_posted_at:string, "
    "job_posted_at_datetime_utc:string>")
CAREERJET_RECORD = (
    "struct<title:string, company:string, date:string, description:string, locations:string, salary:string, "
    "salary_currency_code:string, salary_min:double, salary_max:double, salary_type:string, site:string, url:string>")

BRONZE_COLUMNS = [
    "id_job", "api_source", "job_title", "contract_type", "job_publisher", "company", "company_website",
    "location_raw", "city", "country", "latitude", "longitude", "is_remote", "offer_url", "is_direct",
    "source_platform", "offer_description", "job_highlights", "salary_raw", "salary_min", "salary_max",
    "salary_period", "published_at", "collected_at", "query_parameters",
]
BRONZE_SCHEMA = (
    "id_job string, api_source string, job_title string, contract_type string, job_publisher string, "
    "company string, company_website string, location_raw string, city string, country string, latitude double, "
    "longitude double, is_remote boolean, offer_url string, is_direct boolean, source_platform string, "
    "offer_description string, job_highlights string, salary_raw string, salary_min double, salary_max double, "
    "salary_period string, published_at timestamp, collected_at timestamp, query_parameters map<string,string>")
LEDGER_COLUMNS = ["file_id", "file_key", "file_mtime", "source", "data_type", "loaded_at", "record_count", "status",
                  "error_message"]
ERROR_MESSAGE_WIDTH = 500


def file_id(file_key: Column | str = "file_key", file_mtime: Column | str = "file_mtime") -> Column:
    """MD5 hex of file_key, '|' and the modification time in microseconds since the epoch."""
    k = F.col(file_key) if isinstance(file_key, str) else file_key
    m = F.col(file_mtime) if isinstance(file_mtime, str) else file_mtime
    return F.md5(F.concat(k, F.lit("|"), F.unix_micros(m).cast("string")))


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def file_status(blocks: DataFrame, parsed: str) -> DataFrame:
    """One row per file version: ok when every block parsed (or is JSON null), the first bad block, block count.

    Only the key columns and one flag per block are shuffled; the block text stays where it is."""
    ok = F.col(parsed).isNotNull() | is_json_null("data")
    return (blocks.select(*FILE_VERSION, "block_no", ok.alias("_ok"))
            .groupBy(*FILE_VERSION)
            .agg(F.bool_and("_ok").alias("file_ok"),
                 F.min(F.when(~F.col("_ok"), F.col("block_no"))).alias("bad_block"),
                 F.count(F.lit(1)).alias("n_blocks")))


def parse_blocks(blocks: DataFrame, name: str = "records") -> DataFrame:
    """Blocks with their records as JSON texts in `name` and a file_ok flag for their file version."""
    parsed = blocks.withColumn(name, json_array("data"))
    status = file_status(parsed, name).select(*FILE_VERSION, "file_ok")
    return parsed.join(status, FILE_VERSION, "inner")


def read_landing_records(blocks: DataFrame) -> DataFrame:
    """One row per record of every block of a parseable file; the record as compact JSON, keys in original order."""
    parsed = parse_blocks(blocks, "_arr").where("file_ok")
    return parsed.select("block_id", "file_key", "file_mtime", "source", "block_no", "params",
                         F.posexplode("_arr").alias("record_no", "record")) \
        .withColumn("record_no", F.col("record_no").cast("int"))


def _records(blocks: DataFrame, source: str, record_type: str) -> DataFrame:
    """Records of one source's parseable files, typed, with their block's position and parameters."""
    parsed = parse_blocks(blocks.where(F.col("source") == source), "_arr").where("file_ok")
    records = parsed.select("block_id", "file_key", "file_mtime", "source", "data_type", "block_no", "params",
                            F.posexplode("_arr").alias("record_no", "record")).where(F.col("record").startswith("{"))
    return records.withColumn("record_no", F.col("record_no").cast("int")) \
        .withColumn("r", F.from_json("record", record_type)).drop("record")


def content_id(company: Column, title: Column, locations: Column) -> Column:
    """'cj_' + MD5 of company|title|locations, each stripped of outer white space and lower-cased; NULL as ''."""
    def part(c):
        return F.lower(strip_ws(F.coalesce(c, F.lit(""))))
    return F.concat(F.lit("cj_"), F.md5(F.concat_ws("|", part(company), part(title), part(locations))))


def jsearch_bronze(records: DataFrame, as_of=None) -> DataFrame:
    """Typed jsearch records mapped to the 25 bronze columns, keeping the block position columns."""
    r = F.col("r")
    nz = blank_to_null
    highlights = python_json_style(r.job_highlights)
    return records.select(
        "block_id", "record_no", "file_key", "file_mtime", "block_no",
        nz(r.job_id).alias("id_job"), F.lit("jsearch").alias("api_source"),
        nz(r.job_title).alias("job_title"),
        nz(F.try_element_at(r.job_employment_types, F.lit(1))).alias("contract_type"),
        nz(r.job_publisher).alias("job_publisher"), nz(r.employer_name).alias("company"),
        nz(r.employer_website).alias("company_website"), nz(r.job_location).alias("location_raw"),
        nz(r.job_city).alias("city"), nz(r.job_country).alias("country"),
        r.job_latitude.alias("latitude"), r.job_longitude.alias("longitude"),
        F.when(r.job_is_remote, F.lit(True)).alias("is_remote"),
        nz(r.job_apply_link).alias("offer_url"),
        F.when(r.job_apply_is_direct, F.lit(True)).alias("is_direct"),
        nz(r.job_publisher).alias("source_platform"),
        flatten_rich_text(r.job_description).alias("offer_description"),
        F.when(~r.job_highlights.isin("{}", "[]", "\"\"", "null", "false", "0"), highlights).alias("job_highlights"),
        nz(r.job_salary_string).alias("salary_raw"),
        F.nullif(r.job_min_salary, F.lit(0.0)).alias("salary_min"),
        F.nullif(r.job_max_salary, F.lit(0.0)).alias("salary_max"),
        nz(r.job_salary_period).alias("salary_period"),
        posted_at(r.job_posted_at_datetime_utc, r.job_posted_at, ts_lit(as_of)).alias("published_at"),
        ts_lit(as_of).alias("collected_at"),
        F.col("params").alias("query_parameters"),
    )


def careerjet_bronze(records: DataFrame, as_of=None) -> DataFrame:
    """Typed careerjet records mapped to the bronze columns; id from content, country from the query locale."""
    r = F.col("r")
    nz = blank_to_null
    locale = F.try_element_at(F.col("params"), F.lit("locale_code"))
    country = F.when(locale.contains("_"), nz(F.substring(locale, F.instr(locale, "_") + 1, F.length(locale))))
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")
    null_b = F.lit(None).cast("boolean")
    return records.select(
        "block_id", "record_no", "file_key", "file_mtime", "block_no",
        content_id(r.company, r.title, r.locations).alias("id_job"), F.lit("careerjet").alias("api_source"),
        nz(r.title).alias("job_title"), null_s.alias("contract_type"), null_s.alias("job_publisher"),
        nz(r.company).alias("company"), null_s.alias("company_website"),
        nz(r.locations).alias("location_raw"), nz(r.locations).alias("city"), country.alias("country"),
        null_d.alias("latitude"), null_d.alias("longitude"), null_b.alias("is_remote"),
        nz(r.url).alias("offer_url"), null_b.alias("is_direct"), nz(r.site).alias("source_platform"),
        r.description.alias("offer_description"), null_s.alias("job_highlights"),
        nz(r.salary).alias("salary_raw"), null_d.alias("salary_min"), null_d.alias("salary_max"),
        null_s.alias("salary_period"), parse_rfc2822(r.date).alias("published_at"),
        ts_lit(as_of).alias("collected_at"), F.col("params").alias("query_parameters"),
    )


def normalized_records(blocks: DataFrame, as_of=None) -> DataFrame:
    """Both sources' records of parseable files as bronze rows, with block position and file version columns."""
    js = jsearch_bronze(_records(blocks, "jsearch", JSEARCH_RECORD), as_of)
    cj = careerjet_bronze(_records(blocks, "careerjet", CAREERJET_RECORD), as_of)
    return js.unionByName(cj)


def dedupe_landing_records(normalized: DataFrame) -> DataFrame:
    """Within each file version the record with the greatest (block_no, record_no) per id wins; NULL ids dropped.

    n_seen is the id's record count in the file."""
    from pyspark.sql import Window
    keyed = normalized.where(F.col("id_job").isNotNull())
    w = Window.partitionBy("file_key", "file_mtime", "id_job")
    keyed = keyed.withColumn("n_seen", F.count(F.lit(1)).over(w))
    return latest_per_key(keyed, ["file_key", "file_mtime", "id_job"],
                          [F.col("block_no").desc(), F.col("record_no").desc()])


def first_file_wins(deduped: DataFrame) -> DataFrame:
    """One row per id across file versions: earliest file_mtime, then smallest file_key."""
    return latest_per_key(deduped, ["id_job"], [F.col("file_mtime").asc(), F.col("file_key").asc()])


def insert_missing(bronze: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose id the bronze table does not hold yet; a stored row is never changed."""
    return batch.join(bronze.select("id_job").where(F.col("id_job").isNotNull()).distinct(), "id_job", "left_anti")


def new_landing_files(blocks: DataFrame, ledger: DataFrame) -> DataFrame:
    """File versions of the landing blocks with no successful load recorded."""
    settled = ledger.where(F.col("status") == "success").select("file_id").distinct()
    versions = (blocks.groupBy(*FILE_VERSION)
                .agg(F.min("source").alias("source"), F.min("data_type").alias("data_type"),
                     F.count(F.lit(1)).alias("n_blocks"))
                .withColumn("file_id", file_id()))
    return versions.join(settled, "file_id", "left_anti")


def ledger_rows(versions: DataFrame, blocks: DataFrame, deduped: DataFrame, as_of=None) -> DataFrame:
    """One ledger row per file version: success with its distinct id count, or failed with an error message."""
    status = file_status(blocks.withColumn("_p", json_array("data")), "_p")
    counts = deduped.groupBy(*FILE_VERSION).agg(F.count(F.lit(1)).alias("_n"))
    j = versions.join(status.select(*FILE_VERSION, "file_ok", "bad_block"), FILE_VERSION, "left") \
        .join(counts, FILE_VERSION, "left")
    ok = F.coalesce(F.col("file_ok"), F.lit(True))
    message = F.substring(F.concat(F.lit("block "), F.col("bad_block").cast("string"),
                                   F.lit(" of the file is not a JSON array: invalid or truncated JSON")),
                          1, ERROR_MESSAGE_WIDTH)
    return j.select(
        "file_id", "file_key", "file_mtime", "source", "data_type", ts_lit(as_of).alias("loaded_at"),
        F.when(ok, F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("record_count"),
        F.when(ok, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        F.when(~ok, message).alias("error_message"))


def bronze_batch(blocks: DataFrame, ledger: DataFrame, bronze: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The load of every unsettled file version: rows to add, ledger rows, and records set aside for a NULL id."""
    versions = new_landing_files(blocks, ledger)
    todo = blocks.join(versions.select(*FILE_VERSION), FILE_VERSION, "left_semi")
    normalized = normalized_records(todo, as_of)
    deduped = dedupe_landing_records(normalized)
    added = insert_missing(bronze, first_file_wins(deduped)).select(*BRONZE_COLUMNS)
    rejected = normalized.where(F.col("id_job").isNull()).select("file_key", "file_mtime", "block_no", "record_no",
                                                                 *BRONZE_COLUMNS)
    return {"added": added, "ledger": ledger_rows(versions, todo, deduped, as_of), "rejected": rejected,
            "deduped": deduped}


def landing_layout(blocks: DataFrame) -> DataFrame:
    """Blocks with the folder columns of the landing layout: year and two-digit month of run_ts (UTC)."""
    return blocks.withColumn("year", F.year("run_ts").cast("int")) \
        .withColumn("month", F.lpad(F.month("run_ts").cast("string"), 2, "0"))


# Landing JSON keeps timestamps to the microsecond, so file versions keep their identity through a round trip.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LANDING_FILE_SCHEMA = (
    "block_id bigint, file_key string, file_mtime timestamp, run_ts timestamp, block_no int, "
    "params map<string,string>, data string, data_type string, year int, month string, source string")


def write_landing(blocks: DataFrame, root: str, mode: str = "overwrite") -> str:
    """Store blocks as JSON under data_type/year/month/source. Each file version's blocks go to one part file, and
    a rerun replaces the partitions it writes (dynamic overwrite), so it never duplicates rows; mode 'append' adds
    files that arrive later."""
    laid = landing_layout(blocks).select("block_id", "file_key", "file_mtime", "run_ts", "block_no", "params",
                                         "data", "data_type", "year", "month", "source")
    (laid.repartition("file_key", "file_mtime")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .partitionBy("data_type", "year", "month", "source").json(root))
    return root


def read_landing(spark, root: str) -> DataFrame:
    """Landing JSON files written by write_landing, with their folder columns."""
    return spark.read.schema(LANDING_FILE_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(root)
