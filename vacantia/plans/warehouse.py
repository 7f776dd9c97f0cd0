"""Jobs over staging and silver: document parsing, the six silver builds, gold, and the transfer bookkeeping.

Jobs that change a table write the changed table as a new snapshot folder under the session's checkpoint folder and
return the snapshot read back, so no table is overwritten while a job reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.dates import ts_lit
from vacantia.operators import staging as stg
from vacantia.operators import warehouse as wh
from vacantia.operators.gold import build_gold_offers as gold_join
from vacantia.operators.writes import read_snapshot, write_snapshot
from vacantia.session import checkpoint_dir, scratch_dir
from vacantia.sources.tables import read_table, silver_tables
from vacantia.sources.versions import VersionedTable

GOLD_STALE_HOURS = 5


def _snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return read_snapshot(spark, write_snapshot(df, scratch_dir(spark, name)))


def parse_staging_documents(spark: SparkSession, root: str) -> DataFrame:
    return stg.parse_staging_documents(read_table(spark, root, "staged_offers"))


def coerce_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    return stg.coerce_json_arrays(read_table(spark, root, "staged_offers"))


def validate_extractions(spark: SparkSession, root: str) -> DataFrame:
    return stg.validate_extractions(read_table(spark, root, "staged_offers"))


def valid_company(spark: SparkSession, root: str) -> DataFrame:
    return stg.valid_company(read_table(spark, root, "staged_offers"))


def weighted_relevancy(spark: SparkSession, root: str) -> DataFrame:
    return stg.weighted_relevancy(read_table(spark, root, "silver_relevancy"))


def _rows(spark, root):
    return wh.staged_fields(read_table(spark, root, "staged_offers"))


def _companies(spark, root, rows=None):
    rows = rows if rows is not None else _rows(spark, root)
    return wh.build_companies(rows, read_table(spark, root, "silver_companies"))


def _locations(spark, root, rows, companies):
    return wh.build_locations(rows, companies, read_table(spark, root, "silver_locations"))


def build_companies(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot(spark, _companies(spark, root), "silver_companies")


def build_locations(spark: SparkSession, root: str) -> DataFrame:
    rows = _rows(spark, root)
    loc = _snapshot(spark, _locations(spark, root, rows, _companies(spark, root, rows)), "silver_locations")
    return loc.select("id_location", "id_company", "city", "country", "address", "lat", "lon", "phone",
                      "business_status")


def build_offers(spark: SparkSession, root: str) -> DataFrame:
    """New silver offers; the silver offer table with them appended is written as a new snapshot."""
    rows = _rows(spark, root)
    comp = _companies(spark, root, rows)
    loc = _locations(spark, root, rows, comp)
    current = read_table(spark, root, "silver_offers")
    inserted = _snapshot(spark, wh.build_offers(rows, comp, loc, current), "silver_offers_inserted")
    write_snapshot(current.select(*wh.SILVER_OFFER_COLUMNS).unionByName(inserted), scratch_dir(spark, "silver_offers"))
    return inserted.select("id_offer", "id_company", "id_location", "api_source", "job_title", "contract_type",
                           "is_remote", "offer_url", "published_at", "collected_at")


def build_requirements(spark: SparkSession, root: str) -> DataFrame:
    out = wh.build_requirements(_rows(spark, root), read_table(spark, root, "silver_offers"),
                                read_table(spark, root, "silver_requirements"))
    snap = _snapshot(spark, out, "silver_requirements")
    return snap.select("id_offer", "seniority", "offer_languages", "alternative_job_titles", "skills_languages",
                       "skills_frameworks", "skills_aptitudes", "skills_soft", "collected_at")


def build_relevancy(spark: SparkSession, root: str) -> DataFrame:
    out = wh.build_relevancy(_rows(spark, root), read_table(spark, root, "silver_offers"),
                             read_table(spark, root, "silver_relevancy"))
    snap = _snapshot(spark, out, "silver_relevancy")
    return snap.select("id_offer", "id_prompt", "score_relevancy", "score_job", "score_skills", "score_location",
                       "score_language", "score_seniority", "score_work_mode", "score_company", "explanation")


def build_contacts(spark: SparkSession, root: str) -> DataFrame:
    rows = _rows(spark, root)
    comp = _companies(spark, root, rows)
    loc = _locations(spark, root, rows, comp)
    out = wh.build_contacts(rows, comp, loc, read_table(spark, root, "silver_contacts"))
    snap = _snapshot(spark, out, "silver_contacts")
    return snap.select("email", "id_company", "id_location", "confidence", "explanation", "source")


def transfer_staging_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Run the six silver builds in order, write each resulting table as a snapshot, and report row counts."""
    t = silver_tables(spark, root)
    staged = read_table(spark, root, "staged_offers")
    checkpoint_dir(spark)
    rows = wh.staged_fields(staged).checkpoint()  # six builds read it; the documents are parsed once
    comp = _snapshot(spark, wh.build_companies(rows, t["companies"]), "silver_companies")
    loc = _snapshot(spark, wh.build_locations(rows, comp, t["locations"]), "silver_locations")
    new_offers = _snapshot(spark, wh.build_offers(rows, comp, loc, t["offers"]), "silver_offers_inserted")
    offers = _snapshot(spark, t["offers"].select(*wh.SILVER_OFFER_COLUMNS).unionByName(new_offers), "silver_offers")
    req = _snapshot(spark, wh.build_requirements(rows, offers, t["requirements"]), "silver_requirements")
    rel = _snapshot(spark, wh.build_relevancy(rows, offers, t["relevancy"]), "silver_relevancy")
    con = _snapshot(spark, wh.build_contacts(rows, comp, loc, t["contacts"]), "silver_contacts")
    outcomes = _snapshot(spark, wh.transfer_outcomes(staged, t["offers"], new_offers), "transfer_history")
    parts = [("companies", comp), ("locations", loc), ("offers", offers), ("offers_inserted", new_offers),
             ("requirements", req), ("relevancy", rel), ("contacts", con), ("outcomes", outcomes)]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
        out = c if out is None else out.unionByName(c)
    return out


def transfer_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each unsettled staged row, appended to a transfer history table."""
    rows = _rows(spark, root)
    comp = _companies(spark, root, rows)
    loc = _locations(spark, root, rows, comp)
    offers = read_table(spark, root, "silver_offers")
    inserted = wh.build_offers(rows, comp, loc, offers)
    staged = read_table(spark, root, "staged_offers")
    return _snapshot(spark, wh.transfer_outcomes(staged, offers, inserted), "transfer_history")


def pending_enrichment(spark: SparkSession, root: str, cap: int | None = None) -> DataFrame:
    bronze = read_table(spark, root, "bronze_offers")
    pend = wh.pending_rows(bronze, read_table(spark, root, "staged_offers"), "id_job", "id_offer")
    pend = pend.select("id_job", "api_source", "company", "collected_at")
    if cap is not None:
        pend = pend.orderBy("id_job", "collected_at").limit(cap)
    return pend


def pending_transfer(spark: SparkSession, root: str) -> DataFrame:
    return wh.pending_transfer(read_table(spark, root, "staged_offers"), read_table(spark, root, "silver_offers"))


def build_gold_offers(spark: SparkSession, root: str) -> DataFrame:
    """The gold offer table, written as a snapshot."""
    t = silver_tables(spark, root)
    g = gold_join(t["offers"], t["companies"], t["locations"], t["requirements"], t["relevancy"], t["contacts"])
    return _snapshot(spark, g, "gold_offers")


def refresh_gold_if_stale(spark: SparkSession, root: str, as_of=None, force: bool = False,
                          gold_path: str | None = None) -> DataFrame:
    """Rebuild the gold table at `gold_path` when it is empty, older than five hours at as_of, or when forced.

    Readers of the table see the old or the new gold, never a mixture. Staleness is read from gold itself (its newest
    collected_at). Without a path, a new table built from the folder's silver tables stands in for the stored one."""
    t = silver_tables(spark, root)
    rebuilt = gold_join(t["offers"], t["companies"], t["locations"], t["requirements"], t["relevancy"],
                        t["contacts"])
    gold = VersionedTable(spark, gold_path or scratch_dir(spark, "gold_offers"))
    if gold_path is None:
        gold.replace(rebuilt)
    newest, n = gold.read().agg(F.max("collected_at"), F.count("*")).first() if gold.latest() else (None, 0)
    age = F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.lit(newest).cast("timestamp"))
    stale = spark.range(1).select(age > GOLD_STALE_HOURS * 3_600_000_000).first()[0]
    refresh = bool(force or n == 0 or newest is None or stale)
    if refresh:
        gold.replace(rebuilt)
        n = gold.read().count()
    return spark.createDataFrame([(refresh, newest, int(n))],
                                 "refreshed boolean, newest_before timestamp, rows_after bigint")


def attach_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every offer waiting for enrichment with the newest user profile; fails when there is no profile."""
    pending = wh.pending_rows(read_table(spark, root, "bronze_offers"), read_table(spark, root, "staged_offers"),
                              "id_job", "id_offer")
    return stg.attach_profile(pending, read_table(spark, root, "user_profiles")).select("id_job", "id_prompt",
                                                                                          "prompt")


def stream_staging_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows arriving as files move into the silver tables batch by batch; returns the final row counts."""
    from vacantia.streaming.silver import SILVER, current_tables, start_silver_stream
    base = scratch_dir(spark, "silver_stream")
    staged = read_table(spark, root, "staged_offers")
    staged.repartitionByRange(4, "collected_at").write.parquet(f"{base}/staged")
    initial = silver_tables(spark, root)
    q = start_silver_stream(spark, f"{base}/staged", staged.schema, initial, f"{base}/silver", f"{base}/checkpoint")
    q.awaitTermination()
    final = current_tables(spark, f"{base}/silver", initial)
    out = None
    for t in SILVER:
        c = final[t].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table"), "n_rows")
        out = c if out is None else out.unionByName(c)
    return out
