"""Staging -> silver transfer: the six silver builds, in order, and the bookkeeping around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions import documents as D
from vacantia.functions.text import is_valid_company
from vacantia.operators.ranking import latest_per_key
from vacantia.operators.staging import (LIST_FIELDS, SCORE_FIELDS, clamp_score, remote_flag, with_doc)
from vacantia.operators.writes import insert_missing, replace_keys, upsert

# Column widths of the silver offer table.
OFFER_WIDTHS = {"api_source": 15, "job_title": 150, "contract_type": 20, "offer_url": 500, "job_publisher": 100,
                "location_raw": 100, "source_platform": 100}
SENIORITY_WIDTH = 20


def staged_fields(staged: DataFrame) -> DataFrame:
    """The staged columns the silver builds read, typed from raw_result."""
    d = F.col("doc")
    return with_doc(staged).select(
        "id_offer", "llm_model", F.col("collected_at").alias("staged_at"),
        D.get_string(d, "$.company_name").alias("company_name"),
        D.get_string(d, "$.company_website").alias("company_website"),
        D.get_string(d, "$.company_primary_type").alias("company_primary_type"),
        D.get_string(d, "$.city").alias("city"), D.get_string(d, "$.country").alias("country"),
        D.get_string(d, "$.address").alias("address"),
        D.get_double(d, "$.lat").alias("lat"), D.get_double(d, "$.lon").alias("lon"),
        D.get_string(d, "$.phone").alias("phone"), D.get_string(d, "$.business_status").alias("business_status"),
        D.get_string(d, "$.api_source").alias("api_source"), D.get_string(d, "$.job_title").alias("job_title"),
        D.get_string(d, "$.offer_description").alias("offer_description"),
        D.get_string(d, "$.contract_type").alias("contract_type"), remote_flag(d).alias("is_remote"),
        D.get_string(d, "$.job_publisher").alias("job_publisher"),
        D.get_string(d, "$.location_raw").alias("location_raw"), D.get_string(d, "$.offer_url").alias("offer_url"),
        D.get_string(d, "$.source_platform").alias("source_platform"),
        D.get_timestamp(d, "$.published_at").alias("published_at"),
        D.get_timestamp(d, "$.collected_at").alias("collected_at"),
        D.get_string(d, "$.seniority").alias("seniority"),
        *[D.text_array(d, f"$.{src}").alias(dst) for src, dst in LIST_FIELDS],
        *[clamp_score(D.get_double(d, f"$.score_details.{s}")).alias(s) for s in SCORE_FIELDS],
        clamp_score(D.get_double(d, "$.score_relevancy")).alias("score_relevancy"),
        D.get_string(d, "$.explanation").alias("explanation"),
        F.coalesce(D.get_bigint(d, "$.id_prompt_user_profile"), D.get_bigint(d, "$.id_prompt")).alias("id_prompt"),
        F.try_variant_get(d, "$.contacts", "array<variant>").alias("contacts"),
    )


def newest_staged():
    """Order that puts the newest staged row first (then the greatest id_offer)."""
    return [F.col("staged_at").desc_nulls_last(), F.col("id_offer").desc_nulls_last()]


def location_id(id_company, city, country):
    """MD5 of id_company|city|country with NULL parts as ''."""
    return F.md5(F.concat_ws("|", F.coalesce(id_company, F.lit("")), F.coalesce(city, F.lit("")),
                             F.coalesce(country, F.lit(""))))


def build_companies(staged_rows: DataFrame, current: DataFrame) -> DataFrame:
    """One company per valid staged name (newest staged row wins); upsert website and primary_type."""
    cand = staged_rows.where(is_valid_company("company_name"))
    win = latest_per_key(cand, ["company_name"], newest_staged())
    batch = win.select(F.md5("company_name").alias("id_company"), "company_name",
                       F.col("company_website").alias("website"), F.col("company_primary_type").alias("primary_type"),
                       "collected_at")
    return upsert(current.select("id_company", "company_name", "website", "primary_type", "collected_at"),
                  batch, ["id_company"], ["website", "primary_type"])


def with_company_ids(staged_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Staged rows with a valid company that the company table holds, with its id (exact name match)."""
    comp = companies.select("company_name", "id_company")
    return staged_rows.where(is_valid_company("company_name")).join(comp, "company_name", "inner")


def build_locations(staged_rows: DataFrame, companies: DataFrame, current: DataFrame) -> DataFrame:
    """One location per (company, city, country), NULL country matching NULL; upsert place details."""
    cand = with_company_ids(staged_rows, companies).where(F.col("city").isNotNull())
    keyed = cand.withColumn("id_location", location_id(F.col("id_company"), F.col("city"), F.col("country")))
    win = latest_per_key(keyed, ["id_location"], newest_staged())
    batch = win.select("id_location", "id_company", "address", "city", "country", "lat", "lon", "phone",
                       "business_status", "collected_at")
    cols = ["id_location", "id_company", "address", "city", "country", "lat", "lon", "phone", "business_status",
            "source", "collected_at"]
    return upsert(current.select(*cols), batch, ["id_location"],
                  ["address", "lat", "lon", "phone", "business_status"], insert_only={"source": F.lit("places")})


def resolved_rows(staged_rows: DataFrame, companies: DataFrame, locations: DataFrame) -> DataFrame:
    """Staged rows with their company id, and location id when the location table holds the key."""
    rows = with_company_ids(staged_rows, companies)
    loc = locations.select("id_location", F.col("id_company").alias("_lc"), F.col("city").alias("_lcity"),
                           F.col("country").alias("_lcountry"))
    cond = (F.col("id_company") == F.col("_lc")) & F.col("city").eqNullSafe(F.col("_lcity")) \
        & F.col("country").eqNullSafe(F.col("_lcountry"))
    return rows.join(loc, cond, "left").drop("_lc", "_lcity", "_lcountry")


SILVER_OFFER_COLUMNS = ["id_offer", "id_company", "id_location", "api_source", "job_title", "offer_description",
                        "contract_type", "is_remote", "job_publisher", "location_raw", "offer_url", "source_platform",
                        "published_at", "collected_at"]


def build_offers(staged_rows: DataFrame, companies: DataFrame, locations: DataFrame,
                 current: DataFrame) -> DataFrame:
    """New silver offers: truncated fields, unseen ids and URLs only, one row per URL (newest staged row wins) and one
    per id. Returns only the rows to insert."""
    rows = resolved_rows(staged_rows, companies, locations)
    for c, width in OFFER_WIDTHS.items():
        rows = rows.withColumn(c, F.substring(F.col(c), 1, width))
    rows = rows.join(current.select("id_offer"), "id_offer", "left_anti")
    stored_urls = current.select(F.substring("offer_url", 1, OFFER_WIDTHS["offer_url"]).alias("offer_url")) \
        .where(F.col("offer_url").isNotNull())
    rows = rows.join(stored_urls, "offer_url", "left_anti")
    # One row per URL; rows without a URL are grouped by their id instead.
    rows = rows.withColumn("_dedupe", F.coalesce(F.concat(F.lit("u:"), F.col("offer_url")),
                                                 F.concat(F.lit("i:"), F.col("id_offer"))))
    rows = latest_per_key(rows, ["_dedupe"], newest_staged())
    rows = latest_per_key(rows, ["id_offer"], newest_staged())
    return rows.select(*SILVER_OFFER_COLUMNS)


REQUIREMENT_COLUMNS = ["id_offer", "alternative_job_titles", "offer_languages", "seniority", "skills_languages",
                       "skills_frameworks", "skills_aptitudes", "skills_soft", "collected_at"]


def build_requirements(staged_rows: DataFrame, offers: DataFrame, current: DataFrame) -> DataFrame:
    """For stored offers, the newest staged seniority and six arrays replace that offer's requirement rows."""
    rows = staged_rows.join(offers.select("id_offer").distinct(), "id_offer", "left_semi")
    win = latest_per_key(rows, ["id_offer"], [F.col("staged_at").desc_nulls_last()])
    batch = win.select(
        "id_offer", "alternative_job_titles", "offer_languages",
        F.substring("seniority", 1, SENIORITY_WIDTH).alias("seniority"), "skills_languages", "skills_frameworks",
        "skills_aptitudes", "skills_soft", F.col("staged_at").alias("collected_at"))
    return replace_keys(current.select(*REQUIREMENT_COLUMNS), batch, ["id_offer"])


RELEVANCY_COLUMNS = ["id_offer", "id_prompt", "score_relevancy", *[
    "score_job", "score_skills", "score_location", "score_language", "score_seniority", "score_work_mode",
    "score_company"], "explanation", "collected_at"]


def build_relevancy(staged_rows: DataFrame, offers: DataFrame, current: DataFrame) -> DataFrame:
    """For stored offers, the newest staged scores, explanation and profile id replace that offer's rows."""
    rows = staged_rows.join(offers.select("id_offer").distinct(), "id_offer", "left_semi")
    win = latest_per_key(rows, ["id_offer"], [F.col("staged_at").desc_nulls_last()])
    batch = win.withColumn("collected_at", F.col("staged_at")).select(*RELEVANCY_COLUMNS)
    return replace_keys(current.select(*RELEVANCY_COLUMNS), batch, ["id_offer"])


CONTACT_COLUMNS = ["email", "id_company", "id_location", "confidence", "explanation", "source", "collected_at"]


def build_contacts(staged_rows: DataFrame, companies: DataFrame, locations: DataFrame,
                   current: DataFrame) -> DataFrame:
    """One contact per e-mail found during enrichment; a stored e-mail gets only confidence and explanation."""
    rows = resolved_rows(staged_rows, companies, locations)
    found = rows.select("id_offer", "staged_at", "id_company", "id_location",
                        F.posexplode("contacts").alias("_pos", "c"))
    found = found.select("id_offer", "staged_at", "_pos", "id_company", "id_location",
                         D.get_string(F.col("c"), "$.email").alias("email"),
                         D.get_double(F.col("c"), "$.score").alias("confidence"),
                         D.get_string(F.col("c"), "$.reason").alias("explanation")).where(F.col("email").isNotNull())
    win = latest_per_key(found, ["email"], [*newest_staged(), F.col("_pos").desc()])
    batch = win.select("email", "id_company", "id_location", "confidence", "explanation",
                       F.col("staged_at").alias("collected_at"))
    return upsert(current.select(*CONTACT_COLUMNS), batch, ["email"], ["confidence", "explanation"],
                  insert_only={"source": F.lit("enrichment")})


def pending_rows(upstream: DataFrame, downstream: DataFrame, up_key: str, down_key: str) -> DataFrame:
    """Rows of the upstream layer whose key the downstream layer does not hold yet."""
    return upstream.join(downstream.select(F.col(down_key).alias(up_key)).distinct(), up_key, "left_anti")


def pending_transfer(staged: DataFrame, offers: DataFrame) -> DataFrame:
    rows = pending_rows(staged, offers, "id_offer", "id_offer")
    out = with_doc(rows).select("id_offer", "collected_at", D.get_string(F.col("doc"), "$.company_name")
                                .alias("company_name"))
    return out.withColumn("valid_company", is_valid_company("company_name"))


def transfer_outcomes(staged: DataFrame, offers: DataFrame, inserted: DataFrame) -> DataFrame:
    """Status of each unsettled staged row: skipped (invalid company), success (inserted) or failed (retried)."""
    pend = pending_transfer(staged, offers)
    ins = inserted.select("id_offer").distinct().withColumn("_ins", F.lit(True))
    j = pend.join(ins, "id_offer", "left")
    status = (F.when(~F.col("valid_company"), F.lit("skipped"))
              .when(F.col("_ins"), F.lit("success")).otherwise(F.lit("failed")))
    return j.select("id_offer", status.alias("status"))


def transfer(staged: DataFrame, companies: DataFrame, locations: DataFrame, offers: DataFrame,
             requirements: DataFrame, relevancy: DataFrame, contacts: DataFrame) -> dict[str, DataFrame]:
    """All six silver builds in order; each later build reads the tables the earlier ones produced."""
    rows = staged_fields(staged)
    comp = build_companies(rows, companies)
    loc = build_locations(rows, comp, locations)
    new_offers = build_offers(rows, comp, loc, offers)
    all_offers = offers.select(*SILVER_OFFER_COLUMNS).unionByName(new_offers)
    return {
        "companies": comp,
        "locations": loc,
        "new_offers": new_offers,
        "offers": all_offers,
        "requirements": build_requirements(rows, all_offers, requirements),
        "relevancy": build_relevancy(rows, all_offers, relevancy),
        "contacts": build_contacts(rows, comp, loc, contacts),
        "outcomes": transfer_outcomes(staged, offers, new_offers),
    }


__all__ = ["build_companies", "build_locations", "build_offers", "build_requirements", "build_relevancy",
           "build_contacts", "transfer", "transfer_outcomes", "pending_transfer", "pending_rows", "staged_fields",
           "insert_missing"]
