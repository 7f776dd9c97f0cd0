"""The gold offer table: each silver offer joined to its company, location, newest requirement, newest relevancy and
the company's contact list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.ranking import latest_per_key

REQUIREMENT_ARRAYS = ["alternative_job_titles", "offer_languages", "skills_languages", "skills_frameworks",
                      "skills_aptitudes", "skills_soft"]
SCORE_COLUMNS = ["score_job", "score_skills", "score_language", "score_seniority", "score_work_mode", "score_company",
                 "score_location", "score_relevancy"]

GOLD_COLUMNS = [
    "id_offer", "api_source", "job_title", "offer_description", "contract_type", "is_remote",
    "alternative_job_titles", "offer_languages", "seniority", "skills_languages", "skills_frameworks",
    "skills_aptitudes", "skills_soft", *SCORE_COLUMNS, "explanation", "company_name", "website", "primary_type",
    "address", "city", "country", "lat", "lon", "phone", "business_status", "company_mails", "job_publisher",
    "offer_url", "source_platform", "published_at", "collected_at",
]


def company_contacts(contacts: DataFrame) -> DataFrame:
    """Per company, its contacts as an ordered list: confidence descending with NULL first, then e-mail."""
    key = F.struct(
        F.when(F.col("confidence").isNull(), 0).otherwise(1).alias("k0"),
        (-F.col("confidence")).alias("k1"),
        F.col("email").alias("k2"),
        F.struct("email", "confidence", "explanation").alias("mail"),
    )
    return (contacts.groupBy("id_company")
            .agg(F.sort_array(F.collect_list(key)).alias("_m"), F.count(F.lit(1)).alias("n_mails"))
            .select("id_company", F.col("_m.mail").alias("company_mails"), "n_mails"))


def latest_requirement_per_offer(requirements: DataFrame, with_versions: bool = True) -> DataFrame:
    """Newest requirement row per offer; ties: smallest seniority (NULL last), then the arrays' text in order."""
    order = [F.col("collected_at").desc_nulls_last(), F.col("seniority").asc_nulls_last(),
             *[F.col(c).cast("string").asc_nulls_last() for c in REQUIREMENT_ARRAYS]]
    df = requirements
    if with_versions:
        from pyspark.sql import Window
        df = df.withColumn("n_versions", F.count(F.lit(1)).over(Window.partitionBy("id_offer")))
    return latest_per_key(df, ["id_offer"], order)


def latest_relevancy_per_offer(relevancy: DataFrame) -> DataFrame:
    """Newest relevancy row per offer; ties: greatest total score (NULL last)."""
    return latest_per_key(relevancy, ["id_offer"],
                          [F.col("collected_at").desc_nulls_last(), F.col("score_relevancy").desc_nulls_last()])


def latest_offer_rows(offers: DataFrame) -> DataFrame:
    """One silver offer row per id: newest collected_at, then smallest URL, then smallest title."""
    return latest_per_key(offers, ["id_offer"], [F.col("collected_at").desc_nulls_last(),
                                                 F.col("offer_url").asc_nulls_last(),
                                                 F.col("job_title").asc_nulls_last()])


def build_gold_offers(offers: DataFrame, companies: DataFrame, locations: DataFrame, requirements: DataFrame,
                      relevancy: DataFrame, contacts: DataFrame) -> DataFrame:
    """Exactly one gold row per silver offer id; unmatched parts are NULL."""
    o = latest_offer_rows(offers).select(
        "id_offer", "id_company", "id_location", "api_source", "job_title", "offer_description", "contract_type",
        "is_remote", "job_publisher", "offer_url", "source_platform", "published_at", "collected_at")
    req = latest_requirement_per_offer(requirements, with_versions=False).select(
        "id_offer", "seniority", *REQUIREMENT_ARRAYS)
    rel = latest_relevancy_per_offer(relevancy).select("id_offer", *SCORE_COLUMNS, "explanation")
    comp = companies.select("id_company", "company_name", "website", "primary_type")
    loc = locations.select("id_location", "address", "city", "country", "lat", "lon", "phone", "business_status")
    mails = company_contacts(contacts).select("id_company", "company_mails")
    gold = (o.join(req, "id_offer", "left")
            .join(rel, "id_offer", "left")
            .join(comp, "id_company", "left")
            .join(loc, "id_location", "left")
            .join(mails, "id_company", "left"))
    return gold.select(*GOLD_COLUMNS)
