"""The enrichment of pending bronze offers into staged states, as one chain of table operations.

Per offer (the newest bronze row of each id): the newest profile is attached; an invalid company is recovered from
the offer's text (only if grounded in it), and a still-invalid one is staged without further enrichment. The rest
get a place (with one retry and a city-centre fallback), region and country from the nearest locality when the
place gave coordinates, seniority, contract and remote mode, the description's language merged into the languages
that the offer asks for, contacts, skills, and relevancy scores. The state is written as JSON with the model
name, ready for staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import ts_lit
from vacantia.functions.text import is_valid_company
from vacantia.operators import enrichment as en
from vacantia.operators import geo, languages, recovery, scoring
from vacantia.operators.ranking import latest_per_key
from vacantia.operators.staging import attach_profile, clamp_score
from vacantia.session import checkpoint_dir

RULES_MODEL = "rules"
EMPTY = "array<string>"


def enrich_offers(pending: DataFrame, profiles: DataFrame, places: DataFrame, localities: DataFrame,
                  skills: DataFrame, countries: DataFrame, as_of=None) -> DataFrame:
    """(id_offer, llm_model, collected_at, raw_result) for every pending offer."""
    offers = latest_per_key(pending, ["id_job"], [F.col("collected_at").desc(), F.col("offer_url").asc_nulls_last(),
                                                  F.col("job_title").asc_nulls_last()])
    # Stored once, in even parts by id: the steps below read the offers many times and join what they find by id.
    checkpoint_dir(pending.sparkSession)
    parts = int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offers = attach_profile(offers, profiles).drop("prompt").repartition(parts, "id_job").checkpoint()

    # Company: keep a valid one; otherwise recover it from the text when grounded there.
    rec = recovery.recover_company(offers, places)
    text_src = [F.col("job_title"), F.col("offer_description")]
    ok = en.grounded(F.col("recovered_company"), text_src)
    rec = rec.select("id_job", F.when(ok, F.col("recovered_company")).alias("_company"), F.col("agency").alias("_agency")) \
        .checkpoint()
    base = offers.join(rec, "id_job", "left")
    invalid = ~is_valid_company("company")
    base = base.withColumn("source_platform", F.when(invalid, F.col("_agency")).otherwise(F.col("source_platform"))) \
        .withColumn("company", F.when(invalid, F.col("_company")).otherwise(F.col("company"))).drop("_company", "_agency")
    enrichable = base.where(is_valid_company("company"))
    skipped = base.where(~is_valid_company("company"))

    # Place with retry and fallback, then region and country from the nearest locality for located hits.
    placed = recovery.resolve_places_fallback(
        enrichable.select("id_job", "company", "job_title", "offer_description", "location_raw", "city", "country",
                          "latitude", "longitude"), places, localities)
    placed = placed.select("id_job", "hit", F.col("company_name").alias("p_company"), F.col("website").alias("p_web"),
                           F.col("primary_type").alias("p_type"), F.col("address").alias("p_address"),
                           F.col("phone").alias("p_phone"), F.col("business_status").alias("p_status"),
                           F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")).checkpoint()
    geo_in = placed.where(F.col("hit") & F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull()) \
        .select("id_job", F.col("p_lat").alias("latitude"), F.col("p_lon").alias("longitude"))
    near = geo.reverse_geocode(geo_in, localities).select("id_job", F.col("city").alias("g_city"),
                                                          F.col("country").alias("g_country"))
    df = enrichable.join(placed, "id_job", "left").join(near, "id_job", "left")

    # Attributes, languages, skills.
    t, d = F.col("job_title"), F.col("offer_description")
    index = en.skill_index(skills)
    df = df.withColumn("_index", index).withColumn(
        "_found", en.found_skills(F.concat_ws("\n", t, d), F.col("_index")))
    country_map = countries.groupBy("alias").agg(F.min("name").alias("name"))
    cmap = country_map.agg(F.map_from_entries(F.collect_list(F.struct("alias", "name")))).scalar()
    df = df.withColumn("_cmap", cmap)
    df = df.select(
        "*",
        en.seniority_from_title(t).alias("seniority"),
        en.contract_from_text(t, d, F.col("contract_type")).alias("contract"),
        en.remote_from_text(t, d, F.col("is_remote")).alias("remote"),
        languages.merge_language(en.asked_languages(d), languages.word_vote(d)).alias("spoken_languages_required"),
        en.skills_in(F.col("_found"), "language").alias("skills_languages"),
        en.skills_in(F.col("_found"), "framework").alias("skills_framework"),
        en.skills_in(F.col("_found"), "aptitude").alias("skills_aptitudes"),
        en.skills_in(F.col("_found"), "soft").alias("skills_soft"),
        F.when(t.isNotNull(), F.array(t)).otherwise(F.array().cast(EMPTY)).alias("related_job_titles"),
        F.coalesce(F.col("g_city"), F.col("city")).alias("state_city"),
        F.coalesce(F.col("g_country"), F.col("country")).alias("state_country"),
    )
    df = df.withColumn("skills", F.transform(F.col("_found"), lambda a: a["name"])) \
        .withColumn("country_name", F.try_element_at(F.col("_cmap"), F.col("state_country"))) \
        .withColumn("city_for_score", F.col("state_city"))
    df = df.withColumnRenamed("city", "_bronze_city").withColumnRenamed("city_for_score", "city")
    scored = scoring.score_by_facts(df, scoring.newest_profile_facts(profiles))
    scored = scored.withColumnRenamed("city", "city_for_score").withColumnRenamed("_bronze_city", "city")

    details = F.struct(*[clamp_score(F.col(c)).alias(c) for c in scoring_fields()])
    full_state = F.struct(
        F.col("api_source"), F.col("job_title"), F.col("offer_description"), F.col("contract").alias("contract_type"),
        F.col("remote").alias("is_remote"), F.col("job_publisher"), F.col("location_raw"), F.col("offer_url"),
        F.col("source_platform"), F.col("published_at"), F.col("collected_at"), F.col("seniority"),
        F.col("spoken_languages_required"), F.col("related_job_titles"), F.col("skills_languages"),
        F.col("skills_framework"), F.col("skills_aptitudes"), F.col("skills_soft"),
        clamp_score(F.col("score_relevancy")).alias("score_relevancy"), F.col("explanation"),
        details.alias("score_details"), F.col("id_prompt").alias("id_prompt_user_profile"),
        F.col("company").alias("company_name"), F.col("p_web").alias("company_website"),
        F.col("p_type").alias("company_primary_type"), F.col("state_city").alias("city"),
        F.col("state_country").alias("country"), F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon"),
        F.col("p_address").alias("address"), F.col("p_phone").alias("phone"),
        F.col("p_status").alias("business_status"), en.contacts_in(d).alias("contacts"))
    short_state = F.struct(
        F.col("api_source"), F.col("job_title"), F.col("offer_description"), F.col("job_publisher"),
        F.col("location_raw"), F.col("offer_url"), F.col("source_platform"), F.col("published_at"),
        F.col("collected_at"), F.col("company").alias("company_name"), F.col("city"), F.col("country"),
        F.col("id_prompt").alias("id_prompt_user_profile"))
    done = scored.select(F.col("id_job").alias("id_offer"), F.to_json(full_state).alias("raw_result"))
    skip = skipped.select(F.col("id_job").alias("id_offer"), F.to_json(short_state).alias("raw_result"))
    return done.unionByName(skip).select("id_offer", F.lit(RULES_MODEL).alias("llm_model"),
                                         ts_lit(as_of).alias("collected_at"), "raw_result")


def scoring_fields() -> list[str]:
    return ["score_job", "score_skills", "score_language", "score_seniority", "score_work_mode", "score_company",
            "score_location"]


__all__ = ["enrich_offers", "scoring"]
