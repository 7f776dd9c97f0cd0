"""The dashboard's offer frame and the per-offer columns it adds: country and language names, keyword lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.text import strip_ws
from vacantia.operators.lookups import lookup_map

# The five keyword sources, concatenated in this order.
KEYWORD_COLUMNS = ["skills_languages", "skills_frameworks", "skills_aptitudes", "skills_soft", "alternative_job_titles"]

SERVING_COLUMNS = [
    "job_id", "api_source", "job_title", "contract_type", "is_remote", "offer_languages", "seniority",
    "skills_languages", "skills_frameworks", "skills_aptitudes", "skills_soft", "alternative_job_titles",
    "score_relevancy", "explanation", "company_name", "website", "primary_type", "city", "country", "latitude",
    "longitude", "offer_url", "published_at", "collected_at", "country_full", "offer_languages_full", "all_keywords",
]


def keywords_expr():
    """Live form: the five arrays concatenated, NULL arrays as empty, NULL elements dropped, repeats kept."""
    return F.array_compact(F.concat(*[F.coalesce(F.col(c), F.array().cast("array<string>"))
                                      for c in KEYWORD_COLUMNS]))


def distinct_keywords_expr():
    """SQL form: the same elements deduplicated case-sensitively (first occurrence kept), NULL when empty."""
    d = F.array_distinct(keywords_expr())
    return F.when(F.size(d) > 0, d)


def all_keywords(requirements: DataFrame) -> DataFrame:
    return requirements.select("id_offer", "collected_at", keywords_expr().alias("all_keywords"),
                               distinct_keywords_expr().alias("distinct_keywords"))


def language_names_expr(languages_col, lang_map, lang3_map):
    """Trim and lower each code, skip NULL and blank; two-letter code, then three-letter code, else the code."""
    cleaned = F.filter(F.transform(languages_col, lambda x: F.lower(strip_ws(x))),
                       lambda x: x.isNotNull() & (x != ""))
    return F.transform(cleaned, lambda x: F.coalesce(F.try_element_at(lang_map, x), F.try_element_at(lang3_map, x), x))


def with_language_names(df: DataFrame, languages: DataFrame, source: str = "offer_languages",
                        target: str = "offer_languages_full") -> DataFrame:
    """Add language names for an array of language codes, from the `language` lookup rows."""
    df = (df.withColumn("_lang2", lookup_map(languages, "code", "name"))
          .withColumn("_lang3", lookup_map(languages, "code3", "name")))
    return df.withColumn(target, language_names_expr(F.col(source), F.col("_lang2"), F.col("_lang3"))) \
        .drop("_lang2", "_lang3")


def with_country_names(df: DataFrame, countries: DataFrame, source: str = "country",
                       target: str = "country_full") -> DataFrame:
    """Add the short country name of a country code or alias (exact match); unknown gives NULL."""
    df = df.withColumn("_cmap", lookup_map(countries, "alias", "name"))
    return df.withColumn(target, F.try_element_at(F.col("_cmap"), F.col(source))).drop("_cmap")


def language_names(requirements: DataFrame, languages: DataFrame) -> DataFrame:
    return with_language_names(requirements, languages).select("id_offer", "collected_at", "offer_languages_full")


def country_names(offers: DataFrame, locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Each silver offer row with its location's country code and short name."""
    loc = locations.select("id_location", "country")
    df = offers.select("id_offer", "id_location").join(loc, "id_location", "left")
    return with_country_names(df, countries).select("id_offer", "country", "country_full")


def serving_offers(gold: DataFrame, countries: DataFrame, languages: DataFrame) -> DataFrame:
    """24 gold columns with defaults filled, plus country_full, offer_languages_full and all_keywords."""
    df = gold.select(
        F.col("id_offer").alias("job_id"), "api_source", "job_title", "contract_type",
        F.coalesce(F.col("is_remote"), F.lit(False)).alias("is_remote"),
        "offer_languages", "seniority", "skills_languages", "skills_frameworks", "skills_aptitudes", "skills_soft",
        "alternative_job_titles", "score_relevancy", "explanation",
        F.coalesce(F.col("company_name"), F.lit("unknown")).alias("company_name"),
        "website", "primary_type", "city",
        F.coalesce(F.col("country"), F.lit("Not specified")).alias("country"),
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        "offer_url", "published_at", "collected_at",
    )
    df = with_country_names(df, countries)
    df = with_language_names(df, languages)
    df = df.withColumn("all_keywords", keywords_expr())
    return df.select(*SERVING_COLUMNS)


def keyword_index(serving: DataFrame) -> DataFrame:
    """Postings (keyword, job_id): each keyword stripped and lower-cased, empties dropped, one posting per pair.

    The frame has one row per job_id, so deduplicating within each offer's list is enough; no shuffle is needed."""
    kw = F.explode(F.array_distinct(F.filter(F.transform("all_keywords", lambda x: F.lower(strip_ws(x))),
                                             lambda x: x != "")))
    return serving.select(kw.alias("keyword"), "job_id")


def city_country(serving: DataFrame) -> DataFrame:
    """One country name per non-NULL city: that of its offer with the newest collected_at, then greatest job_id."""
    return (serving.where(F.col("city").isNotNull())
            .groupBy("city")
            .agg(F.max_by("country_full", F.struct("collected_at", "job_id")).alias("country_full")))
