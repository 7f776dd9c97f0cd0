"""Jobs behind the dashboard and the chat answers, all over the serving frame built from the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators import enrichment as en
from vacantia.operators import filters as flt
from vacantia.operators import learning
from vacantia.operators import reports as rep
from vacantia.operators import serving as srv
from vacantia.operators.gold import build_gold_offers, latest_requirement_per_offer as newest_requirements
from vacantia.sources.tables import lookup, read_table, silver_tables


def gold(spark: SparkSession, root: str) -> DataFrame:
    t = silver_tables(spark, root)
    return build_gold_offers(t["offers"], t["companies"], t["locations"], t["requirements"], t["relevancy"],
                             t["contacts"])


def serving(spark: SparkSession, root: str) -> DataFrame:
    return srv.serving_offers(gold(spark, root), lookup(spark, root, "country"), lookup(spark, root, "language"))


def serving_offers(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's offer frame."""
    return serving(spark, root)


def country_names(spark: SparkSession, root: str) -> DataFrame:
    return srv.country_names(read_table(spark, root, "silver_offers"), read_table(spark, root, "silver_locations"),
                             lookup(spark, root, "country"))


def language_names(spark: SparkSession, root: str) -> DataFrame:
    return srv.language_names(read_table(spark, root, "silver_requirements"), lookup(spark, root, "language"))


def all_keywords(spark: SparkSession, root: str) -> DataFrame:
    return srv.all_keywords(read_table(spark, root, "silver_requirements"))


def keyword_index(spark: SparkSession, root: str) -> DataFrame:
    return srv.keyword_index(serving(spark, root))


def city_country(spark: SparkSession, root: str) -> DataFrame:
    return srv.city_country(serving(spark, root))


def top_skills(spark: SparkSession, root: str, limit: int = 15) -> DataFrame:
    return rep.top_skills(serving(spark, root), limit)


def recent_top_skills(spark: SparkSession, root: str, limit: int = 15, as_of=None, min_score: float = 7.0,
                      max_days: int = 30) -> DataFrame:
    """Which skills are most asked for in recent, well-scored offers."""
    s = flt.filter_score(serving(spark, root), min_score, 10.0)
    return rep.top_skills(flt.filter_recent(s, max_days, as_of), limit)


def default_filtered(spark: SparkSession, root: str, spec: flt.FilterSpec | None = None, as_of=None) -> DataFrame:
    sv = serving(spark, root)
    spec = spec or flt.FilterSpec()
    postings = srv.keyword_index(sv) if spec.search else None
    city_map = srv.city_country(sv) if spec.cities else None
    return flt.filter_offers(sv, postings, spec, as_of, city_map)


def filter_offers(spark: SparkSession, root: str, spec: flt.FilterSpec | None = None, as_of=None) -> DataFrame:
    return default_filtered(spark, root, spec, as_of).select("job_id", "score_relevancy", "effective_at")


def filter_cities(spark: SparkSession, root: str, cities: list[str] | None = None,
                  countries: list[str] | None = None) -> DataFrame:
    sv = serving(spark, root)
    cities = ["Santiago"] if cities is None else cities
    out = flt.filter_cities(sv, cities, countries or [], srv.city_country(sv))
    return out.select("job_id", "city", "country")


def filter_contains(spark: SparkSession, root: str, column: str = "company_name",
                    needles: list[str] | None = None) -> DataFrame:
    needles = ["talentia", "S.A."] if needles is None else needles
    return flt.filter_contains(serving(spark, root), column, needles).select("job_id", column)


def filter_recent(spark: SparkSession, root: str, max_days: int | None = 7, as_of=None) -> DataFrame:
    offers = read_table(spark, root, "silver_offers")
    return flt.filter_recent(offers, max_days, as_of).select("id_offer", "effective_at")


def effective_dates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rep.effective_dates(read_table(spark, root, "silver_offers"), as_of)


def restrict_to_selection(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    offers = read_table(spark, root, "silver_offers")
    return flt.restrict_to_selection(offers, ids or [], key="id_offer").select("id_offer", "job_title")


def search_offers(spark: SparkSession, root: str, text: str = "python spark") -> DataFrame:
    return flt.search_offers(srv.keyword_index(serving(spark, root)), text)


def rank_search_results(spark: SparkSession, root: str, spec: flt.FilterSpec | None = None, as_of=None) -> DataFrame:
    """Answer a search with all filters applied; offers that match the most search words come first."""
    sv = serving(spark, root)
    spec = spec or flt.FilterSpec(search="python spark")
    city_map = srv.city_country(sv) if spec.cities else None
    return flt.rank_search_results(sv, srv.keyword_index(sv), spec, as_of, city_map).select(
        "rank", "job_id", "job_title", "company_name", "hits", "score_relevancy")


def facet_options(spark: SparkSession, root: str) -> DataFrame:
    return rep.facet_options(serving(spark, root))


def headline_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rep.headline_counts(default_filtered(spark, root, as_of=as_of), serving(spark, root))


def map_groups(spark: SparkSession, root: str) -> DataFrame:
    return rep.map_groups(serving(spark, root))


def selection_extent(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    sv = serving(spark, root)
    if ids:
        selected = spark.createDataFrame([(i,) for i in ids], "job_id string")
    else:
        selected = rep.largest_map_group_ids(sv)
    return rep.selection_extent(sv, selected)


def country_share(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    return rep.country_share(serving(spark, root), threshold)


def language_share(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    return rep.language_share(serving(spark, root), threshold)


def seniority_counts(spark: SparkSession, root: str) -> DataFrame:
    return rep.seniority_counts(serving(spark, root))


def company_directory(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rep.company_directory(default_filtered(spark, root, as_of=as_of))


def pool_summary(spark: SparkSession, root: str) -> DataFrame:
    return rep.pool_summary(serving(spark, root))


def top_offers(spark: SparkSession, root: str, by: str = "score", ascending: bool = False, limit: int = 5,
               company: str | None = None, as_of=None) -> DataFrame:
    return rep.top_offers(default_filtered(spark, root, as_of=as_of), by, ascending, limit, company)


def top_companies(spark: SparkSession, root: str, by: str = "count", ascending: bool = False, limit: int = 5,
                  as_of=None) -> DataFrame:
    return rep.top_companies(default_filtered(spark, root, as_of=as_of), by, ascending, limit)


def offer_detail(spark: SparkSession, root: str, title: str = "data engineer", company: str = "talentia") -> DataFrame:
    return rep.offer_detail(serving(spark, root), title, company)


def offer_listing(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rep.offer_listing(serving(spark, root), as_of)


def sort_offers(spark: SparkSession, root: str, mode: str = "score_desc",
                selected: list[str] | None = None) -> DataFrame:
    return rep.sort_offers(serving(spark, root), mode, selected)


def table_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return rep.table_fingerprint(read_table(spark, root, "silver_offers"))


def company_contacts(spark: SparkSession, root: str) -> DataFrame:
    from vacantia.operators.gold import company_contacts as cc
    return cc(read_table(spark, root, "silver_contacts"))


def latest_requirement_per_offer(spark: SparkSession, root: str) -> DataFrame:
    from vacantia.operators.gold import latest_requirement_per_offer as lr
    return lr(read_table(spark, root, "silver_requirements")).select(
        "id_offer", "collected_at", "seniority", "skills_languages", F.col("n_versions").cast("bigint"))


def salary_estimates(spark: SparkSession, root: str) -> DataFrame:
    """What a job title pays in each country and city."""
    return rep.salary_estimates(read_table(spark, root, "bronze_offers"))


def application_targets(spark: SparkSession, root: str, min_score: float = 7.0) -> DataFrame:
    """Companies worth an application, with their best offer and the address to write to."""
    t = silver_tables(spark, root)
    return rep.application_targets(t["offers"], t["relevancy"], t["companies"], t["contacts"], min_score)


def chat_filter_summary(spark: SparkSession, root: str, spec: flt.FilterSpec | None = None, as_of=None) -> DataFrame:
    """Summary of the offers that pass a chat request, whose cities are first settled against its countries."""
    spec = spec or flt.FilterSpec(cities=["Buenos Aires"], countries=["Chile"], max_days=None)
    offers = serving(spark, root)
    places = srv.city_country(offers)
    spec = flt.settle_cities(spec, places)
    passing = flt.filter_offers(offers, srv.keyword_index(offers) if spec.search else None, spec, as_of, places)
    if passing.isEmpty():
        return spark.createDataFrame([("offers", "", 0.0)], "metric string, item string, value double")
    return rep.pool_summary(passing)


def learning_plan(spark: SparkSession, root: str) -> DataFrame:
    """The order in which the newest profile's owner should learn the skills that offers ask for."""
    skills = lookup(spark, root, "skill")
    newest = read_table(spark, root, "profile_versions").agg(
        F.max_by("prompt", F.struct("created_at", "id_profile")).alias("prompt"))
    found = newest.withColumn("index", en.skill_index(skills)).select(
        F.transform(en.found_skills(F.col("prompt"), F.col("index")), lambda skill: skill["name"]).alias("names"))
    requirements = newest_requirements(read_table(spark, root, "silver_requirements"), with_versions=False)
    return learning.learning_plan(learning.skill_gaps(requirements, skills, found.scalar()))
