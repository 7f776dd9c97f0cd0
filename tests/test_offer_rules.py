"""Descriptions, whole feed records, place retries and profile scores on made-up rows with the expected values."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from vacantia.operators import filters, ingest, recovery, scoring
from vacantia.plans import dashboard

BLOCKS = [{"content": [{"type": "text", "text": "Data"}, {"type": "link", "text": "no"}, {"type": "text", "text": 7}]},
          {"text": "Engineer"}, {"text": ["no"]}, {"content": []}, "no", None]


def test_a_whole_jsearch_record(spark):
    record = {
        "job_id": "j1", "job_title": "Engineer", "job_employment_types": ["FULLTIME", "INTERN"], "job_publisher": "Board",
        "employer_name": "Acme", "employer_website": "", "job_location": "Lima, PE", "job_city": "Lima",
        "job_country": "PE", "job_latitude": 0.0, "job_longitude": -77.5, "job_is_remote": False,
        "job_apply_link": "https://jobs.example/1", "job_apply_is_direct": True, "job_description": json.dumps(BLOCKS),
        "job_highlights": {"Skills": ["SQL"]}, "job_salary_string": "100", "job_min_salary": 0, "job_max_salary": 100,
        "job_salary_period": "MONTH", "job_posted_at": "5 days ago", "job_posted_at_datetime_utc": None}
    when = datetime(2026, 1, 5)
    blocks = spark.createDataFrame(
        [(1, "f", when, "jsearch", "job_offer", when, 0, {"q": "x"}, json.dumps([record]))],
        "block_id long, file_key string, file_mtime timestamp, source string, data_type string, run_ts timestamp, "
        "block_no int, params map<string,string>, data string")
    row = ingest.normalized_records(blocks, as_of="2026-01-10 00:00:00").select(*ingest.BRONZE_COLUMNS).first()
    assert row.asDict() == {
        "id_job": "j1", "api_source": "jsearch", "job_title": "Engineer", "contract_type": "FULLTIME",
        "job_publisher": "Board", "company": "Acme", "company_website": None, "location_raw": "Lima, PE", "city": "Lima",
        "country": "PE", "latitude": 0.0, "longitude": -77.5, "is_remote": None, "offer_url": "https://jobs.example/1",
        "is_direct": True, "source_platform": "Board", "offer_description": "Data Engineer",
        "job_highlights": '{"Skills": ["SQL"]}', "salary_raw": "100", "salary_min": None, "salary_max": 100.0,
        "salary_period": "MONTH", "published_at": when, "collected_at": datetime(2026, 1, 10), "query_parameters": {"q": "x"}}


def test_place_retry_looks_where_the_text_points(spark):
    offer = ("o", "Acme", "Engineer", "Our office is in Lima.", "Somewhere", "Nowhere", "PE", None, None)
    lost = ("p", "Zzz", "Engineer", "No place named.", None, "Lima", "PE", None, None)
    offers = spark.createDataFrame([offer, lost], "id_job string, company string, job_title string, offer_description string, "
                                                  "location_raw string, city string, country string, latitude double, longitude double")
    places = spark.createDataFrame(
        [(1, "Acme", "office", "Lima", -12.0, -77.0, None, None, None, None)],
        "entry_id long, name string, category string, region string, lat double, lon double, website string, "
        "address string, phone string, business_status string")
    localities = spark.createDataFrame([(2, "Lima", "Lima Province", "PE", -12.1, -77.1)],
                                       "entry_id long, name string, region string, country_code string, lat double, lon double")
    found = {r.id_job: r for r in recovery.resolve_places_fallback(offers, places, localities).collect()}
    assert (found["o"].hit, found["o"].attempt, found["o"].precision, found["o"].place_id) == (True, 2, "place", 1)
    assert (found["p"].hit, found["p"].precision, found["p"].lat) == (False, "city_centre", -12.1)


PROFILE = "Busco trabajo como analista de datos en Lima, Peru. Ingles nivel B2, aleman A2, portuguese nativo, italiano."


@pytest.mark.parametrize("text, score", [
    ("fluent English", 7.5), ("fluent German and fluent English", 3.0), ("french required", 0.0), ("native Portuguese", 10.0),
    ("Spanish required", 10.0), ("Italian required", 7.5), ("we use SQL", None)])
def test_language_score_is_that_of_the_weakest_language_asked_for(spark, text, score):
    assert scored(spark, offer_description=text).score_language == score


@pytest.mark.parametrize("company, score", [
    ("Acme", None), (None, None), ("Norte Staffing", 3.0), ("Lima", 10.0)])
def test_unknown_companies_get_no_score(spark, company, score):
    assert scored(spark, company=company).score_company == score


@pytest.mark.parametrize("place, score", [
    ({"city": "Lima"}, 10.0), ({"country_name": "Peru"}, 6.0), ({"city": "Quito"}, 0.0), ({"location_raw": "Centro, LIMA"}, 6.0),
    ({"location_raw": "Quito"}, 0.0), ({"city": "Quito", "location_raw": "Lima"}, 0.0), ({}, None)])
def test_raw_location_counts_only_without_city_and_country(spark, place, score):
    assert scored(spark, **place).score_location == score


def scored(spark, **values):
    columns = ["job_title", "offer_description", "company", "location_raw", "city", "country_name", "contract"]
    offer = spark.createDataFrame([(*(values.get(c) for c in columns), None, False)],
                                  ", ".join(f"{c} string" for c in columns) + ", skills array<string>, remote boolean")
    return scoring.score_offers(offer, F.lit(PROFILE)).first()


def test_search_results_are_ranked_by_hits(spark, sf001):
    passing = {r.job_id: r for r in dashboard.filter_offers(spark, sf001).collect()}
    for text in ("Spark, PYTHON python", " , "):
        found = dashboard.rank_search_results(spark, sf001, filters.FilterSpec(search=text)).orderBy("rank").collect()
        hits = {r.job_id: r.hits for r in dashboard.search_offers(spark, sf001, text).collect()}
        wanted = [i for i in passing if i in hits] if filters.search_words(text) else list(passing)
        wanted.sort(key=lambda i: (-hits.get(i, 0), -passing[i].score_relevancy, i))
        assert wanted and [(r.rank, r.job_id, r.hits) for r in found] == [(n, i, hits.get(i, 0)) for n, i in enumerate(wanted, 1)]


def test_the_bitmap_passes_every_beginning(spark):
    heads = spark.createDataFrame([(f"name {i}",) for i in range(3000)], "head string")
    others = spark.createDataFrame([(f"word {i}",) for i in range(3000)], "head string")
    bitmap = recovery.beginnings(heads)
    passed = [df.withColumn("b", bitmap).where(recovery.can_begin(F.col("head"), F.col("b"))).count() for df in (heads, others)]
    assert passed[0] == 3000 and passed[1] < 60
