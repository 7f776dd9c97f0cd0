"""Dashboard filters with specs other than the default, rankings and order, on a few made-up offers."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vacantia.operators import filters, reports, serving

ROWS = [
    # id, title, company, city, country, languages, seniority, contract, remote, score, collected, keywords
    ("a", "Data Engineer", "Acme", "Lima", "Peru", ["Spanish"], "senior", "fulltime", True, 9.0, 28, ["SQL", "Python"]),
    ("b", "Analyst", "Beta S.A.", "Cordoba", "Spain", ["English"], "junior", "parttime", False, 7.5, 20, ["Excel"]),
    ("c", "Developer", "Acme", "Cordoba", "Argentina", ["English", "Spanish"], "mid", "fulltime", False, 8.0, 1, ["Go"]),
    ("d", "Designer", "Gamma", None, None, [], None, None, None, None, 29, []),
]


@pytest.fixture(scope="module")
def offers(spark):
    rows = [(*r[:10], datetime(2026, 6, r[10]), datetime(2026, 6, r[10]), r[11]) for r in ROWS]
    return spark.createDataFrame(
        rows, "job_id string, job_title string, company_name string, city string, country_full string, "
              "offer_languages_full array<string>, seniority string, contract_type string, is_remote boolean, "
              "score_relevancy double, published_at timestamp, collected_at timestamp, all_keywords array<string>")


@pytest.mark.parametrize("spec, expected", [
    ({}, "abc"), ({"max_days": 5}, "a"), ({"score_range": (8, 10)}, "ac"), ({"languages": ["English"]}, "bc"),
    ({"countries": ["ARGENTINA"]}, "c"), ({"companies": ["s.a."]}, "b"), ({"remote": True}, "a"),
    ({"contracts": ["fulltime"], "seniorities": ["mid"]}, "c"), ({"search": "pythom"}, "a")])
def test_filters(offers, spec, expected):
    spec = filters.FilterSpec(**({"max_days": None} | spec))
    kept = filters.filter_offers(offers, serving.keyword_index(offers), spec, "2026-07-01", serving.city_country(offers))
    assert "".join(sorted(r.job_id for r in kept.collect())) == expected


def test_cities_of_a_chat_request_are_settled(offers):
    places = serving.city_country(offers)  # Cordoba belongs to the newest offer's country, Spain
    for countries, cities in ((["Spain"], ["Cordoba"]), (["Argentina"], []), ([], ["Cordoba", "Lima"])):
        spec = filters.FilterSpec(cities=["Cordoba", "Lima"], countries=countries)
        assert filters.settle_cities(spec, places).cities == cities


def test_top_offers_and_companies(offers):
    assert [r.job_id for r in reports.top_offers(offers, "score", False, 2).orderBy("rank").collect()] == ["a", "c"]
    assert [r.job_id for r in reports.top_offers(offers, "score", False, 5, "acme").orderBy("rank").collect()] == ["a", "c"]
    assert reports.top_companies(offers, "count", False, 1).first().company_name == "Acme"


def test_recent_skills_of_well_scored_offers(offers):
    ranked = filters.filter_recent(filters.filter_score(offers, 7, 10), 15, "2026-07-01")
    assert sorted(r.job_id for r in ranked.select(F.col("job_id")).collect()) == ["a", "b"]
