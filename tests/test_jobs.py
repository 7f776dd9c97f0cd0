"""Jobs without reference SQL, checked against brute-force versions, round trips and small hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.conftest import assert_same_rows, rows_of_spark
from vacantia.operators.staging import weighted_total
from vacantia.plans import enrichment, health, ingest, warehouse


def test_nearest_locality_matches_brute_force(spark, sf001):
    got = {r["id_job"]: (r["entry_id"], r["distance_km"]) for r in enrichment.reverse_geocode(spark, sf001).collect()}
    loc = spark.read.parquet(f"{sf001}/lookup_entries.parquet").where("kind = 'locality'").collect()
    offers = spark.read.parquet(f"{sf001}/bronze_offers.parquet") \
        .where("latitude IS NOT NULL AND longitude IS NOT NULL").select("id_job", "latitude", "longitude").collect()

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))
    assert offers
    for o in offers:
        best = min(loc, key=lambda r: (hav(o["latitude"], o["longitude"], r["lat"], r["lon"]), r["entry_id"]))
        entry, dist = got[o["id_job"]]
        assert entry == best["entry_id"]
        assert dist == pytest.approx(hav(o["latitude"], o["longitude"], best["lat"], best["lon"]), abs=1e-6)


def test_stream_load_equals_batch_load(spark, sf001):
    batch = rows_of_spark(ingest.load_bronze_batch(spark, sf001).select("id_job", "api_source", "job_title",
                                                                        "company", "offer_url", "published_at"))
    stream = rows_of_spark(ingest.stream_bronze(spark, sf001).drop("collected_at"))
    assert_same_rows(stream, batch)


def test_landing_files_round_trip(spark, sf001):
    back = ingest.write_landing_files(spark, sf001)
    blocks = spark.read.parquet(f"{sf001}/landing_blocks.parquet")
    cols = ["block_id", "file_key", "run_ts", "block_no", "params", "data"]
    assert_same_rows(rows_of_spark(back.select(*cols)), rows_of_spark(blocks.select(*cols)))


def test_length_profile_matches_numpy(spark, sf001):
    prof = {r["column_name"]: r for r in health.length_profile(spark, sf001).collect()}
    titles = [len(r[0]) for r in spark.read.parquet(f"{sf001}/bronze_offers.parquet")
              .where("job_title IS NOT NULL").select("job_title").collect()]
    row = prof["job_title"]
    assert row["n"] == len(titles)
    assert row["mean"] == pytest.approx(np.mean(titles))
    assert row["stddev"] == pytest.approx(np.std(titles, ddof=1))
    for name, q in (("q1", 25), ("median", 50), ("q3", 75)):
        assert row[name] == pytest.approx(np.percentile(titles, q))


def test_attach_profile_needs_a_profile(spark, sf0001):
    from vacantia.operators.staging import attach_profile
    offers = spark.createDataFrame([("a",)], "id_job string")
    empty = spark.createDataFrame([], "id_prompt bigint, id_user string, prompt string, created_at timestamp")
    with pytest.raises(Exception):
        attach_profile(offers, empty).collect()


def test_weighted_total_example(spark):
    df = spark.createDataFrame([(8.0, 6.0, 10.0, 4.0, 10.0, 5.0, None), (None,) * 7],
                               "score_job double, score_skills double, score_language double, score_seniority double, "
                               "score_location double, score_work_mode double, score_company double")
    got = [r[0] for r in df.select(weighted_total()).collect()]
    assert got == [7.53, None]


def test_transfer_keeps_keys_unique(spark, sf001):
    companies = warehouse.build_companies(spark, sf001)
    assert companies.count() == companies.select("id_company").distinct().count()
    gold = warehouse.build_gold_offers(spark, sf001)
    assert gold.count() == spark.read.parquet(f"{sf001}/silver_offers.parquet").select("id_offer").distinct().count()
