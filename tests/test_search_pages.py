"""Paging through search APIs, against answers that are made up for these tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vacantia.operators import ingest, search_pages
from vacantia.plans.ingest import fetch_search_pages
from vacantia.session import scratch_dir

RUN = datetime(2026, 1, 5, 12)
NEW, OLD = "Mon, 05 Jan 2026 07:00:00 GMT", "Thu, 01 Jan 2026 07:00:00 GMT"


def by_cursor(cursor, *ids):
    return json.dumps({"status": "OK", "data": {"jobs": [{"job_id": i} for i in ids], "cursor": cursor}})


def by_number(pages, *dates):
    return json.dumps({"pages": pages, "jobs": [{"title": "Job", "date": d} for d in dates]})


# query -> token -> (status, body)
ANSWERS = {
    1: {None: (200, by_cursor("b", "1")), "b": (200, by_cursor(None, "2", "3")), "stray": (200, by_cursor(None, "9"))},
    2: {None: (200, by_cursor("b", "4")), "b": (200, by_cursor("c")), "c": (200, by_cursor("b", "5"))},
    3: {None: (200, by_cursor("b", "6")), "b": (429, '{"message": "quota"}')},
    4: {None: (200, by_number(9, NEW, None)), "2": (200, by_number(9, NEW, OLD)), "3": (200, by_number(9, OLD))},
    5: {None: (200, by_number(9, NEW)), "2": (200, by_number(9)), "3": (200, by_number(9, NEW))},
    6: {None: (200, by_number(2, NEW)), "2": (200, by_number(2, NEW)[:-5])},
    7: {},
}
ENDS = {1: (2, "last page"), 2: (3, "repeated cursor"), 3: (2, "failed"), 4: (2, "old offers"), 5: (2, "empty page"),
        6: (2, "failed"), 7: (1, "no answer")}


@pytest.fixture(scope="module")
def searches(spark):
    rows = [(q, "jsearch" if q < 4 else "careerjet", RUN, q, '{"size": 20, "sort": "date"}',
             json.dumps({"size": 50, "query": str(q), "types": ["A", "B"]})) for q in ANSWERS]
    return spark.createDataFrame(rows, "query_id long, source string, run_ts timestamp, query_no int, "
                                       "default_params string, query_params string")


@pytest.fixture(scope="module")
def recorded(spark):
    rows = [(q * 10 + n, q, "search", token, RUN, *answer) for q, answers in ANSWERS.items()
            for n, (token, answer) in enumerate(answers.items())]
    return spark.createDataFrame(rows + rows[:2], "page_id long, query_id long, endpoint string, token string, "
                                                  "fetched_at timestamp, http_status int, body string")


def ends(fetched):
    """The last page and outcome of every query; all earlier pages led to another one."""
    rows = sorted(fetched.select("query_id", "page_no", "outcome").collect())
    last = {r.query_id: (r.page_no, r.outcome) for r in rows}
    assert [r.outcome for r in rows].count("more") == len(rows) - len(last)
    return last


def test_recorded_pages_are_followed_to_their_end(spark, searches, recorded):
    ask = search_pages.recorded_answers(recorded)
    fetched = search_pages.fetch_pages(searches, ask, f"{scratch_dir(spark, 'pages')}/all")
    assert ends(fetched) == ENDS
    assert fetched.first().params["size"] == "50" and fetched.first().params["types"] == "A,B"
    capped = search_pages.fetch_pages(searches, ask, f"{scratch_dir(spark, 'pages')}/one", max_pages=1)
    assert {r.outcome for r in capped.collect()} == {"page limit", "no answer"}
    blocks = search_pages.landing_blocks(fetched)
    batch = ingest.bronze_batch(blocks, spark.createDataFrame([], "file_id string, status string"),
                                spark.createDataFrame([], ingest.BRONZE_SCHEMA))
    ids = {r.id_job for r in batch["added"].where("api_source = 'jsearch'").collect()}
    assert ids == {"1", "2", "3", "4", "5", "6"}
    assert {r.status for r in batch["ledger"].collect()} == {"success"}


def test_page_limit_leaves_cursors_alone(spark, searches, recorded, tmp_path):
    searches.write.parquet(f"{tmp_path}/search_queries.parquet")
    recorded.write.parquet(f"{tmp_path}/api_pages.parquet")
    fetched = fetch_search_pages(spark, str(tmp_path), max_pages=1)
    assert ends(fetched) == ENDS | {q: (1, "page limit") for q in (4, 5, 6)}


def test_live_calls_give_the_same_pages(spark, searches):
    answers = ANSWERS

    def call(source, params, token):
        return answers[int(params["query"])].get(token, (500, "down"))

    fetched = search_pages.fetch_pages(searches, search_pages.live_answers(call), f"{scratch_dir(spark, 'pages')}/live")
    assert ends(fetched) == ENDS | {7: (1, "failed")}


def test_records_of_every_answer_form(spark):
    bodies = ['{"data": {"jobs": [{"a": 1}, {"a": 2}]}}', '{"data": [{"a": 3}]}', '{"jobs": [{"a": 4}]}',
              '{"params": {}, "raw": {"places": [{"a": 5}]}}', '{"data": {"cursor": "x"}}', "{}", "Bad gateway", None,
              '[{"a": 6}]', '{"jobs": [{"a": 7}']
    pages = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "page_id long, body string").select(
        "*", F.lit(200).alias("http_status"), F.lit(1).alias("query_id"), F.lit("search").alias("endpoint"),
        F.lit(RUN).alias("fetched_at"))
    found = [(r.page_id, r.record_no, r.record) for r in search_pages.page_records(pages).collect()]
    assert sorted(found) == [(0, 0, '{"a":1}'), (0, 1, '{"a":2}'), (1, 0, '{"a":3}'), (2, 0, '{"a":4}'),
                             (3, 0, '{"a":5}')]
    assert search_pages.page_records(pages.withColumn("http_status", F.lit(500))).count() == 0
