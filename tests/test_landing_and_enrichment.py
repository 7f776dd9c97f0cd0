"""Landing loads, enrichment rules and reports on small hand-made rows. All rows are made up for these tests; some are
deliberately corrupt."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vacantia.functions.dates import parse_rfc2822
from vacantia.functions.text import match_score, partial_similarity, partly_similar
from vacantia.operators import languages
from vacantia.operators import  ingest, languages, model, recovery, reports, scoring, warehouse
from vacantia.session import scratch_dir
from vacantia.sources.tables import read_table, silver_tables
from vacantia.streaming.silver import SILVER, current_tables, start_silver_stream, table_before

WHEN = datetime(2026, 1, 5)


def one(spark, expression, **values):
    """The value of a column expression over one row of strings."""
    row = spark.createDataFrame([tuple(values.values())], ", ".join(f"{k} string" for k in values))
    return row.select(expression.alias("v")).first()["v"]


def job(number, **more):
    return {"title": f"Job {number}", "company": "Acme", "locations": "Lima", **more}


@pytest.fixture(scope="module")
def landed(spark):
    """Files with good records, a bad record, an error object, a cut-off block, and text after the array."""
    blocks = {"good": [json.dumps([job(1), job(2)]), "null", "[]"], "bad_record": [json.dumps([job(3), "x"])],
              "error_object": [json.dumps([job(4)]), '{"type": "ERROR"}'], "cut_off": [json.dumps([job(5)])[:-9]],
              "trailing": [json.dumps([job(6)]) + json.dumps([job(7)])]}
    rows = [(name, WHEN, "careerjet", "job_offer", WHEN, n, {"locale_code": "es_PE"}, text)
            for name, texts in blocks.items() for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_key string, file_mtime timestamp, source string, data_type string, "
                                       "run_ts timestamp, block_no int, params map<string,string>, data string") \
        .withColumn("block_id", F.monotonically_increasing_id())


def test_rows_and_ledger_agree_on_corrupt_files(spark, landed):
    ledger = spark.createDataFrame([], "file_id string, status string")
    bronze = spark.createDataFrame([], ingest.BRONZE_SCHEMA)
    batch = ingest.bronze_batch(landed, ledger, bronze)
    assert sorted(r.job_title for r in batch["added"].collect()) == ["Job 1", "Job 2", "Job 3"]
    assert {r.file_key: (r.status, r.record_count) for r in batch["ledger"].collect()} == {
        "good": ("success", 2), "bad_record": ("success", 1), "error_object": ("failed", 0), "cut_off": ("failed", 0),
        "trailing": ("failed", 0)}
    again = ingest.bronze_batch(landed, batch["ledger"], batch["added"])
    assert again["added"].count() == 0 and again["ledger"].count() == 3


def test_zone_names_keep_their_offset_in_summer(spark):
    assert one(spark, parse_rfc2822("t"), t="Sat, 30 May 2026 07:15:00 EST") == datetime(2026, 5, 30, 12, 15)


def test_windows_have_the_length_of_the_shorter_text(spark):
    assert one(spark, match_score(F.col("a"), F.col("b")), a="acme labs", b="the biggest acm") < 45


@pytest.mark.parametrize("lang, text", [
    ("en", "We are looking for an engineer to join our team and work with data"),
    ("pt", "Procuramos uma pessoa para trabalho com dados em nossa equipe, não é preciso experiência"),
    ("es", "Buscamos una persona para trabajar con los datos de la empresa"), (None, "short"),
    ("it", "Cerchiamo una persona con esperienza per il nostro gruppo di lavoro in azienda"),
    ("nl", "Wij zoeken een ontwikkelaar met ervaring voor ons team in het noorden van de stad"),
    (None, "Vi söker en utvecklare som vill arbeta hos oss och bygga system i Stockholm"),
    (None, "Szukamy programisty, który dołączy do naszego zespołu w Krakowie i zna bazy danych")])
def test_language_of_offers(spark, lang, text):
    assert one(spark, languages.word_vote(F.col("t")), t=text) == lang


def test_replies_that_do_not_fit_fill_the_error(spark):
    rows = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, t string")
    out = model.extract_structured(rows, ["t"], "n int", lambda prompts: [
        '{"n": 1}' if "a" in p.split(":")[-1] else "Sorry, no." for p in prompts], "id")
    found = {r.id: (r.n, r.error) for r in out.collect()}
    assert found == {"1": (1, None), "2": (None, "reply does not fit the schema")}


PLACES = ("entry_id long, name string, category string, region string, lat double, lon double, website string, "
          "address string, phone string, business_status string")


def test_employer_and_agency_are_told_apart(spark):
    places = spark.createDataFrame([(1, "Norte Consultores", "consultant"), (2, "Sur Talent", None), (3, "Norte", "bank")],
                                   "entry_id long, name string, category string")
    offers = spark.createDataFrame([("a", None, "Analyst", "Sur Talent hires for Norte Consultores, Lima."), ("b", "null", "x", None)],
                                   "id_job string, company string, job_title string, offer_description string")
    found = {r.id_job: (r.recovered_company, r.agency) for r in recovery.recover_company(offers, places).collect()}
    assert found == {"a": ("Norte Consultores", "Sur Talent"), "b": (None, None)}


def test_names_of_any_length_are_found(spark):
    name = "Banco de Prueba e Inversiones del Norte y Sur S.A."
    terms = spark.createDataFrame([(name, "bank", name), ("Banco de Prueba", "bank", "short"), ("Lima", "city", "Lima")],
                                  "name string, category string, term string")
    texts = spark.createDataFrame([(1, f"Lima: trabaja en el {name.upper()} hoy"), (2, name[:-5]), (3, None)],
                                  "text_id long, text string")
    found = {(r.text_id, r.category): r.term for r in recovery.named_terms(texts, terms).collect()}
    assert found == {(1, "bank"): name, (1, "city"): "Lima", (2, "bank"): "short"}


def test_scores_follow_a_profile_in_free_wording(spark):
    offer = spark.createDataFrame(
        [("Senior Data Engineer", "fluent English", "Acme", "Lima", ["SQL", "Go"], "Lima", "Peru", False, "fulltime")],
        "job_title string, offer_description string, company string, location_raw string, skills array<string>, "
        "city string, country_name string, remote boolean, contract string")
    text = "I am a senior engineer near Lima, Peru. I use SQL daily. English B2; onsite or hybrid."
    row = scoring.score_offers(offer, F.lit(text)).first()
    assert [row[c] for c in scoring.CRITERIA] == [6.67, 5.0, 10.0, 7.5, 10.0, 10.0, None]


def test_salary_estimates(spark):
    rows = [("Dev Ref. 12", "Lima", "PE", "MONTH", 10.0, 20.0), ("dev ", None, "PE", "MONTH", 0.0, 30.0),
            ("DEV", "Lima", "PE", "MONTH", None, None)]
    offers = spark.createDataFrame(rows, "job_title string, city string, country string, salary_period string, "
                                         "salary_min double, salary_max double")
    assert sorted(tuple(r) for r in reports.salary_estimates(offers).collect()) == [
        ("dev", "CITY", "Lima", "PE", "MONTH", 1, 10.0, 20.0, 15.0), ("dev", "COUNTRY", None, "PE", "MONTH", 2, 10.0, 30.0, 22.5)]


def test_an_unreadable_silver_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    initial = spark.createDataFrame([("x",)], "id_offer string")
    assert table_before(spark, str(tmp_path), "offers", 1, initial).count() == 1
    (tmp_path / "offers" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "offers" / "batch_id=0" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        table_before(spark, str(tmp_path), "offers", 1, initial).count()


def test_a_restarted_silver_stream_equals_whole_table_transfers(spark, sf0001):
    base, initial = scratch_dir(spark, "restarted"), silver_tables(spark, sf0001)
    staged = read_table(spark, sf0001, "staged_offers").cache()
    halves = [staged.where(F.crc32("id_offer") % 3 != 0), staged.where(F.crc32("id_offer") % 2 == 0)]  # they overlap
    expected = dict(initial)
    for half in halves:
        half.coalesce(1).write.mode("append").parquet(f"{base}/staged")
        start_silver_stream(spark, f"{base}/staged", staged.schema, initial, f"{base}/silver",
                            f"{base}/checkpoint").awaitTermination()
        done = warehouse.transfer(half, *(expected[t] for t in (
            "companies", "locations", "offers", "requirements", "relevancy", "contacts")))
        expected = {t: done[t].checkpoint() for t in SILVER}
    for table, rows in current_tables(spark, f"{base}/silver", initial).items():
        want = expected[table].select(*rows.columns)
        assert rows.exceptAll(want).count() == 0 == want.exceptAll(rows).count(), table
        assert rows.count() > initial[table].count() or table in ("companies", "locations", "contacts")
    written = spark.read.parquet(f"{base}/silver/companies").count()
    assert written < initial["companies"].count()


def test_partly_similar_agrees_with_the_measured_similarity(spark):
    names = ["Lumvar Software", "Lumvra Sofware", "Acme", "Acm", "a\\Eb (labs)", "Çelik & Söhne 🚀 Ltda.", "ab", "", None,
             "Banco de Credito e Inversiones de Chile S.A.", "umvar Softwarex"]
    texts = ["we are Lumvar  Sofwtare in Bogota", "Lumvar Software", "an Acne lab\nand Acmo", "the a\\Eb (labs team", "", None,
             "junto a Celik & Söhne 🚀 Ltda", "Banco de Credito y Inversion de Chile S.A. busca", "xx Lumvar Softwar", "ba abc"]
    rows = spark.createDataFrame([(a, b) for a in names for b in texts], "a string, b string")
    for bound in (50.0, 75.0, 90.0):
        got = rows.select("a", "b", F.coalesce(partly_similar(F.col("a"), F.col("b"), bound), F.lit(False)).alias("near"),
                          F.coalesce(partial_similarity(F.col("a"), F.col("b")) > bound, F.lit(False)).alias("measured"))
        assert got.where("near != measured").collect() == []
        assert got.where("near").count() >= 3


def test_language_votes_read_a_text_once(spark):
    text = "buscamos una persona con experiencia en ventas y atención al cliente, jornada completa; selección"
    df = spark.createDataFrame([(text,), ("the team is looking for you and your skills, working in testing",), ("   corto ",),
                                (None,), ("12345 67890 12345 67890",)], "d string")
    votes = df.select(languages.word_vote(F.col("d")).alias("words"), languages.ending_vote(F.col("d")).alias("endings"),
                      languages.letter_vote(F.col("d")).alias("letters"))
    assert [tuple(r) for r in votes.collect()] == [("es", "es", "es"), ("en", "en", "en"), *[(None,) * 3] * 3]
    plan = df.select(languages.word_vote(F.col("d")).alias("words"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
