"""Enrichment jobs over bronze and staging: rules, lexicon and place lookups, contacts and the grounding checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions import documents as D
from vacantia.functions.text import clean_location
from vacantia.operators import enrichment as en
from vacantia.operators import geo
from vacantia.operators import health as hl
from vacantia.operators.gold import latest_offer_rows, latest_relevancy_per_offer
from vacantia.operators.ranking import latest_per_key
from vacantia.operators.replies import SKILL_LISTS, replied_states
from vacantia.operators.staging import SCORE_FIELDS
from vacantia.operators.triage import learn_scores, triage
from vacantia.operators.writes import read_snapshot, write_snapshot
from vacantia.session import scratch_dir
from vacantia.sources.tables import lookup, read_table


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_offers")


def clean_locations(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return b.select("id_job", "location_raw", clean_location("location_raw").alias("location_clean"))


def classify_seniority(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return b.select("id_job", "job_title", en.seniority_from_title("job_title").alias("seniority"))


def infer_seniority(spark: SparkSession, root: str) -> DataFrame:
    """Seniority of each bronze offer, read from its description where the title does not tell, and what it rests on."""
    found = en.infer_seniority(F.col("job_title"), F.col("offer_description")).alias("found")
    return _bronze(spark, root).select("id_job", "job_title", found).select("id_job", "job_title", "found.*")


def classify_contract(spark: SparkSession, root: str) -> DataFrame:
    """Contract type and remote mode inferred from each bronze offer's title and description."""
    b = _bronze(spark, root)
    t, d = F.col("job_title"), F.col("offer_description")
    return b.select("id_job", "job_title", en.contract_from_text(t, d, F.col("contract_type")).alias("contract_type"),
                    en.remote_from_text(t, d, F.col("is_remote")).alias("is_remote"))


def extract_skills(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    index = en.skill_index(lookup(spark, root, "skill"))
    text = F.concat_ws("\n", F.col("job_title"), F.col("offer_description"))
    found = b.withColumn("_index", index).select("id_job", "job_title",
                                                  en.found_skills(text, F.col("_index")).alias("_found"))
    return found.select(
        "id_job",
        en.skills_in(F.col("_found"), "language").alias("skills_languages"),
        en.skills_in(F.col("_found"), "framework").alias("skills_frameworks"),
        en.skills_in(F.col("_found"), "aptitude").alias("skills_aptitudes"),
        en.skills_in(F.col("_found"), "soft").alias("skills_soft"),
        F.when(F.col("job_title").isNotNull(), F.array("job_title"))
        .otherwise(F.array().cast("array<string>")).alias("related_titles"))


def extract_contacts(spark: SparkSession, root: str) -> DataFrame:
    return en.extract_contacts(_bronze(spark, root))


def verify_contact_domains(spark: SparkSession, root: str) -> DataFrame:
    return en.verify_contact_domains(read_table(spark, root, "silver_contacts"),
                                     read_table(spark, root, "silver_companies"))


def verify_grounded(spark: SparkSession, root: str) -> DataFrame:
    """Each staged company name checked against its bronze offer's own title and description."""
    staged = read_table(spark, root, "staged_offers")
    cand = staged.select("id_offer", D.get_string(D.parse_doc("raw_result"), "$.company_name").alias("candidate"))
    b = latest_per_key(_bronze(spark, root), ["id_job"],
                       [F.col("collected_at").desc(), F.col("offer_url").asc_nulls_last(),
                        F.col("job_title").asc_nulls_last()])
    j = cand.join(b.select(F.col("id_job").alias("id_offer"), "job_title", "offer_description", "company"),
                  "id_offer", "inner")
    ok = en.grounded(F.col("candidate"), [F.col("job_title"), F.col("offer_description")])
    return j.select("id_offer", "candidate", ok.alias("grounded"), "company").withColumn(
        "company", F.when(F.col("grounded"), F.col("candidate")).otherwise(F.col("company")))


def resolve_places(spark: SparkSession, root: str) -> DataFrame:
    from vacantia.functions.text import is_valid_company
    offers = _bronze(spark, root).where(is_valid_company("company"))
    out = geo.resolve_places(offers, lookup(spark, root, "place"))
    return out.select("id_job", "hit", "place_id", "company_name", "website", "primary_type", "address", "lat", "lon")


def reverse_geocode(spark: SparkSession, root: str) -> DataFrame:
    out = geo.reverse_geocode(_bronze(spark, root), lookup(spark, root, "locality"))
    return out.select("id_job", "entry_id", "city", "country", "distance_km")


def enrichment_input(spark: SparkSession, root: str) -> DataFrame:
    pending = hl.pending_enrichment(_bronze(spark, root), read_table(spark, root, "staged_offers"))
    return en.enrichment_input(pending).select("id_job", "job_title", "company_name", "lat", "lon",
                                               "skills_languages", "score_relevancy")


def normalize_languages(spark: SparkSession, root: str) -> DataFrame:
    req = read_table(spark, root, "silver_requirements")
    return req.select("id_offer", "collected_at", en.normalize_language_codes(F.col("offer_languages"))
                      .alias("language_codes"))


def detect_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each bronze description; NULL under 20 characters."""
    from vacantia.operators import languages
    return _bronze(spark, root).select("id_job", languages.word_vote(F.col("offer_description")).alias("language"))


def detector_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Three detectors per description (frequent words, word endings, letter groups), their majority label, the
    detectors that disagree with it, and whether the frequent words confirm it."""
    from vacantia.operators import languages
    b = latest_per_key(_bronze(spark, root), ["id_job"], [F.col("collected_at").desc(),
                                                           F.col("offer_url").asc_nulls_last()])
    names = ["words_description", "endings_description", "letters_description"]
    df = b.select("id_job", languages.word_vote(F.col("offer_description")).alias(names[0]),
                  languages.ending_vote(F.col("offer_description")).alias(names[1]),
                  languages.letter_vote(F.col("offer_description")).alias(names[2]))
    labels = F.array(*[F.struct(F.lit(n).alias("detector"), F.col(n).alias("label")) for n in names])
    known = F.filter(labels, lambda x: x["label"].isNotNull())
    counts = F.transform(known, lambda x: F.struct(
        F.size(F.filter(known, lambda y: y["label"] == x["label"])).alias("n"), (-F.ascii(x["label"])).alias("o"),
        x["label"].alias("label")))
    majority = F.array_max(counts)["label"]
    df = df.withColumn("majority", majority)
    return df.select(
        "id_job", *names, "majority",
        F.transform(F.filter(F.array(*[F.struct(F.lit(n).alias("d"), F.col(n).alias("l")) for n in names]),
                             lambda x: x["l"].isNotNull() & (x["l"] != F.col("majority"))),
                    lambda x: x["d"]).alias("disagreeing"),
        (F.col("words_description") == F.col("majority")).alias("description_confirms"))


def merge_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each requirement row's languages with its offer description's detected language appended when missing."""
    from vacantia.operators import languages
    offers = read_table(spark, root, "silver_offers")
    one = latest_per_key(offers, ["id_offer"], [F.col("collected_at").desc(), F.col("offer_url").asc_nulls_last()])
    found = one.select("id_offer", languages.word_vote(F.col("offer_description")).alias("detected"))
    req = read_table(spark, root, "silver_requirements").join(found, "id_offer", "left")
    return req.select("id_offer", "collected_at", "offer_languages", "detected",
                      languages.merge_language(F.col("offer_languages"), F.col("detected")).alias("merged_languages"))


def _scoring_input(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    t, d = F.col("job_title"), F.col("offer_description")
    index = en.skill_index(lookup(spark, root, "skill"))
    countries = lookup(spark, root, "country").groupBy("alias").agg(F.min("name").alias("name"))
    cmap = countries.agg(F.map_from_entries(F.collect_list(F.struct("alias", "name")))).scalar()
    df = b.withColumn("_index", index).withColumn("_cmap", cmap)
    return df.select(
        "id_job", "job_title", "offer_description", "company", "location_raw", "city",
        F.transform(en.found_skills(F.concat_ws("\n", t, d), F.col("_index")), lambda a: a["name"]).alias("skills"),
        F.try_element_at(F.col("_cmap"), F.col("country")).alias("country_name"),
        en.remote_from_text(t, d, F.col("is_remote")).alias("remote"),
        en.contract_from_text(t, d, F.col("contract_type")).alias("contract"))


def score_offers(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze offer graded against the newest user profile."""
    from vacantia.operators import scoring
    from vacantia.operators.staging import attach_profile
    profiles = read_table(spark, root, "user_profiles")
    df = attach_profile(_scoring_input(spark, root), profiles)
    out = scoring.score_by_facts(df, scoring.newest_profile_facts(profiles))
    return out.select("id_job", "id_prompt", "score_job", "score_skills", "score_language", "score_seniority",
                      "score_work_mode", "score_company", "score_location", "score_relevancy", "explanation")


def recover_company(spark: SparkSession, root: str) -> DataFrame:
    from vacantia.operators import recovery
    out = recovery.recover_company(_bronze(spark, root), lookup(spark, root, "place"))
    return out.select("id_job", "company", "recovered_company", F.col("agency").alias("source_platform"))


def location_hints(spark: SparkSession, root: str) -> DataFrame:
    from vacantia.operators import recovery
    out = recovery.location_hints(_bronze(spark, root), lookup(spark, root, "locality"))
    return out.select("id_job", "location_raw", "city", "country", "hint_locality", "location_hint")


def resolve_places_fallback(spark: SparkSession, root: str) -> DataFrame:
    from vacantia.functions.text import is_valid_company
    from vacantia.operators import recovery
    offers = _bronze(spark, root).where(is_valid_company("company"))
    out = recovery.resolve_places_fallback(offers, lookup(spark, root, "place"), lookup(spark, root, "locality"))
    return out.select("id_job", "hit", "attempt", "precision", "place_id", "company_name", "lat", "lon")


def extract_structured(spark: SparkSession, root: str) -> DataFrame:
    """Seniority and contract of each bronze offer from its title and feed contract, through the model interface
    (with the offline keyword model standing in for a hosted one)."""
    from vacantia.operators import model
    return model.extract_structured(_bronze(spark, root), ["job_title", "contract_type"],
                                    "seniority string, contract_type string", model.keyword_model, "id_job")


def enrich_offers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Staged states for every bronze offer not staged yet."""
    from vacantia.operators.enrich import enrich_offers as chain
    pending = hl.pending_enrichment(_bronze(spark, root), read_table(spark, root, "staged_offers"))
    return chain(pending, read_table(spark, root, "user_profiles"), lookup(spark, root, "place"),
                 lookup(spark, root, "locality"), lookup(spark, root, "skill"), lookup(spark, root, "country"),
                 as_of)


def stream_enrichment(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bronze arriving as files is enriched into staging in two batches, each then moved into silver; returns the rows
    the stream staged."""
    from vacantia.operators.enrich import enrich_offers as chain
    from vacantia.session import scratch_dir
    from vacantia.sources.tables import silver_tables
    from vacantia.streaming.silver import start_enrichment_stream
    base = scratch_dir(spark, "enrichment_stream")
    bronze = _bronze(spark, root)
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bronze.repartition(files, "id_job").write.parquet(f"{base}/bronze")
    profiles = read_table(spark, root, "user_profiles")
    places, localities = lookup(spark, root, "place"), lookup(spark, root, "locality")
    skills, countries = lookup(spark, root, "skill"), lookup(spark, root, "country")

    def enrich(pending):
        return chain(pending, profiles, places, localities, skills, countries, as_of)
    q = start_enrichment_stream(spark, f"{base}/bronze", bronze.schema, enrich, read_table(spark, root, "staged_offers"),
                                f"{base}/staged", f"{base}/silver", silver_tables(spark, root), f"{base}/checkpoint",
                                files_per_batch=(files + 1) // 2)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/staged").select("id_offer", "llm_model", "collected_at", "raw_result")


def required_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages that each offer's description explicitly asks applicants to speak."""
    return _bronze(spark, root).select("id_job", en.asked_languages("offer_description").alias("languages"))


def stage_model_replies(spark: SparkSession, root: str, states_path: str | None = None,
                        ask_path: str | None = None) -> DataFrame:
    """Write the state that the recorded model replies give each offer, and the offers and tasks to ask again."""
    states = replied_states(read_table(spark, root, "model_replies")).select(
        "id_offer", "seniority", "contract_type", "is_remote", "spoken_languages_required", *SKILL_LISTS, *SCORE_FIELDS,
        "score_relevancy", "explanation", "ask_again")
    stored = read_snapshot(spark, write_snapshot(states, states_path or scratch_dir(spark, "replied_states")))
    write_snapshot(stored.select("id_offer", F.explode("ask_again").alias("task")),
                   ask_path or scratch_dir(spark, "ask_again"))
    return stored


def triage_pending_offers(spark: SparkSession, root: str, errors_path: str | None = None) -> DataFrame:
    """Rank the offers that wait for enrichment by the relevancy that stored scores let expect.

    The errors measured on offers kept out of learning are written as one row."""
    scores = latest_relevancy_per_offer(read_table(spark, root, "silver_relevancy"))
    scored = latest_offer_rows(read_table(spark, root, "silver_offers")).join(
        scores.select("id_offer", F.col("score_relevancy").alias("score")), "id_offer").where("score IS NOT NULL")
    model = learn_scores(scored.select("id_offer", "job_title", "offer_description", "score"))
    errors = spark.createDataFrame([(model.error, model.median_error)], "error double, median_error double")
    write_snapshot(errors, errors_path or scratch_dir(spark, "triage_errors"))
    waiting = hl.pending_enrichment(_bronze(spark, root), read_table(spark, root, "staged_offers"))
    newest = latest_per_key(waiting, ["id_job"], [F.col("collected_at").desc(), F.col("job_title").asc(),
                                                  F.col("offer_description").asc()])
    return triage(newest.select("id_job", "job_title", "offer_description"), model)
