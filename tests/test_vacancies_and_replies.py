"""Grouped postings, offer versions, language detectors, model replies, learning plans, score estimates, table rules."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from vacantia.operators.constraints import SILVER_RULES, Rule, check_constraints
from vacantia.operators.history import offer_history
from vacantia.operators.languages import ending_vote, letter_vote, word_vote
from vacantia.operators.learning import learning_plan, skill_gaps
from vacantia.operators.replies import replied_states
from vacantia.operators.triage import learn_scores, triage
from vacantia.operators.vacancies import merge_postings, smallest_linked

START = datetime(2026, 1, 1)


def test_smallest_linked_follows_long_chains(spark):
    rng = random.Random(3)
    chain = [f"n{i:03}" for i in rng.sample(range(400), 400)]
    links = [pair for pair in zip(chain, chain[1:]) if rng.random() < 0.97] + [("x", "x"), ("b", "a")]
    group = {node: {node} for link in links for node in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for node in group[b]:
                group[node] = group[a]
    found = {r.node: r.root for r in smallest_linked(spark.createDataFrame(links, "a string, b string")).collect()}
    assert {node: found.get(node, node) for node in group} == {node: min(linked) for node, linked in group.items()}


def test_merge_postings(spark):
    rows = [
        ("d", "jsearch", "https://one.example/1", "Acme", "Data Engineer", "Lima", 3),
        ("c", "careerjet", "https://two.example/2", " ACME ", "data  engineer", "Lima • a través de Portal", 2),
        ("b", "jsearch", "https://two.example/2", None, "Another title", None, 1),
        ("e", "jsearch", " ", "Empresa confidencial", "Analyst", "Lima", 1),
        ("f", "jsearch", " ", "Empresa confidencial", "Analyst", "Lima", 1),
        ("g", "jsearch", None, "Ácme", "Data Engineer", "Lima", 1),
        ("g", "careerjet", None, "Ácme", "Data Engineer", "Cusco", 0),
    ]
    offers = spark.createDataFrame([(*r[:6], START + timedelta(days=r[6])) for r in rows],
                                   "id_job string, api_source string, offer_url string, company string, "
                                   "job_title string, city string, collected_at timestamp")
    found = {r.id_job: tuple(r)[1:4] + ((r.first_collected_at - START).days,) for r in merge_postings(offers).collect()}
    assert found == {"b": ("b", 3, 2, 1), "c": ("b", 3, 2, 1), "d": ("b", 3, 2, 1), "e": ("e", 1, 1, 1),
                     "f": ("f", 1, 1, 1), "g": ("g", 1, 2, 0)}
    assert merge_postings(offers.limit(0)).count() == 0


def test_offer_history(spark):
    seen = [("a", 0, "Clerk", 1.0), ("a", 1, "Clerk", 1.0), ("a", 2, "Senior clerk", None), ("a", 3, "Clerk", 1.0),
            ("b", 5, None, None), ("b", 5, "Cook", None), ("b", 5, None, None)]
    sightings = spark.createDataFrame([(i, START + timedelta(days=d), t, s) for i, d, t, s in seen],
                                      "id_job string, seen_at timestamp, job_title string, salary_min double") \
        .withColumn("company", F.lit("Acme"))
    rows = offer_history(sightings, ["job_title", "company", "salary_min"]).orderBy("id_job", "version_no").collect()
    day = [(r.id_job, r.version_no, (r.valid_from - START).days, r.valid_to and (r.valid_to - START).days, r.n_seen,
            r.changed, r.job_title) for r in rows]
    assert day == [("a", 1, 0, 2, 2, [], "Clerk"), ("a", 2, 2, 3, 1, ["job_title", "salary_min"], "Senior clerk"),
                   ("a", 3, 3, None, 1, ["job_title", "salary_min"], "Clerk"),
                   ("b", 1, 5, 5, 2, [], None), ("b", 2, 5, None, 1, ["job_title"], "Cook")]


def test_replied_states(spark):
    # The replies are made up for this test.
    good = {"seniority": "mid", "contract_type": "fulltime", "is_remote": " Yes ", "spoken_languages_required": None}
    scores = {s: None for s in ("score_job", "score_skills", "score_language", "score_seniority", "score_work_mode",
                                "score_company", "score_location")}
    fit = {**scores, "score_job": "12", "score_skills": 5, "explanation": "fits {mostly}"}
    lists = {"skills_languages": ["SQL", "SQL"], "skills_framework": [], "skills_aptitudes": [], "skills_soft": [],
             "related_job_titles": ["Analyst"]}

    def changed(**fields):
        return json.dumps({**good, **fields})

    replies = [
        ("a", "attributes", 1, 200, "Sure!\n```json\n" + json.dumps(good) + "\n```\nAnything else? [1]"),
        ("a", "attributes", 2, 200, changed(seniority="Semi-Senior")),
        ("a", "attributes", 2, 200, changed(is_remote=1)),
        ("a", "attributes", 2, 200, changed(spoken_languages_required=["es", None])),
        ("a", "attributes", 2, 200, json.dumps(good)[:-20]),
        ("a", "attributes", 2, 200, json.dumps(good) + " or " + json.dumps(good)),
        ("a", "attributes", 2, 429, changed(seniority="senior")),
        ("a", "attributes", 2, 200, "} I cannot answer {"),
        ("a", "skills", 1, 200, json.dumps(lists)),
        ("a", "relevancy", 1, 200, json.dumps(fit)),
        ("b", "relevancy", 1, 200, json.dumps(scores)),
        ("b", "attributes", 1, 200, changed(seniority="junior")),
        ("b", "attributes", 1, 200, changed(seniority="senior", spoken_languages_required=["es"])),
        ("c", "contacts", 1, 200, "[]"),
    ]
    table = spark.createDataFrame([(n, i, t, START + timedelta(days=d), s, r)
                                   for n, (i, t, d, s, r) in enumerate(replies)],
                                  "reply_id long, id_offer string, task string, replied_at timestamp, "
                                  "http_status int, reply string")
    found = {r.id_offer: r for r in replied_states(table).collect()}
    a, b, c = (found[x] for x in "abc")
    assert (a.seniority, a.is_remote, a.spoken_languages_required, a.ask_again) == ("mid", True, [], [])
    assert (a.skills_languages, a.score_job, a.score_skills, a.score_company) == (["SQL", "SQL"], 10.0, 5.0, None)
    assert a.score_relevancy == 7.22 and a.explanation == "fits {mostly}"
    assert (b.seniority, b.spoken_languages_required, b.ask_again) == ("senior", ["es"], ["relevancy", "skills"])
    assert (c.seniority, c.is_remote, c.skills_soft, c.score_relevancy) == (None, None, [], None)
    assert c.ask_again == ["attributes", "relevancy", "skills"]


def planned_by_hand(offers: list[set], known: set) -> list[tuple]:
    """The plan by its definition, one offer at a time."""
    steps, known = [], set(known)
    while unknown := set().union(*offers) - known:
        def worth(skill):
            return (-sum(offer - known == {skill} for offer in offers), -sum(skill in offer for offer in offers), skill)
        opened, asking, skill = min(map(worth, unknown))
        known.add(skill)
        steps.append((len(steps) + 1, skill, -asking, -opened, sum(offer <= known for offer in offers)))
    return steps


def test_learning_plan(spark):
    rng = random.Random(5)
    names = ["Python", "SQL", "Java", "Spark", "cobol", "go", "Rust", "perl"]
    offers = [set(rng.sample(names, rng.choice([1, 1, 2, 2, 3, 4]))) for _ in range(120)]
    skills = spark.createDataFrame([(1, "py", "Python"), (2, "python", "Python"), (3, "SQL", "SQL"), (4, "sql", "Other"),
                                    (5, "java", "Java"), (6, "spark", "Spark"), (7, "rust", "Rust")],
                                   "entry_id long, alias string, name string")
    rows = [([f" {x.upper()} " for x in offer] + [None, " "], None) for offer in offers] + [([], []), (None, [" "])]
    asked = spark.createDataFrame(rows, "skills_languages array<string>, skills_frameworks array<string>")
    for known in (["SQL", "Excel"], []):
        column = F.array(*map(F.lit, known)).cast("array<string>")
        plan = learning_plan(skill_gaps(asked, skills, column)).orderBy("step").collect()
        assert [tuple(r) for r in plan] == planned_by_hand(offers, set(known))
    assert learning_plan(skill_gaps(asked.limit(0), skills, column)).count() == 0


def test_scores_follow_the_word_that_decides_them(spark):
    rng = random.Random(7)
    filler = [f"word{i}" for i in range(60)]

    def offer(i):
        special = i % 4 == 0
        title = " ".join(rng.sample(filler, 3) + ["Arquitecto"] * special)
        return f"o{i:03}", title, " ".join(rng.sample(filler, 30)), 9.0 if special else 1.0

    known = spark.createDataFrame([offer(i) for i in range(200)],
                                  "id_offer string, job_title string, offer_description string, score double")
    waiting = known.select(F.concat(F.lit("w"), "id_offer").alias("id_job"), "job_title", "offer_description", "score") \
        .union(spark.createDataFrame([("none", None, None, None)], "a string, b string, c string, d double"))
    model = learn_scores(known)
    assert model.error < 0.5 * model.median_error
    rows = triage(waiting.drop("score"), model).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 202))
    assert rows == sorted(rows, key=lambda r: (-r.expected_score, r.id_job))
    means = {special: [r.expected_score for r in rows if r.id_job != "none" and (int(r.id_job[2:]) % 4 == 0) == special]
             for special in (True, False)}
    assert sum(means[True]) / len(means[True]) - sum(means[False]) / len(means[False]) >= 4
    nothing = triage(waiting.drop("score"), learn_scores(known.limit(0))).collect()
    assert {r.expected_score for r in nothing} == {None} and len(nothing) == 201


def test_check_constraints(spark, tmp_path):
    tables = {
        "people": spark.createDataFrame([(1, "a", None), (2, "a", 9), (3, None, 1), (4, None, 9)],
                                        "id long, name string, boss long"),
        "empty": spark.createDataFrame([], "id long"),
    }
    rules = [Rule("people", "unique", ("name",)), Rule("people", "unique", ("name", "boss")),
             Rule("people", "reference", ("boss",), ("people", "id")), Rule("people", "required", ("name",)),
             Rule("empty", "unique", ("id",))]
    found = {tuple(r)[:3]: (r.n_rows, r.n_broken) for r in check_constraints(tables, rules, f"{tmp_path}/x").collect()}
    assert found == {("people", "unique", "name"): (4, 2), ("people", "unique", "name, boss"): (4, 0),
                     ("people", "reference", "boss"): (4, 2), ("people", "required", "name"): (4, 2),
                     ("empty", "unique", "id"): (0, 0)}
    aside = spark.read.parquet(f"{tmp_path}/x").collect()
    assert Counter(r.kind for r in aside) == {"unique": 2, "reference": 2, "required": 2}
    assert {json.loads(r.row)["id"] for r in aside if r.kind == "reference"} == {2, 4}
    assert len(SILVER_RULES) == 16


def test_language_detectors_agree_on_plain_sentences(spark):
    texts = {
        "de": "Wir suchen eine erfahrene Fachkraft für die Entwicklung unserer Software und bieten flexible Arbeitszeiten.",
        "en": "We are looking for an engineer who works with our team on the growth of the platform.",
        "es": "Buscamos una persona con experiencia en el desarrollo de aplicaciones que quiera crecer en nuestra empresa.",
        "fr": "Nous recherchons une personne expérimentée pour le développement de nos outils et le suivi des équipes.",
        "pt": "Procuramos uma pessoa com experiência em gestão de projetos para trabalhar em nossa equipe de inovação.",
    }
    rows = spark.createDataFrame([*texts.items(), (None, None), (None, "kurz")], "lang string, text string")
    found = rows.select("lang", word_vote(F.col("text")), letter_vote(F.col("text")), ending_vote(F.col("text"))).collect()
    assert all(r[1] == r.lang and r[2] == r.lang for r in found)
    assert all(r[3] is None for r in found if r.lang is None)
