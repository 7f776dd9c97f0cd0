"""Relevancy of offers to a job seeker's profile: seven 0-10 criteria, an explanation, and the weighted total.

A profile is free text in Spanish, English or Portuguese. Nothing depends on its sentences: each criterion looks for
the offer's own words (title, skills, places) or for fixed keywords in it. What the profile says is read once
(`profile_facts`) and rides along every offer as a column, so the offer table is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.text import alnum_words, is_valid_company, once
from vacantia.operators.enrichment import (ACCENTED, LANGUAGE_NAMES, PLAIN, asked_languages, has_words, plain_words,
                                            seniority_from_title)
from vacantia.operators.languages import word_vote
from vacantia.operators.recovery import AGENCY_NAMES
from vacantia.operators.staging import weighted_total

# Score of the level that a profile states for a language that an offer asks for. A language named without a level
# counts as a working one.
LANGUAGE_LEVEL_SCORES = {"c2": 10.0, "c1": 10.0, "b2": 7.5, "b1": 3.0, "a2": 3.0, "a1": 1.0}
NAMED_LANGUAGE_SCORE = 7.5
NATIVE = "native|nativo|nativa|materno|materna|bilingual|bilingue"
# Words that state a level of experience in a profile, beyond those of offer titles.
PROFILE_LEVELS = [("mid", ["mid level", "mid-level", "intermediate level"]),
                  ("junior", ["entry level", "recien titulado"])]
LEVELS = {"junior": 0, "mid": 1, "senior": 2}
# Words of the work modes in a profile, and title words that name no profession.
REMOTE, ONSITE = ["remoto", "remota", "remote", "home office"], ["presencial", "on-site", "onsite"]
HYBRID = ["hibrido", "hibrida", "híbrido", "híbrida", "hybrid"]
CRITERIA = ["score_job", "score_skills", "score_location", "score_language", "score_seniority", "score_work_mode",
            "score_company"]


def profile_level(profile: Column) -> Column:
    """Seniority that a profile states, or 'unknown'."""
    level = F.when(F.lit(False), F.lit(""))
    for name, words in PROFILE_LEVELS:
        level = level.when(has_words(profile, words), F.lit(name))
    return F.coalesce(level, seniority_from_title(profile))


def mentions(words: Column, name: Column) -> Column:
    """Whether the words (of `alnum_words`) hold the name as whole words, in any case; NULL where there is no name."""
    return once(alnum_words(name), lambda own: F.when(F.length(F.trim(own)) > 0, F.contains(words, own)))


def share_score(items: Column, words: Column) -> Column:
    """Ten times the share of the items that the words mention; NULL without items."""
    return F.when(F.size(items) > 0, F.round(
        10.0 * F.size(F.filter(items, lambda x: F.coalesce(mentions(words, x), F.lit(False)))) / F.size(items), 2))


def language_score(profile: Column, code: str) -> Column:
    """How well the profile's author speaks one language: 10 for a native, 0 where nothing speaks for it.

    The language that the profile is written in counts as a native one, unless a level is stated for it."""
    stops = F.regexp_replace(F.translate(F.lower(profile), ACCENTED, PLAIN), r"[,.;\n]+", " , ")
    words = F.concat(F.lit(" "), F.regexp_replace(stops, r"[^\p{L}\p{N},]+", " "), F.lit(" "))
    name = LANGUAGE_NAMES[code].replace(" ", "|")
    level = F.regexp_extract(words, rf" (?:{name}) (?:(?:nivel|level) )?([abc][12]) ", 1)
    known = F.create_map(*[F.lit(x) for pair in LANGUAGE_LEVEL_SCORES.items() for x in pair])
    native = words.rlike(rf" (?:(?:{NATIVE}) (?:{name})|(?:{name}) (?:{NATIVE})) ") | (word_vote(profile) == code)
    return F.coalesce(F.try_element_at(known, level), F.when(native, 10.0),
                      F.when(words.rlike(rf" (?:{name}) "), NAMED_LANGUAGE_SCORE).otherwise(0.0))


def profile_facts(profile: Column) -> Column:
    """All that the criteria need to know of a profile, as one struct: its words (with and without accents), the level
    that it states, how well its author speaks each language, and the work modes that it names."""
    spoken = F.create_map(*[x for code in LANGUAGE_NAMES for x in (F.lit(code), language_score(profile, code))])
    return F.struct(
        alnum_words(profile).alias("words"), alnum_words(plain_words(profile)).alias("plain"),
        profile_level(profile).alias("level"), spoken.alias("spoken"), has_words(profile, REMOTE).alias("remote"),
        has_words(profile, HYBRID).alias("hybrid"), has_words(profile, ONSITE).alias("onsite"))


def newest_profile_facts(profiles: DataFrame) -> Column:
    """The facts of the newest profile, as a scalar subquery that reads the profile once for all offers."""
    newest = profiles.agg(F.max_by("prompt", F.struct("created_at", "id_prompt")).alias("prompt"))
    return newest.select(profile_facts(F.col("prompt"))).scalar()


def location_score(profile: Column) -> Column:
    """Remote work or the offer's city in the profile, then its country; the raw location only if both are missing."""
    stated = F.col("city").isNotNull() | F.col("country_name").isNotNull()
    parts = F.filter(F.split(plain_words(F.regexp_replace("location_raw", r"[,;/|()-]+", " ; ")), " "),
                     lambda word: F.length(word) >= 4)
    somewhere = F.exists(parts, lambda word: mentions(profile["plain"], word))
    return (F.when(F.col("remote") | mentions(profile["words"], F.col("city")), 10.0)
            .when(mentions(profile["words"], F.col("country_name")), 6.0).when(stated, 0.0)
            .when(F.size(parts) > 0, F.when(somewhere, 6.0).otherwise(0.0)))


def score_columns(profile: Column) -> dict[str, Column]:
    """The seven criteria, given the facts of a profile; NULL where the profile or the offer says nothing about one."""
    title = F.filter(F.split(F.trim(alnum_words("job_title")), " "), lambda w: (F.length(w) >= 4) & ~w.rlike(r"^\d+$"))
    level, wanted = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair]), profile["level"]
    apart = F.abs(F.try_element_at(level, wanted) - F.try_element_at(level, seniority_from_title("job_title")))
    asked = asked_languages(F.concat_ws(" ", "job_title", "offer_description"))
    remote, modes = F.col("remote"), (profile["remote"], profile["hybrid"], profile["onsite"])
    fits = (modes[0] & remote) | modes[1] | (modes[2] & ~remote)
    valid_name = F.when(is_valid_company("company"), F.col("company"))
    usual = F.coalesce(F.col("contract"), F.lit("unknown")).isin("fulltime", "unknown")
    return {
        "score_job": share_score(title, profile["words"]),
        "score_skills": share_score(F.coalesce("skills", F.array().cast("array<string>")), profile["words"]),
        "score_location": location_score(profile),
        "score_language": F.array_min(F.transform(asked, lambda code: F.try_element_at(profile["spoken"], code))),
        "score_seniority": F.when(apart == 0, 10.0).when(apart == 1, 5.0).when(apart == 2, 0.0),
        "score_work_mode": F.when(modes[0] | modes[1] | modes[2], F.when(fits & usual, 10.0).when(fits | usual, 5.0)
                                  .otherwise(0.0)),
        "score_company": F.when(mentions(profile["words"], valid_name), 10.0).when(valid_name.rlike(AGENCY_NAMES), 3.0)}


def score_offers(offers: DataFrame, profile: Column) -> DataFrame:
    """Offers scored against the text of a profile, which is read anew for every offer."""
    return score_by_facts(offers, profile_facts(profile))


def score_by_facts(offers: DataFrame, facts: Column) -> DataFrame:
    """Offers with the seven scores, the explanation and the weighted total. Expects columns job_title,
    offer_description, company, skills (canonical names), location_raw, city, country_name, remote and contract."""
    scored = offers.withColumn("_facts", facts).withColumns(score_columns(F.col("_facts"))).drop("_facts")
    names = [c.removeprefix("score_").replace("_", " ") for c in CRITERIA]
    parts = [F.concat(F.lit(f"{name} "), F.coalesce(F.col(c).cast("string"), F.lit("n/a")))
             for name, c in zip(names, CRITERIA)]
    return scored.withColumn("explanation", F.concat_ws(", ", *parts)).withColumn("score_relevancy", weighted_total())
