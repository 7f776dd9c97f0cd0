"""Reading staged enrichment documents: typed fields, list fields, validated model outputs and relevancy totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions import documents as D
from vacantia.functions.text import is_valid_company, strip_ws

# The six list fields of an enrichment state, with the silver column each one fills.
LIST_FIELDS = [
    ("spoken_languages_required", "offer_languages"),
    ("related_job_titles", "alternative_job_titles"),
    ("skills_languages", "skills_languages"),
    ("skills_framework", "skills_frameworks"),
    ("skills_aptitudes", "skills_aptitudes"),
    ("skills_soft", "skills_soft"),
]
# The seven sub-scores of score_details.
SCORE_FIELDS = ["score_job", "score_skills", "score_language", "score_seniority", "score_work_mode", "score_company",
                "score_location"]
# Relevancy weights of the sub-scores.
RELEVANCY_WEIGHTS = {
    "score_skills": 0.25, "score_job": 0.20, "score_language": 0.20, "score_seniority": 0.15,
    "score_location": 0.15, "score_company": 0.03, "score_work_mode": 0.02,
}
SENIORITY_LEVELS = ["junior", "mid", "senior", "unknown"]
CONTRACT_TYPES = ["internship", "fulltime", "parttime", "freelance", "unknown"]
# Text values read as a true remote flag (after trimming, any case).
REMOTE_TRUE_TEXT = ["true", "1", "yes", "vrai"]


def with_doc(staged: DataFrame) -> DataFrame:
    """Add the parsed `doc` VARIANT column for raw_result."""
    return staged.withColumn("doc", D.parse_doc("raw_result"))


def parse_staging_documents(staged: DataFrame) -> DataFrame:
    """Scalar fields of each staged document, typed; missing or unusable values are NULL."""
    d = F.col("doc")
    return with_doc(staged).select(
        "id_offer", "llm_model",
        F.col("collected_at").alias("staged_at"),
        D.get_timestamp(d, "$.collected_at").alias("offer_collected_at"),
        D.get_timestamp(d, "$.published_at").alias("published_at"),
        D.get_string(d, "$.job_title").alias("job_title"),
        D.get_string(d, "$.company_name").alias("company_name"),
        D.get_string(d, "$.city").alias("city"),
        D.get_string(d, "$.country").alias("country"),
        D.get_double(d, "$.lat").alias("lat"),
        D.get_double(d, "$.lon").alias("lon"),
        D.get_string(d, "$.offer_url").alias("offer_url"),
        D.get_string(d, "$.seniority").alias("seniority"),
        D.get_double(d, "$.score_relevancy").alias("score_relevancy"),
        F.coalesce(D.get_bigint(d, "$.id_prompt_user_profile"), D.get_bigint(d, "$.id_prompt")).alias("id_prompt"),
    )


def coerce_json_arrays(staged: DataFrame) -> DataFrame:
    """The six list fields as clean text arrays, whatever JSON shape the enrichment wrote."""
    d = F.col("doc")
    return with_doc(staged).select(
        "id_offer", "collected_at",
        *[D.text_array(d, f"$.{src}").alias(dst) for src, dst in LIST_FIELDS],
    )


def clamp_score(c):
    return F.when(c.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(10.0), c)))


def remote_flag(doc):
    """True only for JSON true, the number 1, or the text true / 1 / yes / vrai (trimmed, any case)."""
    v = D.field(doc, "$.is_remote")
    t = D.vtype(v)
    text = F.lower(strip_ws(F.try_variant_get(v, "$", "string")))
    return F.coalesce(
        F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(D.is_number(v), F.try_variant_get(v, "$", "double") == 1.0)
        .when(t == "STRING", text.isin(*REMOTE_TRUE_TEXT)),
        F.lit(False))


def vocabulary(c, allowed):
    norm = F.lower(strip_ws(c))
    return F.when(norm.isin(*allowed), norm).otherwise(F.lit("unknown"))


def validate_extractions(staged: DataFrame) -> DataFrame:
    """Model outputs coerced: scores clamped to 0-10 (NULL if unusable), remote as a strict flag, seniority and
    contract kept only inside their vocabularies."""
    d = F.col("doc")
    return with_doc(staged).select(
        "id_offer", "collected_at",
        *[clamp_score(D.get_double(d, f"$.score_details.{s}")).alias(s) for s in SCORE_FIELDS],
        clamp_score(D.get_double(d, "$.score_relevancy")).alias("score_relevancy"),
        remote_flag(d).alias("is_remote"),
        vocabulary(D.get_string(d, "$.seniority"), SENIORITY_LEVELS).alias("seniority"),
        vocabulary(D.get_string(d, "$.contract_type"), CONTRACT_TYPES).alias("contract_type"),
    )


def valid_company(staged: DataFrame) -> DataFrame:
    """Each staged row's company name and whether it is usable."""
    return with_doc(staged).select(
        "id_offer", "collected_at",
        D.get_string(F.col("doc"), "$.company_name").alias("company_name"),
    ).withColumn("valid", is_valid_company("company_name"))


def weighted_total(weights: dict[str, float] | None = None):
    """Weighted mean of the non-NULL sub-scores with the weights renormalised, rounded half up to 2 decimals."""
    weights = weights or RELEVANCY_WEIGHTS
    num = sum(F.coalesce(F.col(k) * F.lit(w), F.lit(0.0)) for k, w in weights.items())
    den = sum(F.when(F.col(k).isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for k, w in weights.items())
    ratio = F.try_divide(num, F.when(den > 0, den))
    return F.round(ratio.cast("decimal(38,12)"), 2).cast("double")


def weighted_relevancy(relevancy: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Each relevancy row's recomputed total."""
    return relevancy.select("id_offer", "collected_at", weighted_total(weights).alias("score_total"))


def newest_profile(profiles: DataFrame):
    """The newest profile (greatest created_at, then id_prompt) as one struct value, from a scalar subquery; the
    profile table is tiny (one row per saved profile version)."""
    return profiles.agg(F.max_by(F.struct("id_prompt", "prompt"), F.struct("created_at", "id_prompt"))).scalar()


def attach_profile(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each offer with the newest profile's id and text; raises an error when no profile exists."""
    p = newest_profile(profiles)
    checked = F.when(p.isNull(), F.raise_error(F.lit("no user profile to score offers against"))).otherwise(p)
    return offers.withColumn("_profile", checked).select(
        "*", F.col("_profile.id_prompt").alias("id_prompt"), F.col("_profile.prompt").alias("prompt")).drop("_profile")
