"""Recorded language-model replies turned into one enriched state per offer.

A reply may wrap its JSON answer in chatter or code fences, break off, or leave out fields. An answer counts only if it
is one JSON object with every field of its task in an allowed form; what has no such answer must be asked again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions import documents as D
from vacantia.operators import staging as stg

SKILL_LISTS = ["skills_languages", "skills_framework", "skills_aptitudes", "skills_soft", "related_job_titles"]
TASKS = ["attributes", "relevancy", "skills"]


def answer_object(reply: Column) -> Column:
    """The text from the first '{' to the last '}' as a VARIANT if it is exactly one JSON object, else NULL.

    It is read as the first of two elements, the other being 0: text after the object's end breaks that form."""
    start, from_end = F.instr(reply, "{"), F.instr(F.reverse(reply), "}")
    answer = F.substring(reply, start, F.length(reply) - from_end - start + 2)
    pair = F.try_parse_json(F.when((start > 0) & (from_end > 0), F.concat(F.lit("["), answer, F.lit(",0]"))))
    whole = (F.try_variant_get(pair, "$[1]", "int") == 0) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def _is_text(v: Column) -> Column:
    return D.vtype(v) == "STRING"


def _is_text_list(v: Column) -> Column:
    return D.vtype(v).startswith("ARRAY") & F.forall(F.try_variant_get(v, "$", "array<variant>"), _is_text)


def _all(checks: list[Column]) -> Column:
    """True if every check holds; a field that is missing gives NULL, which doesn't hold."""
    return F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(False))


def usable_answers(doc: Column) -> dict[str, Column]:
    """For each task, the answer's typed fields as a struct, or NULL where a field is missing or has another form."""
    def at(name: str) -> Column:
        return D.field(doc, f"$.{name}")

    def null_or(v: Column, check: Column) -> Column:
        return F.is_variant_null(v) | check

    def word_of(name: str, allowed: list[str]) -> Column:
        return _is_text(at(name)) & D.get_string(doc, f"$.{name}").isin(*allowed)

    remote, spoken = at("is_remote"), at("spoken_languages_required")
    attributes = _all([
        word_of("seniority", stg.SENIORITY_LEVELS), word_of("contract_type", stg.CONTRACT_TYPES),
        null_or(remote, D.vtype(remote).isin("BOOLEAN", "STRING")), null_or(spoken, _is_text_list(spoken))])
    scores = [null_or(at(s), D.is_number(at(s)) | _is_text(at(s))) for s in stg.SCORE_FIELDS]
    return {
        "attributes": F.when(attributes, F.struct(
            D.get_string(doc, "$.seniority").alias("seniority"),
            D.get_string(doc, "$.contract_type").alias("contract_type"), stg.remote_flag(doc).alias("is_remote"),
            D.text_array(doc, "$.spoken_languages_required").alias("spoken_languages_required"))),
        "skills": F.when(_all([_is_text_list(at(s)) for s in SKILL_LISTS]),
                         F.struct(*[D.text_array(doc, f"$.{s}").alias(s) for s in SKILL_LISTS])),
        "relevancy": F.when(_all([*scores, _is_text(at("explanation"))]), F.struct(
            *[stg.clamp_score(D.get_double(doc, f"$.{s}")).alias(s) for s in stg.SCORE_FIELDS],
            D.get_string(doc, "$.explanation").alias("explanation"))),
    }


def replied_states(replies: DataFrame) -> DataFrame:
    """One state per offer from its newest usable reply to each task, and the tasks without one in `ask_again`.

    One shuffle by offer; each map task first keeps its newest answer per offer and task."""
    read = replies.withColumn("doc", F.when(F.col("http_status") == 200, answer_object(F.col("reply"))))
    answers = read.select("id_offer", "replied_at", "reply_id", *[
        F.when(F.col("task") == task, answer).alias(task) for task, answer in usable_answers(F.col("doc")).items()])
    newest = answers.groupBy("id_offer").agg(*[
        F.max_by(task, F.when(F.col(task).isNotNull(), F.struct("replied_at", "reply_id"))).alias(task)
        for task in TASKS])
    nothing = F.array().cast("array<string>")
    return newest.select(
        "id_offer", "attributes.seniority", "attributes.contract_type", "attributes.is_remote",
        F.coalesce("attributes.spoken_languages_required", nothing).alias("spoken_languages_required"),
        *[F.coalesce(f"skills.{s}", nothing).alias(s) for s in SKILL_LISTS],
        *[F.col(f"relevancy.{s}") for s in stg.SCORE_FIELDS], "relevancy.explanation",
        F.array_compact(F.array(*[F.when(F.col(task).isNull(), F.lit(task)) for task in TASKS])).alias("ask_again"),
    ).withColumn("score_relevancy", stg.weighted_total())
