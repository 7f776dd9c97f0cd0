"""In which order to learn missing skills, so that each step opens the most further offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.text import strip_ws
from vacantia.session import checkpoint_dir

PLAN_SCHEMA = "step bigint, skill string, n_asking bigint, n_opened bigint, n_open bigint"


def skill_names(skills: DataFrame) -> Column:
    """The skill lexicon as one map value, from lower-case alias to name (that of the smallest entry_id)."""
    names = skills.where("alias IS NOT NULL").groupBy(F.lower("alias").alias("alias")).agg(
        F.min_by("name", "entry_id").alias("name"))
    return names.agg(F.map_from_entries(F.collect_list(F.struct("alias", "name")))).scalar()


def skill_gaps(requirements: DataFrame, skills: DataFrame, known: Column) -> DataFrame:
    """(missing, n): how many offers ask for the same skills beyond the `known` names. Offers that ask for no language
    and no framework are left out; an empty list stands for offers that are open already."""
    asked = F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in ("skills_languages", "skills_frameworks")])
    words = F.filter(F.transform(asked, lambda x: F.lower(strip_ws(x))), lambda x: x != "")
    named = requirements.select(words.alias("words"), skill_names(skills).alias("names"), known.alias("known")) \
        .where(F.size("words") > 0) \
        .select(F.transform("words", lambda x: F.coalesce(F.try_element_at("names", x), x)).alias("asked"), "known")
    missing = F.array_sort(F.array_except("asked", F.coalesce("known", F.array().cast("array<string>"))))
    return named.groupBy(missing.alias("missing")).agg(F.count("*").alias("n"))


def learning_plan(gaps: DataFrame) -> DataFrame:
    """One row per step: the skill learned, the offers that ask for it, those it opens, and all that are open then.

    Ties go to the skill that most offers ask for, then to the smallest name. Each step is one pass over the distinct
    gaps. Once every offer lacks at most one skill, no step changes another's worth and the rest is ranked at once.
    """
    spark = gaps.sparkSession
    checkpoint_dir(spark)
    gaps = gaps.checkpoint()
    n_open = gaps.where(F.size("missing") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    steps: list[tuple] = []
    while True:
        learned = F.array(*[F.lit(step[1]) for step in steps]).cast("array<string>")
        last = F.size("rest") == 1
        worth = gaps.select(F.array_except("missing", learned).alias("rest"), "n") \
            .select(F.explode("rest").alias("skill"), last.alias("last"), "n").groupBy("skill").agg(
                F.sum("n").alias("n_asking"), F.sum(F.when(F.col("last"), F.col("n")).otherwise(0)).alias("n_opened"),
                F.bool_or(~F.col("last")).alias("shared"))
        best = worth.agg(F.min(F.struct(-F.col("n_opened"), -F.col("n_asking"), "skill")), F.bool_or("shared")).first()
        if not best[1]:
            break
        opened, asking, skill = best[0]
        n_open -= opened
        steps.append((len(steps) + 1, skill, -asking, -opened, n_open))
    order = Window.orderBy(F.desc("n_opened"), F.desc("n_asking"), "skill")  # one row per skill name
    rest = worth.select((F.row_number().over(order) + len(steps)).cast("bigint").alias("step"), "skill", "n_asking",
                        "n_opened", (F.sum("n_opened").over(order) + n_open).alias("n_open"))
    return spark.createDataFrame(steps, PLAN_SCHEMA).union(rest)
