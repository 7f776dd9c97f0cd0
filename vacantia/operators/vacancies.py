"""One vacancy, many postings: offers that share an id, a link, or employer, title and city are grouped, link by link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.text import clean_location, is_valid_company, strip_ws
from vacantia.session import checkpoint_dir


def plain_form(text: Column) -> Column:
    """Lower case, no outer white space, inner white space as one space; NULL if nothing is left."""
    form = F.regexp_replace(F.lower(strip_ws(text)), r"(?U)\s+", " ")
    return F.when(form != "", form)


def smallest_linked(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, root): for each node of the links (a, b), the smallest node that it is linked to, however long the chain.

    Each round ties the larger neighbours of every node to the smallest one around it, then the smaller ones. Chains
    shrink by a constant factor per round, and no task needs to hold a whole group. Rounds are written to the shared
    checkpoint folder, so a lost machine costs one round at most.
    """
    checkpoint_dir(links.sparkSession)

    def down(a: Column, b: Column) -> list[Column]:
        return [F.greatest(a, b).alias("high"), F.least(a, b).alias("low")]

    tied = links.select(*down(F.col("a"), F.col("b"))).where("high != low").distinct().checkpoint()
    seen = None
    for _ in range(max_rounds):
        around = tied.select("high", "low").union(tied.select("low", "high")).toDF("node", "other")
        least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = around.where("other > node").join(least, "node").select(F.col("other").alias("high"),
                                                                         F.col("least").alias("low")).distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        tied = (larger.join(lowest, "high").select(*down(F.col("low"), F.col("lowest"))).where("high != low")
                .union(lowest).distinct().checkpoint())
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            return tied.toDF("node", "root")
        seen = now
    raise RuntimeError(f"links did not settle in {max_rounds} rounds")


def shared_traits(offers: DataFrame) -> DataFrame:
    """(id_job, trait): what links an offer to others, its link and its employer, title and city together."""
    company = F.when(is_valid_company("company"), plain_form(F.col("company")))
    title, city = plain_form(F.col("job_title")), plain_form(clean_location("city"))
    url = F.when(strip_ws("offer_url") != "", F.array("offer_url"))
    place = F.when(company.isNotNull() & title.isNotNull() & city.isNotNull(), F.array(company, title, city))
    return offers.select("id_job", F.explode(F.array_compact(F.array(url, place))).alias("trait")).distinct()


def merge_postings(offers: DataFrame) -> DataFrame:
    """Each offer id with its vacancy (the smallest id in it), and the vacancy's postings, sources and first sight.

    A trait that a third of all offers share costs one link per offer, to the smallest id that has it."""
    traits = shared_traits(offers)
    first = traits.groupBy("trait").agg(F.min("id_job").alias("first"))
    links = traits.join(first, "trait").where("id_job != first").select(F.col("id_job").alias("a"),
                                                                        F.col("first").alias("b"))
    postings = offers.groupBy("id_job", "api_source").agg(F.min("collected_at").alias("seen"))
    roots = smallest_linked(links).withColumnRenamed("node", "id_job")
    member = postings.join(roots, "id_job", "left").withColumn("vacancy_id", F.coalesce("root", "id_job"))
    vacancies = member.groupBy("vacancy_id").agg(
        F.count_distinct("id_job").alias("n_postings"), F.count_distinct("api_source").alias("n_sources"),
        F.min("seen").alias("first_collected_at"))
    return member.select("id_job", "vacancy_id").distinct().join(vacancies, "vacancy_id").select(
        "id_job", "vacancy_id", "n_postings", "n_sources", "first_collected_at")
