"""Dashboard and chat answers over the serving frame: rankings, facet lists, counts, map groups and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.dates import ts_lit, whole_days_between
from vacantia.functions.text import literal_contains_any, strip_ws
from vacantia.operators.filters import with_effective_at
from vacantia.operators.ranking import global_rank, top_n

# Skill arrays stacked by top_skills, with the category label each one carries.
SKILL_CATEGORIES = [("skills_languages", "Language"), ("skills_frameworks", "Framework"),
                    ("skills_aptitudes", "Aptitude"), ("skills_soft", "Soft skill")]
# Language placeholders ignored by language_share (compared after trimming, any case).
LANGUAGE_PLACEHOLDERS = ["", "none", "nan"]


def top_skills(serving: DataFrame, limit: int = 15) -> DataFrame:
    """Most mentioned skills by (keyword, category); every element counts, repeats within an offer included."""
    stacked = serving.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("category"), F.col(c).alias("items")) for c, label in SKILL_CATEGORIES
    ])).alias("s")).select("s.category", F.explode("s.items").alias("raw"))
    kw = stacked.select(F.lower(strip_ws("raw")).alias("keyword"), "category").where(
        F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    counts = kw.groupBy("keyword", "category").agg(F.count(F.lit(1)).alias("mentions"))
    order = [F.col("mentions").desc(), F.col("keyword").asc(), F.col("category").asc()]
    return top_n(counts, order, limit).select("rank", "keyword", "category", "mentions")


def facet_options(serving: DataFrame) -> DataFrame:
    """(facet, value) pairs offered by the filter widgets, plus integer score bounds ('0' and '10' when unscored)."""
    single = {"contract": "contract_type", "city": "city", "seniority": "seniority", "company": "company_name",
              "country": "country_full"}

    def choice(facet: str, value: Column) -> Column:
        return F.struct(F.lit(facet).alias("facet"), value.alias("value"))
    keywords = F.transform("all_keywords", lambda x: choice("keyword", F.nullif(F.lower(strip_ws(x)), F.lit(""))))
    facets = F.concat(F.array(*[choice(facet, F.col(c)) for facet, c in single.items()]),
                      F.transform(F.coalesce("offer_languages_full", F.array().cast("array<string>")),
                                  lambda x: choice("language", x)),
                      F.coalesce(keywords, F.array().cast("array<struct<facet:string,value:string>>")))
    values = serving.select(F.explode(facets).alias("f")).select("f.*").where("value is not null").distinct()
    bounds = serving.agg(
        F.coalesce(F.floor(F.min("score_relevancy")), F.lit(0)).cast("bigint").cast("string").alias("score_min"),
        F.coalesce(F.ceil(F.max("score_relevancy")), F.lit(10)).cast("bigint").cast("string").alias("score_max"))
    bound_rows = bounds.select(F.explode(F.array(
        F.struct(F.lit("score_min").alias("facet"), F.col("score_min").alias("value")),
        F.struct(F.lit("score_max").alias("facet"), F.col("score_max").alias("value")))).alias("b")).select("b.facet", "b.value")
    return values.unionByName(bound_rows)


def headline_counts(filtered: DataFrame, serving: DataFrame) -> DataFrame:
    """Offers and distinct companies after the filter and overall, in one row.

    Both frames are counted per company first, so each is read once and only counts are shuffled."""
    one, none = F.lit(1).alias("n"), F.lit(0).alias("n")
    rows = (filtered.select("company_name", one, none.alias("of_all"))
            .union(serving.select("company_name", none, one.alias("of_all"))))
    by_company = rows.groupBy("company_name").agg(F.sum("n").alias("n"), F.sum("of_all").alias("of_all"))
    named = F.col("company_name").isNotNull()
    return by_company.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("offers_filtered"),
        F.count_if(named & (F.col("n") > 0)).alias("companies_filtered"),
        F.coalesce(F.sum("of_all"), F.lit(0)).alias("offers_total"),
        F.count_if(named & (F.col("of_all") > 0)).alias("companies_total"))


def map_groups(serving: DataFrame, label_size: int = 8, with_ids: bool = True) -> DataFrame:
    """Offers grouped by exact coordinates: count, mean score, a label of the first `label_size` offers by job_id and,
    optionally, every job_id of the group.

    The label is built from a bounded top-k per group (a window with a partial limit before the shuffle), so a
    crowded coordinate such as a city centre never gathers more than `label_size` titles in one task. The id list is
    the only unbounded part; pass `with_ids=False` to leave it out.
    """
    located = serving.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    keys = ["latitude", "longitude"]
    stats = located.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_offers"),
                                       F.avg("score_relevancy").alias("mean_score"),
                                       (F.array_join(F.sort_array(F.collect_list("job_id")), ",") if with_ids
                                        else F.lit(None).cast("string")).alias("job_ids"))
    w = Window.partitionBy(*keys).orderBy("job_id")
    firsts = (located.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= label_size)
              .groupBy(*keys)
              .agg(F.sort_array(F.collect_list(F.struct("job_id", F.concat_ws(" - ", F.coalesce("job_title", F.lit("None")),
                                                                             "company_name").alias("t")))).alias("_l")))
    out = stats.join(firsts, keys).withColumn(
        "label", F.concat(F.array_join(F.col("_l.t"), "; "),
                          F.when(F.col("n_offers") > label_size, F.lit("; ...")).otherwise(F.lit(""))))
    return out.select("latitude", "longitude", "n_offers", "job_ids", "mean_score", "label")


def selection_extent(serving: DataFrame, selected: DataFrame) -> DataFrame:
    """Centre (mean over distinct locations) and span (larger of latitude and longitude range) of the locations of
    the selected offers; one row, all NULL when none is located."""
    locs = (serving.join(selected.select(F.col(selected.columns[0]).alias("job_id")), "job_id", "left_semi")
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("latitude", "longitude").distinct())
    return locs.agg(F.avg("latitude").alias("centre_lat"), F.avg("longitude").alias("centre_lon"),
                    F.greatest(F.max("latitude") - F.min("latitude"),
                               F.max("longitude") - F.min("longitude")).alias("span"))


def largest_map_group_ids(serving: DataFrame) -> DataFrame:
    """The job_ids of the map group with the most offers (ties by latitude, then longitude)."""
    located = serving.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    top = (located.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "latitude", "longitude").limit(1))
    return located.join(top, ["latitude", "longitude"], "left_semi").select("job_id")


def fold_small(counts: DataFrame, label_col: str, count_col: str, threshold: float = 0.01) -> DataFrame:
    """Fold groups whose count is strictly below threshold x total into one 'Other' row (absent if none)."""
    total = counts.agg(F.sum(count_col)).scalar()
    small = F.col(count_col) < F.lit(threshold) * total
    labelled = counts.withColumn(label_col, F.when(small, F.lit("Other")).otherwise(F.col(label_col)))
    return labelled.groupBy(label_col).agg(F.sum(count_col).cast("bigint").alias(count_col))


def country_share(serving: DataFrame, threshold: float = 0.01) -> DataFrame:
    counts = (serving.where(F.col("country_full").isNotNull())
              .groupBy(F.col("country_full").alias("country")).agg(F.count(F.lit(1)).alias("n_offers")))
    return fold_small(counts, "country", "n_offers", threshold)


def language_share(serving: DataFrame, threshold: float = 0.01) -> DataFrame:
    lang = serving.select(F.explode("offer_languages_full").alias("language"))
    kept = lang.where(F.col("language").isNotNull()
                      & ~F.lower(strip_ws("language")).isin(*LANGUAGE_PLACEHOLDERS))
    counts = kept.groupBy("language").agg(F.count(F.lit(1)).alias("mentions"))
    return fold_small(counts, "language", "mentions", threshold)


def seniority_counts(serving: DataFrame) -> DataFrame:
    return (serving.where(F.col("seniority").isNotNull())
            .groupBy("seniority").agg(F.count(F.lit(1)).alias("n_offers")))


def company_directory(filtered: DataFrame) -> DataFrame:
    """Per company: offer count, the website of its smallest-id offer that has one, and where it hires."""
    joined = F.array_join(F.array_sort(F.collect_set("city")), ", ")
    agg = filtered.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.min_by("website", F.when(F.col("website").isNotNull(), F.col("job_id"))).alias("website"),
        joined.alias("cities"),
        F.array_join(F.array_sort(F.collect_set("country_full")), ", ").alias("countries"))
    ranked = global_rank(agg, [F.col("n_offers").desc(), F.col("company_name").asc()])
    return ranked.select("rank", "company_name", "n_offers", "website", "cities", "countries")


def pool_summary(serving: DataFrame) -> DataFrame:
    """(metric, item, value) rows: counts, mean score, remote split, seniority counts and the leading countries,
    cities and companies."""
    totals = serving.agg(
        F.count(F.lit(1)).cast("double").alias("offers"),
        F.countDistinct("company_name").cast("double").alias("companies"),
        F.round(F.avg("score_relevancy"), 2).alias("mean_score"),
        F.count_if(F.col("is_remote")).cast("double").alias("remote"),
        F.count_if(~F.col("is_remote")).cast("double").alias("onsite"))
    scalars = totals.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit("").alias("item"), F.col(m).alias("value"))
        for m in ["offers", "companies", "mean_score", "remote", "onsite"]])).alias("r")).select("r.*")

    # How many leading items each metric shows; every seniority is listed.
    shown = {"seniority": ("seniority", None), "country": ("country_full", 3), "city": ("city", 3),
             "company": ("company_name", 5)}
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).alias("item"), F.lit(n).cast("int").alias("most"))
                      for m, (c, n) in shown.items()])
    counts = (serving.select(F.explode(items).alias("i")).select("i.*").where("item is not null")
              .groupBy("metric", "item", "most").agg(F.count("*").cast("double").alias("value")))
    place = F.row_number().over(Window.partitionBy("metric").orderBy(F.desc("value"), "item"))
    leaders = counts.withColumn("place", place).where("most is null or place <= most")
    return scalars.unionByName(leaders.select("metric", "item", "value"))


def top_offers(filtered: DataFrame, by: str = "score", ascending: bool = False, limit: int = 5,
               company: str | None = None) -> DataFrame:
    df = filtered if company is None else filtered.where(literal_contains_any("company_name", [company]))
    key = F.col("score_relevancy" if by == "score" else "collected_at")
    order = [key.asc_nulls_last() if ascending else key.desc_nulls_last(), F.col("job_id").asc()]
    return top_n(df, order, limit).select("rank", "job_id", "job_title", "company_name", "score_relevancy")


def top_companies(filtered: DataFrame, by: str = "count", ascending: bool = False, limit: int = 5) -> DataFrame:
    agg = filtered.groupBy("company_name").agg(F.count(F.lit(1)).alias("n_offers"),
                                               F.avg("score_relevancy").alias("mean_score"))
    key = F.col("n_offers" if by == "count" else "mean_score")
    order = [key.asc_nulls_last() if ascending else key.desc_nulls_last(), F.col("company_name").asc()]
    return top_n(agg, order, limit).select("rank", "company_name", "n_offers", "mean_score")


def offer_detail(serving: DataFrame, title: str, company: str) -> DataFrame:
    """The smallest-id offer whose title and company contain the given texts (case-insensitive, literal)."""
    m = serving.where(literal_contains_any("job_title", [title]) & literal_contains_any("company_name", [company]))
    first = m.orderBy("job_id").limit(1)
    return first.select("job_id", "job_title", "company_name", "score_relevancy", "explanation",
                        F.array_join(F.array_sort(F.array_distinct("all_keywords")), ", ").alias("keywords"))


def offer_listing(serving: DataFrame, as_of=None) -> DataFrame:
    """Listing columns: upper-cased language codes, sorted distinct keywords, effective date and a score band."""
    s = F.col("score_relevancy")
    df = with_effective_at(serving, as_of)
    return df.select(
        "job_id",
        F.array_join(F.transform(F.array_compact("offer_languages"), F.upper), ", ").alias("languages"),
        F.array_join(F.array_sort(F.array_distinct("all_keywords")), ", ").alias("keywords"),
        F.date_format("effective_at", "yyyy-MM-dd").alias("date"),
        F.when(s >= 7, "green").when(s >= 4, "orange").otherwise("red").alias("band"))


def sort_offers(serving: DataFrame, mode: str = "score_desc", selected: list[str] | None = None) -> DataFrame:
    """Rank 1..n: selected offers first, then the rest, each ordered by the mode with NULLs last, then job_id."""
    keys = {
        "score_desc": F.col("score_relevancy").desc_nulls_last(),
        "score_asc": F.col("score_relevancy").asc_nulls_last(),
        "company": F.col("company_name").asc_nulls_last(),
        "newest": F.col("collected_at").desc_nulls_last(),
    }
    sel = F.col("job_id").isin(*selected) if selected else F.lit(False)
    df = serving.select("job_id", "score_relevancy", "company_name", "collected_at",
                        F.when(sel, 0).otherwise(1).alias("_grp"))
    ranked = global_rank(df, [F.col("_grp").asc(), keys[mode], F.col("job_id").asc()])
    return ranked.select("job_id", "rank")


def effective_dates(offers: DataFrame, as_of=None) -> DataFrame:
    df = with_effective_at(offers, as_of)
    return df.select("id_offer", "effective_at",
                     whole_days_between(F.col("effective_at"), ts_lit(as_of)).alias("age_days"))


def table_fingerprint(offers: DataFrame) -> DataFrame:
    """Newest collected_at and row count: a change token that misses in-place updates."""
    return offers.agg(F.max("collected_at").alias("newest_collected_at"), F.count(F.lit(1)).alias("n_rows"))


def salary_estimates(offers: DataFrame) -> DataFrame:
    """Salary range and median per title and country, and per title and city, from the offers that state a salary.

    A missing bound takes the other's value. Amounts are never converted between periods or currencies."""
    def stated(c: str):
        return F.when((F.col(c) > 0) & ~F.isnan(c), F.col(c))
    low = F.coalesce(stated("salary_min"), stated("salary_max"))
    high = F.coalesce(stated("salary_max"), stated("salary_min"))
    title = F.lower(strip_ws(F.regexp_replace("job_title", r"Ref\. \d+$", "")))
    places = F.array(F.struct(F.lit("COUNTRY").alias("location_type"), F.lit(None).cast("string").alias("city")),
                     F.struct(F.lit("CITY").alias("location_type"), F.col("city").alias("city")))
    rows = offers.select(title.alias("title"), "country", "salary_period", low.alias("low"), high.alias("high"),
                         F.explode(places).alias("place")).where("low is not null")
    rows = rows.where("place.location_type = 'COUNTRY' or place.city is not null")
    return rows.groupBy("title", "place.location_type", "place.city", "country", "salary_period").agg(
        F.count("*").alias("salary_count"), F.min("low").alias("min_salary"), F.max("high").alias("max_salary"),
        F.percentile((F.col("low") + F.col("high")) / 2, F.lit(0.5)).alias("median_salary"))


def application_targets(offers: DataFrame, relevancy: DataFrame, companies: DataFrame, contacts: DataFrame,
                        min_score: float = 7.0) -> DataFrame:
    """Companies with a well-scored offer and an address of their own, best offer first."""
    from vacantia.operators.enrichment import names_company
    from vacantia.operators.gold import latest_offer_rows, latest_relevancy_per_offer

    scored = latest_relevancy_per_offer(relevancy).where(F.col("score_relevancy") >= min_score)
    passing = latest_offer_rows(offers).join(scored.select("id_offer", "score_relevancy"), "id_offer")
    best = F.min_by(F.struct("id_offer", "job_title", "score_relevancy"),
                    F.struct(-F.col("score_relevancy"), "id_offer"))
    offer = passing.groupBy("id_company").agg(best.alias("offer"), F.count("*").alias("n_offers"))
    own = contacts.select("email", "id_company", "confidence").join(companies.select("id_company", "company_name"),
                                                                    "id_company")
    own = own.where(names_company("email", "company_name"))
    first = F.struct(F.col("confidence").isNull(), -F.col("confidence"), "email")
    address = own.groupBy("id_company").agg(F.min_by(F.struct("email", "company_name"), first).alias("address"))
    rows = offer.join(address, "id_company").select("id_company", "address.*", "offer.*", "n_offers")
    ranked = global_rank(rows, [F.col("score_relevancy").desc(), F.col("id_company").asc()])
    return ranked.select("rank", "id_company", "company_name", "email", "id_offer", "job_title", "score_relevancy",
                         "n_offers")
