"""The dashboard's filters over the serving frame, and fuzzy keyword search."""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.dates import effective_at, ts_lit
from vacantia.functions.text import literal_contains_any, match_score
from vacantia.operators.ranking import global_rank


@dataclass
class FilterSpec:
    """A structured dashboard filter. Empty lists mean no restriction.

    `score_range=None` means the observed extent of the scores, [floor(min), ceil(max)]: every non-NULL score lies
    inside it, so only unscored offers drop. `contracts=None` / `seniorities=None` mean every observed non-NULL value,
    which drops offers whose value is NULL.
    """
    search: str = ""
    score_range: tuple[float, float] | None = None
    contracts: list[str] | None = None
    seniorities: list[str] | None = None
    cities: list[str] = field(default_factory=list)
    countries: list[str] = field(default_factory=list)
    languages: list[str] = field(default_factory=list)
    companies: list[str] = field(default_factory=list)
    remote: bool | None = None
    max_days: int | None = 30


def filter_score(offers: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Inclusive score range; unscored offers never pass."""
    s = F.col("score_relevancy")
    cond = s.isNotNull()
    if lo is not None:
        cond = cond & (s >= lo)
    if hi is not None:
        cond = cond & (s <= hi)
    return offers.where(cond)


def membership(column: str, values: list[str] | None) -> Column:
    """Exact membership; None means every observed non-NULL value; an empty list means no filter."""
    if values is None:
        return F.col(column).isNotNull()
    if not values:
        return F.lit(True)
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def filter_facets(offers: DataFrame, contracts: list[str] | None = None, seniorities: list[str] | None = None,
                  remote: bool | None = None) -> DataFrame:
    cond = membership("contract_type", contracts) & membership("seniority", seniorities)
    if remote is not None:
        cond = cond & (F.col("is_remote") == F.lit(remote))
    return offers.where(cond)


def filter_contains(offers: DataFrame, column: str, needles: list[str]) -> DataFrame:
    """Case-insensitive literal substring match on any needle; NULL never matches; no needles keeps all."""
    return offers.where(literal_contains_any(column, needles))


def filter_cities(offers: DataFrame, cities: list[str], countries: list[str] | None = None,
                  city_map: DataFrame | None = None) -> DataFrame:
    """City substring match. With no country chosen, an exact requested city name that the city map knows also
    restricts offers to the countries it maps to, so 'Santiago' keeps Chile and drops 'Santiago del Estero'."""
    if not cities:
        return offers
    out = offers.where(literal_contains_any("city", cities))
    if countries or city_map is None:
        return out
    # At most one country per requested city; none found means no restriction.
    known = F.coalesce("country_full", F.lit(""))
    inferred = city_map.where(F.col("city").isin(*cities)).agg(F.collect_set(known)).scalar()
    return out.where((F.size(inferred) == 0) | F.array_contains(inferred, known))


def filter_languages(offers: DataFrame, names: list[str]) -> DataFrame:
    """Offers listing any requested language name exactly; NULL lists never match."""
    if not names:
        return offers
    wanted = F.array(*[F.lit(n) for n in names])
    return offers.where(F.coalesce(F.arrays_overlap(F.col("offer_languages_full"), wanted), F.lit(False)))


def with_effective_at(offers: DataFrame, as_of=None) -> DataFrame:
    return offers.withColumn("effective_at", effective_at("published_at", "collected_at", ts_lit(as_of)))


def filter_recent(offers: DataFrame, max_days: int | None, as_of=None) -> DataFrame:
    """Effective date at least as_of minus max_days days; None keeps all time."""
    df = with_effective_at(offers, as_of)
    if max_days is None:
        return df
    cutoff = F.timestamp_add("DAY", F.lit(-int(max_days)), ts_lit(as_of))
    return df.where(F.col("effective_at") >= cutoff)


def restrict_to_selection(offers: DataFrame, ids: DataFrame | list[str] | None, key: str = "job_id") -> DataFrame:
    """Narrow to selected ids; an empty selection keeps every row. Ids may come as a list or as a one-column
    DataFrame (a semi join, so a large selection is not shipped through the driver)."""
    if ids is None:
        return offers
    if isinstance(ids, list):
        if not ids:
            return offers
        return offers.where(F.col(key).isin(*ids))
    sel = ids.select(F.col(ids.columns[0]).alias(key))
    return offers.join(sel, key, "left_semi")


def search_words(text: str) -> list[str]:
    """Lower-cased words split on white space and commas; empties dropped; repeats kept."""
    return [w for w in re.split(r"[\s,]+", (text or "").lower()) if w]


def search_offers(postings: DataFrame, text: str, threshold: float = 55.0, per_word: int = 5) -> DataFrame:
    """Per search word, the up to `per_word` closest vocabulary keywords scoring at least `threshold` (ties by
    keyword); the word hits every offer posted under them. Returns (job_id, hits) for offers hit by any word.

    The words ride along each vocabulary row as a literal array, so no join with the vocabulary is needed; the top-k
    per word is a window whose partial limit runs before the shuffle.
    """
    words = search_words(text)
    if not words:
        return postings.sparkSession.createDataFrame([], "job_id string, hits bigint")
    vocab = postings.select("keyword").distinct()
    pairs = vocab.select("keyword", F.posexplode(F.array(*[F.lit(w) for w in words])).alias("word_no", "word"))
    scored = pairs.withColumn("score", match_score(F.col("word"), F.col("keyword"))).where(F.col("score") >= threshold)
    w = Window.partitionBy("word_no").orderBy(F.col("score").desc(), F.col("keyword").asc())
    best = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_word).select("word_no", "keyword")
    hits = best.join(postings, "keyword").select("word_no", "job_id").distinct()
    return hits.groupBy("job_id").agg(F.count(F.lit(1)).alias("hits"))


def filter_offers(serving: DataFrame, postings: DataFrame | None = None, spec: FilterSpec | None = None,
                  as_of=None, city_map: DataFrame | None = None) -> DataFrame:
    """AND of search, score range, facets, cities, countries, languages, companies, remote and recency."""
    spec = spec or FilterSpec()
    df = serving
    if spec.search:
        if postings is None:
            raise ValueError("a search needs the keyword postings")
        df = df.join(search_offers(postings, spec.search), "job_id", "left_semi")
    lo, hi = spec.score_range if spec.score_range is not None else (None, None)
    df = filter_score(df, lo, hi)
    df = filter_facets(df, spec.contracts, spec.seniorities, spec.remote)
    if spec.cities:
        df = filter_cities(df, spec.cities, spec.countries, city_map)
    df = filter_contains(df, "country_full", spec.countries)
    df = filter_languages(df, spec.languages)
    df = filter_contains(df, "company_name", spec.companies)
    return filter_recent(df, spec.max_days, as_of)


def rank_search_results(serving: DataFrame, postings: DataFrame, spec: FilterSpec, as_of=None,
                        city_map: DataFrame | None = None) -> DataFrame:
    """Offers that pass the filter, with the number of search words that hit them, most hits first, then best score.

    Words are counted over all offers, so the other filters never change `hits`. Without search words every offer that
    passes the rest is ranked, with no hits."""
    passing = filter_offers(serving, None, replace(spec, search=""), as_of, city_map)
    if search_words(spec.search):
        passing = passing.join(search_offers(postings, spec.search), "job_id")
    else:
        passing = passing.withColumn("hits", F.lit(0).cast("long"))
    return global_rank(passing.select("job_id", "job_title", "company_name", "hits", "score_relevancy"),
                       [F.col("hits").desc(), F.col("score_relevancy").desc_nulls_last(), F.col("job_id")])


def settle_cities(spec: FilterSpec, city_map: DataFrame) -> FilterSpec:
    """Where a request names both cities and countries, keep only the cities that lie in one of the countries."""
    if not (spec.cities and spec.countries):
        return spec
    there = city_map.where(F.col("city").isin(*spec.cities) & F.col("country_full").isin(*spec.countries)).collect()
    return replace(spec, cities=[c for c in spec.cities if c in {r["city"] for r in there}])
