"""Recovering what an offer lacks from its own text: the real employer behind an invalid company, and a better
location hint, plus the retry of place lookups that missed.

Names are found by joining the word runs of the text to the words of the names. Among the names found, the longest
wins, then the earliest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.text import alnum_words, is_valid_company
from vacantia.operators import geo
from vacantia.session import checkpoint_dir

BITMAP_WORDS = 1 << 14  # of 64 bits each
# A staffing agency shows in its place category or its name; a consultancy is an employer like any other.
AGENCY_CATEGORIES = ["employment_agency", "staffing_agency", "recruiter"]
AGENCY_NAMES = r"(?iu)staffing|recruit|talent|headhunt|empleos|selecci[oó]n de personal|recursos humanos|rrhh"


def word_runs(text: Column, longest: int) -> Column:
    """For every length up to `longest`, the runs of that many words in a text, in order of their first word."""
    words = F.trim(alnum_words(text))
    patterns = [F.lit(rf"(?<!\S)(?=(\S+(?: \S+){{{more}}}))") for more in range(longest)]
    return F.array(*[F.regexp_extract_all(words, pattern, 1) for pattern in patterns])


def _bit(run: Column) -> Column:
    """The place of a word run in the bitmap of name beginnings."""
    return F.pmod(F.xxhash64(run), F.lit(64 * BITMAP_WORDS))


def beginnings(heads: DataFrame) -> Column:
    """A bitmap over the hashes of all `head` values, as one array of fixed size that travels with the tasks."""
    spark = heads.sparkSession
    marked = heads.select((_bit(F.col("head")) / 64).cast("int").alias("at"),
                          F.expr(f"shiftleft(1L, cast(pmod(xxhash64(head), {64 * BITMAP_WORDS}) % 64 as int))").alias("bits"))
    empty = spark.range(BITMAP_WORDS).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("long").alias("bits"))
    words = marked.union(empty).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.array_sort(F.collect_list(F.struct("at", "bits")))["bits"]).scalar()


def can_begin(run: Column, bitmap: Column) -> Column:
    """False for a word run that no name begins with; a few others pass by chance and fail in the join."""
    return F.getbit(F.get(bitmap, (_bit(run) / 64).cast("int")), (_bit(run) % 64).cast("int")) == 1


def named_terms(texts: DataFrame, terms: DataFrame, longest: int = 6) -> DataFrame:
    """(text_id, category, term): the longest term of each category named in a text, then the earliest.

    `texts` has text_id and text; `terms` has name, category and term. Both sides meet in a join on the words, so
    neither has to fit in one task; a bitmap of the names' beginnings keeps all other word runs out of it. Names of more than `longest` words meet the text by their first words, and the
    text is then read on for the rest."""
    texts = texts.dropDuplicates(["text_id"])
    known = terms.select(F.trim(alnum_words("name")).alias("run"), "category", "term").where("run != ''").withColumn(
        "head", F.substring_index("run", " ", longest))
    named = can_begin(F.col("head"), beginnings(known))
    runs = texts.select("text_id", F.explode(word_runs(F.col("text"), longest)).alias("runs")).select(
        "text_id", F.posexplode("runs").alias("place", "head")).where(named)
    short = runs.join(known.where("run = head"), "head")
    heads = texts.select("text_id", F.posexplode(word_runs(F.col("text"), longest)[longest - 1]).alias("place", "head"))
    begun = heads.where(named).join(known.where("run != head"), "head")
    words = texts.select("text_id", F.split(F.trim(alnum_words("text")), " ").alias("words"))
    there = F.slice("words", F.col("place") + 1, F.size(F.split("run", " ")))
    long = begun.join(words, "text_id").where(F.array_join(there, " ") == F.col("run"))
    columns = ["text_id", "category", "term", "run", "place"]
    order = F.struct(F.length("run"), -F.col("place"), "term")
    found = short.select(*columns).union(long.select(*columns))
    return found.groupBy("text_id", "category").agg(F.max_by("term", order).alias("term"))


def recover_company(offers: DataFrame, places: DataFrame) -> DataFrame:
    """Offers with an invalid company, with the final employer and the agency named in their title or description.
    An agency never becomes the company; source_platform is overwritten with the agency found, even NULL."""
    text = F.concat_ws("\n", "job_title", "offer_description")
    todo = offers.where(~is_valid_company("company")).withColumn("text_id", F.md5(text))
    agency = F.col("category").isin(*AGENCY_CATEGORIES) | F.col("name").rlike(AGENCY_NAMES)
    terms = places.select("name", F.coalesce(agency, F.lit(False)).alias("category"), F.col("name").alias("term"))
    named = named_terms(todo.select("text_id", text.alias("text")), terms).groupBy("text_id").agg(
        F.max(F.when(~F.col("category"), F.col("term"))).alias("recovered_company"),
        F.max(F.when(F.col("category"), F.col("term"))).alias("agency"))
    return todo.join(named, "text_id", "left").drop("text_id")


def location_hints(offers: DataFrame, localities: DataFrame) -> DataFrame:
    """Offers with a location hint built from the gazetteer locality named in their title, description, city or
    country (longest, then earliest); the original hint is kept when nothing is found."""
    text = F.concat_ws("\n", "job_title", "offer_description", "city", "country")
    hint = F.concat_ws(", ", "name", "region", "country_code")
    terms = localities.select("name", F.lit("locality").alias("category"),
                              F.struct(F.col("name").alias("hint_locality"), hint.alias("hint")).alias("term"))
    marked = offers.withColumn("text_id", F.md5(text))
    named = named_terms(marked.select("text_id", text.alias("text")), terms).select("text_id", "term.*")
    original = geo.place_hint(F.col("location_raw"), F.col("city"))
    return marked.join(named, "text_id", "left").withColumn("location_hint", F.coalesce("hint", original)) \
        .drop("text_id", "hint")


def resolve_places_fallback(offers: DataFrame, places: DataFrame, localities: DataFrame) -> DataFrame:
    """Place lookup with one retry: misses of the first lookup try again in the locality that their text names; second misses
    fall back to the centre of the locality named like their city (precision 'city_centre'), else stay unresolved."""
    checkpoint_dir(offers.sparkSession)  # each attempt is stored, since its hits and misses are read apart
    first = geo.resolve_places(offers, places).checkpoint()
    hits1 = first.where("hit").withColumn("attempt", F.lit(1)).withColumn("precision", F.lit("place"))
    misses = first.where(~F.col("hit")).select(*offers.columns)
    hinted = location_hints(misses, localities)
    hinted = hinted.withColumn("_hint", F.coalesce("hint_locality", "location_hint")).checkpoint()  # places lie in localities
    second = geo.resolve_places(hinted, places, hint=F.col("_hint")).checkpoint()
    hits2 = second.where("hit").withColumn("attempt", F.lit(2)).withColumn("precision", F.lit("place"))
    still = second.where(~F.col("hit"))
    centres = localities.select(geo.region_key(F.col("name")).alias("_ck"), F.col("lat").alias("_clat"),
                                F.col("lon").alias("_clon"), "entry_id") \
        .groupBy("_ck").agg(F.min_by(F.struct("_clat", "_clon"), F.col("entry_id")).alias("_c"))
    fb = still.join(centres, geo.region_key(F.col("city")) == F.col("_ck"), "left")
    located = F.col("_c").isNotNull()
    fallback = fb.withColumn("attempt", F.lit(2)) \
        .withColumn("precision", F.when(located, F.lit("city_centre"))) \
        .withColumn("lat", F.when(located, F.col("_c._clat"))) \
        .withColumn("lon", F.when(located, F.col("_c._clon")))
    cols = [*offers.columns, "hit", "attempt", "precision", "place_id", "company_name", "website", "primary_type",
            "address", "phone", "business_status", "lat", "lon"]
    return hits1.select(*cols).unionByName(hits2.select(*cols)).unionByName(fallback.select(*cols))
