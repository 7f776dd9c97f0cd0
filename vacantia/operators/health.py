"""Pipeline-health reports: layer counts, backlogs, rejections, company recovery and table profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.dates import seconds_between, ts_lit
from vacantia.functions.text import is_valid_company
from vacantia.operators.ranking import latest_per_key, top_n


def pending_enrichment(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    """Bronze rows whose id_job no staged row carries (exact match); repeated bronze rows all stay."""
    staged_ids = staged.select(F.col("id_offer").alias("id_job")).distinct()
    return bronze.join(staged_ids, "id_job", "left_anti")


def layer_counts(bronze: DataFrame, staged: DataFrame, silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows per layer, and rows still waiting for the next layer (NULL for the last layers)."""
    silver_ids = silver.select("id_offer").distinct()
    bronze_n = bronze.agg(F.count(F.lit(1)).alias("n_rows"))
    bronze_w = pending_enrichment(bronze, staged).agg(F.count(F.lit(1)).alias("n_waiting"))
    staged_n = staged.agg(F.count(F.lit(1)).alias("n_rows"))
    staged_w = staged.join(silver_ids, "id_offer", "left_anti").agg(F.count(F.lit(1)).alias("n_waiting"))
    null_w = F.lit(None).cast("bigint").alias("n_waiting")
    rows = [
        bronze_n.crossJoin(bronze_w).select(F.lit("bronze").alias("layer"), "n_rows", "n_waiting"),
        staged_n.crossJoin(staged_w).select(F.lit("staging").alias("layer"), "n_rows", "n_waiting"),
        silver.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("silver").alias("layer"), "n_rows", null_w),
        profiles.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("profiles").alias("layer"), "n_rows", null_w),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def backlog_by_source(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    counts = pending_enrichment(bronze, staged).groupBy("api_source").agg(F.count(F.lit(1)).alias("n_waiting"))
    w = Window.orderBy(F.col("n_waiting").desc(), F.col("api_source").asc_nulls_last())
    return counts.select(F.row_number().over(w).cast("bigint").alias("rank"), "api_source", "n_waiting")


def rejection_reasons(pending: DataFrame) -> DataFrame:
    """pending: rows of pending_transfer (with valid_company)."""
    reason = F.when(F.col("valid_company"), F.lit("valid_not_transferred")).otherwise(F.lit("invalid_company"))
    return pending.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))


def backlog_age(waiting_bronze: DataFrame, waiting_staged: DataFrame, as_of=None) -> DataFrame:
    def hop(df, name):
        agg = df.agg(F.min("collected_at").alias("oldest"), F.max("collected_at").alias("newest"))
        return agg.select(F.lit(name).alias("hop"), "oldest", "newest",
                          seconds_between(F.col("oldest"), ts_lit(as_of)).alias("age_seconds"))
    return hop(waiting_bronze, "bronze_to_staging").unionByName(hop(waiting_staged, "staging_to_silver"))


def company_recovery(bronze: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """staged_companies: (id_offer, collected_at, company_name) per staged row. The newest staged row per id decides
    whether a bronze offer with a NULL or empty company was recovered."""
    missing = bronze.where(F.col("company").isNull() | (F.col("company") == ""))
    newest = latest_per_key(staged_companies, ["id_offer"], [F.col("collected_at").desc(), F.col("company_name")])
    j = missing.join(newest.select(F.col("id_offer").alias("id_job"), F.col("company_name").alias("_staged"),
                                   F.lit(True).alias("_has")), "id_job", "left")
    staged_row = F.coalesce(F.col("_has"), F.lit(False))
    valid = is_valid_company("_staged")
    agg = j.rollup("api_source").agg(
        F.grouping("api_source").alias("_g"),
        F.count(F.lit(1)).alias("n_missing"),
        F.count_if(staged_row & valid).alias("n_recovered"),
        F.count_if(staged_row & ~valid).alias("n_still_invalid"))
    scope = F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("api_source"))
    return agg.select(scope.alias("scope"), "n_missing", "n_recovered", "n_still_invalid")


def unresolved_offers(bronze: DataFrame, staged_companies: DataFrame, source: str = "careerjet",
                      n: int = 20) -> DataFrame:
    """The n oldest (bronze collected_at, then id) offers of a source whose staged company is invalid."""
    bad = staged_companies.where(~is_valid_company("company_name")).select(F.col("id_offer").alias("id_job")).distinct()
    rows = bronze.where(F.col("api_source") == source).join(bad, "id_job", "left_semi")
    first = latest_per_key(rows, ["id_job"], [F.col("collected_at").asc(), F.col("job_title").asc_nulls_last()])
    out = first.select("id_job", "job_title", "collected_at",
                       F.length("offer_description").cast("bigint").alias("desc_chars"))
    return top_n(out, [F.col("collected_at").asc(), F.col("id_job").asc()], n).select(
        "rank", "id_job", "job_title", "collected_at", "desc_chars")


def length_profile(df: DataFrame) -> DataFrame:
    """Character-length statistics of every string column, exact, from a per-column histogram of lengths.

    The histogram (column, length, count) is built with a partial aggregation, so it is small whatever the table
    size: its row count is bounded by the distinct lengths per column. Quartiles are exact order statistics with
    linear interpolation, read off the cumulative counts."""
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).cast("bigint").alias("len")) for c in cols
    ])).alias("s")).select("s.*")
    hist = stacked.where(F.col("len").isNotNull()).groupBy("column_name", "len").agg(F.count(F.lit(1)).alias("cnt"))
    stats = hist.groupBy("column_name").agg(
        F.sum("cnt").alias("n"), (F.sum(F.col("cnt") * F.col("len")) / F.sum("cnt")).alias("mean"),
        F.min("len").alias("min"), F.max("len").alias("max"))
    w = Window.partitionBy("column_name").orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumn("cum_end", F.sum("cnt").over(w)).join(stats, "column_name")

    def order_stat(p: float) -> tuple[Column, Column, Column]:
        pos = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        return pos, lo, hi

    aggs = [F.first("n").alias("n"), F.first("mean").alias("mean"), F.first("min").alias("min"),
            F.first("max").alias("max"),
            F.sum(F.col("cnt") * (F.col("len") - F.col("mean")) ** 2).alias("_ss")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos, lo, hi = order_stat(p)
        aggs += [F.min(F.when(F.col("cum_end") > lo, F.col("len"))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("cum_end") > hi, F.col("len"))).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_frac")]
    per = h.groupBy("column_name").agg(*aggs)
    q = {name: F.col(f"_{name}_lo") + F.col(f"_{name}_frac") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))
         for name in ("q1", "median", "q3")}
    per = per.select("column_name", "n", "mean",
                     F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("stddev"),
                     "min", q["q1"].cast("double").alias("q1"), q["median"].cast("double").alias("median"),
                     q["q3"].cast("double").alias("q3"), "max")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(per, "column_name", "left")
    return out.select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mean", "stddev",
                      "min", "q1", "median", "q3", "max")


def _json_type(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
            .otherwise("number"))


def json_shape_profile(docs: DataFrame, column: str = "raw_result", max_depth: int = 5) -> DataFrame:
    """Key paths and JSON types over every parseable document: n_docs holding each (path, type), and n_values.

    Each document's paths are listed inside its own row, level by level (object keys as '.key', array elements as
    '[]'), so no document identity or per-document shuffle is needed; only (path, type) counts are aggregated."""
    node = "struct<path:string, v:variant>"

    def children(e):
        kv = F.map_entries(F.try_variant_get(e["v"], "$", "map<string,variant>"))
        items = F.try_variant_get(e["v"], "$", "array<variant>")
        from_obj = F.transform(kv, lambda p: F.struct(F.concat(e["path"], F.lit("."), p["key"]).alias("path"),
                                                      p["value"].alias("v")))
        from_arr = F.transform(items, lambda x: F.struct(F.concat(e["path"], F.lit("[]")).alias("path"),
                                                         x.alias("v")))
        t = F.schema_of_variant(e["v"])
        return (F.when(t.startswith("OBJECT"), from_obj).when(t.startswith("ARRAY"), from_arr)
                .otherwise(F.array().cast(f"array<{node}>")))

    # Each level is its own column, so the optimizer keeps it computed once instead of inlining it into the next.
    df = docs.select(F.try_parse_json(F.col(column)).alias("_v")).where(F.col("_v").isNotNull()) \
        .select(F.array(F.struct(F.lit("$").alias("path"), F.col("_v").alias("v"))).alias("_l0"))
    for k in range(max_depth):
        df = df.withColumn(f"_l{k + 1}", F.flatten(F.transform(F.col(f"_l{k}"), children)))
    levels = [F.transform(F.col(f"_l{k}"), lambda e: F.struct(e["path"].alias("path"),
                                                              _json_type(e["v"]).alias("json_type")))
              for k in range(max_depth + 1)]
    # Sorted, equal pairs of a document stand together, and the first of each run stands for the document.
    pairs = df.select(F.sort_array(F.concat(*levels)).alias("pairs"))
    marked = F.transform("pairs", lambda p, i: F.struct(
        p.alias("pair"), ((i == 0) | (p != F.get("pairs", i - 1))).alias("begins")))
    return pairs.select(F.explode(marked).alias("x")).groupBy("x.pair").agg(
        F.count_if("x.begins").alias("n_docs"), F.count("*").alias("n_values")).select("pair.*", "n_docs", "n_values")
