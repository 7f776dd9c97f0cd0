"""Paging through job-search APIs: request parameters, page after page for many queries at once, and the records inside.

All queries advance together. Each round asks for one page of every query that still has one, stores the answers, and
works out the next requests from what was stored; a machine lost later never repeats the requests of earlier rounds,
which count against a quota. How a request is answered is up to the caller: `live_answers` calls an API, and
`recorded_answers` looks answers up in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.dates import parse_rfc2822

NUMBERED = ("careerjet",)  # sources that number their pages; the others hand out cursors
REQUEST = ["query_id", "source", "run_ts", "query_no", "params", "token", "seen"]


def request_params(defaults: Column | str, own: Column | str) -> Column:
    """Two JSON objects as one map of texts: a query's own values win over the defaults, lists are comma-joined."""
    def texts(c: Column | str) -> Column:
        values = F.from_json(c, "map<string,variant>")
        return F.transform_values(values, lambda _, v: F.coalesce(
            F.array_join(F.try_variant_get(v, "$", "array<string>"), ","), F.try_variant_get(v, "$", "string")))
    return F.map_zip_with(texts(defaults), texts(own), lambda _, default, value: F.coalesce(value, default))


def open_answers(pages: DataFrame, body: str = "body") -> DataFrame:
    """Adds `records` (JSON texts), `cursor` and `pages` of each answer.

    Records lie in `data.jobs`, `data`, `jobs` or `places`, the whole possibly under `raw`. An answer without such a
    list has no records; one that is not a JSON object has NULL.
    """
    def found(path: str, kind: str) -> Column:
        return F.try_variant_get("_answer", path, kind)

    lists = [found(path, "array<variant>") for path in ("$.data.jobs", "$.data", "$.jobs", "$.places")]
    records = F.transform(F.coalesce(*lists, F.array().cast("array<variant>")), lambda r: F.to_json(r))
    whole = F.try_parse_json(body)
    opened = pages.withColumn("_answer", F.coalesce(F.try_variant_get(whole, "$.raw", "variant"), whole))
    is_object = F.schema_of_variant("_answer").startswith("OBJECT")
    return opened.select(*pages.columns, F.when(is_object, records).alias("records"),
                         found("$.data.cursor", "string").alias("cursor"), found("$.pages", "int").alias("pages"))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per job, place or salary record of every successful answer, as JSON text with its position."""
    answers = open_answers(pages.where(F.col("http_status") == 200))
    return answers.select("page_id", "query_id", "endpoint", "fetched_at",
                          F.posexplode("records").alias("record_no", "record"))


def recorded_answers(pages: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answers requests from recorded pages; of a request recorded twice the first answer counts."""
    order = Window.partitionBy("query_id", "token").orderBy("fetched_at", "page_id")
    first = (pages.where("endpoint = 'search' and query_id is not null").withColumn("_n", F.row_number().over(order))
             .where("_n = 1").select(F.col("query_id").alias("_query"), F.col("token").alias("_token"), "http_status",
                                     "body"))

    def ask(requests: DataFrame) -> DataFrame:
        same = (F.col("query_id") == F.col("_query")) & F.col("token").eqNullSafe(F.col("_token"))
        return requests.join(first, same, "left").drop("_query", "_token")
    return ask


def live_answers(call: Callable[[str, dict, str | None], tuple[int, str]],
                 tasks: int = 4) -> Callable[[DataFrame], DataFrame]:
    """Answers requests with `call(source, params, token)`, which returns the HTTP status and the body.

    `tasks` bounds how many requests run at the same time."""
    def ask(requests: DataFrame) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                answers = [call(s, dict(p), t) for s, p, t in zip(batch["source"], batch["params"], batch["token"])]
                yield batch.assign(http_status=[a[0] for a in answers], body=[a[1] for a in answers])

        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.schema)
        return requests.repartition(tasks).mapInPandas(run, f"{fields}, http_status int, body string")
    return ask


def judge_answers(answers: DataFrame, page_no: int, max_pages: int | dict[str, int] | None,
                  max_age_days: int) -> DataFrame:
    """Adds `n_records`, the `outcome` of each answer and the `next` token to ask for, NULL where paging ends.

    `max_pages` holds for all sources, or for those it names; the others are followed to their end.

    Numbered paging also ends at the last page, at an empty page, and once a page's last dated job is older than
    `max_age_days` at the time of the run; that page is kept whole."""
    opened = open_answers(answers)
    dates = F.filter(F.transform("records", lambda r: F.get_json_object(r, "$.date")), lambda d: d.isNotNull())
    last = F.try_element_at(dates, F.lit(-1))
    posted = F.coalesce(parse_rfc2822(last), F.try_to_timestamp(last))
    numbered = F.col("source").isin(*NUMBERED)
    old = F.coalesce(posted < F.col("run_ts") - F.expr(f"interval {int(max_age_days)} days"), F.lit(False))
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("records").isNotNull()
    more = F.when(numbered, F.lit(str(page_no + 1))).otherwise(F.col("cursor"))
    if isinstance(max_pages, dict):
        full = F.col("source").isin([source for source, most in max_pages.items() if page_no >= most])
    else:
        full = F.lit(max_pages is not None and page_no >= max_pages)
    outcome = (F.when(F.col("http_status").isNull(), "no answer").when(~ok, "failed")
               .when(numbered & (F.size("records") == 0), "empty page")
               .when(F.when(numbered, F.coalesce("pages", F.lit(1)) <= page_no).otherwise(more.isNull()), "last page")
               .when(numbered & old, "old offers")
               .when(F.array_contains("seen", more), "repeated cursor")
               .when(full, "page limit").otherwise("more"))
    judged = opened.withColumn("outcome", outcome).withColumn("n_records", F.when(ok, F.size("records")).otherwise(0))
    return judged.select(*answers.columns, "n_records", "outcome",
                         F.when(F.col("outcome") == "more", more).alias("next"))


def fetch_pages(queries: DataFrame, ask: Callable[[DataFrame], DataFrame], folder: str,
                max_pages: int | dict[str, int] | None = None, max_age_days: int = 3) -> DataFrame:
    """All pages of all queries, stored in `folder` (new or empty) by page number and read back.

    A query that fails keeps the pages it got; the failing answer is its last row, and `outcome` says why it ended."""
    spark = queries.sparkSession
    asked = queries.select("query_id", "source", "run_ts", "query_no",
                           request_params("default_params", "query_params").alias("params"),
                           F.lit(None).cast("string").alias("token"), F.array().cast("array<string>").alias("seen"))
    page_no, waiting = 1, True
    while waiting:
        path = f"{folder}/page_no={page_no}"
        judge_answers(ask(asked), page_no, max_pages, max_age_days).write.parquet(path)
        left = spark.read.parquet(path).where("next is not null")
        asked = left.withColumn("token", F.col("next")).withColumn("seen", F.array_append("seen", F.col("next")))
        asked, page_no, waiting = asked.select(*REQUEST), page_no + 1, not left.isEmpty()
    return spark.read.parquet(folder).drop("seen", "next")


def landing_blocks(fetched: DataFrame) -> DataFrame:
    """Fetched pages as landing blocks: one block per page with its records, one file per source and run."""
    longest = fetched.agg(F.max("page_no").alias("_longest"))
    key = F.format_string("job_offer/%s/%s/%s_%s.json", F.date_format("run_ts", "yyyy/MM"), F.col("source"),
                          F.date_format("run_ts", "yyyyMMdd'T'HHmmssSSSSSS"), F.col("source"))
    usable = open_answers(fetched.where("http_status = 200")).where("records is not null").crossJoin(longest)
    return usable.select(
        F.xxhash64("query_id", "page_no").alias("block_id"), key.alias("file_key"), "source",
        F.lit("job_offer").alias("data_type"), "run_ts", F.col("run_ts").alias("file_mtime"),
        (F.col("query_no") * (F.col("_longest") + 1) + F.col("page_no")).cast("int").alias("block_no"), "params",
        F.concat(F.lit("["), F.array_join("records", ","), F.lit("]")).alias("data"))
