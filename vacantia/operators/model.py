"""Structured extraction with a language model, as batch inference.

Each row's chosen fields become one prompt of `name: value` lines. Distinct prompts are sent to the caller's model in
Arrow batches (mapInPandas), so a repeated offer costs one call. A reply is kept only if it parses into the declared
schema; any failure gives NULL in every output field and a message in `error`. Calls that raise a rate-limit error
are retried with back-off, up to a fixed number of attempts.

A model is any callable taking a list of prompts and returning a list of JSON replies of the same length.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ATTEMPTS = 8
MAX_BACKOFF_SECONDS = 30.0


class RateLimited(Exception):
    """Raised by a model when the service asks the caller to slow down; `retry_after` is its hint in seconds."""

    def __init__(self, retry_after: float | None = None):
        super().__init__("rate limited")
        self.retry_after = retry_after


def call_with_retries(model: Callable[[list[str]], list[str]], prompts: list[str],
                      sleep: Callable[[float], None] = time.sleep) -> list[str]:
    delay = 1.0
    for attempt in range(MAX_ATTEMPTS):
        try:
            return model(prompts)
        except RateLimited as e:
            if attempt == MAX_ATTEMPTS - 1:
                raise
            wait = (e.retry_after + 1.0) if e.retry_after is not None else min(delay, MAX_BACKOFF_SECONDS)
            sleep(wait)
            delay = min(delay * 2, MAX_BACKOFF_SECONDS)
    raise RuntimeError("unreachable")


def prompt_column(fields: list[str]):
    return F.concat_ws("\n", *[F.concat(F.lit(f"{f}: "), F.coalesce(F.col(f).cast("string"), F.lit("null")))
                               for f in fields])


def _caller(model):
    def run(batches: Iterator) -> Iterator:
        import pandas as pd
        for pdf in batches:
            prompts = pdf["prompt"].tolist()
            try:
                replies = call_with_retries(model, prompts)
                errors = [None] * len(prompts)
                if len(replies) != len(prompts):
                    raise ValueError("the model returned a different number of replies")
            except Exception as e:  # every failure of the call becomes a per-row error, never a failed task
                replies = [None] * len(prompts)
                errors = [f"{type(e).__name__}: {e}"[:500]] * len(prompts)
            yield pd.DataFrame({"prompt": prompts, "reply": replies, "error": errors})
    return run


def extract_structured(df: DataFrame, fields: list[str], schema: str, model, key: str) -> DataFrame:
    """(key, the schema's fields, error) per row. Only distinct prompts reach the model."""
    import sys
    from pyspark import cloudpickle
    # Ship this module's code with the task, so Python workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    prompts = df.select(key, prompt_column(fields).alias("prompt"))
    distinct = prompts.select("prompt").distinct()
    replies = distinct.mapInPandas(_caller(model), "prompt string, reply string, error string")
    unread = F.from_json("reply", f"{schema}, _unread string", {"columnNameOfCorruptRecord": "_unread"})
    parsed = replies.withColumn("_v", unread)
    bad = F.col("_v").isNull() | F.col("_v._unread").isNotNull()
    parsed = parsed.withColumn("error", F.coalesce("error", F.when(bad, F.lit("reply does not fit the schema"))))
    parsed = parsed.withColumn("_v", F.when(~bad, F.col("_v").dropFields("_unread")))
    out = prompts.join(parsed, "prompt", "left")
    return out.select(key, "_v.*", "error")


# Keywords the offline stand-in model reads from a prompt, by the field it fills.
_SENIORITY = [("mid", r"semi[- ]senior|ssr|pleno"), ("junior", r"jr|junior|trainee|pasante|practicante|intern"),
              ("senior", r"sr|senior|lead|head of")]
_CONTRACT = [("internship", r"pasant[ií]a|pr[aá]cticas?|est[aá]gio|internship|intern"),
             ("parttime", r"medio tiempo|part[- ]time|meio per[ií]odo"),
             ("freelance", r"freelance|independiente|contractor"), ("fulltime", r"tiempo completo|full[- ]?time")]


def keyword_model(prompts: list[str]) -> list[str]:
    """Offline stand-in for a hosted model: reads seniority and contract from the prompt's words and answers in the
    declared JSON shape. It lets the extraction job run end to end where no model is reachable."""
    out = []
    for p in prompts:
        low = p.lower()

        def first(rules):
            for label, pat in rules:
                if re.search(rf"(?<![\w]){pat}(?![\w])", low):
                    return label
            return "unknown"
        out.append(json.dumps({"seniority": first(_SENIORITY), "contract_type": first(_CONTRACT)}))
    return out
