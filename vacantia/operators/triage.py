"""Which waiting offers look promising: a score learned from the title and description of offers scored before.

The model is a ridge regression over title words and the description's words; all words of a description together weigh
about as much as one word of the title. Its answers are drawn towards the median score as far as offers kept out of the
fit advise, so text that says nothing about the score does no harm.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.text import alnum_words
from vacantia.operators.ranking import global_rank
from vacantia.operators.writes import read_snapshot, write_snapshot
from vacantia.session import scratch_dir

WORD_SLOTS = 1 << 14
PRIOR_ROWS = (0.3, 30.0)  # how many rows' worth of doubt each word's weight starts with
TRUST = (0.0, 0.25, 0.5, 0.75, 1.0)  # candidates for the model's share against the median


@dataclass(frozen=True)
class ScoreModel:
    """`error` and `median_error` are mean absolute errors, of the model and of always answering the median, on a fifth
    of the scored offers that took no part in learning (None if that fifth is empty). Without scored offers `median` is
    None and so is every answer."""

    median: float | None
    trust: float = 0.0
    regression: LinearRegressionModel | None = None
    error: float | None = None
    median_error: float | None = None

    def expected(self, described: DataFrame) -> DataFrame:
        """Add `expected_score`, from 0 to 10."""
        if self.regression is None:
            return described.withColumn("expected_score", F.lit(self.median).cast("double"))
        found = self.regression.transform(described)
        return found.withColumn("expected_score", _drawn(self.median, self.trust)).drop("prediction")


def _drawn(median: float, trust: float) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(10.0), median + trust * (F.col("prediction") - median)))


def describe(offers: DataFrame) -> DataFrame:
    """Add `features`, from job_title and offer_description.

    A word counts once per text. Title words are repeated by the square root of the number of description words, which
    gives each the length of the whole description's vector."""
    def words(name: str) -> Column:
        return F.array_distinct(F.array_remove(F.split(alnum_words(F.coalesce(name, F.lit(""))), " "), ""))

    both = offers.withColumns({"_title": words("job_title"), "_text": words("offer_description")})
    times = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size("_text")))).cast("int")
    titled = F.flatten(F.transform("_title", lambda word: F.array_repeat(F.concat(F.lit("title "), word), times)))
    counted = HashingTF(numFeatures=WORD_SLOTS, inputCol="_words", outputCol="_counts").transform(
        both.withColumn("_words", F.concat(titled, "_text")))
    return Normalizer(inputCol="_counts", outputCol="features").transform(counted).drop(
        "_title", "_text", "_words", "_counts")


def _mean_error(rows: DataFrame, answers: list[Column]) -> list[float | None]:
    return list(rows.agg(*[F.avg(F.abs(F.col("score") - answer)) for answer in answers]).first())


def learn_scores(scored: DataFrame) -> ScoreModel:
    """Learn from offers with a `score`: seven tenths fit the weights, one tenth settles how far to trust them, and two
    tenths only measure the error. Which offer goes where follows from its id_offer."""
    part = F.pmod(F.xxhash64("id_offer"), F.lit(10))
    # Written and read back, few rows lie in few partitions, so each of the fit's many short passes has few tasks.
    described = write_snapshot(describe(scored).select("score", "features", part.alias("part")),
                               scratch_dir(scored.sparkSession, "scored_offers"))
    rows = read_snapshot(scored.sparkSession, described).persist()
    try:
        held, advising, learning = rows.where("part < 2"), rows.where("part = 2"), rows.where("part > 2")
        n, median = learning.agg(F.count("*"), F.median("score")).first()
        if n < 2:
            return ScoreModel(rows.agg(F.median("score")).first()[0])
        choices = []
        for prior in PRIOR_ROWS:
            fitted = LinearRegression(labelCol="score", regParam=prior / n, standardization=False, solver="l-bfgs",
                                      maxIter=30).fit(learning)
            errors = _mean_error(fitted.transform(advising), [_drawn(median, t) for t in TRUST])
            choices += [(error or 0.0, -trust, prior, fitted) for error, trust in zip(errors, TRUST)]
        _, trust, _, fitted = min(choices, key=lambda c: c[:3])
        error, median_error = _mean_error(fitted.transform(held), [_drawn(median, -trust), F.lit(median)])
        return ScoreModel(median, -trust, fitted, error, median_error)
    finally:
        rows.unpersist()


def triage(waiting: DataFrame, model: ScoreModel) -> DataFrame:
    """Waiting offers (one row per id_job) ranked by the score that they can expect."""
    expected = model.expected(describe(waiting)).select("id_job", "expected_score")
    return global_rank(expected, [F.col("expected_score").desc_nulls_last(), F.col("id_job").asc()]).select(
        "id_job", "expected_score", "rank")
