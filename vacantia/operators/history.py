"""How offers changed from one fetch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED_FIELDS = ["job_title", "company", "city", "country", "contract_type", "is_remote", "offer_url",
                  "offer_description", "salary_min", "salary_max"]


def offer_history(sightings: DataFrame, tracked: list[str] = TRACKED_FIELDS) -> DataFrame:
    """The versions of each offer, from its sightings (id_job, seen_at, and the tracked fields).

    A version is a run of sightings with equal fields, so a return to earlier content is a new version. Sightings of
    one moment are ordered by their fields. All steps share one shuffle by offer id.
    """
    by_offer = Window.partitionBy("id_job")
    in_order = by_offer.orderBy("seen_at", *tracked)
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c))
                                          for c in sorted(tracked)]))
    marked = (sightings.withColumn("before", F.lag(F.struct(*tracked)).over(in_order))
              .withColumn("changed", F.when(F.col("before").isNull(), F.array().cast("array<string>"))
                          .otherwise(differing)))
    begins = (F.col("before").isNull() | (F.size("changed") > 0)).cast("bigint")
    numbered = marked.withColumn("version_no", F.sum(begins).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("id_job", "version_no").agg(
        F.min("seen_at").alias("valid_from"), F.count("*").alias("n_seen"),
        F.max("changed").alias("changed"),  # empty but for the first sighting of a version
        F.min("job_title").alias("job_title"), F.min("company").alias("company"))
    return versions.select("id_job", "version_no", "valid_from",
                           F.lead("valid_from").over(by_offer.orderBy("version_no")).alias("valid_to"),
                           "n_seen", "changed", "job_title", "company")
