"""Mix sources to target weights by word counts, without sorting a document.

Each source gets a share of the mix by its weight, but at most `max_repeats` times its own words; what it cannot use
goes to the others by weight. Every document has a fixed point on the line from 0 to 2**63, the hash of its key. A
source that needs part of its words takes all documents below a threshold on that line, so a smaller budget always
takes a subset of what a larger one takes.

The threshold comes from histograms. One pass adds up words by source and hash bucket; the bucket in which the running
sum passes the budget holds the threshold, and only its documents are counted again, in finer buckets, until a single
document is left. That one is taken in part, so each source meets its target to the word. A filter on the hash then
decides for every document by itself. Shuffles carry bucket sums, never documents, so a source may hold any share of
the rows.

Results in the corner cases: a null or empty text has size 0 and nothing is taken from it; a null source is a source of
its own, the last in order; rows with equal keys share one point on the line, and where the threshold meets them, each
gives the same part, rounded down. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.session import checkpoint_dir

LINE_BITS, STEP_BITS, SLICES = 63, 12, 64


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_repeats: int) -> DataFrame:
    """Adds `target` to (source, source_size): words by weight, at most `max_repeats` times the size.

    Weights go round in the order of the sources. A source is full if its own limit is reached before the common level
    of words per weight; with sources ordered by how soon they fill up, that level follows from running sums.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(names) - 1) % len(weights) + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_repeats)
    everywhere = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)

    def left(total: Column, used: str) -> Column:
        return total - F.coalesce(F.sum(used).over(earlier), F.lit(0))

    budget = F.least(F.sum("source_size").over(everywhere) * share, F.sum("limit").over(everywhere))
    level = left(budget, "limit") / left(F.sum("weight").over(everywhere), "weight")
    leveled = limited.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("weight") * F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everywhere)  # the first open source's; later ones fall
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(F.col("weight") * common)
    return leveled.select("source", "source_size", target.alias("target"))


def sliced(groups: DataFrame) -> DataFrame:
    """Each group once per slice, so that the documents of one large source meet it in many tasks."""
    return groups.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))))


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """(group, cut, part): a group's documents below `cut` are taken whole, those on it give `part` of their words.

    `sized` has a group, a point and a size per document; `budgets` has the words that each group still needs.
    """
    found = budgets.select("group", F.lit(0).cast("long").alias("low"), F.col("budget").alias("rest"))
    for known in range(0, LINE_BITS, STEP_BITS):
        bits = max(LINE_BITS - known - STEP_BITS, 0)
        inside = sized.join(sliced(found.select("group", "low", "rest")), ["group", "slice"])
        if known:
            inside = inside.where(F.shiftright("point", LINE_BITS - known) == F.shiftright("low", LINE_BITS - known))
        buckets = (inside.groupBy("group", "rest", F.shiftright("point", bits).alias("bucket"))
                   .agg(F.sum("size").alias("size"), F.min("point").alias("first"), F.max("point").alias("last")))
        so_far = F.sum("size").over(Window.partitionBy("group").orderBy("bucket"))
        passed = buckets.withColumn("so_far", so_far).where("so_far >= rest AND so_far - size < rest")
        found = passed.select("group", F.shiftleft("bucket", bits).alias("low"), "first", "last", "size",
                              (F.col("rest") - F.col("so_far") + F.col("size")).alias("rest")).checkpoint()
        if not found.where("first < last").head(1):
            break
    return found.select("group", F.col("first").alias("cut"), (F.col("rest") / F.col("size")).alias("part"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """(key, source, size, source_size, target, taken): how many words the mix takes from every document.

    The mix has `share` times the words of all documents. `taken` counts repeats: twice the size is the whole text
    twice.
    """
    checkpoint_dir(docs.sparkSession)
    group = F.struct(F.col(source).alias("source")).alias("group")  # a struct, so that null sources meet in joins
    sized = docs.select(F.col(key).alias("key"), group, word_count(text).alias("size"),
                        F.shiftrightunsigned(F.xxhash64(key), 1).alias("point"))
    sized = sized.withColumn("slice", F.col("point") % SLICES).checkpoint()
    sizes = sized.groupBy("group").agg(F.sum("size").alias("source_size")).select("group.source", "source_size")
    words, whole = F.round("target").cast("long"), F.col("source_size")
    plan = (source_targets(sizes, weights, share, max_repeats)
            .withColumn("times", F.when(whole > 0, F.floor(words / whole)).otherwise(0))
            .select(F.struct("source").alias("group"), whole, "target", "times",
                    (words - F.col("times") * whole).alias("budget"))).checkpoint()
    plan = plan.join(thresholds(sized.where("size > 0"), plan.where("budget > 0")), "group", "left")
    once_more = (F.when(F.col("point") < F.col("cut"), F.col("size"))
                 .when(F.col("point") == F.col("cut"), F.floor(F.col("size") * F.col("part") + 1e-6)).otherwise(0))
    return sized.join(sliced(plan), ["group", "slice"]).select(
        F.col("key").alias(key), F.col("group.source").alias(source), "size", "source_size", "target",
        (F.col("size") * F.col("times") + once_more).cast("long").alias("taken"))
