"""How far the sources of a language diverge in their choice of words.

Every source gives each common term of its language a share: its occurrences there, plus five, over all occurrences
plus five for each term, in billionths. Two sources diverge by the sum of the differences of their shares over all
common terms; a source stands out by the terms that it uses more than its language does.

Texts are counted once, and counts are added up inside each task before they are shuffled. The vocabulary of a language
is cut into blocks of about `block_terms` terms. In each block a source is a list of (term id, count) sorted by id. For
each unordered pair of sources and each block, one task gets the two lists and merges them: a galloping search finds
the terms that both use, the others are priced against the smoothed zero of the other side, and terms that neither uses
are priced at once by their number. The difference counts for both directions. No task holds more than one block of
two sources, however large the vocabulary or the hottest source.

Results in the corner cases: null texts, languages and sources count as empty ones, and repeated rows count each time.
A source without any term takes part with zero counts. Where a language has no common term, its sources diverge by 0.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vacantia.session import checkpoint_dir

SCALE, SMOOTHING = 1_000_000_000, 5
LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()  # bytes.lower changes A-Z only
HELD_COUNTS, SLICES = 400_000, 64


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and characters beyond ASCII, in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(LETTERS).split()


def count_terms(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, source, term, docs, n): partial counts of documents and occurrences, to be added up.

    A row with a null term stands for the group itself, so that a group without terms is not lost.
    """

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (docs_with, counts) in held.items():
            found = pa.array([None, *counts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(found)), pa.repeat(source, len(found)), found,
                 pa.array([0, *map(docs_with.__getitem__, counts)], pa.int64()), pa.array([0, *counts.values()], pa.int64())],
                ["lang", "source", "term", "docs", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for i in range(batch.num_rows):
                docs_with, counts = held.setdefault((batch[0][i].as_py(), batch[1][i].as_py()), (Counter(), Counter()))
                before = len(counts)
                found = terms(batch[2][i].as_py())
                counts.update(found)
                docs_with.update(set(found))
                size += len(counts) - before
                if size > HELD_COUNTS:
                    yield from rows(held)
                    held, size = {}, 0
        yield from rows(held)

    whole = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (lang, source, text)])
    return whole.mapInArrow(run, "lang string, source string, term string, docs long, n long")


def common_terms(docs: DataFrame, min_docs: int = 30, **columns: str) -> DataFrame:
    """(lang, source, term, n): occurrences of the terms that at least `min_docs` documents of the language hold.

    One shuffle by language and term serves both sums. Each group also has a row with a null term.
    """
    added = (count_terms(docs, **columns).repartition("lang", "term").groupBy("lang", "source", "term")
             .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    everywhere = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return (added.withColumn("everywhere", everywhere)
            .where((F.col("everywhere") >= min_docs) | F.col("term").isNull()).select("lang", "source", "term", "n"))


def share(n: str, total: str, size: str) -> Column:
    """The share of a term with `n` of `total` occurrences among `size` terms, in whole billionths and at least 1."""
    top = (F.col(n) + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    rest = top % (F.col(total) + SMOOTHING * F.col(size)).cast("decimal(20,0)")
    return ((top - rest) / (F.col(total) + SMOOTHING * F.col(size)).cast("decimal(20,0)")).cast("long") + 1


def shares(n: np.ndarray, total: int, size: int) -> np.ndarray:
    """The same shares for an array of counts, by long division in three steps that stay within 64 bits."""
    whole = total + SMOOTHING * size
    result, rest = np.zeros(len(n), np.int64), n + SMOOTHING
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + step
    return result + 1


def gallop(few: np.ndarray, many: np.ndarray, stride: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `few` and in `many` of the values that both sorted arrays hold.

    For each run of `few`, the reach into `many` doubles until it passes the run's last value; only that stretch is
    searched, and the next run starts where this one ended.
    """
    at, low = np.zeros(len(few), np.int64), 0
    for start in range(0, len(few), stride):
        run = few[start:start + stride]
        reach = stride
        while low + reach < len(many) and many[low + reach] < run[-1]:
            reach *= 2
        at[start:start + stride] = low + np.searchsorted(many[low:low + reach + 1], run)
        low = int(at[min(start + stride, len(few)) - 1])
    inside = np.flatnonzero(at < len(many))
    found = inside[many[at[inside]] == few[inside]]
    return found, at[found]


def divergence(ids: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray], totals: tuple[int, int],
               size: int, in_block: int) -> int:
    """Sum of the differences of two sources' shares over the `in_block` terms of a block."""
    few, many = sorted((0, 1), key=lambda i: len(ids[i]))
    both = dict(zip((few, many), gallop(ids[few], ids[many])))
    priced = [shares(counts[i], totals[i], size) for i in (0, 1)]
    zero = [int(shares(np.zeros(1, np.int64), totals[i], size)[0]) for i in (0, 1)]
    result = int(np.abs(priced[0][both[0]] - priced[1][both[1]]).sum())
    for i in (0, 1):
        result += int(np.abs(np.delete(priced[i], both[i]) - zero[1 - i]).sum())
    neither = in_block - len(ids[0]) - len(ids[1]) + len(both[0])
    return result + neither * abs(zero[0] - zero[1])


def _pair_sums(counts: DataFrame, groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """(lang, a, b, value) for each unordered pair of sources that shares a language with terms."""
    lists = (groups.join(blocks, "lang").join(counts, ["lang", "source", "block"], "left")
             .groupBy("lang", "source", "block", "total", "size", "in_block")
             .agg(F.array_sort(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("id", "n")))).alias("terms"))
             .select("lang", "source", "block", "total", "size", "in_block", F.col("terms.id").alias("ids"),
                     F.col("terms.n").alias("counts")))
    names = groups.select("lang", "source")
    pairs = (names.withColumnRenamed("source", "a").join(names.withColumnRenamed("source", "b"), "lang")
             .where("a < b"))
    key = ["lang", "a", "b", "block"]

    def merge(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = ({name: side[name][0] for name in ("ids", "counts", "total", "size", "in_block")} for side in (left, right))
        value = divergence(*(tuple(np.asarray(x[name].values, np.int64) for x in (a, b)) for name in ("ids", "counts")),
                           (a["total"].as_py(), b["total"].as_py()), a["size"].as_py(), a["in_block"].as_py())
        return pa.table({"lang": left["lang"], "a": left["a"], "b": left["b"], "value": [value]})

    def side(one: str) -> GroupedData:
        rows = pairs.withColumn("source", F.col(one)).join(lists, ["lang", "source"])
        return rows.toDF(*rows.columns).groupBy(*key)  # fresh columns, so that the two sides can meet

    merged = side("a").cogroup(side("b")).applyInArrow(merge, "lang string, a string, b string, value long")
    return merged.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, block_terms: int = 1 << 13,
                  **columns: str) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part `pair` ranks the other sources of the language by their divergence, part `term` the `top_terms` terms that
    the source uses most beyond the language as a whole. Ties are ranked by item.
    """
    checkpoint_dir(docs.sparkSession)
    found = common_terms(docs, min_docs, **columns).checkpoint()
    kept = found.where("term IS NOT NULL")
    vocabulary = kept.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"))
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("size"), F.sum("n_lang").alias("total_lang"))
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("size") / block_terms))
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))  # so that a large language meets its size in many tasks
    sliced = vocabulary.withColumn("slice", F.pmod(F.hash("term"), F.lit(SLICES)))
    numbered = (sliced.join(sizes.withColumn("slice", slices), ["lang", "slice"]).drop("slice").withColumn("block", block)
                .withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))))
    counts = kept.join(numbered, ["lang", "term"]).checkpoint()
    groups = (found.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(sizes, "lang", "left")
              .select("lang", "source", "total", F.coalesce("size", F.lit(0)).alias("size"),
                      F.coalesce("total_lang", F.lit(0)).alias("total_lang"))).checkpoint()
    blocks = counts.groupBy("lang", "block").agg(F.max("id").cast("long").alias("in_block"))

    names = groups.select("lang", "source")
    ways = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
    sums = _pair_sums(counts.select("lang", "source", "block", "id", "n"), groups, blocks)
    both = sums.select("lang", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("way"), "value").select(
        "lang", "way.*", "value")
    pairs = ways.join(both, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    excess = share("n", "total", "size") - share("n_lang", "total_lang", "size")
    above = (counts.select("lang", "source", "term", "n", "n_lang").join(groups, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
             .where("value > 0"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
