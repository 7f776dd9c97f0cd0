"""A Merkle manifest of a table: one root for all rows, and for each row the proof that ties it to the root.

A row's leaf is the SHA-256 of its columns. The leaves of each group, in key order, form a tree in which every
`fanout` neighbours are hashed to their parent; the groups' roots, in group order, form one more tree. Anyone who holds
a row, its siblings and the root can tell whether the row is unchanged.

Trees are built from aligned blocks of `fanout ** height` nodes. A block keeps each of its levels as one string of
64-digit hashes: fixed-width substrings of a level are hashed to the next, and the substrings to the left and right of
a node inside its run are its siblings. The tops of the blocks are the nodes of the next, much smaller round, until one
node is left. A block holds few rows, whatever the size of its group, and positions come from a range-partitioned sort,
so no group passes through one task.

Results in the corner cases: a null column and an empty text have different leaves; null keys and null groups come
first; rows with equal keys are ordered by their leaves; repeated rows are leaves of their own. A tree of one node has
that node as its root and no siblings. An empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.session import checkpoint_dir

WIDTH = 64  # hexadecimal digits of a SHA-256


def leaf_hash(*columns: Column | str) -> Column:
    """SHA-256 over the columns: `-` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _place(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds `pos`, each node's place in its `tree` from 0 on, and `size`, the tree's number of nodes.

    Nodes are sorted in range partitions, so a large tree spans many of them; its place in each partition begins where
    the partitions before end.
    """
    ranged = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())).checkpoint()
    stretches = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.select("tree", "part", F.sum("n").over(tree).alias("size"),
                                 (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return (ranged.join(stretches, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift"))
            .drop("part", "at", "shift"))


def _digits(level: Column, first: Column, n: Column) -> Column:
    """`n` hashes of a level, from number `first` on (fewer where the level ends)."""
    return F.substring(level, (first * WIDTH + 1).cast("int"), (n * WIDTH).cast("int"))


def _parents(level: Column, fanout: int) -> Column:
    """The next level: every run of `fanout` hashes becomes their hash."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (fanout * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda run: F.sha2(_digits(level, run * fanout, F.lit(fanout)), 256)),
                        "").cast("binary")


def _blocks(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """One row per aligned block: its members in order, its `levels` from the members up."""
    member = F.struct("pos", *[c for c in nodes.columns if c not in ("tree", "size", "pos")])
    blocks = (nodes.groupBy("tree", "size", F.expr(f"pos div {fanout ** height}").alias("block"))
              .agg(F.array_sort(F.collect_list(member)).alias("members")))
    steps = F.filter(F.array(*[F.lit(fanout ** level) for level in range(height)]), lambda width: width < F.col("size"))
    levels = F.aggregate(steps, F.array(F.array_join("members.node", "").cast("binary")), lambda built, _: F.concat(
        built, F.array(_parents(F.element_at(built, -1), fanout))))
    return blocks.withColumn("levels", levels)


def _siblings(slot: Column, fanout: int) -> Column:
    """The (left, right) siblings of a block's member on each level below its top."""

    def beside(level: Column, height: Column) -> Column:
        node = F.floor(slot / F.pow(F.lit(fanout), height))
        run = F.floor(node / fanout) * fanout
        return F.struct(_digits(level, run, node - run).cast("string").alias("left"),
                        _digits(level, node + 1, run + fanout - 1 - node).cast("string").alias("right"))

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), beside)


def _climb(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """The blocks of all trees, each with `above`, the siblings from its top to the root of its tree, and that `root`."""
    blocks = _blocks(nodes, fanout, height).checkpoint().withColumn("top", F.element_at("levels", -1).cast("string"))
    width = fanout ** height
    if not blocks.where(F.col("size") > width).head(1):
        return blocks.withColumn("root", F.col("top")).withColumn(
            "above", F.expr("cast(array() as array<struct<left: string, right: string>>)"))
    tops = blocks.select("tree", F.ceil(F.col("size") / width).alias("size"), F.col("block").alias("pos"),
                         F.col("top").alias("node"))
    higher = _members(_climb(tops, fanout, height), fanout).select(
        "tree", F.col("pos").alias("block"), "root", F.col("siblings").alias("above"))
    return blocks.join(higher, ["tree", "block"])


def _members(blocks: DataFrame, fanout: int) -> DataFrame:
    """The members of all blocks with their siblings up to `root`."""
    keep = [c for c in ("subroot", "root") if c in blocks.columns]
    proven = F.transform("members", lambda m, slot: F.struct(
        m.alias("member"), F.concat(_siblings(slot, fanout), F.col("above")).alias("siblings")))
    return blocks.select("tree", *keep, F.explode(proven).alias("x")).select("tree", *keep, "x.member.*", "x.siblings")


def build_manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source",
                   carry: dict[str, Column] | None = None, fanout: int = 3, height: int = 5) -> DataFrame:
    """(key, leaf, subroot, root, siblings) for every row; siblings are (left, right) hashes from the leaf upwards.

    `carry` names further values of the rows to return beside their proofs.
    """
    checkpoint_dir(rows.sparkSession)
    extra = F.struct(F.lit(None).alias("nothing"), *[c.alias(name) for name, c in (carry or {}).items()])
    leaves = rows.select(F.struct(F.col(group).alias("group")).alias("tree"), F.col(key).alias("key"),
                         leaf_hash(*columns).alias("node"), extra.alias("extra"),
                         F.monotonically_increasing_id().alias("copy")).checkpoint()
    blocks = _climb(_place(leaves, ["key", "node", "copy"]).drop("copy"), fanout, height).withColumnRenamed("root", "subroot")
    groups = blocks.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("node"))
    roots = _members(_climb(_place(groups, ["group"]), fanout, height), fanout).select(
        F.col("group").alias("tree"), "root", F.col("siblings").alias("beyond"))
    whole = blocks.join(roots, "tree").withColumn("above", F.concat("above", "beyond"))
    return _members(whole, fanout).select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "siblings",
        *[F.col(f"extra.{name}").alias(name) for name in carry or {}])


def proof_digest(siblings: Column | str = "siblings") -> Column:
    """SHA-256 over all siblings of a proof, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold_proof(leaf: Column, siblings: Column | str = "siblings") -> Column:
    """The root that a leaf and its siblings lead to; it equals the manifest's root only for an unchanged row."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
