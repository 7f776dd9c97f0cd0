"""Source divergence, source mixing and the Merkle manifest on small hand-made rows, against brute force.

All texts, sources and languages below are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark
from vacantia.llm import merkle, source_divergence, source_mix
from vacantia.llm.queries import SOURCE_DIVERGENCE_SQL, divergent_sources

DOCS = "doc_id long, text string, lang string, source string, n_chars long, term string, pos int, `group` int, size int"
WORDS = "river stone MARKET window garden naïve silver winter 市場 bridge".split()


def documents(n: int = 90, seed: int = 5) -> list[tuple]:
    """Rows with null, empty and very long texts, null and empty groups, repeated keys and a repeated row."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(WORDS, weights=range(1, 11), k=rng.randint(0, 12))) + "\n1,5% x_y"
        rows.append((i, text, rng.choice(["aa", "aa", "bb", None]), rng.choice(["s1", "s1", "s2", "é", "", None]), i))
    rows += [(n, None, "aa", "s2", None), (n + 1, "", "cc", "alone", 0), (n + 2, "7 - 7", "aa", "numbers", 5),
             (n + 3, "river " * 60_000, "bb", "s2", 1), (None, "no key", None, "s1", 6), (3, "other text", "aa", "s1", 1)]
    return [(*r, "x", 1, 2, 3) for r in rows + rows[:1]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3)


@pytest.mark.parametrize("least, block_terms", [(30, 1 << 15), (1, 3)])
def test_divergence_equals_sql(docs, least, block_terms):
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text", "lang", "source").toPandas())
    sql = SOURCE_DIVERGENCE_SQL.replace("count(*) >= 30", f"count(*) >= {least}")
    found = source_divergence.audit_sources(docs, min_docs=least, block_terms=block_terms)
    assert_same_rows(rows_of_spark(found), rows_of_duck(con, sql))


def test_divergence_over_tables(spark, sf0001):
    assert_same_rows(rows_of_spark(divergent_sources(spark, sf0001)), rows_of_duck(duck_for(sf0001), SOURCE_DIVERGENCE_SQL))


def test_gallop_finds_shared_values():
    rng = np.random.default_rng(1)
    for few, many in ((0, 9), (5, 5000), (700, 40_000), (3000, 3000)):
        a, b = (np.sort(rng.choice(50_000, n, replace=False)) for n in (few, many))
        in_a, in_b = source_divergence.gallop(a, b)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_shares_stay_exact_for_huge_counts():
    counts = np.array([0, 7, 10**14 + 3], np.int64)
    total, size = 5 * 10**15, 10**7
    assert source_divergence.shares(counts, total, size).tolist() == [
        1 + 10**9 * (int(c) + 5) // (total + 5 * size) for c in counts]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and proofs of one tree, built level by level."""
    proofs = [[] for _ in leaves]
    level = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(h for h, _ in run[:k]), "".join(h for h, _ in run[k + 1:])))
        level = [(digest(*(h for h, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], proofs


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("fanout, height", [(3, 5), (2, 2)])
def test_manifest_equals_plain_trees(docs, fanout, height):
    groups = defaultdict(list)
    for r in documents():
        groups[r[3]].append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r[0] is not None, r[0] or 0, leaf((r[0], g, r[1]))) for r in groups[g]) for g in names}
    trees = {g: tree([m[2] for m in members[g]], fanout) for g in names}
    root, tops = tree([trees[g][0] for g in names], fanout)
    expected = Counter((m[1] if m[0] else None, m[2], trees[g][0], root, tuple(proof + top)) for g, top in zip(names, tops)
                       for m, proof in zip(members[g], trees[g][1]))
    found = merkle.build_manifest(docs, ["doc_id", "source", "text"], fanout=fanout, height=height).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.siblings))
                   for r in found) == expected


def test_proofs_tell_changed_rows(docs):
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = merkle.build_manifest(docs, ["doc_id", "text"], carry={"received": merkle.leaf_hash("doc_id", changed)})
    for r in found.select("leaf", "received", "root", merkle.fold_proof(F.col("received")).alias("folded")).collect():
        assert (r.folded == r.root) == (r.leaf == r.received)


def limited_shares(sizes: dict, weights: tuple, share: float, repeats: int) -> dict:
    """Targets by handing the excess of full sources to the others, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, still, target = share * sum(sizes.values()), set(names), {}
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if level * weight[s] >= repeats * sizes[s]}
        target |= {s: float(repeats * sizes[s]) if full else level * weight[s] for s in full or still}
        left -= sum(target[s] for s in full)
        still -= full or still
    return target


@pytest.mark.parametrize("weights, share", [((3, 1, 2), 1.5), ((1, 50), 0.3)])
def test_mix_meets_its_targets(docs, weights, share):
    rows = source_mix.mix_sources(docs, weights, share).collect()
    size, taken = Counter(), Counter()
    for r in rows:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((r[0], len((r[1] or "").split())) for r in documents())
    target = limited_shares(size, weights, share, 2)
    for r in rows:
        assert (r.source_size, r.target) == (size[r.source], pytest.approx(target[r.source]))
    for source, words in target.items():  # repeated keys may each lose a word to rounding
        assert abs(taken[source] - words) <= 2
    assert Counter(rows) == Counter(source_mix.mix_sources(docs.repartition(7), weights, share).collect())


def test_smaller_mixes_lie_inside_larger_ones(docs):
    small, large = ({(r.source, r.doc_id): r.taken for r in source_mix.mix_sources(docs, (1,), share).collect()}
                    for share in (0.2, 0.6))
    assert all(taken <= large[key] for key, taken in small.items())


def test_empty_tables(docs):
    none = docs.where("false")
    assert source_divergence.audit_sources(none).collect() == []
    assert merkle.build_manifest(none, ["doc_id"]).collect() == []
    assert source_mix.mix_sources(none).collect() == []
