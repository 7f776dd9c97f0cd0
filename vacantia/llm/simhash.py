"""Near-duplicate documents by SimHash: every pair of fingerprints within a few bits is found, then grouped.

A document's fingerprint has one bit per majority vote over the XXH64 hashes of its word shingles. Fingerprints, not
documents, are compared, so a thousand copies cost one comparison.

Candidates come from an exact rule. Cut the 64 bits into four bands: fingerprints that differ in at most two bits
agree in at least two whole bands, so they meet under one of six keys of 32 equal bits. Where more than `split_above`
fingerprints share such a key, the remaining 32 bits are cut the same way. No group can then hold more than 2**16
fingerprints, whatever the data, and no link is lost.

Within a group the remaining bits are stored as vertical bit planes, 64 fingerprints to a machine word. One row is
compared with 64 others at a time: XOR with a plane gives their differing bits, two carry-save counters add them up,
and words whose 64 distances all exceed the radius are abandoned. Each group returns a spanning set of links, never
all pairs. Groups are joined across the corpus by repeated minimum labels.

Results in the corner cases: a null or empty text has fingerprint zero and links like any other; repeated rows come
back as often as they came in; an empty table gives an empty result. A null key is never the smallest of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm.batches import ascii_words, map_rows
from vacantia.session import checkpoint_dir

PAIRS_OF_BANDS = [(a, b) for a in range(4) for b in range(a + 1, 4)]
LANE_WORDS = 1 << 15


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text: bit i is set if it is set in over half of the shingle hashes."""
    words = ascii_words((text or ""))
    if not words:
        return 0
    joined = b" ".join(words).lower()  # bytes.lower changes A-Z only
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):
        spans = zip(starts[at:at + (1 << 16)].tolist(), last[at:at + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = votes * 2 > len(last)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fp): each document's fingerprint as a signed 64-bit number."""

    def work(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
        return {"doc_id": batch.column(0), "fp": found.view(np.int64)}

    return map_rows(docs, [doc_id, text], work, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, fp long")


def _keyed(fps: DataFrame, rest: str, bits: int, *keys: str) -> DataFrame:
    """Six rows for each row: two of the four bands of `rest` join the key, the other two become the new `rest`."""
    width = bits // 4

    def band(i: int) -> Column:
        return F.shiftrightunsigned(rest, i * width).bitwiseAND((1 << width) - 1)

    choices = []
    for n, (a, b) in enumerate(PAIRS_OF_BANDS):
        c, d = (i for i in range(4) if i not in (a, b))
        choices.append(F.struct(F.lit(n).alias("n"), F.shiftleft(band(a), width).bitwiseOR(band(b)).alias("key"),
                                F.shiftleft(band(c), width).bitwiseOR(band(d)).alias("rest")))
    return (fps.select("fp", *keys, F.explode(F.array(*choices)).alias("x"))
            .select("fp", F.struct(*keys, "x.n", "x.key").alias("k"), F.col("x.rest").alias("rest")))


def merge_pairs(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i] for every i; afterwards label[x] is the smallest index in x's group."""
    while True:
        la, lb = label[a], label[b]
        if (la == lb).all():
            return
        low = np.minimum(la, lb)
        np.minimum.at(label, la, low)
        np.minimum.at(label, lb, low)
        while (label != label[label]).any():
            label[:] = label[label]


def linked_groups(rest: np.ndarray, start: np.ndarray, bits: int, radius: int) -> np.ndarray:
    """For rows sorted by group, the smallest row each row is linked to, directly or through others of its group.

    `start` holds the first row of each group; rows of one group are linked when `rest` differs in `radius` bits or
    fewer.
    """
    size = np.diff(np.append(start, len(rest)))
    words = (size + 63) // 64  # each group begins a new machine word
    first_word = np.cumsum(words) - words
    group = np.repeat(np.arange(len(start)), size)
    slot = first_word[group] * 64 + np.arange(len(rest)) - start[group]
    row_at = np.full(int(words.sum()) * 64, -1)
    row_at[slot] = np.arange(len(rest))
    lanes = np.zeros(len(row_at), np.uint64)
    lanes[slot] = rest

    def pack(flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags, bitorder="little").view(np.uint64)

    planes = [pack((lanes >> np.uint64(b)).astype(np.uint8) & 1) for b in range(bits)]
    used = pack(row_at >= 0)
    label = np.arange(len(rest))
    per_row = words[group]
    done = np.concatenate([[0], np.cumsum(per_row)])
    begin = 0
    while begin < len(rest):
        end = max(begin + 1, int(np.searchsorted(done, done[begin] + LANE_WORDS, "right")) - 1)
        row = np.repeat(np.arange(begin, end), per_row[begin:end])
        word = first_word[group[row]] + np.arange(len(row)) - (done[row] - done[begin])
        # counters per lane: `ones` and `twos` hold the count so far, `over` marks a count past three
        ones, twos, over = np.zeros((3, len(row)), np.uint64)
        for b in range(bits):
            differs = planes[b][word] ^ (-((rest[row] >> np.uint64(b)) & np.uint64(1)).astype(np.int64)).view(np.uint64)
            carry = ones & differs
            ones ^= differs
            over |= twos & carry
            twos ^= carry
            if b % 4 == 3:
                alive = (~_beyond(ones, twos, over, radius) & used[word]) != 0
                row, word, ones, twos, over = row[alive], word[alive], ones[alive], twos[alive], over[alive]
        near = ~_beyond(ones, twos, over, radius) & used[word]
        hit, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        merge_pairs(label, row[hit], row_at[word[hit] * 64 + lane])
        begin = end
    return label


def _beyond(ones: np.ndarray, twos: np.ndarray, over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count exceeds the radius (0 to 3)."""
    return over | ((ones | twos), twos, ones & twos, np.zeros_like(ones))[radius]


def _links(keyed: DataFrame, bits: int, radius: int) -> DataFrame:
    """(a, b): for each key, links that connect the fingerprints lying within the radius of each other."""

    def compare(keys: list, rest: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        start = np.flatnonzero(np.concatenate([[True], keys]))
        size = np.diff(np.append(start, len(rest)))
        several = np.repeat(size > 1, size)
        rest, fp = rest[several], fp[several]
        start = np.cumsum(size[size > 1]) - size[size > 1]
        label = linked_groups(rest.view(np.uint64), start, bits, radius) if len(rest) else np.arange(0)
        moved = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(fp[label[moved]]), pa.array(fp[moved])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last key may go on in the next batch
        for batch in batches:
            part = [np.asarray(batch.column(i)) for i in range(4)]
            held = part if held is None else [np.concatenate(x) for x in zip(held, part)]
            new = (held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1])
            cut = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
            if cut:
                yield compare(new[:cut - 1], held[2][:cut], held[3][:cut])
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            new = (held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1])
            yield compare(new, held[2], held[3])

    flat = keyed.select(F.xxhash64("k").alias("h"), F.xxhash64("k", F.lit(1)).alias("g"), "rest", "fp")
    return flat.repartition("h", "g").sortWithinPartitions("h", "g").mapInArrow(run, "a long, b long")


def near_links(fps: DataFrame, radius: int = 2, split_above: int = 4096) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join exactly those reachable in steps of `radius` bits."""
    if not 0 <= radius <= 2:
        raise ValueError("four bands find differences of up to two bits")
    keyed = _keyed(fps, "fp", 64)
    crowded = keyed.groupBy("k").agg(F.count("*").alias("n")).where(F.col("n") > split_above).select("k")
    small = _links(keyed.join(crowded, "k", "left_anti"), 32, radius)
    large = _links(_keyed(keyed.join(crowded, "k", "left_semi"), "rest", 32, "k"), 16, radius)
    return small.union(large)


def components(links: DataFrame, max_steps: int = 60) -> DataFrame:
    """(node, root): the smallest node reachable from each linked node.

    Two steps alternate until nothing changes: every node's larger neighbours are tied to its smallest neighbour, then
    its smaller ones. Each step writes its links to the shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges = edges.checkpoint()
    before = None
    for _ in range(max_steps):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(low, "u")
        edges = (tied.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))).distinct()).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
    raise RuntimeError(f"links did not settle in {max_steps} steps")


def _group_keys(marked: DataFrame, radius: int) -> DataFrame:
    """(fp, component_id): for each distinct fingerprint, the smallest key of its linked group."""
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(distinct.select("fp"), radius))
    member = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    return member.join(lowest, "root").select("fp", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): fingerprint in hexadecimal, and the smallest key of the linked group."""
    checkpoint_dir(docs.sparkSession)
    marked = add_fingerprints(docs, shingle, doc_id, text).checkpoint()
    return marked.join(_group_keys(marked, radius), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest key, with all its columns.

    Keys may be null or shared by different texts: a document is known by its key and its text together, and null
    keys come last."""
    checkpoint_dir(docs.sparkSession)
    own = F.struct(F.col(doc_id).isNull().alias("unknown"), F.col(doc_id).alias("id"), F.md5(text).alias("digest"))
    keyed = docs.select(own.alias("doc_id"), F.col(text).alias("text"))
    first = _group_keys(add_fingerprints(keyed, shingle).checkpoint(), radius).select("component_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), own.alias("own"))
    kept = rows.join(first, F.col("own") == F.col("component_id"), "left_semi")
    return kept.dropDuplicates(["own"]).select("row.*")
