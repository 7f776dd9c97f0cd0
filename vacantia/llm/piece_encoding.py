"""SentencePiece encoding and decoding of whole texts by suffix-array matching.

Texts fall into units at spaces, and each unit that a task has not met before is encoded once. The new units of a batch
are written one after another and indexed by a suffix array. A binary search for every piece of the vocabulary gives
the range of suffixes that begin with it, so all its occurrences at once. These occurrences are edges from their first
to their last letter. Sorted by position, they are relaxed from left to right: at every letter exactly one edge
continues the encoding of the text before it.

The vocabulary is of the BPE kind: pairs merge in order of rank. Two pieces can stand side by side in an encoding if no
merge across their border comes before the merges that form them. An edge is taken if its piece may follow the piece
that ends where it begins; a chain of such neighbours is the one encoding that merging gives.

Results in the corner cases: a null or empty text has no pieces; letters without a piece become their UTF-8 bytes;
decoding gives the text back unless it holds the space mark U+2581, which comes back as a space; repeated rows give
repeated results; units of any length are encoded whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from vacantia.llm.batches import map_rows

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n\t]+|{SPACE}+|[\n\t]")
NEVER = np.int64(1) << 40
LETTERS_AT_ONCE, UNITS_KEPT = 1 << 20, 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by number. `made` is the rank at which merging forms a piece (-1 for single letters); `left` and `right`
    are the pieces it is formed from; `pairs` holds every two pieces that merge, as left * size + right, ascending."""

    ids: np.ndarray
    names: list[str]
    made: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_rank: np.ndarray
    byte_ids: list[int]
    text_of: list[bytes]

    def merge_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Rank of the merge of neighbours x and y, or NEVER."""
        key = x * len(self.names) + y
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_rank[at], NEVER)

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces a and b alone.

        The merges that form a and b are undone, latest first. Whenever two neighbours at the border could merge before
        one of them goes into a larger piece, the border does not last. Of equal merges the left one comes first.
        """
        fine = np.ones(len(a), bool)
        open_, x, y = np.arange(len(a)), a.copy(), b.copy()
        x_ends, y_ends = np.full((2, len(a)), NEVER)
        while len(open_):
            rank = self.merge_rank(x, y)
            crossed = (rank < x_ends) & (rank <= y_ends) & (rank < NEVER)
            fine[open_[crossed]] = False
            go = ~crossed & ((self.made[x] >= 0) | (self.made[y] >= 0))
            open_, x, y, x_ends, y_ends = open_[go], x[go], y[go], x_ends[go], y_ends[go]
            undo_x = self.made[x] > self.made[y]
            x_ends, y_ends = np.where(undo_x, self.made[x], x_ends), np.where(undo_x, y_ends, self.made[y])
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
        return fine


def merge(symbols: list[str], rank: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """Plain pair merging of a short string: what is left, and the last pair merged."""
    last = None
    while len(symbols) > 1:
        best, at = min((rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
        if best == NEVER:
            break
        last = symbols[at], symbols[at + 1]
        symbols = [*symbols[:at], "".join(last), *symbols[at + 2:]]
    return symbols, last


@lru_cache(maxsize=2)
def load_vocabulary(model: str) -> Vocabulary:
    """The vocabulary file as arrays, kept for the life of the process. Pieces that merging never forms are left out."""
    source = sentencepiece.SentencePieceProcessor(model_file=model)
    every = range(source.vocab_size())
    plain = [i for i in every if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
    plain.sort(key=lambda i: -source.get_score(i))
    rank = {source.id_to_piece(i): n for n, i in enumerate(plain)}
    number: dict[str, int] = {}
    ids, made, left, right = [], [], [], []
    for piece_id in sorted(plain, key=lambda i: len(source.id_to_piece(i))):
        name = source.id_to_piece(piece_id)
        whole, last = merge(list(name), rank)
        if len(whole) > 1 or "\n" in name or "\t" in name:
            continue
        a, b = (number[last[0]], number[last[1]]) if last else (-1, -1)
        number[name] = len(ids)
        ids.append(piece_id)
        left.append(a)
        right.append(b)
        made.append(max(rank[name], made[a], made[b]) if last else -1)
    pairs = {number[n[:i]] * len(ids) + number[n[i:]]: rank[n] for n in number for i in range(1, len(n))
             if n[:i] in number and n[i:] in number}
    keys = np.array(sorted(pairs), np.int64)
    text_of = [bytes([int(source.id_to_piece(i)[3:5], 16)]) if source.is_byte(i) else b"" if source.is_control(i)
               else source.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
    return Vocabulary(np.array(ids), list(number), np.array(made), np.array(left), np.array(right), keys,
                      np.array([pairs[k] for k in keys.tolist()]),
                      [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)], text_of)


def suffix_keys(codes: np.ndarray, bits: int, longest: int) -> list[np.ndarray]:
    """The first `longest` letters of every suffix, packed into as few integers as hold them, first letters first."""
    per_key = 62 // bits
    padded = np.concatenate([codes, np.zeros(longest + per_key, np.int64)])
    keys = []
    for begin in range(0, longest, per_key):
        key = np.zeros(len(codes), np.int64)
        for i in range(begin, begin + per_key):
            key = key << bits | padded[i:i + len(codes)]
        keys.append(key)
    return keys


def first_at_least(suffixes: list[np.ndarray], wanted: list[np.ndarray]) -> np.ndarray:
    """Binary search, for all wanted keys at once: how many of the sorted suffixes come before each."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(suffixes[0]))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(suffixes[0]) - 1)
        less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
        for have, want in zip(suffixes, wanted):
            less |= same & (have[middle] < want)
            same &= have[middle] == want
        low, high = np.where(less & (low < high), middle + 1, low), np.where(less, high, np.minimum(high, middle))
    return low


def occurrences(text: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Start and piece number of every occurrence of every piece in a text of code points (0 between units)."""
    letters = np.unique(text)
    code = {chr(c): i for i, c in enumerate(letters.tolist()) if c}
    present = [n for n, name in enumerate(vocabulary.names) if all(c in code for c in name)]
    if not present:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = np.array([len(vocabulary.names[n]) for n in present])
    bits, longest = int(len(letters) + 1).bit_length(), int(size.max())
    keys = suffix_keys(np.searchsorted(letters, text), bits, longest)
    order = np.lexsort(keys[::-1])
    suffixes = [k[order] for k in keys]
    table = np.zeros((len(present), longest), np.int64)
    for row, n in enumerate(present):
        table[row, :size[row]] = [code[c] for c in vocabulary.names[n]]
    after = table.copy()
    after[np.arange(len(present)), size - 1] += 1  # the first key past all suffixes that begin with the piece

    def packed(rows: np.ndarray) -> list[np.ndarray]:
        per_key = 62 // bits
        wide = np.pad(rows, ((0, 0), (0, -longest % per_key)))
        return [sum(wide[:, i + j] << bits * (per_key - 1 - j) for j in range(per_key))
                for i in range(0, wide.shape[1], per_key)]

    begin, end = first_at_least(suffixes, packed(table)), first_at_least(suffixes, packed(after))
    times = end - begin
    place = np.repeat(begin - (np.cumsum(times) - times), times) + np.arange(times.sum())
    return order[place], np.repeat(np.array(present), times)


def encode_units(units: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all units in a row, and how many each unit has."""
    text = np.frombuffer(("\0".join(units) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
    size = np.fromiter(map(len, units), np.int64, len(units))
    begin = np.cumsum(size + 1) - size - 1
    unit = np.repeat(np.arange(len(units)), size + 1)
    start, piece = occurrences(text, vocabulary)
    length = np.fromiter(map(len, vocabulary.names), np.int64, len(vocabulary.names))[piece]
    lone = np.ones(len(text), bool)
    lone[start[length == 1]] = False
    lone[begin + size] = False
    lone = np.flatnonzero(lone)  # letters without a piece stand alone, with the number -1
    start = np.concatenate([start, lone])
    piece = np.concatenate([piece, np.full(len(lone), -1)])
    end = start + np.concatenate([length, np.ones(len(lone), np.int64)])
    depth = end - begin[unit[start]]
    by_depth = np.argsort(depth, kind="stable")
    start, piece, end = start[by_depth], piece[by_depth], end[by_depth]
    cuts = np.searchsorted(depth[by_depth], np.arange(1, int(size.max(initial=0)) + 2))
    last, came_from = np.full(len(text) + 1, -1), np.full(len(text) + 1, -1)
    for low, high in zip(cuts, cuts[1:]):
        s, p, e = start[low:high], piece[low:high], end[low:high]
        before = last[s]
        known = (before >= 0) & (p >= 0)  # nothing merges across a unit's start or a letter without a piece
        fits = ~known
        fits[known] = vocabulary.may_follow(before[known], p[known])
        last[e[fits]], came_from[e[fits]] = p[fits], s[fits]
    used = np.zeros(len(text) + 1, bool)
    at, first = begin + size, begin
    while len(at):
        used[at] = True
        at = came_from[at]
        go = at > first
        at, first = at[go], first[go]
    ends = np.flatnonzero(used)
    found = np.where(last[ends] >= 0, vocabulary.ids[last[ends]], -1 - text[ends - 1])
    if (found < 0).any():  # spell out lone letters in bytes
        spelled = [[int(x)] if x >= 0 else [vocabulary.byte_ids[b] for b in chr(-1 - int(x)).encode()] for x in found]
        ends = np.repeat(ends, [len(x) for x in spelled])
        found = np.array([x for part in spelled for x in part])
    return found.astype(np.int32), np.diff(np.searchsorted(ends, begin + size, "right"), prepend=0)


class Encoder:
    """Encodes texts, and keeps the pieces of units it has met."""

    def __init__(self, model: str) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each whole text."""
        if len(self.place) > UNITS_KEPT:
            self.forget()
        place = self.place
        rows = [[place.setdefault(u, len(place)) for u in UNIT.findall(SPACE + t.replace(" ", SPACE))] if t else []
                for t in texts]
        self._learn(list(islice(place, len(self.sizes), None)))
        units = np.fromiter(chain.from_iterable(rows), np.int64, sum(map(len, rows)))
        sizes = self.sizes[units]
        ends = np.cumsum(sizes)
        begin = np.cumsum(self.sizes) - self.sizes
        ids = self.ids[np.repeat(begin[units] - ends + sizes, sizes) + np.arange(sizes.sum())]
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *map(len, rows)])]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, units: list[str]) -> None:
        """Encode new units, as many at a time as the letter bound allows."""
        ids, sizes = [self.ids], [self.sizes]
        ends = np.cumsum([len(u) + 1 for u in units])
        begin = 0
        while begin < len(units):
            reach = LETTERS_AT_ONCE + (ends[begin - 1] if begin else 0)
            end = max(begin + 1, int(np.searchsorted(ends, reach)))
            found, size = encode_units(units[begin:end], load_vocabulary(self.model))
            ids.append(found)
            sizes.append(size)
            begin = end
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)


def decode(model: str, ids: np.ndarray) -> str:
    """The text of a sequence of piece ids."""
    text_of = load_vocabulary(model).text_of
    return b"".join([text_of[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece_ids, n_pieces, round_trip): whether decoding the ids gives the text again."""
    encoder = Encoder(model)

    def work(batch: pa.RecordBatch) -> dict:
        ids, same = [], []
        for at in range(0, len(batch), 1000):
            texts = batch.column(1)[at:at + 1000].to_pylist()
            found = encoder.encode(texts)
            same += [decode(model, x) == (t or "") for x, t in zip(found, texts)]
            ids += found
        return {"doc_id": batch.column(0), "piece_ids": ids, "n_pieces": [len(x) for x in ids], "round_trip": same}

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_rows(docs, [doc_id, text], work,
                    f"doc_id {kind}, piece_ids array<int>, n_pieces long, round_trip boolean")
