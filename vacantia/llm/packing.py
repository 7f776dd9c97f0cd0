"""Bounded-space online packing of token documents into fixed-length training sequences.

Each task reads its documents once and keeps `open_windows` sequences open. What a document has beyond whole sequences
goes into the open window where it leaves the least room. If it fits nowhere, the fullest window takes as much of it
as it can hold and is emitted. At the end of a task the open windows are merged into full ones, and the one that stays
partly filled is merged with those of other tasks.

Memory per task is the open windows and one document. A null or empty text is the end token alone; repeated rows are
packed as often as they occur; an empty table gives no sequence.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.byte_bpe import encode
from vacantia.session import checkpoint_dir

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
MERGED_TASKS = 4096  # tasks whose last windows are merged together


class Packer:
    """Open windows of one task. A piece is (document, start, token ids, tokens in the document)."""

    def __init__(self, length: int, open_windows: int, first_id: int) -> None:
        self.length, self.most, self.next_id = length, open_windows, first_id
        self.room: list[tuple[int, int]] = []  # (free tokens, window), least room first
        self.windows: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple], sequence: int | None = None) -> None:
        """Write the pieces of a finished sequence."""
        if sequence is None:
            sequence, self.next_id = self.next_id, self.next_id + 1
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset))
            offset += len(ids)

    def add(self, doc: object, ids: np.ndarray) -> None:
        """Place one document."""
        whole = len(ids) // self.length * self.length
        for start in range(0, whole, self.length):
            self.emit([(doc, start, ids[start:start + self.length], len(ids))])
        if whole < len(ids):
            self.place((doc, whole, ids[whole:], len(ids)))

    def place(self, piece: tuple) -> None:
        size = len(piece[2])
        at = bisect_left(self.room, (size, -1))
        if at < len(self.room):
            free, window = self.room.pop(at)
        elif len(self.room) < self.most:
            free, window = self.length, self.next_id
            self.next_id += 1
            self.windows[window] = []
        else:
            doc, start, ids, total = piece
            free, window = self.room.pop(0)
            self.emit(self.windows.pop(window) + [(doc, start, ids[:free], total)], window)
            return self.place((doc, start + free, ids[free:], total))
        self.windows[window].append(piece)
        if free > size:
            insort(self.room, (free - size, window))
        else:
            self.emit(self.windows.pop(window), window)

    def finish(self, last_id: int) -> None:
        """Merge the open windows: fill each from the emptiest one; the rest becomes sequence `last_id`."""
        line = [piece for _, window in self.room for piece in self.windows[window]]
        held: list[tuple] = []
        free = self.length
        for doc, start, ids, total in line:
            while len(ids):
                held.append((doc, start, ids[:free], total))
                start, ids, free = start + len(held[-1][2]), ids[free:], free - len(held[-1][2])
                if not free:
                    self.emit(held)
                    held, free = [], self.length
        self.emit(held, last_id)


def merge_tails(tails: pd.DataFrame, length: int) -> pd.DataFrame:
    """Best-fit decreasing over the last windows of many tasks: (tail, sequence_id, shift) for each."""
    room: list[tuple[int, int]] = []
    rows = []
    for tail, size in tails.sort_values(["size", "tail"], ascending=[False, True])[["tail", "size"]].itertuples(False):
        at = bisect_left(room, (size, -1))
        free, sequence = room.pop(at) if at < len(room) else (length, tail)
        rows.append((tail, sequence, length - free))
        insort(room, (free - size, sequence))
    return pd.DataFrame(rows, columns=["tail", "merged", "shift"])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, open_windows: int = 64,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: its document, place and checksum there, and its sequence and offset in that.

    Sequence ids are unique, not consecutive. `tokenizer` is a byte-level BPE file that every machine can read.
    """
    checkpoint_dir(docs.sparkSession)
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, {PIECE}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = TaskContext.get().partitionId() << 33
        packer = Packer(length, open_windows, tail + 1)

        def written(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * 7
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind if i == 0 else pa.int64()) for i, c in enumerate(columns)],
                ["doc_id", *(x.split()[0] for x in PIECE.split(", "))])

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, np.append(encode(tokenizer, body.as_py()), np.uint32(end_id)).astype("<u4"))
            yield written(kind)
        if kind is not None:
            packer.finish(tail)
            yield written(kind)

    pieces = docs.select(F.col(doc_id).alias("doc_id"), text).mapInArrow(run, schema).checkpoint()
    is_tail = F.col("sequence_id") % (1 << 33) == 0
    tails = pieces.where(is_tail).groupBy(F.col("sequence_id").alias("tail")).agg(F.sum("length").alias("size"))
    merged = tails.groupBy(F.floor(F.shiftright("tail", 33) / MERGED_TASKS)).applyInPandas(
        lambda group: merge_tails(group, length), "tail long, merged long, shift long")
    moved = pieces.where(is_tail).join(merged, F.col("sequence_id") == F.col("tail")).select(
        *pieces.columns[:5], F.col("merged").alias("sequence_id"), (F.col("offset") + F.col("shift")).alias("offset"))
    return pieces.where(~is_tail).union(moved)
