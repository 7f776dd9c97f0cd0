"""Helpers shared by the text operators: words by ASCII white space, and row-wise work over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ascii_words(text: str) -> list[bytes]:
    """The maximal runs without space, tab, line feed, vertical tab, form feed and carriage return, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").split()


def map_rows(df: DataFrame, columns: list[str], work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply `work` to the given columns of each Arrow batch; it returns one list or array per output column.

    Only `columns` are read, so other columns of the input, whatever their names, play no part.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = work(batch)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.select(*columns).mapInArrow(run, schema)


def fold(key: str, folds: int) -> Column:
    """A fold number that depends on the key's text alone: CRC-32 modulo `folds` (a null key counts as empty)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds
