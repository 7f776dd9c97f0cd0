"""Typed reads from loosely-typed JSON documents held as text (staged enrichment states, API records).

A document is parsed once into a VARIANT column; fields are then read by path with `try_variant_get`, which yields NULL
for a missing key or a value that does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.text import col_

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_doc(text: Column | str) -> Column:
    """JSON text as a VARIANT; NULL when the text does not parse."""
    return F.try_parse_json(col_(text))


def field(doc: Column, path: str) -> Column:
    """The raw VARIANT at a path (NULL when missing)."""
    return F.try_variant_get(doc, path, "variant")


def vtype(v: Column) -> Column:
    """Type name of a VARIANT value: OBJECT..., ARRAY..., STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = vtype(v)
    return t.isin(*NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")


def get_string(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "string")


def get_double(doc: Column, path: str) -> Column:
    """A number, or text holding a number (outer spaces ignored), as a double; NaN and anything else give NULL."""
    v = field(doc, path)
    t = vtype(v)
    d = F.when(is_number(v) | (t == "STRING"), F.try_variant_get(v, "$", "double"))
    return F.when(~F.isnan(d), d)


def get_boolean(doc: Column, path: str) -> Column:
    """Only a JSON boolean counts; any other value gives NULL."""
    v = field(doc, path)
    return F.when(vtype(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def get_timestamp(doc: Column, path: str) -> Column:
    """ISO date-time text read as UTC."""
    v = field(doc, path)
    return F.when(vtype(v) == "STRING", F.try_to_timestamp(F.try_variant_get(v, "$", "string")))


def get_bigint(doc: Column, path: str) -> Column:
    v = field(doc, path)
    return F.when(is_number(v) | (vtype(v) == "STRING"), F.try_variant_get(v, "$", "bigint"))


def variant_text(e: Column) -> Column:
    """Text of a JSON value: strings unquoted, everything else in its compact JSON form."""
    return F.when(vtype(e) == "STRING", F.try_variant_get(e, "$", "string")).otherwise(F.to_json(e))


def text_array(doc: Column, path: str) -> Column:
    """A list field as array<string>: missing or null gives []; arrays keep order and repeats without null elements;
    any other value becomes a one-element array of its text. An unparsable document gives []."""
    v = field(doc, path)
    t = vtype(v)
    elems = F.try_variant_get(v, "$", "array<variant>")
    as_array = F.transform(F.filter(elems, lambda e: ~F.is_variant_null(e)), variant_text)
    empty = F.array().cast("array<string>")
    return (F.when(v.isNull() | F.is_variant_null(v), empty)
            .when(t.startswith("ARRAY"), as_array)
            .otherwise(F.array(variant_text(v))))
