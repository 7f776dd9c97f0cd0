"""Date parsing and the effective-date rule."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.text import col_

# The reference instant the reports are computed at unless a caller passes another one.
DEFAULT_AS_OF = "2026-07-01 00:00:00"
# Publication dates before this instant are treated as placeholders (for example the 1970 epoch).
EARLIEST_PLAUSIBLE = "2015-01-01 00:00:00"


def ts_lit(value: str | _dt.datetime | None = None) -> Column:
    """A timestamp literal for an `as_of` argument, read in the session's UTC zone."""
    value = DEFAULT_AS_OF if value is None else value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


# The zone names of RFC 2822 stand for fixed offsets, whatever the season.
RFC2822_ZONES = {"EST": "-0500", "EDT": "-0400", "CST": "-0600", "CDT": "-0500", "MST": "-0700", "MDT": "-0600",
                 "PST": "-0800", "PDT": "-0700"}


def parse_rfc2822(c: Column | str) -> Column:
    """RFC 2822 date-time ('Sat, 30 May 2026 07:15:00 GMT' or with a numeric offset) as a UTC timestamp, else NULL."""
    body = F.regexp_replace(F.trim(col_(c)), r"^[A-Za-z]{3},\s*", "")
    for zone, offset in RFC2822_ZONES.items():
        body = F.regexp_replace(body, rf"\s{zone}$", f" {offset}")
    return F.coalesce(
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss z")),
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm z")),
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm Z")),
    )


def posted_at(utc_text: Column | str, relative_text: Column | str, as_of: Column) -> Column:
    """Publication time: the UTC field when it is a date-time; else as_of minus the first integer (days, whatever
    unit follows); else as_of for 'today', 'just', 'aujourd' or 'hoy' in any case; else NULL."""
    utc = F.try_to_timestamp(F.nullif(F.trim(col_(utc_text)), F.lit("")))
    rel = col_(relative_text)
    digits = F.regexp_extract(rel, r"(\d+)", 1)
    n_days = F.when(digits != "", digits.try_cast("int"))
    shifted = F.timestamp_add("DAY", -n_days, as_of)
    today = F.lower(rel).rlike("today|just|aujourd|hoy")
    return F.coalesce(utc, F.when(n_days.isNotNull(), shifted), F.when(today, as_of))


def effective_at(published: Column | str, collected: Column | str, as_of: Column) -> Column:
    """Publication date when it lies in [2015-01-01, as_of], else the collection date."""
    p = col_(published)
    plausible = p.isNotNull() & (p >= ts_lit(EARLIEST_PLAUSIBLE)) & (p <= as_of)
    return F.when(plausible, p).otherwise(col_(collected))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded down."""
    seconds = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(seconds / F.lit(86_400_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")
