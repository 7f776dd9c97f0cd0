"""Text cleaning and fuzzy-similarity expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a company field holds when the employer is unknown; compared exactly (case-sensitive, no trimming).
INVALID_COMPANY_VALUES = ["", "null", "Empresa confidencial"]


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once per row, however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim removes only spaces)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def is_valid_company(c: Column | str) -> Column:
    """True when the company name is usable: not NULL, '', 'null' or the confidential placeholder."""
    c = col_(c)
    return F.coalesce(c.isNotNull() & ~c.isin(*INVALID_COMPANY_VALUES), F.lit(False))


def literal_contains_any(c: Column | str, needles: list[str]) -> Column:
    """Case-insensitive literal substring match on any needle; NULL never matches; no needles keeps all."""
    if not needles:
        return F.lit(True)
    low = F.lower(col_(c))
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.coalesce(F.instr(low, F.lower(F.lit(n))) > 0, F.lit(False))
    return cond


def similarity(a: Column, b: Column) -> Column:
    """100 * (1 - levenshtein / longer length); two empty strings are identical."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(100.0)).otherwise(
        100.0 * (1.0 - F.levenshtein(a, b).cast("double") / longest))


def word_start_windows_best(shorter: Column, longer: Column) -> Column:
    """Best similarity of `shorter` against the windows of `longer` of the same length that begin at a word start.

    A word start is a non-space character at the beginning of the text or right after white space. A word start with
    too little text after it gives no window. The windows are read with one regular-expression pass over the longer
    text (a capturing look-ahead at each word start).
    """
    n = F.length(shorter)
    pattern = F.concat(F.lit(r"(?s)(?<!\S)(?=(\S.{"), (F.greatest(n, F.lit(1)) - 1).cast("string"), F.lit("}))"))
    windows = F.regexp_extract_all(longer, pattern, 1)
    scores = F.transform(
        windows,
        lambda w: 100.0 * (1.0 - F.levenshtein(shorter, w).cast("double") / F.greatest(n, F.lit(1))),
    )
    return F.coalesce(F.array_max(scores), F.lit(0.0))


def partial_similarity(a: Column, b: Column, min_chars: int = 3) -> Column:
    """Best window similarity of the shorter text inside the longer one; 0 when the shorter is under min_chars."""
    a_short = F.length(a) <= F.length(b)
    shorter = F.when(a_short, a).otherwise(b)
    longer = F.when(a_short, b).otherwise(a)
    return F.when(F.length(shorter) < min_chars, F.lit(0.0)).otherwise(word_start_windows_best(shorter, longer))


def partly_similar(a: Column, b: Column, above: float, min_chars: int = 3) -> Column:
    """Whether the partial similarity of two texts lies above a bound, without measuring most of the windows.

    A window that is similar enough is at most k edits away from the shorter text. So of k + 1 pieces of the shorter text
    at least one stands in the window unchanged, and since both are equally long, it has moved by at most k / 2. Only
    windows with such a piece are measured."""
    a_short = F.length(a) <= F.length(b)
    shorter, longer = F.when(a_short, a).otherwise(b), F.when(a_short, b).otherwise(a)

    def pieces(short: Column, edits: Column) -> Column:
        def piece(i: Column) -> Column:
            start, end = (F.floor(x * F.length(short) / (edits + 1)).cast("int") for x in (i, i + 1))
            return F.struct(start.alias("start"), F.substring(short, start + 1, end - start).alias("text"))
        return F.filter(F.transform(F.sequence(F.lit(0), edits), piece), lambda p: F.contains(longer, p["text"]))

    def near(short: Column, edits: Column, found: Column) -> Column:
        moved = F.floor(edits / 2).cast("int")
        places = F.transform(found, lambda p: F.concat(
            F.lit(".{"), F.greatest(p["start"] - moved, F.lit(0)).cast("string"), F.lit(","),
            (p["start"] + moved).cast("string"), F.lit(r"}\Q"),
            F.replace(p["text"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
        pattern = F.concat(F.lit(r"(?s)(?<!\S)(?=\S)(?="), F.array_join(places, "|"), F.lit(")(?=(.{"),
                           F.length(short).cast("string"), F.lit("}))"))
        return F.exists(F.regexp_extract_all(longer, pattern, 1), lambda window: similarity(short, window) > above)

    edits = F.least(F.floor(F.length(shorter) * (1.0 - above / 100.0) + 1e-6).cast("int"), F.length(shorter) - 1)
    similar = once(pieces(shorter, edits), lambda found: F.when(F.size(found) > 0, near(shorter, edits, found)).otherwise(
        F.when(longer.isNotNull(), False)))
    return F.when(F.length(shorter) < min_chars, F.lit(0.0 > above)).otherwise(similar)


def match_score(a: Column, b: Column) -> Column:
    """Search and place score: the larger of plain similarity and 0.9 times the partial similarity."""
    return F.greatest(similarity(a, b), 0.9 * partial_similarity(a, b))


def clean_location(c: Column | str) -> Column:
    """Cut raw location text before a bullet, 'a través de', or the whole words 'via' / 'through'; then strip."""
    c = col_(c)
    cut = F.regexp_replace(c, r"(?s)(•|a través de|(?<![\p{L}\p{N}_])(via|through)(?![\p{L}\p{N}_])).*$", "")
    return strip_ws(cut)


def alnum_words(c: Column | str) -> Column:
    """Lower-cased text padded with spaces, every run of non-alphanumeric characters replaced by one space."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(col_(c)), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
