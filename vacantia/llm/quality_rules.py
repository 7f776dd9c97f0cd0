"""Line-first cleaning: judge each line, drop the lines that fail, then reject documents that lost too much.

Three rules look at one line at a time:

* punctuation: more than `max_marks_per_word` marks per word, and marks make up over `max_mark_share` of the line;
  marks are punctuation and symbols, not the vowel signs and joiners that many scripts write as characters of their own;
* navigation: at least `min_separator_share` of the line's words are menu separators such as `|`;
* boilerplate: a short line with the wording of a licence, copyright, cookie or sign-up notice.

A document is kept if its base counts pass (at least `min_words` words, no more than `max_repeat_share` of them inside
repeated three-word windows) and the dropped lines hold at most `max_lost_share` of its characters. Everything works
on one row at a time: no shuffle, and a repeated row gets the same answer as its copy. A null or empty text has no
words and is rejected.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vacantia.llm.batches import ascii_words, map_rows

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
SEPARATORS = frozenset("| / > » › • · :: -".split())
MARK = re.compile(r"[^\w\s]")
# Whole phrases of notices; their topics (cookies, copyright, subscriptions) are also what articles are about.
BOILERPLATE = re.compile("|".join([
    r"all rights reserved|copyright (?:\(c\)|©|\d{4})|\(c\) \d{4}|© ?\d{4}|^\W*©",
    r"(?:^\W*|\bthis (?:\w+ ){1,3}is )(?:licen[sc]ed|released) under",
    r"\b(?:we|(?:web)?site|page) uses? cookies|\baccept (?:all |our )?cookies|\bcookie (?:policy|settings|preferences)",
    r"\b(?:our|these) (?:terms of (?:use|service)|privacy policy)",
    r"^\W*(?:(?:terms of (?:use|service)|privacy policy)(?: and\b)?\W*)+$",
    r"\b(?:subscribe to|sign up for) (?:our|my|(?:the|this) (?:newsletter|channel|blog|feed|mailing list))\b",
    r"^\W*click here|\bclick here (?:to|for)\b",
    r"please enable javascript|enable javascript to (?:run|view|use|see|continue)",
    r"lorem ipsum dolor"]), re.IGNORECASE)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the document verdict."""

    max_marks_per_word: float = 1.5
    max_mark_share: float = 0.12
    min_separator_share: float = 0.25
    boilerplate_words: int = 40
    min_words: int = 50
    max_repeat_share: float = 0.5
    max_lost_share: float = 0.4

    def over_marked(self, line: str, n_words: int) -> bool:
        """Whether punctuation and symbols crowd out the words of a line."""
        least = max(self.max_marks_per_word * n_words, self.max_mark_share * len(line))
        found = MARK.findall(line)
        return len(found) > least and sum(unicodedata.category(c)[0] in "PS" for c in found) > least

    def passes(self, line: str) -> bool:
        """Whether a line with at least one word is worth keeping."""
        words = line.split()
        if self.over_marked(line, len(words)):
            return False
        if len(words) > 2 and sum(w in SEPARATORS for w in words) >= self.min_separator_share * len(words):
            return False
        return len(words) > self.boilerplate_words or not BOILERPLATE.search(line)

    def clean(self, text: str) -> tuple[str, float]:
        """The text without failing lines, and the share of its non-blank characters that went with them."""
        kept, lost, total = [], 0, 0
        for line in text.split("\n"):
            size = len(line.strip(SPACES))
            total += size
            if size and not self.passes(line):
                lost += size
            else:
                kept.append(line)
        return ("\n".join(kept) if lost else text), lost / max(total, 1)


def repeated_window_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(seen) + ids[1:]
    if len(seen) >= 1 << 21:  # keeps the three-word key below 2**63
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    twice = times[which] > 1
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= twice
    return int(covered.sum())


def measure(text: str | None, rules: LineRules) -> tuple:
    """Base counts, base verdict, cleaned text, lost share and final verdict of one text."""
    text = text or ""
    words = ascii_words(text)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    repeated = repeated_window_words(words)
    failed = len(words) < rules.min_words or repeated > rules.max_repeat_share * len(words)
    cleaned, lost = rules.clean(text)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed, cleaned, lost,
            not failed and lost <= rules.max_lost_share)


REPORT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, lost_share double")


def quality_report(docs: DataFrame, rules: LineRules = LineRules(), doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document with its base counts, the share of text lost to line rules, and whether it is kept."""

    def work(batch: pa.RecordBatch) -> dict:
        rows = [measure(t.as_py(), rules) for t in batch.column(1)]
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned",
                 "lost_share", "kept")
        return {"doc_id": batch.column(0), **{n: [r[i] for r in rows] for i, n in enumerate(names)}}

    return map_rows(docs, [doc_id, text], work, REPORT)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text",
                    length: str | None = "n_chars") -> DataFrame:
    """The kept documents with failing lines removed; all columns stay, and `length` is set to the new text length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py(), rules) for t in batch.column(text)]
            kept = batch.filter(pa.array([r[-1] for r in rows], pa.bool_()))
            texts = [r[6] for r in rows if r[-1]]
            for name, values in ((text, texts), (length, [len(t) for t in texts])):
                if name in batch.schema.names:
                    at = batch.schema.get_field_index(name)
                    kept = kept.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield kept

    return docs.mapInArrow(run, docs.schema)
