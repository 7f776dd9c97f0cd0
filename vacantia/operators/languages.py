"""Language of job-offer text by word votes, and the merge of a detected language into an offer's required languages.

Everything is computed from one row: no profile table, no join and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vacantia.functions.text import once

# Texts shorter than this (after trimming) get no language.
MIN_CHARS = 20
# Frequent short words and words of job offers in each language, with and without accents. Words that two languages
# share are listed under both.
WORDS = {
    "de": "der die das und mit für wir sie ist ein eine zu den von im auf als bei oder erfahrung kenntnisse stelle",
    "en": "the and of to in for with we you our is are on as or be will your experience team work skills looking job",
    "es": "el la los las de del que y en para con por una un se nuestro nuestra buscamos experiencia empleo trabajo "
          "conocimientos requisitos jornada empresa equipo al o",
    "fr": "le la les des du et en pour avec nous vous une un est sur au aux notre ou poste expérience recherche équipe",
    "it": "il lo la i gli le di del della dei che e in per con un una si nostro nostra siamo cerchiamo esperienza lavoro "
          "conoscenza requisiti azienda al o",
    "nl": "de het een en van in voor met wij je is zijn op als of te dat ervaring werk kennis functie bedrijf ons team",
    "pt": "o os as do da dos das de em para com uma um que não nao você voce procuramos nosso nossa e experiência "
          "trabalho vaga conhecimento empresa equipe requisitos ao",
}
# A text has the language of its frequent words only if they make up this share of it; other languages share a few.
MIN_SHARE = 0.08
# Word endings that are typical of each language.
ENDINGS = {"de": "ung|keit|heit|lich|schaft", "en": "ing|tion|ness|ly|ed", "es": "ción|cion|dad|ciones|miento|idos|ar",
           "fr": "ement|eur|eux|tion|ez|ité",
           "it": "zione|zioni|mento|ità|iamo|are|ere", "nl": "ing|heid|lijk|ende|isch|schap", "pt": "ção|cao|dade|ções|coes|mento|ão|ar|agem"}

# Letters and letter groups that are frequent in each language and rare in most of the others.
LETTERS = {"de": "ä|ö|ü|ß|sch|ch|ei|tz|ung", "en": "th|wh|gh|ck|sh|ow|y|oo|ea", "es": "ñ|ll|ue|ie|ón|rr|ci|ía",
           "fr": "è|ê|à|ç|œ|ou|eu|ai|oi|é|qu", "it": "gli|cch|zz|tt|gn|zi|ò|ù|gg|che|chi|sc",
           "nl": "ij|aa|ee|oo|uu|sch|oe|ui|cht", "pt": "ã|õ|ç|lh|nh|ê|ei|ou|em|ss|oi"}


# A word's hits in all languages are kept as one number with this many bits each, so that a text takes one sum.
COUNT_BITS = 32


def _long_enough(text: Column) -> Column:
    return text.rlike(rf"(?Us)\S.{{{MIN_CHARS - 2},}}?\S")


def word_vote(text: Column) -> Column:
    """The language whose frequent words occur most often in the text (ties by code); NULL if they are too few for any of
    them or the text has under MIN_CHARS characters."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")

    def most(words: Column) -> Column:
        def hits(own: str) -> Column:
            return once(F.size(F.filter(words, lambda w: w.isin(*own.split()))),
                        lambda n: F.when(n >= MIN_SHARE * F.size(words), n).otherwise(0))
        ranked = [F.struct(hits(own).alias("n"), F.lit(-i).alias("order"), F.lit(lang).alias("lang"))
                  for i, (lang, own) in enumerate(sorted(WORDS.items()))]
        return once(F.array_max(F.array(*ranked)), lambda best: F.when(best["n"] > 0, best["lang"]))
    return F.when(_long_enough(text), once(words, most))


@lru_cache(1 << 17)
def _ending_hits(word: str) -> int:
    return sum(any(len(word) > len(end) and word.endswith(end) for end in ends.split("|")) << COUNT_BITS * i
               for i, (_, ends) in enumerate(sorted(ENDINGS.items())))


@lru_cache(1 << 17)
def _letter_hits(word: str) -> int:
    return sum(len(re.findall(groups, word)) << COUNT_BITS * i for i, (_, groups) in enumerate(sorted(LETTERS.items())))


def _most(hits: Callable[[str], int], languages: list[str], words: str) -> str | None:
    """The language with the most hits over all words (ties by code); None without any."""
    total = sum(map(hits, words.split(" ")))
    counts = [total >> COUNT_BITS * i & (1 << COUNT_BITS) - 1 for i in range(len(languages))]
    return languages[counts.index(max(counts))] if total else None


@F.pandas_udf(StringType())
def _most_endings(words: pd.Series) -> pd.Series:
    return pd.Series([_most(_ending_hits, sorted(ENDINGS), text) for text in words], dtype=object)


@F.pandas_udf(StringType())
def _most_letters(words: pd.Series) -> pd.Series:
    return pd.Series([_most(_letter_hits, sorted(LETTERS), text) for text in words], dtype=object)


def _letters_only(text: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", " ")


def ending_vote(text: Column) -> Column:
    """The language whose word endings occur most often in the text."""
    return F.when(_long_enough(text), _most_endings(_letters_only(text)))


def letter_vote(text: Column) -> Column:
    """The language whose letters and letter groups occur most often in the text, wherever they stand in a word."""
    return F.when(_long_enough(text), _most_letters(_letters_only(text)))


def merge_language(required: Column, detected: Column) -> Column:
    """Required languages with the detected one appended unless it is NULL or already listed."""
    base = F.coalesce(required, F.array().cast("array<string>"))
    return F.when(detected.isNull() | F.array_contains(base, detected), base) \
        .otherwise(F.array_append(base, detected))
