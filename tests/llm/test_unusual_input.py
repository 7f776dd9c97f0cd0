"""Corpus operators on texts and pages of unusual form. All of them are made up for these tests."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

import corpus_pipeline
from vacantia.llm import byte_bpe, main_text, warc
from vacantia.session import scratch_dir
from tests.llm.test_corpus import BPE, prose

SENTENCES = "A sentence, with words in it. " * 6
P = f"<p>{SENTENCES}</p>"
LINKS = '<ul><li><a href="a">First link</a></li><li><a href="b">Second link</a></li></ul>'


@pytest.mark.parametrize("body, lines", [
    (f'<form id="page"><h1>Title</h1>{P * 3}<form class="search"><p>Search here</p></form></form>', 4),
    (f"<form><div>{P * 3}</div></form>", 3),
    (f'<div class="a">{P * 4}</div><div class="b">{P}</div>', 5),
    (f"<article>{P * 2}{LINKS}</article>", 4), (f"<div>{P * 2}{LINKS}{P}</div>", 5),
    (f'<article>{P}<p><a href="x">Only a link</a></p></article>', 2),
    (f"<div>{P * 2}</div>" + "<a" * 10_000, 2), ("<a " * 10_000 + f">menu</a><div>{P * 2}</div>", 2)])
def test_articles_keep_all_their_blocks(body, lines):
    start = time.perf_counter()
    text = main_text.main_text(f'<html><body><nav><a href="/">Home</a></nav>{body}')
    assert len(text.split("\n")) == lines and "Search" not in text and "Home" not in text and "<" not in text
    assert time.perf_counter() - start < 1


def test_long_white_space_has_the_same_tokens():
    text = "a" + " " * 1_100_000 + "b"
    assert np.array_equal(byte_bpe.encode(BPE, text), byte_bpe.load_plain(BPE).encode(text, add_special_tokens=False).ids)


def test_pages_without_an_id(spark):
    pages = spark.createDataFrame([(None, None, "same"), (4, None, "same"), (None, None, "alone")],
                                  "page_id long, url string, html string")
    place = scratch_dir(spark, "pages")
    found = warc.read_records(warc.write_archives(pages, place, "2026-01-01T00:00:00Z"), place).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in found), key=str) == [
        (4, "response", None), (None, "response", None), (None, "revisit", 4)]


@pytest.mark.parametrize("empty", [False, True])
def test_the_whole_pipeline_on_odd_rows(spark, empty):
    texts = [prose(1), prose(1), prose(2) + " " * 1_000_000 + prose(3), None, "", "short", prose(4, 70)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None, prose(5), None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 3), 0) for i in range(7)], "doc_id long, quality int, toxic int")
    folder = scratch_dir(spark, "tables")
    (docs.where("false") if empty else docs).write.parquet(os.path.join(folder, "documents.parquet"))
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert kept <= {0, 2, 6, None} and (0 in kept) != empty
