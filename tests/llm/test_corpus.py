"""Corpus operators on small hand-made rows: expected values, brute force, round trips, and odd input.

All texts, pages and addresses below are made up for these tests.
"""

from __future__ import annotations

import os
import random
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vacantia.llm import (language_id, main_text, packing, piece_encoding, quality_classifier, quality_rules, simhash,
                          token_counts, top_k, warc)
from vacantia.session import scratch_dir

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, fp string, n int, row int"
WORDS = "river stone market window garden letter silver winter bridge music paper summer harbor forest candle".split()


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def frame(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, (langs or {}).get(i, "en"), "s", len(t or ""), "x", "y", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, a very long one, copies, and one row twice."""
    texts = [None, "", " \n\t", prose(1), prose(1), prose(2) * 400, "x" * 50_000, "né 语言 🙂 <|endoftext|> <s>"]
    docs = frame(spark, texts)
    return docs.union(docs.where("doc_id = 3"))


def test_base_counts_and_line_rules():
    menu = "Home | About | Contact | Help"
    text = "\n".join([prose(3), menu, "word!!! again!!! now!!!", "Licensed under the Made Up License.", prose(4)])
    n, chars, symbols, dup, repeated, failed, cleaned, lost, kept = quality_rules.measure(text, quality_rules.LineRules())
    assert (n, symbols, dup, failed, kept) == (len(text.split()), 3, 0, False, True)
    assert chars == len("".join(text.split()))
    assert cleaned == prose(3) + "\n" + prose(4) and 0 < lost < 0.2
    assert not quality_rules.measure("\n".join([prose(3, 60)] + [menu] * 40), quality_rules.LineRules())[-1]


@pytest.mark.parametrize("line", [
    "नदी के किनारे एक छोटा सा गाँव है, जहाँ लोग मिलकर खेती करते हैं।",
    "இந்தியாவின் தென்பகுதியில் விவசாயிகள் நெற்பயிர்களைப் பயிரிடுகிறார்கள், குழந்தைகள் பள்ளிக்குச் செல்கிறார்கள்.",
    "নদীর তীরে ছোট্ট গ্রামটিতে কৃষকেরা প্রতিদিন সকালে ধানক্ষেতে কাজ করেন।"])
def test_vowel_signs_are_no_punctuation(line):
    rules = quality_rules.LineRules()
    assert rules.passes(line)
    assert not rules.passes(" ".join(w + "!!!" for w in line.split()))
    words = line.split()
    text = "\n".join(" ".join(random.Random(i).sample(words, len(words))) for i in range(12))
    assert quality_rules.measure(text, rules)[-3:] == (text, 0, True)


def test_notices_go_and_prose_on_their_topics_stays():
    notices = ["We use cookies to improve this site.", "Read our cookie policy.", "Copyright (c) 2020 Nobody", "© Nobody",
               "Copyright 2021 Nobody Ltd.", "This work is licensed under the Made Up License.", "Terms of use | Privacy policy",
               "Released under the Made Up License.", "Subscribe to our newsletter!", "Click here to read more.",
               "Please enable JavaScript."]
    prose_lines = ["Place each cookie on the tray and bake the cookies until golden.",
                   "Copyright protects a work from the day it is written, and copyright law differs by country.",
                   "A link that only says 'click here' tells the reader nothing about its target.",
                   "Few households still subscribe to a daily paper, and fewer sign up for two.",
                   "The company changed its privacy policy after the ruling.",
                   "Songs released under the old contract stayed with the label."]
    rules = quality_rules.LineRules()
    assert [x for x in notices if rules.passes(x)] == []
    assert [x for x in prose_lines if not rules.passes(x)] == []
    assert quality_rules.measure("\n".join(prose_lines), rules)[-3:] == ("\n".join(prose_lines), 0, True)


def test_repeated_windows_count_each_word_once():
    assert quality_rules.repeated_window_words(b"a b c x a b c y".split()) == 6
    assert quality_rules.repeated_window_words(b"a a a a".split()) == 4
    assert quality_rules.repeated_window_words(b"a b c d".split()) == 0


def test_cleaning_keeps_all_columns(spark, odd):
    kept = quality_rules.clean_documents(odd)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()) <= Counter(r.doc_id for r in odd.collect())
    assert quality_rules.quality_report(odd).count() == 9


def reference_fingerprint(text: str) -> int:
    import xxhash
    words = [w for w in __import__("re").split("[ \t\n\v\f\r]+", text.translate({c: c + 32 for c in range(65, 91)})) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    texts = [prose(i % 12, 60) + (" extra" if i % 3 else "") for i in range(40)] + [None, "", "É a", "one"]
    prints = [reference_fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    rows = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == group


@pytest.mark.parametrize("split_above", [4096, 3])
def test_all_close_fingerprints_are_linked(spark, split_above):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 240)).astype(np.uint64)
    values = np.unique(np.concatenate([base, base[rng.integers(0, 60, 240)] ^ flips[0] ^ flips[1]]))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    label = np.arange(len(values))
    simhash.merge_pairs(label, *np.nonzero(near))
    signed = values.view(np.int64)
    lowest = {g: int(signed[label == g].min()) for g in set(label.tolist())}
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in signed], "fp long"), 2, split_above)
    found = {r.node: r.root for r in simhash.components(links).collect()}
    assert all(found.get(int(v), int(v)) == lowest[g] for v, g in zip(signed, label.tolist()))


def test_one_document_of_each_group_stays(spark, odd):
    kept = simhash.keep_first(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5, 6, 7]


def test_texts_with_null_or_shared_keys_stay(spark):
    texts = [prose(i) for i in range(12)]
    key = F.when(F.col("doc_id") % 3 == 1, 7).when(F.col("doc_id") % 3 == 0, F.col("doc_id"))
    docs = frame(spark, texts + texts[:6] + [None, None]).withColumn("doc_id", key)
    kept = simhash.keep_first(docs).collect()
    assert sorted(r.text or "" for r in kept) == sorted(texts + [""])
    assert {r.doc_id for r in kept if r.text == texts[0]} == {0}


def test_token_counts_equal_the_library(spark, odd):
    from tokenizers import Tokenizer
    own, cache = Tokenizer.from_file(BPE), scratch_dir(spark, "counts")
    expected = {r.doc_id: len(own.encode(r.text or "", add_special_tokens=False).ids) for r in odd.collect()}
    for _ in range(2):
        rows = token_counts.count_tokens(odd, BPE, cache).collect()
        assert len(rows) == 9 and {r.doc_id: r.n_tokens for r in rows} == expected
        assert spark.read.parquet(cache).count() == 6  # one entry per distinct text; the second run adds none


def test_packing_places_every_token_once(spark, odd):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(BPE)
    docs = odd.where("doc_id != 3").union(frame(spark, [prose(i, 30 * i) for i in range(90)]).withColumn(
        "doc_id", F.col("doc_id") + 100)).repartition(3)
    rows = packing.pack_documents(docs, BPE, length=256, open_windows=4).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.array(own.encode(texts.pop(doc), add_special_tokens=False).ids + [1], "<u4")
        assert pieces["length"].sum() == len(ids) == pieces["doc_tokens"].iloc[0]
        at = 0
        for piece in pieces.itertuples():
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
    assert not texts
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all() and pieces["length"].sum() <= 256
    assert rows["length"].sum() > 0.95 * 256 * rows["sequence_id"].nunique()


def test_pieces_equal_the_library_and_decode_back(spark, odd):
    import sentencepiece
    own = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rng = random.Random(1)
    parts = [*"aabbtheings  \n\té语🙂!?.,19_=-<>/", "the ", "ing", "tion", "    ", "====", "aaaa", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2000)]
    found = piece_encoding.Encoder(PIECES).encode(texts)
    assert [x.tolist() for x in found] == own.encode(texts)
    assert [piece_encoding.decode(PIECES, x) for x in found] == texts
    rows = piece_encoding.encode_documents(odd, PIECES).collect()
    assert len(rows) == 9 and all(r.round_trip for r in rows)


def test_forward_pass_sums_all_segmentations():
    pieces = language_id.load_pieces(PIECES)

    def total(word: str) -> float:
        if not word:
            return 1.0
        out = 0.0
        for n in range(1, len(word) + 1):
            points, _ = language_id.letters([word[:n]])
            at = int(pieces.find(language_id.hash_prefixes(points)[:, n])[0])
            chance = pieces.prior[at] if at < len(pieces.prior) else language_id.UNKNOWN * (n == 1)
            out += chance * total(word[n:]) if chance else 0
        return out

    words = ["a", "the", "thing", "größer", "语言ab"]
    assert language_id.forward(words, pieces, pieces.prior[:, None])[:, 0] == pytest.approx([total(w) for w in words])


def test_languages_of_plain_sentences(spark, odd):
    known = {"en": "the weather was good and they went to the market with their friends",
             "de": "das Wetter war gut und sie gingen mit ihren Freunden auf den Markt",
             "es": "el tiempo era bueno y fueron al mercado con sus amigos de la ciudad"}
    docs = frame(spark, list(known.values()), dict(enumerate(known)))
    model = language_id.fit_languages(docs, PIECES, F.lit(True))
    names, scores = model.predict(["they were good friends", "sie war mit den Freunden", "los amigos fueron", None, "12 ½"])
    assert names == ["en", "de", "es", "und", "und"] and all(0 <= s <= 1 for s in scores)
    assert language_id.identify(odd, model).count() == 9
    nothing = language_id.fit_languages(docs.where("false"), PIECES, F.lit(True))
    assert nothing.predict(["some text"])[0] == ["und"]


def test_a_rare_language_keeps_its_training_rows(spark):
    assert language_id.rows_each([5, 1000, 400], 205) == 100 and language_id.rows_each([5, 9], 14) == 9
    texts = ["the weather was good and they went to the market"] * 3000 + ["das Wetter war gut und sie gingen auf den Markt"] * 2
    docs = frame(spark, texts, {3000: "de", 3001: "de"})
    model = language_id.fit_languages(docs, PIECES, F.lit(True), max_rows=20)
    assert model.languages == ["de", "en"] and model.chance[:, 0].max() > 10 * model.chance[:, 0].min()
    assert model.predict(["das Wetter und der Markt"])[0] == ["de"]


def test_quality_scores_separate_unseen_texts(spark, odd):
    texts = [prose(i) if i % 2 else prose(i).upper().replace(" ", "!! ") for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(0, None)], "doc_id long, quality int")
    model = quality_classifier.fit_quality(frame(spark, texts), labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(frame(spark, texts), model).collect()}
    assert min(scores[i] for i in range(201, 300, 2)) > 0.7 > 0.3 > max(scores[i] for i in range(200, 300, 2))
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(odd, model).collect())
    assert quality_classifier.keep_good(odd, model).columns == odd.columns
    blank = quality_classifier.fit_quality(frame(spark, texts), labels.where("false"))
    assert set(blank.score(["some text", None])) == {0.5}


def test_isotonic_merges_neighbours_out_of_order():
    assert quality_classifier.isotonic(np.array([0, 2, 1, 4.0]), np.array([1, 2, 2, 4.0])).tolist() == [0, .75, .75, 1]


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="page">
<div id="cookie-notice">We use cookies, to improve. Accept them, please.</div><nav><a href=x>Home</a></nav>
<div class="content"><h1>Fish &amp; more</h1><p>First  one, with a <a href="a>b">link</a> in it.<p><b>Second one is<br>short.
<ul><li>item one<li>item two</ul></div><div class="comments"><p>Nice post, really, I liked it. Very much, so.</p></div>
<form>Name <input></form><footer>&copy; nobody</footer></body>"""


def test_main_text_of_a_page(spark):
    expected = "Fish & more\nFirst one, with a link in it.\nSecond one is short.\nitem one\nitem two"
    pages = spark.createDataFrame([(1, None, PAGE), (2, "u", None), (3, "u", ""), (3, "u", "plain"), (4, "u", "<script>")],
                                  "page_id long, url string, html string")
    rows = sorted((r.page_id, r.text, r.n_chars) for r in main_text.extract_text(pages).collect())
    assert rows == [(1, expected, len(expected)), (2, "", 0), (3, "", 0), (3, "plain", 5), (4, "", 0)]


@pytest.mark.parametrize("wrapper", ['id="page" class="site no-sidebar"', 'class="header-fixed"', 'class="comments-closed"'])
@pytest.mark.parametrize("title", ["h1", "h2"])
def test_layout_wrappers_keep_their_article(wrapper, title):
    body = f"<{title}>Fish</{title}><p>{prose(1)}</p><p>{prose(2)}</p>"
    page = f"<body><div {wrapper}><div class='menu'>Home, about.</div><div>{body}</div></div><p>Made up.</p></body>"
    assert main_text.main_text(page) == f"Fish\n{prose(1)}\n{prose(2)}"


@pytest.mark.parametrize("part", [
    "<svg/>", "<svg width=1 />", "<object data=x>", "<select>", "<noscript>", "<svg>", "<math/>",
    "<svg><style/><path d=x /><title>no</title></svg>", "<object>no<object>no</object>no</object>",
    "<select><option>no<option>no</select>", "<noscript><p>no</p></noscript>"])
def test_embedded_parts_do_not_cut_the_article(part):
    page = f"<div><h1>Fish</h1><p>{prose(1)} {part} Then more.</p><p>{prose(2)}</p></div><div><svg></svg><object></object></div>"
    assert main_text.main_text(page) == f"Fish\n{prose(1)} Then more.\n{prose(2)}"


def test_formulas_keep_their_text():
    formula = ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics>"
               "</math>")
    page = f"<div><p>{prose(1)} Here {formula} holds.</p><p>{prose(2)}</p></div>"
    assert main_text.main_text(page) == f"{prose(1)} Here x=2 holds.\n{prose(2)}"


def test_long_comments_are_no_article():
    remarks = "".join(f"<article class='comment-body'><p>{prose(i)}</p></article>" for i in range(9))
    page = f"<div><article><h1>Fish</h1><p>{prose(20)}</p></article><div class='comments'>{remarks}</div></div>"
    assert main_text.main_text(page) == f"Fish\n{prose(20)}"


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "ROWS", 100)
    monkeypatch.setattr(top_k, "QUERIES", 4)
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(np.round(rng.normal(0, 0.2, (400, 8)), 1))]
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_k.top_k(vectors, F.col("vec_id") % 40 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = np.floor(np.array([v for _, v in rows[:400]], np.float32).astype(float) * 1024).astype(int)
    expected = []
    for q in range(0, 400, 40):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(score[i])) for n, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert top_k.top_k(vectors.where("vec_id < 3"), F.col("vec_id") == 0, k=5).count() == 2


def test_archives_give_the_pages_back(spark):
    rows = [(5, "http://a.example/x y", "<p>é</p>"), (3, None, "<p>é</p>"), (7, "u", None), (8, "u", ""), (9, "u", "z" * 99_999),
            (3, None, "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    place = scratch_dir(spark, "archives")
    index = warc.write_archives(pages, place, "2026-01-01T00:00:00Z")
    found = sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in
                    warc.read_records(index, place).collect()), key=str)
    assert found == sorted([(3, "response", None, 9, "<p>é</p>".encode()), (3, "revisit", 3, 9, None),
                            (5, "revisit", 3, 9, None), (7, "response", None, 0, b""), (8, "revisit", 7, 0, None),
                            (9, "response", None, 99_999, b"z" * 99_999)], key=str)
    assert [r.page_id for r in warc.read_records(index.where("page_id = 9"), place).collect()] == [9]


def test_near_ranges_are_read_together():
    assert list(warc.joined_ranges([(0, 10), (10, 5), (warc.GAP + 16, 1), (warc.GAP + 17, 1)])) == [
        [(0, 10), (10, 5)], [(warc.GAP + 16, 1), (warc.GAP + 17, 1)]]


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, ["x"]).where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    place = scratch_dir(spark, "no-pages")
    results = [quality_rules.quality_report(docs), simhash.near_duplicates(docs), simhash.keep_first(docs),
               token_counts.count_tokens(docs, BPE, scratch_dir(spark, f"none-{uuid.uuid4().hex}")),
               packing.pack_documents(docs, BPE), piece_encoding.encode_documents(docs, PIECES),
               main_text.extract_text(pages), top_k.top_k(vectors, F.lit(True)),
               warc.read_records(warc.write_archives(pages, place, "2026-01-01T00:00:00Z"), place)]
    assert [r.count() for r in results] == [0] * len(results)
