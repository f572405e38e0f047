"""Operators that judge each text. All texts and personal data are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re

import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F

from schoolpulse.llm import contamination, language, licenses, personal, pieces, quality, reports, urls

DOCS = "doc_id long, text string, lang string, word string"


def docs_of(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "clash") for i, t in enumerate(texts)], DOCS)


def test_pieces_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    pick = random.Random(5)
    texts = [None, "", " ", "  two  spaces ", "naïve 中文 😀\n\tx", "a" * 500, "internationalization 12345 don't"]
    texts += ["".join(pick.choices("abcdeinorst  é.\n1", k=200)) for _ in range(40)]
    vocabulary = pieces.load()
    got = pieces.encode(docs_of(spark, texts), vocabulary)
    for row in got.collect():
        assert list(row.ids) == (model.encode(texts[row.doc_id]) if texts[row.doc_id] else [])
        assert row.restored
    assert {r.doc_id: r.text for r in pieces.decode(got, vocabulary).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_only_the_words_met_last_are_kept():
    encoded = []
    recent = pieces.RecentWords(lambda word: encoded.append(word) or word.encode(), 2)
    words = ["a", "b", "c", "a", "d", "a", "b", "long" * 50]
    assert [recent[word] for word in words] == [word.encode() for word in words]
    assert encoded == ["a", "b", "c", "d", "b", "long" * 50]
    assert len(recent) <= 2 and len(recent.older) <= 2


def test_marks_in_a_text_are_encoded_as_spaces():
    transducer = pieces.Transducer(pieces.load())
    for text in ("two  words ", " a b", "   "):
        assert transducer.encode(text.replace(" ", pieces.MARK)).tolist() == transducer.encode(text).tolist()


def test_report_returns_piece_ids(spark, tiny_dir):
    rows = reports.document_pieces(spark, tiny_dir).collect()
    assert rows and all(len(row.ids) == row.n_pieces for row in rows)


def test_unigram_vocabulary_takes_the_lightest_path():
    vocabulary = pieces.Vocabulary(tuple((p, i, s) for i, (p, s) in enumerate({"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -3.0, "▁a": -2.5, "ba": -9.0}.items())), tuple(range(300, 556)), False)
    transducer = pieces.Transducer(vocabulary)
    assert transducer.encode("ab").tolist() == [0, 3]
    assert transducer.encode("c").tolist() == [0, 300 + ord("c")]


def test_personal_data_patterns():
    text = "a.b@x-y.org a@b 1.2.3.4 1.2.3.256, 4111 1111 1111 1111, 4111111111111112, +1 (017) 555-7713 +12"
    found = [(kind, text[a:b]) for kind, a, b in personal.pattern_spans(text)]
    assert found == [("email", "a.b@x-y.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert personal.pattern_spans("x@y.z%w@v.u") == [("email", 0, 5), ("email", 5, 11)]
    assert personal.pattern_spans("1" * 100_000) == []


def test_repeated_number_takes_the_label_of_its_full_form(spark):
    plain = [f"call +1 (017) 555-{i:04d} or mail u{i}@mail.example.com from 10.0.0.{i}" for i in range(60)]
    model = personal.train(docs_of(spark, plain))
    text = "call +1 (017) 555-7713 today. Again: 017 555 7713, room 12"
    base, more = personal.find(text, model)
    assert [text[a:b] for _, a, b in base] == ["+1 (017) 555-7713"]
    assert [(kind, text[a:b]) for kind, a, b in more] == [("phone", "017 555 7713")]
    assert personal.masked(text, model) == "call [phone] today. Again: [phone], room 12"
    assert personal.find("no numbers here", model) == ([], []) and personal.masked(None, model) is None
    assert personal.find("order 20240101 1234567", personal.fit([])) == ([], [])


@pytest.mark.parametrize("corpus", ["full forms", "with repeats"])
def test_every_repeat_of_a_number_is_found(spark, corpus):
    plain = [f"call +1 (017) 555-{i:04d} or mail u{i}@mail.example.com paid by 4111 1111 1111 1111" for i in range(60)]
    if corpus == "with repeats":
        plain = [f"{text}{f' or 017 555 {i:04d}' * 20}" for i, text in enumerate(plain)]
    model = personal.train(docs_of(spark, plain))
    for full, other, kind in (("+1 (017) 555-7713", "017 555 7713", "phone"), ("4111 1111 1111 1111", "4111.1111.1111.1111", "card")):
        text = f"first {full}" + f" and {other}" * 50
        assert personal.masked(text, model) == f"first [{kind}]" + f" and [{kind}]" * 50
        text = f"{other} and " * 50 + f"last {full}"
        assert personal.masked(text, model) == f"[{kind}] and " * 50 + f"last [{kind}]"


def test_model_learns_from_the_end_of_long_texts(spark):
    text = " ".join(f"order {i:07d}" for i in range(300)) + "".join(f" write to u{i}@mail.example.com" for i in range(300))
    model = personal.train(docs_of(spark, [text]))
    assert {"before order", "before to"} <= set(model.features)
    assert len(personal.even_choice(personal.examples(personal.mentions(text, personal.pattern_spans(text))), 50)) == 50


def test_language_on_held_out_texts(spark, small_dir):
    rows = reports.document_languages(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").where("held_out")
    right, total = rows.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.98


def test_language_of_odd_texts(spark):
    known = docs_of(spark, ["the cat and the dog"] * 3 + ["123 456"]).union(docs_of(spark, ["der Hund und die Katze"] * 2, "de"))
    model = language.train(known)
    odd = docs_of(spark, [None, "", "12 !", "THE DOG AND THE CAT", "die Katze"])
    got = {r.doc_id: r.lang_pred for r in language.predict_language(odd, model).collect()}
    assert got == {0: "und", 1: "und", 2: "und", 3: "en", 4: "de"}
    assert {r.lang_pred for r in language.predict_language(odd, language.fit([])).collect()} == {"und"}


def test_license_places_and_expressions(spark):
    texts = [None, "x. Under the MIT\nLicense, under the mit-license", "SPDX-License-Identifier: (GPL-2.0 WITH Classpath-exception-2.0) OR Apache-2.0", "CC BY-NC 4.0"]
    got = [tuple(r) for r in licenses.license_notices(docs_of(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == (0, 0, 0, None, None, "", "", 0.0)
    assert got[1] == (1, 9, 2, 1, 5, "mit", "mit", 1.0)
    assert got[2][5:] == ("", "apache-2,gpl", 1.0)
    assert got[3][2:] == (1, 0, 0, "cc-by-nc", "cc-by-nc", 0.2)
    assert licenses.evaluate("MIT AND (GPL-3.0 OR BSD-3-Clause)") == ({"mit", "gpl", "bsd"}, 1.0)
    assert licenses.evaluate("GPL-3.0 AND") == ({"gpl"}, 0.5)
    assert licenses.evaluate(") or") is None and licenses.evaluate("((") is None
    assert licenses.evaluate("see the file for terms") is None and licenses.evaluate("MIT or later") == ({"mit"}, 1.0)
    names = "Apache-2.0 GPL-3.0-or-later CC-BY-NC-SA-4.0 CC-BY-SA-4.0 BSD-3-Clause MIT-0 MIT LGPL-2.1+ CC0-1.0 ISC LicenseRef-Own mitten gpl-like".split()
    labels = ["apache-2", "gpl", "cc-by-nc", "cc-by-sa", "bsd", "mit", "mit", "lgpl", "public-domain", "isc", "licenseref-own", None, None]
    assert [licenses.label_of(name) for name in names] == labels


def test_quality_figures():
    compress = zstandard.ZstdCompressor(level=quality.ZSTD_LEVEL).compress
    assert quality.judge("a b c x a b c\nfoo é#\n \nfoo é#", compress)[:6] == (11, 17, 2, 1, 6, True)
    pick = random.Random(1)
    prose = " ".join("".join(pick.choices("etaoinshr", k=pick.randint(2, 9))) for _ in range(400))
    table = " ".join(f"row {i:05d}" for i in range(3000))
    assert [quality.judge(t, compress)[5:7] for t in (None, prose, table)] == [(True, False), (False, True), (False, False)]
    assert not quality.in_band(50_000, 1.01)
    # Noise is found in any chunk, the last and shorter one too.
    noise = base64.b64encode(pick.randbytes(3_000)).decode()
    half = prose[:4_000] + "\n" + " ".join(noise[i : i + 50] for i in range(0, 4_000, 50))
    assert quality.judge(half, compress)[5:7] == (False, False)


def test_quality_figures_equal_a_plain_count(spark):
    pick = random.Random(12)
    parts = ["a", "b c", "#$", "é漢", " ", "\n", "\n\n", "\t", "x&y", "\u00a0", "a b c\n", "\x1c"]
    texts = [None, ""] + ["".join(pick.choices(parts, k=pick.randrange(120))) for _ in range(200)]
    for row in quality.quality_rules(docs_of(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) for k in range(3) if windows.count(w) > 1}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_operators_take_empty_tables(spark):
    none = docs_of(spark, [])
    assert quality.quality_rules(none).count() == licenses.license_notices(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.judge_urls(pages, reports.URL_RULES, urls.train(pages, reports.URL_RULES)).count() == 0


def test_url_rules_and_words(spark):
    assert urls.host_and_path("http://A.b/C/d?x#y") == ("a.b", "/C/d") and urls.host_and_path("a.b/c") == ("", "")
    assert urls.Segmenter({"free": 5, "bets": 4, "be": 9}).split("freebets") == ("free", "bets")
    rules = (urls.Rule("bad.net", "/", "block"), urls.Rule("good.net", "/", "allow"), urls.Rule("good.net", "/x", "block"))
    html = "<p>free bets casino school library news</p>"
    rows = [(f"http://{w}{i}.{s}.net/", html) for i in range(9) for w, s in (("freebets", "bad"), ("schoolnews", "good"))]
    rows += [("http://freebets.info/a", html), ("http://schoolnews.info", None), (None, None), ("http://good.net/xy", "")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules, urls.train(pages, rules)).collect()}
    assert [got[i] for i in (0, 1, 18, 19, 21)] == [("bad.net/", "block"), ("good.net/", "allow"), (None, "block"), (None, "allow"), ("good.net/x", "block")]
    assert len(got) == 22


def test_rare_words_count_in_large_corpora(spark):
    rules = (urls.Rule("bad.net", "/", "block"), urls.Rule("good.net", "/", "allow"))
    rows = [("http://casino.bad.net/", ""), ("http://library.good.net/", "")] * 3 + [("http://royalecasino.info", "casino royale")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    pages = pages.union(spark.range(10, 20).select("id", F.lit(None), F.repeat(F.lit("the "), 200_000)))
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules, urls.train(pages, rules)).collect()}
    assert got[6] == "block" and got[10] == "allow"


@pytest.mark.parametrize("limit", [500_000, 0])
def test_benchmark_hits_equal_brute_force(spark, limit, monkeypatch):
    monkeypatch.setattr(contamination, "BROADCAST_VALUES", limit)
    pick = random.Random(2)
    items = [None, "", "Zed", "a b c d e", "a b c d e f g", "b c d e f x"]
    texts = [None, "", "zed! ZED"] + [" ".join(pick.choices("aBcdefgx", k=4)) + pick.choice([" a b c d e f", "-B,c,d,E,f,x"]) for _ in range(30)]
    windows: dict[tuple, set] = {}
    for i, item in enumerate(items):
        own = (item or "").lower().split()
        for s in range(max(1, len(own) - 4) if own else 0):
            windows.setdefault(tuple(own[s : s + 5]), set()).add(str(i))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = docs_of(spark, texts)
    unnamed = contamination.benchmark_hits(spark, docs.withColumn("doc_id", F.lit(None).cast("long")), table, width=5)
    found = contamination.benchmark_hits(spark, docs, table, width=5)
    assert sorted(map(str, unnamed.drop("doc_id").collect())) == sorted(map(str, found.drop("doc_id").collect()))
    for row in found.collect():
        own = "".join(c if c.isalnum() else " " for c in (texts[row.doc_id] or "").lower()).split()
        hits = [(s, w) for s in range(len(own)) for w in windows if tuple(own[s : s + len(w)]) == w]
        covered = {s + i for s, w in hits for i in range(len(w))}
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(covered), sorted(set().union(*(windows[w] for _, w in hits))))
