"""Per-text operators against plain Python on small invented rows."""

from __future__ import annotations

import base64
import random
import re
import time
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from shift_analytics.llm import credentials, decontamination, licenses, page_text, quality, tokenization

WORDS = [f"w{i}" for i in range(60)]


def test_decontamination_finds_windows_and_short_items(spark, documents):
    item = " ".join(WORDS[:20])
    benchmark = spark.createDataFrame(
        [(1, item), (2, "Alpha BETA"), (3, item), (4, None), (5, "?!")], "item_id long, text string"
    )
    docs = documents([item.upper(), "x " * 500 + "alpha, beta y", " ".join(WORDS[:12]), None, "", "alpha gamma"])
    rows = decontamination.benchmark_matches(docs, benchmark).select("doc_id", "benchmark_match.*").collect()
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows}
    assert found[0] == (20, 20, ["1", "3"])
    assert found[1] == (503, 2, ["2"])
    assert found[2] == (12, 0, []) and found[3] == found[4] == (0, 0, []) and found[5] == (2, 0, [])
    blocks = decontamination.benchmark_matches(docs, benchmark, block_words=2)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in blocks.select("doc_id", "benchmark_match.*").collect()} == found

    cleaned = {r.doc_id: r for r in decontamination.decontaminate(docs, benchmark).collect()}
    assert set(cleaned) == {1, 2, 3, 4, 5}
    assert cleaned[1].text == "x " * 500 + " y" and cleaned[1].n_chars == len(cleaned[1].text)
    assert cleaned[2].text == " ".join(WORDS[:12]) and cleaned[3].text is None


def test_decontamination_with_an_empty_benchmark(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.decontaminate(documents(["a b", None]), benchmark).count() == 2


def test_secrets_weak_parts_only_when_linked(documents):
    # Invented credentials, made up for this test.
    mixed = "Ab3" * 12
    texts = [
        f"é client_id=abcdef1 then {mixed} at https://db.example.com/x",
        f"{mixed} alone",
        "https://db.example.com alone",
        'Password: "s3cret_value" and ſecret=abcdefg',
        "AKIA" + "A1" * 8 + " token=ab",
        "f" * 24 + " " + "a" * 23,
        f"client_id=abcdef1 {'x ' * 400} {mixed}",
        None,
    ]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in credentials.find_secrets(documents(texts)).collect()}
    assert [s[0] for s in found[0]] == ["identifier", "credential", "endpoint"]
    assert texts[0][found[0][1][1] : found[0][1][2]] == mixed
    assert found[1] == found[2] == found[6] == found[7] == []
    assert found[3] == [("assign", 0, 23)]
    assert found[4] == [("access", 0, 20)]
    assert found[5] == [("hex", 0, 24)]


@pytest.fixture(scope="module")
def encoder():
    return tokenization.PieceEncoder(tokenization.read_ranks())


def test_tokens_equal_the_tiktoken_library(encoder):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, tokenization.read_ranks().splitlines())}
    library = tiktoken.Encoding("own", pat_str=tokenization.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["", "  a  b ", "\n\n x\n", "a\x1cb \x1c c", " ", "   ", "　全角　 x", "it's  we'll\t 12 3!!", "é" * 300, "c \x85d", "end \n", "<|endoftext|>"]
    for text, (ids, decoded) in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(text)
        assert decoded == text.encode()


def test_decoded_bytes_come_from_the_token_ids():
    encoder = tokenization.PieceEncoder(tokenization.read_ranks())
    encoder.ranks[b" a"] = encoder.ranks[b"b"]  # a wrong id must show in the decoded bytes
    assert encoder.encode(["x a"])[0][1] == b"xb"


def test_tokenize_keeps_other_columns(documents):
    rows = tokenization.tokenize(documents(["a b", None]), tokenization.read_ranks()).collect()
    assert bytes(rows[0].decoded) == b"a b" and rows[0].items == "y" and rows[1].token_ids == []


def test_statistics_are_measured_in_small_portions(spark):
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(size)
    quality.with_statistics(spark.createDataFrame([(1, "a text")], "doc_id long, text string"))
    assert spark.conf.get(size) == "8m"
    assert quality.MEASURED_BYTES <= 500_000


def test_quality_rules_on_held_out_rows(spark):
    good = [f"The {WORDS[i % 60]} and {WORDS[i % 7]} went on, as {WORDS[i % 11]} said." for i in range(300)]
    bad = [f"{WORDS[i % 60]}$$$ " * 12 for i in range(300)]
    texts = [x for pair in zip(good, bad) for x in pair]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600)], "doc_id long, quality int")
    rules = quality.train_quality_rules(docs, labels)
    scored = quality.with_statistics(docs).where(quality.is_held_out()).select("doc_id", rules.score().alias("score"))
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in scored.collect())
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.with_statistics(odd).select(rules.score().alias("score")).collect())
    none = quality.train_quality_rules(docs, labels.where("false"))
    assert quality.with_statistics(odd).select(none.score().alias("score")).first().score == 0.5


def test_article_text_without_chrome(spark):
    page = (
        "<html><head><title>no</title></head><body><nav>no</nav><div class='cookie-notice'>no<div>no</div></div>"
        "<article><h1>Big  <i>title</i></h1><p>One &amp;<br>two<p>Three</article><div id=comments>no</div><footer>no</footer>"
    )
    rows = [(1, "http://a.example/x", page), (2, None, "<p>a<p>b"), (3, "http://a.example/y", None), (4, "http://a.example/z", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found == {1: "Big title\nOne & two\nThree", 2: "a\nb", 3: "", 4: ""}


def test_article_text_that_repeats_on_many_pages_of_a_host(spark):
    body = [" ".join(WORDS[i % 20 :] * 3) for i in range(25)]
    rows = [(i, "http://a.example/x", f"<article><h1>Same</h1><p>{b}</p><h2>Summary</h2></article>") for i, b in enumerate(body)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found == {i: f"Same\n{b}\nSummary" for i, b in enumerate(body)}


def test_pages_of_one_host_with_unlike_layouts(spark):
    rows = [
        (1, None, "<article><p>a</article><div>side</div>"),
        (2, None, "<div>b</div><p>c"),
        (3, None, "<main> </main><nav>no</nav><div>d</div>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {1: "a", 2: "b\nc", 3: "d"}


def _texts(spark, *pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_comments_and_teasers_written_as_articles_are_left_out(spark):
    page = (
        "<article class='post-12 post'><p>Body<div class='share-price'>12 pounds</div><div class='notice-of-meeting'>Monday</div>"
        "<div class='share-buttons'>no</div></article><div id='comments'><article class='comment-body'>no</article></div>"
        "<aside class='related'><article>no</article></aside><article class='comment'>no</article>"
    )
    unclosed = "<nav><ul><li>no<article><header>Title</header>Text</article>"
    deep = "<div>" * 5000 + "far down" + "</div>" * 5000
    assert _texts(spark, page, unclosed) == ["Body\n12 pounds\nMonday", "Title\nText"]
    assert _texts(spark, deep) == ["far down"]


def test_template_of_pages_without_articles(spark):
    page = "<body><div class='top'>Example site</div><div class='text'><h2>Summary</h2><p>{}</p></div></body>"
    assert _texts(spark, page.format("one"), page.format("two")) == ["Summary\none", "Summary\ntwo"]
    assert _texts(spark, page.format("one"), page.format("one")) == ["Example site\nSummary\none"] * 2


def test_wrappers_merge_into_one_expression(spark):
    pages = ["<div><h1>a</h1><p>b<p>c</div>", "<div><h1>a</h1><p>b<ul><li>x</ul><p>c</div>", "<div><p>b</div>"]
    wrappers = [page_text.page_wrapper(page) for page in pages]
    merged = page_text.align(page_text.align(wrappers[0], wrappers[1]), wrappers[2])
    assert page_text.expression(merged) == "div(h1(#)? (p(#) ul(li(#))?)+)"
    again = page_text.align(wrappers[2], page_text.align(wrappers[1], wrappers[0]))
    assert page_text.text_slots(again) == page_text.text_slots(merged)


def test_pages_with_clashing_columns_and_without_rows(spark):
    schema = "page_id long, url string, html string, text string, host string, page string, in_articles string"
    pages = spark.createDataFrame([(1, "http://a.example", "<p>a", "t", "h", "p", "i")], schema)
    found = page_text.extract_text(pages)
    assert [tuple(r) for r in found.collect()] == [(1, "http://a.example", "h", "p", "i", "a")]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_licences(documents):
    texts = ["Code. Released under the MIT License.", "license to go", None, "x\nLicensed under the Apache license, version 2.0."]
    found = {r.doc_id: [n["license"] for n in r.notices] for r in licenses.scan_licenses(documents(texts)).collect()}
    assert found == {0: ["MIT"], 1: [], 2: [], 3: ["Apache-2.0"]}


@pytest.mark.parametrize(
    "text, names",
    [
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or later.",
            ["GPL-3.0"],
        ),
        ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
        ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
        ("Licensed under the Apache License, Version 1.1", []),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
        ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;", ["GPL-2.0", "MIT"]),
    ],
)
def test_licence_notices_and_their_variants(text, names):
    assert [n["license"] for n in licenses.find_licenses(f"Some words first. {text} And more after it.")] == names


def test_full_licence_texts():
    for file in (Path(licenses.__file__).parent / "license_texts").iterdir():
        words = file.read_text("utf-8").split()
        del words[50::50]  # an edited copy
        found = licenses.find_licenses(f"Some words first. {' '.join(words)} And more after it.")
        assert [n["license"] for n in found] == [file.stem]


def test_patience_alignment():
    a, b = "a b c d x e f".split(), "b c y d e e f".split()
    pairs = licenses.patience_align(a, b)
    assert [a[i] for i, _ in pairs] == ["b", "c", "d", "e", "f"]
    assert all(a[i] == b[j] for i, j in pairs) and licenses.patience_align([], b) == []


def test_secrets_equal_a_plain_search(documents):
    # Credentials here are made up for the test.
    plain = {
        "assign": r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)(?P<value>[A-Za-z0-9+/_.=-]+)",
        "access": r"(?P<value>AKIA[A-Z0-9]+)",
        "hex": r"(?P<value>[0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    pieces = ["password", "API_KEY", "token", "=", ": ", " ", "'", "é", "\n", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "deadbeef", "x", "ß=", "."]
    source = random.Random(5)
    texts = ["".join(source.choices(pieces, k=source.randrange(1, 60))) for _ in range(300)]
    for row in credentials.find_secrets(documents(texts)).collect():
        want = {
            (kind, m.start(), m.end())
            for kind, pattern in plain.items()
            for m in re.finditer(pattern, texts[row.doc_id])
            if len(m["value"]) >= least[kind]
        }
        assert {(s.kind, s.start, s.end) for s in row.spans if s.kind in plain} == want


def test_weak_parts_of_a_very_long_text_take_linear_time():
    text = " ".join(f"é https://a{i}.example.org/x" for i in range(60_000)).encode()  # made-up addresses
    started = time.monotonic()
    assert len(credentials.find_parts(text, [], [])) == 60_000
    assert time.monotonic() - started < 20
