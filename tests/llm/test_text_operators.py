"""Operators on texts against brute-force versions, over small rows with odd cases."""

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from incidentflow.llm import byte_bpe, license_scan, repeated_passages, source_mix, url_filter
from incidentflow.llm.exact_dedup import drop_copies, mark_copies
from incidentflow.llm.language_id import identify_languages
from incidentflow.llm.near_dedup import drop_near_duplicates, near_duplicates
from incidentflow.llm.quality import keep_good, repeated_share, score_quality
from incidentflow.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, kept string, keep_id long"


def invented_texts(seed=3):
    """Random words, copies with changed words and shared passages, all made up for the test."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for i in range(60):
        copy = texts[i % 12].split(" ")
        for _ in range(rng.randint(0, len(copy) // 12)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    shared = " ".join(rng.choices(words, k=40))
    texts += [f"{rng.choice(words)} {shared} {rng.choice(words)}" for _ in range(10)]
    return texts + [None, "", " \t\n", "One", "one", "é" * 300, "of " * 200, "Café a  b", "Café a\tb"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", "clash", -1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


def test_near_duplicates_match_all_pairs(spark, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates(documents(spark, texts), words=2, percent=80).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_of_empty_tables_and_rows_without_id(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(rows, words=2).collect()}
    assert got == {(None, None, True), (1, 1, True), (2, 1, False)}
    assert drop_near_duplicates(rows, words=2).count() == 3


def test_exact_copies(spark, texts):
    groups = {}
    for i, t in enumerate(texts + texts[:30]):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    docs = documents(spark, texts + texts[:30])
    got = {r.doc_id: tuple(r)[1:] for r in mark_copies(docs).collect()}
    assert got == {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids}
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {ids[0] for ids in groups.values()}


def test_a_group_of_copies_may_span_partitions(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    got = mark_copies(docs.unionByName(docs)).agg(
        F.max("keep_id"), F.min("group_size"), F.sum(F.col("kept").cast("int"))).first()
    assert tuple(got) == (0, 10000, 1)
    assert mark_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [3, 1000])
def test_repeated_passages_match_every_string(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_passages.remove_repeats(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert got[i] == (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept), i


def test_bpe_agrees_with_another_library_and_decodes(spark, texts):
    import base64

    import tiktoken
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    other = tiktoken.Encoding("own", mergeable_ranks=ranks, special_tokens={}, pat_str=(
        r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""))
    texts = texts + ["we'll 日本 😀 <|endoftext|>  \n x", "long words here " * 9000]
    spec = byte_bpe.vocabulary()
    got = (documents(spark, texts).select("doc_id", byte_bpe.encode(F.col("text"), spec).alias("ids"))
           .select("doc_id", "ids", byte_bpe.decode(F.col("ids"), spec).alias("data")).collect())
    for r in got:
        assert r.ids == other.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.data) == (texts[r.doc_id] or "").encode()
    text = "né 日!"
    tokens = documents(spark, [text]).select(byte_bpe.encode_with_offsets(F.col("text"), spec)).first()[0]
    assert {text[t.start:t.end] for t in tokens} >= {"n", " 日", "!"} and tokens[-1].end == len(text)


def test_url_rules_and_vocabulary(spark):
    cases = {"https://a.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://NET/x": ("net", "/x", "net/", "block"), "http://magnet.org/fr/": ("magnet.org", "/fr/", "org/fr/", "allow"),
             "http://casino.example.org/": ("casino.example.org", "/", None, "block"),
             "http://occasinoly.org/": ("occasinoly.org", "/", None, "allow"),
             "http://free.org/": ("free.org", "/", None, "allow"), "http://free-bets.org": ("free-bets.org", "", None, "block"),
             "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(cases.values())


def test_mix_comes_near_its_targets(spark):
    assert source_mix.source_targets({"b": 10, "a": 10, None: 100}) == {"a": 30.0, "b": 30.0, None: 60.0}
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40, 300]), rng.choice(["a", "b", "b", None])) for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None, "a")], "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs).collect()
    taken = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken.setdefault(r.target, []).append(r.taken)
    assert all(abs(sum(t) - target) <= 1 for target, t in taken.items())
    assert sorted(got) == sorted(source_mix.mix_sources(docs.repartition(5)).collect())
    drawn = source_mix.draw_mix(docs)
    assert drawn.columns == docs.columns
    assert drawn.select(F.sum(F.regexp_count("text", F.lit("w")))).first()[0] == sum(r.taken for r in got)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    def prose():
        return " ".join("".join(rng.choices("etaoin", k=rng.randint(2, 8))) for _ in range(60)).capitalize() + "."
    rows = [(i, prose() if i % 5 else prose().upper().replace(" ", "!! "), int(i % 5 > 0)) for i in range(1000)]
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, quality int")
    got = {r.doc_id: r for r in score_quality(docs, docs.select("doc_id", "quality")).collect()}
    held = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i].held_out for i in held)
    assert sum(got[i].predicted == rows[i][2] for i in held) >= 0.97 * len(held)
    assert got[1000].score == got[1001].score
    assert keep_good(docs, docs.select("doc_id", "quality")).columns == docs.columns


def test_languages_on_held_out_rows(spark):
    rng = random.Random(4)
    parts = {"xa": ["the", "ing", "and", "er"], "xb": ["ung", "sch", "ein", "ü"]}  # made-up languages
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang)
            for i in range(300) for lang in [rng.choice(["xa", "xb"])]]
    docs = spark.createDataFrame([*rows, (300, None, "xa"), (301, "12 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(got[i].lang_pred == lang and 0.5 <= got[i].score <= 1 for i, _, lang in rows)
    assert got[300].lang_pred == got[301].lang_pred == "und"
    assert {r.lang_pred for r in identify_languages(docs.where("lang is null")).collect()} == {"und"}


def test_licences_from_notices_and_directories(spark):
    rows = [(1, "r/LICENSE", "Released under the MIT License."), (2, "r/a/x.py", "x = 1"), (3, "r/a/b/COPYING", "All rights reserved."),
            (4, "r/a/b/c/y.py", None), (5, "r/a/b/z.py", "Intro\nLicensed under CC BY-NC 4.0.\n"), (6, "s/x.py", "none"), (7, None, "")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.doc_id: (r.license, r.found) for r in got.collect()} == {
        1: ("MIT", "notice"), 2: ("MIT", "directory"), 3: ("proprietary", "notice"), 4: ("proprietary", "directory"),
        5: ("CC-BY-NC-4.0", "notice"), 6: (None, None), 7: (None, None)}


def test_licences_from_notices_within_longer_texts(spark):
    gnu = ("/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public\n"
           " * License as published by the Free Software Foundation; either version 2\n * of the License, or (at your option) any later version. */")
    notices = {"Released under the\nMIT License.": "MIT", "SPDX-License-Identifier: MIT OR ISC": "MIT OR ISC", gnu: "GPL-2.0-or-later",
               "CC BY-NC 4.0": "CC-BY-NC-4.0", "All rights reserved. Licensed under the Apache License, Version 2.0": "Apache-2.0",
               "Released under the Eclipse Public License": None, "The MIT laboratory released a version": None}
    around = "Many other words stand around this sentence and go on. " * 9  # made-up prose
    rows = [(i, f"{i}/LICENSE", f"{around}{text} {around}") for i, text in enumerate(notices)]
    rows += [(i + 100, f"{i}/x.py", "x = 1") for i in range(len(notices))]
    got = {r.doc_id: r.license for r in license_scan.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [got[i] for i in range(len(notices))] == [got[i + 100] for i in range(len(notices))] == list(notices.values())


def test_repeated_words_count_in_the_whole_text():
    rng = random.Random(5)
    varied = [str(i) for i in range(200)]
    for words in (varied + "one sentence said again".split() * 100, "menu item".split() * 100 + [str(i) for i in range(2000)],
                  varied[:150], ["a"], rng.choices(varied, k=900)):
        width = min(200, len(words))
        windows = [words[i:i + width] for i in range(len(words) - width + 1)]
        share = sum(1 - len(set(w)) / width for w in windows) / len(windows)
        assert repeated_share(word_hashes(" ".join(words).encode())) == pytest.approx(share)


def test_small_languages_keep_their_contexts_beside_a_large_one(spark):
    rng = random.Random(6)
    # Made-up languages: the small two differ only in what follows three letters.
    words = {"xa": ["pxyq", "rxys"], "xb": ["pxys", "rxyq"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=4)), lang) for i in range(30) for lang in [["xa", "xb"][i % 2]]]
    large = [(i, "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=300_000)), "xz") for i in range(30, 45)]
    docs = spark.createDataFrame(rows + large, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert any(got[i].held_out for i, _, _ in rows)
    assert [got[i].lang_pred for i, _, _ in rows] == [lang for _, _, lang in rows]


def test_licences_that_resemble_each_other_and_notices_that_deny_one(spark):
    # Openings and clauses of public licence texts, in sentences made up for the test.
    head = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.\n")
    cases = {
        head + "1. Source code must retain the notice.\n2. Binaries must reproduce it.": "BSD-2-Clause",
        head + "1. Source code must retain the notice.\n2. Binaries must reproduce it.\n" + third: "BSD-3-Clause",
        "This code is not licensed under the GNU General Public License.": None,
        "It was never released under the MIT License, but it is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Mozilla Public License Version 2.0\n==================\n1. Definitions": "MPL-2.0",
        "Text: CC BY-ND 4.0": "CC-BY-ND-4.0", "Pictures CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "You may not use this file. " * 3: None, "": None, "word " * 300_000 + "Licensed under the ISC License": "ISC",
    }
    rows = [(i, f"{i}/a.txt", text) for i, text in enumerate(cases)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: r.license for r in got} == dict(enumerate(cases.values()))
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


def test_the_better_of_two_licence_files_speaks_for_a_directory(spark):
    rows = [(1, "a/LICENSE", "Licensed under MIT"), (2, "a/COPYING", "Mostly licensed under something like Apache 2.0 here"), (3, "a/b/c.txt", "x")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.doc_id: r.license for r in got.collect()}[3] == "MIT"


def test_url_words_against_a_search_term_by_term(spark):
    from urllib.parse import unquote
    cases = {"http://a.example/?click=1&track=2": "allow", "http://a.example/free-deals": "allow", "http://a.example/sex-education/health": "allow",
             "http://pornhub.example/": "block", "http://a.example/pornography": "block", "http://a.example/%70orn": "block",
             "http://a.example/%2570orn": "block", "http://a.example/unporn": "allow", "http://a.example/essex": "allow",
             "http://ads-track.example/": "block", "http://a.example/?q=casino": "block", "http://free-bets.example/": "block", "http://a.example/free/free": "allow", "porn": "block", "": "allow", None: "allow",
             "http://a.example/" + "x" * 200_000 + "/casino": "block"}
    rng = random.Random(9)
    parts = [*url_filter.STEMS, *url_filter.STRICT, *url_filter.SOFT, "news", "a", "1", "%20", "%41"]
    urls = [*cases] * 2 + ["http://h.example/" + "".join(rng.choice(parts) + rng.choice(["", "-", "/", "s"]) for _ in range(4)) for _ in range(300)]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.verdict for r in got[:len(cases)]] == [r.verdict for r in got[len(cases):2 * len(cases)]] == list(cases.values())
    for r, url in zip(got, urls):
        text = re.sub("[?&][^?&=/]*=", "?", unquote(unquote(url or "")).lower())
        weight = sum(w * bool(re.search(rf"(?<![^\W_]){t}{end}", text)) for terms, w, end in (
            (url_filter.STEMS, 2, ""), (url_filter.STRICT, 2, r"(?![^\W_])"), (url_filter.SOFT, 1, r"(?![^\W_])")) for t in terms)
        assert r.url_weight == weight, url
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
