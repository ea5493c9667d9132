"""Document operators against brute-force versions, on small rows made up for the tests."""

import collections
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fimforge.llm import (compression_bands, language_codes, latent_leaks, licence_rules, line_runs, near_duplicates,
                          url_blocks)
from fimforge.llm.components import connected_components
from fimforge.llm.words import small_batches, text_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up: nulls, empty and blank texts, equal rows, one very long word, one very long text.
ODD = [None, "", " \n\t", "one", "one", "w" * 3_000_000, "again and " * 60_000]


def frame(spark, texts, start=0):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(start + k, t, k, "x", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, item long, component string, seq int")


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (500, 500), (None, 3)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {500: 500}


def brute_groups(texts):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(12):
        words = prose(rng, 120).split()
        for changes in (0, 0, 1, 2, 3, 5, 9):
            copy = list(words)
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = prose(rng, 1)
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    got = near_duplicates.near_duplicate_groups(frame(spark, texts))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_groups(texts)
    assert near_duplicates.near_duplicate_groups(frame(spark, texts[:1]).limit(0)).count() == 0


def test_rarest_shingles_meet_every_near_duplicate(spark):
    rng = random.Random(9)
    base = prose(rng, 60).split()
    texts = []
    for _ in range(90):
        copy = base[:rng.randint(5, 60)] if rng.random() < 0.5 else list(base)
        for at in rng.sample(range(len(copy)), rng.randint(0, 3)):
            copy[at] = prose(rng, 1)
        texts.append(" ".join(copy))
    sets = [set(s.tolist()) for s in near_duplicates.shingle_sets(pa.array(texts))]
    similar = {(a, b) for a in range(len(sets)) for b in range(a) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    rows = [(k, t, len(s), 1, k) for k, (t, s) in enumerate(zip(texts, sets))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles long, item long, component long")
    named = docs.select("item", "doc_id", "component")
    found = near_duplicates._sharing_rare_shingles(named, named, docs.select("doc_id", "text", "n_shingles"))
    found = {(max(r), min(r)) for r in found.distinct().collect()}
    assert similar and similar <= found and len(found) < 90 * 89 / 2


def brute_lines(texts, min_words):
    first, out = {}, collections.defaultdict(set)
    for doc, text in enumerate(texts):
        lines = [(k, line, len(WORD.findall(line))) for k, line in enumerate((text or "").split("\n"))]
        lines = [line for line in lines if line[2]]
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += lines[b][2]
                if words >= min_words:
                    at = first.setdefault(tuple(x[1] for x in lines[a:b + 1]), (doc, a))
                    if at[0] != doc or a > at[1] + b - a:
                        out[doc] |= {x[0] for x in lines[a:b + 1]}
    return dict(out)


@pytest.mark.parametrize("min_words", [1, 9, 14])
def test_line_runs_equal_brute_force(spark, min_words):
    rng = random.Random(min_words)
    parts = ["a b c", "d e", "f", "g h i j k", "", " ", "l m", "n o p q r s t"]
    texts = ["\n".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) + f"\nend {k}" for k in range(40)] + [None, ""]
    got = line_runs.repeated_line_places(frame(spark, texts), min_words)
    assert {r.doc_id: set(r.lines) for r in got.collect()} == brute_lines(texts, min_words)


def test_line_runs_are_cut_from_the_text(spark):
    run = "\n".join(f"line {k} of a passage that two documents share" for k in range(9))
    rows = line_runs.without_repeated_lines(frame(spark, [f"top\n{run}", f"{run}\n\nbottom", None, "", run[:40]])).orderBy("doc_id")
    assert [(r.text, r.n_removed_lines) for r in rows.collect()] == [
        (f"top\n{run}", 0), ("\nbottom", 9), (None, 0), ("", 0), (run[:40], 0)]


def test_leaks_with_and_without_changes(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (12, 30, 60)]
    changed = items[1].split()
    changed[4:6] = ["other", "words"]
    around = [prose(rng, 200) for _ in range(8)]
    texts = [f"{around[0]} {items[0].upper()} {around[1]}", f"{around[2]} {' '.join(changed)}", items[2], *around[3:], None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (8, "too short")], "item_id long, text string")
    found = latent_leaks.find_leaks(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}
    assert latent_leaks.find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_short_leak_in_a_third_of_the_documents(spark):
    rng = random.Random(5)
    item = prose(rng, 20)
    rare = [f"rare{k}" for k in range(300)]  # each beside one copy, and in another item
    texts = [f"{prose(rng, rng.randint(60, 90))} {rare[k]} {item if k % 3 == 0 else ''} {prose(rng, 70)}" for k in range(300)]
    items = [item, *[" ".join(rare[k:k + 30]) for k in range(0, 300, 30)]]
    found = latent_leaks.find_leaks(frame(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, 0) for k in range(0, 300, 3)}


def test_short_items_leak_word_for_word(spark):
    # Made-up questions and answers.
    items = [(0, "Who built the red bridge?", "Ada Example"), (1, "Name the longest river.", None), (2, "?!", None)]
    texts = ["Quiz: who built the RED bridge? It was Ada Example.", "Who built the red bridge? Nobody knows.",
             "name the longest river", "name the second longest river", "", None]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    found = latent_leaks.find_leaks(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.at) for r in found} == {(0, 0, 1), (2, 1, 0)}


def test_quality_counts_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [*ODD, prose(rng, 50), "é ü # $ x\né ü # $ x\n\n" * 2, f"{prose(rng, 30)} " * 2]
    for row in compression_bands.quality_verdicts(frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = collections.Counter(windows)
        repeats = len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)})
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeats)
        assert row.base_failed == (len(words) < 10 or 100 * repeats > 20 * len(words))
        assert not (row.kept and row.base_failed)
    noise = "".join(chr(rng.randrange(33, 126)) if k % 9 else " " for k in range(9000))
    kept = compression_bands.kept_documents(frame(spark, [prose(rng, 400), noise, None, "again and so on " * 99]))
    assert [r.doc_id for r in kept.collect()] == [0]


def test_languages_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    away = language_codes.held_out(F.col("doc_id"))
    model = language_codes.fit_language_model(docs.where(~away), 100)
    right = language_codes.predict_languages(docs, model).join(docs, "doc_id").where(away).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = language_codes.predict_languages(frame(spark, [None, "", "12 !?"]), model).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    untrained = language_codes.fit_language_model(docs.limit(0))
    assert language_codes.predict_languages(frame(spark, ["some text"]), untrained).first().lang_pred == "und"


def test_codewords_differ_in_half_their_bits():
    for n in (2, 4, 7, 20):
        words = language_codes.codewords(n)
        least = min((words[a] != words[b]).sum() for a in range(n) for b in range(a))
        assert least >= words.shape[1] / 4


def test_licences_follow_their_sentences(spark):
    mit = " ".join(licence_rules.SENTENCES[k] for k in ("mit-grant", "mit-notice", "as-is"))
    texts = [f"A title\n{mit}", mit.replace(" copy ", "\ncopy "), "Some words\nReleased under the MIT License.\nAll rights reserved.",
             "nothing here", None, "", licence_rules.SENTENCES["as-is"]]
    found = {r.doc_id: r.licences for r in licence_rules.scan_licences(frame(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: ["MIT", "proprietary"], 6: []}


def commented(text, mark):
    return "\n".join(f"{mark} {line}" for line in textwrap.wrap(text, 60))


def test_every_licence_rule_in_wrapped_comments(spark):
    marks = [" *", "#", "//", "--", "REM", ";;"]
    texts = [commented(" ".join(licence_rules.SENTENCES[s] for s in parts).replace(licence_rules.ANY, "Some Made-up Group"),
                       marks[k % len(marks)]) for k, (_, parts) in enumerate(licence_rules.RULES)]
    found = {r.doc_id: r.licences for r in licence_rules.scan_licences(frame(spark, texts)).collect()}
    assert found == {k: [licence] for k, (licence, _) in enumerate(licence_rules.RULES)}


def test_licence_headers_of_source_files(spark):
    gnu = """# Made-up Tool is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    bsd = """/*
 * Copyright (c) 2020, Made-up Group. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 *  1. Redistributions of source code must retain the above copyright notice,
 *     this list of conditions and the following disclaimer.
 *  2. Redistributions in binary form must reproduce the above copyright notice,
 *     this list of conditions and the following disclaimer in the documentation
 *     and/or other materials provided with the distribution.
"""
    names = """ *  3. Neither the name of Made-up Group, Inc. nor the names of its contributors
 *     may be used to endorse or promote products derived from this software
 *     without specific prior written permission.
"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    texts = [gnu.format(":", "", ",", 3), gnu.format(";", "", ";", 2), gnu.format(";", "Lesser ", ";", 2.1), f"{bsd} */", f"{bsd}{names} */",
             mpl, "We did not choose the MIT License for this.", bsd.replace("1. ", "a) ").replace("2. ", "b) ")]
    found = {r.doc_id: r.licences for r in licence_rules.scan_licences(frame(spark, texts)).collect()}
    assert found == {0: ["GPL-3.0-or-later"], 1: ["GPL-2.0-or-later"], 2: ["LGPL-2.1-or-later"], 3: ["BSD-2-Clause"],
                     4: ["BSD-3-Clause"], 5: ["MPL-2.0"], 7: ["BSD-2-Clause"]}


def test_blocks_reach_aliases_and_allows_win(spark):
    pages = [(1, "http://a.com/x?utm_source=f", '<link rel="canonical" href="https://b.net/y">'), (2, "http://c.com/x/", None),
             (3, "https://WWW.c.com/x#top", "<meta http-equiv='refresh' content='0; url=/z'>"), (4, None, None), (5, "no scheme", ""),
             (6, "http://e.com/1", "<link href='https://f.net/2' rel='canonical'>"), (7, "https://f.net/2", "<link rel=canonical href=http://g.org/fr/3>"),
             (8, "https://x.example.net/en/1", ""), (8, "https://x.example.net/en/1", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("component", F.lit(1))
    rows = url_blocks.judge_pages(table, url_blocks.page_links(table)).collect()
    assert sorted(((r.page_id, r.host, r.rule, r.verdict) for r in rows), key=str) == [
        (1, "a.com", None, "block"), (2, "c.com", None, "allow"), (3, "www.c.com", None, "allow"), (4, "", None, "allow"),
        (5, "", None, "allow"), (6, "e.com", None, "allow"), (7, "f.net", "net/", "block"),
        *[(8, "x.example.net", "example.net/en/", "allow")] * 2]


def test_relative_targets_are_resolved_against_the_page(spark):
    targets = {"index.html": "/a/b/index", "../de/x": "/a/de/x", "../../../y": "/y", "./z?q=1": "/a/b/z?q=1", "/r": "/r",
               "?p=http://o.org/": "/a/b/c?p=http://o.org/", "mailto:x": None}
    pages = [(f"http://h{k}.com/a/b/c", f"<link rel=canonical href='{to}'>") for k, to in enumerate(targets)]
    links = {tuple(r) for r in url_blocks.page_links(spark.createDataFrame(pages, "url string, html string")).collect()}
    own = {(url, url.replace("http:", "https:")) for url, _ in pages}
    assert links == own | {(f"https://h{k}.com/a/b/c", f"https://h{k}.com{to}") for k, to in enumerate(targets.values()) if to}


def test_texts_are_read_in_small_pieces():
    texts = pa.array(["ab " * 200_000, None, "cd " * 200_000, "e"])
    assert [(first, end) for first, end, _, _ in text_batches(texts)] == [(0, 2), (2, 4)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1300))], names=["doc_id"])
    parts = list(small_batches(iter([batch])))
    assert [len(part) for part in parts] == [512, 512, 276]
    assert pa.Table.from_batches(parts)["doc_id"].to_pylist() == list(range(1300))


def test_sketch_of_passages_is_the_product_with_their_gram_matrix():
    terms = np.array([[0, 2, 2, -1], [3, -1, 0, 3], [-1, -1, -1, -1]], np.int32)
    weights = np.array([1, 2, 3, 4, 5], np.float32)
    rows = np.zeros((3, 5))
    for row, places in enumerate(terms.tolist()):
        for place in places:
            rows[row, place] += weights[place] if place >= 0 else 0
    rows[:2] /= np.array([[19 ** 0.5], [33 ** 0.5]])  # a repeated word counts once for each place
    held, part = latent_leaks._sketch(terms, weights, 4)
    assert held.tolist() == [0, 2, 3]
    expected = rows.T @ rows @ latent_leaks._random_basis(5, 4)
    assert np.allclose(expected[held], part, atol=1e-4) and not expected[[1, 4]].any()


def test_places_of_words_whose_hashes_lie_close_together():
    words = np.array([0, 5, 6, 7, 2**48 - 1, 2**48, 2**63, 2**64 - 1], np.uint64)
    hashes = np.append(words, np.array([1, 8, 2**48 + 1, 2**63 - 1, 2**64 - 2], np.uint64))
    assert latent_leaks._finder(words)(hashes).tolist() == [*range(8), *[-1] * 5]


def test_likely_passages_end_with_their_text(spark):
    rng = random.Random(4)
    item = prose(rng, 20)
    texts = [None, item, "", f"{prose(rng, 50)} {item}", "one two", f"{item} {item} {item}"]
    items = latent_leaks.benchmark_items([(1, item, None)])
    weights = np.ones(len(items.words), np.float32)
    got = {(r.doc_id, r.at): np.frombuffer(r.terms, np.int32).tolist()
           for r in latent_leaks._likely_passages(frame(spark, texts), items, weights).collect()}
    own, want = dict(zip(item.split(), items.passages[0].tolist())), {}
    for doc_id, text in enumerate(texts):
        terms = [own.get(w, -1) for w in (text or "").split()]
        for at in range(0, max(1, len(terms) - 8), 16):
            if sum(t >= 0 for t in terms[at:at + 32]) >= 10:
                want[doc_id, at] = [terms[k] if 0 <= k < len(terms) else -1 for k in range(at - 16, at + 48)]
    assert got == want and len(want) > 5
