"""Corpus operators against plain versions, on small made-up texts with odd rows."""

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from shopscope.llm import decontamination, html_template, licenses, line_dedup, ngram_model, piece_codec, quality, secrets, simhash, warc
from shopscope.session import new_work_dir

LINE = "This very line stands in many of the documents."
PROSE = " ".join("".join(map(chr, word)) for word in np.random.default_rng(3).integers(97, 123, (240, 6)))
ROWS = [
    (1, f"{LINE}\nfirst", "x"),
    (2, f"  {LINE.upper()}\t\nsecond\nshort", "x"),
    (3, LINE, None),
    (3, LINE, None),
    (4, None, "x"),
    (5, "", "x"),
    (None, f"{LINE}\nno id", "x"),
    (6, PROSE, "x"),
    (7, PROSE + " end", "x"),
    (8, "again and again " * 300, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with an extra column that has the name of every operator's output."""
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, extra string")
    return frame.withColumns({name: F.lit(1) for name in ("quality", "line_dedup", "contamination", "lm", "piece_ids", "key", "id")})


def by_id(frame, *columns):
    return {(row["doc_id"], row[columns[0]]) if len(columns) == 1 else tuple(row[c] for c in ("doc_id", *columns)) for row in frame.collect()}


def test_quality_keeps_prose_and_rejects_repetition(docs):
    report = quality.quality_report(docs)
    kept = {row["doc_id"] for row in report.where("quality.kept").collect()}
    assert report.count() == len(ROWS) and kept == {6, 7}
    assert quality.quality_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [300, 450, 700, 1000, 1500, 4000, 9000, 70000])
def test_random_text_of_any_length_is_incompressible(size):
    # Random characters made up for the test.
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    drawn = np.random.default_rng(size).choice(letters, size)
    drawn[4::5] = " "
    report = quality._judge("".join(drawn), zstandard.ZstdCompressor(level=3), quality.CompressionBands())
    base_failed, kept = report[5:7]
    assert not base_failed and not kept


def test_repetition_after_the_last_full_chunk_counts():
    rng = np.random.default_rng(4)
    prose = " ".join("".join(map(chr, word)) for word in rng.integers(97, 123, (1000, 5)))
    said = "Extraordinary circumstances require considerable attention. "
    compressor, bands = zstandard.ZstdCompressor(level=3), quality.CompressionBands()
    verdicts = [quality._judge(text, compressor, bands)[5:7] for text in (prose[:4096] + said * 60, prose[:4096] + said * 2)]
    assert verdicts == [(False, False), (False, True)]


def test_shared_lines_stay_in_the_largest_document_only(docs):
    texts = by_id(line_dedup.drop_shared_lines(docs), "text")
    assert {(1, "first"), (2, "second\nshort"), (3, LINE), (4, ""), (5, ""), (None, f"{LINE}\nno id")} <= texts
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_near_links_join_the_same_values_as_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 4, dtype=np.uint64)) for _ in range(600)]
    values = np.unique(np.concatenate([centres, centres[rng.integers(0, 40, 600)] ^ np.array(flips, np.uint64)]))
    root = np.arange(len(values))
    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(value ^ values) <= 3):
            root[root == max(root[i], root[j])] = min(root[i], root[j])
    expected = {frozenset(values[root == r].view(np.int64).tolist()) for r in set(root) if (root == r).sum() > 1}
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    for cell_rows in (250_000, 12):  # whole cells, and cells split into pairs of child nodes
        nodes = simhash.connected_components(simhash.near_links(prints, 3, cell_rows)).collect()
        groups = {}
        for row in nodes:
            groups.setdefault(row["component"], set()).add(row["node"])
        assert {frozenset(group) for group in groups.values()} == expected


def test_one_document_of_each_near_duplicate_group_stays(docs):
    kept = simhash.keep_one_per_group(docs.where("doc_id >= 3"))
    assert sorted(row["doc_id"] for row in kept.collect()) == [3, 4, 6, 8]
    assert kept.columns == docs.columns


def test_benchmark_passages_are_found_word_by_word(spark):
    words = [f"w{i}" for i in range(30)]
    items = spark.createDataFrame(
        [("a", " ".join(words)), ("b", "Two, words"), ("c", None), (None, "x y z"), ("d", "!")], "item_id string, text string"
    )
    texts = [
        (1, "x " * 50 + " ".join(words[3:16]).upper() + " y" * 7),
        (2, " ".join(words[3:15])),
        (3, "here two words, there TWO words"),
        (4, None),
        (5, "É" + " ".join(words)),
    ]
    found = decontamination.contamination_report(spark.createDataFrame(texts, "doc_id long, text string"), items)
    result = {r["doc_id"]: (r[2]["n_words"], r[2]["n_hit"], r[2]["items"], r[2]["contaminated"]) for r in found.collect()}
    assert result == {
        1: (70, 13, ["a"], True), 2: (12, 0, [], False), 3: (6, 4, ["b"], True), 4: (0, 0, [], False), 5: (30, 29, ["a"], True)
    }


def test_benchmark_items_without_an_id_count_as_hits(spark):
    items = spark.createDataFrame([(None, "one two three"), ("a", "three four")], "item_id string, text string")
    texts = spark.createDataFrame([(1, "one two three"), (2, "One two three four")], "doc_id long, text string")
    found = decontamination.contamination_report(texts, items).select("doc_id", "contamination.*").collect()
    assert {(r["doc_id"], r["n_hit"], r["n_items"], tuple(r["items"]), r["contaminated"]) for r in found} == {
        (1, 3, 0, (), True), (2, 4, 1, ("a",), True)
    }
    assert decontamination.drop_contaminated(texts, items).count() == 0


def test_chunks_get_the_ids_of_the_whole_text(docs):
    model = piece_codec.default_model()
    library = piece_codec.PieceScanner(open(model, "rb").read()).library
    rows = piece_codec.encode_texts(docs, model, chunk_chars=40).collect()
    assert len(rows) == len(ROWS) and all(row["restored"] for row in rows)
    assert all(row["piece_ids"] == library.encode(row["text"] or "") for row in rows)


def test_archive_gives_back_every_record(spark):
    page = "<p>" + "long page " * 200
    pages = spark.createDataFrame(
        [(1, "http://a/ü", page), (2, None, page), (3, "http://b", "short"), (4, "http://b", "short"), (5, None, None)],
        "page_id long, url string, html string",
    )
    records = warc.read_records(warc.write_bundles(pages, new_work_dir(spark, "archive"), frame_bytes=500)).collect()
    found = {r["record_id"]: (r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]).decode()) for r in records}
    assert found == {
        "1": ("revisit", "2", None), "2": ("response", None, page), "3": ("response", None, "short"),
        "4": ("response", None, "short"), "5": ("response", None, b""),
    }


def test_article_without_the_parts_around_it():
    page = (
        "<html><head><title>T</title></head><body><header>Top</header><nav><a href='/'>Menu</a></nav>"
        "<div class='cookie-notice'>Accept</div><article><h1>Head&amp;line</h1><p>One\n <b>two</b><p>Three"
        "<script>x()</script><form>Name</form><div id=comments>Nice!</div></article><footer>End</footer>"
    )
    assert html_template.main_text(page) == "Head&line\nOne two\nThree"
    assert html_template.main_text(None) == html_template.main_text("") == ""


def test_labels_around_the_article_do_not_exclude_it():
    page = "<body><p>Skip</p><div class='site has-sidebar'><article><p>The story</p></article><div class=sidebar>More</div></div>"
    assert html_template.main_text(page) == "The story"
    page = "<body><div><p>A story longer than its comments</p></div><div class=comments><article>Nice!</article></div>"
    assert html_template.main_text(page) == "A story longer than its comments"


def test_pair_model_is_a_distribution(docs, spark):
    model = ngram_model.train_pair_model(docs, new_work_dir(spark, "model"))
    words = {word for _, text, _ in ROWS for word in (text or "").lower().encode().split()} | {ngram_model.END, b"never seen"}
    numbers = model.number(ngram_model._hash_words(sorted(words)))
    for before in (b"and", b"again", b"never seen"):
        first = np.repeat(model.number(ngram_model._hash_words([before])), len(numbers))
        assert 10 ** model.log_probabilities(first, numbers)[0] @ np.ones(len(numbers)) == pytest.approx(1)
    assert ngram_model.score_texts(docs, model).where("lm.score < 0").count() == len(ROWS)


def test_short_secrets_and_those_without_digits_are_candidates(spark):
    # Credentials made up for the test.
    texts = {
        'password = "hunter2!Xy9"': "hunter2!Xy9",
        "see postgres://admin:s3cr3tPw@db/x": "s3cr3tPw",
        "we use QwErTyUiOpAsDfGhJk here": "QwErTyUiOpAsDfGhJk",
        "{'api_key': 'a b'}": "a b",
        "db_passwd: str = 'x'": "x",
        "no values here: none": None,
    }
    files = spark.createDataFrame([(i, "a.py", text) for i, text in enumerate(texts)], "doc_id long, path string, text string")
    found = secrets.find_candidates(files, ["here"], "doc_id", "path", "text").collect()
    assert {(r["id"], r["candidate"]) for r in found} == {(i, s) for i, s in enumerate(texts.values()) if s}


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    files = spark.createDataFrame(
        [
            ("a/LICENSE", "Released under the MIT License."),
            ("a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0"),
            ("a/b/c/x.py", "print(1)"),
            ("a/y.py", None),
            ("a/z.py", "# Licensed under CC BY-NC 4.0."),
            ("q.py", "the license plate of this car"),
            (None, "x"),
        ],
        "path string, text string",
    )
    found = {r["path"]: (r["license"]["license"], r["license"]["inherited_from"]) for r in licenses.file_licenses(files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None), "a/b/LICENSE.txt": ("Apache-2.0", None), "a/b/c/x.py": ("Apache-2.0", "a/b/"),
        "a/y.py": ("MIT", "a/"), "a/z.py": ("CC-BY-NC-4.0", None), "q.py": (None, None), None: (None, None),
    }


MIT_FILE = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
BSD_FILE = """Copyright (c) 2020, Someone

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ISC_FILE = """Copyright (c) 2020, Someone

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.
"""
GPL_FILE = """A program that does things, described here at some length before its terms.

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

Further words about how to build the program and whom to ask about it.
"""


def test_wrapped_licence_files_are_found(spark):
    texts = {
        "MIT": MIT_FILE, "BSD-2-Clause": BSD_FILE.format(""), "BSD-3-Clause": BSD_FILE.format(BSD_THIRD_CLAUSE),
        "ISC": ISC_FILE, "GPL-3.0": GPL_FILE,
    }
    rows = [row for name, text in texts.items() for row in ((f"{name}/LICENSE", text), (f"{name}/src/x.py", "print(1)"))]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r["path"]: r["license"]["license"] for r in found} == {path: path.partition("/")[0] for path, _ in rows}


def test_template_of_a_host_leaves_the_slots_that_differ(spark):
    page = (
        "<body><div class='strip'>The same words on all pages</div><div class='story'><p>Story {0}</p><p>More of {0}</p></div>"
        "<div class='list'><a href='/{0}'>Another story {0}</a></div></body>"
    )
    rows = [(i, "http://One.example/x", page.format(i)) for i in range(8)]
    rows += [(8, "http://two.example", page.format(8)), (9, None, None), (9, None, None), (10, "no url", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"host": F.lit(1), "article": F.lit(1)})
    found = html_template.extract_articles(pages)
    texts = {(r["page_id"], r["article"]) for r in found.collect()}
    # A single page of a host has no template to learn from.
    lone = "The same words on all pages\nStory 8\nMore of 8\nAnother story 8"
    assert texts == {(i, f"Story {i}\nMore of {i}") for i in range(8)} | {(8, lone), (9, ""), (10, "")}
    assert found.count() == len(rows)
    assert html_template.extract_articles(pages.limit(0)).count() == 0
