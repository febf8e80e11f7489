"""Packing, fingerprints, mixture, language, quality, urls and licences on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedscope.llm import fingerprints, language, licenses, mixture, packing, quality, urls

ODD_TEXTS = [None, "", " ", "Ça va? don't STOP... <b>x</b> 12\u00a0345 ﬁn\tﬁn", "a" * 9000, "word " * 9000, "the end.", "the end.",
             "a<|ENDOFTEXT|> b <|endoftext|> <|StartOfText|>"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, source string, ids int")


def test_packing_keeps_every_token_once(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(ODD_TEXTS)}
    rows = packing.pack_documents(odd_docs, path).collect()
    for i, ids in want.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [int(x) for r in pieces for x in np.frombuffer(r.ids, "<u4")] == ids
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert sorted(ends.values())[1:] == [4096] * (len(ends) - 1) and max(ends.values()) <= 4096
    assert packing.pack_documents(odd_docs.where("false"), path).count() == 0


def test_packing_plan_uses_full_combinations():
    counts = np.zeros(4096, dtype=np.int64)
    counts[[1000, 3096, 2048]] = 50, 50, 10
    plan = packing.packing_plan(counts)
    assert plan["sequences"] == 55 and (plan["offset"] >= 0).all()


def test_prefix_hashes_and_edits(spark, odd_docs):
    rng = random.Random(1)
    for _ in range(100):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(40))) for _ in range(2))
        i, j, n = rng.randrange(len(a) + 1), rng.randrange(len(b) + 1), 0
        while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
            n += 1
        assert fingerprints.PrefixHashes(a).common_extension(i, fingerprints.PrefixHashes(b), j) == n
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(odd_docs).collect()}
    for i, text in enumerate(ODD_TEXTS):
        text, following = text or "", ODD_TEXTS[(i + 1) % len(ODD_TEXTS)] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[6].fingerprint == rows[7].fingerprint and rows[6].near_next == 1.0


def test_next_texts_with_unevenly_spaced_ids(spark):
    ids = [*range(-5, 60), 10**6, *range(10**15, 10**15 + 40)]
    rows = [(i, f"text {i}") for i in ids] + [(None, "without id")] * 3
    docs = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "doc_id long, text string")
    for size in (1, 7, 1000):
        got = [(r.doc_id, fingerprints.unpacked(r.next_text)) for r in fingerprints.with_next_text(docs, size).collect()]
        want = [(i, f"text {n}") for i, n in zip(ids, ids[1:] + ids[:1])] + [(None, "")] * 3
        assert sorted(got, key=str) == sorted(want, key=str)
    assert fingerprints.with_next_text(docs.where("false")).count() == 0
    assert fingerprints.with_next_text(docs.where("doc_id IS NULL")).count() == 3


def test_mixture_meets_targets(spark):
    assert mixture.source_targets([10, 100, 100], [5, 1, 1]) == [30.0, 90.0, 90.0]
    time = mixture.training_time(np.linspace(0, 1, 11), (1.5, 1.0, 0.5))
    assert time[0] == 0 and abs(time[-1] - 1) < 1e-9 and (np.diff(time) > 0).all() and time[5] < 0.5
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(400)] + [(400, None, "a")]
    got = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    for s in set(source.values()):
        own = [r for r in got if source[r.doc_id] == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 7
    assert all(r.taken == r.size * len(r.positions) and len(r.positions) <= 3 for r in got) and len(got) == 401


def test_language_and_quality_learn(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = language.held_out(4, 2)
    found = language.identify_languages(docs.where(held), language.learn_languages(docs.where(~held))).collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_languages(odd, None).collect()} == {"und"}
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = language.held_out(3, 1)
    model = quality.learn_quality(docs.where(~held), labels.where(~held))
    judged = quality.score_quality(docs.where(held), model).join(labels, "doc_id").collect()
    assert len(judged) > 80 and sum((r.quality_score >= 0.5) == r.quality for r in judged) >= 0.93 * len(judged)
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(odd, model).collect())


def test_urls(spark):
    rows = [(1, "HTTP://WWW.Example.com/en/1?x#y"), (2, "http://a.example.com/en/1"), (3, "x://b.net/es/2"), (4, None), (5, "no url"),
            (6, "http://com?q"), (7, "http://b.net/de/1"), (8, "http://notcom/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got == {1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("a.example.com", "/en/1", "example.com/en/", "block"),
                   3: ("b.net", "/es/2", "net/es/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("com", "", None, "allow"), 7: ("b.net", "/de/1", None, "allow"), 8: ("notcom", "/", None, "allow")}


def test_licenses(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "x = 1"), ("a/d.py", "# Licensed under the Apache License, Version 2.0."),
            ("e.py", "the license of a driver"), ("a/b/f/COPYING", "Licensed under CC BY-NC 4.0."), ("a/b/f/g/h", None), (None, None)]
    got = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c.py": ("MIT", "a"), "a/d.py": ("Apache-2.0", None), "e.py": (None, None),
                   "a/b/f/COPYING": ("CC-BY-NC-4.0", None), "a/b/f/g/h": ("CC-BY-NC-4.0", "a/b/f"), None: (None, None)}


def test_licenses_pass_on_any_column(spark):
    rows = [("a/LICENSE", "Released under the MIT License.", 1, "x", 2, None, "r"), ("a/b.c", None, 3, "y", 4, "g", None)]
    df = spark.createDataFrame(rows, "path string, text string, file int, folder string, own int, granted string, `row` string")
    got = licenses.scan_licenses(df)
    assert got.columns == ["path", "file", "folder", "own", "granted", "row", "license", "cosine", "inherited_from"]
    assert sorted((*r[:6], r.license) for r in got.collect()) == [("a/LICENSE", 1, "x", 2, None, "r", "MIT"), ("a/b.c", 3, "y", 4, "g", None, "MIT")]
    assert licenses.scan_licenses(df.where("false")).count() == 0


GNU = ("This {0} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {1}General Public\n"
       " * License as published by the Free Software Foundation; either\n * version {2} of the License, or (at your option) any later version.\n")
BSD = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
       "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and "
       "the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of "
       "conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n{}"
       "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"\nAND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
       "BUT NOT LIMITED TO, THE\nIMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE\nDISCLAIMED. IN NO EVENT "
       "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE\nFOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL\n"
       "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR\nSERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
       "INTERRUPTION) HOWEVER\nCAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,\nOR TORT (INCLUDING NEGLIGENCE "
       "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE\nOF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.\n")
CC = "This work is licensed under a Creative Commons {} 4.0 International License.\n"
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with "
                   "the License.\n# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
            "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\n"),
    ("MIT", "Copyright (c) Some Company. All rights reserved.\n// Licensed under the MIT License. See LICENSE in the project root.\n"),
    ("BSD-2-Clause", BSD.format("")),
    ("BSD-3-Clause", BSD.format("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or "
                                "promote products derived from\n   this software without specific prior written permission.\n\n")),
    ("GPL-2.0", GNU.format("program", "", "2")), ("GPL-3.0", GNU.format("program", "", "3")),
    ("LGPL-2.1", GNU.format("library", "Lesser ", "2.1")), ("LGPL-3.0", GNU.format("library", "Lesser ", "3")),
    ("AGPL-3.0", GNU.format("program", "Affero ", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
                "distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\n"),
    ("CC-BY-4.0", CC.format("Attribution")), ("CC-BY-SA-4.0", CC.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", CC.format("Attribution-NonCommercial")), (None, CC.format("Attribution-NonCommercial-ShareAlike")),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related\nand neighboring rights to this "
                "software to the public domain worldwide.\n"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later */\n"), ("Apache-2.0 OR MIT", "SPDX-License-Identifier: Apache-2.0 OR MIT\n"),
    (None, GNU.format("program", "", "1")),
    *[(name, f"SPDX-License-Identifier: {name}\n") for name in sorted({name for name, _ in licenses.TEMPLATES})],
]


def test_headers_of_common_licences(spark):
    rows = [(i, f"p{i}/a.c", f"/* A module.\n *\n * {text}\n\nint count = {i};\nreturn count;\n") for i, (_, text) in enumerate(HEADERS)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "id int, path string, text string")).collect()
    assert {r.id: r.license for r in got} == {i: name for i, (name, _) in enumerate(HEADERS)}


def test_quality_learns_when_every_text_has_a_label(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").join(labels.select("doc_id"), "doc_id", "left_semi")
    judged = quality.score_quality(docs, quality.learn_quality(docs, labels)).join(labels, "doc_id").collect()
    assert sum((r.quality_score >= 0.5) == r.quality for r in judged) >= 0.9 * len(judged)
