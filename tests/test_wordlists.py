"""Coverage of the word lists and misspelled names."""

import os
import re
from collections import Counter

import pytest

from feedscope.plans import entities, wordlists
from tests.oracle import assert_matches_sql, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_coverage_matches_sql(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    assert assert_matches_sql(wordlists.dictionary_coverage_by_feed(spark, d), d, wordlists.DICTIONARY_COVERAGE_BY_FEED_SQL) > 10


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def test_misspelled_names_match_brute_force(spark, data_root):
    d = os.path.join(data_root, "odd")
    listed = {(r.entity_type, r.entity_name) for r in entities.dictionary_build(spark, d).collect()}
    lower = {n.lower() for _, n in listed}
    posts = {}
    for r in entities.post_tokens(spark, d).collect():
        posts.setdefault(r.post_id, set()).add(re.sub("^[.,;:!?()\\[\\]'\"]+|[.,;:!?()\\[\\]'\"]+$", "", r.token))
    count = Counter(w for ws in posts.values() for w in ws if w)
    by_size = {}
    for w in count.keys() - lower:
        by_size.setdefault(len(w), []).append(w)
    want = [(t, n, w, count[w], count[n.lower()]) for t, n in listed for size in (-1, 0, 1) for w in by_size.get(len(n.lower()) + size, ())
            if _one_edit(w, n.lower())]
    got = rows_of_spark(wordlists.misspelled_entity_names(spark, d))
    assert sorted(got) == sorted(want)


def test_edits(spark):
    # Made-up words: replaced, inserted and deleted characters, a missing space, swapped letters, emoji and empty strings.
    words = ["rost", "rusts", "ust", "rsut", "newyork", "😀b", "a", "é", "rust"]
    names = ["rust", "new york", "a😀b", "b", "e"]
    got = wordlists.one_edit_apart(spark.createDataFrame([(w,) for w in words], "word string"),
                                   spark.createDataFrame([(n,) for n in names], "name string"))
    assert sorted(map(tuple, got.collect())) == sorted((w, n) for w in words for n in names if _one_edit(w, n))
