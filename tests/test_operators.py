"""Operators on small hand-built rows, including odd ones.

The manifests and payloads below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from feedscope.functions.text import distinct_tokens, is_kept, trim_control, utf16_length
from feedscope.operators import counts as C
from feedscope.operators import feeds as FD
from feedscope.operators.dictionary import build_dictionary, describe_entity, tag_entities
from feedscope.operators.matching import detect_entities
from feedscope.operators.posts import current_posts, kept_posts


def test_keep_rule_and_tokens(spark):
    rows = [
        ("a", "t", "\u0001"),          # lone control character: filtered
        ("b", "t", " "),          # lone no-break space: kept
        ("c", " ", "body"),            # a single-space title passes
        ("d", "", "body"),             # empty title: filtered
        ("e", None, "body"),           # null title: filtered
        ("f", "t", None),              # null body: filtered
        ("g", "t", " \t\n\r\x0b\x0c"),  # only separators: filtered
    ]
    df = spark.createDataFrame(rows, "id string, title string, selftext string")
    kept = sorted(r.id for r in df.where(is_kept()).collect())
    assert kept == ["b", "c"]
    t = spark.createDataFrame([("Ab cd ef\x0bGH\tgh  Name, name",)], "s string")
    toks = sorted(t.select(F.explode(distinct_tokens("s"))).first() for _ in [0])
    got = sorted(r[0] for r in t.select(F.explode(distinct_tokens("s"))).collect())
    assert got == sorted(["ab cd", "ef", "gh", "name,", "name"])
    assert toks


def test_lengths_and_trim(spark):
    df = spark.createDataFrame([("x😀", "\t  Name \r"), ("", "# c")], "s string, line string")
    r = df.select(utf16_length("s").alias("n"), trim_control("line").alias("t")).collect()
    assert [(x.n, x.t) for x in r] == [(3, "Name"), (0, "# c")]


def test_dictionary_build_and_tagging(spark):
    lines = spark.createDataFrame([
        ("people.txt", 1, "# comment"), ("people.txt", 2, "  Noether  "), ("people.txt", 3, ""),
        ("people.txt", 3, ""), ("places.txt", 1, "Quito"), ("places.txt", 2, "Quito"),
        ("technologies.txt", 1, "Spark"), ("NOTES.md", 1, "notes"), ("languages.txt", 1, "C++\r"),
    ], "file_name string, line_no int, line string")
    d = sorted(tuple(r) for r in build_dictionary(lines).collect())
    assert d == [("languages.txt", 1, "ProgrammingLanguage", "C++"), ("people.txt", 2, "Person", "Noether"),
                 ("places.txt", 1, "Place", "Quito"), ("places.txt", 2, "Place", "Quito")]
    t = spark.createDataFrame([("Alien", "X")], "entity_type string, entity_name string")
    r = tag_entities(t).select("entity_type", describe_entity().alias("d")).first()
    assert (r.entity_type, r.d) == ("Person", "[Person] X")


def test_matching_counts_and_rankings(spark):
    dictionary = spark.createDataFrame([
        ("f", 1, "Place", "Quito"), ("f", 2, "Place", "Quito"), ("f", 3, "University", "Uppsala"),
        ("f", 4, "Place", "Uppsala"), ("f", 5, "Place", "Tel Aviv"), ("f", 6, "ProgrammingLanguage", "Lua"),
    ], "file_name string, line_no int, entity_type string, entity_name string")
    posts = spark.createDataFrame([
        (1, "Quito quito", "uppsala"), (2, "Tel Aviv", "lua, Lua"), (3, "", "Quito"),
    ], "post_id int, title string, selftext string")
    m = detect_entities(posts, dictionary)
    counts = sorted(tuple(r) for r in C.count_entities(m).collect())
    assert counts == [("Place", "Quito", 2), ("Place", "Uppsala", 1), ("ProgrammingLanguage", "Lua", 1),
                      ("University", "Uppsala", 1)]
    top = [tuple(r) for r in C.top_entities(C.count_entities(m), 2).collect()]
    assert top == [(1, "Place", "Quito", 2), (2, "Place", "Uppsala", 1)]
    totals = [tuple(r) for r in C.type_totals(C.count_entities(m)).collect()]
    assert totals == [(1, "Person", 0), (2, "Organization", 0), (3, "University", 1), (4, "Place", 3),
                      (5, "Technology", 0), (6, "ProgrammingLanguage", 1), (7, "total", 5)]
    empty = C.type_totals(C.count_entities(m.where("false")))
    assert [r.n_mentions for r in empty.collect()] == [0] * 7
    with pytest.raises(ValueError):
        C.top_entities(C.count_entities(m), -1)


def test_current_versions(spark):
    posts = spark.createDataFrame([
        ("p1", 0, "old", "body"), ("p1", 1, "new", "\u0001"), ("p1", 1, "new", "\u0001"),
        ("p2", 0, "t", "b"), ("p2", 0, "t", "b"), ("p3", 1, "t", "edited"), ("p3", 0, "t", "orig"),
    ], "post_id string, revision int, title string, selftext string")
    posts = posts.withColumn("feed_name", F.lit("f")).withColumn("created_at", F.current_timestamp())
    cur = sorted((r.post_id, r.title) for r in current_posts(posts, ["title"]).collect())
    assert cur == [("p1", "new"), ("p2", "t"), ("p3", "t")]
    kept = sorted((r.post_id, r.selftext) for r in kept_posts(posts).collect())
    assert kept == [("p2", "b"), ("p3", "edited")]


MANIFESTS = [
    (1, '[{"name": "a", "url": " HTTPS://x.test/a "}, {"name": "a", "url": " HTTPS://x.test/a "}]'),
    (2, '{"name": "solo", "url": "u"}'),
    (3, "[]"),
    (4, "plain text"),
    (5, ""),
    (6, '[{"name": "a", "url": "u"},'),
    (7, '[{"name": "a"}, {"url": "u"}, {"name": null, "url": "u"}, {"name": "", "url": "", "x": 1}]'),
    (8, '[{"name": "a", "url": "u"}] trailing'),
    (9, "[{'name': 'a', 'url': 'u'}]"),
    (10, '[{"name": 5, "url": "u"}]'),
    (11, '[{"name": "a", "url": "u"}] [1]'),
    (12, '{"name": "a", "url": "u"} {}'),
    (13, '[{"name": "a", "url": "u", "owner": {"name": 7}}]'),
    (14, '[{"name": "a", "url": "u"}],{}'),
]


def test_manifest_validation(spark):
    df = spark.createDataFrame(MANIFESTS, "manifest_id long, body string").withColumn("path", F.lit("p"))
    parsed = FD.parse_manifests(df)
    flags = {r.manifest_id: (r.valid, r.open) for r in parsed.collect()}
    assert {k for k, (v, _) in flags.items() if v} == {1, 2, 3, 7, 10, 13}
    assert {k for k, (_, o) in flags.items() if o} == {10}
    subs = sorted(tuple(r) for r in FD.validate_subscriptions(FD.manifest_entries(parsed)).collect())
    assert subs == [(1, 0, "a", " HTTPS://x.test/a "), (1, 1, "a", " HTTPS://x.test/a "), (2, 0, "solo", "u"),
                    (7, 3, "", ""), (10, 0, "5", "u"), (13, 0, "a", "u")]
    audit = {r.manifest_id: (r.status, r.n_entries, r.n_accepted, r.n_skipped, r.n_distinct)
             for r in FD.audit_manifests(parsed).collect()}
    assert audit[1] == ("valid", 2, 2, 0, 1)
    assert audit[7] == ("valid", 4, 1, 3, 1)
    assert audit[4] == ("invalid", 0, 0, 0, 0)
    assert 10 not in audit
    u = spark.createDataFrame([(" HTTPS://X.test/A ",), ("ftp",)], "url string")
    assert [r[0] for r in u.select(FD.normalize_url("url")).collect()] == ["https://X.test/A", "ftp"]


PAYLOADS = [
    (1, '{"data": {"children": [{"data": {"title": "t", "selftext": "s"}}]}}', "ok", 1),
    (2, "{}", "ok", 0),
    (3, '{"data": {"children": []}}', "ok", 0),
    (4, '{"data": {"children": 5}}', "parse_failed", 0),
    (5, '{"data": {"children": [null]}}', "parse_failed", 0),
    (6, '{"data": {"children": [{"data": {"title": null, "selftext": "s"}}]}}', "parse_failed", 0),
    (7, '{"data": {"children": [{"data": {"title": "t"}}]}}', "parse_failed", 0),
    (8, "<html>error</html>", "parse_failed", 0),
    (9, "", "parse_failed", 0),
    (10, '{"data": {"children": [{"data": {"title": "t", "selftext": "s"}}]', "parse_failed", 0),
    (11, None, "download_failed", 0),
    (12, '{"data": {"children": [{"data": {"title": 5, "selftext": "s"}}]}}', "ok", 1),
    (13, "{}{}", "parse_failed", 0),
    (14, "{} junk}", "parse_failed", 0),
    (15, "{},{}", "parse_failed", 0),
    (16, ' {"data": {"children": null}}\n', "ok", 0),
    (17, '{"data": {"children": [{"data": {"title": {"a": 1}, "selftext": "s"}}]}}', "parse_failed", 0),
    (18, '{"data": {"children": [{"data": {"title": "t", "selftext": true}}]}}', "parse_failed", 0),
]


def test_payload_parsing(spark):
    df = spark.createDataFrame([(i, b) for i, b, _, _ in PAYLOADS], "fetch_id long, body string") \
        .withColumn("feed_name", F.lit("f"))
    parsed = FD.payload_facts(FD.parse_payloads(df))
    got = {r.fetch_id: (r.status, r.n_posts) for r in parsed.collect()}
    assert got == {i: (s, n) for i, _, s, n in PAYLOADS}
    posts = {r.fetch_id: r.title for r in FD.flatten_posts(parsed).collect()}
    assert posts == {1: "t", 12: "5"}
    stats = FD.processing_stats(parsed).first().asDict()
    assert stats == {"feeds_success": 17, "feeds_failed": 1, "posts_success": 2, "posts_failed": 0,
                     "posts_filtered": 0, "avg_chars": 2}
    empty = FD.processing_stats(parsed.where("false")).first().asDict()
    assert empty["avg_chars"] == 0 and empty["feeds_success"] == 0


def test_sorting_union_filter_and_combining(spark):
    from feedscope.functions.text import combined_text
    from feedscope.operators.dictionary import union_dictionaries
    from feedscope.operators.posts import filter_posts

    counts = spark.createDataFrame([("Place", "b", 2), ("Person", "z", 2), ("Place", "a", 2), ("Person", "y", 5)],
                                   "entity_type string, entity_name string, n_mentions long")
    assert [tuple(r) for r in C.sort_entities(counts).collect()] == [
        ("Person", "y", 5), ("Person", "z", 2), ("Place", "a", 2), ("Place", "b", 2)]
    a = spark.createDataFrame([("f", 1, "Place", "Quito")], "file_name string, line_no int, entity_type string, "
                                                            "entity_name string")
    assert union_dictionaries(a, a, a).count() == 3
    posts = spark.createDataFrame([("t", "b"), ("", "b"), ("t", "\t")], "title string, selftext string")
    assert filter_posts(posts).count() == 1
    assert posts.select(combined_text().alias("c")).first().c == "t b"
