"""The whole run from files, on a hand-built golden case, and its edge cases.

All feed payloads, word lists and manifests here are made up for the test.
"""

import json
import os

import pytest

from feedscope.plans.feeds import processing_statistics
from feedscope.plans.report import run_from_files, run_report
from feedscope.sources import tables
from feedscope.sources.files import read_manifest_files, read_word_list_dir
from tests.oracle import rows_of_spark

WORD_LISTS = {
    "people.txt": ["# comment", "  Noether  ", "", "Liskov"],
    "universities.txt": ["Uppsala", "Imperial College"],
    "languages.txt": ["OCaml", "F#", "Lua"],
    "organizations.txt": ["Mozilla"],
    "places.txt": ["Uppsala", "Quito", "Quito", "Córdoba"],
}

FEEDS = {
    "alpha": [("OCaml or Lua", "ocaml OCAML\tF# at Mozilla"),
              ("Quito trip", "then Uppsala and CÓRDOBA"),
              ("Lua, again", "LuaJIT at Imperial College"),
              ("", "Liskov"),
              ("Liskov", " \t\n")],
    "beta": [(" ", "Noether likes OCaml 😀")],
}


def _payload(posts):
    return json.dumps({"kind": "Listing", "data": {"children": [
        {"kind": "t3", "data": {"title": t, "selftext": s}} for t, s in posts]}})


def _golden(root, lists=WORD_LISTS):
    feeds = os.path.join(root, "feeds")
    os.makedirs(feeds)
    for name, posts in FEEDS.items():
        with open(os.path.join(feeds, f"{name}.json"), "w") as f:
            f.write(_payload(posts))
    with open(os.path.join(feeds, "gamma.json"), "w") as f:
        f.write(json.dumps({"data": {"children": [{"data": {"title": "Lua", "selftext": "Lua"}},
                                                  {"data": {"title": "Lua"}}]}}))
    words = os.path.join(root, "entities")
    os.makedirs(words)
    for name, lines in lists.items():
        with open(os.path.join(words, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    manifest = os.path.join(root, "subscriptions.json")
    entries = [{"name": n, "url": f"file://{feeds}/{n}.json"} for n in ("alpha", "beta", "gamma", "delta")]
    entries.append({"name": "epsilon"})
    with open(manifest, "w") as f:
        json.dump(entries, f, indent=2)
    return manifest, words


def test_golden_run(spark, scratch_dir):
    manifest, words = _golden(scratch_dir)
    out = run_from_files(spark, manifest, words, os.path.join(scratch_dir, "out"), allow_file=True)
    stats = out["statistics"].first().asDict()
    assert stats == {"feeds_success": 3, "feeds_failed": 1, "posts_success": 6, "posts_failed": 0,
                     "posts_filtered": 2, "avg_chars": 130 // 4}
    ranking = [tuple(r) for r in out["ranking"].orderBy("rank").collect()]
    assert ranking == [
        (1, "Place", "Quito", 2), (2, "ProgrammingLanguage", "OCaml", 2),
        (3, "Organization", "Mozilla", 1), (4, "Person", "Noether", 1), (5, "Place", "Córdoba", 1),
        (6, "Place", "Uppsala", 1), (7, "ProgrammingLanguage", "F#", 1),
        (8, "ProgrammingLanguage", "Lua", 1), (9, "University", "Uppsala", 1)]
    totals = [tuple(r) for r in out["type_totals"].orderBy("position").collect()]
    assert [(t, n) for _, t, n in totals] == [
        ("Person", 1), ("Organization", 1), ("University", 1), ("Place", 4), ("Technology", 0),
        ("ProgrammingLanguage", 4), ("total", 11)]
    codes = sorted((r.code, r.subject) for r in out["diagnostics"].collect())
    assert [c for c, _ in codes] == ["download_failed", "parse_failed", "subscription_malformed"]
    assert codes[0][1] == "delta" and codes[1][1] == "gamma"
    assert codes[2][1].endswith(f"{manifest}#4")  # the path as the file system names it


def test_top_k_of_two_and_bad_inputs(spark, scratch_dir):
    manifest, words = _golden(scratch_dir)
    out = run_from_files(spark, manifest, words, os.path.join(scratch_dir, "out2"), k=2, allow_file=True)
    assert out["ranking"].count() == 2
    with pytest.raises(ValueError):
        run_from_files(spark, manifest, words, os.path.join(scratch_dir, "out3"), k=0, allow_file=True)


def test_missing_inputs_are_diagnosed(spark, scratch_dir):
    manifest, words = _golden(scratch_dir, {"people.txt": ["Noether"]})
    lines, diags = read_word_list_dir(spark, words)
    assert sorted(r.subject for r in diags.collect()) == [
        "languages.txt", "organizations.txt", "places.txt", "universities.txt"]
    assert lines.where("line = 'Noether'").count() == 1
    out = run_from_files(spark, manifest, os.path.join(scratch_dir, "nowhere"),
                         os.path.join(scratch_dir, "out4"), allow_file=True)
    assert out["ranking"].count() == 0
    assert [r.n_mentions for r in out["type_totals"].collect()] == [0] * 7
    assert {r.code for r in out["diagnostics"].collect()} >= {"dictionary_dir_not_found"}
    assert "dictionary_file_missing" not in {r.code for r in out["diagnostics"].collect()}
    m, d = read_manifest_files(spark, os.path.join(scratch_dir, "absent.json"))
    assert m.count() == 0 and [r.code for r in d.collect()] == ["manifest_not_found"]


def test_plain_text_manifest_is_invalid(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.json")
    with open(path, "w") as f:
        f.write("subscriptions are listed elsewhere")
    _, words = _golden(os.path.join(scratch_dir, "g"))
    out = run_from_files(spark, path, words, os.path.join(scratch_dir, "out5"), allow_file=True)
    codes = sorted(r.code for r in out["diagnostics"].collect())
    assert codes == ["manifest_invalid", "no_posts", "no_subscriptions"]


def test_file_urls_need_opt_in(spark, scratch_dir):
    manifest, words = _golden(scratch_dir)
    out = run_from_files(spark, manifest, words, os.path.join(scratch_dir, "out6"))
    assert out["statistics"].first().feeds_failed == 4
    assert rows_of_spark(out["ranking"]) == []


def test_report_without_downloads(spark, sf0001, scratch_dir):
    fetches = tables.read_feed_fetches(spark, sf0001, ["fetch_id", "feed_name", "body"])
    manifests, lines = tables.read_manifests(spark, sf0001), tables.read_dictionary_lines(spark, sf0001)
    for rows in (fetches.where("fetch_id < 0"), spark.createDataFrame([], fetches.schema)):
        out = run_report(manifests, rows, lines, os.path.join(scratch_dir, "none"))
        assert [tuple(r) for r in out["statistics"].collect()] == [(0, 0, 0, 0, 0, 0)]
    out = run_report(manifests, fetches, lines, os.path.join(scratch_dir, "all"))
    assert rows_of_spark(out["statistics"]) == rows_of_spark(processing_statistics(spark, sf0001))
