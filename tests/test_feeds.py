"""Manifest validation, payload parsing, statistics and rejects."""

import collections
import os

import duckdb
import pytest

from feedscope.operators import feeds as FD
from feedscope.plans import feeds as FP
from tests import brute
from feedscope.plans.report import entity_report_run
from tests.oracle import assert_matches_sql, rows_of_spark


def _rows(data_dir, table, cols):
    con = duckdb.connect()
    try:
        return con.execute(f"SELECT {cols} FROM read_parquet('{data_dir}/{table}.parquet')").fetchall()
    finally:
        con.close()


DIRS = ["sf0.01", "sf0.1", "odd"]


def _text_key(row):
    return tuple(str(x) for x in row)


@pytest.mark.parametrize("sf", DIRS)
def test_subscription_ingest(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    want = []
    for mid, body in _rows(d, "manifests", "manifest_id, body"):
        valid, _, entries = brute.parse_manifest(body)
        if valid:
            want += [(mid, i, n, u) for i, (n, u) in enumerate(entries) if n is not None and u is not None]
    got = rows_of_spark(FP.subscription_ingest(spark, d))
    assert got == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("sf", DIRS)
def test_manifest_audit(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    want = []
    for mid, path, body in _rows(d, "manifests", "manifest_id, path, body"):
        valid, is_open, entries = brute.parse_manifest(body)
        if is_open:
            continue
        acc = [e for e in (entries or []) if e[0] is not None and e[1] is not None]
        n = len(entries or [])
        want.append((mid, path, "valid" if valid else "invalid", n, len(acc), n - len(acc), len(set(acc))))
    got = rows_of_spark(FP.manifest_audit(spark, d))
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("sf", DIRS)
def test_payload_parse_and_statistics(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    want_posts, stats = [], collections.Counter()
    for fid, feed, body in _rows(d, "feed_fetches", "fetch_id, feed_name, body"):
        status, posts = brute.parse_payload(body)
        stats["feeds_success" if status != "download_failed" else "feeds_failed"] += 1
        for i, (t, s) in enumerate(posts):
            want_posts.append((fid, feed, i, t, s))
            stats["posts_success"] += 1
            if brute.is_kept(t, s):
                stats["kept"] += 1
                stats["chars"] += brute.utf16_len(t) + brute.utf16_len(s)
    got = rows_of_spark(FP.feed_payload_parse(spark, d))
    assert sorted(got) == sorted(want_posts)
    row = FP.processing_statistics(spark, d).collect()
    assert len(row) == 1
    r = row[0].asDict()
    assert r["feeds_success"] == stats["feeds_success"]
    assert r["feeds_failed"] == stats["feeds_failed"]
    assert r["posts_success"] == stats["posts_success"]
    assert r["posts_failed"] == 0
    assert r["posts_filtered"] == stats["posts_success"] - stats["kept"]
    assert r["avg_chars"] == (stats["chars"] // stats["kept"] if stats["kept"] else 0)


def test_fetch_summaries(spark, sf001):
    fetches = _rows(sf001, "feed_fetches", "fetch_id, manifest_id, feed_name, url, fetched_at, body")
    by_feed = collections.defaultdict(list)
    by_sub = collections.defaultdict(list)
    by_retry = collections.defaultdict(list)
    for fid, mid, feed, url, at, body in fetches:
        status, posts = brute.parse_payload(body)
        kept = sum(brute.is_kept(t, s) for t, s in posts)
        by_feed[feed].append((status, len(posts), kept, at))
        by_sub[(feed, url)].append((at, fid, status))
        by_retry[(mid, feed, url)].append((at, fid, status))
    summary = {r.feed_name: r for r in FP.fetch_status_summary(spark, sf001).collect()}
    assert set(summary) == set(by_feed)
    for feed, items in by_feed.items():
        r = summary[feed]
        assert r.attempts == len(items)
        assert r.download_failed == sum(s == "download_failed" for s, *_ in items)
        assert r.parse_failed == sum(s == "parse_failed" for s, *_ in items)
        assert r.posts_parsed == sum(n for _, n, _, _ in items)
        assert r.posts_kept == sum(k for _, _, k, _ in items)
        oks = [at for s, _, _, at in items if s == "ok"]
        assert (r.last_ok_at is None) == (not oks)
    latest = {(r.feed_name, r.url): r for r in FP.latest_fetch_per_subscription(spark, sf001).collect()}
    assert set(latest) == set(by_sub)
    for key, items in by_sub.items():
        at, fid, status = max(items)
        assert (latest[key].fetch_id, latest[key].status, latest[key].n_attempts) == (fid, status, len(items))
    retries = {(r.manifest_id, r.feed_name, r.url): r for r in FP.retry_outcomes(spark, sf001).collect()}
    assert set(retries) == {k for k, v in by_retry.items() if len(v) >= 2}
    for key, r in retries.items():
        items = sorted(by_retry[key])
        assert r.first_status == items[0][2] and r.last_status == items[-1][2]
        assert r.recovered == (items[0][2] != "ok" and items[-1][2] == "ok")


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_run_diagnostics(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    want = []
    n_accepted = 0
    for mid, path, body in _rows(d, "manifests", "manifest_id, path, body"):
        valid, is_open, entries = brute.parse_manifest(body)
        acc = [e for e in (entries or []) if e[0] is not None and e[1] is not None]
        n_accepted += len(acc)
        if is_open:
            continue
        if not valid:
            want.append(("error", "manifest_invalid", path, mid))
            continue
        want += [("warning", "subscription_malformed", f"{path}#{i}", mid)
                 for i, (n, u) in enumerate(entries) if n is None or u is None]
    kept = 0
    for fid, feed, body in _rows(d, "feed_fetches", "fetch_id, feed_name, body"):
        status, posts = brute.parse_payload(body)
        kept += sum(brute.is_kept(t, s) for t, s in posts)
        if status != "ok":
            want.append(("warning", status, feed, fid))
    files = {f for (f,) in _rows(d, "dictionary_lines", "DISTINCT file_name")}
    want += [("warning", "dictionary_file_missing", f, None)
             for f in ("people.txt", "organizations.txt", "universities.txt", "places.txt", "languages.txt")
             if f not in files]
    if n_accepted == 0:
        want.append(("error", "no_subscriptions", "", None))
    if kept == 0:
        want.append(("error", "no_posts", "", None))
    got = rows_of_spark(FP.run_diagnostics(spark, d))
    assert sorted(got, key=_text_key) == sorted(want, key=_text_key)


def test_repeated_subscriptions(spark, sf001):
    want = collections.defaultdict(lambda: [0, set()])
    for mid, body in _rows(sf001, "manifests", "manifest_id, body"):
        valid, _, entries = brute.parse_manifest(body)
        for n, u in (entries or []) if valid else []:
            if n is None or u is None:
                continue
            u = u.strip("".join(chr(c) for c in range(0x21)))
            if "://" in u:
                scheme, rest = u.split("://", 1)
                u = scheme.lower() + "://" + rest
            want[(n, u)][0] += 1
            want[(n, u)][1].add(mid)
    expected = sorted((n, u, c, len(m)) for (n, u), (c, m) in want.items() if c >= 2)
    assert sorted(rows_of_spark(FP.repeated_subscriptions(spark, sf001))) == expected


def test_manifests_with_values_of_other_types(spark):
    bodies = ['{"name":{"a":1,"a":2},"url":"u"}', '[{"name":12,"url":"u"}]', '[{"name":"n","url":"u"},{"name":"n","url":true}]',
              '[null,{"name":"a","url":null}]', '{"name":"a","url":"b","z":{"q":1,"q":2}}', "[]"]
    df = spark.createDataFrame([(i, "p", b) for i, b in enumerate(bodies)], "manifest_id long, path string, body string")
    parsed = FD.parse_manifests(df)
    assert [(r.valid, r.open) for r in parsed.orderBy("manifest_id").collect()] == [(True, i < 3) for i in range(6)]
    settled = FD.settle_manifests(parsed).orderBy("manifest_id").collect()
    assert [r.valid for r in settled] == [False, True, False, True, True, True]
    assert settled[1].entries[0]["name"] == "12" and settled[2].entries is None


def test_long_numbers_keep_their_digits(spark):
    digits = "12345678901234567890123456789012345678901234567"
    child = '{"data":{"title":%s,"selftext":%s}}'
    body = '{"data":{"children":[%s,%s]}}' % (child % (digits, '"a"'), child % ('"é\\n"', "-7"))
    df = spark.createDataFrame([(1, "f", body)], "fetch_id long, feed_name string, body string")
    posts = FD.flatten_posts(FD.parse_payloads(df)).orderBy("post_pos").collect()
    assert [(p.title, p.selftext) for p in posts] == [(digits, "a"), ("é\n", "-7")]


def test_one_failed_page_fails_its_feed(spark):
    pages = [("a", "ok", 2, 1, 10), ("a", "ok", 1, 1, 5), ("b", "ok", 3, 3, 9), ("b", "parse_failed", 0, 0, 0),
             ("c", "download_failed", 0, 0, 0), (None, "ok", 1, 0, 0)]
    df = spark.createDataFrame(pages, "feed_name string, status string, n_posts long, n_kept long, kept_chars long")
    got = {r[0]: tuple(r)[1:] for r in FD.facts_by_feed(df).collect()}
    assert got == {"a": ("ok", 3, 2, 15), "b": ("parse_failed", 0, 0, 0), "c": ("download_failed", 0, 0, 0), None: ("ok", 1, 0, 0)}


SQL_CASES = [
    (FP.subscription_ingest, FP.SUBSCRIPTION_INGEST_SQL),
    (FP.manifest_audit, FP.MANIFEST_AUDIT_SQL),
    (FP.repeated_subscriptions, FP.REPEATED_SUBSCRIPTIONS_SQL),
    (FP.feed_payload_parse, FP.FEED_PAYLOAD_PARSE_SQL),
    (FP.processing_statistics, FP.PROCESSING_STATISTICS_SQL),
    (FP.fetch_status_summary, FP.FETCH_STATUS_SUMMARY_SQL),
    (FP.latest_fetch_per_subscription, FP.LATEST_FETCH_PER_SUBSCRIPTION_SQL),
    (FP.retry_outcomes, FP.RETRY_OUTCOMES_SQL),
    (FP.run_diagnostics, FP.RUN_DIAGNOSTICS_SQL),
    (entity_report_run, FP.REPORT_RANKING_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_sql(spark, data_root, sf, query, sql):
    d = os.path.join(data_root, sf)
    assert_matches_sql(query(spark, d), d, sql)
