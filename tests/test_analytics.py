"""Analytics queries against DuckDB statements or plain-Python brute force."""

import collections
import re

import duckdb
import pytest

from feedscope.plans import activity as A
from feedscope.plans import entities as E
from feedscope.plans import labels as L
from feedscope.plans import matching as M
from feedscope.plans import trends as T
from tests import brute
from tests.oracle import assert_matches_sql, rows_of_spark

SQL_CASES = [
    (T.entity_daily_counts, T.ENTITY_DAILY_COUNTS_SQL),
    (T.weekly_top_entities, T.WEEKLY_TOP_ENTITIES_SQL),
    (T.entity_week_over_week, T.ENTITY_WEEK_OVER_WEEK_SQL),
    (T.daily_mention_spikes, T.DAILY_MENTION_SPIKES_SQL),
    (T.feed_entity_share_trend, T.FEED_ENTITY_SHARE_TREND_SQL),
    (A.entity_reach, A.ENTITY_REACH_SQL),
    (A.entity_first_mentions, A.ENTITY_FIRST_MENTIONS_SQL),
    (A.approx_heavy_entities, A.APPROX_HEAVY_ENTITIES_SQL),
    (A.entity_cooccurrence_pairs, A.ENTITY_COOCCURRENCE_PAIRS_SQL),
    (A.feed_entity_diversity, A.FEED_ENTITY_DIVERSITY_SQL),
    (A.feed_daily_activity, A.FEED_DAILY_ACTIVITY_SQL),
    (A.late_arrivals, A.LATE_ARRIVALS_SQL),
    (A.redelivered_posts, A.REDELIVERED_POSTS_SQL),
    (A.edit_mention_changes, A.EDIT_MENTION_CHANGES_SQL),
    (A.author_activity, A.AUTHOR_ACTIVITY_SQL),
    (A.post_length_histogram, A.POST_LENGTH_HISTOGRAM_SQL),
    (M.dictionary_quality, M.DICTIONARY_QUALITY_SQL),
    (M.dictionary_unused_entries, M.DICTIONARY_UNUSED_ENTRIES_SQL),
    (L.label_agreement, L.LABEL_AGREEMENT_SQL),
    (L.dictionary_match_quality, L.DICTIONARY_MATCH_QUALITY_SQL),
    (M.punctuation_tolerant_counts, M.PUNCTUATION_TOLERANT_COUNTS_SQL),
    (M.entity_occurrence_counts, M.ENTITY_OCCURRENCE_COUNTS_SQL),
    (M.multiword_entity_counts, M.MULTIWORD_ENTITY_COUNTS_SQL),
    (M.candidate_new_entities, M.CANDIDATE_NEW_ENTITIES_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(query(spark, odd), odd, sql)


# --- brute force --------------------------------------------------------------------

SEP = re.compile(r"[ \t\n\x0b\f\r]+")
EDGE = ".,;:!?()[]'\""
WORD_LISTS = {"people.txt": "Person", "organizations.txt": "Organization", "universities.txt": "University",
              "places.txt": "Place", "languages.txt": "ProgrammingLanguage"}


def _kept_posts(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT post_id, revision, feed_name, author, title, selftext, created_at "
                       f"FROM read_parquet('{data_dir}/posts.parquet')").fetchall()
    lines = con.execute(f"SELECT file_name, line_no, line FROM read_parquet('{data_dir}/dictionary_lines.parquet')"
                        ).fetchall()
    current = {}
    for r in rows:
        if r[0] not in current or r[1] > current[r[0]][1]:
            current[r[0]] = r
    kept = {pid: r for pid, r in current.items() if brute.is_kept(r[4], r[5])}
    dictionary = []
    for f, n, line in sorted(set(lines)):
        if f in WORD_LISTS:
            name = line.strip("".join(chr(c) for c in range(0x21)))
            if name and not name.startswith("#"):
                dictionary.append((WORD_LISTS[f], name))
    return kept, dictionary


def _words(text, lower=True):
    t = text.lower() if lower else text
    return [w for w in SEP.split(t) if w]


@pytest.fixture(scope="module")
def corpus(sf001):
    return _kept_posts(sf001)


def test_punctuation_tolerant_counts(spark, sf001, corpus):
    kept, dictionary = corpus
    want = collections.Counter()
    for r in kept.values():
        ws = _words(r[4] + " " + r[5])
        pieces = set(ws) | {w.strip(EDGE) for w in ws}
        for t, n in dictionary:
            if n.lower() in pieces:
                want[(t, n)] += 1
    assert rows_of_spark(M.punctuation_tolerant_counts(spark, sf001)) == sorted(
        (t, n, c) for (t, n), c in want.items())


def test_multiword_entity_counts(spark, sf001, corpus):
    kept, dictionary = corpus
    want = collections.Counter()
    for r in kept.values():
        ws = _words(r[4] + " " + r[5])
        joined = " " + " ".join(ws) + " "
        for t, n in dictionary:
            nw = _words(n)
            if nw and (" " + " ".join(nw) + " ") in joined:
                want[(t, n)] += 1
    got = rows_of_spark(M.multiword_entity_counts(spark, sf001))
    assert got == sorted((t, n, c) for (t, n), c in want.items())
    single = {(r[0], r[1]): r[2] for r in rows_of_spark(E.entity_counts_all(spark, sf001))}
    assert all(c == single[(t, n)] for t, n, c in got if len(_words(n)) == 1)


def test_word_runs_with_a_dictionary_in_parts(spark):
    # Made-up posts: repeated words, runs broken by other words, names that only share words, and a text that ends in a name.
    posts = spark.createDataFrame([("1", 0, "The New", "York times new york"), ("2", 0, "new new york", "city"), ("3", 0, "york", "new"),
                                   ("4", 0, "", "new york"), ("5", 0, "the\tnew", "\nyork , the")],
                                  "post_id string, revision int, title string, selftext string")
    names = ["New York", "new  york city", "York", "the new york", "york new", "the the", "New York"]
    lists = spark.createDataFrame([("Place", n, "places.txt", i) for i, n in enumerate(names)],
                                  "entity_type string, entity_name string, file_name string, line_no int")
    want = [("1", 0), ("1", 2), ("1", 3), ("1", 6), ("2", 0), ("2", 1), ("2", 2), ("2", 6), ("3", 2), ("3", 4), ("5", 0), ("5", 2), ("5", 3), ("5", 6)]
    for rows in (100, 2):
        assert sorted((r.post_id, r.line_no) for r in M.match_word_runs(posts, lists, rows).collect()) == want


def test_entity_occurrence_counts(spark, sf001, corpus):
    kept, dictionary = corpus
    occ, posts = collections.Counter(), collections.Counter()
    for r in kept.values():
        ws = _words(r[4] + " " + r[5])
        counts = collections.Counter(ws)
        for t, n in dictionary:
            if counts[n.lower()]:
                occ[(t, n)] += counts[n.lower()]
                posts[(t, n)] += 1
    got = rows_of_spark(M.entity_occurrence_counts(spark, sf001))
    assert got == sorted((t, n, occ[(t, n)], posts[(t, n)]) for (t, n) in posts)
    assert all(r[2] >= r[3] for r in got)


def test_candidate_new_entities(spark, sf001, corpus):
    kept, dictionary = corpus
    names = {n.lower() for _, n in dictionary}
    seen = collections.defaultdict(set)
    spelling = {}
    for pid, r in kept.items():
        for w in {w.strip(EDGE) for w in _words(r[4] + " " + r[5], lower=False)}:
            if w and w[0].isupper() and w.lower() not in names:
                seen[w.lower()].add(pid)
                spelling[w.lower()] = min(spelling.get(w.lower(), w), w, key=lambda s: s.encode("utf-8"))
    want = sorted((c, len(p), spelling[c]) for c, p in seen.items() if len(p) >= 5)
    assert rows_of_spark(M.candidate_new_entities(spark, sf001)) == want


def test_approximate_counts_within_bounds(spark, sf001):
    exact = {(r[0], r[1]): r[6] for r in rows_of_spark(A.entity_reach(spark, sf001))}
    for t, n, est in rows_of_spark(A.approx_entity_authors(spark, sf001)):
        x = exact[(t, n)]
        assert abs(est - x) <= (1 if x < 20 else 0.05 * x)
    counts = {(r[0], r[1]): r[2] for r in rows_of_spark(E.entity_counts_all(spark, sf001))}
    total = sum(counts.values())
    heavy = {(r[0], r[1]): r[2] for r in rows_of_spark(A.approx_heavy_entities(spark, sf001))}
    assert {k for k, c in counts.items() if c >= 0.001 * total} <= set(heavy)
    assert all(counts[k] >= 0.0005 * total and abs(v - counts[k]) <= 0.0005 * total for k, v in heavy.items())


def test_quantiles_and_vocabulary(spark, sf001, corpus):
    kept, _ = corpus
    lens = collections.defaultdict(list)
    vocab = collections.defaultdict(set)
    for r in kept.values():
        lens[r[2]].append(brute.utf16_len(r[4]) + brute.utf16_len(r[5]))
        vocab[r[2]] |= set(_words(r[4] + " " + r[5]))
    for feed, n_kept, p50, p90, p99 in rows_of_spark(A.approx_post_length_quantiles(spark, sf001)):
        v = sorted(lens[feed])
        assert n_kept == len(v)
        for q, got in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(rk - q * len(v)) for rk in ranks) <= max(1, 0.01 * len(v))
    for feed, est in rows_of_spark(A.approx_feed_vocabulary(spark, sf001)):
        x = len(vocab[feed])
        assert abs(est - x) <= (1 if x < 20 else 0.05 * x)


def test_calendar_queries_ignore_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_matches_sql(T.entity_daily_counts(spark, sf001), sf001, T.ENTITY_DAILY_COUNTS_SQL)
        assert_matches_sql(T.weekly_top_entities(spark, sf001), sf001, T.WEEKLY_TOP_ENTITIES_SQL)
        assert_matches_sql(A.feed_daily_activity(spark, sf001), sf001, A.FEED_DAILY_ACTIVITY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
