"""Graph queries against plain-Python union-find, power iteration and all-pairs Jaccard."""

import collections

import duckdb

from feedscope.plans import activity as A
from feedscope.plans import graphs as G
from tests.oracle import assert_matches_sql, rows_of_spark
from tests.test_analytics import _kept_posts, _words


def _pairs(spark, d):
    return [((a, b), (c, e), n) for a, b, c, e, n in rows_of_spark(A.entity_cooccurrence_pairs(spark, d))]


def test_components_and_pagerank(spark, sf001):
    edges = _pairs(spark, sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v, _ in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = sorted((t, n, *min(g), len(g)) for g in groups.values() for (t, n) in g)
    assert rows_of_spark(G.cooccurrence_components(spark, sf001)) == want

    nbrs = collections.defaultdict(dict)
    for u, v, w in edges:
        nbrs[u][v] = nbrs[v][u] = float(w)
    nodes = sorted(nbrs)
    score = {v: 1 / len(nodes) for v in nodes}
    for _ in range(500):
        score = {v: 0.15 / len(nodes) + 0.85 * sum(score[u] * w / sum(nbrs[u].values())
                                                  for u, w in nbrs[v].items()) for v in nodes}
    got = {(r.entity_type, r.entity_name): r.score for r in G.entity_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - score[v]) for v in nodes) < 1e-8


def test_near_duplicate_post_groups(spark, sf001):
    kept, _ = _kept_posts(sf001)
    sets = {pid: frozenset(_words(r[4] + " " + r[5])) for pid, r in kept.items()}
    sets = {p: s for p, s in sets.items() if len(s) >= 10}
    parent = {p: p for p in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_size = sorted(sets, key=lambda p: len(sets[p]))
    for i, a in enumerate(by_size):
        for b in by_size[i + 1:]:
            if len(sets[b]) * 0.9 > len(sets[a]):
                break
            inter = len(sets[a] & sets[b])
            if inter >= 0.9 * (len(sets[a]) + len(sets[b]) - inter):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for p in sets:
        groups[find(p)].append(p)
    want = sorted((p, min(g), len(g)) for g in groups.values() if len(g) >= 2 for p in g)
    assert rows_of_spark(G.near_duplicate_post_groups(spark, sf001)) == want


def test_feed_communities_cover_feeds(spark, sf001):
    rows = rows_of_spark(G.feed_communities(spark, sf001))
    feeds = [r[0] for r in rows]
    assert len(feeds) == len(set(feeds))
    sizes = collections.Counter(r[1] for r in rows)
    assert all(r[2] == sizes[r[1]] for r in rows)




def test_near_duplicate_groups_on_built_sets(spark):
    from feedscope.operators.similarity import near_duplicate_groups
    base = [f"w{i}" for i in range(10)]
    sets = {
        "a": base,                                   # the original
        "b": base[:9] + ["x"],                       # 9 shared of 11: below 0.9
        "c": base + ["y"],                           # 10 shared of 11: linked to a
        "d": list(base),                             # an exact copy of a
        "e": [f"z{i}" for i in range(12)],           # unrelated
        "f": base[:9],                               # too few tokens to take part
        "g": base + ["y", "q"],                      # linked to c (11 of 12), not to a (10 of 12)
    }
    rows = [(k, t) for k, ts in sets.items() for t in ts]
    tokens = spark.createDataFrame(rows, "id string, token string")
    got = sorted(tuple(r) for r in near_duplicate_groups(tokens).collect())
    assert got == [("a", "a", 4), ("c", "a", 4), ("d", "a", 4), ("g", "a", 4)]


def test_large_groups_of_copies_and_near_copies(spark, monkeypatch):
    """Made-up posts of a bot: one text 10,000 times, and 2,000 times with a changing number."""
    from pyspark.sql import functions as F

    from feedscope.operators import similarity
    compared = []
    plain = similarity._similar

    def counting(pairs, reps, threshold):
        compared.append(pairs.count())
        return plain(pairs, reps, threshold)

    monkeypatch.setattr(similarity, "_similar", counting)
    words = F.array(*[F.lit(f"w{i}") for i in range(20)])
    # The last ones share half of the words only.
    other = F.concat(F.slice(words, 1, 10), F.transform(F.sequence(F.lit(1), F.lit(10)), lambda i: F.concat(F.lit("o"), i)))
    sets = spark.range(12_050).select("id", F.when(F.col("id") < 10_000, words)
                                      .when(F.col("id") < 12_000, F.concat(words, F.array(F.col("id").cast("string"))))
                                      .otherwise(other).alias("tokens"))
    got = similarity.near_duplicate_set_groups(sets).groupBy("group_id").agg(F.count("id"), F.min("group_size")).collect()
    assert sorted(map(tuple, got)) == [(0, 12_000, 12_000), (12_000, 50, 50)]
    assert sum(compared) < 10_000  # all pairs would be two million


def test_unrelated_posts_of_frequent_words_are_hardly_compared(spark, monkeypatch):
    """Made-up posts of 40 words out of 300, each with a copy that has one word more."""
    from pyspark.sql import functions as F

    from feedscope.operators import similarity
    compared = []
    plain = similarity._similar

    def counting(pairs, reps, threshold):
        compared.append(pairs.count())
        return plain(pairs, reps, threshold)

    monkeypatch.setattr(similarity, "_similar", counting)
    drawn = F.transform(F.sequence(F.lit(1), F.lit(40)),
                        lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64(F.col("id") % 2_000, i), F.lit(300)).cast("string")))
    more = F.when(F.col("id") >= 2_000, F.array(F.lit("more"))).otherwise(F.array().cast("array<string>"))
    sets = spark.range(4_000).select("id", F.concat(drawn, more).alias("tokens"))
    got = similarity.near_duplicate_set_groups(sets).collect()
    assert sorted(map(tuple, got)) == sorted((i, i % 2_000, 2) for i in range(4_000))
    assert sum(compared) < 10_000  # all pairs would be eight million


def test_feed_communities_match_plain_label_propagation(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(f"SELECT post_id, revision, feed_name, author FROM read_parquet('{sf001}/posts.parquet')"
                       ).fetchall()
    current = {}
    for pid, rev, feed, author in rows:
        if pid not in current or rev > current[pid][0]:
            current[pid] = (rev, feed, author)
    weight = collections.Counter((feed, author) for _, feed, author in current.values()
                                 if author is not None and author != "[deleted]")
    feeds = sorted({f for f, _ in weight})
    label = {f: f for f in feeds}

    def strongest(offers):
        best = {}
        for v, lab, w in offers:
            best.setdefault(v, collections.Counter())[lab] += w
        return {v: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for v, c in best.items()}

    for _ in range(10):
        author_label = strongest((a, label[f], w) for (f, a), w in weight.items())
        label = strongest((f, author_label[a], w) for (f, a), w in weight.items())
    sizes = collections.Counter(label.values())
    want = sorted((f, label[f], sizes[label[f]]) for f in feeds)
    assert rows_of_spark(G.feed_communities(spark, sf001)) == want


def test_components_match_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        assert_matches_sql(G.cooccurrence_components(spark, d), d, G.COOCCURRENCE_COMPONENTS_SQL)


def test_near_duplicate_groups_match_sql(spark, sf001):
    assert_matches_sql(G.near_duplicate_post_groups(spark, sf001), sf001, G.NEAR_DUPLICATE_POST_GROUPS_SQL)


def test_pagerank_matches_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        assert_matches_sql(G.entity_pagerank(spark, d), d, G.ENTITY_PAGERANK_SQL)


def test_feed_communities_match_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        assert_matches_sql(G.feed_communities(spark, d), d, G.FEED_COMMUNITIES_SQL)


def test_a_long_chain_is_one_component(spark):
    from feedscope.operators.graph import connected_components
    chain = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    assert {r.component for r in connected_components(chain).collect()} == {0}
