"""Graph queries: co-mention components and centrality, near-duplicate posts, feed communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.graph import connected_components, label_propagation, weighted_pagerank
from feedscope.functions.text import combined_text, distinct_tokens
from feedscope.operators.posts import current_posts, kept_posts
from feedscope.operators.similarity import near_duplicate_set_groups
from feedscope.plans import inputs
from feedscope.plans.activity import _real_author, cooccurrence_pairs
from feedscope.plans.sql_common import CURRENT_POSTS_CTE, KEPT_POSTS_CTE, MENTIONS_PREFIX, POST_TOKENS_CTE


def _entity_edges(spark: SparkSession, data_dir: str, min_posts: int) -> DataFrame:
    pairs = cooccurrence_pairs(spark, data_dir, min_posts)
    return pairs.select(F.struct(F.col("a_type").alias("entity_type"), F.col("a_name").alias("entity_name")).alias("src"),
                        F.struct(F.col("b_type").alias("entity_type"), F.col("b_name").alias("entity_name")).alias("dst"),
                        F.col("n_posts").cast("double").alias("weight"))


def cooccurrence_components(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Connected components of the co-mention graph (pairs in at least ``min_posts`` posts).

    Each entity is labelled with the smallest (type, name) of its component.
    """
    comps = connected_components(_entity_edges(spark, data_dir, min_posts).select("src", "dst"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return (comps.join(sizes, "component")
            .select(F.col("vertex.entity_type").alias("entity_type"),
                    F.col("vertex.entity_name").alias("entity_name"),
                    F.col("component.entity_type").alias("comp_type"),
                    F.col("component.entity_name").alias("comp_name"), "size"))


def entity_pagerank(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Weighted PageRank (damping 0.85) of entities in the co-mention graph."""
    ranks = weighted_pagerank(_entity_edges(spark, data_dir, min_posts))
    return ranks.select(F.col("vertex.entity_type").alias("entity_type"),
                        F.col("vertex.entity_name").alias("entity_name"), "score")


def near_duplicate_post_groups(spark: SparkSession, data_dir: str, threshold: float = 0.9,
                               min_tokens: int = 10) -> DataFrame:
    """Kept posts whose token sets are nearly identical, grouped by connected links."""
    sets = kept_posts(inputs.posts(spark, data_dir)).select(
        F.col("post_id").alias("id"), distinct_tokens(combined_text()).alias("tokens"))
    groups = near_duplicate_set_groups(sets, threshold, min_tokens)
    return groups.select(F.col("id").alias("post_id"), "group_id", "group_size")


def feed_communities(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Communities of feeds that share authors, by label propagation.

    The graph is bipartite (feed to author, weighted by current posts), so no
    feed-to-feed pairs are ever formed; a prolific author adds one edge per feed.
    Returns each feed with its community label (a feed name) and community size.
    """
    posts = current_posts(inputs.posts(spark, data_dir), ["feed_name", "author"])
    edges = (posts.where(_real_author())
             .groupBy(F.col("feed_name").alias("left"), F.col("author").alias("right"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    labels = label_propagation(edges, iterations)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("community_size"))
    return (labels.join(sizes, "label")
            .select(F.col("vertex").alias("feed_name"), F.col("label").alias("community"), "community_size"))


# Components of the co-mention graph in DuckDB SQL: every vertex reaches itself, and
# reachability grows along edges until nothing new is added; a vertex's label is the
# smallest (type, name) that reaches it.
COOCCURRENCE_COMPONENTS_SQL = ("WITH RECURSIVE " + MENTIONS_PREFIX[len("WITH "):] + """,
ents AS (SELECT DISTINCT post_id, entity_type, entity_name FROM mentions),
pairs AS (
  SELECT {'t': a.entity_type, 'n': a.entity_name} AS a, {'t': b.entity_type, 'n': b.entity_name} AS b
  FROM ents a JOIN ents b ON a.post_id = b.post_id
   AND (a.entity_type < b.entity_type OR (a.entity_type = b.entity_type AND a.entity_name < b.entity_name))
  GROUP BY ALL HAVING count(*) >= 3),
edges AS (SELECT a AS u, b AS v FROM pairs UNION ALL SELECT b, a FROM pairs),
reach(v, r) AS (
  SELECT DISTINCT u, u FROM edges
  UNION
  SELECT e.v, reach.r FROM reach JOIN edges e ON e.u = reach.v),
labels AS (SELECT v, min(r) AS c FROM reach GROUP BY v),
sizes AS (SELECT c, count(*) AS size FROM labels GROUP BY c)
SELECT v.t AS entity_type, v.n AS entity_name, c.t AS comp_type, c.n AS comp_name, size::BIGINT AS size
FROM labels JOIN sizes USING (c)""")


# Near-duplicate groups in DuckDB SQL: exact Jaccard over all size-compatible pairs of
# kept posts with at least 10 distinct tokens, then components of the links.
NEAR_DUPLICATE_POST_GROUPS_SQL = ("WITH RECURSIVE " + KEPT_POSTS_CTE + "," + POST_TOKENS_CTE + """,
sets AS (SELECT post_id, list(token) AS toks, count(*) AS n FROM post_tokens GROUP BY post_id HAVING count(*) >= 10),
links AS (
  SELECT a.post_id AS u, b.post_id AS v FROM sets a JOIN sets b
    ON a.post_id < b.post_id AND b.n >= 0.9 * a.n AND a.n >= 0.9 * b.n
  WHERE len(list_intersect(a.toks, b.toks)) >= 0.9 * (a.n + b.n - len(list_intersect(a.toks, b.toks)))),
edges AS (SELECT u, v FROM links UNION ALL SELECT v, u FROM links),
reach(v, r) AS (
  SELECT DISTINCT u, u FROM edges
  UNION
  SELECT e.v, reach.r FROM reach JOIN edges e ON e.u = reach.v),
labels AS (SELECT v, min(r) AS g FROM reach GROUP BY v),
sizes AS (SELECT g, count(*) AS n FROM labels GROUP BY g)
SELECT v AS post_id, g AS group_id, n::BIGINT AS group_size FROM labels JOIN sizes USING (g) WHERE n >= 2""")


# Weighted PageRank in DuckDB SQL: 300 synchronous iterations from the uniform start,
# far past the point where scores change in the sixth decimal.
ENTITY_PAGERANK_SQL = ("WITH RECURSIVE " + MENTIONS_PREFIX[len("WITH "):] + """,
ents AS (SELECT DISTINCT post_id, entity_type, entity_name FROM mentions),
pairs AS (
  SELECT {'t': a.entity_type, 'n': a.entity_name} AS a, {'t': b.entity_type, 'n': b.entity_name} AS b,
         count(*)::DOUBLE AS w
  FROM ents a JOIN ents b ON a.post_id = b.post_id
   AND (a.entity_type < b.entity_type OR (a.entity_type = b.entity_type AND a.entity_name < b.entity_name))
  GROUP BY ALL HAVING count(*) >= 3),
edges AS (SELECT a AS u, b AS v, w FROM pairs UNION ALL SELECT b, a, w FROM pairs),
outw AS (SELECT u, sum(w) AS wu FROM edges GROUP BY u),
flow AS (SELECT e.u, e.v, e.w / o.wu AS share FROM edges e JOIN outw o USING (u)),
nodes AS (SELECT u AS v FROM outw),
pr(it, v, score) AS (
  SELECT 0, v, 1.0 / (SELECT count(*) FROM nodes) FROM nodes
  UNION ALL
  SELECT it + 1, f.v, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(pr.score * f.share)
  FROM pr JOIN flow f ON f.u = pr.v
  WHERE it < 300
  GROUP BY it, f.v)
SELECT v.t AS entity_type, v.n AS entity_name, score FROM pr WHERE it = 300""")


# Label propagation in DuckDB SQL: ten rounds of authors taking their feeds' strongest
# label, then feeds taking their authors' strongest label; ties to the smallest label.
FEED_COMMUNITIES_SQL = ("WITH RECURSIVE " + CURRENT_POSTS_CTE + """,
w AS (SELECT feed_name AS f, author AS a, count(*)::DOUBLE AS w FROM current_posts
      WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY ALL),
lp(it, f, label) AS (
  SELECT 0, f, f FROM (SELECT DISTINCT f FROM w)
  UNION ALL
  SELECT it + 1, f, arg_min(label, (-s, label)) FROM (
    SELECT a2.it, w.f, a2.label, sum(w.w) AS s FROM (
      SELECT it, a, arg_min(label, (-s, label)) AS label FROM (
        SELECT lp.it, w.a, lp.label, sum(w.w) AS s FROM lp JOIN w ON w.f = lp.f
        WHERE lp.it < 10 GROUP BY lp.it, w.a, lp.label)
      GROUP BY it, a) a2
    JOIN w ON w.a = a2.a GROUP BY a2.it, w.f, a2.label)
  GROUP BY it, f),
final AS (SELECT f, label FROM lp WHERE it = 10),
sizes AS (SELECT label, count(*) AS n FROM final GROUP BY label)
SELECT f AS feed_name, label AS community, n::BIGINT AS community_size FROM final JOIN sizes USING (label)""")
