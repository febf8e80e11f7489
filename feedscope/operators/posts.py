"""Current versions of landed posts, the keep rule and tokens.

The landing table holds every delivered row: an edited post arrives again with a
higher ``revision`` and some rows are redelivered as exact copies.  A post's
*current* version is its row with the highest revision.

Resolving versions needs a shuffle on ``post_id``.  It is written as an
aggregate, not a window, so each map task first collapses the copies it holds
(partial aggregation); a post redelivered millions of times therefore sends at
most one row per map task across the network.  Callers pass only the columns
they need, derived ones included, so wide text is shuffled only when the result
really carries it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import combined_text, distinct_tokens, is_kept, post_length, words
from feedscope.operators.joins import bounded_broadcast
from feedscope.session import checkpoint_root

KEPT_POST_COLUMNS = ("post_id", "feed_name", "title", "selftext", "created_at")


def _as_columns(columns) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in columns]


def current_posts(posts: DataFrame, columns=KEPT_POST_COLUMNS[1:]) -> DataFrame:
    """One row per ``post_id`` with ``columns`` taken from its highest revision.

    ``columns`` may hold names or named expressions; expressions are evaluated
    per landed row before the shuffle, so a derived value (a length, a flag)
    crosses the network instead of the text it comes from.
    """
    cols = _as_columns(columns)
    packed = F.struct(*cols, F.col("revision").alias("revision"))
    return (posts.groupBy("post_id")
            .agg(F.max_by(packed, F.col("revision")).alias("_current"))
            .select("post_id", "_current.*"))


def resolve_current(posts: DataFrame, facts: DataFrame, values=()) -> DataFrame:
    """Keep the facts of each post's current revision; collapse copies.

    ``facts`` holds rows derived per landed row (``post_id``, ``revision`` and
    ``values`` columns), e.g. matches or words; a landed row may give many facts
    or none.  They travel through one shuffle on ``post_id`` together with a
    two-column marker for each edited row (revision above 0); the aggregate keeps
    the facts whose revision is the post's highest.  An original (revision 0)
    row needs no marker: if the post has a newer revision, that revision's marker
    decides, and otherwise revision 0 is current anyway, so only the small share
    of edited rows adds shuffle volume.  Identical facts (from redelivered copies)
    collapse in the map-side partial ``collect_set``, so a hot post sends at most
    one set per map task.  A post's set is bounded by its revisions times its
    distinct facts.
    """
    vals = [F.col(c) if isinstance(c, str) else c for c in values]
    entry = F.struct(F.col("revision"), F.struct(*vals).alias("v")).alias("_e")
    hits = facts.select("post_id", "revision", entry)
    markers = (posts.where(F.col("revision") > 0)
               .select("post_id", "revision", F.lit(None).cast(hits.schema["_e"].dataType).alias("_e")))
    resolved = (hits.unionByName(markers)
                .groupBy("post_id")
                .agg(F.max("revision").alias("_rev"), F.collect_set("_e").alias("_es")))
    current = F.filter("_es", lambda e: e["revision"] == F.col("_rev"))
    return (resolved.select("post_id", F.explode(current).alias("_e"))
            .select("post_id", "_e.v.*"))


def kept_posts(posts: DataFrame) -> DataFrame:
    """Current posts with a non-empty title and a non-blank body.

    The keep rule applies to the current version only, so a newer revision that
    is not kept hides an older kept one.
    """
    cur = current_posts(posts, ["feed_name", "title", "selftext", "created_at"])
    return cur.where(is_kept()).select(*KEPT_POST_COLUMNS)


def kept_texts(posts: DataFrame, columns=("title", "selftext")) -> DataFrame:
    """Kept posts for jobs that need all of their text: ``post_id`` and ``columns``, title and body among them.

    Most posts are landed once.  Ids alone tell which ones were edited or delivered again, and
    only the texts of those are shuffled to find the current version.
    """
    checkpoint_root(posts.sparkSession)
    repeated = posts.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("post_id").checkpoint()
    repeated = bounded_broadcast(repeated)
    once = posts.join(repeated, "post_id", "left_anti").select("post_id", *columns)
    several = current_posts(posts.join(repeated, "post_id", "left_semi"), columns).select("post_id", *columns)
    return once.unionByName(several).where(is_kept())


def kept_post_facts(posts: DataFrame, extra=()) -> DataFrame:
    """Per current post: feed, author, created_at, kept flag and UTF-16 length.

    Only narrow values cross the version shuffle; the text stays on the scan side.
    """
    cols = ["feed_name", "author", "created_at",
            is_kept().alias("kept"),
            F.when(is_kept(), post_length()).otherwise(F.lit(0)).alias("n_chars"), *extra]
    return current_posts(posts, cols)


def kept_feeds(posts: DataFrame) -> DataFrame:
    """``feed_name`` of every kept current post (one row per post).

    Only the feed name and the keep flag cross the version shuffle.
    """
    cur = current_posts(posts, ["feed_name", is_kept().alias("kept")])
    return cur.where("kept").select("feed_name")


def post_tokens(kept: DataFrame, text: Column | None = None) -> DataFrame:
    """One row per kept post and distinct lower-cased whitespace-separated token."""
    t = combined_text() if text is None else text
    return kept.select("post_id", F.explode(distinct_tokens(t)).alias("token"))


def sorted_words(rows: DataFrame, carry=("post_id",)) -> DataFrame:
    """The words of kept posts in order, ``_w``, so that equal ones stand together, and where each distinct one begins, ``_at``."""
    firsts = F.filter(F.sequence(F.lit(0), F.size("_w") - 1),
                      lambda i: (i == 0) | (F.get("_w", i) != F.get("_w", i - 1)))
    return rows.select(*carry, F.sort_array(words(combined_text())).alias("_w")).withColumn("_at", firsts)


def word_counts() -> Column:
    """Each distinct word ``_key`` of a row of :func:`sorted_words` with its number of times ``_occ``."""
    return F.transform("_at", lambda i, nth: F.struct(
        F.get("_w", i).alias("_key"), (F.coalesce(F.get("_at", nth + 1), F.size("_w")) - i).alias("_occ")))


def filter_posts(posts: DataFrame) -> DataFrame:
    """Keep rows whose title is non-empty and whose body is not blank."""
    return posts.where(is_kept())
