"""Matching post text against the typed dictionary.

A *mention* is one (kept post, dictionary row) pair whose lower-cased name equals
one of the post's distinct tokens.  The match is an equi-join of exploded tokens
against the dictionary keyed by ``lower(entity_name)``.  The dictionary is small
and bounded, so it is broadcast after a size check and the join runs inside the
scan stage with no shuffle of the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import combined_text, distinct_tokens, is_kept
from feedscope.operators.joins import bounded_broadcast
from feedscope.operators.posts import resolve_current

MATCH_COLUMNS = ("entity_type", "entity_name", "file_name", "line_no")


def dictionary_keys(dictionary: DataFrame, key: Column | None = None) -> DataFrame:
    """Dictionary rows with their match key (the lower-cased name) as ``_key``."""
    k = F.lower("entity_name") if key is None else key
    return dictionary.select(k.alias("_key"), *MATCH_COLUMNS)


def match_tokens(token_rows: DataFrame, dictionary: DataFrame, token_col: str = "token",
                 broadcast: bool = True) -> DataFrame:
    """Join token rows to every dictionary row whose lower-cased name equals the token."""
    keys = dictionary_keys(dictionary)
    keys = bounded_broadcast(keys) if broadcast else keys
    return (token_rows.withColumnRenamed(token_col, "_key")
            .join(keys, "_key")
            .drop("_key"))


def detect_entities(rows: DataFrame, dictionary: DataFrame, carry=("post_id",),
                    text: Column | None = None) -> DataFrame:
    """Mentions of each row of a plain post table (no versions).

    ``rows`` needs ``title`` and ``selftext``; rows failing the keep rule give
    none.  ``carry`` columns are passed through.
    """
    t = combined_text() if text is None else text
    toks = rows.where(is_kept()).select(*carry, F.explode(distinct_tokens(t)).alias("token"))
    return match_tokens(toks, dictionary)


def post_mentions(posts: DataFrame, dictionary: DataFrame,
                  carry=("feed_name", "created_at")) -> DataFrame:
    """Mentions of the current kept version of every post in a landing table.

    Matching runs per landed row, before any shuffle, so the post text never
    crosses the network.  One shuffle on ``post_id`` then resolves versions (see
    :func:`feedscope.operators.posts.resolve_current`): only match rows and a
    marker per edited row travel, and copies collapse map-side.

    Output: ``post_id``, ``carry`` columns and the dictionary row
    (entity_type, entity_name, file_name, line_no).
    """
    rows = posts.select("post_id", "revision", *carry, "title", "selftext")
    found = detect_entities(rows, dictionary, carry=("post_id", "revision", *carry))
    return resolve_current(posts, found, (*carry, *MATCH_COLUMNS))
