"""Shared pieces of the DuckDB statements used to test the Spark plans.

Each plan module defines, beside its query, a constant holding an independent
statement of the same result in DuckDB SQL over views named after the tables.
These are the common-table expressions those statements start from.
"""

# DuckDB lower-cases U+0130 to a plain 'i'; the Unicode default (full) mapping,
# which Spark follows, gives 'i' plus U+0307.  Statements use this macro instead.
def ulower(expr: str) -> str:
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


# Current version of each post: highest revision; copies are identical.
CURRENT_POSTS_CTE = r"""
current_posts AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY revision DESC) = 1
)"""

# Current posts with a non-empty title and a body holding a character above U+0020.
KEPT_POSTS_CTE = CURRENT_POSTS_CTE + r""",
kept_posts AS (
  SELECT post_id, feed_name, author, title, selftext, created_at
  FROM current_posts
  WHERE title IS NOT NULL AND title <> ''
    AND selftext IS NOT NULL AND regexp_matches(selftext, '[^\x00-\x20]')
)"""

# Typed dictionary from raw word-list lines.
DICTIONARY_CTE = r"""
dictionary AS (
  SELECT file_name, line_no, entity_type, entity_name FROM (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
      CASE file_name WHEN 'people.txt' THEN 'Person'
                     WHEN 'organizations.txt' THEN 'Organization'
                     WHEN 'universities.txt' THEN 'University'
                     WHEN 'places.txt' THEN 'Place'
                     WHEN 'languages.txt' THEN 'ProgrammingLanguage' END AS entity_type,
      regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entity_name
    FROM dictionary_lines
    WHERE file_name IN ('people.txt', 'organizations.txt', 'universities.txt',
                        'places.txt', 'languages.txt')
  ) WHERE entity_name <> '' AND NOT starts_with(entity_name, '#')
)"""

# Distinct lower-cased tokens of each kept post.
POST_TOKENS_CTE = r"""
post_tokens AS (
  SELECT DISTINCT post_id, token FROM (
    SELECT post_id, unnest(regexp_split_to_array(""" + ulower("title || ' ' || selftext") + r""",
                                                 '[ \t\n\x0B\f\r]+')) AS token
    FROM kept_posts
  ) WHERE token <> ''
)"""

# One row per kept post and matching dictionary row.
MENTIONS_CTE = r"""
mentions AS (
  SELECT k.post_id, k.feed_name, k.author, k.created_at,
         d.entity_type, d.entity_name, d.file_name, d.line_no
  FROM post_tokens t
  JOIN dictionary d ON t.token = """ + ulower("d.entity_name") + r"""
  JOIN kept_posts k ON k.post_id = t.post_id
)"""

MENTIONS_PREFIX = ("WITH " + KEPT_POSTS_CTE + "," + DICTIONARY_CTE + "," + POST_TOKENS_CTE
                   + "," + MENTIONS_CTE)

# UTF-16 code units of a string: code points plus one per character above U+FFFF.
UTF16_LEN = (r"(length({0}) + length(regexp_replace({0}, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')))")


def utf16_len(expr: str) -> str:
    return UTF16_LEN.format(expr)
