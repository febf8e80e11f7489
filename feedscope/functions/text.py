"""Column expressions for post text.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; none of them calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between words: runs of space, tab, line feed, vertical tab, form feed
# and carriage return.  A no-break space is not a separator.
WORD_SEPARATORS = r"[ \t\n\x0B\f\r]+"

# Control characters and space (U+0000 to U+0020) removed by ``trim_control``.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# A character above U+0020 anywhere in the text means it is not blank.
_VISIBLE_CHAR = r"[^\x00-\x20]"

# Punctuation stripped from both ends of a word by the punctuation-tolerant
# matchers and the candidate finder: . , ; : ! ? ( ) [ ] ' and the double quote.
EDGE_PUNCTUATION = ".,;:!?()[]'\""
_EDGE_PUNCT_RE = r"\A[.,;:!?()\[\]'\"]+|[.,;:!?()\[\]'\"]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: str | Column) -> Column:
    """Trim every character from U+0000 to U+0020 at both ends.

    Spark's ``trim`` removes only spaces, so tabs, carriage returns and other
    control characters need this regular expression.
    """
    return F.regexp_replace(col(c), _EDGE_CONTROL, "")


def is_blank(c: str | Column) -> Column:
    """True when the text is null or holds no character above U+0020."""
    return col(c).isNull() | ~col(c).rlike(_VISIBLE_CHAR)


def is_kept(title: str | Column = "title", selftext: str | Column = "selftext") -> Column:
    """The keep rule for posts.

    The title must be non-null and non-empty without trimming, so a single space
    passes; the body must hold a character above U+0020, so a lone no-break space
    passes and a lone control character does not.
    """
    t, s = col(title), col(selftext)
    return F.coalesce(t.isNotNull() & (t != "") & ~is_blank(s), F.lit(False))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2.

    Spark's ``length`` counts code points, so the text is encoded as UTF-16 and
    its byte length halved.
    """
    return (F.octet_length(F.encode(col(c), "UTF-16LE")) / 2).cast("bigint")


def post_length(title: str | Column = "title", selftext: str | Column = "selftext") -> Column:
    """UTF-16 length of title plus body, without a joining space."""
    return utf16_length(title) + utf16_length(selftext)


def combined_text(title: str | Column = "title", selftext: str | Column = "selftext") -> Column:
    """The searched text: title, one space, body."""
    return F.concat(col(title), F.lit(" "), col(selftext))


def words(text: str | Column, lower: bool = True) -> Column:
    """Whitespace-separated words in order, repeats kept, empty pieces dropped."""
    t = F.lower(col(text)) if lower else col(text)
    return F.array_remove(F.split(t, WORD_SEPARATORS), "")


def distinct_tokens(text: str | Column) -> Column:
    """The distinct lower-cased words of a text, as matched against the dictionary."""
    return F.array_distinct(words(text, lower=True))


def strip_edge_punctuation(c: str | Column) -> Column:
    """Remove leading and trailing punctuation among . , ; : ! ? ( ) [ ] ' \"."""
    return F.regexp_replace(col(c), _EDGE_PUNCT_RE, "")
