"""Licence detection in source trees.

Notices in files are compared with known licence texts by the cosine of their sparse
TF-IDF vectors; an SPDX line names its licence itself.  A file without a notice of its own has the licence of the nearest
folder above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.licence_texts import TEMPLATES
from feedscope.llm.shared import landed

# Lines that can belong to a notice.
NOTICE = (r"(?i)licen[cs]e|permission is hereby|redistribution and use|free software|public domain|creative commons"
          r"|waived all copyright")
# A notice starts with a line or sentence that reads like one, or so many before it.
STARTS_BEFORE = 3
LEAST_COSINE = 0.75
# Long texts share much wording with other licences, so templates of so many words must be closer.
LONG, LEAST_COSINE_LONG = 25, 0.9
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
# Words that tell licences with otherwise equal wording apart: a notice has those of its template and no others.
TELLING = frozenset("lesser affero lgpl agpl lgplv agplv endorse advertising nc nd sa noncommercial noderivatives noderivs "
                    "sharealike".split())
# Versions count without a zero at their end, so that "GPLv3", "GPL-3.0" and "version 3" agree.
WORD, ZEROS = r"[a-z]+|[0-9]+(?:\.[0-9]+)*", r"(?:\.0)+$"
_START = re.compile(r"[\r\n]+|(?<=[.;:])[ \t]+(?=[A-Z])")
_IDENTIFIER = r"\(*[A-Za-z0-9][\w.+:-]*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_IDENTIFIER}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_IDENTIFIER})*)")


def _words(text: str) -> list[str]:
    return [re.sub(ZEROS, "", w) for w in re.findall(WORD, text.lower())]


def _declared(text: str) -> str | None:
    """The licence expression of a text's SPDX line, the first by name; later versions are not told apart."""
    return min((re.sub(r"-only\b|-or-later\b|\+", "", x) for x in _SPDX.findall(text)), default=None)


def _matcher(frequency: dict[str, int], n: int):
    """A function for mapInPandas: the best licence of each text by TF-IDF cosine, if it is similar enough.

    A template is compared with as many words as it has, from each possible start of a
    notice, and with the line or sentence alone.
    """
    names = [name for name, _ in TEMPLATES]
    texts = [Counter(_words(text)) for _, text in TEMPLATES]
    lengths = np.array([t.total() for t in texts])
    least = np.where(lengths < LONG, LEAST_COSINE, LEAST_COSINE_LONG)[:, None]
    terms = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    weight = np.array([np.log((n + 1) / (frequency.get(t, 0) + 1)) + 1 for t in terms] + [np.log(n + 1) + 1])
    known = np.zeros((len(texts), len(weight)))  # the last column is for words that no template has
    for row, text in zip(known, texts):
        for t, count in text.items():
            row[terms[t]] = count * weight[terms[t]]
    known = known / np.linalg.norm(known, axis=1, keepdims=True) * weight
    telling = [TELLING & t.keys() for t in texts]
    # Words of the licence's name that a template has, its version above all, cannot be missing.
    naming = [set(_words(name)) & t.keys() for name, t in zip(names, texts)]

    def best_at(words: list[str], alone: int) -> tuple[float, str] | None:
        """The most similar template of a notice that starts with ``words``; the first ``alone`` are its line."""
        seen, squares = Counter(), []
        at = np.array([terms.get(w, len(terms)) for w in words])
        for w in words:  # a word's square grows from k * k to (k + 1) * (k + 1)
            squares.append(2 * seen[w] + 1)
            seen[w] += 1
        norms = np.sqrt(np.cumsum(np.array(squares) * weight[at] ** 2))
        sums = np.cumsum(known[:, at], axis=1)
        ends = np.column_stack([np.minimum(lengths, len(words)), np.full(len(lengths), alone)])
        cosines = np.round(np.take_along_axis(sums, ends - 1, axis=1) / norms[ends - 1], 9)
        near = [(-cosines[t, e], names[t], t, ends[t, e]) for t, e in zip(*np.nonzero(cosines >= least))]
        for far, name, t, end in sorted(near):
            own = set(words[:end])
            if own & TELLING == telling[t] and naming[t] <= own:
                return far, name
        return None

    def best_of(text: str) -> tuple[float, str] | None:
        declared = _declared(text)
        if declared:
            return -1.0, declared
        pieces = [p for p in _START.split(text) if p]
        words = [_words(p) for p in pieces]
        notice = [i for i, p in enumerate(pieces) if re.search(NOTICE, p)]
        found = []
        for i in sorted({j for i in notice for j in range(max(0, i - STARTS_BEFORE), i + 1) if words[j]}):
            following, j = [], i
            while j < len(words) and len(following) < lengths.max():
                following += words[j]
                j += 1
            alone = min(len(words[i]), lengths.max())
            found.append(best_at(following[:lengths.max()], alone))
        return min(filter(None, found), default=None)

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = [best_of(text) or (0.0, None) for text in frame["text"]]
            yield pd.DataFrame({"file": frame["file"], "license": [name for _, name in best], "cosine": [-far for far, _ in best]})

    return match


def _folder(path: Column) -> Column:
    """The folder of a path without a slash at its end; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """The licence of every file.

    ``files`` needs ``path`` (slashes between folders) and ``text``; other columns but
    those named below are passed on.  Adds ``license`` (null when unknown), ``cosine`` of the file's own notice (1 for an SPDX line, whose expression is the licence) and
    ``inherited_from``: the folder whose licence file decides (empty for the top), or null.  Own notices go before inherited
    ones; among several the most similar counts, then the first by name.  A null or
    empty text has no notice.  A file without path inherits nothing.
    """
    kept = [c for c in files.columns if c not in ("text", "license", "cosine", "inherited_from")]
    # Equal rows share a key and a result.  Passed columns stay in one, where their names clash with nothing.
    files = files.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "path", "text",
                         F.concat_ws(" ", F.xxhash64("path", "text"), F.hash("path", "text")).alias("file"))
    names = landed(files.select("file", "path", "row"), "license-files")
    noted = landed(files.where(F.col("text").rlike(NOTICE)).select("file", "text"), "license-notices")
    lines = noted.select(F.explode(F.split("text", r"[\r\n]+")).alias("line")).where(F.col("line").rlike(NOTICE))
    known = sorted({w for _, text in TEMPLATES for w in _words(text)})
    words = F.transform(F.regexp_extract_all(F.lower("line"), F.lit(WORD), F.lit(0)), lambda w: F.regexp_replace(w, ZEROS, ""))
    counted = (lines.select(F.explode(F.array_distinct(words)).alias("word")).where(F.col("word").isin(known))
               .groupBy("word").count().collect())
    match = _matcher({r["word"]: r["count"] for r in counted}, lines.count())
    schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("license", T.StringType()),
                           T.StructField("cosine", T.DoubleType())])
    best = F.min(F.struct((-F.col("cosine")).alias("far"), F.col("license")))
    own = (noted.mapInPandas(match, schema).where("license IS NOT NULL").groupBy("file").agg(best.alias("b"))
           .select("file", F.col("b.license").alias("own"), (-F.col("b.far")).alias("cosine")))
    named = landed(names.join(own, "file", "left").withColumn("folder", _folder(F.col("path"))), "licensed-files")

    strongest = F.min(F.struct((-F.col("cosine")).alias("far"), F.col("own")))
    granted = (named.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE))
               .groupBy("folder").agg(strongest.alias("b")).select(F.col("folder").alias("above"), F.col("b.own").alias("granted")))
    # Folders, not files, look for the nearest one above them.
    parts = F.split("folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)),
                                                     lambda n: F.concat_ws("/", F.slice(parts, 1, n))))
    nearest = (named.where("folder IS NOT NULL").select("folder").distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("above"))
               .join(granted, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above").alias("n"), F.col("above"), F.col("granted"))).alias("b"))
               .select("folder", F.col("b.above").alias("inherited_from"), F.col("b.granted").alias("granted")))
    return (named.join(nearest, "folder", "left")
            .select("row.*", F.coalesce("own", "granted").alias("license"), "cosine",
                    F.when(F.col("own").isNull(), F.col("inherited_from")).alias("inherited_from")))
