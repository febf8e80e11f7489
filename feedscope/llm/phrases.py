"""Phrases whose words occur together more often than their parts suggest.

Counting phrases of every length apart would explode the text once for each.  Here only
the longest windows are counted: each word with the words that follow it in its piece of
text, as lead-window columns that are empty past the end.  A ROLLUP over these columns then
sums ever shorter prefixes, which are the counts of all shorter phrases.

Words travel as numbers, and a window ends before a word or a pair of neighbours that is too
rare for any phrase; both are counted first, pairs by their hashes alone.  Windows that begin with the same pair are brought together once; there each one is cut
down to the longest prefix that occurs often enough, so that the ROLLUP has few rows to move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.llm.shared import landed, text_slices
from feedscope.llm.words import lowered, mix, word_hashes, word_spans
from feedscope.operators.joins import bounded_broadcast
from feedscope.sources.tables import read_table

LONGEST = 4
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
# Frequent words that are sent to every task, 16 bytes each, to number them.  With more of them, words
# are named by 64-bit hashes: more is shuffled, and the result is the same.
MOST_KNOWN = 2_000_000
# Frequent pairs that are sent to every task, 8 bytes each.  With more of them, windows don't end before rare pairs.
MOST_PAIRS = 8_000_000
# Windows of a pair of words that may meet in one task; a pair that can have more is dealt out by its third word.
MOST_TOGETHER = 5_000_000
# Windows that a task counts before it passes them on.
RUN = 400_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SOLID = np.ones(256, dtype=bool)
_SOLID[list(b" \t.,;:!?\n\x0b\x0c\r")] = False
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True


class _Words:
    """The words of a slice of texts: a key for each word and language, and whether the next word is in the same piece."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends, self.text = word_spans(data, offsets, _SOLID)
        langs = rows.column("lang").dictionary_encode()
        named = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                          for x in langs.dictionary.to_pylist()], dtype=np.uint64)
        self.keys = mix(word_hashes(data, self.starts, self.ends) ^ named[langs.indices.to_numpy()][self.text])
        breaks = np.cumsum(_BREAK[data], dtype=np.int32)[self.starts]
        self.joined = np.zeros(len(self.starts), dtype=bool)
        self.joined[:-1] = (self.text[1:] == self.text[:-1]) & (breaks[1:] == breaks[:-1])

    def pairs(self) -> np.ndarray:
        """A key for each word and the one behind it."""
        return mix(self.keys * _BASE + np.append(self.keys[1:], np.uint64(0))[:len(self.keys)])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and, with null as its word, each pair occurs in a slice; an empty word stands for all words of a language."""
    for rows, data, offsets in text_slices(batches, "text"):
        words = _Words(rows, data, offsets)
        keys, first, times = np.unique(words.keys, return_index=True, return_counts=True)
        sizes = words.ends[first] - words.starts[first]
        stops = np.cumsum(sizes)
        held = lowered(data[np.arange(int(sizes.sum())) + np.repeat(words.starts[first] - (stops - sizes), sizes)])
        texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(0, stops).astype(np.int64)), pa.py_buffer(held))
        names = ["lang", "word", "key", "n"]
        yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(words.text[first])), texts.cast(pa.string()),
                                          pa.array(keys.view(np.int64)), pa.array(times)], names=names)
        keys, times = np.unique(words.pairs()[words.joined], return_counts=True)
        none = pa.nulls(len(keys), pa.string())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(keys.view(np.int64)), pa.array(times)], names=names)
        counts = np.bincount(words.text, minlength=rows.num_rows)
        yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array([""] * rows.num_rows), pa.array(np.zeros(rows.num_rows, np.int64)),
                                          pa.array(counts)], names=names)


def _places(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where keys are in a sorted array, and whether they are there."""
    if not len(known):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def _windows(batches: Iterator[pa.RecordBatch], known: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """The different windows of a run of texts with their counts; ``place`` deals out pairs that can be very frequent."""
    held, n = [], 0
    for part in text_slices(batches, "text"):
        words = _Words(*part)
        if known is None:
            code, often = words.keys.view(np.int64), np.full(len(words.keys), MOST_TOGETHER + 1)
        else:
            keys, counts, pairs = known.value
            at, there = _places(keys, words.keys)
            code, often = np.where(there, at + 1, 0), np.where(there, counts[at], 0)
            if pairs is not None:
                words.joined &= _places(pairs, words.pairs())[1]
        window = np.zeros((len(code), LONGEST + 1), dtype=np.int64)
        window[:, 0] = code
        more = code != 0
        for i in range(1, LONGEST):
            more = more & np.append(words.joined[i - 1:], np.zeros(i - 1, dtype=bool))[:len(code)]
            window[:-i, i] = np.where(more[:-i], code[i:], 0)
            more = window[:, i] != 0
        hot = np.minimum(often, np.append(often[1:], 0)) > MOST_TOGETHER
        window[:, LONGEST] = np.where(hot, np.where(window[:, 2] != 0, window[:, 2], 1), 0)
        held.append(window[code != 0])
        n += len(held[-1])
        if n >= RUN:
            yield _counted(held)
            held, n = [], 0
    if n:
        yield _counted(held)


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    windows = np.concatenate(held)
    key = np.zeros(len(windows), dtype=np.uint64)
    for i in range(LONGEST):
        key = mix(key * _BASE + windows[:, i].view(np.uint64))
    windows = windows[np.argsort(key)]
    first = np.flatnonzero(np.append(True, (windows[1:] != windows[:-1]).any(axis=1)))
    times = np.diff(np.append(first, len(windows)))
    return pa.RecordBatch.from_arrays([*map(pa.array, np.ascontiguousarray(windows[first].T)), pa.array(times)],
                                      names=[*COLUMNS, "place", "n"])


def count_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """Occurrences of all phrases of one to four words that occur ``least`` times: ``lang``, ``phrase``, ``words``, ``a``.

    A row with ``words`` 0 and an empty phrase has the number of all words of its language.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = landed(docs.mapInArrow(_word_counts, "lang string, word string, key long, n long").groupBy("lang", "word", "key")
                    .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("word") == "")), "frequent-words")
    words, pairs = counts.where("word != ''"), counts.where("word IS NULL").select("key")
    vocabulary, known = words.select(F.col("key").alias("code"), "lang", "word"), None
    if 0 < words.count() <= MOST_KNOWN:
        table = words.select("key", "n").toArrow()
        keys, times = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(keys)
        keys = keys[order]
        frequent = np.sort(pairs.toArrow()["key"].to_numpy().view(np.uint64)) if pairs.count() <= MOST_PAIRS else None
        known = spark.sparkContext.broadcast((keys, times[order], frequent))
        codes = spark.createDataFrame(pa.table({"code": keys.view(np.int64), "nth": np.arange(1, len(keys) + 1)}))
        vocabulary = landed(vocabulary.join(codes, "code").select(F.col("nth").alias("code"), "lang", "word"), "word-numbers")

    windows = docs.mapInArrow(lambda batches: _windows(batches, known), f"{', '.join(f'{c} long' for c in COLUMNS)}, place long, n long")
    together = ["w1", "w2", "place"]
    windows = windows.repartition(*together).groupBy(*together, "w3", "w4").agg(F.sum("n").alias("n"))
    # A pair that is dealt out has only a part of its windows here, and stays.
    pair = (F.col("place") != 0) | (F.sum("n").over(Window.partitionBy(*together)) >= least)
    triple = pair & (F.sum("n").over(Window.partitionBy(*together, "w3")) >= least)
    keep = [F.lit(True), pair, triple, triple & (F.col("n") >= least)]
    windows = windows.select(*[F.when(k, F.col(c)).otherwise(0).alias(c) for k, c in zip(keep, COLUMNS)], "n")
    # A prefix of d words is a phrase if none of its columns is empty.
    depth = LONGEST - F.bit_count(F.grouping_id())
    sums = (windows.rollup(*COLUMNS).agg(F.sum("n").alias("a"), depth.alias("words"))
            .where((F.col("a") >= least) & (F.size(F.filter(F.array(*COLUMNS), lambda c: c != 0)) == F.col("words")) & (F.col("words") > 0)))
    for i, c in enumerate(COLUMNS):
        names = vocabulary.toDF(c, "lang" if i == 0 else "_lang", f"t{i}")
        sums = sums.join(bounded_broadcast(names if i == 0 else names.drop("_lang")), c, "inner" if i == 0 else "left")
    phrases = sums.select("lang", F.concat_ws(" ", *[f"t{i}" for i in range(LONGEST)]).alias("phrase"), "words", "a")
    return phrases.unionByName(counts.where("word = ''").select("lang", F.lit("").alias("phrase"), F.lit(0).alias("words"), F.col("n").alias("a")))


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of every language whose words belong together most.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A-Z count as a-z.
    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at
    spaces and tabs; phrases don't reach over pieces.  A null lang is ``und``; a null text has
    no words.  A phrase must occur ``least`` times.  Cut in two, with ``a`` occurrences of the
    whole, ``l`` of the first part and ``r`` of the rest, it scores
    ``floor(2000000 * a / (l + r))``; its lowest-scoring cut counts, and of equal ones the
    first.  A phrase is left out when a longer one that holds it, and occurs ``least`` times,
    has ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``, by score, then ``a``, then phrase in byte order.
    """
    counts = landed(count_phrases(docs, least), "phrase-counts")
    parts = counts.where("words > 0").select("lang", "phrase", "a")
    phrases = counts.where("words > 1")

    def part(first: str, length: str) -> str:
        return f"substring_index(substring_index(phrase, ' ', {first} + {length} - 1), ' ', -{length})"

    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("left", F.expr(part("1", "k"))).withColumn("right", F.expr(part("k + 1", "(words - k)")))
            .join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)").cast("long")))
    scored = (cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"))
    within = (phrases.where("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
              .withColumn("first", F.explode(F.expr("sequence(1, words - length + 1)")))
              .select("lang", F.expr(part("first", "length")).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    covered = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * {covered_percent}")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(within, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(counts.where("words = 0").select("lang", F.col("a").alias("n")), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language over all documents."""
    return mine_phrases(read_table(spark, data_dir, "documents", ["text", "lang"]))
