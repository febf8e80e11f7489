"""Packing documents into token windows by non-negative least squares.

A document longer than the window gives whole windows and a rest.  The rests'
histogram (one count per length below the window) decides how they combine: shallow
combinations of lengths that fill a window exactly are enumerated, non-negative least
squares finds how often to repeat each so that the histogram is used up, and the
rounded solution is carried out.  What is left is laid end to end and cut at window
borders.  Only that histogram, whose size the window bounds, reaches the Spark driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.shared import landed, running_totals, text_slices
from feedscope.llm.tokens import TextEncoder
from feedscope.sources.tables import read_table

WINDOW = 4096
# Lengths from which combinations of three are enumerated: the most frequent ones.
TRIPLE_LENGTHS = 48
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
_RANK_BITS = 48


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``doc_tokens`` and ``ids`` of every document: its text's token ids, then ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        for rows, data, starts in text_slices(batches, "text", 4 << 20):
            ids, counts = encoder.encode(data, starts)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            offsets = np.concatenate([[0], np.cumsum(counts + 1)])
            packed = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(counts + 1), packed.cast(pa.binary())],
                                             names=["doc_id", "doc_tokens", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def fill_combinations(counts: np.ndarray, depth: int = 3) -> list[tuple[int, ...]]:
    """Combinations of two to ``depth`` present lengths that add up to the window exactly.

    ``counts[n]`` says how many rests have length n; ``len(counts)`` is the window.
    """
    window = len(counts)
    present = np.flatnonzero(counts)
    pairs = [(int(a), window - int(a)) for a in present if a <= window - a and counts[window - a]]
    frequent = sorted(int(n) for n in present[np.argsort(-counts[present], kind="stable")][:TRIPLE_LENGTHS])
    deeper = []
    for k in range(3, depth + 1):
        for part in combinations_with_replacement(frequent, k - 1):
            last = window - sum(part)
            if last >= part[-1] and counts[last]:
                deeper.append((*part, last))
    return pairs + deeper


def solve_repeats(combinations: list[tuple[int, ...]], counts: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Non-negative repeat counts x that minimise ``|A x - counts|^2`` by coordinate descent.

    Column j of A holds how often each length occurs in combination j.
    """
    x = np.zeros(len(combinations))
    left = counts.astype(float)
    columns = [np.unique(c, return_counts=True) for c in combinations]
    for _ in range(sweeps):
        moved = 0.0
        for j, (lengths, times) in enumerate(columns):
            step = max(-x[j], float(times @ left[lengths]) / float(times @ times))
            x[j] += step
            left[lengths] -= step * times
            moved = max(moved, abs(step))
        if moved < 0.25:
            break
    return x


def packing_plan(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Where the rests of every length go, by their number within that length.

    Runs of rests: ``key`` (length and first number), ``sequence`` and ``offset`` of
    the first; the next one goes to the next sequence.  Rests that no combination
    takes have offset -1 and ``sequence`` holds their place on the line that is cut
    into windows.
    """
    window = len(counts)
    free = counts.copy()
    taken = np.zeros(window, dtype=np.int64)
    runs, sequences = [], 0
    combinations = fill_combinations(counts)
    repeats = np.rint(solve_repeats(combinations, counts)).astype(np.int64)
    for j in np.argsort(-repeats, kind="stable"):
        lengths, times = np.unique(combinations[j], return_counts=True)
        n = min(int(repeats[j]), int((free[lengths] // times).min()))
        if n <= 0:
            continue
        offset = 0
        for length in combinations[j]:
            runs.append((length, taken[length], sequences, offset))
            taken[length] += n
            free[length] -= n
            offset += length
        sequences += n
    place = 0
    for length in np.flatnonzero(free):
        runs.append((length, taken[length], place, -1))
        place += int(length) * int(free[length])
    runs.sort()
    table = np.array(runs, dtype=np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << _RANK_BITS) | table[:, 1], "sequence": table[:, 2], "offset": table[:, 3],
            "sequences": np.int64(sequences)}


def _placed(plan: dict[str, np.ndarray], whole: int, window: int):
    """A function for mapInPandas that turns documents into pieces."""
    line = whole + int(plan["sequences"])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            row, full, rest = (f[c].to_numpy(np.int64) for c in ("row_id", "full", "rest"))
            # Whole windows: one sequence each.
            which = np.repeat(np.arange(len(f)), full)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(full) - full, full)
            parts = [(row[which], nth * window, np.full(len(which), window),
                      f["full_before"].to_numpy(np.int64)[which] + nth, np.zeros(len(which), np.int64))]
            some = np.flatnonzero(rest)
            if len(some):
                number, length = f["number"].to_numpy(np.int64)[some], rest[some]
                run = np.searchsorted(plan["key"], (length << _RANK_BITS) | number, side="right") - 1
                ahead = number - (plan["key"][run] & ((1 << _RANK_BITS) - 1))
                sequence, offset, start = plan["sequence"][run], plan["offset"][run], full[some] * window
                fits = offset >= 0
                parts.append((row[some][fits], start[fits], length[fits], whole + (sequence + ahead)[fits], offset[fits]))
                at = (sequence + ahead * length)[~fits]
                row_l, start_l, length_l = row[some][~fits], start[~fits], length[~fits]
                head = np.minimum(length_l, window - at % window)
                parts.append((row_l, start_l, head, line + at // window, at % window))
                cut = head < length_l
                parts.append((row_l[cut], (start_l + head)[cut], (length_l - head)[cut],
                              (line + at // window + 1)[cut], np.zeros(int(cut.sum()), np.int64)))
            columns = [np.concatenate(c) for c in zip(*parts)]
            yield pd.DataFrame(dict(zip(("row_id", "start", "length", "sequence_id", "offset"), columns)))

    return place


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``window`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every row is
    tokenized and closed with ``end_id``, so a null or empty text gives one id;
    repeated rows and rows without doc_id are packed like any others.  Returns one row per piece: ``doc_id``, ``start``
    (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian unsigned
    32-bit numbers).  Every sequence but the last is full.
    """
    tokens = tokenized(docs, tokenizer_path, end_id).withColumn("row_id", F.monotonically_increasing_id())
    tokens = landed(tokens, "tokens")
    sizes = tokens.select("row_id", F.floor(F.col("doc_tokens") / window).alias("full"), (F.col("doc_tokens") % window).alias("rest"))
    histogram = sizes.groupBy("rest").agg(F.count(F.lit(1)).alias("n"), F.sum("full").alias("full")).collect()
    counts = np.zeros(window, dtype=np.int64)
    for r in histogram:
        counts[r["rest"]] = r["n"]
    n_rows, whole = int(counts.sum()), sum(r["full"] for r in histogram)
    counts[0] = 0

    sizes = running_totals(sizes, ["rest"], F.lit(1), ["row_id"], n_rows, "number")
    sizes = running_totals(sizes, [], F.col("full"), ["row_id"], n_rows, "full_before")
    pieces = sizes.mapInPandas(_placed(packing_plan(counts), whole, window),
                               "row_id long, start long, length long, sequence_id long, offset long")
    return (pieces.join(tokens, "row_id")
            .select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
                    F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("ids")))


def piece_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    packed = pack_documents(docs, tokenizer_path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 4096 tokens; the tokenizer folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return piece_table(read_table(spark, data_dir, "documents", ["doc_id", "text"]), path)
