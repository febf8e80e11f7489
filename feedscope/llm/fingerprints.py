"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text is kept as an array, modulo a prime and for two
bases.  Two entries give the hash of the span between them, so any two spans can be
compared at once, and the longest common extension of two positions is found by binary
search.  A fingerprint names a text by the hash of the whole and samples its spans of a
fixed length, so that two fingerprints tell how much text the documents share.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.words import mix
from feedscope.sources.tables import read_table

PRIME = (1 << 31) - 1
BASES = (1_000_003_337, 911_382_323)
INVERSES = tuple(pow(base, -1, PRIME) for base in BASES)
SPAN = 16
SAMPLES = 64
# Documents of one range of ids on average, and about the most ranges there are.
RANGE_ROWS = 2000
MOST_RANGES = 100_000
_powers: dict[int, np.ndarray] = {}


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime; numpy divides by a constant faster than it takes remainders."""
    return x - x // PRIME * PRIME


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` or more, doubled as texts need them."""
    table = _powers.setdefault(base, np.ones(1, dtype=np.int64))
    while len(table) < n:
        table = _powers[base] = np.concatenate([table, _reduced(table * (int(table[-1]) * base % PRIME))])
    return table


class PrefixHashes:
    """Prefix hashes of one text; positions count code points.

    With ``like``, the text starts with the first ``kept`` characters of another one,
    whose hashes are taken over; ``text`` is what follows them.
    """

    def __init__(self, text: str, like: PrefixHashes | None = None, kept: int = 0):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64) + 1
        self.size = kept + len(codes)
        self.sums = np.zeros((len(BASES), self.size + 1), dtype=np.int64)
        if like is not None:
            self.sums[:, :kept + 1] = like.sums[:, :kept + 1]
        for sums, base in zip(self.sums, BASES):
            steps = np.cumsum(_reduced(codes * _power(base, self.size)[kept:self.size]))
            sums[kept + 1:] = _reduced(steps + sums[kept])
        # Spans that the texts share are hashed once.
        done = max(0, kept - SPAN + 1) if like is not None and like.size >= SPAN else 0
        self.spans = self._spans(done)
        if done:
            self.spans = np.concatenate([like.spans[:done], self.spans])

    def span(self, i: int, length: int) -> tuple[int, ...]:
        """The hash of ``length`` characters from i on; equal for equal spans of any texts."""
        return tuple((int(sums[i + length]) - int(sums[i])) * int(_power(inverse, i + 1)[i]) % PRIME
                     for sums, inverse in zip(self.sums, INVERSES))

    def common_extension(self, i: int, other: PrefixHashes, j: int) -> int:
        """The most characters that two texts have in common from positions i and j on."""
        low, high = 0, min(self.size - i, other.size - j)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.span(i, middle) == other.span(j, middle) else (low, middle - 1)
        return low

    def _spans(self, first: int) -> np.ndarray:
        """A mixed 32-bit hash of every span of ``SPAN`` characters from ``first`` on; a shorter text is one span."""
        length = min(SPAN, self.size)
        sums, n = self.sums[0], self.size - length + 1
        span = sums[first + length:] - sums[first:n] + PRIME
        span = _reduced(span * _power(INVERSES[0], n)[first:n])
        return (mix(span.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)

    def fingerprint(self) -> str:
        """Size, hash of the whole, hashes of some prefixes, and the ``SAMPLES`` smallest hashes of spans."""
        if not self.size:
            return "0"
        whole = "".join(f"{x:08x}" for x in self.span(0, self.size))
        prefixes = self.sums[1, _step(self.size)::_step(self.size)].astype(">u4").tobytes().hex()
        # Repeated spans take places among the smallest, so look further until there are enough.
        take = 2 * SAMPLES
        while True:
            some = np.unique(np.partition(self.spans, take)[:take] if take < len(self.spans) else self.spans)
            if len(some) >= SAMPLES or take >= len(self.spans):
                break
            take *= 8
        return f"{self.size:x}-{whole}-{prefixes}-{some[:SAMPLES].astype('>u4').tobytes().hex()}"


def _step(size: int) -> int:
    """Distance of the prefixes in a fingerprint: a power of two that leaves 16 to 31 of them in a long text."""
    return 1 << max(0, size.bit_length() - 5)


def likeness(a: str, b: str) -> float:
    """The share of text that two documents have in common, by their fingerprints.

    The larger of two figures: the common start, found by binary search in the prefix
    hashes, against the longer text; and the shared part of all different spans,
    estimated from the sampled ones.  1 for equal texts, 0 against an empty one.
    """
    if a == b:
        return 1.0
    if a == "0" or b == "0":
        return 0.0
    (size_a, _, starts_a, spans_a), (size_b, _, starts_b, spans_b) = a.split("-"), b.split("-")
    sizes = int(size_a, 16), int(size_b, 16)
    step = max(map(_step, sizes))
    low, high = 0, min(sizes) // step
    while low < high:
        middle = (low + high + 1) // 2
        at = [8 * (middle * step // _step(size) - 1) for size in sizes]
        same = starts_a[at[0]:at[0] + 8] == starts_b[at[1]:at[1] + 8]
        low, high = (middle, high) if same else (low, middle - 1)
    x, y = (np.frombuffer(bytes.fromhex(f), dtype=">u4").astype(np.uint32) for f in (spans_a, spans_b))
    merged, times = np.unique(np.concatenate([x, y]), return_counts=True)
    both = int((times[:SAMPLES] == 2).sum())
    return max(low * step / max(sizes), 2 * both / (min(len(merged), SAMPLES) + both))


def _range_starts(docs: DataFrame, range_rows: int) -> np.ndarray:
    """Ids that cut the documents into ranges of about ``range_rows``, the lowest id first.

    A hash picks them among the ids, so the ranges are even however the ids are spaced.
    Only these ids, about ``MOST_RANGES`` at most, reach the driver.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    known = ids.agg(F.min("doc_id").alias("low"), F.count("doc_id").alias("n")).first()
    step = max(range_rows, ceil(known["n"] / MOST_RANGES))
    starts = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).distinct().collect() if known["n"] else []
    return np.array(sorted({known["low"], *(r["doc_id"] for r in starts)} - {None}), dtype=np.int64)


def _packed(batches: Iterator[pa.RecordBatch], starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows with compressed texts and their range; a range's first document also goes to the range before it."""
    names, ranges = ["doc_id", "text", "guest", "place"], max(1, len(starts))
    for batch in batches:
        for i in range(0, batch.num_rows, 1024):
            part = batch.slice(i, 1024)
            ids = part.column("doc_id")
            texts = pa.array([zlib.compress((x or "").encode("utf-8", "surrogatepass"), 1) for x in part.column("text").to_pylist()], pa.binary())
            known, values = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            place = np.searchsorted(starts, values, side="right") - 1
            # Rows without an id have no neighbours and are spread over places of their own.
            own = np.where(known, place, -1 - np.arange(len(ids)) % ranges)
            yield pa.RecordBatch.from_arrays([ids, texts, pa.array(np.zeros(len(ids), np.int32)), pa.array(own)], names=names)
            first = np.flatnonzero(known)
            first = first[starts[place[first]] == values[first]]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(first)), texts.take(pa.array(first)), pa.array(np.ones(len(first), np.int32)),
                                              pa.array((place[first] - 1) % ranges)], names=names)


def unpacked(text: bytes | None) -> str:
    return zlib.decompress(text).decode("utf-8", "surrogatepass") if text else ""


def with_next_text(docs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``next_text``: the text of the document with the next higher doc_id; after the last comes the first.

    Both are compressed, as they are shuffled: :func:`unpacked` gives the text.  Ids
    are cut into ranges that are sorted apart.  Rows that share a doc_id follow each
    other in a fixed order.  A row without doc_id has no next text.
    """
    starts = _range_starts(docs, range_rows)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("text", T.BinaryType()), T.StructField("guest", T.IntegerType()),
                           T.StructField("place", T.LongType())])
    rows = docs.select("doc_id", "text").mapInArrow(lambda batches: _packed(batches, starts), schema)
    follow = F.lead("text").over(Window.partitionBy("place").orderBy("guest", "doc_id", "text"))
    return (rows.withColumn("next_text", F.when(F.col("doc_id").isNotNull(), follow)).where("guest = 0")
            .select("doc_id", "text", "next_text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited copy and with the next document.

    ``docs`` needs integer ``doc_id`` and ``text``; other columns are ignored.  The
    edited copy has the last quarter of the text replaced by as much of the start of the
    next document (see :func:`with_next_text`).  Returns a row per row: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness of fingerprints, 0 to 1), and
    ``next_prefix`` (characters that the text and the next one have in common at their
    start).  A null text counts as empty.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "next_prefix"]
    kinds = [T.LongType(), T.StringType(), T.StringType(), T.StringType(), T.DoubleType(), T.DoubleType(), T.LongType()]
    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(n, k) for n, k in zip(names[1:], kinds)]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_before, before = None, None
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part, rows = batch.slice(i, 256), []
                for text, following in zip(part.column("text").to_pylist(), part.column("next_text").to_pylist()):
                    text, following = unpacked(text), unpacked(following)
                    if text != text_before:  # else the text was the next one of the last row
                        before = PrefixHashes(text)
                        before = before, before.fingerprint()
                    own, name = before
                    quarter = len(text) // 4
                    edited = text[:len(text) - quarter] + following[:quarter]
                    edited_name = PrefixHashes(following[:quarter], own, len(text) - quarter).fingerprint()
                    ahead = PrefixHashes(following)
                    text_before, before = following, (ahead, ahead.fingerprint())
                    rows.append((len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), name,
                                 edited_name, likeness(name, edited_name), likeness(name, before[1]),
                                 own.common_extension(0, ahead, 0)))
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    return with_next_text(docs).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
