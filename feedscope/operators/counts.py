"""Counting, ranking and summarizing mentions.

Counts are hash aggregates with map-side partial aggregation, so only one row
per key and map task is shuffled.  The number of distinct entities is bounded
by the dictionary, which is what lets the global rankings below sort in one
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope import ENTITY_TYPES

def rank_order() -> list[Column]:
    """Report order: count descending, then type and name in binary code-point order."""
    return [F.desc("n_mentions"), F.asc("entity_type"), F.asc("entity_name")]


def count_entities(mentions: DataFrame, by=()) -> DataFrame:
    """Mentions per (``by``..., entity_type, entity_name) as ``n_mentions``."""
    return (mentions.groupBy(*by, "entity_type", "entity_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_mentions")))


def sort_entities(counts: DataFrame) -> DataFrame:
    """Report order: count descending, then type and name in binary order."""
    return counts.orderBy(*rank_order())


def check_k(k: int) -> int:
    if not isinstance(k, int) or k <= 0:
        raise ValueError(f"top-k must be a positive integer, got {k!r}")
    return k


def top_entities(counts: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` rows in report order with ``rank`` 1..k; ties at the cut are dropped.

    ``orderBy().limit()`` plans as a single top-k operator, so only ``k`` rows
    per partition reach the final merge.
    """
    check_k(k)
    top = counts.orderBy(*rank_order()).limit(k)
    w = Window.orderBy(*rank_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "entity_type", "entity_name", "n_mentions")


def rank_entities(counts: DataFrame) -> DataFrame:
    """Every counted entity with its 1-based position in report order.

    The input has at most one row per dictionary entity, so a global window is
    bounded by the dictionary size.
    """
    w = Window.orderBy(*rank_order())
    return counts.select(F.row_number().over(w).cast("bigint").alias("rank"),
                         "entity_type", "entity_name", "n_mentions")


def top_entities_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """First ``k`` entities within each ``group`` in report order, rank 1..k."""
    check_k(k)
    w = Window.partitionBy(group).orderBy(*rank_order())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(group, "rank", "entity_type", "entity_name", "n_mentions"))


def _type_sums(type_col: Column, n: Column) -> list[Column]:
    return [F.coalesce(F.sum(F.when(type_col == t, n)), F.lit(0)).cast("bigint").alias(f"_n{i}")
            for i, t in enumerate(ENTITY_TYPES)]


def _seven_rows(by=()) -> Column:
    """Seven (position, entity_type, n_mentions) structs: the six types, then total."""
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(t).alias("entity_type"),
                     F.col(f"_n{i}").alias("n_mentions")) for i, t in enumerate(ENTITY_TYPES)]
    total = sum((F.col(f"_n{i}") for i in range(len(ENTITY_TYPES))), F.lit(0)).cast("bigint")
    rows.append(F.struct(F.lit(len(ENTITY_TYPES) + 1).alias("position"),
                         F.lit("total").alias("entity_type"), total.alias("n_mentions")))
    return F.inline(F.array(*rows))


def type_totals(counts: DataFrame, n_col: str = "n_mentions") -> DataFrame:
    """Seven rows in report order: each type's mentions (0 when absent) and the total.

    One global aggregate with a conditional sum per type; it returns a row even
    on empty input, so the total is 0 there.  Subtypes do not add to parents.
    """
    sums = counts.agg(*_type_sums(F.col("entity_type"), F.col(n_col)))
    return sums.select(_seven_rows())


def type_totals_by(counts: DataFrame, group: str, groups: DataFrame | None = None,
                   n_col: str = "n_mentions") -> DataFrame:
    """Seven report rows per ``group`` value.

    ``groups`` lists every group that must appear even without mentions; it is
    unioned in with null types, so one aggregate produces all rows.
    """
    data = counts.select(group, "entity_type", F.col(n_col).alias("_n"))
    if groups is not None:
        data = data.unionByName(groups.select(group, F.lit(None).cast("string").alias("entity_type"),
                                              F.lit(0).cast("bigint").alias("_n")))
    sums = data.groupBy(group).agg(*_type_sums(F.col("entity_type"), F.col("_n")))
    return sums.select(group, _seven_rows())
