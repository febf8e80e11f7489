"""The typed entity dictionary, built from raw word-list lines.

Input is a table of lines, one row per line of each word-list file
(``file_name``, ``line_no``, ``line``), whether it comes from the landed
``dictionary_lines`` table or from a directory of text files
(:func:`feedscope.sources.wordlists.read_word_list_dir`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope import ENTITY_TYPES, WORD_LIST_TYPES
from feedscope.functions.text import trim_control

DICTIONARY_COLUMNS = ("file_name", "line_no", "entity_type", "entity_name")


def type_for_file(file_name: str | Column = "file_name") -> Column:
    """Entity type of a word-list file, null for files the matcher does not use."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    cases = [(c == f, t) for f, t in WORD_LIST_TYPES.items()]
    return reduce(lambda acc, ft: acc.when(ft[0], ft[1]), cases[1:],
                  F.when(cases[0][0], cases[0][1]))


def clean_dictionary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Trim each line of U+0000 to U+0020 at both ends; drop blank and '#' lines.

    Nothing is deduplicated: repeated names and case variants stay separate rows.
    """
    name = trim_control(line_col)
    return (lines.withColumn("entity_name", name)
            .where((F.col("entity_name") != "") & ~F.col("entity_name").startswith("#")))


def tag_entities(df: DataFrame, type_col: str = "entity_type") -> DataFrame:
    """Normalize the type column: a type outside the six known ones becomes Person."""
    t = F.col(type_col)
    return df.withColumn(type_col, F.when(t.isin(*ENTITY_TYPES), t).otherwise(F.lit("Person")))


def describe_entity(type_col: str = "entity_type", name_col: str = "entity_name") -> Column:
    """Display label ``[type] name``."""
    return F.format_string("[%s] %s", F.col(type_col), F.col(name_col))


def build_dictionary(lines: DataFrame) -> DataFrame:
    """Typed dictionary: one row per kept line of the five word lists.

    Rows equal in (file_name, line_no) are copies of one line and count once.
    Other files (e.g. ``technologies.txt``, notes) are ignored.
    """
    return (lines.where(F.col("file_name").isin(*WORD_LIST_TYPES))
            .dropDuplicates(["file_name", "line_no"])
            .transform(clean_dictionary)
            .withColumn("entity_type", type_for_file("file_name"))
            .transform(tag_entities)
            .select(*DICTIONARY_COLUMNS))


def union_dictionaries(*parts: DataFrame) -> DataFrame:
    """Concatenate typed dictionaries, keeping duplicates (UNION ALL)."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def distinct_entities(dictionary: DataFrame) -> DataFrame:
    """Collapse repeated rows to one per (entity_type, entity_name).

    The smallest (file_name, line_no) stands for the entity, so downstream
    joins keep the dictionary columns.
    """
    return (dictionary.groupBy("entity_type", "entity_name")
            .agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
            .select("_first.file_name", "_first.line_no", "entity_type", "entity_name"))


def missing_word_lists(lines: DataFrame) -> DataFrame:
    """Names of the five word-list files that have no line at all."""
    spark = lines.sparkSession
    expected = spark.createDataFrame([(f,) for f in WORD_LIST_TYPES], "file_name string")
    present = lines.select("file_name").where(F.col("file_name").isin(*WORD_LIST_TYPES)).distinct()
    return expected.join(present, "file_name", "left_anti")
