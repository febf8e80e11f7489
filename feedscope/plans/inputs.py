"""Loading the inputs a plan reads from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators.dictionary import build_dictionary
from feedscope.sources import tables

def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_posts(spark, data_dir)


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed dictionary built from the landed word-list lines."""
    return build_dictionary(tables.read_dictionary_lines(spark, data_dir))
