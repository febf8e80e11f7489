"""Published versions of result tables.

A set of tables is written to a folder of its own first.  Then one small file is added to
the list of published versions, which takes a single rename, so a reader sees either the
whole old set or the whole new one, and a run that fails before leaves what was published.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.sources.sinks import land

_LIST_SCHEMA = "name string, version long, folder string"


class Snapshots:
    """Named sets of tables under ``root``; each name has one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._own: dict[str, str] = {}

    def _published(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LIST_SCHEMA).parquet(os.path.join(self.root, "published"))
        except AnalysisException:
            return self.spark.createDataFrame([], _LIST_SCHEMA)

    def _latest(self, name: str) -> tuple[int, str | None]:
        last = self._published().where(F.col("name") == name).orderBy(F.desc("version")).first()
        return (0, None) if last is None else (last["version"], last["folder"])

    def publish(self, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables, make them the current ones of ``name``, and return them read back.

        Versions that they replace are removed when this object wrote them; others are left
        to whoever wrote them.
        """
        folder = os.path.join(self.root, f"{name}-{uuid.uuid4().hex[:12]}")
        out = land(tables, folder)
        self._announce({name: folder})
        return out

    def publish_days(self, table: DataFrame, day: str) -> None:
        """Write a table once and make its rows of each date in column ``day`` the current ones of that date.

        Dates that the table lacks keep what they had.  All dates change in one step.
        """
        folder = os.path.join(self.root, f"days-{uuid.uuid4().hex[:12]}")
        (table.withColumn("_part", F.col(day).cast("string")).hint("rebalance", day)
         .write.partitionBy("_part").parquet(folder))
        written = self.spark.read.parquet(folder).select(F.col("_part").cast("string").alias("name")).distinct()
        self._announce({r["name"]: os.path.join(folder, f"_part={r['name']}") for r in written.collect()})

    def read_days(self) -> DataFrame | None:
        """The current rows of all dates, or None if nothing has been published."""
        folders = [r["folder"] for r in self._published().groupBy("name").agg(F.max_by("folder", "version").alias("folder")).collect()]
        return self.spark.read.parquet(*folders) if folders else None

    def _announce(self, folders: dict[str, str]) -> None:
        """Make each name's folder its current version, and remove the versions that this object wrote before."""
        if not folders:
            return
        names = self.spark.createDataFrame(list(folders.items()), "name string, folder string")
        before = self._published().groupBy("name").agg(F.max("version").alias("last"))
        (names.join(before, "name", "left").select("name", (F.coalesce("last", F.lit(0)) + 1).alias("version"), "folder").coalesce(1)
         .write.mode("append").parquet(os.path.join(self.root, "published")))
        for name, folder in folders.items():
            if name in self._own:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self._own[name])
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._own[name] = folder

    def read(self, name: str, table: str) -> DataFrame | None:
        """A table of the current version of ``name``, or None if nothing has been published."""
        folder = self._latest(name)[1]
        return None if folder is None else self.spark.read.parquet(os.path.join(folder, table))
