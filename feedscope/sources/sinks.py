"""Writing results as tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def land(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet",
         mode: str = "overwrite", concurrent: bool = True) -> dict[str, DataFrame]:
    """Write each DataFrame to ``out_dir/<name>`` in ``fmt`` and return the tables read back.

    Reading back pins the results: later steps read the written rows instead of
    re-running (and, for downloads, re-fetching) the plans that made them.  The
    tables are independent, so with ``concurrent`` their write jobs are submitted
    together from a small thread pool and share the executors.
    """
    def write(item):
        name, df = item
        path = os.path.join(out_dir, name)
        df.write.format(fmt).mode(mode).save(path)
        return name, df.sparkSession.read.format(fmt).load(path)

    items = list(tables.items())
    if concurrent and len(items) > 1:
        with ThreadPoolExecutor(max_workers=min(8, len(items))) as pool:
            return dict(pool.map(write, items))
    return dict(map(write, items))
