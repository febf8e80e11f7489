"""Parallel download of feed URLs.

Downloading is the one step that must run Python on the executors: each task
takes a slice of the subscriptions (``mapInPandas``) and fetches them with a
small thread pool.  A failure lands as a row with a null body and the error
text; it never fails the task.  Only ``http`` and ``https`` are fetched unless
``allow_file`` is set, since a manifest could otherwise read executor files.

The result depends on the outside world, so callers land it once (write it to
a table) and read that table afterwards, instead of letting a re-evaluated plan
download again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("fetch_id bigint, manifest_id bigint, entry_pos int, feed_name string, url string, "
                "fetched_at timestamp, http_status int, body string, error string")


def fetch_feeds(subscriptions: DataFrame, tasks: int | None = None, threads: int = 8,
                timeout: float = 10.0, max_bytes: int | None = None,
                allow_file: bool = False, user_agent: str = "feedscope/0.1") -> DataFrame:
    """Download every subscription's URL; one output row per input row.

    ``subscriptions`` needs ``manifest_id``, ``entry_pos``, ``name`` and ``url``.
    Rows are spread over ``tasks`` partitions by a hash of the URL and each
    task runs ``threads`` downloads at a time and passes them on, so few payloads are
    in memory at once.  A repeated entry is fetched again.  Payloads are taken whole
    unless ``max_bytes`` is set; then larger ones are recorded as failures.
    """
    # Defined here so the task closure carries it by value: executors need
    # nothing but PySpark and the standard library.
    def _fetch_one(url: str, timeout: float, max_bytes: int | None, allow_file: bool,
                   user_agent: str) -> tuple[int | None, str | None, str | None]:
        import urllib.error
        import urllib.parse
        import urllib.request

        target = (url or "").strip()
        scheme = urllib.parse.urlsplit(target).scheme.lower()
        if scheme not in ("http", "https") and not (allow_file and scheme == "file"):
            return None, None, f"unsupported url scheme {scheme!r}"
        target = scheme + target[len(scheme):]
        req = urllib.request.Request(target, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                data = resp.read() if max_bytes is None else resp.read(max_bytes + 1)
                status = getattr(resp, "status", None) or 200
            if max_bytes is not None and len(data) > max_bytes:
                return status, None, f"payload larger than {max_bytes} bytes"
            if status != 200:
                return status, None, f"http status {status}"
            return status, data.decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"http status {e.code}"
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"

    n = tasks or subscriptions.sparkSession.sparkContext.defaultParallelism
    rows = (subscriptions
            .select(F.xxhash64("manifest_id", "entry_pos", F.current_timestamp()).alias("fetch_id"),
                    "manifest_id", "entry_pos", F.col("name").alias("feed_name"), "url")
            .repartition(n, F.xxhash64("url", "manifest_id", "entry_pos")))

    def run(batches):
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for batch in batches:
                for i in range(0, len(batch), max(1, threads)):
                    out = batch.iloc[i:i + max(1, threads)].copy()
                    results = list(pool.map(
                        lambda u: _fetch_one(u, timeout, max_bytes, allow_file, user_agent), out["url"]))
                    out["fetched_at"] = pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_localize(None)
                    out["http_status"] = pd.array([r[0] for r in results], dtype="Int32")
                    out["body"] = [r[1] for r in results]
                    out["error"] = [r[2] for r in results]
                    yield out

    return rows.mapInPandas(run, FETCH_SCHEMA)
