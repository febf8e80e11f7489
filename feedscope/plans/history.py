"""Reports of daily runs, kept as one published snapshot per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.time import utc_day
from feedscope.operators import counts as C
from feedscope.operators import feeds as FD
from feedscope.operators.matching import detect_entities
from feedscope.plans import inputs
from feedscope.plans.feeds import PAYLOADS_CTE
from feedscope.plans.report import report_lines
from feedscope.plans.sql_common import DICTIONARY_CTE, ulower
from feedscope.session import run_folder
from feedscope.sources import tables
from feedscope.sources.sinks import land
from feedscope.sources.snapshots import Snapshots

DAY = "run_day"


class ReportHistory:
    """Daily reports under ``root``; each day is replaced as a whole when it is run again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.snapshots = Snapshots(spark, root)

    def run(self, fetches: DataFrame, dictionary: DataFrame) -> None:
        """Report on each UTC day of ``fetches``, which must hold all downloads of the days in it.

        ``fetches`` has ``fetch_id``, ``feed_name``, ``fetched_at`` and ``body``.  However many days there
        are, payloads are parsed once, and all of them are published in one step.
        """
        parsed = FD.payload_facts(FD.parse_payloads(fetches.withColumn(DAY, utc_day("fetched_at"))))
        scratch = run_folder(self.spark, "daily-runs")
        parsed = land({"parsed": parsed.select(DAY, "fetch_id", "feed_name", "status", "children", "n_posts", "n_kept", "kept_chars")},
                      scratch)["parsed"]
        found = detect_entities(FD.flatten_posts(parsed, (DAY, "fetch_id")), dictionary, (DAY, "fetch_id", "post_pos"))
        counts = land({"counts": C.count_entities(found, (DAY,))}, scratch)["counts"]
        place = F.row_number().over(Window.partitionBy(DAY).orderBy(*C.rank_order()))
        report = {"statistics": FD.processing_stats(parsed, (DAY,)),
                  "ranking": counts.withColumn("rank", place),
                  "type_totals": C.type_totals_by(counts, DAY, parsed.select(DAY).distinct())}
        self.snapshots.publish_days(report_lines(report, (DAY,)), DAY)

    def top_moves(self, k: int = 10) -> DataFrame:
        """The top ``k`` of every run, with each entity's place in the whole ranking of the run before.

        Places are compared when they are read, so a day that is run late counts for the next one too.
        """
        C.check_k(k)
        lines = self.snapshots.read_days()
        if lines is None:
            return self.spark.createDataFrame([], f"{DAY} date, rank int, entity_type string, entity_name string, n_mentions long, prev_rank int")
        # One row per day, so a single window is small.
        days = lines.select(DAY).distinct().withColumn("next_day", F.lead(DAY).over(Window.orderBy(DAY)))
        ranking = lines.where("section = 'ranking'").select(DAY, F.col("position").alias("rank"), "entity_type", F.col("name").alias("entity_name"),
                                                            F.col("n").alias("n_mentions"))
        before = (ranking.join(F.broadcast(days), DAY)
                  .select(F.col("next_day").alias(DAY), "entity_type", "entity_name", F.col("rank").alias("prev_rank")))
        return (ranking.where(F.col("rank") <= k).join(before, [DAY, "entity_type", "entity_name"], "left")
                .select(DAY, "rank", "entity_type", "entity_name", "n_mentions", "prev_rank"))


def daily_report_history(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """One report per day of downloads, and how the top ``k`` entities moved since the run before."""
    history = ReportHistory(spark, run_folder(spark, "report-history"))
    history.run(tables.read_feed_fetches(spark, data_dir, ["fetch_id", "feed_name", "fetched_at", "body"]), inputs.dictionary(spark, data_dir))
    return history.top_moves(k)


DAILY_REPORT_HISTORY_SQL = ("WITH " + PAYLOADS_CTE + "," + DICTIONARY_CTE + r""",
days AS (SELECT fetch_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS run_day FROM feed_fetches),
runs AS (SELECT run_day, lag(run_day) OVER (ORDER BY run_day) AS prev_day FROM (SELECT DISTINCT run_day FROM days)),
tokens AS (
  SELECT DISTINCT fetch_id, post_pos, unnest(regexp_split_to_array(""" + ulower("title || ' ' || selftext") + r""", '[ \t\n\x0B\f\r]+')) AS token
  FROM kept_payload_posts),
counts AS (
  SELECT run_day, entity_type, entity_name, count(*) AS n_mentions
  FROM tokens JOIN days USING (fetch_id) JOIN dictionary ON token = """ + ulower("entity_name") + r""" GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_day ORDER BY n_mentions DESC, entity_type, entity_name)::INTEGER AS rank FROM counts)
SELECT r.run_day, r.rank, r.entity_type, r.entity_name, r.n_mentions, p.rank AS prev_rank
FROM ranked r JOIN runs USING (run_day)
LEFT JOIN ranked p ON p.run_day = prev_day AND p.entity_type = r.entity_type AND p.entity_name = r.entity_name
WHERE r.rank <= 10""")
