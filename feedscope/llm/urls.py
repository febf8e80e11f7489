"""URL filtering with rules and a tree of path templates per host.

Rules judge the urls they fit.  The others are judged by what is known of urls built
like them: paths are turned into templates, level by level from the root.  Segments
that vary (ids, dates, slugs) become wildcards, and sibling branches whose labelled
urls are blocked at the same rate become one branch.  A template is rejected when the
smoothed share of blocked urls among its labelled ones says so.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.shared import landed
from feedscope.operators.joins import bounded_broadcast
from feedscope.sources.tables import read_table

# Levels of a template; deeper parts of a path are one last segment.
LEVELS = 6
# A segment with a smaller share of its parent's urls is taken for a value, not a name.
LEAST_SHARE = 0.02
# Standard errors within which two branches count as blocked alike.
SIMILAR = 2.0
# Weight and blocked share of the assumption that every template starts from.
PRIOR_WEIGHT, PRIOR_BLOCKED = 2.0, 0.2
WILDCARD, MERGED = "*", "+"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as (``size``, ``rule``, ``verdict``), or null.

    The rules travel in the plan, so this is for lists of up to some thousands.
    """
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array_compact(F.array(*fits)))


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``host``, ``path``, ``blocked`` and ``labelled`` (0 or 1)."""
    segments = F.split(F.regexp_replace("path", r"^/+|/+$", ""), "/+", LEVELS)
    urls = (urls.withColumn("segments", F.when(F.length(F.regexp_replace("path", "/", "")) > 0, segments)
                            .otherwise(F.array().cast("array<string>")))
            .withColumn("template", F.lit("")))
    deepest = urls.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(deepest):
        named = F.get("segments", F.lit(level))
        # Segments with digits are values at once, so they are not even counted one by one.
        urls = urls.withColumn("segment", F.when(named.rlike("[0-9]"), WILDCARD).otherwise(named))
        branch = ["host", "template", "segment"]
        children = (urls.where("segment IS NOT NULL").groupBy(*branch)
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("blocked").alias("b"), F.sum("labelled").alias("m")))
        known = (F.col("m") > 0) & (F.col("segment") != WILDCARD)
        parents = children.groupBy("host", "template").agg(
            F.sum("n").alias("all_n"), F.sum(F.when(known, F.col("b"))).alias("all_b"),
            F.sum(F.when(known, F.col("m"))).alias("all_m"), F.count_if(known).alias("siblings"))
        rate = F.col("all_b") / F.col("all_m")
        error = F.sqrt(rate * (1 - rate) / F.col("m"))
        alike = known & (F.col("siblings") > 1) & (F.abs(F.col("b") / F.col("m") - rate) <= SIMILAR * error)
        step = (F.when(F.col("n") < LEAST_SHARE * F.col("all_n"), WILDCARD).when(alike, MERGED)
                .otherwise(F.col("segment")))
        steps = children.join(parents, ["host", "template"]).select(*branch, step.alias("step"))
        urls = (urls.join(bounded_broadcast(steps), branch, "left")
                .withColumn("template", F.when(F.col("step").isNotNull(), F.concat("template", F.lit("/"), "step"))
                            .otherwise(F.col("template")))
                .drop("segment", "step"))
        urls = landed(urls, "url-templates")
    return urls.drop("segments")


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Allow or block every url, by the longest fitting rule or else by its template.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  Returns a row
    per row: ``page_id``, ``host``, ``path``, ``rule`` (null when none fits),
    ``verdict``, ``template`` and ``blocked_share`` (smoothed, of the template).  A
    null url or one without ``://`` has an empty host and path.  A template without
    labelled urls is allowed.  Repeated rows count as often as they occur.
    """
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    urls = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("fit", rule)
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("judged"),
                    F.coalesce((F.col("fit.verdict") == "block").cast("int"), F.lit(0)).alias("blocked"),
                    F.col("fit").isNotNull().cast("int").alias("labelled")))
    urls = path_templates(landed(urls, "urls"))
    share = (F.sum("blocked") + PRIOR_WEIGHT * PRIOR_BLOCKED) / (F.sum("labelled") + PRIOR_WEIGHT)
    shares = urls.groupBy("host", "template").agg(share.alias("blocked_share"))
    verdict = F.coalesce("judged", F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow"))
    return (urls.join(bounded_broadcast(shares), ["host", "template"])
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]))
