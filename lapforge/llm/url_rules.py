"""Judging URLs by given rules, and by token combinations mined from judged URLs.

Given rules name a host and a path. URLs that no rule fits are judged by
association rules: frequent combinations of host and path tokens that go with
one verdict among the labelled URLs. An inverted index from tokens to mined
rules finds those that a URL meets. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import saved, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


SITE_RULES = (
    HostRule("block", "net"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def given_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits, as (size, rule, verdict); null if none does."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct labels of the host and words of the path, each marked with its part; numbers say nothing."""
    marked = F.concat(
        F.transform(F.split(host, "[.:@-]"), lambda x: F.concat(F.lit("host "), x)),
        F.transform(F.split(F.translate(path, UPPER, LOWER), "[^a-z]+"), lambda x: F.concat(F.lit("path "), x)),
    )
    return F.array_sort(F.array_distinct(F.filter(marked, lambda x: F.length(x) > 5)))


def mine_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.7) -> DataFrame:
    """Token combinations that go with a verdict: antecedent, verdict, confidence, support.

    ``labelled`` has ``tokens`` and ``verdict``. A combination must occur in a
    ``support`` share of its rows, which bounds the number of rules whatever
    the number of rows.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    verdict = F.col("consequent")[0]
    return model.associationRules.where(verdict.startswith("verdict ") & ~F.exists("antecedent", lambda x: x.startswith("verdict "))).select(
        "antecedent", F.substring_index(verdict, " ", -1).alias("verdict"), "confidence", "support"
    )


def judge_urls(pages: DataFrame, rules: Sequence[HostRule] = SITE_RULES, default: str = "allow", support: float = 0.01, confidence: float = 0.7) -> DataFrame:
    """Host, path, rule and verdict of every page's url.

    ``pages`` needs page_id and url; other columns are ignored. The URLs that a
    given rule fits are the labels to learn from. The most confident mined rule
    judges the others, ties going to more support, more tokens and the first in
    order; ``default`` holds where none applies. A null url, or one without
    ``://``, has an empty host and path.
    """
    host, path = url_host(F.col("url").cast("string")), url_path(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.select("*", given_rule(F.col("host"), F.col("path"), rules).alias("given"), url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    labelled = parts.where("given is not null").select("tokens", "given.verdict")
    if labelled.isEmpty():
        return parts.select("page_id", "host", "path", "given.rule", F.lit(default).alias("verdict"))
    mined = saved(mine_rules(labelled, support, confidence).withColumn("number", F.monotonically_increasing_id()), "url-rules")
    index = mined.select("number", F.size("antecedent").alias("needed"), F.explode("antecedent").alias("token"))
    # at most (tokens of a url / support) tokens are frequent, so this list stays small
    known = [r["token"] for r in index.select("token").distinct().orderBy("token").collect()]
    known = F.array(*map(F.lit, known)).cast("array<string>")
    parts = parts.withColumn("profile", F.when(F.col("given").isNull(), F.array_join(F.array_intersect("tokens", known), "\n")))
    profiles = parts.where("profile != ''").select("profile").distinct()
    met = profiles.select("profile", F.explode(F.split("profile", "\n")).alias("token")).join(index, "token")
    met = met.groupBy("profile", "number", "needed").count().where(F.col("count") == F.col("needed")).join(mined, "number")
    best = F.max_by("verdict", F.struct("confidence", "support", "needed", F.array_join("antecedent", "\n"), "verdict"))
    verdicts = met.groupBy("profile").agg(best.alias("mined"))
    return parts.join(verdicts, "profile", "left").select(
        "page_id", "host", "path", "given.rule", F.coalesce("given.verdict", "mined", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the site rules and what they teach."""
    return judge_urls(table(spark, folder, "pages"))
