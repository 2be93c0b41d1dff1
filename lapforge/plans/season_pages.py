"""Season results fetched page by page, each row landed exactly once.

Two tables keep the progress: the pages stored so far, and the landed rows, which
name the page they came from. Every page is written by one task into one file,
which appears whole or not at all. So after a stop at any point, the next run
fetches only the pages that are not stored, and lands only those not landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapforge.sources.tables import path_exists

PAGE = ["series", "season", "offset"]
# answers requests (series, season, offset) with the season's total and the page's rows
Fetch = Callable[[DataFrame], DataFrame]


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def ingest_season_pages(spark: SparkSession, root: str, seasons: DataFrame, fetch: Fetch, row: T.StructType, page_size: int = 100) -> DataFrame:
    """Land all results of ``seasons`` (series, season) under ``root`` and return them.

    ``fetch`` takes a DataFrame of requests (series, season, offset) and returns
    them with ``total``, the number of rows that the season has, and ``rows``, an
    array of at most ``page_size`` of them. ``row`` is the type of one row. Totals
    are known from answers only, so the first pages come first.
    """
    answer = T.StructType([
        T.StructField("series", T.StringType()), T.StructField("season", T.StringType()), T.StructField("offset", T.LongType()),
        T.StructField("total", T.LongType()), T.StructField("rows", T.ArrayType(row)),
    ])
    pages, landing = f"{root}/season-pages", f"{root}/season-results"

    def store(requests: DataFrame) -> None:
        missing = requests.join(_stored(spark, pages, answer).select(*PAGE), PAGE, "left_anti")
        fetch(missing).select(*answer.names).write.mode("append").parquet(pages)

    store(seasons.select("series", "season").distinct().withColumn("offset", F.lit(0).cast("bigint")))
    totals = _stored(spark, pages, answer).where("offset = 0").select("series", "season", "total")
    later = F.explode(F.sequence(F.lit(page_size).cast("bigint"), F.col("total") - 1, F.lit(page_size).cast("bigint")))
    store(totals.where(F.col("total") > page_size).select("series", "season", later.alias("offset")))

    landed = T.StructType([T.StructField("page", T.StructType(answer.fields[:3])), T.StructField("row", row)])
    done = _stored(spark, landing, landed).select("page.*").distinct()
    new = _stored(spark, pages, answer).join(done, PAGE, "left_anti")
    new.select(F.struct(*PAGE).alias("page"), F.explode("rows").alias("row")).write.mode("append").parquet(landing)
    return _stored(spark, landing, landed).select("row.*")


def incomplete_seasons(spark: SparkSession, root: str, row: T.StructType) -> DataFrame:
    """Seasons whose landed rows differ from the advertised total: series, season, total and landed."""
    page = T.StructType([T.StructField("series", T.StringType()), T.StructField("season", T.StringType()), T.StructField("offset", T.LongType())])
    pages = _stored(spark, f"{root}/season-pages", T.StructType([*page.fields, T.StructField("total", T.LongType())]))
    landed = _stored(spark, f"{root}/season-results", T.StructType([T.StructField("page", page)])).groupBy("page.series", "page.season").agg(F.count("*").alias("landed"))
    # the newest answer is not known, so the largest total counts
    wanted = pages.groupBy("series", "season").agg(F.max("total").alias("total"))
    both = wanted.join(landed, ["series", "season"], "left").withColumn("landed", F.coalesce("landed", F.lit(0)))
    return both.where("landed != total")
