"""Podium prediction: the chance that a driver finishes on the podium.

A logistic regression (Spark ML) is trained on results of past seasons and
scores later seasons. Features are known before a race starts: grid slot,
qualifying position, and the driver's and the constructor's podium rates in
earlier seasons of the same championship. The scored race's own finish,
points, status and laps are never used.

Results are deduplicated per (series, season, round, driverId): the row of
the greatest load_id with the greatest points; qualifying per the same key:
the greatest load_id with the smallest position.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.functions.casts import text_int, text_number
from lapforge.plans.reports import RACE, counted_qualifying, with_race

TRAIN_LAST_SEASON = 2024
SCORED_SEASONS = (2025, 2026)
FEATURES = [
    "grid_f",
    "grid_missing",
    "quali_f",
    "quali_missing",
    "pit_lane",
    "driver_prev_rate",
    "driver_prev_races",
    "constructor_prev_rate",
    "constructor_prev_races",
]


def deduplicated_results(results: DataFrame) -> DataFrame:
    """Per (race, driverId): the row of the greatest load_id with the greatest points."""
    r = with_race(results).select(
        *RACE,
        F.col("driverId").alias("driver_id"),
        "load_id",
        F.coalesce(text_number("points"), F.lit(0.0)).alias("points"),
        text_int("position").alias("position"),
        text_int("grid").alias("grid"),
        F.col("constructorId").alias("constructor_id"),
    )
    best = F.min(
        F.struct(
            (-F.col("load_id")).alias("k1"),
            (-F.col("points")).alias("k2"),
            F.col("position").isNull().alias("k3"),
            "position",
            "grid",
            "constructor_id",
        )
    )
    return r.groupBy(*RACE, "driver_id").agg(best.alias("b")).select(
        *RACE, "driver_id", "b.position", "b.grid", "b.constructor_id"
    )


def _prior_rates(df: DataFrame, who: str) -> DataFrame:
    """Podium rate and race count of ``who`` in earlier seasons of the same
    series, per (series, season, who)."""
    per_season = df.where(F.col(who).isNotNull()).groupBy("series", "season", who).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")
    )
    w = Window.partitionBy("series", who).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_season.select(
        "series",
        "season",
        who,
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("prev_n"),
        F.coalesce(F.sum("p").over(w), F.lit(0)).alias("prev_p"),
    )
    return prior


def features(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per deduplicated result with its label and pre-race features."""
    r = deduplicated_results(results)
    r = r.withColumn("label", F.when(F.col("position").between(1, 3), 1.0).otherwise(0.0))
    q = counted_qualifying(qualifying).select(*RACE, "driver_id", F.col("position").alias("quali"))
    r = r.join(q, RACE + ["driver_id"], "left")
    d = _prior_rates(r, "driver_id")
    c = _prior_rates(r, "constructor_id")
    r = r.join(d, ["series", "season", "driver_id"], "left").select(
        *r.columns, F.col("prev_n").alias("d_n"), F.col("prev_p").alias("d_p")
    )
    r = r.join(c, ["series", "season", "constructor_id"], "left").select(
        *r.columns, F.col("prev_n").alias("c_n"), F.col("prev_p").alias("c_p")
    )
    # smoothed rates: one pseudo-race at a neutral 3/20 podium share
    prior = 0.15
    return r.select(
        *RACE,
        "driver_id",
        "label",
        "position",
        F.coalesce(F.col("grid").cast("double"), F.lit(25.0)).alias("grid_f"),
        F.col("grid").isNull().cast("double").alias("grid_missing"),
        F.coalesce(F.col("quali").cast("double"), F.lit(25.0)).alias("quali_f"),
        F.col("quali").isNull().cast("double").alias("quali_missing"),
        (F.col("grid") == 0).cast("double").alias("pit_lane_raw"),
        ((F.coalesce("d_p", F.lit(0)) + prior) / (F.coalesce("d_n", F.lit(0)) + 1.0)).alias("driver_prev_rate"),
        F.log1p(F.coalesce("d_n", F.lit(0)).cast("double")).alias("driver_prev_races"),
        ((F.coalesce("c_p", F.lit(0)) + prior) / (F.coalesce("c_n", F.lit(0)) + 1.0)).alias("constructor_prev_rate"),
        F.log1p(F.coalesce("c_n", F.lit(0)).cast("double")).alias("constructor_prev_races"),
    ).withColumn("pit_lane", F.coalesce("pit_lane_raw", F.lit(0.0))).drop("pit_lane_raw")


def train(feats: DataFrame, last_season: int = TRAIN_LAST_SEASON) -> PipelineModel:
    """Fit the model on seasons up to ``last_season``."""
    train_rows = feats.where(F.col("season") <= last_season)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    return pipe.fit(train_rows)


def score(model: PipelineModel, feats: DataFrame, seasons=SCORED_SEASONS) -> DataFrame:
    """p_podium for every result of the scored seasons."""
    rows = feats.where(F.col("season").isin(list(seasons)))
    return model.transform(rows).select(
        *RACE, "driver_id", vector_to_array("probability")[1].alias("p_podium")
    )


def podium_prediction(
    spark: SparkSession, results: DataFrame, qualifying: DataFrame, model_dir: str,
    last_season: int = TRAIN_LAST_SEASON, seasons=SCORED_SEASONS,
) -> DataFrame:
    """Train, store the model with its training seasons, and score.

    The feature table is written once under ``model_dir`` and read back, so
    the scaler fit, the model fit and the scoring read stored rows instead of
    recomputing the de-duplication, joins and windows behind them.
    """
    features(results, qualifying).write.mode("errorifexists").parquet(f"{model_dir}/features")
    feats = spark.read.parquet(f"{model_dir}/features")
    model = train(feats, last_season)
    model.save(f"{model_dir}/model")
    trained = [r[0] for r in feats.where(F.col("season") <= last_season).select("season").distinct().orderBy("season").collect()]
    meta = {"training_seasons": trained, "scored_seasons": list(seasons), "features": FEATURES}
    spark.createDataFrame([(json.dumps(meta),)], "value string").write.mode("errorifexists").text(f"{model_dir}/meta")
    return score(PipelineModel.load(f"{model_dir}/model"), feats, seasons)
