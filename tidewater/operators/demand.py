"""Forecast of rides starting in each grid cell, hour by hour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

FEATURES = ["log_yesterday", "log_same_hour", "log_expected"]


def demand_history(pickups: DataFrame, until: date) -> DataFrame:
    """cell, day, hour, rides and features for every cell with rides, from the second day of ``pickups`` to ``until``.

    ``pickups`` has cell, hour_start and pickups, the rides that start there.  A day's features come from the days
    before it alone: the same hour of yesterday, the mean of that hour over all earlier days, and what the cell's daily
    rides and the city's spread over the day lead one to expect.  Hours without rides count as zero.  The table has one row per cell, day and hour, a
    number that the grid bounds.
    """
    counts = pickups.select("cell", F.to_date("hour_start").alias("day"), F.hour("hour_start").alias("hour"), F.col("pickups").alias("rides"))
    first = counts.agg(F.min("day")).first()[0] or until
    days = F.explode(F.sequence(F.lit(first), F.lit(until))).alias("day")
    slots = counts.select("cell").distinct().select("cell", days).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    rows = slots.join(counts, ["cell", "day", "hour"], "left").na.fill(0, ["rides"])

    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    city = rows.groupBy("day", "hour").agg(F.sum("rides").alias("rides")).withColumn("so_far", F.sum("rides").over(earlier("hour")))
    city = city.select("day", "hour", (F.col("so_far") / F.sum("so_far").over(Window.partitionBy("day"))).alias("share"))

    daily = rows.groupBy("cell", "day").agg(F.sum("rides").alias("rides"))
    daily = daily.select("cell", "day", F.avg("rides").over(earlier("cell")).alias("per_day"))
    features = (
        rows.withColumns({
            "yesterday": F.lag("rides").over(Window.partitionBy("cell", "hour").orderBy("day")),
            "same_hour": F.avg("rides").over(earlier("cell", "hour")),
        })
        .join(daily, ["cell", "day"])
        .join(city, ["day", "hour"])
        .where(F.col("day") > F.lit(first))
    )
    expected = F.col("per_day") * F.coalesce("share", F.lit(1 / 24))
    return features.select(
        "cell", "day", "hour", F.col("rides").cast("double").alias("rides"), F.col("yesterday").cast("double").alias("yesterday"),
        F.log(F.col("yesterday") + 0.1).alias("log_yesterday"), F.log(F.col("same_hour") + 0.1).alias("log_same_hour"),
        F.log(expected + 0.001).alias("log_expected"),
    )


def fit_demand(history: DataFrame) -> PipelineModel:
    """A Poisson regression of an hour's rides on its features.

    Hours with the same features, to a twentieth, count as one weighted row with their mean, which gives nearly the
    same fit.  So the regression's passes run over a small table, however many cells and days there are.
    """
    alike = history.groupBy(*[(F.round(F.col(name) * 20) / 20).alias(name) for name in FEATURES])
    rows = materialize(alike.agg(F.avg("rides").alias("rides"), F.count(F.lit(1)).cast("double").alias("hours")))
    regression = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="rides", weightCol="hours", predictionCol="forecast", regParam=1e-3, maxIter=25
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows)


def forecast_day(pickups: DataFrame, day: date | None) -> DataFrame:
    """cell, hour_start and forecast for all hours of ``day``, learned from the days before it.

    Needs rides on two earlier days at least; without a day there is no forecast.
    """
    if day is None:
        return pickups.select("cell", "hour_start", F.lit(0.0).alias("forecast")).where("false")
    history = materialize(demand_history(pickups.where(F.col("hour_start") < F.lit(day)), day))
    model = fit_demand(history.where(F.col("day") < F.lit(day)))
    start = F.timestamp_seconds(F.unix_date("day") * 86_400 + F.col("hour") * 3600)
    return model.transform(history.where(F.col("day") == F.lit(day))).select("cell", start.alias("hour_start"), "forecast")


def next_day(pickups: DataFrame) -> date | None:
    """The day after the last one with rides; null without rides."""
    last = pickups.agg(F.max(F.to_date("hour_start"))).first()[0]
    return last and last + timedelta(days=1)
