"""Models trained on the trip table with Spark ML.

Features are built with DataFrame expressions; fitting runs as distributed
Spark jobs (Spark ML, or one aggregation of sufficient statistics for the
least-squares fit).  Only fitted coefficients and fixed-size statistics come
back to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import geo
from tidewater.operators import joins
from tidewater.operators import rides as ride_ops
from tidewater.operators.fares import current_fares
from tidewater.session import materialize
from tidewater.tables import read_table

# Pickup zones: blocks of 25 x 25 grid cells, so zone one-hot vectors stay small.
ZONE_CELLS = 25
OUTSIDE = "outside"
MAX_TRAIN_DURATION_S = 36_000


def _zone(lon: str, lat: str):
    x = F.floor(geo.grid_x(lon) / ZONE_CELLS)
    y = F.floor(geo.grid_y(lat) / ZONE_CELLS)
    return F.concat_ws(":", x.cast("string"), y.cast("string"))


def _holdout(ride_id: str = "ride_id"):
    """Deterministic 20 % test split by ride id."""
    return F.when(F.pmod(F.xxhash64(ride_id), F.lit(5)) == 0, F.lit("test")).otherwise(F.lit("train"))


def fare_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS fit total_fare ~ duration_min + tolls over completed rides with a fare.

    One distributed pass aggregates the sufficient statistics (count, sums and
    cross products); the 3 x 3 centred normal equations are then solved on the
    driver, whose input has a fixed size whatever the data.  r2 comes from the
    same statistics, so the fit needs no second pass.
    """
    trips = joins.trip_facts(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "fares"))
    train = trips.where(
        F.col("total_fare").isNotNull()
        & F.col("tolls").isNotNull()
        & F.col("duration_s").between(0, MAX_TRAIN_DURATION_S)
    ).select(
        (F.col("duration_s") / 60.0).alias("a"),
        F.col("tolls").cast("double").alias("b"),
        F.col("total_fare").cast("double").alias("y"),
    )
    cols = ["a", "b", "y"]
    sums = [F.sum(c).alias(f"s_{c}") for c in cols]
    prods = [F.sum(F.col(p) * F.col(q)).alias(f"s_{p}{q}") for i, p in enumerate(cols) for q in cols[i:]]
    s = train.agg(F.count(F.lit(1)).alias("n"), *sums, *prods).first().asDict()
    n = s["n"]
    schema = T.StructType(
        [
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coef_duration_min", T.DoubleType()),
            T.StructField("coef_tolls", T.DoubleType()),
            T.StructField("r2", T.DoubleType()),
            T.StructField("n", T.LongType()),
        ]
    )
    if not n:
        return spark.createDataFrame([(None, None, None, None, 0)], schema)
    mean = {c: s[f"s_{c}"] / n for c in cols}

    def centred(p: str, q: str) -> float:
        key = f"s_{p}{q}" if f"s_{p}{q}" in s else f"s_{q}{p}"
        return s[key] - n * mean[p] * mean[q]

    xtx = np.array([[centred("a", "a"), centred("a", "b")], [centred("a", "b"), centred("b", "b")]])
    xty = np.array([centred("a", "y"), centred("b", "y")])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    intercept = mean["y"] - beta[0] * mean["a"] - beta[1] * mean["b"]
    syy = centred("y", "y")
    rss = syy - float(beta @ xty)
    r2 = 1.0 - rss / syy if syy else None
    row = (float(intercept), float(beta[0]), float(beta[1]), None if r2 is None else float(r2), int(n))
    return spark.createDataFrame([row], schema)


def _ride_profile(rides: DataFrame) -> DataFrame:
    """One row per ride with a timed START: its first START's time, place and passengers, and whether and when it ended.

    Rides that start outside the city box get ``outside`` as their cell and zone.  Everything the models need from
    the ride feed comes from this single pass.
    """
    timed_start = F.col("is_start") & F.col("start_time").isNotNull()
    inside = geo.in_city_box("start_lon", "start_lat")
    cell = F.when(inside, geo.grid_cell("start_lon", "start_lat").cast("string"))
    start = F.struct(
        "start_time",
        F.coalesce(cell, F.lit(OUTSIDE)).alias("cell"),
        F.coalesce(F.when(inside, _zone("start_lon", "start_lat")), F.lit(OUTSIDE)).alias("zone"),
        F.coalesce(F.col("passenger_cnt").cast("double"), F.lit(1.0)).alias("passengers"),
    )
    return (
        rides.groupBy("ride_id")
        .agg(
            F.min(F.when(timed_start, start)).alias("start"),
            F.max(F.when(~F.col("is_start"), F.col("end_time"))).alias("last_end"),
            F.coalesce(F.max(~F.col("is_start")), F.lit(False)).alias("has_end"),
        )
        .where(F.col("start").isNotNull())
        .select(
            "ride_id",
            "start.*",
            "has_end",
            F.hour("start.start_time").cast("string").alias("hour"),
            ride_ops.seconds_between(F.col("last_end"), F.col("start.start_time")).alias("duration_s"),
            _holdout().alias("split"),
        )
    )


def _trains(duration: str) -> Column:
    """Rows to learn from: the training split, without rides of an impossible duration."""
    return (F.col("split") == "train") & F.col(duration).between(0, MAX_TRAIN_DURATION_S)


# Hashed one-hot space for categorical features: no fitting pass, fixed width.
HASHED_FEATURES = 1 << 12
HASHED_CELLS = 1 << 14


def _categorical(cols: list[str], width: int = HASHED_FEATURES) -> list:
    """Hash categorical columns into one sparse one-hot vector ``cats`` (no pass over the data to fit)."""
    return [FeatureHasher(inputCols=cols, categoricalCols=cols, outputCol="cats", numFeatures=width)]


def tip_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a ride is tipped, from payment type, hour, duration and pickup zone.

    Trained by logistic regression on the training split; every completed ride
    with a fare is scored.  A missing or negative duration counts as 0, one of
    more than ten hours as ten.  Columns: ride_id, split, tipped (the observed
    label), p_tip and predicted.
    """
    fares = current_fares(read_table(spark, data_dir, "fares")).select("ride_id", "payment_type", "tip")
    completed = _ride_profile(read_table(spark, data_dir, "ride_events")).where("has_end")
    counted = F.least(F.greatest("duration_s", F.lit(0.0)), F.lit(float(MAX_TRAIN_DURATION_S)))
    feats = completed.join(fares, "ride_id").select(
        "ride_id", "split", "hour", "zone", "duration_s",
        F.upper(F.trim(F.coalesce("payment_type", F.lit("UNKNOWN")))).alias("payment"),
        (counted / 60.0).alias("duration_min"),
        F.when(F.col("tip") > 0, 1.0).otherwise(0.0).alias("tipped"),
    ).transform(materialize)
    stages = _categorical(["payment", "hour", "zone"]) + [
        VectorAssembler(inputCols=["cats", "duration_min"], outputCol="features"),
        LogisticRegression(labelCol="tipped", featuresCol="features", regParam=0.01, maxIter=20),
    ]
    model = Pipeline(stages=stages).fit(feats.where(_trains("duration_s")))
    return model.transform(feats).select(
        "ride_id",
        "split",
        F.col("tipped").cast("int").alias("tipped"),
        vector_to_array("probability")[1].alias("p_tip"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration at a ride's START from start cell, hour of day and passengers.

    A linear model on hashed cell, zone (which speaks for cells seen rarely)
    and hour plus passengers, trained on the training split of completed
    rides.  Every ride with a timed START is scored: ride_id, split,
    predicted_s and, when known, actual_s.
    """
    labelled = _ride_profile(read_table(spark, data_dir, "ride_events")).select(
        "ride_id", "cell", "zone", "hour", "passengers", "split", F.col("duration_s").alias("actual_s")
    ).transform(materialize)
    # Without standardisation the penalty holds back rare cells most, so they follow their zone.
    regression = LinearRegression(
        featuresCol="features", labelCol="actual_s", regParam=0.02, standardization=False, maxIter=20, solver="l-bfgs"
    )
    stages = _categorical(["cell", "zone", "hour"], HASHED_CELLS) + [
        VectorAssembler(inputCols=["cats", "passengers"], outputCol="features"),
        regression,
    ]
    model = Pipeline(stages=stages).fit(labelled.where(_trains("actual_s")))
    return model.transform(labelled).select(
        "ride_id", "split", F.col("prediction").alias("predicted_s"), "actual_s"
    )


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 12, seed: int = 7) -> DataFrame:
    """k-means hotspots of START points inside the box: cluster, centre and size."""
    points = (
        ride_ops.cleanse(read_table(spark, data_dir, "ride_events"))
        .where(F.col("is_start"))
        .select(F.col("start_lon").cast("double").alias("lon"), F.col("start_lat").cast("double").alias("lat"))
    )
    assembled = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points).transform(materialize)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40).fit(assembled)
    assigned = model.transform(assembled)
    return assigned.groupBy("cluster").agg(
        F.avg("lon").alias("center_lon"),
        F.avg("lat").alias("center_lat"),
        F.count(F.lit(1)).alias("pickups"),
    )
