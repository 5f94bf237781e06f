"""Learned models over the current high-volume trips, trained with Spark ML.

Training and scoring run as distributed Spark ML jobs: the regressions are
least-squares fits over one-hot encoded zones, hours and licences, solved
from one aggregated pass of sufficient statistics, and k-means trains from
per-partition sums; no trip rows are gathered on the driver. The regression
jobs hold out the later load dates as a test set and report the test error
next to a trivial baseline; every job saves its fitted model in a store named
after the job, where later jobs find the latest one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.trips import col, hour_start
from starfold.operators.versions import (current_version, new_version, publish_version,
                                         store_path, write_version)
from starfold.session import scratch_path
from starfold.sources.landing import read_current

TEST_FROM = "2023-03-01"


def _rmse(pred: DataFrame, label: str, prediction: str) -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))


def evaluate_regression(model: PipelineModel, train: DataFrame, test: DataFrame,
                        label: str) -> DataFrame:
    """One row: train/test sizes, test RMSE, and RMSE of predicting the training mean."""
    mean = train.agg(F.avg(label)).first()[0]
    scored = model.transform(test)
    return scored.agg(
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        _rmse(scored, label, "prediction").alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col(label), 2))).alias("baseline_rmse"))


def _zone_labels():
    """Pickup and drop-off zone ids as category labels; indexing them keeps the
    one-hot width equal to the number of zones seen, whatever the id values."""
    return [col("PULocationID").cast("string").alias("pu"), col("DOLocationID").cast("string").alias("do")]


def _split(df: DataFrame):
    cut = F.lit(TEST_FROM).cast("date")
    return df.where(col("load_date") < cut), df.where(col("load_date") >= cut)


def save_model(spark: SparkSession, tables_dir: str, name: str, model: PipelineModel) -> None:
    """Saves a fitted model as the latest one of its name."""
    store = store_path(spark, tables_dir, name)
    path = new_version(store)
    model.save(path)
    publish_version(spark, store, path)


def load_model(spark: SparkSession, tables_dir: str, name: str) -> PipelineModel:
    """The latest saved model of a job; an error if it never saved one."""
    path = current_version(spark, store_path(spark, tables_dir, name))
    if path is None:
        raise FileNotFoundError(f"no saved model '{name}': run the job of that name first")
    return PipelineModel.load(path)


def _fare_features() -> list:
    return [col("trip_miles"), col("trip_time"), *_zone_labels(),
            F.coalesce(col("hvfhs_license_num"), F.lit("NULL")).alias("licence"),
            F.hour("pickup_datetime").alias("hour")]


def _has_fare_inputs():
    return (col("base_passenger_fare").between(0, 500) & col("trip_miles").isNotNull()
            & col("trip_time").isNotNull())


def fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the base passenger fare from distance, duration, zones, licence and hour."""
    data = read_current(spark, tables_dir, "hv_trips").where(_has_fare_inputs()).select(
        "load_date", *_fare_features(), F.col("base_passenger_fare").alias("label"))
    train, test = _split(data)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["licence", "pu", "do"], outputCols=["licence_idx", "pu_idx", "do_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["licence_idx", "hour", "pu_idx", "do_idx"],
                      outputCols=["licence_vec", "hour_vec", "pu_vec", "do_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["trip_miles", "trip_time", "licence_vec", "hour_vec",
                                   "pu_vec", "do_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                         regParam=1e-4),
    ])
    model = pipeline.fit(train)
    save_model(spark, tables_dir, "fare_model", model)
    return evaluate_regression(model, train, test, "label")


def fare_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the saved fare model on new trips, per pickup zone and licence.

    Nothing is trained here. The scored trips are saved with ``prediction`` and
    ``residual`` (fare minus prediction). Trips without the model's inputs count
    only in ``trips``; unknown zones and licences are scored as such.
    """
    new = _split(read_current(spark, tables_dir, "hv_trips"))[1]
    scored = load_model(spark, tables_dir, "fare_model").transform(
        new.where(_has_fare_inputs()).select(
            "load_date", "pickup_datetime", "PULocationID", "DOLocationID", "hvfhs_license_num",
            F.col("base_passenger_fare").alias("fare"), *_fare_features()))
    scored = write_version(scored.select(
        "load_date", "pickup_datetime", "PULocationID", "DOLocationID", "hvfhs_license_num",
        "trip_miles", "trip_time", "fare", "prediction",
        (F.col("fare") - F.col("prediction")).alias("residual")),
        store_path(spark, tables_dir, "scored_fares"))
    group = [col("PULocationID").alias("pu_location_id"), col("hvfhs_license_num").alias("licence")]
    unscored = new.where(~F.coalesce(_has_fare_inputs(), F.lit(False))).select(
        *group, F.lit(None).cast("double").alias("fare"),
        F.lit(None).cast("double").alias("residual"))
    return (scored.select(*group, "fare", "residual").unionByName(unscored)
            .groupBy("pu_location_id", "licence")
            .agg(F.count("*").alias("trips"), F.count("residual").alias("scored_trips"),
                 F.avg("fare").alias("mean_fare"), F.avg("residual").alias("mean_residual"),
                 F.sqrt(F.avg(F.pow("residual", F.lit(2)))).alias("rmse")))


def trip_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict trip duration from distance, zones, pickup hour and weekday."""
    hv = read_current(spark, tables_dir, "hv_trips").where(
        col("trip_time").between(1, 20000) & col("trip_miles").between(0, 200))
    data = hv.select("load_date", "trip_miles", *_zone_labels(),
                     F.hour("pickup_datetime").alias("hour"),
                     F.dayofweek("pickup_datetime").alias("weekday"),
                     F.col("trip_time").cast("double").alias("label"))
    train, test = _split(data)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["pu", "do"], outputCols=["pu_idx", "do_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["hour", "weekday", "pu_idx", "do_idx"],
                      outputCols=["hour_vec", "weekday_vec", "pu_vec", "do_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["trip_miles", "hour_vec", "weekday_vec", "pu_vec", "do_vec"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                         regParam=1e-4),
    ])
    model = pipeline.fit(train)
    save_model(spark, tables_dir, "trip_time_model", model)
    return evaluate_regression(model, train, test, "label")


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Pickups per zone and hour (hours without trips are absent)."""
    return trips.groupBy(col("PULocationID").alias("pu_location_id"),
                         hour_start(col("pickup_datetime")).alias("hour_start")).agg(
        F.count(F.lit(1)).cast("double").alias("trips"))


def zone_demand_forecast(spark: SparkSession, tables_dir: str, cutoff: str = "2023-03-18",
                         horizon_end: str = "2023-03-31 23:00:00",
                         weekly_fade: float = 0.8) -> DataFrame:
    """Forecast hourly pickups per zone after ``cutoff`` from all hours before it.

    The model is a seasonal median: for every zone, weekday and hour of day,
    the weighted median count of that hour over all earlier weeks, hours without
    trips counting as 0. A week weighs ``weekly_fade`` times the week after it.
    A median keeps sparse zones at their usual zero and busy zones at their
    typical level, which is what an absolute-error target rewards. The profile
    table is saved as the model; the forecast has one row per zone with earlier
    trips and hour of the horizon.
    """
    hv = read_current(spark, tables_dir, "hv_trips")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    counts = hourly_pickups(hv.where(col("pickup_datetime") < cut))
    zones = counts.select("pu_location_id").distinct()
    slot = ["pu_location_id", "dow", "hod"]
    weeks_ago = F.floor((F.datediff(cut, F.col("hour_start")) - 1) / 7)
    weighed = counts.select("pu_location_id", F.dayofweek("hour_start").alias("dow"),
                            F.hour("hour_start").alias("hod"), "trips",
                            F.pow(F.lit(weekly_fade), weeks_ago).alias("weight"))
    # The largest count that hours with half of all weight reach: that of every week
    # with any trips at all. A slot has one row per week.
    weeks = weighed.select("weight").distinct().agg(F.sum("weight")).first()[0] or 0.0
    reached = F.sum("weight").over(Window.partitionBy(*slot).orderBy(F.desc("trips")))
    model = (weighed.withColumn("reached", reached)
             .where(F.col("reached") >= 0.5 * weeks)
             .groupBy(*slot).agg(F.max("trips").alias("median_trips")))
    model_path = scratch_path(spark, "zone_demand_model")
    model.write.mode("overwrite").parquet(model_path)
    model = spark.read.parquet(model_path)
    hours = F.explode(F.sequence(cut, F.lit(horizon_end).cast("timestamp_ntz"),
                                 F.expr("INTERVAL 1 HOUR")))
    grid = zones.select("pu_location_id", hours.alias("hour_start"))
    grid = grid.withColumn("dow", F.dayofweek("hour_start")).withColumn("hod", F.hour("hour_start"))
    out = grid.join(model, ["pu_location_id", "dow", "hod"], "left")
    return out.select("pu_location_id", "hour_start",
                      F.coalesce(F.col("median_trips"), F.lit(0.0)).alias("predicted_trips"))


def trip_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Cluster current trips into ``k`` behaviour segments (k-means on scaled
    distance, duration, fare and pickup hour); one row per segment with its size
    and average profile. The fitted pipeline is saved."""
    hv = read_current(spark, tables_dir, "hv_trips").where(
        col("trip_miles").isNotNull() & col("trip_time").isNotNull()
        & col("base_passenger_fare").isNotNull())
    data = hv.select("trip_miles", "trip_time", "base_passenger_fare",
                     F.hour("pickup_datetime").cast("double").alias("hour"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["trip_miles", "trip_time", "base_passenger_fare", "hour"],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=7, maxIter=30),
    ])
    model = pipeline.fit(data)
    save_model(spark, tables_dir, "trip_segments_model", model)
    scored = model.transform(data)
    out = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_miles").alias("avg_miles"),
        F.avg("trip_time").alias("avg_trip_time"), F.avg("base_passenger_fare").alias("avg_fare"),
        F.avg("hour").alias("avg_hour"))
    total = F.sum("trips").over(Window.partitionBy())
    return out.withColumn("share", F.col("trips") / total).select(
        F.col("segment").cast("int"), "trips", "share", "avg_miles", "avg_trip_time", "avg_fare",
        "avg_hour")
