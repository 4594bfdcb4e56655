"""Models learned from staging: location hotspots, a delay classifier and a
per-district volume forecast. All training runs distributed in Spark MLlib
or as grouped DataFrame aggregations; nothing is collected to the driver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions import micros_between, sunday_zero_dow
from sirenflow.functions.points import parse_stored_point
from sirenflow.plans.models import as_date
from sirenflow.schema import DELAY_THRESHOLD_SECONDS


def incident_hotspot_clusters(staging: DataFrame, k: int = 8, seed: int = 7,
                              max_iter: int = 30) -> DataFrame:
    """Group point locations into `k` hotspots with k-means (k-means|| start).

    Returns one row per hotspot: its centre, units and distinct incidents.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    kind, lon, lat = parse_stored_point(F.col("point"))
    pts = staging.select("incident_number", lon.alias("lon"), lat.alias("lat")).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull())
    feats = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="hotspot").fit(feats)
    assigned = model.transform(feats)
    return assigned.groupBy("hotspot").agg(
        F.avg("lon").alias("center_lon"), F.avg("lat").alias("center_lat"),
        F.count(F.lit(1)).alias("units"), F.count_distinct("incident_number").alias("incidents"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
    ).withColumn("hotspot", F.col("hotspot").cast("int"))


CLASSIFIER_FEATURES = ["supervisor_district", "battalion", "station_area", "hour", "weekday"]


def delayed_response_training_rows(staging: DataFrame) -> DataFrame:
    us = micros_between("alarm_dttm", "arrival_dttm")
    rows = staging.where(us.isNotNull()).select(
        "id",
        F.coalesce("supervisor_district", F.lit("?")).alias("supervisor_district"),
        F.coalesce("battalion", F.lit("?")).alias("battalion"),
        F.coalesce("station_area", F.lit("?")).alias("station_area"),
        F.hour("alarm_dttm").cast("string").alias("hour"),
        sunday_zero_dow("alarm_dttm").cast("string").alias("weekday"),
        (us > DELAY_THRESHOLD_SECONDS * 1_000_000).cast("double").alias("label"))
    # A hash of the id decides the split, so it is stable across runs.
    return rows.withColumn("_holdout", (F.abs(F.xxhash64("id")) % 5) == 0)


def delayed_response_classifier(staging: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Logistic regression on one-hot district, battalion, station, hour and weekday.

    Trains on 80% of responses (split by a hash of the id) and reports
    held-out metrics next to the majority-class baseline, as (metric, value).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    rows = delayed_response_training_rows(staging)
    train, test = rows.where(~F.col("_holdout")), rows.where(F.col("_holdout"))
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CLASSIFIER_FEATURES]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CLASSIFIER_FEATURES],
                        outputCols=[f"{c}_v" for c in CLASSIFIER_FEATURES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CLASSIFIER_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    model = Pipeline(stages=[*idx, ohe, vec, lr]).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    m = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("positive_rate")).collect()[0]
    train_rate = train.agg(F.avg("label")).collect()[0][0] or 0.0
    baseline = (m["positive_rate"] if train_rate >= 0.5 else 1 - m["positive_rate"]) if m["n"] else None
    spark = staging.sparkSession
    return spark.createDataFrame(
        [("holdout_rows", float(m["n"])), ("accuracy", m["accuracy"]),
         ("majority_baseline_accuracy", baseline), ("auc", float(auc)),
         ("holdout_positive_rate", m["positive_rate"])],
        "metric string, value double")


def daily_volume_forecast(staging: DataFrame, as_of=None, horizon: int = 14,
                          half_life_weeks: float = 2.0) -> DataFrame:
    """Forecast daily units per district for `horizon` days after `as_of`.

    Seasonal mean: each forecast day takes the mean of the same weekday over
    the whole history up to `as_of` (days without incidents count as zero).
    A day weighs half as much for every `half_life_weeks` it lies back. Returns (supervisor_district, day, forecast_units,
    history_days).
    """
    end = as_date(as_of)
    rows = staging.where(F.col("incident_date").isNotNull() & F.col("supervisor_district").isNotNull())
    day = F.col("incident_date").cast("date")
    daily = rows.where(day <= F.lit(str(end)).cast("date")) \
        .groupBy("supervisor_district", day.alias("day")).agg(F.count(F.lit(1)).alias("units"))
    districts = rows.select("supervisor_district").distinct()
    first = daily.agg(F.min("day")).first()[0] or end
    hist_days = districts.select("supervisor_district", F.explode(F.sequence(
        F.lit(str(first)).cast("date"), F.lit(str(end)).cast("date"))).alias("day"))
    filled = hist_days.join(daily, ["supervisor_district", "day"], "left").withColumn(
        "units", F.coalesce("units", F.lit(0)))
    age = F.date_diff(F.lit(str(end)).cast("date"), "day")
    weight = F.pow(F.lit(0.5), age / (7 * half_life_weeks))
    by_dow = filled.groupBy("supervisor_district", sunday_zero_dow("day").alias("dow")).agg(
        (F.sum(weight * F.col("units")) / F.sum(weight)).alias("forecast_units"), F.count(F.lit(1)).alias("history_days"))
    future = districts.select("supervisor_district", F.explode(F.sequence(
        F.lit(str(end + dt.timedelta(days=1))).cast("date"),
        F.lit(str(end + dt.timedelta(days=horizon))).cast("date"))).alias("day"))
    out = future.withColumn("dow", sunday_zero_dow("day")).join(by_dow, ["supervisor_district", "dow"], "left")
    return out.select("supervisor_district", "day",
                      F.round(F.coalesce("forecast_units", F.lit(0.0)), 3).alias("forecast_units"),
                      F.coalesce("history_days", F.lit(0)).cast("int").alias("history_days"))

