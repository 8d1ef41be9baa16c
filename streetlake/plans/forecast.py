"""Speeds of later readings, predicted from earlier ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.operators.latest import first_per_key
from streetlake.plans.common import rows
from streetlake.plans.enrichment import LOOKBACK_US, latest_weather
from streetlake.session import new_run_dir, written

READING_ORDER = ["timestamp", "partition", "offset"]


def last_fifth(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``readings`` in order of time, split before their last fifth (rounded down).

    Counts by minute tell in which minute the split lies, so only that minute's readings are sorted.
    """
    minute = F.date_trunc("minute", "timestamp")
    counts = readings.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("n")).orderBy("minute").collect()
    learned = sum(r.n for r in counts) - sum(r.n for r in counts) // 5
    for r in counts:
        if learned <= r.n:
            last = readings.where(minute == F.lit(r.minute)).orderBy(*READING_ORDER).offset(learned - 1).select(*READING_ORDER).first()
            end = F.struct(F.lit(last.timestamp).alias("timestamp"), F.lit(last.partition).alias("partition"), F.lit(last.offset).alias("offset"))
            order = F.struct("timestamp", "partition", F.col("offset").cast("long").alias("offset"))
            end = end.cast("struct<timestamp:timestamp,partition:int,offset:bigint>")
            return readings.where(order <= end), readings.where(order > end)
        learned -= r.n
    return readings, readings.limit(0)


def _described(readings: DataFrame) -> DataFrame:
    """What a prediction may use: hour of day, kind of vehicle, direction and weather."""
    def known(text: Column) -> Column:
        return F.coalesce(F.nullif(F.lower(F.trim(text)), F.lit("")), F.lit("unknown"))

    return readings.withColumn("hour", F.hour("timestamp")).withColumn(
        "kind", known(F.regexp_extract(F.lower(F.trim("deviceId")), "^[a-z]+", 0))).withColumn(
        "heading", known(F.col("direction"))).withColumn("sky", known(F.col("weatherCondition")))


def learn_speeds(readings: DataFrame, max_iter: int = 50) -> PipelineModel:
    """A robust linear model of the speed by hour, vehicle kind, direction and weather; impossible speeds are left out."""
    texts = ["kind", "heading", "sky"]
    index = StringIndexer(inputCols=texts, outputCols=[f"{c}_index" for c in texts], handleInvalid="keep")
    flags = OneHotEncoder(inputCols=["hour", *index.getOutputCols()], outputCols=[f"{c}_flags" for c in ("hour", *texts)], handleInvalid="keep")
    join = VectorAssembler(inputCols=flags.getOutputCols(), outputCol="features")
    fit = LinearRegression(loss="huber", labelCol="speed", predictionCol="predicted_speed", regParam=0.01, maxIter=max_iter)
    return Pipeline(stages=[index, flags, join, fit]).fit(_described(readings.where("speed BETWEEN 0 AND 200")))


def predict_vehicle_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted speed of the last fifth of the vehicle readings, by a model of those before.

    The model is saved for later use, and its mean absolute error is written beside that of always answering the median.
    """
    copies = ["record_time", "partition", "offset"]
    read = rows(spark, tables_dir, "vehicle", keep=("key", "timestamp", "partition", "offset"), fields=("deviceId", "timestamp", "speed", "direction"))
    first = first_per_key(read, ["key"], copies, ["partition", "offset", "deviceId", "timestamp", "speed", "direction"]).drop("key")
    weather = rows(spark, tables_dir, "weather", keep=(), fields=("id", "deviceId", "timestamp", "temperature", "weatherCondition"))
    readings = written(spark, latest_weather(first.where("timestamp IS NOT NULL AND speed IS NOT NULL"), weather, LOOKBACK_US), "speed-readings")
    learned, asked = last_fifth(readings)
    columns = ["partition", "offset", "deviceId", "timestamp", "speed"]
    if asked.isEmpty():
        return asked.select(*columns, F.lit(0.0).alias("predicted_speed"))

    folder = new_run_dir(spark, "speed-model")
    median = F.lit(learned.agg(F.percentile_approx("speed", 0.5, 10000)).first()[0])
    if learned.where("speed BETWEEN 0 AND 200").isEmpty():
        return asked.select(*columns, median.alias("predicted_speed"))
    learn_speeds(learned).write().save(f"{folder}/model")
    predicted = PipelineModel.load(f"{folder}/model").transform(_described(asked)).select(*columns, "predicted_speed")
    predicted.write.parquet(f"{folder}/predictions")
    predicted = spark.read.parquet(f"{folder}/predictions")
    predicted.where("speed BETWEEN 0 AND 200").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.abs(F.col("speed") - F.col("predicted_speed"))).alias("model_error"),
        F.avg(F.abs(F.col("speed") - median)).alias("median_error")).write.parquet(f"{folder}/errors")
    return predicted
