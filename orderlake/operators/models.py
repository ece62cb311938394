"""Learned analyses: customer segments, revenue forecasts, return scores, anomalous days, recommendations.

All models are ``pyspark.ml`` estimators fitted on DataFrames, so training
runs on executors: k-means and logistic regression iterate over partitioned
feature rows, ALS factorizes a block-partitioned interaction matrix. Features
are pre-aggregated first (one row per customer, per day, or per customer and
product), so the walk-in account is one feature row, not a tenth of the log.
Seeds are fixed, so reruns give the same models.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import as_date_literal, report_date
from orderlake.operators.best_products import best_products
from orderlake.operators.ordering import with_global_position
from orderlake.operators.trends import daily_totals

SEED = 42


def customer_features(fact: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per customer: recency, frequency, spend, tenure and active days as of ``as_of``."""
    day = report_date("order_date")
    rows = fact.filter(F.col("customer_id").isNotNull())
    per_customer = rows.groupBy("customer_id").agg(
        F.max(day).alias("_last"), F.min(day).alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("monetary"),
        F.count_distinct(day).alias("active_days"),
    )
    as_of_day = as_date_literal(as_of)
    return per_customer.select(
        "customer_id",
        F.datediff(as_of_day, "_last").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        "monetary",
        F.datediff(as_of_day, "_first").cast("double").alias("tenure_days"),
        F.col("active_days").cast("double").alias("active_days"),
    )


def _scaled_vector(cols: list[str]) -> list:
    """Imputation of missing values, then assembly and standard scaling."""
    imputed = [f"_{c}_i" for c in cols]
    return [
        Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
    ]


def customer_segments(fact: DataFrame, as_of: dt.date | str | None, k: int = 4) -> DataFrame:
    """k-means segments on recency, log frequency and log spend.

    Segments are renumbered by mean spend, so segment 0 is the most valuable.
    """
    feats = customer_features(fact, as_of).select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.log1p("frequency").alias("_log_frequency"), F.log1p(F.greatest("monetary", F.lit(0.0))).alias("_log_spend"))
    stages = _scaled_vector(["recency_days", "_log_frequency", "_log_spend"])
    stages.append(KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="_cluster"))
    clustered = Pipeline(stages=stages).fit(feats).transform(feats)
    # One row per cluster: a tiny ranking.
    order = (clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
             .select("_cluster", (F.row_number().over(Window.orderBy(F.col("_spend").desc(), "_cluster")) - 1)
                     .cast("int").alias("segment")))
    return (clustered.join(F.broadcast(order), "_cluster")
            .select("customer_id", "recency_days", "frequency", "monetary", "segment"))


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    return df.select("*", F.datediff("report_date", F.lit(origin)).cast("double").alias("_t"),
                     (F.dayofweek("report_date") - 1).cast("double").alias("_dow"),
                     (F.month("report_date") - 1).cast("double").alias("_month"))


def forecast_daily_revenue(fact: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Revenue, cost and profit forecasts for the ``horizon_days`` after the last day.

    One linear model per measure on a trend plus day-of-week and month
    effects, fitted to the daily totals (days without orders count as zero).
    """
    spark = fact.sparkSession
    days = daily_totals(fact).select("report_date", *[F.col(m).cast("double").alias(m)
                                                      for m in ("revenue", "cost", "profit")])
    bounds = days.agg(F.min("report_date"), F.max("report_date")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], "report_date date, revenue double, cost double, profit double")
    first, last = bounds
    spine = spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("report_date"))
    history = _calendar_features(spine.join(days, "report_date", "left").na.fill(0.0), first)
    future = _calendar_features(
        spark.range(1, horizon_days + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("report_date")),
        first)
    encode = [OneHotEncoder(inputCols=["_dow", "_month"], outputCols=["_dow_v", "_month_v"], dropLast=True,
                            handleInvalid="keep"),
              VectorAssembler(inputCols=["_t", "_dow_v", "_month_v"], outputCol="features")]
    out = future
    for measure in ("revenue", "cost", "profit"):
        model = Pipeline(stages=encode + [LinearRegression(labelCol=measure, featuresCol="features",
                                                           predictionCol=f"_{measure}", regParam=0.01)]).fit(history)
        out = model.transform(out).drop("_dow_v", "_month_v", "features")
    return out.select("report_date", F.col("_revenue").alias("revenue"), F.col("_cost").alias("cost"),
                      F.col("_profit").alias("profit"))


RETURN_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days", "active_days"]


def _return_training(fact: DataFrame, cutoff: dt.date, window_days: int) -> DataFrame:
    """Features as of ``cutoff`` and whether the customer ordered in the next window."""
    day = report_date("order_date")
    before = fact.filter(day <= F.lit(cutoff))
    after = (fact.filter((day > F.lit(cutoff)) & (day <= F.lit(cutoff + dt.timedelta(days=window_days))))
             .filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
             .withColumn("label", F.lit(1.0)))
    return (customer_features(before, cutoff).join(after, "customer_id", "left")
            .na.fill({"label": 0.0}))


def return_model(fact: DataFrame, cutoff: dt.date, window_days: int = 90):
    """A logistic model of ordering within ``window_days`` after ``cutoff``."""
    train = _return_training(fact, cutoff, window_days)
    stages = _scaled_vector(RETURN_FEATURES) + [
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
    return Pipeline(stages=stages).fit(train)


def predict_customer_return(fact: DataFrame, window_days: int = 90) -> DataFrame:
    """Each customer's probability of ordering within ``window_days`` after the last day.

    Trained on the history up to ``window_days`` before the last day, labelled
    by what happened in the following ``window_days``; scored on features as
    of the last day.
    """
    last = fact.agg(F.max(report_date("order_date"))).first()[0]
    if last is None:
        return fact.sparkSession.createDataFrame(
            [], "customer_id string, recency_days double, frequency double, monetary double, return_probability double")
    model = return_model(fact, last - dt.timedelta(days=window_days), window_days)
    scored = model.transform(customer_features(fact, last))
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         vector_to_array("probability")[1].alias("return_probability"))


def detect_anomalous_days(fact: DataFrame, weeks: int = 8, threshold: float = 3.0, min_weeks: int = 4) -> DataFrame:
    """Days whose orders, revenue or profit stray from the same weekday's recent history.

    The baseline of a day is the mean and standard deviation of the same
    weekday over the previous ``weeks`` weeks (days without orders count as
    zero). A day is flagged when any measure is more than ``threshold``
    standard deviations away, given at least ``min_weeks`` weeks of history.
    """
    spark = fact.sparkSession
    days = daily_totals(fact).select("report_date", F.col("orders").cast("double").alias("orders"),
                                     F.col("revenue").cast("double").alias("revenue"),
                                     F.col("profit").cast("double").alias("profit"))
    bounds = days.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("report_date"))
    filled = spine.join(days, "report_date", "left").na.fill(0.0)
    # Per weekday, ordered by date: about one row per week, so each window is small.
    history = Window.partitionBy(F.dayofweek("report_date")).orderBy("report_date").rowsBetween(-weeks, -1)
    cols, flags = [], []
    for m in ("orders", "revenue", "profit"):
        mean, std = F.avg(m).over(history), F.stddev_samp(m).over(history)
        cols += [mean.alias(f"expected_{m}"), F.try_divide(F.col(m) - mean, F.nullif(std, F.lit(0.0))).alias(f"z_{m}")]
        flags.append(f"z_{m}")
    scored = filled.select("report_date", "orders", "revenue", "profit", *cols,
                           F.count(F.lit(1)).over(history).alias("_weeks"))
    anomalous = F.greatest(*[F.abs(F.col(z)) > threshold for z in flags])
    return scored.withColumn("is_anomaly", F.coalesce(anomalous & (F.col("_weeks") >= min_weeks), F.lit(False))) \
        .drop("_weeks")


def recommend_products(fact: DataFrame, k: int = 5, rank: int = 10) -> DataFrame:
    """Top ``k`` products per customer from implicit-feedback ALS on purchase counts.

    Customers and products get dense integer ids from distributed global
    positions (no driver-side label index), the model factorizes the
    customer-product count matrix, and ``best_products`` finds each
    customer's top ``k`` in blocks.
    """
    pairs = (fact.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("purchases")))
    customers = with_global_position(pairs.select("customer_id").distinct(), [F.col("customer_id").asc()]) \
        .select("customer_id", (F.col("_position") - 1).cast("int").alias("_user"))
    products = with_global_position(pairs.select("product_id").distinct(), [F.col("product_id").asc()]) \
        .select("product_id", (F.col("_position") - 1).cast("int").alias("_item"))
    ratings = pairs.join(customers, "customer_id").join(products, "product_id")
    als = ALS(userCol="_user", itemCol="_item", ratingCol="purchases", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.1, alpha=10.0, seed=SEED, coldStartStrategy="drop", checkpointInterval=5)
    model = als.fit(ratings)
    return (best_products(model.userFactors, model.itemFactors, k, rank)
            .join(customers, "_user").join(products, "_item")
            .select("customer_id", (F.col("_pos") + 1).cast("int").alias("rank"), "product_id",
                    F.col("rating").cast("double").alias("score")))
