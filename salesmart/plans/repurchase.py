"""How likely each customer is to buy again soon, learnt from what customers did before.

A customer is described as of a day by how long ago and how often they bought until then.
A logistic regression learns from earlier days, whose following weeks are already known,
which customers bought again.  A forecast made from a day uses nothing dated later.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 90
# Learning looks back this many times, one horizon apart.
LOOKBACKS = 4
FEATURES = ("recency", "tenure", "purchases", "recent", "last_year", "rate")


def customers_as_of(daily: DataFrame, day: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Every customer with a purchase until ``day``: features from purchases until then, and whether one followed.

    ``daily`` holds the purchases (``n``) of each customer_id and sale_date.  ``bought`` is
    1.0 if the customer bought in the ``horizon`` days after ``day``, else 0.0.
    """
    age = F.date_diff(F.lit(day), "sale_date")
    until = lambda days: F.coalesce(F.sum(F.when(age.between(0, days - 1), F.col("n"))), F.lit(0))
    known = daily.where(age >= -horizon).groupBy("customer_id").agg(
        F.min(F.when(age >= 0, age)).alias("since_last"),
        F.max(F.when(age >= 0, age)).alias("since_first"),
        F.coalesce(F.sum(F.when(age >= 0, F.col("n"))), F.lit(0)).alias("count"),
        until(horizon).alias("recent_count"),
        until(365).alias("year_count"),
        F.max(F.when(age < 0, 1.0).otherwise(0.0)).alias("bought"),
    )
    return known.where(F.col("since_last").isNotNull()).select(
        "customer_id",
        F.log1p("since_last").alias("recency"),
        F.log1p("since_first").alias("tenure"),
        F.log1p("count").alias("purchases"),
        F.log1p("recent_count").alias("recent"),
        F.log1p("year_count").alias("last_year"),
        F.log(F.col("count") / (F.col("since_first") + horizon)).alias("rate"),
        "bought",
    )


def forecast(daily: DataFrame, day: dt.date, horizon: int = HORIZON_DAYS) -> tuple[DataFrame, float]:
    """``customers_as_of`` the day with the ``probability`` of buying within the horizon, and the share of buyers learnt from.

    Where the examples hold only buyers or only others, or there are none, everyone gets
    their smoothed share.
    """
    past = [day - dt.timedelta(days=horizon * i) for i in range(1, LOOKBACKS + 1)]
    examples = reduce(DataFrame.unionByName, [customers_as_of(daily, d, horizon) for d in past])
    seen = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bought"), F.lit(0.0)).alias("buyers")).first()
    share = (seen["buyers"] + 1) / (seen["n"] + 2)
    customers = customers_as_of(daily, day, horizon)
    if seen["buyers"] in (0, seen["n"]):
        return customers.withColumn("probability", F.lit(share)), share
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
    model = LogisticRegression(labelCol="bought", regParam=0.001, maxIter=50).fit(assembled)
    odds = sum((F.col(f) * float(w) for f, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return customers.withColumn("probability", 1 / (1 + F.exp(-odds))), share


def forecast_quality(daily: DataFrame, day: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Compare a forecast made one horizon before ``day`` with who bought until ``day``.

    ``ranked_right`` is the share of pairs of a buyer and another customer in which the
    buyer got the higher probability, ties counting half.  ``squared_error`` is the mean
    squared error, and ``usual_error`` that of giving everyone the usual share of buyers.
    """
    scored, share = forecast(daily, day - dt.timedelta(days=horizon), horizon)
    scored = scored.select("bought", "probability").checkpoint()
    figures = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.pow(F.col("probability") - F.col("bought"), 2)).alias("squared_error"),
        F.avg(F.pow(share - F.col("bought"), 2)).alias("usual_error"),
        F.coalesce(F.sum("bought"), F.lit(0.0)).alias("buyers"),
    )
    found = figures.first()
    ranked = None
    if 0 < found["buyers"] < found["customers"]:
        ranked = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="bought", numBins=0).evaluate(scored)
    return figures.select("customers", F.lit(ranked).cast("double").alias("ranked_right"), "squared_error", "usual_error")
