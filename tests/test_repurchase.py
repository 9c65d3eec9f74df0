"""The repurchase forecast: better than chance on later purchases, and blind to what comes after its day."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import repurchase
from salesmart.workspace import TableStore, job_root

DAY = dt.date(2024, 6, 30)
SCHEMA = "customer_id long, sale_date date, n long"


@pytest.fixture(scope="module")
def daily(spark):
    """Made-up purchases: each customer has a constant rate of their own."""
    rng = np.random.default_rng(5)
    rows = []
    for customer in range(600):
        days = np.flatnonzero(rng.random(1000) < 10 ** rng.uniform(-3.5, -1))
        rows += [(customer, DAY - dt.timedelta(days=int(d)), 1) for d in days]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


def test_forecast_beats_chance_on_later_purchases(daily):
    found = repurchase.forecast_quality(daily, DAY).first()
    assert found.customers > 400
    assert found.ranked_right > 0.8
    assert found.squared_error < 0.8 * found.usual_error


def test_later_purchases_do_not_change_a_forecast(daily):
    day = DAY - dt.timedelta(days=200)
    scores = lambda rows: {r.customer_id: r.probability for r in repurchase.forecast(rows, day)[0].collect()}
    early = scores(daily.where(F.col("sale_date") <= F.lit(day)))
    late = scores(daily)
    assert early.keys() == late.keys()
    assert all(early[c] == pytest.approx(late[c], abs=1e-6) for c in early)
    buyers = daily.where(F.col("sale_date") <= F.lit(day)).select("customer_id").distinct().count()
    assert len(early) == buyers


def test_few_purchases_give_everyone_the_same_chance(spark):
    one = spark.createDataFrame([(1, DAY, 2), (2, DAY, 1)], SCHEMA)
    assert {r.probability for r in repurchase.forecast(one, DAY)[0].collect()} == {0.5}
    assert repurchase.forecast_quality(one, DAY).first().ranked_right is None


def test_job_covers_every_customer_with_sales(spark, odd_dir):
    found = jobs.customer_repurchase_forecast(spark, odd_dir).collect()
    sold = jobs.star_sales(spark, odd_dir).select("sale_customer_id").distinct().collect()
    assert sorted(r.customer_id for r in found) == sorted(r[0] for r in sold)
    assert all(0 <= r.probability <= 1 for r in found)
    assert TableStore(spark, job_root(spark, "repurchase")).read("quality").count() == 1
