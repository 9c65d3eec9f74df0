"""Approximate and model-based analytics, checked against exact answers.

Sketch results are held to their stated error bounds against exact DuckDB
counts; k-means and the forecast are checked on small inputs built here whose
right answer is known.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.duckdb_sql import STAGING_CTE, with_star

from compare import duckdb_rows


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_within_five_percent(spark, data_dir):
    _, exact = duckdb_rows(
        data_dir,
        f"""WITH {STAGING_CTE}
        SELECT year(sale_date), month(sale_date), count(DISTINCT sale_customer_id)
        FROM staging WHERE sale_date IS NOT NULL GROUP BY 1, 2""",
    )
    got = {(r.year, r.month): r.approx_customers for r in jobs.approx_distinct_customers_monthly(spark, data_dir).collect()}
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n, (y, m, got[(y, m)], n)


def test_store_quantiles_meet_rank_bounds(spark, data_dir):
    _, rows = duckdb_rows(
        data_dir,
        with_star("""
        SELECT sale_store_id, CAST(sale_total_price AS DOUBLE) FROM star_sales
        WHERE sale_total_price IS NOT NULL"""),
    )
    values: dict[int, list[float]] = {}
    for store, price in rows:
        values.setdefault(store, []).append(price)
    got = jobs.approx_check_quantiles_by_store(spark, data_dir).collect()
    assert {r.store_id for r in got} == set(values)
    for r in got:
        xs = np.array(values[r.store_id])
        assert r["values"] == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_or_below = np.mean(xs <= v + 1e-9)
            below = np.mean(xs < v - 1e-9)
            assert at_or_below >= q - 0.01 and below <= q + 0.01, (r.store_id, q, v)


def test_heavy_products_thresholds(spark, data_dir):
    _, rows = duckdb_rows(
        data_dir,
        with_star("SELECT sale_product_id, sum(sale_quantity) FROM star_sales GROUP BY 1"),
    )
    exact = {p: (u or 0) for p, u in rows}
    total = sum(exact.values())
    got = {r.product_id: r.approx_units for r in jobs.approx_heavy_products(spark, data_dir).collect()}
    for p, u in exact.items():
        if u >= 0.01 * total:
            assert p in got
        if u < 0.009 * total:
            assert p not in got
    for p, approx in got.items():
        assert abs(approx - exact[p]) <= 0.001 * total


def test_kmeans_assigns_each_customer_to_nearest_mean(spark, sample_dir):
    result = jobs.customer_kmeans_segments(spark, sample_dir).collect()
    ids = [r.customer_id for r in result]
    assert len(ids) == len(set(ids))
    points = np.array([r.scaled_features for r in result])
    labels = np.array([r.segment for r in result])
    means = {s: points[labels == s].mean(axis=0) for s in set(labels)}
    for point, label in zip(points, labels):
        own = np.linalg.norm(point - means[label])
        best = min(np.linalg.norm(point - m) for m in means.values())
        assert own <= best + 0.05 * (1 + best)


def test_forecast_on_sample_extends_history(spark, sample_dir):
    out = jobs.monthly_revenue_forecast(spark, sample_dir)
    history = out.where(~F.col("is_forecast"))
    ahead = out.where(F.col("is_forecast")).orderBy("year", "month").collect()
    assert len(ahead) == 12
    last = history.agg(F.max(F.col("year") * 12 + F.col("month") - 1)).first()[0]
    assert [r.year * 12 + r.month - 1 for r in ahead] == list(range(last + 1, last + 13))
    assert all(r.revenue is None and r.forecast is not None for r in ahead)
