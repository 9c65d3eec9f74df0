"""The seller mart agrees with a brute-force pandas aggregation of the star it reads."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from salesmart import jobs


def brute_force(sellers: pd.DataFrame, sales: pd.DataFrame) -> dict[int, tuple]:
    out = {}
    for row in sellers.itertuples(index=False):
        mine = sales[sales["sale_seller_id"] == row.seller_id]
        count = len(mine)
        revenue = float(mine["sale_total_price"].astype("float64").sum()) if count else 0.0
        out[row.seller_id] = [
            count,
            int(mine["sale_quantity"].fillna(0).sum()),
            revenue,
            revenue / count if count else None,
            int(mine["sale_customer_id"].nunique()),
            row.country,
        ]
    by_country = {}
    for values in out.values():
        key = values[5] if isinstance(values[5], str) else None
        by_country[key] = by_country.get(key, 0.0) + values[2]
    return {
        k: (v[0], v[1], v[2], v[3], v[4], by_country[v[5] if isinstance(v[5], str) else None])
        for k, v in out.items()
    }


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["odd_dir", "tiny_dir"])
def test_seller_mart_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sellers = jobs.star_sellers(spark, data_dir).toPandas()
    sales = jobs.star_sales(spark, data_dir).toPandas()
    expected = brute_force(sellers, sales)
    got = jobs.mart_sellers(spark, data_dir).collect()
    assert len(got) == len(expected) == len(sellers)
    for r in got:
        count, units, revenue, avg_check, served, country_revenue = expected[r.seller_id]
        assert (r.sales_count, r.units, r.customers_served) == (count, units, served)
        assert close(r.revenue, revenue) and close(r.avg_check, avg_check)
        assert close(r.country_revenue, country_revenue)
