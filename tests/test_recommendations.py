"""Recommendations: every customer gets new products, and hidden purchases are found."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.plans import recommendations


def check(bought, found, k):
    """Each customer has ``k`` products never bought, or all that are left, best first."""
    owned, products, lists = {}, set(), {}
    for c, p in bought:
        owned.setdefault(c, set()).add(p)
        products.add(p)
    for r in found:
        lists.setdefault(r.customer_id, []).append((r.rank, -r.score, r.product_id))
    for customer, mine in owned.items():
        rows = sorted(lists.get(customer, []))
        assert [rank for rank, _, _ in rows] == list(range(1, min(k, len(products - mine)) + 1))
        assert not mine & {p for _, _, p in rows}
        assert len({p for _, _, p in rows}) == len(rows)
        assert [row[1:] for row in rows] == sorted(row[1:] for row in rows)


@pytest.mark.parametrize("head", [3, 500])
def test_lists_are_complete(spark, monkeypatch, head):
    monkeypatch.setattr(recommendations, "RANKING_HEAD", head)
    rng = np.random.default_rng(1)
    pairs = {(int(c), int(p)) for c, p in zip(rng.integers(0, 60, 900), rng.zipf(1.5, 900) % 40)}
    pairs |= {(99, p) for _, p in pairs}  # one customer has everything
    pairs |= {(98, p) for _, p in sorted(pairs)[:30]}
    table = spark.createDataFrame(sorted(pairs), "customer_id long, product_id long")
    check(pairs, recommendations.recommend(table, 10).collect(), 10)


def test_shared_tastes_are_found(spark):
    """Two kinds of buyers share no product: hidden purchases must come from their own half."""
    rng = np.random.default_rng(2)
    rows = []
    for customer in range(200):
        for at, product in enumerate(rng.permutation(40)[:12]):
            rows.append((customer, int(product) + 100 * (customer % 2), at))
    sales = spark.createDataFrame(rows, "customer_id long, product_id long, at long")
    rate = recommendations.hit_rate(sales, ["at"]).first()
    assert rate.tested == 200
    assert rate.hit_rate > 1.5 * rate.random_rate


def test_only_first_purchases_are_hidden(spark):
    rows = [(1, 10, 1), (1, 11, 2), (2, 10, 1), (2, 10, 5), (3, 12, 1)]
    sales = spark.createDataFrame(rows, "customer_id long, product_id long, at long")
    assert {tuple(r) for r in recommendations.last_new_purchases(sales, ["at"]).collect()} == {(1, 11), (3, 12)}


def test_no_sales(spark):
    none = spark.createDataFrame([], "customer_id long, product_id long, at long")
    assert recommendations.recommend(none.select("customer_id", "product_id")).count() == 0
    assert recommendations.hit_rate(none, ["at"]).first().tested == 0
