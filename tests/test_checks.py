"""Integrity checks: zero on correct builds, exact counts on planted faults."""

from __future__ import annotations

from collections import Counter

import pytest

from salesmart import jobs
from salesmart.operators.integrity import (
    check_foreign_key,
    check_foreign_keys,
    check_not_null,
    check_primary_key,
    check_unique,
)


@pytest.fixture(scope="module")
def odd_model(spark, odd_dir):
    return jobs._all_tables(spark, odd_dir)


def test_correct_builds_have_no_violations(spark, odd_dir):
    for name in ("check_primary_keys", "check_unique_values", "check_foreign_keys", "check_not_null"):
        rows = getattr(jobs, name)(spark, odd_dir).collect()
        assert rows, name
        assert {r.violations for r in rows} == {0}, name
        assert len({(r.table_name, r.rule) for r in rows}) == len(rows), name


def test_foreign_keys_cover_fact_and_snowflake_ids(spark, odd_dir):
    rules = {(r.table_name, r.rule) for r in jobs.check_foreign_keys(spark, odd_dir).collect()}
    fact = {rule for table, rule in rules if table == "star_sales"}
    assert len(fact) == 6
    assert any(table.startswith("d_") for table, _ in rules)


def test_snowflake_decodes_to_the_star(spark, odd_dir):
    rows = jobs.snow_star_consistency(spark, odd_dir).collect()
    assert {r.table_name for r in rows} == {
        "star_customers", "star_sellers", "star_stores", "star_suppliers", "star_products", "star_sales"
    }
    for r in rows:
        assert r.mismatched == 0 and r.rows_star == r.rows_snow, r


def test_primary_key_counts_duplicates_and_nulls(spark):
    keys = [1, 2, 2, 3, 3, 3, None, None]
    df = spark.createDataFrame([(k,) for k in keys], "id int")
    counts = Counter(keys)
    expected = sum(n if k is None else n - 1 for k, n in counts.items())
    assert check_primary_key(df, "t", "id").first().violations == expected == 5


def test_unique_exempts_nulls(spark):
    values = ["a", "a", "A", "b ", "b", None, None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    expected = sum(n - 1 for v, n in Counter(values).items() if v is not None)
    assert check_unique(df, "t", "v").first().violations == expected == 1


def test_foreign_key_counts_each_orphan_row(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    refs = [1, 2, 7, 7, None, 9]
    child = spark.createDataFrame([(r,) for r in refs], "ref long")
    parent_ids = {1, 2}
    expected = sum(1 for r in refs if r is not None and r not in parent_ids)
    result = check_foreign_key(child, "c", "ref", parent, "id").first()
    assert (result.rule, result.violations) == ("foreign_key:ref", expected) == ("foreign_key:ref", 3)


def test_planted_orphan_in_a_stored_fact_is_found(spark, odd_model):
    star, _, _ = odd_model
    sale = star.sales.limit(1).withColumn("sale_customer_id", star.sales["sale_customer_id"] * 0 - 1)
    planted = star.sales.unionByName(sale)
    result = check_foreign_key(planted, "star_sales", "sale_customer_id", star.customers, "customer_id").first()
    assert result.violations == 1


def test_not_null_counts_per_column(spark):
    rows = [(1, None), (None, None), (3, "x")]
    df = spark.createDataFrame(rows, "a int, b string")
    got = {r.rule: r.violations for r in check_not_null(df, "t", ["a", "b"]).collect()}
    assert got == {"not_null:a": 1, "not_null:b": 2}


def test_batched_foreign_keys_match_brute_force(spark):
    parents = {"p": [1, 2, 2, 3], "q": [10, 20]}
    # child table -> column -> values; each column refers to one parent
    children = {"a": {"to_p": [1, 4, 4, None, 3]}, "b": {"to_q": [10, 20, 20]}, "c": {"to_p": [5, 1, None], "to_q": [30, None, 10]}}
    refs = [("a", "to_p", "p"), ("b", "to_q", "q"), ("c", "to_p", "p"), ("c", "to_q", "q")]
    parent_frames = {n: spark.createDataFrame([(v,) for v in vs], "k long") for n, vs in parents.items()}
    child_frames = {
        n: spark.createDataFrame(list(zip(*cols.values())), ", ".join(f"{c} long" for c in cols))
        for n, cols in children.items()
    }
    got = {
        (r.table_name, r.rule): r.violations
        for r in check_foreign_keys(
            (child_frames[t], t, col, parent_frames[p], "k") for t, col, p in refs
        ).collect()
    }
    expected = {
        (t, f"foreign_key:{col}"): sum(1 for v in children[t][col] if v is not None and v not in parents[p])
        for t, col, p in refs
    }
    assert got == expected
    assert expected == {("a", "foreign_key:to_p"): 2, ("b", "foreign_key:to_q"): 0, ("c", "foreign_key:to_p"): 1, ("c", "foreign_key:to_q"): 1}
