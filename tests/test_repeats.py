"""Copies and re-sent sales are found without shuffling rows that have none."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators.repeats import split_repeated
from salesmart.plans import staging
from salesmart.schema import PHYSICAL_KEY, RAW_COLUMNS, RAW_SCHEMA


@pytest.fixture(scope="module")
def raw(spark):
    """100 sales of one file; line 7 stands there three times, and line 200 sends the sale of line 9 again."""

    def row(line: int, sale: int) -> dict:
        known = {"source_file": "a.csv", "source_line": line, "id": line, "sale_customer_id": sale}
        return dict.fromkeys(RAW_COLUMNS) | known | {"loaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=line)}

    lines = [(n, n) for n in range(100)] + [(7, 7), (7, 7), (200, 9)]
    return spark.createDataFrame([row(*line) for line in lines], RAW_SCHEMA)


def test_only_rows_that_have_copies_are_shuffled(raw):
    single, copied = split_repeated(raw, PHYSICAL_KEY)
    assert [r.source_line for r in copied.collect()] == [7, 7, 7]
    assert single.count() == 100
    plan = single._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_with_too_many_repeated_keys_every_row_is_looked_through(raw):
    single, copied = split_repeated(raw, PHYSICAL_KEY, most=0)
    assert (single.count(), copied.count()) == (0, 103)


def test_null_keys_stay_together(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), (None, 2), ("a", 1)], "a string, b int")
    single, copied = split_repeated(rows, ["a", "b"])
    assert {(r.a, r.b) for r in copied.collect()} >= {(None, 1)}
    assert single.count() + copied.count() == 4
    zeros = spark.createDataFrame([(0.0,), (-0.0,), (1.0,)], "x float")
    assert split_repeated(zeros, ["x"])[1].count() == 2


def test_each_physical_row_stays_once(raw):
    kept = staging.drop_copies(raw)
    assert kept.columns == list(RAW_COLUMNS)
    assert sorted(r.source_line for r in kept.collect()) == [*range(100), 200]


def test_a_resent_sale_names_its_first_row(raw):
    found = staging.resent_sales(raw).select("source_line", "first_source_line").collect()
    assert [tuple(r) for r in found] == [(200, 9)]
    assert staging.resent_sales(raw.where(F.col("source_line") < 100)).isEmpty()


def test_resent_sales_are_grouped_without_moving_their_content(raw):
    plan = staging.resent_sales(raw)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert dealt and not any("product_description" in line for line in dealt)


def test_a_digest_tells_apart_what_looks_alike(raw):
    """Values that differ only in where they end, or in which column is NULL, are different sales."""
    row = raw.limit(1).drop("store_city", "store_state", "product_price")
    cases = [("ab", "c", 0.0), ("a", "bc", 0.0), ("-", None, 0.0), (None, "-", 0.0), (None, None, 0.0), (None, "", 0.0)]
    values = raw.sparkSession.createDataFrame([*cases, ("ab", "c", -0.0)], "store_city string, store_state string, product_price float")
    found = row.crossJoin(values).select(staging.content_digest().alias("digest"))
    assert (found.count(), found.distinct().count()) == (7, 6)
