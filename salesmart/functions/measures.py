"""Shared aggregate expressions of the sales reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sales_count() -> Column:
    return F.count(F.lit(1)).alias("sales_count")


def units(zero_when_empty: bool = True) -> Column:
    total = F.sum("sale_quantity").cast("bigint")
    return (F.coalesce(total, F.lit(0).cast("bigint")) if zero_when_empty else total).alias(
        "units"
    )


def revenue(zero_when_empty: bool = True) -> Column:
    """Sum of the stored sale totals as double; never recomputed from price."""
    total = F.sum(F.col("sale_total_price").cast("double"))
    return (F.coalesce(total, F.lit(0.0)) if zero_when_empty else total).alias("revenue")


def totals(zero_when_empty: bool = True) -> list[Column]:
    """sales_count, units and revenue of a group of facts."""
    return [sales_count(), units(zero_when_empty), revenue(zero_when_empty)]


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is NULL or 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def change(current: str | Column, previous: str | Column) -> Column:
    """Relative change (current - previous) / previous; NULL when previous is NULL or 0."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.try_divide(cur - prev, prev)


def pearson(x: str, y: str) -> Column:
    """Pearson correlation that is NULL (not an error) for constant or too few points."""
    return F.try_divide(
        F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)
    ).alias("correlation")
