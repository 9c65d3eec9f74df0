"""Date helpers: calendar parts and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date layouts accepted in exported files, tried in this order.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy")


def with_date_parts(df: DataFrame, column: str) -> DataFrame:
    """Add day of month, month and calendar year of ``column`` as ints."""
    return df.withColumns(
        {
            "day": F.dayofmonth(column).cast("int"),
            "month": F.month(column).cast("int"),
            "year": F.year(column).cast("int"),
        }
    )


def month_index(year: str = "year", month: str = "month") -> Column:
    """Months since year 0, so that calendar neighbours differ by exactly 1."""
    return F.col(year) * 12 + F.col(month) - 1


def parse_date(text: Column) -> Column:
    """First of the accepted layouts that parses; NULL when none does."""
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])
