"""Publishing staging and star tables to a relational database and reading them back.

The star goes to the database dimensions first and the fact last, so a reader
that joins the fact to its dimensions never finds a key the dimensions lack.
Every table is replaced, so reruns are safe.  Counts written and read back are
compared; a difference raises instead of being reported as success.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.sources.jdbc import JdbcTarget, read_all, read_ranges, write_table

log = logging.getLogger(__name__)

# Dimensions before the fact.
STAR_PUBLISH_ORDER = (
    "star_customers",
    "star_sellers",
    "star_products",
    "star_stores",
    "star_suppliers",
    "star_dates",
    "star_sales",
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_read", T.LongType()),
    ]
)


class CountMismatch(RuntimeError):
    """Raised when a table read back holds a different number of rows than written."""


def staging_round_trip(
    spark: SparkSession,
    staging: DataFrame,
    target: JdbcTarget,
    table: str = "staging",
    range_column: str = "source_line",
    partitions: int = 16,
) -> DataFrame:
    """Write the staging rows to ``table``, then read the whole table back in ranges."""
    written = write_table(staging, target, table, range_column)
    back = read_ranges(spark, target, table, range_column, written.low, written.high, partitions)
    back = back.select(*staging.columns)
    rows_read = back.count()
    log.info("%s: wrote %s rows, read %s rows back", table, written.rows, rows_read)
    if rows_read != written.rows:
        raise CountMismatch(f"{table}: wrote {written.rows} rows, read {rows_read}")
    return back


def publish_star(spark: SparkSession, tables: dict[str, DataFrame], target: JdbcTarget) -> DataFrame:
    """Replace the seven star tables in the database; one row of counts per table."""
    counts = []
    for name in STAR_PUBLISH_ORDER:
        written = write_table(tables[name], target, name)
        rows_read = read_all(spark, target, name).count()
        log.info("%s: wrote %s rows, read %s rows back", name, written.rows, rows_read)
        if rows_read != written.rows:
            raise CountMismatch(f"{name}: wrote {written.rows} rows, read {rows_read}")
        counts.append((name, written.rows, rows_read))
    return spark.createDataFrame(counts, COUNTS_SCHEMA)
