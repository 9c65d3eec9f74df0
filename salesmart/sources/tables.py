"""Reading the raw input tables, stored as Parquet files named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw wide sale rows with the declared 53-column schema (never inferred)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "pet_sales_raw"))
