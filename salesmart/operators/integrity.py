"""Table constraints as queries: each check returns (table_name, rule, violations).

Parquet tables enforce no keys, so primary keys, unique values, references and
required columns are verified after writing.  Every check is one aggregation (or
one anti join), and the results of many checks are combined with ``unionByName``
into a single job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ("table_name", "rule", "violations")


def _result(df: DataFrame, table: str, rule: str, violations: F.Column) -> DataFrame:
    return df.agg(F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """NULL keys, plus k - 1 for every key value held by k > 1 rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    bad = F.sum(F.when(F.col(key).isNull(), F.col("_k")).otherwise(F.col("_k") - 1))
    return _result(counts, table, "primary_key", bad)


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """k - 1 for every non-NULL value held by k > 1 rows; NULLs are exempt."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_k"))
    return _result(counts, table, f"unique:{column}", F.sum(F.col("_k") - 1))


def check_foreign_key(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Child rows whose non-NULL reference has no parent; NULL references pass."""
    return _result(_orphans(child, column, parent, parent_key), table, f"foreign_key:{column}", F.count(F.lit(1)))


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL reference that no parent key matches.

    Repeated parent keys cannot change an anti join, so the parent side is not
    made distinct first (that would cost a shuffle per check).
    """
    refs = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_ref"))
    keys = parent.select(F.col(parent_key).alias("_ref"))
    return refs.join(keys, "_ref", "left_anti")


def check_foreign_keys(references: Iterable[tuple[DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Many reference checks in one job, one result row per (child table, column).

    ``references`` holds (child, child table name, column, parent, parent key).  The
    orphans of all checks are tagged with their check and counted in a single
    grouped aggregation, not one aggregation per check; a left join from the list
    of checks (known in advance, one row each) gives checks without orphans 0.
    """
    refs = list(references)
    orphans = union_all(
        _orphans(child, column, parent, key).select(
            F.lit(table).alias("table_name"), F.lit(f"foreign_key:{column}").alias("rule")
        )
        for child, table, column, parent, key in refs
    )
    counted = orphans.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("_n"))
    checks = orphans.sparkSession.createDataFrame(
        [(table, f"foreign_key:{column}") for _, table, column, _, _ in refs], "table_name string, rule string"
    )
    return checks.join(counted, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("violations")
    )


def check_not_null(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Rows missing each required column, all columns in one pass."""
    columns = list(columns)
    counted = df.agg(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(f"not_null:{c}").alias("rule"),
                    F.count_if(F.col(c).isNull()).cast("bigint").alias("violations"),
                )
                for c in columns
            ]
        ).alias("c")
    )
    return counted.select(F.explode("c").alias("c")).select("c.*")


def check_max_length(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """Values longer (in characters) than their column's limit."""
    counted = df.agg(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(f"max_length:{c}").alias("rule"),
                    F.count_if(F.length(c) > n).cast("bigint").alias("violations"),
                )
                for c, n in limits.items()
            ]
        ).alias("c")
    )
    return counted.select(F.explode("c").alias("c")).select("c.*")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
