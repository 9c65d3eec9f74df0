"""Top-k with deterministic ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, measure: str, k: int, tie_break: str, ascending: bool = False
) -> DataFrame:
    """First ``k`` rows by ``measure`` (NULLs last), ties by ascending ``tie_break``.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition
    keeps only its own k best rows, so at most k rows per partition reach the final
    merge.  The ``rank`` column (1..k) is added after the limit, over k rows only.
    """
    order = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    best = df.orderBy(order, F.col(tie_break).asc()).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(order, F.col(tie_break).asc()))
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))
