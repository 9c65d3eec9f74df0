"""Dense, repeatable surrogate keys without a single-task global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.workspace import shared_root


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` in ascending ``order_by``.

    ``order_by`` must be unique per row.  A global ``row_number`` would pull every row
    into one task, so instead:

    1. range-partition on the order columns and sort inside each partition;
    2. record each row's position inside its partition;
    3. checkpoint, because range bounds are sampled and must not change between the
       count below and the numbering (this also cuts the lineage);
    4. count rows per partition, turn the counts into running offsets (one row per
       partition, so the broadcast is bounded by the partition count), and add the
       offset to each row's position.

    The result is the same as a global ``row_number`` for any partition count.
    """
    n = _partition_count(df, partitions)
    shared_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_before")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start_col + F.col("_before") + position).cast("long"))
        .drop("_part", "_mono", "_before")
    )


def append_ids(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Give keys of ``incoming`` missing from ``existing`` ids after its greatest id.

    Existing ids never change.  New keys are numbered densely in ascending key order,
    continuing from ``max(id)`` (or from 1 on an empty table).  Returns the new rows
    only, with ``id_col`` set.
    """
    new_keys = incoming.join(existing.select(key), key, "left_anti")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top"))
    return dense_ids(new_keys, [key], id_col, start=top.scalar() + 1, partitions=partitions)


def dense_ids_within(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows densely from 1 inside each ``group_col`` value, in ``order_by`` order.

    One global numbering over (group, order) is made with ``dense_ids``; each group's
    first global id (one row per group) is then subtracted.  The first ids are
    rebalanced, so both sides of that join are shuffled and adaptive execution can
    split a large group over several tasks.
    """
    numbered = dense_ids(df, [group_col, *order_by], "_global", partitions=partitions)
    starts = numbered.groupBy(group_col).agg(F.min("_global").alias("_start")).hint("rebalance")
    return (
        numbered.join(starts, group_col)
        .withColumn(id_col, (F.col("_global") - F.col("_start") + 1).cast("long"))
        .drop("_global", "_start")
    )
