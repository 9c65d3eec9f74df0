"""Latest row per key (slowly changing dimension, type 1)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    attributes: Sequence[tuple[str, str]],
    key_as: str | None = None,
) -> DataFrame:
    """Keep, per non-NULL ``key``, the attributes of its greatest row by ``order_by``.

    ``attributes`` is a list of (output name, input column).  The whole winning row is
    kept, NULL attributes included; values are never merged across rows.  NULLs in
    the order columns sort lowest, so a dated row beats an undated one.

    The winner is found with ``max`` over a struct that leads with the order columns.
    That is an ordinary aggregate, so Spark combines it on the map side: a key that
    holds a large share of the rows is reduced to one candidate per input partition
    before the shuffle, and no key ever has to fit into a single task.  The order
    columns must identify a row (or rows that are exact copies).
    """
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
        *[F.col(src).alias(out) for out, src in attributes],
    )
    key_as = key_as or key
    winners = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(key_as)).agg(
        F.max(packed).alias("_latest")
    )
    return winners.select(key_as, *[F.col(f"_latest.{out}").alias(out) for out, _ in attributes])


def differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL counting as equal to NULL."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond
