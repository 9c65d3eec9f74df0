"""Choosing labelled training rows so that held-out documents stay unseen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def is_held_out(doc_id: Column, divisor: int, remainder: int) -> Column:
    """Whether a document is kept for evaluation.  A document without id never is."""
    return F.coalesce(id_remainder(doc_id, divisor) == remainder, F.lit(False))


def known_labels(labels: DataFrame, name: str) -> DataFrame:
    """One row (doc_id, label) per labelled document; contradicting rows give the larger label."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(name).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(name).cast("int")).alias("label"))
    )


def text_share(text: Column) -> Column:
    """A number from 0 to 1 that is fixed by the text, so copies are sampled together."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 30)) / float(1 << 30)
