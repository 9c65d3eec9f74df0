"""Rows that share their key with other rows, found without shuffling whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.workspace import shared_root

# More repeated keys than this are not broadcast.
BROADCAST_KEYS = 1 << 21


def split_repeated(df: DataFrame, keys: Sequence[str], most: int = BROADCAST_KEYS) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``keys`` no other row has, and the rest.

    Only a 64-bit hash of the keys is shuffled.  The hashes found more than once are
    broadcast, so wide rows stay where they are read.  All rows with equal keys (NULL equal
    to NULL) are in the same part.  The second part may also hold single rows, whose hash
    is that of another key; with more than ``most`` repeated hashes it holds every row.
    """
    shared_root(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = counts.where(F.col("_rows") > 1).select("_hash").checkpoint()
    if repeated.count() > most:
        return df.where(F.lit(False)), df
    found = F.broadcast(repeated)
    return tuple(df.join(found, key_hash == F.col("_hash"), how) for how in ("left_anti", "left_semi"))
