"""Customer attribute history (slowly changing dimension, type 2).

Each customer's dated rows, in (sale_date, loaded_at, source_file, source_line)
order, are cut into versions wherever the attributes differ from the row before.
A per-customer window would put all rows of a customer into one task, and one
customer may hold a large share of the rows.  Instead every row gets a global
position (range partitioned, see ``dense_ids``); a row meets its predecessor by
joining on position - 1, which spreads evenly whatever the key distribution.  The
version starts are numbered per customer the same way, and each version meets the
next one on (customer_id, version + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import dense_ids, dense_ids_within
from salesmart.operators.latest import differs
from salesmart.schema import CUSTOMERS, LATEST_ORDER

ATTRIBUTES = tuple(out for out, _ in CUSTOMERS.attributes)


def customer_history(staging: DataFrame) -> DataFrame:
    """One row per customer attribute version with validity dates.

    ``staging`` must hold each physical row once.  ``valid_to`` is the next
    version's ``valid_from`` (NULL for the current version).
    """
    rows = staging.where(F.col(CUSTOMERS.key).isNotNull() & F.col("sale_date").isNotNull()).select(
        F.col(CUSTOMERS.key).alias("customer_id"),
        *[F.col(src).alias(out) for out, src in CUSTOMERS.attributes],
        *LATEST_ORDER,
    )
    placed = dense_ids(rows, ["customer_id", *LATEST_ORDER], "_pos")
    previous = placed.select(
        (F.col("_pos") + 1).alias("_pos"),
        F.col("customer_id").alias("_prev_customer"),
        *[F.col(a).alias(f"_prev_{a}") for a in ATTRIBUTES],
    )
    linked = placed.join(previous, "_pos", "left")
    starts = linked.where(
        F.col("_prev_customer").isNull()
        | (F.col("_prev_customer") != F.col("customer_id"))
        | differs([F.col(a) for a in ATTRIBUTES], [F.col(f"_prev_{a}") for a in ATTRIBUTES])
    ).select("customer_id", "_pos", *ATTRIBUTES, F.col("sale_date").alias("valid_from"))
    versions = dense_ids_within(starts, "customer_id", ["_pos"], "version")
    following = versions.select(
        "customer_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(following, ["customer_id", "version"], "left").select(
        "customer_id",
        F.col("version").cast("int").alias("version"),
        *ATTRIBUTES,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
