"""Incremental maintenance of stored dimensions.

Two ways a stored table meets new rows:

* ``upsert_customers`` merges latest customer attributes into a stored type-1
  dimension, newer change times winning;
* ``append_store_keys`` extends a stored dimension with generated ids, never
  renumbering a stored id.

Each is one full outer or anti join on the natural key, so it shuffles the stored
table and the incoming rows once by key and never gathers a key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import append_ids
from salesmart.operators.latest import differs, latest_per_key
from salesmart.schema import CUSTOMERS, LATEST_ORDER, STORES, DimensionSpec

CUSTOMER_ATTRIBUTES = tuple(out for out, _ in CUSTOMERS.attributes)
STORE_ATTRIBUTES = tuple(out for out, _ in STORES.attributes)


def incoming_customers(rows: DataFrame) -> DataFrame:
    """Latest customer attributes with their change time.

    The change time is the start of the customer's greatest non-NULL sale date.  The
    winning row of the latest-row order carries exactly that date (NULL dates sort
    lowest), so it is read off the same map-side combined aggregate.
    """
    attributes = (*CUSTOMERS.attributes, ("_change_date", "sale_date"))
    latest = latest_per_key(rows, CUSTOMERS.key, LATEST_ORDER, attributes, key_as=CUSTOMERS.key_as)
    return latest.withColumn("_changed_at", F.col("_change_date").cast("timestamp_ntz")).drop(
        "_change_date"
    )


def upsert_customers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` (from ``incoming_customers``) into the ``stored`` dimension.

    Returns one row per customer id of either side with the merged attributes,
    ``updated_at`` and ``change``: 'insert' for new ids, 'update' when the incoming
    change is not older and some attribute differs, 'same' when nothing differs,
    'kept' when the stored row is newer or the id was not seen.
    """
    s = stored.alias("s")
    i = incoming.alias("i")
    joined = s.join(i, F.col("s.customer_id") == F.col("i.customer_id"), "full_outer")
    in_stored = F.col("s.customer_id").isNotNull()
    in_incoming = F.col("i.customer_id").isNotNull()
    stored_newer = F.col("i._changed_at").isNull() | (F.col("s.updated_at") > F.col("i._changed_at"))
    changed = differs(
        [F.col(f"s.{a}") for a in CUSTOMER_ATTRIBUTES], [F.col(f"i.{a}") for a in CUSTOMER_ATTRIBUTES]
    )
    change = (
        F.when(~in_incoming, F.lit("kept"))
        .when(~in_stored, F.lit("insert"))
        .when(stored_newer, F.lit("kept"))
        .when(changed, F.lit("update"))
        .otherwise(F.lit("same"))
    )
    take_incoming = F.col("change").isin("insert", "update")
    merged = joined.select(
        F.coalesce(F.col("s.customer_id"), F.col("i.customer_id")).alias("customer_id"),
        *[F.col(f"s.{a}").alias(f"_s_{a}") for a in (*CUSTOMER_ATTRIBUTES, "updated_at")],
        *[F.col(f"i.{a}").alias(f"_i_{a}") for a in (*CUSTOMER_ATTRIBUTES, "_changed_at")],
        change.alias("change"),
    )
    return merged.select(
        "customer_id",
        *[
            F.when(take_incoming, F.col(f"_i_{a}")).otherwise(F.col(f"_s_{a}")).alias(a)
            for a in CUSTOMER_ATTRIBUTES
        ],
        F.when(take_incoming, F.col("_i__changed_at"))
        .otherwise(F.col("_s_updated_at"))
        .cast("timestamp_ntz")
        .alias("updated_at"),
        "change",
    )


def append_store_keys(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored stores keep their ids and take incoming attributes; new names get new ids.

    New names are numbered after the greatest stored id in ascending binary order of
    the name.  ``incoming`` is the latest-attribute store dimension (ids ignored).
    """
    incoming = incoming.select("store_name", *STORE_ATTRIBUTES)
    s = stored.alias("s")
    i = incoming.alias("i")
    known = s.join(i, "store_name", "left").select(
        F.col("s.store_id").alias("store_id"),
        "store_name",
        *[
            F.when(F.col("i.store_name").isNotNull(), F.col(f"i.{a}"))
            .otherwise(F.col(f"s.{a}"))
            .alias(a)
            for a in STORE_ATTRIBUTES
        ],
        F.lit(False).alias("is_new"),
    )
    fresh = append_ids(stored, incoming, "store_name", "store_id").select(
        "store_id", "store_name", *STORE_ATTRIBUTES, F.lit(True).alias("is_new")
    )
    return known.unionByName(fresh)


def latest_attributes(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Latest attributes per natural key, without generated ids."""
    return latest_per_key(rows, spec.key, LATEST_ORDER, spec.attributes, key_as=spec.key_as)
