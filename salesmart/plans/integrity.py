"""Constraint checks over the star and the snowflake, and reconciliation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.integrity import (
    check_foreign_keys,
    check_not_null,
    check_primary_key,
    check_unique,
    union_all,
)
from salesmart.operators.latest import differs
from salesmart.plans.snowflake import ENTITY_COPIES, ENTITY_LOOKUPS, lookup_table
from salesmart.schema import CUSTOMERS, LATEST_ORDER, LOOKUP_COLUMNS

STAR_KEYS = {
    "star_customers": "customer_id",
    "star_sellers": "seller_id",
    "star_products": "product_id",
    "star_stores": "store_id",
    "star_suppliers": "supplier_id",
    "star_dates": "date_id",
    "star_sales": "sale_id",
}

SNOW_KEYS = {
    **{f"d_{c}": "value_id" for c in LOOKUP_COLUMNS},
    "d_date": "date_id",
    "d_customers": "customer_id",
    "d_sellers": "seller_id",
    "d_stores": "store_id",
    "d_suppliers": "supplier_id",
    "d_products": "product_id",
    "f_sales": "sale_id",
}

UNIQUE_COLUMNS = {
    **{f"d_{c}": "value" for c in LOOKUP_COLUMNS},
    "star_dates": "full_date",
    "d_date": "full_date",
    "star_stores": "store_name",
    "d_stores": "store_name",
    "star_suppliers": "supplier_name",
    "d_suppliers": "supplier_name",
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("star_sales", "sale_date_id", "star_dates", "date_id"),
    ("star_sales", "sale_customer_id", "star_customers", "customer_id"),
    ("star_sales", "sale_store_id", "star_stores", "store_id"),
    ("star_sales", "sale_supplier_id", "star_suppliers", "supplier_id"),
    ("star_sales", "sale_seller_id", "star_sellers", "seller_id"),
    ("star_sales", "sale_product_id", "star_products", "product_id"),
    *[
        (f"d_{entity}", id_col, f"d_{lookup}", "value_id")
        for entity, specs in ENTITY_LOOKUPS.items()
        for _, id_col, lookup in specs
    ],
    ("d_products", "product_release_date_id", "d_date", "date_id"),
    ("d_products", "product_expiry_date_id", "d_date", "date_id"),
    ("f_sales", "sale_date_id", "d_date", "date_id"),
    ("f_sales", "sale_customer_id", "d_customers", "customer_id"),
    ("f_sales", "sale_store_id", "d_stores", "store_id"),
    ("f_sales", "sale_supplier_id", "d_suppliers", "supplier_id"),
    ("f_sales", "sale_seller_id", "d_sellers", "seller_id"),
    ("f_sales", "sale_product_id", "d_products", "product_id"),
)

NOT_NULL = {
    "star_dates": ("day", "month", "year", "full_date"),
    "d_date": ("day", "month", "year", "full_date"),
    "star_sales": (
        "sale_date_id", "sale_customer_id", "sale_store_id",
        "sale_supplier_id", "sale_seller_id", "sale_product_id",
    ),
}


def primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    keys = {**STAR_KEYS, **SNOW_KEYS}
    return union_all(check_primary_key(df, n, keys[n]) for n, df in tables.items() if n in keys)


def unique_values(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        check_unique(df, n, UNIQUE_COLUMNS[n]) for n, df in tables.items() if n in UNIQUE_COLUMNS
    )


def foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return check_foreign_keys(
        (tables[child], child, col, tables[parent], key)
        for child, col, parent, key in FOREIGN_KEYS
        if child in tables and parent in tables
    )


def not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(check_not_null(tables[n], n, cols) for n, cols in NOT_NULL.items() if n in tables)


# ---------------------------------------------------------------- reconciliation


def star_reconciliation(staging: DataFrame, sales: DataFrame, rejected: DataFrame) -> DataFrame:
    """rows, units and revenue over staging, fact and rejects; the difference must be 0."""

    def measures(df: DataFrame, side: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("double").alias("rows"),
            F.sum("sale_quantity").cast("double").alias("units"),
            F.sum(F.col("sale_total_price").cast("double")).alias("revenue"),
        ).select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m), F.lit(0.0)).alias(side))
                        for m in ("rows", "units", "revenue")
                    ]
                )
            ).alias("m")
        ).select("m.*")

    joined = (
        measures(staging, "staging")
        .join(measures(sales, "fact"), "measure")
        .join(measures(rejected, "rejected"), "measure")
    )
    return joined.withColumn(
        "difference", F.col("staging") - F.col("fact") - F.col("rejected")
    ).select("measure", "staging", "fact", "rejected", "difference")


def _decode(entity: DataFrame, name: str, lookups: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Turn lookup ids back into text, under the star dimension's column names."""
    out = entity
    for attr, id_col, lookup in ENTITY_LOOKUPS[name]:
        values = lookup_table(lookups, lookup).select(
            F.col("value_id").alias(f"_id_{attr}"), F.col("value").alias(attr)
        )
        out = out.join(values, out[id_col] == F.col(f"_id_{attr}"), "left").drop(f"_id_{attr}", id_col)
    if name == "products":
        for attr, id_col in (("release_date", "product_release_date_id"), ("expiry_date", "product_expiry_date_id")):
            d = F.broadcast(dates.select(F.col("date_id").alias(f"_id_{attr}"), F.col("full_date").alias(attr)))
            out = out.join(d, out[id_col] == F.col(f"_id_{attr}"), "left").drop(f"_id_{attr}", id_col)
    for src, dst in ENTITY_COPIES[name]:
        if src != dst:
            out = out.withColumnRenamed(dst, src)
    return out


def compare_tables(name: str, star_df: DataFrame, snow_df: DataFrame, key: str) -> DataFrame:
    """rows on each side and keys missing on one side or differing in any column."""
    columns = [c for c in star_df.columns if c != key]
    a = star_df.select(key, F.struct(*columns).alias("_a"), F.lit(1).alias("_in_a"))
    b = snow_df.select(key, F.struct(*columns).alias("_b"), F.lit(1).alias("_in_b"))
    joined = a.join(b, key, "full_outer")
    mismatch = (
        F.col("_in_a").isNull()
        | F.col("_in_b").isNull()
        | differs([F.col(f"_a.{c}") for c in columns], [F.col(f"_b.{c}") for c in columns])
    )
    return joined.agg(
        F.count("_in_a").cast("bigint").alias("rows_star"),
        F.count("_in_b").cast("bigint").alias("rows_snow"),
        F.count_if(mismatch).cast("bigint").alias("mismatched"),
    ).select(F.lit(name).alias("table_name"), "rows_star", "rows_snow", "mismatched")


def snow_star_consistency(star, snow) -> DataFrame:
    frames = []
    keys = {"customers": "customer_id", "sellers": "seller_id", "stores": "store_id",
            "suppliers": "supplier_id", "products": "product_id"}
    for name, key in keys.items():
        star_df = getattr(star, name)
        decoded = _decode(getattr(snow, name), name, snow.lookups, snow.dates).select(*star_df.columns)
        frames.append(compare_tables(f"star_{name}", star_df, decoded, key))
    star_dates = star.dates.select(F.col("date_id").alias("_sd"), F.col("full_date").alias("_day"))
    snow_dates = snow.dates.select(F.col("date_id").alias("_nd"), F.col("full_date").alias("_day"))
    star_sales = star.sales.join(F.broadcast(star_dates), F.col("sale_date_id") == F.col("_sd")).drop(
        "_sd", "sale_date_id"
    )
    snow_sales = snow.sales.join(F.broadcast(snow_dates), F.col("sale_date_id") == F.col("_nd")).drop(
        "_nd", "sale_date_id"
    )
    frames.append(compare_tables("star_sales", star_sales, snow_sales.select(*star_sales.columns), "sale_id"))
    return union_all(frames)


def latest_tie_customers(staging: DataFrame) -> DataFrame:
    """Customers whose latest attributes depend on the tie-break within their latest day.

    The rows of a day differ exactly when their least and greatest attributes do.
    Both are aggregates that combine on the map side, as is the choice of the latest
    day (NULL lowest), so a customer with very many rows or days costs no more.
    """
    attributes = F.struct(*[src for _, src in CUSTOMERS.attributes])
    key = "sale_customer_id"
    rows = staging.where(F.col(key).isNotNull())
    days = rows.groupBy(key, F.col(LATEST_ORDER[0]).alias("_day")).agg(
        (~F.min(attributes).eqNullSafe(F.max(attributes))).alias("_differs")
    )
    latest = days.groupBy(key).agg(F.max(F.struct("_day", "_differs"))["_differs"].alias("_differs"))
    return latest.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if("_differs").cast("bigint").alias("tie_dependent"),
    )
