"""Clearing the personal data of former customers from every stored table.

A customer expires when the last purchase lies more than a given number of days before
the newest sale.  Names, email and postal code (and pet names on the staging rows) become
NULL wherever they are stored: staging rows, star, snowflake, its lookup of postal codes
and the customer mart.  All other tables are taken over as they are, so sales, units and
revenue cannot change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.repeats import BROADCAST_KEYS
from salesmart.plans import builds, marts
from salesmart.workspace import TableStore, Version

POSTAL_LOOKUP = "customer_postal_code"

# Per stored table: its customer id and the columns to clear.
PERSONAL: dict[str, tuple[str, tuple[str, ...]]] = {
    "_staging": (
        "sale_customer_id",
        ("customer_first_name", "customer_last_name", "customer_email", "customer_postal_code", "customer_pet_name"),
    ),
    "star_customers": ("customer_id", ("first_name", "last_name", "email", "postal_code")),
    "d_customers": (
        "customer_id",
        ("customer_first_name", "customer_last_name", "customer_email", "customer_postal_code_id"),
    ),
    "mart_customers": ("customer_id", ("first_name", "last_name")),
}


def build_tables(raw: DataFrame, store: TableStore) -> Version:
    """Staging rows, star, snowflake and marts in one version that is not published."""
    version = store.begin()
    builds.write_model(raw, version)
    builds.write_marts(builds.read_star(version), version)
    return version


def last_sales(staging: DataFrame, days: int = 365) -> DataFrame:
    """Per customer the last sale date, and whether it lies more than ``days`` before the newest.

    Customers without any dated sale never expire.
    """
    last = (
        staging.where(F.col("sale_customer_id").isNotNull())
        .groupBy(F.col("sale_customer_id").alias("customer_id"))
        .agg(F.max("sale_date").alias("last_sale"))
    )
    newest = staging.where(F.col("sale_customer_id").isNotNull()).agg(F.max("sale_date").alias("day")).scalar()
    return last.withColumn("anonymized", F.coalesce(F.date_diff(newest, "last_sale") > days, F.lit(False)))


def expired_customers(last: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """Ids of the expired customers in a result of ``last_sales``.

    Up to ``most`` ids are broadcast, so that the wide staging rows are cleared where they
    are read, without being shuffled and sorted.
    """
    expired = last.where("anonymized").select("customer_id")
    return F.broadcast(expired) if expired.count() <= most else expired.hint("rebalance")


def cleared(rows: DataFrame, expired: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``columns`` NULL for every id in ``expired`` (one column, each id once)."""
    marked = rows.join(expired.select(F.col("customer_id").alias(key), F.lit(True).alias("_expired")), key, "left")

    def kept(column: str) -> Column:
        value = F.col(column)
        return F.when(F.col("_expired").isNull(), value).alias(column) if column in columns else value

    return marked.select(*map(kept, rows.columns))


def clear_expired(current: Version, days: int = 365) -> Version:
    """Publish a version of all tables without the personal data of expired customers.

    ``_last_sales`` keeps each customer's last sale and whether the data was cleared.
    Ids in the lookup of postal codes stay; codes found on no staging row any more are
    dropped.  Clearing a cleared version gives the same tables again.

    The replaced tables still hold the data.  They are deleted if this run wrote them;
    folders of earlier runs have to expire by the rules of the storage.
    """
    version = current.store.begin(current.source)
    version.write("_last_sales", last_sales(current.read("_staging"), days))
    expired = expired_customers(version.read("_last_sales"))
    version.write_all(
        {name: cleared(current.read(name), expired, key, columns) for name, (key, columns) in PERSONAL.items()}
    )
    used = version.read("_staging").select(F.col(POSTAL_LOOKUP).alias("value")).distinct()
    codes = current.read(f"d_{POSTAL_LOOKUP}")
    version.write(f"d_{POSTAL_LOOKUP}", codes.join(used, "value", "left_semi").select(*codes.columns))
    lookups = current.read("_lookups")
    is_code = F.col("lookup_name") == POSTAL_LOOKUP
    codes_left = lookups.where(is_code).join(used, "value", "left_semi").select(*lookups.columns)
    version.write("_lookups", lookups.where(~is_code).unionByName(codes_left))
    replaced = list(version.counts)
    for name in (*builds.STAR_TABLES, *builds.SNOW_TABLES, *marts.MARTS):
        if name not in version.counts:
            version.keep(name, current)
    version.publish()
    if current.written_here:
        for name in replaced:
            current.delete_own(name)
    return version


def customers_after_clearing(version: Version) -> DataFrame:
    """The star's customers with their last sale and whether their data was cleared."""
    return version.read("star_customers").join(version.read("_last_sales"), "customer_id", "left")
