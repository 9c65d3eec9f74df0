"""A star whose customers are persons: customer ids that belong to one person become one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import totals
from salesmart.operators.latest import latest_per_key
from salesmart.plans.analytics import identity_groups
from salesmart.plans.builds import stage_raw
from salesmart.plans.maintenance import latest_rows
from salesmart.plans.star import Star
from salesmart.schema import CUSTOMERS, FACT_COLUMNS, LATEST_ORDER
from salesmart.workspace import Version


def merged_customers(latest: DataFrame, persons: DataFrame) -> DataFrame:
    """One customer per person, with the attributes of the latest row of any of the person's ids.

    ``latest`` holds each id's latest attributes with the row they came from (see
    ``latest_rows``), ``persons`` the person (``person_id``) of each id.
    """
    attributes = [(out, out) for out, _ in CUSTOMERS.attributes]
    newest = latest_per_key(latest.join(persons, "customer_id"), "person_id", LATEST_ORDER, attributes)
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("merged_ids"))
    return sizes.join(newest, "person_id").withColumnRenamed("person_id", "customer_id")


def write_person_star(raw: DataFrame, version: Version) -> None:
    """Write the star with persons for customers.

    ``customer_persons`` tells which person each old id became, and every fact refers to
    its person.  ``person_totals`` holds the customers with their sales.
    """
    star = Star(stage_raw(raw, version))
    persons = identity_groups(star.staging).select("customer_id", F.col("group_id").alias("person_id"))
    version.write("customer_persons", persons)
    persons = version.read("customer_persons")
    of_fact = persons.select(F.col("customer_id").alias("sale_customer_id"), "person_id")

    def facts() -> DataFrame:
        # the persons are moved off their key, so that a customer with very many sales can be split
        joined = star.sales.join(of_fact.hint("rebalance"), "sale_customer_id")
        return joined.withColumn("sale_customer_id", F.col("person_id")).select(*FACT_COLUMNS)

    version.write_all(
        {
            "star_customers": merged_customers(latest_rows(star.staging, CUSTOMERS), persons),
            "star_sellers": lambda: star.sellers,
            "star_products": lambda: star.products,
            "star_stores": lambda: star.stores,
            "star_suppliers": lambda: star.suppliers,
            "star_dates": lambda: star.dates,
        }
    )
    version.write_all({"star_sales": facts, "star_rejected_sales": lambda: star.rejected})
    sold = version.read("star_sales").groupBy(F.col("sale_customer_id").alias("customer_id")).agg(*totals())
    nothing = {"sales_count": F.lit(0).cast("long"), "units": F.lit(0).cast("long"), "revenue": F.lit(0.0)}
    with_sales = version.read("star_customers").join(sold, "customer_id", "left")
    version.write("person_totals", with_sales.withColumns({c: F.coalesce(c, zero) for c, zero in nothing.items()}))
