"""One country table shared by customers, sellers, stores and suppliers.

Spellings that differ only in case or outer spaces name one country.  Its name is the
spelling used most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.integrity import union_all
from salesmart.operators.keys import dense_ids
from salesmart.plans.builds import SNOW_ENTITIES
from salesmart.plans.snowflake import ENTITY_LOOKUPS, build_lookups, encode, lookup_table
from salesmart.plans.star import Star
from salesmart.workspace import Version

COUNTRY_COLUMNS = ("customer_country", "seller_country", "store_country", "supplier_country")
ENTITIES = ("customers", "sellers", "stores", "suppliers")


def country_spellings(staging: DataFrame) -> DataFrame:
    """Every spelling with its country's id and name, and how often it is used.

    Blank values are no country.  Names are numbered from 1 in binary order.  Spellings are
    counted before anything else, so later steps see one row per spelling.
    """
    values = staging.select(F.explode(F.array(*COUNTRY_COLUMNS)).alias("spelling"))
    counted = values.groupBy("spelling").agg(F.count(F.lit(1)).alias("uses"))
    named = counted.withColumn("form", F.trim("spelling")).where("form != ''").withColumn("folded", F.lower("form"))
    forms = named.groupBy("folded", "form").agg(F.sum("uses").alias("n"))
    names = forms.groupBy("folded").agg(F.min(F.struct((-F.col("n")).alias("less"), "form"))["form"].alias("country"))
    return named.join(dense_ids(names, ["country"], "country_id"), "folded").select(
        "spelling", "country_id", "country", "uses"
    )


def write_shared_countries(star: Star, version: Version) -> None:
    """Store the country table and the four entity tables that refer to it.

    Their other lookups (cities, postal codes and so on) are stored as usual.
    """
    version.write_all({
        "_spellings": lambda: country_spellings(star.staging),
        "_lookups": lambda: build_lookups(star.attribute_rows),
    })
    spellings = version.read("_spellings")
    lookups = version.read("_lookups")
    shared = [
        spellings.select(F.lit(c).alias("lookup_name"), F.col("spelling").alias("value"), F.col("country_id").alias("value_id"))
        for c in COUNTRY_COLUMNS
    ]
    codes = union_all([lookups.where(~F.col("lookup_name").isin(*COUNTRY_COLUMNS)), *shared])
    tables = {"d_country": spellings.select("country_id", "country").distinct()}
    for table, entity in SNOW_ENTITIES.items():
        if entity in ENTITIES:
            tables[table] = lambda entity=entity: encode(getattr(star, entity), entity, codes)
            for _, _, lookup in ENTITY_LOOKUPS[entity]:
                if lookup not in COUNTRY_COLUMNS:
                    tables[f"d_{lookup}"] = lookup_table(lookups, lookup)
    version.write_all(tables)
