"""Snowflake schema: 18 lookups, a shared date table, five entities and the fact.

Conformed mode (the default) encodes the star's latest-attribute dimensions with
lookup ids, so decoding gives the star back and no sale is lost or repeated.

The literal mode reproduces the original normalising load: one entity row per
staging row whose lookup attributes are all filled, without de-duplication, and a
fact joined back by email and name.  Because those joins are many-to-many, the
literal fact is kept in factorized form: one row per sale with the exact number of
combinations it expands to.  Its size is exact (decimal) and computed from per-key
counts, never by running the expansion.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import dense_ids_within
from salesmart.plans.star import Star, build_dates
from salesmart.schema import LOOKUP_COLUMNS

DATE_COLUMNS = ("product_release_date", "product_expiry_date", "sale_date")

# Lookup-encoded attributes of each conformed entity:
# (entity column in the star dimension, output id column, lookup column).
ENTITY_LOOKUPS: dict[str, tuple[tuple[str, str, str], ...]] = {
    "customers": (
        ("country", "customer_country_id", "customer_country"),
        ("postal_code", "customer_postal_code_id", "customer_postal_code"),
        ("pet_type", "customer_pet_type_id", "customer_pet_type"),
        ("pet_breed", "customer_pet_breed_id", "customer_pet_breed"),
        ("pet_category", "pet_category_id", "pet_category"),
    ),
    "sellers": (
        ("country", "seller_country_id", "seller_country"),
        ("postal_code", "seller_postal_code_id", "seller_postal_code"),
    ),
    "stores": (
        ("city", "store_city_id", "store_city"),
        ("state", "store_state_id", "store_state"),
        ("country", "store_country_id", "store_country"),
    ),
    "suppliers": (
        ("city", "supplier_city_id", "supplier_city"),
        ("country", "supplier_country_id", "supplier_country"),
    ),
    "products": (
        ("name", "product_name_id", "product_name"),
        ("category", "product_category_id", "product_category"),
        ("color", "product_color_id", "product_color"),
        ("size", "product_size_id", "product_size"),
        ("brand", "product_brand_id", "product_brand"),
        ("material", "product_material_id", "product_material"),
    ),
}

# Columns copied unchanged into each conformed entity: (star column, output name).
ENTITY_COPIES: dict[str, tuple[tuple[str, str], ...]] = {
    "customers": (
        ("customer_id", "customer_id"),
        ("first_name", "customer_first_name"),
        ("last_name", "customer_last_name"),
        ("age", "customer_age"),
        ("email", "customer_email"),
    ),
    "sellers": (
        ("seller_id", "seller_id"),
        ("first_name", "seller_first_name"),
        ("last_name", "seller_last_name"),
        ("email", "seller_email"),
    ),
    "stores": (
        ("store_id", "store_id"),
        ("store_name", "store_name"),
        ("location", "store_location"),
        ("phone", "store_phone"),
        ("email", "store_email"),
    ),
    "suppliers": (
        ("supplier_id", "supplier_id"),
        ("supplier_name", "supplier_name"),
        ("contact", "supplier_contact"),
        ("email", "supplier_email"),
        ("phone", "supplier_phone"),
        ("address", "supplier_address"),
    ),
    "products": (
        ("product_id", "product_id"),
        ("price", "product_price"),
        ("quantity", "product_quantity"),
        ("weight", "product_weight"),
        ("description", "product_description"),
        ("rating", "product_rating"),
        ("reviews", "product_reviews"),
    ),
}

# Output column order of each conformed entity.
ENTITY_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": (
        "customer_id", "customer_first_name", "customer_last_name", "customer_age",
        "customer_email", "customer_country_id", "customer_postal_code_id",
        "customer_pet_type_id", "customer_pet_breed_id", "pet_category_id",
    ),
    "sellers": (
        "seller_id", "seller_first_name", "seller_last_name", "seller_email",
        "seller_country_id", "seller_postal_code_id",
    ),
    "stores": (
        "store_id", "store_name", "store_location", "store_city_id", "store_state_id",
        "store_country_id", "store_phone", "store_email",
    ),
    "suppliers": (
        "supplier_id", "supplier_name", "supplier_contact", "supplier_email",
        "supplier_phone", "supplier_address", "supplier_city_id", "supplier_country_id",
    ),
    "products": (
        "product_id", "product_name_id", "product_category_id", "product_price",
        "product_quantity", "product_weight", "product_color_id", "product_size_id",
        "product_brand_id", "product_material_id", "product_description", "product_rating",
        "product_reviews", "product_release_date_id", "product_expiry_date_id",
    ),
}

# Attributes a staging row needs for the literal load to add an entity row.
LITERAL_REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": (
        "customer_country", "customer_postal_code", "customer_pet_type",
        "customer_pet_breed", "pet_category",
    ),
    "sellers": ("seller_country", "seller_postal_code"),
    "stores": ("store_city", "store_state", "store_country"),
    "suppliers": ("supplier_city", "supplier_country"),
    "products": (
        "product_name", "product_category", "product_color", "product_size",
        "product_brand", "product_material", "product_release_date", "product_expiry_date",
    ),
}

# Column the literal fact load matches each entity on.
LITERAL_MATCH: dict[str, str] = {
    "customers": "customer_email",
    "sellers": "seller_email",
    "products": "product_name",
    "stores": "store_name",
    "suppliers": "supplier_name",
}


def build_lookups(rows: DataFrame) -> DataFrame:
    """All lookup values in one long table (lookup_name, value, value_id).

    One scan unpivots the 18 columns; distinct values are numbered from 1 per lookup
    in ascending binary order of the text.  Values are never trimmed or case-folded.
    """
    long = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("lookup_name"), F.col(c).alias("value")) for c in LOOKUP_COLUMNS])
        ).alias("cell")
    ).select("cell.lookup_name", "cell.value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    return dense_ids_within(distinct, "lookup_name", ["value"], "value_id").select(
        "lookup_name", "value", "value_id"
    )


def lookup_table(lookups: DataFrame, column: str) -> DataFrame:
    """The d_<column> table: value_id and value."""
    return lookups.where(F.col("lookup_name") == column).select("value_id", "value")


def encode(dim: DataFrame, entity: str, lookups: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Replace an entity's text attributes by lookup ids; NULL text gives a NULL id."""
    out = dim
    for attr, id_col, lookup in ENTITY_LOOKUPS[entity]:
        codes = lookup_table(lookups, lookup).select(
            F.col("value").alias(f"_v_{id_col}"), F.col("value_id").alias(id_col)
        )
        out = out.join(codes, out[attr] == codes[f"_v_{id_col}"], "left").drop(f"_v_{id_col}")
    if entity == "products":
        assert dates is not None
        for attr, id_col in (("release_date", "product_release_date_id"), ("expiry_date", "product_expiry_date_id")):
            codes = F.broadcast(dates.select(F.col("full_date").alias(f"_d_{id_col}"), F.col("date_id").alias(id_col)))
            out = out.join(codes, out[attr] == F.col(f"_d_{id_col}"), "left").drop(f"_d_{id_col}")
    copies = [F.col(src).alias(dst) for src, dst in ENTITY_COPIES[entity]]
    ids = [c for c in ENTITY_COLUMNS[entity] if c not in {dst for _, dst in ENTITY_COPIES[entity]}]
    return out.select(*copies, *ids).select(*ENTITY_COLUMNS[entity])


class Snowflake:
    """Conformed snowflake over a star; every table a lazily planned DataFrame."""

    def __init__(self, star: Star):
        self.star = star

    @cached_property
    def lookups(self) -> DataFrame:
        return build_lookups(self.star.attribute_rows)

    @cached_property
    def dates(self) -> DataFrame:
        return build_dates(self.star.attribute_rows, DATE_COLUMNS)

    def entity(self, name: str) -> DataFrame:
        dim = getattr(self.star, name)
        return encode(dim, name, self.lookups, self.dates if name == "products" else None)

    @cached_property
    def customers(self) -> DataFrame:
        return self.entity("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.entity("sellers")

    @cached_property
    def stores(self) -> DataFrame:
        return self.entity("stores")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.entity("suppliers")

    @cached_property
    def products(self) -> DataFrame:
        return self.entity("products")

    @cached_property
    def sales(self) -> DataFrame:
        """The star fact with sale dates re-pointed at the snowflake date table.

        Only the date id changes; the mapping has one row per calendar day, so it is
        broadcast, and sale ids, entity ids and measures stay as in the star.
        """
        remap = self.star.dates.join(self.dates, "full_date").select(
            self.star.dates["date_id"].alias("_star_date_id"), self.dates["date_id"].alias("_snow_date_id")
        )
        sales = self.star.sales
        return (
            sales.join(F.broadcast(remap), sales["sale_date_id"] == F.col("_star_date_id"))
            .withColumn("sale_date_id", F.col("_snow_date_id"))
            .drop("_star_date_id", "_snow_date_id")
            .select(*sales.columns)
        )

    def tables(self) -> dict[str, DataFrame]:
        """The 25 tables, parents before children."""
        out = {f"d_{c}": lookup_table(self.lookups, c) for c in LOOKUP_COLUMNS}
        out["d_date"] = self.dates
        out["d_customers"] = self.customers
        out["d_sellers"] = self.sellers
        out["d_stores"] = self.stores
        out["d_suppliers"] = self.suppliers
        out["d_products"] = self.products
        out["f_sales"] = self.sales
        return out


# ---------------------------------------------------------------- literal mode


def literal_condition(entity: str) -> F.Column:
    cond = F.lit(True)
    for c in LITERAL_REQUIRED[entity]:
        cond = cond & F.col(c).isNotNull()
    return cond


def literal_entity_counts(staging: DataFrame) -> DataFrame:
    """Rows the literal load would add to each entity table (one pass)."""
    counts = staging.agg(
        F.array(
            *[
                F.struct(F.lit(e).alias("entity"), F.count_if(literal_condition(e)).cast("bigint").alias("literal_rows"))
                for e in LITERAL_REQUIRED
            ]
        ).alias("c")
    )
    return counts.select(F.explode("c").alias("c")).select("c.*")


def literal_match_counts(staging: DataFrame, entity: str) -> DataFrame:
    """Per match value: how many literal entity rows carry it."""
    key = LITERAL_MATCH[entity]
    return (
        staging.where(literal_condition(entity) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(f"_n_{entity}"))
    )


def literal_fact(staging: DataFrame) -> DataFrame:
    """The literal fact load in factorized form.

    One row per staging sale with a sale date: its physical key, measures, the
    number of literal rows of each entity it matches, and ``literal_rows``, the
    exact (decimal) number of fact rows the load emits for it: the product of the
    five match counts.  Expanding that product would emit every combination of
    matching rows, which grows as the product of key frequencies.
    """
    dated = staging.where(F.col("sale_date").isNotNull())
    out = dated.select(
        "source_file", "source_line", "sale_date", *LITERAL_MATCH.values(), "sale_quantity", "sale_total_price"
    )
    product = F.lit(1).cast("decimal(38,0)")
    for entity, key in LITERAL_MATCH.items():
        out = out.join(literal_match_counts(staging, entity), key, "left")
        n = F.coalesce(F.col(f"_n_{entity}"), F.lit(0)).cast("bigint")
        out = out.withColumn(f"{entity}_matches", n).drop(f"_n_{entity}")
        product = product * F.col(f"{entity}_matches").cast("decimal(38,0)")
    return out.withColumn("literal_rows", product.cast("decimal(38,0)"))


def literal_fact_size(staging: DataFrame) -> DataFrame:
    """staging_rows, matched_rows and the exact literal fact size.

    Sales are first grouped by their five match values (map-side combined), so each
    distinct combination meets the per-key counts once instead of once per sale.
    The counts are rebalanced, so that adaptive execution can split a hot key.
    """
    keys = list(LITERAL_MATCH.values())
    combos = staging.where(F.col("sale_date").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    product = F.lit(1).cast("decimal(38,0)")
    for entity, key in LITERAL_MATCH.items():
        combos = combos.join(literal_match_counts(staging, entity).hint("rebalance"), key, "left")
        product = product * F.coalesce(F.col(f"_n_{entity}"), F.lit(0)).cast("decimal(38,0)")
    sized = combos.withColumn("_each", product.cast("decimal(38,0)"))
    staged = staging.agg(F.count(F.lit(1)).cast("bigint").alias("n")).scalar()
    return sized.agg(
        F.coalesce(F.sum(F.when(F.col("_each") > 0, F.col("_rows"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum(F.col("_each") * F.col("_rows").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias(
            "literal_fact_rows"
        ),
    ).select(staged.alias("staging_rows"), "matched_rows", "literal_fact_rows")
