"""Fixed schemas of the sales tables and the specs of the star dimensions.

The wide sale row has 50 staging columns in export-file order, followed by three
load columns added by the loader (file, line and load time).  Schemas are always
declared, never inferred: postal codes and phone numbers are text and would lose
their leading zeros otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 50 staging columns of an exported sale row, in file order, with their types.
STAGING_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", T.FloatType()),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("sale_customer_id", T.LongType()),
    ("sale_seller_id", T.LongType()),
    ("sale_product_id", T.LongType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", T.FloatType()),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", T.FloatType()),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", T.FloatType()),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.DateType()),
    ("product_expiry_date", T.DateType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
)

# Columns the loader adds to every raw row: where it came from and when.
LOAD_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("source_file", T.StringType()),
    ("source_line", T.LongType()),
    ("loaded_at", T.TimestampNTZType()),
)

STAGING_COLUMNS: tuple[str, ...] = tuple(name for name, _ in STAGING_FIELDS)
RAW_COLUMNS: tuple[str, ...] = STAGING_COLUMNS + tuple(name for name, _ in LOAD_FIELDS)
TEXT_COLUMNS: tuple[str, ...] = tuple(
    name for name, kind in STAGING_FIELDS if isinstance(kind, T.StringType)
)
FIELD_TYPES: dict[str, T.DataType] = dict(STAGING_FIELDS + LOAD_FIELDS)

# Identity of one physical raw row; copies of a row share it.
PHYSICAL_KEY: tuple[str, str] = ("source_file", "source_line")

# "Latest" order of raw rows: sale date (NULL lowest), then load time, file and line.
LATEST_ORDER: tuple[str, ...] = ("sale_date", "loaded_at", "source_file", "source_line")

# Order in which fact rows are numbered.
ARRIVAL_ORDER: tuple[str, ...] = ("loaded_at", "source_file", "source_line")

# Declared maximum lengths of the source schema: varchar(1024) for the description,
# varchar(50) for every other text column.
DEFAULT_TEXT_LIMIT = 50
TEXT_LIMITS: dict[str, int] = {"product_description": 1024}

# Keys a sale needs before it can enter the fact, in the order rejects name them.
FACT_KEYS: tuple[str, ...] = (
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "store_name",
    "supplier_name",
)


def text_limit(column: str) -> int:
    return TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


STAGING_SCHEMA = struct_of(STAGING_FIELDS)
RAW_SCHEMA = struct_of(STAGING_FIELDS + LOAD_FIELDS)


@dataclass(frozen=True)
class DimensionSpec:
    """How one star dimension is derived from the wide rows.

    ``key`` is the staging column holding the natural key and ``key_as`` its name in
    the dimension.  ``attributes`` maps dimension column to staging column.  When
    ``surrogate`` is set the dimension gets a dense generated id under that name,
    numbered in ascending key order.
    """

    name: str
    key: str
    key_as: str
    attributes: tuple[tuple[str, str], ...]
    surrogate: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        lead = (self.surrogate, self.key_as) if self.surrogate else (self.key_as,)
        return lead + tuple(out for out, _ in self.attributes)


CUSTOMERS = DimensionSpec(
    "star_customers",
    "sale_customer_id",
    "customer_id",
    (
        ("first_name", "customer_first_name"),
        ("last_name", "customer_last_name"),
        ("age", "customer_age"),
        ("email", "customer_email"),
        ("country", "customer_country"),
        ("postal_code", "customer_postal_code"),
        ("pet_type", "customer_pet_type"),
        ("pet_breed", "customer_pet_breed"),
        ("pet_category", "pet_category"),
    ),
)

SELLERS = DimensionSpec(
    "star_sellers",
    "sale_seller_id",
    "seller_id",
    (
        ("first_name", "seller_first_name"),
        ("last_name", "seller_last_name"),
        ("email", "seller_email"),
        ("country", "seller_country"),
        ("postal_code", "seller_postal_code"),
    ),
)

PRODUCTS = DimensionSpec(
    "star_products",
    "sale_product_id",
    "product_id",
    (
        ("name", "product_name"),
        ("category", "product_category"),
        ("price", "product_price"),
        ("quantity", "product_quantity"),
        ("weight", "product_weight"),
        ("color", "product_color"),
        ("size", "product_size"),
        ("brand", "product_brand"),
        ("material", "product_material"),
        ("description", "product_description"),
        ("rating", "product_rating"),
        ("reviews", "product_reviews"),
        ("release_date", "product_release_date"),
        ("expiry_date", "product_expiry_date"),
    ),
)

STORES = DimensionSpec(
    "star_stores",
    "store_name",
    "store_name",
    (
        ("location", "store_location"),
        ("city", "store_city"),
        ("state", "store_state"),
        ("country", "store_country"),
        ("phone", "store_phone"),
        ("email", "store_email"),
    ),
    surrogate="store_id",
)

SUPPLIERS = DimensionSpec(
    "star_suppliers",
    "supplier_name",
    "supplier_name",
    (
        ("contact", "supplier_contact"),
        ("email", "supplier_email"),
        ("phone", "supplier_phone"),
        ("address", "supplier_address"),
        ("city", "supplier_city"),
        ("country", "supplier_country"),
    ),
    surrogate="supplier_id",
)

DIMENSIONS: tuple[DimensionSpec, ...] = (CUSTOMERS, SELLERS, PRODUCTS, STORES, SUPPLIERS)

# The snowflake's 18 lookup columns, each becoming a table d_<column>.
LOOKUP_COLUMNS: tuple[str, ...] = (
    "customer_pet_type",
    "customer_pet_breed",
    "pet_category",
    "customer_country",
    "customer_postal_code",
    "seller_country",
    "seller_postal_code",
    "store_city",
    "store_state",
    "store_country",
    "supplier_city",
    "supplier_country",
    "product_name",
    "product_category",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
)

FACT_COLUMNS: tuple[str, ...] = (
    "sale_id",
    "sale_date_id",
    "sale_customer_id",
    "sale_store_id",
    "sale_supplier_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
)
