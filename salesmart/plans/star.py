"""Star schema: five latest-attribute dimensions, a date dimension and the sales fact."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import with_date_parts
from salesmart.operators.keys import dense_ids
from salesmart.operators.latest import latest_per_key
from salesmart.schema import (
    ARRIVAL_ORDER,
    CUSTOMERS,
    FACT_COLUMNS,
    FACT_KEYS,
    LATEST_ORDER,
    PRODUCTS,
    SELLERS,
    STORES,
    SUPPLIERS,
    DimensionSpec,
)


def build_dimension(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Latest attributes per natural key; a dense id in key order when the spec asks.

    ``rows`` may be raw rows: copies of a physical row are identical, so they never
    change which row is latest.  Skipping the copy removal here saves a shuffle of
    the full-width rows.
    """
    dim = latest_per_key(rows, spec.key, LATEST_ORDER, spec.attributes, key_as=spec.key_as)
    if spec.surrogate:
        dim = dense_ids(dim, [spec.key_as], spec.surrogate)
    return dim.select(*spec.columns)


def build_dates(rows: DataFrame, columns: tuple[str, ...] = ("sale_date",)) -> DataFrame:
    """Distinct non-NULL dates of ``columns`` with dense ids and calendar parts.

    All columns are gathered in one scan (one ``explode`` per row), not one scan
    per column.
    """
    if len(columns) == 1:
        dates = rows.select(F.col(columns[0]).alias("full_date"))
    else:
        dates = rows.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("full_date"))
    distinct = dates.where(F.col("full_date").isNotNull()).distinct()
    numbered = dense_ids(distinct, ["full_date"], "date_id")
    return with_date_parts(numbered, "full_date").select(
        "date_id", "full_date", "day", "month", "year"
    )


def all_keys_present() -> F.Column:
    cond = F.lit(True)
    for key in FACT_KEYS:
        cond = cond & F.col(key).isNotNull()
    return cond


def first_missing_key() -> F.Column:
    return F.coalesce(*[F.when(F.col(k).isNull(), F.lit(k)) for k in FACT_KEYS])


def rejected_sales(staging: DataFrame) -> DataFrame:
    """Staging rows lacking any of the six fact keys, naming the first missing one."""
    return staging.where(~all_keys_present()).select(
        "source_file",
        "source_line",
        first_missing_key().alias("missing"),
        "sale_quantity",
        "sale_total_price",
    )


class Star:
    """The star built from staging rows, each table a lazily planned DataFrame.

    ``staging`` must hold each physical row once.  ``attribute_rows`` (default:
    ``staging``) feeds the dimensions; raw rows work as well and save the copy
    removal for dimension-only queries.
    """

    def __init__(self, staging: DataFrame, attribute_rows: DataFrame | None = None):
        self.staging = staging
        self.attribute_rows = attribute_rows if attribute_rows is not None else staging

    @cached_property
    def customers(self) -> DataFrame:
        return build_dimension(self.attribute_rows, CUSTOMERS)

    @cached_property
    def sellers(self) -> DataFrame:
        return build_dimension(self.attribute_rows, SELLERS)

    @cached_property
    def products(self) -> DataFrame:
        return build_dimension(self.attribute_rows, PRODUCTS)

    @cached_property
    def stores(self) -> DataFrame:
        return build_dimension(self.attribute_rows, STORES)

    @cached_property
    def suppliers(self) -> DataFrame:
        return build_dimension(self.attribute_rows, SUPPLIERS)

    @cached_property
    def dates(self) -> DataFrame:
        return build_dates(self.attribute_rows)

    @cached_property
    def accepted(self) -> DataFrame:
        """Staging rows that enter the fact, still with natural keys."""
        return self.staging.where(all_keys_present())

    def _name_to_id(self, key: str) -> tuple[str, DataFrame] | None:
        """For a store or supplier id: its natural name column and the mapping table."""
        if key == "sale_store_id":
            return "store_name", self.stores.select("store_name", F.col("store_id").alias(key))
        if key == "sale_supplier_id":
            return "supplier_name", self.suppliers.select(
                "supplier_name", F.col("supplier_id").alias(key)
            )
        return None

    def aggregate(self, keys: list[str], aggs: list[F.Column]) -> DataFrame:
        """Aggregate fact rows by fact key columns (e.g. ``sale_store_id``).

        The facts are grouped by their natural keys first and only the groups meet
        the store and supplier dimensions, so no fact row is joined.  Grouping
        combines map-side, so a hot key costs one row per input partition.
        """
        natural = []
        mappings = []
        for key in keys:
            found = self._name_to_id(key)
            natural.append(found[0] if found else key)
            if found:
                mappings.append(found)
        grouped = self.accepted.groupBy(*natural).agg(*aggs)
        for name, mapping in mappings:
            grouped = grouped.join(mapping, name).drop(name)
        return grouped

    def fact_rows(self, *keys: str) -> DataFrame:
        """Fact rows with the requested key columns and the two measures."""
        rows = self.accepted
        for key in keys:
            found = self._name_to_id(key)
            if found:
                rows = rows.join(found[1], found[0])
        return rows.select(*keys, "sale_quantity", "sale_total_price")

    @cached_property
    def facts(self) -> DataFrame:
        """Fact rows with all entity ids and the sale date, before sale_id numbering.

        Store and supplier names become ids through joins with their dimensions;
        Spark's adaptive planner broadcasts them when their measured size allows,
        and otherwise falls back to a shuffle join with skew splitting.
        """
        rows = self.accepted
        for key in ("sale_store_id", "sale_supplier_id"):
            name, mapping = self._name_to_id(key)
            rows = rows.join(mapping, name)
        return rows.select(
            "sale_date",
            "sale_customer_id",
            "sale_store_id",
            "sale_supplier_id",
            "sale_seller_id",
            "sale_product_id",
            "sale_quantity",
            "sale_total_price",
            *ARRIVAL_ORDER,
        )

    @cached_property
    def numbered_facts(self) -> DataFrame:
        """Facts with a dense sale_id in arrival order, the sale date's id and the row they came from.

        The date dimension is bounded by the calendar (one row per day), so it is
        broadcast explicitly.
        """
        dates = self.dates.select(F.col("full_date").alias("sale_date"), F.col("date_id").alias("sale_date_id"))
        with_dates = self.facts.join(F.broadcast(dates), "sale_date")
        return dense_ids(with_dates, list(ARRIVAL_ORDER), "sale_id")

    @cached_property
    def sales(self) -> DataFrame:
        """The stored fact."""
        return self.numbered_facts.select(*FACT_COLUMNS)

    @cached_property
    def rejected(self) -> DataFrame:
        return rejected_sales(self.staging)

    def tables(self) -> dict[str, DataFrame]:
        """The eight stored tables in the order they are written."""
        return {
            "star_customers": self.customers,
            "star_sellers": self.sellers,
            "star_products": self.products,
            "star_stores": self.stores,
            "star_suppliers": self.suppliers,
            "star_dates": self.dates,
            "star_sales": self.sales,
            "star_rejected_sales": self.rejected,
        }


class StoredStar(Star):
    """A star read back from its stored tables; reports run on it unchanged."""

    def __init__(self, tables: dict[str, DataFrame]):
        self._tables = tables
        self.staging = None
        self.attribute_rows = None
        self.customers = tables["star_customers"]
        self.sellers = tables["star_sellers"]
        self.products = tables["star_products"]
        self.stores = tables["star_stores"]
        self.suppliers = tables["star_suppliers"]
        self.dates = tables["star_dates"]
        self.sales = tables["star_sales"]
        self.rejected = tables.get("star_rejected_sales")
        dates = self.dates.select(F.col("date_id").alias("sale_date_id"), F.col("full_date").alias("sale_date"))
        self.facts = self.sales.join(F.broadcast(dates), "sale_date_id")

    def aggregate(self, keys: list[str], aggs: list[F.Column]) -> DataFrame:
        return self.facts.groupBy(*keys).agg(*aggs)

    def fact_rows(self, *keys: str) -> DataFrame:
        return self.facts.select(*keys, "sale_quantity", "sale_total_price")
