"""Multi-table builds: star, snowflake and marts, each published atomically.

Every build writes into a fresh version folder of its ``TableStore`` and appends
to the store's manifest only after all tables are written (and checked), so
readers never see a half-written set and a failed run leaves the previous set in
place.  Reruns on the same input write identical tables.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import integrity, marts
from salesmart.plans.snowflake import Snowflake, lookup_table
from salesmart.plans.staging import drop_copies
from salesmart.plans.star import Star, StoredStar
from salesmart.schema import LOOKUP_COLUMNS
from salesmart.workspace import TableStore, Version

log = logging.getLogger(__name__)

STAR_TABLES = (
    "star_customers",
    "star_sellers",
    "star_products",
    "star_stores",
    "star_suppliers",
    "star_dates",
    "star_sales",
    "star_rejected_sales",
)

SNOW_TABLES = (
    *(f"d_{c}" for c in LOOKUP_COLUMNS),
    "d_date",
    "d_customers",
    "d_sellers",
    "d_stores",
    "d_suppliers",
    "d_products",
    "f_sales",
)

STAR_DIMENSIONS = {
    "star_customers": "customers",
    "star_sellers": "sellers",
    "star_products": "products",
    "star_stores": "stores",
    "star_suppliers": "suppliers",
    "star_dates": "dates",
}

SNOW_ENTITIES = {
    "d_customers": "customers",
    "d_sellers": "sellers",
    "d_stores": "stores",
    "d_suppliers": "suppliers",
    "d_products": "products",
    "f_sales": "sales",
}


class ChecksFailed(RuntimeError):
    """Raised when written tables violate their keys; nothing is published."""


def stage_raw(raw: DataFrame, version: Version) -> DataFrame:
    """Drop copies of the raw rows, store the staging rows, return them.

    The stored staging table cuts the lineage, so every later table reads it
    instead of the raw input, and lost executors recompute from it.
    """
    kept = version.write("_staging", drop_copies(raw))
    if log.isEnabledFor(logging.INFO):
        log.info("read %s raw rows, kept %s staging rows", raw.count(), kept)
    return version.read("_staging")


def plan_concurrently(*plans) -> None:
    """Run functions that plan shared tables, at once.

    Planning a dense numbering checkpoints its input, which is a Spark job; doing
    it here, before concurrent writes share the result, keeps two writers from
    computing the same numbering twice.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(plans))) as pool:
        list(pool.map(lambda plan: plan(), plans))


def write_star(star: Star, version: Version) -> dict[str, int]:
    """The six dimensions concurrently, then the fact (which needs the store,
    supplier and date ids) together with the rejected rows."""
    dims = {name: (lambda a=attr: getattr(star, a)) for name, attr in STAR_DIMENSIONS.items()}
    counts = version.write_all(dims)
    counts.update(version.write_all({"star_sales": lambda: star.sales, "star_rejected_sales": lambda: star.rejected}))
    log.info("wrote star tables: %s", counts)
    return counts


def build_star(raw: DataFrame, store: TableStore) -> Version:
    """Build the eight star tables from raw rows and publish them together."""
    version = store.begin()
    write_star(Star(stage_raw(raw, version)), version)
    version.publish()
    return version


def read_star(version_or_store) -> StoredStar:
    reader = version_or_store.read
    return StoredStar({name: reader(name) for name in STAR_TABLES})


def read_staged_star(version_or_store) -> StoredStar:
    """The stored star with its staging rows, which a snowflake takes its lookups and dates from."""
    star = read_star(version_or_store)
    star.attribute_rows = version_or_store.read("_staging")
    return star


def _raise_on_violations(checks: DataFrame, what: str) -> None:
    bad = checks.where(F.col("violations") > 0).collect()
    if bad:
        raise ChecksFailed(f"{what}: " + ", ".join(f"{r.table_name} {r.rule}={r.violations}" for r in bad))


def write_snowflake(snow: Snowflake, version: Version) -> None:
    """The long lookup table and the date table first, stored once and read back,
    then the 18 lookup tables, five entities and the fact concurrently."""
    version.write_all({"_lookups": lambda: snow.lookups, "d_date": lambda: snow.dates})
    snow.lookups = version.read("_lookups")
    snow.dates = version.read("d_date")
    children = {f"d_{c}": (lambda c=c: lookup_table(snow.lookups, c)) for c in LOOKUP_COLUMNS}
    for name, attr in SNOW_ENTITIES.items():
        children[name] = lambda a=attr: getattr(snow, a)
    version.write_all(children)


def build_snowflake(raw: DataFrame | None, store: TableStore, star: Star | None = None) -> Version:
    """Build the 25 conformed snowflake tables, parents first, check keys, publish.

    Starts from raw rows, or from an already stored ``star`` when given (see
    ``read_staged_star``), so a pipeline computes dimensions and facts only once.
    """
    version = store.begin()
    if star is None:
        star = Star(stage_raw(raw, version))
        plan_concurrently(lambda: star.stores, lambda: star.suppliers, lambda: star.dates)
    write_snowflake(Snowflake(star), version)
    written = {name: version.read(name) for name in SNOW_TABLES}
    _raise_on_violations(integrity.primary_keys(written), "snowflake keys")
    version.publish()
    return version


class StoredSnowflake:
    """A snowflake read back from its stored tables, with the long lookup table."""

    def __init__(self, star: StoredStar, tables: dict[str, DataFrame], lookups: DataFrame):
        self.star = star
        self._tables = tables
        self.lookups = lookups
        self.dates = tables["d_date"]
        self.customers = tables["d_customers"]
        self.sellers = tables["d_sellers"]
        self.stores = tables["d_stores"]
        self.suppliers = tables["d_suppliers"]
        self.products = tables["d_products"]
        self.sales = tables["f_sales"]

    def tables(self) -> dict[str, DataFrame]:
        return dict(self._tables)


def write_model(raw: DataFrame, version: Version) -> None:
    """Write the star and the snowflake of the same raw rows.

    The raw rows are staged once.  The star is written first, and the snowflake
    is then planned over the stored star tables, so no dimension or fact is
    computed twice.  The long lookup table is stored once as well and all 18
    lookup tables and five entity encodings read it.  The staging rows feed
    the lookups and the snowflake dates.
    """
    write_star(Star(stage_raw(raw, version)), version)
    write_snowflake(Snowflake(read_staged_star(version)), version)


def build_model(raw: DataFrame, store: TableStore, source: str | None = None) -> Version:
    """Build and publish the tables of ``write_model`` as one version.

    ``source`` is recorded with it (see ``TableStore.find``).
    """
    version = store.begin(source)
    write_model(raw, version)
    version.publish()
    return version


def read_model(version: Version) -> tuple[StoredStar, StoredSnowflake]:
    """The star and snowflake stored by ``build_model``."""
    star = read_star(version)
    snow = StoredSnowflake(star, {n: version.read(n) for n in SNOW_TABLES}, version.read("_lookups"))
    return star, snow


def write_marts(star: Star, version: Version) -> None:
    """Write the six marts and fail unless each entity mart and the time mart carry
    exactly the fact's revenue."""
    version.write_all({name: (lambda b=build: b(star)) for name, build in marts.MARTS.items()})
    fact_revenue = star.fact_rows().agg(F.sum(F.col("sale_total_price").cast("double"))).first()[0] or 0.0
    for name in ("mart_products", "mart_customers", "mart_time", "mart_stores", "mart_suppliers"):
        total = version.read(name).agg(F.sum("revenue")).first()[0] or 0.0
        if abs(total - fact_revenue) > 1e-6 * max(1.0, abs(fact_revenue)):
            raise ChecksFailed(f"{name} revenue {total} differs from fact revenue {fact_revenue}")


def build_marts(star: Star, store: TableStore) -> Version:
    """Write and check the six marts, then publish them."""
    version = store.begin()
    write_marts(star, version)
    version.publish()
    return version
