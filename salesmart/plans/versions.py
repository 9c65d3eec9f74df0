"""A star that keeps history: every attribute version of every entity, and the versions each sale was made under.

An entity's dated rows, in the order of sales, are cut into versions wherever an attribute
differs from the row before.  One entity may hold a large share of all rows, so no window
runs over an entity.  The rows of all entities are numbered in one order and cut into
blocks of equal length.  Each block counts the versions that start in it, and the counts
of the blocks before it are added; the last row of a block is also the first of the next,
so every row meets its predecessor.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import dense_ids
from salesmart.operators.latest import differs
from salesmart.plans.builds import plan_concurrently, stage_raw
from salesmart.plans.star import Star
from salesmart.schema import DIMENSIONS, LATEST_ORDER, PHYSICAL_KEY, PRODUCTS, DimensionSpec
from salesmart.workspace import Version

BLOCK_ROWS = 250_000
# Running counts, which change with every sale and are no attributes of a version.
RUNNING_COUNTS = {PRODUCTS.name: {"quantity", "reviews"}}

FACT_VERSION_COLUMNS = (
    "sale_id",
    "sale_date_id",
    "sale_customer_id",
    "customer_version",
    "sale_store_id",
    "store_version",
    "sale_supplier_id",
    "supplier_version",
    "sale_seller_id",
    "seller_version",
    "sale_product_id",
    "product_version",
    "sale_quantity",
    "sale_total_price",
)


def versioned(spec: DimensionSpec) -> DimensionSpec:
    """The dimension with only those attributes that can start a version."""
    left_out = RUNNING_COUNTS.get(spec.name, set())
    return replace(spec, attributes=tuple(a for a in spec.attributes if a[0] not in left_out))


def entity_name(spec: DimensionSpec) -> str:
    return spec.name.removeprefix("star_").removesuffix("s")


def row_versions(staging: DataFrame, spec: DimensionSpec, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every dated row of an entity with the number of its version, and whether it starts it.

    Only rows that start a version carry its attributes; on all others they are NULL.
    ``staging`` must hold each physical row once.
    """
    names = [out for out, _ in spec.attributes]
    rows = staging.where(F.col(spec.key).isNotNull() & F.col("sale_date").isNotNull()).select(
        F.col(spec.key).alias(spec.key_as), *[F.col(source).alias(out) for out, source in spec.attributes], *LATEST_ORDER
    )
    placed = dense_ids(rows, [spec.key_as, *LATEST_ORDER], "_place", start=0)
    block = F.floor(F.col("_place") / block_rows)
    own, following = (F.struct((block + i).alias("_block"), F.lit(i == 1).alias("_carried")) for i in (0, 1))
    is_last = F.col("_place") % block_rows == block_rows - 1
    in_blocks = placed.select("*", F.inline(F.when(is_last, F.array(own, following)).otherwise(F.array(own))))

    within = Window.partitionBy("_block").orderBy("_place")
    before = lambda name: F.lag(name).over(within)
    new_key = before(spec.key_as).isNull() | (before(spec.key_as) != F.col(spec.key_as))
    changed = new_key | differs([F.col(a) for a in names], [before(a) for a in names])
    marked = in_blocks.withColumn("starts", ~F.col("_carried") & changed)
    counted = (
        marked.withColumn("_count", F.sum(F.col("starts").cast("long")).over(within))
        .where(~F.col("_carried"))
        .select("_block", "_count", "starts", spec.key_as, *[F.when(F.col("starts"), F.col(a)).alias(a) for a in names], *LATEST_ORDER)
        .checkpoint()
    )
    # one row per block
    offsets = counted.groupBy("_block").agg(F.max("_count").alias("_starts")).select(
        "_block",
        (F.sum("_starts").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_starts")).alias("_offset"),
    )
    numbered = counted.join(F.broadcast(offsets), "_block").withColumn("_number", F.col("_count") + F.col("_offset"))
    first = numbered.groupBy(spec.key_as).agg(F.min("_number").alias("_first")).hint("rebalance")
    return numbered.join(first, spec.key_as).select(
        spec.key_as, (F.col("_number") - F.col("_first") + 1).cast("int").alias("version"), "starts", *names, *LATEST_ORDER
    )


def versions_with_validity(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per version of ``row_versions``: its attributes and the days from and to which it was valid.

    ``valid_to`` is the day the next version starts, and NULL for the current one.
    """
    versions = rows.where("starts").select(
        spec.key_as, "version", *[out for out, _ in spec.attributes], F.col("sale_date").alias("valid_from")
    )
    following = versions.select(spec.key_as, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [spec.key_as, "version"], "left").withColumn("is_current", F.col("valid_to").isNull())


def write_history_star(raw: DataFrame, version: Version) -> None:
    """Write a ``<entity>_versions`` table for each dimension, the dates, and the facts with their versions."""
    star = Star(stage_raw(raw, version))
    plan_concurrently(lambda: star.stores, lambda: star.suppliers, lambda: star.dates)
    specs = [versioned(spec) for spec in DIMENSIONS]
    version.write_all({f"_{entity_name(s)}_rows": (lambda s=s: row_versions(star.staging, s)) for s in specs})
    by_row = {s: version.read(f"_{entity_name(s)}_rows") for s in specs}

    def dimension(spec: DimensionSpec) -> DataFrame:
        found = versions_with_validity(by_row[spec], spec)
        if not spec.surrogate:
            return found
        entities = {"store_id": star.stores, "supplier_id": star.suppliers}[spec.surrogate]
        return entities.select(spec.surrogate, spec.key_as).join(found, spec.key_as)

    # all joins are on the physical row, so the facts are shuffled once
    facts = star.numbered_facts
    for spec in specs:
        number = by_row[spec].select(*PHYSICAL_KEY, F.col("version").alias(f"{entity_name(spec)}_version"))
        facts = facts.join(number, list(PHYSICAL_KEY))
    tables = {f"{entity_name(s)}_versions": (lambda s=s: dimension(s)) for s in specs}
    version.write_all({**tables, "dates": star.dates, "sales": facts.select(*FACT_VERSION_COLUMNS)})
