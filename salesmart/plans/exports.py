"""Publishing the marts to five kinds of target store.

Files stand in for the live stores: each target is a ``TableStore`` folder whose
tables are written into a fresh version and published together, so a reader sees
either the previous export or the new one, never a mix.  Every export is the whole
state of the marts, so keys that the marts no longer hold go, and a rerun never
duplicates a row.

Every export is a projection of the marts; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.plans.marts import MART_KEYS
from salesmart.workspace import TableStore

MEASURES = ("sales_count", "units", "revenue")

# Wide-row primary keys: (partition key, clustering key) per mart.  Both come from the
# entity id alone, so a changed attribute never makes a second row.  The bucket is a
# column of its own and groups ids into partitions of a useful size.
BUCKETS = 1024
WIDE_ROW_KEYS: dict[str, tuple[str, str]] = {
    "mart_products": ("product_bucket", "product_id"),
    "mart_customers": ("customer_bucket", "customer_id"),
    "mart_time": ("year", "month"),
    "mart_stores": ("store_bucket", "store_id"),
    "mart_suppliers": ("supplier_bucket", "supplier_id"),
    "mart_quality": ("product_bucket", "product_id"),
}

JSON_OPTIONS = {"ignoreNullFields": "false"}


def row_key(mart: str) -> Column:
    """The text key of a mart row: its entity id, or 'YYYY-MM' for the time mart."""
    if mart == "mart_time":
        return F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    return F.col(MART_KEYS[mart][0]).cast("string")


# ---------------------------------------------------------------- columnar


def export_columnar(marts: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """One table per mart, replaced whole, rows stored in ascending key order.

    Rows are range partitioned on the key and sorted inside each partition, so every
    file holds an ascending key range.  Reading back checks the count and, using the
    Parquet row index, that no row in a file follows a greater key.
    """
    version = store.begin()
    for name, df in marts.items():
        keys = list(MART_KEYS[name])
        version.write(name, df.repartitionByRange(*keys).sortWithinPartitions(*keys))
    version.publish()
    reports = []
    for name in marts:
        keys = list(MART_KEYS[name])
        back = version.read(name).select(
            *keys, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
        )
        before = back.select(
            "_file",
            (F.col("_row") + 1).alias("_row"),
            F.struct(*keys).alias("_prev_key"),
        )
        disorder = back.join(before, ["_file", "_row"]).where(F.struct(*keys) < F.col("_prev_key"))
        reports.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("mart_name"),
                "row_count",
                (disorder.agg(F.count(F.lit(1))).scalar() == 0).alias("ordered"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- wide rows


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key values held by more than one row (NULL is a value)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("duplicate_keys"))
    )


def export_wide_rows(marts: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """One wide-row table per mart with a (partition key, clustering key) primary key.

    The key is checked for uniqueness before anything is written.
    """
    tables = {}
    for name, df in marts.items():
        partition, clustering = WIDE_ROW_KEYS[name]
        if partition not in df.columns:
            df = df.withColumn(partition, F.pmod(clustering, F.lit(BUCKETS)).cast("int"))
        dupes = duplicate_keys(df, [partition, clustering]).first()["duplicate_keys"]
        if dupes:
            raise ValueError(f"{name}: {dupes} duplicate wide-row keys")
        tables[name] = df
    version = store.begin()
    rows = []
    for name, df in tables.items():
        keys = list(WIDE_ROW_KEYS[name])
        version.write(name, df.repartition(keys[0]))
        back = version.read(name)
        rows.append(
            (
                name,
                *keys,
                back.count(),
                duplicate_keys(back, keys).first()["duplicate_keys"],
            )
        )
    version.publish()
    return store.spark.createDataFrame(
        rows,
        "mart_name string, partition_key string, clustering_key string, row_count bigint, duplicate_keys bigint",
    )


# ---------------------------------------------------------------- graph

ENTITY_NODES = (
    ("mart_customers", "Customer", "customer_country", "LIVES_IN"),
    ("mart_stores", "Store", "store_country", "LOCATED_IN"),
    ("mart_suppliers", "Supplier", "supplier_country", "BASED_IN"),
)


def _properties(df: DataFrame, drop: Sequence[str] = ()) -> Column:
    return F.to_json(F.struct(*[c for c in df.columns if c not in drop]), JSON_OPTIONS)


def graph_elements(marts: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Node and edge sets of the marts: (label, key, properties) and (label, key, target).

    Product nodes carry the columns of both product marts, joined on product_id.
    Category and Country nodes are the distinct non-NULL values they link to.
    """
    products = marts["mart_products"]
    quality = marts["mart_quality"].select(
        "product_id", *[c for c in marts["mart_quality"].columns if c not in products.columns]
    )
    product_nodes = products.join(quality, "product_id", "full_outer")
    nodes = [
        product_nodes.select(
            F.lit("Product").alias("label"), row_key("mart_products").alias("key"), _properties(product_nodes).alias("properties")
        ),
        marts["mart_time"].select(
            F.lit("Month").alias("label"), row_key("mart_time").alias("key"), _properties(marts["mart_time"]).alias("properties")
        ),
    ]
    edges = [
        products.where(F.col("product_category").isNotNull()).select(
            F.lit("IN_CATEGORY").alias("label"), row_key("mart_products").alias("key"), F.col("product_category").alias("target")
        )
    ]
    countries = []
    for mart, label, country, edge in ENTITY_NODES:
        df = marts[mart]
        nodes.append(df.select(F.lit(label).alias("label"), row_key(mart).alias("key"), _properties(df).alias("properties")))
        linked = df.where(F.col(country).isNotNull())
        edges.append(linked.select(F.lit(edge).alias("label"), row_key(mart).alias("key"), F.col(country).alias("target")))
        countries.append(linked.select(F.col(country).alias("key")))
    categories = products.where(F.col("product_category").isNotNull()).select(
        F.col("product_category").alias("key")
    ).distinct()
    nodes.append(
        categories.select(F.lit("Category").alias("label"), "key", F.to_json(F.struct(F.col("key").alias("name"))).alias("properties"))
    )
    all_countries = countries[0]
    for c in countries[1:]:
        all_countries = all_countries.unionByName(c)
    nodes.append(
        all_countries.distinct().select(
            F.lit("Country").alias("label"), "key", F.to_json(F.struct(F.col("key").alias("name"))).alias("properties")
        )
    )
    node_df = nodes[0]
    for n in nodes[1:]:
        node_df = node_df.unionByName(n)
    edge_df = edges[0]
    for e in edges[1:]:
        edge_df = edge_df.unionByName(e)
    return node_df, edge_df


def export_graph(marts: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write nodes and edges; both are unique by label and keys."""
    nodes, edges = graph_elements(marts)
    version = store.begin()
    version.write("nodes", nodes)
    version.write("edges", edges)
    version.publish()
    return (
        version.read("nodes")
        .select(F.lit("node").alias("element"), "label", "key", F.lit(None).cast("string").alias("target"))
        .unionByName(version.read("edges").select(F.lit("edge").alias("element"), "label", "key", "target"))
    )


# ---------------------------------------------------------------- documents and key-values


def mart_documents(name: str, df: DataFrame) -> DataFrame:
    """(collection, _id, document) with the measures nested under 'totals'."""
    plain = [c for c in df.columns if c not in MEASURES]
    measures = [c for c in df.columns if c in MEASURES]
    fields = [F.col(c) for c in plain]
    if measures:
        fields.append(F.struct(*measures).alias("totals"))
    return df.select(
        F.lit(name).alias("collection"),
        row_key(name).alias("_id"),
        F.to_json(F.struct(*fields), JSON_OPTIONS).alias("document"),
    )


def export_documents(marts: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """One collection per mart; one document per mart row."""
    version = store.begin()
    for name, df in marts.items():
        version.write(name, mart_documents(name, df))
    version.publish()
    out = None
    for name in marts:
        part = version.read(name)
        out = part if out is None else out.unionByName(part)
    return out


def mart_records(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.concat(F.lit(f"{name}:"), row_key(name)).alias("record_key"),
        F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("record_value"),
    )


def export_key_values(marts: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Every mart row as one record keyed '<mart>:<row key>', unique by key."""
    records = None
    for name, df in marts.items():
        part = mart_records(name, df)
        records = part if records is None else records.unionByName(part)
    version = store.begin()
    version.write("records", records)
    version.publish()
    return version.read("records")
