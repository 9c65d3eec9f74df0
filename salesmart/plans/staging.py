"""Staging table built from raw sale rows, and the loader's data-quality views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.repeats import split_repeated
from salesmart.schema import (
    FIELD_TYPES,
    PHYSICAL_KEY,
    RAW_COLUMNS,
    STAGING_COLUMNS,
    TEXT_COLUMNS,
    text_limit,
)


def dedup_physical(raw: DataFrame) -> DataFrame:
    """One row per physical row (source_file, source_line); all 53 columns unchanged.

    Rows sharing a physical key are exact copies, so which one survives does not
    matter.  Re-sent sales (same content, another file or line) all stay.  Columns that a
    query doesn't need are not shuffled; ``drop_copies`` suits queries that need them all.
    """
    return raw.dropDuplicates(list(PHYSICAL_KEY)).select(*RAW_COLUMNS)


def drop_copies(raw: DataFrame) -> DataFrame:
    """The rows of ``dedup_physical``, for use in full width.

    Only rows that have copies are shuffled.  They are sorted after the shuffle alone,
    since sorting wide rows as they are read would spill most of the input.
    """
    single, copied = split_repeated(raw.select(*RAW_COLUMNS), PHYSICAL_KEY)
    return single.unionByName(dedup_physical(copied.repartition(*PHYSICAL_KEY)))


def drop_known(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``drop_copies`` whose physical key no ``stored`` row has (NULL equal to NULL)."""
    arriving = [F.col(key).alias(f"_{key}") for key in PHYSICAL_KEY]
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in PHYSICAL_KEY]
    known = stored.select(*PHYSICAL_KEY).join(raw.select(*arriving), same, "left_semi")
    rows = raw.select(*RAW_COLUMNS, F.lit(False).alias("_known")).unionByName(
        known.withColumn("_known", F.lit(True)), allowMissingColumns=True
    )
    single, copied = split_repeated(rows, PHYSICAL_KEY)
    found = copied.where("_known").select(*arriving)
    fresh = dedup_physical(copied.where(~F.col("_known")).repartition(*PHYSICAL_KEY)).join(found, same, "left_anti")
    return single.where(~F.col("_known")).select(*RAW_COLUMNS).unionByName(fresh)


def file_counts(raw: DataFrame) -> DataFrame:
    """Per source file: all rows, distinct lines, repeats and the load time span."""
    lines = raw.groupBy("source_file", "source_line").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    return lines.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    )


def _comparable_text(column: str) -> F.Column:
    """Value as text for exact distinct counting; floats compare by value."""
    kind = FIELD_TYPES[column]
    col = F.col(column)
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        col = F.when(col == 0, F.lit(0.0).cast(kind)).otherwise(col)
    return col.cast("string")


def column_profile(staging: DataFrame) -> DataFrame:
    """Per column: filled values, NULLs and distinct non-NULL values.

    The columns are unpivoted into (column_name, value) and counted with two
    aggregations; both combine map-side, so a dominant value stays cheap.
    """
    total = staging.agg(F.count(F.lit(1)).alias("n"))
    long = staging.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), _comparable_text(c).alias("value"))
                    for c in RAW_COLUMNS
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("non_null"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
    )
    names = staging.sparkSession.createDataFrame(
        [(c,) for c in RAW_COLUMNS], "column_name string"
    )
    rows = total.scalar()
    return (
        names.join(per_column, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("non_null", F.lit(0).cast("bigint")).alias("non_null"),
            (rows - F.coalesce("non_null", F.lit(0))).cast("bigint").alias("nulls"),
            F.coalesce("distinct_values", F.lit(0).cast("bigint")).alias("distinct_values"),
        )
    )


def max_length_check(staging: DataFrame) -> DataFrame:
    """Per text column: declared limit, longest value in characters, and violations.

    One pass computes all 35 columns' aggregates; the one-row result is then turned
    into one row per column.
    """
    checks = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(text_limit(c)).cast("int").alias("limit_chars"),
            F.max(F.length(c)).cast("int").alias("max_length"),
            F.count_if(F.length(c) > text_limit(c)).cast("bigint").alias("violations"),
        )
        for c in TEXT_COLUMNS
    ]
    return staging.agg(F.array(*checks).alias("checks")).select(
        F.explode("checks").alias("c")
    ).select("c.*")


SALE_CONTENT_COLUMNS: tuple[str, ...] = tuple(c for c in STAGING_COLUMNS if c != "id")


# A stored total may differ from quantity times price by float rounding; a
# difference above half a cent is a real mismatch.
PRICE_TOLERANCE = 0.005


def price_consistency(staging: DataFrame) -> DataFrame:
    """Per source file: rows, rows with quantity, price and total all present,
    rows whose stored total differs from quantity times the product's price, and
    the largest such difference.

    One grouped aggregation over the files; partial aggregates combine on the map
    side, so a file holding most of the rows is no burden on one task.
    """
    difference = F.abs(
        F.col("sale_total_price").cast("double")
        - F.col("sale_quantity").cast("double") * F.col("product_price").cast("double")
    )
    present = (
        F.col("sale_quantity").isNotNull() & F.col("product_price").isNotNull() & F.col("sale_total_price").isNotNull()
    )
    return staging.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(present).cast("bigint").alias("checked"),
        F.count_if(difference > PRICE_TOLERANCE).cast("bigint").alias("mismatched"),
        F.max(difference).alias("max_difference"),
    )


def content_digest() -> F.Column:
    """SHA-256 of a row's 49 sale columns; equal exactly when the columns are (NULL equal to NULL).

    Every value goes in with its length, so values can't run into each other or stand for a NULL.
    """
    texts = [_comparable_text(c) for c in SALE_CONTENT_COLUMNS]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def resent_sales(raw: DataFrame) -> DataFrame:
    """Staging rows repeating an earlier one in all 49 sale columns (NULL equal to NULL).

    Rows whose content occurs once are left out by its hash.  The others are shuffled with
    their place, load time and a digest of their content, never whole, so an input that was
    sent again as a whole stays cheap.

    Groups are found by aggregation (map-side combined, so a large group never lands
    in one task); only groups of two or more rows are joined back to their rows.
    """
    repeated = split_repeated(raw, SALE_CONTENT_COLUMNS)[1]
    staging = (
        repeated.select("loaded_at", *PHYSICAL_KEY, content_digest().alias("_content"))
        .dropDuplicates(list(PHYSICAL_KEY))
        .select("_content", F.struct("loaded_at", *PHYSICAL_KEY).alias("_row"))
    )
    groups = (
        staging.groupBy("_content")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
        .where(F.col("_rows") > 1)
    )
    return staging.join(groups, "_content").where(F.col("_row") != F.col("_first")).select(
        F.col("_row.source_file").alias("source_file"),
        F.col("_row.source_line").alias("source_line"),
        F.col("_first.source_file").alias("first_source_file"),
        F.col("_first.source_line").alias("first_source_line"),
    )
