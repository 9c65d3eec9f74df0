"""Runnable jobs: each takes a session and the folder of input tables.

A job reads the input tables it needs (``<data_dir>/<table>.parquet``), plans its
work with DataFrames and returns the result as a DataFrame.  Jobs that store tables
write below the session's shared checkpoint folder (see ``salesmart.workspace``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.integrity import union_all
from salesmart.plans import (
    analytics,
    builds,
    countries,
    csv_load,
    exports,
    history,
    incremental,
    integrity,
    maintenance,
    marts,
    persons,
    publish,
    recommendations,
    refresh,
    reports,
    repurchase,
    retention,
    snowflake,
    staging,
    versions,
)
from salesmart.plans.snowflake import Snowflake, lookup_table
from salesmart.plans.star import Star
from salesmart.schema import CUSTOMERS, LATEST_ORDER, LOOKUP_COLUMNS
from salesmart.sources.jdbc import JdbcTarget
from salesmart.sources.tables import read_raw_sales, read_table, table_path
from salesmart.streaming.sales_stream import SalesStream, watched_path
from salesmart.workspace import TableStore, Version, input_fingerprint, job_root, source_key

log = logging.getLogger(__name__)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedup_physical(read_raw_sales(spark, data_dir))


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """The star planned over the raw rows of ``data_dir``.

    Facts come from the copy-free staging rows; dimensions read the raw rows
    directly, since copies cannot change which row is latest.
    """
    raw = read_raw_sales(spark, data_dir)
    return Star(staging.dedup_physical(raw), attribute_rows=raw)


def _stored(spark: SparkSession, job: str, name: str, table: DataFrame) -> DataFrame:
    """Publish a table as a new version of its own and return it as stored."""
    version = TableStore(spark, job_root(spark, job)).begin()
    version.write(name, table)
    version.publish()
    return version.read(name)


# ---------------------------------------------------------------- staging


def staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table (one row per physical row) and return it as stored."""
    return _stored(spark, "staging", "pet_sales_staging", staging.drop_copies(read_raw_sales(spark, data_dir)))


def staging_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.file_counts(read_raw_sales(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.column_profile(staging.drop_copies(read_raw_sales(spark, data_dir)))


def staging_max_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.max_length_check(load_staging(spark, data_dir))


def check_sale_price_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, sales whose total differs from quantity times the product's price."""
    return staging.price_consistency(load_staging(spark, data_dir))


def staging_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.resent_sales(read_raw_sales(spark, data_dir))


# ---------------------------------------------------------------- star tables


def star_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).customers


def star_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).sellers


def star_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).products


def star_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).stores


def star_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).suppliers


def star_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).dates


def star_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).sales


def star_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows beside the star and return them as stored."""
    return _stored(spark, "star_rejects", "star_rejected_sales", load_star(spark, data_dir).rejected)


# ---------------------------------------------------------------- reports


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(load_star(spark, data_dir))


def report_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_revenue(load_star(spark, data_dir))


def report_pet_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units by customer pet type and pet category."""
    return reports.pet_type_revenue(load_star(spark, data_dir))


def report_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first purchase, with how many buy again in each later month."""
    return reports.customer_cohorts(load_star(spark, data_dir))


def report_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_ratings(load_star(spark, data_dir))


def report_product_ratings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_ratings_by_name(load_star(spark, data_dir))


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(load_star(spark, data_dir))


def report_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customers_by_country(load_star(spark, data_dir))


def report_customer_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_avg_check(load_star(spark, data_dir))


def report_customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, active months and revenue per active month of each customer."""
    return reports.customer_lifetime(load_star(spark, data_dir))


def report_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_trends(load_star(spark, data_dir))


def report_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_comparison(load_star(spark, data_dir))


def report_monthly_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_order_size(load_star(spark, data_dir))


def report_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_stores(load_star(spark, data_dir))


def report_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_location(load_star(spark, data_dir))


def report_store_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_avg_check(load_star(spark, data_dir))


def report_store_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product category in each store's revenue."""
    return reports.store_category_mix(load_star(spark, data_dir))


def report_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_suppliers(load_star(spark, data_dir))


def report_supplier_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_avg_price(load_star(spark, data_dir))


def report_sales_by_supplier_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_supplier_country(load_star(spark, data_dir))


def report_rating_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_extremes(load_star(spark, data_dir))


def report_rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_sales_correlation(load_star(spark, data_dir))


def report_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_reviewed(load_star(spark, data_dir))


def report_stock_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each product's stock lasts, and what will be left unsold at its expiry date."""
    return reports.stock_outlook(load_star(spark, data_dir))


def report_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue change per category by volume, price, new and dropped products."""
    return reports.revenue_drivers(load_star(spark, data_dir))


def report_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal index of each product category and calendar month."""
    return reports.seasonality(load_star(spark, data_dir))


def report_late_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each month by how many months late its sales were loaded."""
    return reports.late_revenue(load_star(spark, data_dir))


# ---------------------------------------------------------------- marts


def mart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_products(load_star(spark, data_dir))


def mart_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_customers(load_star(spark, data_dir))


def mart_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_time(load_star(spark, data_dir))


def mart_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_stores(load_star(spark, data_dir))


def mart_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_suppliers(load_star(spark, data_dir))


def mart_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller performance mart: totals, average check and customers served per seller."""
    return marts.mart_sellers(load_star(spark, data_dir))


def mart_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_quality(load_star(spark, data_dir))


# ---------------------------------------------------------------- snowflake


def load_snowflake(spark: SparkSession, data_dir: str) -> Snowflake:
    return Snowflake(load_star(spark, data_dir))


def snow_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each lookup as its own table d_<column>, and return them as one long table."""
    lookups = load_snowflake(spark, data_dir).lookups
    version = TableStore(spark, job_root(spark, "snow_lookups")).begin()
    version.write("_lookups", lookups)
    lookups = version.read("_lookups")
    version.write_all({f"d_{c}": lookup_table(lookups, c) for c in LOOKUP_COLUMNS})
    version.publish()
    stored = [
        version.read(f"d_{c}").select(
            F.lit(c).alias("lookup_name"), "value", "value_id"
        )
        for c in LOOKUP_COLUMNS
    ]
    return union_all(stored)


def snow_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snowflake(spark, data_dir).dates


def snow_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snowflake(spark, data_dir).customers


def snow_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snowflake(spark, data_dir).sellers


def snow_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snowflake(spark, data_dir).stores


def snow_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snowflake(spark, data_dir).suppliers


def snow_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snowflake(spark, data_dir).products


def snow_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snowflake(spark, data_dir).sales


def snow_shared_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one country table for all four entities, and return every spelling with its country."""
    version = TableStore(spark, job_root(spark, "shared_countries")).begin()
    countries.write_shared_countries(load_star(spark, data_dir), version)
    version.publish()
    return version.read("_spellings")


def snow_literal_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return snowflake.literal_entity_counts(load_staging(spark, data_dir))


def snow_literal_fact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return snowflake.literal_fact_size(load_staging(spark, data_dir))


def snow_sales_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return snowflake.literal_fact(load_staging(spark, data_dir))


# ---------------------------------------------------------------- builds


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, job_root(spark, "star"))
    return builds.build_star(read_raw_sales(spark, data_dir), store).counts_frame()


def snow_build(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, job_root(spark, "snowflake"))
    return builds.build_snowflake(read_raw_sales(spark, data_dir), store).counts_frame()


def marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the star, read it back once, then build and publish the marts."""
    star_store = TableStore(spark, job_root(spark, "star"))
    star_version = builds.build_star(read_raw_sales(spark, data_dir), star_store)
    mart_store = TableStore(spark, job_root(spark, "marts"))
    return builds.build_marts(builds.read_star(star_version), mart_store).counts_frame()


# ---------------------------------------------------------------- checks


def _all_tables(spark: SparkSession, data_dir: str) -> tuple[Star, builds.StoredSnowflake, dict[str, DataFrame]]:
    """The star and snowflake of ``data_dir`` as stored tables.

    Checks scan stored Parquet tables: each reference check joins two stored
    tables instead of recomputing both sides from the raw rows.  The model is
    built once per input and shared by all checks: a published build is reused
    while the raw files (paths, sizes and modification times) are unchanged.
    """
    raw = read_raw_sales(spark, data_dir)
    store = TableStore(spark, job_root(spark, "model"))
    source = f"{source_key(data_dir)}:{input_fingerprint(raw)}"
    version = store.find(source) or builds.build_model(raw, store, source)
    star, snow = builds.read_model(version)
    return star, snow, {**star.tables(), **snow.tables()}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.primary_keys(_all_tables(spark, data_dir)[2])


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.unique_values(_all_tables(spark, data_dir)[2])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.foreign_keys(_all_tables(spark, data_dir)[2])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.not_null(_all_tables(spark, data_dir)[2])


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    return integrity.star_reconciliation(star.staging, star.sales, star.rejected)


def snow_star_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    star, snow, _ = _all_tables(spark, data_dir)
    return integrity.snow_star_consistency(star, snow)


def latest_tie_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.latest_tie_customers(load_staging(spark, data_dir))


# ---------------------------------------------------------------- incremental loads

# Rows loaded from this time on are the increment appended to the existing star.
INCREMENT_CUTOFF = dt.datetime(2024, 7, 1)


def customer_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest customers into the stored dimension; publish and report the merge."""
    stored = read_table(spark, data_dir, "customer_dim_prev")
    merged = incremental.upsert_customers(stored, incremental.incoming_customers(read_raw_sales(spark, data_dir)))
    store = TableStore(spark, job_root(spark, "customer_dim"))
    version = store.begin()
    version.write("_merge", merged)
    version.write("customer_dim", version.read("_merge").drop("change"))
    version.publish()
    return version.read("_merge")


def store_dim_append_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored store dimension with new names; publish and return it."""
    stored = read_table(spark, data_dir, "store_dim_prev")
    incoming = incremental.latest_attributes(read_raw_sales(spark, data_dir), incremental.STORES)
    store = TableStore(spark, job_root(spark, "store_dim"))
    version = store.begin()
    version.write("store_dim", incremental.append_store_keys(stored, incoming))
    version.publish()
    return version.read("store_dim")


def star_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star of rows loaded before the cut-off, then append the rest to it."""
    raw = read_raw_sales(spark, data_dir)
    store = TableStore(spark, job_root(spark, "star_incremental"))
    stored = maintenance.create_star(raw.where(F.col("loaded_at") < F.lit(INCREMENT_CUTOFF)), store)
    version = maintenance.append_rows(stored, raw, INCREMENT_CUTOFF)
    if version is stored:
        return stored.read("star_sales").limit(0)
    version.publish()
    return version.read_own("star_sales")


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build star and marts of rows loaded before the cut-off, then bring both up to date; report each mart's changes."""
    raw = read_raw_sales(spark, data_dir)
    store = TableStore(spark, job_root(spark, "marts_incremental"))
    star = maintenance.create_star(raw.where(F.col("loaded_at") < F.lit(INCREMENT_CUTOFF)), store)
    return maintenance.refresh_marts(maintenance.create_marts(star), raw, INCREMENT_CUTOFF)[1]


def star_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star that keeps every version of each entity; return the facts with the versions they were made under."""
    version = TableStore(spark, job_root(spark, "star_history")).begin()
    versions.write_history_star(read_raw_sales(spark, data_dir), version)
    version.publish()
    return version.read("sales")


def star_merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star with one customer per person instead of one per id; return the persons with their sales."""
    version = TableStore(spark, job_root(spark, "star_persons")).begin()
    persons.write_person_star(read_raw_sales(spark, data_dir), version)
    version.publish()
    columns = ["customer_id", "merged_ids", *(out for out, _ in CUSTOMERS.attributes), "sales_count", "units", "revenue"]
    return version.read("person_totals").select(*columns)


def star_withdraw_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star, then take the file with the newest sale out of it; report each table's changes."""
    store = TableStore(spark, job_root(spark, "star_withdrawal"))
    stored = maintenance.create_star(read_raw_sales(spark, data_dir), store)
    source_file = maintenance.newest_file(stored.read("_staging"))
    return maintenance.withdraw_file(stored, source_file)[1]


def customer_data_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables, clear the personal data of former customers, and list the customers."""
    stored = retention.build_tables(read_raw_sales(spark, data_dir), TableStore(spark, job_root(spark, "retention")))
    return retention.customers_after_clearing(retention.clear_expired(stored))


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_history(load_staging(spark, data_dir))


# ---------------------------------------------------------------- analytics


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_monthly(read_raw_sales(spark, data_dir))


def approx_check_quantiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.check_quantiles_by_store(load_star(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.heavy_products(load_star(spark, data_dir))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rfm_segments(load_star(spark, data_dir))


def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.kmeans_segments(load_star(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.identity_groups(load_staging(spark, data_dir))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every customer, stored beside the hit rate on hidden purchases."""
    sales = load_star(spark, data_dir).accepted.select(
        F.col("sale_customer_id").alias("customer_id"), F.col("sale_product_id").alias("product_id"), *LATEST_ORDER
    )
    version = TableStore(spark, job_root(spark, "recommendations")).begin()
    version.write("_sales", sales)
    sales = version.read("_sales")
    version.write("_bought", sales.select("customer_id", "product_id").distinct())
    version.write("recommendations", recommendations.recommend(version.read("_bought")))
    version.write("hit_rate", recommendations.hit_rate(sales, LATEST_ORDER))
    version.publish()
    log.info("recommendations: %s", version.read("hit_rate").first())
    return version.read("recommendations")


def customer_repurchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of buying again within 90 days, stored beside the figures of a test on the last 90."""
    daily = load_star(spark, data_dir).accepted.groupBy(F.col("sale_customer_id").alias("customer_id"), "sale_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    version = TableStore(spark, job_root(spark, "repurchase")).begin()
    version.write("_daily", daily)
    daily = version.read("_daily")
    today = daily.agg(F.max("sale_date")).first()[0]
    if today is None:
        return spark.createDataFrame([], "customer_id bigint, probability double")
    version.write("forecast", repurchase.forecast(daily, today)[0].select("customer_id", "probability"))
    version.write("quality", repurchase.forecast_quality(daily, today))
    version.publish()
    log.info("repurchase forecast: %s", version.read("quality").first())
    return version.read("forecast")


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_forecast(analytics.monthly_revenue(load_star(spark, data_dir)))


# ---------------------------------------------------------------- exports


def _published_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The marts of ``data_dir`` as stored tables, built once while the raw files are unchanged."""
    raw = read_raw_sales(spark, data_dir)
    source = f"{source_key(data_dir)}:{input_fingerprint(raw)}"
    store = TableStore(spark, job_root(spark, "export_marts"))
    version = store.find(source)
    if version is None:
        version = store.begin(source)
        builds.write_star(Star(builds.stage_raw(raw, version)), version)
        builds.write_marts(builds.read_star(version), version)
        version.publish()
    return {name: version.read(name) for name in marts.MART_KEYS}


def _export_store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, job_root(spark, f"exports/{folder}"))


def export_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_columnar(_published_marts(spark, data_dir), _export_store(spark, "columnar"))


def export_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_wide_rows(_published_marts(spark, data_dir), _export_store(spark, "wide_rows"))


def export_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_graph(_published_marts(spark, data_dir), _export_store(spark, "graph"))


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_documents(_published_marts(spark, data_dir), _export_store(spark, "documents"))


def export_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_key_values(_published_marts(spark, data_dir), _export_store(spark, "key_values"))


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows to star, snowflake, marts and every export, resuming a failed run."""
    pipeline = refresh.Pipeline(spark, job_root(spark, "refresh"))
    return pipeline.run(read_raw_sales(spark, data_dir))


# ---------------------------------------------------------------- CSV loads


def _write_csv_records(version: Version, lines: DataFrame) -> None:
    """Write the export files, load them, and store their staging rows and the quarantine."""
    classified = csv_load.load_records(version.store.spark, lines, f"{version.path}/_landing")
    version.write("_records", classified.select("file_name", "line_number", "reason", "column_name", "fields", "field_count"))
    stored = version.read("_records")
    version.write("staging", csv_load.staging_rows(stored))
    version.write("quarantine", csv_load.quarantine_rows(stored))


def _csv_ingest(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore(spark, job_root(spark, "csv_ingest"))
    version = store.begin()
    _write_csv_records(version, read_table(spark, data_dir, "csv_export_lines"))
    version.publish()
    return store


def csv_ingest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows of every valid record of the exported CSV files."""
    return _csv_ingest(spark, data_dir).read("staging")


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the exported CSV files: each invalid record with its first failure."""
    return _csv_ingest(spark, data_dir).read("quarantine")


def refresh_with_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported CSV files and the raw rows into one star and its marts; report every table."""
    version = TableStore(spark, job_root(spark, "refresh_with_csv")).begin()
    _write_csv_records(version, read_table(spark, data_dir, "csv_export_lines"))
    staged = refresh.combined_staging(staging.drop_copies(read_raw_sales(spark, data_dir)), version.read("staging"))
    refresh.write_star_and_marts(staged, version)
    version.publish()
    return refresh.table_totals(version)


def csv_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the stopped load logged in file_loads: load every file not yet committed."""
    loader = csv_load.CsvLoader(spark, job_root(spark, f"csv_load/{source_key(data_dir)}"))
    return loader.load(read_table(spark, data_dir, "csv_export_lines"), read_table(spark, data_dir, "file_loads"))


# ---------------------------------------------------------------- streaming


def _sales_stream(spark: SparkSession, data_dir: str) -> SalesStream:
    """Run the raw-row streams over what the raw table holds now, resuming earlier runs.

    Stream state is kept per input location, so a rerun on the same input finds
    nothing new and leaves every output as it was.
    """
    source = table_path(data_dir, "pet_sales_raw")
    stream = SalesStream(spark, job_root(spark, f"sales_stream/{source_key(source)}"))
    stream.run(watched_path(source))
    return stream


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging table fed exactly once by the deduplicating raw-row stream."""
    return _sales_stream(spark, data_dir).staging()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day sales totals of the stream, rows more than 30 days late left out."""
    return _sales_stream(spark, data_dir).daily_revenue()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side table of the stream: staging rows loaded more than 30 days after their sale."""
    return _sales_stream(spark, data_dir).late()


# ---------------------------------------------------------------- database publishing


def staging_jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the database's staging table with the staging rows and read it back in ranges.

    The database is the one named by the session settings ``salesmart.jdbc.*``
    (see ``JdbcTarget.from_session``).
    """
    return publish.staging_round_trip(spark, load_staging(spark, data_dir), JdbcTarget.from_session(spark))


def star_jdbc_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star, then replace its seven tables in the database, dimensions first."""
    target = JdbcTarget.from_session(spark)
    version = builds.build_star(read_raw_sales(spark, data_dir), TableStore(spark, job_root(spark, "star")))
    return publish.publish_star(spark, builds.read_star(version).tables(), target)
