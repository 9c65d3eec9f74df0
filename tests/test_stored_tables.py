"""Jobs that change several stored tables at once: retention, shared countries, combined loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import builds, countries, marts, refresh, retention
from salesmart.plans.csv_load import load_records, staging_rows
from salesmart.plans.staging import dedup_physical
from salesmart.plans.star import Star
from salesmart.sources.tables import read_raw_sales, read_table
from salesmart.workspace import TableStore


def digest(df):
    """A value that equals another table's only if both hold the same rows."""
    return df.select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")).agg(F.count("h"), F.sum("h")).first()


@pytest.fixture(scope="module")
def cleared(spark, odd_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("retention")))
    before = retention.build_tables(read_raw_sales(spark, odd_dir), store)
    plain = {name: digest(before.read(name)) for name in (*builds.STAR_TABLES, *builds.SNOW_TABLES, *marts.MARTS)}
    return before, plain, retention.clear_expired(before)


def test_expired_customers_are_cleared_everywhere(cleared):
    before, plain, version = cleared
    expired = version.read("_last_sales").where("anonymized").select("customer_id")
    assert expired.count() > 0
    for name, (key, columns) in retention.PERSONAL.items():
        rows = version.read(name)
        met = rows.join(expired.withColumnRenamed("customer_id", key), key, "left_semi")
        assert met.count() > 0
        assert met.agg(*[F.count(c) for c in columns]).first() == tuple([0] * len(columns))
        assert rows.count() == version.counts[name]
        assert not os.path.exists(before.table_path(name))  # the data is not left in the replaced table
    for name, was in plain.items():
        if name not in (*retention.PERSONAL, "d_customer_postal_code"):
            assert digest(version.read(name)) == was


def test_postal_codes_without_customers_are_dropped(cleared):
    version = cleared[2]
    codes = version.read("d_customer_postal_code")
    used = version.read("_staging").select(F.col("customer_postal_code").alias("value")).where("value IS NOT NULL").distinct()
    assert {r.value for r in codes.collect()} == {r.value for r in used.collect()}
    ids = version.read("d_customers").select(F.col("customer_postal_code_id").alias("value_id")).where("value_id IS NOT NULL")
    assert ids.join(codes, "value_id", "left_anti").count() == 0


def test_clearing_again_changes_nothing(cleared):
    version = cleared[2]
    names = (*builds.STAR_TABLES, *builds.SNOW_TABLES, *marts.MARTS)
    was = {name: digest(version.read(name)) for name in names}
    again = retention.clear_expired(version.store.latest())
    assert {name: digest(again.read(name)) for name in names} == was


def test_wide_rows_are_cleared_without_a_shuffle(spark):
    """Only the expired ids move, however large their table is; too many of them are joined by a shuffle."""
    rows = spark.createDataFrame([(1, "Ann"), (1, "Ann"), (2, "Bob"), (None, "Eve")], "customer_id bigint, first_name string")
    last = spark.createDataFrame([(1, True), (2, False)], "customer_id bigint, anonymized boolean")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    was = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for most, joined in ((1, "BroadcastHashJoin"), (0, "SortMergeJoin")):
            found = retention.cleared(rows, retention.expired_customers(last, most), "customer_id", ("first_name",))
            assert joined in found._jdf.queryExecution().executedPlan().toString()
            assert {tuple(r) for r in found.collect()} == {(1, None), (2, "Bob"), (None, "Eve")}
            assert found.count() == 4
    finally:
        spark.conf.set(limit, was)


def test_folders_of_other_runs_are_never_deleted(cleared):
    with pytest.raises(PermissionError):
        cleared[2].store.latest().delete_own("star_sales")


def test_entities_refer_to_one_country_table(spark, odd_dir, tmp_path):
    star = Star(dedup_physical(read_raw_sales(spark, odd_dir)))
    version = TableStore(spark, str(tmp_path)).begin()
    countries.write_shared_countries(star, version)
    names = version.read("d_country")
    assert names.count() == names.select("country_id").distinct().count() == names.select("country").distinct().count()
    for entity, key in (("customers", "customer"), ("sellers", "seller"), ("stores", "store"), ("suppliers", "supplier")):
        encoded = version.read(f"d_{entity}").join(names, F.col(f"{key}_country_id") == F.col("country_id"), "left")
        told = {r[0]: r[1] for r in encoded.select(f"{key}_id", "country").collect()}
        for key_id, country in getattr(star, entity).select(f"{key}_id", "country").collect():
            blank = country is None or not country.strip(" ")
            assert (told[key_id] is None) == blank
            assert blank or told[key_id].lower() == country.strip(" ").lower()


def test_both_sources_meet_in_one_star(spark, odd_dir, tmp_path):
    records = staging_rows(load_records(spark, read_table(spark, odd_dir, "csv_export_lines"), str(tmp_path / "landing"))).checkpoint()
    staged = dedup_physical(read_raw_sales(spark, odd_dir))
    version = TableStore(spark, str(tmp_path / "store")).begin()
    refresh.write_star_and_marts(refresh.combined_staging(staged, records), version)
    told = {r.table_name: r for r in refresh.table_totals(version).collect()}
    assert told["star_sales"].row_count + told["star_rejected_sales"].row_count == staged.count() + records.count()
    for name in marts.MARTS:
        assert told[name].units == told["star_sales"].units
        if name == "mart_quality":
            assert told[name].revenue is None
        else:
            assert told[name].revenue == pytest.approx(told["star_sales"].revenue)
    units = staged.agg(F.sum("sale_quantity")).first()[0] + records.agg(F.sum("sale_quantity")).first()[0]
    assert told["star_sales"].units + told["star_rejected_sales"].units == units
    assert told["star_customers"].units is None
