"""Appending to a stored star and withdrawing files, against stars built from scratch."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.plans import maintenance, marts
from salesmart.plans.staging import dedup_physical
from salesmart.plans.star import Star
from salesmart.schema import DIMENSIONS
from salesmart.sources.tables import read_raw_sales
from salesmart.workspace import TableStore

CUTOFF = dt.datetime(2024, 7, 1)


def entities(star) -> dict[str, Counter]:
    """Every table of a star without its generated ids; sales name their store, supplier and date."""
    found = {}
    for spec, name in zip(DIMENSIONS, ("customers", "sellers", "products", "stores", "suppliers")):
        columns = [c for c in spec.columns if c != spec.surrogate]
        found[name] = Counter(map(tuple, getattr(star, name).select(*columns).collect()))
    found["dates"] = Counter(map(tuple, star.dates.drop("date_id").collect()))
    found["rejected"] = Counter(map(tuple, star.rejected.collect()))
    stores = star.stores.select(F.col("store_id").alias("sale_store_id"), "store_name")
    suppliers = star.suppliers.select(F.col("supplier_id").alias("sale_supplier_id"), "supplier_name")
    dates = star.dates.select(F.col("date_id").alias("sale_date_id"), "full_date")
    sales = star.sales.join(stores, "sale_store_id").join(suppliers, "sale_supplier_id").join(dates, "sale_date_id")
    named = sales.select(
        "sale_customer_id", "sale_seller_id", "sale_product_id", "store_name", "supplier_name", "full_date",
        "sale_quantity", "sale_total_price",
    )
    found["sales"] = Counter(map(tuple, named.collect()))
    return found


def ids(version) -> dict[str, dict]:
    pairs = {"star_stores": ("store_name", "store_id"), "star_suppliers": ("supplier_name", "supplier_id"),
             "star_dates": ("full_date", "date_id")}
    return {t: {r[0]: r[1] for r in version.read(t).select(*c).collect()} for t, c in pairs.items()}


@pytest.fixture()
def raw(spark, odd_dir):
    return read_raw_sales(spark, odd_dir)


def test_append_equals_a_rebuild_and_leaves_old_files(spark, raw, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = maintenance.create_star(raw.where(F.col("loaded_at") < F.lit(CUTOFF)), store)
    files = {f: f.stat().st_mtime_ns for f in Path(first.path).rglob("*.parquet")}
    second = maintenance.append_rows(first, raw, CUTOFF)
    second.publish()
    assert entities(maintenance.read_star(store.latest())) == entities(Star(dedup_physical(raw)))
    assert files == {f: f.stat().st_mtime_ns for f in Path(first.path).rglob("*.parquet")}
    assert set(second.folders("star_sales")) == {first.table_path("star_sales"), second.table_path("star_sales")}
    before, after = ids(first), ids(second)
    for table, known in before.items():
        assert known.items() <= after[table].items()
        assert len(set(after[table].values())) == len(after[table])
    numbers = [r.sale_id for r in second.read("star_sales").collect()]
    assert sorted(numbers) == list(range(1, len(numbers) + 1))
    # nothing new arrives: no version is made
    assert maintenance.append_rows(second, raw, CUTOFF) is second


def test_withdrawal_equals_a_star_without_the_file(spark, raw, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = maintenance.create_star(raw, store)
    file = maintenance.newest_file(first.read("_staging"))
    second, report = maintenance.withdraw_file(first, file)
    rest = Star(dedup_physical(raw.where(F.col("source_file") != file)))
    assert entities(maintenance.read_star(store.latest())) == entities(rest)
    before, after = ids(first), ids(second)
    for table in before:
        assert after[table].items() <= before[table].items()
    old_sales = {r.sale_id: r for r in first.read("star_sales").collect()}
    assert all(old_sales[r.sale_id] == r for r in second.read("star_sales").collect())

    old, new = entities(maintenance.read_star(first)), entities(rest)
    for r in report.collect():
        name = r.table_name.removeprefix("star_").removesuffix("_sales")
        assert (r.rows_before, r.rows_after) == (old[name].total(), new[name].total())
        assert r.rows_removed == r.rows_before - r.rows_after
        changed = {row[0] for row in new[name] - old[name]} if name not in ("sales", "rejected", "dates") else ()
        assert r.rows_changed == len(changed)

    third, again = maintenance.withdraw_file(second, file)
    assert third is second
    assert all(r.rows_removed == r.rows_changed == 0 for r in again.collect())


def test_withdrawal_copies_only_staging_files_that_hold_the_file(spark, tmp_path):
    """Three Parquet files, in a folder whose name needs escaping; the faulty export stands in one of them."""
    store = TableStore(spark, str(tmp_path / "a b%20c"))
    first = store.begin()
    exports = ["a.csv", "a.csv", "b.csv", "faulty.csv", "c.csv", "c.csv"]
    rows = spark.createDataFrame([(name, line) for line, name in enumerate(exports)], "source_file string, source_line int")
    for part in range(3):
        first.write(f"part{part}", rows.where(F.floor(F.col("source_line") / 2) == part).coalesce(1))
    first._share("_staging", [first.table_path(f"part{part}") for part in range(3)], 6)
    second = store.begin()
    assert second.drop_rows("_staging", F.col("source_file") == "faulty.csv", first) == 5
    assert sorted(r.source_line for r in second.read("_staging").collect()) == [0, 1, 2, 4, 5]
    assert [r.source_line for r in second.read_own("_staging").collect()] == [2]

    third = store.begin()
    assert third.drop_rows("_staging", F.lit(True), second) == 0
    assert third.read("_staging").columns == rows.columns and third.read("_staging").isEmpty()


def test_appending_after_a_withdrawal(spark, raw, tmp_path):
    """A corrected file can be loaded again once the faulty one is gone."""
    first = maintenance.create_star(raw, TableStore(spark, str(tmp_path)))
    file = maintenance.newest_file(first.read("_staging"))
    second, _ = maintenance.withdraw_file(first, file)
    third = maintenance.append_rows(second, raw.where(F.col("source_file") == file), dt.datetime(1970, 1, 1))
    assert entities(maintenance.read_star(third)) == entities(Star(dedup_physical(raw)))


def keyed(rows, name) -> dict[tuple, tuple]:
    """A mart's rows by key, with the names of stores and suppliers for their ids and doubles rounded."""
    keys = {"mart_stores": ("store_name",), "mart_suppliers": ("supplier_name",)}.get(name, marts.MART_KEYS[name])
    rest = [c for c in rows.columns if c not in ("store_id", "supplier_id")]
    tidy = lambda v: float(f"{v:.8g}") if isinstance(v, float) else v
    return {tuple(r[k] for k in keys): tuple(tidy(r[c]) for c in rest) for r in rows.collect()}


def test_refreshed_marts_equal_marts_of_a_rebuilt_star(spark, raw, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = maintenance.create_marts(maintenance.create_star(raw.where(F.col("loaded_at") < F.lit(CUTOFF)), store))
    second, report = maintenance.refresh_marts(first, raw, CUTOFF)
    rebuilt = Star(dedup_physical(raw))
    found = {r.table_name: r for r in report.collect()}
    assert set(found) == set(marts.MARTS)
    latest = store.latest()
    assert latest.path == second.path
    sold = lambda version: sum(r.sale_total_price or 0.0 for r in version.read("star_sales").collect())
    for name, r in found.items():
        before, after = keyed(first.read(name), name), keyed(latest.read(name), name)
        assert after == keyed(marts.MARTS[name](rebuilt), name)
        assert (r.rows_before, r.rows_after, r.rows_added) == (len(before), len(after), len(after.keys() - before.keys()))
        assert r.rows_changed == sum(after[k] != before[k] for k in before)
        if name == "mart_quality":
            assert r.revenue_added is None
        else:
            assert r.revenue_added == pytest.approx(sold(latest) - sold(first))

    third, again = maintenance.refresh_marts(latest, raw, CUTOFF)
    assert third is latest
    assert all(r.rows_added == r.rows_changed == 0 and not r.revenue_added for r in again.collect())
