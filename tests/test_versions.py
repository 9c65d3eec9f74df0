"""Versions of entities across block borders, and the stored star that refers to them."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans import versions
from salesmart.plans.staging import dedup_physical
from salesmart.schema import CUSTOMERS, DIMENSIONS, LATEST_ORDER
from salesmart.sources.tables import read_raw_sales
from salesmart.workspace import TableStore


@pytest.mark.parametrize("block_rows", [1, 2, 7, 100_000])
def test_versions_do_not_depend_on_the_block_length(spark, odd_dir, block_rows):
    staging = dedup_physical(read_raw_sales(spark, odd_dir))
    expected, last, number = {}, {}, {}
    names = [source for _, source in CUSTOMERS.attributes]
    dated = staging.where("sale_customer_id IS NOT NULL AND sale_date IS NOT NULL").orderBy(*LATEST_ORDER)
    for r in dated.collect():
        attributes = tuple(r[n] for n in names)
        if last.get(r.sale_customer_id) != attributes:
            number[r.sale_customer_id] = number.get(r.sale_customer_id, 0) + 1
        last[r.sale_customer_id] = attributes
        expected[r.source_file, r.source_line] = number[r.sale_customer_id]
    found = versions.row_versions(staging, CUSTOMERS, block_rows).collect()
    assert len(found) == len(expected)
    assert {(r.source_file, r.source_line): r.version for r in found} == expected


def test_stored_versions_match_the_customer_history_and_the_star(spark, odd_dir, tmp_path):
    version = TableStore(spark, str(tmp_path)).begin()
    versions.write_history_star(read_raw_sales(spark, odd_dir), version)
    history = jobs.customer_scd2_history(spark, odd_dir)
    stored = version.read("customer_versions").select(*history.columns)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, history.collect()))
    star = jobs.load_star(spark, odd_dir)
    for spec, name in zip(DIMENSIONS, ("customers", "sellers", "products", "stores", "suppliers")):
        columns = versions.versioned(spec).columns
        current = version.read(f"{versions.entity_name(spec)}_versions").where("is_current").select(*columns)
        latest = {r[spec.key_as]: r for r in getattr(star, name).select(*columns).collect()}
        assert all(latest[r[spec.key_as]] == r for r in current.collect())


def test_only_rows_that_start_a_version_carry_attributes(spark, odd_dir):
    rows = versions.row_versions(dedup_physical(read_raw_sales(spark, odd_dir)), CUSTOMERS)
    filled = " OR ".join(f"{out} IS NOT NULL" for out, _ in CUSTOMERS.attributes)
    assert rows.where(f"NOT starts AND ({filled})").isEmpty()
    assert not rows.where(f"starts AND ({filled})").isEmpty()
