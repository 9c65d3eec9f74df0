"""Exports read back exactly as the marts, merge by key, and the pipeline restarts.

Each export is checked by an exact round trip: parsing what was written must give
the mart rows again, and writing twice must not add rows.
"""

from __future__ import annotations

import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import exports, refresh, star
from salesmart.plans.marts import MART_KEYS
from salesmart.schema import DIMENSIONS
from salesmart.sources.tables import read_raw_sales
from salesmart.workspace import TableStore

from compare import normalise


@pytest.fixture(scope="module")
def marts(spark, tiny_dir):
    return jobs._published_marts(spark, tiny_dir)


def _store(spark, name):
    return TableStore(spark, tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp"))


def _rows(df):
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


def test_columnar_round_trip_and_order(spark, marts):
    store = _store(spark, "columnar")
    report = {r.mart_name: r for r in exports.export_columnar(marts, store).collect()}
    exports.export_columnar(marts, store)
    for name, df in marts.items():
        back = store.read(name)
        assert back.schema == df.schema
        assert _rows(back) == _rows(df)
        assert report[name].row_count == df.count()
        assert report[name].ordered


def test_wide_rows_upsert_keeps_one_row_per_key(spark, marts):
    store = _store(spark, "wide")
    exports.export_wide_rows(marts, store)
    report = exports.export_wide_rows(marts, store).collect()
    for r in report:
        assert r.duplicate_keys == 0
        assert r.row_count == marts[r.mart_name].count()
        key_columns = r.partition_key.split(",") + r.clustering_key.split(",")
        assert set(MART_KEYS[r.mart_name]) <= set(key_columns)
        mart = marts[r.mart_name]
        assert _rows(store.read(r.mart_name).select(*mart.columns)) == _rows(mart)


def _canonical(row: dict) -> str:
    return str(sorted(row.items()))


def _parsed(value):
    return {k: normalise(v) for k, v in json.loads(value).items()}


def _mart_dicts(df):
    return [{k: normalise(v) for k, v in r.asDict().items()} for r in df.collect()]


def test_documents_flatten_to_mart_rows(spark, marts):
    store = _store(spark, "docs")
    exports.export_documents(marts, store)
    docs = exports.export_documents(marts, store).collect()
    by_collection: dict[str, list] = {}
    for d in docs:
        doc = json.loads(d.document)
        flat = {**{k: v for k, v in doc.items() if k != "totals"}, **doc.get("totals", {})}
        by_collection.setdefault(d.collection, []).append((d._id, {k: normalise(v) for k, v in flat.items()}))
    for name, df in marts.items():
        got = by_collection[name]
        assert len({i for i, _ in got}) == len(got) == df.count()
        want = _mart_dicts(df)
        for row in want:
            for key, value in row.items():
                if hasattr(value, "isoformat"):
                    row[key] = value.isoformat()
        assert sorted(_canonical(g) for _, g in got) == sorted(_canonical(w) for w in want)


def test_key_values_parse_to_mart_rows(spark, marts):
    store = _store(spark, "kv")
    exports.export_key_values(marts, store)
    records = exports.export_key_values(marts, store).collect()
    keys = [r.record_key for r in records]
    assert len(keys) == len(set(keys)) == sum(df.count() for df in marts.values())
    assert any(k.startswith("mart_time:") and len(k) == len("mart_time:2023-04") for k in keys)
    for name, df in marts.items():
        got = sorted(_canonical(_parsed(r.record_value)) for r in records if r.record_key.startswith(name + ":"))
        assert got == sorted(_canonical(d) for d in _mart_dicts(df))


def test_graph_nodes_and_edges(spark, marts):
    store = _store(spark, "graph")
    exports.export_graph(marts, store)
    out = exports.export_graph(marts, store).collect()
    elements = Counter((r.element, r.label, r.key, r.target) for r in out)
    assert max(elements.values()) == 1
    labels = Counter((r.element, r.label) for r in out)
    products = marts["mart_products"]
    assert labels[("node", "Product")] == products.select("product_id").union(
        marts["mart_quality"].select("product_id")
    ).distinct().count()
    assert labels[("node", "Month")] == marts["mart_time"].count()
    assert labels[("node", "Category")] == products.where(F.col("product_category").isNotNull()).select(
        "product_category"
    ).distinct().count()
    countries = set()
    for mart, column in (
        ("mart_customers", "customer_country"),
        ("mart_stores", "store_country"),
        ("mart_suppliers", "supplier_country"),
    ):
        countries |= {r[0] for r in marts[mart].where(F.col(column).isNotNull()).select(column).collect()}
    assert labels[("node", "Country")] == len(countries)
    assert labels[("edge", "IN_CATEGORY")] == products.where(F.col("product_category").isNotNull()).count()
    assert labels[("edge", "LIVES_IN")] == marts["mart_customers"].where(
        F.col("customer_country").isNotNull()
    ).count()


def test_refresh_resumes_after_failure(spark, tiny_dir):
    raw = read_raw_sales(spark, tiny_dir)
    clean = refresh.Pipeline(spark, tempfile.mkdtemp(prefix="run-clean-", dir="/tmp")).run(raw)
    want = sorted(tuple(r) for r in clean.collect())
    pipeline = refresh.Pipeline(spark, tempfile.mkdtemp(prefix="run-restart-", dir="/tmp"))
    with pytest.raises(RuntimeError):
        pipeline.run(raw, fail_at="export_graph")
    got = sorted(tuple(r) for r in pipeline.run(raw).collect())
    assert got == want
    stages = {r[0] for r in want}
    assert stages == {"star", "snowflake", "mart", "export"}


def test_exports_hold_exactly_the_current_marts(spark, marts):
    changed = dict(marts)
    some_id = marts["mart_products"].agg(F.max("product_id")).first()[0]
    changed["mart_products"] = (
        marts["mart_products"]
        .where(F.col("product_id") != some_id)
        .withColumn("product_category", F.lit("Moved"))
        .checkpoint()
    )
    rows = sum(df.count() for df in changed.values())
    for name, export in (("documents", exports.export_documents), ("key_values", exports.export_key_values)):
        store = _store(spark, f"changed_{name}")
        export(marts, store)
        assert export(changed, store).count() == rows
    store = _store(spark, "changed_wide")
    exports.export_wide_rows(marts, store)
    report = {r.mart_name: r.row_count for r in exports.export_wide_rows(changed, store).collect()}
    assert report["mart_products"] == changed["mart_products"].count()
    store = _store(spark, "changed_graph")
    exports.export_graph(marts, store)
    again = exports.export_graph(changed, store)
    nodes, edges = exports.graph_elements(changed)
    assert again.count() == nodes.count() + edges.count()


def test_refresh_resumes_only_for_the_same_input(spark, tiny_dir, odd_dir):
    pipeline = refresh.Pipeline(spark, tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp"))
    with pytest.raises(RuntimeError):
        pipeline.run(read_raw_sales(spark, odd_dir), fail_at="marts")
    after = pipeline.run(read_raw_sales(spark, tiny_dir))
    clean = refresh.Pipeline(spark, tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp")).run(
        read_raw_sales(spark, tiny_dir)
    )
    assert sorted(after.collect()) == sorted(clean.collect())


def test_refresh_computes_each_dimension_once(spark, tiny_dir, monkeypatch):
    computed = []
    build = star.build_dimension
    monkeypatch.setattr(star, "build_dimension", lambda rows, spec: computed.append(spec.name) or build(rows, spec))
    refresh.Pipeline(spark, tempfile.mkdtemp(prefix="run-once-", dir="/tmp")).run(read_raw_sales(spark, tiny_dir))
    assert sorted(computed) == sorted(spec.name for spec in DIMENSIONS)
