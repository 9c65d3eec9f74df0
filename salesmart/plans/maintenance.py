"""A stored star that is kept up to date without being rebuilt.

Beside the tables of the star, the store holds what later runs need:

* ``_staging``: the staging rows;
* ``_latest_<entity>``: the latest attributes of every natural key, with the sale date,
  load time, file and line they came from, so new rows can be compared with them;
* ``_sale_rows``: the file and line behind every sale_id.

Facts, rejected rows, staging rows and dates only ever gain rows, which go to a folder
of their own: what earlier runs wrote stays as it is.  Dimensions are small beside the
facts and are written anew.  Each change is one version, published as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import with_date_parts
from salesmart.operators.integrity import union_all
from salesmart.operators.keys import append_ids, dense_ids
from salesmart.operators.latest import differs, latest_per_key
from salesmart.plans.builds import STAR_TABLES, stage_raw, write_marts, write_star
from salesmart.plans.marts import MART_KEYS
from salesmart.plans.staging import dedup_physical
from salesmart.plans.star import Star, StoredStar
from salesmart.schema import (
    ARRIVAL_ORDER,
    DIMENSIONS,
    FACT_COLUMNS,
    LATEST_ORDER,
    PHYSICAL_KEY,
    DimensionSpec,
)
from salesmart.workspace import TableStore, Version

REPORT = "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint, rows_after bigint"


def latest_name(spec: DimensionSpec) -> str:
    return spec.name.replace("star_", "_latest_")


def latest_rows(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Latest attributes per natural key of wide rows, and the row they came from."""
    attributes = (*spec.attributes, *((c, c) for c in LATEST_ORDER))
    return latest_per_key(rows, spec.key, LATEST_ORDER, attributes, key_as=spec.key_as)


def merge_latest(stored: DataFrame, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The later row of each key of two results of ``latest_rows``."""
    columns = [(c, c) for c in (*(out for out, _ in spec.attributes), *LATEST_ORDER)]
    return latest_per_key(stored.unionByName(incoming), spec.key_as, LATEST_ORDER, columns)


def dimension(latest: DataFrame, spec: DimensionSpec, stored: DataFrame) -> DataFrame:
    """The star's dimension of ``latest``: keys in ``stored`` keep their id, new ones continue it."""
    if not spec.surrogate:
        return latest.select(*spec.columns)
    kept = latest.join(stored.select(spec.key_as, spec.surrogate), spec.key_as)
    fresh = append_ids(stored, latest, spec.key_as, spec.surrogate)
    return kept.select(*spec.columns).unionByName(fresh.select(*spec.columns))


def read_star(version: Version) -> StoredStar:
    return StoredStar({name: version.read(name) for name in STAR_TABLES})


def create_star(raw: DataFrame, store: TableStore, source: str | None = None) -> Version:
    """Build the star of raw rows with all that later changes need, and publish it."""
    version = store.begin(source)
    star = Star(stage_raw(raw, version))
    version.write_all({latest_name(s): (lambda s=s: latest_rows(star.staging, s)) for s in DIMENSIONS})
    for spec, name in zip(DIMENSIONS, ("customers", "sellers", "products", "stores", "suppliers")):
        latest = version.read(latest_name(spec))
        if spec.surrogate:
            latest = dense_ids(latest, [spec.key_as], spec.surrogate)
        setattr(star, name, latest.select(*spec.columns))
    write_star(star, version)
    version.write("_sale_rows", star.numbered_facts.select("sale_id", *PHYSICAL_KEY))
    version.publish()
    return version


def append_rows(current: Version, raw: DataFrame, since: dt.datetime) -> Version:
    """A version of the star that also holds the rows of ``raw`` loaded at or after ``since``.

    Rows the star holds already are left out.  Copies of a row share its load time, so
    only stored rows loaded since then need to be looked through.  Existing ids stay and
    new ones continue them: names and dates in their own order, sales in order of
    arrival.  The version is not published yet, so that more tables can join it; without
    new rows the current one is returned.
    """
    recent = F.col("loaded_at") >= F.lit(since)
    known = current.read("_staging").where(recent).select(*PHYSICAL_KEY)
    version = current.store.begin(current.source)
    arrived = dedup_physical(raw.where(recent)).join(known, list(PHYSICAL_KEY), "left_anti")
    if version.append("_staging", arrived, current) == 0:
        return current
    rows = version.read_own("_staging")

    def merged(spec: DimensionSpec) -> DataFrame:
        return merge_latest(current.read(latest_name(spec)), latest_rows(rows, spec), spec)

    version.write_all({latest_name(s): (lambda s=s: merged(s)) for s in DIMENSIONS})
    version.write_all(
        {s.name: (lambda s=s: dimension(version.read(latest_name(s)), s, current.read(s.name))) for s in DIMENSIONS}
    )
    dates = current.read("star_dates")
    sold_on = rows.where(F.col("sale_date").isNotNull()).select(F.col("sale_date").alias("full_date")).distinct()
    fresh = with_date_parts(append_ids(dates, sold_on, "full_date", "date_id"), "full_date")
    version.append("star_dates", fresh.select(*dates.columns), current)

    star = Star(rows)
    star.stores, star.suppliers, star.dates = (version.read(n) for n in ("star_stores", "star_suppliers", "star_dates"))
    on = F.broadcast(star.dates.select(F.col("full_date").alias("sale_date"), F.col("date_id").alias("sale_date_id")))
    top = current.read("star_sales").agg(F.coalesce(F.max("sale_id"), F.lit(0))).first()[0]
    facts = dense_ids(star.facts.join(on, "sale_date"), list(ARRIVAL_ORDER), "sale_id", start=top + 1)
    version.append("star_sales", facts.select(*FACT_COLUMNS), current)
    version.append("_sale_rows", facts.select("sale_id", *PHYSICAL_KEY), current)
    version.append("star_rejected_sales", star.rejected, current)
    return version


def withdraw_file(current: Version, source_file: str) -> tuple[Version, DataFrame]:
    """Take one file's rows out of the star again, and report what that did to each table.

    The star then holds what it would without the file, but for ids: rows that remain
    keep theirs.  Only entities whose latest attributes came from the file are looked up
    again in the other staging rows.  Facts are copied without the file's; of the wide
    staging rows only those stored in one Parquet file with the file's are copied.  A file
    the star does not hold changes nothing, and the current version is returned.
    """
    spark = current.store.spark
    of_file = F.col("source_file") == source_file
    staging = current.read("_staging")
    unchanged = [(name, current.counts[name], 0, 0, current.counts[name]) for name in STAR_TABLES]
    if staging.where(of_file).isEmpty():
        return current, spark.createDataFrame(unchanged, REPORT)

    version = current.store.begin(current.source)
    version.drop_rows("_staging", of_file, current)
    rows = version.read("_staging")

    def restored(spec: DimensionSpec) -> DataFrame:
        latest = current.read(latest_name(spec))
        lost = latest.where(of_file).select(F.col(spec.key_as).alias(spec.key))
        return latest.where(~of_file).unionByName(latest_rows(rows.join(lost, spec.key, "left_semi"), spec))

    version.write_all({latest_name(s): (lambda s=s: restored(s)) for s in DIMENSIONS})
    tables = {
        s.name: (lambda s=s: dimension(version.read(latest_name(s)), s, current.read(s.name))) for s in DIMENSIONS
    }
    sold_on = rows.select(F.col("sale_date").alias("full_date")).distinct()
    gone = current.read("_sale_rows").where(of_file).select("sale_id")
    tables["star_dates"] = current.read("star_dates").join(sold_on, "full_date", "left_semi").select(
        *current.read("star_dates").columns
    )
    tables["star_sales"] = current.read("star_sales").join(gone, "sale_id", "left_anti")
    tables["star_rejected_sales"] = current.read("star_rejected_sales").where(~of_file)
    tables["_sale_rows"] = current.read("_sale_rows").where(~of_file)
    version.write_all(tables)
    version.publish()

    changed = {s.name: changed_rows(current.read(s.name), version.read(s.name), s.key_as) for s in DIMENSIONS}
    report = []
    for name in STAR_TABLES:
        before, after = current.counts[name], version.counts[name]
        report.append((name, before, before - after, changed.get(name, 0), after))
    return version, spark.createDataFrame(report, REPORT)


def create_marts(current: Version) -> Version:
    """Publish a version with the stored star as it is and its six marts."""
    version = current.store.begin(current.source)
    for name in current.order:
        version.keep(name, current)
    for spec in DIMENSIONS:
        version.keep(latest_name(spec), current)
    for name in ("_staging", "_sale_rows"):
        version.keep(name, current)
    write_marts(read_star(version), version)
    version.publish()
    return version


def refresh_marts(current: Version, raw: DataFrame, since: dt.datetime) -> tuple[Version, DataFrame]:
    """Append rows loaded at or after ``since`` to the stored star, renew its marts, and report their changes.

    The marts are computed from stored tables: ranks and group totals can change for
    entities without new sales.  Star and marts are published together.  Without new rows
    the current version is returned, and the report shows no change.
    """
    version = append_rows(current, raw, since)
    if version is not current:
        write_marts(read_star(version), version)
        version.publish()
    reports = [mart_changes(current.read(name), version.read(name), name) for name in MART_KEYS]
    return version, union_all(reports)


def mart_changes(before: DataFrame, after: DataFrame, name: str, tolerance: float = 1e-9) -> DataFrame:
    """One row that counts a mart's rows before and after, those added and those changed, and the revenue added.

    Doubles count as equal within the relative ``tolerance``, NULL as equal to NULL.
    """
    keys = MART_KEYS[name]
    doubles = {field for field, kind in before.dtypes if kind == "double"}
    old, new = (df.withColumn("_here", F.lit(True)).alias(side) for df, side in ((before, "b"), (after, "a")))
    in_both = F.col("b._here") & F.col("a._here")
    changed = F.lit(False)
    for field in before.columns:
        b, a = F.col(f"b.{field}"), F.col(f"a.{field}")
        same = b.eqNullSafe(a)
        if field in doubles:
            same = same | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        changed = changed | ~same
    met = old.join(new, [F.col(f"b.{k}") == F.col(f"a.{k}") for k in keys], "full_outer")
    added = F.lit(None).cast("double")
    if "revenue" in before.columns:
        total = lambda side: F.coalesce(F.sum(f"{side}.revenue"), F.lit(0.0))
        added = total("a") - total("b")
    return met.agg(
        F.lit(name).alias("table_name"),
        F.count("b._here").alias("rows_before"),
        F.count_if(F.col("b._here").isNull()).alias("rows_added"),
        F.count_if(F.coalesce(in_both, F.lit(False)) & changed).alias("rows_changed"),
        F.count("a._here").alias("rows_after"),
        added.alias("revenue_added"),
    )


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> int:
    """How many keys of both tables have a column that differs, NULL being equal to NULL."""
    others = [c for c in before.columns if c != key]
    met = before.alias("b").join(after.alias("a"), key)
    return met.where(differs([F.col(f"b.{c}") for c in others], [F.col(f"a.{c}") for c in others])).count()


def newest_file(staging: DataFrame) -> str | None:
    """The file of the greatest staging row by sale date, load time, file and line."""
    return staging.agg(F.max(F.struct(*LATEST_ORDER))["source_file"]).first()[0]
