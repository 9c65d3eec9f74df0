"""CSV loading against a brute-force reading of the same files with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import tempfile
from collections import Counter

import duckdb
import pytest

from salesmart.plans import csv_load
from salesmart.schema import FIELD_TYPES, STAGING_COLUMNS, text_limit
from salesmart.sources.tables import read_table, table_path

from compare import normalise

INT = re.compile(r"^\s*[+-]?\d+\s*$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")
US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")
LIMITS = {"int": 2**31, "bigint": 2**63}


def _date(text: str):
    try:
        if ISO.match(text):
            return dt.date.fromisoformat(text)
        m = US.match(text)
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
    except ValueError:
        return None
    return None


def _typed(column: str, text):
    """(ok, value) of one field under the column's declared type."""
    kind = FIELD_TYPES[column].simpleString()
    if text is None:
        return True, None
    if kind == "string":
        return True, text
    if text == "":
        return True, None
    if kind in LIMITS:
        if not INT.match(text) or not -LIMITS[kind] <= int(text) < LIMITS[kind]:
            return False, None
        return True, int(text)
    if kind == "float":
        try:
            if "_" in text:
                raise ValueError
            return True, float(text)
        except ValueError:
            return False, None
    if kind == "date":
        value = _date(text)
        return value is not None, value
    raise AssertionError(kind)


def brute_force(data_dir: str):
    lines = duckdb.sql(
        f"SELECT file_name, line_number, line FROM read_parquet('{table_path(data_dir, 'csv_export_lines')}') "
        "ORDER BY file_name, line_number"
    ).fetchall()
    files: dict[str, list[str]] = {}
    for name, _, line in lines:
        files.setdefault(name, []).append(line)
    valid, rejected = [], []
    for name, file_lines in files.items():
        reader = csv.reader(io.StringIO("\n".join(file_lines)), quoting=csv.QUOTE_NOTNULL)
        consumed = 0
        for record in reader:
            first = consumed + 1
            consumed = reader.line_num
            if first == 1 or not record:
                continue
            if len(record) != len(STAGING_COLUMNS):
                rejected.append((name, first, "field_count", None))
                continue
            typed = [_typed(c, v) for c, v in zip(STAGING_COLUMNS, record)]
            bad = [c for c, (ok, _) in zip(STAGING_COLUMNS, typed) if not ok]
            long = [
                c
                for c, v in zip(STAGING_COLUMNS, record)
                if FIELD_TYPES[c].simpleString() == "string" and v is not None and len(v) > text_limit(c)
            ]
            if bad:
                rejected.append((name, first, "bad_value", bad[0]))
            elif long:
                rejected.append((name, first, "too_long", long[0]))
            else:
                valid.append((*[v for _, v in typed], name, first))
    return valid, rejected


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _multiset(rows):
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def test_load_matches_brute_force(spark, data_dir):
    lines = read_table(spark, data_dir, "csv_export_lines")
    classified = csv_load.load_records(spark, lines, tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/files")
    classified = classified.cache()
    valid, rejected = brute_force(data_dir)
    staging = csv_load.staging_rows(classified)
    assert staging.columns == [*STAGING_COLUMNS, "file_name", "line_number"]
    assert _multiset(tuple(r) for r in csv_load.quarantine_rows(classified).collect()) == _multiset(rejected)
    assert _multiset(tuple(r) for r in staging.collect()) == _multiset(valid)


def test_resume_skips_committed_files_and_reruns_cleanly(spark, data_dir):
    lines = read_table(spark, data_dir, "csv_export_lines")
    log = read_table(spark, data_dir, "file_loads")
    loader = csv_load.CsvLoader(spark, tempfile.mkdtemp(prefix="run-resume-", dir="/tmp"))
    first = {r.file_name: r for r in loader.load(lines, log).collect()}
    logged = duckdb.sql(
        f"SELECT file_name, max(attempt), arg_max(status, attempt) FROM read_parquet('{table_path(data_dir, 'file_loads')}') GROUP BY 1"
    ).fetchall()
    done = {f for f, _, status in logged if status == "committed"}
    attempts = {f: a for f, a, _ in logged}
    all_files = {r[0] for r in lines.select("file_name").distinct().collect()}
    assert set(first) == all_files - done
    valid, rejected = brute_force(data_dir)
    for name, row in first.items():
        assert row.attempt == attempts.get(name, 0) + 1
        assert row.records == sum(1 for v in valid if v[-2] == name)
        assert row.rejected == sum(1 for r in rejected if r[0] == name)
    assert loader.load(lines, log).count() == 0
    assert loader.staging().count() == sum(r.records for r in first.values())
    assert loader.quarantine().count() == sum(r.rejected for r in first.values())


def made_up_lines(spark, records):
    """One export file with the given record texts (made up for the test)."""
    from salesmart.schema import STAGING_COLUMNS

    lines = "\n".join([",".join(STAGING_COLUMNS), *records]).split("\n")
    return spark.createDataFrame(
        [("made up.csv", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_number long, line string"
    )


def made_up_record(**fields):
    from salesmart.schema import STAGING_COLUMNS

    return ",".join(fields.get(c, "") for c in STAGING_COLUMNS)


def test_a_stray_quote_loses_no_record(spark):
    records = [
        made_up_record(id="1", store_name='5" tank'),
        made_up_record(id="2", product_description='"one, ""two""\nthree"'),
        made_up_record(id="3", store_name='6" tank', product_description='"a ""b"", c"'),
        "," * 21_000,
        made_up_record(id="5", product_price="1.5f"),
        made_up_record(id="6", product_price="1.5"),
    ]
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/files"
    found = csv_load.load_records(spark, made_up_lines(spark, records), folder).orderBy("line_number").collect()
    assert [r.reason for r in found] == [None, None, None, "field_count", "bad_value", None]
    assert found[0].fields.store_name == '5" tank'
    assert found[1].fields.product_description == 'one, "two"\nthree'
    assert found[2].fields.product_description == 'a "b", c'


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_an_unclosed_quote_is_not_gathered(spark, monkeypatch, partitions):
    """The lines after a quote that never closes are one invalid record, cut off at the limit."""
    monkeypatch.setattr(csv_load.csv_files, "RECORD_CHARS", 5_000)
    before = [made_up_record(id=str(i), product_description='"two\nlines"' if i % 3 == 0 else "") for i in range(300)]
    after = [made_up_record(id=str(i)) for i in range(1_000)]
    lines = made_up_lines(spark, [*before, made_up_record(id="7", store_name='"open'), *after])
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/files"
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        csv_load.csv_files.write_files(lines, folder)
        found = csv_load.csv_files.records(csv_load.csv_files.read_lines(spark, folder)).orderBy("line_number").collect()
        reasons = csv_load.classify(csv_load.csv_files.parse_fields(spark.createDataFrame(found))).orderBy("line_number").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert [r.record for r in found[:-1]] == before
    assert [r.complete for r in found] == [True] * 300 + [False]
    assert found[-1].line_number == 402 and len(found[-1].record) < 5_000
    assert [r.reason for r in reasons] == [None] * 300 + ["field_count"]
