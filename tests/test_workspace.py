"""Input fingerprints change with the files, and stores find builds by their source."""

from __future__ import annotations

import tempfile

from salesmart.workspace import TableStore, input_fingerprint


def test_fingerprint_follows_the_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/rows.parquet"
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string").write.parquet(path)
    first = input_fingerprint(spark.read.parquet(path))
    assert input_fingerprint(spark.read.parquet(path)) == first
    spark.createDataFrame([(3, "c")], "id int, v string").write.mode("append").parquet(path)
    second = input_fingerprint(spark.read.parquet(path))
    assert second != first
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string").write.mode("overwrite").parquet(path)
    assert input_fingerprint(spark.read.parquet(path)) not in (first, second)


def test_store_finds_the_newest_build_of_a_source(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert store.find("input-a") is None
    for value in (1, 2):
        version = store.begin("input-a")
        version.write("t", spark.createDataFrame([(value,)], "x int"))
        version.publish()
    other = store.begin("input-b")
    other.write("t", spark.createDataFrame([(9,)], "x int"))
    other.publish()
    found = store.find("input-a")
    assert [r.x for r in found.read("t").collect()] == [2]
    assert found.published_counts() == {"t": 1}
    assert [r.x for r in store.find("input-b").read("t").collect()] == [9]
    assert store.find("input-c") is None
