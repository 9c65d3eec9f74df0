"""The raw-row streams: arrival in several files, restarts and a replayed batch.

The raw table is cut into files in loaded_at order, and copies of some rows are
sent again in a later file, so the stream sees repeats far apart.  Files are
handed to the stream a few at a time with one file per micro-batch; the final
tables must equal the batch answers stated in DuckDB SQL.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.plans.duckdb_sql import STAGING_DEDUP_SQL, STREAM_DAILY_REVENUE_SQL, STREAM_LATE_ROWS_SQL
from salesmart.plans.staging import drop_known
from salesmart.sources.tables import read_raw_sales
from salesmart.streaming.sales_stream import SalesStream, Trigger

from compare import assert_same

PARTS = 5


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _arrival_files(spark, data_dir: str, folder: Path) -> list[Path]:
    """Raw rows cut into PARTS files by loaded_at, plus a last file re-sending copies."""
    raw = read_raw_sales(spark, data_dir)
    ranked = raw.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("loaded_at", "source_file", "source_line")))
    staged = folder / "cut"
    ranked.write.partitionBy("_part").parquet(str(staged))
    files = []
    for part in range(1, PARTS + 1):
        target = folder / f"arrival-{part:03d}"
        spark.read.parquet(str(staged / f"_part={part}")).coalesce(1).write.parquet(str(target))
        files.append(target)
    resent = folder / f"arrival-{PARTS + 1:03d}"
    raw.where(F.col("source_line") % 3 == 0).coalesce(1).write.parquet(str(resent))
    files.append(resent)
    return files


def _hand_over(files: list[Path], landing: Path) -> None:
    """Move finished files into the watched folder, as an uploader would."""
    for folder in files:
        for part in sorted(folder.glob("part-*.parquet")):
            os.replace(part, landing / f"{folder.name}-{part.name}")


def test_stream_restarts_give_the_batch_answers(spark, data_dir):
    work = Path(tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"))
    landing = work / "landing"
    landing.mkdir()
    files = _arrival_files(spark, data_dir, work)
    stream = SalesStream(spark, str(work / "pipeline"))
    trigger = Trigger(files_per_trigger=1)

    _hand_over(files[:2], landing)
    stream.run(str(landing), trigger)
    first = stream.staging().count()
    assert first > 0

    _hand_over(files[2:], landing)
    stream.run(str(landing), trigger)
    assert_same(stream.staging(), data_dir, STAGING_DEDUP_SQL)
    assert_same(stream.late(), data_dir, STREAM_LATE_ROWS_SQL)
    assert_same(stream.daily_revenue(), data_dir, STREAM_DAILY_REVENUE_SQL)

    # A run with nothing new changes nothing.
    stream.run(str(landing), trigger)
    assert_same(stream.staging(), data_dir, STAGING_DEDUP_SQL)
    assert_same(stream.daily_revenue(), data_dir, STREAM_DAILY_REVENUE_SQL)


def test_replayed_batches_are_not_written_twice(spark, sample_dir):
    work = Path(tempfile.mkdtemp(prefix="run-replay-", dir="/tmp"))
    landing = work / "landing"
    landing.mkdir()
    _hand_over(_arrival_files(spark, sample_dir, work), landing)
    stream = SalesStream(spark, str(work / "pipeline"))
    trigger = Trigger(files_per_trigger=2)
    stream.run(str(landing), trigger)

    # Losing the commit of each query's last batch, as when a run stops right after
    # its sink wrote, makes the restart execute that batch again.
    for name in ("staging", "late_rows", "daily_revenue"):
        commits = Path(stream.checkpoint(name)) / "commits"
        last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
        last.unlink()
        (commits / f".{last.name}.crc").unlink(missing_ok=True)
    stream.run(str(landing), trigger)
    assert_same(stream.staging(), sample_dir, STAGING_DEDUP_SQL)
    assert_same(stream.late(), sample_dir, STREAM_LATE_ROWS_SQL)
    assert_same(stream.daily_revenue(), sample_dir, STREAM_DAILY_REVENUE_SQL)


def test_rows_without_copies_are_stored_without_a_shuffle(spark, tiny_dir):
    raw = read_raw_sales(spark, tiny_dir).dropDuplicates(["source_file", "source_line"])
    stored, arriving = raw.where("source_line % 2 = 0"), raw.where("source_line % 3 = 0")
    fresh = drop_known(arriving.unionByName(arriving), stored)
    assert fresh.count() == raw.where("source_line % 6 = 3").count() > 0

    work = Path(tempfile.mkdtemp(prefix="run-narrow-", dir="/tmp"))
    raw.coalesce(1).write.parquet(str(work / "landing"))
    stream = SalesStream(spark, str(work / "pipeline"))
    query = stream.ingest(str(work / "landing"))
    query.awaitTermination()
    assert stream.staging().count() == raw.count()
    assert not query.lastProgress["stateOperators"]
