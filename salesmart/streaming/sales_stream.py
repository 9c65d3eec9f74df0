"""Structured Streaming ingestion of raw sale rows, with daily totals and late rows.

Three streaming queries form one pipeline, each with its own checkpoint:

1. **staging**: raw rows are read as a file stream with the declared 53-column
   schema.  Each micro-batch drops repeated physical rows (same source_file and
   source_line), within itself and against all rows stored before, and becomes one
   folder of the staging table.  Copies may arrive arbitrarily far apart.  Only hashes of
   the keys are shuffled, and whole rows only if they have copies, so a large first load
   moves little more than it writes.  A batch's folder appears by a rename once it is
   complete, and a replayed batch finds it there, so a restart at any point neither loses
   nor repeats a row.

2. **late rows**: the staging table is itself read as a stream (only complete
   batches are seen).  Rows whose sale date is more
   than ``LATE_AFTER_DAYS`` days before the day they were loaded are appended to the
   late-rows side table.  Lateness depends only on the row itself, so the result does
   not depend on how rows are batched.

3. **daily revenue**: the remaining rows with a sale date are summed per sale date in
   a streaming aggregation.  The complete per-day result is published after every
   micro-batch as a new version of a small table (one row per calendar day), through
   ``foreachBatch`` and an atomic manifest append, so a replayed batch publishes the
   same totals again instead of adding them twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from salesmart.plans.staging import drop_copies, drop_known
from salesmart.schema import RAW_SCHEMA
from salesmart.workspace import TableStore, folder_exists, make_folder, new_run_id, rename_folder

# A row counts as late when its sale date lies more than this many days before the
# date on which it was loaded.
LATE_AFTER_DAYS = 30

LATE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("lag_days", T.IntegerType()),
    ]
)
LATE_COLUMNS = tuple(LATE_SCHEMA.fieldNames())

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("sales_count", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def watched_path(path: str) -> str:
    """A path a file stream source can watch, whether ``path`` is a file or a folder.

    File stream sources take a folder or a glob.  A glob that matches exactly the
    name of ``path`` covers a table stored as one file as well as a table stored as
    a folder of part files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def raw_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw sale rows arriving as Parquet files below ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def with_lag(staging: DataFrame) -> DataFrame:
    """Add ``lag_days``: days from the sale date to the date the row was loaded."""
    return staging.withColumn("lag_days", F.datediff(F.to_date("loaded_at"), F.col("sale_date")).cast("int"))


def late_rows(staging: DataFrame) -> DataFrame:
    """Rows loaded more than ``LATE_AFTER_DAYS`` days after their sale date."""
    return with_lag(staging).where(F.col("lag_days") > LATE_AFTER_DAYS).select(*LATE_COLUMNS)


def daily_totals(staging: DataFrame) -> DataFrame:
    """Per sale date: accepted rows, units and revenue (late and undated rows left out)."""
    accepted = with_lag(staging).where(F.col("sale_date").isNotNull() & (F.col("lag_days") <= LATE_AFTER_DAYS))
    return accepted.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        F.sum(F.col("sale_total_price").cast("double")).alias("revenue"),
    )


@dataclass
class Trigger:
    """How a run of the pipeline's queries proceeds.

    The default processes everything available now, in as many micro-batches as
    ``files_per_trigger`` makes, and stops; pass ``processing_time`` (e.g.
    ``"1 minute"``) to keep the queries running.
    """

    files_per_trigger: int | None = None
    processing_time: str | None = None

    def options(self) -> dict:
        if self.processing_time:
            return {"processingTime": self.processing_time}
        return {"availableNow": True}


class SalesStream:
    """The staging, late-rows and daily-revenue streams kept below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging_path = f"{self.root}/staging"
        self.late_path = f"{self.root}/late_rows"
        self.revenue = TableStore(spark, f"{self.root}/daily_revenue")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def _append_batch(self, raw: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch that no row before them repeats; a stored batch stays as it is."""
        spark = raw.sparkSession
        target = f"{self.staging_path}/batch_{batch_id:09d}"
        if folder_exists(spark, target):
            return
        rows = drop_known(raw, self._stored(spark)) if batch_id else drop_copies(raw)
        written = f"{self.root}/_writing/{new_run_id()}"
        rows.write.parquet(written)
        rename_folder(spark, written, target)

    def ingest(self, source: str, trigger: Trigger | None = None):
        """Start appending the deduplicated rows of ``source`` to the staging table."""
        trigger = trigger or Trigger()
        make_folder(self.spark, self.staging_path)
        return (
            raw_stream(self.spark, source, trigger.files_per_trigger)
            .writeStream.queryName("staging_ingest")
            .option("checkpointLocation", self.checkpoint("staging"))
            .foreachBatch(self._append_batch)
            .trigger(**trigger.options())
            .start()
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", True).parquet(self.staging_path)

    def _staging_stream(self, trigger: Trigger) -> DataFrame:
        reader = self.spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", True)
        if trigger.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", trigger.files_per_trigger)
        return reader.parquet(self.staging_path)

    def track_late_rows(self, trigger: Trigger | None = None):
        """Start appending late staging rows to the late-rows table."""
        trigger = trigger or Trigger()
        return (
            late_rows(self._staging_stream(trigger))
            .writeStream.format("parquet")
            .queryName("late_rows")
            .option("checkpointLocation", self.checkpoint("late_rows"))
            .outputMode("append")
            .trigger(**trigger.options())
            .start(self.late_path)
        )

    def _publish_totals(self, totals: DataFrame, batch_id: int) -> None:
        version = self.revenue.begin()
        version.write("daily_revenue", totals)
        version.publish()

    def track_daily_revenue(self, trigger: Trigger | None = None):
        """Start the per-day totals; every micro-batch publishes the complete totals."""
        trigger = trigger or Trigger()
        return (
            daily_totals(self._staging_stream(trigger))
            .writeStream.queryName("daily_revenue")
            .option("checkpointLocation", self.checkpoint("daily_revenue"))
            .outputMode("complete")
            .foreachBatch(self._publish_totals)
            .trigger(**trigger.options())
            .start()
        )

    def run(self, source: str, trigger: Trigger | None = None) -> None:
        """Process what ``source`` holds now through all three queries, then stop."""
        trigger = trigger or Trigger()
        self.ingest(source, trigger).awaitTermination()
        self.track_late_rows(trigger).awaitTermination()
        self.track_daily_revenue(trigger).awaitTermination()

    def staging(self) -> DataFrame:
        make_folder(self.spark, self.staging_path)
        return self._stored(self.spark)

    def late(self) -> DataFrame:
        """The file sink's committed rows; empty until its first batch is committed."""
        try:
            return self.spark.read.schema(LATE_SCHEMA).parquet(self.late_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LATE_SCHEMA)

    def daily_revenue(self) -> DataFrame:
        if self.revenue.current() is None:
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        return self.revenue.read("daily_revenue").select(*DAILY_SCHEMA.fieldNames())
