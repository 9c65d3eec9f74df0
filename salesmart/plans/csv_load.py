"""Loading exported CSV files into typed staging rows, with a quarantine and a load log.

Record rules: a data record must have exactly 50 fields; every non-empty field
must parse as its column's type (dates as yyyy-MM-dd or M/d/yyyy, impossible
dates failing); text may not exceed its declared length, counted in characters.
A record failing a rule goes to the quarantine with the first rule it fails and
the first offending column by position.

``CsvLoader`` keeps the loaded rows in append-only tables.  Every load writes its
staging rows, quarantined records and per-file log rows into one unpublished
batch, and a single manifest append commits all three at once, so a load that
stops half-way leaves nothing behind that a rerun could duplicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import parse_date
from salesmart.schema import FIELD_TYPES, STAGING_COLUMNS, text_limit
from salesmart.sources import csv_files
from salesmart.workspace import TableStore, read_json_rows

FIELDS = len(STAGING_COLUMNS)

# A cast also takes type suffixes, as in 1.5f, which are no part of a number.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
    ]
)


def _text(column: str) -> Column:
    return F.col(f"fields.{column}")


def typed(column: str) -> Column:
    """The field of ``column`` converted to its declared type; NULL when empty."""
    kind = FIELD_TYPES[column]
    text = _text(column)
    if isinstance(kind, T.StringType):
        return text
    present = F.when(text != "", text)
    if isinstance(kind, T.DateType):
        return parse_date(present)
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        present = F.when(present.rlike(NUMBER), present)
    return present.try_cast(kind)


def bad_value(column: str) -> Column:
    """A non-empty field that does not parse as the column's type."""
    if isinstance(FIELD_TYPES[column], T.StringType):
        return F.lit(False)
    return (_text(column) != "") & typed(column).isNull()


def too_long(column: str) -> Column:
    if not isinstance(FIELD_TYPES[column], T.StringType):
        return F.lit(False)
    return F.coalesce(F.length(_text(column)) > text_limit(column), F.lit(False))


def _first(flags: list[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(flag, F.lit(name)) for name, flag in flags])


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` and ``column_name`` (both NULL for a valid record)."""
    first_bad = _first([(c, bad_value(c)) for c in STAGING_COLUMNS])
    first_long = _first([(c, too_long(c)) for c in STAGING_COLUMNS])
    wrong_count = F.col("field_count") != FIELDS
    return parsed.withColumns(
        {
            "reason": F.when(wrong_count, F.lit("field_count"))
            .when(first_bad.isNotNull(), F.lit("bad_value"))
            .when(first_long.isNotNull(), F.lit("too_long")),
            "column_name": F.when(wrong_count, F.lit(None).cast("string")).otherwise(
                F.coalesce(first_bad, first_long)
            ),
        }
    )


def staging_rows(classified: DataFrame) -> DataFrame:
    """Valid records as typed staging rows with their file and first line."""
    return classified.where(F.col("reason").isNull()).select(
        *[typed(c).alias(c) for c in STAGING_COLUMNS],
        "file_name",
        F.col("line_number").cast("long").alias("line_number"),
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_number").cast("long").alias("line_number"), "reason", "column_name"
    )


def load_records(spark: SparkSession, lines: DataFrame, landing: str) -> DataFrame:
    """Write the files of ``lines`` under ``landing``, read them back and classify."""
    csv_files.write_files(lines, landing)
    parsed = csv_files.parse_fields(csv_files.records(csv_files.read_lines(spark, landing)))
    return classify(parsed)


class CsvLoader:
    """Append-only staging and quarantine tables fed by restartable file loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches = TableStore(spark, f"{self.root}/batches")
        self.attempts_path = f"{self.root}/attempts"

    def staging(self) -> DataFrame | None:
        return self.batches.read_all("staging")

    def quarantine(self) -> DataFrame | None:
        return self.batches.read_all("quarantine")

    def _own_attempts(self) -> DataFrame | None:
        committed = self.batches.read_all("loads")
        started = read_json_rows(self.spark, LOG_SCHEMA, self.attempts_path)
        parts = [p for p in (committed, started) if p is not None]
        if not parts:
            return None
        out = parts[0].select("file_name", "attempt", "status")
        for p in parts[1:]:
            out = out.unionByName(p.select("file_name", "attempt", "status"))
        return out

    def attempts(self, earlier_log: DataFrame | None) -> DataFrame:
        """Every logged attempt: an earlier loader's log plus this loader's own."""
        parts = [p for p in (earlier_log, self._own_attempts()) if p is not None]
        out = parts[0].select("file_name", F.col("attempt").cast("int"), "status")
        for p in parts[1:]:
            out = out.unionByName(p.select("file_name", F.col("attempt").cast("int"), "status"))
        return out

    def pending(self, lines: DataFrame, earlier_log: DataFrame | None) -> DataFrame:
        """Files not yet done, with the attempt number this load gets.

        A file is done when its attempt with the greatest number was committed.
        """
        attempts = self.attempts(earlier_log)
        # For one attempt, its 'committed' row outranks its 'running' row.
        ranked = F.struct("attempt", (F.col("status") == "committed").alias("_committed"), "status")
        latest = attempts.groupBy("file_name").agg(F.max(ranked).alias("_latest"))
        files = lines.select("file_name").distinct()
        return (
            files.join(latest, "file_name", "left")
            .where(F.col("_latest").isNull() | (F.col("_latest.status") != "committed"))
            .select("file_name", (F.coalesce(F.col("_latest.attempt"), F.lit(0)) + 1).cast("int").alias("attempt"))
        )

    def load(self, lines: DataFrame, earlier_log: DataFrame | None = None) -> DataFrame:
        """Load every file of ``lines`` that is not done; return one row per loaded file.

        Rows: file_name, attempt, records (valid) and rejected (invalid).  A rerun
        right after a successful load finds nothing pending and returns no rows.
        """
        version = self.batches.begin()
        version.write("_pending", self.pending(lines, earlier_log))
        pending = version.read("_pending")
        if pending.isEmpty():
            return self.spark.createDataFrame([], "file_name string, attempt int, records bigint, rejected bigint")
        now = dt.datetime.now()
        pending.select(
            "file_name", "attempt", F.lit("running").alias("status"), F.lit(now).cast("timestamp_ntz").alias("started_at")
        ).write.mode("append").json(self.attempts_path)

        todo = lines.join(pending.select("file_name"), "file_name", "left_semi")
        classified = load_records(self.spark, todo, f"{version.path}/_landing")
        version.write("_records", classified.select("file_name", "line_number", "reason", "column_name", "fields", "field_count"))
        stored = version.read("_records")
        version.write("staging", staging_rows(stored))
        version.write("quarantine", quarantine_rows(stored))
        per_file = stored.groupBy("file_name").agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("records"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        )
        loads = pending.join(per_file, "file_name", "left").select(
            "file_name",
            "attempt",
            F.lit("committed").alias("status"),
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
            F.lit(now).cast("timestamp_ntz").alias("started_at"),
        )
        version.write("loads", loads)
        version.publish()
        return version.read("loads").select("file_name", "attempt", "records", "rejected")


