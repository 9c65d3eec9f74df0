"""The whole pipeline in one restartable run: star, snowflake, marts, exports.

Each step publishes its tables atomically (see ``salesmart.workspace``), and every
export holds the whole state of the marts, so running a step again never duplicates
a row.  A progress log (one JSON row per finished step)
makes a rerun after a failure resume the unfinished run at the step that failed
instead of starting over, as long as the input files are the same; a run that finished is never resumed, so the next call
refreshes everything from the input again.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.integrity import union_all
from salesmart.plans import builds, exports
from salesmart.plans.marts import MARTS
from salesmart.plans.star import Star
from salesmart.schema import RAW_COLUMNS, STAGING_COLUMNS
from salesmart.workspace import TableStore, Version, input_fingerprint, new_run_id, read_json_rows

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

# Export steps in the order they run, with the folder name of their target store.
EXPORTS: tuple[tuple[str, str, Callable], ...] = (
    ("export_columnar", "columnar", exports.export_columnar),
    ("export_wide_rows", "wide_rows", exports.export_wide_rows),
    ("export_graph", "graph", exports.export_graph),
    ("export_documents", "documents", exports.export_documents),
    ("export_key_values", "key_values", exports.export_key_values),
)

DONE = "done"


class ProgressLog:
    """Append-only log of finished steps per run, kept beside the pipeline's tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _rows(self) -> list:
        rows = read_json_rows(self.spark, PROGRESS_SCHEMA, self.path)
        return [] if rows is None else rows.collect()

    def resume_or_start(self, source: str) -> tuple[str, set[str]]:
        """The newest run and its finished steps if it has not finished and had the same input, or a new run."""
        steps: dict[str, set[str]] = {}
        sources: dict[str, str] = {}
        for row in self._rows():
            steps.setdefault(row.run_id, set()).add(row.step)
            sources[row.run_id] = row.source
        if steps:
            latest = max(steps)
            if DONE not in steps[latest] and sources[latest] == source:
                return latest, steps[latest]
        return new_run_id(), set()

    def mark(self, run_id: str, step: str, source: str) -> None:
        row = [(run_id, step, dt.datetime.now(), source)]
        self.spark.createDataFrame(row, PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(self.path)


class Pipeline:
    """Stores of one pipeline below ``root``: star, snowflake, marts, five exports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.star = TableStore(spark, f"{root}/star")
        self.snowflake = TableStore(spark, f"{root}/snowflake")
        self.marts = TableStore(spark, f"{root}/marts")
        self.exports = {folder: TableStore(spark, f"{root}/exports/{folder}") for _, folder, _ in EXPORTS}
        self.progress = ProgressLog(spark, f"{root}/_progress")

    def run(self, raw: DataFrame, fail_at: str | None = None) -> DataFrame:
        """Run (or resume) the pipeline over ``raw`` and report every stored table's size.

        ``fail_at`` names a step to fail before it starts; it exists to exercise the
        restart path.
        """
        source = input_fingerprint(raw)
        run_id, finished = self.progress.resume_or_start(source)
        if finished:
            log.info("resuming run %s after %s", run_id, sorted(finished))

        def step(name: str, work: Callable[[], object]) -> None:
            if name in finished:
                return
            if name == fail_at:
                raise RuntimeError(f"stopped before {name}")
            work()
            self.progress.mark(run_id, name, source)
            log.info("run %s: %s finished", run_id, name)

        step("star", lambda: builds.build_star(raw, self.star))
        step("snowflake", lambda: builds.build_snowflake(None, self.snowflake, builds.read_staged_star(self.star)))
        step("marts", lambda: builds.build_marts(builds.read_star(self.star), self.marts))
        for name, folder, export in EXPORTS:
            step(name, lambda export=export, folder=folder: export(self.read_marts(), self.exports[folder]))
        self.progress.mark(run_id, DONE, source)
        return self.sizes()

    def read_marts(self) -> dict[str, DataFrame]:
        return {name: self.marts.read(name) for name in exports.MART_KEYS}

    def sizes(self) -> DataFrame:
        """(stage, table_name, row_count) of every published table."""
        parts = [
            self.star.counts_frame().select(F.lit("star").alias("stage"), "*"),
            self.snowflake.counts_frame().select(F.lit("snowflake").alias("stage"), "*"),
            self.marts.counts_frame().select(F.lit("mart").alias("stage"), "*"),
        ]
        for folder, store in self.exports.items():
            parts.append(
                store.counts_frame().select(
                    F.lit("export").alias("stage"),
                    F.concat(F.lit(f"{folder}/"), F.col("table_name")).alias("table_name"),
                    "row_count",
                )
            )
        return union_all(parts)


def combined_staging(staged: DataFrame, records: DataFrame) -> DataFrame:
    """Staged raw rows and typed CSV records as one staging table.

    Records take their file and first line as origin and have no load time.  Both sides
    are free of copies already and are not compared with each other: a file name may
    stand on both sides without meaning the same row.
    """
    loaded = records.select(
        *STAGING_COLUMNS,
        F.col("file_name").alias("source_file"),
        F.col("line_number").alias("source_line"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )
    return staged.select(*RAW_COLUMNS).unionByName(loaded)


def write_star_and_marts(staging: DataFrame, version: Version) -> None:
    """Store the staging rows, then the star over them and the six marts over the star."""
    version.write("_staging", staging)
    builds.write_star(Star(version.read("_staging")), version)
    builds.write_marts(builds.read_star(version), version)


def table_totals(version: Version) -> DataFrame:
    """Rows of every star table and mart, with the units and revenue of those that have sales."""
    none = F.lit(None)
    units = {"star_sales": "sale_quantity", "star_rejected_sales": "sale_quantity"} | {name: "units" for name in MARTS}
    money = {"star_sales": "sale_total_price", "star_rejected_sales": "sale_total_price"} | {
        name: "revenue" for name in MARTS if name != "mart_quality"
    }
    total = lambda column, kind: F.coalesce(F.sum(F.col(column).cast(kind)), F.lit(0).cast(kind)) if column else none.cast(kind)
    return union_all(
        [
            version.read(name).agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                total(units.get(name), "bigint").alias("units"),
                total(money.get(name), "double").alias("revenue"),
            )
            for name in (*builds.STAR_TABLES, *MARTS)
        ]
    )
