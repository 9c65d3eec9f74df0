"""Where jobs keep their tables, and how a set of tables is published together.

Jobs write below a root folder on the cluster's shared file system.  By default the
root is the session's checkpoint directory (``spark.checkpoint.dir`` or the one set
with ``SparkContext.setCheckpointDir``), so it is reachable from every executor.

A multi-table build writes every table into a fresh version folder first.  Only when
all writes have succeeded does it append one row to the store's manifest, and
readers always resolve the newest manifest row.  A failed run therefore leaves the
previously published tables readable and unchanged, and a rerun never mixes tables
of two runs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
import tempfile
import time
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("version_path", T.StringType()),
        T.StructField("tables", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("folders", T.StringType()),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a job
    refuses to guess one.  A single-machine ``local`` session without one gets a
    fresh folder of its own, which is as shared as that session's executors need.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("no shared folder: set spark.checkpoint.dir for this session")


def read_json_rows(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """Rows stored as JSON below ``path``, or None if nothing was ever written there.

    Only a missing path counts as empty: any other error is raised, or a short failure of
    the storage would look like a store without history.
    """
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def job_root(spark: SparkSession, job: str) -> str:
    """Stable folder of one job below the shared root."""
    return f"{shared_root(spark)}/salesmart/{job}"


def source_key(path: str) -> str:
    """Short stable name of an input location, to keep per-input job state apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


def input_fingerprint(df: DataFrame) -> str:
    """Digest of the files a DataFrame reads: the path, size and modification time of each.

    Spark's file metadata columns give one row per file after ``distinct``.  The
    rows are folded into an order-free sum of hashes on the executors, so only
    one row reaches the driver however many files there are.  Replacing or
    adding an input file changes the digest.
    """
    files = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    row = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")).alias("h"),
        F.sum(F.hash("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")).alias("g"),
    ).first()
    return f"{row['files']}-{row['h']}-{row['g']}"


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that holds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder, files = _file_system(spark, path)
    return files.exists(folder)


def make_folder(spark: SparkSession, path: str) -> None:
    folder, files = _file_system(spark, path)
    files.mkdirs(folder)


def rename_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder its final name, so that readers see all of its files at once."""
    folder, files = _file_system(spark, path)
    if not files.rename(folder, _file_system(spark, target)[0]):
        raise OSError(f"{path} could not be renamed to {target}")


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written.

    The count is gathered by ``observe`` during the write itself, so the data is
    not scanned a second time.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").options(**options).format(fmt).save(path)
    return int(obs.get["rows"])


@dataclass
class Version:
    """A set of tables being written; invisible to readers until published."""

    store: "TableStore"
    run_id: str
    path: str
    counts: dict[str, int] = field(default_factory=dict)
    order: list[str] = field(default_factory=list)
    source: str | None = None
    shared: dict[str, list[str]] = field(default_factory=dict)
    written_here: bool = False

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def folders(self, name: str) -> list[str]:
        """The folders or files that hold a table: its own, or also those it shares with earlier versions."""
        return self.shared.get(name) or [self.table_path(name)]

    def keep(self, name: str, earlier: "Version") -> None:
        """Take over a table of an earlier version as it is, without copying a file."""
        self._share(name, earlier.folders(name), earlier.counts.get(name, 0))

    def append(self, name: str, df: DataFrame, earlier: "Version") -> int:
        """Take over a table of an earlier version and add rows to it in a folder of their own."""
        rows = write_counted(df, self.table_path(name))
        folders = [*earlier.folders(name), self.table_path(name)] if rows else earlier.folders(name)
        self._share(name, folders, earlier.counts.get(name, 0) + rows)
        return rows

    def drop_rows(self, name: str, condition: Column, earlier: "Version") -> int:
        """Take over a table of an earlier version without the rows that meet ``condition``.

        Only files that hold such rows are copied, without them; all others are shared.  The
        driver sees one row per file.
        """
        drop = F.coalesce(condition, F.lit(False))
        table = earlier.read(name)
        files = (
            table.groupBy(F.col("_metadata.file_path").alias("path"))
            .agg(F.count_if(~drop).alias("kept"), F.count_if(drop).alias("dropped"))
            .collect()
        )
        shared = [unquote(f["path"]) for f in files if not f["dropped"]]
        touched = [unquote(f["path"]) for f in files if f["dropped"]]
        rest = self.store.spark.read.schema(table.schema).parquet(*touched) if touched else table.limit(0)
        rows = write_counted(rest.where(~drop), self.table_path(name))
        self._share(name, [*shared, self.table_path(name)] if rows or not shared else shared, sum(f["kept"] for f in files))
        return self.counts[name]

    def _share(self, name: str, folders: list[str], rows: int) -> None:
        self.shared[name] = folders
        self.counts[name] = rows
        if name not in self.order:
            self.order.append(name)

    def write(self, name: str, df: DataFrame) -> int:
        rows = write_counted(df, self.table_path(name))
        self.counts[name] = rows
        if name not in self.order:
            self.order.append(name)
        return rows

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]], threads: int = 8
    ) -> dict[str, int]:
        """Write tables that do not depend on each other as concurrent Spark jobs.

        Each value is a DataFrame or a function that plans one; functions run in the
        writing thread, so planning work such as the checkpoint of a dense
        numbering overlaps too.  Small dimension tables leave most of the
        cluster idle when written one after another, and concurrent jobs share
        it instead.  Tables are recorded in the given order; if any write fails
        the error is raised once all have finished, and nothing is published.
        """

        def one(item):
            name, table = item
            df = table() if callable(table) else table
            return name, write_counted(df, self.table_path(name))

        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tables)))) as pool:
            done = dict(pool.map(one, tables.items()))
        for name in tables:
            self.counts[name] = done[name]
            if name not in self.order:
                self.order.append(name)
        return {name: done[name] for name in tables}

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(*self.folders(name))

    def read_own(self, name: str) -> DataFrame:
        """Only the rows that this version added to a table."""
        return self.store.spark.read.parquet(self.table_path(name))

    def delete_own(self, name: str) -> None:
        """Delete the folder this run wrote for a table; versions of other runs are refused."""
        if not self.written_here:
            raise PermissionError(f"{self.table_path(name)} was not written by this run")
        folder, files = _file_system(self.store.spark, self.table_path(name))
        files.delete(folder, True)

    def published_counts(self) -> dict[str, int]:
        """Row counts of the tables readers see; names starting with '_' are internal."""
        return {n: self.counts[n] for n in self.order if not n.startswith("_")}

    def counts_frame(self) -> DataFrame:
        return self.store.spark.createDataFrame(
            list(self.published_counts().items()), "table_name string, row_count bigint"
        )

    def publish(self) -> None:
        row = (self.run_id, self.path, json.dumps(self.published_counts()), self.source, json.dumps(self.shared))
        manifest = self.store.spark.createDataFrame([row], MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("append").json(self.store.manifest_path)


class TableStore:
    """Versioned folder of tables with an append-only manifest of published runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def begin(self, source: str | None = None) -> Version:
        """A new version; ``source`` records what input it is built from."""
        run_id = new_run_id()
        return Version(self, run_id, f"{self.root}/v_{run_id}", source=source, written_here=True)

    def find(self, source: str) -> Version | None:
        """The newest published version built from ``source``, or None."""
        manifest = read_json_rows(self.spark, MANIFEST_SCHEMA, self.manifest_path)
        if manifest is None:
            return None
        return self._newest(manifest.where(F.col("source") == source))

    def latest(self) -> Version | None:
        """The newest published version, or None."""
        manifest = read_json_rows(self.spark, MANIFEST_SCHEMA, self.manifest_path)
        return None if manifest is None else self._newest(manifest)

    def _newest(self, manifest: DataFrame) -> Version | None:
        row = manifest.orderBy(F.col("run_id").desc()).limit(1).first()
        if row is None:
            return None
        counts = json.loads(row["tables"])
        return Version(
            self, row["run_id"], row["version_path"], counts, list(counts), row["source"], json.loads(row["folders"] or "{}")
        )

    def current(self) -> tuple[str, dict[str, int]] | None:
        """Newest published version folder and its table counts, or None."""
        found = self.latest()
        return None if found is None else (found.path, found.counts)

    def published(self) -> list[tuple[str, str, dict[str, int]]]:
        """Every published version as (run_id, folder, table counts), oldest first."""
        manifest = read_json_rows(self.spark, MANIFEST_SCHEMA, self.manifest_path)
        if manifest is None:
            return []
        rows = manifest.orderBy("run_id").collect()
        return [(r["run_id"], r["version_path"], json.loads(r["tables"])) for r in rows]

    def read_all(self, name: str) -> DataFrame | None:
        """Union of table ``name`` over all published versions (an append-only table)."""
        paths = [f"{path}/{name}" for _, path, tables in self.published() if name in tables]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def read(self, name: str) -> DataFrame:
        found = self.latest()
        if found is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return found.read(name)

    def counts_frame(self) -> DataFrame:
        found = self.current()
        counts = found[1] if found else {}
        schema = T.StructType(
            [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
        )
        return self.spark.createDataFrame(list(counts.items()), schema)
