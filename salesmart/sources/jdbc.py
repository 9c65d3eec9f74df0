"""Relational databases over JDBC: whole-table writes and range-split parallel reads.

A plain ``spark.read.jdbc(url, table)`` reads the table in one task over one
connection.  ``read_ranges`` instead splits the read into ``partitions`` ranges
of a numeric column, each fetched by its own task; the bounds only decide how
the ranges are cut (rows outside them land in the first or last range), so no
row is ever filtered out.  Writes run one connection per partition of the
written DataFrame; ``max_connections`` caps that by coalescing before the write,
so a 1000-partition DataFrame does not open 1000 sessions on the database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcTarget:
    """Where and how to connect: JDBC URL plus driver properties (user, password, driver...)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    max_connections: int = 16
    batch_size: int = 10_000

    @classmethod
    def from_session(cls, spark: SparkSession, prefix: str = "salesmart.jdbc") -> "JdbcTarget":
        """The target named by session settings ``<prefix>.url`` and ``<prefix>.<property>``.

        For example ``salesmart.jdbc.url``, ``salesmart.jdbc.user``,
        ``salesmart.jdbc.password`` and ``salesmart.jdbc.driver``.
        """
        url = spark.conf.get(f"{prefix}.url", None)
        if not url:
            raise ValueError(f"no database configured: set the session setting {prefix}.url")
        props = {}
        for key in ("user", "password", "driver"):
            value = spark.conf.get(f"{prefix}.{key}", None)
            if value:
                props[key] = value
        connections = int(spark.conf.get(f"{prefix}.maxConnections", "16"))
        return cls(url, props, max_connections=connections)


@dataclass(frozen=True)
class WriteResult:
    rows: int
    low: int | None
    high: int | None


def write_table(df: DataFrame, target: JdbcTarget, table: str, range_column: str | None = None) -> WriteResult:
    """Replace the content of ``table`` with ``df``, counting rows on the way.

    The row count (and the bounds of ``range_column``, for reading back in
    ranges) are observed during the write itself, so the input is read once.
    ``truncate`` keeps the table's definition (types, constraints, grants) when
    the database supports it instead of dropping and recreating it.
    """
    metrics = [F.count(F.lit(1)).alias("rows")]
    if range_column:
        metrics += [F.min(range_column).alias("low"), F.max(range_column).alias("high")]
    seen = Observation(f"jdbc_write_{table}")
    observed = df.observe(seen, *metrics)
    if observed.rdd.getNumPartitions() > target.max_connections:
        observed = observed.coalesce(target.max_connections)
    (
        observed.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(target.batch_size))
        .jdbc(target.url, table, properties=dict(target.properties))
    )
    got = seen.get
    return WriteResult(int(got["rows"]), got.get("low"), got.get("high"))


def read_ranges(
    spark: SparkSession,
    target: JdbcTarget,
    table: str,
    column: str,
    low: int | None,
    high: int | None,
    partitions: int,
) -> DataFrame:
    """Read all of ``table`` in ``partitions`` parallel ranges of numeric ``column``."""
    props = dict(target.properties)
    if low is None or high is None or partitions <= 1 or high <= low:
        return spark.read.jdbc(target.url, table, properties=props)
    parts = int(min(partitions, high - low + 1, target.max_connections))
    return spark.read.jdbc(
        target.url,
        table,
        column=column,
        lowerBound=int(low),
        upperBound=int(high) + 1,
        numPartitions=parts,
        properties=props,
    )


def read_all(spark: SparkSession, target: JdbcTarget, table: str) -> DataFrame:
    return spark.read.jdbc(target.url, table, properties=dict(target.properties))
