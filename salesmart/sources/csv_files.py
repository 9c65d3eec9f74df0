"""Exported CSV files of sale rows: writing them, and reading their records back.

An export file is UTF-8 text, one header line and then one record per sale with
the 50 staging columns in order.  Fields are comma separated; a field holding a
comma, a double quote or a line feed is enclosed in double quotes, and quotes
inside it are doubled, so one record may span several lines.  An unquoted empty
field is NULL, a quoted empty field ("") is the empty string.

Reading keeps the work splittable.  Files are read as text, so large files are
split across tasks.  Records are then assembled from lines: a line ends a record unless
a quoted field is open at its end.  Only a quote at the start of a field opens one, so a
stray quote inside an unquoted field (5" tank) is plain text.

Whether a quote is open depends on all earlier lines of the file.  The lines are laid out
once, in file order, and each stretch of them is worked out for both cases: a quote open
at its start, and none.  One short row per stretch then settles which case holds, how many
lines and how many records come before.  No file has to fit into one task.

Each record's fields are then parsed by Spark's CSV parser (``from_csv``) with a declared
all-text schema, and the field count is taken from the record text outside quoted
sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.schema import STAGING_COLUMNS
from salesmart.workspace import shared_root

# Unquoted empty fields are reported by the parser as this marker and become NULL;
# quoted empty fields stay empty strings.  It cannot occur in exported text.
NULL_MARKER = "\u0000null\u0000"

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "maxCharsPerColumn": "-1",
}

TEXT_DDL = ", ".join(f"`{c}` STRING" for c in STAGING_COLUMNS)

# A quoted field (doubled quotes inside), and a whole field of either kind.  Possessive
# repetition keeps the matching linear and stops a doubled quote from closing a field.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf'(?:{QUOTED}[^,]*+|(?!")[^,]*+)'
CLOSED_FROM_OUTSIDE = f"^{FIELD}(?:,{FIELD})*+$"
CLOSED_FROM_INSIDE = rf'^[^"]*+(?:""[^"]*+)*+"[^,]*+(?:,{FIELD})*+$'

# A line's place in its file, as read by ``read_lines``.
FILE_ORDER = ("_part", "_path", "_block", "_row")

# Characters of a record of several lines beyond which it is not put together.
RECORD_CHARS = 1_000_000


def write_files(lines: DataFrame, folder: str) -> None:
    """Write each file of (file_name, line_number, line) as text below ``folder``.

    Lines are range partitioned on (file_name, line_number) and sorted, so a file
    is written by as many tasks as its size needs.  File ``f`` ends up in the folder
    ``file_name=f`` as part files whose concatenation in part order is the file,
    lines joined by line feeds.
    """
    (
        lines.repartitionByRange("file_name", "line_number")
        .sortWithinPartitions("file_name", "line_number")
        .select("file_name", "line")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .partitionBy("file_name")
        .text(folder)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every file written by ``write_files``: file_name, line and FILE_ORDER.

    A line's place in its file is (part file number, split offset, position inside
    the split).
    """
    text = spark.read.schema("value STRING, file_name STRING").option("lineSep", "\n").text(folder)
    return text.select(
        "file_name",
        F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long").alias("_part"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )


def _open_quote(group: list[str], order: list[str]) -> F.Column:
    """1 if a quote is open after a row that begins with none open before its group, else 0.

    A row either fixes whether a quote is open after it (``fixes``) or keeps or turns
    around what held before it (``turns``).  ``since`` counts the rows that fix it, so
    turns add up from the last of them.
    """
    rows = Window.partitionBy(*group, "since").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum("turns").over(rows) % 2


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``read_lines`` as file_name, line_number, line and the ``record`` each belongs to."""
    shared_root(lines.sparkSession)
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys, order = ["file_name", "stretch"], list(FILE_ORDER)
    after_closed = ~F.col("line").rlike(CLOSED_FROM_OUTSIDE)
    after_open = ~F.col("line").rlike(CLOSED_FROM_INSIDE)
    # the checkpoint keeps the sampled range bounds the same for both uses
    laid_out = (
        lines.select("*", (after_closed == after_open).cast("long").alias("fixes"), after_closed.cast("long").alias("turns"))
        .repartitionByRange(parts, "file_name", *order)
        .sortWithinPartitions("file_name", *order)
        .withColumn("stretch", F.spark_partition_id())
        .checkpoint()
    )
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    fixed = laid_out.select("*", F.row_number().over(so_far).alias("place"), F.sum("fixes").over(so_far).alias("since"))
    either = fixed.withColumn("open0", _open_quote(keys, order)).withColumn(
        "open1", F.when(F.col("since") == 0, 1 - F.col("open0")).otherwise(F.col("open0"))
    )
    ended = either.withColumns({f"ended{case}": F.sum(1 - F.col(f"open{case}")).over(so_far) for case in (0, 1)})

    last = F.max(F.struct("place", "open0", "open1", "ended0", "ended1"))
    stretches = ended.groupBy(*keys).agg(last.alias("last")).select(*keys, "last.*")
    in_file = Window.partitionBy("file_name").orderBy("stretch")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    effects = stretches.withColumns({"fixes": (F.col("open0") == F.col("open1")).cast("long"), "turns": F.col("open0")})
    since = effects.withColumn("since", F.sum("fixes").over(in_file)).withColumn("open", _open_quote(["file_name"], ["stretch"]))
    begun = since.withColumn("begins_open", F.coalesce(F.lag("open").over(in_file), F.lit(0)) == 1)
    starts = begun.select(
        *keys,
        "begins_open",
        F.coalesce(F.sum("place").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum(F.when(F.col("begins_open"), F.col("ended1")).otherwise(F.col("ended0"))).over(earlier), F.lit(0)).alias(
            "records_before"
        ),
    )
    case = lambda name: F.when(F.col("begins_open"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    return ended.join(starts, keys).select(
        "file_name",
        (F.col("lines_before") + F.col("place")).alias("line_number"),
        "line",
        (F.col("records_before") + case("ended") - (1 - case("open"))).alias("record"),
    )


def records(lines: DataFrame) -> DataFrame:
    """Data records of ``read_lines``: file_name, line_number, record and ``complete``.

    ``line_number`` is the record's first line.  Line 1 of each file is the header;
    empty lines between records hold no record.

    A quote that is never closed makes one record of all lines that follow.  Records of
    several lines and more than RECORD_CHARS characters are therefore cut off there, and
    are not ``complete``; their other lines pass by without being gathered.
    """
    so_far = Window.partitionBy("file_name", "record").orderBy("line_number").rowsBetween(Window.unboundedPreceding, 0)
    sized = numbered_lines(lines).select(
        "*", F.row_number().over(so_far).alias("place"), F.sum(F.length("line") + 1).over(so_far).alias("chars")
    )
    fits = (F.col("place") == 1) | (F.col("chars") <= RECORD_CHARS)
    grouped = sized.groupBy("file_name", "record").agg(
        F.min("line_number").alias("line_number"),
        F.array_sort(F.collect_list(F.when(fits, F.struct("line_number", "line")))).alias("lines"),
        F.every(fits).alias("complete"),
    )
    text = F.array_join(F.transform("lines", lambda s: s["line"]), "\n")
    return grouped.where("line_number > 1").select("file_name", "line_number", text.alias("record"), "complete").where(
        "record != ''"
    )


def field_count(record: str = "record") -> F.Column:
    """Number of fields of a record: commas outside quoted sections, plus one."""
    bare = F.regexp_replace(F.col(record), f"(^|,){QUOTED}[^,]*+", "$1")
    return (F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1).cast("int")


def parse_fields(records_df: DataFrame) -> DataFrame:
    """Records with their field count and the 50 fields as text (``fields.<column>``).

    Only records with the right number of fields are parsed; the others have null fields.
    A record that is not complete counts as having no fields.
    """
    counted = records_df.withColumn("field_count", F.when(F.col("complete"), field_count()).otherwise(0))
    return counted.select(
        "file_name",
        "line_number",
        "field_count",
        F.from_csv(
            F.when(F.col("field_count") == len(STAGING_COLUMNS), F.col("record")), TEXT_DDL, CSV_OPTIONS
        ).alias("fields"),
    )
