"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name (`<folder>/<name>.parquet`).
Readers project only the columns a job needs so that the scan reads no more
than that (Parquet column pruning), and leave filters to Catalyst, which
pushes them into the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import layouts


def _text_columns(columns) -> str:
    return ", ".join(f"{c} string" for c in columns)


_LINES = "line_no bigint, line string"

# Known layouts of the stored tables; reading with them skips schema
# inference from file footers.
SCHEMAS = {
    layouts.CARE_CLAIMS: _text_columns(layouts.CARE.columns),
    layouts.PHARMACY_CLAIMS: _text_columns(layouts.PHARMACY.columns),
    layouts.CLAIM_FILE_LINES: "file string, line_no bigint, received_at timestamp, line string",
    layouts.LEGACY_CATALOG_LINES: _LINES,
    layouts.CURRENT_CATALOG_LINES: _LINES,
    layouts.PROCEDURE_LINES: _LINES,
    layouts.INTERACTION_RULES: "rule_id string, rule_order int, group_no int, atc string, comment string",
    layouts.CLAIM_TAGS: "source string, field string, code string, label string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a data folder, with its known schema when
    there is one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def care_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Care claims in their file layout (all text)."""
    return read_table(spark, folder, layouts.CARE_CLAIMS).select(*layouts.CARE.columns)


def pharmacy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Pharmacy claims in their file layout (all text)."""
    return read_table(spark, folder, layouts.PHARMACY_CLAIMS).select(
        *layouts.PHARMACY.columns
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and job output that all nodes share.

    The cluster names it in `spark.checkpoint.dir` (or the context already has
    a checkpoint folder). When neither is set, a fresh folder below the SQL
    warehouse is used, which all nodes share as well.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            found = f"{warehouse}/_work/{uuid.uuid4().hex[:12]}"
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder: the result no
    longer depends on the plan that made it, so lost executors do not
    recompute it. Spark removes the files when the result is no longer used
    if `spark.cleaner.referenceTracking.cleanCheckpoints` is set."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


#: So many rows go to one task where `tasks_for` decides.
ROWS_PER_TASK = 200_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks should share the rows of these tables, for `repartition`.

    The number grows with the tables, so the memory that one task needs for
    grouping does not. Spark itself joins partitions by their compressed size,
    which says little about the groups in them. Counting a stored table reads
    no more than its file footers.
    """
    return 1 + sum(table.count() for table in tables) // ROWS_PER_TASK


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the shared folder for one
    run of a job; Spark creates it on the first write."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def write_claims_by_year(claims: DataFrame, path: str) -> None:
    """Store claims partitioned by service year (first four characters of
    baDat, malformed days included as they are).

    Readers of the stored table get a `year` column; day-range filters
    (`operators.filters`) then read only the years in range. Rows are
    clustered by year before writing, and a year with many claims is split
    over several tasks.
    """
    from pyspark.sql import functions as F

    (
        claims.withColumn("year", F.substring("baDat", 1, 4))
        .hint("rebalance", "year")
        .write.partitionBy("year")
        .parquet(path)
    )


def read_claims_by_year(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Claims stored by `write_claims_by_year`, with `year` kept as text."""
    columns = layouts.LAYOUTS[kind].columns
    return spark.read.schema(_text_columns(columns) + ", year string").parquet(path)


def read_text_lines(spark: SparkSession, path: str, keys: str = "", **options) -> DataFrame:
    """Lines of text files with their 0-based line number in each file:
    (file, line_no, line), `file` being its path.

    `keys` names the columns of key=value folders below `path`, as in
    "received_at timestamp"; they are added to the result. `options` are those
    of Spark's text reader.

    Text sources carry no row index. Each line is ordered by (file, start
    of its file split, scan order within the split); lines are counted per
    split, the small per-split counts are summed into offsets (one row per
    split) and joined back, and each line's number is its split's offset plus
    its rank inside the split. No task handles more than one split. The
    scan order is the same each time the files are read, so both uses of the
    scan agree.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    files = spark.read.schema(f"line string, {keys}".rstrip(", ")).options(**options).text(path)
    raw = files.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        *files.columns,
    )
    per_split = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("file", "_block").orderBy("_seq")) - 1
    return raw.join(offsets, ["file", "_block"]).select(
        "file", (F.col("_offset") + rank).cast("bigint").alias("line_no"), *files.columns
    )
