"""Writing tables: fresh snapshot folders, month-partitioned facts, JSON lines.

Plain Parquet has no UPDATE or transactions, so every job that changes tables
writes all of them under a new folder and only then hands the folder back;
an existing snapshot is never overwritten or read while being replaced.
Fact tables are partitioned by month so later scans prune by date.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import SCHEMAS, TABLE_NAMES
from marquee.session import new_work_dir

# Fact tables and the timestamp that decides their month partition.
MONTH_OF = {"tickets": "issued_at", "concession_sales": "sold_at"}
MONTH = "month"
# A sale can be larger than any single price, so written sales hold totals as wide as their sums.
WRITTEN = SCHEMAS | {"concession_sales": T.StructType([
    T.StructField(f.name, T.DecimalType(20, 2)) if f.name == "total" else f for f in SCHEMAS["concession_sales"].fields])}
NO_SALE_MONTH = "none"
# Folders written within each open scratch() block, innermost last.
_SCRATCH: ContextVar[tuple[list[str], ...]] = ContextVar("scratch", default=())
# With this setting, Spark deletes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _month(ts) -> "F.Column":
    return F.date_format(ts, "yyyy-MM")


def write_table(df: DataFrame, folder: str, name: str, partition: str | None = None) -> str:
    """Write one table under ``folder``; the folder must be new."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if partition is not None:
        # Rows of a partition meet in few tasks, and a large one is split, so it gets few files of fair size.
        df = df.hint("rebalance", partition)
    writer = df.write.mode("errorifexists")
    if partition is not None:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return path


def read_back(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by :func:`write_snapshot` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.option("basePath", path).schema(WRITTEN[name]).parquet(path).select(
        [f.name for f in SCHEMAS[name].fields])


def write_and_read(spark: SparkSession, df: DataFrame, name: str, job: str) -> DataFrame:
    """Persist ``df`` to a fresh folder and return it read back (cutting its lineage)."""
    folder = new_work_dir(spark, job)
    path = write_table(df, folder, name)
    schema = WRITTEN.get(name, df.schema)
    return spark.read.schema(schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`materialize` writes within the block when the block ends, except what it is told to keep.

    Frames that read a deleted table can no longer be computed, so the block must write its results with ``keep``.
    """
    written: list[str] = []
    token = _SCRATCH.set((*_SCRATCH.get(), written))
    try:
        yield
    finally:
        _SCRATCH.reset(token)
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, job: str, keep: bool = False) -> DataFrame:
    """Compute ``df`` once into Parquet under the shared folder and continue from the written copy.

    Used where a result feeds several later steps, so its lineage is not
    recomputed for each of them and a lost executor only costs the later steps.
    The copy lasts until the :func:`scratch` block around it ends; with ``keep``, until the next outer one ends.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, job)
    blocks = _SCRATCH.get()
    if len(blocks) > keep:
        blocks[-1 - keep].append(folder)
    path = f"{folder}/part.parquet"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a distinct number for each row in column ``key``, written once so that every reader sees the same."""
    return materialize(df.withColumn(key, F.monotonically_increasing_id()), "keyed-rows")


def write_snapshot(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write every table under a new ``folder``, facts partitioned by month.

    Sale lines take the month of their sale; lines whose sale is unknown go to
    a separate ``month=none`` partition.  Returns table name to path.
    """
    paths = {}
    sales = tables.get("concession_sales")
    for name, df in tables.items():
        if name in MONTH_OF:
            paths[name] = write_table(df.withColumn(MONTH, _month(F.col(MONTH_OF[name]))), folder, name, MONTH)
        elif name == "concession_lines" and sales is not None:
            months = sales.select("sale_id", _month(F.col("sold_at")).alias(MONTH)).dropDuplicates(["sale_id"])
            lines = df.join(months, "sale_id", "left").select(
                *[F.col(c) for c in df.columns], F.coalesce(F.col(MONTH), F.lit(NO_SALE_MONTH)).alias(MONTH))
            paths[name] = write_table(lines, folder, name, MONTH)
        else:
            paths[name] = write_table(df, folder, name)
    return paths


def snapshot_counts(spark: SparkSession, folder: str, names) -> DataFrame:
    """(table, row_count) of a written snapshot, counted from what was written."""
    parts = [read_back(spark, folder, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_snapshot_job(spark: SparkSession, source: str) -> DataFrame:
    """Copy every table of ``source`` into a new snapshot folder and report the rows written."""
    from marquee.sources.tables import load_table
    tables = {n: load_table(spark, source, n, verify=True) for n in TABLE_NAMES}
    folder = new_work_dir(spark, "snapshot")
    write_snapshot(tables, folder)
    return snapshot_counts(spark, folder, TABLE_NAMES)


def export_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines, nested arrays and structs included, to a new folder."""
    df.write.mode("errorifexists").json(path)
    return path
