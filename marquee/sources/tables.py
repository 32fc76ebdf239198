"""Typed scans of the box-office tables.

Tables are Parquet folders (or single files) named after the table under a
source root.  Every scan uses the declared schema from :mod:`marquee.schemas`;
``verify=True`` first compares the files' own schema with the declaration and
fails on any difference, so values are never coerced or inferred.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import SCHEMAS, TABLE_NAMES, first_column


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def verify_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless the files at ``path`` together have exactly the declared columns and types.

    The footers of all files are read and merged on the executors.  A column that only some files lack still
    passes and reads as NULL there.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: files differ in their column types") from error
    declared = SCHEMAS[name]
    if _comparable(found) != _comparable(declared):
        raise SchemaMismatch(
            f"{name}: files have {found.simpleString()}, declared {declared.simpleString()}"
        )


def load_table(spark: SparkSession, root: str, name: str, verify: bool = False) -> DataFrame:
    """Scan one table with its declared schema."""
    path = table_path(root, name)
    if verify:
        verify_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_tables(spark: SparkSession, root: str, *names: str, verify: bool = False) -> tuple[DataFrame, ...]:
    return tuple(load_table(spark, root, n, verify=verify) for n in names)


def load_table_jdbc(spark: SparkSession, url: str, name: str, source_table: str | None = None,
                    partition_column: str | None = None, lower: int = 0, upper: int = 0,
                    partitions: int = 1, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan one table from a database over JDBC, split on a numeric key into parallel reads.

    The database's column names must match the declared ones; the result is
    cast-free and rejected when the types differ, as with Parquet.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table or name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None and partitions > 1:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    declared = SCHEMAS[name]
    found = T.StructType([df.schema[f.name] for f in declared.fields])
    if _comparable(found) != _comparable(declared):
        raise SchemaMismatch(f"{name}: database has {found.simpleString()}, declared {declared.simpleString()}")
    return df.select([f.name for f in declared.fields])


def table_counts(spark: SparkSession, root: str, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """One row per table: its row count and how many rows have a NULL first column.

    Every table is read with its declared schema after a schema check; each
    count is a partial aggregate per file split, so it does not depend on how
    the files are divided.
    """
    parts = []
    for name in names:
        df = load_table(spark, root, name, verify=True)
        key = first_column(name)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(key).isNull()).alias("null_first"),
        ).select(F.lit(name).alias("table"), "row_count", "null_first"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Typed scan of all twelve tables, reporting row counts."""
    return table_counts(spark, source)
