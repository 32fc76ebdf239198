"""Distributed 1-based positions over a total order.

``row_number()`` over an unpartitioned window sorts everything in one task.
``with_position`` instead range-partitions by the order, writes the rows once
with their partition number to the shared folder, numbers rows inside each
partition in parallel, and adds the number of rows in all earlier
partitions.  The offsets table has one row per partition, so it is broadcast
safely whatever the data size, and both sides read the same written copy, so
the upstream plan runs once and the partition numbers cannot disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based place in ``order`` as an int, for listings."""
    return with_rank(df, order, name).withColumn(name, F.col(name).cast("int"))


def with_rank(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank in ``order`` as a bigint; the order must be total (end it with a key)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from marquee.sources.snapshots import materialize
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ranked")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_before")
    )
