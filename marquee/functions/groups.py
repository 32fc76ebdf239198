"""Groups of linked values, and ordered folds spread over them.

Requests that touch a common row or key must be settled in order; requests without any such link need not
wait for each other.  :func:`linked_buckets` finds the groups and spreads them over hash buckets, so an ordered
fold runs in parallel and a group never lies in two buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.snapshots import materialize


def fold_buckets(spark) -> int:
    """How many groups an ordered fold uses: a few per shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Both keep the groups and turn them into stars.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = materialize(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    stars = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return stars.unionAll(stars.select(F.col("component").alias("node"), "component").distinct())


def linked_buckets(events: DataFrame) -> DataFrame:
    """``events`` (entity, seq, target, key, ...) with ``_bucket``, partitioned by it and sorted by seq within.

    Events of one entity that name the same target or key, directly or through others, share a bucket.  Two
    groups whose hashes meet merely share a bucket too, so a fold must tell rows and keys apart by value.
    """
    def node(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.xxhash64("entity", F.lit(column), column))

    marked = events.withColumn("_row", node("target")).withColumn("_key_node", node("key"))
    links = marked.where("_row is not null and _key_node is not null").select(F.col("_row").alias("a"), F.col("_key_node").alias("b"))
    n = fold_buckets(events.sparkSession)
    return (marked.withColumn("node", F.coalesce("_row", "_key_node", F.xxhash64("seq")))
            .join(components(links), "node", "left")
            .withColumn("_bucket", F.pmod(F.xxhash64(F.coalesce("component", "node")), F.lit(n)))
            .select(*events.columns, "_bucket")
            .repartition(n, "_bucket").sortWithinPartitions("_bucket", "seq", "entity", "target"))
