"""Links between similar sets, and the groups they form, without pairing up whole buckets.

Candidates come as members of buckets; a pair is linked only after the Jaccard similarity of the two
sets is computed.  In a bucket everyone is first compared with one representative, so a large group
of near copies costs one comparison for each member.  What that does not join is then compared
across the groups found so far, so no link between buckets' members is lost.  Short bit sketches rule out most
pairs first, so only sets that may be similar to another one are moved as a whole.

All steps are DataFrame joins and aggregations; each round is written to the shared folder, so
lost executors cost one step and plans stay short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.groups import components
from marquee.sources.snapshots import materialize, scratch

SKETCH_WORDS = 16


def as_stored(items: Column) -> Column:
    """Sets written as arrays of their items."""
    return items


def similar(pairs: DataFrame, sets: DataFrame, percent: int, listed: Callable[[Column], Column] = as_stored) -> DataFrame:
    """The pairs (a, b) whose ``items`` have a Jaccard similarity of at least ``percent`` / 100."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", listed(F.col("x")).alias("x"), listed(F.col("y")).alias("y"))
            .where(100 * F.least(F.size("x"), F.size("y")) >= percent * F.greatest(F.size("x"), F.size("y")))
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def sketches(sets: DataFrame, listed: Callable[[Column], Column] = as_stored) -> DataFrame:
    """(node, size, s0, s1, ...): the parity of the items that fall on each of 64 * SKETCH_WORDS bits.

    Every item that only one of two sets holds flips one bit, so the sketches of two sets differ in at most as
    many bits as the sets do in items.
    """
    items = sets.select("node", F.explode(listed(F.col("items"))).alias("item"))
    word, bit = F.pmod("item", F.lit(SKETCH_WORDS)), F.expr("shiftleft(1L, cast(shiftrightunsigned(item, 40) & 63 AS int))")
    return items.select("node", word.alias("word"), bit.alias("bit")).groupBy("node").agg(
        F.count("bit").alias("size"), *[F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(0)).alias(f"s{i}")
                                        for i in range(SKETCH_WORDS)])


def _sketches_allow(percent: int) -> Column:
    """Whether two sets, the second one's columns ending in _2, may be similar by their sketches."""
    apart = sum((F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"s{i}_2"))) for i in range(1, SKETCH_WORDS)),
                F.bit_count(F.col("s0").bitwiseXOR(F.col("s0_2"))))
    return apart * (100 + percent) <= (F.col("size") + F.col("size_2")) * (100 - percent)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int, listed: Callable[[Column], Column]) -> DataFrame:
    """:func:`similar` for few of the ``sets``: only those in ``pairs`` are sent to the comparison."""
    with scratch(pairs.sparkSession):
        pairs = materialize(pairs, "near-pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        near = materialize(sets.join(nodes, "node", "left_semi"), "near-sets")
        return materialize(similar(pairs, near, percent, listed), "similar-pairs", keep=True)


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, node) of the buckets that hold different nodes, with the number of their members."""
    bucket = Window.partitionBy("bucket")
    return (members.withColumn("low", F.min("node").over(bucket)).withColumn("high", F.max("node").over(bucket))
            .withColumn("met", F.count("node").over(bucket)).where("low <> high").select("bucket", "node", "met"))


def similar_groups(shared: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int,
                   listed: Callable[[Column], Column] = as_stored) -> DataFrame:
    """(node, component) of all nodes linked with another one.

    ``shared``, the written :func:`shared_buckets`, holds every pair worth comparing in a common bucket.  ``sets_of``
    gives (node, items) for the nodes of a frame; ``listed`` turns stored ``items`` into an array of distinct ones.
    """
    with scratch(shared.sparkSession):
        return materialize(_groups(shared, sets_of, percent, listed), "similar-groups", keep=True)


def _groups(shared: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, listed: Callable[[Column], Column]) -> DataFrame:
    bucket = Window.partitionBy("bucket")
    # The node that meets most others over all its buckets is the likeliest original of a group of copies; another
    # representative, by hash, gives those it is not similar to a second chance.
    central = shared.join(shared.groupBy("node").agg(F.sum("met").alias("all")), "node") \
        .groupBy("bucket").agg(F.max(F.struct("all", "node")).alias("most"), F.min(F.struct(F.xxhash64("node", F.pmod("bucket", F.lit(4))), "node")).alias("other"))
    starred = shared.join(central.select("bucket", F.explode(F.array("most.node", "other.node")).alias("rep")), "bucket")
    sets = materialize(sets_of(shared.select("node").distinct()), "compared-sets")
    marks = materialize(sketches(sets, listed), "sketches")
    tried = starred.where("node <> rep").select(F.least("node", "rep").alias("a"), F.greatest("node", "rep").alias("b")).distinct()
    names = {c: f"{c}_2" for c in marks.columns}
    tried = (tried.join(marks.withColumnRenamed("node", "a"), "a")
             .join(marks.withColumnsRenamed({**names, "node": "b"}), "b").where(_sketches_allow(percent)).select("a", "b"))
    groups = materialize(components(_compared(tried, sets, percent, listed)), "first-groups")

    placed = (shared.select("bucket", "node").join(groups, "node", "left")
              .select("bucket", "node", F.coalesce("component", "node").alias("component"))
              .withColumn("low", F.min("component").over(bucket)).withColumn("high", F.max("component").over(bucket))
              .where("low <> high").drop("low", "high"))
    placed = materialize(placed, "open-buckets")
    sketched = materialize(placed.join(marks, "node"), "sketched-buckets")
    other = sketched.select([F.col(c).alias(f"{c}_2") for c in sketched.columns])
    # The condition is part of the join, so pairs whose sketches rule them out are never rows.
    near = ((F.col("bucket") == F.col("bucket_2")) & (F.col("node") < F.col("node_2")) & (F.col("component") != F.col("component_2"))
            & _sketches_allow(percent))
    rest = sketched.join(other, near).select(F.col("node").alias("a"), F.col("node_2").alias("b")).distinct()
    more = _compared(rest, sets, percent, listed)
    known = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return components(known.unionAll(more))
