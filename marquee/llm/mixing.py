"""Mixing sources to target weights, with DataFrame functions only.

Each source gets a share of all words by its weight, but at most ``MOST_REPEATS`` times its own; what it cannot
take goes to the others by weight.  A source's documents fall into up to ``BLOCKS`` blocks by a hash of their id.
Whole passes over all blocks fill most of a target, and further blocks, in random order, what is left of it.

The drawn blocks are dealt to ``2**LEVELS`` output shards by a splitting tree: from the root down, a node's blocks
are halved by drawing without replacement, so each source's number in a half follows the multivariate
hypergeometric distribution, all numbers add up exactly, and shards are of equal size.  A shard then takes that
many blocks from each source's random order, none twice, and shuffles its documents.

Only the tables of sources and blocks are gathered, whose sizes depend on the number of sources; documents never
are.  All draws follow from hashes, so a rerun repeats them.  Sizes count words split at ASCII white space; null
texts have none.  A null source counts as one, after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.snapshots import materialize
from marquee.sources.tables import table_path

MOST_REPEATS = 3
BLOCKS = 1024
LEVELS = 4


def word_count(text: str) -> Column:
    """Number of words, found by shrinking each word and the space around it to one letter."""
    short = F.regexp_replace(text, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.when(short.startswith("x"), F.length(short)).otherwise(0).cast("long")


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id", "size"), F.lit(BLOCKS)).cast("int")


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_size, weight, target): weights 1, 2, 3, repeating by source name, capped and reshared.

    Sources are taken in order of how soon they reach their cap; the first one below it fixes the common rate for
    all that follow.
    """
    every = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    by_cap = Window.partitionBy(F.lit(0)).orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    cap = MOST_REPEATS * F.col("source_size")
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
            .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
            .withColumn("weights", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("rate", F.when(F.col("left") / F.col("weights") * F.col("weight") <= cap, F.col("left") / F.col("weights")))
            .withColumn("rate", F.first("rate", ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source", "source_size", "weight",
                    F.coalesce(F.col("rate") * F.col("weight"), cap.cast("double")).alias("target")))


# Draws half of a node's blocks without replacement: each block is taken with the share still to draw among those left.
_HALF = """
    aggregate(quotas, named_struct('items', total, 'draws', total div 2, 'got', cast(array() as array<int>)), (a, n) ->
        named_struct('items', a.items - n,
                     'draws', a.draws - {drawn},
                     'got', array_append(a.got, {drawn}))).got
"""
_DRAWN = """
    aggregate(slice(sequence(1, n + 1), 1, n), named_struct('left', a.items, 'draws', a.draws, 'got', 0), (b, i) ->
        IF(shiftrightunsigned(xxhash64(node, size(a.got), i), 11) / 9007199254740992D * b.left < b.draws,
           named_struct('left', b.left - 1, 'draws', b.draws - 1, 'got', b.got + 1),
           named_struct('left', b.left - 1, 'draws', b.draws, 'got', b.got)), b -> b.got)
"""


def split_quotas(quotas: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(shard, quotas) from one row of quotas: how many blocks of each source every shard gets."""
    nodes = quotas.select(F.lit(1).alias("node"), "quotas")
    for _ in range(levels):
        halves = nodes.withColumn("total", F.expr("aggregate(quotas, 0, (s, n) -> s + n)")) \
            .withColumn("half", F.expr(_HALF.format(drawn=_DRAWN)))
        rest = F.zip_with("quotas", "half", lambda n, k: n - k)
        nodes = materialize(halves.select(F.explode(F.array(
            F.struct((2 * F.col("node")).alias("node"), F.col("half").alias("quotas")),
            F.struct((2 * F.col("node") + 1).alias("node"), rest.alias("quotas")))).alias("n")).select("n.*"), "shard-quotas")
    return nodes.select((F.col("node") - 2 ** levels).alias("shard"), "quotas")


def mixing_plan(sized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Targets by source, and (source, block, shards): the output shards that take a copy of each drawn block."""
    targets = materialize(source_targets(sized), "source-targets")
    blocks = sized.groupBy("source", _block().alias("block")).agg(F.sum("size").alias("words"))
    # At most BLOCKS entries a source, whatever its number of documents.
    listed = blocks.groupBy("source").agg(F.array_sort(F.collect_list(
        F.struct(F.xxhash64("source", "block").alias("mix"), "block", "words"))).alias("blocks"))
    known = listed.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    drawn = F.expr("""
        aggregate(blocks, named_struct('left', target - passes * source_size, 'got', cast(array() as array<int>)), (a, b) ->
            IF(b.words <= a.left, named_struct('left', a.left - b.words, 'got', array_append(a.got, b.block)), a))""")
    # One block more, the smallest left, where that comes closer to the target than stopping short of it.
    extra = F.expr("""
        filter(array(array_min(transform(filter(blocks, b -> NOT array_contains(drawn.got, b.block)),
                                         b -> struct(b.words AS words, b.block AS block)))),
               b -> b.words < 2 * drawn.left)""")
    items = (known.withColumn("passes", passes).withColumn("drawn", drawn)
             .withColumn("more", F.concat("drawn.got", F.transform(extra, lambda b: b["block"])))
             .withColumn("items", F.expr("""array_sort(transform(concat(
                 flatten(transform(slice(sequence(1, passes + 1), 1, passes), p -> transform(blocks, b -> struct(p AS pass, b.block AS block)))),
                 transform(more, b -> struct(0 AS pass, b AS block))), i -> struct(xxhash64(source, i.pass, i.block) AS mix, i.block AS block)))"""))
             .select("source", "items", F.row_number().over(
                 Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))).alias("number")))
    items = materialize(items, "drawn-blocks")
    quotas = items.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", F.size("items").alias("n")))), lambda q: q["n"]).alias("quotas"))
    ends = (split_quotas(quotas).select("shard", F.posexplode("quotas").alias("number", "n"))
            .withColumn("end", F.sum("n").over(Window.partitionBy("number").orderBy("shard")))
            .groupBy((F.col("number") + 1).alias("number")).agg(F.array_sort(F.collect_list("end")).alias("ends")))
    dealt = (items.join(ends, "number").select("source", "ends", F.posexplode("items").alias("at", "item"))
             .select("source", "item.block", F.expr("size(filter(ends, e -> e <= at))").alias("shard"))
             .groupBy("source", "block").agg(F.array_sort(F.collect_list("shard")).alias("shards")))
    return targets, materialize(dealt, "mixing-plan")


def _placed(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``shards``, one entry for each copy the mix takes."""
    rows = sized.withColumn("block", _block())
    plan = plan.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "shards")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
            .withColumn("shards", F.coalesce("shards", F.array().cast("array<int>"))).drop("block", "_source", "_block"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every drawn copy of a document with its ``shard``, in random order within the shard."""
    names = [c for c in docs.columns if c not in ("shard", "copy")]
    sized = docs.select("doc_id", "source", F.struct(names).alias("_doc"), word_count("text").alias("size"))
    _, plan = mixing_plan(materialize(sized.select("doc_id", "source", "size"), "document-sizes"))
    copies = _placed(sized, plan).where("size > 0").select("_doc", F.posexplode("shards").alias("copy", "shard"))
    return (copies.select("_doc.*", "shard", "copy").repartition("shard", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(64)))
            .sortWithinPartitions("shard", F.xxhash64("doc_id", "copy", F.lit("order"))))


def source_mix_job(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = spark.read.parquet(table_path(source, "documents"))
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    targets, plan = mixing_plan(sized)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (_placed(sized, plan).join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source"))
