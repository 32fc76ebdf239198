"""Corpus-wide removal of repeated and nearly repeated lines, with DataFrame functions only.

A line is described by its overlapping pieces of ``SHINGLE`` characters, one starting at every character, so text
without spaces is compared like any other.  MinHash values come from one permutation: the hashes of a line's pieces are
put in order, and each of ``BANDS`` bands takes the ``ROWS`` hashes that follow its own starting point, going on from the
start after the last one.  Lines that agree in a band are compared by the exact Jaccard similarity of their pieces;
similar lines form components, and each component keeps one line: the one whose first document has the smallest id,
at its first place there.

Lines are told apart by a 64-bit hash, and equal lines are compared once, so a line that half of all documents
hold costs no more than any other.  Lines shorter than a piece are removed as exact copies only, and blank lines
never.  Documents stay, even when no line is left (their text is then empty); null texts stay null.  Rows that
repeat a document id lose the same lines, and documents without an id count as one document after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.linking import shared_buckets, similar_groups
from marquee.sources.snapshots import materialize, scratch
from marquee.sources.tables import table_path

SHINGLE = 9
# In this encoding every character takes two bytes (rare ones four), so a piece is found without reading what precedes it.
ENCODING, WIDTH = "UTF-16BE", 2
BANDS, ROWS = 8, 3
SIMILARITY = 80
# A side of a join is sent to all executors only up to this many 64-bit keys.
SENT_KEYS = 1_000_000


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, node): every line that is not blank, with its hash."""
    return (docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
            .where(F.col("line").rlike(r"\S")).withColumn("node", F.xxhash64("line")))


def piece_hashes(line: Column) -> Column:
    """Hashes of the pieces that start at every character, repeats included; a line shorter than a piece is one piece."""
    size = SHINGLE * WIDTH

    def cut(encoded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.octet_length(encoded) - (size - 1), F.lit(1)), F.lit(WIDTH))
        return F.transform(starts, lambda at: F.xxhash64(F.substring(encoded, at, F.lit(size))))

    # The outer transform encodes the line once for all its pieces.
    return F.element_at(F.transform(F.array(F.encode(line, ENCODING)), cut), 1)


def pieces(line: Column) -> Column:
    """The set of a line's pieces, as distinct hashes."""
    return F.array_distinct(piece_hashes(line))


def line_buckets(lines: DataFrame) -> DataFrame:
    """(bucket, node): one bucket for each band of a line's MinHash values."""
    starts = F.array(*[F.lit((b << 64) // BANDS - (1 << 63)) for b in range(BANDS)])
    ordered = lines.select("node", F.sort_array(F.concat(piece_hashes(F.col("line")), starts)).alias("all"))
    # A row for each band keeps the generated code short enough for the JVM to compile.
    banded = (ordered.select("node", "all", F.posexplode(starts).alias("band", "start"))
              .select("node", "all", "band", "start", F.array_position("all", F.col("start")).cast("int").alias("at")))
    # Removing repeats from all hashes costs more than making them.  It is done only where the hashes behind a start
    # are repeated or fewer than needed before the next start.
    near = [F.get("all", F.col("at") + r) for r in range(ROWS)]
    plain = near[-1] - F.col("start") < (1 << 64) // BANDS
    for one, other in zip(near, near[1:]):
        plain = plain & (one < other)
    every = F.array_except(F.concat(F.slice("all", F.col("at"), F.size("all")), F.slice("all", F.lit(1), F.col("at"))), starts)
    following = banded.select("node", "band", F.when(plain, F.array(*near)).otherwise(every).alias("next"))
    chosen = [F.get("next", F.lit(r) % F.size("next")) for r in range(ROWS)]
    return following.select(F.xxhash64("band", *chosen).alias("bucket"), "node")


def repeated_lines(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """(node, keep_in) of every line that occurs more than once or resembles another one.

    ``keep_in`` is the document that keeps it; ``kept`` is false for lines another line stands for.
    """
    first = materialize(_lines(docs).groupBy("node").agg(
        F.min("doc_id").alias("first"), F.count("node").alias("n"), F.first("line").alias("line")), "distinct-lines")
    shared = materialize(shared_buckets(line_buckets(first.where(F.length("line") >= SHINGLE))), "shared-buckets")
    texts = first.select("node", F.col("line").alias("items"))
    groups = similar_groups(shared, lambda nodes: texts.join(nodes, "node", "left_semi"), percent, pieces)
    first = first.drop("line")
    marked = materialize(first.join(groups, "node", "left").where("n > 1 or component is not null"), "repeated-lines")
    keeper = (marked.where("component is not null").groupBy("component")
              .agg(F.min(F.struct(F.col("first").isNull().alias("late"), "first", "node")).alias("keeper")))
    return (marked.join(keeper, "component", "left")
            .select("node", F.col("first").alias("keep_in"), F.coalesce(F.col("keeper.node") == F.col("node"), F.lit(True)).alias("kept")))


def _line_lists(docs: DataFrame, percent: int) -> DataFrame:
    """(listed_id, gone, once): the hashes of the lines each document loses, and of those it keeps once only."""
    repeated = materialize(repeated_lines(docs, percent), "line-decisions")
    few = repeated.count() <= SENT_KEYS
    found = (_lines(docs).select("doc_id", "node").join(F.broadcast(repeated) if few else repeated, "node")
             .select("doc_id", "node", (F.col("kept") & F.col("doc_id").eqNullSafe(F.col("keep_in"))).alias("stays")))
    # A line that stays is listed only if its document repeats it.
    listed = found.groupBy("doc_id", "node").agg(F.first("stays").alias("stays"), F.count("node").alias("n")) \
        .where("not stays or n > 1")
    return listed.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("stays"), F.col("node"))).alias("gone"),
        F.collect_list(F.when(F.col("stays"), F.col("node"))).alias("once")).withColumnRenamed("doc_id", "listed_id")


def drop_repeated_lines(docs: DataFrame, percent: int = SIMILARITY, removed: str | None = None) -> DataFrame:
    """``docs`` with every repeated line left in one place only; ``removed`` names a column for their number."""
    with scratch(docs.sparkSession):
        lists = materialize(_line_lists(docs, percent), "line-lists", keep=True)
    lines = F.split("text", "\n")
    hashes = F.transform(lines, lambda x: F.xxhash64(x))

    def stays(line: Column, at: Column) -> Column:
        key = F.xxhash64(line)  # blank lines are in neither list
        again = F.when(F.size("_once") > 0, F.array_contains("_once", key) & (F.array_position("_hashes", key) <= at)).otherwise(False)
        return ~(F.array_contains("_gone", key) | again)

    inner = docs.select(F.struct(*docs.columns).alias("_doc"), "text", F.col("doc_id").alias("_id"))
    rows = (inner.join(lists, F.col("_id").eqNullSafe(F.col("listed_id")), "left")
            .withColumnsRenamed({"gone": "_gone", "once": "_once"})
            .withColumn("_hashes", F.when(F.size("_once") > 0, hashes))
            .withColumn("_left", F.when(F.col("_gone").isNotNull(), F.filter(lines, stays))))
    text = F.when(F.col("_left").isNotNull(), F.array_join("_left", "\n")).otherwise(F.col("text"))
    out = [text.alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns]
    if removed:
        out.append(F.coalesce(F.size(lines) - F.size("_left"), F.lit(0)).cast("long").alias(removed))
    return rows.select(out)


def line_dedup_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its text after line removal, and how many lines it lost."""
    docs = spark.read.parquet(table_path(source, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs, removed="n_removed")
