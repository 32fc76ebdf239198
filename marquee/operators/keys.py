"""New keys and codes for appended rows.

``assign_ids`` numbers new rows above the table's high-water mark in a given
total order.  The rank comes from :func:`with_rank` (a range-partitioned
sort with per-partition offsets), so it is the same on every run and under any
partitioning, and no single task sees all rows.

``assign_codes`` draws random-looking codes from a hash of
``seed:kind:key:attempt`` (never ``rand()``, so task retries agree).  Rows
whose code collides with an existing code, a code settled in an earlier
round, or a lower-keyed row of the same round are redrawn with the next
attempt.  Rows that still collide after ``DRAWS`` attempts, as in a nearly full
code space, take the first free codes in order.  The job fails only when the
space cannot hold every code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ranking import with_rank
from marquee.operators.commands import distinct_commands
from marquee.session import checkpoint_root
from marquee.sources.snapshots import materialize
from marquee.sources.tables import load_tables

TICKET_PREFIX, TICKET_WIDTH = "BOL-", 8
SALE_PREFIX, SALE_WIDTH = "DUL-", 6
DEFAULT_SEED = "marquee"
DRAWS = 8
# Codes looked through at a time for free ones.
FILL_BLOCK = 1 << 22


class CodeSpaceExhausted(RuntimeError):
    """More codes are needed than the code width can hold."""


def high_water_mark(existing: DataFrame, key: str) -> Column:
    """A one-row frame's column holding max(key), or 0 when the table is empty."""
    return F.coalesce(F.max(key), F.lit(0))


def assign_ids(rows: DataFrame, order: list[str], existing: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """Add ``name`` (default ``key``): ids above every ``existing[key]``, increasing in ``order``."""
    name = name or key
    hwm = existing.agg(high_water_mark(existing, key).alias("_hwm")).withColumn("_one", F.lit(1))
    ranked = with_rank(rows, [F.col(c).asc() for c in order], "_rank").withColumn("_one", F.lit(1))
    return ranked.join(F.broadcast(hwm), "_one").withColumn(
        name, (F.col("_hwm") + F.col("_rank")).cast("bigint")).drop("_hwm", "_rank", "_one")


def _draw(prefix: str, width: int, seed: str, kind: str, key: Column, attempt: Column) -> Column:
    material = F.concat_ws(":", F.lit(seed), F.lit(kind), key.cast("string"), attempt.cast("string"))
    return F.concat(F.lit(prefix), F.upper(F.substring(F.sha2(material, 256), 1, width)))


def assign_codes(rows: DataFrame, key_cols: list[str], existing_codes: DataFrame, prefix: str, width: int,
                 kind: str, seed: str = DEFAULT_SEED) -> DataFrame:
    """Add a unique ``code`` to each row of ``rows`` (keyed by ``key_cols``), avoiding ``existing_codes.code``.

    Each round is checkpointed to the shared folder so the plan stays small.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    space = 16 ** width
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    taken = existing_codes.select("code").filter(F.col("code").isNotNull()).distinct()
    needed = rows.count()
    held = taken.count()
    if needed + held > space:
        raise CodeSpaceExhausted(f"{needed} new {kind} codes do not fit beside {held} existing ones in {space}")
    pending = rows.select(*key_cols).withColumn("_attempt", F.lit(0))
    settled = None
    for _ in range(DRAWS):
        drawn = pending.withColumn("code", _draw(prefix, width, seed, kind, key, F.col("_attempt")))
        blocked = taken if settled is None else taken.unionByName(settled.select("code"))
        fresh = drawn.join(blocked, "code", "left_anti")
        first = fresh.groupBy("code").agg(F.min(F.struct(*key_cols)).alias("_first"))
        status = (drawn.join(first, "code", "left")
                  .withColumn("_won", F.coalesce(F.struct(*key_cols) == F.col("_first"), F.lit(False)))
                  .drop("_first").checkpoint())
        won = status.filter("_won").select(*key_cols, "code")
        settled = won if settled is None else settled.unionByName(won)
        pending = status.filter(~F.col("_won")).select(*key_cols, (F.col("_attempt") + 1).alias("_attempt"))
        if pending.isEmpty():
            return rows.join(settled, key_cols)
    pending = pending.select(*key_cols)
    free = _free_codes(taken.unionByName(settled.select("code")), pending.count(), prefix, width)
    filled = with_rank(pending, [F.col(c).asc() for c in key_cols], "_rank").join(
        with_rank(free, [F.col("code").asc()], "_rank"), "_rank").select(*key_cols, "code")
    return rows.join(settled.unionByName(filled), key_cols)


def _free_codes(taken: DataFrame, needed: int, prefix: str, width: int) -> DataFrame:
    """At least ``needed`` codes outside ``taken``, found block by block from the lowest."""
    spark, space = taken.sparkSession, 16 ** width
    found, number = None, 0
    for start in range(0, space, FILL_BLOCK):
        codes = spark.range(start, min(space, start + FILL_BLOCK)).select(
            F.concat(F.lit(prefix), F.lpad(F.hex("id"), width, "0")).alias("code"))
        free = materialize(codes.join(taken, "code", "left_anti"), "free-codes")
        found = free if found is None else found.unionByName(free)
        number += free.count()
        if number >= needed:
            break
    return found


def new_claims(log: DataFrame) -> DataFrame:
    """(seq, position) of every claim of the ticket sale requests, position from 1."""
    return (distinct_commands(log, ("sell_tickets",))
            .select("seq", F.posexplode("seat_ids").alias("_pos", "_seat"))
            .select("seq", (F.col("_pos") + 1).cast("int").alias("position")))


def assign_ids_job(spark: SparkSession, source: str) -> DataFrame:
    log, tickets = load_tables(spark, source, "pos_commands", "tickets")
    return assign_ids(new_claims(log), ["seq", "position"], tickets, "ticket_id").select("seq", "position", "ticket_id")


def assign_codes_job(spark: SparkSession, source: str) -> DataFrame:
    """Codes for every new ticket claim and every new concession sale."""
    log, tickets, sales = load_tables(spark, source, "pos_commands", "tickets", "concession_sales")
    ticket_codes = assign_codes(new_claims(log), ["seq", "position"], tickets, TICKET_PREFIX, TICKET_WIDTH, "ticket")
    sale_rows = distinct_commands(log, ("sell_concessions",)).select("seq")
    sale_codes = assign_codes(sale_rows, ["seq"], sales, SALE_PREFIX, SALE_WIDTH, "sale")
    return (ticket_codes.select(F.lit("ticket").alias("kind"), "seq", "position", "code")
            .unionByName(sale_codes.select(F.lit("sale").alias("kind"), "seq",
                                           F.lit(None).cast("int").alias("position"), "code")))
