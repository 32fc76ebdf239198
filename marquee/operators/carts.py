"""Point-of-sale screens replayed from their click logs: snack carts and seat selections.

Seat selections need no ordered fold: a counted click toggles its seat, so a
seat is selected when its number of counted clicks is odd, and its place in
the selection is the seq of its last counted click.  Both come from one
aggregation per (selection, show, seat), which Spark combines map-side.

Cart edits do depend on order (a decrement of an absent item is ignored, an
item at zero disappears and a later add restarts it at one).  But what any run
of edits does to one product is told by three numbers: quantities up to ``t``
become ``z`` and larger ones grow by ``s``.  Two such runs make a third, so runs
are summed up within blocks of seq, then the blocks within larger blocks, and
so on.  A block holds at most ``2 ** BLOCK_BITS`` runs, however many edits one
cart receives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.commands import distinct_commands
from marquee.schemas import MONEY_SUM
from marquee.sources.tables import load_tables

BLOCK_BITS = 16
# Seqs fit in 63 bits.
LEVELS = range(BLOCK_BITS, 64, BLOCK_BITS)


def cart_events(log: DataFrame, products: DataFrame) -> DataFrame:
    """Cart events that can change a cart: complete rows, known actions, adds of known products only."""
    events = distinct_commands(log, ("cart_event",)).filter(
        F.col("cart_id").isNotNull() & F.col("product_id").isNotNull()
        & ((F.col("action") == "add") | (F.col("action").isin("plus", "minus") & F.col("delta").isNotNull())))
    known = products.select(F.col("product_id").alias("_known"))
    events = events.join(known, F.col("product_id") == F.col("_known"), "left")
    # An add of an unknown product is ignored; plus and minus only act on items already in the cart.
    return events.filter((F.col("action") != "add") | F.col("_known").isNotNull()).select(
        "cart_id", "seq", "product_id", "action", "delta")


def _join_runs(first: Column, second: Column) -> Column:
    """The run that does to every quantity what ``first`` and then ``second`` do."""
    return F.struct(
        F.greatest(first["t"], second["t"] - first["s"]).alias("t"),
        F.when(first["z"] <= second["t"], second["z"]).otherwise(first["z"] + second["s"]).alias("z"),
        (first["s"] + second["s"]).alias("s"))


def replay_carts(log: DataFrame, products: DataFrame) -> DataFrame:
    """(cart_id, product_id, quantity > 0) still in each cart after its events."""
    zero = F.lit(0).cast("bigint")
    add = F.struct((zero - 1).alias("t"), zero.alias("z"), (zero + 1).alias("s"))
    change = F.struct(F.greatest(zero, -F.col("delta").cast("bigint")).alias("t"), zero.alias("z"), F.col("delta").cast("bigint").alias("s"))
    nothing = F.struct((zero - 1).alias("t"), zero.alias("z"), zero.alias("s"))
    runs = cart_events(log, products).select(
        "cart_id", "product_id", F.col("seq").alias("place"), F.when(F.col("action") == "add", add).otherwise(change).alias("run"))
    for _ in LEVELS:
        runs = (runs.groupBy("cart_id", "product_id", F.shiftright("place", BLOCK_BITS).alias("block"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "run"))).alias("runs"))
                .select("cart_id", "product_id", F.col("block").alias("place"),
                        F.aggregate("runs", nothing, lambda done, x: _join_runs(done, x["run"])).alias("run")))
    runs = runs.groupBy("cart_id", "product_id").agg(F.array_sort(F.collect_list(F.struct("place", "run"))).alias("runs")).select(
        "cart_id", "product_id", F.aggregate("runs", nothing, lambda done, x: _join_runs(done, x["run"])).alias("run"))
    # Every cart starts without the product.
    left = F.when(F.col("run.t") >= 0, F.col("run.z")).otherwise(F.col("run.s"))
    return runs.select("cart_id", "product_id", left.cast("int").alias("quantity")).where("quantity > 0")


def cart_totals(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart: products held, units and value at current prices."""
    priced = carts.join(products.select("product_id", "price"), "product_id", "left")
    return priced.groupBy("cart_id").agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).cast(MONEY_SUM).alias("total"),
    )


def replay_selections(log: DataFrame, shows: DataFrame, seats: DataFrame, tickets: DataFrame) -> DataFrame:
    """Seats each selection holds at the end, ranked by the seq of their last counted click."""
    clicks = distinct_commands(log, ("seat_click",)).select("seq", "selection_id", "show_id", "seat_id")
    counted = (
        clicks.join(shows.select("show_id", F.col("room_id").alias("show_room")), "show_id")
        .join(seats.select("seat_id", F.col("room_id").alias("seat_room"), "label"), "seat_id")
        .filter(F.col("seat_room") == F.col("show_room"))
        .join(tickets.filter(F.col("status") == "sold").select("show_id", "seat_id"), ["show_id", "seat_id"],
              "left_anti")
    )
    per_seat = counted.groupBy("selection_id", "show_id", "seat_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.max("seq").alias("last_seq"), F.first("label").alias("label"))
    held = per_seat.filter(F.col("clicks") % 2 == 1)
    order = Window.partitionBy("selection_id", "show_id").orderBy("last_seq")
    return held.select("selection_id", "show_id", "seat_id", "label",
                       F.row_number().over(order).cast("int").alias("position"))


def replay_carts_job(spark: SparkSession, source: str) -> DataFrame:
    return replay_carts(*load_tables(spark, source, "pos_commands", "products"))


def cart_totals_job(spark: SparkSession, source: str) -> DataFrame:
    log, products = load_tables(spark, source, "pos_commands", "products")
    return cart_totals(replay_carts(log, products), products)


def replay_selections_job(spark: SparkSession, source: str) -> DataFrame:
    return replay_selections(*load_tables(spark, source, "pos_commands", "shows", "seats", "tickets"))


REPLAY_SELECTIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, selection_id, show_id, seat_id FROM pos_commands WHERE kind = 'seat_click'),
k AS (SELECT c.* , st.label FROM c JOIN shows sh ON sh.show_id = c.show_id JOIN seats st ON st.seat_id = c.seat_id
      WHERE st.room_id = sh.room_id
        AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.status = 'sold' AND t.show_id = c.show_id AND t.seat_id = c.seat_id)),
g AS (SELECT selection_id, show_id, seat_id, any_value(label) AS label, count(*) AS n, max(seq) AS last_seq
      FROM k GROUP BY selection_id, show_id, seat_id)
SELECT selection_id, show_id, seat_id, label,
       CAST(row_number() OVER (PARTITION BY selection_id, show_id ORDER BY last_seq) AS INTEGER) AS position
FROM g WHERE n % 2 = 1
"""
