"""Reports for planning the programme: clashing shows, seats for groups, unmet demand, combos, late refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ledger
from marquee.operators.commands import distinct_commands
from marquee.operators.reports import show_occupancy
from marquee.operators.seating import aisle_blocks
from marquee.sources.snapshots import materialize
from marquee.sources.tables import load_tables

DAY = 86_400


def start_second(day: Column, time: Column) -> Column:
    """Wall-clock start of a show in seconds since 1970-01-01."""
    part = F.split(time, ":")
    return (F.unix_date(day).cast("bigint") * DAY + part[0].cast("bigint") * 3600 + part[1].cast("bigint") * 60
            + part[2].cast("bigint"))


def overlapping_shows(shows: DataFrame, movies: DataFrame) -> DataFrame:
    """Pairs of shows in one room whose running times share more than an instant.

    The earlier show is listed under every day it runs on and met by shows that start on that day, so a room's
    whole history is never compared with itself.
    """
    runs = (shows.join(movies.select("movie_id", "duration_min"), "movie_id")
            .select("room_id", "show_id", start_second(F.col("show_date"), F.col("show_time")).alias("start"), "duration_min")
            .withColumn("end", F.col("start") + F.col("duration_min").cast("bigint") * 60).where("end > start"))
    day = lambda second: F.floor(F.col(second) / DAY)
    earlier = runs.select("room_id", F.col("show_id").alias("earlier_show_id"), F.col("start").alias("s"), F.col("end").alias("e"),
                          F.explode(F.sequence(day("start"), day("end"))).alias("day"))
    later = runs.withColumnRenamed("show_id", "later_show_id").withColumn("day", day("start"))
    follows = F.struct("s", "earlier_show_id") < F.struct("start", "later_show_id")
    return (earlier.join(later, ["room_id", "day"]).where(follows & (F.col("start") < F.col("e")))
            .select("room_id", "earlier_show_id", "later_show_id", (F.least("e", "end") - F.col("start")).alias("overlap_seconds")))


def seats_together(shows: DataFrame, seats: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per show, the longest runs of free neighbouring seats on one side of the aisle.

    Seats are joined as one array for each side of a row, so runs are found within a row of data.  Of seats that
    share room, row and column, the one with the lowest id counts.
    """
    real = seats.groupBy("room_id", "row_label", "col_no").agg(F.min("seat_id").alias("seat_id"))
    sides = (aisle_blocks(real).groupBy("room_id", "row_label", "block")
             .agg(F.collect_list(F.struct("col_no", "seat_id")).alias("side")))
    sold = tickets.where("status = 'sold'").groupBy("show_id").agg(F.collect_set("seat_id").alias("sold"))
    taken = F.coalesce("sold", F.array().cast("array<bigint>"))
    free = F.array_sort(F.transform(F.filter("side", lambda s: ~F.array_contains(taken, s["seat_id"])), lambda s: s["col_no"]))
    ends = lambda step: F.filter("free", lambda c: ~F.array_contains("free", c + step))
    return (shows.select("show_id", "room_id").join(sold, "show_id", "left").join(sides, "room_id")
            .select("show_id", "row_label", free.alias("free"))
            .select("show_id", "row_label", F.inline(F.arrays_zip(ends(-1).alias("first_col"), ends(1).alias("last_col"))))
            .withColumn("seats", F.col("last_col") - F.col("first_col") + 1))


def products_sold_together(lines: DataFrame) -> DataFrame:
    """Pairs of products bought in one sale, and how much more often than by chance (lift).

    Sales with the same set of products are counted together before any pair is made.
    """
    baskets = materialize(lines.groupBy("sale_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
                          .groupBy("products").agg(F.count(F.lit(1)).alias("n")), "baskets")
    each = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    pairs = (baskets.select("products", "n", F.explode("products").alias("product_a"))
             .select("n", "product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets")))
    total = baskets.agg(F.sum("n").cast("double").alias("total"))  # one row
    return (pairs.join(each.select(F.col("product").alias("product_a"), F.col("n").alias("a")), "product_a")
            .join(each.select(F.col("product").alias("product_b"), F.col("n").alias("b")), "product_b")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "baskets",
                    (F.col("baskets") * F.col("total") / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


def late_cancellations(log: DataFrame, tickets: DataFrame, shows: DataFrame, employees: DataFrame) -> DataFrame:
    """Tickets cancelled at or after the start of their show, with seller, canceller and refund."""
    done = ledger.cancel_verdicts(log, tickets, employees).where("accepted").select("seq", "ticket_id")
    asked = distinct_commands(log, ("cancel_ticket",)).select("seq", F.col("ts").alias("cancelled_at"), F.col("actor_id").alias("cancelled_by"))
    sold = tickets.select("ticket_id", "show_id", F.col("employee_id").alias("sold_by"), F.col("paid_price").alias("refund"))
    start = F.concat_ws(" ", F.col("show_date").cast("string"), "show_time").cast("timestamp_ntz")
    minutes = (F.col("cancelled_at") - F.col("start")).cast("interval minute").cast("bigint")
    return (done.join(asked, "seq").join(sold, "ticket_id").join(shows.select("show_id", start.alias("start")), "show_id")
            .where("cancelled_at >= start")
            .select("ticket_id", "seq", "show_id", "cancelled_at", minutes.alias("minutes_late"), "sold_by", "cancelled_by", "refund"))


def unmet_demand(log: DataFrame, tickets: DataFrame, shows: DataFrame, seats: DataFrame, seat_types: DataFrame,
                 promotions: DataFrame, employees: DataFrame) -> DataFrame:
    """Per show, ticket requests turned away because a wanted seat was sold, and the seats still free at the end.

    Attempts that share a request id are one request: it counts if none succeeded, the last one met a sold seat
    and named no seat twice.
    """
    settled = ledger.replay_seat_ledger_verdicts(log, tickets, shows, seats, seat_types, promotions, employees)
    wanted = F.filter("seat_ids", lambda s: s.isNotNull())
    attempts = (distinct_commands(log, ("sell_tickets",)).select("seq", "request_id", "show_id", wanted.alias("wanted"))
                .join(settled["sales"].select("seq", "accepted", "reason"), "seq"))
    turned_away = (attempts.groupBy("request_id").agg(F.max("accepted").alias("served"),
                                                      F.max_by(F.struct("show_id", "wanted", "reason"), "seq").alias("last"))
                   .where("not served and last.reason = 'SEAT_TAKEN' and size(last.wanted) = size(array_distinct(last.wanted))"))
    demand = turned_away.groupBy("last.show_id").agg(F.count(F.lit(1)).alias("requests"),
                                                     F.sum(F.size("last.wanted")).cast("bigint").alias("seats"))
    held = settled["tickets_before"].select("show_id", "seat_id", "status").unionByName(
        settled["claims"].select("show_id", F.col("claim_seat").alias("seat_id"), F.lit("sold").alias("status")))
    asked = shows.join(demand.select("show_id"), "show_id", "left_semi")
    return demand.join(show_occupancy(asked, seats, held), "show_id").select(
        "show_id", "requests", "seats", (F.col("capacity") - F.col("sold")).alias("free_seats"))


def overlapping_shows_job(spark: SparkSession, source: str) -> DataFrame:
    return overlapping_shows(*load_tables(spark, source, "shows", "movies"))


def seats_together_job(spark: SparkSession, source: str) -> DataFrame:
    return seats_together(*load_tables(spark, source, "shows", "seats", "tickets"))


def products_sold_together_job(spark: SparkSession, source: str) -> DataFrame:
    return products_sold_together(*load_tables(spark, source, "concession_lines"))


def late_cancellations_job(spark: SparkSession, source: str) -> DataFrame:
    return late_cancellations(*load_tables(spark, source, "pos_commands", "tickets", "shows", "employees"))


def unmet_demand_job(spark: SparkSession, source: str) -> DataFrame:
    return unmet_demand(*load_tables(spark, source, *ledger.LEDGER_TABLES))


OVERLAPPING_SHOWS_SQL = """
WITH r AS (
  SELECT room_id, show_id, show_date + CAST(show_time AS TIME) AS s, s + to_minutes(duration_min) AS e
  FROM shows JOIN movies USING (movie_id) WHERE duration_min > 0)
SELECT a.room_id, a.show_id AS earlier_show_id, b.show_id AS later_show_id,
       date_diff('second', b.s, least(a.e, b.e)) AS overlap_seconds
FROM r a JOIN r b ON a.room_id = b.room_id AND (a.s < b.s OR (a.s = b.s AND a.show_id < b.show_id)) AND b.s < a.e
"""

SEATS_TOGETHER_SQL = """
WITH real AS (SELECT room_id, row_label, col_no, min(seat_id) AS seat_id FROM seats GROUP BY ALL),
placed AS (SELECT *, row_number() OVER w <= ceil(count(*) OVER (PARTITION BY room_id, row_label) / 2) AS on_left
           FROM real WINDOW w AS (PARTITION BY room_id, row_label ORDER BY col_no)),
free AS (SELECT s.show_id, p.row_label, p.on_left, p.col_no,
                p.col_no - row_number() OVER (PARTITION BY s.show_id, p.row_label, p.on_left ORDER BY p.col_no) AS run
         FROM shows s JOIN placed p USING (room_id)
         ANTI JOIN (SELECT show_id, seat_id FROM tickets WHERE status = 'sold') t
           ON t.show_id = s.show_id AND t.seat_id = p.seat_id)
SELECT show_id, row_label, min(col_no) AS first_col, max(col_no) AS last_col, CAST(count(*) AS INTEGER) AS seats
FROM free GROUP BY show_id, row_label, on_left, run
"""

PRODUCTS_SOLD_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sale_id, product_id FROM concession_lines),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, baskets,
       CAST(baskets AS DOUBLE) * (SELECT count(DISTINCT sale_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
