"""Sales reports: revenue by movie, room and day, the dashboard row and audits.

Tickets are aggregated per show before they meet the show table, so the fact
table shuffles only partial aggregates (map-side combine absorbs hot shows)
and the joins run on one row per show.  Only tickets whose status is ``sold``
count; a cancelled ticket leaves every report, including its issue day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ranking import with_position
from marquee.schemas import MONEY_SUM
from marquee.sources.tables import load_tables, table_path

def zero() -> "F.Column":
    """0.00 as a report sum."""
    return F.lit(0).cast(MONEY_SUM)


def sold_by_show(tickets: DataFrame) -> DataFrame:
    """(show_id, tickets_sold, revenue) over sold tickets; NULL prices add nothing."""
    return (
        tickets.filter(F.col("status") == "sold")
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("tickets_sold"), F.sum("paid_price").alias("revenue"))
    )


def _filled(df: DataFrame) -> DataFrame:
    """Zeros where nothing was sold."""
    return df.withColumn("tickets_sold", F.coalesce("tickets_sold", F.lit(0)).cast("bigint")) \
             .withColumn("revenue", F.coalesce(F.col("revenue").cast(MONEY_SUM), zero()))


def movie_revenue(movies: DataFrame, shows: DataFrame, tickets: DataFrame) -> DataFrame:
    """(movie_id, title, tickets_sold, revenue), movies without sales included, in no order."""
    per_movie = (
        sold_by_show(tickets).join(shows.select("show_id", "movie_id"), "show_id")
        .groupBy("movie_id")
        .agg(F.sum("tickets_sold").alias("tickets_sold"), F.sum("revenue").alias("revenue"))
    )
    return _filled(movies.select("movie_id", "title").join(per_movie, "movie_id", "left"))


def revenue_by_movie(movies: DataFrame, shows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets sold and revenue per movie, movies without sales included, highest revenue first."""
    return with_position(movie_revenue(movies, shows, tickets), [F.col("revenue").desc(), F.col("movie_id").asc()]).select(
        "movie_id", "title", "tickets_sold", "revenue", "position")


def room_revenue(rooms: DataFrame, shows: DataFrame, tickets: DataFrame) -> DataFrame:
    """(room_id, name, tickets_sold, revenue) through the show's room rather than the seat's, in no order."""
    per_room = (
        sold_by_show(tickets).join(shows.select("show_id", "room_id"), "show_id")
        .groupBy("room_id")
        .agg(F.sum("tickets_sold").alias("tickets_sold"), F.sum("revenue").alias("revenue"))
    )
    return _filled(rooms.select("room_id", "name").join(per_room, "room_id", "left"))


def revenue_by_room(rooms: DataFrame, shows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets sold and revenue per room, rooms without sales included, highest revenue first."""
    return with_position(room_revenue(rooms, shows, tickets), [F.col("revenue").desc(), F.col("room_id").asc()]).select(
        "room_id", "name", "tickets_sold", "revenue", "position")


def day_revenue(tickets: DataFrame) -> DataFrame:
    """(day, tickets_sold, revenue) by issue date, in no order; days with no sold ticket are absent."""
    return (
        tickets.filter(F.col("status") == "sold")
        .groupBy(F.to_date("issued_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("tickets_sold"), F.sum("paid_price").alias("revenue"))
        .withColumn("revenue", F.coalesce(F.col("revenue").cast(MONEY_SUM), zero()))
    )


def ticket_revenue_by_day(tickets: DataFrame) -> DataFrame:
    """The same, newest day first."""
    return with_position(day_revenue(tickets), [F.col("day").desc()]).select("day", "tickets_sold", "revenue", "position")


def concession_day_revenue(sales: DataFrame) -> DataFrame:
    """(day, transactions, revenue) over sale headers and their stored totals, in no order."""
    return (
        sales.groupBy(F.to_date("sold_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("total").alias("revenue"))
        .withColumn("revenue", F.coalesce(F.col("revenue").cast(MONEY_SUM), zero()))
    )


def concession_revenue_by_day(sales: DataFrame) -> DataFrame:
    """The same, newest day first."""
    return with_position(concession_day_revenue(sales), [F.col("day").desc()]).select("day", "transactions", "revenue", "position")


def summary_kpis(by_movie: DataFrame, concessions_by_day: DataFrame) -> DataFrame:
    """One row: ticket revenue, tickets sold, concession revenue; zeros when empty."""
    parts = by_movie.select(
        F.lit("t").alias("src"), "revenue", F.col("tickets_sold").alias("n")
    ).unionByName(concessions_by_day.select(
        F.lit("c").alias("src"), "revenue", F.lit(0).cast("bigint").alias("n")
    ))
    return parts.agg(
        F.coalesce(F.sum(F.when(F.col("src") == "t", F.col("revenue"))).cast(MONEY_SUM), zero()).alias("ticket_revenue"),
        F.coalesce(F.sum(F.when(F.col("src") == "t", F.col("n"))), F.lit(0)).cast("bigint").alias("tickets_sold"),
        F.coalesce(F.sum(F.when(F.col("src") == "c", F.col("revenue"))).cast(MONEY_SUM), zero()).alias("concession_revenue"),
    )


def report_reconciliation(movies: DataFrame, rooms: DataFrame, shows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Totals of the movie, room and day reports, and whether each agrees with the movie report."""
    totals = (
        movie_revenue(movies, shows, tickets).select(F.lit("movie").alias("report"), "tickets_sold", "revenue")
        .unionByName(room_revenue(rooms, shows, tickets).select(F.lit("room").alias("report"), "tickets_sold", "revenue"))
        .unionByName(day_revenue(tickets).select(F.lit("day").alias("report"), "tickets_sold", "revenue"))
        .groupBy("report")
        .agg(F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("tickets_sold"),
             F.coalesce(F.sum("revenue").cast(MONEY_SUM), zero()).alias("revenue"))
    )
    movie = totals.filter(F.col("report") == "movie").select(
        F.col("tickets_sold").alias("m_tickets"), F.col("revenue").alias("m_revenue"), F.lit(1).alias("_k"))
    return (
        totals.withColumn("_k", F.lit(1)).join(F.broadcast(movie), "_k", "left")
        .select("report", "tickets_sold", "revenue",
                ((F.col("tickets_sold") == F.col("m_tickets")) & (F.col("revenue") == F.col("m_revenue"))).alias("agrees"))
    )


def show_occupancy(shows: DataFrame, seats: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per show: seats of its room, distinct seats of that room sold for the show, and the ratio."""
    capacity = seats.groupBy("room_id").agg(F.count(F.lit(1)).alias("capacity"))
    sold_seats = (
        tickets.filter(F.col("status") == "sold").select("show_id", "seat_id").distinct()
        .join(seats.select("seat_id", F.col("room_id").alias("seat_room")), "seat_id")
        .join(shows.select("show_id", "room_id"), "show_id")
        .filter(F.col("seat_room") == F.col("room_id"))
        .groupBy("show_id").agg(F.countDistinct("seat_id").alias("sold"))
    )
    out = (
        shows.select("show_id", "room_id")
        .join(capacity, "room_id", "left")
        .join(sold_seats, "show_id", "left")
        .select("show_id",
                F.coalesce("capacity", F.lit(0)).cast("bigint").alias("capacity"),
                F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"))
    )
    return out.withColumn(
        "occupancy",
        F.when(F.col("capacity") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("sold").cast("double") / F.col("capacity").cast("double")),
    )


def promotion_usage(promotions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per promotion: sold tickets using it, discount given and revenue kept."""
    used = (
        tickets.filter((F.col("status") == "sold") & F.col("promo_id").isNotNull())
        .groupBy("promo_id")
        .agg(F.count(F.lit(1)).alias("tickets"),
             F.sum(F.col("list_price") - F.col("paid_price")).alias("discount"),
             F.sum("paid_price").alias("revenue"))
    )
    return (
        promotions.select("promo_id", "code").join(used, "promo_id", "left")
        .select("promo_id", "code",
                F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
                F.coalesce(F.col("discount").cast("decimal(21,2)"), F.lit(0).cast("decimal(21,2)")).alias("discount"),
                F.coalesce(F.col("revenue").cast(MONEY_SUM), zero()).alias("revenue"))
    )


# --- jobs over a folder of tables -------------------------------------------------------

def revenue_by_movie_job(spark: SparkSession, source: str) -> DataFrame:
    return revenue_by_movie(*load_tables(spark, source, "movies", "shows", "tickets"))


def revenue_by_room_job(spark: SparkSession, source: str) -> DataFrame:
    return revenue_by_room(*load_tables(spark, source, "rooms", "shows", "tickets"))


def ticket_revenue_by_day_job(spark: SparkSession, source: str) -> DataFrame:
    return ticket_revenue_by_day(*load_tables(spark, source, "tickets"))


def concession_revenue_by_day_job(spark: SparkSession, source: str) -> DataFrame:
    return concession_revenue_by_day(*load_tables(spark, source, "concession_sales"))


def summary_kpis_job(spark: SparkSession, source: str) -> DataFrame:
    movies, shows, tickets, sales = load_tables(spark, source, "movies", "shows", "tickets", "concession_sales")
    return summary_kpis(movie_revenue(movies, shows, tickets), concession_day_revenue(sales))


def report_reconciliation_job(spark: SparkSession, source: str) -> DataFrame:
    return report_reconciliation(*load_tables(spark, source, "movies", "rooms", "shows", "tickets"))


def show_occupancy_job(spark: SparkSession, source: str) -> DataFrame:
    return show_occupancy(*load_tables(spark, source, "shows", "seats", "tickets"))


def promotion_usage_job(spark: SparkSession, source: str) -> DataFrame:
    return promotion_usage(*load_tables(spark, source, "promotions", "tickets"))


def register_report_views(spark: SparkSession, source: str) -> None:
    """Offer the four sales reports to SQL users as temporary views.

    The views are SQL text over the table files, so each read shows the tables as they stand then.
    """
    tables = ", ".join(f"{t} AS (SELECT * FROM parquet.`{table_path(source, t)}`)"
                       for t in ("movies", "rooms", "shows", "tickets", "concession_sales"))
    for name, sql in (("revenue_by_movie", REVENUE_BY_MOVIE_SQL), ("revenue_by_room", REVENUE_BY_ROOM_SQL),
                      ("ticket_revenue_by_day", TICKET_REVENUE_BY_DAY_SQL),
                      ("concession_revenue_by_day", CONCESSION_REVENUE_BY_DAY_SQL)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS WITH {tables} SELECT * FROM ({sql})")


def sales_report_views_job(spark: SparkSession, source: str) -> DataFrame:
    """Register the report views and read every row back through them."""
    register_report_views(spark, source)
    return spark.sql(SALES_REPORT_VIEWS_SQL)


SALES_REPORT_VIEWS_SQL = """
SELECT 'revenue_by_movie' AS view, CAST(movie_id AS STRING) AS item, tickets_sold AS sold, revenue FROM revenue_by_movie
UNION ALL SELECT 'revenue_by_room', CAST(room_id AS STRING), tickets_sold, revenue FROM revenue_by_room
UNION ALL SELECT 'ticket_revenue_by_day', CAST(day AS STRING), tickets_sold, revenue FROM ticket_revenue_by_day
UNION ALL SELECT 'concession_revenue_by_day', CAST(day AS STRING), transactions, revenue FROM concession_revenue_by_day
"""


# --- the same reports stated as SQL over the stored tables -------------------------------

REVENUE_BY_MOVIE_SQL = """
WITH sold AS (
  SELECT sh.movie_id, count(*) AS n, sum(t.paid_price) AS r
  FROM tickets t JOIN shows sh ON sh.show_id = t.show_id
  WHERE t.status = 'sold' GROUP BY sh.movie_id)
SELECT m.movie_id, m.title, CAST(coalesce(s.n, 0) AS BIGINT) AS tickets_sold,
       CAST(coalesce(s.r, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY coalesce(s.r, 0) DESC, m.movie_id) AS INTEGER) AS position
FROM movies m LEFT JOIN sold s ON s.movie_id = m.movie_id
"""

REVENUE_BY_ROOM_SQL = """
WITH sold AS (
  SELECT sh.room_id, count(*) AS n, sum(t.paid_price) AS r
  FROM tickets t JOIN shows sh ON sh.show_id = t.show_id
  WHERE t.status = 'sold' GROUP BY sh.room_id)
SELECT m.room_id, m.name, CAST(coalesce(s.n, 0) AS BIGINT) AS tickets_sold,
       CAST(coalesce(s.r, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY coalesce(s.r, 0) DESC, m.room_id) AS INTEGER) AS position
FROM rooms m LEFT JOIN sold s ON s.room_id = m.room_id
"""

TICKET_REVENUE_BY_DAY_SQL = """
SELECT CAST(issued_at AS DATE) AS day, count(*) AS tickets_sold,
       CAST(coalesce(sum(paid_price), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY CAST(issued_at AS DATE) DESC) AS INTEGER) AS position
FROM tickets WHERE status = 'sold' GROUP BY CAST(issued_at AS DATE)
"""

CONCESSION_REVENUE_BY_DAY_SQL = """
SELECT CAST(sold_at AS DATE) AS day, count(*) AS transactions,
       CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY CAST(sold_at AS DATE) DESC) AS INTEGER) AS position
FROM concession_sales GROUP BY CAST(sold_at AS DATE)
"""

SUMMARY_KPIS_SQL = """
SELECT CAST(coalesce((SELECT sum(t.paid_price) FROM tickets t JOIN shows s ON s.show_id = t.show_id
                      JOIN movies m ON m.movie_id = s.movie_id WHERE t.status = 'sold'), 0) AS DECIMAL(20,2)) AS ticket_revenue,
       CAST((SELECT count(*) FROM tickets t JOIN shows s ON s.show_id = t.show_id
             JOIN movies m ON m.movie_id = s.movie_id WHERE t.status = 'sold') AS BIGINT) AS tickets_sold,
       CAST(coalesce((SELECT sum(total) FROM concession_sales), 0) AS DECIMAL(20,2)) AS concession_revenue
"""

REPORT_RECONCILIATION_SQL = """
WITH sold AS (SELECT * FROM tickets WHERE status = 'sold'),
movie AS (SELECT count(*) AS n, coalesce(sum(paid_price), 0) AS r FROM sold t
          JOIN shows s ON s.show_id = t.show_id JOIN movies m ON m.movie_id = s.movie_id),
room AS (SELECT count(*) AS n, coalesce(sum(paid_price), 0) AS r FROM sold t
         JOIN shows s ON s.show_id = t.show_id JOIN rooms m ON m.room_id = s.room_id),
day AS (SELECT count(*) AS n, coalesce(sum(paid_price), 0) AS r FROM sold),
u AS (SELECT 'movie' AS report, n, r FROM movie UNION ALL SELECT 'room', n, r FROM room
      UNION ALL SELECT 'day', n, r FROM day)
SELECT u.report, CAST(u.n AS BIGINT) AS tickets_sold, CAST(u.r AS DECIMAL(20,2)) AS revenue,
       (u.n = movie.n AND u.r = movie.r) AS agrees
FROM u, movie
"""

SHOW_OCCUPANCY_SQL = """
WITH cap AS (SELECT room_id, count(*) AS c FROM seats GROUP BY room_id),
sold AS (SELECT t.show_id, count(DISTINCT t.seat_id) AS n
         FROM tickets t JOIN shows s ON s.show_id = t.show_id JOIN seats st ON st.seat_id = t.seat_id
         WHERE t.status = 'sold' AND st.room_id = s.room_id GROUP BY t.show_id)
SELECT s.show_id, CAST(coalesce(cap.c, 0) AS BIGINT) AS capacity, CAST(coalesce(sold.n, 0) AS BIGINT) AS sold,
       CASE WHEN coalesce(cap.c, 0) = 0 THEN NULL ELSE coalesce(sold.n, 0) / cap.c END AS occupancy
FROM shows s LEFT JOIN cap ON cap.room_id = s.room_id LEFT JOIN sold ON sold.show_id = s.show_id
"""

PROMOTION_USAGE_SQL = """
WITH u AS (SELECT promo_id, count(*) AS n, sum(list_price - paid_price) AS d, sum(paid_price) AS r
           FROM tickets WHERE status = 'sold' AND promo_id IS NOT NULL GROUP BY promo_id)
SELECT p.promo_id, p.code, CAST(coalesce(u.n, 0) AS BIGINT) AS tickets,
       CAST(coalesce(u.d, 0) AS DECIMAL(21,2)) AS discount, CAST(coalesce(u.r, 0) AS DECIMAL(20,2)) AS revenue
FROM promotions p LEFT JOIN u ON u.promo_id = p.promo_id
"""
