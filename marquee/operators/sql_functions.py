"""Ticket prices and seat maps as functions for SQL users.

``ticket_price(list_price, promo_code, day)`` is what a ticket costs with a promotion code on a day: the list price
without a code, NULL if the code is unknown or not valid that day.  ``show_seats(show_id)`` is a table with every seat
of the show's room, its type and price, and whether it is sold.

Both are plain SQL that Spark puts in place of the call, so a query over all shows runs as ordinary joins.
They read the stored tables when they are called and keep no results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.text import TRIM_PATTERN
from marquee.sources.tables import table_path

# If promotions share a code, the lowest id counts.
TICKET_PRICE = """
CREATE OR REPLACE TEMPORARY FUNCTION ticket_price(list_price DECIMAL(10, 2), promo_code STRING, day DATE)
RETURNS DECIMAL(10, 2)
RETURN CASE WHEN coalesce(regexp_replace(promo_code, r'{trim}', ''), '') = '' THEN list_price
ELSE (
    SELECT CASE WHEN p.active AND ticket_price.day BETWEEN p.start_date AND p.end_date THEN greatest(
        CASE p.kind WHEN 'percent' THEN round(ticket_price.list_price * (100 - p.amount) / 100, 2)
                    WHEN 'fixed' THEN ticket_price.list_price - p.amount ELSE ticket_price.list_price END, 0) END
    FROM (SELECT min_by(struct(active, start_date, end_date, kind, amount), promo_id) AS p FROM {promotions}
          WHERE code = upper(regexp_replace(ticket_price.promo_code, r'{trim}', '')))) END"""

SHOW_SEATS = """
CREATE OR REPLACE TEMPORARY FUNCTION show_seats(show_id BIGINT)
RETURNS TABLE (show_id BIGINT, seat_id BIGINT, room_name STRING, row_label STRING, col_no INT, label STRING, seat_type STRING,
               base_price DECIMAL(10, 2), occupied BOOLEAN)
RETURN SELECT sh.show_id, st.seat_id, r.name, st.row_label, st.col_no, st.label, ty.name, ty.base_price, sold.seat_id IS NOT NULL
FROM {shows} sh JOIN {rooms} r ON r.room_id = sh.room_id JOIN {seats} st ON st.room_id = sh.room_id
JOIN {seat_types} ty ON ty.seat_type_id = st.seat_type_id
LEFT JOIN (SELECT DISTINCT show_id, seat_id FROM {tickets} WHERE status = 'sold') sold
  ON sold.show_id = sh.show_id AND sold.seat_id = st.seat_id
WHERE sh.show_id = show_seats.show_id"""

# Free seats of a show differ only in their base price, so each price is looked up once per day and code.
OFFERS = """
WITH free AS (
    SELECT s.show_id, s.show_date, seat.base_price, count(*) AS seats
    FROM {shows} s, LATERAL show_seats(s.show_id) seat WHERE NOT seat.occupied
    GROUP BY s.show_id, s.show_date, seat.base_price),
days AS (
    SELECT show_date, explode((SELECT collect_set(base_price) FROM {seat_types})) AS base_price
    FROM (SELECT DISTINCT show_date FROM {shows})),
asked AS (SELECT *, explode((SELECT array_append(collect_set(code), NULL) FROM {promotions})) AS code FROM days),
priced AS (
    SELECT show_date, base_price, min(ticket_price(base_price, code, show_date)) AS best
    FROM asked GROUP BY show_date, base_price)
SELECT s.show_id, coalesce(sum(free.seats), 0) AS free_seats, min(free.base_price) AS price_from, min(best) AS best_price
FROM {shows} s LEFT JOIN free ON free.show_id = s.show_id
LEFT JOIN priced ON priced.show_date = free.show_date AND priced.base_price = free.base_price
GROUP BY s.show_id"""


def _tables(source: str) -> dict[str, str]:
    names = ("shows", "rooms", "seats", "seat_types", "tickets", "promotions")
    return {name: f"parquet.`{table_path(source, name)}`" for name in names}


def register_functions(spark: SparkSession, source: str) -> None:
    """Make ``ticket_price`` and ``show_seats`` over the tables of ``source`` callable in the session's SQL."""
    for statement in (TICKET_PRICE, SHOW_SEATS):
        spark.sql(statement.format(trim=TRIM_PATTERN, **_tables(source)))


def show_offers_job(spark: SparkSession, source: str) -> DataFrame:
    """Per show: free seats, the lowest list price among them, and the lowest price with any promotion code."""
    register_functions(spark, source)
    return spark.sql(OFFERS.format(**_tables(source)))
