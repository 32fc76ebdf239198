"""Seat inventory and seat maps.

``generate_seats`` expands each room's layout; ``seat_map`` crosses every show
with the seats of its own room (an equi-join on room, never a cross join) and
marks the seats a sold ticket holds.  ``seat_rows`` and ``aisle_blocks`` shape
the map the way the box-office screen draws it; their groups are one seat row,
so they stay small whatever the data size.  A show's seats leave the map's last
join together, so ``seat_rows`` nests them before its only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.tables import load_table, load_tables
from marquee.sources.snapshots import write_and_read

# Room layouts as row bands: (layout, first row, last row, seat type, columns).
# Layout 0: rows A-F type 1, G type 2, H-J type 3, 20 columns.
# Layout 1: row A type 2, B-D type 3, 20 columns.
# Layout 2: rows A-F type 2, 10 columns.
LAYOUT_BANDS = [
    (0, "A", "F", 1, 20), (0, "G", "G", 2, 20), (0, "H", "J", 3, 20),
    (1, "A", "A", 2, 20), (1, "B", "D", 3, 20),
    (2, "A", "F", 2, 10),
]

# Seat ids are room_id * SEAT_ID_STRIDE + the seat's index within its room.
SEAT_ID_STRIDE = 1000


def layout_rows(spark: SparkSession) -> DataFrame:
    """One row per (layout, row letter): the row's number in the room, seat type and width."""
    bands = spark.createDataFrame(
        LAYOUT_BANDS, "layout int, first_row string, last_row string, seat_type_id bigint, columns int")
    rows = bands.select(
        "layout", "seat_type_id", "columns",
        F.explode(F.sequence(F.ascii("first_row"), F.ascii("last_row"))).alias("code"),
    )
    return rows.select(
        "layout", "seat_type_id", "columns",
        F.expr("char(code)").alias("row_label"),
        (F.col("code") - F.ascii(F.lit("A"))).alias("row_index"),
    )


def generate_seats(rooms: DataFrame) -> DataFrame:
    """Every (row, column) of each room's layout as a typed seat; unknown layouts give none."""
    spark = rooms.sparkSession
    per_row = F.broadcast(layout_rows(spark))
    joined = rooms.select("room_id", "layout").join(per_row, "layout")
    seats = joined.select(
        "room_id", "row_label", "seat_type_id", "row_index", "columns",
        F.explode(F.sequence(F.lit(1), F.col("columns"))).alias("col_no"),
    )
    return seats.select(
        (F.col("room_id") * SEAT_ID_STRIDE + F.col("row_index") * F.col("columns") + F.col("col_no")).alias("seat_id"),
        "room_id", "row_label", F.col("col_no").cast("int").alias("col_no"), "seat_type_id",
        F.concat("row_label", F.col("col_no").cast("string")).alias("label"),
    )


def sold_seats(tickets: DataFrame) -> DataFrame:
    """(show_id, sold): the seats that sold tickets hold, as one array for each show."""
    return tickets.filter(F.col("status") == "sold").groupBy("show_id").agg(F.collect_set("seat_id").alias("sold"))


def seat_map(shows: DataFrame, rooms: DataFrame, seats: DataFrame, seat_types: DataFrame,
             tickets: DataFrame) -> DataFrame:
    """Per show, every seat of its room with type, price, room name and whether it is occupied.

    Sold seats travel with their show, so nothing is shuffled or sorted once there is a row for every seat.
    """
    room_seats = (
        seats.join(rooms.select("room_id", F.col("name").alias("room_name")), "room_id")
        .join(seat_types.select("seat_type_id", F.col("name").alias("seat_type"), "base_price"), "seat_type_id")
    )
    per_show = shows.select("show_id", "room_id").join(sold_seats(tickets), "show_id", "left")
    return (
        per_show.join(room_seats, "room_id")
        .select("show_id", "seat_id", "room_name", "row_label", "col_no", "label", "seat_type", "base_price",
                F.coalesce(F.array_contains("sold", F.col("seat_id")), F.lit(False)).alias("occupied"))
    )


def seat_rows(seat_map_df: DataFrame) -> DataFrame:
    """Each show's seats nested by row, in column order."""
    return (
        seat_map_df.groupBy("show_id", "row_label")
        .agg(F.array_sort(F.collect_list(F.struct("col_no", "seat_id", "label", "occupied"))).alias("seats"))
    )


def aisle_blocks(seats: DataFrame) -> DataFrame:
    """The first ceil(n/2) seats of each row (by column, then id) are 'left', the rest 'right'."""
    row = Window.partitionBy("room_id", "row_label")
    ordered = row.orderBy("col_no", "seat_id")
    return seats.select(
        "room_id", "row_label", "seat_id", "col_no",
        F.when(F.row_number().over(ordered) <= F.ceil(F.count(F.lit(1)).over(row) / 2), F.lit("left"))
        .otherwise(F.lit("right")).alias("block"),
    )


def stranded_tickets(tickets: DataFrame, shows: DataFrame, seats: DataFrame) -> DataFrame:
    """Sold tickets whose show is gone, whose seat is gone, or whose seat is outside the show's room."""
    sold = tickets.filter(F.col("status") == "sold").select("ticket_id", "show_id", "seat_id")
    checked = (
        sold.join(shows.select("show_id", F.col("room_id").alias("show_room")), "show_id", "left")
        .join(seats.select("seat_id", F.col("room_id").alias("seat_room")), "seat_id", "left")
    )
    reason = (
        F.when(F.col("show_room").isNull(), F.lit("SHOW_UNKNOWN"))
        .when(F.col("seat_room").isNull(), F.lit("SEAT_UNKNOWN"))
        .when(F.col("seat_room") != F.col("show_room"), F.lit("ROOM_MISMATCH"))
    )
    return checked.select("ticket_id", "show_id", "seat_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def generate_seats_job(spark: SparkSession, source: str) -> DataFrame:
    """Expand the rooms' layouts and write the resulting seats table."""
    seats = generate_seats(load_table(spark, source, "rooms"))
    return write_and_read(spark, seats, "seats", "generated-seats")


def seat_map_job(spark: SparkSession, source: str) -> DataFrame:
    return seat_map(*load_tables(spark, source, "shows", "rooms", "seats", "seat_types", "tickets"))


def seat_rows_job(spark: SparkSession, source: str) -> DataFrame:
    return seat_rows(seat_map_job(spark, source))


def aisle_blocks_job(spark: SparkSession, source: str) -> DataFrame:
    return aisle_blocks(load_table(spark, source, "seats"))


def stranded_tickets_job(spark: SparkSession, source: str) -> DataFrame:
    return stranded_tickets(*load_tables(spark, source, "tickets", "shows", "seats"))


SEAT_MAP_SQL = """
WITH sold AS (SELECT DISTINCT show_id, seat_id FROM tickets WHERE status = 'sold')
SELECT sh.show_id, st.seat_id, r.name AS room_name, st.row_label, st.col_no, st.label, ty.name AS seat_type,
       ty.base_price, (sold.seat_id IS NOT NULL) AS occupied
FROM shows sh JOIN rooms r ON r.room_id = sh.room_id JOIN seats st ON st.room_id = sh.room_id
JOIN seat_types ty ON ty.seat_type_id = st.seat_type_id
LEFT JOIN sold ON sold.show_id = sh.show_id AND sold.seat_id = st.seat_id
"""

AISLE_BLOCKS_SQL = """
SELECT room_id, row_label, seat_id, col_no,
       CASE WHEN row_number() OVER (PARTITION BY room_id, row_label ORDER BY col_no, seat_id)
                 <= ceil(count(*) OVER (PARTITION BY room_id, row_label) / 2) THEN 'left' ELSE 'right' END AS block
FROM seats
"""

STRANDED_TICKETS_SQL = """
SELECT t.ticket_id, t.show_id, t.seat_id,
       CASE WHEN sh.show_id IS NULL THEN 'SHOW_UNKNOWN' WHEN st.seat_id IS NULL THEN 'SEAT_UNKNOWN'
            ELSE 'ROOM_MISMATCH' END AS reason
FROM tickets t LEFT JOIN shows sh ON sh.show_id = t.show_id LEFT JOIN seats st ON st.seat_id = t.seat_id
WHERE t.status = 'sold' AND (sh.show_id IS NULL OR st.seat_id IS NULL OR st.room_id <> sh.room_id)
"""
