"""Declared schemas of the box-office tables.

Every table is read with one of these schemas; nothing is inferred.  Money is
``decimal(10,2)`` pesos, timestamps are wall-clock ``timestamp_ntz``, show
times are ``HH:mm:ss`` strings and every key is a ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

SCHEMAS: dict[str, T.StructType] = {
    "seat_types": T.StructType([
        T.StructField("seat_type_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("base_price", MONEY),
    ]),
    "promotions": T.StructType([
        T.StructField("promo_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("active", T.BooleanType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("image_url", T.StringType()),
    ]),
    "employees": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]),
    "rooms": T.StructType([
        T.StructField("room_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("layout", T.IntegerType()),
    ]),
    "seats": T.StructType([
        T.StructField("seat_id", T.LongType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("seat_type_id", T.LongType()),
        T.StructField("row_label", T.StringType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration_min", T.IntegerType()),
        T.StructField("genre", T.StringType()),
        T.StructField("synopsis", T.StringType()),
        T.StructField("image_url", T.StringType()),
    ]),
    "shows": T.StructType([
        T.StructField("show_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("show_date", T.DateType()),
        T.StructField("show_time", T.StringType()),
    ]),
    "tickets": T.StructType([
        T.StructField("ticket_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("show_id", T.LongType()),
        T.StructField("seat_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("buyer", T.StringType()),
        T.StructField("list_price", MONEY),
        T.StructField("paid_price", MONEY),
        T.StructField("promo_id", T.LongType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]),
    "concession_sales": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("buyer", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("sold_at", T.TimestampNTZType()),
    ]),
    "concession_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]),
    "pos_commands": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("show_id", T.LongType()),
        T.StructField("seat_ids", T.ArrayType(T.LongType())),
        T.StructField("buyer", T.StringType()),
        T.StructField("promo_code", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("items_json", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("cart_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("delta", T.IntegerType()),
        T.StructField("selection_id", T.LongType()),
        T.StructField("seat_id", T.LongType()),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Catalogue and fact tables; the request log is kept apart.
STORED_TABLES: tuple[str, ...] = tuple(n for n in SCHEMAS if n != "pos_commands")

# The nine request kinds the point-of-sale service understands.
COMMAND_KINDS: tuple[str, ...] = (
    "seat_click", "cart_event", "sell_tickets", "sell_concessions", "cancel_ticket",
    "upsert", "delete", "register_employee", "toggle_employee",
)


def first_column(table: str) -> str:
    """The key column every table starts with."""
    return SCHEMAS[table].fields[0].name
