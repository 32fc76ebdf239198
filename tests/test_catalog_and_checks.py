from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marquee.functions.text import norm_code, utrim
from marquee.operators import catalog, pricing, seating


def test_percent_rounds_once_and_floors(spark):
    df = spark.createDataFrame(
        [(Decimal("10.05"), "percent", Decimal("50.00")), (Decimal("12000.00"), "percent", Decimal("150.00")),
         (Decimal("12000.00"), "fixed", Decimal("15000.00")), (Decimal("25000.00"), "fixed", Decimal("15000.00")),
         (Decimal("9.99"), None, None)],
        "list_price decimal(10,2), kind string, amount decimal(10,2)")
    got = [r.p for r in df.select(pricing.discounted_price(F.col("list_price"), F.col("kind"), F.col("amount")).alias("p")).collect()]
    assert got == [Decimal("5.03"), Decimal("0.00"), Decimal("0.00"), Decimal("10000.00"), Decimal("9.99")]


def test_unicode_trim_and_codes(spark):
    # Made-up codes padded with tabs, no-break and ideographic spaces.
    df = spark.createDataFrame([("\t mitad  ",), ("　bol-ab12\n",), ("",), (None,), ("a b",)], "s string")
    got = [(r.t, r.c) for r in df.select(utrim(F.col("s")).alias("t"), norm_code(F.col("s")).alias("c")).collect()]
    assert got == [("mitad", "MITAD"), ("bol-ab12", "BOL-AB12"), ("", ""), (None, None), ("a b", "A B")]


def test_generated_seats_follow_layouts(spark):
    rooms = spark.createDataFrame([(1, "Uno", 0), (2, "Dos", 1), (3, "Tres", 2), (4, "Rota", 9), (5, "Nula", None)],
                                  "room_id bigint, name string, layout int")
    seats = seating.generate_seats(rooms)
    counts = {r.room_id: r["count"] for r in seats.groupBy("room_id").count().collect()}
    assert counts == {1: 200, 2: 80, 3: 60}
    assert seats.select("seat_id").distinct().count() == 340
    g7 = seats.filter((F.col("room_id") == 1) & (F.col("label") == "G7")).first()
    assert g7.seat_type_id == 2 and g7.row_label == "G" and g7.col_no == 7
    assert seats.filter((F.col("room_id") == 3) & (F.col("label") == "A10")).first().seat_type_id == 2


def test_aisle_split_counts_present_seats(spark):
    seats = spark.createDataFrame([(i, 1, 1, "A", i, f"A{i}") for i in (1, 2, 3, 5, 6)],
                                  "seat_id bigint, room_id bigint, seat_type_id bigint, row_label string, col_no int, label string")
    got = {r.col_no: r.block for r in seating.aisle_blocks(seats).collect()}
    assert got == {1: "left", 2: "left", 3: "left", 5: "right", 6: "right"}


def test_list_promotions_labels(spark, sf001):
    rows = {r.code: r for r in catalog.list_promotions_job(spark, sf001).collect()}
    assert rows["MEDIOPRECIO"].value_label == "50.00%"
    assert rows["MEDIOPRECIO"].kind_label == "Porcentaje"
    assert rows["RESTA4K"].value_label == "$ 4.000"
    assert rows["CENTAVOS"].value_label == "$ 1.234,5"
    assert rows["APAGADA"].state_label == "Inactiva"
    assert rows["UNDIA"].range_label == "2025-12-24 al 2025-12-24"
    positions = sorted(r.position for r in rows.values())
    assert positions == list(range(1, len(rows) + 1))


def test_quote_caps_per_order(spark):
    from marquee.schemas import SCHEMAS
    T = SCHEMAS
    day = dt.datetime(2026, 1, 5, 12)
    log = spark.createDataFrame([
        (1, 11, day, 1, "sell_tickets", 1, [10, 20, 10, 99], "x", " big16k ", None, None, None, None, None, None, None, None, None, None, None),
    ], T["pos_commands"])
    shows = spark.createDataFrame([(1, 1, 1, dt.date(2026, 1, 6), "20:00:00")], T["shows"])
    seats = spark.createDataFrame([(10, 1, 1, "A", 1, "A1"), (20, 1, 2, "B", 1, "B1"), (99, 2, 1, "A", 1, "A1")], T["seats"])
    types = spark.createDataFrame([(1, "general", Decimal("11500")), (2, "VIP", Decimal("24000"))], T["seat_types"])
    promos = spark.createDataFrame([(1, "BIG16K", "d", "fixed", Decimal("16000"), dt.date(2026, 1, 1), dt.date(2026, 2, 1), True)], T["promotions"])
    q = pricing.checkout_quotes(log, shows, seats, types, promos).first()
    assert (q.seats, q.labels, q.subtotal, q.discount, q.total) == (2, "A1, B1", Decimal("35500.00"), Decimal("32000.00"), Decimal("3500.00"))
    charged = pricing.price_tickets(log, shows, seats, types, promos).agg(F.sum("paid_price")).first()[0]
    assert charged == Decimal("8000.00")


@pytest.mark.parametrize("job", [seating.seat_map_job, seating.seat_rows_job])
def test_seats_of_shows_are_not_dealt_out_one_by_one(spark, sf0001, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt_by = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert dealt_by and not any("seat_id" in keys for keys in dealt_by)
