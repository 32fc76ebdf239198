from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

from marquee.operators import seating, sql_functions
from marquee.sources.tables import load_tables
from tests import seq_model


def test_functions_price_tickets_and_show_seats(spark, sf0001):
    sql_functions.register_functions(spark, sf0001)
    promotions = load_tables(spark, sf0001, "promotions")[0].collect()
    for p in promotions:
        for day in (p.start_date, p.end_date, date(2001, 1, 1)):
            want = seq_model.price(Decimal("11500.00"), p.asDict()) if p.active and p.start_date <= day <= p.end_date else None
            asked = f" {p.code.lower()}\t"
            got = spark.sql("SELECT ticket_price(11500, :code, :day) AS p", {"code": asked, "day": day}).first().p
            assert got == want, p
    same = spark.sql("SELECT ticket_price(7, NULL, DATE'2026-01-01') AS a, ticket_price(7, ' \t', NULL) AS b, ticket_price(7, 'none', DATE'2026-01-01') AS c")
    assert same.first() == (Decimal(7), Decimal(7), None)
    whole = seating.seat_map_job(spark, sf0001)
    assert sorted(spark.sql("SELECT * FROM show_seats(1)").collect()) == sorted(whole.where("show_id = 1").collect())
    assert spark.sql("SELECT * FROM show_seats(-1)").collect() == []


def test_offers_equal_asking_for_every_seat(spark, sf0001):
    promotions = [p.asDict() for p in load_tables(spark, sf0001, "promotions")[0].collect()]
    days = {r.show_id: r.show_date for r in load_tables(spark, sf0001, "shows")[0].collect()}
    free = defaultdict(list)
    for r in seating.seat_map_job(spark, sf0001).where("not occupied").collect():
        free[r.show_id].append(r.base_price)
    want = {}
    for show, day in days.items():
        valid = [p for p in promotions if p["active"] and p["start_date"] <= day <= p["end_date"]]
        best = [min([x, *(seq_model.price(x, p) for p in valid)]) for x in set(free[show])]
        want[show] = (len(free[show]), min(free[show], default=None), min(best, default=None))
    assert {r.show_id: tuple(r)[1:] for r in sql_functions.show_offers_job(spark, sf0001).collect()} == want
