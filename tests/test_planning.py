from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from marquee.operators import ledger, planning, reports
from marquee.sources.tables import load_tables
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("job,sql", [
    (planning.overlapping_shows_job, planning.OVERLAPPING_SHOWS_SQL), (planning.seats_together_job, planning.SEATS_TOGETHER_SQL),
    (planning.products_sold_together_job, planning.PRODUCTS_SOLD_TOGETHER_SQL)])
def test_report_matches_its_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), duck(sf0001), sql)


def test_shows_over_midnight_overlap_and_back_to_back_shows_do_not(spark):
    shows = spark.sql("""SELECT * FROM VALUES (1L, 1L, 1L, DATE'2026-01-01', '23:00:00'), (2L, 1L, 1L, DATE'2026-01-02', '00:30:00'),
        (3L, 1L, 1L, DATE'2026-01-02', '02:30:00'), (4L, 1L, 2L, DATE'2026-01-02', '00:30:00') AS t(show_id, movie_id, room_id, show_date, show_time)""")
    movies = spark.sql("SELECT 1L AS movie_id, 120 AS duration_min")
    assert [tuple(r) for r in planning.overlapping_shows(shows, movies).collect()] == [(1, 1, 2, 1800)]


def test_late_cancellations_follow_the_cancel_verdicts(spark, sf0001):
    log, tickets, shows, employees = load_tables(spark, sf0001, "pos_commands", "tickets", "shows", "employees")
    start = {r.show_id: datetime.fromisoformat(f"{r.show_date} {r.show_time}") for r in shows.collect()}
    sold = {r.ticket_id: r for r in tickets.collect()}
    asked = {r.seq: r for r in log.where("kind = 'cancel_ticket'").collect()}
    want = set()
    for v in ledger.cancel_verdicts(log, tickets, employees).where("accepted").collect():
        t, c = sold[v.ticket_id], asked[v.seq]
        if t.show_id in start and c.ts >= start[t.show_id]:
            want.add((t.ticket_id, v.seq, t.show_id, c.ts, (c.ts - start[t.show_id]) // timedelta(minutes=1), t.employee_id, c.actor_id, t.paid_price))
    assert want and {tuple(r) for r in planning.late_cancellations_job(spark, sf0001).collect()} == want


def test_unmet_demand_follows_the_ledger(spark, sf0001):
    frames = load_tables(spark, sf0001, *ledger.LEDGER_TABLES)
    verdicts = {r.seq: r for r in ledger.replay_seat_ledger_verdicts(*frames)["sales"].collect()}
    tries = defaultdict(dict)
    for r in frames[0].where("kind = 'sell_tickets'").collect():
        tries[r.request_id][r.seq] = r
    want = defaultdict(lambda: [0, 0])
    for by_seq in tries.values():
        last = by_seq[max(by_seq)]
        seats = [s for s in last.seat_ids or [] if s is not None]
        if not any(verdicts[s].accepted for s in by_seq) and verdicts[last.seq].reason == "SEAT_TAKEN" and len(set(seats)) == len(seats):
            want[last.show_id][0] += 1
            want[last.show_id][1] += len(seats)
    found = planning.unmet_demand_job(spark, sf0001).collect()
    assert want and {r.show_id: [r.requests, r.seats] for r in found} == want
    after = ledger.replay_seat_ledger(*frames)["tickets"]
    left = {r.show_id: r.capacity - r.sold for r in reports.show_occupancy(frames[2], frames[3], after).collect()}
    assert all(r.free_seats == left[r.show_id] for r in found)


def test_report_views_hold_the_reports(spark, sf0001):
    rows = reports.sales_report_views_job(spark, sf0001)
    assert rows.groupBy("view").count().count() == 4
    assert rows_of_spark(spark.table("revenue_by_movie")) == rows_of_spark(reports.revenue_by_movie_job(spark, sf0001))
    assert rows_of_spark(spark.table("concession_revenue_by_day")) == rows_of_spark(reports.concession_revenue_by_day_job(spark, sf0001))
