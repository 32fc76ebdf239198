from __future__ import annotations

import pytest

from marquee.operators import reports
from tests.oracle import assert_same, duck

CASES = [
    (reports.revenue_by_movie_job, reports.REVENUE_BY_MOVIE_SQL),
    (reports.revenue_by_room_job, reports.REVENUE_BY_ROOM_SQL),
    (reports.ticket_revenue_by_day_job, reports.TICKET_REVENUE_BY_DAY_SQL),
    (reports.concession_revenue_by_day_job, reports.CONCESSION_REVENUE_BY_DAY_SQL),
    (reports.summary_kpis_job, reports.SUMMARY_KPIS_SQL),
    (reports.report_reconciliation_job, reports.REPORT_RECONCILIATION_SQL),
    (reports.show_occupancy_job, reports.SHOW_OCCUPANCY_SQL),
    (reports.promotion_usage_job, reports.PROMOTION_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), duck(source), sql)


def test_reports_agree_in_total(spark, sf001):
    rows = {r.report: r for r in reports.report_reconciliation_job(spark, sf001).collect()}
    assert rows["movie"].tickets_sold == rows["room"].tickets_sold


def test_cancelled_ticket_leaves_its_day(spark):
    import datetime as dt
    from decimal import Decimal
    from marquee.schemas import SCHEMAS
    rows = [
        (1, "BOL-1", 1, 1, 1, "a", Decimal("10.00"), Decimal("10.00"), None, dt.datetime(2026, 1, 1, 10), "sold"),
        (2, "BOL-2", 1, 2, 1, "b", Decimal("5.00"), Decimal("5.00"), None, dt.datetime(2026, 1, 2, 10), "cancelled"),
        (3, None, 1, 3, 1, "c", None, None, None, dt.datetime(2026, 1, 3, 10), "sold"),
    ]
    t = spark.createDataFrame(rows, SCHEMAS["tickets"])
    out = {r.day.isoformat(): (r.tickets_sold, r.revenue, r.position) for r in reports.ticket_revenue_by_day(t).collect()}
    assert out == {"2026-01-03": (1, Decimal("0.00"), 1), "2026-01-01": (1, Decimal("10.00"), 2)}
