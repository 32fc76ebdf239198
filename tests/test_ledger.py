from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import ledger
from marquee.sources.tables import load_tables
from tests import seq_model


def _verdicts(df):
    return {r.seq: (r.accepted, r.reason, r.tickets, Decimal(r.paid_total)) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ledger_matches_sequential_model(spark, request, which):
    source = request.getfixturevalue(which)
    out = ledger.replay_seat_ledger(*load_tables(spark, source, *ledger.LEDGER_TABLES))
    got = {r.seq: (r.kind, r.accepted, r.reason, r.tickets, Decimal(r.paid_total)) for r in out["verdicts"].collect()}
    want = seq_model.seat_ledger(source, with_cancellations=True)
    assert set(got) == set(want)
    bad = [(s, got[s], want[s]) for s in want if got[s] != want[s]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sales_alone_match_sequential_model(spark, request, which):
    source = request.getfixturevalue(which)
    out = ledger.sell_tickets(*load_tables(spark, source, *ledger.LEDGER_TABLES))
    got = _verdicts(out["sales"])
    want = {s: v[1:] for s, v in seq_model.seat_ledger(source, with_cancellations=False).items()}
    bad = [(s, got.get(s), want[s]) for s in want if got.get(s) != want[s]]
    assert not bad and set(got) == set(want), bad[:5]


def test_no_seat_sold_twice_and_new_tickets_are_keyed(spark, sf001):
    tables = load_tables(spark, sf001, *ledger.LEDGER_TABLES)
    out = ledger.replay_seat_ledger(*tables)
    after = out["tickets"]
    doubles = after.filter(F.col("status") == "sold").groupBy("show_id", "seat_id").count().filter("count > 1")
    before = tables[1]
    # Pairs already doubled in the stored table are not the ledger's doing.
    stored_doubles = before.filter(F.col("status") == "sold").groupBy("show_id", "seat_id").count().filter("count > 1")
    assert doubles.join(stored_doubles, ["show_id", "seat_id"], "left_anti").count() == 0
    new = after.join(before.select("ticket_id"), "ticket_id", "left_anti")
    hwm = before.agg(F.max("ticket_id")).first()[0]
    assert new.filter(F.col("ticket_id") <= hwm).count() == 0
    assert new.select("ticket_id").distinct().count() == new.count()
    assert new.filter(~F.col("code").rlike("^BOL-[0-9A-F]{8}$")).count() == 0
    codes = after.filter(F.col("code").isNotNull()).groupBy("code").count().filter("count > 1")
    stored_dup_codes = before.filter(F.col("code").isNotNull()).groupBy("code").count().filter("count > 1")
    assert codes.join(stored_dup_codes, "code", "left_anti").count() == 0
    sold_new = out["verdicts"].filter((F.col("kind") == "sell_tickets") & F.col("accepted")).agg(F.sum("tickets")).first()[0]
    assert new.count() == sold_new
