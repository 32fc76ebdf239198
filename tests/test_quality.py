from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marquee.operators import quality
from marquee.schemas import SCHEMAS
from tests.oracle import assert_same, duck

CASES = [
    (quality.check_constraints_job, quality.CHECK_CONSTRAINTS_SQL),
    (quality.check_unique_job, quality.CHECK_UNIQUE_SQL),
    (quality.check_references_job, quality.CHECK_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), duck(source), sql)


def test_null_breaks_only_its_not_null_rule(spark):
    rows = [(1, "P", "d", "percent", Decimal("10"), dt.date(2026, 1, 1), dt.date(2025, 1, 1), True),
            (2, None, "d", "bogus", None, dt.date(2026, 1, 1), dt.date(2026, 2, 1), True)]
    df = spark.createDataFrame(rows, SCHEMAS["promotions"])
    got = sorted((r.row_id, r.rule) for r in quality.constraint_violations("promotions", df).collect())
    assert got == [(1, "check:promo_dates"), (2, "check:kind"), (2, "not_null:amount"), (2, "not_null:code")]


def test_unique_and_reference_findings(spark):
    from marquee.schemas import STORED_TABLES
    tables = {n: spark.createDataFrame([], SCHEMAS[n]) for n in STORED_TABLES}
    ts = dt.datetime(2026, 3, 1, 20, 0)
    tables["rooms"] = spark.createDataFrame([(1, "Sala", 0), (2, "Sala", 1)], SCHEMAS["rooms"])
    tables["tickets"] = spark.createDataFrame([
        (1, "BOL-1", 7, 5, 1, "a", None, None, None, ts, "sold"),
        (2, "BOL-1", 7, 5, 1, "b", None, None, 99, ts, "sold"),
        (3, None, 7, 5, 1, "c", None, None, None, ts, "cancelled"),
        (4, None, 7, None, 1, "d", None, None, None, ts, "sold"),
    ], SCHEMAS["tickets"])
    uniq = sorted((r.table, r.key_name, r.key_value, r.rows) for r in quality.check_unique(tables).collect())
    assert uniq == [("rooms", "name", "Sala", 2), ("tickets", "code", "BOL-1", 2),
                    ("tickets", "show_id,seat_id:sold", "7|5", 2)]
    refs = sorted((r.child, r.column, r.row_id, r.missing) for r in quality.check_references(tables).collect())
    assert ("tickets", "promo_id", 2, 99) in refs
    assert ("tickets", "seat_id", 4, None) not in refs
    assert sum(1 for r in refs if r[1] == "show_id") == 4


def test_no_task_counts_several_keys(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = quality.check_unique_job(spark, sf0001).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks == len(quality.UNIQUE_KEYS) * int(spark.conf.get("spark.sql.shuffle.partitions"))
