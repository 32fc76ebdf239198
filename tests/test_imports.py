"""Loading under the tables' rules, and first come first served, against plain sequential loaders; all rows are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.functions.first_come import first_come
from marquee.operators import imports
from marquee.operators.quality import FOREIGN_KEYS, UNIQUE_KEYS, broken_rules
from marquee.schemas import SCHEMAS, STORED_TABLES, first_column
from marquee.sources.tables import load_table


def sequential(requests):
    held = {}
    for request, keys in sorted(requests):
        if not any(k in held for k in keys):
            held |= dict.fromkeys(keys, request)
    return held


@pytest.mark.parametrize("keys,most", [(4, 2), (60, 3), (400, 6)])
def test_first_come_equals_serving_one_by_one(spark, keys, most):
    rng = random.Random(keys)
    requests = [(i, rng.choices(range(keys), k=rng.randint(1, most))) for i in rng.sample(range(10 ** 6), 1500)]
    got = first_come(spark.createDataFrame(requests, "request long, keys array<long>")).collect()
    assert {r.key: r.holder for r in got} == sequential(requests) and len(got) == len({r.key for r in got})


def test_first_come_follows_long_chains_and_takes_no_requests(spark):
    chain = [(i, [i, i + 1]) for i in range(21)]
    schema = "request long, keys array<long>"
    assert {r.key: r.holder for r in first_come(spark.createDataFrame(chain, schema)).collect()} == sequential(chain)
    assert first_come(spark.createDataFrame([], schema)).collect() == []


def load_one_by_one(tables):
    """Reasons per table by inserting row after row."""
    loaded, counts = {}, {}
    for table in imports.load_order():
        first, held, parents = first_column(table), set(), {c: loaded[p] for t, c, p in FOREIGN_KEYS if t == table}
        loaded[table], counts[table] = set(), Counter()
        rows = tables[table].withColumn("_bad", F.size(broken_rules(table)) > 0).collect()
        for r in sorted(rows, key=lambda r: (r[first] is not None, r[first])):
            keys = [(*columns, *(r[c] for c in columns)) for t, columns, status in UNIQUE_KEYS
                    if t == table and all(r[c] is not None for c in columns) and (status is None or r.status == status)]
            reason = ("check_failed" if r._bad else "duplicate_key" if held & set(keys)
                      else "unknown_parent" if any(r[c] is not None and r[c] not in known for c, known in parents.items()) else "loaded")
            counts[table][reason] += 1
            if reason == "loaded":
                held |= set(keys)
                loaded[table].add(r[first])
    return counts


def counted(settled):
    return {r.table: Counter({k: v for k, v in r.asDict().items() if k != "table" and v}) for r in imports.import_counts(settled).collect()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_import_equals_inserting_row_after_row(spark, request, which):
    tables = {name: load_table(spark, request.getfixturevalue(which), name) for name in STORED_TABLES}
    rooms = tables["rooms"]
    # One more room under a name already held, seats in it, and a room that breaks a rule and so holds no name.
    clash = rooms.orderBy("room_id").limit(1).withColumn("room_id", F.lit(10 ** 15))
    nameless = clash.withColumn("room_id", F.lit(-1).cast("long")).withColumn("layout", F.lit(None).cast("int"))
    tables["rooms"] = rooms.unionByName(clash).unionByName(nameless)
    some = tables["seats"].orderBy("seat_id").limit(5)
    tables["seats"] = tables["seats"].unionByName(some.withColumn("seat_id", F.col("seat_id") + 10 ** 15).withColumn("room_id", F.lit(10 ** 15)))
    tables["tickets"] = tables["tickets"].unionByName(
        tables["tickets"].where("status = 'sold' and ticket_id % 7 = 0").withColumn("ticket_id", F.col("ticket_id") - 10 ** 15))
    settled = imports.import_dump(tables)
    assert counted(settled) == load_one_by_one(tables)
    assert {name: df.count() for name, df in tables.items()} == {name: df.count() for name, df in settled.items()}
    clean = {name: df.where("reason is null").select(SCHEMAS[name].names) for name, df in settled.items()}
    assert all(set(found) == {"loaded"} for found in counted(imports.import_dump(clean)).values())
