"""Deletes along the foreign keys against a walk from each row over its dependent rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.operators import deletes
from marquee.operators.quality import FOREIGN_KEYS, check_references
from marquee.schemas import STORED_TABLES, first_column
from marquee.sources.tables import load_table


@pytest.fixture(scope="module")
def stored(spark, request):
    source = request.getfixturevalue("sf0001")
    return {name: load_table(spark, source, name) for name in STORED_TABLES}


def walk(rows):
    """(table, id) to (blocked_by, deleted, cleared), by following every reference from every row."""
    referring = defaultdict(list)
    for child, column, parent in FOREIGN_KEYS:
        for at, r in enumerate(rows[child]):
            if r[column] is not None:
                referring[parent, r[column]].append((child, column, at, r[0]))
    found = {}
    for table in set(rows) - set(deletes.LEAVES):
        for r in rows[table]:
            open_, blocked, deleted, cleared = [(table, r[0])], set(), set(), set()
            while open_:
                for child, column, at, key in referring[open_.pop()]:
                    if (child, column) in deletes.CASCADES:
                        deleted.add((child, at))
                        open_.append((child, key))
                    else:
                        (cleared if (child, column) in deletes.SET_NULL else blocked).add((child, at))
            found[table, r[0]] = (len(blocked), 0, 0) if blocked else (0, len(deleted), len(cleared))
    return found


def test_effects_equal_a_walk_from_every_row(stored):
    want = walk({name: df.collect() for name, df in stored.items()})
    got = {(r.table, r.row_id): (r.blocked_by, r.deleted, r.cleared) for r in deletes.preview_deletes(stored).collect()}
    assert got == want
    assert {t for t, _ in want} == set(STORED_TABLES) - set(deletes.LEAVES)


@pytest.mark.parametrize("table", ["rooms", "concession_sales", "seats", "seat_types", "employees", "promotions", "movies", "tickets"])
def test_deletes_leave_no_orphans_and_refused_ones_change_nothing(spark, stored, table):
    key = first_column(table)
    # A room without tickets, made up for the test, can go; rooms in use cannot.
    tables = dict(stored)
    tables["rooms"] = stored["rooms"].unionByName(stored["rooms"].limit(1).withColumn("room_id", F.lit(77_000_000).cast("long")))
    tables["seats"] = stored["seats"].unionByName(
        stored["seats"].limit(3).withColumn("seat_id", F.col("seat_id") + 77_000_000).withColumn("room_id", F.lit(77_000_000).cast("long")))
    ids = tables[table].orderBy(F.desc(key)).limit(4).select(F.col(key).alias("id")).unionByName(spark.createDataFrame([(-5,)], "id long"))
    out = deletes.delete_rows(tables, table, ids)
    effects = {} if table in deletes.LEAVES else {r.row_id: r for r in deletes.preview_deletes(tables).where(F.col("table") == table).collect()}
    verdicts = {r.id: r.reason for r in out["verdicts"].collect()}
    assert verdicts.pop(-5) == "NOT_FOUND"
    assert verdicts == {i: "IN_USE" if i in effects and effects[i].blocked_by else None for i in verdicts}
    accepted = [i for i, reason in verdicts.items() if reason is None]
    lost = sum(tables[t].count() - out[t].count() for t in STORED_TABLES)
    assert lost == len(accepted) + sum(effects[i].deleted for i in accepted if i in effects)
    assert out[table].where(F.col(key).isin(accepted)).count() == 0
    assert check_references({t: out[t] for t in STORED_TABLES}).count() == check_references(tables).count()
    if table == "rooms":
        assert 77_000_000 in accepted
