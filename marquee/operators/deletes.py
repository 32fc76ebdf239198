"""Deletes that follow the foreign keys: what a delete takes along, what it empties and what forbids it.

A reference can cascade (the referring row goes too), be set to NULL, or forbid the delete.  One forbidding
reference anywhere among the rows that would go stops the whole delete, even if the referring row would go
as well: a room cannot be deleted while a ticket, sold or cancelled, names one of its seats.

The effects of deleting every single row are summed up from the children to their parents, one aggregation
per foreign key, so no list of dependent rows is ever built for a popular movie or room.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.imports import load_order
from marquee.operators.quality import FOREIGN_KEYS
from marquee.schemas import STORED_TABLES, first_column
from marquee.sources.snapshots import materialize
from marquee.sources.tables import load_table

# Foreign keys whose rows go with their parent, and those that become NULL; all others forbid the delete.
CASCADES = {("seats", "room_id"), ("shows", "movie_id"), ("shows", "room_id"), ("tickets", "show_id"), ("concession_lines", "sale_id")}
SET_NULL = {("tickets", "promo_id")}
# Nothing refers to these, so deleting one of their rows affects no other.
LEAVES = ("tickets", "concession_lines")
EFFECTS = ("blocked_by", "deleted", "cleared")


def _effects(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table, (id, blocked_by, deleted, cleared) of the rows that others refer to."""
    found: dict[str, DataFrame] = {}
    none = F.lit(0).cast("bigint")
    for parent in reversed(load_order()):
        parts = []
        for child, column, owner in FOREIGN_KEYS:
            if owner != parent:
                continue
            rows = tables[child].where(F.col(column).isNotNull())
            if (child, column) in CASCADES and child in found:
                rows = rows.select(F.col(column).alias("parent"), F.col(first_column(child)).alias("id")).join(found[child], "id", "left")
                own = {e: F.coalesce(e, none) for e in EFFECTS}
            else:
                rows, own = rows.select(F.col(column).alias("parent")), dict.fromkeys(EFFECTS, none)
            kind = "deleted" if (child, column) in CASCADES else "cleared" if (child, column) in SET_NULL else "blocked_by"
            own[kind] = own[kind] + 1
            parts.append(rows.groupBy(F.col("parent").alias("id")).agg(*[F.sum(own[e]).alias(e) for e in EFFECTS]))
        if parts:
            found[parent] = materialize(
                reduce(DataFrame.unionByName, parts).groupBy("id").agg(*[F.sum(e).alias(e) for e in EFFECTS]), f"effects-{parent}")
    return found


def preview_deletes(tables: dict[str, DataFrame]) -> DataFrame:
    """For every row that others can refer to: how many rows forbid its delete, or else go or lose a reference with it."""
    effects = _effects(tables)
    parts = []
    for name, found in effects.items():
        rows = tables[name].select(F.lit(name).alias("table"), F.col(first_column(name)).alias("row_id"))
        known = rows.join(found, F.col("row_id") == F.col("id"), "left")
        blocked = F.coalesce("blocked_by", F.lit(0)).cast("bigint")
        parts.append(known.select("table", "row_id", blocked.alias("blocked_by"), *[
            F.when(blocked == 0, F.coalesce(e, F.lit(0))).otherwise(0).cast("bigint").alias(e) for e in EFFECTS[1:]]))
    return reduce(DataFrame.unionByName, parts)


def delete_rows(tables: dict[str, DataFrame], table: str, ids: DataFrame) -> dict[str, DataFrame]:
    """Delete the rows of ``table`` that ``ids`` (id) names, each as the tables stand before; return all tables afterwards.

    ``verdicts`` (id, accepted, reason) has one row per different id: NOT_FOUND if there is no such row, IN_USE if a
    reference forbids the delete.  A refused delete changes nothing.
    """
    known = tables[table].select(F.col(first_column(table)).alias("id"), F.lit(True).alias("known")).distinct()
    asked = ids.select("id").distinct().join(known, "id", "left")
    if table not in LEAVES:
        asked = asked.join(_effects(tables)[table].select("id", "blocked_by"), "id", "left")
    else:
        asked = asked.withColumn("blocked_by", F.lit(0))
    reason = F.when(F.col("known").isNull(), "NOT_FOUND").when(F.col("blocked_by") > 0, "IN_USE")
    verdicts = materialize(asked.select("id", reason.isNull().alias("accepted"), reason.alias("reason")), "delete-verdicts")

    after, gone = dict(tables), {table: verdicts.where("accepted").select("id")}
    for child in load_order():
        for _, column, parent in (key for key in FOREIGN_KEYS if key[0] == child and key[2] in gone):
            lost = gone[parent].select(F.col("id").alias("_lost"))
            if (child, column) in CASCADES:
                more = tables[child].join(lost, F.col(column) == F.col("_lost"), "left_semi").select(F.col(first_column(child)).alias("id"))
                gone[child] = materialize((gone[child].unionByName(more) if child in gone else more).distinct(), f"deleted-{child}")
            elif (child, column) in SET_NULL:
                after[child] = (after[child].join(lost, F.col(column) == F.col("_lost"), "left")
                                .withColumn(column, F.when(F.col("_lost").isNull(), F.col(column))).select(tables[child].columns))
    for name, lost in gone.items():
        after[name] = after[name].join(lost.select(F.col("id").alias("_lost")), F.col(first_column(name)) == F.col("_lost"), "left_anti")
    return after | {"verdicts": verdicts}


def preview_deletes_job(spark: SparkSession, source: str) -> DataFrame:
    """Effects of deleting any stored row of ``source``."""
    return preview_deletes({name: load_table(spark, source, name) for name in STORED_TABLES})
