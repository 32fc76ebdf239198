"""Loading a dump of the stored tables as a database with their rules would accept it, row by row.

Parents are loaded before their children and each table's rows in ascending order of its first column.
A row is set aside for the first of these reasons that applies: it breaks a rule of its own values, a row
already loaded holds one of its unique keys, or a row it refers to was not loaded.  A row set aside holds no
key and is nobody's parent, so whether a row is accepted can depend on a chain of earlier ones.

Nothing is loaded row by row, though.  Own values are column expressions and references are joins with the
parent's accepted rows.  Unique keys are first compared by hash, so that only rows which may share a key
with another one go on to be settled, first come, first served, in parallel rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.first_come import first_come
from marquee.operators.quality import FOREIGN_KEYS, UNIQUE_KEYS, broken_rules
from marquee.schemas import SCHEMAS, STORED_TABLES, first_column
from marquee.session import new_work_dir
from marquee.sources.snapshots import materialize, write_snapshot, write_table
from marquee.sources.tables import load_table

CHECK_FAILED, DUPLICATE_KEY, UNKNOWN_PARENT = "CHECK_FAILED", "DUPLICATE_KEY", "UNKNOWN_PARENT"
REASONS = (CHECK_FAILED, DUPLICATE_KEY, UNKNOWN_PARENT)


def load_order() -> list[str]:
    """The stored tables, every parent before its children."""
    order: list[str] = []
    while len(order) < len(STORED_TABLES):
        order += [t for t in STORED_TABLES if t not in order and all(p in order for c, _, p in FOREIGN_KEYS if c == t)]
    return order


def _unique_keys(table: str) -> Column:
    """The unique keys a row holds, each with its columns' names; a key with a NULL part never clashes."""
    keys = []
    for owner, columns, status in UNIQUE_KEYS:
        if owner == table:
            held = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
            if status is not None:
                held &= F.col("status") == status
            keys.append(F.when(held, F.array(F.lit(",".join(columns)), *[F.col(c).cast("string") for c in columns])))
    return F.array_compact(F.array(*keys))


def _taken_keys(rows: DataFrame) -> DataFrame:
    """The ``_row`` of every one of ``rows`` (_row, place, keys, orphan) with a key that an earlier accepted row holds."""
    single = rows.select("_row", "place", "orphan", F.explode("keys").alias("key")).withColumn("hash", F.xxhash64("key"))
    shared = single.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("hash")
    rivals = materialize(single.join(shared, "hash", "left_semi").drop("hash"), "shared-keys")
    wanted = rivals.where("not orphan").groupBy(F.col("place").alias("request")).agg(F.collect_list("key").alias("keys"))
    return rivals.join(first_come(wanted), "key").where("holder < place").select("_row").distinct()


def accept_rows(table: str, df: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """``df`` with the ``reason`` for which each row is set aside, NULL if it is loaded; ``accepted`` holds its parents."""
    for _, column, parent in (key for key in FOREIGN_KEYS if key[0] == table):
        known = accepted[parent].select(F.col(first_column(parent)).alias(column), F.lit(True).alias(f"_{column}_known"))
        df = df.join(known, column, "left")
    missing = [F.col(column).isNotNull() & F.col(f"_{column}_known").isNull() for child, column, _ in FOREIGN_KEYS if child == table]
    columns = [f.name for f in SCHEMAS[table].fields]
    # Rows that share a first column come in the order of their contents, however the files are divided.
    marked = materialize(df.select(
        *columns, F.monotonically_increasing_id().alias("_row"), (F.size(broken_rules(table)) > 0).alias("_failed"),
        reduce(Column.__or__, missing, F.lit(False)).alias("_orphan")), f"checked-{table}")
    place = F.struct(F.col(first_column(table)).alias("first"), F.xxhash64(*columns).alias("content"), "_row")
    taken = _taken_keys(marked.where("not _failed").select(
        "_row", place.alias("place"), F.col("_orphan").alias("orphan"), _unique_keys(table).alias("keys")))
    reason = (F.when(F.col("_failed"), CHECK_FAILED).when(F.col("_taken"), DUPLICATE_KEY).when(F.col("_orphan"), UNKNOWN_PARENT))
    return materialize(marked.join(taken.withColumn("_taken", F.lit(True)), "_row", "left").select(*columns, reason.alias("reason")),
                       f"settled-{table}")


def import_dump(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every stored table with the ``reason`` for which each of its rows is set aside, NULL for rows that are loaded."""
    settled, accepted = {}, {}
    for name in load_order():
        settled[name] = accept_rows(name, tables[name], accepted)
        accepted[name] = settled[name].where("reason is null").drop("reason")
    return settled


def import_counts(settled: dict[str, DataFrame]) -> DataFrame:
    """Per table, the rows loaded and those set aside for each reason."""
    parts = [df.agg(F.count_if(F.col("reason").isNull()).alias("loaded"),
                    *[F.count_if(F.col("reason") == r).alias(r.lower()) for r in REASONS])
             .select(F.lit(name).alias("table"), "*") for name, df in settled.items()]
    return reduce(DataFrame.unionByName, parts)


def import_dump_job(spark: SparkSession, source: str) -> DataFrame:
    """Load the stored tables of ``source`` under their rules; write the clean tables and the rows set aside."""
    settled = import_dump({name: load_table(spark, source, name) for name in STORED_TABLES})
    folder = new_work_dir(spark, "import")
    write_snapshot({name: df.where("reason is null").drop("reason") for name, df in settled.items()}, f"{folder}/tables")
    for name, df in settled.items():
        write_table(df.where("reason is not null").select(F.lit(name).alias("table"), "reason", *SCHEMAS[name].names),
                    f"{folder}/set-aside", name)
    return import_counts(settled)
