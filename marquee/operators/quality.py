"""Audits of the stored tables against the source schema's rules.

Plain Parquet enforces no NOT NULL, length, CHECK, unique or foreign-key
rule, so these jobs find the rows that break them.  Each table is scanned
once per audit: the row's violated rules are built as an array of column
expressions and exploded, unique keys are counted with one aggregation per
key (map-side combined, so a hot key costs nothing extra), and foreign keys are
anti-joins against the parent's key column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import SCHEMAS, STORED_TABLES, first_column
from marquee.sources.tables import load_table

# Columns that may be NULL.
NULLABLE = {("tickets", "code"), ("tickets", "list_price"), ("tickets", "paid_price"), ("tickets", "promo_id"),
            ("concession_sales", "code")}

# Text length limits in characters, per (table, column).
LENGTH_LIMITS = {
    ("employees", "username"): 50, ("employees", "name"): 100, ("rooms", "name"): 50, ("seat_types", "name"): 20,
    ("seats", "row_label"): 2, ("seats", "label"): 10, ("movies", "title"): 150, ("movies", "genre"): 50,
    ("promotions", "code"): 20, ("promotions", "kind"): 20, ("tickets", "code"): 20, ("concession_sales", "code"): 20,
    ("tickets", "buyer"): 100, ("concession_sales", "buyer"): 100, ("tickets", "status"): 20,
    ("products", "name"): 100,
}


def _checks(table: str) -> list[tuple[str, Column]]:
    c = F.col
    rules = {
        "employees": [("check:role", ~c("role").isin("admin", "cashier"))],
        "seat_types": [("check:base_price", c("base_price") < 0)],
        "products": [("check:price", c("price") < 0)],
        "concession_lines": [("check:unit_price", c("unit_price") < 0), ("check:quantity", c("quantity") <= 0)],
        "movies": [("check:duration_min", c("duration_min") <= 0)],
        "promotions": [("check:amount", c("amount") <= 0), ("check:kind", ~c("kind").isin("percent", "fixed")),
                       ("check:promo_dates", c("end_date") < c("start_date"))],
        "tickets": [("check:status", ~c("status").isin("sold", "cancelled"))],
    }
    return rules.get(table, [])


def broken_rules(table: str) -> Column:
    """The names of all rules that a row of ``table`` breaks."""
    found = []
    for f in SCHEMAS[table].fields:
        if (table, f.name) not in NULLABLE:
            found.append(F.when(F.col(f.name).isNull(), F.lit(f"not_null:{f.name}")))
        limit = LENGTH_LIMITS.get((table, f.name))
        if limit is not None:
            found.append(F.when(F.coalesce(F.length(f.name) > limit, F.lit(False)), F.lit(f"length:{f.name}")))
    for rule, broken in _checks(table):
        found.append(F.when(F.coalesce(broken, F.lit(False)), F.lit(rule)))
    return F.array_compact(F.array(*found))


def constraint_violations(table: str, df: DataFrame) -> DataFrame:
    """(table, row_id, rule) for every rule a row of ``table`` breaks."""
    return df.select(F.lit(table).alias("table"), F.col(first_column(table)).alias("row_id"),
                     F.explode(broken_rules(table)).alias("rule"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in STORED_TABLES:
        part = constraint_violations(name, tables[name])
        out = part if out is None else out.unionByName(part)
    return out


UNIQUE_KEYS = [(t, [first_column(t)], None) for t in STORED_TABLES] + [
    ("employees", ["username"], None), ("rooms", ["name"], None), ("seat_types", ["name"], None),
    ("seats", ["room_id", "row_label", "col_no"], None), ("shows", ["room_id", "show_date", "show_time"], None),
    ("promotions", ["code"], None), ("products", ["name"], None), ("tickets", ["code"], None),
    ("concession_sales", ["code"], None), ("tickets", ["show_id", "seat_id"], "sold"),
]


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, key_name, key_value, rows) for key values held by two or more rows; NULL parts never clash.

    Values are counted in their own columns and become text only if they clash.  With one text column for all keys, Spark
    would see equally partitioned parts and let each task hold the counts of every key at once.
    """
    out = None
    for table, cols, status in UNIQUE_KEYS:
        df = tables[table]
        if status is not None:
            df = df.filter(F.col("status") == status)
        df = df.filter(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)) if len(cols) > 1 \
            else df.filter(F.col(cols[0]).isNotNull())
        name = ",".join(cols) + (f":{status}" if status else "")
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        part = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 1)
                .select(F.lit(table).alias("table"), F.lit(name).alias("key_name"), value.alias("key_value"), "rows"))
        out = part if out is None else out.unionByName(part)
    return out


FOREIGN_KEYS = [
    ("seats", "room_id", "rooms"), ("seats", "seat_type_id", "seat_types"), ("shows", "movie_id", "movies"),
    ("shows", "room_id", "rooms"), ("tickets", "show_id", "shows"), ("tickets", "seat_id", "seats"),
    ("tickets", "employee_id", "employees"), ("tickets", "promo_id", "promotions"),
    ("concession_sales", "employee_id", "employees"), ("concession_lines", "sale_id", "concession_sales"),
    ("concession_lines", "product_id", "products"),
]


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(child, column, row_id, missing) for every non-NULL foreign key value with no parent row."""
    out = None
    for child, column, parent in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(first_column(parent)).alias("_parent_key"))
        part = (tables[child].filter(F.col(column).isNotNull())
                .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
                .select(F.lit(child).alias("child"), F.lit(column).alias("column"),
                        F.col(first_column(child)).alias("row_id"), F.col(column).alias("missing")))
        out = part if out is None else out.unionByName(part)
    return out


def _stored(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {n: load_table(spark, source, n) for n in STORED_TABLES}


def check_constraints_job(spark: SparkSession, source: str) -> DataFrame:
    return check_constraints(_stored(spark, source))


def check_unique_job(spark: SparkSession, source: str) -> DataFrame:
    return check_unique(_stored(spark, source))


def check_references_job(spark: SparkSession, source: str) -> DataFrame:
    return check_references(_stored(spark, source))


def _constraints_sql() -> str:
    parts = []
    for table in STORED_TABLES:
        key = first_column(table)
        for f in SCHEMAS[table].fields:
            if (table, f.name) not in NULLABLE:
                parts.append(f"SELECT '{table}' AS \"table\", {key} AS row_id, 'not_null:{f.name}' AS rule "
                             f"FROM {table} WHERE {f.name} IS NULL")
            limit = LENGTH_LIMITS.get((table, f.name))
            if limit is not None:
                parts.append(f"SELECT '{table}', {key}, 'length:{f.name}' FROM {table} WHERE length({f.name}) > {limit}")
    checks = [
        ("employees", "check:role", "role NOT IN ('admin', 'cashier')"),
        ("seat_types", "check:base_price", "base_price < 0"), ("products", "check:price", "price < 0"),
        ("concession_lines", "check:unit_price", "unit_price < 0"), ("concession_lines", "check:quantity", "quantity <= 0"),
        ("movies", "check:duration_min", "duration_min <= 0"), ("promotions", "check:amount", "amount <= 0"),
        ("promotions", "check:kind", "kind NOT IN ('percent', 'fixed')"),
        ("promotions", "check:promo_dates", "end_date < start_date"),
        ("tickets", "check:status", "status NOT IN ('sold', 'cancelled')"),
    ]
    for table, rule, cond in checks:
        parts.append(f"SELECT '{table}', {first_column(table)}, '{rule}' FROM {table} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for table, cols, status in UNIQUE_KEYS:
        name = ",".join(cols) + (f":{status}" if status else "")
        value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        where = " AND ".join([f"{c} IS NOT NULL" for c in cols] + ([f"status = '{status}'"] if status else []))
        parts.append(f"SELECT '{table}' AS \"table\", '{name}' AS key_name, {value} AS key_value, count(*) AS rows "
                     f"FROM {table} WHERE {where} GROUP BY {value} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _references_sql() -> str:
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        pk = first_column(parent)
        parts.append(f"SELECT '{child}' AS child, '{column}' AS \"column\", c.{first_column(child)} AS row_id, "
                     f"c.{column} AS missing FROM {child} c WHERE c.{column} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{column})")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _constraints_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_REFERENCES_SQL = _references_sql()
