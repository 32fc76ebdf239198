"""Composite jobs: JSON export of reports and receipts, and the nightly close.

The nightly close applies a request log to the stored tables in the order the
box office works (catalogue changes in one arrival order, staff, ticket sales
and cancellations in one arrival order, then concession sales), writes every resulting table into
one new snapshot folder, and computes the reports from that snapshot.  Each
step is one of the library's jobs, so the close is only their composition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import changes, concessions, ledger, reports
from marquee.operators.catalog_log import apply_catalog_changes
from marquee.schemas import STORED_TABLES, SCHEMAS
from marquee.session import new_work_dir
from marquee.sources.snapshots import export_json, materialize, read_back, snapshot_counts, write_snapshot
from marquee.sources.tables import load_table


def export_reports(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write revenue reports and sale receipts (items nested) as JSON lines; return (report, json) rows."""
    outputs = {
        "revenue_by_movie": reports.revenue_by_movie(tables["movies"], tables["shows"], tables["tickets"]),
        "revenue_by_room": reports.revenue_by_room(tables["rooms"], tables["shows"], tables["tickets"]),
        "ticket_revenue_by_day": reports.ticket_revenue_by_day(tables["tickets"]),
        "concession_revenue_by_day": reports.concession_revenue_by_day(tables["concession_sales"]),
        "sale_receipts": concessions.sale_receipts(tables["concession_sales"], tables["concession_lines"],
                                                   tables["products"], tables["employees"]),
    }
    parts = []
    for name, df in outputs.items():
        path = export_json(df, f"{folder}/{name}")
        parts.append(spark.read.text(path).select(F.lit(name).alias("report"), F.col("value").alias("json")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_json_job(spark: SparkSession, source: str) -> DataFrame:
    tables = {n: load_table(spark, source, n) for n in STORED_TABLES}
    return export_reports(spark, tables, new_work_dir(spark, "export-json"))


def nightly_close(spark: SparkSession, tables: dict[str, DataFrame], log: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Apply ``log`` to ``tables`` and write the new snapshot and reports under ``folder``."""
    t = dict(tables)
    cat = apply_catalog_changes(log, t["movies"], t["shows"], t["rooms"], t["promotions"], t["products"],
                                t["tickets"], t["concession_lines"], t["employees"])
    for n in ("movies", "shows", "promotions", "products", "tickets"):
        t[n] = materialize(cat[n], f"close-{n}")
    step = changes.register_employees(log, t["employees"])
    staff = materialize(step["employees"], "close-staff")
    step = changes.toggle_employees(log, staff)
    staff_after = materialize(step["employees"], "close-staff")
    # Sales are authorised against the staff as they stood when the day began.
    sold = ledger.replay_seat_ledger(log, t["tickets"], t["shows"], t["seats"], t["seat_types"], t["promotions"],
                                     t["employees"], known_tickets=tables["tickets"])
    t["tickets"] = materialize(sold["tickets"], "close-tickets")
    conc = concessions.sell_concessions(log, t["products"], t["employees"], t["concession_sales"],
                                        t["concession_lines"])
    t["concession_sales"] = conc["concession_sales"]
    t["concession_lines"] = conc["concession_lines"]
    t["employees"] = staff_after
    snapshot = f"{folder}/snapshot"
    write_snapshot({n: t[n].select([f.name for f in SCHEMAS[n].fields]) for n in STORED_TABLES}, snapshot)
    written = {n: read_back(spark, snapshot, n) for n in STORED_TABLES}
    exported = export_reports(spark, written, f"{folder}/reports")
    return {"tables": written, "counts": snapshot_counts(spark, snapshot, STORED_TABLES), "reports": exported,
            "kpis": reports.summary_kpis(
                reports.revenue_by_movie(written["movies"], written["shows"], written["tickets"]),
                reports.concession_revenue_by_day(written["concession_sales"]))}


def nightly_close_job(spark: SparkSession, source: str) -> DataFrame:
    """Apply the whole request log of ``source`` and report the rows of every table in the new snapshot."""
    tables = {n: load_table(spark, source, n) for n in STORED_TABLES}
    log = load_table(spark, source, "pos_commands")
    out = nightly_close(spark, tables, log, new_work_dir(spark, "nightly-close"))
    return out["counts"]
