"""Reports for running the house: sales per employee and day, refunds per show, and busy hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import MONEY_SUM
from marquee.sources.tables import load_tables


def staff_sales(tickets: DataFrame, sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee and day: tickets still sold and snack sales, with their revenue."""
    none = F.lit(0).cast("bigint")
    sold = tickets.where("status = 'sold'").groupBy("employee_id", F.to_date("issued_at").alias("day")).agg(
        F.count(F.lit(1)).alias("t"), F.sum("paid_price").cast(MONEY_SUM).alias("tr")).select(
        "employee_id", "day", "t", "tr", none.alias("c"), F.lit(0).cast(MONEY_SUM).alias("cr"))
    snacks = sales.groupBy("employee_id", F.to_date("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("total").cast(MONEY_SUM).alias("cr")).select(
        "employee_id", "day", none.alias("t"), F.lit(0).cast(MONEY_SUM).alias("tr"), "c", "cr")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    days = sold.unionByName(snacks).groupBy("employee_id", "day").agg(
        F.sum("t").alias("tickets_sold"), money("tr").alias("ticket_revenue"),
        F.sum("c").alias("concession_sales"), money("cr").alias("concession_revenue"))
    names = employees.groupBy("employee_id").agg(F.min("name").alias("name"))
    return days.join(names, "employee_id", "left").select(
        "employee_id", "name", "day", "tickets_sold", "ticket_revenue", "concession_sales", "concession_revenue")


def refund_exposure(tickets: DataFrame) -> DataFrame:
    """Per show and issue day: cancelled tickets and the revenue they took out of that day."""
    return tickets.where("status = 'cancelled'").groupBy("show_id", F.to_date("issued_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tickets_cancelled"),
        F.coalesce(F.sum("paid_price"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def hourly_box_office(shows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per weekday (1 is Monday) and hour at which shows start: the tickets sold for them."""
    sold = tickets.where("status = 'sold'").groupBy("show_id").agg(F.count(F.lit(1)).alias("n"))
    return (shows.select("show_id", (F.weekday("show_date") + 1).alias("weekday"),
                         F.substring("show_time", 1, 2).cast("int").alias("hour"))
            .join(sold, "show_id", "left").groupBy("weekday", "hour")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tickets_sold")))


def staff_sales_job(spark: SparkSession, source: str) -> DataFrame:
    return staff_sales(*load_tables(spark, source, "tickets", "concession_sales", "employees"))


def refund_exposure_job(spark: SparkSession, source: str) -> DataFrame:
    return refund_exposure(*load_tables(spark, source, "tickets"))


def hourly_box_office_job(spark: SparkSession, source: str) -> DataFrame:
    return hourly_box_office(*load_tables(spark, source, "shows", "tickets"))


STAFF_SALES_SQL = """
WITH d AS (
  SELECT employee_id, CAST(issued_at AS DATE) AS day, 1 AS t, paid_price AS tr, 0 AS c, 0 AS cr FROM tickets WHERE status = 'sold'
  UNION ALL SELECT employee_id, CAST(sold_at AS DATE), 0, 0, 1, total FROM concession_sales)
SELECT d.employee_id, (SELECT min(name) FROM employees e WHERE e.employee_id = d.employee_id) AS name, day,
       CAST(sum(t) AS BIGINT) AS tickets_sold, CAST(coalesce(sum(tr), 0) AS DECIMAL(20,2)) AS ticket_revenue,
       CAST(sum(c) AS BIGINT) AS concession_sales, CAST(coalesce(sum(cr), 0) AS DECIMAL(20,2)) AS concession_revenue
FROM d GROUP BY d.employee_id, day
"""

REFUND_EXPOSURE_SQL = """
SELECT show_id, CAST(issued_at AS DATE) AS day, count(*) AS tickets_cancelled,
       CAST(coalesce(sum(paid_price), 0) AS DECIMAL(20,2)) AS revenue
FROM tickets WHERE status = 'cancelled' GROUP BY 1, 2
"""

HOURLY_BOX_OFFICE_SQL = """
SELECT CAST(isodow(s.show_date) AS INT) AS weekday, CAST(substr(s.show_time, 1, 2) AS INT) AS hour,
       count(t.ticket_id) AS tickets_sold
FROM shows s LEFT JOIN tickets t ON t.show_id = s.show_id AND t.status = 'sold' GROUP BY 1, 2
"""
