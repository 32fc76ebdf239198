"""Catalogue listings: movies, rooms, products, promotions, staff and the show schedule.

Listings rank rows with :func:`marquee.functions.ranking.with_position`, so
the order is computed by a range-partitioned sort rather than in one task.
Text orders by Unicode code point (Spark's binary collation), ties by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.money import pesos, percent_label
from marquee.functions.ranking import with_position
from marquee.sources.tables import load_table, load_tables


def list_movies(movies: DataFrame) -> DataFrame:
    """All movie columns, ranked by title as stored, ties by id."""
    return with_position(movies, [F.col("title").asc(), F.col("movie_id").asc()]).select(
        "movie_id", "title", "duration_min", "genre", "synopsis", "image_url", "position")


def list_rooms(rooms: DataFrame) -> DataFrame:
    return with_position(rooms, [F.col("name").asc(), F.col("room_id").asc()]).select(
        "room_id", "name", "layout", "position")


def list_products(products: DataFrame) -> DataFrame:
    return with_position(products, [F.col("name").asc(), F.col("product_id").asc()]).select(
        "product_id", "name", "price", "image_url", "position")


def list_employees(employees: DataFrame) -> DataFrame:
    """Staff without credentials, ranked by name."""
    return with_position(employees, [F.col("name").asc(), F.col("employee_id").asc()]).select(
        "employee_id", "username", "name", "role", "active", "position")


def list_promotions(promotions: DataFrame) -> DataFrame:
    """Every promotion by code with display labels for kind, value, date range and state."""
    kind = F.col("kind")
    labelled = promotions.select(
        "promo_id", "code", "description",
        # Display names of the two promotion kinds.
        F.when(kind == "percent", F.lit("Porcentaje")).when(kind == "fixed", F.lit("Monto Fijo")).alias("kind_label"),
        F.when(kind == "percent", percent_label(F.col("amount"))).otherwise(pesos(F.col("amount"))).alias("value_label"),
        F.concat(F.date_format("start_date", "yyyy-MM-dd"), F.lit(" al "), F.date_format("end_date", "yyyy-MM-dd")).alias("range_label"),
        # Display names of the active flag.
        F.when(F.col("active"), F.lit("Activa")).otherwise(F.lit("Inactiva")).alias("state_label"),
    )
    return with_position(labelled, [F.col("code").asc(), F.col("promo_id").asc()])


def show_listing(shows: DataFrame, movies: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every show whose movie and room exist, with title, duration, image and room name, by date then time."""
    joined = (
        shows.join(movies.select("movie_id", "title", "duration_min", "image_url"), "movie_id")
        .join(rooms.select("room_id", F.col("name").alias("room_name")), "room_id")
        .select("show_id", "show_date", "show_time", "movie_id", "title", "duration_min", "image_url",
                "room_id", "room_name")
    )
    return with_position(joined, [F.col("show_date").asc(), F.col("show_time").asc(), F.col("show_id").asc()])


def list_movies_job(spark: SparkSession, source: str) -> DataFrame:
    return list_movies(load_table(spark, source, "movies"))


def list_rooms_job(spark: SparkSession, source: str) -> DataFrame:
    return list_rooms(load_table(spark, source, "rooms"))


def list_products_job(spark: SparkSession, source: str) -> DataFrame:
    return list_products(load_table(spark, source, "products"))


def list_employees_job(spark: SparkSession, source: str) -> DataFrame:
    return list_employees(load_table(spark, source, "employees"))


def list_promotions_job(spark: SparkSession, source: str) -> DataFrame:
    return list_promotions(load_table(spark, source, "promotions"))


def show_listing_job(spark: SparkSession, source: str) -> DataFrame:
    return show_listing(*load_tables(spark, source, "shows", "movies", "rooms"))


LIST_MOVIES_SQL = """
SELECT movie_id, title, duration_min, genre, synopsis, image_url,
       CAST(row_number() OVER (ORDER BY title COLLATE "binary", movie_id) AS INTEGER) AS position FROM movies
"""
LIST_ROOMS_SQL = """
SELECT room_id, name, layout, CAST(row_number() OVER (ORDER BY name COLLATE "binary", room_id) AS INTEGER) AS position FROM rooms
"""
LIST_PRODUCTS_SQL = """
SELECT product_id, name, price, image_url,
       CAST(row_number() OVER (ORDER BY name COLLATE "binary", product_id) AS INTEGER) AS position FROM products
"""
LIST_EMPLOYEES_SQL = """
SELECT employee_id, username, name, role, active,
       CAST(row_number() OVER (ORDER BY name COLLATE "binary", employee_id) AS INTEGER) AS position FROM employees
"""
SHOW_LISTING_SQL = """
SELECT s.show_id, s.show_date, s.show_time, s.movie_id, m.title, m.duration_min, m.image_url, s.room_id,
       r.name AS room_name,
       CAST(row_number() OVER (ORDER BY s.show_date, s.show_time COLLATE "binary", s.show_id) AS INTEGER) AS position
FROM shows s JOIN movies m ON m.movie_id = s.movie_id JOIN rooms r ON r.room_id = s.room_id
"""
