"""Typed access to raw JSON request payloads.

Payloads are parsed once into Spark's VARIANT type, which keeps the JSON type
of every value, so a quoted ``"2"`` can be told apart from the number ``2`` and
a boolean from the text ``"true"`` without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(col: Column) -> Column:
    """The payload as a VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(col)


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT value: OBJECT..., ARRAY..., STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return json_type(v).startswith("ARRAY")


def field(v: Column, name: str) -> Column:
    """A field of a JSON object as a VARIANT; NULL when absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def field_type(v: Column, name: str) -> Column:
    """JSON type of a field, NULL when the field is absent, VOID when it is JSON null."""
    return json_type(field(v, name))


def as_text(v: Column) -> Column:
    """The value as text: strings unquoted, other values in JSON form; NULL for JSON null."""
    return F.when(F.is_variant_null(v), F.lit(None).cast("string")).otherwise(F.variant_get(v, "$", "string"))


def is_integer_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")


def is_number_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def strict_integer(v: Column, sql_type: str = "bigint") -> Column:
    """A JSON integer, or text holding exactly an integer (surrounding spaces allowed); else NULL."""
    t = json_type(v)
    text = as_text(v)
    from_number = F.when(is_integer_type(t), F.try_variant_get(v, "$", sql_type))
    from_text = F.when((t == "STRING") & text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast(sql_type))
    return F.coalesce(from_number, from_text)


def leading_integer(v: Column, sql_type: str = "bigint") -> Column:
    """A JSON integer, or the integer a text starts with (``"95min"`` gives 95); else NULL."""
    t = json_type(v)
    text = as_text(v)
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1)
    from_number = F.when(is_integer_type(t), F.try_variant_get(v, "$", sql_type))
    from_text = F.when((t == "STRING") & (digits != ""), digits.try_cast(sql_type))
    return F.coalesce(from_number, from_text)


def leading_number(v: Column, sql_type: str = "decimal(12,2)") -> Column:
    """A JSON number, or the number a text starts with (``"-500"`` gives -500); else NULL."""
    t = json_type(v)
    text = as_text(v)
    digits = F.regexp_extract(text, r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", 1)
    from_number = F.when(is_number_type(t), F.try_variant_get(v, "$", sql_type))
    from_text = F.when((t == "STRING") & (digits != ""), digits.try_cast(sql_type))
    return F.coalesce(from_number, from_text)


def as_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``; NULL when the value is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def all_objects(arr: Column) -> Column:
    """True when every element of an ``array<variant>`` is a JSON object."""
    return F.forall(arr, lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False)))
