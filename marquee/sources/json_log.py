"""The request log as files of JSON lines, one request per line as the point-of-sale service sends it.

A line counts as malformed unless it is one JSON object whose fields have the declared types; it is then
kept whole instead of being dropped or half read.  Fields left out are NULL, unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import SCHEMAS
from marquee.session import new_work_dir

LOG = SCHEMAS["pos_commands"]
_BAD = "_bad"


def read_json_log(spark: SparkSession, path: str) -> DataFrame:
    """``malformed``, ``line`` (the whole line if malformed) and the request log's columns (NULL if malformed), per line."""
    schema = T.StructType([*LOG.fields, T.StructField(_BAD, T.StringType())])
    texts = "|".join(f.name for f in LOG.fields if isinstance(f.dataType, T.StringType))
    # In brackets, a line is an array of one object only if nothing follows the object.
    whole = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))
    lines = spark.read.text(path).select(
        "value", F.from_json("value", schema, {"columnNameOfCorruptRecord": _BAD}).alias("r"),
        F.when(F.try_variant_get(whole, "$[1]", "variant").isNull(),
               F.schema_of_variant(F.try_variant_get(whole, "$[0]", "variant"))).alias("found"))
    # Left to itself, the reader takes numbers for text.
    sound = (F.col("r").isNotNull() & F.col(f"r.{_BAD}").isNull() & F.col("found").startswith("OBJECT<")
             & ~F.col("found").rlike(rf"[<\s]({texts}): (?!STRING|VOID)"))
    marked = lines.withColumn("malformed", ~F.coalesce(sound, F.lit(False)))
    return marked.select("malformed", F.when(F.col("malformed"), F.col("value")).alias("line"),
                         *[F.when(~F.col("malformed"), F.col(f"r.{f.name}")).alias(f.name) for f in LOG.fields])


def quarantine(spark: SparkSession, log: DataFrame) -> str:
    """Write the malformed lines of ``log`` unchanged to a new folder and return it."""
    folder = f"{new_work_dir(spark, 'json-log')}/malformed.parquet"
    log.where("malformed").select("line").write.parquet(folder)
    return folder
