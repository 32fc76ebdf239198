"""Cases at the edge of number ranges and code spaces; all rows are made up for the test."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import ledger
from marquee.operators.keys import CodeSpaceExhausted, assign_codes
from marquee.sources.tables import SchemaMismatch, load_tables

LARGE = 2 ** 53 + 1


def test_large_seat_ids_stay_apart(spark):
    requests = spark.createDataFrame([(1, 1, [LARGE], None), (2, 1, [LARGE - 1], None), (4, 1, [LARGE], None)],
                                     "seq long, show_id long, seats array<long>, static_reason string")
    sold = spark.createDataFrame([(1, LARGE)], "show_id long, seat_id long")
    cancels = spark.createDataFrame([(3, 1, LARGE)], "seq long, show_id long, seat_id long")
    found = {r.seq: r.seat_reason for r in ledger.settle_seats(requests, sold, cancels).collect()}
    assert found == {1: "SEAT_TAKEN", 2: None, 4: None}


def test_codes_are_given_until_the_space_is_full(spark):
    held = spark.createDataFrame(pd.DataFrame({"code": ["T-0", "T-7"]}))
    rows = spark.range(14).withColumnRenamed("id", "key")
    codes = {r.code for r in assign_codes(rows, ["key"], held, "T-", 1, "test").collect()}
    assert codes == {f"T-{i:X}" for i in range(16)} - {"T-0", "T-7"}
    with pytest.raises(CodeSpaceExhausted):
        assign_codes(spark.range(15).withColumnRenamed("id", "key"), ["key"], held, "T-", 1, "test")


def test_every_file_of_a_table_is_checked(spark, sf0001, scratch):
    rooms = load_tables(spark, sf0001, "rooms")[0]
    rooms.write.parquet(f"{scratch}/rooms.parquet")
    assert load_tables(spark, scratch, "rooms", verify=True)[0].count() == rooms.count()
    rooms.withColumn("name", F.lit(7)).write.mode("append").parquet(f"{scratch}/rooms.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, scratch, "rooms", verify=True)
