"""WARC archives written and read as tables of record chunks.

Every page becomes a WARC 1.1 record.  A payload above ``CHUNK_BYTES`` is cut into numbered segments, each a
record of its own (``continuation``, as the format provides), so neither writing nor reading ever builds a
whole oversized record.  Reading gives back the chunk table (record, segment, data); the digest of a segmented
payload is carried along from chunk to chunk.

Records are written by Spark's text writer, whose line separator is the blank line that ends a record.  Each
begins with the archive's own identifier, a random value no payload can hold; reading splits at it, so one
archive file can be read by many tasks.

Equal payloads of at least ``least`` bytes are stored once: the page of the largest id is the ``response``, the
others are ``revisit`` records that name it.  A null payload is empty.  Rows that repeat that largest id are all
responses; a page without an id revisits one that has an id.
"""

from __future__ import annotations

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import new_work_dir
from marquee.sources.snapshots import materialize
from marquee.sources.tables import table_path

CHUNK_BYTES = 1 << 16
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a binary column, in upper case."""
    digits = F.upper(F.sha1(payload))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
                      for name, value in fields])


def write_archive(pages: DataFrame, folder: str, least: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files into the new ``folder``."""
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    target = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    base = pages.select(F.col("page_id").cast("long"), target.alias("url"), payload.alias("payload")) \
        .withColumn("size", F.length("payload")).withColumn("digest", payload_digest(F.col("payload")))
    # Only digests that repeat; written first, so that the payloads need no shuffle when these are few.
    repeated = materialize(
        base.where(F.col("size") >= least).groupBy("digest")
        .agg(F.count("digest").alias("n"), F.max("page_id").alias("first_page"), F.max_by("url", "page_id").alias("first_url"))
        .where("n > 1 and first_page is not null").drop("n"), "repeated-payloads")
    again = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    chunks = F.when(again, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("size") / chunk_bytes))).cast("int")
    rows = (base.join(repeated, "digest", "left").withColumn("again", again).withColumn("chunks", chunks)
            .withColumn("record", F.uuid()).withColumn("chunk", F.explode(F.sequence(F.lit(1), F.col("chunks")))))
    first, last = F.col("chunk") == 1, F.col("chunk") == F.col("chunks")
    split = F.col("chunks") > 1
    data = F.when(F.col("again"), F.lit("")).otherwise(
        F.when(split, F.expr(f"substring(payload, (chunk - 1) * {chunk_bytes} + 1, {chunk_bytes})"))
        .otherwise(F.col("payload")).cast("string"))
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                                  _lines(("Content-Length", F.col("size"))), F.lit("\r\n"))).otherwise(F.lit(""))
    urn = lambda record: F.concat(F.lit("<urn:uuid:"), record, F.lit(">"))
    header = F.concat(F.lit(f"WARC/1.1\r\nWARC-Archive-ID: {archive}\r\n"), _lines(
        ("WARC-Type", F.when(~first, "continuation").when(F.col("again"), "revisit").otherwise("response")),
        ("WARC-Record-ID", urn(F.when(first, F.col("record")).otherwise(F.uuid()))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Page-ID", F.col("page_id")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(F.col("again"), REVISIT)),
        ("WARC-Refers-To-Target-URI", F.when(F.col("again"), F.col("first_url"))),
        ("WARC-Refers-To-Page-ID", F.when(F.col("again"), F.col("first_page"))),
        ("WARC-Segment-Number", F.when(split, F.col("chunk"))),
        ("WARC-Segment-Origin-ID", F.when(~first, urn(F.col("record")))),
        ("WARC-Segment-Total-Length", F.when(split & last, F.col("size"))),
        ("Content-Type", F.when(first, "application/http; msgtype=response")),
        ("Content-Length", F.octet_length(http) + F.octet_length(data))))
    rows.select(F.concat(header, F.lit("\r\n"), http, data).alias("value")).write.option("lineSep", END).text(folder)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of an archive: record and segment, the record's fields, and the payload's bytes in ``data``."""
    name = "WARC-Archive-ID: "
    head = spark.read.text(folder).where(F.col("value").startswith(name)).head()
    if head is None:  # an archive without records has nothing to split
        pieces = spark.read.text(folder).limit(0)
    else:
        mark = head[0].rstrip("\r")
        pieces = spark.read.option("lineSep", f"{END}WARC/1.1\r\n{mark}\r\n").text(folder)
    field = lambda name: F.nullif(F.regexp_extract("header", f"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    kind = field("WARC-Type")
    rows = pieces.withColumn("header", F.substring_index("value", END, 1)).withColumn("kind", kind)
    both = F.when(F.col("kind") == "continuation", F.col("header")).otherwise(F.substring_index("value", END, 2))
    rows = rows.withColumn("skip", F.octet_length(both) + 4).withColumn(
        "http", F.when(F.col("kind") != "continuation", F.expr("substring(substring_index(value, '\r\n\r\n', 2), length(header) + 5)")))
    size = field("Content-Length").cast("int") - F.when(F.col("kind") == "continuation", 0).otherwise(F.octet_length("http") + 4)
    return rows.select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(0)).alias("segment"), "kind",
        field("WARC-Page-ID").cast("long").alias("page_id"), field("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.substring(field("WARC-Payload-Digest"), 6, 32).alias("digest"),
        F.regexp_extract("http", "Content-Length: ([0-9]+)", 1).try_cast("long").alias("payload_bytes"),
        F.substring(F.col("value").cast("binary"), F.col("skip") + 1, size).alias("data"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(record, found_bytes, found_digest) from chunks that arrive record by record, in segment order."""
    record, size, state = None, 0, hashlib.sha1()
    for batch in batches:
        out = []
        for name, data in zip(batch["record"], batch["data"], strict=True):
            if name != record:
                if record is not None:
                    out.append((record, size, b32encode(state.digest()).decode()))
                record, size, state = name, 0, hashlib.sha1()
            size += len(data)
            state.update(data)
        yield pd.DataFrame(out, columns=["record", "found_bytes", "found_digest"])
    if record is not None:
        yield pd.DataFrame([(record, size, b32encode(state.digest()).decode())], columns=["record", "found_bytes", "found_digest"])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page record, its payload checked against the digest in its header."""
    chunks = read_chunks(spark, folder)
    whole = chunks.where("segment = 0").withColumn("found_bytes", F.length("data").cast("long")) \
        .withColumn("found_digest", payload_digest(F.col("data")))
    long = chunks.where("segment > 0").select("record", "segment", "data").repartition("record") \
        .sortWithinPartitions("record", "segment").select("record", "data") \
        .mapInPandas(_digests, "record string, found_bytes long, found_digest string")
    fields = ["record", "kind", "page_id", "refers_to", "digest", "payload_bytes", "found_bytes", "found_digest"]
    rows = whole.select(fields).unionByName(chunks.where("segment = 1").drop("data").join(long, "record").select(fields))
    good = (F.col("kind") == "revisit") | ((F.col("digest") == F.col("found_digest")) & (F.col("payload_bytes") == F.col("found_bytes")))
    damaged = F.raise_error(F.concat(F.lit("damaged payload in record "), F.col("record"))).cast("string")
    return rows.withColumn("digest", F.when(good, F.col("digest")).otherwise(damaged)).drop("found_bytes", "found_digest")


def archive_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the pages table as WARC archives and report every record as read back from them."""
    folder = new_work_dir(spark, "warc")
    write_archive(spark.read.parquet(table_path(source, "pages")), folder)
    return read_records(spark, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to")
