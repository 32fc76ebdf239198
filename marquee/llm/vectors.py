"""Near-duplicate embeddings by counting collisions on many one-dimensional projections.

Unit vectors are projected on orthonormal directions.  Two vectors of cosine ``c`` lie ``sqrt(2 - 2c)``
apart, so the squared differences of all their projections add up to at most ``2 - 2c``; hence at most
``(2 - 2c) / WINDOW**2`` projections can differ by more than ``WINDOW``.  A pair is a candidate when it
collides (differs by at most ``WINDOW``) on all but that many projections: this count loses no pair.
Candidates are then verified in double precision.

Each label's vectors are sorted by the first projection and cut into blocks of about ``BLOCK`` rows.  Two
blocks meet in one task only if their ranges come within reach of a link, so the work splits into many
equal units however large a label is.  A unit returns each vector's number of links and the edges of a
spanning forest, never all its pairs.

Vectors that are null, zero, or hold null or non-finite components link with nothing, as do those without
a label.  Rows that repeat a ``vec_id`` are each returned and do not count as links of one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.linking import components
from marquee.sources.snapshots import materialize
from marquee.sources.tables import table_path

WINDOW = 0.07
BLOCK = 2048
MOST_PROJECTIONS = 48


def _directions(size: int) -> np.ndarray:
    """Orthonormal directions, the same in every task."""
    q, _ = np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))
    return q


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row number, id, label, place on the first projection (null if the vector is unusable) and unit vector."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        units, places = [], []
        for vector in batch.column(2).to_pylist():
            v = None if not vector or None in vector else np.array(vector, np.float64)
            norm = 0.0 if v is None or not np.isfinite(v).all() else np.abs(v).max()
            if norm:
                v = v / norm  # against overflow and underflow of the squares
                v = v / np.sqrt(v @ v)
            units.append(v if norm else None)
            places.append(float(v @ _first(len(v))) if norm else None)
        n = len(units)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(row, row + n)), batch.column(0), batch.column(1), pa.array(places, pa.float64()),
             pa.array(units, pa.list_(pa.float64()))], ["row", "vec_id", "label", "place", "unit"])
        row += n


_FIRST: dict[int, np.ndarray] = {}


def _first(size: int) -> np.ndarray:
    if size not in _FIRST:
        _FIRST[size] = _directions(size)[:, 0]
    return _FIRST[size]


def _collisions(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that collide on enough projections."""
    reach = 2 - 2 * cosine + 1e-9
    px, py = (np.ascontiguousarray((z @ _directions(z.shape[1])[:, :MOST_PROJECTIONS]).T.astype(np.float32)) for z in (x, y))
    allowed = int(reach / WINDOW ** 2)
    missed = np.zeros((len(x), len(y)), np.int8)
    for a, b in zip(px, py, strict=True):
        missed += np.abs(a[:, None] - b[None, :]) > WINDOW + 1e-5
    return np.nonzero(missed <= allowed)


def _compare(cosine: float):
    def unit(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the two blocks of one unit (or within one block), as counts and forest edges."""
        first = group["side"].to_numpy() == 0
        rows, ids = group["row"].to_numpy(), group["vec_id"].to_numpy(np.float64, na_value=np.nan)
        sizes = group["unit"].map(len).to_numpy()
        degree, parent = np.zeros(len(group), np.int64), np.arange(len(group))
        keys = group["vec_id"].fillna(-1).to_numpy(np.int64)
        within = not (~first).any()
        joined = []

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for size in np.unique(sizes):
            a = np.flatnonzero(first & (sizes == size))
            b = a if within else np.flatnonzero(~first & (sizes == size))
            if not len(a) or not len(b):
                continue
            x, y = (np.stack(group["unit"].to_numpy()[i]).astype(np.float64) for i in (a, b))
            for begin in range(0, len(a), 512):
                i, j = _collisions(x[begin:begin + 512], y, cosine)
                i += begin
                if within:
                    i, j = i[i < j], j[i < j]
                near = np.concatenate([np.einsum("ij,ij->i", x[i[k:k + 65536]], y[j[k:k + 65536]]) >= cosine
                                       for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
                i, j = a[i[near]], b[j[near]]
                other = (keys[i] != keys[j]) | np.isnan(ids[i])
                i, j = i[other], j[other]
                degree += np.bincount(i, minlength=len(group)) + np.bincount(j, minlength=len(group))
                for p, q in zip(i.tolist(), j.tolist(), strict=True):
                    p, q = root(p), root(q)
                    if p != q:
                        parent[max(p, q)] = min(p, q)
                        joined.append((max(p, q), min(p, q)))
        linked = np.flatnonzero(degree)
        edges = np.array(joined, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": np.concatenate([rows[linked], rows[edges[:, 0]]]),
                             "b": pd.array([None] * len(linked) + rows[edges[:, 1]].tolist(), "Int64"),
                             "links": np.concatenate([degree[linked], np.zeros(len(edges), np.int64)])})

    return unit


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept``."""
    rows = materialize(
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
        .mapInArrow(_usable, "row long, vec_id long, label string, place double, unit array<double>"), "unit-vectors")
    usable = rows.where("place is not null and label is not null")
    # Places of unit vectors are spread alike at every size, so fixed-width cells give even blocks; each cell is
    # then dealt out to as many blocks as it has thousands of rows.
    reach = (2 - 2 * cosine) ** 0.5 + 1e-6
    cells = usable.withColumn("cell", F.floor(F.col("place") / reach))
    blocks = (cells.groupBy("label", "cell").agg(F.count("row").alias("n"))
              .withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int")))
    blocks = materialize(blocks, "vector-blocks")
    placed = (cells.join(blocks.select("label", "cell", "parts"), ["label", "cell"])
              .withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")))
    parts = blocks.select("label", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # A link spans less than one cell width, so a block meets its own cell and the next one.
    near = parts.select("label", F.explode(F.array(F.col("cell"), F.col("cell") - 1)).alias("cell"),
                        F.col("cell").alias("cell_2"), F.col("part").alias("part_2"))
    units = (parts.join(near, ["label", "cell"]).where("cell < cell_2 or part <= part_2")
             .withColumn("unit_id", F.concat_ws("/", "label", "cell", "part", "cell_2", "part_2")))
    same = F.expr("cell = cell_2 and part = part_2")
    units = materialize(units.select(
        "label", "unit_id", F.explode(F.when(same, F.array(F.struct(F.col("cell"), F.col("part"), F.lit(0).alias("side"))))
                                      .otherwise(F.array(F.struct(F.col("cell"), F.col("part"), F.lit(0).alias("side")),
                                                         F.struct(F.col("cell_2").alias("cell"), F.col("part_2").alias("part"),
                                                                  F.lit(1).alias("side"))))).alias("block"))
        .select("label", "unit_id", "block.*"), "vector-units")
    found = materialize(
        placed.join(units, ["label", "cell", "part"]).select("unit_id", "side", "row", "vec_id", "unit")
        .groupBy("unit_id").applyInPandas(_compare(cosine), "a long, b long, links long"), "vector-links")
    links = found.where("b is null").groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("n_links"))
    groups = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "row")
    # Rows of one vec_id count as one vertex of the link graph.
    least = (rows.select("row", "vec_id").join(groups, "row").groupBy("component").agg(F.min("vec_id").alias("component_id")))
    return (rows.select("row", "vec_id").join(links, "row", "left").join(groups, "row", "left").join(least, "component", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_vectors_job(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate vectors of the embeddings table among those of equal label."""
    return near_vectors(spark.read.parquet(table_path(source, "embeddings")))
