"""Near-duplicate vectors against all pairs, and archives read back, on small made-up tables."""

from __future__ import annotations

import hashlib
from base64 import b32encode

import numpy as np

from marquee.llm import vectors, warc


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 64))
    near = np.concatenate([b + rng.standard_normal((8, 64)) * s for b, s in zip(base, np.linspace(0.02, 0.3, 60), strict=True)])
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near]))]
    odd = [(1000, None, 0), (1001, [0.0] * 64, 0), (1002, [float("nan")] * 64, 1), (1003, [None] * 64, 1), (1004, rows[0][1], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    x = np.array([r[1] for r in rows], np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels[None]) & ~np.eye(len(x), dtype=bool)
    least = np.arange(len(x))
    for _ in x:
        least = np.minimum(least, np.where(linked, least[None], len(x)).min(axis=1))
    want = {i: (int(linked[i].sum()), int(least[i])) for i in range(len(x))} | {r[0]: (0, r[0]) for r in odd}
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(frame).collect()}
    assert linked.sum() > 300 and got == want


def test_archive_gives_back_every_payload(spark, scratch):
    long = "é★ WARC/1.1\r\n\r\n" * 500
    pages = [(1, "http://a.example/x y", long), (2, "http://b.example/", long), (3, None, None), (4, "u", ""), (5, "u", "Content-Length: 1\r\n\r\n"),
             (None, "u", "alone"), (6, "u", long[1:])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(frame, f"{scratch}/archive", chunk_bytes=1000)
    assert warc.read_chunks(spark, f"{scratch}/archive").where("segment > 1").count() > 10
    got = {r.page_id: (r.payload_bytes, r.digest, r.kind, r.refers_to) for r in warc.read_records(spark, f"{scratch}/archive").collect()}
    again = {1: 2, 3: 4}
    assert got == {i: (len((h or "").encode()), b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                       "revisit" if i in again else "response", again.get(i)) for i, _, h in pages}
