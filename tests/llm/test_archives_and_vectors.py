"""Web archives by round trip, vector search by brute force; rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lavoura.llm import vectors, warc
from lavoura.session import scratch_folder


def test_archives_round_trip_in_segments(spark):
    long = "<p>é long page</p>\r\n\r\nWARC/1.1\r\n" * 4000
    pages = [(1, "http://a.example/é x", long), (2, None, ""), (3, "u", None), (4, "u", long), (5, "u", "short")]
    folder = scratch_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, segment_bytes=50_000)
    rows = {row.record_id: row for row in warc.read_payloads(spark, folder).collect()}
    assert {name: row.record_type for name, row in rows.items()} == {
        "urn:page:1": "response", "urn:page:2": "response", "urn:page:3": "revisit", "urn:page:4": "revisit", "urn:page:5": "response"}
    assert bytes(rows["urn:page:1"].payload) == long.encode() and rows["urn:page:1"].complete
    assert rows["urn:page:4"].refers_to == "urn:page:1"
    assert rows["urn:page:4"].declared_digest == rows["urn:page:1"].payload_digest


def test_broken_records_are_reported():
    """A deliberately shortened record."""
    record = next(warc.page_records(1, None, b"x" * 100, None, "2024-01-01T00:00:00Z"))
    with pytest.raises(ValueError):
        list(warc.parse_archive(record[:-10]))
    with pytest.raises(ValueError):
        warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nff\r\nshort\r\n")


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 4)
    monkeypatch.setattr(vectors, "CANDIDATE_BLOCK", 16)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 5) / 256]) for i in range(60)]
    rows += [(60, None), (61, [None, 1.0]), (62, [float("nan")]), (63, [float("inf")]), (64, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    weights = table.select("vec_id", vectors.whole_weights(F.col("embedding")).alias("weights")).where("weights is not null")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vectors.nearest(weights.where("vec_id % 10 = 0"), weights).collect()}
    whole = {i: [int(np.floor(256 * x)) for x in row] for i, row in rows if i < 60 or i == 64}
    for query in range(0, 60, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], row)), i) for i, row in whole.items() if i != query)
        assert [got[query, rank] for rank in range(1, 6)] == [(i, -score) for score, i in scores[:5]]
    assert vectors.nearest(weights.limit(0), weights).count() == 0


def test_blocks_travel_in_small_integers_and_are_searched_in_tiles(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i % 90, [int(x) for x in rng.integers(-128, 128, 20)]) for i in range(100)]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    assert len(vectors.blocks(table, 1).first().vectors) == 100 * 20
    whole = sorted(vectors.nearest(table.where("vec_id % 10 = 0"), table).collect())
    monkeypatch.setattr(vectors, "TILE", (3, 7))
    assert sorted(vectors.nearest(table.where("vec_id % 10 = 0"), table).collect()) == whole
    assert len(whole) == 9 * 5


def test_items_with_several_vectors_have_one_rank(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (0, [0, 1])] + [(i, [10 - i, 0]) for i in range(1, 9) for _ in range(3)] + [(9, [0, 8]), (9, [0, 2])]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    got = vectors.nearest(table.where("vec_id = 0"), table).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in got] == [(1, 9), (2, 8), (9, 8), (3, 7), (4, 6)]
