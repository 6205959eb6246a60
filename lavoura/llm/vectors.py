"""Exact nearest vectors by integer inner product, term at a time.

Vectors are treated as sparse rows of (dimension, weight). For a block of queries and a block
of candidates, each dimension's postings are scattered, times the queries' weights, into a
dense array of scores; partition selection keeps the best of the block, and the blocks'
winners are merged per query. Nothing is approximated and no vector is left out.

All pairs of blocks are compared, so every block is sent once for each block of the other
side. Blocks are large and hold the smallest integers that fit, which keeps that traffic low;
a task works through a pair in tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.llm.words import bound_batches, read

TOP = 5
SCALE = 256
QUERY_EVERY = 50
# Most vectors of a block. Small tables have smaller blocks of candidates, to occupy all cores.
QUERY_BLOCK = 32_768
CANDIDATE_BLOCK = 131_072
LEAST_BLOCK = 2048
# Queries and candidates whose scores a task holds at once.
TILE = 512, 8192


def whole_weights(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; null where the vector or a component isn't a finite number."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Vectors (vec_id, weights) gathered into blocks (block, ids, vectors, width, kind).

    vectors holds a block's dense matrix of the given width, in the smallest integer type (kind) that fits.
    """

    def pack(table: pa.Table) -> pa.Table:
        dense = _matrix(table.column("weights").combine_chunks())
        kind = np.result_type(np.min_scalar_type(dense.min(initial=-1)), np.min_scalar_type(-dense.max(initial=0) - 1))
        return pa.table({
            "block": table.column("block")[:1], "ids": [table.column("vec_id").to_numpy().astype(np.int64).tobytes()],
            "vectors": [dense.astype(kind).tobytes()], "width": pa.array([dense.shape[1]], pa.int32()), "kind": [kind.str]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    return vectors.where("vec_id IS NOT NULL").select(block.alias("block"), F.col("vec_id").cast("long"), "weights").groupBy("block").applyInArrow(
        pack, "block int, ids binary, vectors binary, width int, kind string")


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Dense rows as wide as the longest vector; those with fewer dimensions have weight 0 in the rest."""
    ends = np.asarray(lists.offsets)
    lengths = np.diff(ends)
    dense = np.zeros((len(lists), lengths.max(initial=0)), np.int64)
    dense[np.arange(dense.shape[1]) < lengths[:, None]] = np.asarray(lists.values)[ends[0]:ends[-1]]
    return dense


def block_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, one dimension's postings after the other."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for weights, postings in zip(queries.T, candidates.T):
        asked, listed = np.flatnonzero(weights), np.flatnonzero(postings)
        if len(asked) == len(queries) and len(listed) == len(candidates):
            scores += weights[:, None] * postings
        elif len(asked) and len(listed):
            scores[np.ix_(asked, listed)] += weights[asked, None] * postings[listed]
    return scores


def best_of_block(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> Iterator[tuple]:
    """(query_id, vec_id, score) of each query's best other ids by their best row, ties to the smaller vec_id."""
    for query_id, row in zip(query_ids, scores):
        others = np.flatnonzero(ids != query_id)
        row, names = row[others], ids[others]
        wanted, best = min(top, len(row)), {}
        while len(best) < top and wanted:
            worst = np.partition(row, len(row) - wanted)[len(row) - wanted]
            found = np.flatnonzero(row >= worst)
            for at in found[np.lexsort((names[found], -row[found]))]:
                best.setdefault(names[at], row[at])
            # Rows that share an id leave fewer ids than rows.
            wanted = min(2 * wanted, len(row)) if wanted < len(row) else 0
        for vec_id, score in list(best.items())[:top]:
            yield query_id, vec_id, score


def best_of_tiles(found: list[tuple], top: int) -> np.ndarray:
    """Columns query_id, vec_id, score of each query's best ids among those found in several tiles."""
    query_ids, ids, scores = np.array(found, np.int64).reshape(-1, 3).T
    order = np.lexsort((-scores, ids, query_ids))
    query_ids, ids, scores = query_ids[order], ids[order], scores[order]
    first = np.ones(len(ids), bool)
    first[1:] = (query_ids[1:] != query_ids[:-1]) | (ids[1:] != ids[:-1])
    query_ids, ids, scores = query_ids[first], ids[first], scores[first]
    order = np.lexsort((ids, -scores, query_ids))
    query_ids = query_ids[order]
    kept = np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < top
    return np.stack([query_ids, ids[order], scores[order]])[:, kept]


def nearest(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """Each query's top candidates from (vec_id, weights), as (query_id, rank, vec_id, score).

    Every block of queries meets every block of candidates under a key of its own, so the
    work is spread evenly however many queries there are, and a task holds one pair at a time.
    Candidates with the query's own vec_id are passed over. Rows that share a vec_id are one
    item with several vectors: two items score as their best pair of vectors does, and each
    candidate item has one rank.
    """
    spark = queries.sparkSession
    bound_batches(spark)
    query_rows, candidate_rows = queries.count(), candidates.count()
    wanted = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    query_blocks = max(1, -(-query_rows // QUERY_BLOCK))
    candidate_blocks = max(1, -(-candidate_rows // CANDIDATE_BLOCK), min(-(-candidate_rows // LEAST_BLOCK), wanted))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = blocks(queries, query_blocks).select(
        F.col("block").alias("q"), every(candidate_blocks).alias("c"), F.struct("ids", "vectors", "width", "kind").alias("asked"))
    listed = blocks(candidates, candidate_blocks).select(
        F.col("block").alias("c"), every(query_blocks).alias("q"), F.struct("ids", "vectors", "width", "kind").alias("listed"))
    # Pairs take long for their size, so they are dealt by number; no side is gathered for a broadcast.
    tasks = min(query_blocks * candidate_blocks, 10_000)
    joined = asked.repartition(tasks, "q", "c").join(listed.repartition(tasks, "q", "c").hint("merge"), ["q", "c"])

    def side(block: dict) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(block["ids"], np.int64)
        return ids, np.frombuffer(block["vectors"], block["kind"]).reshape(len(ids), block["width"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked_, listed_ in zip(batch.column("asked"), batch.column("listed")):
                (query_ids, weights), (ids, postings) = side(asked_.as_py()), side(listed_.as_py())
                for start in range(0, len(query_ids), TILE[0]):
                    some, found = slice(start, start + TILE[0]), []
                    for at in range(0, len(ids), TILE[1]):
                        others = slice(at, at + TILE[1])
                        scores = block_scores(weights[some].astype(np.int64), postings[others].astype(np.int64))
                        found += best_of_block(query_ids[some], ids[others], scores, top)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in best_of_tiles(found, top)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        joined.select("asked", "listed").mapInArrow(search, "query_id long, vec_id long, score long")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every vector whose id is divisible by 50.

    Null vectors and those with null or non-finite components take no part.
    """
    rows = read(spark, folder, "embeddings").select("vec_id", whole_weights(F.col("embedding")).alias("weights"))
    rows = rows.where(F.col("weights").isNotNull())
    return nearest(rows.where(F.col("vec_id") % QUERY_EVERY == 0), rows)
