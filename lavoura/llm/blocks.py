"""Blocks of documents that learn from each other which word runs they have in common.

Texts are dealt once over blocks of bounded size. A block turns its words into numbers, sends
each distinct number to a shard, and gets back what the shard knows about it from all blocks.
Blocks and shards grow in number with the text, not in size, and a number that occurs
everywhere reaches its shard once for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8_000_000
GROUP_BYTES = 2_000_000
KNOWN_WORDS = 500_000


class WordCodes(dict):
    """64-bit numbers of words, remembered for frequent use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        code = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return code


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """The number of every run of length successive codes, built from runs of 1, 2, 4, ... codes."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    joined, at, piece, width = np.zeros(count, np.uint64), 0, codes, 1
    while True:
        if length & width:
            joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + piece[at:at + count])
            at += width
        if at == length:
            return joined
        piece = mixed(piece[:-width] * np.uint64(0xBF58476D1CE4E5B9) + piece[width:])
        width *= 2


def within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in the ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def table_of(schema: str, rows: list[tuple]) -> pa.Table:
    """An Arrow table of 'name type, ...' with types int, long or binary."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table({name: pa.array(list(column), kinds[kind]) for (name, kind), column in zip(fields, columns)})


def arrays(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    """The number arrays that a binary column holds, one for each row."""
    return [np.frombuffer(part, kind) for part in table.column(column).to_pylist()]


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *parts])


def dealt(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, with the positions that go there."""
    order = np.argsort(shard, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(shard[order]) != 0)[:len(order)])
    return ((int(shard[part[0]]), part) for part in np.split(order, heads[1:]) if len(part))


def text_groups(table: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    """A block's texts in groups of a few megabytes, each with the position of its first text; null is empty."""
    held, first, size = [], 0, 0
    for at, text in enumerate(table.column("text"), 1):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= GROUP_BYTES or at == table.num_rows:
            yield first, held
            held, first, size = [], at, 0


class Blocks:
    """Documents dealt over blocks by a key, as rows of (block, text, other columns)."""

    def __init__(self, docs: DataFrame, key: Column, **columns: Column):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.count = max(size // BLOCK_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        self.rows = docs.select(
            F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int").alias("block"), F.col("text").cast("binary"),
            *(column.alias(name) for name, column in columns.items())).repartition(self.count, "block")

    def apply(self, function: Callable[..., pa.Table], schema: str, answers: DataFrame | None = None) -> DataFrame:
        """function(block's documents, answers to the block) of every block."""
        if answers is None:
            return self.rows.groupBy("block").applyInArrow(lambda table: function(table, None), schema)
        return self.rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            lambda table, known: function(table, known) if table.num_rows else table_of(schema, []), schema)

    def common(self, codes_of: Callable[[pa.Table, pa.Table | None], np.ndarray], least: int,
               answers: DataFrame | None = None) -> DataFrame:
        """(block, shard, codes): each block's codes that occur least times or more in all blocks together.

        Only half of each code travels, so a rare code may be taken for a common one; a common
        one is never missed. Use known_codes to look codes up.
        """
        shards, kind = self.count, np.min_scalar_type(least)

        def send(table: pa.Table, known: pa.Table | None) -> pa.Table:
            codes, counts = np.unique(shortened(codes_of(table, known), shards), return_counts=True)
            counts, block = np.minimum(counts, least).astype(kind), table.column("block")[0].as_py()
            return table_of("block int, shard int, codes binary, counts binary", [
                (block, shard, codes[at].astype(np.uint32).tobytes(), counts[at].tobytes())
                for shard, at in dealt((codes >> np.uint64(32)).astype(np.int64))])

        def answer(table: pa.Table) -> pa.Table:
            codes = arrays(table, "codes", np.uint32)
            values, place = np.unique(np.concatenate(codes), return_inverse=True)
            total = np.bincount(place, np.concatenate(arrays(table, "counts", kind)))
            frequent = values[total >= least]
            found = zip(table.column("block").to_pylist(), table.column("shard").to_pylist(), codes)
            return table_of("block int, shard int, codes binary", [
                (block, shard, part[within(part, frequent)].tobytes()) for block, shard, part in found])

        return self.apply(send, "block int, shard int, codes binary, counts binary", answers) \
            .groupBy("shard").applyInArrow(answer, "block int, shard int, codes binary")


def shortened(codes: np.ndarray, shards: int) -> np.ndarray:
    """A code's shard, then the upper half of the code."""
    return codes % np.uint64(shards) << np.uint64(32) | codes >> np.uint64(32)


def known_codes(answers: pa.Table) -> np.ndarray:
    """The shortened codes in a block's answers, in order."""
    return np.sort(joined([
        np.uint64(shard << 32) | part.astype(np.uint64)
        for shard, part in zip(answers.column("shard").to_pylist(), arrays(answers, "codes", np.uint32))], np.uint64))
