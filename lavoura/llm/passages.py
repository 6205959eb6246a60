"""Remove word passages that stand earlier in the corpus.

A word goes if it lies in a window of 20 words whose sequence also starts earlier, in a
document with a smaller id or further up in its own. Windows aren't all compared:

1. Anchors of eight words start only where the word number, modulo 13, is 0, 1, 3 or 9. The
   differences of these four numbers cover all remainders, so two equal windows always have
   an anchor at the same distance from their starts, wherever they stand.
2. Only windows around an anchor that occurs twice or more are extended to their full length
   and sent on to find out which block of documents holds them first.
3. Blocks cut out the words of all windows that aren't the first of their kind.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.llm.blocks import (
    Blocks, WordCodes, arrays, dealt, joined, known_codes, run_codes, shortened, table_of, text_groups, within,
)
from lavoura.llm.words import read

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)


class BlockWords:
    """The words of a block's documents in a row, as numbers."""

    def __init__(self, table: pa.Table):
        known, codes, counts = WordCodes(), [], []
        for _, texts in text_groups(table):
            words = [text.split() for text in texts]
            counts += map(len, words)
            codes.append(np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.uint64))
        self.codes, self.counts = joined(codes, np.uint64), np.array(counts, np.int64)
        self.ends = np.cumsum(self.counts)

    def starts(self, length: int) -> np.ndarray:
        """Whether a run of length words starts at each word and stays inside its document."""
        left = np.repeat(self.ends, self.counts) - np.arange(len(self.codes))
        return left >= length

    def anchors(self, length: int) -> np.ndarray:
        """Positions of the anchors of length words."""
        number = np.arange(len(self.codes)) - np.repeat(self.ends - self.counts, self.counts)
        return np.flatnonzero(np.isin(number % PERIOD, COVER) & self.starts(length))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document; kept joins the words left by single spaces.

    Null and empty texts have no words. Rows that share a doc_id count as documents one after
    the other, in the order of their texts, so a row given twice keeps its words once. Rows
    without a doc_id come after all others. An empty table gives an empty result.
    Windows are told apart by 96 bits between blocks of documents.
    """
    anchor = window - PERIOD + 1
    if anchor < 2:
        raise ValueError(f"a window needs at least {PERIOD + 1} words")
    last = F.lit(2**63 - 1) - F.shiftrightunsigned(F.xxhash64("text"), 24)
    place = F.coalesce(F.col("doc_id").cast("long"), last)
    blocks = Blocks(docs, place, doc_id=F.col("doc_id").cast("long"), place=place)
    shards = blocks.count

    def in_order(table: pa.Table) -> pa.Table:
        return table.sort_by([("place", "ascending"), ("text", "ascending")])

    def anchor_codes(table: pa.Table, _: None) -> np.ndarray:
        words = BlockWords(table)
        at = words.anchors(anchor)
        return run_codes(words.codes, anchor)[at]

    def extended(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Every different window around a shared anchor, with the first document of the block that holds it."""
        words = BlockWords(in_order(table))
        at = words.anchors(anchor)
        at = at[within(shortened(run_codes(words.codes, anchor)[at], shards), known_codes(answers))]
        around = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(around, np.maximum(at - (window - anchor), 0), 1)
        np.add.at(around, at + 1, -1)
        start = np.flatnonzero((np.cumsum(around[:-1]) > 0) & words.starts(window))
        code, first = np.unique(run_codes(words.codes, window)[start], return_index=True)
        start = start[first]
        check = (run_codes(words.codes[::-1], window)[::-1][start] >> np.uint64(32)).astype(np.uint32)
        holder = np.sort(table.column("place").to_numpy())[np.searchsorted(words.ends, start, "right")]
        return table_of("block int, shard int, codes binary, checks binary, holders binary", [
            (table.column("block")[0].as_py(), shard, code[at].tobytes(), check[at].tobytes(), holder[at].tobytes())
            for shard, at in dealt((code % np.uint64(shards)).astype(np.int64))])

    def held_earlier(table: pa.Table) -> pa.Table:
        """The windows of each block that another block holds in an earlier document."""
        codes, holders = arrays(table, "codes", np.uint64), arrays(table, "holders", np.int64)
        code, check, holder = np.concatenate(codes), np.concatenate(arrays(table, "checks", np.uint32)), np.concatenate(holders)
        order = np.lexsort((holder, check, code))
        code, check = code[order], check[order]
        head = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (check[1:] != check[:-1]))[:len(code)])
        later = np.empty(len(code), bool)
        later[order] = np.repeat(holder[order][head], np.diff(np.append(head, len(code)))) < holder[order]
        parts = np.split(later, np.cumsum([len(part) for part in codes])[:-1])
        return table_of("block int, codes binary", [
            (block, part[gone].tobytes()) for block, part, gone in zip(table.column("block").to_pylist(), codes, parts)])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        words = BlockWords(table)
        start = np.flatnonzero(words.starts(window))
        code = run_codes(words.codes, window)[start]
        order = np.argsort(code, kind="stable")
        again = np.zeros(len(code), bool)
        again[order[1:]] = code[order[1:]] == code[order[:-1]]
        again |= within(code, np.sort(joined(arrays(answers, "codes", np.uint64), np.uint64)))
        change = np.zeros(len(words.codes) + 1, np.int64)
        change[start[again]] += 1
        change[start[again] + window] -= 1
        stays = np.cumsum(change[:-1]) == 0
        ids, rows, end = table.column("doc_id").to_pylist(), [], 0
        for first, texts in text_groups(table):
            for doc_id, text in zip(ids[first:], texts):
                own = text.split()
                begin, end = end, end + len(own)
                left = stays[begin:end]
                removed = len(own) - int(np.count_nonzero(left))
                rows.append((doc_id, len(own), removed, b" ".join(compress(own, left.tolist()) if removed else own)))
        return table_of("doc_id long, n_words long, n_removed long, kept binary", rows)

    shared = blocks.common(anchor_codes, 2)
    repeats = blocks.apply(extended, "block int, shard int, codes binary, checks binary, holders binary", shared) \
        .groupBy("shard").applyInArrow(held_earlier, "block int, codes binary")
    return blocks.apply(cut, "doc_id long, n_words long, n_removed long, kept binary", repeats) \
        .withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without windows of 20 words that stand earlier, as counts and a checksum."""
    return without_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
