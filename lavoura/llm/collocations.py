"""Mine phrases whose words occur together far more often than by chance.

Phrase counts come from a weighted de Bruijn graph. A node is a run of four words, an edge one
of five, which leads from the node of its first four words to the node of its last four:

1. Nodes that are too rare are pruned. Blocks of documents find out together which runs of two
   and three words are frequent; text is followed only along these.
2. Every word occurrence yields one edge, the longest run from there on. It is shorter where a
   piece of text ends or a pruned run begins. Equal edges are added up.
3. A shorter phrase occurs as often as the edges that begin with it weigh: the flow out of its
   node, plus the short edges at the ends of pieces.
4. A phrase whose flow passes whole through one longer phrase lies on an unbranched path. It is
   merged into the longer phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.llm.blocks import Blocks, WordCodes, known_codes, mixed, run_codes, shortened, table_of, text_groups, within
from lavoura.llm.words import read
from lavoura.session import checkpointed

LONGEST = 5
PRUNED = (2, 3)
NO_LANGUAGE = "und"

# A-Z in lower case; punctuation and line ends become a byte that UTF-8 text never holds.
_END = b"\xff"
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _END * 10)


class Pieces(NamedTuple):
    """Words in a row, each with its number and the words left from it to the end of its piece; ends count 0."""

    lang: str
    words: list[bytes]
    codes: np.ndarray
    left: np.ndarray

    def reach(self, known: np.ndarray, lengths: tuple[int, ...], shards: int) -> np.ndarray:
        """Words that can be followed from each word on, by what is known of runs of these lengths."""
        reached = np.minimum(self.left, 1)
        for length in lengths:
            at = np.flatnonzero((reached == length - 1) & (self.left >= length))
            reached[at[within(shortened(run_codes(self.codes, length)[at], shards), known)]] = length
        return reached


def _pieces(table: pa.Table) -> Iterator[Pieces]:
    """A block's texts, some megabytes of one language at a time."""
    known = WordCodes({_END: 0})
    for lang in pc.unique(table.column("lang")).to_pylist():
        seed = np.uint64(known[b"language " + lang.encode()])
        for _, texts in text_groups(table.filter(pc.equal(table.column("lang"), lang))):
            words = (_END.join([*texts, b""]).translate(_FOLDED).replace(_END, b" \xff ")).split()
            codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
            ends = np.flatnonzero(codes == 0)
            left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(codes))
            yield Pieces(lang, words, np.where(left > 0, mixed(codes ^ seed), np.uint64(0)), left)


def phrase_edges(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, words, n): the longest runs of up to five words from every word on, with their number.

    Runs end early where they can't be part of a phrase that occurs least times.
    """
    blocks = Blocks(docs, F.struct("doc_id", "text"), lang=F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE)))
    shards = blocks.count

    def runs(length: int):
        def codes_of(table: pa.Table, answers: pa.Table | None) -> np.ndarray:
            found, known = [np.empty(0, np.uint64)], None if answers is None else known_codes(answers)
            for pieces in _pieces(table):
                follows = pieces.left >= length
                if known is not None:
                    shorter = pieces.reach(known, PRUNED[:PRUNED.index(length)], shards) == length - 1
                    follows[:-1] &= shorter[:-1] & shorter[1:]
                found.append(run_codes(pieces.codes, length)[np.flatnonzero(follows)])
            return np.concatenate(found)
        return codes_of

    def edges(table: pa.Table, answers: pa.Table) -> pa.Table:
        total, known, pruned = {}, known_codes(answers), PRUNED[-1]
        for pieces in _pieces(table):
            reached = pieces.reach(known, PRUNED, shards)
            for length in range(pruned + 1, LONGEST + 1):
                # A run goes on for as long as frequent runs follow one another.
                at = np.flatnonzero(reached == length - 1)
                reached[at[reached[at + length - pruned] >= pruned]] = length
            for length in range(1, LONGEST + 1):
                at = np.flatnonzero(reached == length)
                _, first, counts = np.unique(run_codes(pieces.codes, length)[at], return_index=True, return_counts=True)
                for start, count in zip(at[first].tolist(), counts.tolist()):
                    edge = pieces.lang, b" ".join(pieces.words[start:start + length]), length
                    total[edge] = total.get(edge, 0) + count
        return pa.table({
            "lang": pa.array([edge[0] for edge in total], pa.string()), "phrase": pa.array([edge[1] for edge in total], pa.binary()),
            "words": pa.array([edge[2] for edge in total], pa.int32()), "n": pa.array(total.values(), pa.int64())})

    answers = None
    for length in PRUNED:
        found = blocks.common(runs(length), least, answers)
        answers = found if answers is None else answers.unionByName(found)
    return blocks.apply(edges, "lang string, phrase binary, words int, n long", answers) \
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))


def _first(words: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the best-scoring phrases of every language.

    Phrases have two to five words, occur least times or more (a) and don't cross punctuation
    or line ends. A phrase is cut where its parts, occurring l and r times, explain it best;
    the score is 1000 * a * n / (l * r) for n words in the language, rounded down. Phrases that
    never occur outside one longer phrase are left out. Equal scores go by number, then phrase.

    Null texts are empty, a null language counts as 'und', repeated rows count each time, and
    an empty table has no phrases.
    """
    edges = checkpointed(phrase_edges(docs, least))
    total = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = checkpointed(
        edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), "words")).alias("words"))
        .groupBy("lang", _first(F.col("words")).alias("phrase"), "words").agg(F.sum("n").alias("a"))
        .where((F.col("words") == 1) | (F.col("a") >= least)))
    frequent = phrases.where("words > 1")
    parts = phrases.select("lang", "phrase", "a")
    cuts = frequent.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")) \
        .select("lang", "phrase", "a", "cut", _first(F.col("cut")).alias("left"), _first(F.col("cut") - F.col("words")).alias("right"))
    exact = lambda name, digits=18: F.col(name).cast(f"decimal({digits},0)")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .join(total, "lang")
        .withColumn("above", exact("a") * F.lit(1000).cast("decimal(4,0)") * exact("n", 15)).withColumn("below", exact("l") * exact("r"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("cut"))
    )
    longer = frequent.where("words > 2")
    merged = longer.select("lang", "a", F.explode(F.array(
        _first(F.col("words") - 1), _first(1 - F.col("words")))).alias("phrase")).distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.join(merged, ["lang", "phrase", "a"], "left_anti") \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score") \
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents table."""
    return collocations(read(spark, folder, "documents"))
