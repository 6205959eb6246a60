"""Group spelling variants: rare words that are one letter away from a much more frequent word.

Exact neighbours come from two tries. In the forward trie every beginning of a word is a
numbered node, in the backward trie every ending. A word with one letter skipped is a pair of
numbers, the node before that letter and the node after it:

* two words that differ in one replaced letter share such a pair;
* a longer word shares it with the shorter one that lacks the letter, where the shorter one is
  cut between two letters.

So neighbours meet in an ordinary shuffle on two integers, in groups no larger than the
alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavoura.session import checkpointed

SHORTEST = 7
TIMES_MORE = 10
KNOWN_WORDS = 300_000
_RUN = re.compile("[a-zÀ-ÿ]+")


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """(word, n) of the words with shortest or more letters that occur least times or more.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF); only A-Z are lower-cased.
    Null texts have none, repeated rows count each time, and an empty table has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        packed = lambda: pa.RecordBatch.from_pydict({"word": pa.array(total, pa.string()), "n": pa.array(total.values(), pa.int64())})
        for batch in batches:
            for text in batch.column("text"):
                total.update(word for word in _RUN.findall((text.as_py() or b"").lower().decode()) if len(word) >= shortest)
                if len(total) > KNOWN_WORDS:
                    yield packed()
                    total.clear()
        yield packed()

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _common(one: str, other: str) -> int:
    """Letters that both words begin with."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(one, other)))


def _deeper(path: list[int], shared: int, word: str, number: int) -> int:
    """Keep a path's first nodes, number those of the word's further letters, and return the next number."""
    del path[shared + 1:]
    path.extend(range(number, number + len(word) - shared))
    return number + len(word) - shared


def with_trie_nodes(words: DataFrame) -> DataFrame:
    """Add place, the word's number in alphabetical order, and nodes, the trie nodes from the root to the word.

    Words are sorted over the cluster, and each partition numbers its own nodes. Only the nodes
    above a partition's first word can belong to two partitions; every task numbers these few
    in the same way.
    """
    ordered = checkpointed(
        words.repartitionByRange("word").sortWithinPartitions("word").withColumn("part", F.spark_partition_id()))
    first = dict(sorted(map(tuple, ordered.groupBy("part").agg(F.min("word")).collect())))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders, path, free, before = {}, [0], 1, ""
        for part, word in first.items():
            free = _deeper(path, _common(before, word), word, free)
            borders[part], before = list(path), word
        following = dict(zip(first, [*first][1:]))
        for batch in batches:
            places, nodes = [], []
            for part, word in zip(batch.column("part").to_pylist(), batch.column("word").to_pylist()):
                if word == first[part]:
                    before, path, at, free = word, borders[part], 0, (part + 1) << 36
                    end, end_path = first.get(following.get(part), ""), borders.get(following.get(part), [0])
                shared, ahead = _common(before, word), _common(word, end)
                if ahead > shared:
                    path[shared + 1:] = end_path[shared + 1:ahead + 1]
                free = _deeper(path, max(shared, ahead), word, free)
                places.append(part << 36 | at)
                nodes.append(list(path))
                before, at = word, at + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))],
                [*batch.schema.names, "place", "nodes"])

    schema = ", ".join(f"{name} {kind}" for name, kind in ordered.dtypes)
    return ordered.mapInArrow(number, f"{schema}, place long, nodes array<long>").drop("part")


def neighbours(words: DataFrame) -> DataFrame:
    """(place, n_near, best) of words (word, n, place, nodes): how many words are one letter away, and the most frequent.

    best is a struct of that word's count, negative, and its place; equal counts go by the
    alphabet. Words without neighbours have no row.
    """
    backward = with_trie_nodes(words.select(F.reverse("word").alias("word"), F.col("place").alias("own"))) \
        .select(F.col("own").alias("place"), F.reverse("nodes").alias("after"))
    pair = lambda before, after, inserted, shorter: F.struct(
        before.alias("before"), after.alias("after"), inserted.alias("inserted"), F.lit(shorter).alias("shorter"))
    letters, size = F.split("word", ""), F.size("nodes")
    # Of equal letters in a row only the first counts as inserted, so that no neighbour counts twice.
    inserted = F.zip_with(letters, F.concat(F.array(F.lit("")), letters), lambda own, last: ~own.eqNullSafe(last))
    skipped = F.transform(
        F.arrays_zip(F.slice("nodes", 1, size - 1).alias("a"), F.slice("after", 2, size - 1).alias("b"), F.slice(inserted, 1, size - 1).alias("c")),
        lambda letter: pair(letter["a"], letter["b"], letter["c"], False))
    cut = F.zip_with("nodes", "after", lambda before, after: pair(before, after, F.lit(True), True))
    pairs = words.join(backward, "place").select(F.struct((-F.col("n")).alias("n"), "place").alias("own"), F.inline(F.concat(skipped, cut)))
    group = Window.partitionBy("before", "after").orderBy("shorter", "own").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    longer = ~F.col("shorter")
    return (
        pairs.select(
            "own", "shorter", "inserted", F.count(F.lit(1)).over(group).alias("size"),
            F.first("own").over(group).alias("first"), F.nth_value("own", 2).over(group).alias("second"),
            F.count(F.when(longer, 1)).over(group).alias("replaced"),
            F.count(F.when(longer & F.col("inserted"), 1)).over(group).alias("longer"),
            F.min(F.when(longer & F.col("inserted"), F.col("own"))).over(group).alias("best_longer"),
            F.min(F.when(F.col("shorter"), F.col("own"))).over(group).alias("lacking"))
        .where("size > 1")
        .select(
            "own.place",
            F.when(F.col("shorter"), F.col("longer"))
            .otherwise(F.col("replaced") - 1 + (F.col("inserted") & F.col("lacking").isNotNull()).cast("long")).alias("n_near"),
            F.when(F.col("shorter"), F.col("best_longer")).otherwise(F.least(
                F.when(F.col("replaced") > 1, F.when(F.col("first") == F.col("own"), F.col("second")).otherwise(F.col("first"))),
                F.when(F.col("inserted"), F.col("lacking")))).alias("best"))
        .where("n_near > 0").groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def _with_roots(links: DataFrame) -> DataFrame:
    """Add root, where the chain of links (place, form) ends. Every pass doubles the steps made."""
    roots = links.select("place", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("place").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.select("place", "root").join(onward, "root", "left").select(
            "place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return links.join(roots.drop("moved"), "place")


def spelling_variants(words: DataFrame, times_more: int = TIMES_MORE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of words (word, n).

    n_near counts the words at a distance of exactly one inserted, deleted or replaced letter.
    form is the most frequent of them if it occurs times_more times as often as the word, else
    null; root is the last form of the chain that starts there, or the word itself.

    Counts of repeated words are added up, null counts as 0. Null and empty words are left out.
    An empty table gives an empty result.
    """
    words = words.where("word != ''").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))
    words = checkpointed(with_trie_nodes(words))
    near = checkpointed(neighbours(words))
    names = words.select("place", "word", "n")
    links = _with_roots(checkpointed(
        names.join(near, "place").where(-F.col("best.n") >= times_more * F.col("n"))
        .select("place", F.col("best.place").alias("form"), (-F.col("best.n")).alias("form_n"))))
    name = lambda column: names.select(F.col("place").alias(column), F.col("word").alias(f"{column}_word"))
    links = links.join(name("form"), "form").join(name("root"), "root").select("place", "form_word", "root_word", "form_n")
    return names.join(near, "place", "left").join(links, "place", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
