"""Near-duplicate classes: documents linked by the Jaccard similarity of their word n-grams.

Every pair above the threshold is found, without comparing all pairs:

1. Shingles are hashed into groups, half as many again as two similar documents can differ in
   shingles. So similar documents have many groups in common, shingle for shingle, and one of
   those is among the largest groups of both. A passage that many documents share hardly ever
   fills a large group. Documents with a common large group form coarse classes.
2. Inside a coarse class, documents are points of shingle counts per group, kept in an R-tree.
   The summed minima of two points bound their overlap; pairs that survive the bound, and
   aren't in one class already, are verified on the shingles.

Identical documents are represented by one of them throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.llm.components import connected
from lavoura.llm.words import bound_batches, mostly_among, read
from lavoura.session import checkpointed, scratch_folder

# Shingles of a coarse class that is searched in one piece; larger classes go by size, in pairs of blocks.
BLOCK = 6_000_000
# A document's work and memory besides its shingles, counted in shingles.
DOCUMENT = 200
COUNT_GROUPS = 128
LEAF = 32
# Marks that a task holds before it links their documents.
HELD_MARKS = 250_000

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Shingles:
    """Sorted 64-bit hashes of the distinct n-word shingles of texts; A-Z count as a-z."""

    def __init__(self, words: int):
        self.words, self.powers = words, np.ones((2, 1), np.uint64)

    def of(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        joined = np.frombuffer(b" ".join(words), np.uint8)
        if len(joined) >= self.powers.shape[1]:
            steps = np.full((2, 2 * len(joined)), 1, np.uint64)
            steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
            self.powers = np.cumprod(steps, 1, np.uint64)
        sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(_BYTES[joined] * self.powers[0, :len(joined)], dtype=np.uint64, out=sums[1:])
        ends = np.append(np.flatnonzero(joined == 32), len(joined))
        starts = np.append(0, ends[:-1] + 1)
        taken = min(self.words, len(words))
        first, last = starts[:len(words) - taken + 1], ends[taken - 1:]
        return np.unique(_mixed((sums[last] - sums[first]) * self.powers[1, first]))


def size_classes(percent: int, largest: int) -> list[int]:
    """First sizes of classes such that linked sets lie in the same or in neighbouring classes."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


def group_marks(shingles: np.ndarray, percent: int, starts: list[int]) -> np.ndarray:
    """Marks such that two different sets with similarity of percent or more share at least one.

    Both sets use the groups of the larger one's size class. At most `apart` groups can differ,
    so of `apart + spare` groups at least `spare` are alike. In one order for all sets, here
    by falling size, the first of those stands among the first `apart + 1` groups of both sets.
    Small and empty groups, which sets have in common by chance, come last and give no marks.
    """
    marks, own = [], int(np.searchsorted(starts, len(shingles), "right")) - 1
    for level in (own, own + 1):
        apart = 2 * (starts[level + 1] - 1) * (100 - percent) // (100 + percent)
        if not apart or not len(shingles):
            continue
        count = apart + 2 + apart // 2
        group = (((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(group, prepend=-1))
        content = np.arange(count, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(level * 0x5851F42D4C957F2D & _MASK)
        content[group[first]] += np.add.reduceat(_mixed(shingles), first)
        content = _mixed(content)
        marks.append(content[np.lexsort((content, -np.bincount(group, minlength=count)))[:apart + 1]])
    return np.concatenate(marks) if marks else np.empty(0, np.uint64)


def links_by_mark(marks: np.ndarray, firsts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of one document per distinct mark, and links (id, that document's id) of others.

    firsts has the smallest mark of every row's document. Documents with the same one are linked
    where that mark is looked at, so under a larger mark only one of them gets a link. That keeps
    the links of near copies few, however many marks they share and buckets look at them.
    """
    order = np.lexsort((ids, firsts, marks))
    marks, firsts, ids = marks[order], firsts[order], ids[order]
    new = np.ones(len(marks), bool)
    new[1:] = marks[1:] != marks[:-1]
    linked = new | (firsts == marks)
    linked[1:] |= firsts[1:] != firsts[:-1]
    leaders = np.flatnonzero(new)
    leader = np.repeat(ids[leaders], np.diff(np.append(leaders, len(ids))))
    return order[leaders], np.unique(np.stack([ids, leader], 1)[linked & (ids != leader)], axis=0)


def packed(numbers: np.ndarray) -> bytes:
    """The upper six bytes of 64-bit hashes, which tell them apart within a bucket."""
    return numbers.astype("<u8").view("<u2").reshape(-1, 4)[:, 1:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    numbers = np.zeros((len(data) // 6, 4), "<u2")
    numbers[:, 1:] = np.frombuffer(data, "<u2").reshape(-1, 3)
    return numbers.view("<u8").ravel()


def coarse_links(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents with a common mark, a few per document.

    Some hundred thousand marks at a time, documents are linked where they are read, and one
    document per mark is passed on. So a mark that a third of all documents have reaches its
    bucket a few times per task.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["bucket", "marks", "counts", "firsts", "ids"]

    def linked(found: list[np.ndarray], doc_ids: np.ndarray) -> pa.RecordBatch:
        counts = [len(own) for own in found]
        marks, ids = np.concatenate([np.empty(0, np.uint64), *found]), np.repeat(doc_ids, counts)
        firsts = np.repeat(np.array([own.min() if len(own) else 0 for own in found], np.uint64), counts)
        kept, links = links_by_mark(marks, firsts, ids)
        # A document's marks for one bucket go together, with its id and first mark once.
        bucket = (marks[kept] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((ids[kept], bucket))
        kept, bucket = kept[order], bucket[order]
        marks, firsts, ids = marks[kept], firsts[kept], ids[kept]
        new = np.ones(len(kept), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (ids[1:] != ids[:-1])
        runs = np.flatnonzero(new)
        counts, firsts, ids = np.diff(np.append(runs, len(kept))).astype(np.uint32), firsts[runs], ids[runs]
        ends, run_ends = (np.searchsorted(own, np.arange(buckets + 1)) for own in (bucket, bucket[runs]))
        rows = [(i, packed(marks[start:end]), counts[run:last].tobytes(), packed(firsts[run:last]), ids[run:last].tobytes())
                for i, (start, end, run, last) in enumerate(zip(ends, ends[1:], run_ends, run_ends[1:])) if start < end]
        if len(links):
            rows.append((int(links[0, 0]) % buckets, b"", b"", b"", links.astype(np.int64).tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [()] * 5, (pa.int32(), *[pa.binary()] * 4))], names)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, starts = Shingles(words), size_classes(percent, 1000)
        for batch in batches:
            doc_ids, found, held, first = batch.column("doc_id").to_numpy(), [], 0, 0
            for at, text in enumerate(batch.column("text"), 1):
                own = shingles.of(text.as_py())
                if len(own) * 200 // percent >= starts[-2]:
                    starts = size_classes(percent, 4 * len(own))
                found.append(group_marks(own, percent, starts))
                held += len(found[-1])
                if held >= HELD_MARKS or at == len(doc_ids):
                    yield linked(found, doc_ids[first:at])
                    found, held, first = [], 0, at

    def link(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table.column(name).to_pylist() for name in names[1:])))
        marks, firsts = (unpacked(b"".join(row[i] for row in rows)) for i in (0, 2))
        counts = np.frombuffer(b"".join(row[1] for row in rows), np.uint32)
        ids = np.frombuffer(b"".join(row[3] for row in rows if row[0]), np.int64)
        known = np.frombuffer(b"".join(row[3] for row in rows if not row[0]), np.int64).reshape(-1, 2)
        links = np.concatenate([known, links_by_mark(marks, np.repeat(firsts, counts), np.repeat(ids, counts))[1]])
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(mark, "bucket int, marks binary, counts binary, firsts binary, ids binary") \
        .groupBy("bucket").applyInArrow(link, "a long, b long")


class CountTree:
    """An R-tree over shingle counts per group: leaves of points with their coordinate-wise maxima."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(own) for own in sets])
        self.points = np.stack([np.bincount((own >> np.uint64(57)).astype(np.int64), minlength=COUNT_GROUPS) for own in sets])
        self.points = self.points.astype(np.uint16 if self.sizes.max() < 1 << 16 else np.uint32)
        self.order = np.lexsort((*self.points.T[:4], self.sizes))
        starts = np.arange(0, len(sets), LEAF)
        self.leaves = [self.order[start:start + LEAF] for start in starts]
        self.tops = np.maximum.reduceat(self.points[self.order], starts)
        self.least = np.minimum.reduceat(self.sizes[self.order], starts)

    def near(self, point: int, percent: int) -> np.ndarray:
        """Points whose overlap with the given one, bounded by summed minima, can reach the threshold."""
        counts, size = self.points[point], self.sizes[point]
        reach = np.minimum(self.tops, counts).sum(1, np.int64)
        open_leaves = np.flatnonzero((100 + percent) * reach >= percent * (size + self.least))
        if not len(open_leaves):
            return open_leaves
        found = np.concatenate([self.leaves[leaf] for leaf in open_leaves])
        reach = np.minimum(self.points[found], counts).sum(1, np.int64)
        return found[(100 + percent) * reach >= percent * (size + self.sizes[found])]


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the documents as all pairs above the threshold would.

    With two different sides, only pairs across them are compared; the rest is compared elsewhere.
    """
    tree, labels, across = CountTree(sets), np.arange(len(ids)), len(set(sides.tolist())) > 1
    for point in range(len(ids)):
        near = tree.near(point, percent)
        near = near[near > point]
        if across:
            near = near[sides[near] != sides[point]]
        near = near[labels[near] != labels[point]]
        while len(near):
            other, near = near[0], near[1:]
            shared = len(np.intersect1d(sets[point], sets[other], assume_unique=True))
            if 100 * shared >= percent * (len(sets[point]) + len(sets[other]) - shared):
                yield ids[point], ids[other]
                labels[labels == labels[other]] = labels[point]
                near = near[labels[near] != labels[point]]


def verified_links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Spanning links (a, b) inside the coarse classes of members (doc_id, n_shingles, component).

    A class of up to BLOCK shingles is searched in one piece, and small classes share tasks. A
    larger one is searched by size class: linked documents are of the same or of neighbouring
    ones, so each goes to its own and the next. What is still above BLOCK is dealt into blocks,
    and every pair of blocks is a task of its own, so no task holds more than two blocks.
    """
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.array(*(F.lit(start) for start in size_classes(percent, 10**9)))
    own = F.size(F.filter(starts, lambda start: start <= F.col("n_shingles")))
    group, weight = ["component", "level"], F.sum(F.col("n_shingles") + DOCUMENT).alias("weight")
    # Few classes are that large, however many documents there are: at most one for BLOCK shingles.
    large = members.groupBy("component").agg(weight).where(F.col("weight") > BLOCK).select("component", F.lit(True).alias("large"))
    members = members.join(F.broadcast(large), "component", "left").withColumn("own", F.when(F.col("large"), own).otherwise(0)) \
        .withColumn("level", F.explode(F.when(F.col("large"), F.array("own", F.col("own") + 1)).otherwise(F.array("own"))))
    # A group of smaller documents only has been searched one class below.
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n"), weight, F.max(F.col("own") == F.col("level")).alias("new")) \
        .where("n > 1 AND new").drop("n", "new")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    dealt = checkpointed(
        members.join(sizes, group).withColumn("part", F.xxhash64(*group))
        .withColumn("blocks", F.when(F.col("weight") <= BLOCK, 1).otherwise(F.ceil(2 * F.col("weight") / BLOCK)).cast("int"))
        .withColumn("block", block).withColumn("pair", F.explode(pair))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod("part", F.lit(tasks))).otherwise(F.xxhash64("part", "pair")))
        .select("doc_id", "part", "block", "task")
    )

    def search(table: pa.Table) -> pa.Table:
        shingles, links = Shingles(words), []
        table = table.sort_by("part")
        groups = table.column("part").to_numpy()
        cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        for start, end in zip(cuts, np.append(cuts[1:], len(groups))):
            part = table.slice(start, end - start)
            sets = [shingles.of(text.as_py()) for text in part.column("text")]
            links += spanning_links(part.column("doc_id").to_numpy(), sets, part.column("block").to_numpy(), percent)
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    # Most documents have none to be compared with, so their texts stay where they are.
    return mostly_among(texts, dealt, "doc_id").join(dealt, "doc_id").groupBy("task").applyInArrow(search, "a long, b long")


def classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; the class is its smallest doc_id.

    Null and empty texts have no shingles and stay alone; a text with fewer words is one
    shingle. Rows that share a doc_id are one document. Rows without a doc_id are left out.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            prints = np.zeros((3, batch.num_rows), np.uint64)
            for at, text in enumerate(batch.column("text")):
                own = shingles.of(text.as_py())
                prints[:, at] = len(own), *(np.add.reduce(_mixed(own + np.uint64(salt))) for salt in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column) for column in prints.view(np.int64))],
                ["doc_id", "n_shingles", "print", "other_print"])

    bound_batches(docs.sparkSession)
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sets = checkpointed(rows.mapInArrow(describe, "doc_id long, n_shingles long, print long, other_print long"))
    same = ["n_shingles", "print", "other_print"]
    copies = sets.where("n_shingles > 0").groupBy(same).agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    sets = checkpointed(sets.join(copies, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")))
    coarse = connected(coarse_links(docs, words, percent)).select(F.col("node").alias("doc_id"), "component")
    members = checkpointed(coarse.join(sets.where("doc_id = first_id").select("doc_id", "n_shingles"), "doc_id"))
    linked = connected(verified_links(docs, members, words, percent)).select(
        F.col("node").alias("first_id"), F.col("component").alias("linked_id"))
    return sets.join(linked, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("linked_id", "first_id").alias("component_id"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85% of their four-word shingles, directly or through others."""
    return classes(read(spark, folder, "documents"), words=4, percent=85)


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every class of near duplicates, that of the smallest doc_id; columns stay as they are.

    Every row is a document of its own, so rows may share a doc_id or have none.
    """
    path = scratch_folder(docs.sparkSession, "keyed")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("document")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    found = classes(rows.select(F.col("key").alias("doc_id"), "document.text"), words, percent)
    first = F.min(F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id", "key"))
    kept = (
        found.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", F.col("document.doc_id").alias("own_id")), "key")
        .groupBy("component_id").agg(first.alias("first")).select("first.key"))
    return rows.join(kept, "key", "left_semi").select("document.*")
