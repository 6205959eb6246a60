"""Remove long byte strings that an earlier document already holds.

A byte goes if it is covered by a string of 50 bytes that also starts in a document with a
smaller id. Exactness without comparing everything with everything rests on anchors: every
50-byte string is filed under the smallest hash among its 16-byte parts, so equal strings are
always filed together, and neighbouring strings mostly share their anchor and travel as one
passage.

1. Blocks of documents exchange their anchors; those found once drop out.
2. The passages of the others are dealt into shards by anchor. Each shard sorts its suffixes
   by prefix doubling (Larsson and Sadakane's refinement: only groups still tied are sorted
   again), computes common prefixes by Kasai's rule, and so finds the first document of every
   50-byte string.
3. Blocks merge the shards' answers by binary search and cut the covered bytes out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.llm.ngrams import _BASE, _BYTES, _INVERSE, _mixed
from lavoura.llm.words import read

LENGTH = 50
PART = 16
GROUP_BYTES = 4_000_000
SEPARATOR = b"\xff"  # never a byte of UTF-8 text


class Passages(NamedTuple):
    """Runs of string starts under one anchor; a run's text reaches LENGTH - 1 bytes past its last start."""

    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray
    document: np.ndarray
    content: np.ndarray


class Finder:
    """Cuts texts into passages; remembers powers of the hash base."""

    def __init__(self):
        self.powers = np.ones((2, 1), np.uint64)

    def passages(self, text: bytes, lengths: np.ndarray) -> Passages:
        """The passages of documents that lie one after the other in text."""
        size, none = len(text), np.empty(0, np.int64)
        count = size - LENGTH + 1
        if count <= 0:
            return Passages(none.astype(np.uint64), none, none, none, none.astype(np.uint64))
        if size > self.powers.shape[1]:
            steps = np.full((2, size), 1, np.uint64)
            steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
            self.powers = np.cumprod(steps, 1, np.uint64)
        eight = np.ndarray(size - 7, "<u8", text, strides=(1,))
        lowest = _mixed(eight[:-8] * np.uint64(0xBF58476D1CE4E5B9) + _mixed(eight[8:]))
        width, parts = 1, LENGTH - PART + 1
        while 2 * width <= parts:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        lowest = np.minimum(lowest[:count], lowest[parts - width:parts - width + count])
        ends = np.cumsum(lengths)
        opens = np.zeros(count + 1, bool)
        opens[0] = True
        opens[1:-1] = lowest[1:] != lowest[:-1]
        borders = np.concatenate([ends, np.maximum(ends - LENGTH + 1, ends - lengths)])
        opens[borders[borders < count]] = True
        start = np.flatnonzero(opens[:-1])
        end = np.append(start[1:], count)
        document = np.searchsorted(ends, start, "right")
        inside = start + LENGTH <= ends[document]
        start, end, document = start[inside], end[inside], document[inside]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * self.powers[0, :size], dtype=np.uint64, out=sums[1:])
        content = (sums[end + LENGTH - 1] - sums[start]) * self.powers[1, start]
        return Passages(lowest[start], start, end, document, _mixed(content + (end - start).astype(np.uint64)))


def _groups(table: pa.Table) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    """A block's documents (ids, joined text, lengths) in groups of a few megabytes."""
    ids, texts = table.column("doc_id").to_numpy(), table.column("text")
    held, first, size = [], 0, 0
    for at, text in enumerate(texts, 1):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= GROUP_BYTES or at == len(ids):
            yield ids[first:at], b"".join(held), np.array([len(text) for text in held], np.int64)
            held, first, size = [], at, 0


def _in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in the ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def suffix_order(text: bytes) -> np.ndarray:
    """All suffixes of text in order.

    Starts from the order by eight bytes and doubles the compared length; only suffixes
    tied so far are sorted again.
    """
    size = len(text)
    first = np.ndarray(size, ">u8", text + bytes(8), strides=(1,)).astype(np.uint64)
    order = np.argsort(first)
    new = np.append(True, first[order[1:]] != first[order[:-1]])
    compared = 8
    while True:
        heads = np.flatnonzero(new)
        rank = np.zeros(size + 1, np.int64)  # 0 stands for the end of the text
        rank[order] = np.repeat(heads + 1, np.diff(np.append(heads, size)))
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order
        suffixes = order[tied]
        then = rank[np.minimum(suffixes + compared, size)]
        now = np.argsort(rank[suffixes] << 32 | then)
        order[tied] = suffixes[now]
        then = then[now]
        new[tied[1:]] |= then[1:] != then[:-1]
        compared *= 2


def common_prefixes(text: np.ndarray, before: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For counts[i] suffixes from starts[i] on: bytes, up to LENGTH, in common with the suffix before each in order.

    before is -1 for the first suffix and -2 for those that aren't ordered. Kasai's rule: a
    suffix shares at most one byte less than the one that starts a byte earlier, so comparing
    goes on from there, unless the earlier one's partner has no ordered successor. All
    passages advance together.
    """
    shared = np.zeros(len(text), np.int8)
    common, other = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    for step in range(int(counts.max(initial=0))):
        live = counts > step
        starts, counts = starts[live], counts[live]
        common = np.where(before[other[live] + 1] > -2, np.maximum(common[live] - 1, 0), 0)
        at = starts + step
        other = before[at]
        common[other < 0] = 0
        open_ = np.flatnonzero((other >= 0) & (common < LENGTH))
        while len(open_):
            reach = common[open_]
            left, right = at[open_] + reach, other[open_] + reach
            same = (right < len(text)) & (text[left] == text[np.minimum(right, len(text) - 1)])
            open_ = open_[same]
            common[open_] += 1
            open_ = open_[common[open_] < LENGTH]
        shared[at] = common
    return shared


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] numbers), then the same for the others."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def first_documents(passages: list[bytes], documents: np.ndarray) -> np.ndarray:
    """The smallest document holding the 50-byte string at each start, passage after passage."""
    lengths = np.array([len(passage) + 1 for passage in passages], np.int64)
    starts, counts = np.cumsum(lengths) - lengths, lengths - LENGTH
    text = SEPARATOR.join(passages) + SEPARATOR
    string_start = np.zeros(len(text) + 1, np.int64)
    np.add.at(string_start, starts, 1)
    np.add.at(string_start, starts + counts, -1)
    owner = np.repeat(np.arange(len(passages)), lengths)
    order = suffix_order(text)
    order = order[np.cumsum(string_start[:-1])[order] > 0]
    before = np.full(len(text), -2, np.int64)
    before[order] = np.append(-1, order[:-1])
    shared = common_prefixes(np.frombuffer(text, np.uint8), before, starts, counts)
    heads = np.flatnonzero(shared[order] < LENGTH)
    firsts = np.empty(len(text), np.int64)
    firsts[order] = np.repeat(np.minimum.reduceat(documents[owner[order]], heads), np.diff(np.append(heads, len(order))))
    return firsts[_ranges(starts, counts)]


class Holders(NamedTuple):
    """First documents along passages: steps[i] stretches of passage i, each from an offset on."""

    steps: np.ndarray
    offsets: np.ndarray
    documents: np.ndarray


def first_holders(anchors: np.ndarray, passages: list[bytes], documents: np.ndarray) -> Holders:
    """first_documents of different passages, in stretches of equal documents.

    Equal strings have equal anchors, so passages are compared a few megabytes at a time, and
    the only passage of an anchor belongs to its own document throughout.
    """
    _, group, members = np.unique(anchors, return_inverse=True, return_counts=True)
    lengths = np.array([len(passage) for passage in passages], np.int64)
    contested = np.flatnonzero(members[group] > 1)
    contested = contested[np.argsort(group[contested], kind="stable")]
    alone = np.flatnonzero(members[group] == 1)
    found = [(alone, np.zeros(len(alone), np.int64), documents[alone])]
    before = np.cumsum(lengths[contested]) - lengths[contested]
    opens = np.append(True, group[contested][1:] != group[contested][:-1])[:len(contested)]
    part = np.maximum.accumulate(np.where(opens, before // GROUP_BYTES, 0))
    for chosen in np.split(contested, np.flatnonzero(np.diff(part)) + 1) if len(contested) else ():
        firsts = first_documents([passages[i] for i in chosen], documents[chosen])
        counts = lengths[chosen] - LENGTH + 1
        begin = np.cumsum(counts) - counts
        change = np.append(True, firsts[1:] != firsts[:-1])
        change[begin] = True
        at = np.flatnonzero(change)
        owner = np.searchsorted(begin, at, "right") - 1
        found.append((chosen[owner], at - begin[owner], firsts[at]))
    passage, offset, document = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((offset, passage))
    return Holders(np.bincount(passage, minlength=len(passages)), offset[order], document[order])


def _table(columns: dict[str, tuple[list, pa.DataType]]) -> pa.Table:
    return pa.table({name: pa.array(values, kind) for name, (values, kind) in columns.items()})


def _dealt(keys: np.ndarray, targets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys that go to each target, by remainder."""
    target = keys % np.uint64(targets)
    order = np.argsort(target, kind="stable")
    ends = np.searchsorted(target[order], np.arange(targets + 1, dtype=np.uint64))
    return ((i, order[ends[i]:ends[i + 1]]) for i in range(targets) if ends[i] < ends[i + 1])


def _tags(anchors: np.ndarray) -> np.ndarray:
    """Half of an anchor. Within a shard two anchors rarely share it, and then are merely looked at in vain."""
    return (anchors >> np.uint64(32)).astype(np.uint32)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; kept holds the remaining UTF-8 bytes.

    Null texts are empty. Rows that share a doc_id don't remove each other's bytes. Rows
    without a doc_id are left out. Texts are shuffled once and read from there three times.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = 4 * blocks
    texts = (
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), F.col("text").cast("binary"),
                F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
        .repartition(blocks, "block")
    )

    def anchors(table: pa.Table) -> pa.Table:
        finder = Finder()
        found = [np.unique(finder.passages(text, lengths).anchor) for _, text, lengths in _groups(table)]
        found = np.unique(np.concatenate(found))
        dealt = list(_dealt(found, shards))
        return _table({
            "shard": ([i for i, _ in dealt], pa.int32()), "block": ([table.column("block")[0].as_py()] * len(dealt), pa.int32()),
            "anchors": ([np.unique(_tags(found[at])).tobytes() for _, at in dealt], pa.binary())})

    def shared_anchors(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part, np.uint32) for part in table.column("anchors").to_pylist()]
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        values = values[counts > 1]
        return _table({"block": (table.column("block").to_pylist(), pa.int32()),
                       "shard": (table.column("shard").to_pylist(), pa.int32()),
                       "anchors": ([part[_in(part, values)].tobytes() for part in parts], pa.binary())})

    def passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table(dict(zip(("shard", "block", "anchors", "contents", "firsts", "lasts", "sizes", "texts"),
                                   [([], pa.int32())] * 2 + [([], pa.binary())] * 6)))
        finder = Finder()
        place = lambda shard, tags: np.uint64(shard << 32) | tags.astype(np.uint64)
        places = lambda anchors: (anchors % np.uint64(shards) << np.uint64(32)) | _tags(anchors).astype(np.uint64)
        elsewhere = np.sort(np.concatenate([np.empty(0, np.uint64), *(
            place(shard, np.frombuffer(tags, np.uint32))
            for shard, tags in zip(answers.column("shard").to_pylist(), answers.column("anchors").to_pylist()))]))
        groups = [(ids, text, finder.passages(text, lengths)) for ids, text, lengths in _groups(table)]
        anchor = np.concatenate([found.anchor for *_, found in groups])
        owner = np.concatenate([ids[found.document] for ids, _, found in groups])
        order = np.argsort(anchor, kind="stable")
        anchor, owner = anchor[order], owner[order]
        again = (anchor[1:] == anchor[:-1]) & (owner[1:] != owner[:-1])
        values = anchor[np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)]]
        wanted = np.union1d(anchor[1:][again], values[_in(places(values), elsewhere)])
        held = []
        for ids, text, found in groups:
            at = np.flatnonzero(_in(found.anchor, wanted))
            order = at[np.lexsort((ids[found.document[at]], found.content[at]))]
            content = found.content[order]
            head = np.flatnonzero(np.append(True, content[1:] != content[:-1])) if len(order) else order
            tail = np.append(head[1:], len(order)) - 1 if len(order) else order
            chosen, owners = order[head], ids[found.document[order]]
            held.append((found.anchor[chosen], content[head], owners[head], owners[tail],
                         [text[start:end + LENGTH - 1] for start, end in zip(found.start[chosen], found.end[chosen])]))
        anchor, content, first, last = (np.concatenate([part[i] for part in held]) for i in range(4))
        texts_ = [text for part in held for text in part[4]]
        dealt = list(_dealt(anchor, shards))
        packed = lambda values: ([values[at].tobytes() for _, at in dealt], pa.binary())
        return _table({
            "shard": ([i for i, _ in dealt], pa.int32()), "block": ([table.column("block")[0].as_py()] * len(dealt), pa.int32()),
            "anchors": packed(_tags(anchor)), "contents": packed(content), "firsts": packed(first), "lasts": packed(last),
            "sizes": packed(np.array([len(text) for text in texts_], np.int64)),
            "texts": ([b"".join([texts_[i] for i in at]) for _, at in dealt], pa.binary())})

    def answers_of_shard(table: pa.Table) -> pa.Table:
        number = lambda name, kind: [np.frombuffer(part, kind) for part in table.column(name).to_pylist()]
        contents, lasts, sizes = number("contents", np.uint64), number("lasts", np.int64), number("sizes", np.int64)
        content, first, size = (np.concatenate(x) for x in (contents, number("firsts", np.int64), sizes))
        text = b"".join(table.column("texts").to_pylist())
        begin = np.cumsum(size) - size
        order = np.lexsort((first, content))
        head = order[np.append(True, content[order][1:] != content[order][:-1])]
        found = first_holders(
            np.concatenate(number("anchors", np.uint32))[head], [text[a:a + n] for a, n in zip(begin[head], size[head])], first[head])
        known, stretch = content[head], np.cumsum(found.steps) - found.steps
        lowest = np.minimum.reduceat(found.documents, stretch)
        rows = []
        for block, own, last in zip(table.column("block").to_pylist(), contents, lasts):
            at = np.searchsorted(known, own)
            at = at[lowest[at] < last]
            if len(at):
                places = _ranges(stretch[at], found.steps[at])
                rows.append((block, known[at].tobytes(), found.steps[at].tobytes(),
                             found.offsets[places].tobytes(), found.documents[places].tobytes()))
        return _table({name: (list(column), kind) for name, column, kind in zip(
            ("block", "contents", "steps", "offsets", "holders"), zip(*rows) if rows else [()] * 5,
            [pa.int32()] + [pa.binary()] * 4)})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(answers.column(name).to_pylist()), kind)
        content, steps = joined("contents", np.uint64), joined("steps", np.int64)
        offsets, holders = joined("offsets", np.int64), joined("holders", np.int64)
        begin, order = np.cumsum(steps) - steps, np.argsort(content, kind="stable")
        content, steps, begin = content[order], steps[order], begin[order]
        finder, rows = Finder(), []
        for ids, text, lengths in _groups(table) if table.num_rows else ():
            found = finder.passages(text, lengths)
            hit = np.flatnonzero(_in(found.content, content))
            at = np.searchsorted(content, found.content[hit])
            run = np.repeat(np.arange(len(hit)), steps[at])
            step = np.arange(len(run)) - np.repeat(np.cumsum(steps[at]) - steps[at], steps[at])
            place = begin[at][run] + step
            start = found.start[hit][run]
            last_step = step == steps[at][run] - 1
            until = np.where(last_step, found.end[hit][run], start + offsets[np.minimum(place + 1, max(len(offsets) - 1, 0))]) \
                if len(run) else start
            gone = holders[place] < ids[found.document[hit]][run]
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, (start + offsets[place])[gone], 1)
            np.add.at(change, (until + LENGTH - 1)[gone], -1)
            removed = np.cumsum(change[:-1]) > 0
            data, stop = np.frombuffer(text, np.uint8), 0
            for name, length in zip(ids.tolist(), lengths.tolist()):
                mask = removed[stop:stop + length]
                spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(length > 0 and mask[0])
                kept = data[stop:stop + length][~mask].tobytes() if spans else text[stop:stop + length]
                rows.append((name, length, length - len(kept), spans, kept))
                stop += length
        return _table({name: (list(column), kind) for name, column, kind in zip(
            ("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), zip(*rows) if rows else [()] * 5,
            [pa.int64()] * 4 + [pa.binary()])})

    shared = texts.groupBy("block").applyInArrow(anchors, "shard int, block int, anchors binary") \
        .groupBy("shard").applyInArrow(shared_anchors, "block int, shard int, anchors binary")
    found = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        passages, "shard int, block int, anchors binary, contents binary, firsts binary, lasts binary, sizes binary, texts binary")
    holders = found.groupBy("shard").applyInArrow(
        answers_of_shard, "block int, contents binary, steps binary, offsets binary, holders binary")
    return texts.groupBy("block").cogroup(holders.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones, as sizes and a checksum."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
