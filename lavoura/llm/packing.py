"""Pack token streams into sequences of fixed length with little padding.

A document's tokens fill whole sequences first; the remainders are combined by minimum bin
slack: starting from the longest remainder, a bitset holds every sum that the remaining
lengths can reach, the reachable sum closest to the free space wins, and walking back through
the bitsets gives the lengths that make it up. Remainders are counted by length, so one
solution is applied as often as the counts allow.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.llm.words import bound_batches, read

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
# Sequences may end in this many padding tokens; remainders that fit no better are cut.
MAX_PADDING = 4
# Remainders held by a task before it packs them; what doesn't fill a sequence is carried over.
POOL = 20_000
# Words whose tokens a task remembers at once.
REMEMBERED_WORDS = 200_000

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that is too long for the matcher of the split pattern, which remembers every character it may give back.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECE_FIELDS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Tokens:
    """Token ids of texts as little-endian unsigned 32-bit numbers, by byte-level BPE ranks.

    The split pattern always starts a new token at a single space between two words, so the
    ids of a text are those of its space-separated parts. Those are remembered, and the
    unknown ones of many texts are tokenised in one go. A text with a space beside other
    white space is tokenised as a whole.
    """

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self.known: dict[str, bytes] = {}  # b"" for a part that can't be tokenised by itself

    def encode(self, text: str) -> bytes:
        ids, start = [], 0
        for gap in _LONG_GAP.finditer(text):
            # A gap is one piece for the split pattern, but for its last character before a word.
            end = gap.end() - (gap.end() < len(text))
            ids += self.encoding.encode(text[start:gap.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[gap.start():end])
            start = end
        return np.array(ids + self.encoding.encode(text[start:], allowed_special="all"), "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space."""
        plain = [word for word in words if word and not word[0].isspace() and not _LONG_GAP.search(word)]
        text = " ".join(["", *plain])
        if any(token in text for token in SPECIAL_TOKENS):
            plain = [word for word in plain if not any(token in word for token in SPECIAL_TOKENS)]
            text = " ".join(["", *plain])
        self.known.update(dict.fromkeys(words, b""))
        ids = np.array(self.encoding.encode_ordinary(text), "<u4")
        word_ends = np.cumsum([1 + len(word.encode()) for word in plain])
        cuts = 4 * (np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends) + 1)
        data, start = ids.tobytes(), 0
        for word, end in zip(plain, cuts.tolist()):
            self.known[word] = data[start:end]
            start = end

    def of(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        parts = [text.split(" ") for text in texts]
        found = [list(map(self.known.get, words[1:])) for words in parts]
        self.learn({word for words, ids in zip(parts, found) if None in ids
                    for word, known in zip(words[1:], ids) if known is None})
        for text, words, ids in zip(texts, parts, found):
            if None in ids:
                ids = [self.known[word] if known is None else known for word, known in zip(words[1:], ids)]
            yield self.encode(text) if b"" in ids else self.encode(words[0]) + b"".join(ids)


def best_fill(counts: list[int], space: int) -> list[int]:
    """Lengths whose sum comes closest to space without exceeding it; counts[n] pieces have length n."""
    reached, steps, limit = 1, [], (1 << (space + 1)) - 1
    for length in range(min(space, len(counts) - 1), 0, -1):
        for _ in range(min(counts[length], space // length)):
            steps.append((length, reached))
            reached |= (reached << length) & limit
            if reached >> space & 1:
                break
        if reached >> space & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def fill_patterns(counts: list[int], capacity: int, max_padding: int) -> Iterator[tuple[list[int], int]]:
    """Patterns of lengths that leave at most max_padding free, and how many sequences each fills."""
    counts, longest = list(counts), len(counts) - 1
    while longest:
        if not counts[longest]:
            longest -= 1
            continue
        counts[longest] -= 1
        pattern = [longest, *best_fill(counts, capacity - longest)]
        counts[longest] += 1
        if capacity - sum(pattern) > max_padding:
            longest -= 1
            continue
        times = min(counts[length] // pattern.count(length) for length in set(pattern))
        for length in pattern:
            counts[length] -= times
        yield pattern, times


class Packer:
    """Packs one task's documents; the sequence numbers of different tasks don't meet.

    Its rows are (document, start, ids, tokens of the document, sequence, offset).
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.held: list[list[tuple]] = [[] for _ in range(capacity)]
        self.pieces = 0

    def hold(self, document: object, start: int, ids: bytes, total: int) -> None:
        self.held[len(ids) // 4].append((document, start, ids, total))
        self.pieces += 1

    def add(self, document: object, ids: bytes) -> Iterator[tuple]:
        """Fill whole sequences with the document's tokens and hold its remainder."""
        total = len(ids) // 4
        full = total // self.capacity * self.capacity
        for start in range(0, full, self.capacity):
            yield document, start, ids[4 * start:4 * (start + self.capacity)], total, self.sequence, 0
            self.sequence += 1
        if full < total:
            self.hold(document, full, ids[4 * full:], total)

    def settle(self, last: bool) -> Iterator[tuple]:
        """Pack the held remainders; only the last call leaves a sequence partly filled."""
        for pattern, times in fill_patterns([len(pieces) for pieces in self.held], self.capacity, MAX_PADDING):
            for _ in range(times):
                offset = 0
                for length in pattern:
                    yield *self.held[length].pop(), self.sequence, offset
                    offset += length
                self.sequence += 1
        rest = [piece for pieces in self.held for piece in pieces]
        self.held, self.pieces = [[] for _ in range(self.capacity)], 0
        tokens = sum(len(piece[2]) // 4 for piece in rest)
        open_tokens = tokens if last else tokens // self.capacity * self.capacity
        offset = 0
        for document, start, ids, total in rest:
            while ids and open_tokens:
                length = min(len(ids) // 4, self.capacity - offset, open_tokens)
                yield document, start, ids[:4 * length], total, self.sequence, offset
                ids, start, open_tokens = ids[4 * length:], start + length, open_tokens - length
                offset = (offset + length) % self.capacity
                self.sequence += not offset
            if ids:
                self.hold(document, start, ids, total)


def packed(docs: DataFrame, name: Column, ranks: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents, each with the name, its token ids and its place in a sequence.

    ranks is the path of a .tiktoken rank file that every executor can read. Tokenising
    and packing need no shuffle: each task packs its own documents and leaves at most one
    sequence unfilled. A null or empty text is one closing token. Repeated rows are packed as
    documents of their own. No rows give no pieces.
    """
    bound_batches(docs.sparkSession)
    name_type = docs.select(name.alias("doc_id")).schema[0].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = Tokens(ranks), Packer(capacity, TaskContext.get().partitionId() << 40)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        kind = None

        def settled(rows: list[tuple]) -> pa.RecordBatch:
            names, starts, ids, totals, sequences, offsets = zip(*rows) if rows else [()] * 6
            numbers = lambda values: pa.array(values, pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(names, kind), numbers(starts), numbers([len(x) // 4 for x in ids]), pa.array(ids, pa.binary()),
                 numbers(totals), numbers(sequences), numbers(offsets)],
                ["doc_id", *(field.split()[0] for field in PIECE_FIELDS.split(", "))])

        for batch in batches:
            kind = batch.column("doc_id").type
            for first in range(0, batch.num_rows, 500):
                part, rows = batch.slice(first, 500), []
                texts = [text or "" for text in part.column("text").to_pylist()]
                for document, ids in zip(part.column("doc_id").to_pylist(), tokens.of(texts)):
                    rows += packer.add(document, ids + end)
                if packer.pieces >= POOL:
                    rows += packer.settle(last=False)
                yield settled(rows)
        if kind is not None:
            yield settled(list(packer.settle(last=True)))

    return docs.select(name.alias("doc_id"), "text").mapInArrow(pack, f"doc_id {name_type}, {PIECE_FIELDS}")


def rank_file(tokenizer_folder: str | None = None) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def packed_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of the documents with their token ids; the folder defaults to TOKENIZER_DIR."""
    return packed(docs, F.col("doc_id"), rank_file(tokenizer_folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    return packed_documents(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
