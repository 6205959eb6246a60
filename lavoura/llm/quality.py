"""Document quality rules with verdicts on whole hosts.

A document fails when it is too short or repeats itself too much. Failures are then counted
per host, each host's failure rate is shrunk towards the corpus by a beta prior fitted to
all hosts, and a host whose shrunk rate is too high loses its other documents as well. The
shrinking keeps small hosts from being condemned by one or two bad pages.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lavoura.llm.words import bound_batches, read
from lavoura.session import checkpointed

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5

_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: list[bytes]) -> int:
    """Words lying in a three-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def _measure(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACE + _CONTINUATION)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in _MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    """Word and repetition counts of UTF-8 texts; all zero for a null text."""
    rows = (_measure(text.as_py() or b"") for text in texts)
    return pa.array([dict(zip(_MEASURES, row)) for row in rows], pa.struct([(name, pa.int64()) for name in _MEASURES]))


def host_of(source: Column) -> Column:
    """Host of a URL in lower case, or the whole value where it is no URL; '' for null."""
    return F.coalesce(
        F.lower(F.regexp_extract(source, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))


def measured(docs: DataFrame, *kept: Column) -> DataFrame:
    """The kept columns, each document's measures, its host and whether its own rules fail."""
    bound_batches(docs.sparkSession)
    rows = docs.select(*kept, host_of(F.col("source")).alias("host"),
                       text_measures(F.col("text").cast("binary")).alias("measures"))
    words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    return rows.withColumn(
        "base_failed", (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words))


def rejected_hosts(rows: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Hosts whose failure rate, shrunk by the corpus-wide beta prior, exceeds max_rate.

    The prior's mean is the failure rate of all hosts' documents and its strength follows from
    how much more the hosts' rates differ than they would by chance (method of moments): alike
    hosts are pulled strongly to the mean, very different ones hardly at all. Documents without
    a host (host is '') have no part in this.
    """
    hosts = checkpointed(rows.where("host != ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")))
    n_hosts, total, failed, squares, sizes = hosts.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum("failed"), F.sum(F.col("failed") * F.col("failed") / F.col("n")),
        F.sum(F.col("n").cast("double") * F.col("n"))).first()
    if not total:
        return hosts.select("host").where(F.lit(False))
    mean = failed / total
    # In units of the variance of one document: chance alone gives n_hosts - 1, and each unit of
    # correlation between documents of a host adds the number of documents that tell about it.
    spread = (squares - total * mean * mean) / max(mean * (1 - mean), 1e-9)
    telling = total - sizes / total - (n_hosts - 1)
    correlation = max((spread - (n_hosts - 1)) / telling if telling > 1e-6 else 0.0, 1e-9)
    strength = max(1 / correlation - 1, 1.0)
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.where(shrunk > max_rate).select("host")


def with_verdicts(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add kept: the document passes its own rules and its host isn't rejected."""
    marked = rows.join(hosts.withColumn("host_rejected", F.lit(True)), "host", "left")
    return marked.withColumn("kept", ~F.col("base_failed") & F.col("host_rejected").isNull())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document.

    Null and empty texts have no words and fail. Documents without a source are
    judged by their own rules only. Repeated rows are judged one by one. An empty table gives an empty result.
    """
    rows = checkpointed(measured(read(spark, folder, "documents"), F.col("doc_id")))
    return with_verdicts(rows, rejected_hosts(rows)).select("doc_id", "measures.*", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged."""
    hosts = rejected_hosts(measured(docs))
    rows = measured(docs, F.struct("*").alias("document"))
    return with_verdicts(rows, hosts).where("kept").select("document.*")
