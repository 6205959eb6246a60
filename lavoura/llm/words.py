"""Words and tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.sources.tables import table_path

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return. On UTF-8 bytes, bytes.split() cuts at the same six characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that go to a Python worker at once.
BATCH_BYTES = 8 << 20

# Numbers of 64 bits in the table of bits by which rows are told apart before a join.
BIT_ROWS = 1 << 18


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table's Parquet file or folder, as it is."""
    return spark.read.parquet(table_path(folder, name))


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of a few megabytes, however long the texts are.

    Both the executor and its workers hold whole batches, for every task they run.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(setting).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(setting, str(BATCH_BYTES))


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mostly_among(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in others, and few besides, found without moving the rows.

    Long texts are cheaper to leave out before a join than to send. Each key of others sets one
    of some millions of bits, a table of at most BIT_ROWS rows, which is small enough to broadcast
    however many keys there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(64 * BIT_ROWS))
    number, bit = F.floor(place / 64), (place % 64).cast("int")
    bits = others.where(F.col(key).isNotNull()).select(number.alias("_number"), bit.alias("_bit")) \
        .groupBy("_number").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return rows.withColumn("_number", number).join(F.broadcast(bits), "_number") \
        .where(F.getbit("_bits", bit) == 1).drop("_number", "_bits")
