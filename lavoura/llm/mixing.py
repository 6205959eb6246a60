"""Mix sources to target weights by exact word budgets.

Every source gets a share of the corpus in proportion to its weight, but no more than a few
times its own size. Within a source, documents follow a keyed random order; running word
sums along that order decide how often each document is taken, so a source larger than its
budget is cut and a smaller one repeated for whole epochs and part of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.llm.words import read, word_count

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
ORDER_SEED = 20240


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Word budget of each source, from rows (mix_source, source_size).

    Sources take the weights in turn by name, null last. Together they get as many words as
    there are; a source stops at max_epochs times its size and the others share the rest by
    weight. The water level (words per unit of weight) is found in one pass: sources
    are ordered by the level at which they fill up, and the first that doesn't fill sets it.
    """
    by_name = Window.orderBy(F.col("mix_source").asc_nulls_last())
    by_limit = Window.orderBy("full_level", "place")
    everything = Window.partitionBy()
    cap = F.col("source_size") * max_epochs
    filled = F.coalesce(F.sum(cap).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1))
        .withColumn("full_level", cap / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_level"), F.struct(
            "full_level", "place", "level"))).over(everything)["level"])
        .select("mix_source", "source_size",
                F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def mixed(
    docs: DataFrame, *kept: Column, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS,
    whole_documents: bool = False,
) -> DataFrame:
    """The kept columns with size, source_size, target and taken (words, repeats counted).

    The random key's range is cut into equal stretches, several per shuffle partition; word
    sums per source and stretch give each stretch its starting sum, and a running sum inside
    the stretch does the rest. So a source with most of the rows is spread over all tasks,
    and the result doesn't depend on how many stretches there are. The document on which a
    budget ends is taken in part; with whole_documents it is taken if half of it fits.
    Null texts have no words. Repeated rows count as documents of their own.
    """
    stretches = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(F.lit(ORDER_SEED), F.col("doc_id")).bitwiseAND(F.lit((1 << 63) - 1))
    rows = docs.select(
        *kept, F.col("source").alias("mix_source"), F.col("doc_id").alias("mix_id"), key.alias("mix_key"),
        word_count(F.col("text")).alias("size"))
    rows = rows.withColumn("stretch", F.expr(f"mix_key div {(1 << 63) // stretches + 1}L"))
    sums = rows.groupBy("mix_source", "stretch").agg(F.sum("size").alias("stretch_size"))
    targets = source_targets(
        sums.groupBy("mix_source").agg(F.sum("stretch_size").alias("source_size")), weights, max_epochs)
    before = Window.partitionBy("mix_source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sums.withColumn("start", F.coalesce(F.sum("stretch_size").over(before), F.lit(0))).alias("s")
        .join(targets.alias("t"), F.col("s.mix_source").eqNullSafe(F.col("t.mix_source")))
        .select("s.mix_source", "s.stretch", "start", "source_size", "target")
    )
    inside = Window.partitionBy("d.mix_source", "d.stretch").orderBy("mix_key", "mix_id", "size")
    sofar = F.col("start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0)
    left = F.col("budget") - F.col("epochs") * F.col("source_size") - F.col("before")
    if whole_documents:
        part = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0)
    else:
        part = F.greatest(F.lit(0), F.least(F.col("size"), left))
    return (
        rows.alias("d").join(starts.alias("s"), F.col("d.mix_source").eqNullSafe(F.col("s.mix_source"))
                             & (F.col("d.stretch") == F.col("s.stretch")))
        .withColumn("before", sofar).withColumn("budget", budget).withColumn("epochs", epochs)
        .withColumn("taken", (F.col("epochs") * F.col("size") + part).cast("long"))
        .drop("mix_source", "mix_id", "mix_key", "stretch", "start", "before", "budget", "epochs")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and budget."""
    return mixed(read(spark, folder, "documents"), F.col("doc_id"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, whole, each repeated as often as it is taken.

    Documents without words add nothing to a budget and are left out.
    """
    rows = mixed(docs, F.struct("*").alias("document"), whole_documents=True).where("taken > 0")
    return rows.select("document", F.explode(F.sequence(F.lit(1), F.expr("taken div size")))).select("document.*")
