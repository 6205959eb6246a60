"""Incremental ingestion of landed policy rows with Structured Streaming.

New landed row files are read as a file stream; each micro-batch goes through the same
cleaning as the full rebuild. Progress (and, for the summary, the aggregate state) is
kept in a checkpoint folder, so a restarted job neither loses nor repeats a row: the
file sink commits each batch exactly once, and the summary is rewritten whole from the
checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lavoura.plans.audits import YEAR_STATE_SUMS, year_state_ratios
from lavoura.plans.base import build_base, read_policy_base
from lavoura.functions.numbers import count_true, zsum
from lavoura.session import configure, scratch_folder
from lavoura.sources.tables import POLICY_TEXT_COLUMNS, with_read_nulls

# As a pattern, the path may be a single file as well as a folder of files.
POLICY_ROWS = "{folder}/{{policy_rows.parquet}}"

POLICY_ROW_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("source_line", LongType())]
    + [StructField(c, StringType()) for c in POLICY_TEXT_COLUMNS]
)


def landed_row_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                      files_per_batch: int | None = None) -> DataFrame:
    """Landed policy rows as a stream: every new Parquet file in `folder` matching `pattern`.

    `folder` may also be a path pattern.

    The layout is fixed (file, line and the text columns), so no schema is inferred;
    columns a file lacks read as null.
    """
    configure(spark)
    reader = spark.readStream.schema(POLICY_ROW_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_read_nulls(reader.parquet(folder))


def start_policy_base_stream(rows: DataFrame, base_path: str, checkpoint: str, once: bool = True):
    """Append each batch of cleaned rows to the base, partitioned by policy year."""
    writer = (build_base(rows).writeStream.format("parquet").option("path", base_path)
              .option("checkpointLocation", checkpoint).partitionBy("ano_apolice").outputMode("append"))
    return writer.trigger(availableNow=True).start() if once else writer.start()


def stream_policy_base(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed rows available now into a fresh base and return the base."""
    run = scratch_folder(spark, "policy-base-stream")
    rows = landed_row_stream(spark, POLICY_ROWS.format(folder=folder.rstrip("/")))
    query = start_policy_base_stream(rows, f"{run}/base", f"{run}/checkpoint")
    query.awaitTermination()
    return read_policy_base(spark, f"{run}/base")


def start_year_state_stream(rows: DataFrame, summary_path: str, checkpoint: str, once: bool = True):
    """Keep per (year, state) totals in checkpointed state; rewrite the summary each batch.

    There is no watermark: every arriving row updates its group, whatever its year, and
    the state holds one row per (year, state), so it stays small.
    """
    base = build_base(rows)
    totals = base.groupBy("ano_apolice", "uf").agg(
        F.count(F.lit(1)).alias("registros"),
        *[zsum(F.col(c)).alias(c) for c in YEAR_STATE_SUMS],
        count_true(F.col("tem_indenizacao")).alias("registros_com_indenizacao"),
        count_true(F.col("tem_subvencao")).alias("registros_com_subvencao"),
    )

    def write_summary(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(summary_path)

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write_summary))
    return writer.trigger(availableNow=True).start() if once else writer.start()


def stream_year_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the summary stream over all rows available now and return the current summary."""
    run = scratch_folder(spark, "year-state-stream")
    rows = landed_row_stream(spark, POLICY_ROWS.format(folder=folder.rstrip("/")))
    query = start_year_state_stream(rows, f"{run}/summary", f"{run}/checkpoint")
    query.awaitTermination()
    return year_state_ratios(spark.read.parquet(f"{run}/summary"))
