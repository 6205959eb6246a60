"""Writers: Parquet (Snappy or ZSTD, optionally partitioned) and CSV with or without a BOM.

Every writer replaces earlier output at the path. Spark removes that output before the job
starts, so readers find nothing meanwhile; a rerun after a failure neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def write_parquet(df: DataFrame, path: str, compression: str = "zstd", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", bom: bool = False, single_file: bool = True) -> None:
    """CSV with a header; with `bom`, the header starts with a UTF-8 byte-order mark.

    single_file: one output file (for small report tables read by people); ordering of
    the input is kept.
    """
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("sep", sep).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def write_layers(layer: DataFrame, path: str, keys: tuple[str, ...] = ("grade", "periodo")) -> None:
    """One layer per grid and period: a dataset partitioned by both keys.

    Empty layers have no partition, so they are skipped by construction.
    """
    write_parquet(layer.repartition(*[F.col(k) for k in keys]), path, compression="zstd", partition_by=list(keys))
