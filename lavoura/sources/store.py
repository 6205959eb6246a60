"""A store of tables that is replaced as a whole.

Each publication writes its tables into a folder of their own and then adds one line per table
to the store's list of publications. Readers follow the last complete publication, so they
always find a store: the earlier one until the last moment, and still the earlier one if a run
stops half-way. Earlier publications stay on disk until their owner removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lavoura.sources.sinks import write_layers, write_parquet

_PUBLISHED = "published"
_LINE = "number long, name string, path string, layout string"


def _publications(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_LINE).parquet(f"{store}/{_PUBLISHED}")


def publish(layers: dict[str, DataFrame], tables: dict[str, DataFrame], store: str, first: bool = False) -> None:
    """Replace the store's content by these layers (stored by grid and period) and tables.

    first: start a new store; otherwise the store must exist. One run may publish at a time.
    """
    spark = next(iter((layers | tables).values())).sparkSession
    number = 1 if first else (_publications(spark, store).agg(F.max("number")).first()[0] or 0) + 1
    folder, lines = f"{store}/content/{number}-{uuid.uuid4().hex}", []
    for name, table in (layers | tables).items():
        path = f"{folder}/{name}"
        write_layers(table, path) if name in layers else write_parquet(table, path)
        lines.append((number, name, path, table.schema.json()))
    # One task writes one file, which appears when the job commits: all lines or none.
    spark.createDataFrame(lines, _LINE).coalesce(1).write.mode("errorifexists" if first else "append").parquet(f"{store}/{_PUBLISHED}")


def read_published(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the store's last publication; an error names the table if it has none."""
    last = _publications(spark, store).groupBy("number").agg(F.collect_list(F.struct("name", "path", "layout")).alias("tables")) \
        .orderBy(F.desc("number")).first()
    for table in last.tables if last else ():
        if table.name == name:
            return spark.read.schema(StructType.fromJson(json.loads(table.layout))).parquet(table.path)
    raise LookupError(f"{store} holds no table {name}")
