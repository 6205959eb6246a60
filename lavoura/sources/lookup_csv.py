"""Read small lookup tables from CSV files whose delimiter and header spelling vary."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Postal-code ranges: each column with the header that names it, as a whole (exact) or in part.
POSTCODE_HEADERS = {
    "uf": {"exact": ("UF",)},
    "municipio_cep": {"part": ("CIDADE", "MUNICIP")},
    "cep_inicial": {"part": ("CEP DE", "CEP_INICIAL")},
    "cep_final": {"part": ("CEP AT", "CEP_FINAL")},
}


def matched_headers(header: Iterable[str], wanted: dict[str, dict[str, tuple[str, ...]]]) -> dict[str, int]:
    """Position of the first header that names each wanted column; spaces around it and case don't matter."""
    found = {}
    for position, name in enumerate(header):
        name = name.strip().upper()
        for column, names in wanted.items():
            if column not in found and (name in names.get("exact", ()) or any(part in name for part in names.get("part", ()))):
                found[column] = position
                break
    return found


def read_lookup_csv(spark: SparkSession, files: dict[str, str], wanted=POSTCODE_HEADERS,
                    delimiters: tuple[str, ...] = (",", ";")) -> DataFrame:
    """(arquivo, wanted columns) of UTF-8 CSV files, given as name and path.

    A file's delimiter is the first one under which its header names every wanted column. If
    none does, an error says which columns are missing. Texts come back character for
    character, quoted line breaks included; empty ones are null, and other columns are left out.
    (Where lines end in CR and LF, the same two characters inside quotes come back as LF.)
    """
    table = None
    for name, path in files.items():
        read = lambda sep: spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"') \
            .option("multiLine", True).option("enforceSchema", True).csv(path)
        trials = [(matched_headers(rows.columns, wanted), rows) for rows in map(read, delimiters)]
        found, rows = max(trials, key=lambda trial: len(trial[0]))
        missing = [column for column in wanted if column not in found]
        if missing:
            raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
        rows = rows.toDF(*map(str, range(len(rows.columns)))).select(
            F.lit(name).alias("arquivo"), *(F.nullif(F.col(f"`{found[column]}`"), F.lit("")).alias(column) for column in wanted))
        table = rows if table is None else table.unionByName(rows)
    if table is None:
        raise ValueError("no lookup files given")
    return table
