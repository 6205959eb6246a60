"""The jobs: one function per output table taking (spark, folder), and *_of variants taking DataFrames.

Some jobs have a DuckDB statement of what they return, in a .sql file named after the job
beside its module; `reference_sql` reads it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB SQL of a job, over views named after the input tables."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
