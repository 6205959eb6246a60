"""A planning barrier for long chains of derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derived_columns_barrier(df: DataFrame) -> DataFrame:
    """Keep later filters from being rewritten into the projections below.

    Cleaning jobs derive columns through several projections whose expressions reuse
    each other. Pushing a filter on a derived column down through them substitutes
    every alias, and the rewritten predicate grows combinatorially (at planning time and
    per row, since filters do not share common subexpressions). Re-emitting each row
    through a one-element generator makes every column a generator output, which
    predicate pushdown does not cross; the generator is code-generated and adds no
    shuffle.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.array(row)))
