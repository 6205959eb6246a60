"""Brazilian display text for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number_br(c: Column) -> Column:
    """Round half to even to whole units and group thousands with '.': 1234567.5 -> 1.234.568.

    A null value gives '-'.
    """
    text = F.translate(F.format_number(F.rint(c.cast("double")), 0), ",", ".")
    return F.coalesce(text, F.lit("-"))


def money_br(c: Column) -> Column:
    """'R$ ' followed by the whole-number format; null gives '-'."""
    text = F.concat(F.lit("R$ "), F.translate(F.format_number(F.rint(c.cast("double")), 0), ",", "."))
    return F.coalesce(text, F.lit("-"))


def percent_br(c: Column, places: int = 1) -> Column:
    """Percentage with a decimal comma and '%': 12.34 -> '12,3%'; null gives '-'."""
    text = F.translate(F.format_number(c.cast("double"), places), ",.", ".,")
    return F.coalesce(F.concat(text, F.lit("%")), F.lit("-"))
