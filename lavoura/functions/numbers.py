"""Number parsing, rounding and guarded ratios as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lavoura.functions.text import WHITESPACE_CLASS


_THOUSANDS_ONLY = r"^-?[0-9]{1,3}(\.[0-9]{3})+$"


def number_text(c: Column) -> Column:
    """First step of rule N: '(x)' (after trimming) to '-x', keep only digits, comma, dot, minus."""
    negative = F.regexp_replace(c, f"^{WHITESPACE_CLASS}*\\((.*)\\){WHITESPACE_CLASS}*$", "-$1")
    t = F.when(c.contains("("), negative).otherwise(c)
    return F.regexp_replace(t, r"[^0-9,.\-]", "")


def number_from_text(s: Column) -> Column:
    """Second step of rule N on the output of number_text: resolve the separators and cast.

    With both separators the last one is the decimal mark; a comma alone is the decimal
    mark; dots alone are thousands marks only in the 1.234.567 pattern. Only digits,
    separators and minus remain, so the double cast accepts exactly the plain decimal
    forms and rejects '--5', '1.2.3', '-' or ''. Separators are handled with translate
    and instr (no regular expression) to keep the generated code small.
    """
    backwards = F.reverse(s)
    last_comma = F.instr(backwards, ",")
    last_dot = F.instr(backwards, ".")
    normalised = (
        F.when((last_comma > 0) & (last_dot > 0),
               F.when(last_comma < last_dot, F.translate(s, ",.", ".")).otherwise(F.translate(s, ",", "")))
        .when(last_comma > 0, F.translate(s, ",", "."))
        .when((last_dot > 0) & s.rlike(_THOUSANDS_ONLY), F.translate(s, ".", ""))
        .otherwise(s)
    )
    return normalised.try_cast("double")


def parse_number(c: Column) -> Column:
    """Rule N: read Brazilian and international number text as a double.

    1.234,56 and 1,234.56 give 1234.56; R$ 1.000 gives 1000; (12,5) gives -12.5;
    1,234 gives 1.234; -23.456 gives -23456; 1e5 gives 15; 1,234,567 and abc give null.
    Jobs parsing many fields use number_text and number_from_text in two projections so
    the cleaned text is computed once per field.
    """
    return number_from_text(number_text(c))


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round half to even on the scaled double, as NumPy does: rint(x * 10^p) / 10^p."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column, places: int = 4) -> Column:
    """Round half away from zero to a number of places."""
    return F.round(c, places)


def to_whole_year(c: Column) -> Column:
    """Round a parsed year half to even and read it as a bigint (null when out of range)."""
    return F.rint(c).try_cast("bigint")


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """num / den (times scale) only when den is above 0; null for zero, negative or null."""
    if scale == 1.0:
        return F.when(den > 0, num / den)
    return F.when(den > 0, F.lit(scale) * num / den)


def pct(num: Column, den: Column) -> Column:
    return ratio(num, den, 100.0)


def zsum(c: Column) -> Column:
    """Sum where a null adds 0; exact decimal accumulation, returned as double.

    Summing decimals makes totals independent of row order and partitioning. What a decimal
    with six places can't hold (huge values, tiny fractions) is summed as double beside it;
    for amounts of money that part is 0.
    """
    exact = F.coalesce(c.try_cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))
    rest = F.coalesce(c.cast("double") - exact.cast("double"), F.lit(0.0))
    return F.sum(exact).cast("double") + F.sum(rest)


def count_true(c: Column) -> Column:
    """Number of rows where a boolean is true (null counts as false)."""
    return F.count(F.when(c, F.lit(1)))
