"""Codes and labels: municipality codes, postal codes, file periods, classes and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.text import trim_unicode


def municipality_code(c: Column) -> Column:
    """Trim, drop one trailing '.0', keep digits; empty, 0 and 0000000 give null; no padding."""
    t = F.regexp_replace(trim_unicode(c), r"\.0$", "")
    t = F.regexp_replace(t, "[^0-9]", "")
    return F.when(~t.isin("", "0", "0000000"), t)


def padded_municipality_code(c: Column) -> Column:
    """municipality_code left-padded with zeros to 7 digits when shorter (never truncated)."""
    t = municipality_code(c)
    return F.when(F.length(t) < 7, F.lpad(t, 7, "0")).otherwise(t)


def postcode(c: Column) -> Column:
    """Digits only, left-padded with zeros to 8 (longer stays); null when there is no digit."""
    d = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(d) == 0, F.lit(None).cast("string")).when(
        F.length(d) < 8, F.lpad(d, 8, "0")
    ).otherwise(d)


def format_postcode(c: Column) -> Column:
    """Pad to 8 digits and put a hyphen after the fifth: 74000000 gives 74000-000."""
    p = F.when(F.length(c) < 8, F.lpad(c, 8, "0")).otherwise(c)
    return F.when(c.isNotNull(), F.concat(F.substring(p, 1, 5), F.lit("-"), F.substring(p, 6, 1 << 20)))


def file_period(name: Column) -> Column:
    """First two runs of four digits joined by '_', the only run, or 'nao_identificado'."""
    runs = F.regexp_extract_all(name, F.lit("([0-9]{4})"), 1)
    return (
        F.when(F.size(runs) >= 2, F.concat_ws("_", F.slice(runs, 1, 2)))
        .when(F.size(runs) == 1, runs[0])
        .otherwise(F.lit("nao_identificado"))
    )


def year_status(year: Column) -> Column:
    """ANO_COMPLETO up to the last complete year, ANO_PARCIAL for the partial year, else ANO_A_VALIDAR."""
    return (
        F.when(year <= config.LAST_COMPLETE_YEAR, F.lit("ANO_COMPLETO"))
        .when(year == config.PARTIAL_YEAR, F.lit("ANO_PARCIAL"))
        .otherwise(F.lit("ANO_A_VALIDAR"))
    )


def concentration_class(hhi: Column) -> Column:
    """Concentration class of an (unrounded) HHI: below 1500 low, below 2500 moderate, else high."""
    low, moderate, high = config.CONCENTRATION_CLASSES
    return (
        F.when(hhi < config.HHI_MODERATE, F.lit(low))
        .when(hhi < config.HHI_HIGH, F.lit(moderate))
        .when(hhi.isNotNull(), F.lit(high))
    )


def market_size_band(premium: Column) -> Column:
    """Market-size band of a municipal net premium."""
    expr = None
    for threshold, label in config.SIZE_BANDS:
        expr = (F.when if expr is None else expr.when)(premium >= threshold, F.lit(label))
    return expr.otherwise(F.lit(config.SIZE_BAND_LOWEST))
