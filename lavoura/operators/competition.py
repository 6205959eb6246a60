"""Competition measures within a market: totals, shares, ranks, leaders and HHI.

They run on already aggregated rows (one per market member), so each window partition
holds one market's members, which stays small however many policies the market has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lavoura.functions.numbers import ratio


def market_window(keys: list[str]):
    return Window.partitionBy(*keys)


def total_over(value: str, keys: list[str]) -> Column:
    return F.sum(F.col(value)).over(market_window(keys))


def share_of(value: str, total: Column, scale: float = 1.0) -> Column:
    """Member value over the market total, null unless the total is above 0."""
    return ratio(F.col(value), total, scale)


def rank_desc(value: str, keys: list[str]) -> Column:
    """Rank with gaps by value, largest first (nulls last)."""
    return F.rank().over(market_window(keys).orderBy(F.col(value).desc_nulls_last()))


def dense_rank_desc(value: str, keys: list[str]) -> Column:
    return F.dense_rank().over(market_window(keys).orderBy(F.col(value).desc_nulls_last()))


def hhi_over(share: str, keys: list[str], share_scale: float = 1.0) -> Column:
    """10,000 times the sum of squared shares over the market (null shares as 0)."""
    s = F.coalesce(F.col(share), F.lit(0.0)) / F.lit(share_scale)
    return F.sum(s * s).over(market_window(keys)) * F.lit(10000.0)


def leaders_with_ties(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows whose value is the largest of their market; tied leaders all stay."""
    top = F.max(F.col(value)).over(market_window(keys))
    return df.withColumn("_top", top).where(F.col(value) == F.col("_top")).drop("_top")


def single_leader(df: DataFrame, keys: list[str], category: str, value: str,
                  out: str, value_out: str | None = None) -> DataFrame:
    """One leader per group: the category with the largest summed value.

    Ties go to the smallest name with null ranked last, yet a null category wins outright
    when its total is the largest. `df` holds one row per (keys, category) with the
    summed `value`; the result has one row per group with the leader in `out` (and its
    value in `value_out` when given). Reduction is a plain aggregate (min_by over an
    ordering struct), so it combines partially on each mapper.
    """
    order = F.struct(
        (-F.col(value)).alias("neg_value"),
        F.col(category).isNull().alias("is_null"),
        F.col(category).alias("name"),
    )
    aggs = [F.min_by(F.col(category), order).alias(out)]
    if value_out:
        aggs.append(F.min_by(F.col(value), order).alias(value_out))
    return df.groupBy(*keys).agg(*aggs)


def hhi_of_members(df: DataFrame, keys: list[str], value: str, out: str = "hhi_premio") -> DataFrame:
    """HHI per group from one row per member with its summed value.

    Shares are member value over the group total, 0 when that total is not above 0. Two
    aggregate levels: the total by a window over members, then the sum of squares.
    """
    total = F.sum(F.col(value)).over(market_window(keys))
    share = F.when(total > 0, F.col(value) / total).otherwise(F.lit(0.0))
    with_share = df.select(*keys, share.alias("_share"))
    return with_share.groupBy(*keys).agg((F.sum(F.col("_share") * F.col("_share")) * 10000.0).alias(out))
