"""Approximate distinct counts and quantiles, and exact distributed top-k.

Approximate aggregates are HyperLogLog++ sketches and Greenwald-Khanna
summaries inside Spark's own aggregates: fixed-size, mergeable partial
states, so a group holding a third of all rows costs one small state per
map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 2% keeps estimates within 5% of the
# exact count for well over 95% of groups with about 3 KB of state per group.
DISTINCT_RSD = 0.02
# Quantile summary accuracy: rank error at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-NULL values, as a double."""
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(col: str | Column, quantiles: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """An array of approximate quantiles of the non-NULL values."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", tiebreak: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k (exact).

    Ranking a whole group in one window task would put a hot group on one
    executor.  Rows are first ranked within (group, hash bucket) and only the
    top ``k`` of each bucket survive; the final ranking then sees at most
    ``k * buckets`` rows per group.
    """
    salt = F.pmod(F.hash(F.col(tiebreak) if tiebreak else F.struct(*df.columns)), F.lit(buckets))
    bucketed = df.withColumn("__bucket", salt)
    local = Window.partitionBy(*group_cols, "__bucket").orderBy(*order)
    survivors = (bucketed.withColumn("__local", F.row_number().over(local))
                 .where(F.col("__local") <= k).drop("__local", "__bucket"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
