"""Exact top-k per group without gathering a whole group in one task.

A window ``partitionBy(group).orderBy(...)`` with ``row_number() <= k`` sorts every row of a
group in one task; with few groups (two product lines, a handful of months) that is a few
tasks holding the whole table. Here the rows are first ranked within ``(group, slice)``,
where the slice is a hash of a spread column, keeping the local top k of each slice; the
final ranking then sorts at most ``slices * k`` candidates per group. The union of the local
top-k lists always contains the global top k, so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICES = 64


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: str,
    rank_col: str = "rank",
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order), with ``rank_col``."""
    groups = list(groups)
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(spread)), F.lit(slices)))
    local = Window.partitionBy(*groups, "_slice").orderBy(*order)
    candidates = sliced.withColumn("_lr", F.row_number().over(local)).where(F.col("_lr") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("_slice", "_lr")
    )
