"""Numbering rows in order without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, order: Sequence[str | Column], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each value of the integer column ``group``, by ``order``.

    The rows are sorted once across all tasks and written as a checkpoint. A task's rows of a
    group then need only the number of rows that earlier tasks hold of it. That table has at most
    as many rows as there are tasks and groups, so it is broadcast: use this for groups whose
    number is small, however many rows one of them has.
    """
    placed = (
        df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)).checkpoint()
    )
    held = placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_of")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("_group", "_of", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    found = placed.join(F.broadcast(held), (F.col(group) == F.col("_group")) & (F.col("_task") == F.col("_of")))
    return found.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))
