"""Filters and projections over one change log.

Only the exact operations 'c' (create) and 'u' (update) count; any other spelling, a delete
or a null ``op`` is ignored. A null payload field means "not touched by this event".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import ProductSpec

CREATE = "c"
UPDATE = "u"


def is_create() -> Column:
    return F.col("op") == F.lit(CREATE)


def is_update() -> Column:
    return F.col("op") == F.lit(UPDATE)


def updates(log: DataFrame) -> DataFrame:
    """Update events (op exactly 'u')."""
    return log.where(is_update())


def applied_events(log: DataFrame) -> DataFrame:
    """Creates and updates (op exactly 'c' or 'u'); everything else is ignored."""
    return log.where(F.col("op").isin(CREATE, UPDATE))


def keyed_creates(products: DataFrame, key: str) -> DataFrame:
    """Creates whose ``data`` holds a non-null business key: (bank_acc_id, key_value, ts, data)."""
    return products.where(is_create() & F.col(f"data.{key}").isNotNull()).select(
        F.col("id").alias("bank_acc_id"),
        F.col(f"data.{key}").alias("key_value"),
        F.col("ts"),
        F.col("data"),
    )


def link_events(accounts: DataFrame, key: str) -> DataFrame:
    """Account updates that set ``key``: (accountId, link_value, link_ts, received_at).

    The unlink value '' is kept here; it simply matches no product.
    """
    return accounts.where(is_update() & F.col(f"set.{key}").isNotNull()).select(
        F.col("id").alias("accountId"),
        F.col(f"set.{key}").alias("link_value"),
        F.col("ts").alias("link_ts"),
        F.col("received_at"),
    )


def measure_updates(products: DataFrame, spec: ProductSpec) -> DataFrame:
    """Updates that set the product's running total: (bank_acc_id, ts, value), repeats kept.

    Record ids are never null; saying so here keeps the filters of every branch that reads
    the updates the same, so Spark can share one scan and shuffle between them.
    """
    return products.where(
        is_update() & F.col(f"set.{spec.measure}").isNotNull() & F.col("id").isNotNull()
    ).select(
        F.col("id").alias("bank_acc_id"),
        F.col("ts"),
        F.col(f"set.{spec.measure}").alias("value"),
    )


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event, treating rows equal apart from ``received_at`` as one delivery."""
    return log.drop("received_at").dropDuplicates()
