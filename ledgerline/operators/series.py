"""Running totals turned into movements.

``credit_used`` and ``balance`` are running totals, so a transaction is the difference from
the previous value of the same product. The previous value is found with a skew-safe scan
over the product's updates in (ts, value) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changelog import keyed_creates, measure_updates
from ledgerline.operators.scan import (
    DEFAULT_BUCKET_MS,
    DEFAULT_HOT_ROWS,
    bucketize,
    hot_keys,
    previous_value,
)
from ledgerline.schemas import ProductSpec


def measure_points(
    products: DataFrame,
    spec: ProductSpec,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Measure updates per product, partitioned by (product, time bucket) for the scan.

    Only products with more than ``hot_rows`` updates are cut into time buckets (found with a
    cheap count over the scanned column); the others keep one bucket. Repeated update rows stay
    as they are: in (ts, value) order a repeat directly follows its twin, so its previous
    value is its own value and its change is 0. The updates are shuffled once.
    """
    updates = measure_updates(products, spec)
    return bucketize(updates, ["bank_acc_id"], "ts", bucket_ms, hot_products(products, spec, hot_rows))


def hot_products(products: DataFrame, spec: ProductSpec, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Products with more than ``hot_rows`` measure updates."""
    return hot_keys(measure_updates(products, spec), ["bank_acc_id"], hot_rows)


def points_with_previous(
    products: DataFrame,
    spec: ProductSpec,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    hot_rows: int = DEFAULT_HOT_ROWS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Measure updates with ``previous``: the value of the product's previous update in
    (ts, value) order (null for the first)."""
    return previous_value(
        measure_points(products, spec, bucket_ms, hot_rows),
        keys=["bank_acc_id"],
        order=["ts", "value"],
        value="value",
        out="previous",
        bucket_ms=bucket_ms,
        keep_bucket=keep_bucket,
    )


def expand_copies(df: DataFrame, count_col: str, index_col: str = "copy") -> DataFrame:
    """One row per copy: ``count_col`` copies of each row, numbered from 1 in ``index_col``."""
    return df.withColumn(index_col, F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))))


def measure_history(
    products: DataFrame,
    spec: ProductSpec,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Every measure update of every product, owned or not, with previous value and change.

    Columns: account_type, bank_acc_id, transaction_time, value, previous_value, delta.
    Repeated rows are kept; the second copy of a repeated value has a change of 0.
    """
    pts = points_with_previous(products, spec, bucket_ms, hot_rows)
    return pts.select(
        F.lit(spec.label).alias("account_type"),
        "bank_acc_id",
        F.col("ts").alias("transaction_time"),
        "value",
        F.col("previous").alias("previous_value"),
        (F.col("value") - F.coalesce(F.col("previous"), F.lit(0))).alias("delta"),
    )


def opening_values(products: DataFrame, spec: ProductSpec) -> DataFrame:
    """The measure in the earliest keyed create of each product (least ts, then smaller value)."""
    return (
        keyed_creates(products, spec.key)
        .select("bank_acc_id", "ts", F.col(f"data.{spec.measure}").alias("opening"))
        .groupBy("bank_acc_id")
        .agg(F.min(F.struct("ts", "opening")).alias("_first"))
        .select("bank_acc_id", F.col("_first.opening").alias("opening"))
    )
