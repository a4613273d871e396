"""Time-bounded ownership and the ledger that credits each change to the owner at that moment.

Where the account ledger keeps the simple rule "once linked, owned forever", these jobs bound
ownership in time: a link starts an interval that ends at the account's next link event for
the same product line (an unlink '' or a replacement).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import friendly_date
from ledgerline.operators.changelog import keyed_creates, link_events, measure_updates
from ledgerline.operators.scan import (
    BUCKET,
    DEFAULT_BUCKET_MS,
    DEFAULT_HOT_ROWS,
    bucketize,
    previous_value,
    spread_over_buckets,
)
from ledgerline.operators.series import hot_products
from ledgerline.schemas import CARD, LEDGER_COLUMNS, PRODUCTS, SAVINGS, ProductSpec
from ledgerline.sources.tables import Logs


def product_intervals(accounts: DataFrame, products: DataFrame, spec: ProductSpec) -> DataFrame:
    """(accountId, bank_acc_id, start_ts, end_ts) for one product line."""
    links = (
        link_events(accounts, spec.key).select("accountId", "link_value", "link_ts").distinct()
    )
    times = links.select("accountId", "link_ts").distinct().withColumn("_rev", -F.col("link_ts"))
    nxt = previous_value(times, ["accountId"], ["_rev"], "link_ts", "end_ts").drop("_rev")
    creates = keyed_creates(products, spec.key).select("key_value", "bank_acc_id").distinct()
    starts = links.where(F.col("link_value") != "").join(
        creates, links["link_value"] == creates["key_value"], "inner"
    )
    return (
        starts.join(nxt, ["accountId", "link_ts"], "inner")
        .select("accountId", "bank_acc_id", F.col("link_ts").alias("start_ts"), "end_ts")
        .distinct()
    )


def ownership_intervals(logs: Logs) -> DataFrame:
    """Which account held which product from when to when (end_ts null while open)."""
    frames = [
        product_intervals(logs.accounts, logs.product(spec), spec).select(
            "accountId",
            F.lit(spec.label).alias("account_type"),
            "bank_acc_id",
            "start_ts",
            "end_ts",
        )
        for spec in PRODUCTS
    ]
    return frames[0].unionByName(frames[1])


def time_bounded_ledger(
    logs: Logs, zone: str = "UTC", hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Each distinct measure change credited to every account owning the product at its ts.

    Products with more than ``hot_rows`` updates are spread over time buckets.
    """
    frames = []
    zero = F.lit(0).cast("long")
    for spec in PRODUCTS:
        products = logs.product(spec)
        updates = measure_updates(products, spec)
        hot = hot_products(products, spec, hot_rows)
        distinct_updates = bucketize(updates, ["bank_acc_id"], "ts", DEFAULT_BUCKET_MS, hot).distinct()
        points = previous_value(
            distinct_updates, ["bank_acc_id"], ["ts", "value"], "value", "previous", keep_bucket=True
        ).withColumn("delta", F.col("value") - F.coalesce(F.col("previous"), zero))
        # Intervals are few per product; a hot product's are repeated over its buckets so the
        # updates meet them without being shuffled again.
        iv = spread_over_buckets(
            product_intervals(logs.accounts, products, spec),
            updates,
            ["bank_acc_id"],
            "ts",
            DEFAULT_BUCKET_MS,
            hot,
        ).withColumnRenamed("bank_acc_id", "_pid").withColumnRenamed(BUCKET, "_pb")
        cond = (
            (points["bank_acc_id"] == iv["_pid"])
            & (points[BUCKET] == iv["_pb"])
            & (iv["start_ts"] <= points["ts"])
            & (iv["end_ts"].isNull() | (points["ts"] < iv["end_ts"]))
        )
        frames.append(
            points.join(iv, cond, "inner").select(
                "accountId",
                "bank_acc_id",
                F.col("ts").alias("transaction_time"),
                friendly_date("ts", zone).alias("friendly_date"),
                (F.col("delta") if spec is CARD else zero).alias("card_used_diff"),
                (F.col("delta") if spec is SAVINGS else zero).alias("balance_diff"),
            )
        )
    return frames[0].unionByName(frames[1]).select(*LEDGER_COLUMNS)
