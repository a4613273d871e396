"""The ledger's individual steps as standalone results, for inspecting a run step by step.

Each function returns the intermediate frame of one step of the account ledger over the
logs: update and create filters, link resolution, attribution of updates to owners, the
previous value and the delta, time conversion, zero filling, renaming, union and sorting.
They use the same operators as ``plans.ledger``; nothing here is needed to build the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import floor_seconds, friendly_date
from ledgerline.operators.changelog import (
    is_update,
    keyed_creates,
    link_events,
    measure_updates,
    updates,
)
from ledgerline.operators.scan import BUCKET, DEFAULT_BUCKET_MS, DEFAULT_HOT_ROWS, previous_value, spread_over_buckets
from ledgerline.operators.series import expand_copies, hot_products, measure_points
from ledgerline.operators.links import product_owners
from ledgerline.plans.ledger import account_ledger, sort_ledger
from ledgerline.schemas import PRODUCTS, ProductSpec
from ledgerline.sources.tables import Logs


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def update_events(logs: Logs) -> DataFrame:
    """Update events of the three logs (op exactly 'u'): envelope and arrival time."""
    return _union(
        [
            updates(df).select(F.lit(name).alias("log"), "id", "op", "ts", "received_at")
            for name, df in logs.by_name().items()
        ]
    )


def keyed_create_events(logs: Logs) -> DataFrame:
    """Creates with a non-null business key, per product line."""
    return _union(
        [
            keyed_creates(logs.product(s), s.key).select(
                F.lit(s.label).alias("account_type"), "bank_acc_id", "key_value", "ts"
            )
            for s in PRODUCTS
        ]
    )


def any_link_events(logs: Logs) -> DataFrame:
    """Account updates that set a savings or a card key ('' included)."""
    return logs.accounts.where(
        is_update() & (F.col("set.savings_account_id").isNotNull() | F.col("set.card_id").isNotNull())
    ).select(
        F.col("id").alias("accountId"),
        "ts",
        F.col("set.savings_account_id").alias("savings_account_id"),
        F.col("set.card_id").alias("card_id"),
    )


def product_link_events(logs: Logs) -> DataFrame:
    """Link events per product line; an event setting both keys appears for both."""
    return _union(
        [
            link_events(logs.accounts, s.key).select(
                F.lit(s.label).alias("account_type"), "accountId", "link_value", "link_ts"
            )
            for s in PRODUCTS
        ]
    )


def measure_update_events(logs: Logs) -> DataFrame:
    """Updates that set a product's running total, tagged with the product line."""
    return _union(
        [
            measure_updates(logs.product(s), s).select(
                F.lit(s.label).alias("account_type"), "bank_acc_id", "ts", "value"
            )
            for s in PRODUCTS
        ]
    )


def nested_fields(logs: Logs) -> DataFrame:
    """Product events with their nested payload fields lifted to columns."""
    return _union(
        [
            logs.product(s).select(
                F.lit(s.label).alias("account_type"),
                "id",
                "op",
                "ts",
                F.col(f"data.{s.key}").alias("key_value"),
                F.col(f"data.{s.measure}").alias("opening"),
                F.col(f"set.{s.measure}").alias("value"),
            )
            for s in PRODUCTS
        ]
    )


def resolved_links(logs: Logs, spec: ProductSpec) -> DataFrame:
    """(accountId, id, ac_ts): one row per (link event, keyed create) match, repeats kept;
    ac_ts is the product's create time."""
    links = link_events(logs.accounts, spec.key).where(F.col("link_value") != "")
    creates = keyed_creates(logs.product(spec), spec.key)
    return links.join(creates, links["link_value"] == creates["key_value"], "inner").select(
        "accountId", F.col("bank_acc_id").alias("id"), F.col("ts").alias("ac_ts")
    )


def attributed_updates(
    logs: Logs,
    spec: ProductSpec,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    hot_rows: int = DEFAULT_HOT_ROWS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Each measure update repeated for every (link, create) match of its product.

    Updates of products with more than ``hot_rows`` of them are spread over time buckets, and the
    owners are repeated for each bucket. ``keep_bucket`` keeps the bucket column for a scan on the
    same partitioning.
    """
    products = logs.product(spec)
    owners = product_owners(logs.accounts, products, spec).select("bank_acc_id", "accountId", "matches")
    owners_by_bucket = spread_over_buckets(
        owners,
        measure_updates(products, spec),
        ["bank_acc_id"],
        "ts",
        bucket_ms,
        hot_products(products, spec, hot_rows),
    )
    rows = measure_points(products, spec, bucket_ms, hot_rows).join(owners_by_bucket, ["bank_acc_id", BUCKET], "inner")
    return expand_copies(rows, "matches").select(
        "accountId", "bank_acc_id", F.col("ts").alias("transaction_time"), "value", *([BUCKET] if keep_bucket else [])
    )


def with_previous(logs: Logs, bucket_ms: int = DEFAULT_BUCKET_MS, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Attributed updates with the previous value in (ts, value, owner) order per product.

    The scan runs where the updates met their owners; only hot products are cut into buckets.
    """
    frames = []
    for s in PRODUCTS:
        rows = attributed_updates(logs, s, bucket_ms, hot_rows, keep_bucket=True)
        frames.append(
            previous_value(
                rows.withColumn("account_type", F.lit(s.label)),
                ["bank_acc_id"],
                ["transaction_time", "value", "accountId"],
                "value",
                "previous_value",
            )
        )
    return _union(frames)


def with_delta(logs: Logs) -> DataFrame:
    """Attributed updates with the change from the previous value (0 before the first)."""
    return with_previous(logs).withColumn(
        "delta", F.col("value") - F.coalesce(F.col("previous_value"), F.lit(0))
    )


def event_seconds(logs: Logs) -> DataFrame:
    """Measure update times as epoch seconds (double) and floored whole seconds."""
    return measure_update_events(logs).select(
        "account_type",
        "bank_acc_id",
        "ts",
        (F.col("ts") / F.lit(1000)).alias("seconds"),
        floor_seconds("ts").alias("whole_seconds"),
    )


def formatted_times(logs: Logs, zone: str = "UTC") -> DataFrame:
    """Measure update times as 'yyyy-MM-dd HH:mm:ss' text in ``zone``."""
    return measure_update_events(logs).select(
        "account_type", "bank_acc_id", "ts", friendly_date("ts", zone).alias("friendly_date")
    )


def zero_filled(logs: Logs) -> DataFrame:
    """Ledger rows of each product line with the other line's delta column set to 0, under
    the working names diff_cr (card) and diff_sv (savings)."""
    led = account_ledger(logs, with_type=True)
    return led.select(
        "accountId",
        "bank_acc_id",
        "transaction_time",
        "friendly_date",
        F.col("card_used_diff").alias("diff_cr"),
        F.col("balance_diff").alias("diff_sv"),
        "account_type",
    )


def renamed_output(logs: Logs) -> DataFrame:
    """The zero-filled rows with the output names card_used_diff and balance_diff."""
    return zero_filled(logs).withColumnsRenamed(
        {"diff_cr": "card_used_diff", "diff_sv": "balance_diff"}
    )


def product_history_sorted(logs: Logs, spec: ProductSpec) -> DataFrame:
    """One product line's measure updates sorted by product and time (standalone history)."""
    return (
        measure_updates(logs.product(spec), spec)
        .select("bank_acc_id", F.col("ts").alias("transaction_time"), "value")
        .orderBy("bank_acc_id", "transaction_time", "value")
    )


def sorted_ledger(logs: Logs) -> DataFrame:
    """The ledger in output order."""
    return sort_ledger(account_ledger(logs, with_type=True))


def single_partition_ledger(logs: Logs) -> DataFrame:
    """The sorted ledger collapsed into one partition (one output file) without a shuffle.

    It is checkpointed first, so the sort runs in parallel and the one task only streams its rows.
    """
    return sorted_ledger(logs).checkpoint().coalesce(1)
