"""Reports about products and ownership: links, joint owners, orphans, unresolved links,
hot keys, ties, alerts, lifetime statistics, activity sessions and monthly statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_month
from ledgerline.operators.changelog import (
    distinct_events,
    is_update,
    keyed_creates,
    link_events,
    measure_updates,
)
from ledgerline.operators.links import product_owners
from ledgerline.operators.scan import (
    DEFAULT_BUCKET_MS,
    DEFAULT_HOT_ROWS,
    bucketize,
    previous_value,
    running_max,
)
from ledgerline.operators.series import hot_products, measure_history
from ledgerline.operators.topk import top_k_per_group
from ledgerline.schemas import CARD, PRODUCTS
from ledgerline.sources.tables import Logs

SESSION_GAP_MS = 1_800_000


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def account_product_links(logs: Logs) -> DataFrame:
    """Who owns what: one row per (account, product line, product) with its match count."""
    return _union(
        [
            product_owners(logs.accounts, logs.product(spec), spec).select(
                "accountId",
                F.lit(spec.label).alias("account_type"),
                "bank_acc_id",
                "matches",
                "first_link_ts",
                "last_link_ts",
            )
            for spec in PRODUCTS
        ]
    )


def product_measure_history(logs: Logs) -> DataFrame:
    """Every card's credit used and every savings balance over time, owned or not."""
    return _union([measure_history(logs.product(spec), spec) for spec in PRODUCTS])


def joint_ownership_report(links: DataFrame) -> DataFrame:
    """Products owned by two or more distinct accounts, with the owners sorted."""
    return (
        links.groupBy("account_type", "bank_acc_id")
        .agg(F.sort_array(F.collect_set("accountId")).alias("owner_ids"))
        .withColumn("owners", F.size("owner_ids").cast("long"))
        .where(F.col("owners") >= 2)
        .select("account_type", "bank_acc_id", "owners", "owner_ids")
    )


def card_replacement_chains(logs: Logs, links: DataFrame) -> DataFrame:
    """Per account with card link events: the cards it owns in link order, and its unlinks."""
    events = distinct_events(logs.accounts).where(is_update() & F.col("set.card_id").isNotNull())
    per_account = events.groupBy(F.col("id").alias("accountId")).agg(
        F.count(F.when(F.col("set.card_id") == "", F.lit(1))).alias("unlinks")
    )
    cards = (
        links.where(F.col("account_type") == CARD.label)
        .groupBy("accountId")
        .agg(F.sort_array(F.collect_list(F.struct("first_link_ts", "bank_acc_id"))).alias("_c"))
        .select("accountId", F.col("_c.bank_acc_id").alias("cards"))
    )
    return (
        per_account.join(cards, "accountId", "left")
        .withColumn("cards", F.coalesce("cards", F.array().cast("array<string>")))
        .select(
            "accountId", "cards", F.size("cards").cast("long").alias("card_count"), "unlinks"
        )
    )


def orphan_products(logs: Logs) -> DataFrame:
    """Products with measure updates but no ledger rows, because of no create or no owner."""
    frames = []
    for spec in PRODUCTS:
        products = logs.product(spec)
        counts = measure_updates(products, spec).groupBy("bank_acc_id").agg(
            F.count(F.lit(1)).alias("measure_updates")
        )
        owned = product_owners(logs.accounts, products, spec).select("bank_acc_id").distinct()
        created = keyed_creates(products, spec.key).select("bank_acc_id").distinct()
        created = created.withColumn("_created", F.lit(True))
        frames.append(
            counts.join(owned, "bank_acc_id", "left_anti")
            .join(created, "bank_acc_id", "left")
            .select(
                F.lit(spec.label).alias("account_type"),
                "bank_acc_id",
                F.when(F.col("_created"), F.lit("no_link")).otherwise("no_create").alias("reason"),
                "measure_updates",
            )
        )
    return _union(frames)


def unresolved_links(logs: Logs) -> DataFrame:
    """Link events whose value matches no product: unlinks, near misses and unknown keys."""
    frames = []
    for spec in PRODUCTS:
        keys = keyed_creates(logs.product(spec), spec.key).select("key_value").distinct()
        near = keys.select(F.lower(F.trim("key_value")).alias("_norm")).distinct()
        near = near.withColumn("_near", F.lit(True))
        links = link_events(logs.accounts, spec.key)
        missed = links.join(
            keys.where(F.col("key_value") != ""),
            links["link_value"] == keys["key_value"],
            "left_anti",
        )
        frames.append(
            missed.join(near, F.lower(F.trim(missed["link_value"])) == near["_norm"], "left").select(
                "accountId",
                F.lit(spec.label).alias("account_type"),
                "link_value",
                F.col("link_ts").alias("ts"),
                F.when(F.col("link_value") == "", F.lit("unlink"))
                .when(F.col("_near"), F.lit("near_match"))
                .otherwise(F.lit("unknown"))
                .alias("reason"),
            )
        )
    return _union(frames)


def heavy_products(logs: Logs, k: int = 20) -> DataFrame:
    """The ``k`` products of each line with the most measure updates (hot keys)."""
    counts = _union(
        [
            measure_updates(logs.product(spec), spec)
            .groupBy("bank_acc_id")
            .agg(F.count(F.lit(1)).alias("updates"))
            .withColumn("account_type", F.lit(spec.label))
            for spec in PRODUCTS
        ]
    )
    ranked = top_k_per_group(
        counts,
        ["account_type"],
        [F.col("updates").desc(), F.col("bank_acc_id").asc()],
        k,
        spread="bank_acc_id",
    )
    return ranked.select("account_type", F.col("rank").cast("int"), "bank_acc_id", "updates")


def same_time_measure_ties(logs: Logs) -> DataFrame:
    """Products with several measure updates in one millisecond, whose order is unknowable."""
    return _union(
        [
            measure_updates(logs.product(spec), spec)
            .groupBy("bank_acc_id", "ts")
            .agg(
                F.count(F.lit(1)).alias("updates"),
                F.countDistinct("value").alias("distinct_values"),
            )
            .where(F.col("updates") >= 2)
            .select(
                F.lit(spec.label).alias("account_type"),
                "bank_acc_id",
                "ts",
                "updates",
                "distinct_values",
            )
            for spec in PRODUCTS
        ]
    )


def negative_value_alerts(logs: Logs) -> DataFrame:
    """Overdrawn savings balances and overpaid (negative) card credit, once per distinct update."""
    return _union(
        [
            measure_updates(logs.product(spec), spec)
            .where(F.col("value") < 0)
            .select(
                F.lit(spec.label).alias("account_type"),
                "bank_acc_id",
                F.col("ts").alias("transaction_time"),
                "value",
            )
            .distinct()
            for spec in PRODUCTS
        ]
    )


def activity_after_closure(cards: DataFrame) -> DataFrame:
    """Card credit changes recorded after the card's first CLOSED status update."""
    closed = (
        cards.where(is_update() & (F.col("set.status") == "CLOSED"))
        .groupBy(F.col("id").alias("bank_acc_id"))
        .agg(F.min("ts").alias("closed_ts"))
    )
    updates = measure_updates(cards, CARD).distinct()
    return (
        updates.join(closed, "bank_acc_id", "inner")
        .where(F.col("ts") > F.col("closed_ts"))
        .select(
            "bank_acc_id",
            "closed_ts",
            F.col("ts").alias("transaction_time"),
            F.col("value").alias("credit_used"),
        )
    )


def product_lifetime_stats(logs: Logs) -> DataFrame:
    """Creation, first and last change, number of changes and value range of every product."""
    frames = []
    for spec in PRODUCTS:
        products = logs.product(spec)
        created = keyed_creates(products, spec.key).groupBy("bank_acc_id").agg(
            F.min("ts").alias("created_ts")
        )
        stats = (
            measure_updates(products, spec)
            .groupBy("bank_acc_id")
            .agg(
                F.min("ts").alias("first_update_ts"),
                F.max("ts").alias("last_update_ts"),
                F.count(F.lit(1)).alias("measure_updates"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.max(F.struct("ts", "value")).alias("_last"),
            )
        )
        frames.append(
            created.join(stats, "bank_acc_id", "full_outer").select(
                F.lit(spec.label).alias("account_type"),
                "bank_acc_id",
                "created_ts",
                "first_update_ts",
                "last_update_ts",
                F.coalesce("measure_updates", F.lit(0).cast("long")).alias("measure_updates"),
                "min_value",
                "max_value",
                F.col("_last.value").alias("last_value"),
            )
        )
    return _union(frames)


def card_activity_sessions(
    cards: DataFrame, gap_ms: int = SESSION_GAP_MS, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Bursts of card activity: runs of credit updates no more than ``gap_ms`` apart.

    Session starts come from two scans (previous time, then the latest start so far) on one
    (card, bucket) partitioning, where only hot cards are cut into time buckets.
    """
    history = measure_history(cards, CARD, hot_rows=hot_rows)
    times = bucketize(
        measure_updates(cards, CARD).select("bank_acc_id", "ts"),
        ["bank_acc_id"],
        "ts",
        DEFAULT_BUCKET_MS,
        hot_products(cards, CARD, hot_rows),
    ).distinct()
    starts = previous_value(
        times, ["bank_acc_id"], ["ts"], "ts", "_prev", keep_bucket=True
    ).withColumn(
        "_start",
        F.when(
            F.col("_prev").isNull() | (F.col("ts") - F.col("_prev") > gap_ms), F.col("ts")
        ),
    )
    sessions = running_max(starts, ["bank_acc_id"], ["ts"], "_start", "session_start").select(
        "bank_acc_id", F.col("ts").alias("transaction_time"), "session_start"
    )
    return (
        history.join(sessions, ["bank_acc_id", "transaction_time"], "inner")
        .groupBy("bank_acc_id", "session_start")
        .agg(
            F.max("transaction_time").alias("session_end"),
            F.count(F.lit(1)).alias("updates"),
            F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(F.lit(0))).alias("spend"),
        )
        .select("bank_acc_id", "session_start", "session_end", "updates", "spend")
    )


def card_monthly_statement(cards: DataFrame) -> DataFrame:
    """Per card and UTC month: opening and closing credit used, spending and repayments."""
    months = (
        measure_history(cards, CARD)
        .withColumn("month", utc_month("transaction_time"))
        .groupBy("bank_acc_id", "month")
        .agg(
            F.max(F.struct("transaction_time", "value")).alias("_last"),
            F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(F.lit(0))).alias("spend"),
            F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(F.lit(0))).alias("repaid"),
            F.count(F.lit(1)).alias("updates"),
        )
        .withColumn("closing", F.col("_last.value"))
    )
    by_card = Window.partitionBy("bank_acc_id").orderBy("month")
    return months.select(
        "bank_acc_id",
        "month",
        F.lag("closing").over(by_card).alias("opening"),
        "closing",
        "spend",
        "repaid",
        "updates",
    )
