"""The account ledger: savings deposits and withdrawals and card spending and repayments,
each with the owning account, on one timeline.

For each product line (savings, cards):

1. the previous value of every measure update is found with a skew-safe scan per product
   (``operators.series``);
2. owners come from account link events matched to keyed creates (``operators.links``), one
   row per (account, product) with its number of (link, create) matches;
3. updates join their owners and are expanded to one row per (update x link x create) match,
   so repeats are kept exactly as they occur. Within one product the rows are ordered by ts,
   value and owner id, so when an update is repeated only the first copy (least owner id)
   carries the change and the other copies carry 0.

The first movement of a product is measured from 0, not from the opening value in its create,
unless ``from_opening`` is set. The per-product deltas therefore add up to the last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import friendly_date, time_or_first
from ledgerline.operators.links import owner_multipliers, product_owners
from ledgerline.operators.changelog import measure_updates
from ledgerline.operators.scan import BUCKET, DEFAULT_BUCKET_MS, DEFAULT_HOT_ROWS, spread_over_buckets
from ledgerline.operators.series import (
    expand_copies,
    hot_products,
    opening_values,
    points_with_previous,
)
from ledgerline.schemas import CARD, LEDGER_COLUMNS, PRODUCTS, SAVINGS, ProductSpec
from ledgerline.sources.tables import Logs

ORDER_RANK = "_product_rank"


def product_movements(
    accounts: DataFrame,
    products: DataFrame,
    spec: ProductSpec,
    from_opening: bool = False,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    hot_rows: int = DEFAULT_HOT_ROWS,
    since: DataFrame | None = None,
) -> DataFrame:
    """Owned movements of one product line.

    Columns: accountId, bank_acc_id, transaction_time, value, delta, account_type.
    ``since`` (bank_acc_id, since) leaves only the movements of its products, each from that time on.

    The updates are shuffled once, by (product, bucket), where only hot products have more
    than one bucket. The small owner table is repeated for each bucket of its product and
    joined on (product, bucket), so the updates join their owners where they already are
    and only the owner table moves.
    """
    owners = owner_multipliers(product_owners(accounts, products, spec))
    points = points_with_previous(products, spec, bucket_ms, hot_rows, keep_bucket=True)
    start = F.lit(0).cast("long")
    if from_opening:
        owners = owners.join(opening_values(products, spec), "bank_acc_id", "left")
        start = F.coalesce(F.col("opening"), start)
    if since is not None:
        owners = owners.join(since, "bank_acc_id")
    owners_by_bucket = spread_over_buckets(
        owners,
        measure_updates(products, spec),
        ["bank_acc_id"],
        "ts",
        bucket_ms,
        hot_products(products, spec, hot_rows),
    )
    owned = points.join(owners_by_bucket, ["bank_acc_id", BUCKET], "inner")
    if since is not None:
        owned = owned.where(time_or_first("ts") >= F.col("since"))
    rows = expand_copies(owned, "matches")
    change = F.col("value") - F.coalesce(F.col("previous"), start)
    delta = F.when(F.col("is_first") & (F.col("copy") == 1), change).otherwise(F.lit(0).cast("long"))
    return rows.select(
        "accountId",
        "bank_acc_id",
        F.col("ts").alias("transaction_time"),
        "value",
        delta.alias("delta"),
        F.lit(spec.label).alias("account_type"),
    )


def as_ledger(movements: DataFrame, spec: ProductSpec, zone: str) -> DataFrame:
    zero = F.lit(0).cast("long")
    return movements.select(
        "accountId",
        "bank_acc_id",
        "transaction_time",
        friendly_date("transaction_time", zone).alias("friendly_date"),
        (F.col("delta") if spec is CARD else zero).alias("card_used_diff"),
        (F.col("delta") if spec is SAVINGS else zero).alias("balance_diff"),
        "account_type",
    )


def account_ledger(
    logs: Logs,
    zone: str = "UTC",
    from_opening: bool = False,
    with_type: bool = False,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """One ledger of both product lines with the columns of ``schemas.LEDGER_COLUMNS``.

    ``zone`` is the IANA zone of ``friendly_date``; ``from_opening`` measures each product's
    first change from the opening value of its create; ``with_type`` keeps ``account_type``.
    Products with more than ``hot_rows`` updates are spread over ``bucket_ms`` time buckets.
    """
    parts = [
        as_ledger(
            product_movements(
                logs.accounts, logs.product(spec), spec, from_opening, bucket_ms, hot_rows
            ),
            spec,
            zone,
        )
        for spec in PRODUCTS
    ]
    ledger = parts[0].unionByName(parts[1])
    cols = LEDGER_COLUMNS + (["account_type"] if with_type else [])
    return ledger.select(*cols)


def savings_ledger(logs: Logs, zone: str = "UTC") -> DataFrame:
    """Deposits (positive) and withdrawals (negative) per savings account with its owner."""
    mv = product_movements(logs.accounts, logs.savings, SAVINGS)
    return mv.select(
        "accountId",
        "bank_acc_id",
        "transaction_time",
        friendly_date("transaction_time", zone).alias("friendly_date"),
        F.col("delta").alias("balance_diff"),
    )


def card_ledger(logs: Logs, zone: str = "UTC") -> DataFrame:
    """Spending (positive) and repayments (negative) per card with its owner."""
    mv = product_movements(logs.accounts, logs.cards, CARD)
    return mv.select(
        "accountId",
        "bank_acc_id",
        "transaction_time",
        friendly_date("transaction_time", zone).alias("friendly_date"),
        F.col("delta").alias("card_used_diff"),
    )


def product_rank(account_type: str = "account_type"):
    """0 for savings rows, 1 for card rows: savings come first within one millisecond."""
    return F.when(F.col(account_type) == F.lit(SAVINGS.label), F.lit(SAVINGS.rank)).otherwise(
        F.lit(CARD.rank)
    )


def sort_ledger(ledger_with_type: DataFrame) -> DataFrame:
    """Ledger output order: time, savings before card, product, then the remaining columns.

    Takes a ledger that still has ``account_type`` and returns the six ledger columns, sorted.
    This is one global range-partitioned sort; nothing upstream sorts.
    """
    return (
        ledger_with_type.withColumn(ORDER_RANK, product_rank())
        .orderBy(
            "transaction_time",
            ORDER_RANK,
            "bank_acc_id",
            "accountId",
            "friendly_date",
            "card_used_diff",
            "balance_diff",
        )
        .select(*LEDGER_COLUMNS)
    )


LEDGER_SCHEMA_DDL = (
    "accountId string, bank_acc_id string, transaction_time bigint, friendly_date string, "
    "card_used_diff bigint, balance_diff bigint"
)


def export_ledger(ledger_with_type: DataFrame, out_root: str, single_file: bool = True) -> DataFrame:
    """Write the sorted ledger as CSV with a header under ``out_root`` and return what was written.

    Each run writes a new committed folder; readers see the latest one, so a rerun replaces the
    previous output. ``single_file`` gives one part file (one writer task); turn it off for
    outputs too large for a single writer.
    """
    from ledgerline.sources.sinks import read_csv_output, write_csv

    spark = ledger_with_type.sparkSession
    write_csv(sort_ledger(ledger_with_type), out_root, single_file=single_file)
    return read_csv_output(spark, out_root, LEDGER_SCHEMA_DDL)


def publish_ledger(ledger_with_type: DataFrame, folder: str) -> DataFrame:
    """Puts the sorted ledger into ``folder`` as ledger.csv, in place of the last one, and reads the folder back."""
    from ledgerline.sources.sinks import publish_csv, read_csv

    publish_csv(sort_ledger(ledger_with_type), folder, "ledger.csv")
    return read_csv(ledger_with_type.sparkSession, folder, LEDGER_SCHEMA_DDL)


def ledger_row_counts(logs: Logs) -> DataFrame:
    """(accountId, ledger_rows) of every account in the ledger, found without building it.

    An account's ledger rows are the sum over its products of (measure updates x matches), so
    a join of two product-level tables is enough.
    """
    frames = []
    for spec in PRODUCTS:
        products = logs.product(spec)
        counts = measure_updates(products, spec).groupBy("bank_acc_id").agg(
            F.count(F.lit(1)).alias("_u")
        )
        owners = product_owners(logs.accounts, products, spec).select("accountId", "bank_acc_id", "matches")
        frames.append(
            owners.join(counts, "bank_acc_id").select(
                "accountId", (F.col("_u") * F.col("matches")).alias("ledger_rows")
            )
        )
    return frames[0].unionByName(frames[1]).groupBy("accountId").agg(F.sum("ledger_rows").alias("ledger_rows"))


def hot_accounts(logs: Logs, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Accounts with more than ``hot_rows`` ledger rows: the ones whose scans are cut into time buckets."""
    return ledger_row_counts(logs).where(F.col("ledger_rows") > hot_rows).select("accountId")
