"""One row per customer account: current profile, products, balances and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import CARD, SAVINGS, ProductSpec


def product_totals(
    links: DataFrame, spec: ProductSpec, state: DataFrame, count_name: str, total_name: str, owner: str = "accountId"
) -> DataFrame:
    """Number of distinct products of one line that each ``owner`` has, and the sum of their current measure."""
    return (
        links.where(F.col("account_type") == spec.label)
        .select(owner, "bank_acc_id")
        .distinct()
        .join(
            state.select(F.col("id").alias("bank_acc_id"), F.col(spec.measure).alias("_m")),
            "bank_acc_id",
            "left",
        )
        .groupBy(owner)
        .agg(F.count(F.lit(1)).alias(count_name), F.sum("_m").alias(total_name))
    )


def customer_overview(
    account_state: DataFrame,
    links: DataFrame,
    savings_state: DataFrame,
    card_state: DataFrame,
    ledger_rows: DataFrame,
) -> DataFrame:
    """Accounts with a create, their products, total savings, total card debt and ledger rows.

    ``ledger_rows`` holds the count per account (see ``ledger.ledger_row_counts``).
    """
    accounts = account_state.where(F.col("created_ts").isNotNull()).select(
        F.col("id").alias("accountId"), "name", "email"
    )

    sav = product_totals(links, SAVINGS, savings_state, "savings_products", "total_balance")
    crd = product_totals(links, CARD, card_state, "cards", "total_credit_used")
    zero = F.lit(0).cast("long")
    return (
        accounts.join(sav, "accountId", "left")
        .join(crd, "accountId", "left")
        .join(ledger_rows, "accountId", "left")
        .select(
            "accountId",
            "name",
            "email",
            F.coalesce("savings_products", zero).alias("savings_products"),
            F.coalesce("cards", zero).alias("cards"),
            "total_balance",
            "total_credit_used",
            F.coalesce("ledger_rows", zero).alias("ledger_rows"),
        )
    )
