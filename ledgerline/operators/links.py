"""Which account owns which product.

An account links a product with an update whose ``set`` holds the product's business key.
The account then owns every product whose keyed create holds exactly that key (case and
blanks matter), with no time bounds: ownership never ends, and a product linked twice or by
two accounts is owned twice. The unlink value '' matches no product.

Both sides are pre-aggregated before the join (links per account and key, creates per key
and product), so a key that is linked or created many times joins as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.changelog import keyed_creates, link_events
from ledgerline.schemas import ProductSpec


def link_counts(accounts: DataFrame, spec: ProductSpec) -> DataFrame:
    """Link events per (accountId, link_value): links, first_link_ts, last_link_ts."""
    return (
        link_events(accounts, spec.key)
        .groupBy("accountId", "link_value")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.min("link_ts").alias("first_link_ts"),
            F.max("link_ts").alias("last_link_ts"),
        )
    )


def create_counts(products: DataFrame, spec: ProductSpec) -> DataFrame:
    """Keyed creates per (key_value, bank_acc_id): creates."""
    return (
        keyed_creates(products, spec.key)
        .groupBy("key_value", "bank_acc_id")
        .agg(F.count(F.lit(1)).alias("creates"))
    )


def product_owners(accounts: DataFrame, products: DataFrame, spec: ProductSpec) -> DataFrame:
    """One row per (accountId, bank_acc_id) with at least one match.

    ``matches`` counts (link event, keyed create) pairs: the number of times each of the
    product's measure updates is repeated for this owner in the ledger.
    """
    links = link_counts(accounts, spec).where(F.col("link_value") != F.lit(""))
    creates = create_counts(products, spec)
    return (
        links.join(creates, links["link_value"] == creates["key_value"], "inner")
        .groupBy("accountId", "bank_acc_id")
        .agg(
            F.sum(F.col("links") * F.col("creates")).alias("matches"),
            F.min("first_link_ts").alias("first_link_ts"),
            F.max("last_link_ts").alias("last_link_ts"),
        )
    )


def owner_multipliers(owners: DataFrame) -> DataFrame:
    """Owners per product with ``is_first``: the owner that gets a repeated update's delta.

    When an update is repeated for several owners, the rows are ordered by owner id and only
    the first copy carries the change; the least owner id is that first one.
    """
    first = Window.partitionBy("bank_acc_id")
    return owners.select(
        "bank_acc_id",
        "accountId",
        "matches",
        (F.col("accountId") == F.min("accountId").over(first)).alias("is_first"),
    )
