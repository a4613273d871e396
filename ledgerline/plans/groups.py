"""Households and identity clusters: accounts connected through shared products or contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changelog import applied_events
from ledgerline.operators.components import connected_components
from ledgerline.operators.state import field_value
from ledgerline.plans.state import normalised_email, normalised_phone


def household_groups(links: DataFrame) -> DataFrame:
    """Accounts grouped through products they own jointly, directly or through a chain."""
    members = links.select(
        "accountId", F.concat_ws(":", "account_type", "bank_acc_id").alias("_product")
    )
    cc = connected_components(members, "accountId", "_product")
    return cc.select(
        "accountId", F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )


def contact_identity_clusters(accounts: DataFrame) -> DataFrame:
    """Accounts that used the same e-mail or phone at any time, directly or through a chain.

    Only clusters of two or more accounts are returned.
    """
    ev = applied_events(accounts)
    values = ev.select(
        "id",
        F.explode(
            F.array(
                F.concat(F.lit("email:"), normalised_email(field_value("email"))),
                F.concat(F.lit("phone:"), normalised_phone(field_value("phone_number"))),
            )
        ).alias("_contact"),
    ).where(F.col("_contact").isNotNull() & ~F.col("_contact").isin("email:", "phone:"))
    cc = connected_components(values, "id", "_contact")
    return cc.where(F.col("component_size") >= 2).select(
        "id", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )
