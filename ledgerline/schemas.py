"""Declared schemas of the change logs and the product specs that drive the ledger.

Every log has the same envelope: record ``id``, operation ``op`` ('c' create, 'u' update),
event time ``ts`` in epoch milliseconds, the full record ``data`` on creates, the changed
fields ``set`` on updates, and ``received_at``, when the event landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Payload fields of each log, in the order the logs store them.
ACCOUNT_FIELDS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("savings_account_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
    ]
)
CARD_FIELDS = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("credit_used", T.LongType()),
        T.StructField("monthly_limit", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
SAVINGS_FIELDS = T.StructType(
    [
        T.StructField("savings_account_id", T.StringType()),
        T.StructField("balance", T.LongType()),
        T.StructField("interest_rate_percent", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def envelope(payload: T.StructType, with_received_at: bool = True) -> T.StructType:
    """The event envelope around one log's payload struct."""
    fields = [
        T.StructField("id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("data", payload),
        T.StructField("set", payload),
    ]
    if with_received_at:
        fields.append(T.StructField("received_at", T.TimestampType()))
    return T.StructType(fields)


ACCOUNT_EVENTS = envelope(ACCOUNT_FIELDS)
CARD_EVENTS = envelope(CARD_FIELDS)
SAVINGS_EVENTS = envelope(SAVINGS_FIELDS)

# Table name of each log and its schema.
LOG_SCHEMAS = {
    "account_events": ACCOUNT_EVENTS,
    "card_events": CARD_EVENTS,
    "savings_events": SAVINGS_EVENTS,
}

# Folder name of each log in a raw landing folder, and the table it feeds.
FOLDER_LOGS = {
    "accounts": "account_events",
    "cards": "card_events",
    "savings_accounts": "savings_events",
}

LEDGER_COLUMNS = [
    "accountId",
    "bank_acc_id",
    "transaction_time",
    "friendly_date",
    "card_used_diff",
    "balance_diff",
]


@dataclass(frozen=True)
class ProductSpec:
    """One product line of the bank: where its events live and what it measures.

    ``key`` is the business key that an account update sets to link the product;
    ``measure`` is the running total whose changes are the transactions; ``diff_column``
    is the ledger column that carries those changes; ``rank`` orders product lines
    within one millisecond of the ledger (savings before cards).
    """

    log: str
    label: str
    key: str
    measure: str
    diff_column: str
    rank: int


SAVINGS = ProductSpec(
    log="savings_events",
    label="saving_account",
    key="savings_account_id",
    measure="balance",
    diff_column="balance_diff",
    rank=0,
)
CARD = ProductSpec(
    log="card_events",
    label="credit_card",
    key="card_id",
    measure="credit_used",
    diff_column="card_used_diff",
    rank=1,
)
PRODUCTS = (SAVINGS, CARD)


def spec_for_label(label: str) -> ProductSpec:
    for spec in PRODUCTS:
        if spec.label == label:
            return spec
    raise KeyError(label)
