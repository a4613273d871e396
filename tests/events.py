"""Builders for small change logs written inside tests.

All names, numbers and keys produced here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Row, SparkSession

from ledgerline.schemas import ACCOUNT_FIELDS, CARD_FIELDS, LOG_SCHEMAS, SAVINGS_FIELDS
from ledgerline.sources.tables import Logs

_FIELDS = {
    "account_events": [f.name for f in ACCOUNT_FIELDS.fields],
    "card_events": [f.name for f in CARD_FIELDS.fields],
    "savings_events": [f.name for f in SAVINGS_FIELDS.fields],
}

ARRIVED = datetime(2025, 1, 1, tzinfo=timezone.utc)


def event(log: str, id: str, op: str, ts: int, received_at=None, **fields) -> tuple:
    names = _FIELDS[log]
    unknown = set(fields) - set(names)
    assert not unknown, unknown
    payload = Row(**{n: fields.get(n) for n in names})
    data = payload if op == "c" else None
    set_ = payload if op != "c" else None
    if received_at is None:
        received_at = datetime.fromtimestamp(ts / 1000, tz=timezone.utc)
    return (id, op, ts, data, set_, received_at)


def acc(id, op, ts, **kw):
    return event("account_events", id, op, ts, **kw)


def card(id, op, ts, **kw):
    return event("card_events", id, op, ts, **kw)


def sav(id, op, ts, **kw):
    return event("savings_events", id, op, ts, **kw)


def make_logs(spark: SparkSession, accounts=(), cards=(), savings=()) -> Logs:
    def df(name, rows):
        return spark.createDataFrame(list(rows), LOG_SCHEMAS[name])

    return Logs(
        accounts=df("account_events", accounts),
        cards=df("card_events", cards),
        savings=df("savings_events", savings),
    )


def golden_logs(spark: SparkSession) -> Logs:
    """One customer with a savings account and two cards over January 2020."""
    a, c1, c2, s = "a1globalid", "c1globalid", "c2globalid", "sa1globalid"
    accounts = [
        acc(a, "c", 1577863800000, account_id="a1", name="Test Person", address="1 Test Road",
            phone_number="0000", email="person@example.test"),
        acc(a, "u", 1577865600000, phone_number="1111"),
        acc(a, "u", 1577890800000, savings_account_id="sa1"),
        acc(a, "u", 1577894400000, address="2 Test Road", email="other@example.test"),
        acc(a, "u", 1577926800000, card_id="c1"),
        acc(a, "u", 1579078860000, card_id=""),
        acc(a, "u", 1579163400000, card_id="c2"),
    ]
    cards = [
        card(c1, "c", 1577926800000, card_id="c1", card_number="1234", credit_used=0,
             monthly_limit=30000, status="PENDING"),
        card(c1, "u", 1578159000000, status="ACTIVE"),
        card(c1, "u", 1578313800000, credit_used=12000),
        card(c1, "u", 1578420000000, credit_used=19000),
        card(c1, "u", 1578654000000, credit_used=0),
        card(c1, "u", 1579078800000, status="CLOSED"),
        card(c2, "c", 1579163400000, card_id="c2", card_number="5678", credit_used=0,
             monthly_limit=70000, status="PENDING"),
        card(c2, "u", 1579298400000, status="ACTIVE"),
        card(c2, "u", 1579361400000, credit_used=37000),
    ]
    savings = [
        sav(s, "c", 1577890800000, savings_account_id="sa1", balance=0,
            interest_rate_percent=1.5, status="ACTIVE"),
        sav(s, "u", 1577955600000, balance=15000),
        sav(s, "u", 1578159060000, interest_rate_percent=3.0),
        sav(s, "u", 1578648600000, balance=40000),
        sav(s, "u", 1578654000000, balance=21000),
        sav(s, "u", 1579078860000, interest_rate_percent=1.5),
        sav(s, "u", 1579298460000, interest_rate_percent=4.0),
        sav(s, "u", 1579505400000, balance=33000),
    ]
    return make_logs(spark, accounts, cards, savings)


GOLDEN_LEDGER = [
    ("a1globalid", "sa1globalid", 1577955600000, "2020-01-02 09:00:00", 0, 15000),
    ("a1globalid", "c1globalid", 1578313800000, "2020-01-06 12:30:00", 12000, 0),
    ("a1globalid", "c1globalid", 1578420000000, "2020-01-07 18:00:00", 7000, 0),
    ("a1globalid", "sa1globalid", 1578648600000, "2020-01-10 09:30:00", 0, 25000),
    ("a1globalid", "sa1globalid", 1578654000000, "2020-01-10 11:00:00", 0, -19000),
    ("a1globalid", "c1globalid", 1578654000000, "2020-01-10 11:00:00", -19000, 0),
    ("a1globalid", "c2globalid", 1579361400000, "2020-01-18 15:30:00", 37000, 0),
    ("a1globalid", "sa1globalid", 1579505400000, "2020-01-20 07:30:00", 0, 12000),
]
