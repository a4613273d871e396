"""Current state, version history and daily snapshots of accounts, cards and savings accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import DAY_MS, utc_month
from ledgerline.operators.changelog import applied_events, distinct_events, is_update
from ledgerline.operators.scan import DEFAULT_BUCKET_MS, bucketize, hot_keys, running_max
from ledgerline.operators.series import measure_history
from ledgerline.operators.state import order_keyed, current_state, versions
from ledgerline.schemas import (
    ACCOUNT_FIELDS,

    CARD_FIELDS,
    SAVINGS,
    SAVINGS_FIELDS,
)
from ledgerline.sources.grouped_table import read_current, write_groups

ACCOUNT_STATE_FIELDS = [f.name for f in ACCOUNT_FIELDS.fields]
CARD_STATE_FIELDS = [f.name for f in CARD_FIELDS.fields]
SAVINGS_STATE_FIELDS = [f.name for f in SAVINGS_FIELDS.fields]

PROFILE_FIELDS = ["name", "address", "phone_number", "email"]
CARD_TERMS_FIELDS = ["status", "monthly_limit"]
SAVINGS_RATE_FIELDS = ["interest_rate_percent", "status"]


def account_current_state(accounts: DataFrame) -> DataFrame:
    """Current profile and links of every account, with its number of distinct events."""
    return current_state(accounts, ACCOUNT_STATE_FIELDS, count_events=True)


def card_current_state(cards: DataFrame) -> DataFrame:
    """Current number, credit used, limit and status of every card."""
    return current_state(cards, CARD_STATE_FIELDS)


def savings_current_state(savings: DataFrame) -> DataFrame:
    """Current balance, interest rate and status of every savings account."""
    return current_state(savings, SAVINGS_STATE_FIELDS)


def upsert_current_state(state: DataFrame, table_root: str, full: bool = False) -> DataFrame:
    """Upsert state rows into the current-state table keyed by ``id`` and return its view.

    Ids without a row in ``state`` keep the one they have. ``full`` marks the rows as the
    complete state (a snapshot) instead: other ids go, and later reads skip older runs.
    """
    spark = state.sparkSession
    schema = state.schema
    write_groups(state, table_root, ["id"], snapshot=full)
    return read_current(spark, table_root, ["id"], schema)


def account_profile_history(accounts: DataFrame) -> DataFrame:
    """Versions of each account's name, address, phone and e-mail with validity times."""
    return versions(accounts, PROFILE_FIELDS)


def card_terms_history(cards: DataFrame) -> DataFrame:
    """Versions of each card's status and monthly limit with validity times."""
    return versions(cards, CARD_TERMS_FIELDS)


def savings_rate_history(savings: DataFrame) -> DataFrame:
    """Versions of each savings account's interest rate and status with validity times."""
    return versions(savings, SAVINGS_RATE_FIELDS)


def write_history(history: DataFrame, table_root: str) -> DataFrame:
    """Store a version history; each id's versions are replaced as a group, so a rerun with
    more events closes the superseded versions."""
    spark = history.sparkSession
    schema = history.schema
    write_groups(history, table_root, ["id"], snapshot=True)
    return read_current(spark, table_root, ["id"], schema)


def _day_number(ms_col):
    return F.floor(F.col(ms_col) / F.lit(DAY_MS)).cast("long")


def _date_of_day_number(n):
    return F.date_add(F.lit("1970-01-01").cast("date"), n.cast("int"))


def card_status_daily_counts(cards: DataFrame, terms: DataFrame) -> DataFrame:
    """Number of cards in each status at the end of every UTC day of the card log.

    A version counts on day d when it is in force at the next midnight. Instead of one row
    per card and day, each version adds +1 on its first day and -1 after its last, and a
    running sum per status over the days gives the counts.
    """
    first_day = cards.select(F.min(_day_number("ts"))).scalar()
    last_day = cards.select(F.max(_day_number("ts"))).scalar()
    v = terms.where(F.col("status").isNotNull()).select(
        "status",
        _day_number("valid_from").alias("d0"),
        F.when(F.col("valid_to").isNull(), F.lit(None))
        .otherwise(_day_number("valid_to") - 1)
        .alias("d1"),
    )
    v = v.where(F.col("d1").isNull() | (F.col("d1") >= F.col("d0")))
    changes = (
        v.select("status", F.col("d0").alias("d"), F.lit(1).alias("c"))
        .unionByName(
            v.where(F.col("d1").isNotNull()).select(
                "status", (F.col("d1") + 1).alias("d"), F.lit(-1).alias("c")
            )
        )
        .groupBy("status", "d")
        .agg(F.sum("c").alias("c"))
    )
    grid = (
        changes.select("status")
        .distinct()
        .select("status", F.explode(F.sequence(first_day, last_day)).alias("d"))
    )
    by_status = Window.partitionBy("status").orderBy("d").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = (
        grid.join(changes, ["status", "d"], "left")
        .withColumn("cards", F.sum(F.coalesce("c", F.lit(0))).over(by_status))
        .where(F.col("cards") > 0)
    )
    return counts.select(
        _date_of_day_number(F.col("d")).alias("day"), "status", F.col("cards").cast("long")
    )


def _fill_days(per_day: DataFrame, last_day, value_cols: list[str]) -> DataFrame:
    """Expand per-(id, day) rows to every day until the id's next row (or ``last_day``)."""
    nxt = Window.partitionBy("id").orderBy("d")
    return (
        per_day.withColumn("_next", F.lead("d").over(nxt))
        .withColumn(
            "d",
            F.explode(
                F.sequence(
                    F.col("d"), F.coalesce(F.col("_next") - 1, F.lit(last_day).cast("long"))
                )
            ),
        )
        .select("id", "d", *value_cols)
    )


def daily_savings_balances(savings: DataFrame) -> DataFrame:
    """End-of-day balance of every savings account from its first balance update to the end.

    Per (account, day) the last balance of the day is found with an aggregate; a window per
    account then runs over at most one row per day, never over the raw events.
    """
    last_day = savings.select(F.max(_day_number("ts"))).scalar()
    hist = measure_history(savings, SAVINGS)
    per_day = (
        hist.withColumn("d", _day_number("transaction_time"))
        .groupBy(F.col("bank_acc_id").alias("id"), "d")
        .agg(F.max(F.struct("transaction_time", "value")).alias("_last"))
        .select("id", "d", F.col("_last.value").alias("balance"))
    )
    filled = _fill_days(per_day, last_day, ["balance"])
    return filled.select(
        F.col("id").alias("bank_acc_id"), _date_of_day_number(F.col("d")).alias("day"), "balance"
    )


def savings_interest_accrual(savings: DataFrame) -> DataFrame:
    """Interest per savings account and UTC month from end-of-day balances and the rate in force.

    Daily interest is balance x rate / 100 / 365 when the balance is positive and a rate is
    known, else 0; the monthly sum is in minor units and not rounded.
    """
    last_day = savings.select(F.max(_day_number("ts"))).scalar()
    balances = daily_savings_balances(savings).select(
        F.col("bank_acc_id").alias("id"),
        F.datediff("day", F.lit("1970-01-01").cast("date")).cast("long").alias("d"),
        "balance",
    )
    rates_per_day = (
        applied_events(savings)
        .withColumn("_k", order_keyed("interest_rate_percent"))
        .where(F.col("_k").isNotNull())
        .groupBy("id", _day_number("ts").alias("d"))
        .agg(F.max("_k").alias("_k"))
    )
    carried = Window.partitionBy("id").orderBy("d").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rates = _fill_days(
        rates_per_day.withColumn("_k", F.max("_k").over(carried)).select(
            "id", "d", F.col("_k.v").alias("rate")
        ),
        last_day,
        ["rate"],
    )
    daily = balances.join(rates, ["id", "d"], "left").select(
        F.col("id").alias("bank_acc_id"),
        utc_month(F.col("d") * F.lit(DAY_MS)).alias("month"),
        F.when(
            (F.col("balance") > 0) & F.col("rate").isNotNull(),
            F.col("balance") * F.col("rate") / F.lit(100.0) / F.lit(365.0),
        )
        .otherwise(F.lit(0.0))
        .alias("interest"),
    )
    return daily.groupBy("bank_acc_id", "month").agg(F.sum("interest").alias("interest"))


def limits_in_force(cards: DataFrame) -> DataFrame:
    """Each card measure update (distinct id, ts, value) with the monthly limit in force then.

    Limit events and measure updates are merged into one time line per card; at equal ts the
    limit events come first, so a limit set at the same millisecond applies. The limit in force
    is a skew-safe running maximum of the order-keyed limit.
    """
    limit_events = (
        applied_events(cards)
        .withColumn("_k", order_keyed("monthly_limit"))
        .where(F.col("_k").isNotNull())
        .select(
            F.col("id").alias("bank_acc_id"),
            "ts",
            F.lit(0).alias("_kind"),
            F.lit(None).cast("long").alias("value"),
            "_k",
        )
    )
    updates = (
        cards.where(is_update() & F.col("set.credit_used").isNotNull())
        .select(F.col("id").alias("bank_acc_id"), "ts", F.col("set.credit_used").alias("value"))
        .distinct()
        .select(
            "bank_acc_id",
            "ts",
            F.lit(1).alias("_kind"),
            "value",
            F.lit(None).cast(limit_events.schema["_k"].dataType).alias("_k"),
        )
    )
    timeline = bucketize(
        limit_events.unionByName(updates),
        ["bank_acc_id"],
        "ts",
        DEFAULT_BUCKET_MS,
        hot_keys(applied_events(cards).select(F.col("id").alias("bank_acc_id")), ["bank_acc_id"]),
    )
    scanned = running_max(timeline, ["bank_acc_id"], ["ts", "_kind", "value"], "_k", "_limit")
    return scanned.where(F.col("_kind") == 1).select(
        "bank_acc_id", "ts", "value", F.col("_limit.v").alias("monthly_limit")
    )


def _ratio(num, den):
    return F.when(den.isNull() | num.isNull() | (den == 0), F.lit(None)).otherwise(
        num.cast("double") / den.cast("double")
    )


def card_utilization(cards: DataFrame) -> DataFrame:
    """Current and peak share of the monthly limit used by every card."""
    state = card_current_state(cards).where(F.col("card_id").isNotNull())
    peak = (
        limits_in_force(cards)
        .withColumn("_u", _ratio(F.col("value"), F.col("monthly_limit")))
        .groupBy("bank_acc_id")
        .agg(F.max("_u").alias("peak_utilization"))
    )
    return (
        state.select(
            F.col("id").alias("bank_acc_id"),
            "credit_used",
            "monthly_limit",
            _ratio(F.col("credit_used"), F.col("monthly_limit")).alias("utilization"),
        )
        .join(peak, "bank_acc_id", "left")
        .select("bank_acc_id", "credit_used", "monthly_limit", "utilization", "peak_utilization")
    )


def over_limit_updates(cards: DataFrame) -> DataFrame:
    """Card credit updates above the monthly limit in force at that moment."""
    return (
        limits_in_force(cards)
        .where(F.col("monthly_limit").isNotNull() & (F.col("value") > F.col("monthly_limit")))
        .select(
            "bank_acc_id",
            F.col("ts").alias("transaction_time"),
            F.col("value").alias("credit_used"),
            "monthly_limit",
        )
    )


def contact_change_counts(accounts: DataFrame) -> DataFrame:
    """How often each account changed its phone, address and e-mail by update."""
    ups = distinct_events(accounts).where(is_update())
    return ups.groupBy("id").agg(
        F.count("set.phone_number").alias("phone_changes"),
        F.count("set.address").alias("address_changes"),
        F.count("set.email").alias("email_changes"),
    )


def normalised_email(c):
    return F.lower(F.trim(c))


def normalised_phone(c):
    return F.regexp_replace(c, r"[^0-9]", "")


def shared_contact_details(account_state: DataFrame) -> DataFrame:
    """E-mails and phone numbers currently held by two or more accounts, after normalising."""
    values = account_state.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("email").alias("kind"), normalised_email(F.col("email")).alias("value")),
                F.struct(
                    F.lit("phone").alias("kind"), normalised_phone(F.col("phone_number")).alias("value")
                ),
            )
        ).alias("c"),
    ).select("id", "c.kind", "c.value")
    values = values.where(F.col("value").isNotNull() & (F.col("value") != ""))
    return (
        values.groupBy("kind", "value")
        .agg(F.sort_array(F.collect_set("id")).alias("account_ids"))
        .withColumn("accounts", F.size("account_ids").cast("long"))
        .where(F.col("accounts") >= 2)
        .select("kind", "value", "accounts", "account_ids")
    )


def balance_quantiles_approx(savings_state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current balances (rank error <= n/accuracy)."""
    qs = [0.5, 0.9, 0.99]
    row = savings_state.where(F.col("balance").isNotNull()).agg(
        F.percentile_approx("balance", qs, accuracy).alias("v")
    )
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("balance"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.balance").cast("long").alias("balance"))
