"""How customers stay and move: retention by opening month, and links made, undone and moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_day, utc_month
from ledgerline.operators.changelog import is_create, link_events
from ledgerline.schemas import PRODUCTS
from ledgerline.sources.tables import Logs


def _month_number(ms) -> Column:
    """Months since the year 0 of an epoch-millisecond time, in UTC."""
    day = utc_day(ms)
    return (F.year(day) * 12 + F.month(day) - 1).cast("long")


def retention_cohorts(logs: Logs, ledger: DataFrame) -> DataFrame:
    """Accounts by opening month, and how many of them have a movement in each month since.

    One row for each cohort and month up to the latest event, also where nobody was active.
    The ledger is reduced to one row per account and month before it meets the accounts.
    """
    last = reduce(DataFrame.union, [df.select(F.max("ts").alias("ts")) for df in logs.by_name().values()]).agg(F.max(_month_number("ts"))).first()[0]
    opened = logs.accounts.where(is_create()).groupBy("id").agg(F.min("ts").alias("ts")).select(
        F.col("id").alias("accountId"), utc_month("ts").alias("cohort"), _month_number("ts").alias("start"))
    moved = ledger.where("card_used_diff <> 0 or balance_diff <> 0").select("accountId", _month_number("transaction_time").alias("month")).distinct()
    active = opened.join(moved, "accountId").where("month >= start").groupBy("cohort", (F.col("month") - F.col("start")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"))
    every = opened.groupBy("cohort", "start").agg(F.count(F.lit(1)).alias("accounts")).select(
        "cohort", "accounts", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last) - F.col("start"))).alias("months_since"))
    found = F.coalesce("active", F.lit(0)).cast("long")
    return every.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "accounts", found.alias("active"), (found / F.col("accounts")).alias("retention"))


def link_churn_monthly(accounts: DataFrame) -> DataFrame:
    """Links, unlinks, relinks and moves per month and product line.

    A relink is a link by an account that had linked any key of that line before; a move is a link
    of a key that another account had linked before. A key's first two accounts are enough to tell.
    """
    events = reduce(DataFrame.union, [
        link_events(accounts, spec.key).select("accountId", F.col("link_ts").alias("ts"), F.lit(spec.label).alias("account_type"), F.col("link_value").alias("key"))
        for spec in PRODUCTS
    ]).distinct()
    owned = events.where("key <> ''").groupBy("account_type", "key", "accountId").agg(F.min("ts").alias("ts"))
    began = owned.groupBy("account_type", "accountId").agg(F.min("ts").alias("began"))
    order = Window.partitionBy("account_type", "key").orderBy("ts", "accountId")
    first_two = owned.withColumn("n", F.row_number().over(order)).where("n <= 2").groupBy("account_type", "key").agg(
        F.min(F.when(F.col("n") == 1, F.struct("ts", "accountId"))).alias("first"), F.min(F.when(F.col("n") == 2, F.col("ts"))).alias("second"))
    df = events.join(began, ["account_type", "accountId"], "left").join(first_two, ["account_type", "key"], "left")
    other = F.when(F.col("first.accountId") == F.col("accountId"), F.col("second")).otherwise(F.col("first.ts"))
    link = F.col("key") != ""
    count = lambda condition: F.count(F.when(condition, 1))
    return df.groupBy(utc_month("ts").alias("month"), "account_type").agg(
        count(link).alias("links"), count(~link).alias("unlinks"),
        count(link & (F.col("began") < F.col("ts"))).alias("relinks"), count(link & (other < F.col("ts"))).alias("moves"))
