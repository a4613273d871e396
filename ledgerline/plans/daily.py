"""The ledger stored partitioned by UTC day; a run for a range of days replaces only those days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_day
from ledgerline.schemas import LEDGER_COLUMNS
from ledgerline.sources.sinks import commits, read_partitions, write_partitions

DAY_TABLE_SCHEMA = (
    "accountId string, bank_acc_id string, transaction_time bigint, friendly_date string, "
    "card_used_diff bigint, balance_diff bigint, day date"
)


def _days(first: str, last: str) -> list[str]:
    d0, d1 = date.fromisoformat(first), date.fromisoformat(last)
    return [(d0 + timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def write_ledger_days(
    ledger: DataFrame, root: str, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Write the ledger rows of days ``first_day..last_day`` (all days if not given) as a new
    committed run partitioned by day, and return the table's current view.

    Days of the range without rows become empty; days outside it keep their earlier run. A side
    left open reaches to the last day that the ledger or the table has there.
    """
    spark = ledger.sparkSession
    rows = ledger.select(*LEDGER_COLUMNS).withColumn("day", utc_day("transaction_time"))
    if first_day is None or last_day is None:
        stored = commits(spark, root).select(F.explode("partitions").alias("day")).select(F.col("day").cast("date"))
        bounds = rows.select("day").union(stored).agg(F.min("day").alias("a"), F.max("day").alias("b")).first()
        known = [str(d) for d in bounds if d] or [first_day or last_day or "1970-01-01"]
        first_day, last_day = first_day or known[0], last_day or known[-1]
    rows = rows.where(
        (F.col("day") >= F.lit(first_day).cast("date")) & (F.col("day") <= F.lit(last_day).cast("date"))
    )
    write_partitions(rows, root, "day", _days(first_day, last_day), note="days")
    schema = spark.createDataFrame([], DAY_TABLE_SCHEMA).schema
    return read_partitions(spark, root, schema, "day")


def daily_summary(table: DataFrame) -> DataFrame:
    """Per day of the table: rows, balance total and card total."""
    return table.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("balance_diff").alias("balance_total"),
        F.sum("card_used_diff").alias("card_total"),
    )
