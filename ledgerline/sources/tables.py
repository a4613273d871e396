"""Reading the three change logs as typed DataFrames.

The logs are read with their declared schemas, never inferred, so a field that no event
happens to set still exists and a wrong type is caught instead of silently changing a
column. Parquet scans keep filter and column pushdown: every job selects only what it uses.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import LOG_SCHEMAS, ProductSpec


@dataclass(frozen=True)
class Logs:
    """The three change logs of the bank, one DataFrame each."""

    accounts: DataFrame
    cards: DataFrame
    savings: DataFrame

    def product(self, spec: ProductSpec) -> DataFrame:
        return self.cards if spec.log == "card_events" else self.savings

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "account_events": self.accounts,
            "card_events": self.cards,
            "savings_events": self.savings,
        }

    def received_by(self, cut) -> "Logs":
        """Only the events that had arrived by ``cut`` (UTC text, datetime or epoch ms)."""
        return self.received_between(None, cut)

    def received_between(self, start, end) -> "Logs":
        """Events with ``start < received_at <= end``; a null ``start`` means from the beginning."""

        def cut(df: DataFrame) -> DataFrame:
            cond = F.col("received_at") <= utc_instant(end)
            if start is not None:
                cond = cond & (F.col("received_at") > utc_instant(start))
            return df.where(cond)

        return Logs(cut(self.accounts), cut(self.cards), cut(self.savings))


def utc_millis(moment) -> int:
    """Epoch milliseconds of a UTC moment given as text ('2025-03-01 00:00:00'), datetime or ms."""
    if isinstance(moment, int):
        return moment
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp() * 1000)


def utc_instant(moment):
    """A timestamp literal for a UTC moment, independent of the session time zone.

    It folds to a constant, so comparisons with it are pushed down into the Parquet scan.
    """
    return F.timestamp_millis(F.lit(utc_millis(moment)))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; change logs get their declared schema."""
    path = os.path.join(root, f"{name}.parquet")
    reader = spark.read
    if name in LOG_SCHEMAS:
        reader = reader.schema(LOG_SCHEMAS[name])
    return reader.parquet(path)


def read_logs(spark: SparkSession, root: str) -> Logs:
    """Read account_events, card_events and savings_events under ``root``."""
    return Logs(
        accounts=read_table(spark, root, "account_events"),
        cards=read_table(spark, root, "card_events"),
        savings=read_table(spark, root, "savings_events"),
    )
