"""What each card will spend in the next 30 days.

A card's spending rate is an exponentially weighted average over its history: a purchase counts half
after each half-life. The forecast is that rate times the period, damped by a factor, because
spending is uneven and a typical month lies below the mean. Half-life and factor are chosen by a
back-test: forecasts as of one period earlier are held against what was spent since. The choice uses
only events before the cut.

All candidates are summed in one pass over the movements. One row of their errors reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import DAY_MS
from ledgerline.operators.series import measure_history
from ledgerline.schemas import CARD

PERIOD_MS = 30 * DAY_MS
HALF_LIVES = (7, 15, 30, 60, 120)  # days
FACTORS = tuple(f / 20 for f in range(0, 27))


def _rate(cut: Column, days: int) -> Column:
    """Sum over the spending up to ``cut``, each movement weighted by its age at that time."""
    age = (cut - F.col("ts")) / DAY_MS
    return F.coalesce(F.sum(F.when(age >= 0, F.col("spent") * F.pow(F.lit(0.5), age / days))), F.lit(0.0))


def _forecast(rate: Column, days: int, observed: Column) -> Column:
    """The period's spending at a weighted sum ``rate`` seen over ``observed`` days."""
    weight = (1 - F.pow(F.lit(0.5), F.greatest(observed, F.lit(1.0)) / days)) * (days / 0.6931471805599453)
    return rate / weight * (PERIOD_MS / DAY_MS)


def card_spend_forecast(cards: DataFrame, cut_ms: int | None = None) -> DataFrame:
    """Forecast and actual spending of each card in the 30 days after the cut.

    The cut is 30 days before the latest event unless given. Cards without a balance update up to it
    have no row. A card is observed from its first update on, 30 days at least.
    """
    if cut_ms is None:
        latest = cards.agg(F.max("ts")).first()[0]
        cut_ms = (latest or 0) - PERIOD_MS
    cut, earlier = F.lit(cut_ms), F.lit(cut_ms - PERIOD_MS)
    moves = measure_history(cards, CARD).select("bank_acc_id", F.col("transaction_time").alias("ts"), F.greatest("delta", F.lit(0)).alias("spent"))
    between = lambda start, end: F.coalesce(F.sum(F.when((F.col("ts") > start) & (F.col("ts") <= end), F.col("spent"))), F.lit(0))
    known = moves.groupBy("bank_acc_id").agg(
        F.min("ts").alias("first"),
        F.coalesce(F.sum(F.when(F.col("ts") > cut, F.col("spent"))), F.lit(0)).alias("actual"),
        between(earlier, cut).alias("recent"),
        *[_rate(cut, d).alias(f"now_{d}") for d in HALF_LIVES], *[_rate(earlier, d).alias(f"then_{d}") for d in HALF_LIVES],
    ).where(F.col("first") <= cut).checkpoint()

    seen = lambda at: F.greatest((at - F.col("first")) / DAY_MS, F.lit(30.0))
    tried = [(d, f) for d in HALF_LIVES for f in FACTORS]
    errors = known.where(F.col("first") <= earlier).agg(*[
        F.sum(F.abs(f * _forecast(F.col(f"then_{d}"), d, seen(earlier)) - F.col("recent"))) for d, f in tried]).first()
    days, factor = min(zip(tried, errors), key=lambda x: (x[1] is None, x[1] or 0.0, x[0]))[0] if errors[0] is not None else (30, 1.0)
    forecast = factor * _forecast(F.col(f"now_{days}"), days, seen(cut))
    return known.select("bank_acc_id", F.col("actual").cast("long").alias("actual"), forecast.alias("forecast"))
