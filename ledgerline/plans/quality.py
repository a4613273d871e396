"""Feed monitoring and data quality: volumes, repeats, late arrivals and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import HOUR_MS, received_ms, utc_day
from ledgerline.schemas import ACCOUNT_FIELDS, CARD, SAVINGS
from ledgerline.sources.tables import Logs

LATE_AFTER_MS = HOUR_MS

# Business key of each log, tested on creates.
LOG_KEYS = {
    "account_events": ACCOUNT_FIELDS.fields[0].name,
    "card_events": CARD.key,
    "savings_events": SAVINGS.key,
}

CHECKS = [
    "rows",
    "creates",
    "updates",
    "other_ops",
    "repeated_rows",
    "redelivered",
    "late",
    "empty_updates",
    "keyless_creates",
]


def delay_ms() -> F.Column:
    """Arrival delay of an event: received_at in epoch ms (floored) minus ts."""
    return received_ms("received_at") - F.col("ts")


def _all_null(struct_col: str, df: DataFrame) -> F.Column:
    names = [f.name for f in df.schema[struct_col].dataType.fields]
    cond = F.col(struct_col).isNull()
    every = F.lit(True)
    for n in names:
        every = every & F.col(f"{struct_col}.{n}").isNull()
    return cond | every


def _quality_counts(name: str, log: DataFrame) -> DataFrame:
    key = LOG_KEYS[name]
    op = F.col("op")
    # One row per event, with what its deliveries add up to: every check is a sum over these.
    arrivals = F.countDistinct("received_at") + F.max(F.col("received_at").isNull().cast("int"))
    events = log.groupBy("id", "op", "ts", "data", "set").agg(
        F.count(F.lit(1)).alias("copies"),
        arrivals.alias("arrivals"),
        F.count(F.when(delay_ms() > LATE_AFTER_MS, 1)).alias("late_copies"),
    )

    def rows_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    counts = events.agg(
        F.sum("copies").alias("rows"),
        rows_where(op == "c").alias("creates"),
        rows_where(op == "u").alias("updates"),
        rows_where(op.isNull() | ~op.isin("c", "u")).alias("other_ops"),
        F.sum("late_copies").alias("late"),
        rows_where((op == "u") & _all_null("set", log)).alias("empty_updates"),
        rows_where((op == "c") & F.col(f"data.{key}").isNull()).alias("keyless_creates"),
        F.sum(F.col("copies") - F.col("arrivals")).alias("repeated_rows"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
    ).na.fill(0)
    stacked = ", ".join(f"'{c}', `{c}`" for c in CHECKS)
    return counts.select(
        F.lit(name).alias("log"),
        F.expr(f"stack({len(CHECKS)}, {stacked}) as (check, rows)"),
    )


def log_quality_report(logs: Logs) -> DataFrame:
    """One row per log and check with the number of rows that the check finds."""
    frames = [_quality_counts(n, df) for n, df in logs.by_name().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("log", "check", F.col("rows").cast("long"))


def _labelled(logs: Logs) -> DataFrame:
    """All three logs' envelopes stacked with a ``log`` column (payloads left out)."""
    frames = [
        df.select(F.lit(n).alias("log"), "id", "op", "ts", "received_at")
        for n, df in logs.by_name().items()
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def event_volume_daily(logs: Logs) -> DataFrame:
    """Events and distinct entities per log, UTC day of ts and op value as stored."""
    return (
        _labelled(logs)
        .withColumn("day", utc_day("ts"))
        .groupBy("log", "day", "op")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("id").alias("entities"))
    )


def late_arrival_report(logs: Logs) -> DataFrame:
    """Per log and UTC day of ts: rows, rows over an hour late and the greatest delay."""
    return (
        _labelled(logs)
        .withColumn("day", utc_day("ts"))
        .withColumn("_delay", delay_ms())
        .groupBy("log", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > LATE_AFTER_MS, 1)).alias("late_rows"),
            F.max("_delay").alias("max_delay_ms"),
        )
    )


def deduplicated_log(log: DataFrame) -> DataFrame:
    """One row per distinct event (rows equal apart from received_at), with copies and the
    earliest arrival: id, op, ts, data, set, copies, first_received_at."""
    return log.groupBy("id", "op", "ts", "data", "set").agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received_at")
    )


def payload_json() -> F.Column:
    """The non-null fields of data (creates) or set (otherwise) as compact JSON, '{}' if none."""
    chosen = F.when(F.col("op") == "c", F.col("data")).otherwise(F.col("set"))
    return F.coalesce(F.to_json(chosen), F.lit("{}"))


def dedup_report(name: str, deduped: DataFrame) -> DataFrame:
    return deduped.select(
        F.lit(name).alias("log"),
        "id",
        "op",
        "ts",
        payload_json().alias("payload"),
        "copies",
        "first_received_at",
    )
