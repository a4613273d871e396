"""Compacting a change log into current state and into versions over time.

Events of one record id are applied in the order (ts, received_at, creates before updates);
each non-null field of ``data`` (creates) or ``set`` (updates) overwrites the current value,
and a null never does. Remaining ties keep the greater value.

"Last non-null value in that order" is a maximum over ``struct(order..., value)`` restricted to
non-null values, which makes compaction an ordinary partial aggregation (map-side combined,
so one busy id never gathers in one task) and versions a skew-safe running maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changelog import CREATE, applied_events
from ledgerline.operators.scan import (
    BUCKET,
    DEFAULT_BUCKET_MS,
    DEFAULT_HOT_ROWS,
    bucketize,
    hot_keys,
    next_value,
    previous_value,
    running_max,
)


def field_value(field: str) -> Column:
    """The event's value for ``field``: from ``data`` on creates, from ``set`` otherwise."""
    return F.when(F.col("op") == CREATE, F.col(f"data.{field}")).otherwise(F.col(f"set.{field}"))


def order_keyed(field: str) -> Column:
    """struct(order, value) when the event sets ``field``, else null."""
    v = field_value(field)
    return F.when(
        v.isNotNull(),
        F.struct(
            F.col("ts").alias("ts"),
            F.col("received_at").alias("received_at"),
            F.when(F.col("op") == CREATE, F.lit(0)).otherwise(F.lit(1)).alias("op_rank"),
            v.alias("v"),
        ),
    )


def current_state(log: DataFrame, fields: Sequence[str], count_events: bool = False) -> DataFrame:
    """One row per id with at least one create or update: the fields' last values,
    ``created_ts`` (least create ts), ``last_ts`` (greatest applied ts) and, if asked,
    ``events`` (distinct applied events; rows equal apart from received_at count once).
    """
    ev = applied_events(log)
    aggs = [F.max(order_keyed(f)).alias(f"_k_{f}") for f in fields]
    aggs += [
        F.min(F.when(F.col("op") == CREATE, F.col("ts"))).alias("created_ts"),
        F.max("ts").alias("last_ts"),
    ]
    state = ev.groupBy("id").agg(*aggs).select(
        "id", *[F.col(f"_k_{f}.v").alias(f) for f in fields], "created_ts", "last_ts"
    )
    if count_events:
        counts = (
            ev.select("id", "op", "ts", "data", "set")
            .distinct()
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("events"))
        )
        state = state.join(counts, "id", "inner")
    return state


def state_after_each_ts(
    log: DataFrame,
    fields: Sequence[str],
    hot_rows: int = DEFAULT_HOT_ROWS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Per id and distinct ts: the value of each field after all events up to that ts.

    Columns: id, ts and the fields. The events are shuffled once, by (id, bucket), where
    only ids with more than ``hot_rows`` events are cut into time buckets.
    """
    ev = applied_events(log)
    hot = hot_keys(ev, ["id"], hot_rows)
    per_ts = bucketize(ev, ["id"], "ts", DEFAULT_BUCKET_MS, hot).groupBy("id", BUCKET, "ts").agg(
        *[F.max(order_keyed(f)).alias(f"_t_{f}") for f in fields]
    )
    out = running_max(
        per_ts,
        ["id"],
        ["ts"],
        [f"_t_{f}" for f in fields],
        [f"_k_{f}" for f in fields],
        keep_bucket=True,
    )
    return out.select(
        "id", "ts", *[F.col(f"_k_{f}.v").alias(f) for f in fields], *([BUCKET] if keep_bucket else [])
    )


def versions(log: DataFrame, fields: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Slowly changing dimension (type 2) of ``fields`` per id.

    After each ts, a new version starts if any tracked value differs from the previous version
    (null differs from a value; before the first event every field is null). Columns: id,
    valid_from, valid_to (next version's valid_from, null for the latest) and the fields.
    All three steps (state after each ts, change detection, next start) run on one
    (id, bucket) partitioning.
    """
    states = state_after_each_ts(log, fields, hot_rows, keep_bucket=True).withColumn(
        "_vals", F.struct(*[F.col(f) for f in fields])
    )
    differs = [~F.col(f).eqNullSafe(F.col("_prev_vals")[f]) for f in fields]
    any_differs = differs[0]
    for d in differs[1:]:
        any_differs = any_differs | d
    # Before an id's first ts every field is null, so its first version starts at the first
    # ts that sets a tracked field.
    changed = previous_value(
        states, ["id"], ["ts"], "_vals", "_prev_vals", keep_bucket=True
    ).where(any_differs)
    starts = changed.select("id", F.col("ts").alias("valid_from"), *fields, BUCKET)
    return next_value(starts, ["id"], ["valid_from"], "valid_from", "valid_to").select(
        "id", "valid_from", "valid_to", *fields
    )
