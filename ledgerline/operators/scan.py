"""Skew-safe ordered scans per key: previous value, running total, running maximum.

A window ``partitionBy(key).orderBy(ts)`` puts every row of one key into one task. One busy
product (a corporate card can hold a tenth of all card events, and a single key may hold far
more) then becomes a single straggler task that has to sort and spill alone.

These scans cut each key's timeline into fixed time buckets and run in two levels:

1. one window over ``(key, bucket)`` does the scan within each bucket and, from the same
   sort, the bucket's own summary (its last value, total or maximum); the rows of a hot key
   spread over one task slice per bucket;
2. the summaries (one row per key and non-empty bucket, at most ``span / bucket_ms`` per key)
   are scanned per key to carry the state of all earlier buckets into each bucket, and joined
   back on ``(key, bucket)``.

The data is shuffled once, by ``(key, bucket)``; only the small summary moves again. The
result is exactly the single-window result. The order columns must give a total order for the
answer to be unique; the first of them is the time column the buckets are cut from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One minute: the hottest key's rows spread over one task slice per minute of its history,
# while the carry summary stays under 530,000 rows per key per year.
DEFAULT_BUCKET_MS = 60_000

BUCKET = "_scan_bucket"


# The single bucket of a key that is not hot, and the first bucket of one that is.
WHOLE_KEY = -(2**62)


def bucket_of(time_col: str, bucket_ms: int) -> Column:
    """Bucket number of a bigint time: monotone in time, so bucket order is time order.

    A null time sorts before all others, so it goes to the lowest bucket.
    """
    return F.coalesce(F.expr(f"`{time_col}` div {int(bucket_ms)}"), F.lit(WHOLE_KEY))


# A key with more rows than this is hot: its rows are spread over time buckets.
DEFAULT_HOT_ROWS = 1_000_000


def hot_keys(df: DataFrame, keys: Sequence[str], threshold: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Keys with more than ``threshold`` rows (a partial aggregation, combined map-side).

    There are at most (rows / threshold) of them, which bounds the broadcast in ``bucketize``.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > threshold
    ).select(*keys)


def bucketize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    hot: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the bucket column and hash-partition by (keys, bucket), unless already done.

    Without ``hot``, every key's timeline is cut into buckets. With ``hot`` (a frame of hot
    keys, see ``hot_keys``), only hot keys are cut; every other key keeps one bucket, so its
    scan is a plain window and its summary is one row. Rows with a null key are left out
    (keys of the change logs are never null). Aggregations grouped by
    ``keys + [BUCKET, ...]``, the scans below, and joins on ``keys + [BUCKET]`` then run on
    this partitioning without another shuffle of the rows. ``partitions`` fixes their number.
    """
    if BUCKET in df.columns:
        return df
    cols = df.columns
    bucket = bucket_of(time_col, bucket_ms)
    if hot is not None:
        flags = F.broadcast(hot.select(*keys).distinct().withColumn("_hot", F.lit(True)))
        df = df.join(flags, list(keys), "left")
        bucket = F.when(F.col("_hot"), bucket).otherwise(F.lit(WHOLE_KEY))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.withColumn(BUCKET, bucket)
        .where(not_null)
        .select(*cols, BUCKET)
        .repartition(*([partitions] if partitions else []), *keys, BUCKET)
    )


def spread_over_buckets(
    small: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_ms: int,
    hot: DataFrame,
) -> DataFrame:
    """``small`` (a few rows per key) with the bucket column of ``bucketize(df, ..., hot)``.

    A key that is not hot has one bucket, so its rows get that bucket once; a hot key's rows
    are repeated for each of its buckets, which are found from the hot keys' rows only (a
    semi-join and a partial aggregation). ``df`` joined to the result on (keys, bucket)
    then needs no shuffle of ``df``: this is the salting of hot keys with the small side
    replicated.
    """
    flags = F.broadcast(hot.select(*keys).distinct())
    cold = small.join(flags, list(keys), "left_anti").withColumn(BUCKET, F.lit(WHOLE_KEY))
    hot_buckets = (
        df.join(flags, list(keys), "left_semi")
        .select(*keys, bucket_of(time_col, bucket_ms).alias(BUCKET))
        .where(F.col(BUCKET).isNotNull())
        .distinct()
    )
    warm = small.join(hot_buckets, list(keys), "inner")
    return cold.unionByName(warm)


def _windows(keys: Sequence[str], order: Sequence[str]):
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return w, upto, whole


def _carry_join(d: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach each row's bucket summary (every row's (key, bucket) has one).

    ``d`` is already hash-partitioned by (key, bucket), so only the small summary moves. Both
    branches read the same (key, bucket) shuffle, and Spark reuses it instead of shuffling
    twice.
    """
    return d.join(summary, [*keys, BUCKET], "left")


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str = "previous",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same key in ``order``; null on the first.

    ``keep_bucket`` keeps the bucket column, so that a following join on (key, bucket) can use
    the existing partitioning.
    """
    keys, order = list(keys), list(order)
    d = bucketize(df, keys, order[0], bucket_ms)
    w, _, whole = _windows(keys, order)
    d = (
        d.withColumn("_rn", F.row_number().over(w))
        .withColumn("_prev_in", F.lag(value).over(w))
        .withColumn("_last_in", F.last(value).over(whole))
    )
    summary = d.where(F.col("_rn") == 1).select(
        *keys,
        BUCKET,
        F.lag("_last_in").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"),
    )
    return (
        _carry_join(d, summary, keys)
        .withColumn(
            out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_in"))
        )
        .select(*[c for c in df.columns if c != BUCKET], out, *([BUCKET] if keep_bucket else []))
    )


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str = "next",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same key in ``order``; null on the last."""
    keys, order = list(keys), list(order)
    d = bucketize(df, keys, order[0], bucket_ms)
    w, _, whole = _windows(keys, order)
    d = (
        d.withColumn("_rn", F.row_number().over(w))
        .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
        .withColumn("_next_in", F.lead(value).over(w))
        .withColumn("_first_in", F.first(value).over(whole))
    )
    summary = d.where(F.col("_rn") == 1).select(
        *keys,
        BUCKET,
        F.lead("_first_in").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"),
    )
    return (
        _carry_join(d, summary, keys)
        .withColumn(out, F.when(F.col("_is_last"), F.col("_carry")).otherwise(F.col("_next_in")))
        .select(*[c for c in df.columns if c != BUCKET], out, *([BUCKET] if keep_bucket else []))
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | Sequence[str],
    out: str | Sequence[str] = "running_total",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one.

    ``value`` and ``out`` may be lists, to sum several columns in one pass.
    """
    keys, order = list(keys), list(order)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    d = bucketize(df, keys, order[0], bucket_ms)
    w, upto, whole = _windows(keys, order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for i, v in enumerate(values):
        d = d.withColumn(f"_run_in{i}", F.sum(v).over(upto)).withColumn(
            f"_tot{i}", F.sum(v).over(whole)
        )
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = d.where(F.col("_rn") == 1).select(
        *keys,
        BUCKET,
        *[
            F.coalesce(F.sum(f"_tot{i}").over(before), F.lit(0)).alias(f"_carry{i}")
            for i in range(len(values))
        ],
    )
    joined = _carry_join(d, summary, keys)
    for i, o in enumerate(outs):
        joined = joined.withColumn(o, F.col(f"_carry{i}") + F.col(f"_run_in{i}"))
    return joined.select(*[c for c in df.columns if c != BUCKET], *outs)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | Sequence[str],
    out: str | Sequence[str] = "running_max",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``out`` = greatest non-null ``value`` over the key's rows up to and including this one.

    ``value`` and ``out`` may be lists, to scan several columns in one pass.
    """
    keys, order = list(keys), list(order)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    d = bucketize(df, keys, order[0], bucket_ms)
    w, upto, whole = _windows(keys, order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for i, v in enumerate(values):
        d = d.withColumn(f"_max_in{i}", F.max(v).over(upto)).withColumn(
            f"_top{i}", F.max(v).over(whole)
        )
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = d.where(F.col("_rn") == 1).select(
        *keys,
        BUCKET,
        *[F.max(f"_top{i}").over(before).alias(f"_carry{i}") for i in range(len(values))],
    )
    joined = _carry_join(d, summary, keys)
    for i, o in enumerate(outs):
        joined = joined.withColumn(o, F.greatest(F.col(f"_carry{i}"), F.col(f"_max_in{i}")))
    return joined.select(
        *[c for c in df.columns if c != BUCKET], *outs, *([BUCKET] if keep_bucket else [])
    )
