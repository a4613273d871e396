"""Streaming jobs. Each one starts a query that reads change logs from arrival folders,
keeps its progress in a checkpoint and its results in tables under ``state_root``, and can
be stopped and restarted from the checkpoint without losing or doubling anything.

``trigger_available_now`` processes what has arrived (in several micro-batches when
``max_files_per_trigger`` limits them) and stops; otherwise the query runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.time import FIRST_MS, HOUR_MS, utc_day
from ledgerline.operators.changelog import applied_events, measure_updates
from ledgerline.operators.series import measure_history
from ledgerline.operators.state import order_keyed
from ledgerline.plans.incremental import LedgerStore, daily_flows_for, movements_after
from ledgerline.plans.ledger import as_ledger
from ledgerline.plans.state import CARD_STATE_FIELDS
from ledgerline.schemas import CARD, LEDGER_COLUMNS, LOG_SCHEMAS, PRODUCTS
from ledgerline.sources import grouped_table
from ledgerline.sources.sinks import commit_run, commits, new_run_id, small_tasks
from ledgerline.streaming.sources import read_log_stream, split_logs, union_logs

DAILY_GROUP = ["day"]
DAILY_SCHEMA = (
    "day date, deposits bigint, withdrawals bigint, card_spend bigint, card_repaid bigint, rows bigint"
)


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, name: str, mode: str = "append"):
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _feeds(spark, feeds: dict[str, str], max_files: int | None) -> DataFrame:
    return union_logs({log: read_log_stream(spark, folder, log, max_files) for log, folder in feeds.items()})


# --- account ledger ----------------------------------------------------------------------


def start_account_ledger(
    spark: SparkSession,
    feeds: dict[str, str],
    state_root: str,
    max_files_per_trigger: int | None = None,
    trigger_available_now: bool = True,
    with_daily_flow: bool = False,
) -> StreamingQuery:
    """Keep the account ledger (and optionally the daily flow table) current from three feeds.

    Each micro-batch goes through ``LedgerStore.apply`` with the micro-batch id as batch id:
    events are stored and the ledger rows that they add or change are written. With
    ``with_daily_flow``, the one-day event-time windows of those rows are recomputed and
    replaced in ``{state_root}/daily``; nothing is dropped for lateness.
    """
    store = LedgerStore(spark, f"{state_root}/store")

    def refresh(run_id: str, rows: DataFrame) -> None:
        _refresh_days(store, run_id, rows, f"{state_root}/daily")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.apply(split_logs(batch), f"stream:{batch_id}", before_commit=refresh if with_daily_flow else None)
        finally:
            batch.unpersist()

    return _start(
        _feeds(spark, feeds, max_files_per_trigger),
        per_batch,
        f"{state_root}/checkpoint",
        trigger_available_now,
        "account_ledger_stream",
    )


def _refresh_days(store: LedgerStore, run_id: str, rows: DataFrame, daily_root: str) -> None:
    """Recompute the daily flows of every day that has a row among those of the run.

    Rows are replaced by rows of the same time, so no other day changes.
    """
    days = rows.select(utc_day("transaction_time").alias("day")).where("day is not null").distinct().checkpoint()
    grouped_table.write_groups(daily_flows_for(store.ledger(pending=run_id), F.broadcast(days)), daily_root, DAILY_GROUP)


def ledger_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The streamed ledger as of the last finished micro-batch."""
    return LedgerStore(spark, f"{state_root}/store").ledger().select(*LEDGER_COLUMNS)


def daily_flow_table(spark: SparkSession, state_root: str) -> DataFrame:
    return grouped_table.read_current(spark, f"{state_root}/daily", DAILY_GROUP, DAILY_SCHEMA)


# --- card state --------------------------------------------------------------------------


def start_card_state(
    spark: SparkSession,
    feed: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
    trigger_available_now: bool = True,
) -> StreamingQuery:
    """Keep each card's current state from the card feed with a streaming aggregation.

    The aggregation state holds, per card and field, the value with the greatest order key
    (ts, received_at, creates first, value), so a late event with an earlier ts never
    overwrites a newer value and a repeated event changes nothing. Changed cards are upserted
    into the state table keyed by id after every micro-batch.
    """
    cards = applied_events(read_log_stream(spark, feed, "card_events", max_files_per_trigger))
    agg = cards.groupBy("id").agg(
        *[F.max(order_keyed(f)).alias(f"_k_{f}") for f in CARD_STATE_FIELDS],
        F.min(F.when(F.col("op") == "c", F.col("ts"))).alias("created_ts"),
        F.max("ts").alias("last_ts"),
    )
    table = f"{state_root}/table"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "id", *[F.col(f"_k_{f}.v").alias(f) for f in CARD_STATE_FIELDS], "created_ts", "last_ts"
        )
        grouped_table.write_groups(rows, table, ["id"], note=f"batch:{batch_id}")

    return _start(agg, per_batch, f"{state_root}/checkpoint", trigger_available_now, "card_state_stream", "update")


def card_state_table(spark: SparkSession, state_root: str) -> DataFrame:
    schema = (
        "id string, card_id string, card_number string, credit_used bigint, monthly_limit bigint, "
        "status string, created_ts bigint, last_ts bigint"
    )
    return grouped_table.read_current(spark, f"{state_root}/table", ["id"], schema)


# --- feed monitor ------------------------------------------------------------------------


def start_late_event_monitor(
    spark: SparkSession,
    feeds: dict[str, str],
    state_root: str,
    max_files_per_trigger: int | None = None,
    trigger_available_now: bool = True,
    watermark: str = "1 hour",
) -> StreamingQuery:
    """Events and late events (over an hour after ts) per log and arrival hour.

    A streaming aggregation over one-hour arrival windows; the watermark on ``received_at``
    lets Spark drop the state of closed hours, since the feeds arrive in arrival order. Each
    feed has a watermark of its own and the slowest one counts, so a feed that lags loses nothing.
    """
    frames = []
    for log, folder in feeds.items():
        s = read_log_stream(spark, folder, log, max_files_per_trigger)
        frames.append(s.select(F.lit(log).alias("log"), "ts", "received_at").withWatermark("received_at", watermark))
    events = frames[0]
    for f in frames[1:]:
        events = events.unionByName(f)
    late = (F.unix_millis("received_at") - F.col("ts")) > HOUR_MS
    agg = (
        events.groupBy("log", F.window("received_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"))
    )
    table = f"{state_root}/table"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("log", F.col("w.start").alias("arrival_hour"), "rows", "late_rows")
        grouped_table.write_groups(rows, table, ["log", "arrival_hour"], note=f"batch:{batch_id}")

    return _start(agg, per_batch, f"{state_root}/checkpoint", trigger_available_now, "late_event_monitor", "update")


def late_event_table(spark: SparkSession, state_root: str) -> DataFrame:
    schema = "log string, arrival_hour timestamp, rows bigint, late_rows bigint"
    return grouped_table.read_current(spark, f"{state_root}/table", ["log", "arrival_hour"], schema)


# --- card spend velocity -----------------------------------------------------------------

VELOCITY_SCHEMA = "bank_acc_id string, window_start bigint, purchases bigint, spend bigint"


def spend_windows(cards: DataFrame, min_purchases: int = 5) -> DataFrame:
    """One-hour windows sliding every 15 minutes with at least ``min_purchases`` purchases.

    Purchases are card measure changes with a positive delta; windows start at multiples of
    15 minutes since the epoch.
    """
    purchases = measure_history(cards, CARD).where(F.col("delta") > 0)
    w = F.window(F.timestamp_millis("transaction_time"), "1 hour", "15 minutes")
    return (
        purchases.groupBy("bank_acc_id", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("delta").alias("spend"))
        .where(F.col("purchases") >= min_purchases)
        .select("bank_acc_id", F.unix_millis("w.start").alias("window_start"), "purchases", "spend")
    )


def start_card_spend_velocity(
    spark: SparkSession,
    feed: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
    trigger_available_now: bool = True,
) -> StreamingQuery:
    """Keep the burst windows of every card current from the card feed.

    A purchase is a positive change of credit used, which depends on the card's earlier
    values, so late events can change purchases already counted. Each micro-batch stores its
    card events (one group per batch) and recomputes the windows of the cards it touched,
    replacing those cards' groups in the window table.
    """
    events_root = f"{state_root}/events"
    table = f"{state_root}/windows"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        done = {
            r["note"] for r in grouped_table.commits_of(spark, table).select("note").collect()
        }
        if f"batch:{batch_id}" in done:
            return
        grouped_table.write_groups(
            batch.withColumn("_batch", F.lit(str(batch_id))), events_root, ["_batch"]
        )
        full = T.StructType(LOG_SCHEMAS["card_events"].fields + [T.StructField("_batch", T.StringType())])
        cards = grouped_table.read_current(spark, events_root, ["_batch"], full).drop("_batch")
        touched = (
            measure_updates(batch, CARD).select(F.col("bank_acc_id").alias("id")).distinct().checkpoint()
        )
        with small_tasks(spark):
            windows = spend_windows(cards.join(touched, "id", "left_semi")).checkpoint()
        empty = touched.select(F.col("id").alias("bank_acc_id")).join(
            windows.select("bank_acc_id"), "bank_acc_id", "left_anti"
        )
        grouped_table.write_groups(
            windows, table, ["bank_acc_id"], empty_groups=empty, note=f"batch:{batch_id}"
        )

    stream = read_log_stream(spark, feed, "card_events", max_files_per_trigger)
    return _start(stream, per_batch, f"{state_root}/checkpoint", trigger_available_now, "card_spend_velocity")


def card_spend_velocity_table(spark: SparkSession, state_root: str) -> DataFrame:
    return grouped_table.read_current(spark, f"{state_root}/windows", ["bank_acc_id"], VELOCITY_SCHEMA)


# --- watermarked ledger ------------------------------------------------------------------

EMITTED_SCHEMA = (
    "accountId string, bank_acc_id string, transaction_time bigint, friendly_date string, "
    "card_used_diff bigint, balance_diff bigint, account_type string, _emission string"
)
LATEST_SCHEMA = "bank_acc_id string, point struct<ts:bigint,value:bigint>, account_type string, _emission string"


def start_watermarked_ledger(
    spark: SparkSession,
    feeds: dict[str, str],
    state_root: str,
    delay_ms: int = 7 * 86_400_000,
    max_files_per_trigger: int | None = None,
    trigger_available_now: bool = True,
) -> StreamingQuery:
    """A ledger that is final as soon as it is emitted, at the price of dropping late events.

    The watermark is the greatest event time seen so far minus ``delay_ms``. An event whose
    ts is below the watermark when it arrives is dropped (and counted in ``dropped/``).
    After each micro-batch, the ledger rows with the previous watermark <= time < the new
    watermark are emitted once, appended to ``emitted/``; no later event can change them.
    Ownership is what is known when a row is emitted: a link arriving later only affects
    rows not yet emitted.
    """
    store = LedgerStore(spark, f"{state_root}/store")
    emitted = f"{state_root}/emitted"
    dropped = f"{state_root}/dropped"
    latest = f"{state_root}/latest"
    marks = f"{state_root}/watermarks"

    def state():
        """Finished batch ids, the current watermark and the greatest ts seen (or None)."""
        done, w, seen = set(), None, None
        for r in commits(spark, marks).select("note").collect():
            batch_id, mark, top = r["note"].split(":")
            done.add(batch_id)
            if mark:
                w = int(mark) if w is None else max(w, int(mark))
            if top:
                seen = int(top) if seen is None else max(seen, int(top))
        return done, w, seen

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        done, w_prev, seen = state()
        if str(batch_id) in done:
            return
        batch = batch.persist()
        try:
            on_time = batch if w_prev is None else batch.where(F.col("ts") >= F.lit(w_prev))
            late = batch if w_prev is None else batch.where(F.col("ts") < F.lit(w_prev))
            grouped_table.write_groups(
                late.groupBy("log").agg(F.count(F.lit(1)).alias("dropped")).withColumn(
                    "_batch", F.lit(str(batch_id))
                ),
                dropped,
                ["_batch"],
            )
            store.store_events(split_logs(on_time), f"stream:{batch_id}")
            top = on_time.agg(F.max("ts")).first()[0]
            seen_now = max((x for x in (seen, top) if x is not None), default=None)
            w_new = None if seen_now is None else seen_now - delay_ms
            if w_new is not None and (w_prev is None or w_new > w_prev):
                _emit(store, w_prev, w_new, str(batch_id), emitted, latest)
            marks_now = [m for m in (w_prev, w_new) if m is not None]
            mark = "" if not marks_now else str(max(marks_now))
            top_text = "" if seen_now is None else str(seen_now)
            commit_run(spark, marks, new_run_id(), note=f"{batch_id}:{mark}:{top_text}")
        finally:
            batch.unpersist()

    return _start(
        _feeds(spark, feeds, max_files_per_trigger),
        per_batch,
        f"{state_root}/checkpoint",
        trigger_available_now,
        "watermarked_ledger",
    )


def _emit(store: LedgerStore, low: int | None, high: int, emission: str, emitted: str, latest: str) -> None:
    """Write the ledger rows with ``low`` <= time < ``high``.

    All before ``low`` is final. Its last value of each product, kept in ``latest``, is all that is needed of it.
    """
    low, everything, ledgers, points = FIRST_MS if low is None else low, store.events(), [], []
    if low == FIRST_MS:
        known = store.spark.createDataFrame([], LATEST_SCHEMA)
    else:
        known = grouped_table.read_current(store.spark, latest, ["_emission"], LATEST_SCHEMA)
    known = known.where(F.col("point.ts") < low)  # an emission that died may have left later ones
    for spec in PRODUCTS:
        updates = everything.product(spec).where((F.col("ts") >= low) & (F.col("ts") < high))
        before = known.where(F.col("account_type") == spec.label).groupBy("bank_acc_id").agg(F.max("point").alias("point"))
        rows = as_ledger(movements_after(everything, updates, before, spec), spec, "UTC")
        ledgers.append(rows.where(F.col("transaction_time") >= low))
        points.append(measure_updates(updates, spec).groupBy("bank_acc_id").agg(F.max(F.struct("ts", "value")).alias("point"))
                      .withColumn("account_type", F.lit(spec.label)))
    for rows, table in ((ledgers, emitted), (points, latest)):
        grouped_table.write_groups(rows[0].unionByName(rows[1]).withColumn("_emission", F.lit(emission)), table, ["_emission"])


def watermarked_ledger_table(spark: SparkSession, state_root: str) -> DataFrame:
    """All rows emitted so far (final), with the ledger columns."""
    return grouped_table.read_current(
        spark, f"{state_root}/emitted", ["_emission"], EMITTED_SCHEMA
    ).select(*LEDGER_COLUMNS)
