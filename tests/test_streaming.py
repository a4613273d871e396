"""Streaming jobs on small made-up feeds: late events, restarts from the checkpoint,
and the watermark."""

import os
import tempfile

from ledgerline.functions.time import DAY_MS
from ledgerline.schemas import LOG_SCHEMAS
from ledgerline.sources import grouped_table
from ledgerline.streaming import jobs as streaming
from tests.events import acc, card, sav

A, S, C = "acc_a", "sav_1", "crd_1"


def _drop_file(spark, folder, log, rows, order):
    """Write ``rows`` as one Parquet file under ``folder`` that arrives as number ``order``."""
    path = os.path.join(folder, f"arrival={order:04d}")
    spark.createDataFrame(rows, LOG_SCHEMAS[log]).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_000_000 + order, 1_000_000 + order))


def _feeds(root):
    return {log: os.path.join(root, log) for log in LOG_SCHEMAS}


def _run(q):
    q.awaitTermination(600)
    assert not q.isActive and q.exception() is None


def test_ledger_stream_corrects_late_events_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-ledger-")
    feeds, state = _feeds(os.path.join(root, "feeds")), os.path.join(root, "state")
    _drop_file(spark, feeds["account_events"], "account_events",
               [acc(A, "c", 1000, account_id="AC1"), acc(A, "u", 2000, savings_account_id="SV1")], 1)
    _drop_file(spark, feeds["savings_events"], "savings_events",
               [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
                sav(S, "u", 3000, balance=100), sav(S, "u", 5000, balance=250)], 1)
    _drop_file(spark, feeds["card_events"], "card_events", [card(C, "c", 1500, card_id="CD1")], 1)
    _run(streaming.start_account_ledger(spark, feeds, state, max_files_per_trigger=1, with_daily_flow=True))
    got = sorted((r.transaction_time, r.balance_diff) for r in streaming.ledger_table(spark, state).collect())
    assert got == [(3000, 100), (5000, 150)]
    # A late update between the two arrives after the query stopped; the restart picks it up.
    _drop_file(spark, feeds["savings_events"], "savings_events", [sav(S, "u", 4000, balance=180)], 2)
    _run(streaming.start_account_ledger(spark, feeds, state, max_files_per_trigger=1, with_daily_flow=True))
    got = sorted((r.transaction_time, r.balance_diff) for r in streaming.ledger_table(spark, state).collect())
    assert got == [(3000, 100), (4000, 80), (5000, 70)]
    days = [(str(r.day), r.deposits, r.withdrawals, r.rows) for r in streaming.daily_flow_table(spark, state).collect()]
    assert days == [("1970-01-01", 250, 0, 3)]


def test_card_state_ignores_older_late_values(spark):
    root = tempfile.mkdtemp(prefix="stream-card-")
    feed, state = os.path.join(root, "cards"), os.path.join(root, "state")
    _drop_file(spark, feed, "card_events",
               [card(C, "c", 1000, card_id="CD1", credit_used=0, status="PENDING"),
                card(C, "u", 3000, credit_used=500, status="ACTIVE")], 1)
    _drop_file(spark, feed, "card_events", [card(C, "u", 2000, credit_used=200, status="BLOCKED")], 2)
    _drop_file(spark, feed, "card_events", [card(C, "u", 3000, credit_used=500, status="ACTIVE")], 3)
    _run(streaming.start_card_state(spark, feed, state, max_files_per_trigger=1))
    (row,) = streaming.card_state_table(spark, state).collect()
    assert (row.credit_used, row.status, row.created_ts, row.last_ts) == (500, "ACTIVE", 1000, 3000)


def test_watermark_drops_late_events_and_emits_final_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-wm-")
    feeds, state = _feeds(os.path.join(root, "feeds")), os.path.join(root, "state")
    _drop_file(spark, feeds["account_events"], "account_events",
               [acc(A, "c", 1000, account_id="AC1"), acc(A, "u", 2000, savings_account_id="SV1")], 1)
    _drop_file(spark, feeds["savings_events"], "savings_events",
               [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
                sav(S, "u", 3000, balance=100), sav(S, "u", 9000, balance=250)], 1)
    _drop_file(spark, feeds["card_events"], "card_events", [card(C, "c", 1500, card_id="CD1")], 1)
    # Arrives after the watermark (9000 - 5000 = 4000) has passed its ts of 3500: dropped.
    _drop_file(spark, feeds["savings_events"], "savings_events",
               [sav(S, "u", 3500, balance=120), sav(S, "u", 20000, balance=300)], 2)
    _run(streaming.start_watermarked_ledger(spark, feeds, state, delay_ms=5000, max_files_per_trigger=1))
    got = sorted((r.transaction_time, r.balance_diff) for r in streaming.watermarked_ledger_table(spark, state).collect())
    # Watermarks: 4000 after the first batch, 15000 after the second; rows below are final.
    assert got == [(3000, 100), (9000, 150)]


def test_daily_flows_are_rewritten_only_for_days_that_change(spark):
    root = tempfile.mkdtemp(prefix="stream-days-")
    feeds, state = _feeds(os.path.join(root, "feeds")), os.path.join(root, "state")
    _drop_file(spark, feeds["account_events"], "account_events", [acc(A, "u", 2000, savings_account_id="SV1")], 1)
    _drop_file(spark, feeds["card_events"], "card_events", [card(C, "c", 1500, card_id="CD1")], 1)
    _drop_file(spark, feeds["savings_events"], "savings_events",
               [sav(S, "c", 1500, savings_account_id="SV1"), sav(S, "u", 3000, balance=100), sav(S, "u", DAY_MS, balance=250)], 1)
    _drop_file(spark, feeds["savings_events"], "savings_events", [sav(S, "u", 2 * DAY_MS, balance=50)], 2)
    _run(streaming.start_account_ledger(spark, feeds, state, max_files_per_trigger=1, with_daily_flow=True))
    written = grouped_table.read_all(spark, f"{state}/daily", streaming.DAILY_SCHEMA).collect()
    assert sorted((r.day.day, r.deposits, r.withdrawals) for r in written) == [(1, 100, 0), (2, 150, 0), (3, 0, 200)]


def test_spend_windows_are_computed_by_small_tasks(spark, tmp_path, monkeypatch):
    sizes, windows = [], streaming.spend_windows
    size = lambda: spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    monkeypatch.setattr(streaming, "spend_windows", lambda cards: (sizes.append(size()), windows(cards))[1])
    feed, state = str(tmp_path / "cards"), str(tmp_path / "state")
    _drop_file(spark, feed, "card_events", [card(C, "u", 3_600_000 + n, credit_used=n) for n in range(1, 7)], 1)
    _run(streaming.start_card_spend_velocity(spark, feed, state))
    assert sizes == ["16m"] and size() != "16m"
    assert {(r.purchases, r.spend) for r in streaming.card_spend_velocity_table(spark, state).collect()} == {(6, 6)}
