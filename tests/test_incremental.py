"""The incremental ledger equals the batch ledger after every batch, and restarts cleanly."""

import os
import tempfile

from ledgerline.plans.incremental import LedgerStore, cut_id, merge_in_batches
from ledgerline.plans.ledger import account_ledger
from ledgerline.schemas import LEDGER_COLUMNS
from ledgerline.sources.tables import read_logs
from tests.events import acc, card, make_logs, sav

CUTS = ["2025-02-01 00:00:00", "2025-03-15 00:00:00"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*LEDGER_COLUMNS).collect())


def test_each_batch_matches_batch_ledger_and_restart(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "odd"))
    root = tempfile.mkdtemp(prefix="incremental-")
    store = LedgerStore(spark, root)
    store.apply(logs.received_by(CUTS[0]), cut_id(CUTS[0]))
    assert _rows(store.ledger()) == _rows(account_ledger(logs.received_by(CUTS[0])))
    # Stop here; a restart with all cuts resumes after the committed batch.
    final = merge_in_batches(spark, logs, root, CUTS)
    assert _rows(final) == _rows(account_ledger(logs))
    committed = store.committed_batches()
    assert len(committed) == 3 and {cut_id(c) for c in CUTS} < committed
    # Re-running committed batches changes nothing.
    again = merge_in_batches(spark, logs, root, CUTS)
    assert _rows(again) == _rows(final)
    assert store.committed_batches() == committed


def test_later_calls_read_what_arrived_since_and_nothing_twice(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "odd"))
    root = tempfile.mkdtemp(prefix="incremental-")
    early = logs.received_by("2025-02-20 00:00:00")
    assert _rows(merge_in_batches(spark, early, root, CUTS)) == _rows(account_ledger(early))
    # A run that died after storing its events: the retry ends earlier and stores them again.
    store = LedgerStore(spark, root)
    start = store.last_cut()
    store.store_events(logs.received_between(start, "2025-04-01 00:00:00"), f"after:{start}")
    assert _rows(merge_in_batches(spark, logs, root, CUTS)) == _rows(account_ledger(logs))
    stored, given = store.events().by_name(), logs.by_name()
    assert {log: df.count() for log, df in stored.items()} == {log: df.count() for log, df in given.items()}


def test_stored_events_are_read_again_only_for_late_events_and_new_owners(spark):
    """After each batch the ledger equals the whole one; rows of a product that merely goes on are not written again."""
    rows = {
        "accounts": [[acc("a1", "u", 10, card_id="C1"), acc("a1", "u", 11, savings_account_id="S1")], [],
                     [acc("a0", "u", 60, card_id="C1")], [acc("a2", "u", 70, savings_account_id="S2")]],
        "cards": [[card("c1", "c", 5, card_id="C1"), card("c1", "u", 20, credit_used=100)],
                  [card("c1", "u", 30, credit_used=150), card("c1", "u", 30, credit_used=120)], [], [card("c1", "u", 30, credit_used=130)]],
        "savings": [[sav("s1", "c", 5, savings_account_id="S1"), sav("s1", "u", 20, balance=7), sav("s2", "u", 21, balance=9)],
                    [sav("s1", "u", 15, balance=3), sav("s1", "u", 40, balance=8)], [sav("s2", "c", 6, savings_account_id="S2")],
                    [sav("s1", "u", 50, balance=1), sav("s2", "u", 80, balance=4)]],
    }
    store, written = LedgerStore(spark, tempfile.mkdtemp(prefix="incremental-")), []
    for n in range(4):
        new = make_logs(spark, **{log: batches[n] for log, batches in rows.items()})
        written.append(sorted((r.bank_acc_id, r.transaction_time) for r in store.apply(new, f"batch {n}").collect()))
        so_far = make_logs(spark, **{log: sum(batches[: n + 1], []) for log, batches in rows.items()})
        assert _rows(store.ledger()) == _rows(account_ledger(so_far))
    assert written[1] == [("c1", 30), ("c1", 30), ("s1", 15), ("s1", 20), ("s1", 40)]
    assert written[2] == [("c1", t) for t in (20, 20, 30, 30, 30, 30)]
    assert ("s1", 50) in written[3] and ("s1", 40) not in written[3] and ("c1", 20) not in written[3]
