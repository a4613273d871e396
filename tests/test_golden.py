import tempfile

from ledgerline.plans.ledger import account_ledger, card_ledger, export_ledger, savings_ledger, sort_ledger
from ledgerline.operators.changelog import keyed_creates, link_events, updates
from ledgerline.operators.links import product_owners
from ledgerline.plans.steps import single_partition_ledger
from ledgerline.schemas import CARD, SAVINGS
from tests.events import GOLDEN_LEDGER, golden_logs


def test_golden_ledger_rows_and_order(spark):
    logs = golden_logs(spark)
    rows = [tuple(r) for r in sort_ledger(account_ledger(logs, with_type=True)).collect()]
    assert rows == GOLDEN_LEDGER


def test_single_partition_ledger_is_sorted_before_it_is_gathered(spark):
    ledger = single_partition_ledger(golden_logs(spark))
    assert [tuple(r) for r in ledger.drop("account_type").collect()] == GOLDEN_LEDGER
    assert ledger.rdd.getNumPartitions() == 1 and "Sort" not in ledger._jdf.queryExecution().executedPlan().toString()


def test_golden_intermediate_counts(spark):
    logs = golden_logs(spark)
    assert [updates(df).count() for df in (logs.accounts, logs.cards, logs.savings)] == [6, 7, 7]
    assert keyed_creates(logs.savings, SAVINGS.key).count() == 1
    assert keyed_creates(logs.cards, CARD.key).count() == 2
    any_link = updates(logs.accounts).where("`set`.savings_account_id IS NOT NULL OR `set`.card_id IS NOT NULL")
    assert any_link.count() == 4
    assert link_events(logs.accounts, CARD.key).count() == 3
    assert product_owners(logs.accounts, logs.savings, SAVINGS).count() == 1
    assert product_owners(logs.accounts, logs.cards, CARD).count() == 2


def test_golden_product_ledgers(spark):
    logs = golden_logs(spark)
    sav = sorted(tuple(r) for r in savings_ledger(logs).collect())
    crd = sorted(tuple(r) for r in card_ledger(logs).collect())
    assert sav == sorted((a, b, t, f, s) for a, b, t, f, c, s in GOLDEN_LEDGER if b.startswith("sa"))
    assert crd == sorted((a, b, t, f, c) for a, b, t, f, c, s in GOLDEN_LEDGER if b.startswith("c"))


def test_golden_csv_export_and_rerun(spark):
    logs = golden_logs(spark)
    out = tempfile.mkdtemp(prefix="ledger-csv-")
    first = export_ledger(account_ledger(logs, with_type=True), out)
    assert [tuple(r) for r in first.collect()] == GOLDEN_LEDGER
    assert first.inputFiles() and len(first.inputFiles()) == 1
    text = open(first.inputFiles()[0].replace("file://", "").replace("file:", "")).read()
    assert text.splitlines()[0] == (
        "accountId,bank_acc_id,transaction_time,friendly_date,card_used_diff,balance_diff"
    )
    assert text.splitlines()[1] == "a1globalid,sa1globalid,1577955600000,2020-01-02 09:00:00,0,15000"
    second = export_ledger(account_ledger(logs, with_type=True), out)
    assert [tuple(r) for r in second.collect()] == GOLDEN_LEDGER
    assert second.inputFiles() != first.inputFiles()
