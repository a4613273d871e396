"""Edge cases of the ledger rules, each on a tiny made-up log."""

from pyspark.sql import functions as F

from ledgerline.plans.ledger import account_ledger
from tests.events import acc, card, make_logs, sav

A, A2, S, C = "acc_a", "acc_b", "sav_1", "crd_1"


def _opened(key="SV1"):
    return [acc(A, "c", 1000, account_id="AC1", name="N"), acc(A, "u", 2000, savings_account_id=key)]


def _deltas(spark, accounts, savings=(), cards=(), **kw):
    led = account_ledger(make_logs(spark, accounts, cards, savings), **kw)
    rows = led.orderBy("transaction_time", "accountId", F.col("balance_diff").desc()).collect()
    return [(r.accountId, r.balance_diff + r.card_used_diff) for r in rows]


def test_non_zero_opening_is_ignored(spark):
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=500),
               sav(S, "u", 3000, balance=800), sav(S, "u", 4000, balance=600)]
    assert [d for _, d in _deltas(spark, _opened(), savings)] == [800, -200]


def test_opening_value_variant(spark):
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=500),
               sav(S, "u", 3000, balance=800), sav(S, "u", 4000, balance=600)]
    assert [d for _, d in _deltas(spark, _opened(), savings, from_opening=True)] == [300, -200]


def test_update_before_the_link_counts(spark):
    accounts = [acc(A, "c", 1000, account_id="AC1"), acc(A, "u", 5000, savings_account_id="SV1")]
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
               sav(S, "u", 3000, balance=100), sav(S, "u", 6000, balance=250)]
    assert [d for _, d in _deltas(spark, accounts, savings)] == [100, 150]


def test_update_after_unlink_counts(spark):
    accounts = _opened() + [acc(A, "u", 3500, savings_account_id="")]
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
               sav(S, "u", 3000, balance=100), sav(S, "u", 4000, balance=250)]
    assert [d for _, d in _deltas(spark, accounts, savings)] == [100, 150]


def test_linked_twice_repeats_rows(spark):
    accounts = _opened() + [acc(A, "u", 2500, savings_account_id="SV1")]
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
               sav(S, "u", 3000, balance=100), sav(S, "u", 4000, balance=250)]
    assert sorted(d for _, d in _deltas(spark, accounts, savings)) == [0, 0, 100, 150]


def test_joint_owners_first_owner_gets_delta(spark):
    accounts = _opened() + [acc(A2, "c", 1000, account_id="AC2"), acc(A2, "u", 2200, savings_account_id="SV1")]
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
               sav(S, "u", 3000, balance=100), sav(S, "u", 4000, balance=250)]
    got = _deltas(spark, accounts, savings)
    assert sorted(d for a, d in got if a == A) == [100, 150]
    assert sorted(d for a, d in got if a == A2) == [0, 0]


def test_orphans_vanish(spark):
    savings = [sav(S, "u", 3000, balance=100)]  # no create
    assert _deltas(spark, _opened(), savings) == []
    accounts = [acc(A, "c", 1000, account_id="AC1", savings_account_id="SV1")]  # link only in data
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0), sav(S, "u", 3000, balance=100)]
    assert _deltas(spark, accounts, savings) == []


def test_same_millisecond_orders_by_value(spark):
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
               sav(S, "u", 3000, balance=300), sav(S, "u", 3000, balance=100)]
    led = account_ledger(make_logs(spark, _opened(), (), savings)).collect()
    assert sorted(r.balance_diff for r in led) == [100, 200]


def test_non_utc_session_does_not_shift_dates(spark):
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
               sav(S, "u", 1704067200999, balance=100)]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
    try:
        rows = account_ledger(make_logs(spark, _opened(), (), savings)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(r.balance_diff, r.friendly_date) for r in rows] == [(100, "2024-01-01 00:00:00")]


def test_time_zone_parameter(spark):
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
               sav(S, "u", 1704067200999, balance=100)]
    rows = account_ledger(make_logs(spark, _opened(), (), savings), zone="Asia/Singapore").collect()
    assert [r.friendly_date for r in rows] == ["2024-01-01 08:00:00"]


def test_repeated_null_and_zero_values(spark):
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
               sav(S, "u", 3000, balance=100), sav(S, "u", 4000, balance=100),
               sav(S, "u", 5000), sav(S, "u", 6000, balance=0)]
    assert [d for _, d in _deltas(spark, _opened(), savings)] == [100, 0, -100]


def test_unknown_op_is_ignored(spark):
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0),
               sav(S, "u", 3000, balance=100), sav(S, "d", 3500, balance=5),
               sav(S, "U", 3600, balance=7), sav(S, "u", 4000, balance=250)]
    assert [d for _, d in _deltas(spark, _opened(), savings)] == [100, 150]


def test_field_never_set_gives_savings_only(spark):
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0), sav(S, "u", 3000, balance=100)]
    cards = [card(C, "c", 1500, card_id="CD1", credit_used=0), card(C, "u", 3000, credit_used=50)]
    got = account_ledger(make_logs(spark, _opened(), cards, savings)).collect()
    assert [(r.bank_acc_id, r.balance_diff, r.card_used_diff) for r in got] == [(S, 100, 0)]


def test_shared_record_id_is_two_series(spark):
    accounts = _opened() + [acc(A, "u", 2100, card_id="CD1")]
    savings = [sav("x1", "c", 1500, savings_account_id="SV1", balance=0), sav("x1", "u", 3000, balance=100)]
    cards = [card("x1", "c", 1500, card_id="CD1", credit_used=0), card("x1", "u", 3500, credit_used=250)]
    got = account_ledger(make_logs(spark, accounts, cards, savings)).collect()
    assert sorted((r.balance_diff, r.card_used_diff) for r in got) == [(0, 250), (100, 0)]


def test_key_case_and_blanks_matter(spark):
    accounts = [acc(A, "c", 1000, account_id="AC1"), acc(A, "u", 2000, savings_account_id=" sv1")]
    savings = [sav(S, "c", 1500, savings_account_id="SV1", balance=0), sav(S, "u", 3000, balance=100)]
    assert _deltas(spark, accounts, savings) == []
