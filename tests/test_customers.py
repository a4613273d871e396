"""Jobs about customers as a whole, on small logs made up for the tests."""

import datetime

from ledgerline.functions.time import DAY_MS
from ledgerline.plans import customers
from tests.compare import spark_rows
from tests.events import acc, card, golden_logs, make_logs, sav

D = DAY_MS


def _day(n):
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=n)


def test_net_position_of_every_account_and_day(spark):
    rows = make_logs(
        spark,
        [acc("a", "c", 2 * D), acc("a", "u", 3 * D, savings_account_id="S"), acc("a", "u", 3 * D, card_id="C"), acc("a", "u", 3 * D, card_id="C"),
         acc("b", "c", 4 * D), acc("b", "u", 4 * D, savings_account_id="S"), acc("none", "c", 5 * D), acc("gone", "d", D)],
        [card("c", "c", D, card_id="C"), card("c", "u", 4 * D, credit_used=30), card("c", "u", 4 * D, credit_used=20)],
        # The first balance is older than either account; a later one of the same day counts.
        [sav("s", "c", D, savings_account_id="S", balance=7), sav("s", "u", D, balance=100), sav("s", "u", 5 * D, balance=1), sav("s", "u", 5 * D + 1, balance=-5)],
    )
    got = sorted(tuple(r) for r in customers.daily_net_position(rows).collect())
    assert got == [
        ("a", _day(2), 100, 0, 100), ("a", _day(3), 100, 0, 100), ("a", _day(4), 100, 30, 70), ("a", _day(5), -5, 30, -35),
        ("b", _day(4), 100, 0, 100), ("b", _day(5), -5, 0, -5), ("none", _day(5), 0, 0, 0)]


def test_accounts_of_one_person_become_one_customer(spark):
    logs = make_logs(
        spark,
        [acc("a", "c", 1, name="Old", email="X@example.test"), acc("b", "c", 2, email=" x@example.test", phone_number="1-2"),
         acc("c", "c", 3, name="New", phone_number="12"), acc("d", "c", 4, name="Other"),
         acc("a", "u", 5, card_id="C"), acc("c", "u", 5, card_id="C"), acc("d", "u", 5, card_id="C")],
        [card("k", "c", 1, card_id="C", credit_used=5), card("k", "u", 9, credit_used=8)],
    )
    got = {r.customer_id: r for r in customers.single_customer_view(logs).collect()}
    assert set(got) == {"a", "d"}
    one = got["a"]
    assert one.account_ids == ["a", "b", "c"] and (one.name, one.email, one.phone_number) == ("New", " x@example.test", "12")
    assert (one.savings_products, one.cards, one.total_balance, one.total_credit_used) == (0, 1, None, 8)
    assert (got["d"].cards, got["d"].total_credit_used) == (1, 8)


def test_joined_history_shows_the_card_only_while_it_is_held(spark):
    logs = make_logs(
        spark,
        [acc("a", "c", 10), acc("a", "u", 20, card_id="C"), acc("a", "u", 40, card_id=""), acc("a", "u", 60, name="N")],
        [card("k2", "c", 5, card_id="C", credit_used=1), card("k1", "c", 30, card_id="C", status="PENDING"), card("k1", "u", 50, credit_used=9)],
    )
    rows = customers.joined_history(logs).select("valid_from", "valid_to", "name", "card_record_id", "credit_used", "card_status")
    # Two cards have the same key; the one with the smaller id shows, before its first event too.
    assert sorted(tuple(r) for r in rows.collect()) == [
        (10, 20, None, None, None, None), (20, 30, None, "k1", None, None), (30, 40, None, "k1", None, "PENDING"),
        (40, 60, None, None, None, None), (60, None, "N", None, None, None)]


def test_joined_history_is_the_same_when_every_account_is_hot(spark):
    logs = golden_logs(spark)
    assert spark_rows(customers.joined_history(logs, hot_rows=1)) == spark_rows(customers.joined_history(logs))


def test_joined_history_deals_many_changes_to_more_tasks(spark):
    logs = golden_logs(spark)
    assert customers._partitions(spark.range(3), many_rows=3) is None
    assert customers._partitions(spark.range(100 * customers.TASK_ROWS), many_rows=3) == 100
    assert spark_rows(customers.joined_history(logs, many_rows=0)) == spark_rows(customers.joined_history(logs))
