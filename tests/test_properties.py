"""Laws of the ledger on the shared tables, approximate queries within their bounds, and plans."""

import os

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.ledger import account_ledger, sort_ledger
from ledgerline.sources.tables import read_logs


def test_deltas_sum_to_last_value(spark, data_dir):
    rec = jobs.ledger_reconciliation(spark, os.path.join(data_dir, "odd"))
    assert rec.where(~F.col("matches")).count() == 0
    assert rec.count() > 0


def test_at_most_one_nonzero_delta_per_row(spark, data_dir):
    led = account_ledger(read_logs(spark, os.path.join(data_dir, "sf0.001")))
    assert led.where((F.col("balance_diff") != 0) & (F.col("card_used_diff") != 0)).count() == 0


def test_partition_count_and_input_order_do_not_matter(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.001"))
    base = sorted(account_ledger(logs).collect())
    shuffled = type(logs)(
        accounts=logs.accounts.repartition(3).orderBy(F.rand(1)),
        cards=logs.cards.repartition(5).orderBy(F.rand(2)),
        savings=logs.savings.repartition(2).orderBy(F.rand(3)),
    )
    assert sorted(account_ledger(shuffled, bucket_ms=3_600_000).collect()) == base


def test_daily_active_accounts_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    led = account_ledger(read_logs(spark, root))
    tx = led.where((F.col("balance_diff") != 0) | (F.col("card_used_diff") != 0))
    exact = {
        r.day: r.n
        for r in tx.groupBy(F.to_date(F.timestamp_millis("transaction_time")).alias("day"))
        .agg(F.countDistinct("accountId").alias("n"))
        .collect()
    }
    approx = {r.day: r.active_accounts for r in jobs.daily_active_accounts_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_balance_quantiles_within_rank_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    values = sorted(
        r.balance
        for r in jobs.savings_current_state(spark, root).where("balance IS NOT NULL").collect()
    )
    n = len(values)
    for r in jobs.balance_quantiles_approx(spark, root).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.balance]
        assert ranks, r
        assert any(abs(k - r.q * n) <= 0.01 * n for k in ranks), r


def test_ledger_plan_has_one_range_shuffle_and_no_python(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.001"))
    plan = sort_ledger(account_ledger(logs, with_type=True))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_are_pruned_and_filtered(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.001"))
    plan = account_ledger(logs)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(op), EqualTo(op,u)" in plan
    assert "ReadSchema: struct<id:string,op:string,ts:bigint,set:struct<balance:bigint>>" in plan


def test_hot_product_path_matches_reference_sql(spark, data_dir):
    """With a low threshold many products are hot and spread over time buckets; the ledger
    must not change."""
    from ledgerline.plans.sql import reference_sql
    from tests.compare import duckdb_rows, spark_rows

    root = os.path.join(data_dir, "odd")
    expected = duckdb_rows(reference_sql()["account_ledger"], root)
    logs = read_logs(spark, root)
    assert spark_rows(account_ledger(logs, hot_rows=20, bucket_ms=3_600_000)) == expected
    assert spark_rows(account_ledger(logs, hot_rows=5, bucket_ms=60_000)) == expected


def test_hot_product_path_of_time_bounded_ledger(spark, data_dir):
    from ledgerline.plans.ownership import time_bounded_ledger
    from ledgerline.plans.sql import reference_sql
    from tests.compare import duckdb_rows, spark_rows

    root = os.path.join(data_dir, "odd")
    expected = duckdb_rows(reference_sql()["time_bounded_ledger"], root)
    assert spark_rows(time_bounded_ledger(read_logs(spark, root), hot_rows=5)) == expected


def test_hot_id_path_of_version_histories(spark, data_dir):
    from ledgerline.operators.state import versions
    from ledgerline.plans.sql import reference_sql
    from ledgerline.plans.state import CARD_TERMS_FIELDS, PROFILE_FIELDS
    from tests.compare import duckdb_rows, spark_rows

    root = os.path.join(data_dir, "odd")
    logs = read_logs(spark, root)
    sql = reference_sql()
    assert spark_rows(versions(logs.accounts, PROFILE_FIELDS, hot_rows=3)) == duckdb_rows(
        sql["account_profile_history"], root
    )
    assert spark_rows(versions(logs.cards, CARD_TERMS_FIELDS, hot_rows=10)) == duckdb_rows(
        sql["card_terms_history"], root
    )


def test_hot_card_path_of_activity_sessions(spark, data_dir):
    from ledgerline.plans.products import card_activity_sessions
    from ledgerline.plans.sql import reference_sql
    from tests.compare import duckdb_rows, spark_rows

    root = os.path.join(data_dir, "odd")
    expected = duckdb_rows(reference_sql()["card_activity_sessions"], root)
    assert spark_rows(card_activity_sessions(read_logs(spark, root).cards, hot_rows=5)) == expected
