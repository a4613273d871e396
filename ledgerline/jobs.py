"""Ready-to-run jobs: each takes a session and the folder holding the bank's tables.

``tables_root`` holds ``account_events.parquet``, ``card_events.parquet``,
``savings_events.parquet`` and ``log_files.parquet``. Jobs that must leave files behind
(CSV exports, current-state tables, histories) write under the session's shared checkpoint
folder, in ``ledgerline/<job>/<name and hash of tables_root>``; a rerun there replaces the previous
result. Every job returns a DataFrame and leaves the action to the caller.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import customers, groups, ledger, overview, products, quality, reports, state
from ledgerline.schemas import CARD, SAVINGS
from ledgerline.session import work_dir
from ledgerline.sources.tables import Logs, read_logs

# Arrival cut-off used by the as-of-arrival and restatement jobs unless given.
DEFAULT_CUT = "2025-03-01 00:00:00"
# Events before this time are pruned, if superseded, unless another is given.
DEFAULT_PRUNE_CUT = "2025-04-01 00:00:00"
# Display zone of the time-zone job unless given.
DEFAULT_ZONE = "Asia/Singapore"


def _out(spark: SparkSession, job: str, tables_root: str) -> str:
    """The job's output folder for these tables; other tables, even of the same name, have another."""
    root = tables_root.rstrip("/")
    return work_dir(spark, job, f"{os.path.basename(root) or 'tables'}-{hashlib.sha256(root.encode()).hexdigest()[:12]}")


def _logs(spark: SparkSession, tables_root: str) -> Logs:
    return read_logs(spark, tables_root)


# --- ledgers ---------------------------------------------------------------------------


def account_ledger(spark: SparkSession, tables_root: str) -> DataFrame:
    """The ledger of both product lines, exported as one sorted CSV file with a header."""
    led = ledger.account_ledger(_logs(spark, tables_root), with_type=True)
    return ledger.export_ledger(led, _out(spark, "account_ledger", tables_root))


def savings_ledger(spark: SparkSession, tables_root: str) -> DataFrame:
    return ledger.savings_ledger(_logs(spark, tables_root))


def card_ledger(spark: SparkSession, tables_root: str) -> DataFrame:
    return ledger.card_ledger(_logs(spark, tables_root))


def ledger_in_time_zone(
    spark: SparkSession, tables_root: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    return ledger.account_ledger(_logs(spark, tables_root), zone=zone)


def ledger_from_opening_value(spark: SparkSession, tables_root: str) -> DataFrame:
    return ledger.account_ledger(_logs(spark, tables_root), from_opening=True)


def ledger_as_of_arrival(
    spark: SparkSession, tables_root: str, cut: str = DEFAULT_CUT
) -> DataFrame:
    return ledger.account_ledger(_logs(spark, tables_root).received_by(cut))


def ledger_restatements(
    spark: SparkSession, tables_root: str, cut: str = DEFAULT_CUT
) -> DataFrame:
    logs = _logs(spark, tables_root)
    return reports.restatements(
        ledger.account_ledger(logs.received_by(cut)), ledger.account_ledger(logs)
    )


def large_transactions(spark: SparkSession, tables_root: str) -> DataFrame:
    return reports.large_transactions(
        ledger.account_ledger(_logs(spark, tables_root), with_type=True)
    )


def daily_net_flow(spark: SparkSession, tables_root: str) -> DataFrame:
    return reports.daily_net_flow(ledger.account_ledger(_logs(spark, tables_root)))


def monthly_account_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    return reports.monthly_account_summary(ledger.account_ledger(_logs(spark, tables_root)))


def hourly_activity_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    return reports.hourly_activity_profile(
        ledger.account_ledger(_logs(spark, tables_root), with_type=True)
    )


def top_spenders_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    return reports.top_spenders_monthly(ledger.account_ledger(_logs(spark, tables_root)))


def dormant_accounts(spark: SparkSession, tables_root: str) -> DataFrame:
    logs = _logs(spark, tables_root)
    return reports.dormant_accounts(logs.accounts, ledger.account_ledger(logs))


def transaction_gaps(spark: SparkSession, tables_root: str) -> DataFrame:
    logs = _logs(spark, tables_root)
    return reports.transaction_gaps(ledger.account_ledger(logs), ledger.hot_accounts(logs))


def running_net_position(spark: SparkSession, tables_root: str) -> DataFrame:
    logs = _logs(spark, tables_root)
    return reports.running_net_position(
        ledger.account_ledger(logs, with_type=True), ledger.hot_accounts(logs)
    )


def daily_active_accounts_approx(spark: SparkSession, tables_root: str) -> DataFrame:
    return reports.daily_active_accounts_approx(ledger.account_ledger(_logs(spark, tables_root)))


def ledger_reconciliation(spark: SparkSession, tables_root: str) -> DataFrame:
    logs = _logs(spark, tables_root)
    movements = ledger.product_movements(logs.accounts, logs.savings, SAVINGS).unionByName(
        ledger.product_movements(logs.accounts, logs.cards, CARD)
    )
    return reports.ledger_reconciliation(movements)


# --- products and ownership ------------------------------------------------------------


def account_product_links(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.account_product_links(_logs(spark, tables_root))


def product_measure_history(spark: SparkSession, tables_root: str) -> DataFrame:
    """Measure history of every product, written sorted by product and time, then read back."""
    from ledgerline.sources.sinks import read_parquet_output, write_parquet

    hist = products.product_measure_history(_logs(spark, tables_root))
    root = _out(spark, "product_measure_history", tables_root)
    write_parquet(hist.orderBy("bank_acc_id", "transaction_time", "value"), root)
    return read_parquet_output(spark, root)


def joint_ownership_report(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.joint_ownership_report(products.account_product_links(_logs(spark, tables_root)))


def card_replacement_chains(spark: SparkSession, tables_root: str) -> DataFrame:
    logs = _logs(spark, tables_root)
    return products.card_replacement_chains(logs, products.account_product_links(logs))


def orphan_products(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.orphan_products(_logs(spark, tables_root))


def unresolved_links(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.unresolved_links(_logs(spark, tables_root))


def heavy_products(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.heavy_products(_logs(spark, tables_root))


def same_time_measure_ties(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.same_time_measure_ties(_logs(spark, tables_root))


def negative_value_alerts(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.negative_value_alerts(_logs(spark, tables_root))


def activity_after_closure(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.activity_after_closure(_logs(spark, tables_root).cards)


def product_lifetime_stats(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.product_lifetime_stats(_logs(spark, tables_root))


def card_activity_sessions(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.card_activity_sessions(_logs(spark, tables_root).cards)


def card_monthly_statement(spark: SparkSession, tables_root: str) -> DataFrame:
    return products.card_monthly_statement(_logs(spark, tables_root).cards)


# --- state and history -----------------------------------------------------------------


def account_current_state(spark: SparkSession, tables_root: str) -> DataFrame:
    st = state.account_current_state(_logs(spark, tables_root).accounts)
    return state.upsert_current_state(st, _out(spark, "account_current_state", tables_root))


def card_current_state(spark: SparkSession, tables_root: str) -> DataFrame:
    st = state.card_current_state(_logs(spark, tables_root).cards)
    return state.upsert_current_state(st, _out(spark, "card_current_state", tables_root))


def savings_current_state(spark: SparkSession, tables_root: str) -> DataFrame:
    st = state.savings_current_state(_logs(spark, tables_root).savings)
    return state.upsert_current_state(st, _out(spark, "savings_current_state", tables_root))


def account_profile_history(spark: SparkSession, tables_root: str) -> DataFrame:
    hist = state.account_profile_history(_logs(spark, tables_root).accounts)
    return state.write_history(hist, _out(spark, "account_profile_history", tables_root))


def card_terms_history(spark: SparkSession, tables_root: str) -> DataFrame:
    return state.card_terms_history(_logs(spark, tables_root).cards)


def savings_rate_history(spark: SparkSession, tables_root: str) -> DataFrame:
    return state.savings_rate_history(_logs(spark, tables_root).savings)


def card_status_daily_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    cards = _logs(spark, tables_root).cards
    return state.card_status_daily_counts(cards, state.card_terms_history(cards))


def daily_savings_balances(spark: SparkSession, tables_root: str) -> DataFrame:
    return state.daily_savings_balances(_logs(spark, tables_root).savings)


def savings_interest_accrual(spark: SparkSession, tables_root: str) -> DataFrame:
    return state.savings_interest_accrual(_logs(spark, tables_root).savings)


def card_utilization(spark: SparkSession, tables_root: str) -> DataFrame:
    return state.card_utilization(_logs(spark, tables_root).cards)


def over_limit_updates(spark: SparkSession, tables_root: str) -> DataFrame:
    return state.over_limit_updates(_logs(spark, tables_root).cards)


def contact_change_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    return state.contact_change_counts(_logs(spark, tables_root).accounts)


def shared_contact_details(spark: SparkSession, tables_root: str) -> DataFrame:
    return state.shared_contact_details(
        state.account_current_state(_logs(spark, tables_root).accounts)
    )


def balance_quantiles_approx(spark: SparkSession, tables_root: str) -> DataFrame:
    return state.balance_quantiles_approx(
        state.savings_current_state(_logs(spark, tables_root).savings)
    )


def customer_overview(spark: SparkSession, tables_root: str) -> DataFrame:
    logs = _logs(spark, tables_root)
    return overview.customer_overview(
        state.account_current_state(logs.accounts),
        products.account_product_links(logs),
        state.savings_current_state(logs.savings),
        state.card_current_state(logs.cards),
        ledger.ledger_row_counts(logs),
    )


def ledger_with_owner_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    logs = _logs(spark, tables_root)
    return reports.with_owner_profile(
        ledger.account_ledger(logs), state.account_profile_history(logs.accounts)
    )


def account_daily_net_position(spark: SparkSession, tables_root: str) -> DataFrame:
    return customers.daily_net_position(_logs(spark, tables_root))


def single_customer_view(spark: SparkSession, tables_root: str) -> DataFrame:
    return customers.single_customer_view(_logs(spark, tables_root))


def account_joined_history(spark: SparkSession, tables_root: str) -> DataFrame:
    return customers.joined_history(_logs(spark, tables_root))


# --- graphs ----------------------------------------------------------------------------


def household_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    return groups.household_groups(products.account_product_links(_logs(spark, tables_root)))


def contact_identity_clusters(spark: SparkSession, tables_root: str) -> DataFrame:
    return groups.contact_identity_clusters(_logs(spark, tables_root).accounts)


# --- feed quality ----------------------------------------------------------------------


def log_quality_report(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.log_quality_report(_logs(spark, tables_root))


def event_volume_daily(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.event_volume_daily(_logs(spark, tables_root))


def late_arrival_report(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.late_arrival_report(_logs(spark, tables_root))


def dedup_change_events(spark: SparkSession, tables_root: str) -> DataFrame:
    """De-duplicated copies of the three logs are written, then reported from what was written."""
    from ledgerline.sources.sinks import read_parquet_output, write_parquet

    frames = []
    for name, log in _logs(spark, tables_root).by_name().items():
        root = _out(spark, "dedup_change_events", tables_root) + f"/{name}"
        write_parquet(quality.deduplicated_log(log), root)
        frames.append(quality.dedup_report(name, read_parquet_output(spark, root)))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# --- time-bounded ownership ------------------------------------------------------------


def ownership_intervals(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.ownership import ownership_intervals as intervals

    return intervals(_logs(spark, tables_root))


def time_bounded_ledger(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.ownership import time_bounded_ledger as bounded

    return bounded(_logs(spark, tables_root))


# --- incremental -----------------------------------------------------------------------

# Arrival cuts of the incremental job unless given: the first of each month.
DEFAULT_MERGE_CUTS = [
    "2025-02-01 00:00:00",
    "2025-03-01 00:00:00",
    "2025-04-01 00:00:00",
    "2025-05-01 00:00:00",
]


def ledger_incremental_merge(
    spark: SparkSession, tables_root: str, cuts: list[str] | None = None, store_root: str | None = None
) -> DataFrame:
    """Apply the logs in arrival batches to a persisted ledger table and return the table.

    With the same ``store_root``, a rerun resumes after the last committed batch; by default
    each call starts a new store.
    """
    import uuid

    from ledgerline.plans.incremental import merge_in_batches

    root = store_root or work_dir(
        spark, "ledger_incremental_merge", os.path.basename(tables_root.rstrip("/")), uuid.uuid4().hex
    )
    return merge_in_batches(spark, _logs(spark, tables_root), root, cuts or DEFAULT_MERGE_CUTS)


# --- daily partitions and models -------------------------------------------------------


def ledger_daily_partitions(
    spark: SparkSession, tables_root: str, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Store the ledger partitioned by UTC day (only the given days, if a range is given) and
    return per-day totals read back from the table."""
    from ledgerline.plans.daily import daily_summary, write_ledger_days

    root = _out(spark, "ledger_daily_partitions", tables_root)
    led = ledger.account_ledger(_logs(spark, tables_root))
    table = write_ledger_days(led, root, first_day, last_day)
    return daily_summary(table)


def customer_spend_segments(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.analytics import spend_features, spend_segments

    monthly = reports.monthly_account_summary(ledger.account_ledger(_logs(spark, tables_root)))
    return spend_segments(spend_features(monthly))


def unusual_transaction_flags(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.analytics import unusual_movements

    logs = _logs(spark, tables_root)
    return unusual_movements(
        ledger.account_ledger(logs, with_type=True), hot=ledger.hot_accounts(logs)
    )


# --- the ledger's steps one by one -------------------------------------------------------


def filter_updates(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import update_events

    return update_events(_logs(spark, tables_root))


def filter_keyed_creates(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import keyed_create_events

    return keyed_create_events(_logs(spark, tables_root))


def filter_any_link(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import any_link_events

    return any_link_events(_logs(spark, tables_root))


def filter_product_links(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import product_link_events

    return product_link_events(_logs(spark, tables_root))


def filter_measure_updates(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import measure_update_events

    return measure_update_events(_logs(spark, tables_root))


def project_nested_fields(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import nested_fields

    return nested_fields(_logs(spark, tables_root))


def resolve_savings_links(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import resolved_links

    return resolved_links(_logs(spark, tables_root), SAVINGS)


def resolve_card_links(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import resolved_links

    return resolved_links(_logs(spark, tables_root), CARD)


def project_aliases(spark: SparkSession, tables_root: str) -> DataFrame:
    """Resolved links of both lines under the aliases accountId, id and ac_ts."""
    from ledgerline.plans.steps import resolved_links

    logs = _logs(spark, tables_root)
    return resolved_links(logs, SAVINGS).withColumn("account_type", F.lit(SAVINGS.label)).unionByName(
        resolved_links(logs, CARD).withColumn("account_type", F.lit(CARD.label))
    )


def attribute_savings_updates(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import attributed_updates

    return attributed_updates(_logs(spark, tables_root), SAVINGS)


def attribute_card_updates(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import attributed_updates

    return attributed_updates(_logs(spark, tables_root), CARD)


def tag_account_type(spark: SparkSession, tables_root: str) -> DataFrame:
    """Attributed updates of both lines tagged saving_account or credit_card."""
    from ledgerline.plans.steps import attributed_updates

    logs = _logs(spark, tables_root)
    return attributed_updates(logs, SAVINGS).withColumn("account_type", F.lit(SAVINGS.label)).unionByName(
        attributed_updates(logs, CARD).withColumn("account_type", F.lit(CARD.label))
    )


def previous_value(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import with_previous

    return with_previous(_logs(spark, tables_root))


def value_delta(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import with_delta

    return with_delta(_logs(spark, tables_root))


def epoch_ms_to_seconds(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import event_seconds

    return event_seconds(_logs(spark, tables_root))


def format_event_time(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import formatted_times

    return formatted_times(_logs(spark, tables_root))


def zero_fill_deltas(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import zero_filled

    return zero_filled(_logs(spark, tables_root))


def rename_output_columns(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import renamed_output

    return renamed_output(_logs(spark, tables_root))


def union_ledgers(spark: SparkSession, tables_root: str) -> DataFrame:
    return ledger.account_ledger(_logs(spark, tables_root))


def sort_product_history(spark: SparkSession, tables_root: str) -> DataFrame:
    """Both lines' measure updates, each product's history in time order."""
    from ledgerline.plans.steps import product_history_sorted

    logs = _logs(spark, tables_root)
    return product_history_sorted(logs, SAVINGS).withColumn("account_type", F.lit(SAVINGS.label)).unionByName(
        product_history_sorted(logs, CARD).withColumn("account_type", F.lit(CARD.label))
    )


def sort_ledger(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import sorted_ledger

    return sorted_ledger(_logs(spark, tables_root))


def sink_single_file(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.steps import single_partition_ledger

    return single_partition_ledger(_logs(spark, tables_root))


def sink_csv_overwrite(spark: SparkSession, tables_root: str) -> DataFrame:
    """The ledger written as CSV part files in parallel (no single-file collapse), read back."""
    led = ledger.account_ledger(_logs(spark, tables_root), with_type=True)
    return ledger.export_ledger(led, _out(spark, "sink_csv_overwrite", tables_root), single_file=False)


# --- handing data on, and taking it back ------------------------------------------------


def ledger_csv_export(spark: SparkSession, tables_root: str, earlier: str = DEFAULT_CUT) -> DataFrame:
    """One known folder with the latest ledger as plain CSV: first as of ``earlier``, then with all events in its place."""
    logs, folder = _logs(spark, tables_root), _out(spark, "ledger_csv_export", tables_root)
    ledger.publish_ledger(ledger.account_ledger(logs.received_by(earlier), with_type=True), folder)
    return ledger.publish_ledger(ledger.account_ledger(logs, with_type=True), folder)


def pseudonymised_change_logs(spark: SparkSession, tables_root: str, secret: str = "test-secret") -> DataFrame:
    """Masked copies of the three logs are written, then listed from what was written."""
    from ledgerline.plans.privacy import log_payloads, pseudonymised
    from ledgerline.sources.sinks import read_parquet_output, write_parquet

    copies = []
    for name, log in _logs(spark, tables_root).by_name().items():
        root = _out(spark, "pseudonymised_change_logs", tables_root) + f"/{name}"
        write_parquet(pseudonymised(log, secret), root)
        copies.append(read_parquet_output(spark, root))
    return log_payloads(Logs(*copies))


def erase_account_data(spark: SparkSession, tables_root: str, accounts: tuple[str, ...] = ("acc_005deece66d1",)) -> DataFrame:
    """What is left of stored copies of the logs, and of a stored ledger, once ``accounts`` are erased from them."""
    from ledgerline.plans.privacy import erase_accounts, log_payloads

    store = _out(spark, "erase_account_data", tables_root) + f"/{uuid.uuid4().hex}"
    logs = _logs(spark, tables_root)
    folders = {name: f"{store}/{name}" for name in logs.by_name()}
    for name, log in logs.by_name().items():
        log.write.parquet(folders[name])
    ledger.account_ledger(logs).write.parquet(f"{store}/ledger")
    erase_accounts(spark, folders, f"{store}/ledger", list(accounts))
    return log_payloads(Logs(*[spark.read.parquet(folder) for folder in folders.values()]))


def prune_change_logs(spark: SparkSession, tables_root: str, cut: str = DEFAULT_PRUNE_CUT) -> DataFrame:
    """What is left of stored copies of the logs once their superseded events before ``cut`` are gone."""
    from ledgerline.plans.privacy import log_payloads
    from ledgerline.plans.storage import prune_log

    store = _out(spark, "prune_change_logs", tables_root) + f"/{uuid.uuid4().hex}"
    copies = []
    for name, log in _logs(spark, tables_root).by_name().items():
        log.write.parquet(f"{store}/{name}")
        prune_log(spark, f"{store}/{name}", cut)
        copies.append(spark.read.parquet(f"{store}/{name}"))
    return log_payloads(Logs(*copies))


def pack_landing_files(spark: SparkSession, tables_root: str, first_run: str = "2025-03-01 12:00:00") -> DataFrame:
    """The landing files in one packed file per log and day: those landed by ``first_run``, then the rest in a second run."""
    from ledgerline.plans.storage import pack_landing_files
    from ledgerline.sources.tables import read_table, utc_instant

    store = _out(spark, "pack_landing_files", tables_root) + f"/{uuid.uuid4().hex}"
    files = read_table(spark, tables_root, "log_files")
    pack_landing_files(files.where(F.col("received_at") <= utc_instant(first_run)), store)
    return pack_landing_files(files, store)


def redelivered_files(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.landing import redelivered_files
    from ledgerline.sources.tables import read_table

    return redelivered_files(read_table(spark, tables_root, "log_files"))


# --- planning ---------------------------------------------------------------------------


def card_spend_forecast(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.forecast import card_spend_forecast

    return card_spend_forecast(_logs(spark, tables_root).cards)


def account_retention_cohorts(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.engagement import retention_cohorts

    logs = _logs(spark, tables_root)
    return retention_cohorts(logs, ledger.account_ledger(logs))


def link_churn_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    from ledgerline.plans.engagement import link_churn_monthly

    return link_churn_monthly(_logs(spark, tables_root).accounts)
