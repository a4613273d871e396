"""Day-partitioned ledger reruns, grouped-table upserts, spend segments and unusual movements."""

import math
import os
import random
import tempfile

from pyspark.sql import functions as F
from ledgerline.plans.daily import daily_summary, write_ledger_days
from ledgerline.plans.ledger import account_ledger
from ledgerline.plans.state import upsert_current_state
from ledgerline.sources import grouped_table
from ledgerline.sources.sinks import new_run_id, run_path
from ledgerline.sources.tables import read_logs


def test_rerun_for_a_range_replaces_only_those_days(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.001"))
    root = tempfile.mkdtemp(prefix="days-")
    full = account_ledger(logs)
    before = {r.day: tuple(r) for r in daily_summary(write_ledger_days(full, root)).collect()}
    early = account_ledger(logs.received_by("2025-02-01 00:00:00"))
    after = {r.day: tuple(r) for r in daily_summary(write_ledger_days(early, root, "2025-03-01", "2025-03-10")).collect()}
    changed = {d for d in set(before) | set(after) if before.get(d) != after.get(d)}
    assert changed and all("2025-03-01" <= d.isoformat() <= "2025-03-10" for d in changed)
    restored = {r.day: tuple(r) for r in daily_summary(write_ledger_days(full, root, "2025-03-01", "2025-03-10")).collect()}
    assert restored == before


def test_grouped_table_upserts_and_ignores_uncommitted_runs(spark):
    root = tempfile.mkdtemp(prefix="groups-")
    schema = "id string, v long"
    grouped_table.write_groups(spark.createDataFrame([("a", 1), ("b", 2)], schema), root, ["id"], snapshot=True)
    grouped_table.write_groups(spark.createDataFrame([("b", 3)], schema), root, ["id"])
    # A run whose files were written but never committed stays invisible.
    spark.createDataFrame([("a", 9)], schema).withColumn("_tombstone", F.lit(False)).write.parquet(
        run_path(root, new_run_id())
    )
    grouped_table.write_groups(
        spark.createDataFrame([], schema), root, ["id"], empty_groups=spark.createDataFrame([("c",)], "id string")
    )
    got = sorted(tuple(r) for r in grouped_table.read_current(spark, root, ["id"], schema).collect())
    assert got == [("a", 1), ("b", 3)]


def test_full_run_owns_every_stored_day_and_may_be_empty(spark, data_dir):
    full = account_ledger(read_logs(spark, os.path.join(data_dir, "odd")))
    root = tempfile.mkdtemp(prefix="days-")
    assert daily_summary(write_ledger_days(full.limit(0), root)).count() == 0
    assert daily_summary(write_ledger_days(full, root)).count() > 1
    day = full.agg(F.min("transaction_time")).first()[0]
    few = full.where(F.col("transaction_time") == day)
    assert daily_summary(write_ledger_days(few, root)).count() == 1


def test_current_state_keeps_ids_that_a_batch_lacks(spark):
    root = tempfile.mkdtemp(prefix="state-")
    schema = "id string, status string"
    upsert_current_state(spark.createDataFrame([("a", "open"), ("b", "open")], schema), root)
    found = upsert_current_state(spark.createDataFrame([("b", "closed")], schema), root)
    assert sorted(map(tuple, found.collect())) == [("a", "open"), ("b", "closed")]
