"""Jobs that read raw files, keep stored tables or hand data on. All events are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F
from ledgerline.functions.time import DAY_MS
from ledgerline.plans import forecast, landing, ledger, privacy, state, storage
from ledgerline.sources import inferred, sinks
from ledgerline.sources.tables import Logs
from ledgerline.streaming import landing as ingest
from tests.compare import spark_rows
from tests.events import GOLDEN_LEDGER, acc, card, golden_logs, make_logs, sav

ODD_TEXTS = [" a ", "", 'a"b', "a,b", "x\ny", "x\r\ny", "x\ry", None, "\\", '"', '\\"', "ä漢", "#c", "\t", "null", '""']


def _land(root, path, body):
    file = os.path.join(root, path)
    os.makedirs(os.path.dirname(file), exist_ok=True)
    with open(file, "w", encoding="utf-8", newline="") as out:
        out.write(body if isinstance(body, str) else json.dumps(body))


def _golden_files(spark):
    """The golden events as (folder, event), absent fields left out."""
    logs = golden_logs(spark)
    for folder, df in (("accounts", logs.accounts), ("cards", logs.cards), ("savings_accounts", logs.savings)):
        for row in df.drop("received_at").toJSON().collect():
            yield folder, json.loads(row)


# --- CSV ---------------------------------------------------------------------------------


def test_every_text_survives_the_csv(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "n long, text string")
    sinks.write_csv(df.orderBy("n"), str(tmp_path))
    assert [r.text for r in sinks.read_csv_output(spark, str(tmp_path), "n long, text string").orderBy("n").collect()] == ODD_TEXTS


def test_a_large_csv_is_read_by_several_tasks(spark, tmp_path):
    texts = [t for t in ODD_TEXTS if t is None or not {"\n", "\r"} & set(t)] * 2000
    sinks.write_csv(spark.createDataFrame(list(enumerate(texts)), "n long, text string").orderBy("n"), str(tmp_path))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        found = sinks.read_csv_output(spark, str(tmp_path), "n long, text string")
        assert found.rdd.getNumPartitions() > 2
        assert [tuple(r) for r in found.collect()] == list(enumerate(texts))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_are_rewritten_without_sorting_their_rows(spark, tmp_path, monkeypatch):
    setting, rows, seen = "spark.sql.maxConcurrentOutputFileWriters", spark.range(2000).selectExpr("id", "cast(id % 2 as int) as n"), []
    before, kind = spark.conf.get(setting), type(rows.write)
    write = kind.parquet
    monkeypatch.setattr(kind, "parquet", lambda self, *a, **b: (seen.append(int(spark.conf.get(setting))), write(self, *a, **b)))
    sinks.write_numbered_files(rows, "n", [f"{tmp_path}/a.parquet", f"{tmp_path}/b.parquet"], str(tmp_path))
    assert seen[0] > 1 and spark.conf.get(setting) == before
    assert [spark.read.parquet(f"{tmp_path}/{f}.parquet").agg({"id": "sum"}).first()[0] for f in "ab"] == [999000, 1000000]


def test_a_published_folder_holds_the_latest_ledger_only(spark, tmp_path):
    logs = golden_logs(spark)
    early = Logs(*[df.where("ts < 1578400000000") for df in logs.by_name().values()])
    assert ledger.publish_ledger(ledger.account_ledger(early, with_type=True), str(tmp_path)).count() == 2
    rows = ledger.publish_ledger(ledger.account_ledger(logs, with_type=True), str(tmp_path))
    assert [tuple(r) for r in rows.collect()] == GOLDEN_LEDGER
    assert [n for n in os.listdir(tmp_path) if n[0] not in "._"] == ["ledger.csv"]
    lines = (tmp_path / "ledger.csv").read_text(encoding="utf-8").splitlines()
    assert lines[0] == ",".join(rows.columns) and lines[1] == "a1globalid,sa1globalid,1577955600000,2020-01-02 09:00:00,0,15000"


# --- raw files ---------------------------------------------------------------------------


def test_ledger_of_inferred_schemas(spark, tmp_path):
    for n, (folder, event) in enumerate(_golden_files(spark)):
        _land(tmp_path, f"{folder}/{'deep/' if n % 5 == 0 else ''}{n}.json", json.dumps(event, indent=1))
    assert [tuple(r) for r in landing.inferred_ledger(spark, str(tmp_path)).orderBy("transaction_time", F.desc("balance_diff")).collect()] == sorted(
        GOLDEN_LEDGER, key=lambda r: (r[2], -r[5]))

    card_at = lambda ts, used: {"id": "c1globalid", "op": "u", "ts": ts, "set": {"credit_used": used, "channel": "web"}}
    last = 1579900000000
    for n, used in enumerate([10.5, "20.25", "none", {"a": 1}, True, " 1e2 "]):
        _land(tmp_path, f"cards/x{n}.json", json.dumps(card_at(last + n, used)) + ("\n{\"id\": \"ignored\"}" if n == 1 else ""))
    for n, bad in enumerate(["", "{", "[1]", "7", '{"id": "c1globalid", "op": "u", "ts": ']):
        _land(tmp_path, f"cards/y{n}.json", bad)
    added = landing.inferred_ledger(spark, str(tmp_path)).where(f"transaction_time >= {last}").orderBy("transaction_time").collect()
    assert [r.card_used_diff for r in added] == [10.5, 9.75, 79.75]
    events = inferred.read_events(spark, f"{tmp_path}/cards")
    typed = inferred.typed_events(events, inferred.found_schema(events), "card_events")
    assert "channel" in typed.schema["set"].dataType.names and typed.where("set.channel = 'web'").count() == 6


def test_a_log_without_files_or_fields_is_empty(spark, tmp_path):
    _land(tmp_path, "cards/1.json", {"id": "c", "op": "u", "ts": 1})
    assert landing.inferred_ledger(spark, str(tmp_path)).count() == 0


def test_redelivered_files_are_known_by_content(spark):
    event = {"id": "c", "op": "u", "ts": 5, "set": {"credit_used": 1, "status": "a  b"}}
    again = '{"set":\r\n{"status": "a  b", "card_id": null, "credit_used": 1}, "channel": 3, "data": null,\n"ts": 5, "op": "u", "id": "c"}\n{"id": 2}'
    other = json.dumps(event).replace("a  b", "a b")
    rows = [("cards/b", json.dumps(event), 2000), ("savings_accounts/cards/a", again, 2000), ("cards/c", again, 3500), ("cards/d", other, 1),
            ("cards/e", "", 1), ("cards/f", "", 2), ("cards/g", "[1]", 1), ("cards/h", "[1]", 2), ("cards/i", '{"id": "c"}', 1), ("cards/j", '{"id": "c", "set": {}}', 1)]
    files = spark.createDataFrame(rows, "path string, body string, ms long").withColumn("received_at", F.timestamp_millis("ms"))
    assert sorted(map(tuple, landing.redelivered_files(files).collect())) == [("cards/c", "cards/b", 1500), ("savings_accounts/cards/a", "cards/b", 0)]


def test_landed_events_are_loaded_once_across_restarts(spark, tmp_path):
    files = [(f"{folder}/{n}.json", json.dumps(event)) for n, (folder, event) in enumerate(_golden_files(spark))]
    files += [("again/" + p, b) for p, b in files[:2]]  # a folder that is no log
    files += [(p.replace("/", "/copy"), "\n" + b.replace(":", ": ")) for p, b in files[:9]] + [("cards/x", ""), ("cards/y", "{"), ("cards/z", '{"id": "c"}')]
    feed, state = tmp_path / "feed", str(tmp_path / "state")
    load = lambda: [q.awaitTermination() for q in ingest.start_landing_ingest(ingest.read_file_stream(spark, str(feed), 1), state)]
    half = len(files) // 2
    for part in (files[:half], files[half:], files[:3]):
        rows = [(path, body, 1000 * n) for n, (path, body) in enumerate(part)]
        df = spark.createDataFrame(rows, "path string, body string, ms long").select("path", "body", F.timestamp_millis("ms").alias("received_at"))
        df.repartition(3).write.mode("append").parquet(str(feed))
        load()
    got = ingest.landed_events(spark, state).collect()
    assert len(got) == 24 and sum(r.files for r in got) == 24 + 9 + 3
    assert {r.reason: 0 for r in ingest.quarantined_files(spark, state).collect()} == {"unknown_log": 0, "unreadable": 0, "incomplete": 0}
    assert ingest.quarantined_files(spark, state).count() == 5
    want = golden_logs(spark).cards.select("id", "op", "ts", "data", "set")
    assert spark_rows(ingest.event_table(spark, state, "card_events").select(want.columns)) == spark_rows(want)


# --- personal data -----------------------------------------------------------------------


def test_masking_reaches_nested_text(spark):
    df = spark.createDataFrame([("x", "open", [("x", None)], {"k": "x"}, 3)], "id string, status string, list array<struct<a:string,b:string>>, map map<string,string>, n int")
    row = privacy.pseudonymised(df, "s").first()
    assert row.id == row.list[0].a == row.map["k"] != "x" and len(row.id) == 64
    assert (row.status, row.list[0].b, row.n) == ("open", None, 3)


def test_erasure_rewrites_only_files_with_such_rows(spark, tmp_path):
    accounts = [acc(a, "u", t, **link) for a, t, link in [
        ("gone", 1, {"card_id": "k1"}), ("gone", 2, {"savings_account_id": "s1"}), ("stays", 3, {"card_id": "k2"}), ("gone", 4, {"card_id": "k2"})]]
    cards = [card(c, "c", 1, card_id=k) for c, k in (("own", "k1"), ("joint", "k2"), ("orphan", "k3"))] + [card("own", None, 9)]
    logs = make_logs(spark, accounts, cards, [sav("sv", "c", 1, savings_account_id="s1"), sav("sv", "u", 2, balance=7)])
    folders = {name: f"{tmp_path}/{name}" for name in logs.by_name()}
    for name, df in logs.by_name().items():
        df.repartitionByRange(4, "id", "ts").write.parquet(folders[name])
    ledger.account_ledger(logs).write.parquet(f"{tmp_path}/ledger")
    files = lambda: {p: p.stat().st_mtime_ns for p in tmp_path.rglob("part-*")}
    before = files()
    erase = lambda *ids: privacy.erase_accounts(spark, folders, f"{tmp_path}/ledger", list(ids))
    assert erase("unknown") == 0 and files() == before
    changed = erase("gone")
    after = files()
    assert set(after) == set(before) and sum(after[p] != before[p] for p in before) == changed > 0
    left = {name: sorted(r.id for r in spark.read.parquet(folder).collect()) for name, folder in folders.items()}
    assert left == {"account_events": ["stays"], "card_events": ["joint", "orphan"], "savings_events": []}
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 0
    assert not any(b"gone" in p.read_bytes() for p in tmp_path.rglob("*") if p.is_file())
    assert erase("gone") == 0 and files() == after


# --- forecast ----------------------------------------------------------------------------


def test_forecasts_use_no_later_event_and_beat_the_last_month(spark):
    day, rows = DAY_MS, []
    for c in range(40):  # steady spenders with one large purchase in a different week each
        used = 0
        for d in range(150):
            used += 100 + c + (9000 if d % 45 == c else 0)
            rows.append(card(f"c{c}", "u", d * day, credit_used=used))
    cards = make_logs(spark, cards=rows).cards
    end, cut = 149 * day, 119 * day
    got = {r.bank_acc_id: r for r in forecast.card_spend_forecast(cards).collect()}
    changed = cards.where(f"ts <= {cut} or ts = {end}")
    assert {r.bank_acc_id: r.forecast for r in forecast.card_spend_forecast(changed).collect()} == {c: r.forecast for c, r in got.items()}
    naive = lambda c: 30 * (100 + c) + 9000 * sum(d % 45 == c for d in range(90, 120))
    assert sum(abs(r.forecast - r.actual) for r in got.values()) < sum(abs(naive(c) - got[f"c{c}"].actual) for c in range(40))
    assert len(got) == 40 and all(r.forecast >= 0 for r in got.values())
    assert forecast.card_spend_forecast(cards.where("false")).count() == 0


# --- pruning and packing -----------------------------------------------------------------


def test_pruning_keeps_state_and_later_ledger_rows(spark, tmp_path):
    cut = 1578654000000
    logs = golden_logs(spark)
    stored = {}
    for name, log in logs.by_name().items():
        stored[name] = str(tmp_path / name)
        log.where(f"ts < {cut}").coalesce(1).write.parquet(stored[name])
        log.where(f"ts >= {cut}").coalesce(1).write.mode("append").parquet(stored[name])
    # Only the older file of a log with superseded rows is written anew.
    assert [storage.prune_log(spark, folder, cut, hot_rows=2) for folder in stored.values()] == [0, 1, 1]
    left = Logs(*[spark.read.parquet(folder) for folder in stored.values()])
    assert left.cards.where("id = 'c1globalid' AND set.credit_used = 12000").count() == 0
    later = f"transaction_time >= {cut}"
    assert spark_rows(ledger.account_ledger(left).where(later)) == spark_rows(ledger.account_ledger(logs).where(later))
    drop = ["events", "last_ts"]
    assert spark_rows(state.account_current_state(left.accounts).drop(*drop)) == spark_rows(state.account_current_state(logs.accounts).drop(*drop))
    assert spark_rows(state.card_current_state(left.cards)) == spark_rows(state.card_current_state(logs.cards))
    assert [storage.prune_log(spark, folder, cut) for folder in stored.values()] == [0, 0, 0]


TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_small_tasks_take_few_shuffled_rows_each(spark):
    setting, before = "spark.sql.adaptive.coalescePartitions.parallelismFirst", spark.conf.get(TASK_SIZE)
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"))
    spark.conf.set(setting, "false")
    try:
        usual = rows.repartition("k").checkpoint().rdd.getNumPartitions()
        with sinks.small_tasks(spark, "2m"):
            small = rows.repartition("k").checkpoint().rdd.getNumPartitions()
    finally:
        spark.conf.set(setting, "true")
    assert usual == 1 and small > 2 and spark.conf.get(TASK_SIZE) == before


def test_logs_are_pruned_by_small_tasks(spark, tmp_path, monkeypatch):
    sizes, write = [], storage.write_numbered_files
    monkeypatch.setattr(storage, "write_numbered_files", lambda *args: (sizes.append(spark.conf.get(TASK_SIZE)), write(*args)))
    log = make_logs(spark, [], [card("k", "u", ts, credit_used=ts) for ts in (1, 2, 3)]).cards
    log.coalesce(1).write.parquet(str(tmp_path / "cards"))
    assert storage.prune_log(spark, str(tmp_path / "cards"), 3) == 1
    assert sizes == ["16m"] and spark.read.parquet(str(tmp_path / "cards")).count() == 2


def test_updates_tied_at_the_last_time_all_stay(spark):
    cards = make_logs(spark, cards=[
        card("k", "u", 1, credit_used=1), card("k", "u", 2, credit_used=2), card("k", "u", 2, credit_used=3), card("k", "u", 1, status="ACTIVE"),
        card("k", "u", 3), card("k", "d", 3, credit_used=4), card("k", "u", 9, credit_used=5)]).cards
    gone = storage.with_superseded(cards, 5).where("superseded").select("op", "ts", "set.credit_used", "set.status")
    assert sorted(map(tuple, gone.collect()), key=str) == [("d", 3, 4, None), ("u", 1, 1, None), ("u", 3, None, None)]


def test_landing_files_are_packed_once_each(spark, tmp_path):
    store = str(tmp_path / "store")
    files = spark.createDataFrame(
        [(f"{log}/{n}.json", body, n * DAY_MS // 2) for log in ("cards", "accounts") for n, body in enumerate(["{}\r\n", "", None, " é "])],
        "path string, body string, at long").select("path", "body", F.timestamp_millis("at").alias("received_at"))
    storage.pack_landing_files(files.where("path LIKE '%0.json'"), store)
    packed = storage.pack_landing_files(files, store)
    first = spark_rows(packed)
    assert spark_rows(packed.select("path", "body", "received_at")) == spark_rows(files)
    names = {f"1970-01-0{d}-{log}.parquet" for d in (1, 2) for log in ("cards", "accounts")}
    assert {r.packed_in for r in packed.select("packed_in").collect()} == names
    assert {n for n in os.listdir(store) if n[0] not in "._"} == names
    assert spark_rows(storage.pack_landing_files(files, store)) == first
