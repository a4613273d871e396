"""Keeping the ledger current as change events arrive in batches.

A ``LedgerStore`` under one root folder holds a run (a folder of Parquet files) per batch in each of:

* ``events/``   the batch's events,
* ``products/`` the products whose ledger rows the batch changes, from what time on, and the latest
                value of each,
* ``ledger/``   the new ledger rows of these products from that time on,
* ``progress/`` one commit per finished batch, naming its run and the batch or the arrival time it ends at.

Most events are later than all that is known of their product. Their movements follow from the batch and
the product's latest value, so stored events are not read again. Only where an event comes late, or a
create or link changes a product's owners, are its rows computed anew from all of its events. They take the
place of the older ones from the late event on, or of all. A batch id already in ``progress/`` is
skipped, so re-running a committed batch changes nothing, and a batch that died half-way is simply
applied again: what it wrote was never committed, or is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.time import FIRST_MS, friendly_date, time_or_first, utc_day
from ledgerline.operators.changelog import keyed_creates, link_events, measure_updates
from ledgerline.plans.ledger import as_ledger, product_movements
from ledgerline.schemas import CARD, LEDGER_COLUMNS, LOG_SCHEMAS, PRODUCTS, SAVINGS, ProductSpec
from ledgerline.sources.sinks import commit_run, commits, new_run_id, run_path
from ledgerline.sources.tables import Logs, utc_millis

CUT = "cut:"
LEDGER_ROW_SCHEMA = (
    "accountId string, bank_acc_id string, transaction_time bigint, friendly_date string, "
    "card_used_diff bigint, balance_diff bigint, account_type string"
)
PRODUCT_SCHEMA = (
    "account_type string, bank_acc_id string, since bigint, redone boolean, "
    "before struct<ts:bigint,value:bigint>, latest struct<ts:bigint,value:bigint>"
)


@dataclass(frozen=True)
class LedgerStore:
    spark: SparkSession
    root: str

    def _events_root(self, log: str) -> str:
        return f"{self.root}/events/{log}"

    @property
    def ledger_root(self) -> str:
        return f"{self.root}/ledger"

    @property
    def products_root(self) -> str:
        return f"{self.root}/products"

    @property
    def progress_root(self) -> str:
        return f"{self.root}/progress"

    # --- progress ------------------------------------------------------------------------

    def committed_batches(self) -> set[str]:
        """Ids of the batches already applied (a small list read from the commit log)."""
        rows = commits(self.spark, self.progress_root).select("note").distinct().collect()
        return {r["note"] for r in rows if r["note"]}

    def is_committed(self, batch_id: str) -> bool:
        return not commits(self.spark, self.progress_root).where(F.col("note") == batch_id).isEmpty()

    def last_cut(self) -> int | None:
        """Arrival time (epoch ms) up to which events have been applied, if by arrival time."""
        ends = commits(self.spark, self.progress_root).where(F.col("note").startswith(CUT))
        last = ends.agg(F.max("note").alias("note")).first()["note"]
        return None if last is None else int(last[len(CUT):])

    # --- events --------------------------------------------------------------------------

    def store_events(self, batch: Logs, batch_id: str) -> None:
        """Store a batch's events, in place of those stored under the same id before."""
        for log, df in batch.by_name().items():
            run_id = new_run_id()
            df.write.parquet(run_path(self._events_root(log), run_id))
            commit_run(self.spark, self._events_root(log), run_id, note=batch_id)

    def events(self, batch_id: str | None = None) -> Logs:
        """All stored events, or those of one batch."""
        frames = {}
        for log, schema in LOG_SCHEMAS.items():
            runs = commits(self.spark, self._events_root(log)).groupBy("note").agg(F.max("run_id").alias("run_id"))
            if batch_id is not None:
                runs = runs.where(F.col("note") == batch_id)
            frames[log] = _read_runs(self.spark, self._events_root(log), _ids(runs), schema).drop("run")
        return Logs(frames["account_events"], frames["card_events"], frames["savings_events"])

    # --- ledger --------------------------------------------------------------------------

    def _products(self, runs: list[str]) -> DataFrame:
        return _read_runs(self.spark, self.products_root, runs, PRODUCT_SCHEMA)

    def ledger(self, pending: str | None = None) -> DataFrame:
        """The ledger as of the last committed batch, with ``account_type``.

        ``pending`` is a run that is written but not committed yet, to be counted in.
        """
        runs = _ids(commits(self.spark, self.progress_root)) + ([pending] if pending else [])
        rows = _read_runs(self.spark, self.ledger_root, runs, LEDGER_ROW_SCHEMA)
        redone = self._products(runs).where("redone").select(
            F.col("account_type").alias("_type"), F.col("bank_acc_id").alias("_id"), "since", F.col("run").alias("_run")
        )
        replaced = (
            (F.col("account_type") == F.col("_type")) & (F.col("bank_acc_id") == F.col("_id"))
            & (F.col("run") < F.col("_run")) & (time_or_first("transaction_time") >= F.col("since"))
        )
        return rows.join(redone, replaced, "left_anti").drop("run")

    def apply(
        self,
        batch: Logs,
        batch_id: str,
        zone: str = "UTC",
        events_id: str | None = None,
        before_commit: Callable[[str, DataFrame], None] | None = None,
    ) -> DataFrame | None:
        """Apply one batch; returns the ledger rows it wrote (None if it was applied before).

        ``events_id`` names the batch's stored events if a retry may come under another
        ``batch_id``. ``before_commit`` is called with the run and its rows once they are
        written: what it derives from the ledger is redone with the batch if a run dies.
        """
        if self.is_committed(batch_id):
            return None
        events_id, run_id = events_id or batch_id, new_run_id()
        self.store_events(batch, events_id)
        new, everything = self.events(events_id), self.events()
        earlier = self._products(_ids(commits(self.spark, self.progress_root)))
        changed = changed_products(new, everything, earlier)
        # Readers that need only the redone products skip the other files. Read back, the size of a run is known,
        # so Spark can broadcast a small one.
        changed.write.partitionBy("redone").parquet(run_path(self.products_root, run_id))
        products = self._products([run_id])
        new_ledger_rows(new, everything, products, zone).write.parquet(run_path(self.ledger_root, run_id))
        rows = _read_runs(self.spark, self.ledger_root, [run_id], LEDGER_ROW_SCHEMA).drop("run")
        if before_commit is not None:
            before_commit(run_id, rows)
        commit_run(self.spark, self.progress_root, run_id, note=batch_id)
        return rows


def _ids(runs: DataFrame) -> list[str]:
    """The run ids in commit records: one for each batch."""
    return [r["run_id"] for r in runs.select("run_id").distinct().collect()]


def _read_runs(spark: SparkSession, root: str, runs: list[str], schema: str | T.StructType) -> DataFrame:
    """The rows of these runs, with the id of the run in ``run``; only their files are read."""
    struct = spark.createDataFrame([], schema).schema
    if not runs:
        return spark.createDataFrame([], struct.add("run", "string"))
    paths = [run_path(root, run) for run in runs]
    full = T.StructType([*struct.fields, T.StructField("run", T.StringType())])
    return spark.read.schema(full).option("basePath", f"{root}/runs").parquet(*paths)


def changed_products(new: Logs, everything: Logs, earlier: DataFrame) -> DataFrame:
    """The products whose ledger rows the events ``new`` change, with the columns of ``PRODUCT_SCHEMA``.

    ``everything`` includes the new events; ``earlier`` is what this gave for the batches before.
    """
    frames = []
    for spec in PRODUCTS:
        point = F.struct(time_or_first("ts").alias("ts"), "value")
        none = F.lit(None).cast("struct<ts:bigint,value:bigint>")
        facts = lambda first, last, before, owners: [
            first.alias("first"), last.alias("last"), before.alias("before"), F.lit(owners).alias("owners_changed")]
        updates = measure_updates(new.product(spec), spec).select("bank_acc_id", *facts(point, point, none, False))
        known = earlier.where(F.col("account_type") == spec.label).select("bank_acc_id", *facts(none, none, F.col("latest"), False))
        creates = keyed_creates(new.product(spec), spec.key).select("bank_acc_id")
        links = link_events(new.accounts, spec.key).where("link_value <> ''").select(F.col("link_value").alias("key_value")).distinct()
        linked = keyed_creates(everything.product(spec), spec.key).join(links, "key_value", "left_semi").select("bank_acc_id")
        owned_anew = creates.unionByName(linked).select("bank_acc_id", *facts(none, none, none, True))
        products = updates.unionByName(known).unionByName(owned_anew).where("bank_acc_id is not null").groupBy("bank_acc_id").agg(
            F.min("first.ts").alias("first"), F.max("last").alias("last"), F.max("before").alias("before"),
            F.max("owners_changed").alias("owners_changed"))
        frames.append(products.where("first is not null or (owners_changed and before is not null)").select(
            F.lit(spec.label).alias("account_type"),
            "bank_acc_id",
            F.when(F.col("owners_changed"), F.lit(FIRST_MS)).otherwise(F.col("first")).alias("since"),
            F.expr("before is not null and (owners_changed or first <= before.ts)").alias("redone"),
            "before",
            F.greatest("last", "before").alias("latest"),
        ))
    return frames[0].unionByName(frames[1])


def _ledger_events(products: DataFrame, spec: ProductSpec) -> DataFrame:
    """A product log with only the two payload fields that the ledger needs."""
    return products.select(
        "id", "op", "ts",
        F.struct(F.col(f"data.{spec.key}").alias(spec.key)).alias("data"),
        F.struct(F.col(f"set.{spec.measure}").alias(spec.measure)).alias("set"),
    )


def latest_as_updates(points: DataFrame, spec: ProductSpec) -> DataFrame:
    """The known value ``point`` (ts, value) of each ``bank_acc_id`` as an update, for later ones to be measured from."""
    return points.select(
        F.col("bank_acc_id").alias("id"), F.lit("u").alias("op"), F.col("point.ts").alias("ts"),
        F.struct(F.lit(None).cast("string").alias(spec.key)).alias("data"),
        F.struct(F.col("point.value").alias(spec.measure)).alias("set"),
    )


def movements_after(
    everything: Logs, updates: DataFrame, points: DataFrame, spec: ProductSpec, since: DataFrame | None = None
) -> DataFrame:
    """Movements of the events ``updates``, measured from the ``points`` known before them; owners come from ``everything``."""
    creates = everything.product(spec).where((F.col("op") == "c") & F.col(f"data.{spec.key}").isNotNull())
    updates = updates.where((F.col("op") == "u") & F.col(f"set.{spec.measure}").isNotNull())
    events = _ledger_events(creates, spec).unionByName(_ledger_events(updates, spec)).unionByName(latest_as_updates(points, spec))
    return product_movements(everything.accounts, events, spec, since=since)


def new_ledger_rows(new: Logs, everything: Logs, products: DataFrame, zone: str = "UTC") -> DataFrame:
    """Ledger rows (with account_type) of the changed ``products``, each from the time on that it changes."""
    frames = []
    for spec in PRODUCTS:
        changed = products.where(F.col("account_type") == spec.label)
        redone = changed.where("redone").select(F.col("bank_acc_id").alias("id"))
        updates = everything.product(spec).join(redone, "id", "left_semi").unionByName(
            new.product(spec).join(redone, "id", "left_anti"))
        points = changed.where("not redone and before is not null").select("bank_acc_id", F.col("before").alias("point"))
        movements = movements_after(everything, updates, points, spec, changed.select("bank_acc_id", "since"))
        frames.append(as_ledger(movements, spec, zone))
    return frames[0].unionByName(frames[1])


def cut_id(end) -> str:
    """Id of the batch that ends at an arrival time; ids sort by time."""
    return f"{CUT}{utc_millis(end):015d}"


def merge_in_batches(
    spark: SparkSession, logs: Logs, store_root: str, cuts: list[str]
) -> DataFrame:
    """Apply the events that arrived since the last committed batch; returns the ledger table.

    Each batch holds the events received after the one before it and up to its own end: the
    ``cuts`` still ahead, then the latest arrival in ``logs``. The end is committed with the
    batch, so a later call, with the same cuts or others, goes on exactly there. Events are
    expected in order of arrival: none may turn up later with an arrival time already passed.
    """
    store = LedgerStore(spark, store_root)
    start, latest = store.last_cut(), _latest_arrival(logs)
    ends = {utc_millis(c) for c in cuts} | {latest}
    for end in sorted(e for e in ends if latest is not None and e <= latest and (start is None or e > start)):
        # A batch that died is retried from the same start, maybe with another end.
        store.apply(logs.received_between(start, end), cut_id(end), events_id=f"after:{start}")
        start = end
    return store.ledger().select(*LEDGER_COLUMNS)


def _latest_arrival(logs: Logs) -> int | None:
    """The latest ``received_at`` of the three logs in epoch ms, rounded up; None without events."""
    arrivals = [df.select("received_at") for df in logs.by_name().values()]
    micros = arrivals[0].union(arrivals[1]).union(arrivals[2]).agg(F.unix_micros(F.max("received_at")).alias("t")).first()["t"]
    return None if micros is None else -(-micros // 1000)


def daily_flows_for(ledger: DataFrame, days: DataFrame) -> DataFrame:
    """Daily flow totals of the given days (a ``day`` column) from a ledger."""
    def pos(c):
        return F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(0).cast("long"))

    def neg(c):
        return F.when(F.col(c) < 0, -F.col(c)).otherwise(F.lit(0).cast("long"))

    return (
        ledger.withColumn("day", utc_day("transaction_time"))
        .join(days, "day", "left_semi")
        .groupBy("day")
        .agg(
            F.sum(pos("balance_diff")).alias("deposits"),
            F.sum(neg("balance_diff")).alias("withdrawals"),
            F.sum(pos("card_used_diff")).alias("card_spend"),
            F.sum(neg("card_used_diff")).alias("card_repaid"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
