"""What each customer owns and owes: net position per day, joined history, and accounts merged into persons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import DAY_MS
from ledgerline.operators.changelog import applied_events, measure_updates
from ledgerline.operators.links import product_owners
from ledgerline.operators.scan import BUCKET, DEFAULT_BUCKET_MS, DEFAULT_HOT_ROWS, bucketize, hot_keys, next_value, previous_value, running_max
from ledgerline.operators.state import current_state, order_keyed, state_after_each_ts, versions
from ledgerline.plans.groups import contact_identity_clusters
from ledgerline.plans.overview import product_totals
from ledgerline.plans.ownership import product_intervals
from ledgerline.plans.products import account_product_links
from ledgerline.plans.state import PROFILE_FIELDS
from ledgerline.schemas import CARD, PRODUCTS, SAVINGS
from ledgerline.sources.sinks import small_tasks
from ledgerline.sources.tables import Logs


# --- net position ----------------------------------------------------------------------------


def _day(ts: str):
    return F.floor(F.col(ts) / F.lit(DAY_MS)).cast("long")


def _daily_changes(logs: Logs, spec) -> DataFrame:
    """(accountId, d, savings, card_debt): how much the day-end value of each owned product moved on day ``d``.

    Updates shrink to one row per product and day before they meet the owners.
    """
    per_day = measure_updates(logs.product(spec), spec).groupBy("bank_acc_id", _day("ts").alias("d")).agg(
        F.max(F.struct("ts", "value"))["value"].alias("value"))
    before = F.lag("value", 1, 0).over(Window.partitionBy("bank_acc_id").orderBy("d"))
    moved = per_day.select("bank_acc_id", "d", (F.col("value") - before).alias("moved"))
    zero = F.lit(0).cast("long")
    return product_owners(logs.accounts, logs.product(spec), spec).select("accountId", "bank_acc_id").join(moved, "bank_acc_id").select(
        "accountId", "d", *[(F.col("moved") if s is spec else zero).alias(name) for s, name in ((SAVINGS, "savings"), (CARD, "card_debt"))])


def daily_net_position(logs: Logs) -> DataFrame:
    """Savings, card debt and their difference for every account at the end of every UTC day.

    Days run from the account's first event to the last event of any log. Each joint owner gets the
    full value of a product. Accounts without products, and days without updates, have rows too.
    """
    opened = applied_events(logs.accounts).groupBy(F.col("id").alias("accountId")).agg(F.min("ts").alias("ts")).select(
        "accountId", _day("ts").alias("first_day"))
    last_day = reduce(DataFrame.unionByName, [log.select("ts") for log in logs.by_name().values()]).select(F.max(_day("ts"))).scalar()
    moves = reduce(DataFrame.unionByName, [_daily_changes(logs, spec) for spec in PRODUCTS])
    zero = F.lit(0).cast("long")
    # What a product held before the account's first day counts from that day on.
    moves = moves.join(opened, "accountId").select("accountId", F.greatest("d", "first_day").alias("d"), "savings", "card_debt")
    start = opened.select("accountId", F.col("first_day").alias("d"), zero.alias("savings"), zero.alias("card_debt"))
    days = moves.unionByName(start).groupBy("accountId", "d").agg(F.sum("savings").alias("savings"), F.sum("card_debt").alias("card_debt"))
    by_day = Window.partitionBy("accountId").orderBy("d")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = days.select(
        "accountId", F.sum("savings").over(so_far).alias("savings"), F.sum("card_debt").over(so_far).alias("card_debt"),
        "d", (F.lead("d").over(by_day) - 1).alias("until"))
    return held.withColumn("d", F.explode(F.sequence("d", F.coalesce("until", last_day)))).select(
        "accountId", F.date_add(F.lit("1970-01-01").cast("date"), F.col("d").cast("int")).alias("day"),
        "savings", "card_debt", (F.col("savings") - F.col("card_debt")).alias("net_position"))


# --- one row per person ------------------------------------------------------------------------


def single_customer_view(logs: Logs) -> DataFrame:
    """Accounts that share contact details, directly or through a chain, merged into one customer each.

    The profile is that of all their events together. A product that several accounts of a customer
    own counts once; one that several customers own counts in full for each.
    """
    clusters = contact_identity_clusters(logs.accounts).select("id", "cluster_id")
    # The last value of each field per account, with its place in time, decides among accounts too.
    latest = applied_events(logs.accounts).groupBy("id").agg(*[F.max(order_keyed(f)).alias(f) for f in PROFILE_FIELDS])
    member = latest.join(clusters, "id", "left").withColumn("customer_id", F.coalesce("cluster_id", "id"))
    customers = member.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("id")).alias("account_ids"), *[F.max(f)["v"].alias(f) for f in PROFILE_FIELDS])
    links = account_product_links(logs).join(clusters, F.col("accountId") == F.col("id"), "left").select(
        F.coalesce("cluster_id", "accountId").alias("customer_id"), "account_type", "bank_acc_id")
    savings = product_totals(
        links, SAVINGS, current_state(logs.savings, [SAVINGS.measure]), "savings_products", "total_balance", "customer_id")
    cards = product_totals(links, CARD, current_state(logs.cards, [CARD.measure]), "cards", "total_credit_used", "customer_id")
    zero = F.lit(0).cast("long")
    return customers.join(savings, "customer_id", "left").join(cards, "customer_id", "left").select(
        "customer_id", "account_ids", *PROFILE_FIELDS, F.coalesce("savings_products", zero).alias("savings_products"),
        F.coalesce("cards", zero).alias("cards"), "total_balance", "total_credit_used")


# --- joined history ----------------------------------------------------------------------------

# What the joined history shows of a product: its column names, and the fields they come from.
SHOWN = {
    SAVINGS.label: {"savings_record_id": None, "balance": "balance", "interest_rate_percent": "interest_rate_percent",
                    "savings_status": "status"},
    CARD.label: {"card_record_id": None, "credit_used": "credit_used", "monthly_limit": "monthly_limit", "card_status": "status"},
}


def _held_product(logs: Logs, spec, hot_rows: int) -> DataFrame:
    """(accountId, ts, shown): what an account's product of one line shows from ``ts`` on.

    A link ends the one before it, so intervals that overlap start together and the least product id of
    each start is the one shown. Each is cut at the versions of its product. Where nothing follows, a
    row without values marks the end.
    """
    shown = SHOWN[spec.label]
    fields = [f for f in shown.values() if f]
    held = product_intervals(logs.accounts, logs.product(spec), spec).groupBy("accountId", "start_ts", "end_ts").agg(
        F.min("bank_acc_id").alias("id")).checkpoint()
    states = versions(logs.product(spec), fields, hot_rows).checkpoint()
    # Until its first version a product has no values.
    before = held.select("id").distinct().join(states.groupBy("id").agg(F.min("valid_from").alias("valid_to")), "id", "left").select(
        "id", F.lit(None).cast("long").alias("valid_from"), "valid_to", *[F.lit(None).cast(states.schema[f].dataType).alias(f) for f in fields])
    meets = (F.col("valid_from").isNull() | F.col("end_ts").isNull() | (F.col("valid_from") < F.col("end_ts"))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("start_ts")))
    both = held.join(states.unionByName(before), "id").where(meets)
    rows = both.select("accountId", F.greatest("valid_from", "start_ts").alias("ts"), F.struct(
        *[F.col(field or "id").alias(name) for name, field in shown.items()]).alias("shown"))
    nothing = F.struct(*[F.lit(None).cast(rows.schema["shown"].dataType[name].dataType).alias(name) for name in shown])
    starts = held.select("accountId", F.col("start_ts").alias("ts"))
    ends = held.where("end_ts IS NOT NULL").select("accountId", F.col("end_ts").alias("ts")).distinct().join(starts, ["accountId", "ts"], "left_anti")
    return rows.unionByName(ends.withColumn("shown", nothing))


# Beyond so many changes, a task of the joined history gets no more than TASK_ROWS of them.
MANY_ROWS = 4_000_000
TASK_ROWS = 250_000


def _partitions(changes: DataFrame, many_rows: int) -> int | None:
    """Into how many parts to deal the changes; None leaves it to Spark, which goes by their size before they are sorted."""
    rows = changes.count()
    return max(rows // TASK_ROWS, int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if rows > many_rows else None


def joined_history(logs: Logs, hot_rows: int = DEFAULT_HOT_ROWS, many_rows: int = MANY_ROWS) -> DataFrame:
    """Each customer's profile, savings account and card, as they stood together from change to change.

    The changes of the three are put on one time line per account, and each keeps its last value
    until its next change. Accounts with more than ``hot_rows`` events or changes are scanned in
    time buckets. A scan reads its input twice, so shared inputs are checkpointed; otherwise the plan
    would double with each scan.
    """
    profile = state_after_each_ts(logs.accounts, PROFILE_FIELDS, hot_rows).select(
        F.col("id").alias("accountId"), "ts", F.struct(*PROFILE_FIELDS).alias("shown"))
    parts = {"_profile": profile, "_savings": _held_product(logs, SAVINGS, hot_rows), "_card": _held_product(logs, CARD, hot_rows)}
    # struct(ts, values): the greatest so far is the latest.
    kinds = {name: df.schema["shown"].dataType.simpleString() for name, df in parts.items()}
    lines = [
        df.select("accountId", "ts", *[
            (F.struct("ts", "shown") if name == mine else F.lit(None).cast(f"struct<ts:bigint,shown:{kinds[name]}>")).alias(name) for name in parts])
        for mine, df in parts.items()
    ]
    changed = reduce(DataFrame.unionByName, lines)
    with small_tasks(changed.sparkSession):
        changes = changed.checkpoint()
    hot = hot_keys(changes, ["accountId"], min(hot_rows, TASK_ROWS))
    points = bucketize(changes, ["accountId"], "ts", DEFAULT_BUCKET_MS, hot, _partitions(changes, many_rows)).groupBy("accountId", BUCKET, "ts").agg(
        *[F.max(name).alias(name) for name in parts])
    filled = running_max(points, ["accountId"], ["ts"], list(parts), [f"{name}_now" for name in parts], keep_bucket=True)
    columns = [*PROFILE_FIELDS, *SHOWN[SAVINGS.label], *SHOWN[CARD.label]]
    # An account without a product of a line yet has no struct there, which reads as nulls.
    flat = filled.select("accountId", "ts", BUCKET, *[f"{name}_now.shown.*" for name in parts]).withColumn("_all", F.struct(*columns))
    compared = previous_value(flat, ["accountId"], ["ts"], "_all", "_before", keep_bucket=True)
    starts = compared.where(F.col("_before").isNull() | ~F.col("_all").eqNullSafe(F.col("_before"))).withColumnRenamed("ts", "valid_from")
    return next_value(starts, ["accountId"], ["valid_from"], "valid_from", "valid_to").select("accountId", "valid_from", "valid_to", *columns)
