"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents with one group key, such as those of one text or one site, are linked. Linked documents
are first dealt out evenly. In each round every group looks where most of it lies, and its other
members ask to move there. A group too large for one shard asks for as many as it needs. Quotas
keep the balance: between two shards as many documents move one way as the other, and more only
into free places. Where that leaves groups stuck, because all shards are full of linked documents,
shards may hold a few more for the time being.

Once nothing moves, what is above a shard's share goes to free places, in the order of groups so
that few are cut. Unlinked documents fill the rest, so that shards differ by one row at most.

The driver sees counts per pair of shards only. Groups are joined, counted and ranked across all
tasks, whatever their size, and each round is a checkpoint of a few short columns.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.numbering import numbered

ROUNDS = 10
LOOSE = 8  # a stuck shard may hold 1/8 more than its share until the end


def _loads(placed: DataFrame, shards: int) -> list[int]:
    held = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [held.get(s, 0) for s in range(shards)]


def quotas(asked: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may move from shard i to j, if ``asked[i, j]`` want to and ``room[j]`` places are free.

    Two shards first trade documents one for one. The others take free places, also those that
    open up on the way.
    """
    room = list(room)
    moved = {(i, j): min(n, asked.get((j, i), 0)) for (i, j), n in asked.items()}
    for _ in range(len(room)):
        before = sum(moved.values())
        for (i, j), n in sorted(asked.items(), key=lambda x: (-x[1], x[0])):
            more = min(n - moved[i, j], room[j])
            moved[i, j] += more
            room[i] += more
            room[j] -= more
        if sum(moved.values()) == before:
            break
    return moved


def _looked_up(values: list[int], index: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)


def _wishes(linked: DataFrame, room: list[int], most: int) -> DataFrame:
    """``linked`` with ``to``: the shard where each document wants to be, its own included.

    A group wants the shard that holds most of it, among those with room for the rest. If none
    has room, or the group is larger than a shard, the heaviest will do.
    """
    held = linked.groupBy(F.col("key").alias("of"), "shard").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("of")
    fits = F.col("all") - F.col("n") <= _looked_up(room, F.col("shard"))
    ranked = held.withColumn("all", F.sum("n").over(group)).withColumn("needs", F.ceil(F.col("all") / most)).withColumn(
        "rank", F.row_number().over(group.orderBy(fits.desc(), F.col("n").desc(), F.xxhash64("of", "shard"))))
    homes = ranked.where("rank <= needs").groupBy("of").agg(F.sort_array(F.collect_list("shard")).alias("homes"))
    any_home = F.get("homes", F.pmod(F.xxhash64("row", F.lit(1)), F.size("homes")).cast("int"))
    to = F.when(F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(any_home)
    return linked.join(homes, F.col("key") == F.col("of")).select("row", "key", "shard", to.alias("to"))


def place_linked(linked: DataFrame, shards: int, capacity: list[int]) -> DataFrame:
    """Gives each row of ``linked`` (row, key) a shard; a shard may end up to 1/8 above its capacity."""
    everyone = linked.select("row", "key", F.lit(0).alias("all"))
    linked = numbered(everyone, "all", [F.xxhash64("row", "key"), "row", "key"], "at").select(
        "row", "key", (F.col("at") % shards).cast("int").alias("shard")).checkpoint()
    most = capacity
    for _ in range(ROUNDS):
        room = [m - n for m, n in zip(most, _loads(linked, shards))]
        wishes = _wishes(linked, room, max(1, min(capacity))).checkpoint()
        asked = {(r["shard"], r["to"]): r["n"] for r in wishes.where("shard <> to").groupBy("shard", "to").agg(F.count(F.lit(1)).alias("n")).collect()}
        moved = quotas(asked, room)
        stuck = 2 * sum(moved.values()) < sum(asked.values())
        if not asked or most is not capacity and not any(moved.values()):
            break
        if stuck:
            most = [c + max(1, c // LOOSE) for c in capacity]
        if moved != asked:
            pair = wishes.withColumn("pair", F.col("shard") * shards + F.col("to"))
            allowed = [moved.get((i, j), 0) for i in range(shards) for j in range(shards)]
            wishes = numbered(pair, "pair", ["key", "row"], "turn").withColumn(
                "to", F.when(F.col("turn") < _looked_up(allowed, F.col("pair")), F.col("to")).otherwise(F.col("shard")))
        linked = wishes.select("row", "key", F.col("to").alias("shard")).checkpoint()
    return linked


def balanced_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there) to ``documents``.

    ``documents`` has a column key, a 64-bit number that linked rows share, and others of types
    that can be ordered. A null key links with nothing. Row counts of shards differ by one at most.
    Columns called shard or slot are replaced. Equal rows may swap places. An empty table gives an
    empty result.
    """
    documents = documents.drop("shard", "slot")
    total = documents.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    groups = documents.groupBy(F.col("key").alias("of")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("of")
    rows = documents.select("key", F.struct(*documents.columns).alias("row")).join(groups, F.col("key") == F.col("of"), "left").checkpoint()
    free = rows.where("of is null").select("row", "key", F.xxhash64("row").alias("turn"), F.lit(1).alias("all"))

    placed = place_linked(rows.where("of is not null"), shards, capacity)
    loads = _loads(placed, shards)
    if any(n > c for n, c in zip(loads, capacity)):
        ranked = numbered(placed, "shard", ["key", "row"], "at").withColumn("stays", F.col("at") < _looked_up(capacity, F.col("shard")))
        placed = ranked.where("stays")
        free = free.union(ranked.where("not stays").select("row", "key", "key", F.lit(0)))
    ends = list(accumulate(c - min(n, c) for n, c in zip(loads, capacity)))
    free = numbered(free.withColumn("one", F.lit(0)), "one", ["all", "turn", "row"], "at")
    passed = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= F.col("at")))
    placed = placed.select("row", "key", "shard").union(free.select("row", "key", passed.alias("shard")))
    return numbered(placed, "shard", ["key", "row"], "slot").select("row.*", "shard", "slot")


def sharded_documents(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards with equal row counts; copies of a text share one as far as they fit."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    return balanced_shards(documents.checkpoint(), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
