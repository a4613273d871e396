"""Mixing sources to target weights.

Each source's documents are packed, in a fixed pseudorandom order, into blocks of a fixed number
of words. The mix is a sequence of output shards with a fixed number of slots, one block to a
slot. Each shard draws how many of its slots go to each source, from a multinomial around the
targets, and a source's slots are numbered through all shards. Slot k then takes block
``permutation(k)`` of the source: an index permutation that is computed, not stored, and that
changes with every full pass over the source. The mix is one join of slots and blocks by index.

Only one row per source reaches the driver. Running word positions are kept per (source,
bucket), with about ``BUCKET`` documents to a bucket, so that a source with a third of all
documents is spread over as many tasks as its share asks for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import BLANKS, words

BUCKET = 4096
SHARD_SLOTS = 16_384
SHARDS_A_TASK = 8
WORD_AND_BLANKS = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def target_sizes(sizes: Sequence[float], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Splits ``share`` times the summed sizes by weight, no source above ``most`` times its size.

    What a capped source cannot take goes to the others by their weights, until none is above.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _scrambled(x: np.ndarray, key: np.ndarray) -> np.ndarray:
    x = (x + key) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    return x * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Element ``index`` of a pseudorandom permutation of 0..size-1 that ``key`` selects.

    A four-round Feistel network permutes the next larger power of four; indexes that fall
    outside the range are sent through again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (_scrambled(right, k + np.uint64(turn)) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _shard_draws(sources: list[dict], slots: int, seed: int):
    """For each shard number: how many of its slots each source gets.

    Whole expected slots are given; a multinomial draw deals out the rest. Totals so stay
    within a few slots of the targets however many shards there are.
    """
    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.array([s["slots"] for s in sources], float)
        for frame in frames:
            for shard in frame["id"]:
                n = min(SHARD_SLOTS, slots - shard * SHARD_SLOTS)
                expected = n * wanted / wanted.sum()
                sure = np.floor(expected).astype(int)
                rest = np.maximum(expected - sure, 1e-12)
                rng = np.random.default_rng([seed, shard])
                n_each = sure + rng.multinomial(n - sure.sum(), rest / rest.sum())
                yield pd.DataFrame({"shard": shard, "number": [s["number"] for s in sources], "n": n_each})

    return draw


def mix_blocks(
    sized: DataFrame, weights: Sequence[float], share: float, most: float, block_words: int = 128, seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``sized`` (doc_id, source, size in words), and the plan of its sources.

    First result, a row for each piece of a document in a slot: shard, slot, doc_id, pass (how
    often the source was gone through before), start and length in words. Second result, a row
    for each source: source, source_size, target. ``weights`` repeat over the sources in code
    point order, null last. A source without words gets target 0. Reruns give the same mix.
    """
    spark = sized.sparkSession
    sized = sized.select("doc_id", "source", "size")
    totals = sized.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("size")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    targets = target_sizes([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    plan = spark.createDataFrame(
        [(i, r["source"], r["size"], float(t), -(-r["docs"] // BUCKET)) for i, (r, t) in enumerate(zip(totals, targets))],
        "number int, source string, source_size long, target double, buckets long",
    )
    # One row per source, which a mixing recipe names one by one: small by nature.
    named = F.broadcast(plan.select("number", F.col("source").alias("of"), "buckets"))
    placed = sized.where("size > 0").join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "number", F.expr("pmod(xxhash64(doc_id), buckets)").alias("bucket"))
    order = Window.partitionBy("number", "bucket").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
    placed = placed.withColumn("end", F.sum("size").over(order)).checkpoint()

    filled = placed.groupBy("number", "bucket").agg(F.ceil(F.max("end") / block_words).alias("blocks"))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = filled.withColumn("first", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))
    blocks = {r["number"]: r["n"] for r in filled.groupBy("number").agg(F.sum("blocks").alias("n")).collect()}
    sources = [
        {"number": i, "blocks": blocks[i], "slots": round(t / r["size"] * blocks[i])}
        for i, (r, t) in enumerate(zip(totals, targets)) if r["size"]
    ]

    begin = F.col("end") - F.col("size")
    pieces = (
        placed.join(first.select("number", "bucket", "first"), ["number", "bucket"])
        .withColumn("b", F.explode(F.sequence(F.expr(f"(end - size) div {block_words}"), F.expr(f"(end - 1) div {block_words}"))))
        .select(
            "number", (F.col("first") + F.col("b")).alias("block"), "doc_id",
            F.greatest(F.lit(0), F.col("b") * block_words - begin).alias("start"),
            (F.least("end", (F.col("b") + 1) * block_words) - F.greatest(begin, F.col("b") * block_words)).alias("length"),
        )
    )

    slots = sum(s["slots"] for s in sources)
    shards = spark.range(-(-slots // SHARD_SLOTS)).mapInPandas(
        _shard_draws(sources, slots, seed), "shard long, number int, n long")
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("shard").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (
        shards.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("slot", F.coalesce(F.sum("n").over(within), F.lit(0)))
        .where("n > 0")
        # Stated, since a few rows that become many slots look like little work.
        .repartition(max(1, -(-slots // (SHARD_SLOTS * SHARDS_A_TASK))), "shard", "number")
    )
    known = spark.createDataFrame([(s["number"], s["blocks"]) for s in sources], "number int, blocks long")

    @F.pandas_udf("long")
    def block_of(turn: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(turn.to_numpy(), size.to_numpy(), key.to_numpy()))

    taken = (
        dealt.join(F.broadcast(known), "number")
        .select("shard", "slot", "number", "blocks", "before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("k"))
        .select("shard", (F.col("slot") + F.col("k")).alias("slot"), "number", "blocks", (F.col("before") + F.col("k")).alias("k"))
        .where(F.col("k") < F.floor(F.col("blocks") * F.lit(float(most))))
        .withColumn("pass", F.expr("k div blocks"))
        .withColumn("block", block_of(F.expr("k % blocks"), "blocks", F.xxhash64("number", "pass", F.lit(seed))))
    )
    mixed = taken.join(pieces, ["number", "block"]).select("shard", "slot", "doc_id", "pass", "start", "length")
    return mixed, plan.select("source", "source_size", "target")


def mix_documents(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target, taken.

    One row for each row of ``documents`` (doc_id, text, source). Sizes are words; a null or
    empty text has none and is never taken. A null source is a source of its own. The mix is
    ``share`` times as large as all documents, unless the limit of ``most`` times each source
    binds them all. Rows that share a doc_id are dealt with as separate documents, and each
    shows what was taken of them together. An empty table gives an empty result.
    """
    sized = documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()
    mixed, plan = mix_blocks(sized, weights, share, most)
    taken = mixed.groupBy(F.col("doc_id").alias("id")).agg(F.sum("length").alias("taken"))
    plan = F.broadcast(plan.withColumnRenamed("source", "of"))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .join(taken, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )


def _joined(parts: Column) -> Column:
    """Sorted (start, end) parts as unbroken stretches."""
    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], part["end"]).alias("end"))
        return F.when(last["end"] >= part["start"], F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(
            F.concat(done, F.array(part)))

    return F.aggregate(parts, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus, with the columns doc_id, text, lang, source and n_chars.

    A document has a row for each unbroken stretch that the mix takes of it in one pass. The text
    of a row is cut from the document as it stands, blanks and line breaks included; a row that
    takes all of it keeps the text as it is. Texts without words are never taken. Other columns are
    ignored. Rows that share a doc_id each give all stretches that were drawn for any of them. An
    empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text", "lang", "source")
    sized = documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()
    mixed, _ = mix_blocks(sized, weights, share, most)
    parts = mixed.groupBy(F.col("doc_id").alias("id"), "pass").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("parts"))
    stretches = parts.select("id", F.explode(_joined(F.col("parts"))).alias("x")).select("id", "x.*")
    df = documents.join(stretches, F.col("doc_id") == F.col("id"))
    spaced = F.regexp_extract_all("text", F.lit(WORD_AND_BLANKS), F.lit(0))
    cut = F.array_join(F.slice(spaced, (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int")), "")
    whole = (F.col("start") == 0) & (F.col("end") >= F.size(spaced))
    text = F.when(whole, F.col("text")).otherwise(F.regexp_replace(cut, BLANKS + "$", ""))
    return df.select("doc_id", text.alias("text"), "lang", "source").withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of all sources by weights 5, 2, 1 takes of every document."""
    return mix_documents(spark.read.parquet(f"{tables}/documents.parquet"))
