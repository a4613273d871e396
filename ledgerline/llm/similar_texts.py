"""Near-duplicate texts: an exact join on the Jaccard similarity of word 5-grams.

Two texts link when their sets of distinct 5-grams share at least 80 percent of their union. The
join finds every component of linked texts without comparing all texts, and without listing the
pairs inside a group of copies:

1. Texts with equal sets form one class, which a single text stands for.
2. Most texts have no near duplicate. Linked texts share many of their least-hashed 5-grams, so a
   text that shares too few of them with any other is out. Only those 5-grams are shuffled.
3. The texts that are left are partitioned into small groups of similar ones, and each group
   stores the union of its members' 5-grams: a matrix of 5-grams and groups.
4. A text looks up its rarest 5-grams in the matrix. A group whose union holds fewer of the
   text's 5-grams than a link needs cannot hold a partner; only groups that pass this bound are
   opened, and the text is compared with the members.

Texts that have their least or greatest 5-gram in common, in either of two orders, are compared
with the first of them beforehand. All texts that these links connect form a star, which need not
be searched for links within itself. Each task reports the links that connect its texts, not all
that it finds. Popular passages are no trouble: 5-grams that many texts share are looked up last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.components import component_labels

WORDS = 5
PERCENT = 80
GROUP = 64  # texts in a group
SLICE = 1024  # texts that one task row compares with a group
MOST_BROADCAST = 4_000_000  # ids, of 8 bytes each


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct word 5-grams; a shorter text is one whole.

    Words are cut at ASCII blanks, and only A-Z are put in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(WORDS, len(words))
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + each[i:i + len(total)]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(29)
    return np.unique(total)


def needed(size: int) -> int:
    """The least number of 5-grams that a set of this size shares with one that it links to."""
    return -(-size * PERCENT // 100)


def extra(size: int) -> int:
    """How many common 5-grams are asked for among the least-hashed ones of a set."""
    return max(1, size // 10)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper 48 bits, which keep the order: enough to compare by, and a quarter less to shuffle."""
    return (hashes >> np.uint64(16)).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column(1)]
        yield pa.record_batch({
            "doc_id": batch.column(0), "n": pa.array([len(x) for x in sets], pa.int64()),
            "digest": pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
            "least": pa.array([extra(needed(len(x))) for x in sets], pa.int32())})


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least-hashed 5-grams of each text, as many as must show a link.

    If two sets have n 5-grams in common, the first (size - n + k) of each, in any order that
    all sets follow, have k in common.
    """
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column(1)]
        heads = [_short(x[:len(x) - needed(len(x)) + extra(len(x))]) for x in sets]
        yield pa.record_batch({"doc_id": batch.column(0), "head": pa.array(heads, pa.list_(pa.int64()))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [_short(shingles(text.as_py())) for text in batch.column(1)]
        yield pa.record_batch({"doc_id": batch.column(0), "shingles": pa.array(sets, pa.list_(pa.int64()))})


def _shared(rows: DataFrame) -> DataFrame:
    """(shared, texts) for each ``shingle`` that more than one row has."""
    return rows.groupBy(F.col("shingle").alias("shared")).agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")


def _similar(common: Column, n: Column, m: Column) -> Column:
    return 100 * common >= PERCENT * (n + m - common)


def _opened(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Compares texts with the members of one group; returns links that connect all that are linked."""
    if not len(queries) or not len(members):
        return pd.DataFrame({"a": [], "b": []})
    sets = [np.asarray(x) for x in members["shingles"]]
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]
    union, start = np.unique(tokens[order], return_index=True)
    count = np.diff(np.append(start, len(tokens)))
    names, sizes = members["doc_id"].to_numpy(), members["n"].to_numpy()
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    links = []
    for name, n, own in zip(queries["doc_id"], queries["n"], queries["shingles"]):
        own = np.asarray(own)
        at = np.minimum(np.searchsorted(union, own), len(union) - 1)
        at = at[union[at] == own]
        if len(at) < needed(n):
            continue
        each = count[at]
        place = np.repeat(start[at] - np.cumsum(each) + each, each) + np.arange(each.sum())
        common = np.bincount(owner[place], minlength=len(sets))
        for other in names[100 * common >= PERCENT * (n + sizes - common)]:
            if (a := root(name)) != (b := root(other)):
                parent[a] = b
                links.append((name, other))
    return pd.DataFrame(links, columns=["a", "b"])


def _close(sets: DataFrame) -> DataFrame:
    """The ``sets`` (doc_id, shingles) that share enough with others together to link to one.

    Returns doc_id, n (size of the set), shingles (those that others have too), rare (as many of
    the rarest as a partner must hit) and kin (the least one).
    """
    rows = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    known = rows.join(_shared(rows), F.col("shingle") == F.col("shared")).groupBy("doc_id", "n").agg(
        F.sort_array(F.collect_set(F.struct("texts", "shingle"))).alias("known"))
    need = F.expr(f"(n * {PERCENT} + 99) div 100").cast("int")
    # 5-grams of one text only can be left out: they are never common to two.
    return known.where(F.size("known") >= need).select(
        "doc_id", "n", F.col("known.shingle").alias("shingles"), F.slice("known.shingle", F.lit(1), F.size("known") - need + 1).alias("rare"),
        F.array_min("known.shingle").alias("kin")).checkpoint()


def _hub_links(close: DataFrame) -> DataFrame:
    """(a, b) links between texts and the first text that has the same least, or greatest, 5-gram."""
    # Copies of one text mostly agree in one of these; hashing again gives a second order.
    turned = F.transform("shingles", lambda x: F.xxhash64(x))
    ends = F.array(F.array_min("shingles"), F.array_max("shingles"), F.array_min(turned), F.array_max(turned))
    keyed = close.select("doc_id", F.posexplode(ends).alias("end", "key"))
    hubs = keyed.groupBy(F.col("end").alias("at"), F.col("key").alias("of")).agg(F.min("doc_id").alias("b"))
    met = (F.col("end") == F.col("at")) & (F.col("key") == F.col("of")) & (F.col("doc_id") != F.col("b"))
    # Only ids until here: a text that has one hub by several ends is compared with it once.
    pairs = keyed.join(hubs, met).select(F.col("doc_id").alias("a"), "b").distinct()
    texts = close.select(F.col("doc_id").alias("a"), "n", "shingles")
    others = close.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("shingles").alias("hubs"))
    alike = _similar(F.size(F.array_intersect("shingles", "hubs")), F.col("n"), F.col("m"))
    return pairs.join(texts, "a").join(others, "b").where(alike).select("a", "b").checkpoint()


def similar_links(sets: DataFrame) -> DataFrame:
    """(a, b) links among ``sets`` (doc_id, shingles), all different, that connect every component."""
    close = _close(sets)
    ties = _hub_links(close)
    stars = component_labels(ties).select(F.col("node"), F.col("component").alias("star"))
    tied = close.join(stars, F.col("doc_id") == F.col("node"), "left").drop("node").withColumn(
        "kin", F.when(F.col("star").isNull(), F.col("kin")).otherwise(F.lit(0))).checkpoint()

    parts = tied.groupBy("kin", "star").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts")).select(
        F.col("kin").alias("k"), F.col("star").alias("s"), "parts")
    grouped = tied.join(parts, (F.col("kin") == F.col("k")) & F.col("star").eqNullSafe(F.col("s"))).withColumn(
        "group", F.xxhash64("kin", F.coalesce("star", F.lit(-1)), F.expr("pmod(xxhash64(doc_id), parts)"))
    ).drop("k", "s", "parts").checkpoint()

    matrix = grouped.select(F.col("group").alias("in"), F.col("star").alias("its"), F.explode("shingles").alias("held")).distinct()
    asked = grouped.select("doc_id", "star", "group", F.explode("rare").alias("shingle"))
    # Each two texts meet once: a loose one looks into stars, and into loose groups from its own on.
    apart = (F.col("star").isNull() & (F.col("its").isNotNull() | (F.col("group") <= F.col("in")))) | (F.col("star") < F.col("its"))
    pairs = asked.join(matrix, (F.col("shingle") == F.col("held")) & apart).select("doc_id", F.col("in").alias("group")).distinct().checkpoint()

    slices = pairs.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / SLICE).alias("slices"))
    queries = pairs.join(slices, "group").withColumn("slice", F.expr("pmod(xxhash64(doc_id), slices)")).join(
        grouped.select("doc_id", "n", "shingles"), "doc_id")
    members = grouped.join(slices, "group").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    columns = ["group", "slice", "doc_id", "n", "shingles"]
    # New aliases keep the two sides apart, which both descend from the same table.
    found = queries.select([F.col(c).alias(c) for c in columns]).groupBy("group", "slice").cogroup(members.select(columns).groupBy("group", "slice"))
    return found.applyInPandas(_opened, "a long, b long").union(ties)


def _hopeful(documents: DataFrame, signed: DataFrame) -> DataFrame:
    """(doc_id, digest) of the texts that share enough of their least-hashed 5-grams with others."""
    # Hashing the texts again for each use is cheaper than keeping the hashes, which are as large.
    heads = documents.mapInArrow(_heads, "doc_id long, head array<long>")
    heads = heads.select("doc_id", F.explode("head").alias("shingle"))
    hits = heads.join(_shared(heads), F.col("shingle") == F.col("shared"), "left_semi").groupBy(F.col("doc_id").alias("of")).agg(
        F.count(F.lit(1)).alias("hits"))
    return signed.join(hits, (F.col("doc_id") == F.col("of")) & (F.col("hits") >= F.col("least")), "left_semi").select(
        "doc_id", "digest").checkpoint()


def similar_texts(documents: DataFrame) -> DataFrame:
    """The component of near-duplicate texts that each row of ``documents`` (doc_id, text) is in.

    One row for each row: doc_id, n_shingles (distinct word 5-grams) and component_id, the
    smallest doc_id that links lead to, itself included. A text of one to four words has a single
    5-gram, the whole text. A null text, or one without words, has none and links to nothing.
    Rows that share a doc_id are one document. Other columns are ignored. An empty table gives
    an empty result.
    """
    documents = documents.select("doc_id", "text")
    signed = documents.mapInArrow(_signatures, "doc_id long, n long, digest binary, least int").checkpoint()
    hopeful = _hopeful(documents, signed)
    classes = hopeful.groupBy("digest").agg(F.min("doc_id").alias("first")).checkpoint()
    chosen = classes.select("first")
    if chosen.count() <= MOST_BROADCAST:  # else all texts are shuffled to find the chosen ones
        chosen = F.broadcast(chosen)
    sets = documents.join(chosen, F.col("doc_id") == F.col("first"), "left_semi").mapInArrow(
        _sets, "doc_id long, shingles array<long>")
    labels = component_labels(similar_links(sets))
    found = hopeful.join(classes, "digest").join(labels, F.col("first") == F.col("node"), "left").select(
        F.col("doc_id").alias("of"), F.coalesce("component", "first").alias("component")).groupBy("of").agg(F.min("component").alias("component"))
    return signed.select("doc_id", "n").join(found, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_texts(spark.read.parquet(f"{tables}/documents.parquet"))
