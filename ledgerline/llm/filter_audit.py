"""How text filters interact: what each removes, in every order in which they could run.

Filters overlap, so what one of them removes depends on those before it. This audit measures all
texts once and counts documents by the set of filters that they fail. All orders, however many,
then follow from those few counts.

The measures come from one pass of a finite-state transducer over the UTF-8 bytes of a text. A
table gives each byte its class, and a second one says what a byte of that class does after the
one before it: open or close a word, count as a code point, capital or symbol. Only the last byte
counts as state, so numpy looks up all steps at once. Closed words go into a hash table, which
compares the bytes of words with equal hashes, so distinct words are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLANKS = (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")
BLANK, PLAIN, CAPITAL, SYMBOL, INNER = range(5)  # INNER: a byte inside a code point
OPENS, CLOSES, IS_POINT, IS_CAPITAL, IS_SYMBOL = 1, 2, 4, 8, 16
PIECE = 1 << 22  # bytes of a long text that are looked at together

CLASS_OF = np.full(256, PLAIN, np.uint8)
CLASS_OF[[b[0] for b in BLANKS]] = BLANK
CLASS_OF[ord("A"):ord("Z") + 1] = CAPITAL
CLASS_OF[[*b"#$%&*|"]] = SYMBOL
CLASS_OF[0x80:0xC0] = INNER

# What a byte does, by whether it follows a word's byte (row) and by its class.
_COUNTS = np.array([IS_POINT, IS_POINT, IS_POINT | IS_CAPITAL, IS_POINT | IS_SYMBOL, 0], np.uint8)
_IN_WORD = np.array([0, 1, 1, 1, 1], np.uint8)
STEP = np.array([_COUNTS | OPENS * _IN_WORD, _COUNTS | CLOSES * (1 - _IN_WORD)], np.uint8)


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of at most PIECE bytes, cut after blanks. A longer word stays whole."""
    at = 0
    while len(text) - at > PIECE:
        cut = max(text.rfind(b, at, at + PIECE) for b in BLANKS) + 1
        if cut <= at:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """(words, distinct words, capitals, code points, symbols) of a UTF-8 text."""
    table: set[bytes] = set()
    words = capitals = points = symbols = 0
    for piece in _pieces(text):
        classes = CLASS_OF[np.frombuffer(piece + b" ", np.uint8)]  # the blank closes the last word
        after_word = np.zeros(len(classes), np.uint8)
        after_word[1:] = classes[:-1] != BLANK
        did = STEP[after_word, classes]
        opened, closed = np.flatnonzero(did & OPENS).tolist(), np.flatnonzero(did & CLOSES).tolist()
        table.update(piece[a:b] for a, b in zip(opened, closed))
        words += len(opened)
        capitals += np.count_nonzero(did & IS_CAPITAL)
        points += np.count_nonzero(did & IS_POINT) - 1
        symbols += np.count_nonzero(did & IS_SYMBOL)
    return words, len(table), capitals, points, symbols


MEASURES = ("n_words", "n_distinct", "n_capitals", "n_points", "n_symbols")


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *others, texts = batch.columns
        found = [measure(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in texts]
        columns = list(zip(*found)) or [()] * len(MEASURES)
        yield pa.record_batch([*others, *[pa.array(x, pa.int64()) for x in columns]], [*batch.schema.names[:-1], *MEASURES])


def text_measures(documents: DataFrame) -> DataFrame:
    """(doc_id, part, text_key, n_words, n_distinct, n_capitals, n_points, n_symbols) of each row of
    ``documents`` (doc_id, lang, text). A null text is an empty one; a null language is part ''."""
    text = F.coalesce("text", F.lit(""))
    df = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text"))
    return df.mapInArrow(_measured, "doc_id long, part string, text_key binary, " + ", ".join(f"{m} long" for m in MEASURES))


COPY = "E"  # the filter that looks at other documents


def text_filters() -> dict[str, Column]:
    """The filters on a text alone: a letter, and the condition on its measures that fails it."""
    return {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 3 * F.col("n_points"),
        "D": F.col("n_symbols") > 0,
    }


def failure_counts(documents: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Documents by what they fail: (part, fails, good, toxic, n). Bit i of ``fails`` is filter i.

    The last bit marks copies: texts that a smaller doc_id has too. Copies are counted per text
    before they meet, so a text that a third of all documents share is a few rows there.
    """
    fails = sum((F.when(x, F.lit(1 << i)).otherwise(F.lit(0)) for i, x in enumerate(filters.values())), F.lit(0))
    rated = labels.groupBy(F.col("doc_id").alias("of")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    each = (
        text_measures(documents).select("doc_id", "part", "text_key", fails.alias("fails"))
        .join(rated, F.col("doc_id") == F.col("of"), "left")
        .select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "part", "text_key", "fails",
                F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
        .groupBy("doc_id", "part", "text_key", "fails", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    )
    alike = each.groupBy("text_key", "part", "fails", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    first = F.min("first.doc_id").over(Window.partitionBy("text_key"))
    alike = alike.withColumn("originals", F.when(F.col("first.doc_id") == first, F.col("first.n")).otherwise(0))
    copy = F.lit(1 << len(filters))
    split = F.array(F.struct(F.col("fails"), F.col("originals").alias("n")), F.struct((F.col("fails") + copy).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))
    return alike.select("part", "good", "toxic", F.explode(split).alias("x")).groupBy("part", "x.fails", "good", "toxic").agg(F.sum("x.n").alias("n"))


def filter_interactions(documents: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None) -> DataFrame:
    """What each filter does at each step of every order, for each language.

    ``documents`` has doc_id, lang and text, ``labels`` doc_id, quality and toxic. One row for each
    part (a language; '' if null), filter_order and step: documents kept after the step and removed
    by it; redundant ones, which it would remove had an earlier filter not; unique_fails, which no
    other filter removes; good_lost and toxic_lost among the removed; and shapley, all that the
    filter removes in the part, summed over all orders.

    A null text is an empty one. Of equal texts only those with the smallest doc_id are no copies; a
    null doc_id counts as the largest. Documents without labels are neither good nor toxic. Other
    columns are ignored. An empty table gives an empty result.
    """
    filters = filters or text_filters()
    names = [*filters, COPY]
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [("".join(order), k + 1, bit[name], sum(bit[x] for x in order[:k])) for order in permutations(names) for k, name in enumerate(order)]
    cases = F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in sorted({x[2:] for x in steps})])

    each = failure_counts(documents, labels, filters).select("*", F.explode(cases).alias("case")).select("*", "case.*")
    hit, gone = F.col("fails").bitwiseAND(F.col("own")) > 0, F.col("fails").bitwiseAND(F.col("before")) > 0
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    done = each.groupBy("part", "own", "before").agg(
        count(~hit & ~gone).alias("kept"), count(hit & ~gone).alias("removed"), count(hit & gone).alias("redundant"),
        count(F.col("fails") == F.col("own")).alias("unique_fails"),
        count(hit & ~gone & F.col("good")).alias("good_lost"), count(hit & ~gone & F.col("toxic")).alias("toxic_lost"))
    orders = F.broadcast(documents.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return done.join(orders, ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", shapley.alias("shapley"))


def audited_filters(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of five common filters over all documents."""
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    return filter_interactions(read("documents"), read("labels"))
