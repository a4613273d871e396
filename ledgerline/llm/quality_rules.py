"""Quality rules: too short, too repetitive, or mostly boilerplate of its host.

Two kinds of evidence decide whether a document is worth training on. The base rules look at
one text: how many words it has and how many of them stand in passages that the text repeats.
The line rule looks across documents: a normalised line that many different texts of a host
contain (menus, banners, cookie notes) is boilerplate where it stands with others of its kind at
the head or the tail of a text. Such lines are removed, and a document that loses most of its
characters that way is rejected. Program code shares lines by nature, so it keeps them all.

Copies of a text repeat all its lines, which says nothing about the lines. So a family of exact
or near copies counts about once: texts that share a part of their signature, made of the least
hashes of their 4-word passages, count as the member with the least key.

All of it is built-in Spark expressions, and each text is read once. The line rule shuffles
hashes only. Lines are first counted by rows, pre-aggregated per host before the shuffle; only
those that could be boilerplate are then counted by families.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import words

WINDOW = 8  # words in a repeated passage
LEAST = 64  # hashes of 4-word passages that stand for a text
BANDS, ROWS = 8, 3  # near copies share one band at least; a band is ROWS least hashes
SYMBOLS = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"
# A line of code: it ends in an opening bracket, colon or semicolon, or holds an assignment, comparison or call.
CODE_LINE = r"[;:{}(\[]\s*$|\s[-+*/%&|^<>=!:]?=\s|[-=]>|\w\([^()]*\)"
CODE_SHARE = 0.4  # of its lines, from which on a text is code


def _signature(hashes: Column) -> Column:
    """One hash for each band. Texts that share most of their passages have one in common."""
    first = lambda seed: F.array_min(F.transform(hashes, lambda x: F.xxhash64(x, F.lit(seed))))
    least = [first(seed) for seed in range(BANDS * ROWS)]
    return F.array(*[F.xxhash64("host", F.lit(b), *least[b * ROWS:(b + 1) * ROWS]) for b in range(BANDS)])


def _with_repeats(df: DataFrame) -> DataFrame:
    """Replaces ``_words`` by ``n_repeat_words``: words in 8-word windows that it holds twice or more.

    Adds ``signature`` too, made from the 4-word windows that come up on the way. The hash of a window is built by doubling (2, 4, 8 words), three cheap passes instead of
    one that gathers eight words for each position.
    """
    kept = [c for c in df.columns if c != "_words"]
    df = df.select(*kept, F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))
    for width in (1, 2, 4):
        later = F.slice("_h", width + 1, F.size("_h"))
        df = df.withColumn("_h", F.zip_with("_h", later, lambda a, b: F.xxhash64(a, b)))
        if width == 2:
            df = df.withColumn("_least", F.slice(F.sort_array(F.array_distinct("_h")), 1, LEAST))
            df = df.select(*kept, "_h", _signature(F.col("_least")).alias("signature"))
            kept.append("signature")
    df = df.withColumn("_h", F.slice("_h", F.lit(1), F.greatest(F.size("_h") - (WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_h")) < F.size("_h")
    placed = F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.select(*kept, F.when(repeats, F.sort_array(placed)).alias("_sorted"))

    def again(x: Column, k: Column) -> Column:
        same = lambda other: F.coalesce(F.get(F.col("_sorted"), other)["h"] == x["h"], F.lit(False))
        return same(k - 1) | same(k + 1)

    starts = F.sort_array(F.transform(F.filter("_sorted", again), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"],
    )
    return df.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _lines(text: Column) -> Column:
    """The \\n-separated lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(HAS_WORD))


def is_code(lines: Column) -> Column:
    """Whether many of the lines of a text look like program code."""
    return F.size(F.filter(lines, lambda x: x.rlike(CODE_LINE))) >= CODE_SHARE * F.greatest(F.size(lines), F.lit(1))


def _own_lines(common: Column) -> tuple[Column, Column]:
    """How many lines stand before a text's own ones, and how many these are, by a flag for each common line."""
    before = F.array_position(common, False) - 1
    after = F.array_position(F.reverse(common), False) - 1
    all_common = before < 0
    return (F.when(all_common, F.size(common)).otherwise(before).cast("int"),
            F.when(all_common, 0).otherwise(F.size(common) - before - after).cast("int"))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and surrounding blanks."""
    return F.xxhash64(F.lower(F.trim(line)))


def base_measures(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of each text.

    And what the line rule needs: row (a number), host, text_key (hash of host and text),
    line_keys, line_chars and signature.
    """
    df = documents.select(
        "doc_id", "text", F.col("source").alias("host"), words(F.col("text")).alias("_words"), _lines(F.col("text")).alias("_lines"))
    judged = F.when(is_code(F.col("_lines")), F.array().cast("array<string>")).otherwise(F.col("_lines"))
    return _with_repeats(df.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.monotonically_increasing_id().alias("row"),
        "host",
        F.xxhash64("host", "text").alias("text_key"),
        F.transform(judged, line_key).alias("line_keys"),
        F.transform(judged, lambda x: F.length(x)).alias("line_chars"),
        "_words",
    ))


def _families(texts: DataFrame) -> DataFrame:
    """(member, family) of the ``texts`` (text_key, signature) that have near copies among them."""
    bands = texts.select("text_key", F.explode("signature").alias("band")).distinct()
    shared = bands.groupBy(F.col("band").alias("of")).agg(F.min("text_key").alias("family"), F.max("text_key").alias("last"))
    shared = shared.where("family < last").select("of", "family")
    return bands.join(shared, F.col("band") == F.col("of")).groupBy(F.col("text_key").alias("member")).agg(F.min("family").alias("family"))


def common_lines(base: DataFrame, least_documents: int) -> DataFrame:
    """(row, lines, share): a row's common lines, and the share of its characters that boilerplate has.

    ``base`` are the base measures. A line is common when more than ``least_documents`` different
    texts of the host hold it; a family of copies counts as one. It is boilerplate when no other
    line stands between it and the head or the tail of the text. Rows without such lines are left
    out, and so is program code.
    """
    keys = base.select("host", F.explode(F.array_distinct("line_keys")).alias("line"))
    often = keys.groupBy(F.col("host").alias("of"), F.col("line").alias("often")).agg(F.count(F.lit(1)).alias("n"))
    often = often.where(F.col("n") > least_documents).drop("n")
    each = base.select("row", "host", F.explode(F.arrays_zip("line_keys", "line_chars")).alias("x")).select(
        "row", "host", F.col("x.line_keys").alias("line"), F.col("x.line_chars").alias("chars"))
    hit = each.join(often, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("often")))
    hit = hit.groupBy("row").agg(F.collect_list(F.struct("line", "chars")).alias("hits"))
    hit = hit.join(base.select("row", "host", "text_key", "signature", "line_keys", "line_chars"), "row").checkpoint()

    held = hit.select("host", "text_key", F.explode("hits.line").alias("line")).distinct()
    held = held.join(_families(hit), F.col("text_key") == F.col("member"), "left")
    held = held.select("host", "line", F.coalesce("family", "text_key").alias("family")).distinct()
    common = held.groupBy(F.col("host").alias("of"), F.col("line").alias("common")).agg(F.count(F.lit(1)).alias("n"))
    common = common.where(F.col("n") > least_documents)
    lost = hit.select("row", "host", F.explode("hits.line").alias("line"))
    lost = lost.join(common, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common")))
    lost = lost.groupBy("row").agg(F.collect_set("line").alias("lines")).join(hit.select("row", "line_keys", "line_chars"), "row")
    before, own = _own_lines(F.transform("line_keys", lambda k: F.array_contains("lines", k)))
    size = lambda chars: F.aggregate(chars, F.lit(0).cast("long"), lambda a, x: a + x)
    kept = size(F.slice("line_chars", before + 1, own))
    return lost.select("row", "lines", (1 - kept / size(F.col("line_chars"))).alias("share")).where("share > 0")


def judge_documents(
    documents: DataFrame,
    least_words: int = 20,
    most_repeated_percent: int = 30,
    least_documents: int = 20,
    most_removed: float = 0.5,
) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, text, source): its measures and the verdict.

    ``base_failed``: under ``least_words`` words, or more than ``most_repeated_percent`` of them
    in repeated passages. ``kept``: passes that, and boilerplate lines are at most
    ``most_removed`` of its characters. ``common_lines``: keys of the lines to remove at its head and tail.
    ``text_key``: hash of source and text, which tells rows with one doc_id apart.

    A null or empty text has no words and fails. A null source is a host of its own. Other
    columns are ignored. Rows that share a doc_id are judged each by its own text. An empty
    table gives an empty result.
    """
    # Kept as rows: a filter on the result would otherwise work out each measure many times over.
    base = base_measures(documents).checkpoint()
    common = common_lines(base, least_documents).select(
        F.col("row").alias("of"), F.col("lines").alias("common_lines"), F.col("share").alias("removed_share"))
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return (
        base.drop("host", "line_keys", "line_chars", "signature")
        .join(common, F.col("row") == F.col("of"), "left").drop("row", "of")
        .withColumn("removed_share", F.coalesce("removed_share", F.lit(0.0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_share") <= most_removed))
    )


def without_lines(text: Column, keys: Column) -> Column:
    """The text without the lines at its head and tail whose keys are in the array ``keys``; unchanged if that is null."""
    lines = F.split(text, "\n")
    before, own = _own_lines(F.transform(lines, lambda x: ~x.rlike(HAS_WORD) | F.array_contains(keys, line_key(x))))
    return F.when(keys.isNull(), text).otherwise(F.array_join(F.slice(lines, before + 1, own), "\n"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    judged = judge_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_share", "base_failed", "kept")
