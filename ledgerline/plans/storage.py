"""Keeping stored data small and fast to read: pruned change logs and packed landing files."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changelog import is_create, is_update
from ledgerline.operators.scan import BUCKET, DEFAULT_BUCKET_MS, DEFAULT_HOT_ROWS, bucketize, hot_keys, spread_over_buckets
from ledgerline.schemas import PRODUCTS
from ledgerline.sources.sinks import small_tasks, write_numbered_files
from ledgerline.sources.tables import utc_millis


# --- change logs -------------------------------------------------------------------------------


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions)


def with_superseded(log: DataFrame, cut, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The rows of one change log with ``superseded``: true where neither current state nor later ledger rows need them.

    Needed are all rows from ``cut`` on (UTC text, datetime or epoch ms), creates, link events, and
    updates that were the last before ``cut`` to set one of their fields. Updates tied at that time are all needed.
    """
    fields = log.schema["set"].dataType.names
    keys = [spec.key for spec in PRODUCTS] if {spec.key for spec in PRODUCTS} <= set(fields) else []
    old = F.col("ts") < utc_millis(cut)
    last = log.where(old & is_update()).groupBy("id").agg(
        *[F.max(F.when(F.col(f"set.{f}").isNotNull(), F.col("ts"))).alias(f"_last_{f}") for f in fields])
    hot = hot_keys(log, ["id"], hot_rows)
    rows = bucketize(log, ["id"], "ts", DEFAULT_BUCKET_MS, hot)
    last = spread_over_buckets(last, log, ["id"], "ts", DEFAULT_BUCKET_MS, hot)
    latest = _any([F.col(f"set.{f}").isNotNull() & (F.col("ts") == F.col(f"_last_{f}")) for f in fields])
    links = [F.col(f"set.{key}").isNotNull() for key in keys]
    needed = ~old | is_create() | (is_update() & _any([latest, *links]))
    return rows.join(last, ["id", BUCKET], "left").select(*log.columns, (~F.coalesce(needed, F.lit(False))).alias("superseded"))


def prune_log(spark: SparkSession, folder: str, cut, hot_rows: int = DEFAULT_HOT_ROWS) -> int:
    """Removes superseded rows from a stored change log; returns the number of files rewritten.

    Only files that hold such rows are rewritten, each in one step. What a row is superseded by always
    stays, so a run that dies half-way is finished by the next, and pruning twice removes nothing more.
    """
    log = spark.read.parquet(folder).withColumn("_file", F.col("_metadata.file_path"))
    marked = with_superseded(log, cut, hot_rows)
    with small_tasks(spark):
        files = sorted(r["_file"] for r in marked.where("superseded").select("_file").distinct().collect())
        if files:
            numbers = F.broadcast(spark.createDataFrame(list(enumerate(files)), "_n int, _of string"))
            rest = marked.where(~F.col("superseded")).join(numbers, F.col("_file") == F.col("_of"))
            write_numbered_files(rest.drop("_file", "_of", "superseded"), "_n", files, folder)
    return len(files)


# --- landing files -----------------------------------------------------------------------------


def packed_files(spark: SparkSession, store: str) -> DataFrame | None:
    """What ``store`` holds: path, body, received_at, log, day and packed_in, a row per landed file; None before the first run."""
    try:
        stored = spark.read.schema("path string, body string, received_at timestamp, log string, day date").parquet(store)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    return stored.withColumn("packed_in", F.col("_metadata.file_name"))


def pack_landing_files(files: DataFrame, store: str) -> DataFrame:
    """Adds landed ``files`` (path, body, received_at) to ``store``, which keeps one Parquet file for each log and UTC day.

    The log is the first folder of the path. Paths that the store holds already are left out, so a run
    may be repeated, or restarted where it stopped. Only the packed files of days with new files are
    rewritten, each in one step. Contents stay as they are, empty and null ones too.
    """
    spark = files.sparkSession
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_millis("received_at") / F.lit(86_400_000)).cast("int"))
    new = files.select("path", "body", "received_at", F.substring_index("path", "/", 1).alias("log"), day.alias("day"))
    stored = packed_files(spark, store)
    if stored is not None:
        new = new.join(stored.select("path"), "path", "left_anti")
    new = new.checkpoint()
    groups = sorted((r["day"], r["log"]) for r in new.select("day", "log").distinct().collect())
    if groups:
        numbers = F.broadcast(spark.createDataFrame([(n, d, log) for n, (d, log) in enumerate(groups)], "_n int, day date, log string"))
        rows = new if stored is None else new.unionByName(stored.drop("packed_in"))
        names = [f"{store.rstrip('/')}/{d}-{log}.parquet" for d, log in groups]
        write_numbered_files(rows.join(numbers, ["day", "log"]).select(*new.columns, "_n"), "_n", names, store)
    return packed_files(spark, store)
