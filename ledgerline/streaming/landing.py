"""Loads raw change files as they land: each event once, however often it is delivered.

An event is known by its content. The streaming state has one entry for each event seen so far, with
the number of files that carried it and the earliest arrival. Nothing is dropped for lateness, so
the state grows with the number of distinct events; on a large feed, let the session keep it in
RocksDB. Changed events are upserted into one typed table per log after each micro-batch, under a
hash of their content, so a repeated batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.schemas import FOLDER_LOGS, LOG_SCHEMAS, envelope
from ledgerline.sources import grouped_table
from ledgerline.sources.sinks import latest_run

FILES = "path string, body string, received_at timestamp"
CONTENT = ["log", "id", "op", "ts", "data", "set"]
KEY = "event_key"


def read_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed change files (path, body, received_at) from Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(FILES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _payload(log: str) -> T.StructType:
    return LOG_SCHEMAS[log]["data"].dataType


def parse_files(files: DataFrame) -> DataFrame:
    """The first JSON object of each file, by its log's declared schema.

    Adds log, id, op, ts, data and set (both as compact JSON) and ``problem``: null, or why the
    file can't be loaded: 'unknown_log', 'unreadable' (empty, not JSON, or a value of a wrong type)
    or 'incomplete' (no id or no time).
    """
    folder = F.substring_index("path", "/", 1)
    parsed = []
    for name, log in FOLDER_LOGS.items():
        schema = T.StructType([*envelope(_payload(log), with_received_at=False).fields, T.StructField("malformed", T.StringType())])
        parsed.append(F.when(folder == name, F.from_json("body", schema, {"columnNameOfCorruptRecord": "malformed"})).alias(log))
    df = files.select("path", "body", "received_at", folder.alias("folder"), *parsed)

    def either(get) -> Column:
        return F.coalesce(*[get(log) for log in LOG_SCHEMAS])

    known = reduce(lambda found, x: F.when(F.col("folder") == x[0], F.lit(x[1])).otherwise(found), FOLDER_LOGS.items(), F.lit(None).cast("string"))
    df = df.select(
        "path", "body", "received_at", known.alias("log"),
        *[either(lambda log, c=c: F.col(f"{log}.{c}")).alias(c) for c in ("id", "op", "ts")],
        *[either(lambda log, c=c: F.to_json(f"{log}.{c}")).alias(c) for c in ("data", "set")],
        either(lambda log: F.col(f"{log}.malformed")).alias("malformed"))
    empty = F.coalesce(F.trim(F.regexp_replace("body", r"\s+", " ")), F.lit("")) == ""
    return df.withColumn(
        "problem",
        F.when(F.col("log").isNull(), "unknown_log")
        .when(empty | F.col("malformed").isNotNull(), "unreadable")
        .when(F.col("id").isNull() | F.col("ts").isNull(), "incomplete"),
    ).drop("malformed")


def start_landing_ingest(
    files: DataFrame, state_root: str, trigger_available_now: bool = True,
) -> list[StreamingQuery]:
    """Starts loading a stream of ``files`` (path, body, received_at); returns its two queries.

    One keeps the event tables below ``state_root`` current. The other sets files aside that can't
    be loaded, with path, body and reason. Both go on from their checkpoints after a stop.
    """
    parsed = parse_files(files)
    events = parsed.where("problem is null").groupBy(*CONTENT).agg(
        F.count(F.lit(1)).alias("files"), F.min("received_at").alias("first_received_at"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        key = F.sha2(F.to_json(F.struct(*CONTENT), {"ignoreNullFields": "false"}), 256)
        rows = batch.withColumn(KEY, key).persist()
        try:
            for log in LOG_SCHEMAS:
                typed = rows.where(F.col("log") == log).select(
                    KEY, "id", "op", "ts", *[F.from_json(c, _payload(log)).alias(c) for c in ("data", "set")], "files", "first_received_at")
                grouped_table.write_groups(typed, f"{state_root}/events/{log}", [KEY], note=f"batch:{batch_id}")
        finally:
            rows.unpersist()

    loading = events.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{state_root}/checkpoints/events")
    aside = parsed.where("problem is not null").select("path", "body", F.col("problem").alias("reason"), "received_at")
    aside = aside.writeStream.format("parquet").option("path", f"{state_root}/quarantine").option("checkpointLocation", f"{state_root}/checkpoints/quarantine")
    if trigger_available_now:
        loading, aside = loading.trigger(availableNow=True), aside.trigger(availableNow=True)
    return [loading.queryName("landing_events").start(), aside.queryName("landing_quarantine").start()]


def event_table(spark: SparkSession, state_root: str, log: str) -> DataFrame:
    """The events of one log loaded so far: id, op, ts, data, set, files and first_received_at."""
    payload = _payload(log)
    schema = T.StructType([
        T.StructField(KEY, T.StringType()), *envelope(payload, with_received_at=False).fields,
        T.StructField("files", T.LongType()), T.StructField("first_received_at", T.TimestampType())])
    root = f"{state_root}/events/{log}"
    if latest_run(spark, root) is None:
        return spark.createDataFrame([], schema).drop(KEY)
    return grouped_table.read_current(spark, root, [KEY], schema).drop(KEY)


def landed_events(spark: SparkSession, state_root: str) -> DataFrame:
    """The events of all logs in one frame; ``data`` and ``set`` are compact JSON."""
    frames = [
        event_table(spark, state_root, log).select(
            F.lit(log).alias("log"), "id", "op", "ts", F.to_json("data").alias("data"), F.to_json("set").alias("set"), "files", "first_received_at")
        for log in LOG_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, frames)


def quarantined_files(spark: SparkSession, state_root: str) -> DataFrame:
    """The files set aside so far: path, body, reason and received_at."""
    return spark.read.schema("path string, body string, reason string, received_at timestamp").parquet(f"{state_root}/quarantine")
