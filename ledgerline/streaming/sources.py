"""Reading change logs as streams from folders that new Parquet files arrive in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import LOG_SCHEMAS
from ledgerline.sources.tables import Logs

PAYLOAD_COLUMNS = {
    "account_events": ("a_data", "a_set"),
    "card_events": ("c_data", "c_set"),
    "savings_events": ("s_data", "s_set"),
}


def read_log_stream(
    spark: SparkSession, folder: str, log: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of one log; files are taken in arrival (modification) order."""
    reader = (
        spark.readStream.schema(LOG_SCHEMAS[log])
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def union_logs(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of all logs: log, id, op, ts, received_at and a payload pair per log."""
    frames = []
    for log, df in streams.items():
        cols = [F.lit(log).alias("log"), "id", "op", "ts", "received_at"]
        for other, (d, s) in PAYLOAD_COLUMNS.items():
            dtype = LOG_SCHEMAS[other]["data"].dataType
            if other == log:
                cols += [F.col("data").alias(d), F.col("set").alias(s)]
            else:
                cols += [F.lit(None).cast(dtype).alias(d), F.lit(None).cast(dtype).alias(s)]
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_logs(batch: DataFrame) -> Logs:
    """The three logs of one micro-batch of ``union_logs`` rows."""
    frames = {}
    for log, (d, s) in PAYLOAD_COLUMNS.items():
        frames[log] = batch.where(F.col("log") == log).select(
            "id", "op", "ts", F.col(d).alias("data"), F.col(s).alias("set"), "received_at"
        )
    return Logs(frames["account_events"], frames["card_events"], frames["savings_events"])
