"""Personal data: masked copies of the change logs, and erasing customers from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.links import product_owners
from ledgerline.plans.quality import payload_json
from ledgerline.schemas import PRODUCTS
from ledgerline.sources.sinks import write_numbered_files
from ledgerline.sources.tables import Logs

CLEAR_FIELDS = frozenset({"op", "status"})  # text that says nothing about a person


def log_payloads(logs: Logs) -> DataFrame:
    """All rows of the three logs in one frame: log, id, op, ts, payload (compact JSON) and received_at."""
    frames = [
        df.select(F.lit(name).alias("log"), "id", "op", "ts", payload_json().alias("payload"), "received_at")
        for name, df in logs.by_name().items()
    ]
    return reduce(DataFrame.unionByName, frames)


# --- masking ---------------------------------------------------------------------------------


def _masked(value: Column, kind: T.DataType, secret: str) -> Column:
    if isinstance(kind, T.StringType):
        token = F.sha2(F.concat(F.lit(secret), value), 256)
        return F.when(value == "", value).otherwise(token)
    if isinstance(kind, T.StructType):
        fields = [(value[f.name] if f.name in CLEAR_FIELDS else _masked(value[f.name], f.dataType, secret)).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _masked(x, kind.elementType, secret))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, x: _masked(x, kind.valueType, secret))
    return value


def pseudonymised(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with every text in it replaced by a token, however deeply it is nested.

    The token is the SHA-256 of ``secret`` and the value, so equal values get equal tokens in every
    table and run, and joins still work. Nulls, '' and the fields in ``CLEAR_FIELDS`` stay, and so
    does everything that isn't text. Keys of maps are names and stay too.
    """
    return df.select(*[
        (F.col(f.name) if f.name in CLEAR_FIELDS else _masked(F.col(f.name), f.dataType, secret)).alias(f.name) for f in df.schema.fields
    ])


# --- erasure ---------------------------------------------------------------------------------


def products_only_of(logs: Logs, accounts: DataFrame) -> DataFrame:
    """(log, id) of the products that ``accounts`` (id) own and nobody else does."""
    frames = []
    for spec in PRODUCTS:
        owners = product_owners(logs.accounts, logs.product(spec), spec)
        listed = accounts.select(F.col("id").alias("accountId"), F.lit(True).alias("_listed"))
        alone = owners.join(listed, "accountId", "left").groupBy("bank_acc_id").agg(F.every(F.coalesce("_listed", F.lit(False))).alias("_all"))
        frames.append(alone.where("_all").select(F.lit(spec.log).alias("log"), F.col("bank_acc_id").alias("id")))
    return reduce(DataFrame.unionByName, frames)


def erase_rows(spark: SparkSession, table: str, key: str, gone: DataFrame) -> int:
    """Removes the rows of a stored Parquet table whose ``key`` is in ``gone`` (a column of that name).

    Only files that hold such rows are rewritten, each in place of its old content. Returns their
    number. A table that doesn't exist has nothing to erase. The driver lists the files concerned.
    """
    source = F.col("_metadata.file_path")
    try:
        stored = spark.read.parquet(table)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return 0
    gone = gone.select(key).distinct()
    hit = stored.select(key, source.alias("_file")).join(gone, key, "left_semi").select("_file").distinct()
    files = sorted(r["_file"] for r in hit.collect())
    if not files:
        return 0
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(files)), "_n int, _of string"))
    rest = spark.read.schema(stored.schema).parquet(*files).select("*", source.alias("_file")).join(gone, key, "left_anti")
    write_numbered_files(rest.join(numbers, F.col("_file") == F.col("_of")).drop("_file", "_of"), "_n", files, table)
    return len(files)


def erase_accounts(spark: SparkSession, logs: dict[str, str], ledger: str, accounts: list[str]) -> int:
    """Erases ``accounts`` (record ids) from the stored logs and the stored ledger; returns the number of files rewritten.

    ``logs`` maps each log's name to its folder. With an account go the products that no other
    account owns. The account log comes last, since it says who owns what: a run that dies half-way
    is finished by the next. Unknown ids erase nothing, and erasing twice changes nothing.
    """
    listed = spark.createDataFrame([(a,) for a in accounts], "id string")
    read = {name: spark.read.parquet(folder) for name, folder in logs.items()}
    stored = Logs(read["account_events"], read["card_events"], read["savings_events"])
    products = products_only_of(stored, listed).checkpoint()
    done = erase_rows(spark, ledger, "accountId", listed.withColumnRenamed("id", "accountId"))
    for spec in PRODUCTS:
        done += erase_rows(spark, logs[spec.log], "id", products.where(F.col("log") == spec.log))
    return done + erase_rows(spark, logs["account_events"], "id", listed)
