"""Writing job outputs so that a rerun replaces the previous result without deleting it.

Every run writes into a new folder ``{root}/runs/run={run_id}/`` and, only after its files are
complete, appends one commit record to ``{root}/_commits``. Readers take the latest committed
run (or, for partitioned outputs, the latest committed run per partition). A run that dies
half-way (lost executors, a killed driver) leaves an uncommitted folder that no reader sees, and
nothing the library did not write in the same run is ever removed.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at_ms", T.LongType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
        T.StructField("note", T.StringType()),
    ]
)

# Every text value comes back as it was: outer blanks, quotes (doubled), line breaks and '' (quoted) included.
CSV_OPTIONS = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "nullValue": None, "emptyValue": '""',
}


def new_run_id() -> str:
    """Sortable, unique run id: nanosecond clock then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/run={run_id}"


def commit_run(
    spark: SparkSession,
    root: str,
    run_id: str,
    partitions: list[str] | None = None,
    note: str | None = None,
) -> None:
    """Append the commit record of a finished run (one small file; never rewrites others)."""
    rec = spark.createDataFrame(
        [(run_id, int(time.time() * 1000), partitions, note)], COMMIT_SCHEMA
    )
    rec.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_commits")


def commits(spark: SparkSession, root: str) -> DataFrame:
    """All commit records under ``root``; empty if nothing was committed yet."""
    path = f"{root.rstrip('/')}/_commits"
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(path)
    except Exception as exc:  # a missing folder means no commits
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Id of the latest committed run (a one-row aggregate over the small commit log)."""
    row = commits(spark, root).agg(F.max("run_id").alias("r")).first()
    return row["r"] if row else None


def write_csv(
    df: DataFrame, root: str, single_file: bool = True, run_id: str | None = None
) -> str:
    """Write ``df`` as CSV with a header into a new run folder and commit it; returns the folder.

    ``single_file`` writes one part file. The (already sorted) frame is checkpointed first, so
    its range sort runs in parallel; the single writer then only streams the sorted partitions
    in order (``coalesce(1)`` keeps their order) instead of doing the whole sort in one task.
    Without it, the part files are written in parallel and their names follow the sort order.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    path = run_path(root, run_id)
    out = df.checkpoint(eager=True).coalesce(1) if single_file else df
    out.write.options(**CSV_OPTIONS).csv(path)
    commit_run(spark, root, run_id, note="csv")
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV files written with ``CSV_OPTIONS``.

    Large files are read by many tasks. Only where a value holds a line break, which shows in a line that
    leaves a quote open, does one task read a whole file. So it does for blank lines, which may be values.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not spark.read.text(path).where((quotes % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]*$")).isEmpty()
    return spark.read.schema(schema).options(**CSV_OPTIONS | {"emptyValue": "", "multiLine": broken}).csv(path)


def read_csv_output(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The latest committed CSV output under ``root``."""
    run_id = latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed output under {root}")
    return read_csv(spark, run_path(root, run_id), schema)


def write_parquet(df: DataFrame, root: str, run_id: str | None = None) -> str:
    """Write ``df`` as Parquet into a new run folder and commit it; returns the folder."""
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    path = run_path(root, run_id)
    df.write.parquet(path)
    commit_run(spark, root, run_id, note="parquet")
    return path


def read_parquet_output(spark: SparkSession, root: str) -> DataFrame:
    run_id = latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed output under {root}")
    return spark.read.parquet(run_path(root, run_id))


def write_partitions(
    df: DataFrame,
    root: str,
    partition_col: str,
    partitions: list[str],
    run_id: str | None = None,
    note: str | None = None,
) -> str:
    """Write the rows of the listed partitions as a new run and commit it.

    ``partitions`` are the text values of ``partition_col`` that this run owns; a partition
    listed but holding no rows becomes empty in the current view.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    path = run_path(root, run_id)
    df.write.partitionBy(partition_col).parquet(path)
    commit_run(spark, root, run_id, partitions=partitions, note=note)
    return path


def read_partitions(
    spark: SparkSession, root: str, schema: T.StructType, partition_col: str
) -> DataFrame:
    """Current view of a partitioned output: each partition from its latest committed run.

    ``schema`` lists the data columns and ``partition_col`` (its type drives partition
    discovery). Runs and partitions that are not current are pruned from the scan.
    """
    current = (
        commits(spark, root)
        .select("run_id", F.explode("partitions").alias("_part"))
        .groupBy("_part")
        .agg(F.max("run_id").alias("run_id"))
    )
    full = T.StructType(list(schema.fields) + [T.StructField("run", T.StringType())])
    data = spark.read.schema(full).option("basePath", f"{root.rstrip('/')}/runs").parquet(
        f"{root.rstrip('/')}/runs"
    )
    keep = data.join(
        F.broadcast(current),
        (data["run"] == current["run_id"])
        & (data[partition_col].cast("string") == current["_part"]),
        "left_semi",
    )
    return keep.drop("run")


def _hadoop(spark: SparkSession, path: str):
    """Hadoop's classes, and its handle on the file system that holds ``path``."""
    fs = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return fs, fs.FileContext.getFileContext(fs.Path(path).toUri(), conf)


def path_depth(spark: SparkSession, path: str) -> int:
    """Number of names in the full path, the root's own folder being 1."""
    fs, context = _hadoop(spark, path)
    return context.makeQualified(fs.Path(path)).depth()


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the data files that a writer left directly in ``folder``."""
    fs, context = _hadoop(spark, folder)
    found = context.util().listStatus(fs.Path(folder))
    return [s.getPath().toString() for s in found if s.getPath().getName().startswith("part-")]


def replace_file(spark: SparkSession, new: str, target: str) -> None:
    """Moves the file ``new`` to ``target`` in one step. Readers see the old content or the new."""
    fs, context = _hadoop(spark, target)
    mode = getattr(fs, "Options$Rename")
    modes = spark.sparkContext._gateway.new_array(mode, 1)
    modes[0] = mode.OVERWRITE
    context.rename(fs.Path(new), fs.Path(target), modes)


def staging_folder(folder: str) -> str:
    """A new folder inside ``folder`` that readers of ``folder`` skip."""
    return f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"


def drop_staging(spark: SparkSession, staging: str) -> None:
    """Removes a folder that this run got from ``staging_folder``."""
    fs, context = _hadoop(spark, staging)
    context.delete(fs.Path(staging), True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def open_files(spark: SparkSession, number: int = 8):
    """Lets a task that writes several partitions keep so many files open at once.

    It then writes rows as they come. Otherwise it would first sort all of its rows, in memory.
    """
    with _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(number)):
        yield


@contextmanager
def small_tasks(spark: SparkSession, size: str = "16m"):
    """Lets a task that runs meanwhile take only so many bytes of shuffled rows.

    Change events shrink well on their way. Sorted in memory, they take some forty times as much.
    """
    with _setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", size):
        yield


def write_numbered_files(rows: DataFrame, number: str, targets: list[str], folder: str) -> None:
    """Writes the rows numbered n as the one Parquet file ``targets[n]`` in ``folder``, in place of what is there.

    All files are written before the first takes its place, so ``rows`` may come from the files they
    replace. A target without rows becomes an empty table.
    """
    spark, staging = rows.sparkSession, staging_folder(folder)
    with open_files(spark):
        rows.repartition(len(targets), number).write.option("maxRecordsPerFile", 0).partitionBy(number).parquet(staging)
    fs, context = _hadoop(spark, staging)
    for n, target in enumerate(targets):
        new = f"{staging}/{number}={n}"
        if not context.util().exists(fs.Path(new)):
            rows.drop(number).limit(0).coalesce(1).write.parquet(new)
        replace_file(spark, part_files(spark, new)[0], target)
    drop_staging(spark, staging)


def publish_csv(df: DataFrame, folder: str, name: str) -> str:
    """Writes ``df`` as the single CSV file ``name`` in ``folder``, in place of the one before; returns its path.

    For programs that know only the folder. The file is written beside it first and then takes its
    place in one step, so a run that fails leaves the last one as it was. Rows keep their order.
    """
    spark, staging = df.sparkSession, staging_folder(folder)
    df.checkpoint(eager=True).coalesce(1).write.options(**CSV_OPTIONS).csv(staging)
    target = f"{folder.rstrip('/')}/{name}"
    replace_file(spark, part_files(spark, staging)[0], target)
    drop_staging(spark, staging)
    return target
