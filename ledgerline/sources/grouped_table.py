"""An append-only table in which each committed run replaces whole groups of rows.

Used for upserts without a transactional table format: a current-state table keyed by id
(a group is one id), a ledger kept per product (a group is all rows of one product), daily
totals (a group is one day). A run writes the complete new rows of every group it touches,
plus a tombstone row for a group that becomes empty, into ``runs/run={run_id}`` and then
appends a commit record. The current view takes, for every group, the rows of the latest
committed run that touched it (merge on read).

Runs are never rewritten or deleted: a run that fails before its commit is invisible, and a
retried batch writes a new run with the same content. A run marked as a snapshot holds every
group, so readers skip all runs before the latest snapshot; ``compact`` writes one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.sinks import commit_run, commits, new_run_id, run_path

TOMBSTONE = "_tombstone"
SNAPSHOT = "snapshot"


def write_groups(
    rows: DataFrame,
    root: str,
    group_cols: Sequence[str],
    empty_groups: DataFrame | None = None,
    snapshot: bool = False,
    note: str | None = None,
    run_id: str | None = None,
) -> str:
    """Replace the groups present in ``rows`` (and the ``empty_groups``) with a new run."""
    spark = rows.sparkSession
    run_id = run_id or new_run_id()
    data = rows.withColumn(TOMBSTONE, F.lit(False))
    if empty_groups is not None:
        filler = empty_groups.select(*group_cols)
        for name, dtype in rows.dtypes:
            if name not in group_cols:
                filler = filler.withColumn(name, F.lit(None).cast(dtype))
        data = data.unionByName(filler.withColumn(TOMBSTONE, F.lit(True)))
    data.write.parquet(run_path(root, run_id))
    tag = SNAPSHOT if snapshot else (note or "groups")
    commit_run(spark, root, run_id, note=tag)
    return run_id


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Committed run ids at or after the latest snapshot."""
    c = commits(spark, root)
    last_snapshot = c.where(F.col("note") == SNAPSHOT).select(F.max("run_id")).scalar()
    return (
        c.where(last_snapshot.isNull() | (F.col("run_id") >= last_snapshot))
        .select("run_id")
        .distinct()
    )


def read_current(
    spark: SparkSession, root: str, group_cols: Sequence[str], schema
) -> DataFrame:
    """The current rows: per group, those of the latest committed run that touched it.

    ``schema`` is the rows' schema (a DDL string or StructType) without the bookkeeping columns.
    The committed-run list is broadcast: it has one row per run since the latest snapshot.
    """
    from pyspark.sql import types as T

    struct = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    full = T.StructType(
        list(struct.fields)
        + [T.StructField(TOMBSTONE, T.BooleanType()), T.StructField("run", T.StringType())]
    )
    base = f"{root.rstrip('/')}/runs"
    data = spark.read.schema(full).option("basePath", base).parquet(base)
    runs = committed_runs(spark, root)
    live = data.join(F.broadcast(runs), data["run"] == runs["run_id"], "left_semi")
    latest = live.groupBy(*group_cols).agg(F.max("run").alias("run"))
    return (
        live.join(latest, [*group_cols, "run"], "left_semi")
        .where(~F.col(TOMBSTONE))
        .drop(TOMBSTONE, "run")
    )


def compact(spark: SparkSession, root: str, group_cols: Sequence[str], schema) -> str:
    """Write the current view as a snapshot run, so later reads skip the older runs."""
    current = read_current(spark, root, group_cols, schema)
    return write_groups(current, root, group_cols, snapshot=True)


def commits_of(spark: SparkSession, root: str) -> DataFrame:
    """The commit records of a grouped table (run_id, committed_at_ms, note)."""
    return commits(spark, root)


def read_all(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every committed row of every run, superseded versions and tombstones included."""
    from pyspark.sql import types as T

    struct = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    full = T.StructType(
        list(struct.fields)
        + [T.StructField(TOMBSTONE, T.BooleanType()), T.StructField("run", T.StringType())]
    )
    base = f"{root.rstrip('/')}/runs"
    data = spark.read.schema(full).option("basePath", base).parquet(base)
    runs = commits(spark, root).select("run_id").distinct()
    return data.join(F.broadcast(runs), data["run"] == runs["run_id"], "left_semi").where(
        ~F.col(TOMBSTONE)
    ).drop(TOMBSTONE, "run")
