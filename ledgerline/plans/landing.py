"""Jobs over a raw landing folder of change files: validate, parse, infer schemas, and the
file-to-file ledger job (JSON files in, one CSV out, bad files quarantined).

Where very many files land, spread them over several landing folders, each with the folders of the
logs in it, and give the jobs the list of them."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.ledger import account_ledger, export_ledger
from ledgerline.sources import files
from ledgerline.sources.inferred import read_inferred_logs
from ledgerline.sources.sinks import commit_run, new_run_id, read_parquet_output, run_path, write_parquet

FOLDERS_AT_ONCE = 4


def _inspected(spark: SparkSession, landing_root: str | Sequence[str], work_root: str, with_empty: bool = True) -> DataFrame:
    """Inspect every file once and keep the result as a written table (it is used twice).

    Spark's driver holds the names of all files that are read as one. Of several landing folders only
    ``FOLDERS_AT_ONCE`` are read at a time, so it needs memory for these alone.
    """
    folders = [landing_root] if isinstance(landing_root, str) else list(landing_root)
    root, run_id = f"{work_root}/inspected", new_run_id()

    def inspect(number: int) -> None:
        read = files.read_change_files(spark, folders[number], with_empty)
        files.inspect_files(read).write.parquet(f"{run_path(root, run_id)}/folder={number}")

    with ThreadPoolExecutor(FOLDERS_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(inspect), range(len(folders))))
    commit_run(spark, root, run_id, note="parquet")
    return read_parquet_output(spark, root).drop("folder")


def validate_change_files(spark: SparkSession, landing_root: str | Sequence[str], work_root: str) -> DataFrame:
    """Classify every file; files not 'ok' go to the quarantine table, 'ok' files to loading."""
    inspected = _inspected(spark, landing_root, work_root)
    write_parquet(files.quarantine(inspected, "i.status"), f"{work_root}/quarantine")
    write_parquet(
        inspected.where(F.col("i.status") == "ok").select("path", "body", "received_at"),
        f"{work_root}/accepted",
    )
    return files.validation(inspected)


def parse_change_files(spark: SparkSession, landing_root: str | Sequence[str], work_root: str) -> DataFrame:
    """One row per readable file and payload field; typed event tables are written per log."""
    inspected = _inspected(spark, landing_root, work_root, with_empty=False)
    for name, events in files.loadable_events(inspected).by_name().items():
        write_parquet(events, f"{work_root}/events/{name}")
    return files.parsed_fields(inspected)


def scan_inferred_schema(spark: SparkSession, landing_root: str) -> DataFrame:
    """Each log's schema inferred from the files themselves, as the union of fields seen."""
    return files.inferred_schema(files.inspect_files(files.read_change_files(spark, landing_root, with_empty=False)))


def ledger_job(
    spark: SparkSession, landing_root: str | Sequence[str], out_root: str, work_root: str
) -> DataFrame:
    """Read the three folders of change files, quarantine bad files, export the ledger as CSV."""
    inspected = _inspected(spark, landing_root, work_root)
    write_parquet(files.quarantine(inspected), f"{work_root}/quarantine")
    logs = files.loadable_events(inspected)
    return export_ledger(account_ledger(logs, with_type=True), out_root)


def event_fingerprint(body: Column) -> Column:
    """Hash of the event in a file's first JSON object; null if there is none.

    Files that say the same of id, op, ts, data and set have the same one: the order of fields, white
    space between them and other top-level fields don't count, and null is as good as absent.
    """
    event = F.from_json(body, "event variant", {"singleVariantColumn": "event"})["event"]
    part = lambda name: F.try_variant_get(event, F.lit(f"$.{name}"), "variant")

    def section(name: str) -> Column:
        fields = F.map_filter(F.try_variant_get(event, F.lit(f"$.{name}"), "map<string,variant>"), lambda _, x: ~F.is_variant_null(x))
        entries = F.transform(F.map_entries(fields), lambda x: F.struct(x["key"], F.to_json(x["value"])))
        return F.coalesce(F.to_json(F.array_sort(entries)), F.to_json(part(name)))

    content = F.struct(*[F.nullif(F.to_json(part(n)), F.lit("null")).alias(n) for n in ("id", "op", "ts")],
                       *[F.nullif(section(n), F.lit("null")).alias(n) for n in ("data", "set")])
    return F.when(F.schema_of_variant(event).startswith("OBJECT"), F.sha2(F.to_json(content), 256))


def redelivered_files(files: DataFrame) -> DataFrame:
    """Files (path, body, received_at) that deliver an event again: path, first_path and delay_ms.

    The first file of an event is the one that arrived earliest, then the one with the lesser path.
    Only the first is grouped, so an event that very many files carry stays spread out.
    """
    known = files.select("path", F.unix_millis("received_at").alias("ms"), "received_at", event_fingerprint(F.col("body")).alias("event"))
    known = known.where("event is not null").checkpoint()
    first = known.groupBy("event").agg(F.min(F.struct("received_at", "path", "ms")).alias("first"))
    return known.join(first, "event").where("path <> first.path").select(
        "path", F.col("first.path").alias("first_path"), (F.col("ms") - F.col("first.ms")).alias("delay_ms"))


def inferred_ledger(spark: SparkSession, landing_root: str) -> DataFrame:
    """The account ledger from raw change files whose fields and types are those found in the files.

    Fractions in amounts are kept, so the movements are doubles. Files that don't parse count for nothing.
    """
    ledger = account_ledger(read_inferred_logs(spark, landing_root))
    return ledger.withColumns({c: F.col(c).cast("double") for c in ("card_used_diff", "balance_diff")})
