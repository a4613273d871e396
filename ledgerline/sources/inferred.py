"""Change events typed by what the raw files hold, without a declared schema.

Each file is read as one variant value. The schema of a log is then the union of all fields that
its files set, with types wide enough for every value: whole numbers and fractions together are
doubles, and a field of several kinds is text. It is worked out anew on each run, across all tasks,
so a new or changed field shows up by itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import FOLDER_LOGS, LOG_SCHEMAS, PRODUCTS
from ledgerline.sources.files import in_few_tasks
from ledgerline.sources.tables import Logs

SECTIONS = ("data", "set")
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """(event, received_at) of every file below ``folder`` whose first JSON value is an object.

    Only that object counts. Files that are empty or don't parse give no row, and neither does a
    folder that doesn't exist.
    """
    try:
        files = (
            spark.read.option("multiLine", True).option("recursiveFileLookup", True)
            .option("singleVariantColumn", "event").json(folder)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], "event variant, received_at timestamp")
    events = files.select("event", F.col("_metadata.file_modification_time").alias("received_at"))
    return in_few_tasks(events).where(F.schema_of_variant("event").startswith("OBJECT"))


def found_schema(events: DataFrame) -> T.StructType:
    """All fields of the events, nested ones included, each with a type that holds every value."""
    found = events.select(F.schema_of_variant_agg("event")).first()[0]
    schema = T.DataType.fromDDL(found.replace("OBJECT<", "STRUCT<")) if found.startswith("OBJECT<") else None
    return schema if isinstance(schema, T.StructType) else T.StructType()


def _read_as(found: T.DataType) -> str:
    if isinstance(found, T.LongType | T.BooleanType):
        return found.simpleString()
    return "double" if isinstance(found, T.DoubleType | T.FloatType | T.DecimalType) else "string"


def _path(*names: str) -> str:
    quoted = (f'["{n}"]' if "'" in n else f"['{n}']" for n in names)
    return "$" + "".join(quoted)


def amount(text: Column) -> Column:
    """The number that a text spells, as a double; null if it spells none."""
    return F.when(text.rlike(NUMBER), F.trim(text).cast("double"))


def typed_events(events: DataFrame, schema: T.StructType, log: str) -> DataFrame:
    """The events as a change log: id, op, ts, data, set and received_at.

    ``data`` and ``set`` have every field found in them, and those that the ledger needs even where
    no file sets them. Running totals are doubles; keys, ids and ``op`` are text.
    """
    get = lambda kind, *names: F.try_variant_get("event", F.lit(_path(*names)), kind)
    measures = {spec.measure for spec in PRODUCTS}
    declared = {f.name: f.dataType for f in LOG_SCHEMAS[log]["data"].dataType.fields}

    def section(name: str) -> Column:
        inside = schema[name].dataType if name in schema.names else None
        found = {f.name: f.dataType for f in inside.fields} if isinstance(inside, T.StructType) else {}
        if isinstance(inside, T.VariantType):  # not an object everywhere; take what can be had
            found = declared
        fields = []
        for field in dict.fromkeys([*declared, *found]):
            if field in measures:
                value = amount(get("string", name, field)) if field in found else F.lit(None).cast("double")
            elif field not in found:
                value = F.lit(None).cast("string")
            else:
                value = get("string" if field in declared and isinstance(declared[field], T.StringType) else _read_as(found[field]), name, field)
            fields.append(value.alias(field))
        return F.struct(*fields).alias(name)

    return events.select(
        get("string", "id").alias("id"), get("string", "op").alias("op"), get("long", "ts").alias("ts"), *map(section, SECTIONS), "received_at")


def read_inferred_logs(spark: SparkSession, landing_root: str) -> Logs:
    """The three logs below ``landing_root``, each with the fields and types that its files hold."""
    logs = {}
    for folder, log in FOLDER_LOGS.items():
        events = read_events(spark, f"{landing_root.rstrip('/')}/{folder}").checkpoint()  # used several times
        logs[log] = typed_events(events, found_schema(events), log).where("id is not null and ts is not null")
    return Logs(logs["account_events"], logs["card_events"], logs["savings_events"])
