"""Loading delivered source files with declared types and a quarantine for malformed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from leakaudit.sources import files
from leakaudit.sources.tables import MissingTableError, read_csv_text, table_path


def _raw_frame(spark: SparkSession, path: str, table: str, fmt: str) -> DataFrame:
    """The delivered rows before typing: parquet as stored, CSV with every field as text."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_csv_text(spark, path, SOURCE_SCHEMAS[table].names)


@dataclass
class LoadedTable:
    name: str
    loaded: DataFrame
    quarantined: DataFrame


def typed_with_quarantine(raw: DataFrame, table: str) -> LoadedTable:
    """Cast every field to its declared type; rows with a failed cast or no key go to quarantine.

    A field fails when it holds a value that cannot be read as its declared
    type (the cast gives NULL where the input was not NULL or empty); blanks
    alone are no number and no date.
    """
    schema = SOURCE_SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table} lacks declared columns {missing}")
    casts, problems = [], []
    for field in schema.fields:
        source = F.col(field.name)
        typed = source.try_cast(field.dataType)
        casts.append(typed.alias(field.name))
        if field.dataType != T.StringType():
            present = source.isNotNull() & (source.cast("string") != F.lit(""))
            problems.append(F.when(present & typed.isNull(), F.lit(f"bad {field.name}")))
    key = schema.fields[0].name
    problems.insert(0, F.when(F.col(key).isNull(), F.lit(f"missing {key}")))
    checked = raw.select(*casts, F.concat_ws("; ", *problems).alias("_problem"), F.to_json(F.struct(*raw.columns)).alias("_raw"))
    good = F.col("_problem") == F.lit("")
    loaded = checked.where(good).select(*[f.name for f in schema.fields])
    quarantined = checked.where(~good).select(
        F.lit(table).alias("table_name"), F.col("_raw").alias("raw_row"), F.col("_problem").alias("problem")
    )
    return LoadedTable(table, loaded, quarantined)


def load_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet", tables=SOURCE_TABLES) -> list[LoadedTable]:
    """Type every required table; fails when one is missing. The ledger is optional and not loaded here."""
    out = []
    for table in tables:
        path = table_path(source_dir, table, fmt)
        if not files.exists(spark, path):
            raise MissingTableError(f"required table {table} not found at {path}")
        out.append(typed_with_quarantine(_raw_frame(spark, path, table, fmt), table))
    return out
