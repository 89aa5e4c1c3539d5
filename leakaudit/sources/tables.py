"""Reading and writing the canonical source tables.

Each table is read with its declared schema. Parquet is the default storage;
CSV with a header is the exchange format companies map their exports to.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.schemas import LEDGER_SCHEMA, LEDGER_TABLE, SOURCE_SCHEMAS, SOURCE_TABLES
from leakaudit.sources import files


class MissingTableError(FileNotFoundError):
    """A required source table is absent."""


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv"}[fmt]
    return f"{source_dir.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table with its declared column names and types."""
    schema = LEDGER_SCHEMA if name == LEDGER_TABLE else SOURCE_SCHEMAS[name]
    path = table_path(source_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return read_csv(spark, path, schema)


#: What stands for a quoted empty text while a file is read; an empty field without quotes is NULL.
_EMPTY = "\x00"


def read_csv_text(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """A CSV file or folder of files with a header, every field as the text it holds.

    Quotes within a value are doubled. Values may hold commas, line breaks and blanks at their ends. Because of
    the line breaks a file is read by one task, so large tables should come as several files.
    """
    text = T.StructType([T.StructField(name, T.StringType(), True) for name in names])
    raw = (
        spark.read.schema(text)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", _EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*[F.when(F.col(n) == _EMPTY, F.lit("")).otherwise(F.col(n)).alias(n) for n in names])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV table with its declared types; a value of another type stops the job."""

    def typed(field: T.StructField) -> Column:
        if field.dataType == T.StringType():
            return F.col(field.name)
        given = F.nullif(field.name, F.lit(""))
        value = given.try_cast(field.dataType)
        unreadable = F.raise_error(F.concat(F.lit(f"unreadable {field.name}: "), given))
        return F.when(given.isNotNull() & value.isNull(), unreadable).otherwise(value).alias(field.name)

    return read_csv_text(spark, path, schema.names).select(*[typed(field) for field in schema.fields])


#: Rows of one CSV file, about 100 MB: a file is read by one task.
CSV_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header in the frame's column order, which ``read_csv`` reads back exactly.

    A task with many rows writes several files. NULL is an empty field and an empty text a pair of quotes. Quotes are doubled, as most programs expect.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("maxRecordsPerFile", CSV_ROWS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


class SourceTables(Mapping):
    """The source tables of one folder, each read on first use.

    ``ground_truth_leaks`` is optional: ``ledger`` is None when it is absent.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark, self.source_dir, self.fmt = spark, source_dir, fmt
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            path = table_path(self.source_dir, name, self.fmt)
            if not files.exists(self.spark, path):
                raise MissingTableError(f"required table {name} not found at {path}")
            self._frames[name] = read_table(self.spark, self.source_dir, name, self.fmt)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    @property
    def ledger(self) -> DataFrame | None:
        path = table_path(self.source_dir, LEDGER_TABLE, self.fmt)
        if not files.exists(self.spark, path):
            return None
        return read_table(self.spark, self.source_dir, LEDGER_TABLE, self.fmt)


class PathTables(Mapping):
    """Source tables read from an explicit parquet path per table, each on first use."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        self.spark, self.paths = spark, dict(paths)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = LEDGER_SCHEMA if name == LEDGER_TABLE else SOURCE_SCHEMAS[name]
            self._frames[name] = self.spark.read.schema(schema).parquet(self.paths[name])
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(n for n in SOURCE_TABLES if n in self.paths)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def empty_like(df: DataFrame) -> DataFrame:
    """An empty frame with df's schema, as a plan that reads nothing."""
    return df.where(F.lit(False))
