"""Build small source tables by hand, with the declared schemas."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from leakaudit.schemas import SOURCE_SCHEMAS


def d(text: str) -> date:
    return date.fromisoformat(text)


def m(text: str) -> Decimal:
    return Decimal(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def tables(spark: SparkSession, **given: list[dict]) -> dict[str, DataFrame]:
    """All eleven tables; those not given are empty."""
    return {name: table(spark, name, given.get(name, [])) for name in SOURCE_SCHEMAS}
