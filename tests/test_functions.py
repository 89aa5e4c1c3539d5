"""Column helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from factory import d
from leakaudit.functions import blank_to_null, flag_to_bool, month_diff, unit_bucket, year_month


def test_bucket_check_values(spark):
    df = spark.createDataFrame([("stall", "O0000000001"), ("churn", "C0000000002")], "s string, id string")
    got = [r[0] for r in df.select(unit_bucket("stall", "id")).collect()]
    assert got[0] == 253
    got = [r[0] for r in df.select(unit_bucket("churn", "id")).collect()]
    assert got[1] == 2742


def test_month_diff_counts_boundaries(spark):
    df = spark.createDataFrame([(d("2026-01-31"), d("2026-02-01")), (d("2025-01-31"), d("2026-01-31"))], "a date, b date")
    assert [r[0] for r in df.select(month_diff("a", "b")).collect()] == [1, 12]


def test_blank_and_flags(spark):
    df = spark.createDataFrame([("", 1), (" ", 0), (None, 2)], "s string, f int")
    rows = df.select(blank_to_null("s"), flag_to_bool("f")).collect()
    assert [tuple(r) for r in rows] == [(None, True), (" ", False), (None, None)]


def test_year_month(spark):
    df = spark.createDataFrame([(d("2025-05-31"),)], "a date")
    assert df.select(year_month("a")).first()[0] == "2025-05"
    assert df.select(F.lit(1)).count() == 1


def test_date_diff_unit_and_inclusive_months(spark):
    from leakaudit.functions import date_diff_unit, months_inclusive

    df = spark.createDataFrame([(d("2026-01-31"), d("2026-03-01"))], "a date, b date")
    row = df.select(date_diff_unit("day", "a", "b"), date_diff_unit("month", "a", "b"), months_inclusive("a", "b")).first()
    assert tuple(row) == (29, 2, 3)


def test_map_export(spark):
    from decimal import Decimal

    from leakaudit.sources.exports import Value, map_export, read_amount

    # A made-up export with its own column names and text values, one of them unreadable and one missing.
    export = spark.createDataFrame([("P1 ", "1.250,10", "x"), ("P2", "12,5", "x"), (" ", "1,00", "x")], "code string, price string, junk string")
    mapped = map_export(export, "plans", [Value("code", "commission_plan_id"), Value("price", "floor_price", read_amount)])
    assert [tuple(r) for r in mapped.records.collect()] == [("P1", Decimal("1250.10"))]
    assert {(r.export_name, r.problem) for r in mapped.quarantined.collect()} == {("plans", "unreadable price"), ("plans", "missing code")}
