"""Column helpers: the scalar building blocks of the audit.

All are plain ``Column -> Column`` expressions over built-in Spark functions,
so they stay inside whole-stage code generation. No Python UDF is involved.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from leakaudit.schemas import MONEY

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: date) -> Column:
    return F.lit(d)


def blank_to_null(c: ColumnLike) -> Column:
    """An exactly empty string becomes NULL; blanks and other text stay."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def flag_to_bool(c: ColumnLike) -> Column:
    """0/1 flag to boolean: 1 is true, 0 is false, anything else NULL."""
    c = col(c)
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def month_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Month boundaries crossed from start to end (31 Jan to 1 Feb is 1)."""
    start, end = col(start), col(end)
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def day_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Days from start to end, negative when end comes first."""
    return F.datediff(col(end), col(start))


def date_diff_unit(unit: str, start: ColumnLike, end: ColumnLike) -> Column:
    """Whole ``day`` or ``month`` boundaries crossed from start to end."""
    if unit == "day":
        return day_diff(start, end)
    if unit == "month":
        return month_diff(start, end)
    raise ValueError(f"unsupported unit {unit!r}")


def months_inclusive(start: ColumnLike, end: ColumnLike) -> Column:
    """Months from the start month through the end month, both counted."""
    return month_diff(start, end) + 1


def date_offset(d: ColumnLike, n: int, unit: str = "day", direction: str = "sub") -> Column:
    """Move a date by n days or months, forwards ('add') or backwards ('sub')."""
    d = col(d)
    step = n if direction == "add" else -n
    if unit == "day":
        return F.date_add(d, step)
    if unit == "month":
        return F.add_months(d, step)
    raise ValueError(f"unsupported unit {unit!r}")


def year_month(d: ColumnLike) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def month_start(d: ColumnLike) -> Column:
    return F.trunc(col(d), "month")


def to_money(c: ColumnLike) -> Column:
    """Round to cents, half away from zero, on exact decimals."""
    return F.round(col(c), 2).cast(MONEY)


def money_lit(value: Decimal | str | int) -> Column:
    return F.lit(Decimal(str(value))).cast(MONEY)


def unit_bucket(salt: str, key: ColumnLike) -> Column:
    """Reproducible bucket 0..9999 of an id: the first 8 hex digits of md5(salt:id), mod 10000.

    It depends only on the salt and the id, never on row order or partitioning,
    and DuckDB computes the same value, which makes sampling testable.
    """
    digest = F.md5(F.concat(F.lit(salt), F.lit(":"), col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10000


def rate_threshold(rate: float) -> int:
    """A rate r selects buckets below r x 10000."""
    return int(round(rate * 10000))


def sampled(salt: str, key: ColumnLike, rate: float) -> Column:
    return unit_bucket(salt, key) < rate_threshold(rate)


def prefixed_id(prefix: str, number: ColumnLike, width: int = 10) -> Column:
    """Prefix plus a zero-padded number; unlike lpad, never truncates."""
    return F.format_string(f"{prefix}%0{width}d", col(number).cast("bigint"))
