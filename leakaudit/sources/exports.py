"""Mapping a company's own exports to the canonical tables.

The exports hold text as people write it: dates as 31.05.2026, months as 05/2026, amounts as 1.234,50, and words for
states. Blanks around a value don't count, and an empty value is a missing one. A record with a value that can't be
read, or without one that it needs, also in its lists, goes to quarantine as a whole, with the reason: a half-read
deal or contract would only look like a leak.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.operators.reconcile import gathered
from leakaudit.schemas import MONEY, SOURCE_SCHEMAS

QUARANTINE = "export_name string, record string, problem string"


def text(value: Column) -> Column:
    """The text without blanks around it; an empty one is NULL."""
    return F.nullif(F.trim(value), F.lit(""))


def _iso_date(year: Column, month: Column, day: Column) -> Column:
    return F.concat_ws("-", year, month, day).try_cast("date")


def read_date(value: Column) -> Column:
    """DD.MM.YYYY, if there is such a day."""
    whole = value.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z")
    return F.when(whole, _iso_date(value.substr(7, 4), value.substr(4, 2), value.substr(1, 2)))


def read_month(value: Column) -> Column:
    """MM/YYYY as the first day of the month."""
    return F.when(value.rlike(r"^[0-9]{2}/[0-9]{4}\z"), _iso_date(value.substr(4, 4), value.substr(1, 2), F.lit("01")))


def read_amount(value: Column) -> Column:
    """Digits, plain or all grouped in threes by full stops, then a comma and two digits."""
    whole = value.rlike(r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}\z")
    return F.when(whole, F.translate(value, ",.", ".").try_cast(MONEY))


def read_word(value: Column, words: dict[str, object]) -> Column:
    """What one of the words stands for, whatever its case."""
    return reduce(lambda found, word: F.when(F.lower(value) == word, F.lit(words[word])).otherwise(found), words, F.lit(None))


@dataclass(frozen=True)
class Value:
    """One value of an export: its name there, the canonical column, and how its text is read."""

    source: str
    column: str
    read: Callable[[Column], Column] = lambda value: value
    required: bool = True

    def of(self, raw: Column) -> Column:
        return self.read(text(raw.cast("string"))).alias(self.column)

    def problem(self, raw: Column) -> Column:
        """Why the value can't be taken, or NULL."""
        found = text(raw.cast("string"))
        missing = F.when(found.isNull(), F.lit(f"missing {self.source}")) if self.required else F.lit(None).cast("string")
        return F.when(found.isNotNull() & self.read(found).isNull(), F.lit(f"unreadable {self.source}")).otherwise(missing)


@dataclass(frozen=True)
class ValueList:
    """A list of records within a record; a missing list is empty."""

    source: str
    column: str
    values: tuple[Value, ...]

    def of(self, raw: Column) -> Column:
        return F.coalesce(F.transform(raw, lambda item: F.struct(*[v.of(item[v.source]) for v in self.values])), F.array()).alias(self.column)

    def problem(self, raw: Column) -> Column:
        return F.get(F.filter(F.transform(raw, lambda item: F.coalesce(*[v.problem(item[v.source]) for v in self.values])), lambda p: p.isNotNull()), F.lit(0))


@dataclass
class MappedExport:
    records: DataFrame
    quarantined: DataFrame


def map_export(export: DataFrame, name: str, values: Iterable[Value | ValueList], keep: Iterable[str] = (), excused: Column | None = None, always: Iterable[str] = ()) -> MappedExport:
    """Read all values of an export; records with a problem are set apart with their name and reason.

    Columns in ``keep`` are taken as they are. Where ``excused`` holds, only the sources in ``always`` must be right.
    """
    values, always = list(values), set(always)
    problems = [v.problem(F.col(v.source)) if excused is None or v.source in always else F.when(~excused, v.problem(F.col(v.source))) for v in values]
    checked = export.withColumn("_problem", F.concat_ws("; ", F.array_distinct(F.array(*problems))))
    records = checked.where("_problem = ''").select(*keep, *[v.of(F.col(v.source)) for v in values])
    quarantined = checked.where("_problem <> ''").select(F.lit(name).alias("export_name"), F.to_json(F.struct(*export.columns)).alias("record"), F.col("_problem").alias("problem"))
    return MappedExport(records, quarantined)


_APPROVED = (Value("amount", "adjustment_amount", read_amount), Value("approved_on", "approved_date", read_date))
DEALS = (
    Value("deal_no", "opportunity_id"), Value("customer_no", "account_id"), Value("lead_ref", "lead_id", required=False), Value("seller", "rep_id"),
    Value("opened_on", "created_date", read_date), Value("closed_on", "close_date", read_date, required=False), Value("deal_value", "amount", read_amount, required=False),
    Value("outcome", "is_closed", partial(read_word, words={"won": 1, "lost": 1, "open": 0})), Value("outcome", "is_won", partial(read_word, words={"won": 1, "lost": 0, "open": 0})),
    ValueList("steps", "steps", (Value("step", "stage"), Value("since", "entered_at", read_date), Value("until", "exited_at", read_date, required=False))),
)
CONTRACTS = (
    Value("contract_no", "contract_id"), Value("deal_no", "opportunity_id"), Value("customer_no", "account_id"), Value("follows", "renewal_of", required=False),
    Value("valid_from", "start_date", read_date), Value("valid_to", "end_date", read_date), Value("months", "term_months", lambda value: value.try_cast("int")),
    Value("yearly_value", "acv", read_amount), Value("state", "status", partial(read_word, words={"running": "Active", "ended": "Churned", "extended": "Renewed"})),
    ValueList("credits", "credits", _APPROVED),
)
PAYOUTS = (
    Value("payout_no", "commission_id"), Value("deal_no", "opportunity_id"), Value("seller", "rep_id"), Value("contract_no", "contract_id", required=False),
    Value("paid_amount", "commission_amount", read_amount), Value("paid_on", "paid_date", read_date), ValueList("approvals", "approvals", _APPROVED),
)
BILLS = (
    Value("bill_no", "invoice_id"), Value("contract_no", "contract_id"), Value("customer_no", "account_id"),
    Value("issued_on", "invoice_date", read_date), Value("service_month", "period_month", read_month), Value("net_amount", "amount", read_amount),
)

#: An entry of the billing feed as it is kept: the invoice columns, its place in the feed, and whether it voids the bill.
BILL_CHANGES = T.StructType([*SOURCE_SCHEMAS["invoices"].fields, T.StructField("delivery_no", T.LongType()), T.StructField("is_void", T.BooleanType())])


def bill_changes(billing_export: DataFrame, keep: tuple[str, ...] = ()) -> MappedExport:
    """New, changed and voided bills; a void needs nothing but its bill's number. Columns in ``keep`` stay as they are."""
    action = Value("action", "is_void", partial(read_word, words={"new": False, "change": False, "void": True}))
    is_void = F.coalesce(action.of(F.col("action")), F.lit(False))
    mapped = map_export(billing_export, "billing_export", (action, *BILLS), keep=("delivery_no", *keep), excused=is_void, always=("action", "bill_no"))
    return MappedExport(mapped.records.select(*BILL_CHANGES.names, *keep), mapped.quarantined)


def remaining_bills(changes: DataFrame) -> DataFrame:
    """The invoices that are left when for each bill only the change delivered last counts."""
    last = changes.groupBy("invoice_id").agg(F.max(F.struct("delivery_no", *[c for c in BILL_CHANGES.names if c not in ("delivery_no", "invoice_id")])).alias("last"))
    return last.where(~F.col("last.is_void")).select(*[F.col("invoice_id") if c == "invoice_id" else F.col(f"last.{c}") for c in SOURCE_SCHEMAS["invoices"].names])


def revenue_restatements(billing_export: DataFrame) -> DataFrame:
    """Billed revenue of each month as each later month end knew it: late, changed and voided bills restate it.

    A change counts from the month end after its arrival until that of a change delivered later. Both ends are
    summed up by month first, so the months since are filled in over few rows.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int")), "month")
    last = billing_export.agg(F.max(month)).first()[0]
    later = Window.partitionBy("invoice_id").orderBy(F.col("delivery_no").desc()).rowsBetween(Window.unboundedPreceding, -1)
    known = bill_changes(billing_export, keep=("arrived_at",)).records.withColumn("known", month).withColumn("replaced", F.min("known").over(later))
    counted = known.where(~F.col("is_void") & (F.col("replaced").isNull() | (F.col("replaced") > F.col("known"))))
    steps = F.array(F.struct(F.col("known").alias("month"), F.lit(1).alias("n")), F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("n")))
    changes = counted.select("period_month", "amount", F.explode(steps).alias("step")).where("step.month IS NOT NULL")
    by_month = changes.groupBy("period_month", "step.month").agg(F.sum("step.n").alias("n"), F.sum(F.col("amount") * F.col("step.n")).alias("amount"))
    since = F.explode(F.sequence("month", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    return (
        by_month.select("period_month", "n", "amount", since.alias("month")).groupBy(F.last_day("month").alias("reported_on"), "period_month")
        .agg(F.sum("n").cast("bigint").alias("bill_count"), F.sum("amount").cast(MONEY).alias("billed_amount")).where("bill_count > 0")
    )


def _listed(records: DataFrame, key: str, items: str, id_column: str, table: str) -> DataFrame:
    """The items of all records' lists as rows of a table, numbered within their record."""
    rows = records.select(key, F.posexplode(items).alias("_nth", "_item")).select(F.concat_ws("-", key, F.col("_nth") + 1).alias(id_column), key, "_item.*")
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[table].fields])


def map_company(deal_export: DataFrame, contract_export: DataFrame, billing_export: DataFrame, payout_export: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The canonical tables of a company's four exports, and all records in quarantine.

    What the exports don't say, such as who approved a credit, is NULL. A deal's stage is its latest step.
    """
    deals, contracts, payouts = map_export(deal_export, "deal_export", DEALS), map_export(contract_export, "contract_export", CONTRACTS), map_export(payout_export, "payout_export", PAYOUTS)
    bills = bill_changes(billing_export)
    latest = F.array_max(F.transform("steps", lambda s: F.struct(s["exited_at"].isNull(), s["entered_at"], s["stage"].alias("stage"))))["stage"]
    tables = {
        "opportunities": deals.records.withColumn("stage", latest).select(*SOURCE_SCHEMAS["opportunities"].names),
        "opportunity_stage_history": _listed(deals.records, "opportunity_id", "steps", "history_id", "opportunity_stage_history"),
        "contracts": contracts.records.select(*SOURCE_SCHEMAS["contracts"].names),
        "billing_adjustments": _listed(contracts.records, "contract_id", "credits", "adjustment_id", "billing_adjustments"),
        "commissions": payouts.records.select(*SOURCE_SCHEMAS["commissions"].names),
        "commission_adjustments": _listed(payouts.records, "commission_id", "approvals", "adjustment_id", "commission_adjustments"),
        "invoices": remaining_bills(gathered(bills.records, "invoice_id", counted=billing_export)),
    }
    return tables, reduce(DataFrame.unionAll, [m.quarantined for m in (deals, contracts, bills, payouts)])
