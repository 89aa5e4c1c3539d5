"""Staging: the raw tables in their canonical shape.

Staging keeps every row and every column in order. It only turns an exactly
empty lead link, predecessor link or commission contract link into NULL, and
the 0/1 deal flags into booleans. Text is never trimmed or recased, so the
quality checks still see what the source systems delivered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from leakaudit.functions import blank_to_null, flag_to_bool
from leakaudit.schemas import SOURCE_SCHEMAS, columns


def _project(df: DataFrame, table: str) -> DataFrame:
    return df.select(*columns(table))


def stage_commission_plans(raw: DataFrame) -> DataFrame:
    return _project(raw, "commission_plans")


def stage_reps(raw: DataFrame) -> DataFrame:
    return _project(raw, "reps")


def stage_accounts(raw: DataFrame) -> DataFrame:
    return _project(raw, "accounts")


def stage_leads(raw: DataFrame) -> DataFrame:
    return _project(raw, "leads")


def stage_opportunities(raw: DataFrame) -> DataFrame:
    return raw.select(
        "opportunity_id", "account_id", blank_to_null("lead_id").alias("lead_id"), "rep_id",
        "created_date", "close_date", "stage", "amount",
        flag_to_bool("is_closed").alias("is_closed"), flag_to_bool("is_won").alias("is_won"),
    )


def stage_opportunity_stage_history(raw: DataFrame) -> DataFrame:
    return _project(raw, "opportunity_stage_history")


def stage_contracts(raw: DataFrame) -> DataFrame:
    return raw.select(
        "contract_id", "opportunity_id", "account_id", blank_to_null("renewal_of").alias("renewal_of"),
        "start_date", "end_date", "term_months", "acv", "status",
    )


def stage_invoices(raw: DataFrame) -> DataFrame:
    return _project(raw, "invoices")


def stage_commissions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "commission_id", "opportunity_id", "rep_id", blank_to_null("contract_id").alias("contract_id"),
        "commission_amount", "paid_date",
    )


def stage_commission_adjustments(raw: DataFrame) -> DataFrame:
    return _project(raw, "commission_adjustments")


def stage_billing_adjustments(raw: DataFrame) -> DataFrame:
    return _project(raw, "billing_adjustments")


STAGERS = {
    "commission_plans": stage_commission_plans,
    "reps": stage_reps,
    "accounts": stage_accounts,
    "leads": stage_leads,
    "opportunities": stage_opportunities,
    "opportunity_stage_history": stage_opportunity_stage_history,
    "contracts": stage_contracts,
    "invoices": stage_invoices,
    "commissions": stage_commissions,
    "commission_adjustments": stage_commission_adjustments,
    "billing_adjustments": stage_billing_adjustments,
}
assert set(STAGERS) == set(SOURCE_SCHEMAS)


class StagedTables(Mapping):
    """Staged view of a mapping of raw tables, each staged on first use."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = STAGERS[name](self.raw[name])
        return self._frames[name]

    def __iter__(self):
        return iter(STAGERS)

    def __len__(self) -> int:
        return len(STAGERS)
