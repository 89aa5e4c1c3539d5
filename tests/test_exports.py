"""A company's own exports: how text is read, what goes to quarantine, and the billing feed (made-up records)."""

from __future__ import annotations

import random
import time
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from leakaudit.sources import exports as X
from leakaudit.streaming import billing

READ = {
    X.read_date: {"31.05.2026": date(2026, 5, 31), "31.02.2026": None, "2026-05-31": None, "1.5.2026": None, "29.02.2024": date(2024, 2, 29), "31.05.2026\n": None},
    X.read_month: {"05/2026": date(2026, 5, 1), "13/2026": None, "00/2026": None, "5/2026": None},
    X.read_amount: {
        "1.234,50": Decimal("1234.50"), "1234,50": Decimal("1234.50"), "-0,05": Decimal("-0.05"), "12,5": None, "1.23,00": None, "1234.567,00": None, "1.234.567,00": Decimal("1234567.00"),
        "1,250.00": None, "n/a": None, "9999999999999999,99": Decimal("9999999999999999.99"), "10000000000000000,00": None, ",50": None, "+1,00": None, "٣,00": None,
    },
}


@pytest.mark.parametrize("read", READ)
def test_reading_text(spark, read):
    frame = spark.createDataFrame([(text,) for text in READ[read]], "text string")
    assert {r.text: r.value for r in frame.select("text", read(F.col("text")).alias("value")).collect()} == READ[read]


def _exports(spark):
    deal = lambda no, value="1.000,00", outcome="won", steps=(("Proposal", "01.01.2026", None),): (no, "K1", None, "R1", "01.01.2026", None, value, outcome, steps)
    deals = [deal(" D1 "), deal("D2", "12,5"), deal("D3", None, " OPEN", None), deal("D4", steps=(("Proposal", "x", None),)), deal("D5", outcome="maybe"), deal(None), deal("D6", steps=((None, "01.01.2026", None),))]
    contracts = [("C1", "D1", "K1", "", "01.01.2026", "01.01.2027", 12, "1.200,00", "Running ", [("5,00", "01.02.2026"), ("6,00", "01.03.2026")]), ("C2", "D1", "K1", None, "01.01.2026", "01.01.2027", None, "1,00", "ended", None), ("C3", "D1", "K1", None, "01.01.2026", "01.01.2027", 12, "1,00", "ended", [("5,00", None)])]
    bills = [(1, "new", "B1", "C1", "K1", "05.01.2026", "01/2026", "100,00")]
    payouts = [("P1", "D1", "R1", None, "10,00", "01.02.2026", [("1,00", "01.02.2026")]), ("P2", "D1", "R1", None, "10,00", None, [])]
    return (
        spark.createDataFrame(deals, "deal_no string, customer_no string, lead_ref string, seller string, opened_on string, closed_on string, deal_value string, outcome string, steps array<struct<step:string,since:string,until:string>>"),
        spark.createDataFrame(contracts, "contract_no string, deal_no string, customer_no string, follows string, valid_from string, valid_to string, months long, yearly_value string, state string, credits array<struct<amount:string,approved_on:string>>"),
        _feed(spark, bills),
        spark.createDataFrame(payouts, "payout_no string, deal_no string, seller string, contract_no string, paid_amount string, paid_on string, approvals array<struct<amount:string,approved_on:string>>"),
    )


def _feed(spark, rows):
    return spark.createDataFrame([(r[0], None, None, *r[1:]) for r in rows], billing.BILLING_EXPORT)


def test_records_are_mapped_or_quarantined_whole(spark):
    tables, quarantined = X.map_company(*_exports(spark))
    ids = lambda name, column: sorted(r[0] for r in tables[name].select(column).collect())
    assert ids("opportunities", "opportunity_id") == ["D1", "D3"] and ids("opportunity_stage_history", "opportunity_id") == ["D1"]
    assert ids("contracts", "status") == ["Active"] and ids("billing_adjustments", "adjustment_id") == ["C1-1", "C1-2"]
    assert ids("commissions", "commission_id") == ["P1"] and ids("commission_adjustments", "adjustment_amount") == [Decimal("1.00")]
    assert ids("invoices", "period_month") == [date(2026, 1, 1)]
    assert sorted((r.export_name, r.problem) for r in quarantined.collect()) == [
        ("contract_export", "missing approved_on"), ("contract_export", "missing months"), ("deal_export", "missing deal_no"), ("deal_export", "missing step"),
        ("deal_export", "unreadable deal_value"), ("deal_export", "unreadable outcome"), ("deal_export", "unreadable since"), ("payout_export", "missing paid_on"),
    ]


BILLS = [
    (1, "new", "B1", "C1", "K1", "05.01.2026", "01/2026", "100,00"), (2, "New ", "B2", "C1", "K1", "05.02.2026", "02/2026", "100,00"), (3, "change", " B1", "C1", "K1", "06.01.2026", "01/2026", "90,00"),
    (4, "VOID", "B2", None, None, None, None, "?"), (5, "change", "B1", "C1", "K1", "06.01.2026", "01/2026", "n/a"), (6, "delete", "B1", "C1", "K1", "06.01.2026", "01/2026", "1,00"),
    (7, "new", "B3", "C1", "K1", "05.03.2026", "03/2026", "70,00"), (8, "void", "B4", None, None, None, None, None), (9, "void", None, None, None, None, None, None),
    (10, None, "B3", "C1", "K1", "05.03.2026", "03/2026", "70,00"), (7, "new", "B3", "C1", "K1", "05.03.2026", "03/2026", "70,00"),
]
