"""Hand-computed cases at the audit date 2026-05-31 with default parameters.

All rows are made up for the test.
"""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from factory import d, m, table, tables
from leakaudit.config import DEFAULT_CONFIG
from leakaudit.operators import reports
from leakaudit.plans.audit import Audit


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


# Commissions: a deal of 10,000.00 at a rate of 0.10.

@pytest.fixture(scope="module")
def commission_audit(spark):
    paid = {"CM1": "1001.00", "CM2": "1001.01", "CM3": "1500.00", "CM4": "1500.00", "CM5": "800.00", "CM6": "1500.00"}
    t = tables(
        spark,
        commission_plans=[{"commission_plan_id": "CP1", "plan_name": "Base", "commission_rate": m("0.1000")}],
        reps=[{"rep_id": "R1", "rep_name": "Rep", "commission_plan_id": "CP1", "hire_date": d("2024-01-01")}],
        opportunities=[
            {"opportunity_id": f"O{i}", "account_id": "A1", "lead_id": "L1", "rep_id": "R1", "created_date": d("2025-01-01"),
             "close_date": d("2025-02-01"), "stage": "Closed Won", "amount": m("10000.00"), "is_closed": 1, "is_won": 1}
            for i in range(1, 7)
        ],
        commissions=[
            {"commission_id": cid, "opportunity_id": f"O{cid[-1]}", "rep_id": "R-unknown" if cid == "CM6" else "R1",
             "contract_id": "", "commission_amount": m(amount), "paid_date": d("2025-03-01")}
            for cid, amount in paid.items()
        ],
        commission_adjustments=[
            {"adjustment_id": "CA1", "commission_id": "CM3", "adjustment_type": "spiff", "adjustment_amount": m("300.00"),
             "approved_date": d("2025-03-01")},
            {"adjustment_id": "CA2", "commission_id": "CM3", "adjustment_type": "accelerator", "adjustment_amount": m("200.00"),
             "approved_date": d("2025-03-02")},
            {"adjustment_id": "CA3", "commission_id": "CM4", "adjustment_type": "spiff", "adjustment_amount": m("200.00"),
             "approved_date": d("2026-07-01")},
        ],
    )
    return Audit(t)


def test_commission_tolerance_and_approvals(commission_audit):
    flagged = _by(commission_audit.commission_overpayments, "commission_id")
    assert set(flagged) == {"CM2", "CM4"}
    assert flagged["CM2"]["euro_impact"] == m("1.01")
    assert flagged["CM4"]["euro_impact"] == m("300.00")


def test_commission_expected_rows(commission_audit):
    expected = _by(commission_audit.commission_expected, "commission_id")
    assert "CM6" not in expected
    assert expected["CM3"]["approved_adjustment"] == m("500.00")
    assert expected["CM5"]["raw_variance"] == m("-200.00")
    assert len(expected) == 5


# Billing: ACV 1,200.00, bills of 100.00; Active 2026-01-15 to 2027-01-15 expects 5 months.

def _contract(cid, status="Active", start="2026-01-15", end="2027-01-15"):
    return {"contract_id": cid, "opportunity_id": "O1", "account_id": "A1", "renewal_of": None, "start_date": d(start),
            "end_date": d(end), "term_months": 12, "acv": m("1200.00"), "status": status}


def _bills(cid, months, amount="100.00", suffix=""):
    return [
        {"invoice_id": f"INV-{cid}-{mo}{suffix}", "contract_id": cid, "account_id": "A1",
         "invoice_date": d(f"{mo[:4]}-{mo[4:]}-03"), "period_month": d(f"{mo[:4]}-{mo[4:]}-01"), "amount": m(amount)}
        for mo in months
    ]


JAN_MAY = ["202601", "202602", "202603", "202604", "202605"]


@pytest.fixture(scope="module")
def billing_tables(spark):
    contracts = [_contract(f"C{i}") for i in range(1, 8)]
    contracts += [
        _contract("C8", "Churned", "2025-01-31", "2026-01-31"),
        _contract("C9", "Active", "2025-05-31", "2026-05-31"),
        _contract("C10", "Active", "2026-07-01", "2027-07-01"),
    ]
    invoices = (
        _bills("C1", JAN_MAY)
        + _bills("C2", JAN_MAY[:4])
        + _bills("C3", JAN_MAY[:4]) + _bills("C3", ["202604"], suffix="-B")
        + _bills("C4", JAN_MAY) + _bills("C4", ["202605"], amount="50.00", suffix="-X")
        + _bills("C5", JAN_MAY[:3])
        + _bills("C7", JAN_MAY[:3]) + _bills("C7", JAN_MAY[3:], amount="80.00")
        + _bills("C8", [f"2025{i:02d}" for i in range(1, 13)])
        + _bills("C9", ["202505", "202506", "202507", "202508", "202509", "202510", "202511", "202512", "202601", "202602"])
    )
    credit = {"adjustment_id": "BA1", "contract_id": "C7", "adjustment_type": "credit_note",
              "adjustment_amount": m("40.00"), "approved_date": d("2026-05-01")}
    return tables(spark, contracts=contracts, invoices=invoices, billing_adjustments=[credit])


def test_billing_cases(billing_tables):
    audit = Audit(billing_tables)
    under = _by(audit.underbilled_contracts, "contract_id")
    churn = _by(audit.silent_churn, "contract_id")
    dups = _by(audit.duplicate_invoices, "invoice_id")
    assert {k: v["euro_impact"] for k, v in under.items()} == {
        "C2": m("100.00"), "C3": m("100.00"), "C8": m("100.00"), "C9": m("300.00")
    }
    assert set(churn) == {"C5"} and churn["C5"]["euro_impact"] == m("1200.00")
    assert set(dups) == {"INV-C3-202604-B"} and dups["INV-C3-202604-B"]["euro_impact"] == m("100.00")
    billing = _by(audit.contract_billing_expected, "contract_id")
    assert billing["C1"]["months_expected"] == 5 and billing["C1"]["amount_expected"] == m("500.00")
    assert billing["C8"]["months_expected"] == 13
    assert billing["C10"]["months_expected"] == -1
    assert billing["C6"]["last_invoice_month"] is None


def test_never_billed_option(billing_tables):
    audit = Audit(billing_tables, replace(DEFAULT_CONFIG, include_never_billed=True))
    under = _by(audit.underbilled_contracts, "contract_id")
    assert under["C6"]["euro_impact"] == m("500.00")
    assert "C10" not in under


def test_underbilling_and_churn_never_overlap(billing_tables):
    audit = Audit(billing_tables)
    both = audit.underbilled_contracts.join(audit.silent_churn, "contract_id")
    assert both.count() == 0


# Deals.

@pytest.fixture(scope="module")
def deal_audit(spark):
    def opp(oid, closed, won, lead="L1", stage="Negotiation"):
        return {"opportunity_id": oid, "account_id": "A1", "lead_id": lead, "rep_id": "R1",
                "created_date": d("2025-01-01"), "close_date": None if not closed else d("2025-03-01"),
                "stage": stage, "amount": m("5000.00"), "is_closed": int(closed), "is_won": int(won)}

    def row(hid, oid, stage, entered, exited=None):
        return {"history_id": hid, "opportunity_id": oid, "stage": stage, "entered_at": d(entered),
                "exited_at": d(exited) if exited else None}

    opportunities = [
        opp("O1", False, False), opp("O2", False, False), opp("O3", False, False),
        opp("O4", True, True, stage="Closed Won"),
        opp("O5", True, True, lead=None), opp("O6", True, True, lead=""), opp("O7", True, True, lead="L404"),
        opp("O8", True, False, lead=None, stage="Closed Lost"),
    ]
    history = [
        row("H1", "O1", "Negotiation", "2026-02-20"),
        row("H2", "O2", "Negotiation", "2026-02-19"),
        row("H3", "O3", "Proposal", "2026-01-01"), row("H4", "O3", "Prospecting", "2026-05-01", "2026-05-10"),
        row("H5", "O4", "Closed Won", "2024-03-01"),
        row("H5", "O4", "Closed Won", "2024-03-01"),
    ]
    leads = [{"lead_id": "L1", "account_id": "A1", "source": "Web", "created_date": d("2024-12-01"), "status": "Converted"}]
    return Audit(tables(spark, opportunities=opportunities, opportunity_stage_history=history, leads=leads))


def test_stall_threshold_is_strict(deal_audit):
    stalled = _by(deal_audit.stalled_deals, "opportunity_id")
    assert set(stalled) == {"O2", "O3"}
    assert stalled["O3"]["days_in_stage"] == 150


def test_current_stage_rows(deal_audit):
    current = _by(deal_audit.opportunity_current_stage, "opportunity_id")
    assert current["O1"]["days_in_stage"] == 100
    assert "O4" in current
    assert deal_audit.opportunity_current_stage.count() == 4


def test_attribution_reasons(deal_audit):
    gaps = _by(deal_audit.attribution_gaps, "opportunity_id")
    assert {k: v["reason_code"] for k, v in gaps.items()} == {
        "O5": "closed_won_missing_lead_source",
        "O6": "closed_won_missing_lead_source",
        "O7": "closed_won_dangling_lead_reference",
    }
    assert gaps["O6"]["lead_id"] is None


# Retention.

def test_retention_cohort(spark):
    def c(cid, status, start, renewal_of=None, acv="1000.00"):
        return {"contract_id": cid, "opportunity_id": "O1", "account_id": "A1", "renewal_of": renewal_of,
                "start_date": d(start), "end_date": d("2026-05-15"), "term_months": 12, "acv": m(acv), "status": status}

    contracts = [
        c("C1", "Churned", "2025-05-15"), c("C2", "Renewed", "2025-05-15"), c("C3", "Active", "2025-05-15"),
        c("C4", "Renewed", "2025-05-15"), c("C5", "Active", "2026-05-15", renewal_of="C2", acv="1200.00"),
        c("C6", "Active", "2025-06-15"),
    ]
    audit = Audit(tables(spark, contracts=contracts))
    cohorts = _by(audit.cohort_retention, "cohort_month")
    assert set(cohorts) == {"2025-05"}
    row = cohorts["2025-05"]
    assert (row["cohort_n"], row["original_acv"], row["retained_acv"], row["nrr"]) == (4, m("4000.00"), m("2200.00"), 0.55)
    decay = _by(audit.nrr_decay, "cohort_month")
    assert decay["2025-05"]["euro_impact"] == m("1800.00")


# Calibration.

def test_calibration_counts(spark):
    findings = spark.createDataFrame(
        [("attribution_gap", e) for e in "bcde"], "leak_type string, entity_id string"
    ).withColumn("euro_impact", F.lit(None).cast("decimal(18,2)"))
    ledger = spark.createDataFrame([("attribution_gap", e) for e in "abc"], "leak_type string, entity_id string")
    row = reports.audit_calibration(findings, ledger).first().asDict()
    assert (row["true_positives"], row["false_positives"], row["false_negatives"]) == (2, 2, 1)
    assert (row["precision_rate"], row["recall_rate"]) == (0.5, 0.6667)


def test_empty_audit_has_six_summary_rows(spark):
    audit = Audit(tables(spark))
    summary = audit.leak_summary.collect()
    assert len(summary) == 6 and all(r["leak_count"] == 0 and r["euro_impact"] is None for r in summary)
    ledger = table(spark, "invoices", []).select(F.lit("x").alias("leak_type"), F.lit("y").alias("entity_id")).where("false")
    assert reports.audit_calibration(audit.findings, ledger).count() == 0


def test_excess_approvals(commission_audit, billing_tables, spark):
    from leakaudit.operators import insights

    billing_audit = Audit(billing_tables)
    # CM3 was paid 500 over plan and approved 500: explained. CM4 was approved 200 for a 500 excess: explained.
    # C7 was cut by 40 and credited 40: explained. C1 is fully billed, so a credit on it explains nothing.
    extra = table(spark, "billing_adjustments", [
        {"adjustment_id": "BA2", "contract_id": "C1", "adjustment_type": "credit_note", "adjustment_amount": m("75.00"),
         "approved_date": d("2026-04-01")},
    ])
    credits = billing_audit.t("billing_adjustments").unionByName(extra)
    commission_extra = table(spark, "commission_adjustments", [
        {"adjustment_id": "CA9", "commission_id": "CM1", "adjustment_type": "spiff", "adjustment_amount": m("50.00"),
         "approved_date": d("2025-03-01")},
    ])
    approvals = commission_audit.t("commission_adjustments").unionByName(commission_extra)
    out = insights.excess_approvals(
        commission_audit.commission_expected, billing_audit.contract_billing_expected, approvals, credits
    )
    got = {(r["register"], r["entity_id"]): r["excess_amount"] for r in out.collect()}
    assert got == {("commission_adjustments", "CM1"): m("49.00"), ("billing_adjustments", "C1"): m("75.00")}


def test_quality_checks_report_bad_rows(spark):
    from leakaudit.operators import quality

    # Made-up rows: a repeated key, a missing key, an off-vocabulary segment and a dangling plan.
    accounts = table(spark, "accounts", [
        {"account_id": "A1", "account_name": "One", "segment": "SMB", "created_date": d("2024-01-01")},
        {"account_id": "A1", "account_name": "One again", "segment": "smb", "created_date": d("2024-01-01")},
        {"account_id": None, "account_name": "Nobody", "segment": None, "created_date": d("2024-01-01")},
    ])
    reps = table(spark, "reps", [{"rep_id": "R1", "rep_name": "Rep", "commission_plan_id": "CP9", "hire_date": d("2024-01-01")}])
    plans = table(spark, "commission_plans", [{"commission_plan_id": "CP1", "plan_name": "Base", "commission_rate": m("0.1")}])
    assert [tuple(r) for r in quality.check_unique(accounts, "account_id").collect()] == [("A1", 2)]
    assert quality.check_not_null(accounts, "account_id").count() == 1
    assert [tuple(r) for r in quality.check_accepted_values(accounts, "segment", ("SMB", "Mid-Market", "Enterprise")).collect()] == [("smb", 1)]
    assert [tuple(r) for r in quality.check_relationships(reps, "commission_plan_id", plans).collect()] == [("CP9", 1)]
    report = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
              for r in quality.quality_report(tables(spark, accounts=[
                  {"account_id": "A1", "account_name": "x", "segment": "SMB", "created_date": d("2024-01-01")},
                  {"account_id": "A1", "account_name": "x", "segment": "Strategic", "created_date": d("2024-01-01")},
              ], reps=[{"rep_id": "R1", "rep_name": "Rep", "commission_plan_id": "CP9", "hire_date": d("2024-01-01")}])).collect()}
    assert len(report) == 35
    assert report[("accounts", "account_id", "unique")] == 1
    assert report[("accounts", "segment", "accepted_values")] == 1
    assert report[("reps", "commission_plan_id", "relationships")] == 1
    assert report[("invoices", "invoice_id", "not_null")] == 0
