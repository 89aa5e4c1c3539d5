"""Warnings, evidence, restatements and corrections hold the rules that tie them to the findings."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.plans import jobs, runs
from leakaudit.sources import exports
from leakaudit.sources import publish as pub


@pytest.fixture(scope="module")
def found(spark, odd_dir):
    return jobs.distinct_findings(spark, odd_dir).collect()


def test_warned_entities_become_findings_on_their_day(spark, odd_dir, found):
    warned = {(r.leak_type, r.entity_id): r for r in jobs.early_warnings(spark, odd_dir).collect()}
    now = {(r.leak_type, r.entity_id) for r in found}
    assert warned and not now & set(warned)
    day = sorted(r.due_date for r in warned.values())[len(warned) // 2]
    for t, due in ((day, True), (day - timedelta(days=1), False)):
        later = {(r.leak_type, r.entity_id): r.euro_impact for r in jobs.findings(spark, odd_dir, C.DEFAULT_CONFIG.at(t)).collect()}
        for key, r in warned.items():
            if r.due_date == day:
                assert (key in later) == due and (not due or later[key] == r.euro_impact)


def test_evidence_adds_up_to_the_finding(spark, odd_dir, found):
    shares, records = defaultdict(list), set()
    for r in jobs.finding_evidence(spark, odd_dir).collect():
        shares[r.leak_type, r.entity_id].append(r.contribution)
        assert tuple(r)[:4] not in records
        records.add(tuple(r)[:4])
    assert set(shares) == {(r.leak_type, r.entity_id) for r in found}
    for r in found:
        own = shares[r.leak_type, r.entity_id]
        assert None in own if r.euro_impact is None else abs(sum(own) - r.euro_impact) <= Decimal("0.01")


def test_restatements_equal_the_feed_cut_off_at_each_month_end(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/billing_export.parquet")
    got = defaultdict(dict)
    for r in exports.revenue_restatements(feed).collect():
        got[r.reported_on][r.period_month] = r.bill_count, r.billed_amount
    for t in (min(got), date(2025, 8, 31), max(got)):
        bills = exports.remaining_bills(exports.bill_changes(feed.where(F.to_date("arrived_at") <= F.lit(t))).records)
        assert got[t] == {r.period_month: (r.n, r.s) for r in bills.groupBy("period_month").agg(F.count("*").alias("n"), F.sum("amount").alias("s")).collect()}


def test_restored_leads_close_their_gaps(spark, tiny_dir):
    repaired = {r.opportunity_id: r.restored_lead_id for r in runs.attribution_repair(spark, tiny_dir).collect()}
    restored = [lead for lead in repaired.values() if lead]
    assert restored and len(restored) == len(set(restored))
    from leakaudit.plans.audit import Audit
    from leakaudit.sources.tables import SourceTables

    deals = pub.read_published(spark, runs.run_dir(spark, "repaired", tiny_dir), "opportunities")
    left = Audit({**SourceTables(spark, tiny_dir), "opportunities": deals}).attribution_gaps.collect()
    assert {r.opportunity_id for r in left} == {deal for deal, lead in repaired.items() if not lead}


def test_corrections_leave_only_other_findings(spark, tiny_dir):
    entries = runs.correction_run(spark, tiny_dir).collect()
    before = jobs.distinct_findings(spark, tiny_dir).collect()
    after = pub.read_published(spark, runs.run_dir(spark, "corrected", tiny_dir), "remaining_findings").distinct().collect()
    put_right = {C.DUPLICATE_REVENUE, C.UNDER_BILLING, C.COMMISSION_OVERPAYMENT}
    assert len(entries) == sum(r.leak_type in put_right for r in before)
    assert set(after) == {r for r in before if r.leak_type not in put_right}
