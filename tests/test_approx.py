"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from leakaudit.plans import jobs
from leakaudit.plans.audit import Audit


def test_billed_accounts_within_error(spark, small_dir):
    approx = jobs.billed_accounts_per_month_approx(spark, small_dir)
    exact = Audit.from_dir(spark, small_dir).t("invoices").groupBy("period_month").agg(
        F.countDistinct("account_id").alias("exact")
    )
    rows = approx.join(exact, "period_month", "full_outer").collect()
    assert rows
    for r in rows:
        if r["exact"] < 100:
            assert r["approx_accounts"] == r["exact"]
        else:
            assert abs(r["approx_accounts"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_within_rank_error(spark, small_dir):
    dedup = Audit.from_dir(spark, small_dir).invoices_dedup
    q = jobs.invoice_amount_quantiles(spark, small_dir)
    ranked = dedup.select(
        "period_month", "amount",
        F.rank().over(Window.partitionBy("period_month").orderBy("amount")).alias("lo"),
        F.count(F.lit(1)).over(Window.partitionBy("period_month").orderBy("amount").rangeBetween(Window.unboundedPreceding, 0)).alias("hi"),
        F.count(F.lit(1)).over(Window.partitionBy("period_month")).alias("n"),
    ).distinct()
    for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        joined = q.join(ranked, (q.period_month == ranked.period_month) & (q[col] == ranked.amount))
        bad = joined.where(
            (F.col("lo") - 1 > F.lit(p) * F.col("n") + 0.01 * F.col("n"))
            | (F.col("hi") < F.lit(p) * F.col("n") - 0.01 * F.col("n"))
        )
        assert joined.count() == q.count() and bad.count() == 0
    assert q.where((F.col("p50") > F.col("p90")) | (F.col("p90") > F.col("p99"))).count() == 0


def test_top_accounts_hold_the_hot_account(spark, small_dir):
    top = jobs.top_billed_accounts(spark, small_dir).collect()
    assert len(top) == 20
    amounts = [r["billed_amount"] for r in top]
    assert amounts == sorted(amounts, reverse=True)
    assert top[0]["account_id"] == "A000000000000"
