"""Writers and loaders: CSV round trips, versioned publishing, keyed merge and quarantine."""

from __future__ import annotations

import pytest

from factory import tables
from leakaudit.plans import runs
from leakaudit.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from leakaudit.session import fresh_dir
from leakaudit.sources import publish as pub
from leakaudit.sources.keyed_table import KeyedTable
from leakaudit.sources.load import load_sources
from leakaudit.sources import files, tables as source_tables
from leakaudit.sources.tables import SourceTables, read_csv, table_path, write_csv


def _multiset(df):
    return sorted((tuple("" if v is None else str(v) for v in r) for r in df.collect()))


def test_sources_csv_round_trip(spark, tiny_dir):
    counts = {r["table_name"]: r["rows_written"] for r in runs.sources_csv_export(spark, tiny_dir).collect()}
    raw = SourceTables(spark, tiny_dir)
    root = runs.run_dir(spark, "csv", tiny_dir)
    for name in SOURCE_TABLES:
        assert counts[name] == raw[name].count()
        back = read_csv(spark, pub.committed_version(spark, root, name), SOURCE_SCHEMAS[name])
        assert _multiset(back) == _multiset(raw[name])


def test_publish_reruns_replace(spark, tiny_dir):
    first = {r["mart_name"]: r["row_count"] for r in runs.marts_publish(spark, tiny_dir).collect()}
    second = {r["mart_name"]: r["row_count"] for r in runs.marts_publish(spark, tiny_dir).collect()}
    assert first == second
    root = runs.run_dir(spark, "marts", tiny_dir)
    for name, count in first.items():
        assert pub.read_published(spark, root, name).count() == count


def test_a_reader_finishes_on_the_version_it_opened(spark):
    root = fresh_dir(spark, "publish-test")
    pub.publish_table(spark.range(5), root, "t")
    pub.point_view(spark, root, "t", "published_test")
    before = pub.read_published(spark, root, "t")
    assert before.count() == spark.table("published_test").count() == 5
    pub.publish_table(spark.range(3), root, "t")
    pub.point_view(spark, root, "t", "published_test")
    assert sorted(r.id for r in before.collect()) == [0, 1, 2, 3, 4]
    assert pub.read_published(spark, root, "t").count() == spark.table("published_test").count() == 3
    spark.sql("DROP VIEW published_test")


def test_rerun_of_a_job_leaves_its_last_result_readable(spark, tiny_dir):
    first = runs.ground_truth_ledger(spark, tiny_dir)
    second = runs.ground_truth_ledger(spark, tiny_dir)
    assert _multiset(first) == _multiset(second)


def test_stopped_publish_is_never_read(spark):
    root = fresh_dir(spark, "publish-test")
    pub.publish_table(spark.range(3), root, "t")
    spark.range(4).write.parquet(f"{root}/t/00000002")  # stopped before it was committed
    assert pub.read_published(spark, root, "t").count() == 3
    pub.publish_table(spark.range(6), root, "t")
    assert pub.read_published(spark, root, "t").count() == 6


def test_quality_report_is_published(spark, tiny_dir):
    report = runs.quality_report(spark, tiny_dir)
    stored = pub.read_published(spark, runs.run_dir(spark, "quality", tiny_dir), "quality_report")
    assert report.count() == stored.count() == 49


def test_invoices_without_contract_stay(spark):
    from leakaudit.operators.reconcile import invoices_dedup

    invoices = spark.sql("""SELECT 'I1' invoice_id, CAST(NULL AS string) contract_id, 'A' account_id,
        DATE'2026-01-02' invoice_date, DATE'2026-01-01' period_month, CAST(5 AS decimal(18,2)) amount""")
    assert invoices_dedup(invoices).count() == 1


def test_merge_is_idempotent(spark, tiny_dir):
    merged = runs.invoice_batch_merge(spark, tiny_dir)
    distinct = SourceTables(spark, tiny_dir)["invoices"].distinct()
    assert merged.count() == distinct.count() == merged.select("invoice_id").distinct().count()


def test_merge_rewrites_only_buckets_that_change(spark):
    table = KeyedTable(spark, fresh_dir(spark, "keyed"), spark.createDataFrame([], "id long, value string").schema, "id", buckets=8)
    rows = lambda *pairs: spark.createDataFrame(pairs, "id long, value string")
    assert table.merge(rows(*[(i, "old") for i in range(200)])) == list(range(8))
    before = table.read()
    assert table.merge(rows(*[(i, "old") for i in range(200)])) == [] and table.merge(rows((None, "lost"))) == []
    assert len(table.merge(rows((7, "new"), (8, "old")))) == 1
    assert len(table.merge(rows((900, "a"), (900, "b"), (900, "b")))) == 1
    assert {r.id: r.value for r in table.read().collect()} == {i: "new" if i == 7 else "old" for i in range(200)} | {900: "b"}
    assert before.where("value = 'old'").count() == 200


def test_merge_by_order_takes_batches_in_any_order(spark):
    changes = [(1, 5, "e"), (1, 2, "b"), (2, 1, "a"), (1, 9, None), (2, 3, "c")]
    for order in (changes, changes[::-1]):
        table = KeyedTable(spark, fresh_dir(spark, "keyed"), spark.createDataFrame([], "id long, nr long, value string").schema, "id", order="nr", buckets=2)
        for change in order:
            table.merge(spark.createDataFrame([change], table.schema))
        assert sorted(map(tuple, table.read().collect())) == [(1, 9, None), (2, 3, "c")]


def test_csv_keeps_every_text(spark):
    # made-up names with all that CSV must quote
    names = ['a,b', 'say "hi"', '"', "two\nlines", "\r\n", "  blanks  ", "", None, "back\\slash", "\\\"", "'", "#", "é"]
    frame = spark.createDataFrame([(f"R{i}", n, None, "CP1", None) for i, n in enumerate(names)], SOURCE_SCHEMAS["reps"])
    folder = fresh_dir(spark, "csv-text")
    write_csv(frame, table_path(folder, "reps", "csv"))
    assert {r.rep_id: r.rep_name for r in SourceTables(spark, folder, "csv")["reps"].collect()} == {f"R{i}": n for i, n in enumerate(names)}


def test_unreadable_csv_value_stops_the_job(spark):
    folder = fresh_dir(spark, "csv-bad")
    spark.createDataFrame([("R1", "x", "", "CP1", "31.12.2025")], "a string, b string, c string, d string, e string").write.option("header", True).csv(f"{folder}/reps.csv")
    with pytest.raises(Exception, match="unreadable hire_date"):
        SourceTables(spark, folder, "csv")["reps"].collect()


def test_report_export_round_trip(spark, tiny_dir):
    counts = {r["report_name"]: r["row_count"] for r in runs.report_export(spark, tiny_dir).collect()}
    assert counts["leak_summary"] == 6 and "audit_calibration" not in counts
    root = runs.run_dir(spark, "exports", tiny_dir)
    from leakaudit.plans.audit import Audit

    summary = Audit.from_dir(spark, tiny_dir).leak_summary
    back = read_csv(spark, pub.committed_version(spark, root, "leak_summary"), summary.schema)
    assert _multiset(back) == _multiset(summary)


def test_quarantine_catches_malformed_csv_rows(spark):
    folder = fresh_dir(spark, "bad-csv")
    base = tables(spark)
    for name in SOURCE_TABLES:
        base[name].write.option("header", True).csv(table_path(folder, name, "csv"))
    # A made-up invoice export with one amount that is not a number and one row without a key.
    bad = spark.createDataFrame(
        [("INV1", "C1", "A1", "2026-01-01", "2026-01-01", "10.00"),
         ("INV2", "C1", "A1", "2026-02-01", "2026-02-01", "ten"),
         (None, "C1", "A1", "2026-03-01", "2026-03-01", "5.00")],
        "invoice_id string, contract_id string, account_id string, invoice_date string, period_month string, amount string",
    )
    bad.write.mode("overwrite").option("header", True).csv(table_path(folder, "invoices", "csv"))
    loaded = {t.name: t for t in load_sources(spark, folder, fmt="csv")}
    assert loaded["invoices"].loaded.count() == 1
    problems = sorted(r["problem"] for r in loaded["invoices"].quarantined.collect())
    assert problems == ["bad amount", "missing invoice_id"]


def test_source_load_counts(spark, tiny_dir):
    rows = {r["table_name"]: r for r in runs.source_load(spark, tiny_dir).collect()}
    raw = SourceTables(spark, tiny_dir)
    for name in SOURCE_TABLES:
        assert rows[name]["rows_read"] == rows[name]["rows_loaded"] == raw[name].count()
        assert rows[name]["rows_quarantined"] == 0


def test_large_csv_tables_have_several_files(spark, monkeypatch):
    monkeypatch.setattr(source_tables, "CSV_ROWS", 10)
    path, rows = fresh_dir(spark, "csv-files"), spark.range(25).coalesce(1)
    write_csv(rows, path)
    assert len([f for f in files.list_files(spark, path) if f.endswith(".csv")]) == 3
    assert sorted(r.id for r in read_csv(spark, path, rows.schema).collect()) == list(range(25))


def test_merge_computes_its_batch_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    table = KeyedTable(spark, fresh_dir(spark, "keyed"), spark.range(1).selectExpr("id", "id AS value").schema, "id")
    for upto in (5, 8):
        table.merge(spark.range(upto).selectExpr("id", "id AS value").mapInArrow(count, "id long, value long"))
    assert computed.value == 5 + 8 and table.read().count() == 8
