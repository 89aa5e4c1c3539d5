"""Stream watches over the invoice and payout feeds.

Each watch reads its feed with ``readStream`` in any order and batching,
keeps per-key state across micro-batches, and writes to an idempotent batch
log, so stopping and restarting from the checkpoint neither loses nor repeats
a finding. No watermark drops rows: bills may arrive months late, and every
one counts.

* ``duplicate_watch``: every distinct bill passes once, however often it is
  delivered; the bills so far are ranked when the result is read, so a late
  lower id displaces a former first bill.
* ``churn_watch``: each batch logs the last month it bills for each contract;
  the latest over all batches is taken when the result is read and joined with
  the contract table, so no state is kept beside the log.
* ``quarantine_watch``: each batch logs how many copies of each row it brought;
  the counts are summed when the result is read, so no state is kept beside
  the log. One copy of an invoice with a known contract is loaded; all others
  and those without one are quarantined.
* ``overpayment_watch``: payouts and approvals stream in together; a built-in
  streaming aggregate keeps the payout and the approval sum per commission,
  so a late approval clears an earlier finding.

All state belongs to built-in operators and lies in RocksDB, so it may outgrow
the executors' memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.operators import detectors as D
from leakaudit.operators import reconcile as R
from leakaudit.schemas import MONEY, SOURCE_SCHEMAS
from leakaudit.streaming.sink import BatchLog

INVOICE_SCHEMA = SOURCE_SCHEMAS["invoices"]
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch stores its changes, not the whole state, and a new key isn't looked up again just to count keys.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(spark: SparkSession, feed_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of parquet files as a stream with the table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def _start(stream: DataFrame, log: BatchLog, checkpoint: str, output_mode: str = "append", name: str | None = None, transform=None):
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(log.writer(transform)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    spark = stream.sparkSession
    before = {key: spark.conf.get(key, None) for key in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():  # a query keeps the settings it started with
        spark.conf.set(key, value)
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Duplicate bills.

def duplicate_watch(spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None):
    bills = read_feed(spark, feed_dir, "invoices", max_files_per_trigger).select(*R.INVOICE_COLUMNS).dropDuplicates()
    return _start(bills, BatchLog(f"{out_dir}/bills"), f"{out_dir}/_checkpoint")


def current_duplicates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bills so far that repeat a lower-id bill of the same contract, month and amount."""
    return D.duplicate_invoices(R.invoices_ranked(BatchLog(f"{out_dir}/bills").read(spark, INVOICE_SCHEMA)))


# Silent churn.

_LAST_BILLED = T.StructType(
    [T.StructField("contract_id", T.StringType()), T.StructField("last_invoice_month", T.DateType())]
)


def churn_watch(spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None):
    invoices = read_feed(spark, feed_dir, "invoices", max_files_per_trigger)
    last = lambda batch, _: batch.groupBy("contract_id").agg(F.max("period_month").alias("last_invoice_month"))
    return _start(invoices, BatchLog(f"{out_dir}/last_billed"), f"{out_dir}/_billed_checkpoint", transform=last)


def last_billed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last billed month of every contract in all batches so far."""
    months = BatchLog(f"{out_dir}/last_billed").read(spark, _LAST_BILLED)
    return months.groupBy("contract_id").agg(F.max("last_invoice_month").alias("last_invoice_month"))


def current_silent_churn(
    spark: SparkSession, out_dir: str, contracts: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Silent churn on the billing state so far, joined with the contract table."""
    billing = contracts.select("contract_id", "account_id", "status", "end_date", "acv").join(last_billed(spark, out_dir), "contract_id", "left")
    return D.silent_churn(billing, cfg)


# Feed validation and quarantine.

UNKNOWN_CONTRACT = "unknown_contract"
REPEATED_ROW = "repeated_row"
_RECEIVED = T.StructType(
    [*INVOICE_SCHEMA.fields, T.StructField("known", T.BooleanType()), T.StructField("copies", T.LongType())]
)


def copies_received(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """How many copies of each invoice row there are, and whether its contract is known."""
    known = contracts.select("contract_id").distinct().withColumn("known", F.lit(True))
    marked = invoices.join(known, "contract_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    return marked.groupBy(*INVOICE_SCHEMA.names, "known").agg(F.count(F.lit(1)).alias("copies"))


def quarantine_watch(
    spark: SparkSession, feed_dir: str, contracts: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
):
    invoices = read_feed(spark, feed_dir, "invoices", max_files_per_trigger)
    count = lambda batch, _: copies_received(batch, contracts)
    return _start(invoices, BatchLog(f"{out_dir}/copies"), f"{out_dir}/_copies_checkpoint", transform=count)


def _received(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every distinct row so far with its copies; ``loaded`` marks one row of each invoice with a known contract."""
    rows = BatchLog(f"{out_dir}/copies").read(spark, _RECEIVED)
    total = rows.groupBy(*INVOICE_SCHEMA.names, "known").agg(F.sum("copies").alias("copies"))
    versions = Window.partitionBy("invoice_id", "known").orderBy(*INVOICE_SCHEMA.names)
    return total.withColumn("loaded", F.col("known") & (F.row_number().over(versions) == 1))


def loaded_invoices(spark: SparkSession, out_dir: str) -> DataFrame:
    return _received(spark, out_dir).where("loaded").select(*INVOICE_SCHEMA.names)


def quarantined_invoices(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each delivered row that was not loaded, with the reason."""
    refused = F.col("copies") - F.col("loaded").cast("long")
    reason = F.when(F.col("known"), REPEATED_ROW).otherwise(UNKNOWN_CONTRACT)
    rows = _received(spark, out_dir).withColumn("refused", refused).where("refused > 0")
    return rows.select("invoice_id", "contract_id", reason.alias("reason"), F.explode(F.sequence(F.lit(1), "refused"))).drop("col")


# Commission overpayments.

_PAYOUT_STATE = T.StructType(
    [
        T.StructField("commission_id", T.StringType()),
        T.StructField("opportunity_id", T.StringType()),
        T.StructField("rep_id", T.StringType()),
        T.StructField("commission_amount", MONEY),
        T.StructField("approved", T.DecimalType(28, 2)),
        T.StructField("has_payout", T.BooleanType()),
    ]
)


def payout_events(commissions: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Payouts and approvals as one stream of events keyed by commission_id."""
    payouts = commissions.select(
        "commission_id", "opportunity_id", "rep_id", "commission_amount",
        F.lit(None).cast(MONEY).alias("adjustment_amount"), F.lit(True).alias("is_payout"),
    )
    approvals = adjustments.select(
        "commission_id", F.lit(None).cast("string").alias("opportunity_id"), F.lit(None).cast("string").alias("rep_id"),
        F.lit(None).cast(MONEY).alias("commission_amount"), "adjustment_amount", F.lit(False).alias("is_payout"),
    )
    return payouts.unionByName(approvals)


def payout_state(events: DataFrame) -> DataFrame:
    return events.groupBy("commission_id").agg(
        F.max("opportunity_id").alias("opportunity_id"),
        F.max("rep_id").alias("rep_id"),
        F.max("commission_amount").alias("commission_amount"),
        F.sum("adjustment_amount").alias("approved"),
        F.max("is_payout").alias("has_payout"),
    )


def overpayment_watch(
    spark: SparkSession, commissions_feed: str, adjustments_feed: str, out_dir: str, max_files_per_trigger: int | None = None
):
    events = payout_events(
        read_feed(spark, commissions_feed, "commissions", max_files_per_trigger),
        read_feed(spark, adjustments_feed, "commission_adjustments", max_files_per_trigger),
    )
    return _start(payout_state(events), BatchLog(f"{out_dir}/payouts"), f"{out_dir}/_checkpoint", output_mode="update")


def current_overpayments(spark: SparkSession, out_dir: str, tables: Mapping[str, DataFrame],
                         cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overpayments on the payouts and approvals received so far."""
    state = BatchLog(f"{out_dir}/payouts").latest(spark, _PAYOUT_STATE, ["commission_id"])
    paid = state.where(F.col("has_payout")).select("commission_id", "opportunity_id", "rep_id", "commission_amount")
    approved = state.where(F.col("approved").isNotNull()).select(
        "commission_id", F.col("approved").alias("adjustment_amount")
    )
    expected = R.commission_expected(paid, tables["opportunities"], tables["reps"], tables["commission_plans"], approved)
    return D.commission_overpayments(expected, cfg)
