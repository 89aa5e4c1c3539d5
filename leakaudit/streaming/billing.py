"""Following a billing export as a stream: a current invoice table, and a quarantine.

Each micro-batch is mapped to invoices and merged into a stored table that keeps, for each bill, the change delivered
last. A voided bill stays as a row that says so, since an older change may still arrive. Merging the same change again
alters nothing, so a batch repeated after a restart does no harm, and the result doesn't depend on order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.schemas import SOURCE_SCHEMAS
from leakaudit.sources.exports import BILL_CHANGES, QUARANTINE, bill_changes
from leakaudit.sources.keyed_table import KeyedTable
from leakaudit.streaming.sink import BatchLog

BILLING_EXPORT = T.StructType([
    T.StructField("delivery_no", T.LongType()), T.StructField("batch_no", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    *(T.StructField(name, T.StringType()) for name in ("action", "bill_no", "contract_no", "customer_no", "issued_on", "service_month", "net_amount")),
])


def _changes_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/bills", BILL_CHANGES, "invoice_id", order="delivery_no")


def follow_billing(spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Start a query that takes in all files of a feed that haven't been read yet."""
    reader = spark.readStream.schema(BILLING_EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table, quarantine = _changes_table(spark, out_dir), BatchLog(f"{out_dir}/quarantine")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        mapped = bill_changes(batch)
        quarantine.append(mapped.quarantined, batch_id)
        table.merge(mapped.records)

    writer = reader.parquet(feed_dir).writeStream.foreachBatch(take_in).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return writer.trigger(availableNow=True).start()


def current_invoices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The invoices that remain after all changes so far."""
    return _changes_table(spark, out_dir).read().where(~F.col("is_void")).select(*SOURCE_SCHEMAS["invoices"].names)


def quarantined_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of the feed that could not be read, each with the reason."""
    schema = spark.createDataFrame([], QUARANTINE).schema
    return BatchLog(f"{out_dir}/quarantine").read(spark, schema).drop("batch_id")
