"""A stored table with one row for each key, into which batches are merged.

Rows are laid out in buckets by a hash of their key. A merge reads the buckets that its keys fall into and rewrites
only those in which something changes; the others stay as files. Which folder holds which bucket is a
small table of its own, published as a new version by each merge: readers see all of a merge or nothing of it, and
a reader that began before goes on with the files it knows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakaudit.sources.publish import publish_table, read_published, committed_version

_LAYOUT = "layout"
_BUCKET = "_bucket"


class KeyedTable:
    """The table under ``path``.

    With ``order``, the name of a column, the row with its highest value counts for each key, in whatever order the rows
    arrive. Without it, a merged row replaces the stored one. ``buckets`` should give buckets that a task can write; it
    must stay the same for a stored table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: str | None = None, buckets: int = 16):
        self.spark, self.path, self.schema, self.key, self.order, self.buckets = spark, path.rstrip("/"), schema, key, order, buckets

    def _layout(self) -> dict[int, str]:
        if committed_version(self.spark, self.path, _LAYOUT) is None:
            return {}
        return {r["bucket"]: r["folder"] for r in read_published(self.spark, self.path, _LAYOUT).collect()}

    def _rows(self, folders) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows as of the last merge."""
        return self._rows(self._layout().values())

    def _one_for_each_key(self, batch: DataFrame) -> DataFrame:
        first = ([self.order] if self.order else []) + [name for name in self.schema.names if name not in (self.key, self.order)]
        last = Window.partitionBy(self.key).orderBy(*[F.col(name).desc_nulls_last() for name in first])
        rows = batch.where(F.col(self.key).isNotNull()).select(*self.schema.names)
        return rows.withColumn("_nth", F.row_number().over(last)).where("_nth = 1").drop("_nth").withColumn(_BUCKET, self._bucket())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _changes(self, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        """The incoming rows that are new, or newer than or different from the stored ones."""
        before = stored.select(F.col(self.key), F.struct(*self.schema.names).alias("_before"))
        old = F.col("_before")
        if self.order:
            changed = F.col(self.order) > old[self.order]
        else:
            changed = ~reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(old[name]) for name in self.schema.names])
        return incoming.join(before, self.key, "left").where(old.isNull() | changed).drop("_before")

    def _stored(self, rows: DataFrame) -> DataFrame:
        """The rows written and read back, since a merge reads them several times."""
        path = f"{self.path}/incoming/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def merge(self, batch: DataFrame) -> list[int]:
        """Merge a batch and return the buckets that were rewritten. Merging it again rewrites none.

        Rows without a key are left out. Of several rows of a key the last one counts, by ``order`` and then by
        the other columns.
        """
        layout, incoming = self._layout(), self._stored(self._one_for_each_key(batch))
        if layout:
            met = {r[0] for r in incoming.select(_BUCKET).distinct().collect()}  # at most ``buckets``
            incoming = self._stored(self._changes(incoming, self._rows(folder for bucket, folder in layout.items() if bucket in met)))
        touched = sorted(r[0] for r in incoming.select(_BUCKET).distinct().collect())
        if not touched:
            return []
        kept = self._rows(layout[bucket] for bucket in touched if bucket in layout).withColumn(_BUCKET, self._bucket())
        merged = kept.join(incoming.select(self.key), self.key, "left_anti").unionByName(incoming)
        folder = f"data/{uuid.uuid4().hex}"
        merged.repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.path}/{folder}")
        layout |= {bucket: f"{folder}/{_BUCKET}={bucket}" for bucket in touched}
        publish_table(self.spark.createDataFrame(list(layout.items()), "bucket int, folder string").coalesce(1), self.path, _LAYOUT)
        return touched
