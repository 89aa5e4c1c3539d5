"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.session import fresh_dir


def documents_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared checkpoint folder and read it back.

    This cuts the lineage, so later steps reread finished rows instead of
    computing them again, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def join_by_shuffle(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join tables that both grow with the corpus.

    Ids compress so well that a file of 10 MB can hold a million rows. Judged by its size it would be broadcast, and then takes
    hundreds of MB of the driver's memory.
    """
    return left.join(right.hint("merge"), on, how)


#: A table of bits in ``_BLOCKS`` rows of 4 KB.
_BLOCKS, _BLOCK_BITS = 2048, 32768


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among the keys, and a few others: 1 in 30 with 2 million keys.

    It spares a join most of a large table's rows. Every task gets 8 MB at most, however many keys there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(_BLOCKS * _BLOCK_BITS))
    block, bit = F.floor(place / _BLOCK_BITS).cast("int"), (place % _BLOCK_BITS).cast("int")
    marked = keys.select(block.alias("_block"), bit.alias("_at")).groupBy("_block").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(marked), (block == F.col("_block")) & is_set, "left_semi")


#: Keys that hold more than this part of all rows, which are fewer than this many, are joined by broadcast.
OFTEN = 10_000


def join_spread(rows: DataFrame, table: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Left join of ``total`` rows to a table with one row for each key, where a key may hold any part of the rows.

    ``count`` names the table's column that says how many rows have the key; it isn't part of the result. The few keys
    with very many rows meet them where they are, so no task gathers them, and rows without a key aren't moved either.
    """
    often = F.col(count) * OFTEN > total
    few = F.broadcast(table.where(often).drop(count))
    others = join_by_shuffle(rows.where(F.col(key).isNotNull()).join(few, key, "left_anti"), table.where(~often).drop(count), key, "left")
    return others.unionByName(rows.join(few, key)).unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
