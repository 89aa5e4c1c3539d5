"""Sharding by balanced label propagation, in built-in DataFrame functions only.

Documents start in shards given by a hash. In each round every linked document learns
which shard most of its neighbours are in and asks to move there. A shard grants moves only up to
its quota, so shards stay even while linked documents gather. A last step moves as few
documents as needed, unlinked ones first, until the numbers of rows differ by one at most.

Rows are ranked inside small buckets whose offsets come from their counts, so
neither a large shard nor a large group of links has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakaudit.llm.tables import documents_of, join_spread, settled

SHARDS = 16
ROUNDS = 3
_BUCKET_ROWS = 50_000


def _chance(*columns: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def start_shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(17)), F.lit(shards)).cast("int")


def propagate(nodes: DataFrame, links: DataFrame, quota: int, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """node, shard: labels of linked nodes after ``rounds`` of moves towards neighbours, about ``quota`` to a shard at most.

    ``links`` has a row (node, near) for each direction in which a node looks for neighbours.
    Neighbours that move to the same place because of the same ``near`` are granted together where there is room.
    """
    labels = nodes.select("node", start_shard(shards).alias("shard"))
    looked_at = settled(links.groupBy("near").agg(F.count("*").alias("links")), "looked-at")
    n_links = links.count()
    for step in range(rounds):
        near = looked_at.join(labels.select(F.col("node").alias("near"), F.col("shard").alias("to")), "near")
        votes = join_spread(links, near, "near", "links", n_links).groupBy("node", "to").agg(F.count("*").alias("votes"), F.min("near").alias("near"))
        best = votes.groupBy("node").agg(F.max(F.struct("votes", (-F.col("near")).alias("back"), "to")).alias("best")).select("node", "best.to", (-F.col("best.back")).alias("near"))
        wish = settled(labels.join(best, "node").where("shard <> to").select("node", "shard", "to", "near"), "wishes")
        if wish.isEmpty():
            break
        sizes = {r["shard"]: r["count"] for r in labels.groupBy("shard").count().collect()}
        leaving = {r["shard"]: r["count"] for r in wish.groupBy("shard").count().collect()}
        # groups that would fill much of a shard come after all others and are split where they don't fit
        by_near = wish.groupBy("to", "near").agg(F.count("*").alias("movers"))
        large = F.broadcast(by_near.where(F.col("movers") > quota // 20).select("to", "near", F.lit(True).alias("large")))  # about 20 for each shard at most
        demand = {r["to"]: r for r in by_near.groupBy("to").agg(F.sum(F.when(F.col("movers") <= quota // 20, F.col("movers")).otherwise(0)).alias("small"), F.sum("movers").alias("all")).collect()}
        small_share, large_share = [0.0] * shards, [0.0] * shards
        for shard, row in demand.items():
            room = max(0, quota - sizes.get(shard, 0) + leaving.get(shard, 0))
            small_share[shard] = min(1.0, room / max(1, row["small"]))
            large_share[shard] = min(1.0, max(0, room - row["small"]) / max(1, row["all"] - row["small"]))
        share = lambda shares: F.get(F.array(*map(F.lit, shares)), F.col("to"))
        granted = wish.join(large, ["to", "near"], "left").where(
            F.when(F.col("large"), _chance("node", F.lit(step)) < share(large_share)).otherwise(_chance("near", F.lit(step)) < share(small_share))
        ).select("node", "to")
        labels = settled(labels.join(granted, "node", "left").select("node", F.coalesce("to", "shard").alias("shard")), "labels")
    return labels


def ranked(rows: DataFrame, group: str, first: Column, total: int) -> DataFrame:
    """Add ``slot``, gapless from 0 in each group, with the rows where ``first`` holds in front."""
    buckets = max(4, -(-total // _BUCKET_ROWS))
    bucket = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(buckets)) + F.when(first, 0).otherwise(buckets)
    rows = settled(rows.withColumn("bucket", bucket), "ranked")
    counts = rows.groupBy(group, "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group, "bucket", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "bucket").orderBy("node")) - 1
    return rows.withColumn("within", within).join(offsets, [group, "bucket"]).withColumn("slot", F.col("before") + F.col("within")).drop("bucket", "before", "within")


def even_out(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Move surplus rows (node, shard, linked, ...) to shards with room, so that sizes differ by one at most."""
    sizes = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    total = sum(sizes.values())
    have = [sizes.get(s, 0) for s in range(shards)]
    extra = sorted(range(shards), key=lambda s: -have[s])[: total % shards]
    aim = [total // shards + (s in extra) for s in range(shards)]
    # The surplus rows of all shards are numbered through and take the free slots in that order.
    surplus, free, n = [], [], 0
    for s in range(shards):
        surplus.append(n)
        n += max(0, have[s] - aim[s])
    n = 0
    for s in range(shards):
        if have[s] < aim[s]:
            free.append((n, s, have[s]))
            n += aim[s] - have[s]
    slotted = ranked(rows, "shard", F.col("linked"), total)
    at = lambda values: F.get(F.array(*map(F.lit, values)), F.col("shard"))
    number = at(surplus) + F.col("slot") - at(aim)
    to, place = F.col("shard"), F.col("slot")
    for begin, s, used in free:
        moved = (F.col("slot") >= at(aim)) & (number >= begin)
        to, place = F.when(moved, F.lit(s)).otherwise(to), F.when(moved, number - begin + used).otherwise(place)
    return slotted.select(*[c for c in slotted.columns if c not in ("shard", "slot")], to.cast("int").alias("shard"), place.cast("long").alias("slot"))


def shard_documents(documents: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row; rows with equal texts are linked.

    Size is the text's bytes and one more. NULL texts are empty and linked with nothing, as empty texts are.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = settled(
        documents.select(
            F.monotonically_increasing_id().alias("node"), "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.when(F.length(text) > 0, F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))).alias("same"),
        ), "texts",
    )
    groups = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("node").alias("near"), F.count("*").alias("n")).where("n > 1")
    # Each copy looks at the first one, which stays: as many links as copies, and no two that swap places.
    n_rows = rows.count()
    members = settled(join_spread(rows.select("node", "same"), groups, "same", "n", n_rows).where("near IS NOT NULL").select("node", "near"), "links")
    # Rows without links make room for linked ones at the end, so only linked rows count towards a quota.
    labels = propagate(members.select("node"), members.where("node <> near"), -(-n_rows // shards), shards, rounds)
    placed = rows.select("node").join(labels, "node", "left").select("node", F.coalesce("shard", start_shard(shards)).alias("shard"), F.col("shard").isNotNull().alias("linked"))
    return rows.drop("same").join(even_out(settled(placed, "placed"), shards), "node").drop("node", "linked")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts that keep equal texts together."""
    shards = shard_documents(documents_of(spark, source_dir))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
