"""Renewal chains: follow predecessor links any number of hops.

Resolved by pointer jumping: every round each unresolved contract jumps to its
current ancestor's ancestor, so a chain of length d resolves in about log2(d)
rounds of one equi-join each. The state of each round is written to the
shared checkpoint folder and read back, which keeps the plan short and lets a
lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit.functions import blank_to_null
from leakaudit.session import fresh_dir
from leakaudit.sources import files

STATE = ["contract_id", "anc", "depth", "done", "broken"]


def _initial_state(contracts: DataFrame) -> DataFrame:
    links = contracts.select("contract_id", blank_to_null("renewal_of").alias("renewal_of"))
    known = contracts.select(F.col("contract_id").alias("renewal_of")).distinct().withColumn("_known", F.lit(True))
    joined = links.where(F.col("renewal_of").isNotNull()).join(known, "renewal_of", "left")
    originals = links.where(F.col("renewal_of").isNull()).select(
        "contract_id", F.col("contract_id").alias("anc"), F.lit(0).alias("depth"), F.lit(True).alias("done"),
        F.lit(False).alias("broken"),
    )
    has_parent = F.coalesce(F.col("_known"), F.lit(False))
    renewals = joined.select(
        "contract_id",
        F.when(has_parent, F.col("renewal_of")).otherwise(F.col("contract_id")).alias("anc"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).alias("depth"),
        (~has_parent).alias("done"),
        (~has_parent).alias("broken"),
    )
    return originals.unionByName(renewals)


def _jump(state: DataFrame) -> DataFrame:
    """One pointer-jumping round over the unresolved contracts."""
    pending = state.where(~F.col("done"))
    target = state.select(
        F.col("contract_id").alias("_t_id"), F.col("anc").alias("_t_anc"), F.col("depth").alias("_t_depth"),
        F.col("done").alias("_t_done"), F.col("broken").alias("_t_broken"),
    )
    jumped = pending.join(target, pending.anc == target._t_id).select(
        "contract_id",
        F.col("_t_anc").alias("anc"),
        (F.col("depth") + F.col("_t_depth")).alias("depth"),
        F.col("_t_done").alias("done"),
        F.col("_t_broken").alias("broken"),
    )
    return state.where(F.col("done")).unionByName(jumped)


def renewal_chain_roots(contracts: DataFrame, work_dir: str | None = None) -> DataFrame:
    """For every contract: the original its chain starts from, the links followed, and whether it broke.

    A link naming no contract ends the chain at the last contract reached
    (broken). Contracts in or leading into a loop get NULL root and depth and
    broken = true. Runs one Spark job per round; stops when every contract is
    resolved or a round resolves none (only loops remain).
    """
    spark = contracts.sparkSession
    root = work_dir or fresh_dir(spark, "renewal-chains")
    path = f"{root}/round=0"
    _initial_state(contracts).write.mode("overwrite").parquet(path)
    state = spark.read.parquet(path)
    pending = state.where(~F.col("done")).count()
    rounds = 0
    while pending:
        rounds += 1
        next_path = f"{root}/round={rounds}"
        _jump(state).write.mode("overwrite").parquet(next_path)
        files.delete_own(spark, path)
        path, state = next_path, spark.read.parquet(next_path)
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    resolved = F.col("done")
    return state.select(
        "contract_id",
        F.when(resolved, F.col("anc")).alias("root_contract_id"),
        F.when(resolved, F.col("depth")).cast("int").alias("depth"),
        (F.col("broken") | ~resolved).alias("broken"),
    )


def chain_lifetime_value(contracts: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Per original contract, the whole chain behind it: size, total ACV, last end and any Active.

    Contracts of broken or looping chains count for no original.
    """
    roots = roots if roots is not None else renewal_chain_roots(contracts)
    members = roots.where(~F.col("broken") & F.col("root_contract_id").isNotNull()).join(
        contracts.select("contract_id", "acv", "end_date", "status"), "contract_id"
    )
    return members.groupBy(F.col("root_contract_id").alias("contract_id")).agg(
        F.count(F.lit(1)).alias("contracts_in_chain"),
        F.sum("acv").cast("decimal(18,2)").alias("chain_acv"),
        F.max("end_date").alias("last_end_date"),
        F.max(F.col("status") == F.lit("Active")).alias("any_active"),
    )
