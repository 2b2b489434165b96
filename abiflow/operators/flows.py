"""Where tokens can have gone: wallets reached from given ones through later transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abiflow.operators.labels import checked_broadcast
from abiflow.operators.tokens import ZERO_ADDRESS
from abiflow.session import materialize


def _first(arrivals: DataFrame) -> DataFrame:
    """The earliest arrival at each wallet, per token."""
    return arrivals.groupBy("token", "wallet").agg(F.min("at").alias("at"))


def _with_hops(reached: DataFrame, source: Column) -> DataFrame:
    """Add the number of transfers between a source and each wallet.

    Every wallet points to the one it was reached from.  Each round doubles
    the length of the pointers, so long chains need few rounds.
    """
    steps = materialize(reached.select("token", "wallet", F.when(~source, F.col("at.from")).alias("up"), F.lit(1).alias("hops")))
    while steps.where("up IS NOT NULL").limit(1).count():
        above = steps.select("token", F.col("wallet").alias("up"), F.col("up").alias("next"), F.col("hops").alias("more"))
        steps = materialize(
            steps.join(above, ["token", "up"], "left").select(
                "token", "wallet", F.col("next").alias("up"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")
            )
        )
    return reached.join(steps.select("token", "wallet", "hops"), ["token", "wallet"])


def trace_flow(ledger: DataFrame, sources: list[str]) -> DataFrame:
    """Every wallet that tokens of `sources` can have reached, by its first such transfer.

    `ledger` has the columns of the transfer ledger.  A transfer of more than
    nothing counts if a source sent it, or a wallet that a counting transfer
    of the same token had reached before.  The zero address passes nothing on
    unless it is a source.  Returns per token and wallet that transfer, the
    wallet it came from, and the hops from a source; sources have no rows.

    Each round follows the transfers of wallets that the last one reached, or
    reached earlier than known, so there are as many rounds as the longest
    chain has hops.  Few wallets are broadcast, and many are joined by shuffle.
    """
    given = sorted({s.lower() for s in sources})
    # amounts are long expressions over payload words; a filter on stored columns keeps them out of its condition
    moved = materialize(
        ledger.select(
            "token",
            F.lower("from").alias("from"),
            F.lower("to").alias("wallet"),
            F.struct("block_number", "log_index", "transaction_hash", F.lower("from").alias("from")).alias("at"),
            (F.col("value") != "0").alias("counts"),
        )
    )
    transfers = moved.where(F.col("counts") & ~F.col("wallet").isin(given)).drop("counts")
    new = reached = materialize(_first(transfers.where(F.col("from").isin(given))))
    passed_on = transfers.where(~F.col("from").isin(given))
    while new.limit(1).count():
        senders = new.where(F.col("wallet") != ZERO_ADDRESS).select("token", F.col("wallet").alias("from"), F.col("at").alias("since"))
        later = F.struct("at.block_number", "at.log_index") > F.struct("since.block_number", "since.log_index")
        found = _first(passed_on.join(checked_broadcast(senders), ["token", "from"]).where(later))
        known = reached.withColumnRenamed("at", "known")
        new = materialize(found.join(known, ["token", "wallet"], "left").where("known IS NULL OR at < known").select("token", "wallet", "at"))
        reached = materialize(_first(reached.union(new)))
    return _with_hops(reached, F.col("at.from").isin(given)).select(
        "token", "wallet", "at.from", "at.transaction_hash", "at.block_number", "at.log_index", "hops"
    )
