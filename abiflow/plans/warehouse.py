"""A folder of log tables and the derived frames every job shares.

Tables are Parquet files named `{table}.parquet` under one root folder:
chain_logs, chain_transactions, log_shards, watched_contracts, abi_registry,
abi_updates, proxy_storage, proxy_slot_history and beacon_answers.  Derived frames are built
lazily and once per Warehouse, so a job composing several steps plans them
from the same logical sub-plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.operators import catalog as cat
from abiflow.operators import labels, logs as lg, proxies
from abiflow.plans import decoding
from abiflow.session import ensure_utc, materialize, table


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return table(self.spark, self.root, name)

    # -- source tables -------------------------------------------------------
    @cached_property
    def chain_logs(self) -> DataFrame:
        return self.table("chain_logs")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("chain_transactions")

    @cached_property
    def watched(self) -> DataFrame:
        return self.table("watched_contracts")

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("abi_registry")

    @cached_property
    def updates(self) -> DataFrame:
        return self.table("abi_updates")

    @cached_property
    def storage(self) -> DataFrame:
        return self.table("proxy_storage")

    @cached_property
    def slot_history(self) -> DataFrame:
        return self.table("proxy_slot_history")

    @cached_property
    def beacons(self) -> DataFrame:
        return self.table("beacon_answers")

    @cached_property
    def log_shards(self) -> DataFrame:
        return self.table("log_shards")

    # -- derived -------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return cat.event_catalog(self.registry)

    @cached_property
    def contract_catalog(self) -> DataFrame:
        """Every watched contract's labelling catalog, computed once per job: it
        is read for its size, for the layouts to compile, and by the join."""
        return materialize(labels.contract_catalog(self.watched, self.registry, self.storage, self.beacons))

    @cached_property
    def contract_names(self) -> DataFrame:
        """Every watched contract's name and the event names of its own ABI."""
        own = self.contract_catalog.groupBy("address").agg(F.collect_set("event").alias("own_events"))
        return materialize(proxies.contracts(self.watched).select("address", "contract_name").join(own, "address", "left"))

    def shared_catalog(self, abi_key: str) -> DataFrame:
        """The labelling catalog of one registry key, computed once."""
        return materialize(labels.shared_catalog(self.registry, abi_key))

    @cached_property
    def effective(self) -> DataFrame:
        return proxies.effective_abis(self.watched, self.registry, self.storage, self.beacons)

    @cached_property
    def implementations(self) -> DataFrame:
        return proxies.implementations(self.watched, self.storage, self.beacons)

    @cached_property
    def logs(self) -> DataFrame:
        """chain_logs with every hex column in lower case."""
        return lg.normalize_hex(self.chain_logs)

    def labelled(self, with_sender: bool = False, logs: DataFrame | None = None) -> DataFrame:
        """Logs labelled per contract; `logs` (for instance a stream) replaces chain_logs."""
        src = self.logs if logs is None else lg.normalize_hex(logs)
        lab = labels.label_by_contract(src, self.contract_catalog)
        # the sender comes last, so a filter on the label leaves fewer logs to shuffle
        return lg.with_sender(lab, self.transactions) if with_sender else lab

    @cached_property
    def plans(self) -> dict:
        return decoding.layout_plans(self.contract_catalog)

    def checked(self, with_sender: bool = False, where=None, logs: DataFrame | None = None) -> DataFrame:
        """Known labelled logs with payload bytes and their reject reason."""
        lab = self.labelled(with_sender, logs)
        if where is not None:
            lab = lab.where(where)
        return decoding.with_reject_reason(decoding.prepare(lab), self.plans)

    def layouts_of(self, signature: str, mask: str | None = None) -> list[str]:
        out = []
        for layout in sorted(self.plans):
            sig, m, _ = layout.rsplit("#", 2)
            if sig == signature and (mask is None or m == mask):
                out.append(layout)
        return out

    def decoded(
        self,
        signature: str,
        mask: str | None = None,
        with_sender: bool = True,
        checksum: bool = True,
        logs: DataFrame | None = None,
    ) -> DataFrame | None:
        """Decoded, fitting logs of every layout of one signature (positional
        columns a0..an, then envelope and context), or None when no watched
        contract has that layout."""
        by_mask: dict[str, list[str]] = {}
        for layout in self.layouts_of(signature, mask):
            by_mask.setdefault(layout.rsplit("#", 2)[1], []).append(layout)
        if not by_mask:
            return None
        chosen = {k: self.plans[k] for layouts in by_mask.values() for k in layouts}
        lab = self.labelled(with_sender, logs).where(F.col("layout").isin(list(chosen)))
        prepared = decoding.with_reject_reason(decoding.prepare(lab), chosen).where(
            F.col("reason").isNull()
        )
        frames = []
        for layouts in by_mask.values():
            # layouts that differ in argument names only share one pass
            plan = chosen[layouts[0]]
            part = decoding.decode_layout(prepared.where(F.col("layout").isin(layouts)), plan, checksum)
            names = [n for n, _ in plan.columns]
            part = part.select(
                *[F.col(n).alias(f"a{i}") for i, n in enumerate(names)],
                *decoding.ENVELOPE_COLUMNS,
                *decoding.CONTEXT_COLUMNS,
            )
            frames.append(part)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
