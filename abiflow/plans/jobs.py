"""Batch jobs over a warehouse folder of log tables.

Every job takes (spark, root, ...) where root holds the tables described in
``abiflow.plans.warehouse`` and returns a DataFrame; nothing is collected
except the registry-sized event definitions that shape decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.functions.checksum import checksum_address
from abiflow.operators import addresses, catalog as cat, flows
from abiflow.operators import labels, logs as lg, proxies, registry as reg, suggestions, tokens
from abiflow.plans import decoding
from abiflow.plans.warehouse import Warehouse
from abiflow.session import fresh_dir, materialize

TRANSFER = "Transfer(address,address,uint256)"
APPROVAL = "Approval(address,address,uint256)"


# ----------------------------------------------------------------- registry


def select_abi_events(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Event entries of every registry ABI (optionally only the given names)."""
    wh = Warehouse(spark, root)
    rows = wh.registry.where(cat.usable())
    return cat.abi_events(rows, names).select("abi_key", "position", "name", "anonymous", "input_count")


def build_event_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every ABI event with its canonical signature and signature hash."""
    return Warehouse(spark, root).catalog.select(
        "abi_key", "topic0", "event", "signature", "anonymous", "inputs_json"
    )


def event_arg_sets(spark: SparkSession, root: str) -> DataFrame:
    return cat.event_arg_sets(Warehouse(spark, root).registry)


def flatten_event_args(spark: SparkSession, root: str) -> DataFrame:
    return cat.flatten_event_args(Warehouse(spark, root).catalog)


# DuckDB statement of lookup_contract_abi, used by the tests as an independent check.
CONTRACT_ABI_LOOKUP_SQL = """
WITH w AS (
    SELECT address, coalesce(nullif(alias, ''), lower(address)) AS lookup_key,
           coalesce(alias, '') <> '' AS by_alias
    FROM watched_contracts),
m AS (
    SELECT w.address, w.lookup_key, r.abi_key, r.abi_json
    FROM w LEFT JOIN abi_registry r
      ON (w.by_alias AND r.abi_key = w.lookup_key) OR (NOT w.by_alias AND lower(r.abi_key) = w.lookup_key))
SELECT address, lookup_key, min(abi_key) AS abi_key, arg_min(abi_json, abi_key) AS abi_json
FROM m GROUP BY address, lookup_key
"""


def lookup_contract_abi(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reg.lookup_abis(wh.watched, wh.registry)


def _snapshot(df: DataFrame, out: str) -> DataFrame:
    """Write a registry as a new Parquet snapshot (the old one stays intact)."""
    df.write.mode("overwrite").parquet(out)
    return df.sparkSession.read.parquet(out)


# DuckDB statement of upsert_abis with overwrite, used by the tests as an independent check.
UPSERTED_REGISTRY_SQL = """
WITH u AS (
    SELECT CASE WHEN regexp_full_match(abi_key, '0x[0-9a-fA-F]{40}') THEN lower(abi_key) ELSE abi_key END AS m,
           abi_key, abi_json, fetched_at
    FROM abi_updates WHERE abi_json IS NOT NULL),
win AS (
    SELECT m, arg_max(abi_key, (fetched_at, abi_json)) AS update_key,
           arg_max(abi_json, (fetched_at, abi_json)) AS new_json
    FROM u GROUP BY m),
r AS (
    SELECT CASE WHEN regexp_full_match(abi_key, '0x[0-9a-fA-F]{40}') THEN lower(abi_key) ELSE abi_key END AS m,
           abi_key, abi_json
    FROM abi_registry)
SELECT r.abi_key, CASE WHEN w.m IS NOT NULL THEN w.new_json ELSE r.abi_json END AS abi_json
FROM r LEFT JOIN win w ON w.m = r.m
UNION ALL
SELECT w.update_key, w.new_json FROM win w WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.m = w.m)
"""


def upsert_abis(spark: SparkSession, root: str, overwrite: bool = True, out: str | None = None) -> DataFrame:
    """Merge fetched ABIs into the registry and write the result as a snapshot."""
    wh = Warehouse(spark, root)
    out = out or fresh_dir(spark, "registry-upsert")
    return _snapshot(reg.upsert_abis(wh.registry, wh.updates, overwrite), f"{out}/registry")


def sync_abi_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """List the watched contracts' missing ABIs, merge the fetched ones, and
    write the merged registry as a new snapshot."""
    wh = Warehouse(spark, root)
    out = out or fresh_dir(spark, "registry-sync")
    missing, merged = reg.sync_registry(wh.watched, wh.registry, wh.updates)
    missing.write.mode("overwrite").parquet(f"{out}/missing")
    return _snapshot(merged, f"{out}/registry")


def resolve_proxy_abis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each proxy's implementation ABI under the proxy's keys; write the
    new registry snapshot and the proxies whose implementation lacks an ABI."""
    wh = Warehouse(spark, root)
    out = out or fresh_dir(spark, "registry-proxies")
    proxies.proxy_abi_gaps(wh.watched, wh.registry, wh.storage, wh.beacons).write.mode(
        "overwrite"
    ).parquet(f"{out}/implementations_without_abi")
    merged = reg.registry_after_inherit(wh.registry, reg.inherit_rows(wh.registry, wh.implementations))
    return _snapshot(merged, f"{out}/registry")


# DuckDB statement of resolve_proxies, used by the tests as an independent check.
PROXY_TARGETS_SQL = """
WITH slots(priority, slot) AS (VALUES
    (1, '0x360894a13ba1a3210667c828492db98dca3e2076cc3735a920a3ca505d382bbc'),
    (2, '0xa3f0ad74e5423aebfd80d3ef4346578335a9a72aeaee59ff6cb3582b35133d50'),
    (3, '0x7050c9e0f4ca769c69bd3a8ef740bc37934f8e2c036e5a723fd8ee048ed3f8c3'),
    (4, '0xc5f16f0fcc639fa48a6947836d9850f504798523bf8c9a3a87d5876cf622bcf7'),
    (5, '0x5f3b5dfeb7b28cdbd7faba78963ee202a494e2a2cc8c9978d5e30d2aebb8c197')),
w AS (SELECT DISTINCT lower(address) AS address FROM watched_contracts),
hits AS (
    SELECT lower(p.address) AS address, s.priority, '0x' || lower(right(p.value, 40)) AS target
    FROM proxy_storage p JOIN slots s ON lower(p.slot) = s.slot
    WHERE regexp_full_match(p.value, '0x[0-9a-fA-F]{64}') AND right(p.value, 40) <> repeat('0', 40)),
best AS (SELECT address, min(priority) AS priority, arg_min(target, priority) AS target FROM hits GROUP BY address)
SELECT w.address, CAST(b.priority AS INTEGER) AS priority, coalesce(b.target, w.address) AS target
FROM w LEFT JOIN best b ON b.address = w.address
"""


def resolve_proxies(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return proxies.resolve_proxies(wh.watched, wh.storage)


# DuckDB statement of resolve_beacons, built on PROXY_TARGETS_SQL.
BEACON_IMPLEMENTATIONS_SQL = f"""
WITH p AS ({PROXY_TARGETS_SQL}),
b AS (SELECT lower(beacon) AS beacon, min(lower(implementation)) AS answer FROM beacon_answers GROUP BY 1)
SELECT p.address, p.priority, CASE WHEN p.priority = 2 THEN p.target END AS beacon,
       CASE WHEN p.priority = 2 AND b.answer IS NOT NULL AND b.answer <> '0x' || repeat('0', 40)
            THEN b.answer ELSE p.target END AS implementation
FROM p LEFT JOIN b ON p.priority = 2 AND b.beacon = p.target
"""


def resolve_beacons(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).implementations


# DuckDB statement of missing_abis, built on BEACON_IMPLEMENTATIONS_SQL.
MISSING_ABIS_SQL = f"""
WITH impl AS ({BEACON_IMPLEMENTATIONS_SQL}),
w AS (SELECT coalesce(nullif(alias, ''), lower(address)) AS abi_key, coalesce(alias, '') <> '' AS by_alias
      FROM watched_contracts),
c AS (SELECT abi_key, 'contract' AS source, by_alias, 0 AS rank FROM w
      UNION ALL
      SELECT lower(implementation), 'implementation', false, 1 FROM impl WHERE implementation <> address),
best AS (SELECT abi_key, arg_min(source, rank) AS source, arg_min(by_alias, rank) AS by_alias FROM c GROUP BY abi_key),
r AS (SELECT abi_key AS rkey, abi_json,
             CASE WHEN json_valid(abi_json) AND json_type(abi_json) = 'ARRAY' THEN json_array_length(abi_json) END AS n
      FROM abi_registry),
f AS (SELECT b.abi_key, b.source,
             max(CASE WHEN r.abi_json IS NOT NULL AND coalesce(r.n, -1) <> 0 THEN 1 ELSE 0 END) AS good,
             max(CASE WHEN r.n = 0 THEN 1 ELSE 0 END) AS empty,
             max(CASE WHEN r.rkey IS NOT NULL THEN 1 ELSE 0 END) AS present
      FROM best b LEFT JOIN r
        ON (b.by_alias AND r.rkey = b.abi_key) OR (NOT b.by_alias AND lower(r.rkey) = b.abi_key)
      GROUP BY b.abi_key, b.source)
SELECT abi_key, source, CASE WHEN empty = 1 THEN 'empty' WHEN present = 1 THEN 'null' ELSE 'absent' END AS reason
FROM f WHERE good = 0
"""


def missing_abis(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reg.missing_abis(wh.watched, wh.registry, wh.implementations)


def effective_abis(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).effective


def inherit_proxy_abis(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reg.inherit_rows(wh.registry, wh.implementations)


def event_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Every watched contract's event tables and their columns, from the ABIs."""
    wh = Warehouse(spark, root)
    cc = cat.with_table_shape(wh.contract_catalog)
    return cc.select("address", "contract_name", "signature", "column_names", "column_types")


def proxy_abi_gaps(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    gaps = proxies.proxy_abi_gaps(wh.watched, wh.registry, wh.storage, wh.beacons)
    counts = lg.distinct_contracts(wh.chain_logs)
    return gaps.join(counts, "address", "left").select(
        "address", "implementation", "priority", F.coalesce("logs", F.lit(0)).cast("long").alias("logs")
    )


def checksum_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case and EIP-55 forms of every watched contract and sender address."""
    wh = Warehouse(spark, root)
    vals = (
        wh.watched.select(F.lower("address").alias("address"))
        .unionByName(wh.transactions.select(F.lower("from_address").alias("address")))
        .where(F.col("address").isNotNull())
        .distinct()
    )
    return vals.select("address", checksum_address(F.col("address")).alias("checksummed"))


# ----------------------------------------------------------------- labelling


def label_events(spark: SparkSession, root: str, abi_key: str) -> DataFrame:
    """Label every log with one shared ABI."""
    wh = Warehouse(spark, root)
    catalog = labels.shared_catalog(wh.registry, abi_key)
    return labels.label_columns(labels.label_shared(wh.logs, catalog))


def label_events_by_contract(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_columns(Warehouse(spark, root).labelled())


def filter_known_events(spark: SparkSession, root: str) -> DataFrame:
    out = labels.label_columns(Warehouse(spark, root).labelled())
    return out.where(F.col("event") != labels.UNKNOWN)


def event_counts(spark: SparkSession, root: str) -> DataFrame:
    lab = Warehouse(spark, root).labelled()
    return lab.groupBy("event").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "event")


def event_counts_by_contract(spark: SparkSession, root: str) -> DataFrame:
    lab = Warehouse(spark, root).labelled()
    return lab.groupBy(F.lower("address").alias("address"), "event").agg(F.count(F.lit(1)).alias("count"))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    lab = Warehouse(spark, root).labelled()
    return lab.groupBy(
        tokens.utc_day(F.col("block_timestamp")).alias("day"), F.lower("address").alias("address"), "event"
    ).agg(
        F.count(F.lit(1)).alias("logs"),
        F.countDistinct(F.lower("transaction_hash")).alias("transactions"),
    )


def contract_event_summary(spark: SparkSession, root: str) -> DataFrame:
    lab = Warehouse(spark, root).labelled().where(F.col("event") != labels.UNKNOWN)
    return lab.groupBy(F.lower("address").alias("address"), "signature").agg(
        F.min("event").alias("event"),
        F.count(F.lit(1)).alias("logs"),
        F.countDistinct(F.lower("transaction_hash")).alias("transactions"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.min("block_timestamp").alias("first_time"),
        F.max("block_timestamp").alias("last_time"),
    )


def unknown_topic_census(spark: SparkSession, root: str) -> DataFrame:
    lab = Warehouse(spark, root).labelled().where(F.col("event") == labels.UNKNOWN)
    return lab.groupBy(F.lower("address").alias("address"), "topic0").agg(
        F.count(F.lit(1)).alias("logs"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def abi_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per watched contract: ABI source, logs, and the share its ABI labels."""
    wh = Warehouse(spark, root)
    lab = wh.labelled().groupBy(F.lower("address").alias("address")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count(F.when(F.col("event") != labels.UNKNOWN, 1)).alias("known"),
    )
    base = wh.effective.select("address", "source").join(
        proxies.contracts(wh.watched).select("address", "contract_name"), "address"
    )
    j = base.join(lab, "address", "left")
    logs = F.coalesce("logs", F.lit(0)).cast("long")
    known = F.coalesce("known", F.lit(0)).cast("long")
    return j.select(
        "address",
        "contract_name",
        "source",
        logs.alias("logs"),
        known.alias("known"),
        F.when(logs > 0, known / logs).alias("known_share"),
    )


# ----------------------------------------------------------------- logs


# DuckDB statement of distinct_contracts, used by the tests as an independent check.
CONTRACT_LOG_COUNTS_SQL = """
SELECT lower(address) AS address, count(*) AS logs FROM chain_logs GROUP BY 1
"""


def distinct_contracts(spark: SparkSession, root: str) -> DataFrame:
    return lg.distinct_contracts(Warehouse(spark, root).chain_logs)


def filter_contract(spark: SparkSession, root: str, addresses: list[str]) -> DataFrame:
    return lg.filter_contract(Warehouse(spark, root).chain_logs, addresses)


# DuckDB statement of join_tx_sender, used by the tests as an independent check.
LOGS_WITH_SENDER_SQL = """
SELECT l.log_index, l.transaction_hash, l.transaction_index, l.address, l.data, l.topics,
       l.block_timestamp, l.block_number, l.block_hash, t.from_address AS msg_sender
FROM chain_logs l JOIN chain_transactions t ON lower(l.transaction_hash) = lower(t.hash)
"""


def join_tx_sender(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return lg.with_sender(wh.chain_logs, wh.transactions)


def extract_contract_logs(spark: SparkSession, root: str, address: str) -> DataFrame:
    """The upstream extraction: one contract's logs with their transaction's sender."""
    wh = Warehouse(spark, root)
    return lg.with_sender(lg.filter_contract(wh.chain_logs, [address]), wh.transactions)


# DuckDB statement of logs_without_transaction, used by the tests as an independent check.
LOGS_WITHOUT_TRANSACTION_SQL = """
SELECT lower(l.transaction_hash) AS transaction_hash, count(*) AS logs, min(l.block_number) AS first_block
FROM chain_logs l
WHERE NOT EXISTS (SELECT 1 FROM chain_transactions t WHERE lower(t.hash) = lower(l.transaction_hash))
GROUP BY 1
"""


def logs_without_transaction(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    lost = lg.without_transaction(wh.chain_logs, wh.transactions)
    return lost.groupBy(F.lower("transaction_hash").alias("transaction_hash")).agg(
        F.count(F.lit(1)).alias("logs"), F.min("block_number").alias("first_block")
    )


# DuckDB statement of duplicate_logs, used by the tests as an independent check.
DUPLICATE_LOGS_SQL = """
SELECT lower(transaction_hash) AS transaction_hash, log_index, count(*) AS copies,
       count(DISTINCT (log_index, transaction_hash, transaction_index, address, data, topics,
                       block_timestamp, block_number, block_hash)) AS variants
FROM chain_logs GROUP BY 1, 2 HAVING count(*) > 1
"""


def duplicate_logs(spark: SparkSession, root: str) -> DataFrame:
    return lg.duplicate_logs(Warehouse(spark, root).chain_logs)


# DuckDB statement of sender_activity, used by the tests as an independent check.
SENDER_ACTIVITY_SQL = """
SELECT lower(t.from_address) AS msg_sender, count(*) AS logs,
       count(DISTINCT lower(l.transaction_hash)) AS transactions,
       count(DISTINCT lower(l.address)) AS contracts,
       min(l.block_timestamp) AS first_time, max(l.block_timestamp) AS last_time
FROM chain_logs l JOIN chain_transactions t ON lower(l.transaction_hash) = lower(t.hash)
GROUP BY 1
"""


def sender_activity(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    j = lg.with_sender(wh.chain_logs, wh.transactions)
    return j.groupBy(F.lower("msg_sender").alias("msg_sender")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.countDistinct(F.lower("transaction_hash")).alias("transactions"),
        F.countDistinct(F.lower("address")).alias("contracts"),
        F.min("block_timestamp").alias("first_time"),
        F.max("block_timestamp").alias("last_time"),
    )


def approx_distinct_senders(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per contract (relative
    standard deviation `rsd`), with the exact log count."""
    wh = Warehouse(spark, root)
    j = lg.with_sender(wh.chain_logs, wh.transactions)
    return j.groupBy(F.lower("address").alias("address")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.approx_count_distinct(F.lower("msg_sender"), rsd).cast("double").alias("senders_estimate"),
    )


# ----------------------------------------------------------------- decoding


def decode_rejects(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Labelled logs that do not fit their event layout, with the first reason."""
    chk = Warehouse(spark, root).checked().where(F.col("reason").isNotNull())
    if strict:
        chk = decoding.raise_on_reject(chk)
    return chk.select(
        F.lower("transaction_hash").alias("transaction_hash"),
        F.lower("address").alias("address"),
        "log_index",
        "event",
        "signature",
        "reason",
    )


def wallet_event_index(spark: SparkSession, root: str) -> DataFrame:
    """One row for each address in each decoded event, and one for its transaction's sender."""
    wh = Warehouse(spark, root)
    fitting = wh.checked(with_sender=True).where(F.col("reason").isNull())
    found = addresses.with_addresses(fitting, {layout: plan.inputs for layout, plan in wh.plans.items()})
    sender = F.struct(F.lit("msg_sender").alias("argument"), F.lower("msg_sender").alias("wallet"))
    return found.withColumn("a", F.explode(F.concat("addresses", F.array(sender)))).select(
        "a.wallet",
        "a.argument",
        F.lower("address").alias("contract"),
        "event",
        "signature",
        F.lower("transaction_hash").alias("transaction_hash"),
        "log_index",
        "block_number",
        "block_timestamp",
    )


def suggest_contract_abis(spark: SparkSession, root: str) -> DataFrame:
    """For each emitting contract, the registry ABI that reads more of its logs than its present one.

    An ABI reads a log that it names and that is no misfit under it.  Returns
    the logs that the present ABI reads (`fits_now`, 0 without one), those that
    the suggested one reads, and all logs.  Contracts that no ABI would read
    better have no row.
    """
    wh = Warehouse(spark, root)
    catalog = materialize(cat.event_catalog(wh.registry.where(cat.usable())).where(~F.col("anonymous")).select("abi_key", "topic0", "layout", "inputs_json"))
    fits = materialize(suggestions.fitting_logs(wh.chain_logs, catalog))
    present = wh.contract_catalog.select("address", suggestions.shape(F.col("layout")).alias("shape")).distinct()
    now = fits.join(present, ["address", "shape"]).groupBy("address").agg(F.sum("fits").alias("fits_now"))
    logs = wh.chain_logs.groupBy(F.lower("address").alias("address")).agg(F.count("*").alias("logs"))
    found = suggestions.best_abis(fits, catalog).join(now, "address", "left").join(logs, "address")
    found = found.withColumn("fits_now", F.coalesce("fits_now", F.lit(0).cast("long"))).where("fits_then > fits_now")
    return found.select("address", "abi_key", "fits_now", "fits_then", "logs")


def decode_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    rej = decode_rejects(spark, root)
    return rej.groupBy("signature", "reason").agg(
        F.min("event").alias("event"),
        F.count(F.lit(1)).alias("rejects"),
        F.countDistinct("address").alias("contracts"),
    ).select("signature", "event", "reason", "rejects", "contracts")


def decode_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per contract: logs = unknown + rejected + decoded."""
    wh = Warehouse(spark, root)
    lab = decoding.with_reject_reason(
        decoding.dec.with_data_columns(wh.labelled()), wh.plans
    )
    unknown = F.col("event") == labels.UNKNOWN
    return lab.groupBy(F.lower("address").alias("address")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count(F.when(unknown, 1)).alias("unknown"),
        F.count(F.when(~unknown & F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(~unknown & F.col("reason").isNull(), 1)).alias("decoded"),
    )


def _named(df: DataFrame | None, names: list[str], spark: SparkSession, schema: str) -> DataFrame:
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(
        *[F.col(f"a{i}").alias(n) for i, n in enumerate(names)],
        *decoding.ENVELOPE_COLUMNS,
        *decoding.CONTEXT_COLUMNS,
    )


_ENV_SCHEMA = (
    "event string, logIndex bigint, transactionIndex bigint, transactionHash string, address string, "
    "blockHash string, blockNumber bigint, block_timestamp timestamp, msg_sender string, block_timestamp_unix bigint"
)


def decode_static_events(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    d = wh.decoded("ApprovalForAll(address,address,bool)", "110")
    return _named(d, ["owner", "operator", "approved"], spark,
                  "owner string, operator string, approved boolean, " + _ENV_SCHEMA)


def decode_wide_amounts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    d = wh.decoded("PositionAdjusted(address,int256,bool,bytes4,uint8)", "10000")
    out = _named(d, ["trader", "delta", "increase", "market", "leverage"], spark,
                 "trader string, delta string, increase boolean, market binary, leverage bigint, " + _ENV_SCHEMA)
    return decoding.hex_columns(out)


def decode_dynamic_events(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    d = wh.decoded("Noted(string,string,bytes)", "100")
    out = _named(d, ["key", "memo", "blob"], spark, "key binary, memo string, blob binary, " + _ENV_SCHEMA)
    return decoding.hex_columns(out)


def decode_nested_events(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    d = wh.decoded("OrderFilled(bytes32,(address,(uint64,bool)),(uint32,string)[])", "100")
    out = _named(
        d, ["orderId", "maker", "qty", "buy", "legs"], spark,
        "orderId binary, maker string, qty decimal(38,0), buy boolean, "
        "legs array<struct<n:bigint,note:string>>, " + _ENV_SCHEMA,
    )
    return decoding.hex_columns(out)


def hex_binary_columns(spark: SparkSession, root: str) -> DataFrame:
    """Byte-typed arguments of Noted and Routed logs, by declared type, as hex."""
    wh = Warehouse(spark, root)
    frames = []
    noted = wh.decoded("Noted(string,string,bytes)", "100")
    if noted is not None:
        frames.append(noted.select("event", "transactionHash", "logIndex", F.array("a0", "a2").alias("b")))
    routed = wh.decoded("Routed(address,uint32,bytes32)", "100")
    if routed is not None:
        frames.append(routed.select("event", "transactionHash", "logIndex", F.array("a2").alias("b")))
    if not frames:
        return spark.createDataFrame([], "event string, transactionHash string, logIndex bigint, bytes_hex array<string>")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        "event", "transactionHash", "logIndex",
        F.transform("b", lambda x: F.concat(F.lit("0x"), F.lower(F.hex(x)))).alias("bytes_hex"),
    )


# ----------------------------------------------------------------- tokens


def _ledger(wh: Warehouse, checksum: bool = False) -> DataFrame:
    """The transfer ledger; totals need no checksum case, which costs a Python step over all logs."""
    d = wh.decoded(TRANSFER, "110", checksum=checksum)
    if d is None:
        return wh.spark.createDataFrame(
            [],
            "token string, from string, to string, value string, transaction_hash string, msg_sender string, "
            "log_index bigint, block_number bigint, block_timestamp timestamp, block_timestamp_unix bigint",
        )
    return tokens.transfer_ledger(d)


def token_transfer_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every fungible token transfer with sender, recipient, exact amount and time."""
    return _ledger(Warehouse(spark, root), checksum=True)


def token_balances(spark: SparkSession, root: str) -> DataFrame:
    return tokens.balances(_ledger(Warehouse(spark, root)))


def token_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's exact balance at the end of every day on which it moved."""
    return tokens.balance_history(_ledger(Warehouse(spark, root)))


def token_supply(spark: SparkSession, root: str) -> DataFrame:
    """Circulating supply per token from its mints and burns, summed exactly."""
    return tokens.supply(_ledger(Warehouse(spark, root)))


def transfer_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return tokens.volume_daily(_ledger(Warehouse(spark, root)))


def top_token_holders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return tokens.top_holders(tokens.balances(_ledger(Warehouse(spark, root))), k)


def trace_token_flow(spark: SparkSession, root: str, sources: list[str]) -> DataFrame:
    """Every wallet that tokens of the `sources`, such as a thief's wallets, can have reached."""
    return flows.trace_flow(_ledger(Warehouse(spark, root)), sources)


def approval_state(spark: SparkSession, root: str) -> DataFrame:
    d = Warehouse(spark, root).decoded(APPROVAL, "110", with_sender=False, checksum=False)
    if d is None:
        return spark.createDataFrame([], "token string, owner string, spender string, value string, unlimited boolean, block_number bigint, log_index bigint")
    return tokens.approval_state(d)


def nft_current_owners(spark: SparkSession, root: str) -> DataFrame:
    d = Warehouse(spark, root).decoded(TRANSFER, "111", with_sender=False, checksum=False)
    if d is None:
        return spark.createDataFrame([], "token string, token_id string, owner string, block_number bigint, log_index bigint, transfers bigint")
    return tokens.nft_owners(d)


def batch_transfer_items(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    b = wh.decoded("TransferBatch(address,address,address,uint256[],uint256[])", "11100", checksum=False)
    s = wh.decoded("TransferSingle(address,address,address,uint256,uint256)", "11100", checksum=False)
    if b is None and s is None:
        return spark.createDataFrame([], "token string, transaction_hash string, log_index bigint, position int, kind string, operator string, from string, to string, id string, value string")
    return tokens.batch_items(b, s)


def latest_pool_reserves(spark: SparkSession, root: str) -> DataFrame:
    d = Warehouse(spark, root).decoded("Sync(uint112,uint112)", "00", with_sender=False, checksum=False)
    if d is None:
        return spark.createDataFrame([], "pool string, reserve0 decimal(38,0), reserve1 decimal(38,0), block_number bigint, log_index bigint, block_timestamp timestamp, syncs bigint")
    return tokens.pool_reserves(d)


def pool_swap_volume(spark: SparkSession, root: str) -> DataFrame:
    d = Warehouse(spark, root).decoded(
        "Swap(address,uint256,uint256,uint256,uint256,address)", "100001", with_sender=False, checksum=False
    )
    if d is None:
        return spark.createDataFrame([], "pool string, day date, swaps bigint, amount0_in string, amount1_in string, amount0_out string, amount1_out string, traders bigint")
    return tokens.swap_volume(d)
