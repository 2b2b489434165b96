"""The end-to-end jobs: JSON-lines export shards to labelled logs (stage one),
labelled logs to event tables (stage two), and chain logs to event tables.

Output folders default to a fresh folder under spark.checkpoint.dir; the
returned DataFrames report what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.operators import labels, logs as lg, proxies, registry as reg
from abiflow.plans import decoding, tables
from abiflow.plans.warehouse import Warehouse
from abiflow.session import fresh_dir, materialize
from abiflow.sources import csv_logs, json_logs


# ----------------------------------------------------------------- export shards


def scan_json_logs(spark: SparkSession, path: str) -> DataFrame:
    return json_logs.read_logs(spark, path)


def scan_json_logs_by_suffix(spark: SparkSession, path: str, suffix: str = ".json") -> DataFrame:
    """The low-memory reader: only shards whose name ends with `suffix`."""
    return json_logs.read_logs(spark, path, suffix)


def scan_json_rejects(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    return json_logs.json_rejects(spark, path, strict=strict)


def file_line_counts(spark: SparkSession, path: str) -> DataFrame:
    return json_logs.line_counts(spark, path)


def ingest_audit(spark: SparkSession, path: str) -> DataFrame:
    return json_logs.ingest_audit(spark, path)


def cast_log_columns(spark: SparkSession, path: str) -> DataFrame:
    return lg.cast_log_columns(json_logs.read_logs(spark, path))


def block_time(spark: SparkSession, path: str) -> DataFrame:
    raw = json_logs.read_logs(spark, path)
    ts = json_logs.parse_block_time(F.col("block_timestamp"))
    return raw.select(
        "file",
        F.lower("transaction_hash").alias("transaction_hash"),
        F.col("log_index").cast("long").alias("log_index"),
        ts.alias("block_timestamp"),
        F.unix_seconds(ts).alias("block_timestamp_unix"),
    )


def block_dates(spark: SparkSession, path: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Each transaction's UTC block date (from its lowest (block, log) line)."""
    raw = json_logs.read_logs(spark, path)
    ts = json_logs.parse_block_time(F.col("block_timestamp"))
    rows = raw.select(
        F.lower("transaction_hash").alias("transaction_hash"),
        F.col("block_number").cast("long").alias("bn"),
        F.col("log_index").cast("long").alias("li"),
        F.unix_seconds(ts).alias("secs"),
    )
    first = rows.groupBy("transaction_hash").agg(F.min(F.struct("bn", "li", "secs")).alias("k"))
    day = F.date_from_unix_date(F.floor(F.col("k.secs") / F.lit(86400)).cast("int"))
    return first.select("transaction_hash", F.date_format(day, fmt).alias("date"))


def typed_shard_logs(spark: SparkSession, path: str, suffix: str | None = None) -> DataFrame:
    """Good export lines as typed logs (no line numbers needed)."""
    logs, _ = json_logs.typed_logs(json_logs.parse_lines(json_logs.read_text(spark, path, suffix)))
    return logs


def quarantine(spark: SparkSession, path: str, suffix: str | None = None) -> DataFrame:
    """Bad export lines with shard, line number and text."""
    _, bad = json_logs.typed_logs(json_logs.parse_lines(json_logs.read_lines(spark, path, suffix)))
    return bad


def ingest_log_shards(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Typed logs table plus a quarantine of bad lines, both written under `out`."""
    out = out or fresh_dir(spark, "ingest")
    typed_shard_logs(spark, path).write.mode("overwrite").parquet(f"{out}/logs")
    quarantine(spark, path).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/logs")


def _column_names(keys: list[str]) -> dict[str, str]:
    """A column for each key, in order; a name that is taken, ignoring case, gets a number."""
    taken, found = {c.lower() for c in LABELLED_COLUMNS}, {}
    for key in keys:
        name, n = key, 2
        while name.lower() in taken:
            name, n = f"{key}_{n}", n + 1
        taken.add(name.lower())
        found[key] = name
    return found


def consolidate_all_fields(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Typed export logs with every further key of their lines in `extra`.

    Writes them under `out` as one CSV table in which each further key is a
    column of its own (`columns` lists both names, which differ where two keys
    differ in case only), and the bad lines to a quarantine.  The keys are
    found in the data, so a key that first appears in a late shard has its
    column too.
    """
    out = out or fresh_dir(spark, "consolidate")
    logs, _ = json_logs.typed_logs(json_logs.parse_lines(json_logs.read_text(spark, path)), further=True)
    logs.write.mode("overwrite").parquet(f"{out}/logs")
    quarantine(spark, path).write.mode("overwrite").parquet(f"{out}/quarantine")
    logs = spark.read.schema(logs.schema).parquet(f"{out}/logs")
    keys = [r.name for r in logs.select(F.explode("extra").alias("e")).select("e.name").distinct().orderBy("name").collect()]
    names = _column_names(keys)
    spark.createDataFrame(list(names.items()), "key string, column string").write.mode("overwrite").parquet(f"{out}/columns")
    fields = logs.withColumn("__fields", F.map_from_entries("extra"))
    wide = [F.try_element_at("__fields", F.lit(key)).alias(name) for key, name in names.items()]
    csv_logs.write_logs_csv(fields.select(*[c for c in logs.columns if c != "extra"], *wide), f"{out}/csv")
    return logs


def merge_log_exports(spark: SparkSession, path: str, root: str, out: str | None = None) -> DataFrame:
    """The export shards at `path` and the log table under `root` as one table
    that holds every log once, with the bad lines in a quarantine."""
    out = out or fresh_dir(spark, "merged")
    wh = Warehouse(spark, root)
    merged = lg.merge_logs([wh.chain_logs, typed_shard_logs(spark, path)], wh.transactions)
    merged.write.mode("overwrite").parquet(f"{out}/logs")
    quarantine(spark, path).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(merged.schema).parquet(f"{out}/logs")


def tx_context_conflicts(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Transactions whose export lines disagree on sender or time, and the sender that their context keeps.

    The context comes from known events only, so a transaction without one has no chosen sender.
    """
    logs = label_shard_logs(spark, path, root)
    conflicts = logs.groupBy("transaction_hash").agg(
        F.sort_array(F.collect_set("msg_sender")).alias("senders"), F.countDistinct("block_timestamp").alias("times")
    ).where((F.size("senders") > 1) | (F.col("times") > 1))
    chosen = lg.first_log_context(logs.where(F.col("event") != labels.UNKNOWN)).select(
        F.col("transactionHash").alias("transaction_hash"), F.col("msg_sender").alias("chosen_sender")
    )
    return conflicts.join(chosen, "transaction_hash", "left")


# ----------------------------------------------------------------- stage one


def label_shard_logs(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Typed export logs labelled with their own contract's effective ABI."""
    wh = Warehouse(spark, root)
    return labels.label_by_contract(typed_shard_logs(spark, path), wh.contract_catalog)


#: Why a labelled log is rejected whose event no catalog at hand defines.
NO_DEFINITION = "NO_DEFINITION"

LABELLED_COLUMNS = [
    "file",
    "log_index",
    "transaction_hash",
    "transaction_index",
    "address",
    "data",
    "topics",
    "block_timestamp",
    "block_number",
    "block_hash",
    "msg_sender",
    "event",
]


def preprocess_logs(spark: SparkSession, path: str, root: str, out: str | None = None) -> DataFrame:
    """Stage one: label every export shard's logs, write them as one CSV table,
    report rejected lines and the catalog, and return per-event counts."""
    out = out or fresh_dir(spark, "preprocess")
    labelled = label_shard_logs(spark, path, root).select(*LABELLED_COLUMNS)
    labelled.write.mode("overwrite").parquet(f"{out}/labelled_parquet")
    staged = spark.read.parquet(f"{out}/labelled_parquet")
    csv_logs.write_logs_csv(staged, f"{out}/labelled_csv")
    json_logs.json_rejects(spark, path).write.mode("overwrite").parquet(f"{out}/rejected_lines")
    Warehouse(spark, root).contract_catalog.select(
        "address", "contract_name", "signature", "event", "topic0"
    ).write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/labelled_parquet").groupBy("event").agg(
        F.count(F.lit(1)).alias("count")
    )


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled logs written by stage one, typed again."""
    df = csv_logs.read_logs_csv(spark, path)
    return df.withColumn("topics", csv_logs.parse_topics("topics")).withColumn(
        "block_timestamp", json_logs.parse_block_time(F.col("block_timestamp"))
    )


def known_labelled(spark: SparkSession, labelled_csv: str) -> DataFrame:
    return read_labelled_csv(spark, labelled_csv).where(F.col("event") != labels.UNKNOWN)


def dedup_tx_context(spark: SparkSession, path: str, root: str) -> DataFrame:
    """One context row per transaction from stage one's known labelled logs."""
    out = fresh_dir(spark, "preprocess")
    preprocess_logs(spark, path, root, out)
    return lg.first_log_context(known_labelled(spark, f"{out}/labelled_csv"))


def layout_plans(wh: Warehouse, shared: DataFrame | None) -> dict:
    """Plans of the contracts' own layouts and of those in the shared catalog."""
    return wh.plans if shared is None else {**decoding.layout_plans(shared), **wh.plans}


def relabel(wh: Warehouse, known: DataFrame, plans: dict, shared: DataFrame | None = None) -> DataFrame:
    """Recover each known log's layout from its contract's catalog, or else from
    the shared catalog that labelled it.  Every log stays: one that neither
    defines is a reject."""
    lab = labels.label_by_contract(known.withColumnRenamed("event", "__given"), wh.contract_catalog)
    if shared is not None:
        lab = labels.fill_from_shared(lab, shared, wh.contract_names)
    lab = lab.withColumn("event", F.col("__given")).drop("__given")
    checked = decoding.with_reject_reason(decoding.prepare(lab), plans)
    return checked.withColumn("reason", F.when(F.col("layout").isNull(), NO_DEFINITION).otherwise(F.col("reason")))


def join_tx_context(spark: SparkSession, path: str, root: str) -> DataFrame:
    out = fresh_dir(spark, "preprocess")
    preprocess_logs(spark, path, root, out)
    wh = Warehouse(spark, root)
    known = known_labelled(spark, f"{out}/labelled_csv")
    fitting = relabel(wh, known, wh.plans).where(F.col("reason").isNull())
    logs = fitting.select(F.lower("transaction_hash").alias("transactionHash"), F.col("log_index").alias("logIndex"), "event")
    return logs.join(lg.first_log_context(known), "transactionHash")


# ----------------------------------------------------------------- stage two


def _table_report(staged: DataFrame, plans: dict, spark: SparkSession) -> DataFrame:
    shapes = tables.layout_shapes(spark, plans)
    s = tables.summary(staged).where(F.col("decoded") > 0)
    return s.join(shapes, "layout")


def parse_labelled(
    spark: SparkSession, labelled_csv: str, root: str, out: str, fmt: str = "csv", abi_key: str | None = None
) -> DataFrame:
    """Stage two over a labelled-logs CSV: decode into one table per contract
    and layout, time and sender from each transaction's first known log.

    `abi_key` names the shared ABI that labelled the logs, if one did; it
    defines the events that a contract's own ABI lacks."""
    wh = Warehouse(spark, root)
    shared = wh.shared_catalog(abi_key) if abi_key is not None else None
    plans = layout_plans(wh, shared)
    known = known_labelled(spark, labelled_csv)
    checked = tables.with_context(relabel(wh, known, plans, shared), lg.first_log_context(known))
    run = tables.new_run(out)
    staged = tables.stage(checked, f"{run}/_staged")
    tables.write_rejects(staged, f"{run}/rejects")
    tables.write_tables(staged, plans, f"{run}/tables", fmt=fmt)
    tables.publish(spark, out, run)
    return _table_report(staged, plans, spark).select(
        "contract_name", "event", "signature", "table_name", F.col("decoded").alias("rows"), "columns"
    )


def parse_all_events(spark: SparkSession, path: str, root: str, out: str | None = None) -> DataFrame:
    """Stage one then stage two, meeting in the labelled-logs CSV."""
    out = out or fresh_dir(spark, "parse")
    preprocess_logs(spark, path, root, f"{out}/stage1")
    return parse_labelled(spark, f"{out}/stage1/labelled_csv", root, f"{out}/stage2")


# ----------------------------------------------------------------- chain logs


def checked_chain_logs(wh: Warehouse) -> DataFrame:
    """Chain logs with a transaction, labelled, known, with their reject reason."""
    return wh.checked(with_sender=True)


def logs_to_event_tables(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Chain logs to decoded event tables (plus a reject table), returning
    per contract and signature the decoded and rejected counts."""
    out = out or fresh_dir(spark, "event-tables")
    wh = Warehouse(spark, root)
    run = tables.new_run(out)
    staged = tables.stage(checked_chain_logs(wh), f"{run}/_staged")
    tables.write_rejects(staged, f"{run}/rejects")
    tables.write_tables(staged, wh.plans, f"{run}/tables", fmt=fmt)
    tables.publish(spark, out, run)
    return tables.summary(staged).groupBy("address", "event", "signature").agg(
        F.sum("decoded").alias("decoded"), F.sum("rejected").alias("rejected")
    )


def sink_event_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The decoded logs written as CSV tables, one per contract and layout."""
    out = out or fresh_dir(spark, "event-csv")
    wh = Warehouse(spark, root)
    run = tables.new_run(out)
    staged = tables.stage(checked_chain_logs(wh), f"{run}/_staged")
    tables.write_tables(staged, wh.plans, f"{run}/tables", fmt="csv")
    tables.publish(spark, out, run)
    return _table_report(staged, wh.plans, spark).select(
        "contract_name", "signature", "table_name", F.col("decoded").alias("rows"), "column_names"
    )


def decode_full_abi_types(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode every event layout of every watched contract, whatever its ABI
    types, into per-layout Parquet tables; report each table's shape."""
    out = out or fresh_dir(spark, "full-types")
    wh = Warehouse(spark, root)
    run = tables.new_run(out)
    staged = tables.stage(checked_chain_logs(wh), f"{run}/_staged")
    tables.write_tables(staged, wh.plans, f"{run}/tables", fmt="parquet")
    tables.publish(spark, out, run)
    return _table_report(staged, wh.plans, spark).select(
        "contract_name", "signature", "table_name", F.col("decoded").alias("rows"), "rejected", "column_names"
    )


def shared_abi_event_tables(spark: SparkSession, root: str, abi_key: str, out: str | None = None) -> DataFrame:
    """Chain logs of all contracts, watched or not, to event tables by one registry ABI.

    The ABI that names a log also decodes it, whatever its contract's own ABI
    says.  One table per event layout, and one of misfits; returns per
    signature the contracts, the known logs and how many of them were decoded
    and rejected.
    """
    out = out or fresh_dir(spark, "shared-events")
    wh = Warehouse(spark, root)
    catalog = wh.shared_catalog(abi_key)
    plans = decoding.layout_plans(catalog)
    known = labels.label_shared(wh.logs, labels.with_event_tables(catalog)).where(F.col("event") != labels.UNKNOWN)
    checked = decoding.with_reject_reason(decoding.prepare(lg.with_sender(known, wh.transactions)), plans)
    run = tables.new_run(out)
    staged = tables.stage(checked, f"{run}/_staged")
    tables.write_rejects(staged, f"{run}/rejects")
    tables.write_tables(staged, plans, f"{run}/tables")
    tables.publish(spark, out, run)
    return staged.groupBy("event", "signature").agg(
        F.countDistinct(F.lower("address")).alias("contracts"),
        F.count(F.lit(1)).alias("known"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("decoded"),
        F.count("reason").alias("rejected"),
    )


def event_tables_across_upgrades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Chain logs to event tables, each log by the ABI that its proxy's implementation had at its block.

    So an upgrade changes nothing about the logs before it.  Writes one table
    per contract and event layout, and one of misfits; returns the decoded and
    rejected logs per contract, implementation and signature.
    """
    out = out or fresh_dir(spark, "upgrades")
    wh = Warehouse(spark, root)
    in_force = materialize(proxies.implementations_by_block(wh.watched, wh.slot_history, wh.beacons))
    catalog = materialize(labels.catalog_by_block(wh.watched, wh.registry, in_force))
    plans = decoding.layout_plans(catalog)
    known = lg.with_sender(labels.label_by_block(wh.logs, catalog), wh.transactions)
    checked = decoding.with_reject_reason(decoding.prepare(known), plans)
    run = tables.new_run(out)
    staged = tables.stage(checked, f"{run}/_staged")
    tables.write_rejects(staged, f"{run}/rejects")
    tables.write_tables(staged, plans, f"{run}/tables")
    tables.publish(spark, out, run)
    return staged.groupBy("address", "implementation", "event", "signature").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("decoded"), F.count("reason").alias("rejected")
    )


def backfill_fetched_abis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the logs that only freshly fetched ABIs can name, and add them to the event tables.

    `out` is a folder of `logs_to_event_tables`.  The merged registry is
    written there as a new snapshot, and the recovered logs next to the tables
    they belong to (`tables.read_events` reads both).  Logs that had a label
    are neither read into a table again nor renamed.  The rows belong to the
    registry that lacked the ABIs: a rerun, also with more updates, replaces
    them, and once the snapshot is the registry, the next backfill adds to
    them.  Returns per contract and new signature the decoded and rejected logs.
    """
    out = out or fresh_dir(spark, "backfill")
    wh = Warehouse(spark, root)
    known_before = wh.registry.agg(F.sum(F.xxhash64("abi_key", "abi_json").cast("decimal(38,0)"))).first()[0]
    folder = f"{out}/backfills/of={known_before or 0}"
    reg.upsert_abis(wh.registry, wh.updates, overwrite=True).write.mode("overwrite").parquet(f"{folder}/registry")
    registry = spark.read.schema("abi_key string, abi_json string").parquet(f"{folder}/registry")
    # a log was unknown if its contract's catalog had no event with its first topic
    new = labels.contract_catalog(wh.watched, registry, wh.storage, wh.beacons)
    added = materialize(new.join(wh.contract_catalog, ["address", "topic0"], "left_anti"))
    plans = decoding.layout_plans(added)
    recovered = labels.label_by_contract(wh.logs, added).where(F.col("event") != labels.UNKNOWN)
    checked = decoding.with_reject_reason(decoding.prepare(lg.with_sender(recovered, wh.transactions)), plans)
    staged = tables.stage(checked, f"{folder}/_staged")
    tables.write_rejects(staged, f"{folder}/rejects")
    tables.write_tables(staged, plans, f"{folder}/tables")
    return tables.summary(staged).groupBy(F.lower("address").alias("address"), "event", "signature").agg(
        F.sum("decoded").alias("decoded"), F.sum("rejected").alias("rejected")
    )
