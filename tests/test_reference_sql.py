"""The SQL-stateable jobs against their DuckDB statements, on clean and odd tables."""

import datetime as dt
import os

import duckdb
import pytest

from abiflow.plans import jobs

CASES = [
    (jobs.resolve_proxies, jobs.PROXY_TARGETS_SQL),
    (jobs.resolve_beacons, jobs.BEACON_IMPLEMENTATIONS_SQL),
    (jobs.lookup_contract_abi, jobs.CONTRACT_ABI_LOOKUP_SQL),
    (jobs.missing_abis, jobs.MISSING_ABIS_SQL),
    (jobs.upsert_abis, jobs.UPSERTED_REGISTRY_SQL),
    (jobs.distinct_contracts, jobs.CONTRACT_LOG_COUNTS_SQL),
    (jobs.join_tx_sender, jobs.LOGS_WITH_SENDER_SQL),
    (jobs.logs_without_transaction, jobs.LOGS_WITHOUT_TRANSACTION_SQL),
    (jobs.duplicate_logs, jobs.DUPLICATE_LOGS_SQL),
    (jobs.sender_activity, jobs.SENDER_ACTIVITY_SQL),
]

TABLES = ["chain_logs", "chain_transactions", "watched_contracts", "proxy_storage", "beacon_answers", "abi_registry", "abi_updates"]


def _cell(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return _cell(v.tolist())
    return v


def _rows(columns, records):
    return sorted((tuple(_cell(r[c]) for c in columns) for r in records), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_equals_its_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    got = job(spark, root)
    columns = got.columns
    mine = _rows(columns, [r.asDict() for r in got.collect()])
    con = _duck(root)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert names == columns
    theirs = _rows(columns, [dict(zip(names, row)) for row in rel.fetchall()])
    assert mine == theirs
