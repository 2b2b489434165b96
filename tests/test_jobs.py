"""Laws and brute-force checks of the jobs over the small test tables."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from abiflow.plans import jobs, pipelines
from abiflow.session import table


def test_labelling_keeps_every_log(spark, sf001):
    n = table(spark, sf001, "chain_logs").count()
    assert jobs.label_events_by_contract(spark, sf001).count() == n
    assert sum(r["count"] for r in jobs.event_counts(spark, sf001).collect()) == n
    assert sum(r.logs for r in jobs.distinct_contracts(spark, sf001).collect()) == n


def test_sender_join_and_its_audit_partition_the_logs(spark, sf001):
    n = table(spark, sf001, "chain_logs").count()
    joined = jobs.join_tx_sender(spark, sf001).count()
    lost = sum(r.logs for r in jobs.logs_without_transaction(spark, sf001).collect())
    assert joined + lost == n


def test_reconciliation_law(spark, sf001):
    for r in jobs.decode_reconciliation(spark, sf001).collect():
        assert r.logs == r.unknown + r.rejected + r.decoded
    rejects = jobs.decode_rejects(spark, sf001).count()
    assert sum(r.rejects for r in jobs.decode_reject_summary(spark, sf001).collect()) == rejects


def test_ledger_amounts_match_the_payload_words(spark, sf001):
    ledger = {(r.transaction_hash, r.log_index, r.token): r.value for r in jobs.token_transfer_ledger(spark, sf001).collect()}
    logs = table(spark, sf001, "chain_logs").select(
        F.lower("transaction_hash").alias("h"), "log_index", F.lower("address").alias("a"), F.lower("data").alias("d")
    ).collect()
    by_key = {(r.h, r.log_index, r.a): r.d for r in logs}
    assert ledger
    for key, value in ledger.items():
        assert value == str(int(by_key[key][2:66], 16))


def test_balances_net_to_zero_per_token(spark, sf001):
    totals = defaultdict(int)
    for r in jobs.token_balances(spark, sf001).collect():
        assert int(r.net) == int(r.received) - int(r.sent)
        totals[r.token] += int(r.net)
    assert totals and all(v == 0 for v in totals.values())


def test_top_holders_rank_by_exact_net(spark, sf001):
    bal = defaultdict(list)
    for r in jobs.token_balances(spark, sf001).collect():
        if r.holder != "0x" + "0" * 40:
            bal[r.token].append((-int(r.net), r.holder))
    top = defaultdict(list)
    for r in jobs.top_token_holders(spark, sf001).orderBy("token", "rank").collect():
        top[r.token].append(r.holder)
    for token, rows in bal.items():
        assert top[token] == [h for _, h in sorted(rows)[:10]]


def test_signed_amounts_match_twos_complement(spark, sf001):
    rows = jobs.decode_wide_amounts(spark, sf001).collect()
    logs = {
        (r.h, r.log_index): r.d
        for r in table(spark, sf001, "chain_logs")
        .select(F.lower("transaction_hash").alias("h"), "log_index", F.lower("data").alias("d"))
        .collect()
    }
    for r in rows:
        word = int(logs[(r.transactionHash, r.logIndex)][2:66], 16)
        assert r.delta == str(word - 2**256 if word >= 2**255 else word)
        assert r.market.startswith("0x") and len(r.market) == 10


def test_event_tables_count_every_labelled_log(spark, sf001):
    out = pipelines.logs_to_event_tables(spark, sf001)
    labelled = jobs.label_events_by_contract(spark, sf001)
    tx = table(spark, sf001, "chain_transactions").select(F.lower("hash").alias("transaction_hash"))
    known = labelled.where(F.col("event") != "Unknown").join(tx, "transaction_hash", "left_semi")
    assert sum(r.decoded + r.rejected for r in out.collect()) == known.count()


def test_token_supply_equals_python_integers(spark, sf001):
    zero = "0x" + "0" * 40
    minted, burned, mints, burns = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(int)
    for r in jobs.token_transfer_ledger(spark, sf001).collect():
        if r["from"].lower() == zero:
            minted[r.token] += int(r.value)
            mints[r.token] += 1
        if r["to"].lower() == zero:
            burned[r.token] += int(r.value)
            burns[r.token] += 1
    rows = jobs.token_supply(spark, sf001).collect()
    assert rows
    for r in rows:
        assert (r.mints, r.burns) == (mints[r.token], burns[r.token])
        assert int(r.minted) == minted[r.token] and int(r.burned) == burned[r.token]
        assert int(r.supply) == minted[r.token] - burned[r.token]


def test_approx_distinct_senders_within_the_error_bound(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = {
        r.address: (r.logs, r.senders)
        for r in jobs.join_tx_sender(spark, root)
        .groupBy(F.lower("address").alias("address"))
        .agg(F.count(F.lit(1)).alias("logs"), F.countDistinct(F.lower("msg_sender")).alias("senders"))
        .collect()
    }
    got = {r.address: (r.logs, r.senders_estimate) for r in jobs.approx_distinct_senders(spark, root).collect()}
    assert got.keys() == exact.keys()
    errors = []
    for address, (logs, senders) in exact.items():
        assert got[address][0] == logs
        errors.append(abs(got[address][1] - senders) / senders)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_balance_history_ends_in_the_balances(spark, sf001):
    """Running sums in Python integers; the changes of a token's day cancel out."""
    moves, sums = defaultdict(int), defaultdict(int)
    for r in jobs.token_transfer_ledger(spark, sf001).collect():
        day = dt.datetime.fromtimestamp(r.block_timestamp_unix, dt.timezone.utc).date()
        moves[r.token, r["to"].lower(), day] += int(r.value)
        moves[r.token, r["from"].lower(), day] -= int(r.value)
    expected = {}
    for (token, holder, day), change in sorted(moves.items()):
        sums[token, holder] += change
        expected[token, holder, day] = (str(change), str(sums[token, holder]))
    rows = jobs.token_balance_history(spark, sf001).collect()
    assert {(r.token, r.holder, r.day): (r.change, r.balance) for r in rows} == expected and len(rows) == len(expected)
    assert {(r.token, r.holder): int(r.net) for r in jobs.token_balances(spark, sf001).collect()} == sums
