"""Token flows, against a walk through the transfers in their order."""

import random

from abiflow.operators import flows
from abiflow.operators.flows import trace_flow

LEDGER = "token string, from string, to string, value string, transaction_hash string, block_number bigint, log_index bigint"


def test_no_transfers_and_no_sources(spark):
    assert trace_flow(spark.createDataFrame([], LEDGER), ["a"]).collect() == []
    assert trace_flow(spark.createDataFrame([("t", "a", "b", "1", "x", 1, 1)], LEDGER), []).collect() == []


def test_amounts_are_stored_before_transfers_are_filtered(spark, monkeypatch):
    """A filter on the decoded amount would be planned with all of its expression."""
    plans, store = [], flows.materialize

    def spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df)

    monkeypatch.setattr(flows, "materialize", spy)
    ledger = spark.createDataFrame([("t", "a", "b", "1", "x", 1, 1), ("t", "a", "c", "0", "y", 1, 2)], LEDGER)
    assert [r.wallet for r in trace_flow(ledger, ["a"]).collect()] == ["b"]
    assert "Filter" not in plans[0]
