"""Physical plan checks: labelling by broadcast, no row-at-a-time Python, pruned scans."""

from abiflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_broadcasts_the_small_catalog(spark, sf001):
    plan = _plan(jobs.label_events_by_contract(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_decoding_has_no_row_at_a_time_python(spark, sf001):
    for job in (jobs.token_transfer_ledger, jobs.decode_rejects, jobs.decode_nested_events, jobs.token_balances):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan, job.__name__


def test_count_queries_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(jobs.distinct_contracts(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("ReadSchema: struct<address:string>" in line for line in scan)


def test_balances_read_the_logs_once_and_stay_out_of_python(spark, sf001):
    plan = _plan(jobs.token_balances(spark, sf001))
    scans = [line for line in plan.split("== Initial Plan ==")[-1].splitlines() if "FileScan" in line and "chain_logs" in line]
    assert len(scans) == 1
    assert "ArrowEvalPython" not in plan
