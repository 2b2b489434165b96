"""Event tables: runs without known logs, reruns, and streams that equal batch runs."""

import os

import pytest
from pyspark.sql import functions as F
from abiflow.plans import jobs, pipelines
from abiflow.plans.warehouse import Warehouse


def _warehouse_with(spark, root, folder, logs):
    """A table folder like `root` whose chain_logs are `logs`."""
    os.makedirs(folder)
    for name in os.listdir(root):
        if name != "chain_logs.parquet":
            os.symlink(os.path.join(root, name), os.path.join(folder, name))
    logs.write.parquet(f"{folder}/chain_logs.parquet")
    return str(folder)


@pytest.fixture()
def unknown_only(spark, sf001, tmp_path):
    # made up for the test: a topic that no ABI has
    logs = Warehouse(spark, sf001).chain_logs.withColumn("topics", F.array(F.lit("0x" + "0" * 64)))
    return _warehouse_with(spark, sf001, tmp_path / "unknown", logs.limit(50))


def test_a_batch_run_without_known_logs_writes_nothing(spark, unknown_only, tmp_path):
    assert pipelines.logs_to_event_tables(spark, unknown_only, str(tmp_path / "out")).count() == 0
    assert pipelines.sink_event_tables(spark, unknown_only, str(tmp_path / "csv")).count() == 0


def test_strict_decoding_fails_under_count(spark, sf001):
    assert jobs.decode_rejects(spark, sf001).count() > 0
    with pytest.raises(Exception, match="does not fit its event ABI"):
        jobs.decode_rejects(spark, sf001, strict=True).count()


def test_the_sender_joins_after_the_label_filter(spark, sf001):
    wh = Warehouse(spark, sf001)
    plan = wh.labelled(with_sender=True).where("event = 'Transfer'")._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2 and "__tx" in joins[0] and "__addr" in joins[1]
