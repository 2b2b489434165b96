"""Suggested ABIs against a count of every contract's logs under every ABI."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from abiflow.operators import catalog as cat
from abiflow.operators.suggestions import best_abis
from abiflow.plans import decoding, jobs
from abiflow.plans.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_equal_a_count_over_all_pairs(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip("these tables are not at hand")
    wh = Warehouse(spark, root)
    catalog = cat.event_catalog(wh.registry.where(cat.usable())).where("NOT anonymous").cache()
    logs = wh.chain_logs.withColumn("row", F.monotonically_increasing_id()).cache()
    # every log under every layout of its first topic, argument names included
    tried = logs.withColumn("topic0", F.lower(F.get("topics", F.lit(0)))).join(catalog.select("topic0", "layout", "event").distinct(), "topic0")
    checked = decoding.with_reject_reason(decoding.prepare(tried), decoding.layout_plans(catalog)).where("reason IS NULL")
    fitting = defaultdict(Counter)
    for r in checked.groupBy(F.lower("address").alias("address"), "layout").count().collect():
        fitting[r.address][r.layout] = r["count"]
    abis = defaultdict(set)
    for r in catalog.select("abi_key", "layout").collect():
        abis[r.abi_key].add(r.layout)
    present = {r.address: r.abi_key for r in wh.effective.collect()}
    total = Counter(r.address.lower() for r in logs.select("address").collect())

    expected = set()
    for address, fits in fitting.items():
        then = {key: sum(fits[x] for x in held) for key, held in abis.items()}
        now = then.get(present.get(address), 0)
        best = min(then, key=lambda key: (-then[key], key))
        if then[best] > now:
            expected.add((address, best, now, then[best], total[address]))
    assert expected
    assert sorted(map(tuple, jobs.suggest_contract_abis(spark, root).collect())) == sorted(expected)


def test_equal_abis_give_the_smallest_key(spark):
    """Made-up shapes: the contract emits A and B, and C fits none of its logs."""
    fits = spark.createDataFrame([("0x1", "A#1", 5), ("0x1", "B#1", 3), ("0x2", "B#1", 1)], "address string, shape string, fits long")
    catalog = spark.createDataFrame(
        [("k3", "A#1#x"), ("k2", "A#1#y"), ("k2", "C#1#x"), ("k4", "B#1#x"), ("k1", "C#1#x")], "abi_key string, layout string"
    )
    assert sorted(map(tuple, best_abis(fits, catalog).collect())) == [("0x1", "k2", 5), ("0x2", "k4", 1)]
    assert best_abis(fits.limit(0), catalog).collect() == []
