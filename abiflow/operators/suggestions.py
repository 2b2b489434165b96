"""Which known ABI reads most of a contract's logs.

Whether a log fits an event depends on the event's shape only: its signature
and which arguments are indexed.  So each log is tried once per shape of its
first topic, however many ABIs have that event, and the fits are summed per
ABI afterwards.  Contracts that emit events of the same shapes, and ABIs that
hold the same of these, are matched once, so no contract meets every ABI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abiflow.operators import misfits
from abiflow.operators.decode import compile_layout
from abiflow.operators.labels import checked_broadcast


def shape(layout: Column) -> Column:
    """The part of a layout's name that decides which logs fit: all but the argument names."""
    return F.regexp_replace(layout, "#[^#]*$", "")


def _set_key(column: str) -> Column:
    return F.sha2(F.concat_ws("\n", F.array_sort(F.collect_set(column))), 256)


def fitting_logs(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """(address, shape, fits): how many logs of each address fit each event shape of the catalog."""
    shapes = catalog.groupBy("topic0", shape(F.col("layout")).alias("layout")).agg(F.min("inputs_json").alias("inputs_json"))
    inputs = {r.layout: compile_layout(r.inputs_json).inputs for r in shapes.collect()}
    keyed = logs.select(F.lower("address").alias("address"), "data", "topics", F.lower(F.get("topics", F.lit(0))).alias("topic0"))
    tried = misfits.with_data_columns(keyed.join(checked_broadcast(shapes.select("topic0", "layout")), "topic0"))
    fitting = misfits.with_reasons(tried, inputs).where("reason IS NULL")
    return fitting.groupBy("address", F.col("layout").alias("shape")).agg(F.count("*").alias("fits"))


def best_abis(fits: DataFrame, catalog: DataFrame) -> DataFrame:
    """(address, abi_key, fits_then): the ABI that fits most logs of each address, of several the smallest key.

    `fits` comes from `fitting_logs`, and `catalog` has abi_key and layout.
    """
    emitted = fits.join(fits.groupBy("address").agg(_set_key("shape").alias("emits")), "address")
    held = catalog.select("abi_key", shape(F.col("layout")).alias("shape")).distinct()
    # of ABIs with the same events, only the smallest key can be chosen
    distinct = held.groupBy("abi_key").agg(_set_key("shape").alias("holds")).groupBy("holds").agg(F.min("abi_key").alias("abi_key"))
    common = emitted.select("emits", "shape").distinct().join(held.join(distinct, "abi_key"), "shape")
    choices = (
        common.groupBy("emits", "abi_key")
        .agg(F.array_sort(F.collect_set("shape")).alias("shapes"))
        .groupBy("emits", "shapes")
        .agg(F.min("abi_key").alias("abi_key"))
    )
    sums = emitted.join(choices.select("emits", "abi_key", F.explode("shapes").alias("shape")), ["emits", "shape"])
    totals = sums.groupBy("address", "abi_key").agg(F.sum("fits").alias("n"))
    best = totals.groupBy("address").agg(F.min(F.struct((-F.col("n")).alias("less"), "abi_key")).alias("best"))
    return best.select("address", "best.abi_key", (-F.col("best.less")).alias("fits_then"))
