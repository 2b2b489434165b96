"""Integer fields and line kinds of exported logs, at their limits."""

import pytest
from pyspark.sql import functions as F

from abiflow.operators.logs import cast_log_columns
from abiflow.sources.json_logs import parse_lines


def test_integers_of_any_width_that_fit_a_bigint(spark):
    texts = ["9223372036854775807", "00000000000000000000042", " 7 ", None]
    frame = spark.createDataFrame([(t,) for t in texts], "log_index string")
    assert [r[0] for r in cast_log_columns(frame).collect()] == [2**63 - 1, 42, 7, None]


@pytest.mark.parametrize("text", ["9223372036854775808", "1.5", "x", ""])
def test_other_text_is_an_error(spark, text):
    frame = spark.createDataFrame([(text,)], "log_index string")
    with pytest.raises(Exception, match="not a base-10 integer"):
        cast_log_columns(frame).collect()


def test_white_space_around_a_line(spark):
    lines = ["\t", " \r", '\t{"address": "0x1"}', '{"address": "0x1"', ""]
    frame = spark.createDataFrame([(t,) for t in lines], "line string")
    kinds = [r[0] for r in parse_lines(frame).select(F.col("kind")).collect()]
    assert kinds == ["blank", "blank", "good", "malformed", "blank"]
