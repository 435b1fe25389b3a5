"""Controls and detectors on small made-up feeds with odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.expressions import code_points


def test_code_points(spark):
    df = spark.createDataFrame([("A",), ("А",), ("a ",)], "c string")
    assert [r[0] for r in df.select(code_points(F.col("c"))).collect()] == ["U+0041", "U+0410", "U+0061 U+0020"]
