"""Feed parsing, number printing and the export/ingest round trip."""

import os

from pyspark.sql import functions as F

from wakewatch.functions.text import format_double

FEED_DDL = "msg_id bigint, topic string, line string"


def test_format_double(spark):
    vals = [5.0, -4.4905, 1e-5, 1e7, 123456.789, 0.1 + 0.2, -0.0005, 1.5e22, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(format_double(F.col("x"))).collect()]
    assert got[:3] == ["5.0", "-4.4905", "0.00001"]
    assert got[3] == "10000000.0" and got[4] == "123456.789" and got[6] == "-0.0005"
    assert got[7] == "15000000000000000000000.0" and got[8] == "0.0"
    assert [float(s) for s in got] == vals
