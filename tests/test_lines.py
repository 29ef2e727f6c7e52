"""Lines that are told at once and lines that are judged field by field; all are made up for the test."""

import pytest
from pyspark.sql import functions as F

from chunkwise.functions.lines import PLAIN_LINE_PATTERN, clean_line, parse_line

CASES = [
    ("﻿a, 1.,\t.5 \r", True, [1.0, 0.5], None),
    ("a,1e3,-2E-1  ", True, [1000.0, -0.2], None),
    ("a,1\r,2", False, [1.0, 2.0], None),
    ("a,1d,2", False, None, "bad_number"),
    ("a,NaN,2", False, None, "not_finite"),
    ("a,1,2,3", True, None, "wrong_dimension"),
    ("a", False, None, "no_fields"),
]


@pytest.mark.parametrize("line, plain, features, reason", CASES)
def test_plain_and_other_lines(spark, line, plain, features, reason):
    row = spark.createDataFrame([(line,)], "line STRING").select(clean_line(F.col("line")).alias("c")).select(
        F.col("c").rlike(PLAIN_LINE_PATTERN).alias("plain"), parse_line(F.col("c"), F.lit(2)).alias("p")).first()
    assert (row["plain"], row["p"]["features"], row["p"]["reason"]) == (plain, features, reason)


def test_plain_lines_are_not_judged_field_by_field(spark):
    lines = spark.createDataFrame([("a, 1.5,-2e1 ",), ("b,1,x",), ("c,nan,1",)], "c STRING")
    parsed = lines.select(parse_line(F.col("c"), F.lit(2)).alias("p"))
    assert [(r["p"]["features"], r["p"]["reason"]) for r in parsed.collect()] == [
        ([1.5, -20.0], None), (None, "bad_number"), (None, "not_finite")]
    # Spark may evaluate both sides of an OR, but not the branches of a CASE that it doesn't take.
    assert "OR forall" not in parsed._jdf.queryExecution().optimizedPlan().toString()
