"""The first rule that a vector row fails."""

from pyspark.sql import functions as F

from chunkwise.sources.vectors import failure_reason


def test_first_failing_rule(spark):
    nan, inf = float("nan"), float("inf")
    cases = [([1.0, -0.0], None), ([1e308, -1e308], None), (None, "null_features"), ([], "wrong_dimension"), ([nan], "wrong_dimension"),
             ([None, 1.0], "null_value"), ([None, nan], "null_value"), ([None, inf], "null_value"), ([None, None], "null_value"),
             ([nan, 1.0], "not_finite"), ([1.0, inf], "not_finite"), ([-inf, 1.0], "not_finite"), ([inf, nan], "not_finite")]
    rows = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(cases)], "i INT, features ARRAY<DOUBLE>")
    for known, expected in ((True, [r for _, r in cases]), (False, ["unknown_dataset"] * len(cases))):
        dims = F.lit(2 if known else None).cast("int")
        got = rows.select("i", failure_reason(F.col("features"), dims, F.lit(known))).orderBy("i").collect()
        assert [r[1] for r in got] == expected
