"""Table profiles and previews."""

from farebox.operators.profile import table_preview, table_profile


def test_profile_and_preview(spark):
    a = spark.range(25).withColumnRenamed("id", "x")
    b = spark.createDataFrame([(1, "p"), (2, "q")], "k int, v string")
    got = {r.table_name: (r.row_count, r.column_count) for r in table_profile(spark, {"a": a, "b": b}).collect()}
    assert got == {"a": (25, 1), "b": (2, 2)}
    assert [r.x for r in table_preview(a, 10, order=["x"]).collect()] == list(range(10))
    assert table_preview(b).count() == 2
