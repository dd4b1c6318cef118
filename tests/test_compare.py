"""Comparing two tables row by row."""

from farebox.operators.compare import row_differences, same_rows, uneven_groups


def test_repeated_rows_and_nulls_count(spark):
    table = lambda *rows: spark.createDataFrame(rows, "a int, b int, c string")
    old = table((1, None, "x"), (2, 2, "y"), (2, 2, "y"), (3, 3, None))
    new = table((3, 3, None), (None, 1, "x"), (2, 2, "y"))
    assert row_differences(old, new).first() == (2, 1)
    assert row_differences(old, old.orderBy("c")).first() == (0, 0)
    assert row_differences(old, table()).first() == (4, 0)
    assert row_differences(old, new, ["c"]).first() == (1, 0)
    assert same_rows(old, old.selectExpr("cast(a as long) a", "b", "c"))
    assert not same_rows(old, old.distinct())


def test_only_groups_that_differ_are_compared_in_full(spark):
    old = spark.range(20000).selectExpr("id", "repeat('long text', 20) as text")
    new = old.where("id <> 7").repartition(5)
    assert uneven_groups(old, old.repartition(3), old.columns).isEmpty()
    assert uneven_groups(old, new, old.columns).count() == 1
    assert row_differences(old, new).first() == (1, 0)
