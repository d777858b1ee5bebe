"""First/last rows against a brute-force sort, and reading a registered view."""

from pyspark.sql import functions as F

from sesong.operators.ordering import first_rows, last_rows
from sesong.sources import register_view, scan_view

ROWS = [(3, "b"), (None, "a"), (1, None), (1, "a"), (2, "c"), (3, "b"), (None, None), (5, "z")]


def _key(row):
    # Ascending with nulls first, as the operators order.
    return tuple((v is not None, v if v is not None else "") for v in row)


def test_first_and_last_rows_match_a_full_sort(spark):
    df = spark.createDataFrame(ROWS, "x int, s string")
    expected = sorted(ROWS, key=_key)
    for n in (0, 1, 3, len(ROWS), len(ROWS) + 2):
        assert [tuple(r) for r in first_rows(df, ["x", "s"], n).collect()] == expected[:n]
        tail = expected[max(0, len(expected) - n):] if n else []
        assert [tuple(r) for r in last_rows(df, ["x", "s"], n).collect()] == tail


def test_first_rows_takes_sort_expressions(spark):
    df = spark.createDataFrame(ROWS, "x int, s string")
    top = first_rows(df, [F.col("x").desc_nulls_last(), "s"], 2).collect()
    assert [tuple(r) for r in top] == [(5, "z"), (3, "b")]


def test_scan_view_reads_a_registered_frame_under_an_alias(spark):
    register_view(spark.createDataFrame(ROWS, "x int, s string"), "ordering_test_view")
    b = scan_view(spark, "ordering_test_view", "b")
    assert b.where(F.col("b.x") == 3).count() == 2
