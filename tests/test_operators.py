"""Smaller operators: calendar star join, month filter, multi-column translation, union."""

from pyspark.sql import functions as F

from sesong.operators.lookup import translate_columns
from sesong.operators.warehouse import date_dimension, filter_month, sales_base, sales_base_with_calendar
from sesong.plans.inputs import Inputs
from sesong.sources.export_csv import union_exports


def test_calendar_join_equals_calendar_expressions(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/odd")
    a = sales_base(inputs.fact(), inputs.dictionary)
    b = sales_base_with_calendar(inputs.fact(), inputs.dictionary, date_dimension(spark))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_filter_month(spark):
    may = filter_month(date_dimension(spark), 5)
    assert may.count() == 7 * 31 and may.agg(F.min("IsSeason")).first()[0] == 1


def test_translate_columns_once_per_column(spark):
    # Made-up rows: a name that translates to another Norwegian name is not translated again.
    dictionary = spark.createDataFrame([(1, "1", "A", "B", "cz"), (2, "2", "B", "C", "cz")],
                                       "row_no bigint, id string, name_no string, name_en string, name_cz string")
    df = spark.createDataFrame([("A", "B", 1), (None, "x", 2)], "p string, q string, n int")
    got = sorted(map(tuple, translate_columns(df, dictionary).collect()), key=str)
    assert got == sorted([("B", "C", 1), (None, "x", 2)], key=str)


def test_union_exports_by_name(spark):
    a = spark.createDataFrame([("1", "x")], "ar string, varegruppe string")
    b = spark.createDataFrame([("y", "2", "3")], "varegruppe string, ar string, antall string")
    got = sorted(map(tuple, union_exports([a, b, a]).collect()), key=str)
    assert got == sorted([("1", "x", None), ("2", "y", "3"), ("1", "x", None)], key=str)
