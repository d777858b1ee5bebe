"""Laws the jobs must keep, over the sf0.001 and odd tables."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sesong.functions import parse_amount
from sesong.operators import seasonality as S
from sesong.operators.cleaning import checked_lines, drop_incomplete_dates, listed_lines, quarantine
from sesong.plans import reports
from sesong.plans.inputs import Inputs
from sesong.sources.tables import ExportTables, read_tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def totals(df):
    return tuple(df.agg(F.count(F.lit(1)), F.sum("Price"), F.sum("Amount_pcs")).first())


def test_star_join_keeps_rows_and_sums(spark, folder):
    inputs = Inputs(spark, folder)
    assert totals(inputs.base()) == totals(inputs.fact())


def test_fact_and_quarantine_cover_dated_lines_once(spark, folder):
    inputs = Inputs(spark, folder)
    dated = drop_incomplete_dates(listed_lines(inputs.lines, inputs.files)).count()
    assert inputs.fact().count() + quarantine(checked_lines(inputs.lines, inputs.files)).count() == dated


def test_split_adds_up_when_flags_and_prices_are_present(spark, folder):
    shares = reports.seasonal_share_report(spark, folder)
    bad = shares.where(F.col("Total_Revenue").isNotNull()
                       & (F.col("Seasonal_Revenue") + F.col("Offseason_Revenue") != F.col("Total_Revenue")))
    # Every 'Normal' row has a flag, so only groups with null prices may differ.
    null_groups = (Inputs(spark, folder).base().where((F.col("PeriodType") == "Normal") & F.col("Price").isNull())
                   .select("Product_en", "Product_cz").distinct())
    assert bad.join(null_groups, ["Product_en", "Product_cz"], "left_anti").count() == 0


def test_report_does_not_depend_on_partitioning(spark, folder):
    t = read_tables(spark, folder)
    shuffled = ExportTables(t.lines.repartition(37), t.files.repartition(5), t.dictionary.repartition(3))
    a = S.seasonality_report(Inputs(spark, folder).base()).collect()
    b = S.seasonality_report(Inputs(spark, folder, tables=shuffled).base()).collect()
    assert a == b


def test_sql_report_equals_dataframe_report(spark, folder):
    assert (reports.parameterized_seasonality_report(spark, folder, "0.65", "0.35").collect()
            == reports.seasonality_report(spark, folder, "0.65", "0.35").collect())


amounts = st.tuples(st.integers(-10**6, 10**6), st.integers(0, 999), st.sampled_from([",", "."]))


@settings(max_examples=5, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=40))
def test_parse_amount_rounds_half_up(spark, values):
    texts = [f"{i}{mark}{frac:03d}" for i, frac, mark in values]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_amount("t")).collect()]
    want = [Decimal(t.replace(",", ".")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for t in texts]
    assert got == want
