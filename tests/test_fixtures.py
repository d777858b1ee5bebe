"""Small made-up exports and base rows with known results.

All rows are invented for the tests: two export files (one with reordered
columns, both decimal marks, a repeated line, a partial date and a totals
line) and a dictionary with two names for one product and a name defined
twice."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from sesong.config import Thresholds
from sesong.operators import seasonality as S
from sesong.plans import lines, reports, warehouse
from tests.conftest import write_tables

STD = "År,Måned,Dag,Varegruppe,Antall,Beløp m/mva"
REORDERED = "Varegruppe,Beløp m/mva,Antall,Dag,Måned,År"
TS = dt.datetime(2024, 1, 5, 8, 0)

LINES = [
    ("Data_a.csv", 2, "2019", "5", "1", "Iskrem", "2", "35,00"),
    ("Data_a.csv", 3, "2019", "5", "1", "Iskrem", "2", "35,00"),
    ("Data_a.csv", 4, "2019", "4", "30", "Softis", "1", "30.0"),
    ("Data_a.csv", 5, "2020", "2", "29", "Kaffe", "2.9", "1234,5"),
    ("Data_a.csv", 6, "2019", "6", "NA", "Suppe", "1", "10"),
    ("Data_a.csv", 7, None, None, None, None, "8", "1344,50"),
    ("Data_b.csv", 2, "2023.0", "8.0", "31.0", "Vaffel", "1", "45"),
    ("Data_b.csv", 3, "2023", "9", "1", "Kaffe", "-1", "-20,00"),
    ("Data_b.csv", 4, "2023", "9", "2", "Kaffe", "1", None),
]
FILES = [
    ("Data_a.csv", "b1", 1, dt.date(2019, 5, 1), dt.date(2019, 5, 31), STD, TS),
    ("Data_b.csv", "b2", 1, dt.date(2023, 9, 1), dt.date(2023, 9, 30), REORDERED, TS),
]
DICTIONARY = [
    (1, "1", "Iskrem", "Ice cream", "Zmrzlina"),
    (2, "2", "Softis", "Ice cream", "Zmrzlina"),
    (3, "9", "Kaffe", "Filter coffee", "Překapávaná káva"),
    (4, "3", "Kaffe", "Coffee", "Káva"),
]

EXPECTED_FACT = sorted([
    ("Ice cream", 2, D("35.00"), dt.date(2019, 5, 1)),
    ("Ice cream", 2, D("35.00"), dt.date(2019, 5, 1)),
    ("Ice cream", 1, D("30.00"), dt.date(2019, 4, 30)),
    ("Coffee", 2, D("1234.50"), dt.date(2020, 2, 29)),
    ("Vaffel", 1, D("45.00"), dt.date(2023, 8, 31)),
    ("Coffee", -1, D("-20.00"), dt.date(2023, 9, 1)),
    ("Coffee", 1, None, dt.date(2023, 9, 2)),
], key=str)


def exports(spark, scratch):
    return write_tables(spark, scratch, LINES, FILES, DICTIONARY)


def test_fact_from_raw_lines(spark, scratch):
    folder = exports(spark, scratch)
    got = sorted((tuple(r) for r in warehouse.sales_fact_load(spark, folder).collect()), key=str)
    assert got == EXPECTED_FACT


def test_audit_and_dimension(spark, scratch):
    folder = exports(spark, scratch)
    assert [tuple(r) for r in lines.missing_products(spark, folder).collect()] == [("Vaffel", 1)]
    assert warehouse.product_dimension_build(spark, folder).count() == 4
    base = warehouse.sales_base_build(spark, folder)
    assert base.count() == 7
    ice = base.where(F.col("Product_en") == "Ice cream").agg(F.sum("Price")).first()[0]
    assert ice == D("100.00")  # 200.00 would mean the join multiplied rows


def test_nothing_lost_between_fact_quarantine_and_drops(spark, scratch):
    folder = exports(spark, scratch)
    rec = {r.file_name: r for r in lines.file_reconciliation(spark, folder).collect()}
    assert (rec["Data_a.csv"].lines_read, rec["Data_a.csv"].lines_loaded, rec["Data_a.csv"].lines_dropped) == (6, 4, 2)
    assert rec["Data_b.csv"].lines_loaded == 3 and rec["Data_b.csv"].revenue_loaded == D("25.00")


# Sales-base rows for the class rules (made up): edge shares, a zero and a
# null total, refunds, a product whose rows sit in both periods, and a sale
# outside the calendar (null flag and period).
CLASS_ROWS = [
    ("at_high", "70.00", 1, "Normal"), ("at_high", "30.00", 0, "Normal"),
    ("at_low", "30.00", 1, "Normal"), ("at_low", "70.00", 0, "Normal"),
    ("rounds_up", "69999.00", 1, "Normal"), ("rounds_up", "30001.00", 0, "Normal"),
    ("float_edge", "5.81", 1, "Normal"), ("float_edge", "2.49", 0, "Normal"),
    ("zero_total", "50.00", 1, "Normal"), ("zero_total", "-50.00", 0, "Normal"),
    ("refund", "100.00", 1, "Normal"), ("refund", "-20.00", 0, "Normal"),
    ("null_price", None, 1, "Normal"),
    ("switches", "900.00", 1, "Pandemic"), ("switches", "100.00", 0, "Normal"),
    ("pandemic_only", "10.00", 1, "Pandemic"),
    ("off_calendar", "40.00", None, None),
]


def class_base(spark):
    rows = [(p, p, None if v is None else D(v), f, t) for p, v, f, t in CLASS_ROWS]
    return spark.createDataFrame(rows, "Product_en string, Product_cz string, Price decimal(18,2), "
                                       "IsSeason int, PeriodType string")


def report_rows(df):
    return [(r.Product_en, r.Total_Revenue, r.Seasonal_Revenue, r.Offseason_Revenue, r.Seasonal_Share_pct,
             r.Seasonality_Class) for r in df.collect()]


def test_class_report_default_order(spark):
    got = report_rows(S.seasonality_report(class_base(spark)))
    assert got == [
        ("float_edge", D("8.30"), D("5.81"), D("2.49"), 70.0, "Mixed"),
        ("rounds_up", D("100000.00"), D("69999.00"), D("30001.00"), 70.0, "Mixed"),
        ("null_price", None, None, D("0.00"), None, "Mixed"),
        ("at_low", D("100.00"), D("30.00"), D("70.00"), 30.0, "NonSeasonal"),
        ("switches", D("100.00"), D("0.00"), D("100.00"), 0.0, "NonSeasonal"),
        ("zero_total", D("0.00"), D("50.00"), D("-50.00"), 0.0, "NonSeasonal"),
        ("refund", D("80.00"), D("100.00"), D("-20.00"), 125.0, "Seasonal"),
        ("at_high", D("100.00"), D("70.00"), D("30.00"), 70.0, "Seasonal"),
    ]


def test_class_report_without_exclusion(spark):
    got = {r[0]: r for r in report_rows(S.seasonality_report(class_base(spark), exclude=False))}
    assert got["off_calendar"] == ("off_calendar", D("40.00"), D("0.00"), D("0.00"), 0.0, "NonSeasonal")
    assert got["pandemic_only"] == ("pandemic_only", D("10.00"), D("10.00"), D("0.00"), 100.0, "Seasonal")
    assert got["switches"] == ("switches", D("1000.00"), D("900.00"), D("100.00"), 90.0, "Seasonal")


def test_thresholds_are_parameters(spark):
    got = {r[0]: r[5] for r in report_rows(S.seasonality_report(class_base(spark), Thresholds.of("0.69", "0.31")))}
    assert got["float_edge"] == "Seasonal" and got["at_low"] == "NonSeasonal"


def test_sql_report_equals_dataframe_report(spark, scratch):
    folder = exports(spark, scratch)
    a = report_rows(reports.seasonality_report(spark, folder))
    b = report_rows(reports.parameterized_seasonality_report(spark, folder))
    assert a == b
    c = report_rows(reports.parameterized_seasonality_report(spark, folder, exclude=False))
    assert c == report_rows(reports.seasonality_report_all_years(spark, folder))
