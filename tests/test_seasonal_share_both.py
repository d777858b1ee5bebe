"""The one-pass excluded/all-years split equals the two separate reports."""

import datetime as dt
from decimal import Decimal

from sesong.operators import seasonality as S

BASE_SCHEMA = ("Product_en string, Product_cz string, Amount_pcs bigint, Price decimal(18,2), Date date, "
               "Year int, Month int, Day int, IsSeason int, PeriodType string")


def _row(en, cz, price, year, month, period):
    season = None if period is None else int(month in (5, 6, 7, 8))
    p = None if price is None else Decimal(price)
    return (en, cz, 1, p, dt.date(year, month, 1), year, month, 1, season, period)


ROWS = [
    _row("a", "A", "10.00", 2019, 6, "Normal"),
    _row("a", "A", "30.00", 2019, 1, "Normal"),
    _row("a", "A", "50.00", 2021, 6, "Pandemic"),
    _row("b", None, "5.00", 2020, 7, "Pandemic"),          # only pandemic rows: absent when excluded
    _row("c", "C", None, 2023, 7, "Normal"),                # null price only: null total
    _row("d", "D", "-4.00", 2023, 6, "Normal"),             # refund and sale cancel out: zero total
    _row("d", "D", "4.00", 2023, 2, "Normal"),
    _row(None, None, "7.00", 2018, 12, None),               # off the calendar: null period
    _row("e", "E", "100.00", 2024, 8, "Normal"),
]


def _by_key(rows, cols):
    return {(r["Product_en"], r["Product_cz"]): tuple(r[c] for c in cols) for r in rows}


def test_matches_two_separate_reports(spark):
    base = spark.createDataFrame(ROWS, BASE_SCHEMA)
    both = S.seasonal_share_both(base).collect()
    for variant, excluded in (("excluded", True), ("all", False)):
        report = S.classify(S.seasonal_share(base, excluded)).collect()
        expected = _by_key(report, ("Total_Revenue", "Seasonal_Share", "Seasonality_Class"))
        present = [r for r in both if variant == "all" or r["in_excluded"]]
        got = _by_key(present, (f"Total_Revenue_{variant}", f"Seasonal_Share_{variant}",
                                f"Seasonality_Class_{variant}"))
        assert got == expected
    absent = [r for r in both if not r["in_excluded"]]
    assert {(r["Product_en"], r["Product_cz"]) for r in absent} == {("b", None), (None, None)}
    assert all(r["Seasonality_Class_excluded"] is None for r in absent)
