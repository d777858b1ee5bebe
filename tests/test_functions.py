import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sesong.config import CalendarSpec
from sesong.functions import (
    assemble_date, classify_share, format_amount, iso_date_text, normal_form, null_tokens, parse_amount,
    parse_quantity, period_type, safe_share, season_flag, share_percent, whole_number, zero_pad,
)
from sesong.operators.warehouse import date_dimension


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_zero_pad_never_cuts(spark):
    assert one_col(spark, [5, 12, 123], zero_pad, "int") == ["05", "12", "123"]


def test_iso_date_text(spark):
    df = spark.createDataFrame([(2023, 5, 7), (2023, 12, 31), (2023, 1, 123), (None, 1, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(iso_date_text("y", "m", "d")).collect()]
    assert got == ["2023-05-07", "2023-12-31", "2023-01-123", None]


def test_null_tokens(spark):
    vals = ["", "NA", "N/A", "n/a", "nan", "NaN", "NULL", "null", "None", None, " NA", "0", "x"]
    assert one_col(spark, vals, null_tokens) == [None] * 10 + [" NA", "0", "x"]


def test_assemble_date_from_text_parts(spark):
    df = spark.createDataFrame([("2020", "2", "29"), ("2023.0", "8.0", "31.0"), ("2023", "2", "29"),
                                ("2023", "1", "32"), ("2023", "2.5", "1"), ("abc", "1", "1")],
                               "y string, m string, d string")
    got = [r[0] for r in df.select(assemble_date(whole_number("y"), whole_number("m"), whole_number("d"))).collect()]
    assert got == [dt.date(2020, 2, 29), dt.date(2023, 8, 31), None, None, None, None]


def test_parse_amount(spark):
    vals = ["12,5", "12.5", "1e3", "1,234", "2,675", None, "1 234,50", "1.234,50", "-20,00", "45"]
    expected = [Decimal("12.50"), Decimal("12.50"), Decimal("1000.00"), Decimal("1.23"), Decimal("2.68"),
                None, None, None, Decimal("-20.00"), Decimal("45.00")]
    assert one_col(spark, vals, parse_amount) == expected


def test_parse_quantity_truncates_toward_zero(spark):
    assert one_col(spark, ["2.9", "-2.9", "3.0", None, "x", "8"], parse_quantity) == [2, -2, 3, None, None, 8]


def test_format_amount(spark):
    df = spark.createDataFrame([(Decimal("1234.5"),), (Decimal("-20"),), (None,), (Decimal("0"),)], "v decimal(18,2)")
    assert [r[0] for r in df.select(format_amount("v")).collect()] == ["1234,50", "-20,00", None, "0,00"]


def test_season_flag_and_period(spark):
    assert one_col(spark, [4, 5, 8, 9], season_flag, "int") == [0, 1, 1, 0]
    assert one_col(spark, [2019, 2020, 2022, 2023], period_type, "int") == ["Normal", "Pandemic", "Pandemic", "Normal"]


def test_share_rules(spark):
    df = spark.createDataFrame([(Decimal("5.81"), Decimal("8.30")), (Decimal("50"), Decimal("0")),
                                (None, None), (Decimal("100"), Decimal("80"))], "s decimal(28,2), t decimal(28,2)")
    rows = df.select(safe_share("s", "t").alias("x")).select(
        "x", share_percent("x").alias("pct"), classify_share(F.col("x")).alias("c")).collect()
    assert rows[0].c == "Mixed" and rows[0].pct == 70.0  # 5.81 / 8.30 falls just under 0.7
    assert rows[1].x == 0.0 and rows[1].c == "NonSeasonal"
    assert rows[2].x is None and rows[2].c == "Mixed"
    assert rows[3].pct == 125.0 and rows[3].c == "Seasonal"


def test_normal_form_unicode(spark):
    decomposed = "Bla\u030abær "  # an "å" written as a + combining ring
    got = one_col(spark, [decomposed, "  VANN ", None], normal_form)
    assert got == ["blåbær", "vann", None]


def test_date_dimension_default_bounds(spark):
    cal = date_dimension(spark)
    stats = cal.agg(F.count("*"), F.sum("IsSeason"), F.count(F.when(F.col("PeriodType") == "Pandemic", 1))).first()
    assert tuple(stats) == (2557, 861, 1096)
    assert cal.orderBy("Date").first().Date == dt.date(2019, 1, 1)


def test_date_dimension_start_after_end_is_empty(spark):
    assert date_dimension(spark, CalendarSpec(dt.date(2020, 1, 2), dt.date(2020, 1, 1))).count() == 0


def test_classify_thresholds_are_inclusive(spark):
    from sesong.config import Thresholds
    df = spark.createDataFrame([(0.7,), (0.3,), (0.5,)], "x double")
    got = [r[0] for r in df.select(classify_share(F.col("x"), Thresholds.of("0.70", "0.30"))).collect()]
    assert got == ["Seasonal", "NonSeasonal", "Mixed"]


def test_drop_columns_rejects_unknown(spark):
    from sesong.operators.cleaning import drop_columns, rename_columns
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(KeyError):
        drop_columns(df, ["c"])
    renamed = rename_columns(df, {"a": "b", "b": "c", "zz": "q"})
    assert renamed.columns == ["b", "c"]
    assert tuple(renamed.first()) == (1, 2)


def test_cheap_number_reading_changes_no_result(spark):
    texts = ["8", "8.0", " 8 ", "8 .0", "1.0.0", ".0", "-.0", "-7.0", "+7", "2.7", "-2.7", "1e3", "1e3.0", "2023.00", "", "x", "5d", "0x1p3", "NaN",
             "2147483647", "2147483647.0", "2147483648", "9223372036854775807", "1e-9", "12\t.0", "٣", "3.0 ", None]
    exact = F.col("t").try_cast("decimal(38,18)")
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", whole_number("t").alias("whole"), F.when(exact == F.floor(exact), exact.try_cast("int")).alias("exact_whole"),
        parse_quantity("t").alias("pieces"), exact.try_cast("bigint").alias("exact_pieces")).collect()
    for row in rows:
        assert row["whole"] == row["exact_whole"] and row["pieces"] == row["exact_pieces"], row
