"""Star-schema builders: the calendar, the sales fact and the sales base.

The sales fact is one scan stage: lines of listed files are cleaned, checked
against the loading rules and translated through a broadcast dictionary.  The
sales base adds the Czech name through a broadcast lookup with one row per
English name, and the calendar attributes as expressions of the date, so
building it never shuffles the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.config import DEFAULT_CALENDAR, CalendarSpec
from sesong.functions.dates import calendar_columns, date_parts, period_type, season_flag
from sesong.functions.numbers import MONEY_SUM
from sesong.operators.cleaning import checked_lines
from sesong.operators.lookup import product_dimension, product_lookup_by_english, translate
from sesong.session import beside_lines

FACT_COLUMNS = ("Product_en", "Amount_pcs", "Price", "Date")
BASE_COLUMNS = ("Product_en", "Product_cz", "Amount_pcs", "Price", "Date",
                "Year", "Month", "Day", "IsSeason", "PeriodType")


def date_dimension(spark: SparkSession, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    """One row per day from ``spec.start`` to ``spec.end`` inclusive (none if start > end).

    Columns Date, Year, Month, Day, IsSeason (1 in a season month) and
    PeriodType ('Pandemic' in the pandemic years, else 'Normal')."""
    days = spark.range(spec.days).select(
        F.date_add(F.lit(spec.start), F.col("id").cast("int")).alias("Date"))
    return days.select(
        "Date", *date_parts("Date"),
    ).select(
        "Date", "Year", "Month", "Day",
        season_flag("Month", spec.season_months).alias("IsSeason"),
        period_type("Year", spec.pandemic_first, spec.pandemic_last).alias("PeriodType"),
    )


def fact_from_checked(checked: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Loadable checked lines, translated, with their source line for lineage.

    Columns export_file, line_no, Product_en, Amount_pcs, Price, Date."""
    loadable = checked.where(F.col("reason").isNull())
    return translate(loadable, dictionary).select(
        "export_file", "line_no", "Product_en",
        F.col("pieces").alias("Amount_pcs"),
        F.col("amount").alias("Price"),
        F.col("sale_date").alias("Date"),
    )


def monthly_fact(checked: DataFrame, dictionary: DataFrame, keep=(), by_day: bool = False) -> DataFrame:
    """The fact added up per raw product name and month (or day), before any name is translated.

    Columns Product_en, Amount_pcs, Price, Date and ``lines``: the sums, the first
    sale date of the month and the number of lines.  Only these few rows meet the
    dictionary, and a product that holds a third of all lines is down to one row
    per month when the first scan task ends.  ``keep`` names more columns to group by."""
    loadable = checked.where(F.col("reason").isNull())
    sums = loadable.groupBy(*keep, "name", "y", "m", *["d"] * by_day).agg(
        F.sum("pieces").alias("Amount_pcs"), F.sum("amount").cast(MONEY_SUM).alias("Price"),
        F.min("sale_date").alias("Date"), F.count("*").alias("lines"))
    return translate(sums, dictionary).select(*keep, "Product_en", "Amount_pcs", "Price", "Date", "lines")


def sales_fact_lineage(lines: DataFrame, files: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The sales fact with ``export_file`` and ``line_no`` of each source line."""
    return fact_from_checked(checked_lines(lines, files), dictionary)


def sales_fact(lines: DataFrame, files: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The typed, translated sales fact: Product_en, Amount_pcs, Price, Date."""
    return sales_fact_lineage(lines, files, dictionary).select(*FACT_COLUMNS)


def english_lookup(dictionary: DataFrame) -> DataFrame:
    """Product_en -> Product_cz, one row per English name (the smallest Czech name)."""
    lookup = product_lookup_by_english(product_dimension(dictionary)).select("Product_en", "Product_cz")
    return beside_lines(lookup, dictionary)


def sales_base(fact: DataFrame, dictionary: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR,
               keep=()) -> DataFrame:
    """Star join of the fact with the product lookup and the calendar.

    One row per fact row: the lookup has one row per English name, and the
    calendar attributes are computed from the date (null outside the
    calendar).  ``keep`` names extra fact columns to carry along."""
    joined = fact.join(english_lookup(dictionary), "Product_en", "left")
    return joined.select(*keep, "Product_en", "Product_cz", "Amount_pcs", "Price", "Date",
                         *calendar_columns("Date", spec))


def sales_base_with_calendar(fact: DataFrame, dictionary: DataFrame, calendar: DataFrame) -> DataFrame:
    """The star join against an explicit calendar table (for calendars that are
    not a rule of the date, such as holiday calendars)."""
    joined = fact.join(english_lookup(dictionary), "Product_en", "left")
    cal = calendar.select("Date", "Year", "Month", "Day", "IsSeason", "PeriodType")
    return joined.join(cal, "Date", "left").select(*BASE_COLUMNS)


def filter_month(calendar: DataFrame, month: int) -> DataFrame:
    """The calendar days of one month, across all years."""
    return calendar.where(F.col("Month") == month)
