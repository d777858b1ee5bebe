"""The standard chain of frames every job starts from, for one data folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sesong.config import DEFAULT_CALENDAR, CalendarSpec
from sesong.operators.cleaning import checked_lines
from sesong.operators.warehouse import FACT_COLUMNS, fact_from_checked, monthly_fact, sales_base
from sesong.sources.tables import ExportTables, read_tables


class Inputs:
    """Lazy builders over the raw tables of ``data_dir``: checked lines, the
    fact (with or without lineage) and the sales base."""

    def __init__(self, spark: SparkSession, data_dir: str, calendar: CalendarSpec = DEFAULT_CALENDAR,
                 tables: ExportTables | None = None):
        self.spark = spark
        self.calendar = calendar
        self.tables = tables or read_tables(spark, data_dir)

    @property
    def lines(self) -> DataFrame:
        return self.tables.lines

    @property
    def files(self) -> DataFrame:
        return self.tables.files

    @property
    def dictionary(self) -> DataFrame:
        return self.tables.dictionary

    def checked(self) -> DataFrame:
        return checked_lines(self.lines, self.files)

    def fact_lineage(self) -> DataFrame:
        return fact_from_checked(self.checked(), self.dictionary)

    def fact(self) -> DataFrame:
        return self.fact_lineage().select(*FACT_COLUMNS)

    def base(self, keep=()) -> DataFrame:
        fact = self.fact_lineage() if keep else self.fact()
        return sales_base(fact, self.dictionary, self.calendar, keep)

    def monthly_base(self, keep=()) -> DataFrame:
        """The sales base with lines added up per product name and month, for reports that need no single lines.

        ``Price`` and ``Amount_pcs`` are sums, ``lines`` counts the lines behind a
        row.  A calendar that starts or ends within a month is kept by day."""
        whole_months = self.calendar.start.day == 1 and (self.calendar.end + timedelta(1)).day == 1
        fact = monthly_fact(self.checked(), self.dictionary, keep, by_day=not whole_months)
        return sales_base(fact, self.dictionary, self.calendar, (*keep, "lines"))
