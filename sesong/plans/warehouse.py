"""Warehouse builds: the sales fact, the dimensions, the base and their exports.

Jobs that write take an output folder.  The variants registered for callers
without one (``*_job`` and the plain job names below) take a fresh run folder
under ``spark.checkpoint.dir``, the folder the cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.config import DEFAULT_CALENDAR, RAW_COLUMNS, RULE_INCOMPLETE_DATE, DEFAULT_THRESHOLDS
from sesong.functions.dates import date_parts
from sesong.functions.numbers import MONEY_SUM
from sesong.operators import seasonality as S
from sesong.operators.cleaning import quarantine
from sesong.operators.lookup import product_dimension, translate, untranslated
from sesong.operators.ordering import first_rows, last_rows
from sesong.operators.warehouse import FACT_COLUMNS, date_dimension, sales_base
from sesong.plans.inputs import Inputs
from sesong.session import remove_folder, run_folder
from sesong.sources.sinks import (
    LOCALE_FACT_SCHEMA, locale_text, read_csv, read_locale_fact, write_csv, write_locale_csv, write_one_csv,
)
from sesong.sources.tables import register_view

DIMENSION_SCHEMA = "Product_no string, Product_en string, Product_cz string"
QUARANTINE_COLUMNS = ("export_file", "line_no", *RAW_COLUMNS, "reason")


def stage_checked_lines(checked: DataFrame, dictionary: DataFrame, path: str) -> DataFrame:
    """Translate checked lines and write the dated ones once,
    partitioned by outcome ('loaded', 'rejected').  The fact, the quarantine
    and the audit then read only their partition of this table, so the raw
    lines are scanned once, and the written table cuts the lineage for the
    steps that follow.

    Rejected lines keep all raw text for correction; loaded lines keep only
    the product name (for the audit of untranslated names) next to their
    typed fields, so the bulk of the table is not written twice over.  Lines
    without a complete date are left out: no output reads them."""
    checked = translate(checked, dictionary)
    reason = F.col("reason")
    loaded = reason.isNull()
    raw = [c if c == "varegruppe" else F.when(~loaded, F.col(c)).alias(c) for c in RAW_COLUMNS]
    staged = checked.where(loaded | (reason != RULE_INCOMPLETE_DATE)).select(
        "export_file", "line_no", *raw, "reason", "Product_en",
        F.col("pieces").alias("Amount_pcs"), F.col("amount").alias("Price"), F.col("sale_date").alias("Date"),
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"))
    staged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return staged.sparkSession.read.schema(staged.schema).parquet(path)  # there may be no lines to infer it from


def load_sales_fact(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The full fact load: stage the checked lines, write the fact as locale CSV,
    the quarantine with its reasons, and the audit of untranslated names.

    Returns the folder of each output.  ``staged_lines`` is a new folder that
    only serves this run; the caller removes it."""
    inputs = Inputs(spark, data_dir)
    paths = {name: f"{out_dir}/{name}" for name in ("sales_fact", "quarantine", "missing_products")}
    paths["staged_lines"] = run_folder(spark, "staged_lines")
    staged = stage_checked_lines(inputs.checked(), inputs.dictionary, paths["staged_lines"])
    write_locale_csv(staged.where(F.col("outcome") == "loaded").select(*FACT_COLUMNS), paths["sales_fact"])
    (staged.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS)
     .write.mode("overwrite").parquet(paths["quarantine"]))
    names = staged.groupBy(F.col("varegruppe").alias("Category")).agg(F.count(F.lit(1)).alias("line_count"))
    (untranslated(names, inputs.dictionary, "Category")
     .write.mode("overwrite").parquet(paths["missing_products"]))
    return paths


def sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fact load into a fresh run folder and return the fact read back
    from its locale CSV: Product_en, Amount_pcs, Price, Date."""
    paths = load_sales_fact(spark, data_dir, run_folder(spark, "sales_fact_load"))
    remove_folder(spark, paths["staged_lines"])
    return read_locale_fact(spark, paths["sales_fact"])


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of rejected lines and return it read back."""
    path = f"{run_folder(spark, 'quarantine_bad_lines')}/quarantine"
    quarantine(Inputs(spark, data_dir).checked()).write.parquet(path)
    return spark.read.parquet(path)


def locale_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact as locale CSV text and return the text read back."""
    path = f"{run_folder(spark, 'locale_csv_export')}/sales_fact"
    write_csv(locale_text(Inputs(spark, data_dir).fact()), path, sep=";")
    return read_csv(spark, path, LOCALE_FACT_SCHEMA, sep=";")


def build_product_dimension(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the product dimension as comma CSV and return it read back."""
    write_csv(product_dimension(Inputs(spark, data_dir).dictionary), out_path)
    return read_csv(spark, out_path, DIMENSION_SCHEMA)


def product_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-language product dimension, every dictionary row kept, via CSV."""
    return build_product_dimension(spark, data_dir, f"{run_folder(spark, 'product_dimension')}/product_dimension")


def date_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily calendar 2019-01-01 to 2025-12-31 with season flag and period type."""
    return date_dimension(spark, DEFAULT_CALENDAR)


def fact_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact date with its Year, Month and Day numbers."""
    fact = Inputs(spark, data_dir).fact()
    return fact.select("Date", *date_parts("Date"))


FACT_PREVIEW_ORDER = ("Date", "export_file", "line_no", "Product_en", "Amount_pcs", "Price")


def first_fact_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows by date, file, line and values, nulls first."""
    fact = Inputs(spark, data_dir).fact_lineage()
    return first_rows(fact.select(*FACT_PREVIEW_ORDER), FACT_PREVIEW_ORDER, n)


def last_fact_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` fact rows of the preview order, returned in that order."""
    fact = Inputs(spark, data_dir).fact_lineage()
    return last_rows(fact.select(*FACT_PREVIEW_ORDER), FACT_PREVIEW_ORDER, n)


def export_fact_by_year(fact: DataFrame, path: str) -> None:
    """Write the fact with one folder per sale year; a rerun replaces only the
    years present in it (dynamic partition overwrite).  Rows are gathered by
    year first, large years in several parts, so a year gets few files."""
    (fact.withColumn("year", F.year("Date")).hint("rebalance", "year")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def fact_by_year_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact by year and return it read back with its year column."""
    path = f"{run_folder(spark, 'fact_by_year_export')}/sales_fact_by_year"
    export_fact_by_year(Inputs(spark, data_dir).fact(), path)
    return spark.read.parquet(path).select(F.col("year").cast("int").alias("year"), *FACT_COLUMNS)


def sales_base_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star-joined base the reports read: fact, Czech name, calendar attributes."""
    return Inputs(spark, data_dir).base()


# Control totals per year, read from the published sales base by its name.
YEARLY_TOTALS_SQL = """
SELECT Year, count(*) AS lines, count(DISTINCT Product_en) AS products, sum(Amount_pcs) AS pieces,
       CAST(coalesce(sum(Price), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(Price) FILTER (WHERE IsSeason = 1), 0) AS DECIMAL(28,2)) AS season_revenue
FROM v_Sales_Base GROUP BY Year
"""


def sales_base_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales base as the view ``v_Sales_Base``, replacing an earlier one; returns its yearly totals."""
    register_view(sales_base_build(spark, data_dir), "v_Sales_Base")
    return spark.sql(YEARLY_TOTALS_SQL)


def pandemic_excluded_base(spark: SparkSession, data_dir: str, exclude: bool = True) -> DataFrame:
    """Sales-base rows left once the pandemic years (and dates off the calendar) are excluded."""
    base = Inputs(spark, data_dir).base()
    return S.exclude_period(base, exclude).select(
        "Product_en", "Product_cz", "Amount_pcs", "Price", "Date", "IsSeason", "PeriodType")


def season_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, pieces and lines per (period type, season flag)."""
    base = Inputs(spark, data_dir).monthly_base()
    return base.groupBy("PeriodType", "IsSeason").agg(
        F.sum("Price").cast(MONEY_SUM).alias("revenue"), F.sum("Amount_pcs").alias("pieces"), F.sum("lines").alias("lines"))


def refresh_warehouse(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Rebuild fact, quarantine, both dimensions and the seasonality report under
    ``out_dir``, replacing earlier outputs.  Returns the row count of each table
    as read back after the run."""
    inputs = Inputs(spark, data_dir)
    paths = load_sales_fact(spark, data_dir, out_dir)
    build_product_dimension(spark, data_dir, f"{out_dir}/product_dimension")
    write_csv(date_dimension(spark, inputs.calendar), f"{out_dir}/date_dimension")
    staged = spark.read.parquet(paths["staged_lines"])
    fact = staged.where(F.col("outcome") == "loaded").select(*FACT_COLUMNS)
    report = S.seasonality_report(sales_base(fact, inputs.dictionary, inputs.calendar), DEFAULT_THRESHOLDS)
    report.write.mode("overwrite").parquet(f"{out_dir}/seasonality_report")
    remove_folder(spark, paths["staged_lines"])
    counts = [
        ("sales_fact", read_locale_fact(spark, paths["sales_fact"]).count()),
        ("product_dimension", read_csv(spark, f"{out_dir}/product_dimension", DIMENSION_SCHEMA).count()),
        ("date_dimension", spark.read.option("header", "true").csv(f"{out_dir}/date_dimension").count()),
        ("seasonality_report", spark.read.parquet(f"{out_dir}/seasonality_report").count()),
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def release_csv(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the fact and both dimensions to ``out_dir`` as the three files that the database import reads.

    Returns one row per file with its header, number of records and size."""
    inputs = Inputs(spark, data_dir)
    days = date_dimension(spark, inputs.calendar).drop("PeriodType")
    return spark.createDataFrame([
        write_one_csv(locale_text(inputs.fact()), out_dir, "Sales_Fact.csv", sep=";"),
        write_one_csv(product_dimension(inputs.dictionary), out_dir, "Produktova_dimenze.csv"),
        write_one_csv(days, out_dir, "Date_Dim.csv"),
    ], "file_name string, header string, records bigint, bytes bigint")


def warehouse_csv_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the warehouse as one CSV file per table into a fresh run folder; one row per file."""
    return release_csv(spark, data_dir, run_folder(spark, "warehouse_csv_release"))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole warehouse into a fresh run folder; one row per written table."""
    return refresh_warehouse(spark, data_dir, run_folder(spark, "warehouse_refresh"))
