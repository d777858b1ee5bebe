"""Line-level jobs: reading, cleaning and checking raw export lines.

Each job is a narrow scan-filter-project over the line table (no shuffle),
except the duplicate report, which groups by (file, line) with partial
aggregation in the scan tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.config import RAW_COLUMNS, RAW_TO_WAREHOUSE, RULE_INCOMPLETE_DATE
from sesong.functions.dates import assemble_date, whole_number
from sesong.functions.numbers import parse_amount, parse_quantity
from sesong.functions.text import iso_date_text, null_tokens
from sesong.operators import cleaning
from sesong.operators.lookup import translate, untranslated
from sesong.plans.inputs import Inputs
from sesong.session import run_folder
from sesong.sources.export_csv import read_export_lines


def read_sales_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of listed files with warehouse names, missing values as null."""
    i = Inputs(spark, data_dir)
    return cleaning.read_sales_exports(i.lines, i.files)


def drop_incomplete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose year, month and day are all present, copied as stored."""
    return cleaning.drop_incomplete_dates(Inputs(spark, data_dir).lines)


def _dated(lines: DataFrame) -> DataFrame:
    complete = cleaning.drop_incomplete_dates(lines)
    parts = complete.withColumns({"y": whole_number("ar"), "m": whole_number("maned"), "d": whole_number("dag")})
    return parts.withColumn("sale_date", assemble_date("y", "m", "d"))


def assemble_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale date of each complete line, null when its parts form no date."""
    dated = _dated(Inputs(spark, data_dir).lines)
    return dated.select("export_file", "line_no", "sale_date", F.col("sale_date").isNotNull().alias("valid"))


def sale_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO date text of each complete line whose parts are whole numbers, valid or not."""
    dated = _dated(Inputs(spark, data_dir).lines)
    whole = dated.where(F.col("y").isNotNull() & F.col("m").isNotNull() & F.col("d").isNotNull())
    return whole.select("export_file", "line_no", iso_date_text("y", "m", "d").alias("date_text"))


def warehouse_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, valid lines with warehouse names and one assembled date column."""
    dated = _dated(Inputs(spark, data_dir).lines).where(F.col("sale_date").isNotNull())
    renamed = cleaning.rename_columns(dated.select("export_file", "line_no", "varegruppe", "antall",
                                                   "belop_m_mva", F.col("sale_date").alias("Datum")),
                                      {"varegruppe": "Category", "antall": "Quantity", "belop_m_mva": "Amount"})
    return renamed


def parse_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's amount as money, with ``ok`` false when the text is not a number."""
    lines = Inputs(spark, data_dir).lines
    text = null_tokens(F.col("belop_m_mva"))
    amount = parse_amount(text)
    return lines.select("export_file", "line_no", amount.alias("amount"),
                        (text.isNull() | amount.isNotNull()).alias("ok"))


def parse_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's piece count truncated toward zero, ``ok`` false when null or unreadable."""
    lines = Inputs(spark, data_dir).lines
    pieces = parse_quantity(null_tokens(F.col("antall")))
    return lines.select("export_file", "line_no", pieces.alias("pieces"), pieces.isNotNull().alias("ok"))


def translate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's product name replaced once by its current English name, if known."""
    i = Inputs(spark, data_dir)
    return translate(i.lines, i.dictionary, "varegruppe").select("export_file", "line_no", "Product_en", "translated")


def untranslated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-date lines whose product name the dictionary does not know."""
    i = Inputs(spark, data_dir)
    complete = cleaning.drop_incomplete_dates(i.lines)
    return untranslated(complete, i.dictionary, "varegruppe").select("export_file", "line_no", "varegruppe")


def missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct untranslated product names, with how many lines carry each."""
    return (untranslated_lines(spark, data_dir).groupBy(F.col("varegruppe").alias("Category"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def export_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and loading rule, the number of lines failing that rule first."""
    checked = Inputs(spark, data_dir).checked()
    return (checked.where(F.col("reason").isNotNull())
            .groupBy("export_file", F.col("reason").alias("rule"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, line) pairs stored more than once, with the number of copies."""
    lines = Inputs(spark, data_dir).lines
    return (lines.groupBy("export_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a valid date outside the month their file covers."""
    i = Inputs(spark, data_dir)
    dated = _dated(cleaning.listed_lines(i.lines, i.files)).where(F.col("sale_date").isNotNull())
    periods = i.files.select(F.col("file_name").alias("export_file"), "period_start", "period_end")
    joined = dated.join(periods, "export_file")
    late = joined.where((F.col("sale_date") < F.col("period_start")) | (F.col("sale_date") > F.col("period_end")))
    return late.select("export_file", "line_no", "sale_date", "period_start",
                       F.datediff("period_start", "sale_date").alias("days_early"))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: lines read, loaded, dropped and rejected, and the revenue loaded."""
    i = Inputs(spark, data_dir)
    reason = F.col("reason")
    per_file = (cleaning.with_parsed_fields(i.lines)
                .groupBy("export_file")
                .agg(F.count(F.lit(1)).alias("lines_read"),
                     F.count(F.when(reason.isNull(), 1)).alias("lines_loaded"),
                     F.count(F.when(reason == RULE_INCOMPLETE_DATE, 1)).alias("lines_dropped"),
                     F.count(F.when(reason.isNotNull() & (reason != RULE_INCOMPLETE_DATE), 1)).alias("lines_rejected"),
                     F.sum(F.when(reason.isNull(), F.col("amount"))).alias("revenue_loaded")))
    valid = i.files.withColumn("_valid", cleaning.valid_header("header_line"))
    out = valid.join(per_file, valid.file_name == per_file.export_file, "left")
    zero = F.lit(0).cast("bigint")
    loaded = F.when(F.col("_valid"), F.coalesce("lines_loaded", zero)).otherwise(zero)
    rejected = F.when(F.col("_valid"), F.coalesce("lines_rejected", zero)).otherwise(zero)
    read = F.coalesce("lines_read", zero)
    return out.select(
        "file_name",
        read.alias("lines_read"),
        loaded.alias("lines_loaded"),
        (read - loaded - rejected).alias("lines_dropped"),
        rejected.alias("lines_rejected"),
        F.when(F.col("_valid"), F.coalesce("revenue_loaded", F.lit(0).cast("decimal(28,2)")))
        .otherwise(F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue_loaded"),
    )


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines changed, removed or added between a batch's revision 1 and revision 2.

    One grouping by batch and line number keeps a line of each revision side by
    side.  Of lines that a file holds more than once, all copies are equal."""
    i = Inputs(spark, data_dir)
    files = i.files.where(F.col("revision").isin(1, 2)).select(F.col("file_name").alias("export_file"), "batch", "revision")
    twice = files.groupBy("batch").agg(F.count_distinct("revision").alias("n")).where("n = 2").select("batch")
    line = F.struct(*RAW_COLUMNS)
    sides = (i.lines.join(files.join(twice, "batch", "left_semi"), "export_file").groupBy("batch", "line_no")
             .agg(*(F.max(F.when(F.col("revision") == r, line)).alias(name) for r, name in ((1, "old"), (2, "new")))))
    change = (F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return sides.withColumn("change", change).where("change is not null").select(
        "batch", "line_no", "change", F.col("old.belop_m_mva").alias("old_amount"),
        F.col("new.belop_m_mva").alias("new_amount"))


def compare_export_files(spark: SparkSession, csv_folder: str, lines: DataFrame) -> DataFrame:
    """Load the export CSV files of ``csv_folder`` into a table and compare each record with the line table.

    One row per line that the files or ``lines`` hold for them, with the file's
    six values.  ``comparison`` is 'same', 'different', 'text_only' (no such row
    in ``lines``) or 'table_only' (no such record in the file)."""
    path = f"{run_folder(spark, 'raw_export_load')}/export_lines"
    cleaning.null_missing(read_export_lines(spark, csv_folder)[0]).write.parquet(path)
    loaded = spark.read.parquet(path)
    files = spark.read.format("binaryFile").load(csv_folder).select(F.element_at(F.split("path", "/"), -1).alias("export_file"))
    table = cleaning.null_missing(lines.join(files, "export_file", "left_semi")).select(loaded.columns)
    values, in_file = F.struct(*RAW_COLUMNS), F.col("in_file")
    both = (loaded.withColumn("in_file", F.lit(True)).unionByName(table.withColumn("in_file", F.lit(False)))
            .groupBy("export_file", "line_no")
            .agg(F.max(F.when(in_file, values)).alias("text"), F.max(F.when(~in_file, values)).alias("row")))
    comparison = (F.when(F.col("row").isNull(), "text_only").when(F.col("text").isNull(), "table_only")
                  .when(F.col("text") == F.col("row"), "same").otherwise("different"))
    return both.select("export_file", "line_no", *[F.col(f"text.{c}").alias(RAW_TO_WAREHOUSE[c]) for c in RAW_COLUMNS],
                       comparison.alias("comparison"))
