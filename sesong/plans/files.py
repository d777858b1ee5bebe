"""Jobs over the export file manifest: listing, headers, freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.config import EXPORT_HEADER
from sesong.operators.cleaning import valid_header
from sesong.plans.inputs import Inputs


def _lines_per_file(lines: DataFrame) -> DataFrame:
    # Partial aggregation in the scan tasks: a file holding a third of all
    # lines still shuffles one row per task.
    return lines.groupBy(F.col("export_file").alias("file_name")).agg(F.count(F.lit(1)).alias("line_count"))


def export_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed export file with its header, export time and data-line count."""
    i = Inputs(spark, data_dir)
    file_count = i.files.count()
    counted = i.files.join(_lines_per_file(i.lines), "file_name", "left")
    return counted.select("file_name", "header_line", "exported_at",
                          F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
                          F.lit(file_count).cast("bigint").alias("file_count"))


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: whether its header holds the six expected names, where the year
    column sits, and whether the order is the standard one."""
    files = Inputs(spark, data_dir).files
    parts = F.split("header_line", ",")
    position = F.array_position(parts, EXPORT_HEADER[0]).cast("int")
    standard = parts == F.array(*[F.lit(n) for n in EXPORT_HEADER])
    return files.select("file_name", valid_header("header_line").alias("valid"),
                        F.when(position > 0, position).alias("position_of_year"),
                        standard.alias("standard_order"))


def header_layout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and lines per distinct header layout."""
    i = Inputs(spark, data_dir)
    per_file = i.files.join(_lines_per_file(i.lines), "file_name", "left")
    return (per_file.groupBy("header_line")
            .agg(F.count(F.lit(1)).alias("file_count"),
                 F.coalesce(F.sum("line_count"), F.lit(0)).cast("bigint").alias("line_count"))
            .select("header_line", F.split("header_line", ",").alias("columns"), "file_count", "line_count"))


def export_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: its revisions, the latest one, and how many days after the
    period end it was written."""
    files = Inputs(spark, data_dir).files
    latest = F.max_by(F.struct("file_name", "exported_at", "period_start", "period_end"), "revision")
    per_batch = files.groupBy("batch").agg(F.count(F.lit(1)).alias("revisions"), latest.alias("_l"))
    lag = F.datediff(F.to_date(F.col("_l.exported_at")), F.col("_l.period_end"))
    return per_batch.select(
        "batch", F.col("_l.period_start").alias("period_start"), "revisions",
        F.col("_l.file_name").alias("latest_file"), F.col("_l.exported_at").alias("latest_exported_at"),
        lag.cast("int").alias("lag_days"), (lag > 30).alias("late"))
