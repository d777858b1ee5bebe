"""Read the three raw inputs of the warehouse from a folder of tables.

* ``export_lines``       - one row per data line of an export file, every field as text.
* ``export_files``       - the manifest: one row per export file, with its header line.
* ``product_dictionary`` - the translation file, one row per file line, with ``row_no``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("export_lines", "export_files", "product_dictionary")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table ``name`` stored as ``<data_dir>/<name>.<fmt>``."""
    return spark.read.format(fmt).load(f"{data_dir.rstrip('/')}/{name}.{fmt}")


@dataclass(frozen=True)
class ExportTables:
    lines: DataFrame
    files: DataFrame
    dictionary: DataFrame


def read_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> ExportTables:
    """The export lines, the file manifest and the product dictionary of one folder."""
    return ExportTables(
        lines=read_table(spark, data_dir, "export_lines", fmt),
        files=read_table(spark, data_dir, "export_files", fmt),
        dictionary=read_table(spark, data_dir, "product_dictionary", fmt),
    )


def register_view(df: DataFrame, name: str) -> None:
    """Publish ``df`` as a session temporary view, so SQL can read it by name."""
    df.createOrReplaceTempView(name)


def scan_view(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Read a registered view or catalog table by name, optionally under an alias
    for qualified column references (``b.Price``)."""
    df = spark.table(name)
    return df.alias(alias) if alias else df
