import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sesong-tests-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd tables)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sesong-run-")


LINE_SCHEMA = ("export_file string, line_no bigint, ar string, maned string, dag string, "
               "varegruppe string, antall string, belop_m_mva string")
FILE_SCHEMA = ("file_name string, batch string, revision int, period_start date, period_end date, "
               "header_line string, exported_at timestamp_ntz")
DICT_SCHEMA = "row_no bigint, id string, name_no string, name_en string, name_cz string"


def write_tables(spark, folder, lines, files, dictionary):
    """Write small test tables in the layout the jobs read."""
    spark.createDataFrame(lines, LINE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/export_lines.parquet")
    spark.createDataFrame(files, FILE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/export_files.parquet")
    spark.createDataFrame(dictionary, DICT_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/product_dictionary.parquet")
    return folder
