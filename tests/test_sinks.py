import csv
import io
import os

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from sesong.plans.warehouse import export_fact_by_year

FACT_SCHEMA = "Product_en string, Amount_pcs bigint, Price decimal(18,2), Date date"
# Made-up fact rows: spaces around names, a separator and a quote in a name,
# a null price, a refund and a null name.
ROWS = [
    (" Ice cream ", 2, D("1234.50"), dt.date(2019, 5, 1)),
    ('Coffee; "strong"', -1, D("-20.00"), dt.date(2023, 9, 1)),
    ("Tea", 1, None, dt.date(2023, 9, 2)),
    (None, 3, D("0.05"), dt.date(2020, 2, 29)),
]


def test_by_year_rerun_replaces_only_its_years(spark, scratch):
    path = f"{scratch}/by_year"
    fact = spark.createDataFrame(ROWS, FACT_SCHEMA)
    export_fact_by_year(fact, path)
    years = sorted(r.year for r in spark.read.parquet(path).select("year").distinct().collect())
    assert years == [2019, 2020, 2023]
    rerun = spark.createDataFrame([("New", 1, D("1.00"), dt.date(2023, 1, 1))], FACT_SCHEMA)
    export_fact_by_year(rerun, path)
    after = spark.read.parquet(path)
    assert after.where(F.col("year") == 2023).select("Product_en").collect()[0][0] == "New"
    assert after.where(F.col("year") == 2023).count() == 1
    assert after.where(F.col("year") == 2019).count() == 1
