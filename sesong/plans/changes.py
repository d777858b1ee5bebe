"""What changed and whether it matters: revenue changes, restated months and tested season effects.

All start from sums per product or file and month, so lines are read once and
only those sums are joined or compared.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sesong.functions.numbers import MONEY_SUM
from sesong.operators.warehouse import monthly_fact
from sesong.plans.inputs import Inputs


def price_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's revenue change against the year before, split by cause.

    ``volume_effect`` is what the change in pieces would have brought at last
    year's average price, ``price_effect`` the rest.  Products without pieces in
    one of the years enter or leave the range: ``range_effect`` is all of it."""
    inputs = Inputs(spark, data_dir)
    first, last = inputs.calendar.start.year, inputs.calendar.end.year
    priced = monthly_fact(inputs.checked().where(F.col("amount").isNotNull()), inputs.dictionary)
    year = F.year("Date").alias("year")
    yearly = (priced.where(F.col("Product_en").isNotNull() & F.year("Date").between(first, last)).groupBy("Product_en", year)
              .agg(F.sum("Price").cast(MONEY_SUM).alias("revenue"), F.sum("Amount_pcs").alias("pieces")))
    # Each year's sums stand for that year and as the prior ones of the next, so no join is needed.
    roles = F.explode(F.array(F.struct("year", F.lit(False).alias("prior")), F.struct((F.col("year") + 1).alias("year"), F.lit(True).alias("prior"))))
    placed = yearly.select("Product_en", "revenue", "pieces", roles.alias("role")).select("*", "role.*")
    both = placed.where(F.col("year").between(first + 1, last)).groupBy("Product_en", "year").agg(*(
        F.coalesce(F.sum(F.when(F.col("prior") == prior, F.col(name))), F.lit(0)).cast(kind).alias(prefix + name)
        for prior, prefix in ((False, ""), (True, "prior_")) for name, kind in (("revenue", MONEY_SUM), ("pieces", "bigint"))))
    sold = (F.col("pieces") > 0) & (F.col("prior_pieces") > 0)
    change = F.col("revenue") - F.col("prior_revenue")
    # Whole cents and pieces keep the division exact: twice the value plus one, halved, rounds halves away from zero.
    wide = "decimal(38,0)"
    product = (F.col("pieces") - F.col("prior_pieces")).cast("decimal(19,0)") * (F.col("prior_revenue") * 100).cast("decimal(19,0)")
    both = both.withColumn("_cents", product.cast(wide)).withColumn("_pieces", F.greatest("prior_pieces", F.lit(1)).cast("decimal(19,0)"))
    rounded = F.expr("(2 * abs(_cents) + _pieces) div (2 * _pieces)")
    cents = F.when(F.col("_cents") < 0, -rounded).otherwise(rounded).cast("decimal(20,0)")
    effects = both.withColumn("volume_effect", F.when(sold, cents / 100).otherwise(0).cast(MONEY_SUM))
    return effects.select(
        "Product_en", "year", "revenue", "prior_revenue", "volume_effect",
        F.when(sold, change - F.col("volume_effect")).otherwise(0).cast(MONEY_SUM).alias("price_effect"),
        F.when(sold, 0).otherwise(change).cast(MONEY_SUM).alias("range_effect"))


def revenue_restatement(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Each sale month's revenue as known at its end and up to ``months`` month ends later.

    A file counts from the month of its export until a higher revision of its
    batch is known.  Lines are added up per file and month first."""
    inputs = Inputs(spark, data_dir)

    def number(date):
        return F.year(date) * 12 + F.month(date) - 1

    later = Window.partitionBy("batch").orderBy("revision").rangeBetween(1, Window.unboundedFollowing)
    files = inputs.files.select(F.col("file_name").alias("export_file"), "batch", "revision", number("exported_at").alias("known"))
    newest = files.select(F.max("known")).scalar()
    files = files.select("export_file", "known", F.min("known").over(later).alias("replaced"))
    sales = inputs.monthly_base(keep=("export_file",)).where(F.col("Year").isNotNull())
    per_file = sales.groupBy("export_file", number("Date").alias("month")).agg(F.sum("Price").alias("revenue"))
    # Sums of files with the same life span are equal in all that follows.
    spans = (per_file.join(files, "export_file").where("replaced IS NULL OR replaced > known")
             .groupBy("month", "known", "replaced").agg(F.sum("revenue").alias("revenue")))
    first = F.greatest("known", "month")
    last = F.least(F.coalesce(F.col("replaced") - 1, newest), newest, F.col("month") + months)
    states = F.when(first <= last, F.sequence(first - F.col("month"), last - F.col("month")))
    known = (spans.withColumn("months_after", F.explode(states)).groupBy("month", "months_after")
             .agg(F.sum("revenue").alias("revenue")))
    final = spans.where("replaced IS NULL").groupBy("month").agg(F.sum("revenue").cast("double").alias("final"))
    start, end = (d.year * 12 + d.month - 1 for d in (inputs.calendar.start, inputs.calendar.end))
    grid = (spark.range(start, end + 1).select(F.col("id").cast("int").alias("month"))
            .withColumn("months_after", F.explode(F.sequence(F.lit(0), F.lit(months)))).where(F.col("month") + F.col("months_after") <= newest))
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM)
    return grid.join(known, ["month", "months_after"], "left").join(final, "month", "left").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("sale_month"), "months_after",
        revenue.alias("revenue"), F.when(F.col("final") != 0, revenue.cast("double") / F.col("final")).alias("completeness"))


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """How likely a standard normal value lies at least as far from 0 as ``z``."""
    return z.map(lambda value: math.erfc(abs(value) / math.sqrt(2)), na_action="ignore")


def season_effect(monthly: DataFrame, season_months=(5, 6, 7, 8), years=(2019, 2023, 2024, 2025), level: float = 0.05) -> DataFrame:
    """Rank-sum test of each product's in-season months against its others.

    ``monthly`` has Product_en, Year, Month and revenue; missing months count as
    0.  ``adjusted_p`` keeps the share of false findings among all products
    below ``level`` (Benjamini and Hochberg)."""
    months = [(year, month) for year in years for month in range(1, 13)]
    a = sum(month in season_months for _, month in months)
    b = len(months) - a
    found = F.map_from_entries(F.collect_list(F.struct(F.col("Year") * 12 + F.col("Month"), F.col("revenue").cast(MONEY_SUM))))
    series = monthly.groupBy("Product_en").agg(found.alias("found"))

    def values(chosen):
        return F.array(*(F.coalesce(F.try_element_at("found", F.lit(y * 12 + m)), F.lit(0).cast(MONEY_SUM)) for y, m in months if (m in season_months) == chosen))

    series = series.select("Product_en", values(True).alias("season"), values(False).alias("others"))

    def total(items, value):
        return F.aggregate(items, F.lit(0.0), lambda total, item: total + value(item))

    wins = total("season", lambda x: total("others", lambda y: F.when(x > y, 1.0).when(x == y, 0.5).otherwise(0.0)))
    # Summed over the members of a group of t equal values, t * t - 1 makes t ** 3 - t.
    every = F.concat("season", "others")
    ties = total(every, lambda x: F.pow(F.size(F.filter(every, lambda y: x == y)).cast("double"), F.lit(2.0)) - 1)
    n = a + b
    tested = series.select("Product_en", wins.alias("wins"), (a * b / 12 * ((n + 1) - ties / (n * (n - 1)))).alias("variance"))
    z = F.when(F.col("variance") > 1e-9, (F.col("wins") - a * b / 2) / F.sqrt("variance"))
    tested = tested.select("Product_en", (F.col("wins") / (a * b)).alias("effect"), two_sided_p(z).alias("p_value"))
    # One row per product: the windows run over products, not sales.
    place = F.row_number().over(Window.orderBy(F.col("p_value").asc_nulls_last()))
    ranked = tested.withColumn("_place", place).withColumn("_tests", F.count("p_value").over(Window.partitionBy()))
    above = Window.orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, 0)
    adjusted = F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.min(F.col("p_value") * F.col("_tests") / F.col("_place")).over(above)))
    ranked = ranked.withColumn("adjusted_p", adjusted)
    significant = F.col("adjusted_p") <= level
    verdict = F.when(significant & (F.col("effect") > 0.5), "higher").when(significant & (F.col("effect") < 0.5), "lower").otherwise("unclear")
    return ranked.select("Product_en", "effect", "p_value", "adjusted_p", verdict.alias("verdict"))


def season_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each product really sells differently in season, or whether chance explains the difference."""
    normal = Inputs(spark, data_dir).monthly_base().where((F.col("PeriodType") == "Normal") & F.col("Product_en").isNotNull() & F.col("Price").isNotNull())
    return season_effect(normal.groupBy("Product_en", "Year", "Month").agg(F.sum("Price").alias("revenue")))
