"""Revenue profiles over time: per month, per year, per period, per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sesong.functions.numbers import MONEY_SUM, safe_share
from sesong.operators import profiles as P
from sesong.operators.warehouse import date_dimension, filter_month
from sesong.plans.inputs import Inputs

def _zero():
    return F.lit(0).cast("decimal(28,2)")


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, pieces and lines per product and calendar month of the sale date."""
    return P.monthly_revenue(Inputs(spark, data_dir).monthly_base())


def yearly_seasonal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's in-season revenue share per calendar year, all years."""
    base = Inputs(spark, data_dir).monthly_base().where(F.col("Year").isNotNull())
    price = F.col("Price")
    agg = base.groupBy("Product_en", "Product_cz", "Year", "PeriodType").agg(
        F.sum(price).cast(MONEY_SUM).alias("Total_Revenue"),
        F.sum(F.when(F.col("IsSeason") == 1, price).otherwise(F.lit(0))).cast(MONEY_SUM).alias("Seasonal_Revenue"))
    return agg.select("Product_en", "Product_cz", "Year", "PeriodType", "Total_Revenue", "Seasonal_Revenue",
                      safe_share("Seasonal_Revenue", "Total_Revenue").alias("Seasonal_Share"))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's revenue and in-season share in normal against pandemic years."""
    base = Inputs(spark, data_dir).monthly_base().where(F.col("PeriodType").isNotNull())
    price, flag, period = F.col("Price"), F.col("IsSeason"), F.col("PeriodType")
    aggs = []
    for label, p in (("Normal", "normal"), ("Pandemic", "pandemic")):
        inp = period == label
        aggs += [F.count(F.when(inp, 1)).alias(f"_{p}_n"),
                 F.sum(F.when(inp, price)).alias(f"_{p}_total"),
                 F.sum(F.when(inp, F.when(flag == 1, price).otherwise(F.lit(0)))).alias(f"_{p}_seasonal")]
    agg = base.groupBy("Product_en", "Product_cz").agg(*aggs)
    cols = {}
    for p in ("normal", "pandemic"):
        n, total, seasonal = F.col(f"_{p}_n"), F.col(f"_{p}_total"), F.col(f"_{p}_seasonal")
        cols[f"{p}_revenue"] = F.when(n == 0, _zero()).otherwise(total).cast("decimal(28,2)")
        cols[f"{p}_share"] = F.when(n == 0, F.lit(None).cast("double")).otherwise(safe_share(seasonal, total))
    out = agg.withColumns(cols)
    return out.select("Product_en", "Product_cz", "normal_revenue", "normal_share", "pandemic_revenue",
                      "pandemic_share", (F.col("pandemic_share") - F.col("normal_share")).alias("share_change"))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month of year: revenue relative to the product's average month."""
    return P.seasonality_index(P.monthly_profile(Inputs(spark, data_dir).monthly_base()))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's best-selling month of the year over normal years."""
    return P.peak_month(P.monthly_profile(Inputs(spark, data_dir).monthly_base()))


def season_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's four consecutive months holding the most revenue."""
    return P.season_window(P.monthly_profile(Inputs(spark, data_dir).monthly_base()))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month, revenue against the same month a year earlier."""
    return P.year_over_year(P.monthly_revenue(Inputs(spark, data_dir).monthly_base()))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund lines per product and sale year: count, pieces and money."""
    fact = Inputs(spark, data_dir).fact()
    pcs, price = F.col("Amount_pcs"), F.col("Price")
    refunds = fact.where((pcs < 0) | (price < 0))
    return refunds.groupBy("Product_en", F.year("Date").alias("year")).agg(
        F.count(F.lit(1)).alias("refund_lines"),
        F.sum(F.when(pcs < 0, pcs)).alias("refund_pieces"),
        F.coalesce(F.sum(F.when(price < 0, price)), _zero()).alias("refund_amount"))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    per_day = inputs.fact().groupBy("Date").agg(F.sum("Price").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    calendar = date_dimension(spark, inputs.calendar)
    return calendar.join(per_day, "Date", "left").select(
        "Date", "Year", "Month", "IsSeason", "PeriodType",
        F.coalesce("_rev", _zero()).alias("revenue"), F.coalesce("_n", F.lit(0).cast("bigint")).alias("lines"))


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines for every calendar day, zero on days without sales."""
    return _daily(spark, data_dir).select("Date", "IsSeason", "PeriodType", "revenue", "lines")


def rolling_28_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the 28 calendar days ending on each day.

    The window runs over the calendar (one row per day, bounded by the
    calendar's parameters), never over sales lines."""
    daily = _daily(spark, data_dir)
    w = Window.orderBy("Date").rowsBetween(-27, 0)
    return daily.select("Date", F.sum("revenue").over(w).cast("decimal(28,2)").alias("rolling_revenue"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))


def month_to_date_revenue(spark: SparkSession, data_dir: str, month: int = 5) -> DataFrame:
    """Revenue of each day of one month, and so far in that month, against the same day a year earlier.

    29 February compares with 28 February.  As in the rolling revenue, the
    windows run over calendar days only."""
    daily = filter_month(_daily(spark, data_dir), month)
    so_far = Window.partitionBy("Year").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    # Numbered 100 to a year, the day a year earlier lies 100 back, or 101 where that year lacks it.
    a_year_back = Window.orderBy(F.col("Year") * 100 + F.dayofmonth("Date")).rangeBetween(-101, -100)
    sums = daily.withColumn("month_to_date", F.sum("revenue").over(so_far).cast("decimal(28,2)"))
    both = sums.withColumn("prior_month_to_date", F.last("month_to_date").over(a_year_back))
    now, prior = F.col("month_to_date").cast("double"), F.col("prior_month_to_date").cast("double")
    return both.select("Date", "IsSeason", "revenue", "month_to_date", "prior_month_to_date",
                       F.when(prior != 0, now / prior - 1).alias("growth"))


def calendar_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days on which no fact row records a sale."""
    inputs = Inputs(spark, data_dir)
    sold = inputs.fact().select("Date").distinct()
    return date_dimension(spark, inputs.calendar).join(sold, "Date", "left_anti").select("Date", "Year", "Month")
