"""Twelve-month revenue profiles per product.

One ``groupBy`` per product folds the twelve monthly sums into columns
(partial aggregation, one shuffle of per-product rows); the month-level rows,
peaks and four-month windows are then computed with array expressions on
that one row per product, without a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sesong.functions.numbers import MONEY_SUM

MONTHS = tuple(range(1, 13))


def monthly_profile(base: DataFrame, key: str = "Product_en") -> DataFrame:
    """Per key: ``m1`` .. ``m12``, revenue per month of year summed over years
    (0.00 for a month without rows), and ``total``, over 'Normal' rows with a
    non-null price and key."""
    rows = base.where((F.col("PeriodType") == "Normal") & F.col("Price").isNotNull() & F.col(key).isNotNull())
    sums = [F.coalesce(F.sum(F.when(F.col("Month") == m, F.col("Price"))), F.lit(0)).cast(MONEY_SUM).alias(f"m{m}") for m in MONTHS]
    prof = rows.groupBy(key).agg(*sums)
    total = sum((F.col(f"m{m}") for m in MONTHS[1:]), F.col("m1"))
    return prof.withColumn("total", total.cast("decimal(28,2)"))


def month_array(prefix: str = "m") -> Column:
    return F.array(*[F.col(f"{prefix}{m}") for m in MONTHS])


def _ratio(num, den) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def seasonality_index(profile: DataFrame, key: str = "Product_en") -> DataFrame:
    """One row per key and month: revenue and revenue over the mean month."""
    mean = F.col("total").cast("double") / F.lit(12.0)
    exploded = profile.select(key, mean.alias("_mean"), F.posexplode(month_array()).alias("_pos", "revenue"))
    return exploded.select(
        key, (F.col("_pos") + 1).cast("int").alias("month"), "revenue",
        F.when(F.col("_mean") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("revenue").cast("double") / F.col("_mean")).alias("index"))


def peak_month(profile: DataFrame, key: str = "Product_en") -> DataFrame:
    """The month with the highest revenue (the smallest month on a tie)."""
    cands = F.array(*[F.struct(F.col(f"m{m}").alias("rev"), F.lit(-m).alias("neg")) for m in MONTHS])
    best = F.array_max(cands)
    return profile.select(key, (-best["neg"]).cast("int").alias("peak_month"),
                          best["rev"].alias("peak_revenue"), _ratio(best["rev"], F.col("total")).alias("peak_share"))


def season_window(profile: DataFrame, key: str = "Product_en", width: int = 4) -> DataFrame:
    """The run of ``width`` consecutive months (wrapping December to January)
    with the highest revenue; the smallest first month on a tie."""
    def window_sum(start: int) -> Column:
        months = [((start - 1 + k) % 12) + 1 for k in range(width)]
        return sum((F.col(f"m{m}") for m in months[1:]), F.col(f"m{months[0]}")).cast("decimal(28,2)")
    cands = F.array(*[F.struct(window_sum(s).alias("rev"), F.lit(-s).alias("neg")) for s in MONTHS])
    best = F.array_max(cands)
    start = (-best["neg"]).cast("int")
    return profile.select(key, start.alias("best_start"), _ratio(best["rev"], F.col("total")).alias("window_share"),
                          (start == 5).alias("may_august"))


def monthly_revenue(base: DataFrame) -> DataFrame:
    """Revenue, pieces and lines per product and (year, month) of the sale date, from the monthly sales base."""
    return base.groupBy("Product_en", F.year("Date").alias("year"), F.month("Date").alias("month")).agg(
        F.sum("Price").cast(MONEY_SUM).alias("revenue"), F.sum("Amount_pcs").alias("pieces"), F.sum("lines").alias("lines"))


def year_over_year(monthly: DataFrame, first_year: int = 2019, last_year: int = 2025) -> DataFrame:
    """Each (product, year, month) against the same month one year earlier."""
    rows = monthly.where(F.col("year").between(first_year, last_year))
    prior = rows.select(F.col("Product_en").alias("_p"), (F.col("year") + 1).alias("_y"),
                        F.col("month").alias("_m"), F.col("revenue").alias("prior_revenue"))
    cond = (F.col("Product_en").eqNullSafe(F.col("_p")) & (F.col("year") == F.col("_y"))
            & (F.col("month") == F.col("_m")))
    joined = rows.join(prior, cond, "left")
    growth = F.when(F.col("prior_revenue") == 0, F.lit(None).cast("double")).otherwise(
        F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - F.lit(1.0))
    return joined.select("Product_en", "year", "month", "revenue", "prior_revenue", growth.alias("growth"))
