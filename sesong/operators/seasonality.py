"""Seasonal revenue split, share and class per product.

All three sums come from one ``groupBy``, over single sales or over monthly sums
of them; the report sort then ranges over products, not sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sesong.config import DEFAULT_THRESHOLDS, Thresholds
from sesong.functions.numbers import MONEY_SUM, classify_share, safe_share, share_percent

KEYS = ("Product_en", "Product_cz")
REVENUE_NAMES = ("Total_Revenue", "Seasonal_Revenue", "Offseason_Revenue")
UNIT_NAMES = ("Total_Units", "Seasonal_Units", "Offseason_Units")


def exclude_period(base: DataFrame, enabled: bool = True) -> DataFrame:
    """When enabled, keep only 'Normal' rows: pandemic years and dates outside
    the calendar (null period) are dropped."""
    return base.where(F.col("PeriodType") == "Normal") if enabled else base


def seasonal_split(base: DataFrame, measure: str = "Price", keys=KEYS, names=REVENUE_NAMES, more=()) -> DataFrame:
    """Total, in-season and off-season sums of ``measure`` per key.

    A row adds to the in-season sum only when IsSeason is 1 and to the
    off-season sum only when it is 0; any other row adds 0 to both.  Sums
    skip nulls and are null when only nulls are summed.  ``more`` adds aggregates."""
    m, flag, zero = F.col(measure), F.col("IsSeason"), F.lit(0)
    kind = "bigint" if isinstance(base.schema[measure].dataType, LongType) else MONEY_SUM
    parts = m, F.when(flag == 1, m).otherwise(zero), F.when(flag == 0, m).otherwise(zero)
    return base.groupBy(*keys).agg(*(F.sum(part).cast(kind).alias(name) for part, name in zip(parts, names)), *more)


def seasonal_share(base: DataFrame, exclude: bool = True, measure: str = "Price",
                   keys=KEYS, names=REVENUE_NAMES) -> DataFrame:
    """The split plus ``Seasonal_Share`` (0.0 for a zero total, null for a null total)."""
    split = seasonal_split(exclude_period(base, exclude), measure, keys, names)
    return split.withColumn("Seasonal_Share", safe_share(names[1], names[0]))


def seasonal_share_both(base: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS,
                        keys=KEYS) -> DataFrame:
    """The excluded and the all-years split of each product from one aggregation.

    Per key: ``in_excluded`` (the product has a 'Normal' row, so it appears in
    the pandemic-excluded report), then Total_Revenue, Seasonal_Share and
    Seasonality_Class of each variant, suffixed ``_excluded`` and ``_all``.
    The excluded sums add only 'Normal' rows, so each equals the sum of
    ``seasonal_share(base, True)``; one pass over the base replaces two."""
    m, flag, normal, zero = F.col("Price"), F.col("IsSeason"), F.col("PeriodType") == "Normal", F.lit(0)
    seasonal = F.when(flag == 1, m).otherwise(zero)
    agg = base.groupBy(*keys).agg(
        F.count(F.when(normal, 1)).alias("_normal_rows"),
        F.sum(m).cast(MONEY_SUM).alias("Total_Revenue_all"),
        F.sum(seasonal).alias("_seasonal_all"),
        F.sum(F.when(normal, m)).cast(MONEY_SUM).alias("Total_Revenue_excluded"),
        F.sum(F.when(normal, seasonal)).alias("_seasonal_excluded"),
    )
    in_excluded = F.col("_normal_rows") > 0
    cols = {"in_excluded": in_excluded}
    for v in ("excluded", "all"):
        share = safe_share(f"_seasonal_{v}", f"Total_Revenue_{v}")
        present = in_excluded if v == "excluded" else F.lit(True)
        cols[f"Seasonal_Share_{v}"] = F.when(present, share)
        cols[f"Seasonality_Class_{v}"] = F.when(present, classify_share(share, thresholds))
        cols[f"Total_Revenue_{v}"] = F.when(present, F.col(f"Total_Revenue_{v}"))
    return agg.withColumns(cols).drop("_normal_rows", "_seasonal_all", "_seasonal_excluded")


def report_order(class_col: str = "Seasonality_Class", share_col: str = "Seasonal_Share",
                 total_col: str = "Total_Revenue", keys=KEYS) -> list:
    """Class ascending, unrounded share descending (nulls last), total descending, keys ascending."""
    return [F.col(class_col).asc_nulls_first(), F.col(share_col).desc_nulls_last(),
            F.col(total_col).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]


def classify(shares: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS,
             share_col: str = "Seasonal_Share") -> DataFrame:
    """Add the rounded percentage and the class of the unrounded share."""
    return shares.withColumns({
        "Seasonal_Share_pct": share_percent(share_col),
        "Seasonality_Class": classify_share(F.col(share_col), thresholds),
    })


def seasonality_report(base: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS,
                       exclude: bool = True, measure: str = "Price", names=REVENUE_NAMES) -> DataFrame:
    """The classified report in report order.  The sort uses the unrounded
    share, which is then projected away."""
    classed = classify(seasonal_share(base, exclude, measure, KEYS, names), thresholds)
    ordered = classed.orderBy(*report_order(total_col=names[0]))
    return ordered.select(*KEYS, *names, "Seasonal_Share_pct", "Seasonality_Class")


def filter_class(report: DataFrame, label: str) -> DataFrame:
    """Only the products of one class, in the report's order."""
    return report.where(F.col("Seasonality_Class") == label)


def class_history(base: DataFrame, first_end: dt.date, last_end: dt.date, months: int = 12,
                  thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each product's class over trailing ``months`` months, as runs of month ends with the same class.

    Columns Product_en, Seasonality_Class, valid_from, valid_to (the run's first
    and last month end) and is_current (the run reaches ``last_end``).  A month
    end whose months hold no row of the product ends the run.

    The lines are summed per product and month once; only those sums are then
    added up again for each month end that they count for."""
    def number(d):
        return d.year * 12 + d.month - 1

    first, last = number(first_end), number(last_end)
    month = F.year("Date") * 12 + F.month("Date") - 1
    dated = base.where(F.col("Product_en").isNotNull()).withColumn("month", month)
    monthly = seasonal_split(dated.where(F.col("month").between(first - months + 1, last)), keys=("Product_en", "month"))
    ends = F.sequence(F.greatest("month", F.lit(first)), F.least(F.col("month") + (months - 1), F.lit(last)))
    total, seasonal = REVENUE_NAMES[:2]
    trailing = (monthly.withColumn("end", F.explode(ends)).groupBy("Product_en", "end")
                .agg(F.sum(total).alias(total), F.sum(seasonal).alias(seasonal)))
    classed = trailing.select("Product_en", "end", classify_share(safe_share(seasonal, total), thresholds)
                              .alias("Seasonality_Class"))
    # Within a run, the month's number and its place among the class's months grow alike.
    place = F.row_number().over(Window.partitionBy("Product_en", "Seasonality_Class").orderBy("end"))
    runs = (classed.withColumn("run", F.col("end") - place).groupBy("Product_en", "Seasonality_Class", "run")
            .agg(F.min("end").alias("from"), F.max("end").alias("to")))

    def month_end(n):
        return F.last_day(F.make_date(F.floor(F.col(n) / 12).cast("int"), F.col(n) % 12 + 1, F.lit(1)))

    return runs.select("Product_en", "Seasonality_Class", month_end("from").alias("valid_from"),
                       month_end("to").alias("valid_to"), (F.col("to") == last).alias("is_current"))
