"""Seasonality reports: the revenue split, the share and the class per product.

Default parameters: season May to August, pandemic years 2020-2022 left out,
thresholds 0.70 (Seasonal) and 0.30 (NonSeasonal)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.config import DEFAULT_CALENDAR, Thresholds
from sesong.functions.dates import calendar_columns
from sesong.functions.numbers import MONEY_SUM, classify_share, safe_share, share_percent
from sesong.functions.text import normal_form
from sesong.operators import seasonality as S
from sesong.operators.lookup import translation_by_form
from sesong.plans.inputs import Inputs


def seasonal_share_report(spark: SparkSession, data_dir: str, exclude: bool = True) -> DataFrame:
    """Per product: total, in-season and off-season revenue and the in-season share."""
    return S.seasonal_share(Inputs(spark, data_dir).monthly_base(), exclude)


def seasonality_report(spark: SparkSession, data_dir: str, high=Decimal("0.70"), low=Decimal("0.30"),
                       exclude: bool = True) -> DataFrame:
    """Each product classed Seasonal, NonSeasonal or Mixed, in report order."""
    return S.seasonality_report(Inputs(spark, data_dir).monthly_base(), Thresholds.of(high, low), exclude)


def seasonality_report_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonality report with the pandemic exclusion switched off."""
    return seasonality_report(spark, data_dir, exclude=False)


def seasonal_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the Seasonal products, highest share first."""
    return S.filter_class(seasonality_report(spark, data_dir), "Seasonal")


def nonseasonal_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the NonSeasonal products (a zero total has share 0 and belongs here)."""
    return S.filter_class(seasonality_report(spark, data_dir), "NonSeasonal")


def custom_season_report(spark: SparkSession, data_dir: str, months=(11, 12, 1, 2)) -> DataFrame:
    """The seasonality report for another set of season months."""
    inputs = Inputs(spark, data_dir, DEFAULT_CALENDAR.with_season(months))
    return S.seasonality_report(inputs.monthly_base())


def seasonal_units_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split, share and class measured in pieces sold instead of revenue."""
    return S.seasonality_report(Inputs(spark, data_dir).monthly_base(), measure="Amount_pcs", names=S.UNIT_NAMES)


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per product over the pandemic-excluded sales base."""
    base = S.exclude_period(Inputs(spark, data_dir).monthly_base(), True)
    return base.groupBy(*S.KEYS).agg(F.sum("Price").cast(MONEY_SUM).alias("Total_Revenue"))


def season_share_by_header_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export header layout and product: total, in-season and off-season
    revenue and the in-season share, pandemic years left out.

    Lines are read by column name, so a product's share should not depend on
    the order of its files' columns; a layout whose shares stand apart points
    at misaligned columns (or at layouts used only in some months)."""
    inputs = Inputs(spark, data_dir)
    base = inputs.monthly_base(keep=("export_file",))
    layouts = inputs.files.select(F.col("file_name").alias("export_file"), "header_line")
    keys = ("header_line", *S.KEYS)
    return S.seasonal_share(base.join(layouts, "export_file"), True, keys=keys).select(
        *keys, *S.REVENUE_NAMES, "Seasonal_Share")


def seasonality_class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product was in which seasonality class, judged at every month end by its last twelve months."""
    calendar = DEFAULT_CALENDAR
    return S.class_history(Inputs(spark, data_dir).monthly_base(), calendar.start.replace(month=12, day=31), calendar.end)


def corrected_seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonality of each product on corrected sales, and the revenue that the corrections remove.

    Only the latest revision of a batch counts, copies of a line count once, and
    spellings that differ in case, outer spaces or Unicode form are one product.

    Lines are reduced to one row per file and name before they meet the
    revisions, and to one row per name before the names are normalised."""
    inputs = Inputs(spark, data_dir)
    loaded = inputs.checked().where(F.col("reason").isNull())
    sales = S.exclude_period(loaded.select("export_file", "line_no", "name", F.col("amount").alias("Price"),
                                           *calendar_columns("sale_date", inputs.calendar)))
    # Copies are equal in all columns, so grouping by all of them leaves each line once.
    once = (sales.groupBy("export_file", "line_no", "name", "Price", "IsSeason")
            .agg((F.count("*") - 1).alias("repeats")))
    repeated = once.withColumn("repeated", (F.col("Price") * F.col("repeats")).cast("decimal(28,2)"))
    per_file = S.seasonal_split(repeated, keys=("export_file", "name"), more=[F.sum("repeated").alias("repeated")])

    newest = inputs.files.groupBy("batch").agg(F.max("revision").alias("newest"))
    superseded = (inputs.files.join(newest, "batch").where("revision < newest")
                  .select(F.col("file_name").alias("export_file"), F.lit(True).alias("superseded")))
    counted = F.col("superseded").isNull()
    removed = F.coalesce("repeated", F.lit(0)) + F.when(counted, 0).otherwise(F.coalesce("Total_Revenue", F.lit(0)))
    per_name = per_file.join(superseded, "export_file", "left").groupBy("name").agg(
        F.max(counted).alias("counted"), F.sum(removed).alias("removed"),
        *[F.sum(F.when(counted, F.col(c))).alias(c) for c in S.REVENUE_NAMES])

    forms = translation_by_form(inputs.dictionary).withColumn("known", F.lit(True))
    named = per_name.withColumn("form", normal_form("name")).join(forms, "form", "left")
    product = F.when(F.col("known"), F.col("en")).otherwise(F.col("form")).alias("Product_en")
    totals = named.groupBy(product).agg(
        F.max("counted").alias("counted"), F.sum("removed").cast("decimal(28,2)").alias("Removed_Revenue"),
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in S.REVENUE_NAMES]).where("counted")
    share = safe_share("Seasonal_Revenue", "Total_Revenue")
    return totals.select("Product_en", *S.REVENUE_NAMES, share.alias("Seasonal_Share"),
                         classify_share(share).alias("Seasonality_Class"), "Removed_Revenue")


# The caller's choices, bound as typed parameters: which sales count, and where the classes begin.
COUNTED_SALES_SQL = "SELECT * FROM {base} WHERE PeriodType = 'Normal' OR NOT :exclude"
CLASSED_SHARES_SQL = """
SELECT *, CASE WHEN Seasonal_Share >= :high THEN 'Seasonal'
               WHEN Seasonal_Share <= :low THEN 'NonSeasonal'
               ELSE 'Mixed' END AS Seasonality_Class
FROM {shares}
"""


def parameterized_seasonality_report(spark: SparkSession, data_dir: str, high=Decimal("0.70"),
                                     low=Decimal("0.30"), exclude: bool = True) -> DataFrame:
    """The seasonality report with thresholds and switch bound as typed SQL parameters."""
    t = Thresholds.of(high, low)
    sales = spark.sql(COUNTED_SALES_SQL, args={"exclude": bool(exclude)}, base=Inputs(spark, data_dir).monthly_base())
    classed = spark.sql(CLASSED_SHARES_SQL, args={"high": t.high, "low": t.low}, shares=S.seasonal_share(sales, False))
    return classed.orderBy(*S.report_order()).select(
        *S.KEYS, *S.REVENUE_NAMES, share_percent("Seasonal_Share").alias("Seasonal_Share_pct"), "Seasonality_Class")


def _class_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and revenue per class, with and without the pandemic exclusion;
    every class listed, also when empty.

    Both reports come from one aggregation of the base; each product then
    yields one row per report it appears in, and those rows are counted."""
    both = S.seasonal_share_both(Inputs(spark, data_dir).monthly_base())
    variants = F.array(
        F.when(F.col("in_excluded"), F.struct(F.lit(True).alias("excluded"),
                                              F.col("Seasonality_Class_excluded").alias("class"),
                                              F.col("Total_Revenue_excluded").alias("revenue"))),
        F.struct(F.lit(False).alias("excluded"), F.col("Seasonality_Class_all").alias("class"),
                 F.col("Total_Revenue_all").alias("revenue")))
    rows = both.select(F.explode(F.filter(variants, lambda v: v.isNotNull())).alias("v")).select("v.*")
    counted = rows.groupBy("excluded", "class").agg(F.count(F.lit(1)).alias("products"),
                                                    F.sum("revenue").alias("revenue"))
    grid = _class_frame(spark, [(e, c) for e in (True, False) for c in ("Seasonal", "NonSeasonal", "Mixed")],
                        "excluded boolean, class string")
    out = grid.join(counted, ["excluded", "class"], "left")
    return out.select("excluded", "class",
                      F.coalesce("products", F.lit(0).cast("bigint")).alias("products"),
                      F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"))


def class_change_by_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose class differs between the excluded and the all-years report,
    or that appear in only one of them (no 'Normal' row: absent when excluded).

    Both classes come from one aggregation of the base, so no join is needed."""
    both = S.seasonal_share_both(Inputs(spark, data_dir).monthly_base())
    excluded, every = F.col("Seasonality_Class_excluded"), F.col("Seasonality_Class_all")
    return both.where(~excluded.eqNullSafe(every)).select(
        "Product_en", "Product_cz", excluded.alias("class_excluded"), every.alias("class_all"))


def threshold_grid(high_from="0.50", high_to="0.90", low_from="0.10", low_to="0.50", step="0.05"):
    """Threshold pairs of the sensitivity grid, both in steps, low below high."""
    def steps(a, b):
        a, b, s = Decimal(a), Decimal(b), Decimal(step)
        out = []
        while a <= b:
            out.append(a.quantize(Decimal("0.01")))
            a += s
        return out
    return [(h, lo) for h in steps(high_from, high_to) for lo in steps(low_from, low_to) if lo < h]


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per class for each threshold pair of the grid, zero counts included.

    Each product row expands into one class per pair (a generator over the
    grid literal), then partial aggregation counts them; no cross join."""
    pairs = threshold_grid()
    shares = S.seasonal_share(Inputs(spark, data_dir).monthly_base(), True).select("Seasonal_Share")
    grid = F.array(*[F.struct(F.lit(h).cast("decimal(5,2)").alias("high"),
                              F.lit(lo).cast("decimal(5,2)").alias("low")) for h, lo in pairs])
    share = F.col("Seasonal_Share")
    per_pair = shares.select(F.explode(F.transform(grid, lambda p: F.struct(
        p["high"].alias("high"), p["low"].alias("low"),
        F.when(share >= p["high"], F.lit("Seasonal")).when(share <= p["low"], F.lit("NonSeasonal"))
        .otherwise(F.lit("Mixed")).alias("class")))).alias("g")).select("g.*")
    counted = per_pair.groupBy("high", "low", "class").agg(F.count(F.lit(1)).alias("products"))
    full = spark.createDataFrame([(h, lo, c) for h, lo in pairs for c in ("Seasonal", "NonSeasonal", "Mixed")],
                                 "high decimal(5,2), low decimal(5,2), class string")
    return (full.join(counted, ["high", "low", "class"], "left")
            .select("high", "low", "class", F.coalesce("products", F.lit(0).cast("bigint")).alias("products")))


def _ranked(top: DataFrame, order) -> DataFrame:
    from pyspark.sql import Window
    # The window runs over the k rows left after the limit only.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy("rank")


def top_products_by_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k products with the highest in-season share (pandemic years excluded)."""
    shares = S.seasonal_share(Inputs(spark, data_dir).monthly_base(), True).where(F.col("Seasonal_Share").isNotNull())
    order = [F.col("Seasonal_Share").desc(), F.col("Total_Revenue").desc_nulls_last(),
             F.col("Product_en").asc_nulls_first(), F.col("Product_cz").asc_nulls_first()]
    top = shares.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "Product_en", "Product_cz", "Seasonal_Share", "Total_Revenue")


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k products with the highest total revenue, with their class."""
    report = S.classify(S.seasonal_share(Inputs(spark, data_dir).monthly_base(), True))
    order = [F.col("Total_Revenue").desc(), F.col("Product_en").asc_nulls_first(),
             F.col("Product_cz").asc_nulls_first()]
    top = report.where(F.col("Total_Revenue").isNotNull()).orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "Product_en", "Product_cz", "Total_Revenue", "Seasonality_Class")
