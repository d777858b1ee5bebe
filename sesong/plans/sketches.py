"""Approximate and sampled views of the fact, cheap enough for dashboards.

Sketches (HyperLogLog++ distinct counts, Greenwald-Khanna quantiles) are
mergeable aggregates: each scan task builds a partial sketch and only the
sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.config import DEFAULT_THRESHOLDS
from sesong.functions.numbers import MONEY_SUM, classify_share, safe_share, share_percent
from sesong.operators import seasonality as S
from sesong.operators.cleaning import checked_lines
from sesong.operators.warehouse import fact_from_checked, sales_base
from sesong.plans.inputs import Inputs


def approx_distinct_products_per_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact line count and approximate distinct products per (year, month)."""
    fact = Inputs(spark, data_dir).fact()
    return fact.groupBy(F.year("Date").alias("year"), F.month("Date").alias("month")).agg(
        F.count(F.lit(1)).alias("exact_lines"),
        F.approx_count_distinct("Product_en", rsd).cast("double").alias("approx_products"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per product."""
    fact = Inputs(spark, data_dir).fact().where(F.col("Price").isNotNull())
    return fact.groupBy("Product_en").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Price", 0.5, accuracy).cast("decimal(18,2)").alias("p50"),
        F.percentile_approx("Price", 0.9, accuracy).cast("decimal(18,2)").alias("p90"))


def heavy_hitter_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all fact rows.

    Counting per product is exact here: partial aggregation in the scan tasks
    sends one row per product and task, so even the hottest product costs no
    skewed shuffle.  The grand total is a scalar subquery summing the same
    per-product counts (the null name included), so it reuses that
    aggregation's shuffle and the lines are read once."""
    counts = Inputs(spark, data_dir).fact().groupBy("Product_en").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.select(F.sum("approx_lines")).scalar()
    return counts.where(F.col("Product_en").isNotNull() & (F.col("approx_lines") >= total * F.lit(share)))


def sampled_seasonality_report(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                               seed: int = 7) -> DataFrame:
    """The seasonality report over a Bernoulli sample of export lines.

    Revenues are scaled up by 1/fraction to estimate the full totals; the
    share and class need no scaling.  ``sampled_lines`` tells how much data
    each estimate rests on."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    fact = fact_from_checked(checked_lines(lines, inputs.files), inputs.dictionary)
    base = S.exclude_period(sales_base(fact, inputs.dictionary, inputs.calendar), True)
    flag, price = F.col("IsSeason"), F.col("Price")
    agg = base.groupBy(*S.KEYS).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.sum(price).alias("_t"), F.sum(F.when(flag == 1, price).otherwise(F.lit(0))).alias("_s"))
    share = safe_share("_s", "_t")
    scale = F.lit(1.0 / fraction)
    out = agg.select(*S.KEYS, "sampled_lines",
                     (F.col("_t").cast("double") * scale).alias("Total_Revenue_estimate"),
                     share.alias("Seasonal_Share"))
    out = out.withColumns({"Seasonal_Share_pct": share_percent("Seasonal_Share"),
                           "Seasonality_Class": classify_share(F.col("Seasonal_Share"), DEFAULT_THRESHOLDS)})
    return out.orderBy(*S.report_order(total_col="Total_Revenue_estimate")).select(
        *S.KEYS, "sampled_lines", "Total_Revenue_estimate", "Seasonal_Share_pct", "Seasonality_Class")


def _poisson_one(u) -> F.Column:
    """A Poisson(1) draw from a uniform ``u`` by the inverse of its distribution function."""
    # Cumulative probabilities of Poisson(1) at 0, 1, ..., 8.
    cdf = (0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
           0.9963401531726563, 0.9994058151824183, 0.9999167588507119, 0.9999897508033253,
           0.9999988747974020)
    return sum((F.when(u > F.lit(c), 1).otherwise(0) for c in cdf[1:]), F.when(u > F.lit(cdf[0]), 1).otherwise(0))


def _uniform(*cols) -> F.Column:
    """A deterministic uniform in [0, 1) from a hash of the columns, so a
    recomputed task after an executor loss draws the same numbers."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 30)).cast("double")) / F.lit(float(1 << 30))


def bootstrap_share_interval(spark: SparkSession, data_dir: str, replicates: int = 200, blocks: int = 64,
                             level: float = 0.95) -> DataFrame:
    """Bootstrap confidence interval of each product's in-season revenue share.

    Lines are spread over ``blocks`` random blocks per product by a hash of
    the source line; each block's seasonal and total sums come from one
    partially aggregated ``groupBy``.  Each replicate then reweights the
    blocks with Poisson(1) weights (the Poisson bootstrap), so the work after
    the first aggregate is products x blocks x replicates small rows, never
    lines x replicates.  The interval is the percentile interval."""
    base = S.exclude_period(Inputs(spark, data_dir).base(keep=("export_file", "line_no")), True)
    block = F.pmod(F.xxhash64("export_file", "line_no"), F.lit(blocks))
    flag, price = F.col("IsSeason"), F.col("Price")
    per_block = base.groupBy(*S.KEYS, block.alias("block")).agg(
        F.sum(price).alias("t_exact"),
        F.sum(F.when(flag == 1, price).otherwise(F.lit(0))).alias("s_exact"))
    # The point estimate adds up the exact block sums, so it reads the same
    # aggregation (and its shuffle) as the replicates: the lines are read once.
    point = per_block.groupBy(*S.KEYS).agg(F.sum("t_exact").cast(MONEY_SUM).alias("Total_Revenue"),
                                           F.sum("s_exact").cast(MONEY_SUM).alias("_seasonal"))
    point = point.select(*S.KEYS, "Total_Revenue", safe_share("_seasonal", "Total_Revenue").alias("Seasonal_Share"))
    blocks_d = per_block.select(*S.KEYS, "block", F.col("t_exact").cast("double").alias("t"),
                                F.col("s_exact").cast("double").alias("s"))
    reps = blocks_d.select(*S.KEYS, "block", "t", "s", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("rep"))
    weight = _poisson_one(_uniform("Product_en", "Product_cz", "block", "rep"))
    weighted = reps.withColumn("w", weight)
    per_rep = weighted.groupBy(*S.KEYS, "rep").agg(
        F.sum(F.col("w") * F.col("t")).alias("t"), F.sum(F.col("w") * F.col("s")).alias("s"))
    per_rep = per_rep.withColumn("share", F.when(F.col("t") == 0, F.lit(None).cast("double"))
                                 .otherwise(F.col("s") / F.col("t")))
    alpha = (1.0 - level) / 2.0
    interval = per_rep.groupBy(*S.KEYS).agg(
        F.percentile_approx("share", alpha, 10000).alias("share_low"),
        F.percentile_approx("share", 1.0 - alpha, 10000).alias("share_high"),
        F.count("share").alias("replicates"))
    cond = F.col("Product_en").eqNullSafe(F.col("_en")) & F.col("Product_cz").eqNullSafe(F.col("_cz"))
    interval = interval.select(F.col("Product_en").alias("_en"), F.col("Product_cz").alias("_cz"),
                               "share_low", "share_high", "replicates")
    return point.join(interval, cond, "left").select(*S.KEYS, "Total_Revenue", "Seasonal_Share",
                                                     "share_low", "share_high", "replicates")
