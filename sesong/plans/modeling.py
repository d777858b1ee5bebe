"""Models over the twelve-month profiles: shape clusters and a seasonal forecast."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.operators import profiles as P
from sesong.plans.inputs import Inputs
from sesong.session import checkpointed


def profile_shapes(profile: DataFrame, key: str = "Product_en") -> DataFrame:
    """Each product's monthly revenue as shares of its total (the profile shape);
    products with a total of zero or below have no shape and are left out."""
    total = F.col("total").cast("double")
    shares = [(F.col(f"m{m}").cast("double") / total).alias(f"s{m}") for m in P.MONTHS]
    return profile.where(F.col("total") > 0).select(key, "total", *shares)


def cluster_shapes(shapes: DataFrame, k: int = 4, seed: int = 11, key: str = "Product_en") -> DataFrame:
    """k-means (Spark ML, distributed Lloyd iterations) over the profile shapes."""
    feats = shapes.withColumn("features", array_to_vector(F.array(*[F.col(f"s{m}") for m in P.MONTHS])))
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster").fit(feats)
    return model.transform(feats).drop("features")


def seasonality_clustering(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Products grouped by the shape of their twelve-month revenue profile.

    Columns: Product_en, cluster, peak_month of the product, season_share
    (May to August share of its revenue) and the cluster's mean season share."""
    # The clustering passes over the profiles many times, the lines are read once.
    profile = checkpointed(P.monthly_profile(Inputs(spark, data_dir).monthly_base()))
    clustered = cluster_shapes(profile_shapes(profile), k)
    season = (F.col("s5") + F.col("s6") + F.col("s7") + F.col("s8")).alias("season_share")
    peaks = P.peak_month(profile).select("Product_en", "peak_month")
    out = clustered.select("Product_en", F.col("cluster").cast("int").alias("cluster"), season)
    means = out.groupBy("cluster").agg(F.avg("season_share").alias("cluster_season_share"))
    return out.join(peaks, "Product_en").join(means, "cluster").select(
        "Product_en", "cluster", "peak_month", "season_share", "cluster_season_share")


def forecast_monthly(monthly: DataFrame, target_year: int, months=(5, 6, 7, 8),
                     history_years: int | None = None, prior_lines: float = 50.0) -> DataFrame:
    """Level-times-season forecast of each month of ``target_year``.

    The level is the product's average month over the years in ``monthly``
    before the target year, or the last ``history_years`` of them.  Its seasonal index for a month (that month's
    average over the level) is shrunk toward the index of all products pooled,
    weighted by the product's lines in that month against ``prior_lines``, so
    thinly sold products borrow the common season shape.  Input columns:
    Product_en, year, month, revenue, lines."""
    recent = F.col("year") >= target_year - history_years if history_years else F.lit(True)
    hist = monthly.where((F.col("year") < target_year) & recent & F.col("revenue").isNotNull() & F.col("Product_en").isNotNull())
    n_years = hist.select(F.count_distinct("year")).scalar()
    rev = F.col("revenue").cast("double")
    level = hist.groupBy("Product_en").agg((F.sum(rev) / (F.lit(12.0) * n_years)).alias("level"))
    pooled_total = hist.select((F.sum(rev) / F.lit(12.0)).alias("t")).scalar()
    pooled = hist.groupBy("month").agg((F.sum(rev) / pooled_total).alias("pooled_index"))
    per_month = hist.groupBy("Product_en", "month").agg((F.sum(rev) / n_years).alias("avg"),
                                                       F.sum("lines").alias("n"))
    season = F.explode(F.array(*[F.lit(int(m)) for m in months])).alias("month")
    grid = (level.where(F.col("level") > 0).select("Product_en", "level", season)
            .join(F.broadcast(pooled), "month"))
    joined = grid.join(per_month, ["Product_en", "month"], "left")
    own = F.coalesce(F.col("avg") / F.col("level"), F.lit(0.0))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    index = (n * own + F.lit(prior_lines) * F.col("pooled_index")) / (n + F.lit(prior_lines))
    return joined.select("Product_en", F.lit(target_year).alias("year"), F.col("month").cast("int"),
                         (F.col("level") * index).alias("forecast_revenue"),
                         F.lit(n_years).cast("bigint").alias("years_used"))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str, target_year: int = 2026) -> DataFrame:
    """Next season's (May to August) monthly revenue per product from the normal
    years before it; pandemic years are left out of the history."""
    base = Inputs(spark, data_dir).monthly_base().where(F.col("PeriodType") == "Normal")
    return forecast_monthly(P.monthly_revenue(base), target_year)
