"""Jobs whose result is an estimate or a model, checked against exact counts,
brute-force values or held-out data."""

import math

import pytest
from pyspark.sql import functions as F

from sesong.operators import profiles as P
from sesong.plans import modeling, reports, sketches
from sesong.plans.inputs import Inputs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_within_five_percent(spark, folder):
    fact = Inputs(spark, folder).fact()
    exact = {(r.y, r.m): (r.n, r.p) for r in fact.groupBy(F.year("Date").alias("y"), F.month("Date").alias("m"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("Product_en").alias("p")).collect()}
    got = sketches.approx_distinct_products_per_month(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, p = exact[(r.year, r.month)]
        assert r.exact_lines == n
        assert abs(r.approx_products - p) <= 0.05 * p


def test_price_quantiles_rank_error(spark, folder):
    fact = Inputs(spark, folder).fact().where(F.col("Price").isNotNull())
    prices = {}
    for r in fact.select("Product_en", "Price").collect():
        prices.setdefault(r.Product_en, []).append(r.Price)
    for r in sketches.approx_price_quantiles(spark, folder).collect():
        values = sorted(prices[r.Product_en])
        assert r.n == len(values)
        tol = max(1, 0.01 * len(values))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - tol <= q * len(values) <= hi + tol


def test_heavy_hitters_rule(spark, folder):
    fact = Inputs(spark, folder).fact()
    n = fact.count()
    counts = {r.Product_en: r.c for r in fact.where(F.col("Product_en").isNotNull())
              .groupBy("Product_en").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.Product_en: r.approx_lines for r in sketches.heavy_hitter_products(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(got[p] - counts[p]) <= 0.005 * n for p in got)


def test_full_sample_equals_report(spark, folder):
    full = {(r.Product_en, r.Product_cz): (r.Seasonal_Share_pct, r.Seasonality_Class)
            for r in reports.seasonality_report(spark, folder).collect()}
    sampled = {(r.Product_en, r.Product_cz): (r.Seasonal_Share_pct, r.Seasonality_Class)
               for r in sketches.sampled_seasonality_report(spark, folder, fraction=1.0).collect()}
    assert sampled == full


def test_bootstrap_interval(spark, folder):
    a = sketches.bootstrap_share_interval(spark, folder, replicates=50).collect()
    b = sketches.bootstrap_share_interval(spark, folder, replicates=50).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)  # deterministic
    exact = {(r.Product_en, r.Product_cz): r.Seasonal_Share for r in reports.seasonal_share_report(spark, folder).collect()}
    lines = {r.Product_en: r.c for r in Inputs(spark, folder).base().where(F.col("PeriodType") == "Normal")
             .groupBy("Product_en").agg(F.count(F.lit(1)).alias("c")).collect()}
    for r in a:
        assert r.Seasonal_Share == exact[(r.Product_en, r.Product_cz)]
        if r.share_low is not None and lines.get(r.Product_en, 0) >= 1000:
            assert r.share_low <= r.Seasonal_Share + 1e-9 and r.Seasonal_Share - 1e-9 <= r.share_high
            assert r.share_high - r.share_low < 0.1


def test_clustering_separates_profile_shapes(spark):
    # Made-up monthly profiles: ten summer products and ten winter products.
    rows = []
    for k in range(10):
        summer = [1.0 + k * 0.01] * 12
        winter = [1.0 + k * 0.01] * 12
        for m in (5, 6, 7, 8):
            summer[m - 1] = 20.0
        for m in (11, 12, 1, 2):
            winter[m - 1] = 20.0
        rows.append((f"summer{k}", *summer))
        rows.append((f"winter{k}", *winter))
    schema = "Product_en string, " + ", ".join(f"m{m} double" for m in P.MONTHS)
    profile = spark.createDataFrame(rows, schema).withColumn(
        "total", sum((F.col(f"m{m}") for m in P.MONTHS[1:]), F.col("m1")))
    got = {r.Product_en: r.cluster for r in modeling.cluster_shapes(modeling.profile_shapes(profile), k=2).collect()}
    assert len({got[f"summer{k}"] for k in range(10)}) == 1
    assert len({got[f"winter{k}"] for k in range(10)}) == 1
    assert got["summer0"] != got["winter0"]


def test_forecast_beats_flat_forecast_on_held_out_year(spark, data_root):
    # Held out: the 2025 season.  Trained on 2023 and 2024 only.  The baseline
    # is the non-seasonal forecast from the same history (each product's
    # average month).  sf0.1 has enough lines per product and month for this.
    base = Inputs(spark, f"{data_root}/sf0.1").monthly_base().where(F.col("PeriodType") == "Normal")
    monthly = P.monthly_revenue(base)
    hist = monthly.where(F.col("year").isin(2023, 2024))
    forecast = modeling.forecast_monthly(hist, 2025, history_years=2)
    flat = hist.groupBy("Product_en").agg((F.sum(F.col("revenue").cast("double")) / 24).alias("flat"))
    actual = monthly.where((F.col("year") == 2025) & F.col("month").isin(5, 6, 7, 8) & F.col("revenue").isNotNull()).select(
        "Product_en", "month", F.col("revenue").cast("double").alias("a"))
    pairs = forecast.join(actual, ["Product_en", "month"]).join(flat, "Product_en").select(
        "forecast_revenue", "flat", "a").collect()
    assert len(pairs) > 100
    err = sum(abs(f - a) for f, _, a in pairs) / len(pairs)
    err_flat = sum(abs(b - a) for _, b, a in pairs) / len(pairs)
    assert err < err_flat
    assert all(math.isfinite(f) and f >= 0 for f, _, _ in pairs)
