"""The rank-sum test of season effects against plain counting."""

import math
import random
from collections import Counter
from decimal import Decimal

import pytest

from sesong.plans.changes import season_effect


def plain_test(series):
    season = [series[i] for i in range(48) if i % 12 in (4, 5, 6, 7)]
    others = [series[i] for i in range(48) if i % 12 not in (4, 5, 6, 7)]
    u = sum((x > y) + (x == y) / 2 for x in season for y in others)
    variance = 512 / 12 * (49 - sum(t ** 3 - t for t in Counter(series).values()) / (48 * 47))
    return u / 512, math.erfc(abs(u - 256) / math.sqrt(variance) / math.sqrt(2)) if len(set(series)) > 1 else None


def test_season_effect(spark):
    rng = random.Random(1)
    months = [(year, month) for year in (2019, 2023, 2024, 2025) for month in range(1, 13)]
    products = {f"p{k}": [rng.randrange(3, 9) * (3 if k % 3 == 0 and 5 <= m <= 8 else 1) for _, m in months] for k in range(12)}
    products["flat"] = [5] * 48
    products["winter"] = [0 if 5 <= m <= 8 else 7 for _, m in months]
    rows = [(name, y, m, Decimal(value)) for name, series in products.items() for (y, m), value in zip(months, series) if value]
    got = {r["Product_en"]: r for r in season_effect(spark.createDataFrame(rows, "Product_en string, Year int, Month int, revenue decimal(28,2)")).collect()}
    tests = {name: plain_test(series) for name, series in products.items()}
    ordered = sorted((p, name) for name, (_, p) in tests.items() if p is not None)
    least = 1.0
    for place in range(len(ordered), 0, -1):
        p, name = ordered[place - 1]
        least = min(least, p * len(ordered) / place)
        effect = tests[name][0]
        assert (got[name]["effect"], got[name]["p_value"], got[name]["adjusted_p"]) == pytest.approx((effect, p, least))
        assert got[name]["verdict"] == ("unclear" if least > 0.05 else "higher" if effect > 0.5 else "lower")
    assert got["flat"]["p_value"] is None and got["flat"]["verdict"] == "unclear" and got["winter"]["verdict"] == "lower"
