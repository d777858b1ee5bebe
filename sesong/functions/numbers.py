"""Numeric helpers: amount and quantity parsing, money text, shares and classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sesong.config import DEFAULT_THRESHOLDS, Thresholds
from sesong.functions.text import _col

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
# Wide enough for every bigint; unlike a double it takes no suffixes ("5d") and loses no digits.
EXACT = "decimal(38,18)"


def plain_integer(c) -> Column:
    """Value of a text that is an integer or ends in '.0' after one; null for any other text, numbers or not.

    Nearly all dates and quantities are written so, and integers are much
    cheaper to read than exact decimals."""
    text = _col(c)
    # The point goes, the zero stays: '8.0' is read as 80, while '8 .0' or '1.0.0' still fail.
    tenfold = F.concat(F.substring(text, F.lit(1), F.length(text) - 2), F.lit("0")).try_cast("int")
    return F.when(F.endswith(text, F.lit(".0")), (tenfold / 10).cast("int")).otherwise(text.try_cast("int"))


def parse_amount(c) -> Column:
    """Money value of an amount text: every comma read as a decimal point,
    exponent allowed, rounded half up to cents.  Null for null or unreadable text."""
    return F.replace(_col(c), F.lit(","), F.lit(".")).try_cast(MONEY)


def parse_quantity(c) -> Column:
    """Piece count: the text read as a number and truncated toward zero; null if unreadable."""
    return F.coalesce(plain_integer(c).cast("bigint"), _col(c).try_cast(EXACT).try_cast("bigint"))


def format_amount(c, decimal_mark: str = ",") -> Column:
    """Two decimals, no grouping, leading minus, the given decimal mark; null stays null."""
    return F.translate(_col(c).cast(MONEY).cast("string"), ".", decimal_mark)


def safe_share(part, total) -> Column:
    """0.0 for a zero total, null for a null total, else part / total in double precision."""
    part, total = _col(part), _col(total)
    return F.when(total == 0, F.lit(0.0)).otherwise(part.cast("double") / total.cast("double"))


def share_percent(share) -> Column:
    """The share as a percentage rounded half up to two decimals."""
    return F.round(_col(share) * F.lit(10000.0)) / F.lit(100.0)


def classify_share(share, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """'Seasonal' at or above ``high``, else 'NonSeasonal' at or below ``low``, else 'Mixed'.

    The unrounded double share is compared; a null share is 'Mixed'."""
    share = _col(share)
    high = F.lit(thresholds.high).cast("decimal(5,2)")
    low = F.lit(thresholds.low).cast("decimal(5,2)")
    return (F.when(share >= high, F.lit("Seasonal"))
            .when(share <= low, F.lit("NonSeasonal"))
            .otherwise(F.lit("Mixed")))
