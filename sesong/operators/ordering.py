"""Ordered previews: the first or last rows of a frame in a given order.

Both are distributed top-k plans: ``orderBy(...).limit(n)`` runs as a
per-task top-k followed by a merge of n rows per task (TakeOrderedAndProject),
so no task ever sorts the whole input and only n rows reach the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ascending(order) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def first_rows(df: DataFrame, order, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (column names sort ascending, nulls first;
    Column sort expressions are used as given)."""
    return df.orderBy(*_ascending(order)).limit(n)


def last_rows(df: DataFrame, order, n: int = 5) -> DataFrame:
    """The last ``n`` rows in ``order`` (column names only), returned in that order.

    The top-k runs on the reversed order (descending, nulls last), then the
    n rows are sorted forwards again."""
    reverse = [F.col(c).desc_nulls_last() for c in order]
    return df.orderBy(*reverse).limit(n).orderBy(*_ascending(order))
