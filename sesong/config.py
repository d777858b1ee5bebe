"""Business constants of the seasonality warehouse, as keyword defaults.

The calendar bounds, season months, pandemic years and the class thresholds
are parameters of every job; these dataclasses hold their default values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Cell values that the export loader reads as missing, besides the empty cell.
MISSING_TOKENS: tuple[str, ...] = ("NA", "N/A", "n/a", "nan", "NaN", "NULL", "null", "None")

# Column names of an export file header, in the standard order.
EXPORT_HEADER: tuple[str, ...] = ("År", "Måned", "Dag", "Varegruppe", "Antall", "Beløp m/mva")

# Raw export column (as stored in the line table) for each header name.
HEADER_TO_COLUMN: dict[str, str] = {
    "År": "ar",
    "Måned": "maned",
    "Dag": "dag",
    "Varegruppe": "varegruppe",
    "Antall": "antall",
    "Beløp m/mva": "belop_m_mva",
}

# Warehouse name of each raw export column.
RAW_TO_WAREHOUSE: dict[str, str] = {
    "ar": "Year",
    "maned": "Month",
    "dag": "Day",
    "varegruppe": "Category",
    "antall": "Quantity",
    "belop_m_mva": "Amount",
}

RAW_COLUMNS: tuple[str, ...] = ("ar", "maned", "dag", "varegruppe", "antall", "belop_m_mva")

# Seasonality classes in report order.
CLASSES: tuple[str, ...] = ("Mixed", "NonSeasonal", "Seasonal")

# Loading rules, in the order they are checked.
RULE_INCOMPLETE_DATE = "incomplete_date"
RULE_IMPOSSIBLE_DATE = "impossible_date"
RULE_BAD_QUANTITY = "bad_quantity"
RULE_BAD_AMOUNT = "bad_amount"
REJECT_RULES: tuple[str, ...] = (RULE_IMPOSSIBLE_DATE, RULE_BAD_QUANTITY, RULE_BAD_AMOUNT)


@dataclass(frozen=True)
class CalendarSpec:
    """The daily calendar: its bounds, the season months and the pandemic years."""

    start: dt.date = dt.date(2019, 1, 1)
    end: dt.date = dt.date(2025, 12, 31)
    season_months: tuple[int, ...] = (5, 6, 7, 8)
    pandemic_first: int = 2020
    pandemic_last: int = 2022

    def with_season(self, months) -> "CalendarSpec":
        return CalendarSpec(self.start, self.end, tuple(int(m) for m in months),
                            self.pandemic_first, self.pandemic_last)

    @property
    def days(self) -> int:
        return max((self.end - self.start).days + 1, 0)


@dataclass(frozen=True)
class Thresholds:
    """Class thresholds: a share of at least ``high`` is Seasonal, at most ``low`` NonSeasonal."""

    high: Decimal = field(default=Decimal("0.70"))
    low: Decimal = field(default=Decimal("0.30"))

    @staticmethod
    def of(high, low) -> "Thresholds":
        return Thresholds(Decimal(str(high)).quantize(Decimal("0.01")),
                          Decimal(str(low)).quantize(Decimal("0.01")))


DEFAULT_CALENDAR = CalendarSpec()
DEFAULT_THRESHOLDS = Thresholds()
