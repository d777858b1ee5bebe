"""Column -> Column helpers.  All are built-in Spark expressions except
``normal_form``, a vectorised pandas UDF meant for distinct product names."""

from sesong.functions.dates import (
    assemble_date,
    calendar_columns,
    date_parts,
    period_type,
    season_flag,
    whole_number,
)
from sesong.functions.numbers import (
    classify_share,
    format_amount,
    parse_amount,
    parse_quantity,
    safe_share,
    share_percent,
)
from sesong.functions.text import empty_as_null, iso_date_text, normal_form, null_tokens, zero_pad

__all__ = [
    "assemble_date", "calendar_columns", "date_parts", "period_type", "season_flag", "whole_number",
    "classify_share", "format_amount", "parse_amount", "parse_quantity", "safe_share", "share_percent",
    "empty_as_null", "iso_date_text", "normal_form", "null_tokens", "zero_pad",
]
