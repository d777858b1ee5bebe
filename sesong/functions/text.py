"""Text helpers: missing-value tokens, zero padding, ISO date text, name normal form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sesong.config import MISSING_TOKENS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, tokens=MISSING_TOKENS) -> Column:
    """True for an empty cell or a missing-value token (exact match, no trimming); null stays null."""
    return F.array_contains(F.array(*[F.lit(t) for t in ("", *tokens)]), _col(c))


def null_tokens(c, tokens=MISSING_TOKENS) -> Column:
    """Null for an empty cell or a missing-value token (exact match, no trimming)."""
    c = _col(c)
    return F.when(is_missing(c, tokens), F.lit(None).cast("string")).otherwise(c)


def empty_as_null(c) -> Column:
    """Null for the empty string, the value a CSV round trip reads as missing."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def zero_pad(c, width: int = 2) -> Column:
    """Left-pad the text of ``c`` with zeros to at least ``width`` characters, never cutting it."""
    s = _col(c).cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def iso_date_text(year, month, day) -> Column:
    """``Y-MM-DD`` text of integer date parts; null when any part is null."""
    return F.concat(_col(year).cast("string"), F.lit("-"), zero_pad(month), F.lit("-"), zero_pad(day))


def _normalize_name(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@F.pandas_udf(StringType())
def normal_form(names: pd.Series) -> pd.Series:
    """NFC form, trimmed of white space at both ends, lower-cased.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched pandas UDF.  Apply it to distinct names, not to every line.
    """
    return names.map(_normalize_name, na_action="ignore")
