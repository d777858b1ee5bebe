"""Cleaning of raw export lines: missing values, complete dates, loading rules.

Every step is a narrow projection or filter over the line table, so the whole
load runs in one scan stage with no shuffle of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sesong.config import (
    EXPORT_HEADER,
    RAW_COLUMNS,
    RAW_TO_WAREHOUSE,
    RULE_BAD_AMOUNT,
    RULE_BAD_QUANTITY,
    RULE_IMPOSSIBLE_DATE,
    RULE_INCOMPLETE_DATE,
)
from sesong.functions.dates import assemble_date, whole_number
from sesong.functions.numbers import parse_amount, parse_quantity
from sesong.functions.text import is_missing, null_tokens
from sesong.session import beside_lines

DATE_PARTS = ("ar", "maned", "dag")


def valid_header(header) -> F.Column:
    """True when a header line holds exactly the six expected names, each once, in any order."""
    parts = F.split(F.col(header) if isinstance(header, str) else header, ",")
    expected = F.array(*[F.lit(n) for n in EXPORT_HEADER])
    return ((F.size(parts) == len(EXPORT_HEADER))
            & (F.size(F.array_distinct(parts)) == len(EXPORT_HEADER))
            & (F.size(F.array_except(parts, expected)) == 0))


# So many file names still fit into a filter.
MAX_NAMED_FILES = 1_000


def readable_files(files: DataFrame) -> DataFrame:
    """``export_file`` of the manifest's files whose header holds the six expected names.

    The lines of other files cannot be read by name."""
    return files.where(valid_header("header_line")).select(F.col("file_name").alias("export_file"))


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the readable ones among ``files``."""
    return lines.join(beside_lines(readable_files(files), files), "export_file", "left_semi")


def listed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines whose file the manifest lists with a valid header.

    Nearly all files are, so the few others are looked up first, from the
    column of file names alone, and left out.  The manifest, which grows with
    the lines, then never meets every line: the others make a filter, or if
    they are too many for one, a table of file names to join with."""
    known = lines.where(F.col("export_file").isNotNull())
    others = known.select("export_file").distinct().join(readable_files(files), "export_file", "left_anti")
    few = [row["export_file"] for row in others.limit(MAX_NAMED_FILES + 1).collect()]
    if len(few) > MAX_NAMED_FILES:
        return known.join(others, "export_file", "left_anti")
    return known.where(~F.col("export_file").isin(few)) if few else known


def null_missing(df: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Replace empty cells and missing-value tokens by null in the given columns."""
    return df.withColumns({c: null_tokens(c) for c in columns})


def complete_date(prefix: str = "") -> F.Column:
    """True when year, month and day are all present (not null, empty or a token)."""
    present = [F.col(prefix + c).isNotNull() & ~is_missing(F.col(prefix + c)) for c in DATE_PARTS]
    return present[0] & present[1] & present[2]


def drop_incomplete_dates(lines: DataFrame) -> DataFrame:
    """Lines whose year, month and day are all present; columns stay as stored."""
    return lines.where(complete_date())


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename all at once; names absent from ``df`` are ignored, others pass through."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop columns, failing on a name that is not there (a misspelt name is an error)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*columns)


def read_sales_exports(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of listed files with warehouse column names, missing values as null."""
    clean = null_missing(listed_lines(lines, files))
    return clean.select("export_file", "line_no",
                        *[F.col(c).alias(RAW_TO_WAREHOUSE[c]) for c in RAW_COLUMNS])


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add the typed fields of each line and the first loading rule it fails.

    Added columns: ``y``, ``m``, ``d`` (whole-number date parts), ``sale_date``,
    ``pieces``, ``amount``, ``name`` (the product name, missing tokens nulled)
    and ``reason``: null for a loadable line, else one of incomplete_date,
    impossible_date, bad_quantity, bad_amount, checked in that order.

    The text fields are parsed once each, inside a one-row generator; a second
    one derives the date and the rule outcome from those typed columns.  Filters
    on them (the loading rule, the period of the sale date) test columns instead
    of re-expanding the expressions behind them, which keeps every generated
    method small enough for the JIT compiler and parses each field once per line."""
    belop = F.col("belop_m_mva")
    amount = parse_amount(belop)  # no missing-value token reads as a number
    fields = F.struct(whole_number("ar").alias("y"), whole_number("maned").alias("m"),
                      whole_number("dag").alias("d"), parse_quantity("antall").alias("pieces"), amount.alias("amount"),
                      null_tokens(F.col("varegruppe")).alias("name"),
                      complete_date().alias("_complete"), (~is_missing(belop) & amount.isNull()).alias("_bad_amount"))
    parsed = lines.select(*lines.columns, F.inline(F.array(fields)))
    sale_date = assemble_date(F.col("y"), F.col("m"), F.col("d"))
    reason = (
        F.when(~F.col("_complete"), F.lit(RULE_INCOMPLETE_DATE))
        .when(sale_date.isNull(), F.lit(RULE_IMPOSSIBLE_DATE))
        .when(F.col("pieces").isNull(), F.lit(RULE_BAD_QUANTITY))
        .when(F.col("_bad_amount"), F.lit(RULE_BAD_AMOUNT))
    )
    return parsed.select(*lines.columns, "y", "m", "d", "pieces", "amount", "name",
                         F.inline(F.array(F.struct(sale_date.alias("sale_date"), reason.alias("reason")))))


def checked_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of listed files with their parsed fields and rule outcome."""
    return with_parsed_fields(listed_lines(lines, files))


def quarantine(checked: DataFrame) -> DataFrame:
    """Lines the fact load rejects, raw columns as stored plus the reason."""
    return (checked.where(F.col("reason").isNotNull() & (F.col("reason") != RULE_INCOMPLETE_DATE))
            .select("export_file", "line_no", *RAW_COLUMNS, "reason"))
