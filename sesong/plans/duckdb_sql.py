"""DuckDB SQL stating what each job returns, over the raw tables registered as
views ``export_lines``, ``export_files`` and ``product_dictionary``.

The statements are written independently of the Spark plans (the calendar is
a joined table here, the latest dictionary row is found with a window, the
threshold grid is a join), so comparing both checks the Spark jobs.  Jobs
whose result is a model or an estimate have no statement.
"""

from __future__ import annotations

from sesong.config import MISSING_TOKENS

_TOKENS = ", ".join(f"'{t}'" for t in ("", *MISSING_TOKENS))


def _missing(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _whole(col: str) -> str:
    d = f"TRY_CAST({col} AS DOUBLE)"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END"


def _pad(col: str) -> str:
    s = f"CAST({col} AS VARCHAR)"
    return f"lpad({s}, CAST(greatest(length({s}), 2) AS INTEGER), '0')"


# Raw lines with nulled cells (n_*), parsed fields and the first failed rule.
_PARSED = f"""
nulled AS (
    SELECT *,
           {_missing('ar')} AS n_ar, {_missing('maned')} AS n_maned, {_missing('dag')} AS n_dag,
           {_missing('varegruppe')} AS n_varegruppe, {_missing('antall')} AS n_antall,
           {_missing('belop_m_mva')} AS n_belop
    FROM export_lines
),
parsed AS (
    SELECT *,
           {_whole('n_ar')} AS y, {_whole('n_maned')} AS m, {_whole('n_dag')} AS d,
           TRY_CAST(trunc(TRY_CAST(n_antall AS DOUBLE)) AS BIGINT) AS pieces,
           TRY_CAST(replace(n_belop, ',', '.') AS DECIMAL(18,2)) AS amount
    FROM nulled
),
dated AS (
    SELECT *, try(make_date(y, m, d)) AS sale_date FROM parsed
),
checked_all AS (
    SELECT *,
           CASE WHEN n_ar IS NULL OR n_maned IS NULL OR n_dag IS NULL THEN 'incomplete_date'
                WHEN sale_date IS NULL THEN 'impossible_date'
                WHEN pieces IS NULL THEN 'bad_quantity'
                WHEN n_belop IS NOT NULL AND amount IS NULL THEN 'bad_amount'
           END AS reason
    FROM dated
),
checked AS (
    SELECT * FROM checked_all WHERE export_file IN (SELECT file_name FROM export_files)
)"""

_CURRENT = """
current_tr AS (
    SELECT name_no AS "NO", NULLIF(name_en, '') AS "EN", entries
    FROM (SELECT name_no, name_en,
                 row_number() OVER (PARTITION BY name_no ORDER BY row_no DESC) AS rn,
                 count(*) OVER (PARTITION BY name_no) AS entries
          FROM product_dictionary WHERE name_no IS NOT NULL)
    WHERE rn = 1
)"""


def _calendar(months=(5, 6, 7, 8)) -> str:
    ms = ", ".join(str(m) for m in months)
    return f"""
calendar AS (
    SELECT CAST(t.d AS DATE) AS "Date",
           CAST(year(t.d) AS INTEGER) AS "Year", CAST(month(t.d) AS INTEGER) AS "Month",
           CAST(day(t.d) AS INTEGER) AS "Day",
           CASE WHEN month(t.d) IN ({ms}) THEN 1 ELSE 0 END AS "IsSeason",
           CASE WHEN year(t.d) BETWEEN 2020 AND 2022 THEN 'Pandemic' ELSE 'Normal' END AS "PeriodType"
    FROM (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS d) t
)"""


_FACT = """
fact_lineage AS (
    SELECT c.export_file, c.line_no,
           CASE WHEN t."NO" IS NOT NULL THEN t."EN" ELSE c.n_varegruppe END AS "Product_en",
           c.pieces AS "Amount_pcs", c.amount AS "Price", c.sale_date AS "Date",
           t."NO" IS NOT NULL AS translated
    FROM checked c LEFT JOIN current_tr t ON c.n_varegruppe = t."NO"
    WHERE c.reason IS NULL
),
fact AS (
    SELECT "Product_en", "Amount_pcs", "Price", "Date" FROM fact_lineage
)"""

_DIMENSION = """
product_dim AS (
    SELECT NULLIF(name_no, '') AS "Product_no", NULLIF(name_en, '') AS "Product_en",
           NULLIF(name_cz, '') AS "Product_cz"
    FROM product_dictionary
),
lookup_en AS (
    SELECT "Product_en", min("Product_cz") AS "Product_cz", count(DISTINCT "Product_no") AS no_names
    FROM product_dim WHERE "Product_en" IS NOT NULL GROUP BY "Product_en"
)"""

_BASE = """
base AS (
    SELECT f."Product_en", p."Product_cz", f."Amount_pcs", f."Price", f."Date",
           c."Year", c."Month", c."Day", c."IsSeason", c."PeriodType"
    FROM fact f
    LEFT JOIN lookup_en p ON f."Product_en" = p."Product_en"
    LEFT JOIN calendar c ON f."Date" = c."Date"
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _base_ctes(months=(5, 6, 7, 8)) -> str:
    return _with(_PARSED, _CURRENT, _FACT, _DIMENSION, _calendar(months), _BASE)


def _split(where: str, measure: str = '"Price"', names=("Total_Revenue", "Seasonal_Revenue", "Offseason_Revenue"),
           cast: str = "DECIMAL(28,2)") -> str:
    t, s, o = names
    return f"""
split AS (
    SELECT "Product_en", "Product_cz",
           CAST(SUM({measure}) AS {cast}) AS "{t}",
           CAST(SUM(CASE WHEN "IsSeason" = 1 THEN {measure} ELSE 0 END) AS {cast}) AS "{s}",
           CAST(SUM(CASE WHEN "IsSeason" = 0 THEN {measure} ELSE 0 END) AS {cast}) AS "{o}"
    FROM base {where}
    GROUP BY "Product_en", "Product_cz"
),
shares AS (
    SELECT *, CASE WHEN "{t}" = 0 THEN CAST(0.0 AS DOUBLE)
                   ELSE CAST("{s}" AS DOUBLE) / CAST("{t}" AS DOUBLE) END AS "Seasonal_Share"
    FROM split
)"""


def _classed(high: str = "0.70", low: str = "0.30") -> str:
    return f"""
classed AS (
    SELECT *, round("Seasonal_Share" * 10000) / 100 AS "Seasonal_Share_pct",
           CASE WHEN "Seasonal_Share" >= {high} THEN 'Seasonal'
                WHEN "Seasonal_Share" <= {low} THEN 'NonSeasonal' ELSE 'Mixed' END AS "Seasonality_Class"
    FROM shares
)"""


_REPORT_ORDER = """ORDER BY "Seasonality_Class" ASC, "Seasonal_Share" DESC NULLS LAST, "{total}" DESC NULLS LAST,
         "Product_en" ASC NULLS FIRST, "Product_cz" ASC NULLS FIRST"""
_REPORT_COLUMNS = ('"Product_en", "Product_cz", "Total_Revenue", "Seasonal_Revenue", "Offseason_Revenue", '
                   '"Seasonal_Share_pct", "Seasonality_Class"')
_NORMAL = "WHERE \"PeriodType\" = 'Normal'"


def _report(where: str = _NORMAL, months=(5, 6, 7, 8), extra_where: str = "") -> str:
    return (_base_ctes(months) + "," + _split(where) + "," + _classed()
            + f"\nSELECT {_REPORT_COLUMNS} FROM classed {extra_where}\n"
            + _REPORT_ORDER.format(total="Total_Revenue"))


SEASONALITY_REPORT_SQL = _report()
SEASONALITY_REPORT_ALL_YEARS_SQL = _report(where="")
SEASONAL_PRODUCTS_SQL = _report(extra_where="WHERE \"Seasonality_Class\" = 'Seasonal'")
NONSEASONAL_PRODUCTS_SQL = _report(extra_where="WHERE \"Seasonality_Class\" = 'NonSeasonal'")
CUSTOM_SEASON_REPORT_SQL = _report(months=(11, 12, 1, 2))

SEASONAL_SHARE_REPORT_SQL = (_base_ctes() + "," + _split(_NORMAL)
                             + '\nSELECT "Product_en", "Product_cz", "Total_Revenue", "Seasonal_Revenue", '
                               '"Offseason_Revenue", "Seasonal_Share" FROM shares')

SEASONAL_UNITS_REPORT_SQL = (
    _base_ctes() + "," + _split(_NORMAL, '"Amount_pcs"', ("Total_Units", "Seasonal_Units", "Offseason_Units"), "BIGINT")
    + "," + _classed()
    + '\nSELECT "Product_en", "Product_cz", "Total_Units", "Seasonal_Units", "Offseason_Units", '
      '"Seasonal_Share_pct", "Seasonality_Class" FROM classed\n'
    + _REPORT_ORDER.format(total="Total_Units"))

# Revenue split and in-season share per export header layout and product, normal years.
SEASON_SHARE_BY_HEADER_LAYOUT_SQL = _with(_PARSED, _CURRENT, _FACT, _DIMENSION, _calendar()) + """,
layout_base AS (
    SELECT x.header_line, f."Product_en", p."Product_cz", f."Price", c."IsSeason", c."PeriodType"
    FROM fact_lineage f
    JOIN export_files x ON f.export_file = x.file_name
    LEFT JOIN lookup_en p ON f."Product_en" = p."Product_en"
    LEFT JOIN calendar c ON f."Date" = c."Date"
),
layout_split AS (
    SELECT header_line, "Product_en", "Product_cz",
           CAST(SUM("Price") AS DECIMAL(28,2)) AS "Total_Revenue",
           CAST(SUM(CASE WHEN "IsSeason" = 1 THEN "Price" ELSE 0 END) AS DECIMAL(28,2)) AS "Seasonal_Revenue",
           CAST(SUM(CASE WHEN "IsSeason" = 0 THEN "Price" ELSE 0 END) AS DECIMAL(28,2)) AS "Offseason_Revenue"
    FROM layout_base WHERE "PeriodType" = 'Normal'
    GROUP BY header_line, "Product_en", "Product_cz"
)
SELECT header_line, "Product_en", "Product_cz", "Total_Revenue", "Seasonal_Revenue", "Offseason_Revenue",
       CASE WHEN "Total_Revenue" = 0 THEN CAST(0.0 AS DOUBLE)
            ELSE CAST("Seasonal_Revenue" AS DOUBLE) / CAST("Total_Revenue" AS DOUBLE) END AS "Seasonal_Share"
FROM layout_split
"""

PRODUCT_REVENUE_SQL = _base_ctes() + """
SELECT "Product_en", "Product_cz", CAST(SUM("Price") AS DECIMAL(28,2)) AS "Total_Revenue"
FROM base WHERE "PeriodType" = 'Normal' GROUP BY "Product_en", "Product_cz"
"""

TOP_PRODUCTS_BY_SHARE_SQL = _base_ctes() + "," + _split(_NORMAL) + """
SELECT CAST(row_number() OVER (ORDER BY "Seasonal_Share" DESC, "Total_Revenue" DESC NULLS LAST,
            "Product_en" ASC NULLS FIRST, "Product_cz" ASC NULLS FIRST) AS INTEGER) AS rank,
       "Product_en", "Product_cz", "Seasonal_Share", "Total_Revenue"
FROM shares WHERE "Seasonal_Share" IS NOT NULL
ORDER BY rank LIMIT 20
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _base_ctes() + "," + _split(_NORMAL) + "," + _classed() + """
SELECT CAST(row_number() OVER (ORDER BY "Total_Revenue" DESC, "Product_en" ASC NULLS FIRST,
            "Product_cz" ASC NULLS FIRST) AS INTEGER) AS rank,
       "Product_en", "Product_cz", "Total_Revenue", "Seasonality_Class"
FROM classed WHERE "Total_Revenue" IS NOT NULL
ORDER BY rank LIMIT 20
"""

CLASS_COUNTS_SQL = _base_ctes() + """,
split_ex AS (
    SELECT "Product_en", "Product_cz", SUM("Price") AS t,
           SUM(CASE WHEN "IsSeason" = 1 THEN "Price" ELSE 0 END) AS s, TRUE AS excluded
    FROM base WHERE "PeriodType" = 'Normal' GROUP BY 1, 2
    UNION ALL
    SELECT "Product_en", "Product_cz", SUM("Price"), SUM(CASE WHEN "IsSeason" = 1 THEN "Price" ELSE 0 END), FALSE
    FROM base GROUP BY 1, 2
),
classed AS (
    SELECT excluded, t,
           CASE WHEN (CASE WHEN t = 0 THEN 0.0 ELSE CAST(s AS DOUBLE) / CAST(t AS DOUBLE) END) >= 0.70 THEN 'Seasonal'
                WHEN (CASE WHEN t = 0 THEN 0.0 ELSE CAST(s AS DOUBLE) / CAST(t AS DOUBLE) END) <= 0.30 THEN 'NonSeasonal'
                ELSE 'Mixed' END AS class
    FROM split_ex
),
grid AS (
    SELECT * FROM (VALUES (TRUE), (FALSE)) e(excluded), (VALUES ('Seasonal'), ('NonSeasonal'), ('Mixed')) c(class)
)
SELECT g.excluded, g.class, CAST(count(c.class) AS BIGINT) AS products,
       CAST(coalesce(sum(c.t), 0) AS DECIMAL(28,2)) AS revenue
FROM grid g LEFT JOIN classed c ON g.excluded = c.excluded AND g.class = c.class
GROUP BY g.excluded, g.class
"""

CLASS_CHANGE_BY_EXCLUSION_SQL = """
WITH ex AS ({ex}), al AS ({al})
SELECT coalesce(ex."Product_en", al."Product_en") AS "Product_en",
       CASE WHEN ex."Seasonality_Class" IS NOT NULL THEN ex."Product_cz" ELSE al."Product_cz" END AS "Product_cz",
       ex."Seasonality_Class" AS class_excluded, al."Seasonality_Class" AS class_all
FROM ex FULL OUTER JOIN al
  ON ex."Product_en" IS NOT DISTINCT FROM al."Product_en" AND ex."Product_cz" IS NOT DISTINCT FROM al."Product_cz"
WHERE ex."Seasonality_Class" IS DISTINCT FROM al."Seasonality_Class"
""".format(ex=SEASONALITY_REPORT_SQL, al=SEASONALITY_REPORT_ALL_YEARS_SQL)

THRESHOLD_SENSITIVITY_SQL = _base_ctes() + "," + _split(_NORMAL) + """,
highs AS (SELECT CAST(0.50 + 0.05 * i AS DECIMAL(5,2)) AS high FROM range(0, 9) r(i)),
lows AS (SELECT CAST(0.10 + 0.05 * i AS DECIMAL(5,2)) AS low FROM range(0, 9) r(i)),
pairs AS (SELECT high, low FROM highs, lows WHERE low < high),
classes AS (SELECT * FROM (VALUES ('Seasonal'), ('NonSeasonal'), ('Mixed')) c(class)),
per_pair AS (
    SELECT p.high, p.low,
           CASE WHEN s."Seasonal_Share" >= p.high THEN 'Seasonal'
                WHEN s."Seasonal_Share" <= p.low THEN 'NonSeasonal' ELSE 'Mixed' END AS class
    FROM pairs p, shares s
)
SELECT p.high, p.low, c.class, CAST(count(x.class) AS BIGINT) AS products
FROM pairs p CROSS JOIN classes c
LEFT JOIN per_pair x ON x.high = p.high AND x.low = p.low AND x.class = c.class
GROUP BY p.high, p.low, c.class
"""

SALES_FACT_SQL = _base_ctes() + '\nSELECT "Product_en", "Amount_pcs", "Price", "Date" FROM fact'
FACT_WITH_LINEAGE_SQL = (_base_ctes() + '\nSELECT export_file, line_no, "Product_en", "Amount_pcs", "Price", "Date" '
                         'FROM fact_lineage')
SALES_BASE_SQL = _base_ctes() + "\nSELECT * FROM base"
PANDEMIC_EXCLUDED_BASE_SQL = _base_ctes() + """
SELECT "Product_en", "Product_cz", "Amount_pcs", "Price", "Date", "IsSeason", "PeriodType"
FROM base WHERE "PeriodType" = 'Normal'
"""
DATE_DIMENSION_SQL = _with(_calendar()) + "\nSELECT * FROM calendar"

LOCALE_TEXT_SQL = _base_ctes() + """
SELECT "Product_en", CAST("Amount_pcs" AS VARCHAR) AS "Amount_pcs",
       replace(CAST("Price" AS VARCHAR), '.', ',') AS "Price", strftime("Date", '%Y-%m-%d') AS "Date"
FROM fact
"""

FACT_DATE_PARTS_SQL = _base_ctes() + """
SELECT "Date", CAST(year("Date") AS INTEGER) AS "Year", CAST(month("Date") AS INTEGER) AS "Month",
       CAST(day("Date") AS INTEGER) AS "Day"
FROM fact
"""

FACT_BY_YEAR_SQL = _base_ctes() + """
SELECT CAST(year("Date") AS INTEGER) AS year, "Product_en", "Amount_pcs", "Price", "Date" FROM fact
"""

_PREVIEW = '"Date", export_file, line_no, "Product_en", "Amount_pcs", "Price"'
FIRST_FACT_ROWS_SQL = _base_ctes() + f"""
SELECT {_PREVIEW} FROM fact_lineage
ORDER BY "Date" NULLS FIRST, export_file NULLS FIRST, line_no NULLS FIRST, "Product_en" NULLS FIRST,
         "Amount_pcs" NULLS FIRST, "Price" NULLS FIRST
LIMIT 5
"""
LAST_FACT_ROWS_SQL = _base_ctes() + f""",
tail AS (
    SELECT {_PREVIEW} FROM fact_lineage
    ORDER BY "Date" DESC NULLS LAST, export_file DESC NULLS LAST, line_no DESC NULLS LAST,
             "Product_en" DESC NULLS LAST, "Amount_pcs" DESC NULLS LAST, "Price" DESC NULLS LAST
    LIMIT 5
)
SELECT * FROM tail
ORDER BY "Date" NULLS FIRST, export_file NULLS FIRST, line_no NULLS FIRST, "Product_en" NULLS FIRST,
         "Amount_pcs" NULLS FIRST, "Price" NULLS FIRST
"""

SEASON_PERIOD_TOTALS_SQL = _base_ctes() + """
SELECT "PeriodType", "IsSeason", CAST(sum("Price") AS DECIMAL(28,2)) AS revenue,
       CAST(sum("Amount_pcs") AS BIGINT) AS pieces, count(*) AS lines
FROM base GROUP BY "PeriodType", "IsSeason"
"""

MONTHLY_PRODUCT_REVENUE_SQL = _base_ctes() + """
SELECT "Product_en", CAST(year("Date") AS INTEGER) AS year, CAST(month("Date") AS INTEGER) AS month,
       CAST(sum("Price") AS DECIMAL(28,2)) AS revenue, CAST(sum("Amount_pcs") AS BIGINT) AS pieces,
       count(*) AS lines
FROM base GROUP BY 1, 2, 3
"""

YEARLY_SEASONAL_SHARE_SQL = _base_ctes() + """,
y AS (
    SELECT "Product_en", "Product_cz", "Year", "PeriodType",
           CAST(sum("Price") AS DECIMAL(28,2)) AS "Total_Revenue",
           CAST(sum(CASE WHEN "IsSeason" = 1 THEN "Price" ELSE 0 END) AS DECIMAL(28,2)) AS "Seasonal_Revenue"
    FROM base WHERE "Year" IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN "Total_Revenue" = 0 THEN CAST(0.0 AS DOUBLE)
               ELSE CAST("Seasonal_Revenue" AS DOUBLE) / CAST("Total_Revenue" AS DOUBLE) END AS "Seasonal_Share"
FROM y
"""

PERIOD_COMPARISON_SQL = _base_ctes() + """,
per AS (
    SELECT "Product_en", "Product_cz", "PeriodType", count(*) AS n, sum("Price") AS t,
           sum(CASE WHEN "IsSeason" = 1 THEN "Price" ELSE 0 END) AS s
    FROM base WHERE "PeriodType" IS NOT NULL GROUP BY 1, 2, 3
),
keys AS (SELECT DISTINCT "Product_en", "Product_cz" FROM per),
joined AS (
    SELECT k."Product_en", k."Product_cz",
           CAST(CASE WHEN nn.n IS NULL THEN 0 ELSE nn.t END AS DECIMAL(28,2)) AS normal_revenue,
           CASE WHEN nn.n IS NULL THEN NULL WHEN nn.t = 0 THEN CAST(0.0 AS DOUBLE)
                ELSE CAST(nn.s AS DOUBLE) / CAST(nn.t AS DOUBLE) END AS normal_share,
           CAST(CASE WHEN pp.n IS NULL THEN 0 ELSE pp.t END AS DECIMAL(28,2)) AS pandemic_revenue,
           CASE WHEN pp.n IS NULL THEN NULL WHEN pp.t = 0 THEN CAST(0.0 AS DOUBLE)
                ELSE CAST(pp.s AS DOUBLE) / CAST(pp.t AS DOUBLE) END AS pandemic_share
    FROM keys k
    LEFT JOIN per nn ON nn."PeriodType" = 'Normal' AND nn."Product_en" IS NOT DISTINCT FROM k."Product_en"
                    AND nn."Product_cz" IS NOT DISTINCT FROM k."Product_cz"
    LEFT JOIN per pp ON pp."PeriodType" = 'Pandemic' AND pp."Product_en" IS NOT DISTINCT FROM k."Product_en"
                    AND pp."Product_cz" IS NOT DISTINCT FROM k."Product_cz"
)
SELECT *, pandemic_share - normal_share AS share_change FROM joined
"""

_MONTHLY_NORMAL = _base_ctes() + """,
rows_n AS (SELECT * FROM base WHERE "PeriodType" = 'Normal' AND "Price" IS NOT NULL AND "Product_en" IS NOT NULL),
products AS (SELECT DISTINCT "Product_en" FROM rows_n),
months AS (SELECT CAST(i AS INTEGER) AS month FROM range(1, 13) r(i)),
sums AS (SELECT "Product_en", "Month" AS month, sum("Price") AS rev FROM rows_n GROUP BY 1, 2),
monthly AS (
    SELECT p."Product_en", m.month, CAST(coalesce(s.rev, 0) AS DECIMAL(28,2)) AS revenue
    FROM products p CROSS JOIN months m
    LEFT JOIN sums s ON s."Product_en" = p."Product_en" AND s.month = m.month
),
totals AS (SELECT "Product_en", CAST(sum(revenue) AS DECIMAL(28,2)) AS total FROM monthly GROUP BY 1)"""

SEASONALITY_INDEX_SQL = _MONTHLY_NORMAL + """
SELECT m."Product_en", m.month, m.revenue,
       CASE WHEN t.total = 0 THEN NULL
            ELSE CAST(m.revenue AS DOUBLE) / (CAST(t.total AS DOUBLE) / 12.0) END AS "index"
FROM monthly m JOIN totals t USING ("Product_en")
"""

PEAK_MONTH_SQL = _MONTHLY_NORMAL + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "Product_en" ORDER BY revenue DESC, month ASC) AS rn FROM monthly
)
SELECT r."Product_en", r.month AS peak_month, r.revenue AS peak_revenue,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(r.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS peak_share
FROM ranked r JOIN totals t USING ("Product_en") WHERE r.rn = 1
"""

SEASON_WINDOW_SEARCH_SQL = _MONTHLY_NORMAL + """,
windows AS (
    SELECT a."Product_en", a.month AS start, CAST(sum(b.revenue) AS DECIMAL(28,2)) AS rev
    FROM monthly a JOIN monthly b ON a."Product_en" = b."Product_en"
     AND ((b.month - a.month + 12) % 12) < 4
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "Product_en" ORDER BY rev DESC, start ASC) AS rn FROM windows
)
SELECT r."Product_en", r.start AS best_start,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(r.rev AS DOUBLE) / CAST(t.total AS DOUBLE) END AS window_share,
       r.start = 5 AS may_august
FROM ranked r JOIN totals t USING ("Product_en") WHERE r.rn = 1
"""

YEAR_OVER_YEAR_GROWTH_SQL = _base_ctes() + """,
monthly AS (
    SELECT "Product_en", CAST(year("Date") AS INTEGER) AS year, CAST(month("Date") AS INTEGER) AS month,
           CAST(sum("Price") AS DECIMAL(28,2)) AS revenue
    FROM base GROUP BY 1, 2, 3
),
inrange AS (SELECT * FROM monthly WHERE year BETWEEN 2019 AND 2025)
SELECT a."Product_en", a.year, a.month, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1.0 END AS growth
FROM inrange a LEFT JOIN inrange b
  ON a."Product_en" IS NOT DISTINCT FROM b."Product_en" AND b.year = a.year - 1 AND b.month = a.month
"""

REFUND_SUMMARY_SQL = _base_ctes() + """
SELECT "Product_en", CAST(year("Date") AS INTEGER) AS year, count(*) AS refund_lines,
       CAST(sum(CASE WHEN "Amount_pcs" < 0 THEN "Amount_pcs" END) AS BIGINT) AS refund_pieces,
       CAST(coalesce(sum(CASE WHEN "Price" < 0 THEN "Price" END), 0) AS DECIMAL(28,2)) AS refund_amount
FROM fact WHERE "Amount_pcs" < 0 OR "Price" < 0
GROUP BY 1, 2
"""

_DAILY = _base_ctes() + """,
per_day AS (SELECT "Date", sum("Price") AS rev, count(*) AS n FROM fact GROUP BY 1),
daily AS (
    SELECT c."Date", c."IsSeason", c."PeriodType", CAST(coalesce(p.rev, 0) AS DECIMAL(28,2)) AS revenue,
           CAST(coalesce(p.n, 0) AS BIGINT) AS lines
    FROM calendar c LEFT JOIN per_day p ON c."Date" = p."Date"
)"""

DAILY_REVENUE_SERIES_SQL = _DAILY + "\nSELECT * FROM daily"

ROLLING_28_DAY_REVENUE_SQL = _DAILY + """
SELECT "Date",
       CAST(sum(revenue) OVER (ORDER BY "Date" ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
           AS rolling_revenue,
       CAST(count(*) OVER (ORDER BY "Date" ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS INTEGER) AS days_in_window
FROM daily
"""

CALENDAR_GAP_DAYS_SQL = _base_ctes() + """
SELECT "Date", "Year", "Month" FROM calendar WHERE "Date" NOT IN (SELECT "Date" FROM fact)
"""

HEAVY_HITTER_PRODUCTS_SQL = _base_ctes() + """
SELECT "Product_en", count(*) AS approx_lines FROM fact WHERE "Product_en" IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact)
"""

DICTIONARY_COVERAGE_SQL = _base_ctes() + """,
marked AS (
    SELECT c.sale_date, c.amount, c.n_varegruppe IN (SELECT name_no FROM product_dictionary
                                                    WHERE name_no IS NOT NULL) AS hit
    FROM checked c WHERE c.reason IS NULL
)
SELECT CAST(year(sale_date) AS INTEGER) AS year, count(*) AS lines,
       count(*) FILTER (WHERE hit) AS translated_lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE hit), 0) AS DECIMAL(28,2)) AS translated_revenue,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS line_share
FROM marked GROUP BY 1
"""

WAREHOUSE_REFRESH_SQL = "\n".join([
    _base_ctes() + "," + _split(_NORMAL) + ",",
    "counts AS (",
    "  SELECT 'sales_fact' AS table_name, count(*) AS row_count FROM fact",
    "  UNION ALL SELECT 'product_dimension', count(*) FROM product_dictionary",
    "  UNION ALL SELECT 'date_dimension', count(*) FROM calendar",
    "  UNION ALL SELECT 'seasonality_report', count(*) FROM shares",
    ")",
    "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts",
])

FACT_REVISION_UPSERT_SQL = _base_ctes() + """,
latest AS (
    SELECT file_name, batch, revision FROM (
        SELECT *, row_number() OVER (PARTITION BY batch ORDER BY revision DESC) AS rn FROM export_files)
    WHERE rn = 1
)
SELECT f.export_file, l.batch, l.revision, f.line_no, f."Product_en", f."Amount_pcs", f."Price", f."Date"
FROM fact_lineage f JOIN latest l ON f.export_file = l.file_name
"""

# Line-level statements.
_LINES = _with(_PARSED)

READ_SALES_EXPORTS_SQL = _LINES + """
SELECT export_file, line_no, n_ar AS "Year", n_maned AS "Month", n_dag AS "Day", n_varegruppe AS "Category",
       n_antall AS "Quantity", n_belop AS "Amount"
FROM checked
"""

DROP_INCOMPLETE_DATES_SQL = _LINES + """
SELECT export_file, line_no, ar, maned, dag, varegruppe, antall, belop_m_mva
FROM nulled WHERE n_ar IS NOT NULL AND n_maned IS NOT NULL AND n_dag IS NOT NULL
"""

_COMPLETE = "n_ar IS NOT NULL AND n_maned IS NOT NULL AND n_dag IS NOT NULL"

ASSEMBLE_SALE_DATE_SQL = _LINES + f"""
SELECT export_file, line_no, sale_date, sale_date IS NOT NULL AS valid FROM dated WHERE {_COMPLETE}
"""

SALE_DATE_TEXT_SQL = _LINES + f"""
SELECT export_file, line_no, CAST(y AS VARCHAR) || '-' || {_pad('m')} || '-' || {_pad('d')} AS date_text
FROM dated WHERE {_COMPLETE} AND y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL
"""

PARSE_AMOUNT_SQL = _LINES + """
SELECT export_file, line_no, amount, (n_belop IS NULL OR amount IS NOT NULL) AS ok FROM parsed
"""

PARSE_QUANTITY_SQL = _LINES + """
SELECT export_file, line_no, pieces, pieces IS NOT NULL AS ok FROM parsed
"""

WAREHOUSE_COLUMN_MAPPING_SQL = _LINES + f"""
SELECT export_file, line_no, varegruppe AS "Category", antall AS "Quantity", belop_m_mva AS "Amount",
       sale_date AS "Datum"
FROM dated WHERE {_COMPLETE} AND sale_date IS NOT NULL
"""

EXPORT_VALIDATION_REPORT_SQL = _LINES + """
SELECT export_file, reason AS rule, count(*) AS line_count FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2
"""

QUARANTINE_SQL = _LINES + """
SELECT export_file, line_no, ar, maned, dag, varegruppe, antall, belop_m_mva, reason
FROM checked WHERE reason IN ('impossible_date', 'bad_quantity', 'bad_amount')
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT export_file, line_no, count(*) AS copies FROM export_lines GROUP BY 1, 2 HAVING count(*) > 1
"""

LATE_LINE_REPORT_SQL = _LINES + """
SELECT c.export_file, c.line_no, c.sale_date, f.period_start,
       CAST(date_diff('day', c.sale_date, f.period_start) AS INTEGER) AS days_early
FROM checked c JOIN export_files f ON c.export_file = f.file_name
WHERE c.n_ar IS NOT NULL AND c.n_maned IS NOT NULL AND c.n_dag IS NOT NULL AND c.sale_date IS NOT NULL
  AND (c.sale_date < f.period_start OR c.sale_date > f.period_end)
"""

FILE_RECONCILIATION_SQL = _LINES + """,
per_file AS (
    SELECT export_file, count(*) AS lines_read,
           count(*) FILTER (WHERE reason IS NULL) AS lines_loaded,
           count(*) FILTER (WHERE reason = 'incomplete_date') AS lines_dropped,
           count(*) FILTER (WHERE reason IN ('impossible_date', 'bad_quantity', 'bad_amount')) AS lines_rejected,
           sum(amount) FILTER (WHERE reason IS NULL) AS revenue_loaded
    FROM checked GROUP BY 1
)
SELECT f.file_name, coalesce(p.lines_read, 0) AS lines_read, coalesce(p.lines_loaded, 0) AS lines_loaded,
       coalesce(p.lines_dropped, 0) AS lines_dropped, coalesce(p.lines_rejected, 0) AS lines_rejected,
       CAST(coalesce(p.revenue_loaded, 0) AS DECIMAL(28,2)) AS revenue_loaded
FROM export_files f LEFT JOIN per_file p ON p.export_file = f.file_name
"""

EXPORT_FILE_MANIFEST_SQL = """
SELECT f.file_name, f.header_line, f.exported_at,
       CAST((SELECT count(*) FROM export_lines l WHERE l.export_file = f.file_name) AS BIGINT) AS line_count,
       CAST((SELECT count(*) FROM export_files) AS BIGINT) AS file_count
FROM export_files f
"""

HEADER_LAYOUT_SUMMARY_SQL = """
WITH per_file AS (
    SELECT f.header_line, f.file_name, (SELECT count(*) FROM export_lines l WHERE l.export_file = f.file_name) AS n
    FROM export_files f
)
SELECT header_line, string_split(header_line, ',') AS columns, count(*) AS file_count,
       CAST(sum(n) AS BIGINT) AS line_count
FROM per_file GROUP BY header_line
"""

HEADER_VALIDATION_SQL = """
WITH p AS (SELECT file_name, string_split(header_line, ',') AS parts FROM export_files)
SELECT file_name,
       len(parts) = 6 AND len(list_distinct(parts)) = 6
         AND list_has_all(parts, ['År', 'Måned', 'Dag', 'Varegruppe', 'Antall', 'Beløp m/mva']) AS valid,
       CAST(CASE WHEN list_position(parts, 'År') > 0 THEN list_position(parts, 'År') END AS INTEGER)
           AS position_of_year,
       parts = ['År', 'Måned', 'Dag', 'Varegruppe', 'Antall', 'Beløp m/mva'] AS standard_order
FROM p
"""

EXPORT_FRESHNESS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch ORDER BY revision DESC) AS rn,
           count(*) OVER (PARTITION BY batch) AS revisions
    FROM export_files
)
SELECT batch, period_start, revisions, file_name AS latest_file, exported_at AS latest_exported_at,
       CAST(date_diff('day', period_end, CAST(exported_at AS DATE)) AS INTEGER) AS lag_days,
       date_diff('day', period_end, CAST(exported_at AS DATE)) > 30 AS late
FROM ranked WHERE rn = 1
"""

REVISION_DIFF_SQL = """
WITH pairs AS (
    SELECT batch FROM export_files GROUP BY batch
    HAVING count(*) FILTER (WHERE revision = 1) > 0 AND count(*) FILTER (WHERE revision = 2) > 0
),
sides AS (
    SELECT DISTINCT f.batch, f.revision, l.line_no, l.ar, l.maned, l.dag, l.varegruppe, l.antall, l.belop_m_mva
    FROM export_lines l JOIN export_files f ON l.export_file = f.file_name
    WHERE f.batch IN (SELECT batch FROM pairs) AND f.revision IN (1, 2)
),
o AS (SELECT * FROM sides WHERE revision = 1),
n AS (SELECT * FROM sides WHERE revision = 2)
SELECT coalesce(o.batch, n.batch) AS batch, coalesce(o.line_no, n.line_no) AS line_no,
       CASE WHEN n.batch IS NULL THEN 'removed' WHEN o.batch IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.belop_m_mva AS old_amount, n.belop_m_mva AS new_amount
FROM o FULL OUTER JOIN n ON o.batch = n.batch AND o.line_no = n.line_no
WHERE o.batch IS NULL OR n.batch IS NULL
   OR o.ar IS DISTINCT FROM n.ar OR o.maned IS DISTINCT FROM n.maned OR o.dag IS DISTINCT FROM n.dag
   OR o.varegruppe IS DISTINCT FROM n.varegruppe OR o.antall IS DISTINCT FROM n.antall
   OR o.belop_m_mva IS DISTINCT FROM n.belop_m_mva
"""

# Dictionary statements.
READ_DICTIONARY_SQL = """
SELECT row_no, NULLIF(id, '') AS "ID", NULLIF(name_no, '') AS "NO", NULLIF(name_en, '') AS "EN",
       NULLIF(name_cz, '') AS "CZ"
FROM product_dictionary
"""

CURRENT_TRANSLATION_SQL = _with(_CURRENT) + '\nSELECT "NO", "EN", entries FROM current_tr'

DICTIONARY_CONFLICTS_SQL = """
SELECT row_no, id, name_no, name_en, row_no = max(row_no) OVER (PARTITION BY name_no) AS wins
FROM product_dictionary
WHERE name_no IN (SELECT name_no FROM product_dictionary WHERE name_no IS NOT NULL
                  GROUP BY name_no HAVING count(*) > 1)
"""

SHARED_ENGLISH_NAMES_SQL = """
SELECT name_en, count(*) AS rows, count(DISTINCT name_no) AS no_names, count(DISTINCT name_cz) AS cz_names,
       min(name_cz) AS chosen_cz
FROM product_dictionary WHERE name_en IS NOT NULL AND name_en <> ''
GROUP BY name_en HAVING count(*) > 1
"""

PRODUCT_DIMENSION_SQL = _with(_DIMENSION) + "\nSELECT * FROM product_dim"
PRODUCT_LOOKUP_BY_ENGLISH_SQL = _with(_DIMENSION) + "\nSELECT * FROM lookup_en"

UNSOLD_DICTIONARY_ENTRIES_SQL = """
SELECT row_no, name_no, name_en FROM product_dictionary
WHERE name_no IS NOT NULL
  AND name_no NOT IN (SELECT varegruppe FROM export_lines WHERE varegruppe IS NOT NULL)
"""

UNTRANSLATED_LINES_SQL = _LINES + """
SELECT export_file, line_no, varegruppe FROM nulled
WHERE n_ar IS NOT NULL AND n_maned IS NOT NULL AND n_dag IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_dictionary d WHERE d.name_no IS NOT DISTINCT FROM nulled.varegruppe)
"""

MISSING_PRODUCTS_SQL = ("WITH u AS (" + UNTRANSLATED_LINES_SQL + ")\n"
                        'SELECT varegruppe AS "Category", count(*) AS line_count FROM u GROUP BY 1')

TRANSLATE_VALUES_SQL = _with(_CURRENT) + """
SELECT l.export_file, l.line_no, CASE WHEN t."NO" IS NOT NULL THEN t."EN" ELSE l.varegruppe END AS "Product_en",
       t."NO" IS NOT NULL AS translated
FROM export_lines l LEFT JOIN current_tr t ON l.varegruppe = t."NO"
"""

NORMALIZED_TRANSLATION_SQL = _with(_CURRENT) + """,
names AS (SELECT DISTINCT varegruppe FROM export_lines WHERE varegruppe IS NOT NULL),
forms AS (
    SELECT lower(trim(nfc_normalize(name_no))) AS form, NULLIF(name_en, '') AS en,
           row_number() OVER (PARTITION BY lower(trim(nfc_normalize(name_no))) ORDER BY row_no DESC) AS rn
    FROM product_dictionary WHERE name_no IS NOT NULL
)
SELECT n.varegruppe, t."EN" AS exact_en, f.en AS normal_en,
       (t."NO" IS NULL AND f.form IS NOT NULL) AS rescued
FROM names n
LEFT JOIN current_tr t ON n.varegruppe = t."NO"
LEFT JOIN (SELECT * FROM forms WHERE rn = 1) f ON lower(trim(nfc_normalize(n.varegruppe))) = f.form
"""

PARAMETERIZED_SEASONALITY_REPORT_SQL = SEASONALITY_REPORT_SQL
STREAMING_PRODUCT_REVENUE_SQL = SEASONAL_SHARE_REPORT_SQL

# Yearly control totals of the published sales base.
SALES_BASE_TOTALS_SQL = _base_ctes() + """
SELECT "Year", count(*) AS lines, count(DISTINCT "Product_en") AS products, CAST(sum("Amount_pcs") AS BIGINT) AS pieces,
       CAST(coalesce(sum("Price"), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN "IsSeason" = 1 THEN "Price" END), 0) AS DECIMAL(28,2)) AS season_revenue
FROM base GROUP BY "Year"
"""

MONTH_TO_DATE_REVENUE_SQL = _DAILY + """,
may AS (
    SELECT d."Date", d."IsSeason", d.revenue,
           (SELECT CAST(sum(e.revenue) AS DECIMAL(28,2)) FROM daily e
            WHERE e."Date" BETWEEN date_trunc('month', d."Date") AND d."Date") AS month_to_date
    FROM daily d WHERE month(d."Date") = 5
)
SELECT a.*, b.month_to_date AS prior_month_to_date,
       CASE WHEN b.month_to_date <> 0
            THEN CAST(a.month_to_date AS DOUBLE) / CAST(b.month_to_date AS DOUBLE) - 1 END AS growth
FROM may a LEFT JOIN may b ON b."Date" = a."Date" - INTERVAL 1 YEAR
"""

# Month ends are joined with the sales of their twelve months; a run starts where the month end before has another class.
SEASONALITY_CLASS_HISTORY_SQL = _base_ctes() + """,
ends AS (
    SELECT last_day(CAST(t.d AS DATE)) AS month_end, CAST(t.d AS DATE) - INTERVAL 11 MONTH AS since
    FROM (SELECT unnest(generate_series(TIMESTAMP '2019-12-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS d) t
),
sums AS (
    SELECT b."Product_en", e.month_end, sum(b."Price") AS t,
           sum(CASE WHEN b."IsSeason" = 1 THEN b."Price" ELSE 0 END) AS s
    FROM (SELECT "Product_en", "Date", "IsSeason", sum("Price") AS "Price" FROM base GROUP BY 1, 2, 3) b
    JOIN ends e ON b."Date" BETWEEN e.since AND e.month_end
    WHERE b."Product_en" IS NOT NULL GROUP BY 1, 2
),
classed AS (
    SELECT "Product_en", month_end,
           CASE WHEN t = 0 THEN 'NonSeasonal' WHEN CAST(s AS DOUBLE) / CAST(t AS DOUBLE) >= 0.70 THEN 'Seasonal'
                WHEN CAST(s AS DOUBLE) / CAST(t AS DOUBLE) <= 0.30 THEN 'NonSeasonal' ELSE 'Mixed' END AS class
    FROM sums
),
marked AS (
    SELECT c.*, p.class IS NULL AS starts
    FROM classed c LEFT JOIN classed p ON p."Product_en" = c."Product_en" AND p.class = c.class
     AND p.month_end = last_day(CAST(date_trunc('month', c.month_end) - INTERVAL 1 DAY AS DATE))
),
numbered AS (
    SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY "Product_en" ORDER BY month_end) AS run FROM marked
)
SELECT "Product_en", class AS "Seasonality_Class", min(month_end) AS valid_from, max(month_end) AS valid_to,
       max(month_end) = DATE '2025-12-31' AS is_current
FROM numbered GROUP BY "Product_en", class, run
"""

# Seasonality on the latest revisions without repeated lines, names in their normal form.
CORRECTED_SEASONALITY_REPORT_SQL = _LINES + """,
forms AS (
    SELECT lower(trim(nfc_normalize(name_no))) AS form, arg_max(coalesce(name_en, ''), row_no) AS en
    FROM product_dictionary WHERE name_no IS NOT NULL GROUP BY 1
),
sales AS (
    SELECT CASE WHEN f.form IS NULL THEN lower(trim(nfc_normalize(c.n_varegruppe))) ELSE NULLIF(f.en, '') END AS product,
           c.amount, month(c.sale_date) BETWEEN 5 AND 8 AS season,
           x.revision = (SELECT max(y.revision) FROM export_files y WHERE y.batch = x.batch)
             AND row_number() OVER (PARTITION BY c.export_file, c.line_no) = 1 AS counted
    FROM checked c JOIN export_files x ON x.file_name = c.export_file
    LEFT JOIN forms f ON f.form = lower(trim(nfc_normalize(c.n_varegruppe)))
    WHERE c.reason IS NULL AND year(c.sale_date) IN (2019, 2023, 2024, 2025)
),
sums AS (
    SELECT product AS "Product_en", CAST(sum(amount) FILTER (WHERE counted) AS DECIMAL(28,2)) AS "Total_Revenue",
           CAST(sum(CASE WHEN season THEN amount ELSE 0 END) FILTER (WHERE counted) AS DECIMAL(28,2)) AS "Seasonal_Revenue",
           CAST(sum(CASE WHEN season THEN 0 ELSE amount END) FILTER (WHERE counted) AS DECIMAL(28,2)) AS "Offseason_Revenue",
           CAST(coalesce(sum(amount) FILTER (WHERE NOT counted), 0) AS DECIMAL(28,2)) AS "Removed_Revenue"
    FROM sales GROUP BY product HAVING bool_or(counted)
),
shares AS (
    SELECT *, CASE WHEN "Total_Revenue" = 0 THEN CAST(0.0 AS DOUBLE)
                   ELSE CAST("Seasonal_Revenue" AS DOUBLE) / CAST("Total_Revenue" AS DOUBLE) END AS "Seasonal_Share"
    FROM sums
)
SELECT "Product_en", "Total_Revenue", "Seasonal_Revenue", "Offseason_Revenue", "Seasonal_Share",
       CASE WHEN "Seasonal_Share" >= 0.70 THEN 'Seasonal' WHEN "Seasonal_Share" <= 0.30 THEN 'NonSeasonal'
            ELSE 'Mixed' END AS "Seasonality_Class", "Removed_Revenue"
FROM shares
"""

# Of each batch only the files of the highest revision count.
_COUNTED_FILES = """
counted AS (
    SELECT file_name FROM (SELECT *, max(revision) OVER (PARTITION BY batch) AS newest FROM export_files)
    WHERE revision = newest
)"""

INCREMENTAL_SHARE_REPORT_SQL = _with(_PARSED, _CURRENT, _FACT, _DIMENSION, _calendar(), _COUNTED_FILES) + """
SELECT "Product_en", "Product_cz", "Total_Revenue", "Seasonal_Revenue", "Offseason_Revenue",
       CASE WHEN "Total_Revenue" = 0 THEN 0.0 ELSE CAST("Seasonal_Revenue" AS DOUBLE) / CAST("Total_Revenue" AS DOUBLE) END
          AS "Seasonal_Share", lines
FROM (SELECT f."Product_en", p."Product_cz", CAST(sum(f."Price") AS DECIMAL(28,2)) AS "Total_Revenue",
             CAST(sum(CASE WHEN c."IsSeason" = 1 THEN f."Price" ELSE 0 END) AS DECIMAL(28,2)) AS "Seasonal_Revenue",
             CAST(sum(CASE WHEN c."IsSeason" = 0 THEN f."Price" ELSE 0 END) AS DECIMAL(28,2)) AS "Offseason_Revenue", count(*) AS lines
      FROM fact_lineage f JOIN counted ON f.export_file = counted.file_name
      LEFT JOIN lookup_en p ON f."Product_en" = p."Product_en" JOIN calendar c ON f."Date" = c."Date"
      WHERE c."PeriodType" = 'Normal' GROUP BY ALL)
"""

PRICE_VOLUME_CHANGE_SQL = _base_ctes() + """,
yearly AS (
    SELECT "Product_en", year("Date") AS y, sum("Price") AS revenue, CAST(sum("Amount_pcs") AS HUGEINT) AS pieces
    FROM fact WHERE "Product_en" IS NOT NULL AND "Price" IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT p."Product_en", CAST(p.y AS INTEGER) AS year, coalesce(n.revenue, 0) AS revenue, coalesce(o.revenue, 0) AS prior_revenue,
           coalesce(n.pieces, 0) AS pieces, coalesce(o.pieces, 0) AS prior_pieces
    FROM (SELECT "Product_en", y FROM yearly UNION SELECT "Product_en", y + 1 FROM yearly) p
    LEFT JOIN yearly n ON n."Product_en" = p."Product_en" AND n.y = p.y
    LEFT JOIN yearly o ON o."Product_en" = p."Product_en" AND o.y = p.y - 1
    WHERE p.y BETWEEN 2020 AND 2025 AND (n.y IS NOT NULL OR o.y BETWEEN 2019 AND 2024)
),
effects AS (
    SELECT *, pieces > 0 AND prior_pieces > 0 AS sold, (pieces - prior_pieces) * CAST(prior_revenue * 100 AS HUGEINT) AS cents FROM pairs
),
volumes AS (
    SELECT *, CAST(CASE WHEN sold THEN sign(cents) * ((2 * abs(cents) + prior_pieces) // (2 * prior_pieces)) ELSE 0 END AS DECIMAL(28,2)) / 100
              AS volume
    FROM effects
)
SELECT "Product_en", year, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(prior_revenue AS DECIMAL(28,2)) AS prior_revenue,
       CAST(volume AS DECIMAL(28,2)) AS volume_effect,
       CAST(CASE WHEN sold THEN revenue - prior_revenue - CAST(volume AS DECIMAL(28,2)) ELSE 0 END AS DECIMAL(28,2)) AS price_effect,
       CAST(CASE WHEN sold THEN 0 ELSE revenue - prior_revenue END AS DECIMAL(28,2)) AS range_effect
FROM volumes
"""

REVENUE_RESTATEMENT_SQL = _base_ctes() + """,
known AS (SELECT *, date_trunc('month', exported_at) AS month FROM export_files),
states AS (
    SELECT m AS sale_month, CAST(k AS INTEGER) AS months_after, m + to_months(CAST(k AS INTEGER)) AS at_month
    FROM (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m), range(13) t(k)
),
counting AS (
    SELECT s.at_month, f.file_name,
           f.revision = max(f.revision) OVER (PARTITION BY s.at_month, f.batch) AS counts
    FROM (SELECT DISTINCT at_month FROM states) s JOIN known f ON f.month <= s.at_month
),
sums AS (
    SELECT export_file, date_trunc('month', CAST("Date" AS TIMESTAMP)) AS month, sum("Price") AS revenue FROM fact_lineage GROUP BY ALL
),
final AS (
    SELECT month, sum(revenue) AS revenue FROM sums
    WHERE export_file IN (SELECT file_name FROM (SELECT *, max(revision) OVER (PARTITION BY batch) AS newest FROM export_files) WHERE revision = newest)
    GROUP BY month
),
totals AS (
    SELECT s.sale_month, s.months_after, sum(x.revenue) AS revenue
    FROM states s JOIN counting c ON c.at_month = s.at_month AND c.counts
    JOIN sums x ON x.export_file = c.file_name AND x.month = s.sale_month GROUP BY ALL
)
SELECT CAST(s.sale_month AS DATE) AS sale_month, s.months_after, CAST(coalesce(t.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN f.revenue <> 0 THEN CAST(coalesce(t.revenue, 0) AS DOUBLE) / CAST(f.revenue AS DOUBLE) END AS completeness
FROM states s LEFT JOIN totals t USING (sale_month, months_after) LEFT JOIN final f ON f.month = s.sale_month
WHERE s.at_month <= (SELECT max(month) FROM known)
"""
