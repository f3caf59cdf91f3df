"""DuckDB reference SQL for the export jobs, over views ``sheet_rows`` and ``export_pages``.

Decimal arithmetic is done in integer cents so every rounding is exact.
"""

from __future__ import annotations

from quayside.plans.sql_helpers import cents, from_cents, half_even_div, half_up_div, tstz

AS_OF = tstz("2025-01-01 00:00:00")
WHITE = r"[\t\n\x0b\x0c\r\x{85}\pZ]"
PLAIN = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
MEASURES = [
    "Current_Week_Volume", "Current_Week_Price", "Previous_Year_Volume", "Previous_Year_Price",
    "YTD_Current_Volume", "YTD_Current_Price", "YTD_Previous_Volume", "YTD_Previous_Price",
]


def _measure(i: int) -> str:
    v = f"cells[{i + 1}]"
    return (
        f"CASE WHEN regexp_full_match({v}, {PLAIN}) "
        f"THEN coalesce(CAST(round(TRY_CAST({v} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), 0) "
        f"ELSE CAST(0 AS DECIMAL(18,2)) END"
    )


def _growth(cur: str, prev: str) -> str:
    return from_cents(half_even_div(f"({cents(cur)} - {cents(prev)}) * 10000", cents(prev)))


_CATEGORY = (
    "CASE WHEN contains(name, 'laks-og-orret') THEN 'laks_og_orret' "
    "WHEN contains(name, 'hvitfiskprodukter') THEN 'hvitfiskprodukter' "
    "WHEN contains(name, 'sild-og-makrell') THEN 'sild_og_makrell' "
    "WHEN contains(name, 'konvensjonelle-produkter') THEN 'konvensjonelle_produkter' END"
)

_MEASURE_COLUMNS = ",\n       ".join(f"{_measure(3 + i)} AS {m}" for i, m in enumerate(MEASURES))

EXPORT_FACT = f"""
WITH s AS (SELECT path, row_idx, cells, regexp_extract(path, '[^/]*$') AS name FROM sheet_rows),
m AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(name, 'uke-([0-9]+)', 1), '') AS INTEGER) AS Week,
         {_CATEGORY} AS Category
  FROM s),
f AS (SELECT * FROM m WHERE Week IS NOT NULL AND Category IS NOT NULL),
st AS (SELECT path, min(row_idx) AS st FROM f WHERE contains(cells[3], 'TOTALT') GROUP BY path),
k AS (
  SELECT f.*, regexp_replace(cells[3], '^{WHITE}+|{WHITE}+$', '', 'g') AS Market
  FROM f JOIN st ON f.path = st.path
  WHERE f.row_idx >= st.st AND cells[3] IS NOT NULL AND cells[3] <> 'TOTALT'),
v AS (
  SELECT path AS Source_Path, row_idx AS Source_Row, Week, Category, Market,
       {_MEASURE_COLUMNS}
  FROM k WHERE Market NOT IN ('', 'nan'))
SELECT *, {_growth('Current_Week_Volume', 'Previous_Year_Volume')} AS Volume_Growth_Percent,
       {_growth('Current_Week_Price', 'Previous_Year_Price')} AS Price_Change_Percent,
       {AS_OF} AS Processing_Date
FROM v"""

EXPORT_BATCH_LOAD_SQL = EXPORT_FACT


def _mean_cents(col: str) -> str:
    return half_up_div(f"sum({cents(col)})", f"count({col})")


def _pct_zero(cur_cents: str, prev_cents: str) -> str:
    """(cur - prev) / prev x 100 rounded half up to cents; 0 unless prev > 0."""
    return (
        f"CASE WHEN {prev_cents} > 0 THEN {from_cents(half_up_div(f'({cur_cents} - {prev_cents}) * 10000', prev_cents))} "
        f"ELSE CAST(0 AS DECIMAL(18,2)) END"
    )


EXPORT_INSIGHTS_SQL = f"""
WITH e AS ({EXPORT_FACT}),
t AS (SELECT coalesce(sum({cents('Current_Week_Volume')}), 0) AS c, coalesce(sum({cents('Previous_Year_Volume')}), 0) AS p,
             sum({cents('Current_Week_Price')}) AS cp, sum({cents('Previous_Year_Price')}) AS pp,
             count(*) AS n, count(DISTINCT Category) AS cats, count(DISTINCT Market) AS mkts, count(DISTINCT Week) AS wks
      FROM e),
pm AS (SELECT Market, sum({cents('Current_Week_Volume')}) AS v, sum({cents('Current_Week_Price')}) AS ps, count(*) AS pn
       FROM e GROUP BY Market),
tv AS (SELECT Market, v FROM pm ORDER BY v DESC, Market LIMIT 1),
tp AS (SELECT Market, ps, pn FROM pm ORDER BY ps / pn DESC, Market LIMIT 1)
SELECT {AS_OF} AS Processing_Date, {from_cents('t.c')} AS Total_Volume, {from_cents('t.p')} AS Total_Previous_Volume,
       {_pct_zero('t.c', 't.p')} AS Volume_Growth_Percent,
       {from_cents(half_up_div('t.cp', 't.n'))} AS Average_Price,
       {from_cents(half_up_div('t.pp', 't.n'))} AS Average_Previous_Price,
       {_pct_zero('t.cp', 't.pp')} AS Price_Change_Percent,
       tv.Market AS Top_Market, {from_cents('tv.v')} AS Top_Market_Volume,
       tp.Market AS Highest_Price_Market, {from_cents(half_up_div('tp.ps', 'tp.pn'))} AS Highest_Price,
       t.n AS Total_Records, t.cats AS Categories_Count, t.mkts AS Markets_Count, t.wks AS Weeks_Count
FROM t LEFT JOIN tv ON true LEFT JOIN tp ON true"""

EXPORT_RUN_INSIGHTS_SQL = f"""
WITH e AS ({EXPORT_FACT}),
t AS (SELECT sum(CAST(Current_Week_Volume AS DOUBLE)) AS tv, sum(CAST(Previous_Year_Volume AS DOUBLE)) AS tp,
             avg(CAST(Current_Week_Price AS DOUBLE)) AS ap, avg(CAST(Previous_Year_Price AS DOUBLE)) AS app,
             count(*) AS n, count(DISTINCT Category) AS c, count(DISTINCT Market) AS m, count(DISTINCT Week) AS w
      FROM e)
SELECT tv AS total_volume, tp AS total_previous_volume,
       CASE WHEN tp > 0 THEN (tv - tp) / tp * 100 ELSE 0.0 END AS volume_growth_percent,
       ap AS avg_price, app AS avg_previous_price,
       CASE WHEN app > 0 THEN (ap - app) / app * 100 ELSE 0.0 END AS price_change_percent,
       {AS_OF} AS processing_date, n AS total_records, c AS categories, m AS markets, w AS weeks
FROM t WHERE n > 0"""


def _share(key: str, extra: str = "") -> str:
    return f"""
WITH e AS ({EXPORT_FACT}),
a AS (SELECT sum({cents('Current_Week_Volume')}) AS allv FROM e),
g AS (SELECT {key}, sum({cents('Current_Week_Volume')}) AS v, {_mean_cents('Current_Week_Price')} AS ap {extra}
      FROM e GROUP BY {key})
SELECT {key}, {from_cents('v')} AS Total_Volume, {from_cents('ap')} AS Average_Price,
       {from_cents(half_up_div('v * 10000', 'allv'))} AS Volume_Share_Percent
       {', ' + from_cents('gr') + ' AS Growth_Rate_Percent' if extra else ''}
FROM g, a"""


MARKET_SUMMARY_SQL = _share("Market", f", {_mean_cents('Volume_Growth_Percent')} AS gr")
CATEGORY_SUMMARY_SQL = _share("Category")

WEEKLY_SUMMARY_SQL = f"""
WITH e AS ({EXPORT_FACT}),
g AS (SELECT Week, sum({cents('Current_Week_Volume')}) AS c, sum({cents('Previous_Year_Volume')}) AS p,
             sum({cents('Current_Week_Price')}) AS cp, sum({cents('Previous_Year_Price')}) AS pp, count(*) AS n
      FROM e GROUP BY Week)
SELECT Week, {from_cents('c')} AS Total_Volume, {from_cents('p')} AS Previous_Year_Volume,
       {_pct_zero('c', 'p')} AS Volume_Growth_Percent,
       {from_cents(half_up_div('cp', 'n'))} AS Average_Price, {from_cents(half_up_div('pp', 'n'))} AS Previous_Year_Price,
       {_pct_zero('cp', 'pp')} AS Price_Change_Percent
FROM g"""


def _kpis(keys: str, where: str = "") -> str:
    return f"""
WITH e AS ({EXPORT_FACT})
SELECT {keys}, CAST(sum(Current_Week_Volume) AS DECIMAL(28,2)) AS Total_Volume,
       CAST(sum(Previous_Year_Volume) AS DECIMAL(28,2)) AS Previous_Year_Volume,
       CAST(sum({cents('Current_Week_Volume')}) - sum({cents('Previous_Year_Volume')}) AS DOUBLE) * 100
         / nullif(CAST(sum({cents('Previous_Year_Volume')}) AS DOUBLE), 0) AS Volume_Growth_Percent,
       CAST(sum({cents('Current_Week_Price')}) AS DOUBLE) / count(*) / 100 AS Average_Price,
       CAST(sum({cents('Current_Week_Price')}) - sum({cents('Previous_Year_Price')}) AS DOUBLE) * 100
         / nullif(CAST(sum({cents('Previous_Year_Price')}) AS DOUBLE), 0) AS Price_Change_Percent
FROM e {where} GROUP BY {keys}"""


EXPORT_KPIS_SQL = _kpis("Category, Market")
CATEGORY_WEEKLY_TREND_SQL = _kpis("Category, Week")
SLICED_EXPORT_KPIS_SQL = _kpis(
    "Category",
    "WHERE Week BETWEEN 10 AND 20 AND Category IN ('laks_og_orret', 'sild_og_makrell') "
    "AND Current_Week_Volume BETWEEN 10 AND 1000 AND Current_Week_Price BETWEEN 20 AND 200",
)

YTD_GROWTH_SQL = f"""
WITH e AS ({EXPORT_FACT})
SELECT Category, CAST(sum(YTD_Current_Volume) AS DECIMAL(28,2)) AS YTD_Volume,
       CAST(sum(YTD_Previous_Volume) AS DECIMAL(28,2)) AS YTD_Previous_Volume,
       CAST(sum({cents('YTD_Current_Volume')}) - sum({cents('YTD_Previous_Volume')}) AS DOUBLE) * 100
         / nullif(CAST(sum({cents('YTD_Previous_Volume')}) AS DOUBLE), 0) AS YTD_Growth_Percent
FROM e GROUP BY Category"""

MARKET_SHARE_IN_CONTEXT_SQL = f"""
WITH e AS (SELECT * FROM ({EXPORT_FACT}) WHERE Week BETWEEN 1 AND 26),
m AS (SELECT Category, Market, sum({cents('Current_Week_Volume')}) AS v FROM e GROUP BY Category, Market),
c AS (SELECT Category, sum(v) AS cv FROM m GROUP BY Category)
SELECT m.Category, m.Market, {from_cents('m.v', 28)} AS Market_Volume,
       CAST(m.v AS DOUBLE) * 100 / nullif(CAST(c.cv AS DOUBLE), 0) AS Market_Share_Percent
FROM m JOIN c ON m.Category = c.Category
WHERE substring(m.Market, 1, 1) >= 'A' AND substring(m.Market, 1, 1) <= 'M'"""

TOP_MARKETS_SQL = f"""
WITH e AS ({EXPORT_FACT}),
m AS (SELECT Market, CAST(sum(Current_Week_Volume) AS DECIMAL(28,2)) AS Total_Volume FROM e GROUP BY Market)
SELECT CAST(row_number() OVER (ORDER BY Total_Volume DESC, Market) AS INTEGER) AS rank_no, Market, Total_Volume
FROM m ORDER BY Total_Volume DESC, Market LIMIT 10"""

TOP_MARKET_BY_GROUP_SQL = f"""
WITH e AS ({EXPORT_FACT}),
m AS (SELECT Category, Market, sum(Current_Week_Volume) AS v,
             row_number() OVER (PARTITION BY Category ORDER BY sum(Current_Week_Volume) DESC, Market) AS rn
      FROM e GROUP BY Category, Market)
SELECT Category, Market AS Top_Market, CAST(v AS DECIMAL(28,2)) AS Top_Market_Volume FROM m WHERE rn = 1"""

_BUSINESS = (
    "Week, Category, Market, " + ", ".join(MEASURES)
    + ", Volume_Growth_Percent, Price_Change_Percent, Processing_Date"
)

EXPORT_QUALITY_SQL = f"""
WITH e AS (SELECT {_BUSINESS} FROM ({EXPORT_FACT}))
SELECT count(*) AS total_records,
       coalesce(sum({' + '.join(f'CAST({c.strip()} IS NULL AS BIGINT)' for c in _BUSINESS.split(','))}), 0)
         AS missing_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM e)) AS duplicate_records,
       CAST(sum(Current_Week_Volume) AS DECIMAL(28,2)) AS total_current_volume,
       CAST(sum(Previous_Year_Volume) AS DECIMAL(28,2)) AS total_previous_volume,
       CAST(sum({cents('Current_Week_Price')}) AS DOUBLE) / nullif(count(Current_Week_Price), 0) / 100 AS average_price
FROM e"""

PRICE_ALERTS_SQL = f"""
SELECT Source_Path, Source_Row, Week, Category, Market, Price_Change_Percent, 'Medium' AS severity,
       'PriceChangeAlert' AS alert
FROM ({EXPORT_FACT}) WHERE Price_Change_Percent > 20"""

VOLUME_DROP_ALERTS_SQL = f"""
WITH g AS (SELECT Category, Market, sum(Current_Week_Volume) AS c, sum(Previous_Year_Volume) AS p
           FROM ({EXPORT_FACT}) GROUP BY Category, Market)
SELECT Category, Market, CAST(c AS DECIMAL(28,2)) AS Total_Volume, CAST(p AS DECIMAL(28,2)) AS Previous_Year_Volume,
       CAST(c AS DOUBLE) / CAST(p AS DOUBLE) AS volume_ratio, 'Medium' AS severity
FROM g WHERE p <> 0 AND c < 0.8 * p"""

EXPORT_CSV_COPY_SQL = f"""
SELECT Week, Category, Market, Current_Week_Volume, Current_Week_Price FROM ({EXPORT_FACT})"""

def _is_total(market: str) -> str:
    return f"regexp_matches(lower({market}), '^totalt({WHITE}|$)')"


_STRIPPED_CELL = f"regexp_replace(cells[3], '^{WHITE}+|{WHITE}+$', '', 'g')"

SHEET_RECONCILIATION_SQL = f"""
WITH e AS ({EXPORT_FACT}),
n AS (SELECT *, TRY_CAST(nullif(regexp_extract(name, 'uke-([0-9]+)', 1), '') AS INTEGER) AS Week, {_CATEGORY} AS Category
      FROM (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM sheet_rows)),
t AS (SELECT path, {_measure(3)} AS v FROM n WHERE {_is_total(_STRIPPED_CELL)}
      QUALIFY row_number() OVER (PARTITION BY path ORDER BY row_idx) = 1),
h AS (SELECT Source_Path, count(*) FILTER (WHERE {_is_total('Market')}) AS removed, count(*) FILTER (WHERE NOT {_is_total('Market')}) AS kept,
             sum(Current_Week_Volume) FILTER (WHERE NOT {_is_total('Market')}) AS volume FROM e GROUP BY 1)
SELECT s.path, s.Week, s.Category, t.v AS Stated_Volume, coalesce(removed, 0) AS removed_rows, coalesce(kept, 0) AS market_rows,
       coalesce(volume, 0) AS Market_Volume, t.v - coalesce(volume, 0) AS Difference
FROM (SELECT DISTINCT path, Week, Category FROM n WHERE Week IS NOT NULL AND Category IS NOT NULL) s
LEFT JOIN t ON s.path = t.path LEFT JOIN h ON s.path = h.Source_Path"""

EXPORT_HISTORY_SQL = f"""
WITH e AS ({EXPORT_FACT}),
f AS (SELECT path, max(fetched_at) AS fetched, CAST(timezone('UTC', max(fetched_at)) AS DATE) AS d FROM sheet_rows GROUP BY path),
r AS (SELECT e.*, fetched, CAST(isoyear(d) - CASE WHEN Week > week(d) THEN 1 ELSE 0 END AS INTEGER) AS Year
      FROM e JOIN f ON e.Source_Path = f.path WHERE NOT {_is_total('Market')}),
b AS (SELECT * FROM r QUALIFY dense_rank() OVER (PARTITION BY Category, Year, Week ORDER BY fetched DESC, Source_Path DESC) = 1),
s AS (SELECT Category, Year, Week, lower(Market) AS Market, sum(Current_Week_Volume) AS Volume,
             CAST(sum(Current_Week_Price) AS DOUBLE) / count(Current_Week_Price) AS Price, sum(Previous_Year_Volume) AS Reported_Last_Year
      FROM b GROUP BY ALL)
SELECT s.*, p.Volume AS Published_Last_Year, s.Reported_Last_Year - p.Volume AS Revision
FROM s LEFT JOIN s p ON s.Category = p.Category AND s.Year = p.Year + 1 AND s.Week = p.Week AND s.Market = p.Market"""
